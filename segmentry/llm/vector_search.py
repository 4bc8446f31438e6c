"""Approximate nearest neighbour search by Euclidean distance, with one proximity graph per shard.

Vectors are hash-partitioned by id, so shards are balanced regardless of the data distribution and
every vector is indexed. Each query runs a beam search on every shard's graph. The candidates are
rescored in double precision against the original vectors, and the per-shard results are merged.

Edge cases: a row is dropped if its id is null, or its vector is null, empty, all zeros or contains
a null or non-finite value. Only vectors of the same dimension are compared. Identical vectors share
a node, and ties are broken by the smaller id. Duplicate ids on either side are deduplicated,
keeping the minimum distance. Other columns are ignored, and an empty input yields no rows.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentry.functions.vectors import to_matrix
from segmentry.llm.batches import (
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    iter_single_rows,
    unpack_values,
)
from segmentry.llm.proximity_graph import NO_NODE, beam_search, build_graph
from segmentry.llm.staging import search_in_blocks, materialize
from segmentry.operators.ranking import top_k
from segmentry.schema import to_ddl

_IS_VALID_EMBEDDING = (
    "exists(embedding, x -> x <> 0) "
    "AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))"
)
_SHARD_FIELDS = (
    "n_dimensions long, vectors binary, edges binary, n_ids binary, ids binary"
)
_HIT_FIELDS = {"query_id": "bigint", "vec_id": "bigint", "score": "double"}
_QUERY_BATCH_SIZE = 256


def _filter_valid_embeddings(df: DataFrame, id_column: str) -> DataFrame:
    embedding = F.col("embedding").cast("array<double>")
    return (
        df.select(F.col(id_column).cast("long"), embedding)
        .dropna()
        .where(_IS_VALID_EMBEDDING)
    )


def _max_rows_per_id(ids: np.ndarray) -> int:
    """Return the maximum row count per id; ``k`` times that many rows guarantee ``k`` distinct ids."""
    return int(np.unique_counts(ids).counts.max())


def _fit_scaler(vectors: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Return a float32 scaler fitted to the median and median spread of ``vectors``."""
    centre = np.median(vectors, axis=0)
    scale = np.median(np.abs(vectors - centre).max(axis=1)) or 1.0
    return lambda x: np.clip((x - centre) / scale, -1e15, 1e15).astype(np.float32)


def _build_shard(
    table: pa.Table, degree: int, beam_width: int, alpha: float
) -> pa.Table:
    vectors = to_matrix(table["embedding"].combine_chunks())
    vectors, nodes = np.unique(vectors, axis=0, return_inverse=True)
    points = _fit_scaler(vectors)(vectors)
    # The first nodes are the search entry points, so shuffle and put the most central node first.
    order = np.random.default_rng(0).permutation(len(vectors))
    order = np.roll(order, -np.argmin(np.linalg.norm(points[order], axis=1)))
    node_id_pairs = np.unique(
        np.column_stack([np.argsort(order)[nodes], table["vec_id"]]), axis=0
    )
    return pa.table(
        {
            "n_dimensions": [vectors.shape[1]],
            "vectors": pack_binary(vectors[order]),
            "edges": pack_binary(build_graph(points[order], degree, beam_width, alpha)),
            "n_ids": pack_binary(np.bincount(node_id_pairs[:, 0])),
            "ids": pack_binary(node_id_pairs[:, 1]),
        }
    )


class _Shard:
    """A deserialized shard: one node per distinct vector, with its edges and ascending ids."""

    def __init__(self, row: pa.RecordBatch):
        self._n_ids = unpack_values(row["n_ids"], np.int64)
        self._ids = unpack_values(row["ids"], np.int64)
        self.vectors = unpack_values(row["vectors"], np.float64).reshape(
            len(self._n_ids), -1
        )
        self._edges = unpack_values(row["edges"], np.int32).reshape(
            len(self._n_ids), -1
        )
        self._to_points = _fit_scaler(self.vectors)
        self._points = self._to_points(self.vectors)
        self._nodes_per_id = _max_rows_per_id(self._ids)

    def near_nodes(
        self, queries: np.ndarray, k: int, beam_width: int | None
    ) -> np.ndarray:
        """Return enough nearest nodes per query to cover ``k`` distinct ids.

        Uses beam search, or brute force if ``beam_width`` is None.
        """
        n_nodes = min(k * self._nodes_per_id, len(self.vectors))
        if beam_width is None:
            sq_distances = [
                np.square(self.vectors - query).sum(axis=1) for query in queries
            ]
            first_ids = self._ids[lengths_to_offsets(self._n_ids)[:-1]]
            return np.array(
                [np.lexsort((first_ids, row))[:n_nodes] for row in sq_distances]
            )
        scaled_queries = self._to_points(queries)
        return beam_search(
            self._points, self._edges, scaled_queries, max(beam_width, n_nodes)
        )[0]

    def nearest(
        self, query_ids: np.ndarray, queries: np.ndarray, nodes: np.ndarray, k: int
    ) -> pa.RecordBatch:
        """Rerank the candidate nodes by exact distance and return the top ``k`` ids per query."""
        distances = np.column_stack(
            [
                np.linalg.norm(self.vectors[column] - queries, axis=1)
                for column in nodes.T
            ]
        )
        n_ids = np.where(nodes == NO_NODE, 0, np.minimum(self._n_ids[nodes], k)).ravel()
        ids = self._ids[
            concat_ranges(lengths_to_offsets(self._n_ids)[nodes.ravel()], n_ids)
        ]
        flat_idx = np.repeat(np.arange(nodes.size), n_ids)
        query_idx = flat_idx // nodes.shape[1]
        distances = distances.ravel()[flat_idx]
        order = np.lexsort((ids, distances, query_idx))
        order = order[
            ~pd.MultiIndex.from_arrays([query_idx[order], ids[order]]).duplicated()
        ]
        top_idx = order[concat_ranges(0, np.bincount(query_idx[order])) < k]
        hits = [query_ids[query_idx[top_idx]], ids[top_idx], distances[top_idx]]
        return pa.record_batch(hits, list(_HIT_FIELDS))


@dataclass(frozen=True)
class VectorIndex:
    """A vector index with one shard and its graph per row. Write out ``shards`` to save it."""

    shards: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        degree: int = 32,
        beam_width: int = 64,
        alpha: float = 1.2,
        rows_per_shard: int = 8192,
    ) -> "VectorIndex":
        """Build an index over ``vec_id, embedding`` with one shuffle and one task per shard."""
        n_shards = vectors.count() // rows_per_shard + 1

        def index_shard(table: pa.Table) -> pa.Table:
            return _build_shard(table, degree, beam_width, alpha)

        shard_id = F.pmod(F.xxhash64("vec_id"), F.lit(n_shards)).cast("int")
        sharded = _filter_valid_embeddings(vectors, "vec_id").withColumns(
            {"shard": shard_id, "n": F.size("embedding")}
        )
        grouped = sharded.repartitionById(n_shards, "shard").groupBy("shard", "n")
        return cls(materialize(grouped.applyInArrow(index_shard, _SHARD_FIELDS)))

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        beam_width: int | None = 64,
        skip_own_id: bool = True,
        values_per_block: int = 2**22,
    ) -> DataFrame:
        """Return each query's ``k`` nearest neighbours as ``query_id, rank, vec_id, score``.

        ``score`` is the distance to the query's ``embedding``. A larger ``beam_width`` improves
        recall, and None runs a brute-force search. The index is scanned once per block of queries.
        """
        n_candidates = k + skip_own_id

        def search_block(
            block: pa.Table, broadcast: Callable[[object], Broadcast]
        ) -> DataFrame:
            queries_bc = broadcast(block.select(["query_id", "embedding"]))

            def search_shards(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                for shard in map(_Shard, iter_single_rows(batches)):
                    dims = pc.list_value_length(queries_bc.value["embedding"])
                    same_dim_queries = queries_bc.value.filter(
                        pc.equal(dims, shard.vectors.shape[1])
                    )
                    for batch in filter(
                        len, same_dim_queries.to_batches(_QUERY_BATCH_SIZE)
                    ):
                        query_vectors = to_matrix(batch["embedding"])
                        nodes = shard.near_nodes(
                            query_vectors, n_candidates, beam_width
                        )
                        yield shard.nearest(
                            batch["query_id"].to_numpy(),
                            query_vectors,
                            nodes,
                            n_candidates,
                        )

            hits = self.shards.mapInArrow(search_shards, to_ddl(_HIT_FIELDS))
            hits = hits.where("query_id <> vec_id") if skip_own_id else hits
            max_rank = k * _max_rows_per_id(block["query_id"].to_numpy())
            rank_expr = (
                "row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id)"
            )
            top_hits = hits.withColumn("place", F.expr(rank_expr)).where(
                F.col("place") <= max_rank
            )
            deduplicated = top_hits.groupBy("query_id", "vec_id").agg(
                F.min("score").alias("score")
            )
            return top_k(deduplicated, ["query_id"], "score, vec_id", k)

        valid_queries = _filter_valid_embeddings(queries, "query_id")
        fields = {**_HIT_FIELDS, "rank": "int"}
        n_values = F.size("embedding")
        results = search_in_blocks(
            valid_queries, n_values, values_per_block, search_block, fields
        )
        return results.select("query_id", "rank", "vec_id", "score")

    def recall(self, queries: DataFrame, k: int = 10, beam_width: int = 64) -> float:
        """Return recall@k against a brute-force search, or 1 if there are no true neighbours."""
        join_keys = ["query_id", "vec_id"]
        approximate = self.search(queries, k, beam_width)
        exact = self.search(queries, k, None)
        return 1 - exact.join(approximate, join_keys, "anti").count() / max(
            1, exact.count()
        )
