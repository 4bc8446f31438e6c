"""Compare two bounded blocks of vectors within a task. Shared by all nearest-neighbour searches.

A *hit* is a row of ``query, id, cosine``. Each task returns only the top hits per query, never
one row per pair of vectors.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentry.functions.vectors import (
    COSINE_DECIMALS,
    to_list_array,
    to_matrix,
    top_k_cosine,
    normalize_rows,
)
from segmentry.operators.ranking import top_k

# At this size, the cost of comparing two blocks far outweighs the cost of shuffling them.
BLOCK_ROWS = 16_384


class Block(NamedTuple):
    """Keys and their unit vectors, sorted by key so that ties resolve to the lower key."""

    keys: pa.Array
    matrix: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, key_column: str = "id") -> "Block":
        """Build a block from a non-empty table with ``key_column`` and a ``vector`` column."""
        table = table.sort_by(key_column)
        vectors = to_matrix(table["vector"].combine_chunks())
        return cls(table[key_column].combine_chunks(), normalize_rows(vectors))

    def first_copies(self, k: int) -> "Block":
        """Keep the first ``k`` occurrences of each vector; later ones cannot rank in the top k."""
        encoded = pa.array([row.tobytes() for row in self.matrix]).dictionary_encode()
        codes = encoded.indices.to_numpy()
        order = np.argsort(codes, kind="stable")
        duplicate_rank = np.arange(len(codes)) - np.searchsorted(
            codes[order], codes[order]
        )
        keep_indices = np.sort(order[duplicate_rank < k])
        return Block(self.keys.take(keep_indices), self.matrix[keep_indices])


def find_top_k_hits(
    queries: Block, corpus: Block, k: int, min_cosines: np.ndarray | None = None
) -> pa.Table:
    """Return the top ``k`` hits per query, dropping any below its ``min_cosines`` threshold."""
    query_indices, corpus_indices, cosines = top_k_cosine(
        queries.matrix, corpus.matrix, k
    )
    hits = {
        "query": queries.keys.take(query_indices),
        "id": corpus.keys.take(corpus_indices),
        "cosine": cosines,
    }
    return (
        pa.table(hits)
        if min_cosines is None
        else pa.table(hits).filter(cosines >= min_cosines[query_indices])
    )


def hit_schema(queries: DataFrame, key_column: str, corpus: DataFrame) -> str:
    """Return the DDL schema for hits in ``corpus`` of queries identified by ``key_column``."""
    query_type = queries.schema[key_column].dataType
    id_type = corpus.schema["id"].dataType
    return (
        f"query {query_type.simpleString()}, id {id_type.simpleString()}, cosine double"
    )


def merge_top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    """Merge per-block hits into the overall top ``k`` per query, adding a ``rank`` column."""
    return top_k(hits, ["query"], f"round(cosine, {COSINE_DECIMALS}) DESC, id", k)


def _to_single_list(values: pa.Array) -> pa.ListArray:
    return to_list_array(values, np.array([len(values)]))


def _top_k_per_query(hits: pa.Table, k: int) -> tuple[pa.Table, np.ndarray]:
    """Return the sorted top ``k`` hits per query and the number of hits kept for each."""
    rounded = hits.append_column("compared", pc.round(hits["cosine"], COSINE_DECIMALS))
    sort_keys = [
        ("query", "ascending"),
        ("compared", "descending"),
        ("id", "ascending"),
    ]
    hits = hits.take(pc.sort_indices(rounded, sort_keys))
    query_codes = hits["query"].combine_chunks().dictionary_encode().indices.to_numpy()
    is_top_k = (
        np.arange(len(query_codes)) - np.searchsorted(query_codes, query_codes) < k
    )
    return hits.filter(is_top_k), np.bincount(query_codes[is_top_k])


def search_all_blocks(
    corpus: DataFrame, k: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return ``id, neighbours``: each row's exact ``k`` nearest neighbours, including itself.

    Unclustered vectors allow no pruning, so this brute-force search minimises shuffle volume.
    Vectors are packed into one row per block. Each pair of blocks is compared once, producing one
    row of hits for each side. Each block's rows of hits are then merged incrementally.
    """
    n_blocks = corpus.count() // block_rows + 1
    id_type = corpus.schema["id"].dataType.simpleString()

    def pack_block(key: tuple, rows: pa.Table) -> pa.Table:
        ids, matrix = Block.of(rows)
        return pa.table(
            {
                "block": [key[0]],
                "ids": _to_single_list(ids),
                "matrix": [matrix.tobytes()],
            }
        )

    def compare_blocks(pair: pa.Table) -> pa.Table:
        blocks = [
            Block(ids.values, np.frombuffer(matrix.as_buffer()).reshape(len(ids), -1))
            for ids, matrix in zip(pair["ids"], pair["matrix"])
        ]
        ordered_pairs = zip(blocks, reversed(blocks))
        hit_tables = (
            find_top_k_hits(queries, candidates.first_copies(k), k)
            for queries, candidates in ordered_pairs
        )
        rows = [
            _to_single_list(hits.to_struct_array().combine_chunks())
            for hits in hit_tables
        ]
        return pa.table({"block": pair["block"], "hits": pa.concat_arrays(rows)})

    def merge_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_hits = []
        for row in (row for batch in batches for row in batch["hits"]):
            new_hits = pa.Table.from_struct_array(row.values)
            hits, n_hits = _top_k_per_query(pa.concat_tables([*top_hits, new_hits]), k)
            top_hits = [hits]
        neighbours = hits.drop_columns("query").to_struct_array().combine_chunks()
        result = {
            "id": hits["query"].unique(),
            "neighbours": to_list_array(neighbours, n_hits),
        }
        yield pa.record_batch(result)

    return (
        corpus.selectExpr("id", "vector", f"pmod(xxhash64(id), {n_blocks:d}) AS block")
        .groupBy("block")
        .applyInArrow(pack_block, f"block bigint, ids array<{id_type}>, matrix binary")
        .withColumn("other", F.expr(f"explode(sequence(0L, {n_blocks - 1:d}L))"))
        .selectExpr("*", "least(block, other) AS low", "greatest(block, other) AS high")
        .groupBy("low", "high")
        .applyInArrow(
            compare_blocks,
            f"block bigint, hits array<struct<{hit_schema(corpus, 'id', corpus)}>>",
        )
        .groupBy("block")
        .applyInArrow(
            merge_hits,
            f"id {id_type}, neighbours array<struct<id {id_type}, cosine double>>",
        )
    )
