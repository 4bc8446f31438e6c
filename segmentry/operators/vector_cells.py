"""Nearest-neighbour search that compares each query with only part of the corpus.

The corpus is partitioned into Voronoi cells around k-means pivots. Each query first searches its
own cell, which gives an upper bound on the distance to its ``k``-th neighbour. It then probes only
the other cells whose boundary lies within that distance.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentry.functions.vectors import (
    COSINE_DECIMALS,
    to_list_array,
    to_matrix,
    batch_udf,
    row_slices,
    normalize_rows,
)
from segmentry.operators.balance import salted_join
from segmentry.operators.bounded import MAX_MODEL_BYTES, broadcast_if_small
from segmentry.operators.clustering import SEED
from segmentry.operators.ranking import top_k
from segmentry.operators.vector_blocks import (
    BLOCK_ROWS,
    Block,
    find_top_k_hits,
    hit_schema,
    merge_top_k_hits,
)
from segmentry.session import run_concurrently
from segmentry.workspace import materialize

_TRAINING_ITERATIONS = 6
_TIE_MARGIN = 2 * 10.0**-COSINE_DECIMALS
# Sentinel threshold below any cosine, for queries that have fewer than k neighbours so far.
_NO_FLOOR = -2.0
# 128-bit hash of a vector, used to identify duplicates.
_FINGERPRINT = "concat(hex(xxhash64(vector)), '-', hex(xxhash64(1, vector)))"


def search_by_cells(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    reach: float,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add a ``neighbours`` column to the queries, as documented in ``neighbours.with_neighbours``."""
    spark = queries.sparkSession
    # Ties resolve to the lowest id, so only the first k duplicates of a vector can be neighbours,
    # and identical queries share a result. A group of duplicates therefore costs at most k rows.
    hashed_corpus = corpus.selectExpr("id", "vector", f"{_FINGERPRINT} AS value")
    candidates = materialize(
        top_k(hashed_corpus, ["value"], "id", k).select("id", "vector")
    )
    n_candidates = candidates.count()
    if not n_candidates:
        neighbours_type = f"array<struct<id {corpus.schema['id'].dataType.simpleString()}, cosine double>>"
        return queries.withColumn("neighbours", F.lit(None).cast(neighbours_type))
    pivots, hashed_queries = run_concurrently(
        spark,
        [
            lambda: _train_pivots(candidates, max(2, math.isqrt(n_candidates))),
            lambda: materialize(queries.selectExpr("*", f"{_FINGERPRINT} AS query")),
        ],
    )
    distinct_queries = (
        hashed_queries.filter("vector IS NOT NULL").select("query", "vector").distinct()
    )
    indexed_corpus, assigned_queries = run_concurrently(
        spark,
        [
            lambda: materialize(candidates.withColumn("cell", _assign_cell(pivots))),
            lambda: materialize(
                distinct_queries.withColumn("cell", _assign_cell(pivots))
            ),
        ],
    )
    initial_probes = assigned_queries.withColumn("floor", F.lit(_NO_FLOOR))
    initial_hits = materialize(
        merge_top_k_hits(
            _search_cells(initial_probes, indexed_corpus, k, block_rows), k
        )
    )

    min_cosines = initial_hits.filter(f"rank = {k:d}").selectExpr(
        "query", f"cosine - {_TIE_MARGIN}D AS floor"
    )
    bounded_queries = assigned_queries.join(min_cosines, "query", "left").fillna(
        _NO_FLOOR, ["floor"]
    )
    extra_probes = materialize(
        bounded_queries.withColumn("cell", _find_cells_to_probe(pivots, reach))
    )
    extra_hits = _search_cells(
        extra_probes.withColumn("cell", F.explode("cell")),
        indexed_corpus,
        k,
        block_rows,
    )

    neighbours_sql = "sort_array(collect_list(struct(rank, struct(id, cosine) AS hit))).hit AS neighbours"
    neighbours = (
        merge_top_k_hits(initial_hits.drop("rank").union(extra_hits), k)
        .groupBy("query")
        .agg(F.expr(neighbours_sql))
    )
    return salted_join(hashed_queries, neighbours, ["query"], "left").drop("query")


def _train_pivots(corpus: DataFrame, n_pivots: int) -> Broadcast:
    """Fit k-means on all vectors and broadcast the unit-length centres as pivots.

    Each iteration costs as much as assigning every vector to its cell.
    """
    if 8 * n_pivots * len(corpus.first().vector) > MAX_MODEL_BYTES:
        raise ValueError(
            f"{n_pivots} pivots would take more than {MAX_MODEL_BYTES} bytes"
        )
    normalizer = Normalizer(inputCol="raw", outputCol="features")
    features = normalizer.transform(
        corpus.select(array_to_vector("vector").alias("raw"))
    )
    estimator = KMeans(
        k=n_pivots,
        seed=SEED,
        maxIter=_TRAINING_ITERATIONS,
        initMode="random",
        solver="row",
    )
    centres = np.array(estimator.fit(features).clusterCenters())
    return corpus.sparkSession.sparkContext.broadcast(normalize_rows(centres))


def _assign_cell(pivots: Broadcast) -> Column:
    @batch_udf("bigint")
    def find_nearest_pivot(vectors: pa.Array) -> pa.Array:
        points = to_matrix(vectors)
        pivot_matrix = pivots.value
        chunks = row_slices(len(points), len(pivot_matrix))
        return pa.array(
            np.concatenate(
                [(points[chunk] @ pivot_matrix.T).argmax(axis=1) for chunk in chunks]
            )
        )

    return find_nearest_pivot("vector")


def _find_cells_to_probe(pivots: Broadcast, reach: float) -> Column:
    """Return the other cells that may contain a vector meeting the query's cosine threshold.

    Such a vector lies beyond the hyperplane bisecting the two pivots, so the query's distance to
    that hyperplane is a lower bound on its distance to the vector.
    """

    @batch_udf("array<bigint>")
    def find_candidate_cells(
        vectors: pa.Array, cells: pa.Array, thresholds: pa.Array
    ) -> pa.Array:
        points = normalize_rows(to_matrix(vectors))
        pivot_matrix = pivots.value
        query_cells = cells.to_numpy()
        min_cosines = thresholds.to_numpy()
        radii = np.where(min_cosines == _NO_FLOOR, 1.0, reach) * np.sqrt(
            2 - 2 * min_cosines
        )
        sq_norms = np.square(pivot_matrix).sum(axis=1)
        candidate_cells, counts = [], []
        for chunk in row_slices(len(points), len(pivot_matrix)):
            chunk_cells = query_cells[chunk, np.newaxis]
            cosines = points[chunk] @ pivot_matrix.T
            margins = np.take_along_axis(cosines, chunk_cells, axis=1) - cosines
            pivot_distances = np.sqrt(
                np.abs(
                    sq_norms[chunk_cells]
                    + sq_norms
                    - 2 * pivot_matrix[query_cells[chunk]] @ pivot_matrix.T
                )
            )
            within_radius = (
                margins <= radii[chunk, np.newaxis] * pivot_distances + _TIE_MARGIN
            )
            np.put_along_axis(within_radius, chunk_cells, False, axis=1)
            candidate_cells.append(np.nonzero(within_radius)[1])
            counts.append(within_radius.sum(axis=1))
        return to_list_array(
            pa.array(np.concatenate(candidate_cells)), np.concatenate(counts)
        )

    return find_candidate_cells("vector", "cell", "floor")


def _search_cells(
    probes: DataFrame, indexed_corpus: DataFrame, k: int, block_rows: int
) -> DataFrame:
    """Search each query against the corpus vectors in the cell it probes.

    To handle skew, each cell's corpus vectors are split into blocks and its queries into shards,
    so every task processes a bounded number of both.
    """

    def count_splits(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy("cell").agg(
            F.expr(f"ceil(count(*) / {block_rows:d}) AS {alias}")
        )

    split_counts = broadcast_if_small(
        count_splits(indexed_corpus, "n_blocks").join(
            count_splits(probes, "n_shards"), "cell"
        )
    )
    query_shards = probes.join(split_counts, "cell").selectExpr(
        "cell",
        "explode(sequence(0, n_blocks - 1)) AS block",
        "pmod(xxhash64(query), n_shards) AS shard",
        "query",
        "vector",
        "floor",
    )
    corpus_blocks = indexed_corpus.join(split_counts, "cell").selectExpr(
        "cell",
        "pmod(xxhash64(id), n_blocks) AS block",
        "explode(sequence(0, n_shards - 1)) AS shard",
        "id",
        "vector",
    )

    def search_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if not (queries and candidates):
            empty_keys = {"query": queries["query"][:0], "id": candidates["id"][:0]}
            return pa.table({**empty_keys, "cosine": np.empty(0)})
        min_cosines = (
            queries.select(["query", "floor"]).sort_by("query")["floor"].to_numpy()
        )
        return find_top_k_hits(
            Block.of(queries, "query"), Block.of(candidates), k, min_cosines
        )

    tile_keys = ["cell", "block", "shard"]
    tiles = query_shards.groupBy(*tile_keys).cogroup(corpus_blocks.groupBy(*tile_keys))
    return tiles.applyInArrow(search_tile, hit_schema(probes, "query", indexed_corpus))
