"""Test each nearest-neighbour search strategy against a brute-force baseline."""

import tracemalloc
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from segmentry.functions.vectors import top_k_cosine, normalize_rows
from segmentry.operators import neighbours
from segmentry.operators.vector_cells import search_by_cells


def make_clustered_vectors(n: int, seed: int) -> np.ndarray:
    """Generate clustered vectors of varying magnitude; every third one duplicates the first."""
    rng = np.random.default_rng(seed)
    centroids = np.random.default_rng(0).normal(size=(12, 16))
    vectors = centroids[rng.integers(12, size=n)] + rng.normal(scale=0.6, size=(n, 16))
    vectors *= rng.uniform(0.1, 10, size=(n, 1))
    vectors[::3] = vectors[0]
    return vectors


def create_vector_df(spark, vectors):
    column = pa.array(list(vectors), pa.list_(pa.float64()))
    return spark.createDataFrame(
        pa.table({"id": np.arange(len(vectors)), "vector": column})
    )


def brute_force_top_k(
    queries, corpus, k: int, others_only: bool = False
) -> list[tuple]:
    similarities = (normalize_rows(queries) @ normalize_rows(corpus).T).round(9)
    if others_only:
        np.fill_diagonal(similarities, -2)
    top_k = np.argsort(-similarities, axis=1, kind="stable")[:, :k]
    return [
        (query, rank + 1, neighbour)
        for (query, rank), neighbour in np.ndenumerate(top_k)
    ]


def collect_neighbours(df) -> list[tuple]:
    return sorted(map(tuple, df.select("id", "rank", "neighbour_id").collect()))


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.integers(0, 999),
    st.integers(1, 300),
    st.integers(1, 9),
    st.sampled_from([1, 1e-4, 0]),
)
def test_float32_prefilter_retains_all_true_neighbours(seed, n, k, noise):
    rng = np.random.default_rng(seed)
    corpus = rng.normal(size=8) + noise * rng.normal(size=(n, 8))
    queries = np.vstack([corpus[:3], rng.normal(size=(3, 8))])
    query_idx, neighbour_idx, _ = top_k_cosine(
        normalize_rows(queries), normalize_rows(corpus), k
    )
    expected = brute_force_top_k(queries, corpus, k)
    assert list(zip(query_idx, neighbour_idx)) == [
        (query, neighbour) for query, _, neighbour in expected
    ]


def test_peak_memory_is_bounded_with_many_queries_per_cell():
    vectors = normalize_rows(np.random.default_rng(5).normal(size=(16_000, 32)))
    tracemalloc.start()
    try:
        _, neighbour_idx, _ = top_k_cosine(vectors, vectors[:700], 1)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert neighbour_idx.tolist() == (vectors @ vectors[:700].T).argmax(axis=1).tolist()
    assert peak_bytes < 20 * 1024**2


@pytest.mark.parametrize("block_rows", [10_000, 70])
@pytest.mark.parametrize("is_clustered", [True, False])
def test_exact_knn_self_join_matches_brute_force(spark, is_clustered, block_rows):
    random_vectors = np.random.default_rng(1).normal(size=(900, 64))
    vectors = make_clustered_vectors(900, 1) if is_clustered else random_vectors
    result_df = neighbours.exact_knn_self_join(
        create_vector_df(spark, vectors), 5, block_rows
    )
    assert collect_neighbours(result_df) == brute_force_top_k(
        vectors, vectors, 5, others_only=True
    )


def test_approximate_knn_is_exact_at_full_reach(spark):
    vectors = make_clustered_vectors(900, 1)
    result_df = neighbours.approximate_knn_self_join(
        create_vector_df(spark, vectors), 5, reach=1.0, block_rows=50
    )
    assert collect_neighbours(result_df) == brute_force_top_k(
        vectors, vectors, 5, others_only=True
    )


def test_approximate_knn_achieves_90_percent_recall_at_half_reach(spark):
    vectors = np.unique(make_clustered_vectors(2400, 2), axis=0)
    actual = collect_neighbours(
        neighbours.approximate_knn_self_join(
            create_vector_df(spark, vectors), 5, reach=0.5
        )
    )
    expected = brute_force_top_k(vectors, vectors, 5, others_only=True)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    true_positives = {row[::2] for row in actual} & {row[::2] for row in expected}
    assert len(true_positives) >= 0.9 * len(expected)


@pytest.mark.parametrize("max_bytes", [10**6, 0], ids=["broadcast queries", "cells"])
def test_exact_knn_join_matches_brute_force_with_and_without_broadcast(
    spark, max_bytes
):
    queries = make_clustered_vectors(40, 3)
    corpus = make_clustered_vectors(500, 4)
    result_df = neighbours.exact_knn_join(
        create_vector_df(spark, queries), create_vector_df(spark, corpus), 7, max_bytes
    )
    assert collect_neighbours(result_df) == brute_force_top_k(queries, corpus, 7)


@pytest.mark.parametrize(
    "search", [neighbours.with_neighbours, partial(search_by_cells, reach=0)]
)
def test_returns_whole_corpus_when_smaller_than_k_and_null_for_null_query(
    spark, search
):
    corpus_df = create_vector_df(spark, [[1.0, 0.0], [-1.0, 0.0], [0.0, 2.0]])
    queries_df = create_vector_df(spark, [[3.0, 0.0], None])
    result_df = search(queries_df, corpus_df, 5)
    assert dict(result_df.select("id", "neighbours").collect()) == {
        0: [(0, 1.0), (2, 0.0), (1, -1.0)],
        1: None,
    }
