"""Tests for text and vector search against brute-force scoring."""

from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from segmentry.llm import jobs, statements, text_search
from segmentry.llm.batches import unpack_binary
from segmentry.llm.proximity_graph import (
    NO_NODE,
    beam_search,
    build_graph,
    robust_prune,
)
from segmentry.llm.text_search import TextIndex
from segmentry.llm.vector_search import VectorIndex
from segmentry.llm.wand import BLOCK_DOCS, Shard, TopDocuments
from tests.compare import assert_same_rows, query
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    SAMPLE_DATA_DIR,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
)


def sample_queries(df, id_column: str):
    return df.filter(f"{id_column} % 100 = 0").withColumnRenamed(id_column, "query_id")


@pytest.mark.parametrize(
    "words_per_shard, words_per_block", [(2**21, 2**21), (3000, 20_000)]
)
def test_ranking_is_independent_of_shard_and_query_block_size(
    spark, words_per_shard, words_per_block
):
    rows = [(n, generate_text(1 + n % 40, 5 if n % 3 == 0 else n)) for n in range(1500)]
    rows += [(2000 + 100 * n, text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    docs_df = create_documents_df(spark, [*rows, (None, "w1 w2")])
    index = TextIndex.build(docs_df, words_per_shard)
    results_df = index.search(
        sample_queries(docs_df, "doc_id"), words_per_block=words_per_block
    )
    with duckdb.connect() as connection:
        connection.register("documents", pa.table(list(zip(*rows)), ["doc_id", "text"]))
        expected = connection.sql(statements.SIMILAR_DOCUMENTS).to_arrow_table()
    assert_same_rows(results_df.toArrow(), expected)


def test_wand_skips_blocks_without_a_pivot():
    texts = ["common " * 5 + "rare" * (n < 20) for n in range(16 * BLOCK_DOCS)]
    (batch,) = text_search._hash_terms(
        [pa.record_batch({"doc_id": range(len(texts)), "text": texts})]
    )
    shard = Shard(text_search._build_shard(batch), 5.0, 1.2, 0.75)
    top_docs = TopDocuments(1, 10)
    posting_lists = shard.lists_of(unpack_binary(batch["terms"], np.uint64)[0][4:6])
    assert (
        shard.search(top_docs, np.zeros(2, int), posting_lists, np.array([0.1, 4.0]))
        == 1
        < shard.n_blocks
    )
    assert top_docs.doc_ids.tolist() == [list(range(10))]


def test_text_search_handles_duplicate_ids_and_empty_input(spark):
    docs_df = create_documents_df(
        spark, [(100, "a"), (100, "a"), (100, "b"), (5, "b c")]
    )
    queries_df = sample_queries(docs_df, "doc_id")
    empty_df = create_documents_df(spark, [])
    index = TextIndex.build(docs_df)
    assert [row.doc_id for row in sorted(index.search(queries_df).collect())] == [
        100,
        100,
        100,
        5,
    ]
    assert index.search(sample_queries(empty_df, "doc_id")).collect() == []
    assert TextIndex.build(empty_df).search(queries_df).collect() == []


def test_similar_documents_job_matches_reference_sql(spark):
    expected = query(SAMPLE_DATA_DIR, statements.SIMILAR_DOCUMENTS)
    assert_same_rows(jobs.similar_documents(spark, SAMPLE_DATA_DIR).toArrow(), expected)


def create_vector_df(spark, rows: list[tuple]):
    ids, vectors = zip(*rows) if rows else ([], [])
    columns = [pa.array(ids, pa.int64()), pa.array(vectors, pa.list_(pa.float64()))]
    df = spark.createDataFrame(pa.table(columns, ["vec_id", "embedding"]))
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("other")))


def compute_recall(results: list, vectors: np.ndarray) -> float:
    hits = []
    for query_id in range(0, len(vectors), 100):
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        distances[query_id] = np.inf
        neighbours = sorted(row for row in results if row.query_id == query_id)
        assert [row.rank for row in neighbours] == list(range(1, 11))
        assert [row.score for row in neighbours] == sorted(
            distances[row.vec_id] for row in neighbours
        )
        hits += [
            row.vec_id in np.argsort(distances, kind="stable")[:10]
            for row in neighbours
        ]
    return np.mean(hits)


def test_robust_prune_drops_occluded_candidates_subject_to_alpha():
    points = np.float32([[0, 0], [1, 0], [2, 0], [0, 3], [9, 0]])
    candidates = np.array([[4, 3, 2, 1, NO_NODE]])
    assert robust_prune(points, np.array([0]), candidates, 3, 1.0).tolist() == [
        [1, 3, NO_NODE]
    ]
    assert robust_prune(points, np.array([0]), candidates, 3, 1.2).tolist() == [
        [1, 3, 4]
    ]


def test_beam_search_traverses_tight_clusters_and_expands_few_nodes():
    rng = np.random.default_rng(0)
    points = np.float32(rng.normal(size=(20, 24))[rng.integers(20, size=3000)])
    points += rng.normal(scale=0.02, size=points.shape)
    nodes, expanded = beam_search(
        points, build_graph(points, 16, 32, 1.2), points[::10], 32
    )
    assert np.mean(nodes[:, 0] == np.arange(0, 3000, 10)) >= 0.98
    assert (expanded != NO_NODE).sum(axis=1).max() < 100


def test_recall_across_shards_with_many_duplicate_vectors(spark):
    vectors = np.random.default_rng(1).normal(size=(3000, 48))
    vectors[::3] = vectors[0]
    vectors_df = create_vector_df(spark, list(enumerate(vectors)))
    index = VectorIndex.build(vectors_df, rows_per_shard=800)
    queries_df = sample_queries(vectors_df, "vec_id")
    results = index.search(queries_df, values_per_block=1000).collect()
    assert [row.vec_id for row in sorted(results) if row.query_id == 300] == list(
        range(0, 30, 3)
    )
    assert index.recall(queries_df) == pytest.approx(compute_recall(results, vectors))
    assert compute_recall(results, vectors) >= 0.95


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, np.nan], [np.inf, 1.0]]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (2, [1.0, 2.0]),
        (1, [1.0, -2.0]),
        (1, [1.0, 7.0]),
    ]
    rows += [
        (3, [1e30, 0.0]),
        (None, [1.0, 0.0]),
        (4, [1.0, 0.0, 0.0]),
        (100, [1.0, 1.0, 0.0]),
    ]
    rows = create_vector_df(
        spark,
        rows + [(200 + 100 * n, vector) for n, vector in enumerate(invalid_vectors)],
    )
    queries_df = sample_queries(rows, "vec_id")
    empty_df = create_vector_df(spark, [])
    assert Counter(VectorIndex.build(rows).search(queries_df).collect()) == Counter(
        [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 3, 1e30), (100, 1, 4, 1.0)]
    )
    assert VectorIndex.build(empty_df).search(queries_df).collect() == []


@pytest.mark.parametrize("beam_width", [2, None])
def test_duplicate_ids_do_not_displace_other_neighbours(spark, beam_width):
    rows = [(1, [1.0, n / 8]) for n in range(5)] + [
        (n, [1.0, float(n)]) for n in range(2, 6)
    ]
    queries_df = create_vector_df(spark, [(0, [1.0, -n / 8]) for n in range(3)])
    index = VectorIndex.build(create_vector_df(spark, rows))
    results_df = index.search(sample_queries(queries_df, "vec_id"), 3, beam_width)
    assert sorted(results_df.collect()) == [
        (0, 1, 1, 0.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, 3.0),
    ]


def test_graph_neighbours_job_reaches_90_percent_recall(spark):
    table = pq.read_table(f"{SAMPLE_DATA_DIR}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    assert (
        compute_recall(jobs.graph_neighbours(spark, SAMPLE_DATA_DIR).collect(), vectors)
        >= 0.9
    )
