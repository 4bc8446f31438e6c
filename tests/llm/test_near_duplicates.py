"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

import itertools
import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from segmentry.llm import jobs, near_duplicates, statements
from segmentry.llm.components import connected_components
from segmentry.llm.minhash import OnePermutationHasher, choose_lsh_bands, shingle_sets
from segmentry.llm.near_duplicates import drop_near_duplicates, find_duplicate_groups
from tests import plans
from tests.compare import assert_same_rows, query
from tests.llm.corpus import (
    SAMPLE_DATA_DIR,
    EDGE_CASE_TEXTS,
    create_documents_df,
    words,
)


def make_unique_words(prefix: str, n_words: int) -> list[str]:
    return [f"{prefix}-{n}" for n in range(n_words)]


def shingles(text: str | None) -> set[tuple]:
    tokens = words(text)
    return {tuple(tokens[n : n + 5]) for n in range(max(len(tokens) - 4, bool(tokens)))}


def brute_force_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    doc_shingles = {doc_id: shingles(text) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in doc_shingles}
    for a, b in itertools.combinations(doc_shingles, 2):
        n_shared = len(doc_shingles[a] & doc_shingles[b])
        if n_shared and 100 * n_shared >= 75 * (
            len(doc_shingles[a]) + len(doc_shingles[b]) - n_shared
        ):
            groups.update(dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b]))
    return sorted(
        (n, len(doc_shingles[n]), min(groups[n]), n == min(groups[n]))
        for n in doc_shingles
    )


def make_edge_case_corpus() -> list[tuple]:
    """Build rows that exercise the hard cases of near-duplicate detection.

    Includes edited copies whose original sorts last, a transitive chain of matches,
    documents sharing a passage, and pairs at or just below the Jaccard threshold.
    """
    rng = random.Random(0)
    original = make_unique_words("original", 104)
    texts = []
    for n in range(150):
        edited = list(original)
        for position in rng.sample(range(104), n % 5):
            edited[position] = f"edit-{n}"
        texts.append(edited)
    texts += [
        make_unique_words("chain", 400)[start : start + 100]
        for start in range(0, 300, 10)
    ]
    texts += [
        make_unique_words("passage", 64) + make_unique_words(f"own{n}", 4 + n % 30)
        for n in range(90)
    ]
    for n in range(20):
        texts += [
            make_unique_words(f"limit{n}", 34 + 3 * n),
            make_unique_words(f"limit{n}", 44 + 4 * n + n % 2),
        ]
    texts = [*map(" ".join, texts), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    rng.shuffle(texts)
    texts.sort(key=lambda text: text == " ".join(original))
    return list(enumerate(texts, -20))


def test_duplicate_groups_match_brute_force(spark):
    rows = make_edge_case_corpus()
    with plans.capture_plans(spark) as executed_plans:
        actual = find_duplicate_groups(
            create_documents_df(spark, [*rows, *rows[:9], (None, "no id")])
        ).collect()
    assert sorted(actual) == brute_force_duplicate_groups(rows)
    assert plans.find_unscalable_operators(executed_plans) == []


def test_prefix_filter_prunes_documents_that_only_share_a_passage(spark):
    shingles_df = spark.range(500).selectExpr(
        "id AS doc_id",
        "id AS component",
        "sequence(1L, 60L) || sequence(1000 * id + 100, 1000 * id + 120) AS shingles",
    )
    assert near_duplicates._prefix_filter_buckets(shingles_df, Fraction(3, 4)).isEmpty()


@pytest.mark.parametrize("n_words", [8, 44, 4004])
def test_signatures_estimate_jaccard_similarity_regardless_of_empty_bins(n_words):
    full_texts = [make_unique_words(str(n), n_words) for n in range(60)]
    texts = [
        " ".join(text[:n])
        for text in full_texts
        for n in (n_words, 4 + (n_words - 4) * 3 // 4)
    ]
    hasher = OnePermutationHasher(*choose_lsh_bands(0.75, 1e-5))
    doc_shingles = shingle_sets(pa.array(texts), 5)
    signatures = hasher.signatures(*doc_shingles)
    buckets = hasher.buckets(*doc_shingles)
    assert signatures.all()
    assert np.mean(signatures[::2] == signatures[1::2]) == pytest.approx(
        0.75, abs=0.015
    )
    assert (buckets[::2] == buckets[1::2]).any(axis=1).all()
    assert not (buckets[2:] == buckets[:-2]).any()


@pytest.mark.parametrize("edges_per_task", [1000, 10])
def test_connected_components_of_shuffled_path_and_star_with_max_id_hub(
    spark, edges_per_task
):
    path = random.Random(1).sample(range(40), 40)
    edges = [*itertools.pairwise(path), *((999, n) for n in range(100, 400)), (5, 5)]
    edges_df = spark.createDataFrame(pa.table(list(zip(*edges)), ["a", "b"]))
    components_df = connected_components(edges_df, edges_per_task)
    assert sorted(components_df.collect()) == [
        *((n, 0) for n in range(1, 40)),
        *((n, 100) for n in [*range(101, 400), 999]),
    ]


def test_deduplication_keeps_one_unchanged_row_per_group(spark):
    docs_df = create_documents_df(
        spark,
        [(1, "a b"), (1, "a b"), (2, "A  b"), (3, None), (4, None), (None, "a b")],
    )
    deduplicated = drop_near_duplicates(docs_df).orderBy("doc_id").collect()
    assert (
        deduplicated
        == docs_df.filter("NOT doc_id <=> 2").distinct().orderBy("doc_id").collect()
    )


def test_near_duplicate_groups_job_matches_reference_sql(spark):
    expected = query(SAMPLE_DATA_DIR, statements.NEAR_DUPLICATE_GROUPS)
    assert_same_rows(
        jobs.near_duplicate_groups(spark, SAMPLE_DATA_DIR).toArrow(), expected
    )
