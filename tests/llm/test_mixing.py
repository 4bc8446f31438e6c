"""Tests that the source mix meets its targets, both overall and in every schedule prefix."""

from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from segmentry.llm import jobs
from segmentry.llm.mixing import allocate_capped_targets, mix_sources
from tests import plans
from tests.llm.corpus import (
    SAMPLE_DATA_DIR,
    EDGE_CASE_TEXTS,
    create_documents_df,
    load_sample_documents,
    generate_text,
    words,
)

WEIGHTS = {"hot": 1, "plain": 2, "tiny": 5, None: 1, "wordless": 3}
ROWS = [
    *((n, generate_text(20 + n % 50, n), None, "hot") for n in range(300)),
    *((n, generate_text(n % 90, n), None, "plain") for n in range(300, 500)),
    *(
        (500 + n, text, None, None)
        for n, text in enumerate(EDGE_CASE_TEXTS[:-1] + [generate_text(3000, 1)])
    ),
    *[
        (600, "a b c", None, "tiny"),
        (600, "a b c", None, "tiny"),
        (None, "d e", None, "tiny"),
    ],
    *[(700, None, None, "wordless"), (701, "never taken", None, "unweighted")],
]


@pytest.fixture(scope="module")
def mix(spark):
    return mix_sources(create_documents_df(spark, ROWS), WEIGHTS, block_words=64)


@pytest.fixture(scope="module")
def spans(mix):
    spans_pdf = mix.spans.toPandas().fillna({"source": "none", "doc_id": -1})
    return spans_pdf.sort_values(["slot", "offset"])


def test_redistributes_excess_until_no_source_exceeds_its_cap():
    assert allocate_capped_targets([5, 2, 1, 0], [10, 45, 999, 999], 100) == [
        10,
        45,
        45,
        0,
    ]
    assert allocate_capped_targets([1, 2], [999, 999], 100) == [
        Fraction(100, 3),
        Fraction(200, 3),
    ]
    assert allocate_capped_targets([1, 1], [3, 4], 100) == [3, 4]


def test_every_source_meets_its_target_and_no_document_exceeds_three_epochs(mix):
    actual = mix.words_taken().collect()
    word_counts = Counter()
    for doc_id, text, _, source in ROWS:
        word_counts[doc_id, source] += len(words(text))
    assert {(row.doc_id, row.source): row.size for row in actual} == dict(word_counts)
    assert sum(row.taken for row in actual) == word_counts.total()
    for row in actual:
        epochs = row.target / max(row.source_size, 1)
        assert (
            np.floor(epochs) * row.size
            <= row.taken
            <= min(np.ceil(epochs), 3) * row.size
        )
        assert (
            abs(sum(r.taken for r in actual if r.source == row.source) - row.target)
            <= 1
        )
    targets = {row.source: row.target for row in actual}
    assert (targets["tiny"], targets["wordless"], targets["unweighted"]) == (24, 0, 0)
    assert targets["plain"] == 2 * targets["hot"] == 2 * targets[None]


def test_blocks_are_fixed_size_contiguous_and_ordered(spans):
    assert (spans.groupby("slot").n_words.cumsum() - spans.n_words).equals(spans.offset)
    blocks = spans.groupby(["slot", "source", "block"]).n_words.sum().reset_index()
    assert blocks.slot.is_unique
    for _, source_blocks in blocks.groupby("source"):
        assert source_blocks.block.tolist() == list(range(len(source_blocks)))
        assert (source_blocks.n_words[:-1] == 64).all()


def test_every_schedule_prefix_approximates_source_proportions(spans):
    schedule = spans.drop_duplicates("slot").source.to_numpy()
    for source in set(schedule):
        expected_counts = np.mean(schedule == source) * np.arange(1, len(schedule) + 1)
        assert np.abs(np.cumsum(schedule == source) - expected_counts).max() < 4


def test_spans_depend_on_seed_but_not_on_row_order_or_partitioning(spark, mix):
    def collect_spans(rows, **kwargs) -> Counter:
        other_mix = mix_sources(
            create_documents_df(spark, rows, 5), WEIGHTS, block_words=64, **kwargs
        )
        return Counter(other_mix.spans.collect())

    assert (
        collect_spans(ROWS[::-1])
        == Counter(mix.spans.collect())
        != collect_spans(ROWS, seed=1)
    )


def test_repeats_whole_documents_by_rounded_epoch_count(spark, mix):
    repeated = mix.repeat(create_documents_df(spark, ROWS)).collect()
    assert {row.size for row in repeated} == {"other"}
    counts = Counter(row.doc_id for row in repeated)
    assert (counts.pop(600), counts[None]) == (6, 3)
    for row in mix.words_taken().where("size > 0 AND doc_id <> 600").collect():
        assert abs(counts[row.doc_id] - row.taken / row.size) <= 0.5


def test_empty_input_returns_empty_mix(spark):
    assert (
        mix_sources(create_documents_df(spark, []), WEIGHTS).words_taken().collect()
        == []
    )


def test_source_mix_job_assigns_weights_in_name_order_without_python_udfs(spark):
    with plans.capture_plans(spark) as executed_plans:
        actual = (
            jobs.source_mix(spark, SAMPLE_DATA_DIR).toPandas().sort_values("doc_id")
        )
    assert actual["size"].tolist() == [
        len(words(row["text"])) for row in load_sample_documents()
    ]
    targets = actual.groupby("source").target.max().to_numpy()
    weights = np.resize([5, 2, 1], len(targets))
    assert targets == pytest.approx(weights / weights.sum() * actual["size"].sum())
    assert (
        plans.find_unscalable_operators(executed_plans)
        == plans.find_python_operators(executed_plans)
        == []
    )
