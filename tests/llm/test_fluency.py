"""Tests that compare the sharded backoff automaton with the smoothing formula applied per token."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from segmentry.llm import fluency, jobs
from segmentry.llm.automaton import BackoffAutomaton, NGrams
from segmentry.llm.batches import distinct
from segmentry.llm.corpus_counts import FAN_OUT
from segmentry.llm.fluency import score_texts
from tests.llm.corpus import (
    SAMPLE_DATA_DIR,
    EDGE_CASE_TEXTS,
    create_documents_df,
    load_sample_documents,
    generate_text,
    words,
)

END = " "


def compute_reference_scores(
    texts: list[str | None], training_mask: list[bool], order: int
) -> list[tuple]:
    def extract_ngrams(text: str | None) -> list[tuple]:
        tokens = [END, *words(text), END]
        return [
            tuple(tokens[max(0, end - order) : end])
            for end in range(2, len(tokens) + 1)
        ]

    training_ngrams = [
        ngram
        for text, is_training in zip(texts, training_mask)
        if is_training
        for ngram in extract_ngrams(text)
    ]
    counts = Counter(
        ngram[start:] for ngram in training_ngrams for start in range(len(ngram))
    )
    vocab_size = sum(len(ngram) == 1 for ngram in counts)

    def compute_probability(ngram: tuple) -> float:
        if len(ngram) == 1:
            return (counts[ngram] + 1) / (len(training_ngrams) + vocab_size + 1)
        if not (context_count := counts[ngram[:-1]]):
            return compute_probability(ngram[1:])
        prior_mass = 16 * math.sqrt(context_count)
        return (counts[ngram] + prior_mass * compute_probability(ngram[1:])) / (
            context_count + prior_mass
        )

    return [
        (
            len(doc_ngrams),
            sum(counts[ngram[-1:]] > 0 for ngram in doc_ngrams),
            len(training_ngrams),
            pytest.approx(
                sum(
                    math.log10(compute_probability(ngram[-1:])) for ngram in doc_ngrams
                ),
                rel=1e-9,
            ),
            pytest.approx(
                sum(math.log10(compute_probability(ngram)) for ngram in doc_ngrams),
                rel=1e-9,
            ),
        )
        for doc_ngrams in map(extract_ngrams, texts)
    ]


@pytest.mark.parametrize(
    "order, fan_out", [(1, FAN_OUT), (3, FAN_OUT), (4, FAN_OUT), (3, 4)]
)
def test_sharded_scores_match_reference_model(spark, order, fan_out):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:-1],
        *(generate_text(n, n, 40) for n in range(90)),
        "hot " * 900,
    ]
    docs = create_documents_df(spark, list(enumerate(texts)))
    is_training = F.col("doc_id") % 3 > 0
    sharding_options = {"block_bytes": 3000, "keys_per_shard": 2000, "fan_out": fan_out}
    result = score_texts(docs, is_training, order, **sharding_options).collect()
    expected = compute_reference_scores(
        texts, [n % 3 > 0 for n in range(len(texts))], order
    )
    assert [row[2:] for row in sorted(result)] == expected


def test_duplicates_are_counted_and_null_condition_rows_are_scored_without_training(
    spark,
):
    docs = create_documents_df(spark, [(1, "a b"), (1, "a b"), (None, "a c")])
    result = score_texts(docs, F.col("doc_id") > 0).orderBy("doc_id").collect()
    assert [row[:2] for row in result] == [(None, False), (1, True), (1, True)]
    expected = compute_reference_scores(["a c", "a b", "a b"], [False, True, True], 3)
    assert [row[2:] for row in result] == expected


def test_empty_training_set_scores_zero_and_empty_input_returns_no_rows(spark):
    untrained = score_texts(create_documents_df(spark, [(1, "a b")]), F.lit(False))
    assert untrained.collect() == [(1, False, 3, 0, 0, 0.0, 0.0)]
    assert score_texts(create_documents_df(spark, []), F.lit(True)).collect() == []


def test_words_are_counted_without_sorting_every_token(monkeypatch):
    sort_sizes = []
    monkeypatch.setattr(
        fluency, "distinct", lambda keys: sort_sizes.append(len(keys)) or distinct(keys)
    )
    docs = {"doc_id": [1, 2], "text": ["a b a " * 500, "a c"], "trains": [True, False]}
    _, counts = fluency._count_block_ngrams(
        1, fluency._build_block(pa.record_batch(docs))
    )
    assert sorted(counts) == [0, 1, 500, 1000] and sort_sizes == [4]


def test_long_text_preserves_context_across_chunks(spark):
    texts = [
        " ".join(map(str, np.random.default_rng(0).integers(30, size=70_000))),
        "1 2 x",
    ]
    result = score_texts(
        create_documents_df(spark, list(enumerate(texts))), F.col("doc_id") == 0
    ).collect()
    assert [row[2:] for row in sorted(result)] == compute_reference_scores(
        texts, [True, False], 3
    )


def test_transition_probabilities_sum_to_one_for_each_state():
    """The training text is ``1 2 1``, with 0 as the end token; word 3 is out of vocabulary."""
    counts = np.array([1, 2, 1, 0])
    last_words = np.array([1, 2, 1, 0])
    bigrams = NGrams(np.ones(4), last_words, np.array([0, 1, 2, 1]), last_words)
    automaton = BackoffAutomaton(
        counts, (counts + 1) / 8, [bigrams], order=2, end=0, prior=2.0
    )
    for state in range(4):
        next_states, log_probs = automaton.step(np.full(4, state), np.arange(4))
        assert next_states.tolist() == [1, 2, 3, 0] and np.sum(
            10**log_probs
        ) == pytest.approx(1)


def test_backoff_scores_job_beats_unigram_baseline_on_held_out_texts(spark):
    result = (
        jobs.backoff_scores(spark, SAMPLE_DATA_DIR).toPandas().sort_values("doc_id")
    )
    assert result.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % 7 == 2 for n in result.doc_id
    ]
    assert result.n_tokens.tolist() == [
        len(words(row["text"])) + 1 for row in load_sample_documents()
    ]
    assert set(result.train_tokens) == {result.n_tokens[~result.held_out].sum()}
    assert (result.score > result.base_score)[result.held_out].mean() > 0.9
