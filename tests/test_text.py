"""Tests for tokenization and request parsing against reference code, and for pluggable encoders."""

import itertools
import re
from datetime import UTC, datetime

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from segmentry.operators import concepts, encoders, requests, wordpieces
from segmentry.operators.wordpieces import UNKNOWN_INDEX, UNKNOWN_SCORE, WORD_START
from segmentry.plans.text import jobs
from segmentry.sources.tables import Tables
from tests import samples
from tests.compare import query, run_reference_query


def iter_segmentations(text: str, scores: dict[str, float]):
    if not text:
        yield []
    for size in range(1, len(text) + 1):
        if text[:size] in scores or size == 1:
            yield from (
                [text[:size], *rest] for rest in iter_segmentations(text[size:], scores)
            )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.dictionaries(
        st.text(f"{WORD_START}ab", min_size=1, max_size=3),
        st.sampled_from([-1, -2, -100, -250]),
    ),
    st.text("abc", min_size=1, max_size=7),
)
def test_tokenize_word_matches_exhaustive_search(scores, word):
    def ranking_key(tokens: list[str]) -> tuple:
        return sum(scores.get(token, UNKNOWN_SCORE) for token in tokens), [
            len(t) for t in tokens
        ]

    best = max(iter_segmentations(WORD_START + word, scores), key=ranking_key)
    expected = [
        list(scores).index(token) if token in scores else UNKNOWN_INDEX
        for token in best
    ]
    vocabulary = wordpieces.build_prefix_vocabulary(list(scores), list(scores.values()))
    assert wordpieces.tokenize_word(word, vocabulary) == expected


def test_large_batch_is_tokenized_in_bounded_chunks_without_splitting_texts():
    vocabulary = wordpieces.build_prefix_vocabulary(
        [f"{WORD_START}a", f"{WORD_START}b"], [-1, -1]
    )
    texts = pa.array([["a", "b"] * n for n in range(500)])
    chunks = list(wordpieces._tokenize_batches(iter([texts]), vocabulary))
    assert max(len(chunk.positions) for chunk in chunks) <= 2**15 + 1000
    assert [n for chunk in chunks for n in chunk.counts()] == list(range(0, 1000, 2))
    assert np.concatenate([chunk.positions for chunk in chunks]).tolist() == [
        0,
        1,
    ] * sum(range(500))


def parse_by_character(payload: str) -> list[tuple]:
    records, state = [], "between"
    for character in payload + "\n":
        if state == "quoted":
            state = "closed" if character == '"' else state
            records[-1] += character.strip('"')
        elif character in "\r\n":
            state = "between"
        elif character == "," or (state == "closed" and character != '"'):
            return [(None, "malformed", None)]
        elif state == "between":
            state = "quoted" if character == '"' else "bare"
            records.append(character.strip('"'))
        else:
            state = "quoted" if state == "closed" else state
            records[-1] += character
    if state == "quoted":
        return [(None, "malformed", None)]
    return [(record_no, "ok", text) for record_no, text in enumerate(records)] or [
        (None, "empty", None)
    ]


def create_requests_df(spark, payloads: list[str]):
    table = pa.table({"request_id": range(len(payloads)), "payload": payloads})
    return spark.createDataFrame(table).withColumn("content_type", F.lit("text/csv"))


def test_read_records_matches_reference_parser(spark):
    alphabet = 'a ",\r\n'
    payloads = [
        "".join(p)
        for size in range(6)
        for p in itertools.product(alphabet, repeat=size)
    ]
    payloads += ['"' + 'a""' * 200_000 + '"', "a\n" * 5_000, '"' + "a,\n" * 200_000]
    actual = requests.read_records(create_requests_df(spark, payloads)).toArrow()
    expected = [
        (n, *row) for n, text in enumerate(payloads) for row in parse_by_character(text)
    ]
    assert list(zip(*actual.to_pydict().values())) == expected


def test_encoder_does_not_truncate_long_text(spark, odd_dir):
    encoder = wordpieces.PieceEncoder(Tables(spark, odd_dir)["encoder_pieces"])
    texts = pa.table({"summary": ["up down " * 100_000 + "ab", "ab"]})
    long_row, short_row = (
        encoder.encode(spark.createDataFrame(texts)).drop("summary").collect()
    )
    assert long_row.n_tokens == 200_000 + short_row.n_tokens
    assert long_row.embedding == pytest.approx(short_row.embedding)


def test_responses_are_written_as_json_partitioned_by_status(spark, odd_dir, tmp_path):
    jobs.request_embeddings(spark, odd_dir, str(tmp_path))
    json_source = (
        f"read_json('{tmp_path}/request_answers/*/*.json', union_by_name = true)"
    )
    actual = query(
        odd_dir, f"SELECT request_id, status FROM {json_source} ORDER BY ALL"
    )
    expected = run_reference_query(odd_dir, "request_records").select(
        ["request_id", "status"]
    )
    assert actual.to_pylist() == expected.sort_by("request_id").to_pylist()


@pytest.mark.parametrize("tables", ["odd", "given"])
@pytest.mark.parametrize("job", ["document_embeddings"])
def test_fitted_embeddings_distinguish_near_duplicates_from_other_texts(run):
    texts = query(run.folder, "SELECT text FROM documents ORDER BY doc_id")[
        "text"
    ].to_pylist()
    word_sets = [set(re.findall(r"[^ \t\r\n]+", text or "")) for text in texts]
    rows = run.rows.sort_by("doc_id")
    assert rows["has_text"].to_pylist() == [bool(words) for words in word_sets]
    assert rows["embedding"].is_valid().to_pylist() == rows["has_text"].to_pylist()
    word_sets = [words for words in word_sets if words]
    vectors = np.array(rows["embedding"].drop_null().to_pylist())
    assert vectors.shape[1] == 512
    assert np.linalg.norm(vectors, axis=1) == pytest.approx(1, abs=1e-4)
    similarities = vectors @ vectors.T
    assert np.median(similarities[np.triu_indices(len(vectors), 1)]) < 0.7
    near_duplicate_similarities = [
        similarities[i, j]
        for (i, a), (j, b) in itertools.combinations(enumerate(word_sets), 2)
        if 0.9 <= len(a) / len(b) <= 1 / 0.9 and len(a & b) >= 0.9 * len(a | b)
    ]
    assert np.mean(np.array(near_duplicate_similarities) >= 0.9) >= 0.9


def test_document_embeddings_accepts_custom_encoder(spark, odd_dir):
    embeddings_df = jobs.document_embeddings(
        spark, odd_dir, lambda _, text: F.array(F.length(text))
    )
    rows = embeddings_df.join(Tables(spark, odd_dir)["documents"], "doc_id").collect()
    assert all(
        row.embedding == ([len(row.text)] if row.has_text else None) for row in rows
    )


def test_pretrained_model_receives_full_deduplicated_non_blank_texts(spark, odd_dir):
    def stub_model(texts: list[str]) -> np.ndarray:
        assert len(set(texts)) == len(texts) and all(text.strip() for text in texts)
        return np.array([[len(text), text.count("a")] for text in texts])

    plots_df = Tables(spark, odd_dir)["title_plots"]
    for row in encoders.embed(
        plots_df, "summary", encoders.make_pretrained_encoder(lambda: stub_model)
    ).collect():
        text = row.summary or ""
        assert row.embedding == ([len(text), text.count("a")] if text.strip() else None)


def test_translation_skips_english_and_blank_records(spark, odd_dir):
    # The stub only prefixes each text with the requested language pair.
    def stub_translator(texts: list[str], source: str | None, target: str) -> list[str]:
        assert len(set(texts)) == len(texts)
        return [f"{source}>{target}:{text}" for text in texts]

    rows = jobs.request_translation(spark, odd_dir, lambda: stub_translator).collect()
    assert len(rows) == run_reference_query(odd_dir, "request_embeddings").num_rows
    for _, _, language, text, translation in rows:
        assert translation == (
            f"{language}>en:{text}" if text.strip() and language != "en" else text
        )


def test_answers_are_assigned_to_concepts_by_translated_text(spark, tmp_path):
    sent_at = datetime(2024, 3, 1, tzinfo=UTC)
    tables = samples.make_empty_tables() | {
        "concept_pitches": [(1, "up"), (2, "down")],
        "text_requests": [
            (1, sent_at, sent_at, "text/csv", "en", "up"),
            (2, sent_at, sent_at, "text/csv", "de", "up"),
        ],
    }

    # The stub translates every non-English text to "down".
    def stub_translator(texts: list[str], source: str | None, target: str) -> list[str]:
        return ["down"] * len(texts)

    actual_df = jobs.answer_concept_sorting(
        spark, samples.write(tmp_path, tables), lambda: stub_translator
    )
    assert sorted(actual_df.collect()) == [(1, 0, 1, 1.0), (2, 0, 2, 1.0)]


def test_theme_examples_are_deduplicated_and_ranked_by_distance(spark):
    rows = [(0, "far", 0.9), (0, "b", 0.2), (0, "a", 0.2), (0, "a", 0.2), (1, "c", 0.0)]
    texts_df = spark.createDataFrame(
        [*rows, (None, "", None)], ["cluster_no", "summary", "distance"]
    )
    assert sorted(concepts.get_theme_examples(texts_df, 2).collect()) == [
        (0, 4, 1, "a", 2, 0.2),
        (0, 4, 2, "b", 1, 0.2),
        (1, 1, 1, "c", 1, 0.0),
    ]


@pytest.mark.parametrize("tables", ["odd", "given"])
@pytest.mark.parametrize("job", ["open_ended_theme_examples"])
def test_theme_sizes_sum_to_embedded_answer_count(run):
    sizes = [row["n_records"] for row in run.rows.to_pylist() if row["rank"] == 1]
    assert len(sizes) == 12
    assert (
        sum(sizes)
        == run_reference_query(run.folder, "request_embeddings").drop_null().num_rows
    )
