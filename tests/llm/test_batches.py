"""Tests for the helpers shared by all corpus operators."""

from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from segmentry.llm import staging
from segmentry.llm.batches import split_batches, distinct, pack_binary, unpack_binary
from segmentry.llm.words import hash_words
from tests.llm.corpus import EDGE_CASE_TEXTS, words

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aAb\x00É \n\x0c ", max_size=60), max_size=8
)
HYPOTHESIS_SETTINGS = settings(max_examples=150, deadline=None, database=None)


@HYPOTHESIS_SETTINGS
@given(TEXTS_STRATEGY)
def test_word_hashes_match_only_for_equal_words(texts):
    texts = [*texts, *EDGE_CASE_TEXTS[:-1], "abcdefgh12345678 12345678abcdefgh"]
    hashes, lengths = hash_words(pa.array(["skipped", *texts])[1:])
    expected = [word for text in texts for word in words(text)]
    assert lengths.tolist() == [len(words(text)) for text in texts]
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


@HYPOTHESIS_SETTINGS
@given(TEXTS_STRATEGY, st.integers(1, 200), st.integers(1, 5))
def test_split_batches_preserves_rows_and_exceeds_limit_by_at_most_one_row(
    texts, max_bytes, n_rows
):
    batches = pa.table({"text": pa.array(texts, pa.string())}).to_batches(n_rows)
    chunks = [
        chunk["text"].to_pylist()
        for chunk in split_batches(batches, "text", max_bytes, 1)
    ]
    assert sum(chunks, []) == texts
    assert all(
        sum(len((t or "").encode()) + 1 for t in chunk[:-1]) < max_bytes
        for chunk in chunks
    )


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.integers(0, 9)
        | st.integers(2**64 - 9, 2**64 - 1)
        | st.integers(0, 2**64 - 1)
    )
)
def test_hashes_that_differ_only_in_their_low_bits_stay_distinct(values):
    keys = np.array(values, np.uint64)
    unique_indices, inverse_indices = distinct(keys)
    assert keys[unique_indices].tolist() == sorted(set(values))
    assert keys[unique_indices][inverse_indices].tolist() == values


def test_unpack_binary_handles_sliced_arrays():
    values, lengths = unpack_binary(
        pack_binary(np.arange(6, dtype="<u2"), np.array([1, 0, 3, 2]))[1:3], "<u2"
    )
    assert (values.tolist(), lengths.tolist()) == ([1, 2, 3], [0, 3])


def test_exclusive_prefix_sum_accumulates_across_ranges(spark):
    df = spark.range(200).selectExpr("id", "id % 2 AS parity", "id div 30 AS range")
    result = staging.with_exclusive_prefix_sum(
        df, "total", F.col("id"), ["parity"], ["range", "id"]
    )
    assert dict(result.select("id", "total").collect()) == {
        n: sum(range(n % 2, n, 2)) for n in range(200)
    }


def test_overlapping_shuffle_cleanup_contexts_restore_session_config(spark):
    def get_cleanup_setting() -> str:
        return spark.conf.get(staging._SHUFFLE_CLEANUP)

    with ExitStack() as first, ExitStack() as second:
        first.enter_context(staging._shuffle_cleanup_enabled(spark))
        second.enter_context(staging._shuffle_cleanup_enabled(spark))
        first.close()
        setting_after_first_exit = get_cleanup_setting()
    assert (setting_after_first_exit, get_cleanup_setting()) == ("true", "false")


def test_use_small_batches_limits_arrow_batch_size_without_losing_rows(spark):
    def count_batch_rows(batches):
        return (pa.record_batch({"n_rows": [len(batch)]}) for batch in batches)

    session = spark.newSession()
    staging.use_small_batches(session)
    texts = session.range(0, 400, 1, 1).selectExpr(
        "repeat(string(id % 10), 50000) AS text"
    )
    batch_sizes = [
        50_000 * row.n_rows
        for row in texts.mapInArrow(count_batch_rows, "n_rows long").collect()
    ]
    assert (
        sum(batch_sizes) == 400 * 50_000
        and max(batch_sizes) <= staging.BATCH_BYTES + 50_000
    )


def test_use_small_batches_preserves_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(staging._BATCH_LIMIT, "32m")
    staging.use_small_batches(session)
    assert session.conf.get(staging._BATCH_LIMIT) == "32m"


def test_ids_are_broadcast_only_within_threshold(spark, monkeypatch, capsys):
    monkeypatch.setattr(staging, "MAX_BROADCAST_IDS", 5)
    for n_ids, expected_join in ((5, "BroadcastHashJoin"), (6, "SortMergeJoin")):
        spark.range(99).join(
            staging.broadcast_ids_if_small(spark.range(n_ids)), "id", "semi"
        ).explain()
        assert expected_join in capsys.readouterr().out
