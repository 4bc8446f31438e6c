"""Tests for sequence packing against textbook Karmarkar-Karp and reference token IDs."""

import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from segmentry.llm import jobs, packing
from segmentry.llm.tokens import Encoder, resolve_tokenizer_path
from tests.llm.corpus import (
    SAMPLE_DATA_DIR,
    EDGE_CASE_TEXTS,
    create_documents_df,
    load_sample_documents,
    get_reference_token_ids,
    generate_text,
)

BYTE_BPE_TOKENIZER = "byte_bpe_50k.json"
HYPOTHESIS_SETTINGS = settings(max_examples=100, deadline=None, database=None)


@pytest.fixture(scope="module")
def encoder(spark):
    return Encoder(spark, resolve_tokenizer_path(BYTE_BPE_TOKENIZER), 1)


@HYPOTHESIS_SETTINGS
@given(st.integers(0, 999), st.integers(1, 40), st.integers(2, 9))
def test_differencing_matches_reference_karmarkar_karp(seed, n_items, n_bins):
    sizes = np.random.default_rng(seed).integers(1, 10**12, n_items).tolist()
    tuples = [np.array([0] * (n_bins - 1) + [size]) for size in sizes]
    while len(tuples) > 1:
        *tuples, second, first = sorted(tuples, key=np.ptp)
        tuples.append(np.sort(first + second[::-1]))
    bins = packing.partition_by_differencing(sizes, n_bins)
    loads = sorted(sum(sizes[item] for item in bin_items) for bin_items in bins)
    assert loads == [load for load in tuples[0] if load]


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(1, 50), max_size=60))
def test_bin_pack_assigns_each_item_once_within_capacity(sizes):
    sizes = np.array(sizes, int)
    bins = packing.bin_pack(sizes, 50)
    assert sorted(item for bin_items in bins for item in bin_items) == list(
        range(len(sizes))
    )
    assert all(0 < sizes[bin_items].sum() <= 50 for bin_items in bins)


def test_bin_pack_adds_bins_when_lower_bound_is_infeasible():
    assert len(packing.bin_pack(np.array([6, 6, 6]), 10)) == 3


def test_edge_case_rows_are_split_into_segments_and_packed_once(spark, encoder):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        *[(77, generate_text(100, 7))] * 300,
    ]
    segments_df = packing.pack_documents(
        create_documents_df(spark, rows), encoder, capacity=256, pieces_per_pool=50
    )
    expected = Counter(
        (doc_id, start, len(ids), ids[start : start + 256].tobytes())
        for (doc_id, _), ids in zip(
            rows,
            get_reference_token_ids(BYTE_BPE_TOKENIZER, [text for _, text in rows]),
        )
        for start in range(0, len(ids), 256)
    )
    actual = segments_df.collect()
    assert (
        Counter((row.doc_id, row.start, row.doc_tokens, row.ids) for row in actual)
        == expected
    )
    assert (
        len(
            {
                row.sequence_id >> 32
                for row in actual
                if row.doc_id == 77 and not row.start
            }
        )
        > 4
    )
    padded = {
        row.sequence_id: row
        for row in packing.assemble_sequences(segments_df, 256, pad_id=9).collect()
    }
    assert all(
        padded[row.sequence_id].ids[4 * row.offset :].startswith(row.ids)
        for row in actual
    )
    for row in padded.values():
        assert np.frombuffer(row.ids, "<u4")[row.n_tokens :].tolist() == [9] * (
            256 - row.n_tokens
        )


def test_packing_is_independent_of_row_order_and_partitioning(spark, encoder):
    rows = [(n, generate_text(n % 7 * 30, n % 20)) for n in range(200)]
    first, second = (
        sorted(packing.pack_documents(docs_df, encoder, 256, 40).collect())
        for docs_df in (
            create_documents_df(spark, rows, 1),
            create_documents_df(spark, rows[::-1], 4),
        )
    )
    assert first == second


def test_packing_is_deterministic_when_task_retry_reorders_duplicate_ids(
    spark, encoder, monkeypatch
):
    monkeypatch.setattr(packing, "CHUNK_BYTES", 4000)
    docs_df = create_documents_df(
        spark,
        [(n % 3 or None, generate_text(n % 7 * 30, n % 4), str(n)) for n in range(300)],
        1,
    )
    first, second = (
        Counter(
            packing.pack_documents(
                docs_df.sortWithinPartitions(sort_key), encoder, 256, 40
            ).collect()
        )
        for sort_key in ("text", "lang")
    )
    assert first == second


def test_empty_input_returns_no_segments(spark, encoder):
    assert (
        packing.pack_documents(create_documents_df(spark, []), encoder).collect() == []
    )


def test_packed_sequences_job_packs_all_tokens_with_little_padding(spark):
    actual = (
        jobs.packed_sequences(spark, SAMPLE_DATA_DIR)
        .toPandas()
        .sort_values(["sequence_id", "offset"])
    )
    documents = load_sample_documents()
    encoded = get_reference_token_ids(
        BYTE_BPE_TOKENIZER, [row["text"] for row in documents]
    )
    tokens_by_doc = {
        row["doc_id"]: token_ids for row, token_ids in zip(documents, encoded)
    }
    assert actual.length.sum() == sum(map(len, encoded))
    for segment in actual.itertuples():
        assert segment.ids_crc32 == zlib.crc32(
            tokens_by_doc[segment.doc_id][segment.start :][: segment.length]
        )
    end_offsets = actual.groupby("sequence_id").length.cumsum()
    assert (end_offsets - actual.length).equals(
        actual.offset
    ) and end_offsets.max() <= 2048
    assert actual.length.sum() > 0.975 * 2048 * actual.sequence_id.nunique()
