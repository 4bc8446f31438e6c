"""Tests for cached per-word tokenization against the reference tokenizer, and Huffman round trips."""

import heapq
import itertools
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from segmentry.llm import jobs, tokens
from segmentry.llm.huffman import CanonicalHuffmanCode, code_lengths
from segmentry.llm.token_files import read_tokens, write_tokens
from segmentry.llm.tokens import Encoder, resolve_tokenizer_path
from tests.llm.corpus import (
    SAMPLE_DATA_DIR,
    EDGE_CASE_TEXTS,
    create_documents_df,
    load_sample_documents,
    get_reference_token_ids,
    generate_text,
)

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"
HYPOTHESIS_SETTINGS = settings(max_examples=100, deadline=None, database=None)


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL])
@pytest.mark.parametrize("limits", [{}, {"_CACHE_SLOTS": 500, "_CACHE_BYTES": 2000}])
def test_cached_word_encoding_matches_full_text_tokenization(
    spark, monkeypatch, name, limits
):
    for limit, value in limits.items():
        monkeypatch.setattr(tokens, limit, value)
    fragments = [*"ab Z.,'s\n\t\r9é日ÀàİΣ#\x1c\x85\xa0  　  ́", "  ", "'ll", " the"]
    rng = np.random.default_rng(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choice(fragments, rng.integers(25))) for _ in range(6000)),
    ]
    encoder = Encoder(spark, resolve_tokenizer_path(name), 1)
    assert encoder._word_by_word
    for batch in (texts, texts[::-1], [" only new plain wörds"], [None]):
        ids, lengths = encoder.encode(pa.array(batch, pa.string()))
        expected = get_reference_token_ids(name, batch)
        assert lengths.tolist() == list(map(len, expected))
        assert np.array_equal(ids, np.concatenate(expected))


def test_falls_back_to_full_text_when_tokens_span_words(spark, tmp_path):
    model = tokenizers.models.WordLevel({"?": 0, "two words": 70_000}, "?")
    tokenizers.Tokenizer(model).save(str(tmp_path / "phrases.json"))
    ids, _ = Encoder(spark, str(tmp_path / "phrases.json"), 1).encode(
        pa.array(["two words"])
    )
    assert ids.tolist() == [70_000, 1]


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(1, 200), min_size=2, max_size=6), st.integers(3, 4))
def test_length_limited_codes_are_optimal(counts, max_bits):
    candidates = itertools.product(range(1, max_bits + 1), repeat=len(counts))
    min_cost = min(
        np.dot(counts, candidate)
        for candidate in candidates
        if sum(2.0**-n for n in candidate) <= 1
    )
    lengths = code_lengths(np.array([0, *counts]), max_bits)
    assert (
        lengths[0] == 0
        and lengths.max() <= max_bits
        and np.dot(counts, lengths[1:]) == min_cost
    )


def test_loose_length_limit_matches_huffman_cost_and_tight_limit_exceeds_it():
    counts = 1 + 10**6 // np.arange(1, 500) ** 2
    heap, huffman_bits = sorted(counts), 0
    while len(heap) > 1:
        merged = heapq.heappop(heap) + heapq.heappop(heap)
        huffman_bits += merged
        heapq.heappush(heap, merged)
    assert (
        counts @ code_lengths(counts, 24)
        == huffman_bits
        < counts @ code_lengths(counts, 10)
    )
    assert np.sum(0.5 ** code_lengths(counts, 10)) == 1
    with pytest.raises(ValueError, match="cannot code"):
        code_lengths(counts, 8)


def test_codes_are_canonical():
    code = CanonicalHuffmanCode(np.array([3, 1, 0, 3, 2], np.uint8), block_size=2)
    data, n_bytes, checkpoints, _ = code.encode(np.array([0, 1, 3, 4]), np.array([4]))
    assert data[: n_bytes[0]].tolist() == [0b110_0_111_1, 0b0_0000000]
    assert checkpoints.tolist() == [0, 4]


@HYPOTHESIS_SETTINGS
@given(
    st.lists(st.integers(1, 70), min_size=1, max_size=5),
    st.integers(1, 26),
    st.integers(1, 9),
)
def test_documents_and_single_blocks_round_trip(sizes, vocab_size, block_size):
    sizes = np.array(sizes)
    symbols = np.random.default_rng(vocab_size).integers(vocab_size, size=sizes.sum())
    code = CanonicalHuffmanCode(
        code_lengths(2 ** np.arange(vocab_size), 18), block_size
    )
    data, n_bytes, checkpoints, n_blocks = code.encode(symbols, sizes)
    assert np.array_equal(code.decode(data, n_bytes, checkpoints, sizes), symbols)
    last_block = n_blocks[0] - 1
    decoded_block = code.decode(
        data,
        n_bytes[:1],
        checkpoints[[last_block]],
        sizes[:1] - last_block * block_size,
    )
    assert np.array_equal(decoded_block, symbols[last_block * block_size : sizes[0]])


def test_edge_case_rows_round_trip_across_files_in_doc_id_order(spark, tmp_path):
    rows = [(None, "no id"), (-7, "twice"), (-7, "twice"), *enumerate(EDGE_CASE_TEXTS)]
    rows += [(2**40 + 3 * n, generate_text(n, n)) for n in range(300)]
    encoder = Encoder(spark, resolve_tokenizer_path(WORD_LEVEL), 1)
    output_dir = str(tmp_path)
    write_tokens(
        create_documents_df(spark, rows[::-1]),
        encoder,
        output_dir,
        tokens_per_file=20_000,
    )
    expected = get_reference_token_ids(WORD_LEVEL, [text for _, text in rows])
    starts = np.cumsum([0, *map(len, expected)])
    assert read_tokens(spark, output_dir).orderBy("start").collect() == [
        (doc_id, start, ids.tobytes())
        for (doc_id, _), start, ids in zip(rows, starts, expected)
    ]
    part_tables = [
        pq.read_table(path) for path in sorted(tmp_path.glob("documents/part-*"))
    ]
    assert (
        len(part_tables) > 4
        and pa.concat_tables(part_tables)["start"].to_pylist() == starts[:-1].tolist()
    )
    filtered_df = read_tokens(spark, output_dir, "doc_id = 3")
    assert filtered_df.collect() == [(3, starts[6], expected[6].tobytes())]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_or_eos_only_corpus_round_trips(spark, tmp_path, rows):
    write_tokens(
        create_documents_df(spark, rows),
        Encoder(spark, resolve_tokenizer_path(WORD_LEVEL), 1),
        str(tmp_path),
    )
    assert read_tokens(spark, str(tmp_path)).collect() == [(1, 0, b"\1\0\0\0")] * len(
        rows
    )


def test_huffman_tokens_job_matches_reference_tokenizer(spark):
    expected = get_reference_token_ids(
        WORD_LEVEL, [row["text"] for row in load_sample_documents()]
    )
    starts = np.cumsum([0, *map(len, expected)])
    assert [
        row[1:] for row in sorted(jobs.huffman_tokens(spark, SAMPLE_DATA_DIR).collect())
    ] == [(start, len(ids), zlib.crc32(ids)) for start, ids in zip(starts, expected)]
