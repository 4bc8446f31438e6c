"""Vectorized tokenization of text batches into 64-bit word hashes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from segmentry.llm.batches import lengths_to_offsets, concat_ranges, unpack_binary

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SPACE = ord(" ")
_BYTES = [bytes([value]) for value in range(256)]

# Byte translation tables that lowercase ASCII letters and replace word delimiters with spaces.
SPLIT_AT_SPACE = b"".join(b" " if byte.isspace() else byte.lower() for byte in _BYTES)
SPLIT_AT_PUNCTUATION = b"".join(
    byte.lower() if byte.isalnum() or not byte.isascii() else b" " for byte in _BYTES
)

# SplitMix64 constants.
_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit values with full avalanche."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def extend(prefix_hashes: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Combine each prefix hash with the next item to hash the extended sequence."""
    return mix64(prefix_hashes * _GAMMA + items)


def hash_spans(data: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash each non-empty span by summing its 8-byte chunk hashes, seeded by remaining length."""
    uint64_view = np.ndarray(len(data), "<u8", data + bytes(8), strides=1)

    def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return extend(
            remaining.view(np.uint64),
            uint64_view[offsets] & _BYTE_MASKS[np.minimum(remaining, 8)],
        )

    hashes = hash_chunks(starts, sizes)
    long_spans = np.flatnonzero(sizes > 8)
    n_extra_chunks = (sizes[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, n_extra_chunks)
    chunk_offsets = 8 * concat_ranges(1, n_extra_chunks)
    chunk_hashes = hash_chunks(
        starts[span_idx] + chunk_offsets, sizes[span_idx] - chunk_offsets
    )
    hashes[long_spans] += np.add.reduceat(
        chunk_hashes, lengths_to_offsets(n_extra_chunks)[:-1]
    )
    return hashes


def hash_words(
    texts: pa.Array, translation_table: bytes = SPLIT_AT_SPACE
) -> tuple[np.ndarray, np.ndarray]:
    """Return all word hashes in order and the word count of each text (0 for nulls)."""
    padded = pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", " ")
    raw, n_bytes = unpack_binary(padded, np.uint8)
    data = b" " + raw.tobytes().translate(translation_table)
    boundaries = np.flatnonzero(np.diff(np.frombuffer(data, np.uint8) != _SPACE)) + 1
    starts, ends = boundaries[::2], boundaries[1::2]
    n_words = np.diff(np.searchsorted(starts, lengths_to_offsets(n_bytes) + 1))
    return hash_spans(data, starts, ends - starts), n_words
