"""Helpers for converting between Arrow batches and flat numpy arrays within a task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MB = 1024**2


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int, row_bytes: int = 64
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows by size, ending each batch with the row that brings ``column`` to ``max_bytes``.

    Each row adds a fixed overhead of ``row_bytes``, which also bounds the row count per batch.
    """
    buffered, remaining_bytes = [], max_bytes
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy() + row_bytes
        )
        start = 0
        while start < len(batch):
            stop = min(
                len(batch),
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes)),
            )
            buffered.append(batch.slice(start, stop - start))
            remaining_bytes -= offsets[stop] - offsets[start]
            start = stop
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffered)
                buffered, remaining_bytes = [], max_bytes
    if buffered:
        yield pa.concat_batches(buffered)


def iter_single_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield single-row batches, for tables that store an entire block or shard in each row."""
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct 64-bit hash, in ascending hash order, and the inverse indices.

    Sorting values is several times faster than argsort, so each index is packed into the low bits
    of its hash. A fallback sort fixes the order of the rare hashes that differ only in those bits.
    """
    index_mask = np.uint64(2 ** len(keys).bit_length() - 1)
    packed = keys & ~index_mask
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    order = packed.view(np.int64)
    keys = keys.take(order)
    if (keys[1:] < keys[:-1]).any():
        full_key_order = np.argsort(keys, kind="stable")
        order = order[full_key_order]
        keys = keys[full_key_order]
    is_first = np.ones(len(keys), bool)
    np.not_equal(keys[1:], keys[:-1], out=is_first[1:])
    inverse = np.empty(len(keys), np.int32)
    inverse[order] = np.cumsum(is_first, dtype=np.int32) - 1
    return order.compress(is_first), inverse


def pack_binary(
    values: np.ndarray, lengths: np.ndarray | None = None
) -> pa.BinaryArray:
    """Pack ``values`` into one binary value per run, or a single one if ``lengths`` is omitted."""
    values = np.ascontiguousarray(values)
    offsets = lengths_to_offsets([len(values)] if lengths is None else lengths)
    byte_offsets = pa.array(offsets * values[:1].nbytes, pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(values.reshape(-1).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_binary(
    packed: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack non-null binary or string rows into a flat array and per-row element counts."""
    packed = packed.combine_chunks() if isinstance(packed, pa.ChunkedArray) else packed
    packed = packed.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = packed.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        packed.offset : packed.offset + len(packed) + 1
    ]
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, np.diff(offsets) // values.itemsize


def unpack_values(packed: pa.Array | pa.ChunkedArray, dtype) -> np.ndarray:
    """Unpack all binary rows into a single flat array, in row order."""
    return unpack_binary(packed, dtype)[0]
