"""Pack documents into training sequences using Karmarkar-Karp multiway differencing.

A document is split only if it exceeds the sequence length. The chunks are hash-partitioned into
pools of a few thousand, and each pool is packed independently, so token ids are shuffled once and
no task holds more than one pool at a time.

Edge cases: null or empty text yields one chunk containing the EOS token. A very long text yields
many chunks across many pools. Every row is packed, even if its id is null or duplicated, as happens
after mixing. Chunks of equal length are processed in id order. Other columns are ignored, and empty
input produces no chunks.
"""

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentry.llm.batches import (
    lengths_to_offsets,
    split_batches,
    pack_binary,
    concat_ranges,
    unpack_binary,
)
from segmentry.llm.tokens import CHUNK_BYTES, ID_TYPE, Encoder

_CHUNK_FIELDS = "doc_id long, start long, length long, doc_tokens long"
_BYTES_PER_TOKEN = 4


def partition_by_differencing(sizes: list[int], n_bins: int) -> list[list[int]]:
    """Partition the indices of ``sizes`` into ``n_bins`` bins with near-equal sums.

    Each item starts as its own partial partition. The two with the largest gap between their
    heaviest and lightest bins are merged, pairing the heaviest of one with the lightest of the
    other, until one remains. A partition stores only its non-empty bins, as a heap.
    """
    partials = [
        (-size, item, size, [(size, [item])]) for item, size in enumerate(sizes)
    ]
    heapq.heapify(partials)
    while len(partials) > 1:
        _, partial_id, max_load, bins = heapq.heappop(partials)
        _, _, other_max_load, other_bins = heapq.heappop(partials)
        if len(bins) < len(other_bins):
            bins, other_bins = other_bins, bins
        other_bins.sort()
        n_overlap = max(0, len(bins) + len(other_bins) - n_bins)
        lightest = [heapq.heappop(bins) for _ in range(n_overlap)]
        pairs = zip(lightest, reversed(other_bins[:n_overlap]))
        merged = [
            (load_a + load_b, items_a + items_b)
            for (load_a, items_a), (load_b, items_b) in pairs
        ]
        for entry in merged + other_bins[n_overlap:]:
            heapq.heappush(bins, entry)
        max_load = max(max_load, other_max_load, *(load for load, _ in merged))
        gap = max_load - (bins[0][0] if len(bins) == n_bins else 0)
        heapq.heappush(partials, (-gap, partial_id, max_load, bins))
    return [items for *_, bins in partials for _, items in bins]


def bin_pack(sizes: np.ndarray, capacity: int) -> list[np.ndarray]:
    """Group the indices of ``sizes`` into bins whose sizes sum to at most ``capacity``.

    Differencing starts with the fewest bins that could hold all items. Items in bins that exceed
    the capacity are partitioned again into more bins, until every bin fits.
    """
    bins, items = [], np.arange(len(sizes))
    while len(items):
        n_bins = -(-int(sizes[items].sum()) // capacity)
        overflow = [items[:0]]
        for indices in partition_by_differencing(sizes[items].tolist(), n_bins):
            (bins if sizes[items[indices]].sum() <= capacity else overflow).append(
                items[indices]
            )
        items = np.concatenate(overflow)
    return bins


class _DuplicateCounter:
    """Numbers duplicate rows within a task so that they can be hashed to different pools.

    Input order only affects the numbering among identical rows, so a retried task sends the same
    chunks to each pool regardless of row order. Keeps eight bytes of state per row.
    """

    def __init__(self):
        self._seen = np.zeros(0, np.int64)

    def number(self, hashes: np.ndarray) -> np.ndarray:
        """Return, for each row, the number of earlier rows with the same hash."""
        prior_counts = self._seen.searchsorted(
            hashes, "right"
        ) - self._seen.searchsorted(hashes)
        self._seen = np.sort(np.append(self._seen, hashes), kind="stable")
        return prior_counts + pd.Series(hashes).groupby(hashes).cumcount().to_numpy()


def _pack_pool(
    pool_id: int, chunks: pa.Table, capacity: int, id_type: np.dtype
) -> pa.Table:
    chunks = chunks.sort_by(
        [(name, "ascending") for name in ("doc_id", "start", "doc_tokens", "ids")]
    )
    sizes = chunks["length"].to_numpy()
    full = np.flatnonzero(sizes == capacity)
    partial = np.flatnonzero(sizes < capacity)
    bins = [
        *full[:, None],
        *(partial[indices] for indices in bin_pack(sizes[partial], capacity)),
    ]
    chunks = chunks.take(np.concatenate(bins))
    n_chunks = [len(indices) for indices in bins]
    token_ids, lengths = unpack_binary(chunks["ids"], id_type)
    offsets = lengths_to_offsets(lengths)[:-1]
    return pa.table(
        {
            **{
                name: chunks[name]
                for name in ("doc_id", "start", "length", "doc_tokens")
            },
            "sequence_id": (pool_id << 32) + np.repeat(np.arange(len(bins)), n_chunks),
            "offset": offsets
            - np.repeat(offsets[lengths_to_offsets(n_chunks)[:-1]], n_chunks),
            "ids": pack_binary(token_ids.astype(ID_TYPE), lengths),
        }
    )


def pack_documents(
    docs: DataFrame, encoder: Encoder, capacity: int = 2048, pieces_per_pool: int = 2048
) -> DataFrame:
    """Tokenize ``docs`` and pack them into sequences of at most ``capacity`` tokens.

    Returns one row per chunk: ``length`` token ``ids`` beginning at position ``start`` of the
    document's ``doc_tokens``, placed at ``offset`` in sequence ``sequence_id``. Sequence ids are not
    consecutive. Unless there are duplicate rows, the result is independent of input partitioning.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    n_rows, n_bytes = texts.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    n_pools = (
        n_rows + (n_bytes or 0) // (_BYTES_PER_TOKEN * capacity)
    ) // pieces_per_pool + 1
    id_type = encoder.id_type

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        duplicate_counter = _DuplicateCounter()
        for batch in split_batches(batches, "text", CHUNK_BYTES):
            token_ids, n_tokens = encoder.encode(batch["text"])
            n_chunks = -(-n_tokens // capacity)
            row_indices = np.repeat(np.arange(len(batch)), n_chunks)
            starts = capacity * concat_ranges(0, n_chunks)
            lengths = np.minimum(n_tokens[row_indices] - starts, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": n_tokens[row_indices],
                    "row_hash": batch["row_hash"].take(row_indices),
                    "repeat": duplicate_counter.number(batch["row_hash"].to_numpy())[
                        row_indices
                    ],
                    "ids": pack_binary(token_ids, lengths),
                }
            )

    def pack_pool(key: tuple, chunks: pa.Table) -> pa.Table:
        return _pack_pool(key[0].as_py(), chunks, capacity, id_type)

    return (
        texts.withColumn("row_hash", F.xxhash64("doc_id", "text"))
        .mapInArrow(
            tokenize_and_chunk,
            f"{_CHUNK_FIELDS}, row_hash long, repeat long, ids binary",
        )
        .withColumn(
            "pool", F.pmod(F.xxhash64("row_hash", "start", "repeat"), F.lit(n_pools))
        )
        .groupBy("pool")
        .applyInArrow(
            pack_pool, f"{_CHUNK_FIELDS}, sequence_id long, offset long, ids binary"
        )
    )


def assemble_sequences(
    chunks: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate chunks into padded sequences.

    Returns ``sequence_id, ids, offsets, n_tokens``, where ``offsets`` holds each chunk's start.
    """
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"), F.sum("length").alias("n_tokens"))
        .withColumn(
            "ids", F.rpad(concatenated_ids, ID_TYPE.itemsize * capacity, padding)
        )
        .selectExpr("sequence_id", "ids", "pieces.offset AS offsets", "n_tokens")
    )
