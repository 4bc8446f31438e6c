"""Exact corpus-wide counts for the keys in each block of a corpus.

Each block emits its distinct 64-bit keys once, with their local counts. The key space is
range-partitioned into shards, which sum the counts and return the totals in request order, without
the keys. A hot key therefore costs one entry per block, and no count table is ever broadcast or
joined. The keys for each (block, shard) pair are packed into one row, at about seven bytes per key.

Packing is efficient only while a block has many more keys than there are shards, so each sender
targets at most ``fan_out`` of them. With more shards than that, requests go through *relays*. A
relay merges several blocks' requests for a wide key range, forwards the merged keys as if it were a
block, and routes the responses back. With the default sizes, one level of relays scales to 70
trillion keys without increasing task size.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentry.llm.batches import (
    distinct,
    pack_binary,
    run_starts,
    iter_single_rows,
    unpack_binary,
    unpack_values,
)
from segmentry.llm.staging import materialize

KEYS_PER_SHARD = 2**20
FAN_OUT = 2**13

_COUNT_FIELDS = "small_counts binary, large_counts binary"
_REQUEST_FIELDS = (
    f"block long, shard long, key_heads binary, key_tails binary, {_COUNT_FIELDS}"
)
_RESPONSE_FIELDS = f"block long, shard long, n_counted long, {_COUNT_FIELDS}"
_OVERFLOW_MARKER = 255


def _pack_counts(counts: np.ndarray, lengths: np.ndarray) -> dict[str, pa.Array]:
    """Encode each count as one byte. Counts that overflow are marked and stored separately."""
    is_large = counts >= _OVERFLOW_MARKER
    n_large = np.add.reduceat(is_large, np.cumsum(lengths) - lengths, dtype=np.int64)
    return {
        "small_counts": pack_binary(
            np.minimum(counts, _OVERFLOW_MARKER).astype(np.uint8), lengths
        ),
        "large_counts": pack_binary(counts[is_large].astype(np.int64), n_large),
    }


def _unpack_counts(rows: pa.Table) -> np.ndarray:
    counts = unpack_values(rows["small_counts"], np.uint8).astype(np.int64)
    counts[counts == _OVERFLOW_MARKER] = unpack_values(rows["large_counts"], np.int64)
    return counts


def decode_response_counts(answers: pa.Table) -> np.ndarray:
    """Decode one block's response rows into corpus-wide counts, in ascending key order."""
    return _unpack_counts(answers.sort_by("shard"))


def _build_requests(
    block_id: pa.Scalar, keys: np.ndarray, counts: np.ndarray, n_shards: int
) -> pa.RecordBatch:
    """Build one request per shard that owns any of ``keys``, which must be sorted ascending."""
    shards = ((keys >> 32) * np.uint64(n_shards) >> 32).view(np.int64)
    starts = run_starts(shards)
    lengths = np.diff(starts, append=len(keys))
    # The high bytes of sorted keys repeat, so they compress well when stored separately.
    key_parts = keys.astype("<u8", copy=False).view("<u2").reshape(-1, 4)
    return pa.record_batch(
        {
            "block": pa.repeat(block_id, len(starts)),
            "shard": shards[starts],
            "key_heads": pack_binary(key_parts[:, 3], lengths),
            "key_tails": pack_binary(key_parts[:, :3], lengths),
            **_pack_counts(counts, lengths),
        }
    )


class _Requests:
    """Requests for one shard or relay, aggregated into distinct ``keys`` and per-key ``sums``."""

    def __init__(self, rows: pa.Table):
        high_bits, self._lengths = unpack_binary(rows["key_heads"], "<u2")
        low_bits = unpack_values(rows["key_tails"], "<u2").reshape(-1, 3)
        requested_keys = np.column_stack([low_bits, high_bits]).view("<u8").ravel()
        unique_indices, self._places = distinct(requested_keys)
        self._rows = rows
        self.keys = requested_keys[unique_indices]
        self.sums = np.bincount(self._places, _unpack_counts(rows))

    def answers(self, totals: np.ndarray, n_counted: int) -> pa.Table:
        """Build one response per request from the keys' corpus-wide ``totals``."""
        return pa.table(
            {
                "block": self._rows["block"],
                "shard": self._rows["shard"],
                "n_counted": np.pad([n_counted], (0, len(self._rows) - 1)),
                **_pack_counts(totals[self._places], self._lengths),
            }
        )


def _aggregate_requests(rows: pa.Table) -> pa.Table:
    requests = _Requests(rows)
    return requests.answers(requests.sums, np.count_nonzero(requests.sums))


def _relay_responses(rows: pa.Table, answers: pa.Table) -> pa.Table:
    return _Requests(rows).answers(
        decode_response_counts(answers), answers["n_counted"].to_numpy().sum()
    )


def _resolve_requests(
    requests: DataFrame, n_ranges: int, n_shards: int, fan_out: int
) -> DataFrame:
    """Return materialized responses to ``requests`` partitioned into ``n_ranges`` key ranges."""
    if n_ranges == n_shards:
        return materialize(
            requests.groupBy("shard").applyInArrow(
                _aggregate_requests, _RESPONSE_FIELDS
            )
        )
    n_relays = -(-n_shards // n_ranges)
    n_subranges = min(n_shards, n_ranges * fan_out)

    def forward_requests(relay_key: tuple, rows: pa.Table) -> pa.Table:
        merged = _Requests(rows)
        return pa.Table.from_batches(
            [_build_requests(relay_key[0], merged.keys, merged.sums, n_subranges)]
        )

    relay_id = F.col("shard") * n_relays + F.pmod(F.xxhash64("block"), F.lit(n_relays))
    relays = materialize(requests.withColumn("relay", relay_id)).groupBy("relay")
    responses = _resolve_requests(
        relays.applyInArrow(forward_requests, _REQUEST_FIELDS),
        n_subranges,
        n_shards,
        fan_out,
    )
    return materialize(
        relays.cogroup(responses.groupBy("block")).applyInArrow(
            _relay_responses, _RESPONSE_FIELDS
        )
    )


def compute_corpus_counts(
    blocks: DataFrame,
    get_local_counts: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]],
    n_keys: int,
    keys_per_shard: int = KEYS_PER_SHARD,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return materialized responses per ``block``, to be read with :func:`decode_response_counts`.

    ``get_local_counts`` returns a block's distinct, uniformly distributed keys in ascending order
    and their local counts, which may be 0. ``n_keys`` is an upper bound on the total number of keys
    across all blocks. The ``n_counted`` column sums to the number of distinct keys with a count > 0.
    """
    if fan_out < 2:
        raise ValueError("the fan-out must be at least 2")
    n_shards = n_keys // keys_per_shard + 1
    n_ranges = min(n_shards, fan_out)

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_single_rows(batches):
            yield _build_requests(block["block"][0], *get_local_counts(block), n_ranges)

    return _resolve_requests(
        blocks.mapInArrow(emit_requests, _REQUEST_FIELDS), n_ranges, n_shards, fan_out
    )
