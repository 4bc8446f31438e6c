"""Hash sharding with a fixed number of virtual slots.

A record's key always hashes to the same one of several thousand slots. A small, versioned map
assigns slots to shards so that the shards are about equal in bytes. Rebalancing updates the map,
and only records in reassigned slots move to another shard.

Edge cases: a record's size is the UTF-8 byte length of its text (0 for null) plus 1. No rows are
dropped. Rows with equal keys, including null, share a slot, so a hot key skews its shard; duplicate
texts with different keys are distributed normally. Existing ``shard``, ``virtual_slot`` and
``position`` columns are replaced. Empty input produces a valid map and empty shards.
"""

import heapq
import json
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmentry.llm.batches import lengths_to_offsets, run_starts
from segmentry.llm.staging import sum_counters
from segmentry.sources.files import HadoopFileSystem

N_SLOTS = 8192
MAX_SLOTS = 2**20
MAX_FILES = 100_000


@dataclass(frozen=True)
class SlotMap:
    """A slot-to-shard assignment, with each slot's size in bytes when this version was created."""

    version: int
    key: str
    n_shards: int
    shards: list[int]
    slot_bytes: list[int]

    def slot(self) -> Column:
        """Return an expression that hashes a record's key to its virtual slot."""
        hashed = F.xxhash64(F.col(self.key).cast("string"))
        return F.pmod(hashed, F.lit(len(self.shards))).cast("int")


def record_size() -> Column:
    """Return an expression for a record's size: the byte length of its text plus 1."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def rebalance(
    shards: np.ndarray, sizes: np.ndarray, n_shards: int, tolerance: float
) -> np.ndarray:
    """Reassign slots until shard loads differ by at most ``tolerance`` times the mean load.

    Slots without a valid shard go to the least loaded shard, largest first. The slot that best
    closes the gap is then moved from the most to the least loaded shard, while any move narrows it.
    """
    shards = np.where(shards < n_shards, shards, -1)
    empty_unassigned = np.flatnonzero((shards < 0) & (sizes == 0))
    shards[empty_unassigned] = np.arange(len(empty_unassigned)) % n_shards

    def compute_loads() -> np.ndarray:
        return np.bincount(shards + 1, sizes, n_shards + 1)[1:]

    load_heap = sorted(zip(compute_loads(), range(n_shards)))
    for slot in sorted(np.flatnonzero(shards < 0), key=lambda slot: -sizes[slot]):
        load, shards[slot] = load_heap[0]
        heapq.heapreplace(load_heap, (load + sizes[slot], shards[slot]))

    loads = compute_loads()
    can_offload = np.ones(n_shards, bool)
    while True:
        source = np.argmax(np.where(can_offload, loads, -1))
        target = np.argmin(loads)
        gap = loads[source] - loads[target]
        if gap <= tolerance * loads.mean():
            return shards
        movable = np.flatnonzero((shards == source) & (sizes > 0) & (sizes < gap))
        if len(movable):
            slot = movable[np.argmin(np.abs(sizes[movable] - gap / 2))]
            shards[slot] = target
            loads[[source, target]] += -sizes[slot], sizes[slot]
        else:
            can_offload[source] = False


def load_slot_map(
    spark: SparkSession, folder: str, version: int | None = None
) -> SlotMap | None:
    """Load a version of the slot map, by default the latest. Return ``None`` if none exists yet."""
    fs = HadoopFileSystem(spark)
    name = (
        max(fs.names(folder), default=None)
        if version is None
        else _version_file_name(version)
    )
    return name and SlotMap(**json.loads(fs.read_text(f"{folder}/{name}")))


def _version_file_name(version: int) -> str:
    return f"version-{version:06d}.json"


def update_slot_map(
    records: DataFrame,
    folder: str,
    n_shards: int,
    key: str = "doc_id",
    n_slots: int = N_SLOTS,
    tolerance: float = 0.005,
) -> SlotMap:
    """Compute slot sizes, rebalance the latest map in ``folder``, and save it as the next version.

    The first version fixes ``key`` and ``n_slots``, which should be much larger than ``n_shards``.
    """
    latest = load_slot_map(records.sparkSession, folder) or SlotMap(
        0, key, 0, [-1] * n_slots, []
    )
    if not 0 < n_shards <= len(latest.shards) <= MAX_SLOTS:
        raise ValueError(f"need 0 < shards <= slots <= {MAX_SLOTS}")
    sizes = sum_counters(
        records.select(latest.slot(), record_size()), len(latest.shards)
    )
    shards = rebalance(np.array(latest.shards), sizes, n_shards, tolerance)
    updated = SlotMap(
        latest.version + 1, latest.key, n_shards, shards.tolist(), sizes.tolist()
    )
    fs = HadoopFileSystem(records.sparkSession)
    name = _version_file_name(updated.version)
    fs.write_text(f"{folder}/_{name}", json.dumps(asdict(updated)))
    fs.move(f"{folder}/_{name}", f"{folder}/{name}")
    return updated


def _with_array_lookups(
    df: DataFrame, index_col: str, **columns: np.ndarray
) -> DataFrame:
    """Add columns by looking up ``index_col`` in arrays that are small enough to broadcast."""
    lookup = pa.table(columns)
    lookup = lookup.append_column(
        index_col, pa.array(np.arange(len(lookup), dtype=np.int32))
    )
    return df.join(F.broadcast(df.sparkSession.createDataFrame(lookup)), index_col)


def _with_slot_columns(
    records: DataFrame, slot_map: SlotMap, **columns: np.ndarray
) -> DataFrame:
    """Wrap each row in a ``record`` struct and add its ``virtual_slot`` and per-slot ``columns``."""
    payload = records.drop("shard", "virtual_slot", "position")
    with_slots = payload.select(
        F.struct("*").alias("record"), slot_map.slot().alias("virtual_slot")
    )
    return _with_array_lookups(with_slots, "virtual_slot", **columns)


def find_moved_records(
    records: DataFrame, old_map: SlotMap, new_map: SlotMap
) -> DataFrame:
    """Return the records whose shard differs between two map versions, with their new ``shard``."""
    shards = np.array(new_map.shards, np.int32)
    assigned = _with_slot_columns(
        records, new_map, shard=shards, moved=shards != old_map.shards
    )
    return assigned.filter("moved").select("record.*", "virtual_slot", "shard")


def _plan_files(
    shards: np.ndarray, sizes: np.ndarray, n_rows: np.ndarray, file_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the file id of each slot part, and that file's row offset within its shard."""
    file_ids = np.zeros_like(shards)
    row_offsets = np.zeros_like(n_rows)
    n_files = 0
    by_shard = np.argsort(shards, kind="stable")
    for shard_parts in np.split(by_shard, run_starts(shards[by_shard])[1:]):
        buckets = lengths_to_offsets(sizes[shard_parts])[:-1] // file_bytes
        _, first_parts, local_file_ids = np.unique(
            buckets, return_index=True, return_inverse=True
        )
        file_ids[shard_parts] = n_files + local_file_ids
        row_offsets[shard_parts] = lengths_to_offsets(n_rows[shard_parts])[first_parts][
            local_file_ids
        ]
        n_files += len(first_parts)
    return file_ids, row_offsets


def write_shards(
    records: DataFrame, slot_map: SlotMap, path: str, file_bytes: int = 64 * 1024**2
) -> DataFrame:
    """Write Parquet partitioned by ``shard`` to a new ``path``, and return the written records.

    Slots larger than ``file_bytes`` are split into parts by ``doc_id``. Each file holds consecutive
    slots or parts totalling about that size, or more if the file count would exceed ``MAX_FILES``.
    With one task per file, shards and slots of any size are written in parallel, in one shuffle.

    Each record gets its ``virtual_slot`` and a contiguous, zero-based ``position`` within its
    shard, ordered by slot, part, key and text.
    """
    slot_bytes = np.array(slot_map.slot_bytes)
    file_bytes = max(file_bytes, slot_bytes.sum() // MAX_FILES)
    n_parts = np.maximum(-(-slot_bytes // file_bytes), 1)
    with_slots = _with_slot_columns(
        records, slot_map, first_part=lengths_to_offsets(n_parts)[:-1], n_parts=n_parts
    )
    part_id = F.expr("int(first_part + pmod(xxhash64(record.doc_id), n_parts))")
    with_parts = with_slots.withColumn("part", part_id)

    shards = np.repeat(np.int32(slot_map.shards), n_parts)
    part_bytes = np.repeat(slot_bytes // n_parts, n_parts)
    n_rows = sum_counters(with_parts.select("part", F.lit(1)), len(shards))
    file_ids, row_offsets = _plan_files(shards, part_bytes, n_rows, file_bytes)

    record = F.col("record")
    file_window = Window.partitionBy("shard", "file")
    row_number = F.row_number().over(
        file_window.orderBy("part", record[slot_map.key], record.text)
    )
    numbered = (
        _with_array_lookups(
            with_parts, "part", shard=shards, file=file_ids, rows_before=row_offsets
        )
        .repartitionById(int(file_ids.max()) + 1, "file")
        .withColumn("position", F.col("rows_before") + row_number - 1)
        .select("record.*", "virtual_slot", "position", "shard")
    )
    numbered.write.partitionBy("shard").parquet(path)
    return records.sparkSession.read.schema(numbered.schema).parquet(path)
