"""Materialized staging tables and DataFrame helpers shared by the corpus operators."""

import json
import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmentry.session import create_empty_df
from segmentry.workspace import new_scratch_path

MAX_BROADCAST_IDS = 2_000_000
BATCH_BYTES = 4 * 1024**2

# A single row can be megabytes, so check the row group size from the first row onwards.
_TABLE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 * 1024**2),
    "parquet.page.size.row.check.min": "1",
    "parquet.column.statistics.enabled": "false",
}
_QUERY_RANGES = 128
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"

_settings_lock = threading.Lock()
_original_settings: dict[SparkSession, list[str]] = {}


def use_small_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to ``BATCH_BYTES``, unless a limit is already configured.

    Text data fills Spark's default of 64 MB, and every task holds several off-heap copies of its
    batch. The operators only process a few megabytes at a time, and results are unaffected.
    """
    if spark.conf.get(_BATCH_LIMIT, None) is None:
        spark.conf.set(_BATCH_LIMIT, BATCH_BYTES)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup. The last concurrent write to end restores the original value."""
    with _settings_lock:
        previous_values = _original_settings.setdefault(spark, [])
        previous_values.append(spark.conf.get(_SHUFFLE_CLEANUP))
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        with _settings_lock:
            spark.conf.set(_SHUFFLE_CLEANUP, previous_values.pop())
            if not previous_values:
                del _original_settings[spark]


def _append_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    with _shuffle_cleanup_enabled(df.sparkSession):
        df.write.options(**_TABLE_OPTIONS).save(
            path, "parquet", "append", list(partition_by)
        )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to a compressed Parquet table in the shared scratch folder and read it back.

    The table truncates the lineage and survives executor loss, so upstream shuffle files are
    released immediately. It is retained for the lifetime of the application.
    """
    return _append_parquet(df, new_scratch_path(df.sparkSession), partition_by)


def broadcast_ids_if_small(ids: DataFrame) -> DataFrame:
    """Materialize an id column to filter by. Hint a broadcast join if small, else a merge join."""
    materialized = materialize(ids)
    return materialized.hint(
        "broadcast" if materialized.count() <= MAX_BROADCAST_IDS else "merge"
    )


def literal_table(
    spark: SparkSession, rows: Sequence[Mapping], fields: str
) -> DataFrame:
    """Build a small DataFrame from a query plan literal, avoiding Python worker deserialization."""
    literal = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{fields}>>")
    return spark.range(0, 1, 1, 1).select(F.inline(literal))


def sum_counters(increments: DataFrame, n_counters: int) -> np.ndarray:
    """Sum ``(counter index, amount)`` rows into an array of ``n_counters`` totals on the driver."""
    counters, sums = (
        increments.toDF("counter", "n").groupBy("counter").sum("n").toArrow().columns
    )
    totals = np.zeros(n_counters, np.int64)
    totals[counters.to_numpy()] = sums.to_numpy()
    return totals


def with_exclusive_prefix_sum(
    rows: DataFrame,
    name: str,
    amount: Column,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Add column ``name`` with the sum of ``amount`` over preceding rows with the same ``keys``.

    The first column of ``order`` must split every group into moderately sized ranges. Each range is
    sorted independently, and only a group's per-range totals are processed in a single task.
    """
    range_keys = [*keys, order[0]]

    def sum_preceding(
        value: Column, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        return (
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value
        )

    range_totals = rows.groupBy(*range_keys).agg(F.sum(amount).alias(name))
    range_offsets = range_totals.withColumn(
        name, sum_preceding(F.col(name), keys, order[:1])
    )
    offset_in_range = sum_preceding(amount, range_keys, order[1:])
    return rows.join(range_offsets, range_keys).withColumn(
        name, F.col(name) + offset_in_range
    )


def search_in_blocks(
    queries: DataFrame,
    size: Column,
    block_size: int,
    search_fn: Callable[[pa.Table, Callable[[object], Broadcast]], DataFrame],
    fields: Mapping[str, str],
) -> DataFrame:
    """Run ``search_fn`` on one block of queries at a time and return the materialized results.

    A block's total size exceeds ``block_size`` by at most one query. ``search_fn`` receives the
    block and a function that creates broadcasts scoped to it, so memory does not grow with the
    number of queries and the index is never shuffled. Rows with the same ``query_id`` share a block.
    """
    spark = queries.sparkSession
    queries = materialize(queries.withColumn("size", size.cast("long")))
    sizes = queries.groupBy("query_id").agg(F.sum("size").alias("size"))
    sizes = sizes.withColumns(
        {"all": F.lit(True), "range": F.hash("query_id") % _QUERY_RANGES}
    )
    offsets = with_exclusive_prefix_sum(
        sizes, "before", F.col("size"), ["all"], ["range", "query_id"]
    )
    block_ids = offsets.selectExpr("query_id", f"before div {block_size:d} AS block")
    blocks = materialize(
        queries.join(block_ids, "query_id").repartition("block"), ["block"]
    )
    max_block_id = blocks.agg(F.max("block")).first()[0]
    broadcasts: list[Broadcast] = []

    def broadcast(value: object) -> Broadcast:
        broadcasts.append(spark.sparkContext.broadcast(value))
        return broadcasts[-1]

    results = create_empty_df(spark, fields)
    path = new_scratch_path(spark)
    for block_id in range(0 if max_block_id is None else max_block_id + 1):
        block = blocks.filter(F.col("block") == block_id).toArrow()
        if len(block):
            results = _append_parquet(
                search_fn(block.combine_chunks(), broadcast), path
            )
        while broadcasts:
            broadcasts.pop().destroy()
    return results
