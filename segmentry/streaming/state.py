"""Incremental aggregates that stay exact across batches, replays and restarts.

Duplicates and late rows can arrive at any time, so no watermark could safely evict entries from
Spark's state store. State is instead kept in tables partitioned by unload or market, and then by
hash bucket. A batch reads only the buckets that it affects, completed unloads add no overhead, and
batches still benefit from partial aggregation and adaptive query execution.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.operators.bounded import prefilter_by_keys
from segmentry.schema import UNLOAD_KEYS, to_ddl
from segmentry.session import create_empty_df
from segmentry.sources.buckets import Buckets
from segmentry.sources.files import HadoopFileSystem
from segmentry.sources.partitioned import PartitionedTable, collect_partitions

ROWS_PER_TASK = 400_000
BYTES_PER_TASK = 8 * 1024**2

_PARTITION_COUNT_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)
_PARTITION_SIZE_SETTINGS = (
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "spark.sql.files.maxPartitionBytes",
)


def process_available_batches(
    stream: DataFrame, process_batch: Callable[[DataFrame, int], object], folder: str
) -> None:
    """Call ``process_batch`` on each micro-batch of the data that has arrived since the last run."""
    writer = stream.writeStream.foreachBatch(process_batch).trigger(availableNow=True)
    writer.start(checkpointLocation=f"{folder}/checkpoint").awaitTermination()


def _limit_task_size(batch: DataFrame, caller_session: SparkSession) -> None:
    """Scale the partition count with the batch size to keep tasks small.

    Narrow rows grow to about twenty times their shuffle size when sorted and hashed. The settings
    apply to the stream's cloned session, so ``caller_session`` is unaffected.
    """
    configured_counts = (
        int(caller_session.conf.get(name) or 1) for name in _PARTITION_COUNT_SETTINGS
    )
    n_partitions = max(batch.count() // ROWS_PER_TASK + 1, *configured_counts)
    for name in _PARTITION_COUNT_SETTINGS:
        batch.sparkSession.conf.set(name, n_partitions)
    for name in _PARTITION_SIZE_SETTINGS:
        batch.sparkSession.conf.set(name, BYTES_PER_TASK)


class _Journal:
    """A write-ahead log that makes partition overwrites idempotent after a failure at any step."""

    def __init__(self, table: PartitionedTable, folder: str):
        self._table = table
        self._files = HadoopFileSystem(table.spark)
        self._folder = folder

    def _complete_entry(self, batch_id: int) -> str | None:
        for name in self._files.names(self._folder):
            path = f"{self._folder}/{name}"
            if name.startswith(f"{batch_id}-") and self._files.exists(
                f"{path}/_COMPLETE"
            ):
                return path
        return None

    def apply_once(
        self, batch_id: int, compute_result: Callable[[], DataFrame]
    ) -> None:
        """Stage the full result of a batch, copy it into the table and write a commit marker."""
        commit_marker = f"{self._folder}/done/{batch_id}"
        if self._files.exists(commit_marker):
            return
        entry_path = self._complete_entry(batch_id)
        remove_entry = None
        if entry_path is None:
            entry_path, remove_entry = self._files.new_folder(
                f"{self._folder}/{batch_id}-"
            )
            compute_result().write.parquet(entry_path)
            self._files.write_text(f"{entry_path}/_COMPLETE", "")
        reader = self._table.spark.read.schema(to_ddl(self._table.fields))
        self._table.replace_partitions(reader.parquet(entry_path))
        self._files.write_text(commit_marker, "")
        if remove_entry:
            remove_entry()


def merge_stream(
    stream: DataFrame,
    compute_updates: Callable[[DataFrame, int], DataFrame],
    combine: Callable[[DataFrame], DataFrame],
    table: PartitionedTable,
    folder: str,
) -> DataFrame:
    """Merge each new batch into ``table`` exactly once, and return the table.

    ``compute_updates`` maps a batch to update rows for the table, and ``combine`` reduces these and
    the existing rows of the affected partitions to one row per key. The result is journalled before
    those partitions are overwritten, so a replayed batch neither double-counts nor reads a table
    left partially overwritten by a crash. The first batch reads no existing rows, so it skips this.
    """
    journal = _Journal(table, f"{folder}/journal")

    def merge_with_existing(updates: DataFrame) -> DataFrame:
        existing_rows = table.read(collect_partitions(updates, table.partition_by))
        return combine(updates.union(existing_rows.select(*updates.columns)))

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        _limit_task_size(batch, stream.sparkSession)
        if batch_id == 0:
            table.replace_partitions(combine(compute_updates(batch, batch_id)))
        else:
            journal.apply_once(
                batch_id, lambda: merge_with_existing(compute_updates(batch, batch_id))
            )

    process_available_batches(stream, merge_batch, folder)
    return table.read()


class KeyedLog:
    """An append-only table in which a batch can look up the rows of earlier batches by key.

    Each partition has one subfolder per batch, so a batch lists only the partitions that it affects.
    A replayed batch produces the same rows and overwrites the subfolders of its first attempt.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fields: Mapping[str, str],
        partition_by: Sequence[str],
    ):
        self._partition_by = partition_by
        layout = {**fields, "batch_id": "bigint"}, [*partition_by, "batch_id"]
        self._table = PartitionedTable(spark, path, *layout)

    def extend(
        self,
        keys: DataFrame,
        batch_id: int,
        build_rows: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Write the rows of one batch, and return them as read back from the table.

        ``keys`` holds the batch's keys and their partition columns. ``build_rows`` receives a
        superset of the earlier rows with these keys, and must return rows for the same partitions.
        """
        # Read through the batch's session so that downstream steps inherit its task size settings.
        table = replace(self._table, spark=keys.sparkSession)
        affected_partitions = [()]
        previous_rows = create_empty_df(table.spark, table.fields)
        if batch_id > 0:
            affected_partitions = collect_partitions(keys, self._partition_by)
            existing_rows = table.read(affected_partitions).filter(
                F.col("batch_id") < batch_id
            )
            previous_rows = prefilter_by_keys(
                existing_rows, keys.drop(*self._partition_by)
            )
        table.replace_partitions(
            build_rows(previous_rows).withColumn("batch_id", F.lit(batch_id))
        )
        return (
            table.read(affected_partitions)
            .filter(F.col("batch_id") == batch_id)
            .drop("batch_id")
        )

    def read(self) -> DataFrame:
        """Return the rows of all batches."""
        return self._table.read().drop("batch_id")


class CustomerDeduplicator:
    """Tracks the customers already seen in each group, so that a batch counts only new ones."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        buckets: Buckets,
        keys: Mapping[str, str],
        amount_type: str,
    ):
        self._keys = list(keys)
        self._bucket = buckets.of("customer_id")
        fields = {"customer_id": "bigint", "amount": amount_type, "is_new": "boolean"}
        fields = {**keys, **fields, "bucket": "int"}
        self._log = KeyedLog(
            spark, f"{folder}/customers", fields, [*UNLOAD_KEYS, "bucket"]
        )

    def add(self, rows: DataFrame, batch: DataFrame, batch_id: int) -> DataFrame:
        """Log the customers in ``rows``; return each group's total ``amount`` and new customer count."""
        member_keys = [*self._keys, "customer_id"]

        def flag_new_customers(previous_rows: DataFrame) -> DataFrame:
            tagged_rows = rows.selectExpr(
                *member_keys, "amount", "true AS is_current"
            ).union(
                previous_rows.filter("is_new").selectExpr(*member_keys, "NULL", "false")
            )
            members = tagged_rows.groupBy(*member_keys).agg(
                F.sum("amount").alias("amount"),
                F.expr("bool_and(is_current) AND customer_id IS NOT NULL AS is_new"),
                F.bool_or("is_current").alias("is_current"),
            )
            return members.filter("is_current").select("*", self._bucket)

        customer_keys = batch.select(*UNLOAD_KEYS, self._bucket, "customer_id")
        groups = self._log.extend(customer_keys, batch_id, flag_new_customers).groupBy(
            *self._keys
        )
        return groups.agg(
            F.sum("amount").alias("amount"), F.count_if("is_new").alias("n_new")
        )
