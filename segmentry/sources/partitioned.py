"""Tables with idempotent, partition-level writes, so that reruns never duplicate rows."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from segmentry.operators.bounded import collect_parameters
from segmentry.schema import to_ddl
from segmentry.session import create_empty_df
from segmentry.sources.files import HadoopFileSystem


def _sql_literal(value: str | int | date) -> str:
    if isinstance(value, int):
        return str(value)
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def partition_filter(columns: Sequence[str], partitions: Iterable[tuple]) -> str:
    """Build a SQL predicate for the given partitions that Spark can push down to the scan."""
    values_by_prefix = defaultdict(list)
    for *prefix, last_value in sorted(partitions):
        values_by_prefix[tuple(prefix)].append(_sql_literal(last_value))
    predicates = []
    for prefix, values in values_by_prefix.items():
        equalities = [
            f"{column} = {_sql_literal(value)}"
            for column, value in zip(columns, prefix)
        ]
        predicates.append(
            " AND ".join([*equalities, f"{columns[-1]} IN ({', '.join(values)})"])
        )
    return f"({' OR '.join(predicates) or 'false'})"


def collect_partitions(df: DataFrame, columns: Sequence[str]) -> list[tuple]:
    """Collect the distinct partition values in ``df`` as a sorted list."""
    rows = collect_parameters(df.selectExpr(*columns).distinct(), "partitions")
    return sorted(map(tuple, rows))


def partition_filter_from_df(df: DataFrame, columns: Sequence[str]) -> str:
    """Build a SQL predicate for the partitions present in ``df``."""
    return partition_filter(columns, collect_partitions(df, columns))


def _repartition_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance hash-bucketed data before writing, since every task has rows for every bucket."""
    return df.hint("rebalance", *partition_by) if "bucket" in partition_by else df


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet or headerless CSV table with a fixed schema and one folder per partition.

    Each task writes its own part file for every partition it has rows for, so a skewed partition
    is still written in parallel.
    """

    spark: SparkSession
    path: str
    fields: Mapping[str, str]
    partition_by: Sequence[str]
    file_format: str = "parquet"

    def exists(self) -> bool:
        """Return whether the table path exists."""
        return HadoopFileSystem(self.spark).exists(self.path)

    def folder_of(self, partition: tuple) -> str:
        """Return the folder path for the given partition values."""
        path_parts = (
            f"{column}={value}" for column, value in zip(self.partition_by, partition)
        )
        return "/".join([self.path, *path_parts])

    def read(self, partitions: Iterable[tuple] = ((),)) -> DataFrame:
        """Read the given partitions (all by default) without listing any other folders.

        A partition may be specified by a prefix of its values. Missing partitions are ignored.
        """
        folders = list(
            filter(HadoopFileSystem(self.spark).exists, map(self.folder_of, partitions))
        )
        if not folders:
            return create_empty_df(self.spark, self.fields)
        df = self.spark.read.load(
            folders, self.file_format, to_ddl(self.fields), basePath=self.path
        )
        return df.selectExpr(*self.fields)

    def replace_partitions(
        self, df: DataFrame, expected_partitions: Iterable[tuple] = ()
    ) -> None:
        """Overwrite the partitions present in ``df`` using dynamic partition overwrite.

        Any ``expected_partitions`` with no rows in ``df`` are truncated. All others are unchanged.
        """
        fs = HadoopFileSystem(self.spark)
        folders = (
            map(self.folder_of, expected_partitions) if fs.exists(self.path) else []
        )
        previous_part_files = {
            folder: fs.first_match(f"{folder}/part-*") for folder in folders
        }
        output_df = df.selectExpr(*self.fields)
        writer = _repartition_for_write(output_df, self.partition_by).write
        writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.save(self.path, self.file_format, "overwrite", list(self.partition_by))
        for folder, part_file in previous_part_files.items():
            if part_file and fs.exists(part_file):
                output_df.drop(*self.partition_by).limit(0).write.save(
                    folder, self.file_format, "overwrite"
                )

    def add_missing_partitions(self, df: DataFrame, depth: int | None = None) -> None:
        """Write the partitions of ``df`` not yet in the table, comparing up to ``depth`` levels."""
        if HadoopFileSystem(self.spark).names(self.path):
            df = df.filter(
                f"NOT {partition_filter_from_df(self.read(), self.partition_by[:depth])}"
            )
        self.replace_partitions(df)


@dataclass(frozen=True)
class BatchLog:
    """An append-only table with idempotent writes: a retried batch overwrites its earlier output."""

    spark: SparkSession
    path: str
    fields: Mapping[str, str]
    partition_by: Sequence[str]

    def _all_batches(self) -> PartitionedTable:
        fields = {**self.fields, "batch_id": "bigint"}
        return PartitionedTable(
            self.spark, self.path, fields, ["batch_id", *self.partition_by]
        )

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch to its ``batch_id`` partition."""
        output_df = _repartition_for_write(
            df.selectExpr(*self.fields), self.partition_by
        )
        writer = output_df.write.option("partitionOverwriteMode", "static")
        folder = self._all_batches().folder_of((int(batch_id),))
        writer.parquet(folder, "overwrite", list(self.partition_by))

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Read one batch, or all batches if ``batch_id`` is None."""
        return (
            self._all_batches()
            .read([() if batch_id is None else (batch_id,)])
            .drop("batch_id")
        )
