"""Publish results as single files with fixed names, for systems that cannot read part files.

Each file must be written by a single task. All other work happens before the shuffle, so that task
only streams out finished rows, and separate files are written in parallel. Files are staged and
validated first, then each replaces its previous version in a single rename.
"""

from collections.abc import Collection, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.operators.reshape import names_array_sql
from segmentry.schema import to_ddl
from segmentry.session import create_empty_df
from segmentry.sources.files import HadoopFileSystem

# Standard CSV with a header: quotes are escaped by doubling, and whitespace is preserved.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _repartition_by_file(df: DataFrame, names: Sequence[str] = ()) -> DataFrame:
    """Repartition by ``file_name``. Each file listed in ``names`` gets its own partition."""
    if not names:
        return df.repartition("file_name")
    partition_id = F.expr(f"int(array_position({names_array_sql(names)}, file_name))")
    return df.repartitionById(len(names), partition_id)


def _publish(
    df: DataFrame,
    folder: str,
    columns: Sequence[str],
    order: Sequence[str],
    **options: str,
) -> list[str]:
    fs = HadoopFileSystem(df.sparkSession)
    sorted_df = df.sortWithinPartitions("file_name", *order)
    writer = sorted_df.selectExpr("file_name", *columns).write.partitionBy("file_name")
    staging_path, remove_staging = fs.new_folder(f"{folder}/_staging-")
    try:
        writer.save(staging_path, maxRecordsPerFile=0, compression="none", **options)
        staged_files = {}
        for partition in fs.names(staging_path):
            name = unquote(partition.removeprefix("file_name="))
            part_files = fs.names(f"{staging_path}/{partition}")
            if len(part_files) != 1:
                raise RuntimeError(
                    f"expected one data file for {name}, found {len(part_files)}"
                )
            staged_files[name] = f"{staging_path}/{partition}/{part_files[0]}"
        for name, source in staged_files.items():
            fs.move(source, f"{folder}/{name}")
    finally:
        remove_staging()
    return list(staged_files)


def publish_lines(
    lines_df: DataFrame,
    folder: str,
    order: Sequence[str] = (),
    names: Sequence[str] = (),
) -> list[str]:
    """Write ``line_text`` to one UTF-8 file per ``file_name`` and return the file names.

    Pass ``names`` for large files so that each is written by its own task.
    """
    return _publish(
        _repartition_by_file(lines_df, names),
        folder,
        ["line_text"],
        order,
        format="text",
    )


def publish_csv(
    df: DataFrame,
    folder: str,
    columns: Sequence[str] | Mapping[str, str],
    order: Sequence[str],
    expected_files: Collection[str] = (),
) -> list[str]:
    """Write one CSV file with a header per ``file_name`` and return the file names.

    ``columns`` lists the columns to write, or maps header names to SQL expressions. Any of the
    ``expected_files`` without rows is written header-only, so that a report that has become empty
    still overwrites its previous version.
    """
    column_exprs = (
        columns if isinstance(columns, Mapping) else {name: name for name in columns}
    )
    select_exprs = [f"{expr} AS `{alias}`" for alias, expr in column_exprs.items()]
    written_files = _publish(
        _repartition_by_file(df),
        folder,
        select_exprs,
        order,
        format="csv",
        **_CSV_OPTIONS,
    )
    for name in set(expected_files) - set(written_files):
        HadoopFileSystem(df.sparkSession).write_text(
            f"{folder}/{name}", ",".join(column_exprs) + "\n"
        )
    return sorted({*written_files, *expected_files})


def _read_published_files(
    spark: SparkSession,
    folder: str,
    names: Collection[str],
    fields: Mapping[str, str],
    **options,
) -> DataFrame:
    if not names:
        return create_empty_df(spark, {"file_name": "string", **fields})
    df = spark.read.load(folder, schema=to_ddl(fields), **options)
    filtered_df = df.filter(
        f"array_contains({names_array_sql(names)}, _metadata.file_name)"
    )
    return filtered_df.selectExpr("_metadata.file_name", "*")


def read_lines(spark: SparkSession, folder: str, names: Collection[str]) -> DataFrame:
    """Read published files as rows of ``file_name, line_text``."""
    return _read_published_files(
        spark, folder, names, {"line_text": "string"}, format="text"
    )


def read_csv(
    spark: SparkSession, folder: str, names: Collection[str], fields: Mapping[str, str]
) -> DataFrame:
    """Read published CSV files, matching columns by position and adding ``file_name``."""
    return _read_published_files(
        spark, folder, names, fields, format="csv", multiLine=True, **_CSV_OPTIONS
    )
