"""Intermediate tables stored in the cluster's shared folder so that they survive executor loss."""

import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from segmentry.sources.files import HadoopFileSystem

_scratch_folder_lock = threading.Lock()
_scratch_folders: dict[tuple[str, str], str] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, or without it one in the warehouse."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    return (
        folder or f"{spark.conf.get('spark.sql.warehouse.dir')}/segmentry-shared"
    ).rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in this application's scratch folder, which is deleted on exit."""
    shared_folder = get_shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, shared_folder)
    with _scratch_folder_lock:
        if cache_key not in _scratch_folders:
            _scratch_folders[cache_key] = HadoopFileSystem(spark).passing_folder(
                f"{shared_folder}/segmentry-scratch-"
            )
        return f"{_scratch_folders[cache_key]}/{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir`` if set, or a scratch path that lasts until the application exits."""
    return output_dir.rstrip("/") if output_dir else new_scratch_path(spark)


def write_table(
    frame: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> DataFrame:
    """Overwrite the table at ``path`` with ``frame``, and return the written rows."""
    writer = frame.write.option("partitionOverwriteMode", "static")
    writer.save(path, file_format, "overwrite", list(partition_by))
    return frame.sparkSession.read.load(path, file_format, frame.schema)


def materialize(frame: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``frame`` to a temporary Parquet table in the shared folder, and return that table.

    Unlike a cache, the table survives executor loss, and later passes read only the columns that
    they need. It is deleted when the application exits.
    """
    return write_table(frame, new_scratch_path(frame.sparkSession), partition_by)


@contextmanager
def persisted_on_disk(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a narrow DataFrame for reuse inside the block, and unpersist it on exit.

    Rows are stored on executor disks, so they take no memory from tasks. Partitions on a lost
    executor are recomputed: use :func:`materialize` if the DataFrame is non-deterministic.
    """
    frame.persist(StorageLevel.DISK_ONLY)
    try:
        # Populate the cache eagerly, or concurrent actions would each compute the rows.
        frame.count()
        yield frame
    finally:
        frame.unpersist()
