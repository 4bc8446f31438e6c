"""Helpers for creating Spark sessions and running independent jobs concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 8

# These settings only improve performance or reduce console noise; they do not affect results.
SPARK_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # The JVM does not JIT-compile methods over 8000 bytes, which 90-column stages can exceed.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A single refresh generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Sketches and vector means for a few thousand groups fit in a task without sort-based fallback.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Skip the sort before writing when a task covers only a few market and date partitions.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # Recording a Python call site for every column expression slows down query plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Build a session with the recommended settings; ``spark-submit`` sets master and resources."""
    builder = SparkSession.builder.appName("segmentry")
    return builder.config(map={**SPARK_SETTINGS, **(settings or {})}).getOrCreate()


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order.

    All actions finish before the first failure is raised, so none is left writing in the background.
    """
    with ThreadPoolExecutor(min(max_workers, MAX_CONCURRENT_JOBS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def create_empty_df(spark: SparkSession, fields: Mapping[str, str]) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    columns = ", ".join(
        f"cast(NULL AS {sql_type}) AS `{name}`" for name, sql_type in fields.items()
    )
    return spark.sql(f"SELECT {columns} LIMIT 0")


def copy_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Create a session with the config of ``spark`` plus ``overrides``, isolated from other jobs."""
    new_session = spark.newSession()
    for name, value in [
        *(spark.conf.getAll.items() - new_session.conf.getAll.items()),
        *overrides.items(),
    ]:
        new_session.conf.set(name, value)
    return new_session


def bind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Bind ``df`` to ``spark`` so that subsequent operations use that session's config."""
    return create_empty_df(spark, dict(df.dtypes)).union(df)
