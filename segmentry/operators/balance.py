"""Salting and repartitioning to balance tasks over skewed keys or few input files."""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentry.operators.bounded import (
    MAX_ROWS,
    broadcast_if_small,
    materialize_summary,
)
from segmentry.sources.files import HadoopFileSystem

HOT_KEY_ROWS = 50_000
_SAMPLES_PER_HOT_KEY = 25
_SMALL_FILE_BYTES = 128 * 1024**2


def _with_salt(df: DataFrame, hot_keys: DataFrame, salt_expr: str) -> DataFrame:
    keys = hot_keys.drop("_n_salts").columns
    salt_counts = broadcast_if_small(hot_keys).withColumnsRenamed(
        {key: f"_{key}" for key in keys}
    )
    is_hot = F.expr(" AND ".join(f"{key} <=> _{key}" for key in keys))
    return df.join(salt_counts, is_hot, "left").selectExpr(
        *df.columns, f"{salt_expr} AS _salt"
    )


def salt_hot_rows(df: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Add a ``_salt`` column: in ``[0, _n_salts)`` for keys in ``hot_keys``, otherwise 0.

    The salt is a hash of the row's values and partition id, so it is deterministic across task
    retries. The hash reads all columns, so select only the required ones first.
    """
    row_hash = f"xxhash64({', '.join(df.columns)}, spark_partition_id())"
    return _with_salt(
        df, hot_keys, f"IF(_n_salts IS NULL, 0, pmod({row_hash}, _n_salts))"
    )


def replicate_hot_rows(df: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Replicate each row once per ``_salt`` that :func:`salt_hot_rows` can assign to its key."""
    return _with_salt(df, hot_keys, "explode(sequence(0, coalesce(_n_salts, 1) - 1))")


def _estimate_key_counts(
    facts: DataFrame, keys: Sequence[str], hot_key_rows: int
) -> DataFrame:
    """Estimate ``n_rows`` for each frequent key from a small sample."""
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / hot_key_rows)
    sample = facts.sample(fraction=fraction, seed=0)
    return sample.groupBy(*keys).agg(F.expr(f"count(*) / {fraction}D AS n_rows"))


def _find_hot_keys(key_rows: DataFrame, hot_key_rows: int) -> DataFrame:
    """Return the hot keys with the number of salt buckets (``_n_salts``) each needs."""
    max_salts = 4 * int(key_rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_salts = f"least(ceil(4 * n_rows / {hot_key_rows:d}), {max_salts}) AS _n_salts"
    hot_keys = (
        key_rows.filter(f"n_rows > {hot_key_rows:d}")
        .orderBy(F.desc("n_rows"))
        .limit(MAX_ROWS)
    )
    return hot_keys.selectExpr("* EXCEPT (n_rows)", n_salts)


def salt_hot_groups(
    df: DataFrame,
    keys: Sequence[str],
    member_column: str,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Add a ``_salt`` column: hashed from ``member_column`` for hot keys, otherwise null.

    Within a group, all rows of a member share a salt, so distinct counts can be summed across
    salts. Hot keys are detected by sampling, which affects partitioning but not correctness.
    """
    hot_keys = _find_hot_keys(
        _estimate_key_counts(df, keys, hot_key_rows), hot_key_rows
    )
    return _with_salt(df, hot_keys, f"pmod(xxhash64({member_column}), _n_salts)")


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot_key_rows: int = HOT_KEY_ROWS,
    key_rows: DataFrame | None = None,
) -> DataFrame:
    """Run an inner or left equi-join, salting the hot keys of ``facts`` across many tasks.

    Each hot key is salted in proportion to its row count, and only the matching ``dimension`` rows
    are replicated. ``key_rows`` optionally supplies ``n_rows`` for the frequent keys; otherwise they
    are detected by sampling, which affects partitioning but not correctness. Spark's built-in skew
    handling does not apply in the common case of an aggregation adjacent to the join.

    Both sides grow with the data, so neither is broadcast, regardless of compressed file size.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a salted join is inner or left, not {how!r}")
    if key_rows is None:
        key_rows = _estimate_key_counts(facts, keys, hot_key_rows)
    hot_keys = materialize_summary(_find_hot_keys(key_rows, hot_key_rows))
    if hot_keys.isEmpty():
        return facts.join(dimension.hint("merge"), list(keys), how)
    salted = salt_hot_rows(facts, hot_keys)
    replicated = replicate_hot_rows(dimension, hot_keys)
    return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def join_summary(
    facts: DataFrame, summary: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join on skewed keys, broadcasting ``summary`` if it is small and salting otherwise."""
    summary = materialize_summary(summary)
    if summary.isLocal():
        return facts.join(F.broadcast(summary), list(keys))
    return salted_join(facts, summary, keys)


def spread(df: DataFrame, key: str) -> DataFrame:
    """Repartition a table of a few small files across all cores before expensive per-row work.

    A table that is already large enough to use all cores is not shuffled.
    """
    spark, paths = df.sparkSession, df.inputFiles()
    n_cores = spark.sparkContext.defaultParallelism
    fs = HadoopFileSystem(spark)
    sizes = (fs.size(unquote(path)) for path in paths)
    if len(paths) < n_cores and all(size <= _SMALL_FILE_BYTES for size in sizes):
        return df.repartition(n_cores, key)
    return df
