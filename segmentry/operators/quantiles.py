"""Exact quantiles of groups that are far too large to sort in one task.

Each pass builds a histogram with ordinary partial aggregation and keeps the bucket that contains
the target rank. The first pass uses logarithmic buckets, which need no prior knowledge of the data.
Each later pass splits the selected bucket into equal-width buckets, gaining 16 bits of precision.
Two passes are typical, and the 53-bit significand of a double limits the total to five.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentry.functions.numeric import array_of
from segmentry.operators.bounded import broadcast_if_small, materialize_summary

# First-pass buckets per factor of e. An input split shuffles at most one row per group and bucket.
RESOLUTION = 2**12
REFINEMENT_BUCKETS = 2**16
MAX_SKETCHES = 1_000


def repartition_for_sketch(values_df: DataFrame) -> DataFrame:
    """Spread narrow rows evenly over a bounded number of partitions before a quantile sketch.

    Every task builds one sketch per group, and a single task merges all of a group's sketches, so
    the number of sketches must not grow with the number of input splits.
    """
    parallelism = values_df.sparkSession.sparkContext.defaultParallelism
    return values_df.repartition(min(parallelism, MAX_SKETCHES))


def exact_quantiles(
    values_df: DataFrame,
    keys: Sequence[str],
    fractions: Sequence[float],
    resolution: int = RESOLUTION,
    parts: int = REFINEMENT_BUCKETS,
) -> DataFrame:
    """Return each group's value at ascending rank ``max(ceil(fraction * n), 1)``.

    ``values_df`` has the nullable ``keys`` and a finite or null ``value``, and is scanned once per
    pass. The result has the keys, ``fraction``, ``n_values`` and ``value``. Null values are
    ignored, and an all-null group has ``n_values`` 0 and a null value.
    """
    quantile_keys = [*keys, "fraction", "n_values"]
    bounds_df = materialize_summary(
        _select_rank_bucket(
            _build_initial_histogram(values_df, keys, fractions, resolution),
            quantile_keys,
        )
    )
    while not bounds_df.filter("value < upper").isEmpty():
        unresolved_df = broadcast_if_small(bounds_df).filter("value < upper")
        refined_df = _select_rank_bucket(
            _refine_histogram(values_df, unresolved_df, keys, parts), quantile_keys
        )
        bounds_df = materialize_summary(
            bounds_df.filter("value <=> upper").unionByName(refined_df)
        )
    return bounds_df


def _build_histogram(
    values_df: DataFrame, keys: Sequence[str], bucket_sql: str
) -> DataFrame:
    return values_df.groupBy(*keys, F.expr(f"{bucket_sql} AS bucket")).agg(
        F.expr("count(value) AS n"),
        F.expr("min(value) AS low"),
        F.expr("max(value) AS high"),
    )


def _build_initial_histogram(
    values_df: DataFrame,
    keys: Sequence[str],
    fractions: Sequence[float],
    resolution: int,
) -> DataFrame:
    # The natural log of a double is above -746, so the offset preserves the sign of the value.
    bucket_sql = (
        f"coalesce(floor(signum(value) * (ln(abs(value)) + 746) * {resolution:d}), 0)"
    )
    return (
        _build_histogram(values_df, keys, bucket_sql)
        .selectExpr("*", f"sum(n) OVER (PARTITION BY {', '.join(keys)}) AS n_values")
        .selectExpr(
            "*",
            f"explode({array_of(f'{fraction}D' for fraction in fractions)}) AS fraction",
        )
        .selectExpr("*", "greatest(ceil(fraction * n_values), 1) AS rank")
    )


def _refine_histogram(
    values_df: DataFrame, bounds_df: DataFrame, keys: Sequence[str], parts: int
) -> DataFrame:
    ranges_df = bounds_df.withColumnsRenamed(
        {"value": "lower", **{key: f"_{key}" for key in keys}}
    )
    join_conditions = [
        *(f"{key} <=> _{key}" for key in keys),
        "value >= lower",
        "value <= upper",
    ]
    return _build_histogram(
        values_df.join(ranges_df, F.expr(" AND ".join(join_conditions))),
        [*keys, "fraction", "n_values", "rank"],
        f"floor((value - lower) / (upper - lower) * {parts:d})",
    )


def _select_rank_bucket(
    histogram_df: DataFrame, quantile_keys: Sequence[str]
) -> DataFrame:
    """Select the bucket containing each rank, as the quantile's bounds ``value`` and ``upper``.

    The bounds are equal if the rank is first or last in its bucket, whose min and max are known.
    """
    running_total_sql = (
        f"sum(n) OVER (PARTITION BY {', '.join(quantile_keys)} ORDER BY bucket)"
    )
    return (
        histogram_df.selectExpr(
            *quantile_keys,
            "n",
            "low",
            "high",
            f"rank + n - {running_total_sql} AS rank",
        )
        .filter("(rank >= 1 AND rank <= n) OR n_values = 0")
        .selectExpr(
            *quantile_keys,
            "rank",
            "IF(rank = n, high, low) AS value",
            "IF(rank = 1, low, high) AS upper",
        )
    )
