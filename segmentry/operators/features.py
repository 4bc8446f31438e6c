"""Build segmentation features from raw viewing profiles.

Each unload is normalised by its own statistics. These are computed from a narrow projection and
joined back as a small table, so the 90-column rows are read once and never shuffled.

The order of the steps matters: the medians and the mean rating use all rows with a customer id,
including outliers; the scaling bounds use only high streamers within the outlier limits; and
incomplete rows are dropped last.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentry.functions.numeric import (
    all_finite,
    array_of,
    finite_or_null,
    is_finite,
    safe_divide,
)
from segmentry.operators.bounded import broadcast_if_small
from segmentry.operators.quantiles import exact_quantiles, repartition_for_sketch
from segmentry.operators.reshape import melt
from segmentry.schema import GENRES, HABITS, PROFILE_FIELDS, SHARES, UNLOAD_KEYS

LOG_OFFSET = 0.001

# A high streamer is at or above the unload's median on both columns.
ACTIVITY_COLUMNS = ["minutes_viewed", "titles_viewed"]
# Columns that are min-max scaled so that high streamers span 0 to 100.
RESCALED_COLUMNS = """
    minutes_viewed titles_viewed avg_awards avg_ratings freq_ratings minutes_per_day
    distinct_streaming_days days_active_rate
""".split()
# Rescaled columns that are not long-tailed, and so skip the log transform.
LOG_EXEMPT_COLUMNS = ["avg_awards", "avg_ratings"]

_HAS_CUSTOMER_ID = "customer_id IS NOT NULL"
_IS_HIGH_STREAMER = " AND ".join(
    f"{name} >= median_{name}" for name in ACTIVITY_COLUMNS
)

# Distinguishes a customer's profile rows, independently of a run's limits and statistics.
PROFILE_KEY = """xxhash64(
    minutes_viewed, titles_viewed, minutes_per_day, distinct_streaming_days, days_active_rate,
    avg_awards, freq_ratings, percentages, given_rating) AS profile_key"""


class OutlierLimits(NamedTuple):
    """Exclusive upper bounds. A profile is an outlier unless it is below both."""

    minutes_per_day: float = 600
    titles_viewed: int = 1000

    def are_met(self) -> str:
        """Return a SQL predicate that is true for non-outliers; a missing value compares as null."""
        return " AND ".join(
            f"{name} < double('{limit}')" for name, limit in self._asdict().items()
        )


DEFAULT_OUTLIER_LIMITS = OutlierLimits()


def _log_transform(name: str) -> str:
    return name if name in LOG_EXEMPT_COLUMNS else f"ln({name} + {LOG_OFFSET}D)"


def _percentages(columns: Sequence[str]) -> str:
    """Return SQL for an array of the given columns as percentages of ``minutes_viewed``."""
    first, *rest = (f"try_divide({name}, minutes_viewed) * 100D" for name in columns)
    # Whole-stage codegen fuses the divisions with the scan into a method too large to JIT-compile.
    # An identity lambda opts this projection out, so Spark generates it as many small methods.
    return array_of([f"transform(array({first}), same -> same)[0]", *rest])


def _all_elements_finite(array_sql: str) -> str:
    """Return a SQL predicate that is true if all array elements are finite.

    Null elements also fail, because ``array_contains`` returns null if it finds a null but no NaN.
    """
    bounds_finite_sql = all_finite(
        [f"array_min({array_sql})", f"array_max({array_sql})"]
    )
    return f"IF(NOT array_contains({array_sql}, double('NaN')), {bounds_finite_sql}, false)"


def feature(name: str) -> str:
    """Return SQL for a feature of a complete row, usable in ``carry`` of :func:`feature_vectors`."""
    if name in SHARES:
        return f"percentages[{SHARES.index(name)}]"
    if name in RESCALED_COLUMNS:
        return f"try_divide({_log_transform(name)} - min_{name}, max_{name} - min_{name}) * 100D"
    return name


# A null flag or null ``days_since_first_stream`` implies a null rescaled column. Using a single IF
# prevents predicate pushdown below the join, which would recompute the percentages.
_IS_COMPLETE = f"""IF(encrypted_customer_id IS NOT NULL AND {all_finite(map(feature, RESCALED_COLUMNS))},
                      {_all_elements_finite("percentages")}, false)"""


def _clean_profiles(profiles: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select the non-share columns, treating NaN and infinity as missing, plus any ``extra_exprs``."""
    active_rate_sql = safe_divide(
        "distinct_streaming_days", finite_or_null("days_since_first_stream")
    )
    return profiles.selectExpr(
        *UNLOAD_KEYS,
        "customer_id",
        "encrypted_customer_id",
        "titles_viewed",
        "distinct_streaming_days",
        "days_since_first_stream",
        f"{finite_or_null('minutes_viewed')} AS minutes_viewed",
        f"{finite_or_null('minutes_per_day')} AS minutes_per_day",
        f"{finite_or_null('avg_ratings')} AS avg_ratings",
        f"coalesce({finite_or_null('avg_awards')}, 0D) AS avg_awards",
        f"coalesce({finite_or_null('freq_ratings')}, 0D) AS freq_ratings",
        f"{active_rate_sql} AS days_active_rate",
        *extra_exprs,
    )


def _with_stats(df: DataFrame, stats: DataFrame) -> DataFrame:
    derived_columns = {
        "given_rating": F.col("avg_ratings"),
        "avg_ratings": F.expr("coalesce(avg_ratings, mean_avg_ratings)"),
        "is_high_streamer": F.expr(f"int({_IS_HIGH_STREAMER})"),
    }
    return df.join(broadcast_if_small(stats), UNLOAD_KEYS, "left").withColumns(
        derived_columns
    )


def _unpivot_activity(profiles: DataFrame) -> DataFrame:
    stack_args = ", ".join(
        f"'{name}', {finite_or_null(f'double({name})')}" for name in ACTIVITY_COLUMNS
    )
    stack_sql = f"stack({len(ACTIVITY_COLUMNS)}, {stack_args}) AS (metric, value)"
    return profiles.filter(_HAS_CUSTOMER_ID).selectExpr(*UNLOAD_KEYS, stack_sql)


def activity_medians(profiles: DataFrame) -> DataFrame:
    """Compute the exact activity medians per unload, as rows of ``metric, n_values, value``."""
    return exact_quantiles(_unpivot_activity(profiles), [*UNLOAD_KEYS, "metric"], [0.5])


def approximate_activity_medians(profiles: DataFrame, rank_error: float) -> DataFrame:
    """Approximate :func:`activity_medians` in one pass, within ``rank_error`` of the true rank."""
    median = F.percentile_approx("value", 0.5, round(1 / rank_error))
    grouped = repartition_for_sketch(_unpivot_activity(profiles)).groupBy(
        *UNLOAD_KEYS, "metric"
    )
    return grouped.agg(F.count("value").alias("n_values"), median.alias("value"))


def _scaling_bound(agg: str, name: str) -> str:
    """Return SQL for the ``min`` or ``max`` of a rescaled column among high streamers."""
    observed_sql = f"{agg}(IF(is_high, {_log_transform(name)}, NULL))"
    if name != "avg_ratings":
        return observed_sql
    # Missing ratings are imputed with the mean, which may be outside the high streamers' range.
    imputed_sql = "IF(bool_or(is_high AND avg_ratings IS NULL), avg(avg_ratings), NULL)"
    return f"array_{agg}(array({observed_sql}, {imputed_sql}))"


def scaling_stats(
    profiles: DataFrame, limits: OutlierLimits = DEFAULT_OUTLIER_LIMITS
) -> DataFrame:
    """Compute the rating imputation value, exact activity medians and scaling bounds per unload.

    ``n_high`` and ``n_low`` count the flagged rows before incomplete ones are dropped.
    """
    medians = broadcast_if_small(activity_medians(profiles))
    df = _clean_profiles(profiles).filter(_HAS_CUSTOMER_ID)
    for name in ACTIVITY_COLUMNS:
        median = medians.filter(f"metric = '{name}'").selectExpr(
            *UNLOAD_KEYS, f"value AS median_{name}"
        )
        df = df.join(median, UNLOAD_KEYS)
    agg_exprs = [
        "count(*) AS n_rows",
        "avg(avg_ratings) AS mean_avg_ratings",
        *(f"max(median_{name}) AS median_{name}" for name in ACTIVITY_COLUMNS),
        *(
            f"{_scaling_bound(agg, name)} AS {agg}_{name}"
            for name in RESCALED_COLUMNS
            for agg in ("min", "max")
        ),
        "count_if(is_high) AS n_high",
        "count_if(NOT is_high) AS n_low",
    ]
    flagged = df.selectExpr(
        "*", f"IF({limits.are_met()}, {_IS_HIGH_STREAMER}, NULL) AS is_high"
    )
    return flagged.groupBy(*UNLOAD_KEYS).agg(*map(F.expr, agg_exprs))


def flag_streamers(profiles: DataFrame, stats: DataFrame) -> DataFrame:
    """Impute missing values and add ``is_high_streamer`` for non-outlier rows with a customer id.

    Here and in the functions below, ``stats`` holds the :func:`scaling_stats` of every unload. The
    flag is null when a missing value prevents it from being determined.
    """
    return _with_stats(
        _clean_profiles(profiles).filter(
            f"{_HAS_CUSTOMER_ID} AND {DEFAULT_OUTLIER_LIMITS.are_met()}"
        ),
        stats,
    )


def _with_percentages(profiles: DataFrame, stats: DataFrame) -> DataFrame:
    return _with_stats(
        _clean_profiles(profiles, f"{_percentages(SHARES)} AS percentages"), stats
    )


def _filter_complete_rows(
    profiles: DataFrame, stats: DataFrame, limits: OutlierLimits
) -> DataFrame:
    is_valid_sql = f"{_HAS_CUSTOMER_ID} AND {limits.are_met()} AND {_IS_COMPLETE}"
    return _with_percentages(profiles, stats).filter(is_valid_sql)


def feature_columns(profiles: DataFrame, stats: DataFrame) -> DataFrame:
    """Return complete rows, with shares as percentages and other measures on the 0 to 100 scale."""
    names = [*PROFILE_FIELDS, "days_active_rate", "is_high_streamer"]
    feature_exprs = (f"{feature(name)} AS {name}" for name in names)
    return _filter_complete_rows(profiles, stats, DEFAULT_OUTLIER_LIMITS).selectExpr(
        *UNLOAD_KEYS, *feature_exprs
    )


def feature_vectors(
    profiles: DataFrame,
    stats: DataFrame,
    carry: Sequence[str] = (),
    limits: OutlierLimits = DEFAULT_OUTLIER_LIMITS,
) -> DataFrame:
    """Build a ``genre_vector`` and a ``habit_vector`` for each complete row.

    ``carry`` lists SQL expressions for pass-through columns. They can reference the unscaled
    measures, the ``percentages`` array of all share columns and the columns of ``stats``. This keeps
    each label with its source row, which a join on ``customer_id`` cannot do for duplicate ids.
    """
    return _filter_complete_rows(profiles, stats, limits).selectExpr(
        *UNLOAD_KEYS,
        "customer_id",
        "is_high_streamer",
        f"slice(percentages, {SHARES.index(GENRES[0]) + 1}, {len(GENRES)}) AS genre_vector",
        f"{array_of(map(feature, HABITS))} AS habit_vector",
        *carry,
    )


def genre_vectors(profiles: DataFrame) -> DataFrame:
    """Build the ``genre_vector`` for each valid row. No per-unload statistics are needed."""
    genres_finite_sql = f"forall({array_of(GENRES)}, minutes -> {is_finite('minutes')})"
    return (
        _clean_profiles(profiles, f"{_percentages(GENRES)} AS genre_vector")
        .filter(
            f"{_HAS_CUSTOMER_ID} AND {DEFAULT_OUTLIER_LIMITS.are_met()} AND minutes_viewed <> 0 AND {genres_finite_sql}"
        )
        .selectExpr(*UNLOAD_KEYS, "customer_id", "genre_vector")
    )


def dropped_rows_report(profiles: DataFrame, stats: DataFrame) -> DataFrame:
    """Count the rows dropped at each stage and the rows kept, per unload."""
    stages = {
        "n_no_customer": "customer_id IS NULL",
        "n_outlier": f"({DEFAULT_OUTLIER_LIMITS.are_met()}) IS NOT TRUE",
        "n_unflagged": "is_high_streamer IS NULL",
        "n_high_dropped": "NOT is_complete AND is_high_streamer = 1",
        "n_low_dropped": "NOT is_complete",
        "n_high_kept": "is_high_streamer = 1",
        "n_low_kept": "true",
    }
    when_clauses = " ".join(
        f"WHEN {condition} THEN {index}"
        for index, condition in enumerate(stages.values())
    )
    counts = (
        F.expr(f"count_if(stage = {index}) AS {name}")
        for index, name in enumerate(stages)
    )
    return (
        _with_percentages(profiles, stats)
        .selectExpr("*", f"{_IS_COMPLETE} AS is_complete")
        .selectExpr(*UNLOAD_KEYS, f"CASE {when_clauses} END AS stage")
        .groupBy(*UNLOAD_KEYS)
        .agg(F.count("*").alias("n_rows"), *counts)
    )


def unpivot_shares(profiles: DataFrame) -> DataFrame:
    """Unpivot the share columns into rows of minutes and fraction, skipping null customer ids."""
    id_columns = [*UNLOAD_KEYS, "customer_id"]
    unpivoted = melt(
        profiles.filter(_HAS_CUSTOMER_ID),
        [*id_columns, "minutes_viewed"],
        SHARES,
        "metric",
    )
    return unpivoted.selectExpr(
        *id_columns,
        "metric",
        f"{finite_or_null('value')} AS minutes",
        f"{safe_divide('value', finite_or_null('minutes_viewed'))} AS share",
    )
