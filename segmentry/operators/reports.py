"""Viewing statistics per segment, computed from the unscaled measures in the label rows."""

from collections.abc import Iterable

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentry.functions.dates import format_date_tag
from segmentry.functions.numeric import array_of
from segmentry.operators.quantiles import exact_quantiles, repartition_for_sketch
from segmentry.operators.reshape import explode_by_kind, names_array_sql
from segmentry.schema import KINDS, SHARES, UNLOAD_KEYS

_ABSOLUTE_MEASURES = ["minutes_viewed", "titles_viewed", "days_active_rate"]

SUMMARY_MEASURES = _ABSOLUTE_MEASURES + SHARES

# Maps each dashboard category to the measure it shows.
CATEGORIES = {
    "Minutes": "minutes_viewed",
    "Titles": "titles_viewed",
    "% Active Days": "days_active_rate",
    "% Minutes Weekday Night": "minutes_weekday_night",
    "% Minutes Weekend": "minutes_weekend",
    "% Minutes TV": "minutes_tv",
    "% Minutes Movie": "minutes_movie",
    "% Minutes SVOD": "minutes_svod",
    "% Minutes TVOD": "minutes_tvod",
}


def _measures_array_sql(measures: Iterable[str]) -> str:
    """Return SQL for an array of ``measures``, with shares as fractions of the minutes viewed."""
    return array_of(
        (
            f"percentages[{SHARES.index(name)}] / 100D"
            if name in SHARES
            else f"double({name})"
        )
        for name in measures
    )


# Profile columns that the label rows must include for each report.
SUMMARY_INPUTS = [*_ABSOLUTE_MEASURES, "percentages"]
DASHBOARD_INPUTS = [f"{_measures_array_sql(CATEGORIES.values())} AS categories"]

_SEGMENT_KEYS = [*UNLOAD_KEYS, "segment_genre_id"]
_CATEGORY_SQL = f"{names_array_sql(CATEGORIES)}[slot] AS category"


def compute_summary_stats(labels_df: DataFrame) -> DataFrame:
    """Average each summary measure per segment, streamer level and quartile, with subtotals.

    ``labels_df`` must have both quartiles and the :data:`SUMMARY_INPUTS`. ``level`` gives a row's
    grain, which distinguishes a subtotal from the group with a null quartile. Profiles are summed
    once, at the finest grain of both kinds, and only that small result is rolled up.
    """
    finest_grain = [*UNLOAD_KEYS, "is_high_streamer"]
    for kind in KINDS:
        finest_grain += [f"segment_{kind}_id", f"{kind}_prototypical_quartile"]
    measures = [
        *_ABSOLUTE_MEASURES,
        *(f"get(percentages, {i})" for i in range(len(SHARES))),
    ]
    sums_sql = array_of(f"sum({measure})" for measure in measures)
    sums_df = explode_by_kind(
        labels_df.groupBy(*finest_grain).agg(
            F.expr("count(*) AS n"), F.expr(f"{sums_sql} AS sums")
        ),
        [*UNLOAD_KEYS, "is_high_streamer", "n", "sums"],
        segment_id="segment_{kind}_id",
        prototypical_quartile="{kind}_prototypical_quartile",
    )

    base_keys = [*UNLOAD_KEYS, "kind"]
    rollup_keys = ["segment_id", "is_high_streamer", "prototypical_quartile"]
    grouping_sets = [
        [*base_keys, *rollup_keys[:depth]] for depth in range(len(rollup_keys) + 1)
    ]
    level_sql = (
        "array('quartile', 'streamer', 'segment', 'overall')[bit_count(grouping_id())]"
    )
    totals = vector_to_array(Summarizer.sum(F.col("vector"))).alias("totals")
    mean_sql = f"(total, slot) -> total / n_rows / IF(slot < {len(_ABSOLUTE_MEASURES)}, 1, 100)"
    group_cols = [*base_keys, "level", *rollup_keys, "n_rows"]
    mean_cols = (
        f"get(means, {i}) AS mean_{name}" for i, name in enumerate(SUMMARY_MEASURES)
    )
    return (
        sums_df.withColumn("vector", array_to_vector("sums"))
        .groupingSets(grouping_sets, *base_keys, *rollup_keys)
        .agg(F.expr(f"{level_sql} AS level"), F.expr("sum(n) AS n_rows"), totals)
        .selectExpr(*group_cols, f"transform(totals, {mean_sql}) AS means")
        .selectExpr(*group_cols, *mean_cols)
    )


def _with_overall_rows(labels_df: DataFrame) -> DataFrame:
    """Emit each label row twice: with its segment, and with a null segment for the whole unload."""
    segment_sql = "explode(array(segment_genre_id, NULL)) AS segment_genre_id"
    return labels_df.selectExpr(*UNLOAD_KEYS, "categories", segment_sql)


def _aggregate_by_category(
    labels_df: DataFrame, agg_template: str, output_col: str
) -> DataFrame:
    """Apply a SQL aggregate to each category as ``output_col``, per genre segment and overall."""
    aggs_sql = array_of(
        agg_template.format(f"categories[{i}]") for i in range(len(CATEGORIES))
    )
    return (
        _with_overall_rows(labels_df)
        .groupBy(*_SEGMENT_KEYS)
        .agg(F.expr("count(*) AS n_values"), F.expr(f"{aggs_sql} AS figures"))
        .selectExpr(
            *_SEGMENT_KEYS, "n_values", f"posexplode(figures) AS (slot, {output_col})"
        )
        .selectExpr(*_SEGMENT_KEYS, _CATEGORY_SQL, "n_values", output_col)
    )


def compute_dashboard_medians(labels_df: DataFrame) -> DataFrame:
    """Compute the exact median of each category per genre segment and overall (null segment).

    ``labels_df`` must have the :data:`DASHBOARD_INPUTS` and is scanned several times.
    """
    explode_sql = "posexplode(categories) AS (slot, value)"
    values_df = _with_overall_rows(labels_df).selectExpr(*_SEGMENT_KEYS, explode_sql)
    medians_df = exact_quantiles(values_df, [*_SEGMENT_KEYS, "slot"], [0.5])
    return medians_df.selectExpr(
        *_SEGMENT_KEYS, _CATEGORY_SQL, "n_values", "value AS median"
    )


def approximate_dashboard_medians(labels_df: DataFrame, rank_error: float) -> DataFrame:
    """Approximate the dashboard medians in one pass, within ``rank_error`` of the true rank."""
    values_df = repartition_for_sketch(labels_df.select(*_SEGMENT_KEYS, "categories"))
    return _aggregate_by_category(
        values_df, f"percentile_approx({{}}, 0.5, {round(1 / rank_error)})", "median"
    )


def compute_dashboard_stats(
    labels_df: DataFrame, segment_names_df: DataFrame
) -> DataFrame:
    """Combine :func:`compute_dashboard_medians` and the means in long format, with segment names.

    A segment with several names uses the first in code point order; an unnamed one uses its id.
    """
    stat_keys = [*_SEGMENT_KEYS, "category"]
    join_keys = ["country_code", "segment_genre_id"]
    means_df = _aggregate_by_category(labels_df, "avg({})", "value").selectExpr(
        *stat_keys, "value", "'Mean' statistic"
    )
    medians_df = compute_dashboard_medians(labels_df).selectExpr(
        *stat_keys, "median", "'Median'"
    )
    names_df = segment_names_df.groupBy(*join_keys).agg(
        F.expr("min(segment_easy_name) AS name")
    )
    return (
        means_df.union(medians_df)
        .join(names_df, join_keys, "left")
        .selectExpr(
            *UNLOAD_KEYS,
            "country_code AS country",
            "statistic",
            "category",
            f"{format_date_tag('profile_end')} AS date",
            "value",
            "coalesce(name, string(segment_genre_id), 'Overall') AS segment",
            "segment_genre_id",
        )
    )
