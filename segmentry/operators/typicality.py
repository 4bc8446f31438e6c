"""Measure how typical members are of their segments, based on membership probability."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentry.operators.bounded import broadcast_if_small
from segmentry.operators.quantiles import exact_quantiles, repartition_for_sketch
from segmentry.operators.ranking import top_k
from segmentry.operators.reshape import explode_by_kind
from segmentry.schema import KINDS, UNLOAD_KEYS

# Round probabilities before comparing them, so that floating-point error cannot reorder members.
DECIMALS = 9

QUARTILES = {"lqt_prob": 0.25, "med_prob": 0.5, "hqt_prob": 0.75}
FIVE_NUMBER_QUANTILES = {"min_prob": 0.0, **QUARTILES, "max_prob": 1.0}

_SEGMENT_KEYS = [*UNLOAD_KEYS, "kind", "segment_id"]
_PEER_GROUP_KEYS = [*_SEGMENT_KEYS, "is_high_streamer"]


def _explode_memberships(labels: DataFrame) -> DataFrame:
    id_columns = [*UNLOAD_KEYS, "customer_id", "is_high_streamer"]
    return explode_by_kind(
        labels, id_columns, segment_id="segment_{kind}_id", value="{kind}_probability"
    )


def _compute_order_statistics(
    labels: DataFrame, fractions: Mapping[str, float]
) -> DataFrame:
    quantiles = exact_quantiles(
        _explode_memberships(labels), _PEER_GROUP_KEYS, list(fractions.values())
    )
    pivot_columns = (
        F.expr(f"max(IF(fraction = {fraction}D, value, NULL)) AS {name}")
        for name, fraction in fractions.items()
    )
    return quantiles.groupBy(*_PEER_GROUP_KEYS, "n_values").agg(*pivot_columns)


def compute_five_number_summary(labels: DataFrame) -> DataFrame:
    """Compute the exact min, quartiles and max of probability per segment and streamer level."""
    return _compute_order_statistics(labels, FIVE_NUMBER_QUANTILES)


def approximate_five_number_summary(labels: DataFrame, rank_error: float) -> DataFrame:
    """Compute the five-number summary in one pass, with quartile ranks within ``rank_error``."""
    percentiles = F.percentile_approx(
        "value", list(QUARTILES.values()), round(1 / rank_error)
    )
    quartiles = (percentiles[i].alias(name) for i, name in enumerate(QUARTILES))
    grouped = repartition_for_sketch(
        _explode_memberships(labels).select(*_PEER_GROUP_KEYS, "value")
    ).groupBy(*_PEER_GROUP_KEYS)
    return grouped.agg(
        F.count("value").alias("n_values"),
        F.min("value").alias("min_prob"),
        *quartiles,
        F.max("value").alias("max_prob"),
    )


def compute_quartile_cuts(labels: DataFrame) -> DataFrame:
    """Compute the three cut points per segment and streamer level, for :func:`with_quartiles`."""
    return _compute_order_statistics(labels, QUARTILES)


def with_quartiles(labels: DataFrame, cuts: DataFrame) -> DataFrame:
    """Add each row's quartile in both of its segments, from 1 (least typical) to 4.

    Both bounds of the second quartile are inclusive, so a group of equal probabilities falls
    entirely in quartile 2. A null probability yields a null quartile.
    """
    cuts = broadcast_if_small(cuts)
    rounded_cuts = [f"round({name}, {DECIMALS}) AS {name}" for name in QUARTILES]
    quartile_sql = "1 + int(compared >= lqt_prob) + int(compared > med_prob) + int(compared > hqt_prob)"
    for kind in KINDS:
        kind_cuts = cuts.filter(f"kind = '{kind}'").selectExpr(
            *UNLOAD_KEYS,
            f"segment_id AS segment_{kind}_id",
            "is_high_streamer",
            *rounded_cuts,
        )
        labels = (
            labels.selectExpr("*", f"round({kind}_probability, {DECIMALS}) AS compared")
            .join(
                kind_cuts,
                [*UNLOAD_KEYS, f"segment_{kind}_id", "is_high_streamer"],
                "left",
            )
            .selectExpr("*", f"{quartile_sql} AS {kind}_prototypical_quartile")
            .drop("compared", *QUARTILES)
        )
    return labels


def get_most_typical_members(labels: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` distinct customers per segment by membership probability."""
    customers = (
        _explode_memberships(labels)
        .filter("value IS NOT NULL")
        .groupBy(*_SEGMENT_KEYS, "customer_id")
        .agg(F.max("value").alias("probability"))
    )
    ranked = top_k(
        customers, _SEGMENT_KEYS, f"round(probability, {DECIMALS}) DESC, customer_id", k
    )
    return ranked.selectExpr(*_SEGMENT_KEYS, "rank", "customer_id", "probability")


def get_borderline_members(scored: DataFrame, min_ratio: float) -> DataFrame:
    """Return rows whose ratio of nearest to second-nearest distance is at least ``min_ratio``."""
    member_columns = ["customer_id", "is_high_streamer"]
    nearest_two = explode_by_kind(
        scored,
        [*UNLOAD_KEYS, *member_columns],
        best="get({kind}_scores, 0)",
        other="get({kind}_scores, 1)",
    )
    return nearest_two.selectExpr(
        *UNLOAD_KEYS,
        "kind",
        *member_columns,
        "best.sid AS segment_id",
        "best.distance AS distance",
        "other.sid AS runner_up_id",
        "other.distance AS runner_up_distance",
    ).filter(F.col("distance") >= F.col("runner_up_distance") * min_ratio)


def compare_runs(standard: DataFrame, trial: DataFrame) -> DataFrame:
    """Count profile rows and their quartile changes per pair of standard and trial segments.

    Both inputs are labels with quartiles and a ``profile_key``. Rows with the same key are
    duplicates of one profile, so they are aggregated to avoid a many-to-many join.
    """
    profile_keys = [*UNLOAD_KEYS, "customer_id", "profile_key"]
    value_columns = {
        "segment": "segment_{kind}_id",
        "quartile": "{kind}_prototypical_quartile",
    }
    standard_long, trial_long = (
        explode_by_kind(labels, profile_keys, **value_columns)
        for labels in (standard, trial)
    )
    quartile_diff_sql = (
        "max(IF(in_trial, quartile, NULL)) - max(IF(in_trial, NULL, quartile))"
    )
    return (
        standard_long.selectExpr("*", "false AS in_trial")
        .union(trial_long.selectExpr("*", "true"))
        .groupBy(*profile_keys, "kind")
        .agg(
            F.expr("max(IF(in_trial, NULL, segment)) AS standard_segment_id"),
            F.expr("max(IF(in_trial, segment, NULL)) AS trial_segment_id"),
            F.expr("greatest(count_if(in_trial), count_if(NOT in_trial)) AS n_copies"),
            F.expr(f"{quartile_diff_sql} AS rise"),
        )
        .groupBy(*UNLOAD_KEYS, "kind", "standard_segment_id", "trial_segment_id")
        .agg(
            F.expr("sum(n_copies) AS n_rows"),
            F.expr("sum(IF(rise > 0, n_copies, 0)) AS n_quartile_up"),
            F.expr("sum(IF(rise < 0, n_copies, 0)) AS n_quartile_down"),
        )
    )
