"""Jobs that score current profiles against the stored centroids and analyse the results.

Pass ``market`` or ``end_date`` to read and score only the matching profiles.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from segmentry.functions.vectors import Metric
from segmentry.operators import reports, scoring, segments, typicality
from segmentry.plans.inputs import (
    compute_dashboard_labels,
    compute_current_labels,
    scored_profiles,
    load_vectors_and_centres,
)
from segmentry.schema import UNLOAD_KEYS
from segmentry.sources.tables import Tables
from segmentry.workspace import materialize


def link_function_scores(
    spark: SparkSession,
    data_dir: str,
    links: Sequence[str] = ("sqre_inverse", "sqrt_inverse"),
    market: str | None = None,
    end_date: str | None = None,
) -> DataFrame:
    """Compute habit scores with alternative link functions, one ``p_<link>`` column for each."""
    link_functions = {f"p_{name}": scoring.get_link(name) for name in links}
    tables = Tables(spark, data_dir).with_profiles_of(market, end_date)
    scored_df = scored_profiles(tables, ["habit"], links=link_functions)
    return scored_df.selectExpr(
        *UNLOAD_KEYS, "customer_id", "is_high_streamer", "inline(habit_scores)"
    )


def distance_metric_assignments(
    spark: SparkSession,
    data_dir: str,
    metrics: Sequence[str] | Mapping[str, Metric] = ("manhattan", "cosine"),
    market: str | None = None,
    end_date: str | None = None,
) -> DataFrame:
    """Assign genre segments using other distance metrics: built-in names or ``{name: function}``."""
    resolved_metrics = scoring.resolve_metrics(metrics)
    tables = Tables(spark, data_dir).with_profiles_of(market, end_date)
    vectors, centroids = load_vectors_and_centres(tables, ["genre"])
    return scoring.assign_by_metrics(vectors, centroids["genre"], resolved_metrics)


def probability_five_numbers(
    spark: SparkSession,
    data_dir: str,
    market: str | None = None,
    end_date: str | None = None,
) -> DataFrame:
    """Compute exact five-number summaries of membership probability by segment and streamer level."""
    tables = Tables(spark, data_dir).with_profiles_of(market, end_date)
    return typicality.compute_five_number_summary(
        materialize(compute_current_labels(tables))
    )


def approx_probability_quartiles(
    spark: SparkSession,
    data_dir: str,
    rank_error: float = 0.0001,
    market: str | None = None,
    end_date: str | None = None,
) -> DataFrame:
    """Estimate the quartile cut points of membership probability, with the exact min and max."""
    tables = Tables(spark, data_dir).with_profiles_of(market, end_date)
    return typicality.approximate_five_number_summary(
        compute_current_labels(tables), rank_error
    )


def approx_segment_medians(
    spark: SparkSession,
    data_dir: str,
    rank_error: float = 0.0001,
    market: str | None = None,
    end_date: str | None = None,
) -> DataFrame:
    """Estimate the dashboard's nine medians per genre segment and overall."""
    tables = Tables(spark, data_dir).with_profiles_of(market, end_date)
    return reports.approximate_dashboard_medians(
        compute_dashboard_labels(tables), rank_error
    )


def genre_habit_crosstab(
    spark: SparkSession,
    data_dir: str,
    market: str | None = None,
    end_date: str | None = None,
) -> DataFrame:
    """Cross-tabulate genre and habit segments, with the customer count and lift for each pair."""
    tables = Tables(spark, data_dir).with_profiles_of(market, end_date)
    return segments.compute_crosstab(compute_current_labels(tables))


def prototypical_members(
    spark: SparkSession,
    data_dir: str,
    k: int = 100,
    market: str | None = None,
    end_date: str | None = None,
) -> DataFrame:
    """Return the most typical customers of each segment, for recruiting research panels."""
    tables = Tables(spark, data_dir).with_profiles_of(market, end_date)
    return typicality.get_most_typical_members(compute_current_labels(tables), k)


def borderline_members(
    spark: SparkSession,
    data_dir: str,
    min_ratio: float = 0.9,
    market: str | None = None,
    end_date: str | None = None,
) -> DataFrame:
    """Return customers near a segment boundary, along with their second-nearest segment."""
    tables = Tables(spark, data_dir).with_profiles_of(market, end_date)
    scored_df = scored_profiles(tables, links={}, n_nearest=2)
    return typicality.get_borderline_members(scored_df, min_ratio)


def segment_genre_index(
    spark: SparkSession,
    data_dir: str,
    k: int = 5,
    market: str | None = None,
    end_date: str | None = None,
) -> DataFrame:
    """Return the genres that each segment over-indexes on most, to help name the segment."""
    tables = Tables(spark, data_dir).with_profiles_of(market, end_date)
    scored_df = scored_profiles(tables, n_nearest=1)
    return segments.genre_index(scoring.label(scored_df), k)


def cross_market_segment_match(
    spark: SparkSession,
    data_dir: str,
    market: str | None = None,
    end_date: str | None = None,
) -> DataFrame:
    """Match segments across markets by scoring customers against other markets' centroids."""
    tables = Tables(spark, data_dir).with_profiles_of(market, end_date)
    vectors, centroids = load_vectors_and_centres(tables, ["genre"])
    return segments.match_across_markets(vectors, centroids["genre"])
