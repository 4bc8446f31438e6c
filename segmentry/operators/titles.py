"""Title viewing metrics by segment.

The viewing table is by far the largest. Its join with the labels is salted, because shared
accounts are hot keys. Popular titles cause skew too, so distinct viewers are always counted using
a key that includes the customer, never by collecting all viewers of a title.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentry.functions.numeric import finite_or_null
from segmentry.operators.balance import HOT_KEY_ROWS, salted_join
from segmentry.operators.bounded import broadcast_if_small
from segmentry.operators.history import expand_to_pairs
from segmentry.operators.markets import MarketConfig, ProfileWindow, market_setting_sql
from segmentry.operators.ranking import top_k, top_k_by_any
from segmentry.operators.segments import window_sum_sql
from segmentry.schema import UNLOAD_KEYS

SECONDS_PER_HOUR = 3600
SECONDS_SQL = finite_or_null("seconds_viewed")

VIEWER_KEYS = [*UNLOAD_KEYS, "customer_id"]
SEGMENT_KEYS = [*UNLOAD_KEYS, "segment_genre_id"]

_CHART_KEYS = [*SEGMENT_KEYS, "content_type"]
_TITLE_COLUMNS = ["tconst", "title", "gti"]
_HOURS_VIEWED_SQL = f"sum({SECONDS_SQL}) / {SECONDS_PER_HOUR} AS hours_viewed"
_CUSTOMERS_VIEWED_SQL = "count(DISTINCT customer_id) AS customers_viewed"


def watched(streams: DataFrame, *columns: str) -> DataFrame:
    """Select viewer keys, ``gti`` and ``columns`` from rows with a non-null customer and title."""
    valid_streams = streams.filter("gti IS NOT NULL AND customer_id IS NOT NULL")
    return valid_streams.selectExpr(*VIEWER_KEYS, "gti", *columns)


def _join_labels(
    streams: DataFrame,
    labels: DataFrame,
    columns: Sequence[str],
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join each viewing row to every distinct label of its customer in the same unload."""
    valid_streams = streams.filter("customer_id IS NOT NULL")
    distinct_labels = labels.selectExpr(*VIEWER_KEYS, *columns).distinct()
    return salted_join(valid_streams, distinct_labels, VIEWER_KEYS, key_rows=key_counts)


def get_popular_titles(
    streams: DataFrame,
    labels: DataFrame,
    viewer_counts: DataFrame,
    markets: Sequence[MarketConfig],
) -> DataFrame:
    """Return hours and viewers per genre segment and title, above the market's ``min_customers``.

    Hot keys come from :func:`compute_viewer_counts` on the same tables, which saves a scan.
    """
    hot_key_counts = viewer_counts.filter("customer_id IS NOT NULL").select(
        *VIEWER_KEYS, "n_rows"
    )
    return (
        _join_labels(streams, labels, ["segment_genre_id"], hot_key_counts)
        .groupBy(*_CHART_KEYS, *_TITLE_COLUMNS)
        .agg(F.expr(_HOURS_VIEWED_SQL), F.expr(_CUSTOMERS_VIEWED_SQL))
        .filter(f"customers_viewed > {market_setting_sql(markets, 'min_customers')}")
    )


def top_titles(popular_titles: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` titles by hours or by customers, per segment and content type.

    ``popular_titles`` is the stored output of :func:`get_popular_titles`.
    """
    tie_breakers = "tconst NULLS LAST, gti NULLS LAST, title NULLS LAST"
    orderings = {
        "rank_by_hours": f"hours_viewed DESC NULLS LAST, {tie_breakers}",
        "rank_by_customers": f"customers_viewed DESC, {tie_breakers}",
    }
    ranked = top_k_by_any(popular_titles, _CHART_KEYS, orderings, k)
    return ranked.selectExpr(
        *_CHART_KEYS, *orderings, *_TITLE_COLUMNS, "hours_viewed", "customers_viewed"
    )


def get_top_titles_by_habit(streams: DataFrame, labels: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` titles by hours per habit segment and streamer level."""
    label_columns = ["segment_habit_id", "is_high_streamer"]
    group_keys = [*UNLOAD_KEYS, *label_columns]
    totals = (
        _join_labels(watched(streams, "title", "seconds_viewed"), labels, label_columns)
        .groupBy(*group_keys, "gti")
        .agg(
            F.expr("max(title) AS title"),
            F.expr(_HOURS_VIEWED_SQL),
            F.expr(_CUSTOMERS_VIEWED_SQL),
        )
    )
    ranked = top_k(totals, group_keys, "hours_viewed DESC NULLS LAST, gti", k)
    return ranked.selectExpr(
        *group_keys, "rank", "gti", "title", "hours_viewed", "customers_viewed"
    )


def _get_segment_members(labels: DataFrame) -> DataFrame:
    """Return one row per customer and genre segment; ``is_first`` flags one row per customer.

    Counting only flagged rows gives distinct customers across segments without a second pass.
    """
    customer_window = f"OVER (PARTITION BY {', '.join(VIEWER_KEYS)})"
    return (
        labels.dropna(subset=VIEWER_KEYS)
        .groupBy(*VIEWER_KEYS, "segment_genre_id")
        .agg(F.expr("max(is_high_streamer) AS level"))
        .selectExpr(
            *VIEWER_KEYS,
            "segment_genre_id",
            f"max(level) {customer_window} = 1 AS is_high",
            f"min(segment_genre_id) {customer_window} = segment_genre_id AS is_first",
        )
    )


def _count_viewers_by_segment(streams: DataFrame, members: DataFrame) -> DataFrame:
    return (
        salted_join(watched(streams), members, VIEWER_KEYS)
        .distinct()
        .groupBy(*SEGMENT_KEYS, "gti")
        .agg(
            F.expr("count(*) AS n_viewers"),
            F.expr("count_if(is_first) AS n_first"),
            F.expr("count_if(is_first AND is_high) AS n_first_high"),
        )
    )


def get_distinctive_titles(
    streams: DataFrame, labels: DataFrame, markets: Sequence[MarketConfig], k: int
) -> DataFrame:
    """Return the top ``k`` titles per genre segment by lift (segment reach / market reach)."""
    members = _get_segment_members(labels)
    segment_sizes = (
        members.groupBy(*SEGMENT_KEYS)
        .agg(F.expr("count(*) AS in_segment"), F.expr("count_if(is_first) AS n_first"))
        .selectExpr(
            *SEGMENT_KEYS, "in_segment", f"{window_sum_sql('n_first')} AS in_market"
        )
    )
    lifts = (
        _count_viewers_by_segment(streams, members)
        .selectExpr("*", f"{window_sum_sql('n_first', 'gti')} AS all_viewers")
        .filter(f"n_viewers > {market_setting_sql(markets, 'min_customers')}")
        .join(broadcast_if_small(segment_sizes), SEGMENT_KEYS)
        .selectExpr("*", "n_viewers / in_segment AS reach")
        .selectExpr("*", "reach / (all_viewers / in_market) AS lift")
    )
    ranked = top_k(lifts, SEGMENT_KEYS, "round(lift, 6) DESC, n_viewers DESC, gti", k)
    return ranked.selectExpr(*SEGMENT_KEYS, "rank", "gti", "n_viewers", "reach", "lift")


def compute_audience_mix(streams: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each title's labelled viewer count, top genre segment and high-streamer share."""
    return (
        _count_viewers_by_segment(streams, _get_segment_members(labels))
        .groupBy(*UNLOAD_KEYS, "gti")
        .agg(
            F.expr("sum(n_first) AS n_viewers"),
            F.expr("count(*) AS n_segments"),
            F.expr(
                "min(struct(-n_viewers, segment_genre_id)).segment_genre_id AS top_segment_id"
            ),
            F.expr("max(n_viewers) / sum(n_first) AS top_share"),
            F.expr("sum(n_first_high) / sum(n_first) AS high_share"),
        )
    )


def rising_titles(
    streams: DataFrame, labels: DataFrame, pairs: Sequence[ProfileWindow], k: int
) -> DataFrame:
    """Return the top ``k`` titles by hours gained, using the previous unload's segment members."""
    join_keys = ["country_code", "prev_end", "customer_id"]
    prev_labels = labels.withColumnRenamed("profile_end", "prev_end").select(
        *join_keys, "segment_genre_id"
    )
    paired_streams = expand_to_pairs(watched(streams, "seconds_viewed"), pairs)
    gains = (
        salted_join(paired_streams, prev_labels.distinct(), join_keys)
        .groupBy(*SEGMENT_KEYS, "gti")
        .agg(
            F.expr(f"coalesce(sum(IF(is_current, NULL, {SECONDS_SQL})), 0) AS prev"),
            F.expr(f"coalesce(sum(IF(is_current, {SECONDS_SQL}, NULL)), 0) AS curr"),
        )
        .filter("curr > prev")
    )
    return top_k(gains, SEGMENT_KEYS, "curr - prev DESC, gti", k).selectExpr(
        *SEGMENT_KEYS,
        "rank",
        "gti",
        f"prev / {SECONDS_PER_HOUR} AS prev_hours",
        f"curr / {SECONDS_PER_HOUR} AS curr_hours",
        f"(curr - prev) / {SECONDS_PER_HOUR} AS hours_gained",
    )


def compute_concept_reach(
    similar_titles: DataFrame, streams: DataFrame, labels: DataFrame
) -> DataFrame:
    """Compute the share of each genre segment that watched any title listed per ``concept_id``."""
    members = labels.selectExpr(*VIEWER_KEYS, "segment_genre_id").distinct()
    segment_sizes = members.groupBy(*SEGMENT_KEYS).agg(
        F.count("*").alias("n_customers")
    )
    return (
        streams.join(
            broadcast_if_small(similar_titles.select("concept_id", "gti")), "gti"
        )
        .selectExpr("concept_id", *VIEWER_KEYS)
        .distinct()
        .join(members, VIEWER_KEYS)
        .groupBy("concept_id", *SEGMENT_KEYS)
        .agg(F.count("*").alias("n_viewers"))
        .join(segment_sizes, SEGMENT_KEYS)
        .selectExpr(
            "concept_id",
            *SEGMENT_KEYS,
            "n_viewers",
            "n_customers",
            "n_viewers / n_customers AS reach",
        )
    )


def approximate_reach(streams: DataFrame, precision: int = 14) -> DataFrame:
    """Return exact row counts and hours per title, with a HyperLogLog estimate of its viewers.

    The sketch has ``2**precision`` registers and is unioned with itself before estimation. This
    selects the estimator that depends only on the set of customers, not on row order.
    """
    return (
        streams.filter("gti IS NOT NULL")
        .groupBy(*UNLOAD_KEYS, "gti")
        .agg(
            F.count("*").alias("n_rows"),
            F.expr(_HOURS_VIEWED_SQL),
            F.hll_sketch_agg("customer_id", precision).alias("sketch"),
        )
        .withColumn(
            "approx_viewers", F.hll_sketch_estimate(F.hll_union("sketch", "sketch"))
        )
        .drop("sketch")
    )


def compute_viewer_counts(
    streams: DataFrame, labels: DataFrame, hot_key_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Compute partial counts for :func:`compute_label_coverage`, with viewing rows as ``n_rows``.

    Accounts above ``hot_key_rows`` get their own row; the rest are aggregated into one per unload.
    """
    hot_account = F.expr(f"IF(viewed > {hot_key_rows:d}, customer_id, NULL) AS account")
    return (
        streams.selectExpr(*VIEWER_KEYS, "1 AS viewed", "0 AS labelled")
        .union(labels.selectExpr(*VIEWER_KEYS, "0", "1"))
        .groupBy(*VIEWER_KEYS)
        .agg(F.sum("viewed").alias("viewed"), F.sum("labelled").alias("labelled"))
        .groupBy(*UNLOAD_KEYS, hot_account)
        .agg(
            F.expr("sum(viewed) AS n_rows"),
            F.expr("count_if(viewed > 0 AND labelled > 0) AS n_matched"),
            F.expr(
                "count_if(labelled = 0 AND customer_id IS NOT NULL) AS n_viewing_only"
            ),
            F.expr("count_if(viewed = 0) AS n_label_only"),
            F.expr("sum(IF(customer_id IS NULL, viewed, 0)) AS n_anonymous_rows"),
        )
        .withColumnRenamed("account", "customer_id")
    )


def compute_label_coverage(viewer_counts: DataFrame) -> DataFrame:
    """Count the customers per unload that have viewing data, a label, or both."""
    totals = (
        F.sum(name).alias(name)
        for name in viewer_counts.drop(*VIEWER_KEYS, "n_rows").columns
    )
    coverage_sql = "try_divide(n_matched, n_matched + n_viewing_only) AS coverage"
    return (
        viewer_counts.groupBy(*UNLOAD_KEYS).agg(*totals).selectExpr("*", coverage_sql)
    )


def reconcile_viewing_time(
    profiles: DataFrame, streams: DataFrame, tolerance_seconds: int
) -> DataFrame:
    """Compare viewing time across both tables and count customers by status per profile unload."""
    status_conditions = {
        "n_profile_only": "NOT in_streams",
        "n_viewing_only": "NOT in_profiles",
        "n_unknown": "in_profiles AND in_streams AND gap IS NULL",
        "n_agree": f"gap <= {tolerance_seconds:d}",
        "n_differ": f"gap > {tolerance_seconds:d}",
    }
    counts = (
        F.expr(f"count_if(customer_id IS NOT NULL AND {condition}) AS {name}")
        for name, condition in status_conditions.items()
    )
    profile_minutes = profiles.selectExpr(
        *VIEWER_KEYS, "true AS is_profile", f"{finite_or_null('minutes_viewed')} AS n"
    )
    stream_seconds = streams.selectExpr(*VIEWER_KEYS, "false", SECONDS_SQL)
    diff_sql = (
        "round(max(IF(is_profile, n, NULL)) * 60) - round(sum(IF(is_profile, NULL, n)))"
    )
    return (
        profile_minutes.union(stream_seconds)
        .groupBy(*VIEWER_KEYS)
        .agg(
            F.expr("bool_or(is_profile) AS in_profiles"),
            F.expr("bool_or(NOT is_profile) AS in_streams"),
            F.expr(f"abs({diff_sql}) AS gap"),
        )
        .groupBy(*UNLOAD_KEYS)
        .agg(F.bool_or("in_profiles").alias("has_profiles"), *counts)
        .filter("has_profiles")
        .drop("has_profiles")
    )
