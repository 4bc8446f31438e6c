"""Track label changes between refreshes.

A *label file* holds the labels of one unload. A *pair* is the window of a file whose previous
refresh also has a file. Customers are tracked across files by grouping on their id instead of
joining the files: one shuffle covers all pairs and both kinds, duplicates are removed map-side, and
the aggregation state per customer is at most their distinct segments in two files.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentry.operators.bounded import broadcast_if_small
from segmentry.operators.markets import (
    ProfileWindow,
    filter_windows_with_previous,
    get_unload_keys,
    create_windows_df,
)
from segmentry.operators.reshape import explode_by_kind
from segmentry.operators.segments import explode_memberships, sizes, window_sum_sql
from segmentry.schema import UNLOAD_KEYS

PAIR_KEYS = [*UNLOAD_KEYS, "prev_end"]
CUSTOMER_KEYS = ["country_code", "customer_id"]


def _get_prev_and_curr_labels(
    labels: DataFrame, pairs: Sequence[ProfileWindow], fields: str
) -> DataFrame:
    """Collect the labels of each pair and customer into ``prev`` and ``curr`` arrays."""
    return (
        expand_to_pairs(labels, pairs)
        .groupBy(*PAIR_KEYS, "customer_id")
        .agg(
            F.expr(f"collect_set(IF(is_current, NULL, struct({fields}))) AS prev"),
            F.expr(f"collect_set(IF(is_current, struct({fields}), NULL)) AS curr"),
        )
    )


def _transition_counts(labels: DataFrame, pairs: Sequence[ProfileWindow]) -> DataFrame:
    customers = _get_prev_and_curr_labels(
        labels, pairs, "segment_genre_id genre, segment_habit_id habit"
    )
    segment_exprs = {
        "prev": "array_distinct(prev.{kind})",
        "curr": "array_distinct(curr.{kind})",
    }
    return (
        explode_by_kind(customers, PAIR_KEYS, **segment_exprs)
        .filter("size(prev) + size(curr) > 0")
        .selectExpr(
            *PAIR_KEYS, "kind", "curr", "explode_outer(prev) AS prev_segment_id"
        )
        .selectExpr(
            *PAIR_KEYS,
            "kind",
            "prev_segment_id",
            "explode_outer(curr) AS curr_segment_id",
        )
        .groupBy(*PAIR_KEYS, "kind", "prev_segment_id", "curr_segment_id")
        .agg(F.count("*").alias("n_customers"))
    )


def transitions(labels: DataFrame, pairs: Sequence[ProfileWindow]) -> DataFrame:
    """Count customers by previous and current segment, with their share of the previous segment.

    The previous segment is null for new customers; the current segment is null for churned ones.
    """
    prev_total_sql = window_sum_sql("n_customers", "kind", "prev_segment_id")
    return _transition_counts(labels, pairs).selectExpr(
        "*", f"n_customers / {prev_total_sql} AS share"
    )


def expand_to_pairs(df: DataFrame, pairs: Sequence[ProfileWindow]) -> DataFrame:
    """Repeat each row for every pair that its unload belongs to, keyed by that pair's dates.

    ``is_current`` is true for rows from the pair's later unload and false for the earlier one.
    """
    pair_unloads = broadcast_if_small(
        create_windows_df(df.sparkSession, pairs)
    ).selectExpr(
        *PAIR_KEYS,
        "stack(2, profile_end, true, prev_end, false) AS (own_end, is_current)",
    )
    renamed = df.withColumnRenamed("profile_end", "own_end")
    return renamed.join(pair_unloads, ["country_code", "own_end"]).drop("own_end")


def streamer_transitions(
    labels: DataFrame, pairs: Sequence[ProfileWindow]
) -> DataFrame:
    """Compute the fractions of each previous streamer level that are now high, low or churned.

    A fraction is null, rather than zero, if no customer made that transition.
    """
    prev_level_sql = (
        "CASE prev WHEN 1 THEN 'high' WHEN 0 THEN 'low' ELSE 'joined' END AS prev_level"
    )
    return (
        expand_to_pairs(labels, pairs)
        .groupBy(*UNLOAD_KEYS, "customer_id")
        .agg(
            F.expr("max(IF(is_current, NULL, is_high_streamer)) AS prev"),
            F.expr("max(IF(is_current, is_high_streamer, NULL)) AS curr"),
        )
        .groupBy(*UNLOAD_KEYS, F.expr(prev_level_sql))
        .agg(
            F.expr("count(*) AS n_customers"),
            F.expr("sum(IF(curr = 1, 1, NULL)) / count(*) AS to_high"),
            F.expr("sum(IF(curr = 0, 1, NULL)) / count(*) AS to_low"),
            F.expr("sum(IF(curr IS NULL, 1, NULL)) / count(*) AS churned"),
        )
    )


def retention(labels: DataFrame, pairs: Sequence[ProfileWindow]) -> DataFrame:
    """Count customers who stayed, moved or churned, by previous genre segment and quartile."""
    return (
        _get_prev_and_curr_labels(
            labels, pairs, "segment_genre_id, genre_prototypical_quartile"
        )
        .selectExpr(
            *UNLOAD_KEYS,
            "curr.segment_genre_id AS segments",
            "inline(prev) AS (prev_segment_id, prev_quartile)",
        )
        .selectExpr("*", "array_contains(segments, prev_segment_id) AS stayed")
        .groupBy(*UNLOAD_KEYS, "prev_segment_id", "prev_quartile")
        .agg(
            F.expr("count(*) AS n_customers"),
            F.expr("count_if(stayed) AS n_stayed"),
            F.expr("count_if(NOT stayed AND size(segments) > 0) AS n_moved"),
            F.expr("count_if(size(segments) = 0) AS n_churned"),
            F.expr("count_if(stayed) / count(*) AS stay_rate"),
        )
    )


def size_history(labels: DataFrame) -> DataFrame:
    """Compute segment sizes per file, with the change since the market's previous file."""
    prev_end_sql = """max(profile_end) OVER (
        PARTITION BY country_code ORDER BY unix_date(profile_end)
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    last_seen_sql = """lag(struct(profile_end, n_customers)) OVER (
        PARTITION BY country_code, kind, segment_id ORDER BY profile_end)"""
    change_sql = """CASE
        WHEN last_seen.profile_end = earlier_end THEN n_customers - last_seen.n_customers
        WHEN earlier_end IS NOT NULL THEN n_customers END"""
    return (
        sizes(labels)
        .selectExpr(
            "*", f"{prev_end_sql} AS earlier_end", f"{last_seen_sql} AS last_seen"
        )
        .selectExpr("* EXCEPT (last_seen)", f"{change_sql} AS n_change")
    )


def get_segment_spells(labels: DataFrame) -> DataFrame:
    """Return each customer's runs of consecutive files in the same genre segment."""
    window_sql = "OVER (PARTITION BY country_code ORDER BY profile_end)"
    file_order_exprs = [
        f"row_number() {window_sql} AS file_no",
        f"lead(1) {window_sql} IS NULL AS is_latest",
    ]
    files = (
        labels.selectExpr(*UNLOAD_KEYS).distinct().selectExpr("*", *file_order_exprs)
    )
    # Gaps and islands: the file number minus the segment's row number is constant within a run.
    run_id_sql = """file_no - row_number() OVER (
        PARTITION BY country_code, customer_id, segment_genre_id ORDER BY file_no)"""
    return (
        labels.join(broadcast_if_small(files), UNLOAD_KEYS)
        .groupBy(*CUSTOMER_KEYS, "file_no", "profile_end", "is_latest")
        .agg(F.expr("min(segment_genre_id) AS segment_genre_id"))
        .selectExpr("*", f"{run_id_sql} AS run")
        .groupBy(*CUSTOMER_KEYS, "segment_genre_id", "run")
        .agg(
            F.expr("min(profile_end) AS first_end"),
            F.expr("max(profile_end) AS last_end"),
            F.expr("int(count(*)) AS n_refreshes"),
            F.expr("bool_or(is_latest) AS is_current"),
        )
        .select(
            *CUSTOMER_KEYS,
            "first_end",
            "last_end",
            "segment_genre_id",
            "n_refreshes",
            "is_current",
        )
    )


def forecast_segment_sizes(
    labels: DataFrame, windows: Sequence[ProfileWindow], steps: int
) -> DataFrame:
    """Forecast segment sizes for the next ``steps`` refreshes from the observed transition rates.

    Assumes no new customers; churned customers accumulate in the null segment. Spark aggregates the
    history into one small transition matrix per market and kind, which a task applies iteratively.
    """
    group_keys = ["country_code", "kind"]
    transition_counts = (
        _transition_counts(
            labels, filter_windows_with_previous(windows, get_unload_keys(windows))
        )
        .filter("prev_segment_id IS NOT NULL")
        .selectExpr(
            *group_keys,
            "prev_segment_id AS origin",
            "curr_segment_id AS target",
            "n_customers",
        )
    )
    latest_windows = {
        window.country_code: window for window in sorted(windows)
    }.values()
    latest_windows_df = broadcast_if_small(
        create_windows_df(labels.sparkSession, latest_windows)
    )
    initial_sizes = (
        explode_memberships(labels.join(latest_windows_df, UNLOAD_KEYS, "left_semi"))
        .groupBy(*group_keys, F.expr("segment_id AS target"))
        .agg(F.count_distinct("customer_id").alias("n_customers"))
    )

    def forecast_group(key: tuple[pa.Scalar, ...], flows: pa.Table) -> pa.Table:
        segments, expected_sizes = _project_sizes(flows.to_pylist(), steps)
        step_indices, segment_indices = np.nonzero(expected_sizes > 0)
        columns = {
            name: pa.repeat(value, len(step_indices))
            for name, value in zip(group_keys, key)
        }
        columns["step"] = pa.array(step_indices + 1, pa.int32())
        columns["segment_id"] = pa.array(segments, pa.int64()).take(segment_indices)
        columns["expected_customers"] = expected_sizes[step_indices, segment_indices]
        return pa.table(columns)

    grouped = transition_counts.unionByName(
        initial_sizes, allowMissingColumns=True
    ).groupBy(*group_keys)
    return grouped.applyInArrow(
        forecast_group,
        "country_code string, kind string, step int, segment_id bigint, expected_customers double",
    )


def _project_sizes(
    flows: list[dict], steps: int
) -> tuple[list[int | None], np.ndarray]:
    """Run a Markov chain. Flows with a null origin are initial sizes; the rest are transitions."""
    segment_ids = {flow[field] for flow in flows for field in ("origin", "target")}
    segments = [None, *sorted(segment_ids - {None})]
    segment_index = {segment: index for index, segment in enumerate(segments)}
    counts = np.zeros((len(segments), len(segments)))
    for flow in flows:
        counts[segment_index[flow["origin"]], segment_index[flow["target"]]] += flow[
            "n_customers"
        ]
    expected_sizes = [counts[0].copy()]
    counts[0] = 0
    # Treat churn and segments with no observed outgoing transitions as absorbing states.
    counts += np.diag(counts.sum(axis=1) == 0)
    transition_matrix = counts / counts.sum(axis=1, keepdims=True)
    for _ in range(steps):
        expected_sizes.append(expected_sizes[-1] @ transition_matrix)
    return segments, np.array(expected_sizes)[1:]


def segments_as_of(labels: DataFrame, windows: Sequence[ProfileWindow]) -> DataFrame:
    """Return each customer's latest genre segment as of each window end. Ties go to the lowest id."""
    labels_as_of_sql = "filter(history, label -> label.file_end <= profile_end)"
    sort_key_sql = (
        "label -> struct(-unix_date(label.file_end), label.segment_genre_id AS segment)"
    )
    latest_sql = f"array_min(transform({labels_as_of_sql}, {sort_key_sql})).segment AS segment_genre_id"
    history = F.expr(
        "collect_set(struct(profile_end AS file_end, segment_genre_id)) AS history"
    )
    windows_df = broadcast_if_small(create_windows_df(labels.sparkSession, windows))
    max_end_by_market = dict(sorted(get_unload_keys(windows)))
    predicates = (
        "country_code = '%s' AND profile_end <= '%s'" % cutoff
        for cutoff in max_end_by_market.items()
    )
    filtered_labels = labels.filter(" OR ".join(predicates) or "false")
    customers = (
        filtered_labels.groupBy(*CUSTOMER_KEYS)
        .agg(history)
        .join(windows_df, "country_code")
    )
    return customers.selectExpr(*UNLOAD_KEYS, "customer_id", latest_sql)


def current_labels(labels: DataFrame) -> DataFrame:
    """Return the latest label by ``as_of`` and the earliest ``first_seen`` per market and customer.

    Ties go to the lowest segment ids, then to the high streamer. The result can be re-aggregated
    with new labels for incremental updates.
    """
    latest_label_sql = """min(struct(
        -unix_date(as_of), segment_genre_id, segment_habit_id, -is_high_streamer AS level, as_of
    ))"""
    return (
        labels.groupBy(*CUSTOMER_KEYS)
        .agg(
            F.expr(f"{latest_label_sql} AS winner"),
            F.expr("min(first_seen) AS first_seen"),
        )
        .selectExpr(
            *CUSTOMER_KEYS,
            "winner.as_of",
            "winner.segment_genre_id",
            "winner.segment_habit_id",
            "-winner.level AS is_high_streamer",
            "first_seen",
        )
    )


def standing_labels(labels: DataFrame) -> DataFrame:
    """Return :func:`current_labels`, using ``profile_end`` as both ``as_of`` and ``first_seen``."""
    dated_labels = labels.selectExpr(
        "*", "profile_end AS as_of", "profile_end AS first_seen"
    )
    return current_labels(dated_labels)


def merge_labels(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert incoming :func:`standing_labels` into existing ones, with a change type per customer.

    ``is_changed`` is true if the row differs from the existing one, even if only by date.
    """
    label_sql = "struct(segment_genre_id, segment_habit_id, as_of)"
    change_type_sql = """CASE
        WHEN old IS NULL THEN 'inserted'
        WHEN new IS NULL OR new.as_of < old.as_of THEN 'kept'
        WHEN new.segment_genre_id = old.segment_genre_id
         AND new.segment_habit_id = old.segment_habit_id THEN 'confirmed'
        ELSE 'updated' END"""
    return (
        existing.selectExpr(*CUSTOMER_KEYS, f"{label_sql} AS old")
        .join(
            incoming.selectExpr(*CUSTOMER_KEYS, f"{label_sql} AS new"),
            CUSTOMER_KEYS,
            "full",
        )
        .selectExpr("*", f"{change_type_sql} AS change")
        .selectExpr("*", "IF(change = 'kept', old, new) AS winner")
        .selectExpr(
            *CUSTOMER_KEYS,
            "winner.*",
            "change",
            "old.segment_genre_id AS old_genre_id",
            "old.segment_habit_id AS old_habit_id",
            "NOT winner <=> old AS is_changed",
        )
    )


def mark_labels_unchanged(existing: DataFrame) -> DataFrame:
    """Mark customers with no incoming row as kept, like :func:`merge_labels` but without a join."""
    return existing.selectExpr(
        *[
            *CUSTOMER_KEYS,
            "segment_genre_id",
            "segment_habit_id",
            "as_of",
            "'kept' AS change",
        ],
        *["segment_genre_id AS old_genre_id", "segment_habit_id AS old_habit_id"],
    )
