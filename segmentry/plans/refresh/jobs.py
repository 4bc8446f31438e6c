"""The end-to-end refresh job, and standalone jobs for each of its outputs.

The ``settings`` argument, where accepted, maps :class:`RefreshSettings` field names to values.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from segmentry.operators import (
    features,
    history,
    reports,
    scoring,
    segments,
    typicality,
)
from segmentry.operators.bounded import materialize_summary
from segmentry.operators.markets import with_window_dates
from segmentry.plans.inputs import compute_dashboard_labels, compute_current_labels
from segmentry.plans.refresh import steps
from segmentry.plans.refresh.settings import RefreshSettings
from segmentry.schema import SCORE_FIELDS, TABLES, UNLOAD_KEYS
from segmentry.session import run_concurrently
from segmentry.sources import publications
from segmentry.sources.buckets import Buckets
from segmentry.sources.partitioned import (
    PartitionedTable,
    partition_filter,
    collect_partitions,
)
from segmentry.sources.refresh_store import WINDOW_KEYS, RefreshStore, window_partitions
from segmentry.sources.tables import Tables
from segmentry.workspace import materialize, resolve_output_folder

_CURRENT_LABEL_FIELDS = {
    "country_code": "string",
    "customer_id": "bigint",
    "segment_genre_id": "bigint",
    "segment_habit_id": "bigint",
    "as_of": "date",
    "bucket": "int",
}
_TRIAL_SETTINGS = {
    "max_minutes_per_day": 480,
    "max_titles_viewed": 2000,
    "metric": "manhattan",
    "link": "sqre_inverse",
}


def quarterly_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
    settings: Mapping | None = None,
) -> DataFrame:
    """Run scoring and reporting for every market and end date, and return each output's row count.

    With ``resume``, windows fully scored by a previous run are not rescored.
    """
    config = RefreshSettings(**settings or {})
    tables = Tables(spark, data_dir)
    store = RefreshStore(spark, resolve_output_folder(spark, output_dir))
    windows = tables.windows("viewer_profiles")
    pending_windows = (
        steps.find_unscored_windows(store, windows, config) if resume else windows
    )
    steps.run_scoring_step(tables, store, pending_windows, config)
    return steps.ReportStep(tables, store, windows, config).run()


def segment_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Mapping | None = None,
) -> DataFrame:
    """Run the scoring step on all profiles, write scores and labels, and return the stored labels."""
    config = RefreshSettings(**settings or {})
    return steps.score_all(
        Tables(spark, data_dir), resolve_output_folder(spark, output_dir), config
    )


def refresh_restart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Mapping | None = None,
) -> DataFrame:
    """Resume the refresh in ``output_dir`` and compare its labels with the previous refresh.

    Only windows with missing or incomplete scores and labels are rescored. Without an
    ``output_dir`` there is no interrupted run to resume, so the scoring step first runs in full.
    """
    config = RefreshSettings(**settings or {})
    folder = resolve_output_folder(spark, output_dir)
    if output_dir is None:
        segment_refresh(spark, data_dir, folder, settings)
    tables = Tables(spark, data_dir)
    store = RefreshStore(spark, folder)
    windows = tables.windows("viewer_profiles")
    steps.run_scoring_step(
        tables, store, steps.find_unscored_windows(store, windows, config), config
    )
    report_step = steps.ReportStep(tables, store, windows, config)
    report_step.write_transitions()
    return report_step.transitions


def refresh_settings_impact(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Mapping = _TRIAL_SETTINGS,
) -> DataFrame:
    """Count the profiles that gain, lose or change segment or quartile under alternative settings.

    The trial's scores and labels are written under ``trial``. Standard outputs are not modified.
    """
    config = RefreshSettings(**settings)
    tables = Tables(spark, data_dir)
    store = RefreshStore(spark, f"{resolve_output_folder(spark, output_dir)}/trial")

    def add_quartiles(labels_df: DataFrame) -> DataFrame:
        return typicality.with_quartiles(
            labels_df, typicality.compute_quartile_cuts(labels_df)
        )

    def run_baseline() -> DataFrame:
        return add_quartiles(
            materialize(compute_current_labels(tables, [features.PROFILE_KEY]))
        )

    def run_trial() -> DataFrame:
        windows = tables.windows("viewer_profiles")
        steps.run_scoring_step(tables, store, windows, config)
        return add_quartiles(store.labels.read(window_partitions(windows)))

    return typicality.compare_runs(*run_concurrently(spark, [run_baseline, run_trial]))


def refresh_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profile and comparison windows of every past and pending refresh."""
    tables = Tables(spark, data_dir)
    pending_df, past_df = (
        tables[name].select(*UNLOAD_KEYS)
        for name in ("viewer_profiles", "label_archive")
    )
    return with_window_dates(pending_df.union(past_df).distinct(), tables.markets)


def segment_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the distance and probability for every customer-segment pair, and read them back."""
    tables = Tables(spark, data_dir)
    store = RefreshStore(spark, resolve_output_folder(spark, output_dir))
    windows = tables.windows("viewer_profiles")
    scored_df, _ = steps.score_windows(tables, windows)
    store.write_scores(scoring.explode_scores(scored_df, WINDOW_KEYS), windows)
    return store.read_scores(windows).selectExpr(*UNLOAD_KEYS, "kind", *SCORE_FIELDS)


def _build_label_file_rows(tables: Tables) -> DataFrame:
    labels_df = materialize(compute_current_labels(tables))
    return steps.build_label_file_rows(
        labels_df, typicality.compute_quartile_cuts(labels_df), tables.markets
    )


def quartile_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign quartiles by how typical customers are of both their segments, and publish the label file."""
    tables = Tables(spark, data_dir)
    store = RefreshStore(spark, resolve_output_folder(spark, output_dir))
    labels_df = materialize(compute_current_labels(tables))
    cut_points_df = materialize_summary(typicality.compute_quartile_cuts(labels_df))
    label_file_df = steps.build_label_file_rows(
        labels_df, cut_points_df, tables.markets
    )
    return steps.write_label_outputs(
        store, label_file_df, collect_partitions(cut_points_df, UNLOAD_KEYS)
    )


def _publish_report(
    report: publications.Report,
    report_df: DataFrame,
    tables: Tables,
    output_dir: str | None,
) -> DataFrame:
    materialized_df = materialize(report_df)
    report.publish(
        materialized_df, tables.markets, resolve_output_folder(tables.spark, output_dir)
    )
    return materialized_df


def segment_sizes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the absolute and relative size of every genre and habit segment."""
    tables = Tables(spark, data_dir)
    return _publish_report(
        publications.SIZES,
        segments.sizes(compute_current_labels(tables)),
        tables,
        output_dir,
    )


def segment_summary_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the means of 81 viewing metrics per segment, streamer level and quartile, with subtotals."""
    tables = Tables(spark, data_dir)
    labels_df = materialize(compute_current_labels(tables, reports.SUMMARY_INPUTS))
    ranked_df = typicality.with_quartiles(
        labels_df, typicality.compute_quartile_cuts(labels_df)
    )
    return _publish_report(
        publications.SUMMARY_STATS,
        reports.compute_summary_stats(ranked_df),
        tables,
        output_dir,
    )


def app_stats_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the long-format dashboard report: mean and median of nine metrics per named segment."""
    tables = Tables(spark, data_dir)
    labels_df = materialize(compute_dashboard_labels(tables))
    stats_df = reports.compute_dashboard_stats(
        labels_df, tables.optional("segment_names")
    )
    return _publish_report(publications.DASHBOARD, stats_df, tables, output_dir).drop(
        *UNLOAD_KEYS
    )


def label_store_overwrite(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a refresh to the label store, overwriting only its market and end date partitions.

    The store is seeded from the archive. Returns the full contents of the updated store.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    store = PartitionedTable(
        spark, f"{folder}/label_store", TABLES["label_archive"], UNLOAD_KEYS
    )
    seed_store = partial(store.add_missing_partitions, tables["label_archive"])
    labels_df, _ = run_concurrently(
        spark, [partial(_build_label_file_rows, tables), seed_store]
    )
    store.replace_partitions(labels_df)
    return store.read()


def label_file_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each archived refresh as a single file for downstream systems, and read the lines back."""
    labels_df = Tables(spark, data_dir)["label_archive"]
    folder = resolve_output_folder(spark, output_dir)
    file_names = publications.publish_label_files(
        labels_df, folder, collect_partitions(labels_df, UNLOAD_KEYS)
    )
    return publications.read_label_files(spark, folder, file_names)


def label_change_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert a refresh into the current label table (one row per customer) and flag the changes.

    Each market is seeded from the archive. Only buckets with incoming customers are merged, and
    only those with a changed label are overwritten, after the merge result is fully materialized.
    """
    tables = Tables(spark, data_dir)
    path = f"{resolve_output_folder(spark, output_dir)}/standing_labels"
    buckets = Buckets.of_table(spark, path, tables.path("label_archive"))
    table = PartitionedTable(
        spark, path, _CURRENT_LABEL_FIELDS, ["country_code", "bucket"]
    )

    def get_latest_labels(labels_df: DataFrame) -> DataFrame:
        return history.standing_labels(labels_df).withColumn(
            "bucket", buckets.of("customer_id")
        )

    incoming_df, _ = run_concurrently(
        spark,
        [
            lambda: materialize(get_latest_labels(compute_current_labels(tables))),
            lambda: table.add_missing_partitions(
                get_latest_labels(tables["label_archive"]), depth=1
            ),
        ],
    )
    affected_partitions = collect_partitions(incoming_df, table.partition_by)
    merged_df = history.merge_labels(table.read(affected_partitions), incoming_df)
    merged_df = materialize(merged_df.withColumn("bucket", buckets.of("customer_id")))
    changed_partitions = collect_partitions(
        merged_df.filter("is_changed"), table.partition_by
    )
    table.replace_partitions(
        merged_df.filter(partition_filter(table.partition_by, changed_partitions))
    )
    unaffected_df = table.read().filter(
        f"NOT {partition_filter(table.partition_by, affected_partitions)}"
    )
    return merged_df.drop("bucket", "is_changed").union(
        history.mark_labels_unchanged(unaffected_df)
    )
