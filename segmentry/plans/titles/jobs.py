"""Jobs on ``title_streams``, which holds viewing time per customer and title."""

from pyspark.sql import DataFrame, SparkSession

from segmentry.operators import campaigns, overlap, titles
from segmentry.operators.bounded import materialize_summary
from segmentry.operators.markets import (
    filter_windows_with_previous,
    get_unload_keys,
    collect_windows,
)
from segmentry.plans.inputs import compute_current_labels
from segmentry.plans.text.jobs import find_similar_titles
from segmentry.schema import UNLOAD_KEYS
from segmentry.session import run_concurrently
from segmentry.sources import publications
from segmentry.sources.partitioned import (
    PartitionedTable,
    partition_filter,
    partition_filter_from_df,
)
from segmentry.sources.tables import Tables
from segmentry.workspace import materialize, resolve_output_folder


def _load_streams_for_unloads(tables: Tables, other: str) -> DataFrame:
    """Load streams for the unloads in the ``other`` table, since only those can match a label."""
    return tables["title_streams"].filter(
        partition_filter_from_df(tables[other], UNLOAD_KEYS)
    )


def top_titles_by_segment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 100
) -> DataFrame:
    """Publish each archived genre segment's most watched titles, by hours and by customers.

    Label coverage is computed before ranking, since the rankings include only labelled viewers.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    labels = tables["label_archive"]
    markets = tables.markets
    viewer_counts = materialize_summary(
        titles.compute_viewer_counts(tables["title_streams"], labels)
    )

    def publish_coverage() -> None:
        has_streams = "n_matched + n_viewing_only + n_anonymous_rows > 0"
        publications.COVERAGE.publish(
            titles.compute_label_coverage(viewer_counts).filter(has_streams),
            markets,
            folder,
        )

    def publish_titles() -> DataFrame:
        matched_windows = collect_windows(
            viewer_counts.filter("n_matched > 0"), markets
        )
        streams = tables["title_streams"].filter(
            partition_filter(UNLOAD_KEYS, get_unload_keys(matched_windows))
        )
        popular_titles = materialize(
            titles.get_popular_titles(streams, labels, viewer_counts, markets)
        )
        rankings = titles.top_titles(popular_titles, k)
        publications.TOP_TITLES.publish(rankings, markets, folder, matched_windows)
        return rankings

    return run_concurrently(spark, [publish_coverage, publish_titles])[-1]


def top_titles_by_habit_segment(
    spark: SparkSession, data_dir: str, k: int = 100
) -> DataFrame:
    """Return the top titles per habit segment and streamer level, using newly computed labels."""
    tables = Tables(spark, data_dir)
    streams = _load_streams_for_unloads(tables, "viewer_profiles")
    return titles.get_top_titles_by_habit(streams, compute_current_labels(tables), k)


def distinctive_titles(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the titles with the highest reach in each genre segment relative to the market."""
    tables = Tables(spark, data_dir)
    streams = _load_streams_for_unloads(tables, "label_archive")
    return titles.get_distinctive_titles(
        streams, tables["label_archive"], tables.markets, k
    )


def title_audience_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's top genre segment and its share of high streamers."""
    tables = Tables(spark, data_dir)
    streams = _load_streams_for_unloads(tables, "label_archive")
    return titles.compute_audience_mix(streams, tables["label_archive"])


def rising_titles(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the titles that gained the most hours since the previous refresh, per genre segment.

    Customers are grouped by their segment in the previous refresh.
    """
    tables = Tables(spark, data_dir)
    stream_windows = tables.windows("title_streams")
    label_windows = tables.windows("label_archive")
    paired_windows = filter_windows_with_previous(
        stream_windows, get_unload_keys(stream_windows) & get_unload_keys(label_windows)
    )
    previous_unloads = {window.previous_unload for window in paired_windows}
    streams = tables["title_streams"].filter(
        partition_filter(
            UNLOAD_KEYS, previous_unloads | get_unload_keys(paired_windows)
        )
    )
    labels = tables["label_archive"].filter(
        partition_filter(UNLOAD_KEYS, previous_unloads)
    )
    return titles.rising_titles(streams, labels, paired_windows, k)


def concept_audience(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Estimate a concept's audience from viewers of the ``k`` titles with the most similar plots."""
    tables = Tables(spark, data_dir)
    streams = _load_streams_for_unloads(tables, "label_archive")
    return titles.compute_concept_reach(
        find_similar_titles(tables, k), streams, tables["label_archive"]
    )


def customer_title_suggestions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 10
) -> DataFrame:
    """Write recommendations per customer: top titles in their genre segment they have not watched."""
    tables = Tables(spark, data_dir)
    stream_windows = tables.windows("title_streams")
    label_windows = tables.windows("label_archive")
    unloads = get_unload_keys(stream_windows) & get_unload_keys(label_windows)
    streams, labels = (
        tables[name].filter(partition_filter(UNLOAD_KEYS, unloads))
        for name in ("title_streams", "label_archive")
    )
    recommendations = campaigns.recommend_titles(streams, labels, k)
    path = f"{resolve_output_folder(spark, output_dir)}/suggestions"
    output_table = PartitionedTable(
        spark, path, dict(recommendations.dtypes), UNLOAD_KEYS
    )
    output_table.replace_partitions(recommendations, get_unload_keys(label_windows))
    return output_table.read(unloads)


def segment_slate_reach(
    spark: SparkSession, data_dir: str, n_picks: int = 10
) -> DataFrame:
    """Build each genre segment's slate by greedily selecting titles by incremental reach."""
    tables = Tables(spark, data_dir)
    streams = _load_streams_for_unloads(tables, "label_archive")
    return campaigns.build_slates(streams, tables["label_archive"], n_picks)


def title_audience_overlap(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """For each title, find the ``k`` other titles with the highest audience overlap."""
    return overlap.find_similar_audiences(Tables(spark, data_dir)["title_streams"], k)


def approx_title_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct viewers and exact hours for every title in each unload."""
    return titles.approximate_reach(Tables(spark, data_dir)["title_streams"])


def viewing_label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many viewers have a label and how many labelled customers have viewing data."""
    tables = Tables(spark, data_dir)
    viewer_counts = titles.compute_viewer_counts(
        tables["title_streams"], tables["label_archive"]
    )
    return titles.compute_label_coverage(viewer_counts)


def profile_viewing_reconciliation(
    spark: SparkSession, data_dir: str, tolerance_seconds: int = 60
) -> DataFrame:
    """Reconcile customers and minutes viewed between a refresh's profiles and title streams."""
    tables = Tables(spark, data_dir)
    return titles.reconcile_viewing_time(
        tables["viewer_profiles"], tables["title_streams"], tolerance_seconds
    )
