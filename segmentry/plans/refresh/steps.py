"""The two steps of a refresh: scoring and reporting.

The scoring step scores the profiles and stores scores and labels. The report step reads those stored
results instead of rescoring, and writes the label file and the reports. Each step processes all markets
and end dates in a single scan; the result is the same as refreshing them sequentially, oldest first.
"""

import logging
from collections import Counter, defaultdict
from collections.abc import Collection, Sequence
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentry.functions.dates import parse_date_tag
from segmentry.operators import (
    features,
    history,
    reports,
    scoring,
    segments,
    titles,
    typicality,
)
from segmentry.operators.bounded import collect_parameters, materialize_summary
from segmentry.operators.markets import (
    MarketConfig,
    ProfileWindow,
    UnloadKey,
    filter_windows_with_previous,
    market_setting_sql,
    get_unload_keys,
    create_windows_df,
    with_window_dates,
)
from segmentry.operators.reshape import names_array_sql
from segmentry.plans.inputs import LABEL_COLUMNS
from segmentry.plans.refresh.settings import DEFAULT_SETTINGS, RefreshSettings
from segmentry.schema import TABLES, UNLOAD_KEYS
from segmentry.session import run_concurrently
from segmentry.sources import publications
from segmentry.sources.partitioned import partition_filter, collect_partitions
from segmentry.sources.refresh_store import WINDOW_KEYS, RefreshStore, window_partitions
from segmentry.sources.tables import Tables
from segmentry.workspace import persisted_on_disk, materialize

log = logging.getLogger(__name__)

OUTPUTS = """
    labels quartile_labels genre_scores habit_scores genre_sizes habit_sizes genre_stats
    habit_stats app_stats top_titles genre_transitions habit_transitions
""".split()


def score_windows(
    tables: Tables,
    windows: Sequence[ProfileWindow],
    settings: RefreshSettings = DEFAULT_SETTINGS,
) -> tuple[DataFrame, DataFrame]:
    """Return the windows' scored profiles, including report inputs, and their scaling statistics."""
    profiles = tables["viewer_profiles"].filter(
        partition_filter(UNLOAD_KEYS, get_unload_keys(windows))
    )
    limits = settings.limits
    stats, centroids = run_concurrently(
        tables.spark,
        [
            lambda: materialize_summary(
                with_window_dates(
                    features.scaling_stats(profiles, limits), tables.markets
                )
            ),
            lambda: scoring.collect_centres(tables.centroids()),
        ],
    )
    passthrough_cols = [
        "profile_begin",
        "window_tag",
        features.PROFILE_KEY,
        *reports.SUMMARY_INPUTS,
    ]
    vectors = features.feature_vectors(profiles, stats, passthrough_cols, limits)
    return scoring.score(vectors, centroids, **settings.scoring_options()), stats


def run_scoring_step(
    tables: Tables,
    store: RefreshStore,
    windows: Sequence[ProfileWindow],
    settings: RefreshSettings = DEFAULT_SETTINGS,
) -> None:
    """Score the profiles in ``windows`` and store both score tables and the labels."""
    if not windows:
        return
    scored_df, stats = score_windows(tables, windows, settings)
    partitions = window_partitions(windows)
    for window in windows:
        store.begin_scoring(window)
    store.scored_profiles.replace_partitions(scored_df, partitions)
    stored_df = store.scored_profiles.read(partitions)
    counts, *_ = run_concurrently(
        tables.spark,
        [
            lambda: _count_rows(stored_df, stats),
            lambda: store.labels.replace_partitions(
                scoring.label(stored_df), partitions
            ),
            lambda: store.write_scores(
                scoring.explode_scores(stored_df, WINDOW_KEYS), windows
            ),
        ],
    )
    for window in windows:
        window_counts = counts[window.unload]
        metrics = {
            "n_labels": window_counts["labelled"],
            "n_high_dropped": window_counts["high"] - window_counts["high_kept"],
            "n_low_dropped": window_counts["low"] - window_counts["low_kept"],
        }
        store.finish_scoring(window, settings.of_step_one(), **metrics)
        log.info("scored %s %s: %s", window.country_code, window.window_tag, metrics)


def _count_rows(scored_df: DataFrame, stats: DataFrame) -> dict[UnloadKey, Counter]:
    """Count high and low streamers (total and complete) and labelled profiles per unload."""
    input_counts = stats.selectExpr(*UNLOAD_KEYS, "n_high AS high", "n_low AS low")
    scored_counts = scored_df.groupBy(*UNLOAD_KEYS).agg(
        F.expr("count_if(is_high_streamer = 1) AS high_kept"),
        F.expr("count_if(is_high_streamer = 0) AS low_kept"),
        F.expr(
            "count_if(size(genre_scores.sid) * size(habit_scores.sid) > 0) AS labelled"
        ),
    )
    counts = defaultdict(Counter)
    for row in collect_parameters(input_counts, "unloads") + collect_parameters(
        scored_counts, "unloads"
    ):
        record = row.asDict()
        counts[record.pop("country_code"), record.pop("profile_end")].update(record)
    return counts


def score_all(
    tables: Tables, folder: str, settings: RefreshSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run the scoring step for every unload in the profile table and return the stored labels."""
    store = RefreshStore(tables.spark, folder)
    windows = tables.windows("viewer_profiles")
    run_scoring_step(tables, store, windows, settings)
    labels = store.labels.read(window_partitions(windows))
    label_cols = [
        "customer_id",
        "segment_habit_id",
        "segment_genre_id",
        "is_high_streamer",
    ]
    return labels.selectExpr(*UNLOAD_KEYS, "profile_begin", *label_cols)


def find_unscored_windows(
    store: RefreshStore,
    windows: Sequence[ProfileWindow],
    settings: RefreshSettings = DEFAULT_SETTINGS,
) -> list[ProfileWindow]:
    """Return windows that never finished scoring with these settings or have since lost rows."""

    def is_scored(window: ProfileWindow) -> bool:
        manifest = store.finished_scoring(window.unload)
        expected = settings.of_step_one()
        return bool(manifest) and (manifest.window_tag, manifest.settings) == (
            window.window_tag,
            expected,
        )

    return [window for window in windows if not is_scored(window)]


def build_label_file_rows(
    labels: DataFrame, cut_points: DataFrame, markets: Sequence[MarketConfig]
) -> DataFrame:
    """Add quartiles and the marketplace ID to the labels and select the label archive columns."""
    ranked_df = typicality.with_quartiles(labels, cut_points)
    enriched_df = ranked_df.selectExpr(
        "*", f"{market_setting_sql(markets, 'marketplace_id')} AS marketplace_id"
    )
    return enriched_df.selectExpr(*TABLES["label_archive"])


def write_label_outputs(
    store: RefreshStore, labels: DataFrame, unloads: Collection[UnloadKey]
) -> DataFrame:
    """Write labels as shards, merge them into one file per unload, and return the written rows.

    ``labels`` is the output of :func:`build_label_file_rows`.
    """
    store.write_label_folders(labels, unloads)
    written_df = store.read_label_folders(unloads).select(*labels.columns)
    publications.publish_label_files(written_df, store.folder, unloads)
    return written_df


class ReportStep:
    """Write the label file and reports for the ``windows`` that have at least one label.

    Output from earlier runs is overwritten or truncated for all of the given windows.
    """

    def __init__(
        self,
        tables: Tables,
        store: RefreshStore,
        windows: Sequence[ProfileWindow],
        settings: RefreshSettings = DEFAULT_SETTINGS,
    ):
        if unscored_windows := find_unscored_windows(store, windows, settings):
            raise RuntimeError(
                f"scoring has not finished for {window_partitions(unscored_windows)}"
            )
        self._tables = tables
        self._store = store
        self._markets = tables.markets
        self._settings = settings
        self._due = get_unload_keys(windows)
        self._windows = [
            w for w in windows if store.finished_scoring(w.unload).n_labels
        ]
        labels = store.labels.read(window_partitions(self._windows))
        self._labels = labels.select(
            *LABEL_COLUMNS, "genre_probability", "habit_probability"
        )

    def _labels_with_measures(self) -> DataFrame:
        scored_df = self._store.scored_profiles.read(window_partitions(self._windows))
        return scoring.label(scored_df).selectExpr("*", *reports.DASHBOARD_INPUTS)

    def _publish(self, report: publications.Report, df: DataFrame) -> list[str]:
        return report.publish(df, self._markets, self._store.folder, self._windows)

    @cached_property
    def transitions(self) -> DataFrame:
        """Customer segment transitions between the previous refresh and this one.

        Previous labels are read from this store when available, falling back to the archive.
        """
        previous_unloads = {window.previous_unload for window in self._windows}
        previous_partitions = {
            (country_code, end_date): (country_code, manifest.window_tag)
            for country_code, end_date in previous_unloads
            - get_unload_keys(self._windows)
            if (manifest := self._store.finished_scoring((country_code, end_date)))
            and manifest.n_labels
        }
        stored_unloads = {*previous_partitions, *get_unload_keys(self._windows)}
        archive = self._tables.optional("label_archive")
        archived_df = archive.filter(
            partition_filter(UNLOAD_KEYS, previous_unloads - stored_unloads)
        ).selectExpr(*LABEL_COLUMNS)
        label_dfs = [
            self._labels,
            self._store.labels.read(previous_partitions.values()),
            archived_df,
        ]
        labels = reduce(
            DataFrame.union, (df.selectExpr(*LABEL_COLUMNS) for df in label_dfs)
        )
        with persisted_on_disk(archived_df):
            paired_windows = filter_windows_with_previous(
                self._windows,
                {*stored_unloads, *collect_partitions(archived_df, UNLOAD_KEYS)},
            )
            return materialize(history.transitions(labels, paired_windows))

    def write_transitions(self) -> list[str]:
        """Write the transition matrices."""
        return publications.publish_transitions(
            self.transitions, self._store.folder, self._due
        )

    def write_quartile_outputs(self) -> list[str]:
        """Write the label file and the summary statistics, which share the quartile cut points."""
        cut_points = materialize_summary(typicality.compute_quartile_cuts(self._labels))
        ranked_df = typicality.with_quartiles(self._labels_with_measures(), cut_points)
        write_actions = [
            lambda: self._publish(
                publications.SUMMARY_STATS, reports.compute_summary_stats(ranked_df)
            ),
            lambda: write_label_outputs(
                self._store,
                build_label_file_rows(self._labels, cut_points, self._markets),
                self._due,
            ),
        ]
        return run_concurrently(self._tables.spark, write_actions)[0]

    def write_sizes(self) -> list[str]:
        """Write the segment sizes."""
        return self._publish(publications.SIZES, segments.sizes(self._labels))

    def write_dashboard(self) -> list[str]:
        """Write the dashboard's means and medians."""
        segment_names = self._tables.optional("segment_names")
        measures = self._labels_with_measures().select(
            *UNLOAD_KEYS, "segment_genre_id", "categories"
        )
        # Persist the nine measures to avoid decoding all scores and shares again on every pass.
        with persisted_on_disk(measures):
            return self._publish(
                publications.DASHBOARD,
                reports.compute_dashboard_stats(measures, segment_names),
            )

    def write_top_titles(self) -> list[str]:
        """Write the label coverage report and the top titles among labelled viewers."""
        unload_filter = partition_filter(UNLOAD_KEYS, get_unload_keys(self._windows))
        streams = self._tables["title_streams"].filter(unload_filter)
        viewer_counts = materialize_summary(
            titles.compute_viewer_counts(streams, self._labels)
        )

        def write_rankings() -> list[str]:
            popular_titles = titles.get_popular_titles(
                streams, self._labels, viewer_counts, self._markets
            )
            rankings = titles.top_titles(
                materialize(popular_titles), self._settings.top_titles
            )
            return self._publish(publications.TOP_TITLES, rankings)

        def write_coverage() -> list[str]:
            return self._publish(
                publications.COVERAGE, titles.compute_label_coverage(viewer_counts)
            )

        ranking_reports, coverage_reports = run_concurrently(
            self._tables.spark, [write_rankings, write_coverage]
        )
        return ranking_reports + coverage_reports

    def run(self) -> DataFrame:
        """Write all outputs, then read them back and return their row counts."""
        write_actions = [
            self.write_quartile_outputs,
            self.write_top_titles,
            self.write_dashboard,
            self.write_transitions,
            self.write_sizes,
        ]
        spark = self._tables.spark
        with persisted_on_disk(self._labels):
            report_names = [
                name
                for names in run_concurrently(spark, write_actions)
                for name in names
            ]
        publications.truncate_stale_reports(
            spark, self._store.folder, self._due, report_names
        )
        return self._count_outputs(
            [name for name in report_names if name.startswith(tuple(OUTPUTS))]
        )

    def _count_outputs(self, report_names: Sequence[str]) -> DataFrame:
        spark = self._tables.spark
        store = self._store
        windows = self._windows
        quartile_labels = store.read_label_folders(get_unload_keys(windows))
        # Aggregate scores by partition first, so dates are parsed per partition instead of per row.
        score_counts = store.read_scores(windows).groupBy("kind", *WINDOW_KEYS).count()
        end_date_expr = parse_date_tag("right(window_tag, 8)")
        count_dfs = [
            publications.read_report_rows(spark, store.folder, report_names),
            self._labels.selectExpr(*UNLOAD_KEYS, "'labels'", "1"),
            score_counts.selectExpr(
                "country_code", end_date_expr, "kind || '_scores'", "count"
            ),
            quartile_labels.selectExpr(*UNLOAD_KEYS, "'quartile_labels'", "1"),
            create_windows_df(spark, windows).selectExpr(
                *UNLOAD_KEYS, f"explode({names_array_sql(OUTPUTS)})", "0"
            ),
        ]
        grouped_counts = reduce(DataFrame.union, count_dfs).groupBy(
            *UNLOAD_KEYS, "output"
        )
        return grouped_counts.agg(F.sum("n_rows").alias("n_rows"))
