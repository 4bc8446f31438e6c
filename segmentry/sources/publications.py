"""Names and formats of the files published for downstream teams."""

import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.functions.dates import format_date_tag, parse_date_tag
from segmentry.functions.numeric import array_of
from segmentry.operators.markets import (
    MarketConfig,
    ProfileWindow,
    UnloadKey,
    window_date_exprs,
)
from segmentry.operators.reports import SUMMARY_MEASURES
from segmentry.schema import FEATURES, KINDS, LABEL_FILE_FIELDS
from segmentry.sources.exports import publish_csv, publish_lines, read_csv, read_lines
from segmentry.sources.files import HadoopFileSystem

_REPORT_NAME_PATTERN = "([a-z_]+)_([a-z]{2})_[0-9]{8}_([0-9]{8})"


@dataclass(frozen=True)
class Report:
    """A CSV file per market and window: ``reports/[<kind>_]<name>_<country>_<begin>_<end>.csv``."""

    name: str
    columns: Sequence[str]
    order: Sequence[str]
    per_kind: bool = False

    def publish(
        self,
        df: DataFrame,
        markets: Sequence[MarketConfig],
        folder: str,
        windows: Sequence[ProfileWindow] = (),
    ) -> list[str]:
        """Write the report files for each unload in ``df``, and for ``windows`` even if empty."""
        name_format = f"%s{self.name}_%s_%s.csv"
        prefixes = [f"{kind}_" for kind in KINDS] if self.per_kind else [""]
        expected_files = [
            name_format % (prefix, window.country_code.lower(), window.window_tag)
            for window in windows
            for prefix in prefixes
        ]
        prefix_sql = "kind || '_'" if self.per_kind else "''"
        format_args = f"{prefix_sql}, lower(country_code), {window_date_exprs(markets)['window_tag']}"
        output_df = df.selectExpr(
            "*", f"format_string('{name_format}', {format_args}) AS file_name"
        )
        return publish_csv(
            output_df, f"{folder}/reports", self.columns, self.order, expected_files
        )


_SUMMARY_KEYS = ["segment_id", "is_high_streamer", "prototypical_quartile"]
_CHART_KEYS = ["segment_genre_id", "content_type", "rank_by_hours"]

SIZES = Report(
    "sizes", ["segment_id", "n_customers", "size_pct"], ["segment_id"], per_kind=True
)
SUMMARY_STATS = Report(
    "stats",
    [
        "level",
        *_SUMMARY_KEYS,
        "n_rows",
        *(f"mean_{measure}" for measure in SUMMARY_MEASURES),
    ],
    [*_SUMMARY_KEYS, "level"],
    per_kind=True,
)
DASHBOARD = Report(
    "app_stats",
    ["Country", "Statistic", "Category", "Date", "Value", "Segment"],
    ["statistic", "category", "segment_genre_id"],
)
TOP_TITLES = Report(
    "top_titles",
    [
        *_CHART_KEYS,
        "rank_by_customers",
        "tconst",
        "title",
        "gti",
        "hours_viewed",
        "customers_viewed",
    ],
    _CHART_KEYS,
)
COVERAGE = Report(
    "coverage",
    ["n_matched", "n_viewing_only", "n_label_only", "n_anonymous_rows", "coverage"],
    [],
)


def truncate_stale_reports(
    spark: SparkSession,
    folder: str,
    unloads: Collection[UnloadKey],
    current_files: Collection[str],
    report_name: str = "",
) -> None:
    """Truncate the given unloads' reports to their headers, except those in ``current_files``.

    This stops consumers from reading stale reports that a rerun no longer produces. Pass
    ``report_name`` to truncate only that report.
    """
    fs = HadoopFileSystem(spark)
    unload_keys = {(code.lower(), f"{end:%Y%m%d}") for code, end in unloads}
    for name in set(fs.names(f"{folder}/reports")) - set(current_files):
        match = re.fullmatch(rf"{_REPORT_NAME_PATTERN}\.csv", name)
        if (
            match
            and match[1].endswith(report_name)
            and match.groups()[1:] in unload_keys
        ):
            path = f"{folder}/reports/{name}"
            fs.write_text(path, fs.first_line(path) + "\n")


def publish_transitions(
    transitions_df: DataFrame, folder: str, unloads: Collection[UnloadKey]
) -> list[str]:
    """Write share matrices to ``reports/<kind>_transitions_<country>_<previous end>_<end>.csv``.

    Rows are the previous segments plus ``joined``, and columns are the current segments plus
    ``churned``. Columns vary by market, so each file's lines are built from its few dozen cells.
    Existing matrices for ``unloads`` that are not rewritten are truncated to their headers.
    """
    date_tag_sql = format_date_tag("prev_end", "profile_end")
    file_name_sql = f"format_string('%s_transitions_%s_%s.csv', kind, lower(country_code), {date_tag_sql})"
    cell_sql = "struct(prev_segment_id AS prev, curr_segment_id AS curr, share)"
    axis_template = "array_sort(array_union(cells.{}, array(NULL)))"
    header_sql = "concat_ws(',', 'segment', transform(targets, id -> coalesce(string(id), 'churned')))"
    share_sql = "get(filter(cells, cell -> cell.prev <=> origin AND cell.curr <=> target), 0).share"
    line_sql = f"""concat_ws(',', coalesce(string(origin), 'joined'),
                         transform(targets, target -> coalesce(string({share_sql}), '')))"""
    all_lines_sql = (
        f"array_prepend(transform(origins, origin -> {line_sql}), {header_sql})"
    )
    lines_df = (
        transitions_df.groupBy(F.expr(f"{file_name_sql} AS file_name"))
        .agg(F.expr(f"collect_list({cell_sql}) AS cells"))
        .selectExpr(
            "*",
            f"{axis_template.format('prev')} AS origins",
            f"{axis_template.format('curr')} AS targets",
        )
        .selectExpr("file_name", f"posexplode({all_lines_sql}) AS (line_no, line_text)")
    )
    written_files = publish_lines(lines_df, f"{folder}/reports", ["line_no"])
    truncate_stale_reports(
        transitions_df.sparkSession, folder, unloads, written_files, "transitions"
    )
    return written_files


def read_report_rows(
    spark: SparkSession, folder: str, names: Collection[str]
) -> DataFrame:
    """Read published reports as ``country_code, profile_end, output, n_rows``, one row per record.

    Headers are excluded. For a transition matrix line, ``n_rows`` is its number of non-empty cells.
    """
    matrix_files = {name for name in names if "_transitions_" in name}
    records_df = read_csv(
        spark, f"{folder}/reports", set(names) - matrix_files, {"field": "string"}
    )
    cell_counts_df = (
        read_lines(spark, f"{folder}/reports", matrix_files)
        .filter("line_text NOT LIKE 'segment,%'")
        .selectExpr("file_name", "regexp_count(line_text, ',[^,]') AS n_rows")
    )
    output_sql, country_sql, end_sql = (
        f"regexp_extract(file_name, '{_REPORT_NAME_PATTERN}', {n})" for n in (1, 2, 3)
    )
    return cell_counts_df.union(records_df.selectExpr("file_name", "1")).selectExpr(
        f"upper({country_sql}) AS country_code",
        f"{parse_date_tag(end_sql)} AS profile_end",
        f"{output_sql} AS output",
        "n_rows",
    )


def publish_label_files(
    labels_df: DataFrame, folder: str, unloads: Collection[UnloadKey]
) -> list[str]:
    """Write the eight label fields to ``label_files/labels_<end>_<country>.csv``, with no header.

    Each unload is written by its own task. If it has no labels, its existing file is truncated.
    """
    file_name_sql = f"concat('labels_', {format_date_tag('profile_end')}, '_', lower(country_code), '.csv')"
    fields_sql = array_of(f"string({field})" for field in LABEL_FILE_FIELDS)
    lines_df = labels_df.selectExpr(
        f"{file_name_sql} AS file_name",
        f"array_join({fields_sql}, ',', '') AS line_text",
    )
    expected_files = sorted(
        f"labels_{end:%Y%m%d}_{code.lower()}.csv" for code, end in unloads
    )
    written_files = publish_lines(
        lines_df, f"{folder}/label_files", names=expected_files
    )
    fs = HadoopFileSystem(labels_df.sparkSession)
    for path in (
        f"{folder}/label_files/{stale_file}"
        for stale_file in set(expected_files) - set(written_files)
    ):
        if fs.exists(path):
            fs.write_text(path, "")
    return written_files


def read_label_files(
    spark: SparkSession, folder: str, names: Collection[str]
) -> DataFrame:
    """Read published label files as rows of ``file_name, line_text``."""
    return read_lines(spark, f"{folder}/label_files", names)


def publish_centroids(
    centroids_df: DataFrame, kind: str, scope_sql: str, folder: str
) -> list[str]:
    """Write ``cluster_id`` and the features to ``centroids/<scope>_<kind>.csv``, with a header.

    ``scope_sql`` is a SQL expression that derives ``<scope>`` from the columns of ``centroids_df``.
    """
    feature_exprs = {
        name: f"centre[{index}]" for index, name in enumerate(FEATURES[kind])
    }
    output_df = centroids_df.selectExpr(
        "*", f"concat(lower({scope_sql}), '_{kind}.csv') AS file_name"
    )
    columns = {"cluster_id": "cluster_id", **feature_exprs}
    return publish_csv(output_df, f"{folder}/centroids", columns, ["cluster_id"])


def read_centroids(
    spark: SparkSession, folder: str, names: list[str], kind: str
) -> DataFrame:
    """Read published centroid files as rows of ``file_name, cluster_id, centre``."""
    fields = {"cluster_id": "bigint", **dict.fromkeys(FEATURES[kind], "double")}
    df = read_csv(spark, f"{folder}/centroids", names, fields)
    return df.selectExpr(
        "file_name", "cluster_id", f"{array_of(FEATURES[kind])} AS centre"
    )
