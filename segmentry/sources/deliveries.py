"""Parse delivered text files (rows of ``file_path, line_no, line_text``) into typed tables.

Profile and title files are tab-delimited by default, have no header or quoting, and arrive in
folders named ``<profiles|titles>_mkt<id>_<country>_<yyyyMMdd>``. Each line gets a validation
status (the ``verdict`` column): ``skipped`` (empty, or outside such a folder), ``malformed``
(an unparseable number), ``no_customer`` (a profile without a customer ID) or ``accepted``.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.functions.dates import parse_date_tag
from segmentry.functions.numeric import finite_or_null
from segmentry.operators.bounded import broadcast_if_small
from segmentry.operators.reshape import feature_names
from segmentry.schema import (
    KINDS,
    PROFILE_FIELDS,
    TITLE_FIELDS,
    UNLOAD_KEYS,
    UNLOAD_FIELDS,
)
from segmentry.sources.partitioned import BatchLog

LINE_STATUSES = ("skipped", "malformed", "no_customer", "accepted")

# Valid formats for non-empty numeric fields. Spark's casts alone are too permissive.
_NUMERIC_PATTERNS = {
    "int": r"-?[0-9]++",
    "bigint": r"-?[0-9]++",
    "double": r"-?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|NaN",
}

_FOLDER_SQL = "substring_index(file_path, '/', 1)"
_PROFILE_END_SQL = parse_date_tag(f"right({_FOLDER_SQL}, 8)")
_SOURCE_METADATA_EXPRS = [
    "bigint(substring_index(substring_index(file_path, '_', 2), 'mkt', -1)) AS marketplace_id",
    f"upper(substr({_FOLDER_SQL}, -11, 2)) AS country_code",
    f"{_PROFILE_END_SQL} AS profile_end",
]
_SOURCE_METADATA_FIELDS = {
    "file_path": "string",
    "line_no": "bigint",
    "marketplace_id": "bigint",
    **UNLOAD_FIELDS,
}


def _cast_field_sql(index: int, sql_type: str) -> str:
    field_sql = f"get(fields, {index})"
    return f"try_cast(IF({field_sql} = '', NULL, {field_sql}) AS {sql_type})"


@dataclass(frozen=True)
class Layout:
    """The layout of a delivered file type. Missing fields are null and extra fields are ignored."""

    name: str
    fields: Mapping[str, str]
    needs_customer: bool
    delimiter: str = "\t"

    def delimited_by(self, delimiter: str) -> "Layout":
        """Return a copy of this layout with a different field delimiter."""
        if len(delimiter) != 1 or delimiter.isalnum() or delimiter in "+-.\r\n":
            raise ValueError(f"{delimiter!r} cannot separate fields")
        return replace(self, delimiter=delimiter)

    def _gap(self) -> str:
        return rf"\x{{{ord(self.delimiter):x}}}"

    def split(self) -> str:
        """Return SQL that splits a line into ``fields``.

        A single escaped character lets Java use its non-regex fast path.
        """
        return rf"split(line_text, '\\\U{ord(self.delimiter):08x}') AS fields"

    def reads_line(self) -> str:
        """Return a SQL predicate that matches non-empty lines in this layout's folders."""
        path_pattern = (
            rf"\A{self.name}_mkt[0-9]{{1,18}}_[A-Za-z]{{2}}_[0-9]{{8}}/[^/]+\z"
        )
        return f"""startswith(file_path, '{self.name}') AND line_text <> ''
                   AND file_path RLIKE r'{path_pattern}' AND {_PROFILE_END_SQL} IS NOT NULL"""

    def verdict(self) -> str:
        """Return SQL for the validation status of a line in this layout. Requires ``fields``."""
        types = list(self.fields.values())
        type_patterns = {**_NUMERIC_PATTERNS, "string": f"[^{self._gap()}]++"}
        line_pattern = "".join(
            rf"(?>(?:{type_patterns[sql_type]}|)(?:{self._gap()}|\z))"
            for sql_type in types
        )
        has_overflow = " OR ".join(
            f"get(fields, {index}) <> '' AND {_cast_field_sql(index, sql_type)} IS NULL"
            for index, sql_type in enumerate(types)
            if sql_type in ("int", "bigint")
        )
        return rf"""CASE
            WHEN line_text NOT RLIKE r'\A{line_pattern}' OR {has_overflow} THEN 'malformed'
            WHEN {self.needs_customer} AND get(fields, 0) = '' THEN 'no_customer'
            ELSE 'accepted' END"""

    def _table(self, spark: SparkSession, folder: str) -> BatchLog:
        fields = {
            **_SOURCE_METADATA_FIELDS,
            **self.fields,
            "verdict": "string",
            "line_text": "string",
        }
        return BatchLog(
            spark, f"{folder}/{self.name}", fields, ["verdict", *UNLOAD_KEYS]
        )

    def load(self, lines_df: DataFrame, batch_id: int, folder: str) -> None:
        """Write a batch of lines in a single pass, partitioned by status, market and end date.

        Accepted lines are stored as typed columns and rejected lines as raw text. Each batch has
        its own folder, so reloading a batch overwrites it, while late-arriving lines for an
        earlier date are added to that date's existing data.
        """
        metadata_columns = [*_SOURCE_METADATA_FIELDS, "verdict"]
        cast_exprs, cleaned_exprs = [], []
        for index, (name, sql_type) in enumerate(self.fields.items()):
            cast_exprs.append(f"{_cast_field_sql(index, sql_type)} AS {name}")
            cleaned_exprs.append(
                f"{finite_or_null(name)} AS {name}" if sql_type == "double" else name
            )
        parsed_df = (
            lines_df.filter(self.reads_line())
            .selectExpr("*", self.split(), *_SOURCE_METADATA_EXPRS)
            .selectExpr("*", f"{self.verdict()} AS verdict")
            .selectExpr(
                *metadata_columns,
                "IF(verdict = 'accepted', fields, NULL) AS fields",
                "IF(verdict = 'accepted', NULL, line_text) AS line_text",
            )
            .selectExpr(*metadata_columns, "line_text", *cast_exprs)
            .selectExpr(*metadata_columns, "line_text", *cleaned_exprs)
        )
        self._table(lines_df.sparkSession, folder).append(parsed_df, batch_id)

    def accepted(
        self, spark: SparkSession, folder: str, batch_id: int | None = None
    ) -> DataFrame:
        """Read the accepted, typed rows and their source metadata for one batch or all batches."""
        accepted_df = (
            self._table(spark, folder).read(batch_id).filter("verdict = 'accepted'")
        )
        return accepted_df.selectExpr(*_SOURCE_METADATA_FIELDS, *self.fields)

    def rejected(
        self, spark: SparkSession, folder: str, batch_id: int | None = None
    ) -> DataFrame:
        """Read the rejected lines and their ``reason`` for one batch or all batches."""
        rejected_df = (
            self._table(spark, folder).read(batch_id).filter("verdict <> 'accepted'")
        )
        return rejected_df.selectExpr(
            *_SOURCE_METADATA_FIELDS, "verdict AS reason", "line_text"
        )


PROFILE_LAYOUT = Layout("profiles", PROFILE_FIELDS, needs_customer=True)
TITLE_LAYOUT = Layout("titles", TITLE_FIELDS, needs_customer=False)


def build_validation_report(lines_df: DataFrame, delimiter: str = "\t") -> DataFrame:
    """Count files and lines per top-level folder, with a breakdown by validation status.

    Also counts accepted lines that have too few or too many fields.
    """
    profile_layout = PROFILE_LAYOUT.delimited_by(delimiter)
    title_layout = TITLE_LAYOUT.delimited_by(delimiter)
    status_sql = f"""CASE
        WHEN {profile_layout.reads_line()} THEN {profile_layout.verdict()}
        WHEN {title_layout.reads_line()} THEN {title_layout.verdict()}
        ELSE 'skipped' END"""
    is_profile = f"startswith(file_path, '{PROFILE_LAYOUT.name}')"
    field_count_diff = f"size(fields) - IF({is_profile}, {len(PROFILE_LAYOUT.fields)}, {len(TITLE_LAYOUT.fields)})"
    return (
        lines_df.selectExpr("*", profile_layout.split())
        .selectExpr(
            "file_path", f"{status_sql} AS verdict", f"{field_count_diff} AS surplus"
        )
        .groupBy(F.expr(f"{_FOLDER_SQL} AS folder"))
        .agg(
            F.expr("count(DISTINCT file_path) AS n_files"),
            F.expr("count(*) AS n_lines"),
            *(
                F.expr(f"count_if(verdict = '{status}') AS n_{status}")
                for status in LINE_STATUSES
            ),
            F.expr("count_if(verdict = 'accepted' AND surplus < 0) AS n_short"),
            F.expr("count_if(verdict = 'accepted' AND surplus > 0) AS n_long"),
        )
    )


def _numeric_field_sql(column_name_sql: str, sql_type: str) -> str:
    field_sql = f"get(cells, int(array_position(headings, {column_name_sql})) - 1)"
    is_numeric = rf"{field_sql} RLIKE r'\A(?:{_NUMERIC_PATTERNS[sql_type]})\z'"
    return f"IF({is_numeric}, try_cast({field_sql} AS {sql_type}), NULL)"


def parse_centroid_values(lines_df: DataFrame) -> DataFrame:
    """Parse ``centroids/<country>_<kind>.csv`` files into one row per line and feature.

    Columns are matched by name against each file's header, ignoring order and case. Empty,
    unparseable and missing values become null.
    """
    path_pattern = rf"r'\Acentroids/([A-Za-z]{{2}})_({'|'.join(KINDS)})\.csv\z'"
    in_centroid_file = (
        f"startswith(file_path, 'centroids/') AND file_path RLIKE {path_pattern}"
    )
    centroid_lines_df = lines_df.filter(f"{in_centroid_file} AND line_text <> ''")
    headers_df = centroid_lines_df.groupBy("file_path").agg(
        F.expr("min(line_no) AS header_no"),
        F.expr("split(lower(min_by(line_text, line_no)), ',') AS headings"),
    )
    id_columns = ["file_path", "line_no", "country_code", "kind", "cluster_id"]
    return (
        centroid_lines_df.join(broadcast_if_small(headers_df), "file_path")
        .filter("line_no > header_no")
        .selectExpr(
            "*",
            "split(line_text, ',') AS cells",
            f"upper(regexp_extract(file_path, {path_pattern}, 1)) AS country_code",
            f"regexp_extract(file_path, {path_pattern}, 2) AS kind",
        )
        .withColumn("cluster_id", F.expr(_numeric_field_sql("'cluster_id'", "bigint")))
        .withColumn("feature", F.explode(feature_names("kind")))
        .withColumn("value", F.expr(_numeric_field_sql("feature", "double")))
        .selectExpr(*id_columns, "feature", f"{finite_or_null('value')} AS value")
    )
