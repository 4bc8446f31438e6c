"""Validate text encoder requests and parse them into one text per CSV record."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentry.functions.text import extract_csv_records, is_one_column_csv, unquote

CSV_CONTENT_TYPE = "text/csv"
RECORD_KEYS = ["request_id", "record_no"]


def deduplicate_requests(requests_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Drop duplicate requests. A request logged more than once is always an exact duplicate."""
    return requests_df.select("request_id", "content_type", "payload", *keep).distinct()


def read_records(requests_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one row per record of an ``ok`` request, and one null-record row per rejected request.

    A request is rejected as a whole: as ``bad_type`` if its content type is not CSV, ``malformed``
    if any record has multiple fields or invalid quoting, and ``empty`` if it has no records.
    """
    payload = F.coalesce("payload", F.lit(""))
    status = (
        F.when(~F.col("content_type").eqNullSafe(CSV_CONTENT_TYPE), "bad_type")
        .when(~is_one_column_csv(payload), "malformed")
        .when(payload.rlike(r"[^\r\n]"), "ok")
        .otherwise("empty")
    )
    records = F.when(F.col("status") == "ok", extract_csv_records(payload))
    return (
        requests_df.withColumn("status", status)
        .select("*", F.posexplode_outer(records).alias("record_no", "field"))
        .select(*RECORD_KEYS, *keep, "status", unquote(F.col("field")).alias("summary"))
    )
