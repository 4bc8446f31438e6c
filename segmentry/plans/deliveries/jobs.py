"""Jobs that process the raw text of an incoming delivery.

They read the ``unload_lines`` table, or the delivered files directly if ``delivery_dir`` is set.
"""

from pyspark.sql import DataFrame, SparkSession

from segmentry.plans.refresh import steps
from segmentry.schema import UNLOAD_KEYS
from segmentry.sources import deliveries
from segmentry.sources.delimited import read_delivery
from segmentry.sources.partitioned import partition_filter_from_df
from segmentry.sources.tables import Tables
from segmentry.workspace import resolve_output_folder


def _load_delivery_lines(
    spark: SparkSession, data_dir: str, delivery_dir: str | None
) -> DataFrame:
    if delivery_dir:
        return read_delivery(spark, delivery_dir)
    return Tables(spark, data_dir)["unload_lines"]


def title_unload_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delivery_no: int = 0,
    delivery_dir: str | None = None,
    delimiter: str = "\t",
) -> DataFrame:
    """Ingest the title viewing files by market and end date, and quarantine rejected lines.

    Returns the rows added by this delivery. Rerunning with the same ``delivery_no`` overwrites them.
    """
    layout = deliveries.TITLE_LAYOUT.delimited_by(delimiter)
    folder = resolve_output_folder(spark, output_dir)
    layout.load(
        _load_delivery_lines(spark, data_dir, delivery_dir), delivery_no, folder
    )
    return layout.accepted(spark, folder, delivery_no)


def profile_unload_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delivery_no: int = 0,
    delivery_dir: str | None = None,
    delimiter: str = "\t",
) -> DataFrame:
    """Ingest the 88-field profile files by market and end date; every row requires a customer ID."""
    layout = deliveries.PROFILE_LAYOUT.delimited_by(delimiter)
    folder = resolve_output_folder(spark, output_dir)
    layout.load(
        _load_delivery_lines(spark, data_dir, delivery_dir), delivery_no, folder
    )
    return layout.accepted(spark, folder, delivery_no)


def delivery_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delivery_no: int = 0,
    delivery_dir: str | None = None,
    delimiter: str = "\t",
) -> DataFrame:
    """Ingest a delivery of raw profile lines, then run the scoring step to write scores and labels.

    Late-arriving rows change the statistics of their unload, so the whole unload is rescored.
    """
    folder = resolve_output_folder(spark, output_dir)
    ingested_df = profile_unload_ingest(
        spark, data_dir, folder, delivery_no, delivery_dir, delimiter
    )
    existing_df = Tables(spark, data_dir).optional("viewer_profiles")
    combined_df = existing_df.union(
        deliveries.PROFILE_LAYOUT.accepted(spark, folder).selectExpr(
            *existing_df.columns
        )
    )
    profiles_df = combined_df.filter(partition_filter_from_df(ingested_df, UNLOAD_KEYS))
    return steps.score_all(
        Tables(spark, data_dir, {"viewer_profiles": profiles_df}), folder
    )


def unload_validation_report(
    spark: SparkSession,
    data_dir: str,
    delivery_dir: str | None = None,
    delimiter: str = "\t",
) -> DataFrame:
    """Validate a delivery before a refresh: report valid line counts and rejection reasons per folder."""
    return deliveries.build_validation_report(
        _load_delivery_lines(spark, data_dir, delivery_dir), delimiter
    )


def centroid_file_import(
    spark: SparkSession, data_dir: str, delivery_dir: str | None = None
) -> DataFrame:
    """Parse delivered centroid files using their headers; missing features have a null value."""
    return deliveries.parse_centroid_values(
        _load_delivery_lines(spark, data_dir, delivery_dir)
    )
