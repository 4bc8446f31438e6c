"""Jobs that read ``label_archive``, the label files written by previous refreshes."""

from pyspark.sql import DataFrame, SparkSession

from segmentry.operators import history
from segmentry.operators.markets import (
    ProfileWindow,
    filter_windows_with_previous,
    get_unload_keys,
)
from segmentry.sources.publications import publish_transitions
from segmentry.sources.tables import Tables
from segmentry.workspace import materialize, resolve_output_folder


def _load_archive_and_windows(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[ProfileWindow]]:
    tables = Tables(spark, data_dir)
    windows = tables.windows("label_archive")
    return tables["label_archive"], filter_windows_with_previous(
        windows, get_unload_keys(windows)
    )


def segment_transitions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish segment transitions between consecutive refreshes, including new and churned customers."""
    tables = Tables(spark, data_dir)
    windows = tables.windows("label_archive")
    windows_with_previous = filter_windows_with_previous(
        windows, get_unload_keys(windows)
    )
    transitions_df = materialize(
        history.transitions(tables["label_archive"], windows_with_previous)
    )
    publish_transitions(
        transitions_df,
        resolve_output_folder(spark, output_dir),
        get_unload_keys(windows),
    )
    return transitions_df


def streamer_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wide transition matrix between high streaming, low streaming and churn."""
    return history.streamer_transitions(*_load_archive_and_windows(spark, data_dir))


def retention_by_quartile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention outcomes by previous genre segment and typicality quartile."""
    return history.retention(*_load_archive_and_windows(spark, data_dir))


def segment_size_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's size per archived refresh, and its change from the previous refresh."""
    return history.size_history(Tables(spark, data_dir)["label_archive"])


def customer_segment_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each customer's history into spells of consecutive refreshes in the same genre segment."""
    return history.get_segment_spells(Tables(spark, data_dir)["label_archive"])


def segment_forecast(spark: SparkSession, data_dir: str, steps: int = 8) -> DataFrame:
    """Forecast segment sizes by applying the observed transition rates to the latest sizes."""
    tables = Tables(spark, data_dir)
    return history.forecast_segment_sizes(
        tables["label_archive"], tables.windows("label_archive"), steps
    )
