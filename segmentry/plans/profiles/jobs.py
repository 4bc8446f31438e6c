"""Jobs that read ``viewer_profiles`` and do not require centroids.

Pass ``market`` or ``end_date`` to read only the matching profiles.
"""

from pyspark.sql import DataFrame, SparkSession

from segmentry.operators import features
from segmentry.schema import UNLOAD_KEYS
from segmentry.sources.tables import Tables


def _load_profiles(
    spark: SparkSession, data_dir: str, *unload: str | None
) -> DataFrame:
    return Tables(spark, data_dir).with_profiles_of(*unload)["viewer_profiles"]


def streamer_flags(
    spark: SparkSession,
    data_dir: str,
    market: str | None = None,
    end_date: str | None = None,
) -> DataFrame:
    """Impute missing values, remove outliers and flag each customer as a high or low streamer."""
    profiles_df = _load_profiles(spark, data_dir, market, end_date)
    return features.flag_streamers(
        profiles_df, features.scaling_stats(profiles_df)
    ).selectExpr(
        *UNLOAD_KEYS,
        "customer_id",
        *features.ACTIVITY_COLUMNS,
        "avg_awards",
        "avg_ratings",
        "freq_ratings",
        "days_active_rate",
        "is_high_streamer",
    )


def feature_scaling_stats(
    spark: SparkSession,
    data_dir: str,
    market: str | None = None,
    end_date: str | None = None,
) -> DataFrame:
    """Compute the imputation value, medians and scaling bounds from each refresh's profiles."""
    profiles_df = _load_profiles(spark, data_dir, market, end_date)
    return features.scaling_stats(profiles_df).drop("n_high", "n_low")


def profile_features(
    spark: SparkSession,
    data_dir: str,
    market: str | None = None,
    end_date: str | None = None,
) -> DataFrame:
    """Compute the segmentation features (percentages and scaled metrics) of the complete profiles."""
    profiles_df = _load_profiles(spark, data_dir, market, end_date)
    return features.feature_columns(profiles_df, features.scaling_stats(profiles_df))


def profile_drop_report(
    spark: SparkSession,
    data_dir: str,
    market: str | None = None,
    end_date: str | None = None,
) -> DataFrame:
    """Report the profile rows dropped at each stage of a refresh."""
    profiles_df = _load_profiles(spark, data_dir, market, end_date)
    return features.dropped_rows_report(
        profiles_df, features.scaling_stats(profiles_df)
    )


def profile_shares_long(
    spark: SparkSession,
    data_dir: str,
    market: str | None = None,
    end_date: str | None = None,
) -> DataFrame:
    """Unpivot the wide profiles into a long table of minutes and shares for charting tools."""
    return features.unpivot_shares(_load_profiles(spark, data_dir, market, end_date))


def approx_activity_medians(
    spark: SparkSession,
    data_dir: str,
    rank_error: float = 0.001,
    market: str | None = None,
    end_date: str | None = None,
) -> DataFrame:
    """Estimate the two median thresholds that separate high and low streamers."""
    profiles_df = _load_profiles(spark, data_dir, market, end_date)
    medians_df = features.approximate_activity_medians(profiles_df, rank_error)
    return medians_df.selectExpr(*UNLOAD_KEYS, "metric", "n_values", "value AS median")
