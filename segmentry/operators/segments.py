"""Segment statistics: sizes, overlaps and over-indexing genres.

All window functions here run on aggregated data, with one row per segment or pair of segments.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentry.functions.numeric import array_of
from segmentry.operators.ranking import top_k
from segmentry.operators.reshape import explode_by_kind, names_array_sql
from segmentry.operators.scoring import Centres, nearest_centre_per_model
from segmentry.schema import GENRES, UNLOAD_KEYS


def window_sum_sql(column: str, *keys: str) -> str:
    """Return SQL that sums ``column`` over a window partitioned by unload and ``keys``."""
    return f"sum({column}) OVER (PARTITION BY {', '.join([*UNLOAD_KEYS, *keys])})"


def explode_memberships(labels: DataFrame) -> DataFrame:
    """Explode each label row into one row per kind, with its ``segment_id``."""
    return explode_by_kind(
        labels, [*UNLOAD_KEYS, "customer_id"], segment_id="segment_{kind}_id"
    )


def with_size_pct(counts: DataFrame) -> DataFrame:
    """Add distinct customers as a fraction of the unload's label rows, including duplicates."""
    return counts.selectExpr(
        "*", f"n_customers / {window_sum_sql('n_rows', 'kind')} AS size_pct"
    )


def sizes(labels: DataFrame) -> DataFrame:
    """Return the absolute and relative size of each non-empty segment."""
    counts = (
        explode_memberships(labels)
        .groupBy(*UNLOAD_KEYS, "kind", "segment_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("customer_id").alias("n_customers"),
        )
    )
    return with_size_pct(counts).drop("n_rows")


def compute_crosstab(labels: DataFrame) -> DataFrame:
    """Count customers per genre and habit segment pair, with its share of each and the lift."""
    pair_counts = labels.groupBy(
        *UNLOAD_KEYS, "segment_genre_id", "segment_habit_id"
    ).agg(F.count_distinct("customer_id").alias("n_customers"))
    genre_total = window_sum_sql("n_customers", "segment_genre_id")
    habit_total = window_sum_sql("n_customers", "segment_habit_id")
    # Repartition by unload so that all three windows share a single shuffle.
    return pair_counts.repartition(*UNLOAD_KEYS).selectExpr(
        "*",
        f"n_customers / {genre_total} AS share_of_genre",
        f"n_customers / {habit_total} AS share_of_habit",
        f"(n_customers / {genre_total}) / ({habit_total} / {window_sum_sql('n_customers')}) AS lift",
    )


def genre_index(labels: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` genres per segment by mean share relative to the whole unload."""
    segment_keys = [*UNLOAD_KEYS, "segment_genre_id"]
    totals_sql = array_of(f"sum(get(genre_vector, {i}))" for i in range(len(GENRES)))
    means = (
        labels.groupBy(*segment_keys)
        .agg(F.expr("count(*) AS n"), F.expr(f"{totals_sql} AS totals"))
        .selectExpr(*segment_keys, "n", "posexplode(totals) AS (slot, total)")
        .selectExpr(
            *segment_keys,
            f"{names_array_sql(GENRES)}[slot] AS genre",
            "total / n AS segment_mean",
            f"{window_sum_sql('total', 'slot')} / {window_sum_sql('n', 'slot')} AS overall_mean",
        )
        .filter("segment_mean > 0 AND overall_mean > 0")
        .selectExpr("*", "100 * segment_mean / overall_mean AS genre_index")
    )
    ranked = top_k(means, segment_keys, "round(genre_index, 6) DESC, genre", k)
    return ranked.select(
        *segment_keys, "rank", "genre", "segment_mean", "overall_mean", "genre_index"
    )


def match_across_markets(
    vectors: DataFrame, market_centres: Mapping[str, Centres]
) -> DataFrame:
    """Count the members of each genre segment by their nearest centroid in every other market."""
    match_keys = ["segment_genre_id", "other_country"]
    counts = (
        vectors.select(
            *UNLOAD_KEYS,
            nearest_centre_per_model("genre_vector", market_centres).alias("nearest"),
        )
        .selectExpr(
            "*", "try_element_at(nearest, country_code).sid AS segment_genre_id"
        )
        .selectExpr(
            *UNLOAD_KEYS,
            "segment_genre_id",
            "explode(nearest) AS (other_country, other)",
        )
        .filter("other_country <> country_code")
        .groupBy(*UNLOAD_KEYS, *match_keys, F.expr("other.sid AS other_segment_id"))
        .agg(
            F.count("*").alias("n_rows"), F.avg("other.distance").alias("mean_distance")
        )
    )
    share_sql = f"n_rows / {window_sum_sql('n_rows', *match_keys)} AS share"
    return counts.selectExpr(
        *UNLOAD_KEYS,
        *match_keys,
        "other_segment_id",
        "n_rows",
        share_sql,
        "mean_distance",
    )
