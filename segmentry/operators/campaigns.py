"""Per-customer title recommendations and per-segment campaign slates.

Both start from one row per customer with an array of their distinct titles. The array is bounded
by the catalog size, no matter how many viewing rows a shared account has.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentry.operators.balance import join_summary, salted_join
from segmentry.operators.bounded import broadcast_if_small, materialize_summary
from segmentry.operators.ranking import top_k
from segmentry.operators.titles import SEGMENT_KEYS, VIEWER_KEYS, watched
from segmentry.workspace import materialize

_MEMBER_KEYS = [*SEGMENT_KEYS, "customer_id"]


def _get_member_titles(streams: DataFrame, members: DataFrame) -> DataFrame:
    """Materialize the distinct ``titles`` of each member who watched at least one."""
    member_streams = salted_join(watched(streams), members, VIEWER_KEYS)
    return materialize(
        member_streams.groupBy(*_MEMBER_KEYS).agg(F.collect_set("gti").alias("titles"))
    )


def _count_viewers(member_titles: DataFrame, count_column: str) -> DataFrame:
    exploded = member_titles.selectExpr(*SEGMENT_KEYS, "explode(titles) AS gti")
    return exploded.groupBy(*SEGMENT_KEYS, "gti").agg(F.count("*").alias(count_column))


def recommend_titles(streams: DataFrame, labels: DataFrame, k: int) -> DataFrame:
    """Return each labelled customer's top ``k`` unwatched titles, by viewers in their segment.

    To avoid joining customers to their segment's full ranking, this finds the first ``k`` ranks
    that each customer has not watched and looks up only those.
    """
    members = labels.groupBy(*VIEWER_KEYS).agg(
        F.min("segment_genre_id").alias("segment_genre_id")
    )
    member_titles = _get_member_titles(streams, members)
    max_watched = member_titles.agg(F.max(F.size("titles"))).first()[0] or 0
    rankings = top_k(
        _count_viewers(member_titles, "n_viewers"),
        SEGMENT_KEYS,
        "n_viewers DESC, gti",
        k + max_watched,
    )
    rankings = materialize_summary(rankings.withColumnRenamed("rank", "place"))
    watched_ranks = (
        join_summary(
            member_titles.selectExpr(*_MEMBER_KEYS, "explode(titles) AS gti"),
            rankings,
            [*SEGMENT_KEYS, "gti"],
        )
        .groupBy(*VIEWER_KEYS)
        .agg(F.collect_list("place").alias("places"))
    )
    ranking_sizes = broadcast_if_small(
        rankings.groupBy(*SEGMENT_KEYS).agg(F.max("place").alias("n_places"))
    )
    unwatched_expr = (
        f"array_except(sequence(1, least(n_places, size(places) + {k:d})), places)"
    )
    recommended_ranks = (
        members.join(watched_ranks, VIEWER_KEYS, "left")
        .join(ranking_sizes, SEGMENT_KEYS)
        .withColumn("places", F.coalesce("places", F.array()))
        .selectExpr(
            *_MEMBER_KEYS,
            f"posexplode(slice({unwatched_expr}, 1, {k:d})) AS (rank, place)",
        )
    )
    return join_summary(
        recommended_ranks, rankings, [*SEGMENT_KEYS, "place"]
    ).selectExpr(
        *VIEWER_KEYS, "rank + 1 AS rank", "segment_genre_id", "gti", "n_viewers"
    )


def build_slates(streams: DataFrame, labels: DataFrame, n_picks: int) -> DataFrame:
    """Greedily select the titles with the highest incremental reach in each genre segment.

    Each iteration picks the next title for all segments in one scan. Members already reached by
    earlier picks are filtered out, and only per-title counts are shuffled.
    """
    members = labels.select(*_MEMBER_KEYS).distinct()
    member_titles = _get_member_titles(streams, members)
    viewer_counts = materialize(_count_viewers(member_titles, "n_viewers"))

    def pick_best_title(counts: DataFrame, pick_no: int) -> DataFrame:
        best = counts.groupBy(*SEGMENT_KEYS).agg(
            F.expr("min(struct(-n_new AS lack, gti)) AS best")
        )
        return best.selectExpr(
            *SEGMENT_KEYS, f"{pick_no:d} pick_no", "best.gti", "-best.lack AS n_new"
        )

    picks = materialize_summary(
        pick_best_title(viewer_counts.withColumnRenamed("n_viewers", "n_new"), 1)
    )
    for pick_no in range(2, n_picks + 1):
        slates = picks.groupBy(*SEGMENT_KEYS).agg(F.collect_list("gti").alias("picked"))
        slates = F.broadcast(slates) if picks.isLocal() else slates
        unreached = member_titles.join(slates, SEGMENT_KEYS).filter(
            "NOT arrays_overlap(titles, picked)"
        )
        picks = materialize_summary(
            picks.union(pick_best_title(_count_viewers(unreached, "n_new"), pick_no))
        )

    segment_sizes = members.groupBy(*SEGMENT_KEYS).agg(
        F.count("*").alias("n_customers")
    )
    cumulative_reach = (
        f"sum(n_new) OVER (PARTITION BY {', '.join(SEGMENT_KEYS)} ORDER BY pick_no)"
    )
    return (
        viewer_counts.join(broadcast_if_small(picks), [*SEGMENT_KEYS, "gti"])
        .join(segment_sizes, SEGMENT_KEYS)
        .selectExpr(
            *[*SEGMENT_KEYS, "pick_no", "gti", "n_viewers", "n_new"],
            f"{cumulative_reach} AS n_reached",
            f"{cumulative_reach} / n_customers AS reach",
        )
    )
