"""Semantic text grouping: match texts to known concepts or cluster them into themes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentry.operators.clustering import train_centres
from segmentry.operators.neighbours import with_neighbours
from segmentry.operators.ranking import top_k
from segmentry.operators.scoring import nearest_centre_per_model
from segmentry.operators.wordpieces import PieceEncoder


def similarity(cosine: Column | str) -> Column:
    """Round a cosine similarity to three decimals and alias it as ``similarity``."""
    return F.round(cosine, 3).alias("similarity")


def build_corpus(texts: DataFrame, id_column: str, encoder: PieceEncoder) -> DataFrame:
    """Embed each ``summary`` and return ``id, vector``, dropping rows without an embedding."""
    encoded = encoder.encode(texts).selectExpr(
        f"{id_column} AS id", "embedding AS vector"
    )
    return encoded.filter("vector IS NOT NULL")


def with_concepts(
    records: DataFrame, concepts: DataFrame, encoder: PieceEncoder
) -> DataFrame:
    """Add the ``concept_id`` and ``similarity`` of the nearest match in the ``concepts`` corpus.

    Both are null if the ``summary`` has no embedding.
    """
    queries = encoder.encode(records).withColumnRenamed("embedding", "vector")
    nearest = F.get("neighbours", 0)
    return with_neighbours(queries, concepts, 1).select(
        *records.columns,
        nearest["id"].alias("concept_id"),
        similarity(nearest["cosine"]),
    )


def with_themes(texts: DataFrame, k: int) -> DataFrame:
    """Cluster the materialized ``vector`` column into ``k`` themes.

    Adds ``cluster_no`` and the ``distance`` to its centre. Both are null for rows without a vector.
    """
    encoded = texts.filter("vector IS NOT NULL")
    nearest = nearest_centre_per_model("vector", {"themes": train_centres(encoded, k)})[
        "themes"
    ]
    assigned = encoded.withColumn("nearest", nearest)
    all_texts = assigned.unionByName(
        texts.filter("vector IS NULL"), allowMissingColumns=True
    )
    return all_texts.selectExpr(
        *texts.columns, "int(nearest.sid) AS cluster_no", "nearest.distance"
    )


def get_theme_examples(texts: DataFrame, n_examples: int) -> DataFrame:
    """Return each theme's size and the ``n_examples`` distinct summaries nearest to its centre."""
    members = texts.filter("cluster_no IS NOT NULL")
    cluster_sizes = members.groupBy("cluster_no").agg(F.expr("count(*) AS n_records"))
    distinct_summaries = members.groupBy("cluster_no", "summary").agg(
        F.expr("count(*) AS n_copies"), F.expr("min(distance) AS distance")
    )
    examples = top_k(
        distinct_summaries, ["cluster_no"], "round(distance, 9), summary", n_examples
    )
    return examples.join(cluster_sizes, "cluster_no").select(
        "cluster_no", "n_records", "rank", "summary", "n_copies", "distance"
    )
