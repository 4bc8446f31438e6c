"""Clustering quality metrics: cost, centre separation, silhouette and drift.

A *members* DataFrame has key columns that identify a clustering, a ``vector``, and the
``cluster_id`` of and ``distance`` to the nearest centre.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentry.functions.numeric import array_sum, euclidean_distance
from segmentry.functions.text import composite_key
from segmentry.functions.vectors import (
    to_matrix,
    batch_udf,
    distance_matrix,
    group_indices_by_key,
    squared_euclidean,
)
from segmentry.operators.bounded import collect_parameters
from segmentry.operators.clustering import centres_to_arrow, centres_to_dataframe
from segmentry.operators.reshape import explode_by_kind, feature_names
from segmentry.operators.scoring import Centres
from segmentry.operators.segments import window_sum_sql
from segmentry.schema import UNLOAD_KEYS

SEGMENTATION_KEYS = [*UNLOAD_KEYS, "kind"]


def get_segment_members(scored: DataFrame) -> DataFrame:
    """Reshape scored profiles into segment members, keyed by unload and kind."""
    exploded = explode_by_kind(
        scored, UNLOAD_KEYS, vector="{kind}_vector", nearest="get({kind}_scores, 0)"
    )
    return exploded.where("nearest IS NOT NULL").selectExpr(
        *SEGMENTATION_KEYS, "vector", "nearest.sid AS cluster_id", "nearest.distance"
    )


def compute_fit_cost(scored: DataFrame) -> DataFrame:
    """Compute the member count, percentage and sum of squared distances per stored centroid."""
    return (
        explode_by_kind(scored, UNLOAD_KEYS, scores="{kind}_scores")
        .selectExpr(*SEGMENTATION_KEYS, "posexplode(scores) AS (place, score)")
        .groupBy(*SEGMENTATION_KEYS, F.expr("score.sid AS cluster_id"))
        .agg(
            F.expr("count_if(place = 0) AS n_members"),
            F.expr("sum(IF(place = 0, score.distance * score.distance, 0)) AS wss"),
        )
        .selectExpr(
            *SEGMENTATION_KEYS,
            "cluster_id",
            "n_members",
            f"100 * n_members / {window_sum_sql('n_members', 'kind')} AS percent",
            "wss",
            f"{window_sum_sql('wss', 'kind')} AS total_wss",
        )
    )


def describe_centres(centres: DataFrame, members: DataFrame) -> DataFrame:
    """Add ``n_members``, ``wss`` and the per-model total ``n_training`` to each centre."""
    costs = members.groupBy("model", "cluster_id").agg(
        F.expr("count(*) AS n_members"), F.expr("sum(distance * distance) AS wss")
    )
    return (
        centres.join(costs, ["model", "cluster_id"], "left")
        .fillna(0, ["n_members", "wss"])
        .selectExpr("*", "sum(n_members) OVER (PARTITION BY model) AS n_training")
    )


def compute_centre_separation(centres: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the min, max and mean pairwise distance between the centres of each clustering.

    Only the few centres of a clustering are collected into an array, never its members. With a
    single centre, the distances and the closest pair are null.
    """
    distance_sql = euclidean_distance("a.centre", "b.centre")
    pair_distances_sql = f"""transform(
        slice(centres, place + 2, size(centres)),
        b -> struct({distance_sql} AS gap, a.cluster_id AS id_a, b.cluster_id AS id_b))"""
    return (
        centres.groupBy(*keys)
        .agg(F.expr("sort_array(collect_list(struct(cluster_id, centre))) AS centres"))
        .selectExpr(
            "*",
            f"flatten(transform(centres, (a, place) -> {pair_distances_sql})) AS pairs",
        )
        .selectExpr(
            *keys,
            "bigint(size(centres)) AS n_centroids",
            "array_min(pairs.gap) AS min_centroid_dist",
            "array_max(pairs.gap) AS max_centroid_dist",
            f"try_divide({array_sum('pairs.gap')}, size(pairs)) AS mean_centroid_dist",
            "array_min(pairs).id_a AS closest_a",
            "array_min(pairs).id_b AS closest_b",
        )
    )


def _compute_moments(members: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n_members`` and the ``mean`` and sample ``variance`` vectors per cluster."""
    summary = Summarizer.metrics("mean", "variance").summary(array_to_vector("vector"))
    return (
        members.groupBy(*keys, "cluster_id")
        .agg(F.count("*").alias("n_members"), summary.alias("summary"))
        .withColumns(
            {name: vector_to_array(f"summary.{name}") for name in ("mean", "variance")}
        )
        .drop("summary")
    )


def compute_centroid_drift(members: DataFrame, centroids: DataFrame) -> DataFrame:
    """Compute each segment mean's distance from its stored centroid, and the most drifted feature."""
    deltas_sql = "zip_with(mean, centre, (now, stored) -> now - stored)"
    sort_keys_sql = f"zip_with({deltas_sql}, names, (gap, name) -> struct(-round(abs(gap), 6), name, gap))"
    return (
        _compute_moments(members, SEGMENTATION_KEYS)
        .join(centroids, ["country_code", "kind", "cluster_id"])
        .withColumn("names", feature_names("kind"))
        .selectExpr("*", f"array_min({sort_keys_sql}) AS widest")
        .selectExpr(
            *SEGMENTATION_KEYS,
            "cluster_id",
            "n_members",
            f"{euclidean_distance('mean', 'centre')} AS drift",
            "widest.name AS top_feature",
            "widest.gap AS top_gap",
        )
    )


class _Clusters(NamedTuple):
    """Summary statistics for the non-empty clusters of one clustering, ordered by id."""

    ids: np.ndarray
    sizes: np.ndarray
    scatters: np.ndarray
    means: np.ndarray

    def silhouettes(self, points: np.ndarray, cluster_ids: np.ndarray) -> np.ndarray:
        """Return the silhouette coefficient of each point, given its assigned cluster id."""
        mean_distances = (
            distance_matrix(points, self.means, squared_euclidean) + self.scatters
        )
        is_assigned = cluster_ids[:, np.newaxis] == self.ids
        cluster_sizes = self.sizes[is_assigned.argmax(axis=1)]
        # Rescale the intra-cluster mean to exclude the point itself, which is counted at distance 0.
        intra_dist = (
            mean_distances[is_assigned]
            * cluster_sizes
            / np.maximum(cluster_sizes - 1, 1)
        )
        inter_dist = np.where(is_assigned, np.inf, mean_distances).min(axis=1)
        is_defined = (cluster_sizes > 1) & (intra_dist != inter_dist)
        max_dist = np.maximum(intra_dist, inter_dist)
        return np.divide(
            inter_dist - intra_dist,
            max_dist,
            out=np.zeros(len(points)),
            where=is_defined,
        )


def _collect_clusters(members: DataFrame, key: str) -> dict[str, _Clusters]:
    clusters = defaultdict(list)
    for row in collect_parameters(_compute_moments(members, [key]), "clusters"):
        scatter = sum(row.variance) * (row.n_members - 1) / row.n_members
        clusters[row[key]].append((row.cluster_id, row.n_members, scatter, row.mean))
    return {
        name: _Clusters(*map(np.array, zip(*sorted(rows))))
        for name, rows in clusters.items()
    }


def silhouettes(members: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n_members``, ``wss``, ``silhouette`` and ``overall_silhouette`` per non-empty cluster.

    Silhouettes use squared Euclidean distance. They are exact and take two linear passes, because
    the mean squared distance from a point to a cluster's members equals its squared distance to the
    cluster mean plus the members' mean squared distance to that mean. The silhouette is null when a
    clustering has only one non-empty cluster.
    """
    members = members.withColumn("_clustering", composite_key(*keys))
    clusterings = _collect_clusters(members, "_clustering")

    @batch_udf("double")
    def silhouette_udf(
        names: pa.Array, vectors: pa.Array, cluster_ids: pa.Array
    ) -> pa.Array:
        scores = np.full(len(names), np.nan)
        for name, indices in group_indices_by_key(names):
            if len(clusterings[name].ids) > 1:
                points = to_matrix(vectors.take(indices))
                scores[indices] = clusterings[name].silhouettes(
                    points, cluster_ids.to_numpy()[indices]
                )
        return pa.array(scores, from_pandas=True)

    window_sql = f"OVER (PARTITION BY {', '.join(keys)})"
    return (
        members.withColumn(
            "value", silhouette_udf("_clustering", "vector", "cluster_id")
        )
        .groupBy(*keys, "cluster_id")
        .agg(
            F.expr("count(*) AS n_members"),
            F.expr("sum(distance * distance) AS wss"),
            F.expr("sum(value) AS total"),
        )
        .selectExpr(
            "* EXCEPT (total)",
            "total / n_members AS silhouette",
            f"sum(total) {window_sql} / sum(n_members) {window_sql} AS overall_silhouette",
        )
    )


def _sum_batch_matrices(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum the small matrices that ``batch_fn`` returns per batch. Each task emits one partial sum."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(batch_fn, batches), np.zeros(shape)).ravel()
        yield pa.record_batch({"cell": np.arange(len(total)), "part": total})

    partial_sums = df.mapInArrow(sum_partition, "cell bigint, part double")
    flat_indices, sums = partial_sums.groupBy("cell").sum("part").toArrow().columns
    return np.bincount(
        flat_indices.to_numpy(), sums.to_numpy(), shape[0] * shape[1]
    ).reshape(shape)


def compare_models(training: DataFrame, models: Mapping[str, Centres]) -> DataFrame:
    """Return ``model, cluster_id, centre, n_members, wss`` and the model's mean silhouette ``silscore``.

    A row's cluster is read from the column named after the model, falling back to the nearest centre
    if there is no such column. The data is scanned twice regardless of the number of models: once
    for per-cluster sums and once for silhouettes, which are defined as in :func:`silhouettes`.
    """
    spark = training.sparkSession
    if not models:
        return centres_to_dataframe(spark, {}).selectExpr(
            "*", "0L n_members", "0D wss", "0D silscore"
        )
    end_offsets = np.cumsum([len(centres.ids) for centres in models.values()])
    n_features = next(iter(models.values())).matrix.shape[1]

    def assign_clusters(
        batch: pa.RecordBatch, points: np.ndarray
    ) -> Iterator[tuple[str, np.ndarray]]:
        for name, centres in models.items():
            if name in batch.schema.names:
                yield name, batch[name].to_numpy()
            else:
                distances = distance_matrix(points, centres.matrix, squared_euclidean)
                yield name, distances.argmin(axis=1)

    def sum_moments(batch: pa.RecordBatch) -> np.ndarray:
        points, sums = to_matrix(batch["vector"]), []
        for name, cluster_ids in assign_clusters(batch, points):
            residuals = points - models[name].matrix[cluster_ids]
            terms = np.column_stack(
                [np.ones(len(cluster_ids)), np.square(residuals).sum(axis=1), residuals]
            )
            sums.append(
                (cluster_ids == models[name].ids[:, np.newaxis]).astype(float) @ terms
            )
        return np.vstack(sums)

    moment_sums = _sum_batch_matrices(
        training, sum_moments, (end_offsets[-1], 2 + n_features)
    )
    clusterings = {}
    for name, sums in zip(models, np.split(moment_sums, end_offsets)):
        ids = np.flatnonzero(sums[:, 0])
        sizes = sums[ids, 0]
        means = sums[ids, 1:] / sums[ids, :1]
        scatters = np.maximum(means[:, 0] - np.square(means[:, 1:]).sum(axis=1), 0)
        clusterings[name] = _Clusters(
            ids, sizes, scatters, models[name].matrix[ids] + means[:, 1:]
        )

    def sum_silhouettes(batch: pa.RecordBatch) -> np.ndarray:
        points = to_matrix(batch["vector"])
        sums = np.full((len(models), 1), np.nan)
        for model_index, (name, cluster_ids) in enumerate(
            assign_clusters(batch, points)
        ):
            if len(clusterings[name].ids) > 1:
                sums[model_index] = (
                    clusterings[name].silhouettes(points, cluster_ids).sum()
                )
        return sums

    n_centres = np.diff(end_offsets, prepend=0)
    n_rows = moment_sums[:, 0].sum() / len(models)
    scores = (
        _sum_batch_matrices(training, sum_silhouettes, (len(models), 1)).ravel()
        / n_rows
    )
    return spark.createDataFrame(
        centres_to_arrow(models)
        .append_column("n_members", pa.array(moment_sums[:, 0].astype(np.int64)))
        .append_column("wss", pa.array(moment_sums[:, 1]))
        .append_column(
            "silscore", pa.array(np.repeat(scores, n_centres), from_pandas=True)
        )
    )
