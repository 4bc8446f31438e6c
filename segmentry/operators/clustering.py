"""Fit segment centres from scratch with Spark ML, or warm-start from stored centroids."""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import (
    BisectingKMeans,
    BisectingKMeansModel,
    KMeans,
    KMeansModel,
)
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.functions.vectors import (
    to_matrix,
    distance_matrix,
    group_indices_by_key,
    squared_euclidean,
)
from segmentry.operators.scoring import Centres
from segmentry.session import run_concurrently

SEED = 123
MAX_ITERATIONS = 100
TOLERANCE = 1e-6
CACHED_BYTES_PER_CORE = 256 * 1024**2

# Memory per cached point beyond its coordinates: object headers, norm and weight.
_POINT_OVERHEAD_BYTES = 80

# Collect partial sums directly up to this many partitions; above it, aggregate with a shuffle.
_DIRECT_PARTITIONS = 16

Estimator = KMeans | BisectingKMeans
Model = KMeansModel | BisectingKMeansModel

ALGORITHMS = {
    # The block solver fails when initialization finds fewer than k distinct points.
    "kmeans": partial(
        KMeans, seed=SEED, maxIter=MAX_ITERATIONS, tol=TOLERANCE, solver="row"
    ),
    "bisecting": partial(BisectingKMeans, seed=SEED),
}
# Built-in algorithm names, or a mapping from custom names to estimators.
Algorithms = Sequence[str] | Mapping[str, Estimator]

_MAX_SEED_RETRIES = 5


def _with_features(vectors: DataFrame) -> DataFrame:
    return vectors.withColumn("features", array_to_vector("vector"))


def _with_k(estimator: Estimator, k: int) -> Estimator:
    return estimator.copy().setK(k).setFeaturesCol("features")


def count_distinct_vectors(vectors: DataFrame, limit: int) -> int:
    """Count the distinct values in the ``vector`` column, up to ``limit``."""
    return len(vectors.select(F.xxhash64("vector")).distinct().take(limit))


def _fit(features: DataFrame, estimator: Estimator) -> Model:
    """Fit a model with K centres, or fewer only if the points cannot form K clusters."""
    k = estimator.getK()
    model = estimator.fit(features)
    if len(model.clusterCenters()) == k:
        return model
    if isinstance(estimator, KMeans):
        # Two initialization steps can miss a rare point; each additional step finds a new one.
        return (
            estimator.copy().setInitMode("k-means||").setInitSteps(2 * k).fit(features)
        )
    # Bisecting wastes splits on clusters of duplicates, whose cost is rounding error instead of 0.
    # Collapsing duplicates into one weighted point makes those clusters too small to split.
    weighted = features.groupBy("features").agg(F.count("*").alias("weight"))
    retry_estimator = (
        estimator.copy().setWeightCol("weight").setMinDivisibleClusterSize(2)
    )
    max_clusters = weighted.limit(k).count()
    for attempt in range(_MAX_SEED_RETRIES):
        model = retry_estimator.setSeed(estimator.getSeed() + attempt).fit(weighted)
        if len(model.clusterCenters()) == max_clusters:
            return model
    raise RuntimeError(
        f"bisecting k-means could not split the points into {k} clusters"
    )


def get_centres(model: Model) -> Centres:
    """Return the centres of a fitted model, numbered from 0."""
    matrix = np.array(model.clusterCenters())
    return Centres(np.arange(len(matrix)), matrix)


def train_centres(vectors: DataFrame, k: int) -> Centres:
    """Fit ``k`` k-means centres to the ``vector`` column, capped at its distinct value count."""
    if vectors.isEmpty():
        return Centres(np.arange(0), np.empty((0, 0)))
    if k > 1:
        return get_centres(_fit(_with_features(vectors), ALGORITHMS["kmeans"](k=k)))
    mean = vectors.agg(Summarizer.mean(array_to_vector("vector"))).first()[0]
    return Centres(np.arange(1), np.array([mean.toArray()]))


def plan_sweep(k_values: Sequence[int], algorithms: Algorithms) -> dict[str, Estimator]:
    """Build an estimator for each combination of algorithm and K, named ``<algorithm>_<k>``.

    Custom estimators are copied rather than mutated, and keep all their settings except K.
    """
    if min(k_values) < 2:
        raise ValueError("a sweep needs at least two clusters in every run")
    if not isinstance(algorithms, Mapping):
        if unknown := set(algorithms) - set(ALGORITHMS):
            raise ValueError(
                f"unknown algorithms {sorted(unknown)}; choose from {[*ALGORITHMS]}"
            )
        algorithms = {name: ALGORITHMS[name]() for name in algorithms}
    if not all(name.isidentifier() for name in algorithms):
        raise ValueError(
            "the name of an algorithm consists of letters, digits and underscores"
        )
    return {
        f"{name}_{k}": _with_k(estimator, k)
        for name, estimator in algorithms.items()
        for k in k_values
    }


def filter_feasible_runs(
    runs: Mapping[str, Estimator], vectors: DataFrame
) -> dict[str, Estimator]:
    """Return the runs whose K does not exceed the number of distinct vectors."""
    n_distinct = count_distinct_vectors(
        vectors, max(run.getK() for run in runs.values())
    )
    return {name: run for name, run in runs.items() if run.getK() <= n_distinct}


def run_sweep(
    vectors: DataFrame,
    runs: Mapping[str, Estimator],
    bytes_per_core: int = CACHED_BYTES_PER_CORE,
) -> dict[str, Model]:
    """Fit every run on the materialized ``vectors``; return no models if the input is empty.

    Spark ML deserializes a cached DataFrame on every iteration, which costs far more than the
    computation itself. For uncached input it caches the deserialized points internally. Each fit
    therefore keeps its own copy, and concurrency is limited by ``bytes_per_core`` (minimum one).
    """
    spark = vectors.sparkSession
    first_row = vectors.select("vector").first()
    if first_row is None:
        return {}
    bytes_per_fit = vectors.count() * (
        8 * len(first_row.vector) + _POINT_OVERHEAD_BYTES
    )
    max_concurrency = max(
        1, bytes_per_core * spark.sparkContext.defaultParallelism // bytes_per_fit
    )
    features = _with_features(vectors).select("features")
    fits = [partial(_fit, features, run) for run in runs.values()]
    return dict(zip(runs, run_concurrently(spark, fits, max_concurrency)))


def with_clusters(vectors: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Add one column per model with its predicted cluster for ``vector``.

    A bisecting model predicts a leaf of its tree, which is not always the nearest centre.
    """
    df = _with_features(vectors)
    for name, model in models.items():
        df = model.transform(df, {model.predictionCol: name})
    return df.drop("features")


def centres_to_arrow(models: Mapping[str, Centres]) -> pa.Table:
    """Convert the models' centres to an Arrow table of ``model, cluster_id, centre``."""
    rows = [
        {"model": name, "cluster_id": cluster_id, "centre": centre}
        for name, centres in models.items()
        for cluster_id, centre in zip(centres.ids, centres.matrix)
    ]
    fields = {
        "model": pa.string(),
        "cluster_id": pa.int64(),
        "centre": pa.list_(pa.float64()),
    }
    return pa.Table.from_pylist(rows, pa.schema(fields))


def centres_to_dataframe(
    spark: SparkSession, models: Mapping[str, Centres]
) -> DataFrame:
    """Convert the models' centres to a DataFrame of ``model, cluster_id, centre``."""
    return spark.createDataFrame(centres_to_arrow(models))


def refit(
    points: DataFrame,
    initial_centres: Mapping[str, Centres],
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Warm-start Lloyd's algorithm for many models at once; Spark ML has no warm start.

    ``points`` has ``model`` and ``vector`` columns. Each pass updates all unconverged models: tasks
    sum their points by nearest centre and emit only the partial sums. An empty cluster keeps its
    previous centre. Returns ``model, cluster_id, centre, n_members`` for the models that have both
    points and initial centres.
    """
    blocks = points.select("model", "vector").mapInArrow(
        _pack_matrices, "model string, block binary"
    )
    blocks.persist()
    try:
        use_shuffle = blocks.rdd.getNumPartitions() > _DIRECT_PARTITIONS
        fitted, cluster_sizes = {}, {}
        unconverged = {
            name: centres.matrix for name, centres in initial_centres.items()
        }
        for _ in range(max_iterations):
            if not unconverged:
                break
            previous, unconverged = unconverged, {}
            for name, sums in _sums_per_centre(blocks, previous, use_shuffle).items():
                counts = sums[:, -1:]
                updated = np.divide(
                    sums[:, :-1], counts, out=previous[name].copy(), where=counts > 0
                )
                fitted[name] = Centres(initial_centres[name].ids, updated)
                cluster_sizes[name] = counts.ravel().astype(np.int64)
                if np.linalg.norm(updated - previous[name], axis=1).max() > tolerance:
                    unconverged[name] = updated
    finally:
        blocks.unpersist()
    n_members = pa.array(
        [count for name in fitted for count in cluster_sizes[name]], pa.int64()
    )
    centres = centres_to_arrow(fitted).append_column("n_members", n_members)
    return points.sparkSession.createDataFrame(centres)


def _pack_matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack one binary matrix per batch and model to avoid row-by-row decoding in later passes."""
    for batch in batches:
        for name, row_idx in group_indices_by_key(batch["model"]):
            block = to_matrix(batch["vector"].take(row_idx)).tobytes()
            yield pa.record_batch({"model": [name], "block": [block]})


def _sums_per_centre(
    blocks: DataFrame, centres: Mapping[str, np.ndarray], use_shuffle: bool
) -> dict[str, np.ndarray]:
    """Return, per model, one row per centre: the sum of its assigned points, then their count."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for name, block in zip(batch["model"].to_pylist(), batch["block"]):
                if name in centres:
                    matrix = centres[name]
                    points = np.frombuffer(block.as_buffer()).reshape(
                        -1, matrix.shape[1]
                    )
                    nearest = distance_matrix(points, matrix, squared_euclidean).argmin(
                        axis=1
                    )
                    one_hot = (nearest == np.arange(len(matrix))[:, np.newaxis]).astype(
                        float
                    )
                    block_sums = np.column_stack(
                        [one_hot @ points, one_hot.sum(axis=1)]
                    )
                    sums[name] = sums.get(name, 0) + block_sums
        for name, total in sums.items():
            yield pa.record_batch({"model": [name], "sums": [total.ravel()]})

    partials = blocks.mapInArrow(
        compute_partial_sums, "model string, sums array<double>"
    )
    if use_shuffle:
        partials = (
            partials.select("model", F.posexplode("sums"))
            .groupBy("model", "pos")
            .agg(F.sum("col").alias("total"))
            .groupBy("model")
            .agg(F.expr("sort_array(collect_list(struct(pos, total))).total AS sums"))
        )
    totals = {}
    for name, sums in partials.collect():
        totals[name] = totals.get(name, 0) + np.reshape(sums, (len(centres[name]), -1))
    return totals
