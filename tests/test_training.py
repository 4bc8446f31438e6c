"""Trained centroids can vary, so tests use k-means invariants and a reference implementation."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark import StorageLevel
from pyspark.ml.clustering import BisectingKMeansModel, KMeans, KMeansModel
from pyspark.ml.linalg import Vectors

from segmentry.operators import clustering, scoring
from segmentry.plans.models import jobs
from segmentry.schema import FEATURES, GENRES, HABITS, KINDS
from segmentry.sources.delimited import read_lookup
from tests import samples
from tests.compare import run_reference_query

PARAMETRIZE_TABLES = pytest.mark.parametrize("tables", ["odd", "given"])
# Below this sample size, k-means results vary too much by chance to compare runs.
MIN_POINTS = 300


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.square(points[:, np.newaxis] - centroids).sum(axis=2)


def run_lloyd_kmeans(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    for _ in range(100):
        labels = squared_distances(points, centroids).argmin(axis=1)
        prev_centroids = centroids
        centroids = prev_centroids.copy()
        for label in set(labels):
            centroids[label] = points[labels == label].mean(axis=0)
        if np.linalg.norm(centroids - prev_centroids, axis=1).max() <= 1e-6:
            break
    return centroids, labels


def compute_assigned_centroids(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    means = {label: points[labels == label].mean(axis=0) for label in set(labels)}
    return np.array([means[label] for label in labels])


def nearest_centroid_agreement(
    points: np.ndarray, labels: np.ndarray, n_copies=1
) -> float:
    points, labels = np.repeat(points, n_copies, axis=0), np.repeat(labels, n_copies)
    means = np.array(
        [points[labels == label].mean(axis=0) for label in range(labels.max() + 1)]
    )
    return (squared_distances(points, means).argmin(axis=1) == labels).mean()


def assert_explained_variance(
    points: np.ndarray, labels: np.ndarray, k: int, min_ratio: float
) -> None:
    """Assert explained variance is at least ``min_ratio`` times the best of ten k-means++ runs."""
    if len(points) < MIN_POINTS:
        return
    rng = np.random.default_rng(0)
    baseline_labels = []
    for _ in range(10):
        seeds = points[[rng.integers(len(points))]]
        while len(seeds) < k:
            sq_dists = squared_distances(points, seeds).min(axis=1)
            seeds = np.vstack(
                [seeds, points[rng.choice(len(points), p=sq_dists / sq_dists.sum())]]
            )
        baseline_labels.append(run_lloyd_kmeans(points, seeds)[1])
    explained_variance, *baseline_variances = (
        np.square(
            compute_assigned_centroids(points, run_labels) - points.mean(axis=0)
        ).sum()
        for run_labels in [labels, *baseline_labels]
    )
    assert explained_variance >= min_ratio * max(baseline_variances)


def compute_silhouette(points: np.ndarray, labels: np.ndarray) -> float:
    scores = []
    for point, label in zip(points, labels):
        sq_dists, in_cluster = np.square(points - point).sum(axis=1), labels == label
        within = sq_dists[in_cluster].sum() / max(in_cluster.sum() - 1, 1)
        between = min(
            sq_dists[labels == other].mean() for other in set(labels) - {label}
        )
        scores.append(
            (between - within) / max(within, between) if in_cluster.sum() > 1 else 0
        )
    return np.mean(scores)


def read_high_streamers(folder: str, kind: str):
    rows = run_reference_query(folder, "profile_vectors").to_pandas()
    return rows[(rows.kind == kind) & (rows.is_high_streamer == 1)]


def join_feature_vectors(run, profiles):
    """Join result rows to their feature vectors, keeping customers with one distinct profile."""
    join_keys = ["country_code", "profile_end", "customer_id"]
    rows = profiles[[*join_keys]].assign(vector=profiles.vector.map(tuple))
    distinct = rows.value_counts().reset_index(name="n_copies")
    return run.rows.to_pandas().merge(
        distinct.drop_duplicates(join_keys, keep=False), on=join_keys
    )


@PARAMETRIZE_TABLES
@pytest.mark.parametrize(
    "job, kind, share",
    [
        ("genre_centroid_training", "genre", 1 / 2),
        ("habit_centroid_training", "habit", 2 / 3),
    ],
)
def test_trained_centroids_match_high_streamer_cluster_means(run, kind, share):
    stored = (
        run_reference_query(run.folder, "centroid_vectors")
        .to_pandas()
        .query("kind == @kind")
    )
    trained = run.rows.to_pandas().groupby(["country_code", "profile_end"])
    unloads = read_high_streamers(run.folder, kind).groupby(
        ["country_code", "profile_end"]
    )
    assert set(trained.groups) == set(unloads.groups)
    for unload_key, members in unloads:
        points = np.stack(members.vector)
        actual = trained.get_group(unload_key).sort_values("center_id")
        requested_k = (stored.country_code == unload_key[0]).sum() or jobs.DEFAULT_K[
            kind
        ]
        k = min(requested_k, len(np.unique(points, axis=0)))
        assert actual.center_id.tolist() == list(range(k))
        assert set(zip(actual.k, actual.n_training)) == {(k, len(points))}
        sq_dists = squared_distances(points, np.stack(actual.centre))
        labels = sq_dists.argmin(axis=1)
        assert actual.n_members.tolist() == np.bincount(labels, minlength=k).tolist()
        assert actual.wss.tolist() == pytest.approx(
            np.bincount(labels, sq_dists.min(axis=1), k)
        )
        assert np.stack(actual.centre)[labels] == pytest.approx(
            compute_assigned_centroids(points, labels), abs=0.01
        )
        assert_explained_variance(points, labels, k, share)


@PARAMETRIZE_TABLES
@pytest.mark.parametrize("job", ["model_selection_sweep"])
def test_sweep_metrics_match_brute_force(run):
    points = np.stack(read_high_streamers(run.folder, "genre").vector)
    actual = (
        run.rows.to_pandas().sort_values("center_id").groupby(["algo", "k_cluster"])
    )
    assert set(actual.groups) == {
        (a, k) for a in ("kmeans", "bisecting") for k in range(6, 10)
    }
    for (algorithm, k), rows in actual:
        centroids = np.stack(rows.centre)
        sq_dists = squared_distances(points, centroids)
        labels = sq_dists.argmin(axis=1)
        centroid_dists = np.sqrt(squared_distances(centroids, centroids))[
            np.triu_indices(k, 1)
        ]
        expected = {
            "center_id": np.arange(k),
            "n_training": len(points),
            "n_members": np.bincount(labels, minlength=k),
            "percent": 100 * np.bincount(labels, minlength=k) / len(points),
            "min_centroid_dist": centroid_dists.min(),
            "max_centroid_dist": centroid_dists.max(),
            "mean_centroid_dist": centroid_dists.mean(),
            "wss": sq_dists.min(axis=1).sum(),
            "silscore": compute_silhouette(points, labels),
        }
        for column, value in expected.items():
            assert rows[column].to_numpy() == pytest.approx(value), column
        if algorithm == "kmeans":
            assert centroids[labels] == pytest.approx(
                compute_assigned_centroids(points, labels), abs=0.01
            )
        assert_explained_variance(points, labels, k, 1 / 2)


@PARAMETRIZE_TABLES
@pytest.mark.parametrize("job", ["sweep_assignments"])
def test_sweep_assigns_every_high_streamer_under_every_model(run):
    profiles = read_high_streamers(run.folder, "habit")
    assert run.rows.num_rows == len(profiles)
    rows = join_feature_vectors(run, profiles)
    points = np.stack(rows.vector)
    for name in run.rows.column_names[3:]:
        k, labels = int(name[-1]), rows[name].to_numpy()
        assert set(run.rows[name].to_pylist()) == set(range(k))
        assert rows.groupby("vector")[name].nunique().max() == 1
        assert_explained_variance(points, labels, k, 2 / 3)
        # The means exclude customers with two profiles; the bias is negligible only in large samples.
        if name.startswith("kmeans") and len(points) >= MIN_POINTS:
            assert (
                nearest_centroid_agreement(points, labels, rows.n_copies.to_numpy())
                >= 0.99
            )
    # Incrementing k in bisecting k-means splits one cluster and leaves the others unchanged.
    for k in (4, 5):
        assert rows.groupby(f"bisecting_{k + 1}")[f"bisecting_{k}"].nunique().max() == 1


@PARAMETRIZE_TABLES
@pytest.mark.parametrize("job", ["segmentation_from_scratch"])
def test_segmentation_from_scratch_labels_all_complete_profiles(run):
    assert (
        run.rows.drop_null().num_rows
        == run_reference_query(run.folder, "complete_profiles").num_rows
    )
    for kind, k in jobs.DEFAULT_K.items():
        rows = join_feature_vectors(run, read_high_streamers(run.folder, kind))
        assert set(run.rows[f"{kind}_cluster"].to_pylist()) == set(range(k))
        assert_explained_variance(
            np.stack(rows.vector), rows[f"{kind}_cluster"].to_numpy(), k, 1 / 2
        )


def test_segmentation_from_scratch_labels_match_published_centroids(
    spark, odd_dir, tmp_path
):
    labelled = jobs.segmentation_from_scratch(spark, odd_dir, str(tmp_path)).toPandas()
    profiles = run_reference_query(odd_dir, "profile_vectors").to_pandas()
    for kind in KINDS:
        path = tmp_path / "centroids" / f"all_{kind}.csv"
        assert path.read_text().splitlines()[0] == ",".join(
            ["cluster_id", *FEATURES[kind]]
        )
        centroids = np.loadtxt(path, delimiter=",", skiprows=1)[:, 1:]
        rows = profiles[profiles.kind == kind]
        points = np.stack(rows.vector)
        is_high_streamer = rows.is_high_streamer.to_numpy() == 1
        sq_dists = squared_distances(points, centroids)
        labels = sq_dists.argmin(axis=1)
        expected = sorted(zip(rows.customer_id, labels, np.sqrt(sq_dists.min(axis=1))))
        actual = sorted(
            zip(
                labelled.customer_id,
                labelled[f"{kind}_cluster"],
                labelled[f"{kind}_distance"],
            )
        )
        assert np.array(actual) == pytest.approx(np.array(expected), abs=1e-6)
        means = compute_assigned_centroids(
            points[is_high_streamer], labels[is_high_streamer]
        )
        assert centroids[labels[is_high_streamer]] == pytest.approx(means, abs=0.01)


def test_published_centroids_round_trip_through_read_lookup(spark, odd_dir, tmp_path):
    trained_df = jobs.habit_centroid_training(spark, odd_dir, str(tmp_path))
    expected_df = trained_df.where(
        "country_code = 'XA' AND profile_end = '2024-03-31'"
    ).orderBy("center_id")
    path = str(tmp_path / "centroids" / "xa_20240331_habit.csv")
    stored = (
        read_lookup(spark, path, "habit_centroids", "XA").orderBy("line_no").collect()
    )
    assert [(row.cluster_id, [row[name] for name in HABITS]) for row in stored] == [
        (row.center_id, row.centre) for row in expected_df.collect()
    ]


def test_sweep_saves_each_model_by_name(spark, odd_dir, tmp_path):
    rows = jobs.model_selection_sweep(spark, odd_dir, str(tmp_path), ks=[2]).collect()
    assert sorted(path.name for path in (tmp_path / "models").iterdir()) == [
        "bisecting_2",
        "kmeans_2",
    ]
    for algorithm, model_type in (
        ("kmeans", KMeansModel),
        ("bisecting", BisectingKMeansModel),
    ):
        saved_centroids = model_type.load(
            str(tmp_path / "models" / f"{algorithm}_2")
        ).clusterCenters()
        reported_centroids = [
            row.centre for row in sorted(rows) if row.algo == algorithm
        ]
        assert (
            np.array(saved_centroids).reshape(2, len(GENRES)).tolist()
            == reported_centroids
        )


@pytest.mark.parametrize("options", [{"algorithms": ["spectral"]}, {"ks": [1, 2]}])
def test_sweep_fails_fast_on_invalid_options(options):
    with pytest.raises(ValueError):
        jobs.model_selection_sweep(None, "nowhere", **options)


@PARAMETRIZE_TABLES
@pytest.mark.parametrize("job", ["centroid_refit"])
def test_refit_matches_reference_lloyd_initialized_from_stored_centroids(run):
    stored = (
        run_reference_query(run.folder, "centroid_vectors")
        .to_pandas()
        .sort_values("line_no")
    )
    expected = {}
    for kind in KINDS:
        unloads = read_high_streamers(run.folder, kind).groupby(
            ["country_code", "profile_end"]
        )
        for unload_key, members in unloads:
            initial = stored[
                (stored.kind == kind) & (stored.country_code == unload_key[0])
            ]
            if len(initial):
                centroids, labels = run_lloyd_kmeans(
                    np.stack(members.vector), np.stack(initial.centre)
                )
                for index, cluster_id in enumerate(initial.cluster_id):
                    key = (*unload_key, kind, cluster_id, (labels == index).sum())
                    expected[key] = pytest.approx(
                        dict(zip(FEATURES[kind], centroids[index]))
                    )
    actual = defaultdict(dict)
    for *centroid_key, feature, value, n_members in zip(*run.rows.to_pydict().values()):
        actual[(*centroid_key, n_members)][feature] = value
    assert actual == expected


def test_refit_matches_reference_lloyd_with_many_partitions(spark):
    points = (
        np.random.default_rng(1).normal(size=(400, 3))
        + 6 * np.eye(3)[np.arange(400) % 3]
    )
    vectors_df = spark.createDataFrame(
        [("m", point) for point in points.tolist()], ["model", "vector"]
    )
    initial = scoring.Centres(
        np.array([7, 5, 6, 8]), np.vstack([points[:3], [99, 99, 99]])
    )
    actual = clustering.refit(vectors_df.repartition(20), {"m": initial}).collect()
    centroids, labels = run_lloyd_kmeans(points, initial.matrix)
    assert np.array([row.centre for row in actual]) == pytest.approx(centroids)
    assert [row.n_members for row in actual] == np.bincount(
        labels, minlength=4
    ).tolist()


def test_rare_points_get_centroids_in_heavily_duplicated_data(spark):
    vectors_df = spark.range(3000).selectExpr(
        "array(IF(id < 3, pow(1000, id), 0D)) AS vector"
    )
    assert sorted(clustering.train_centres(vectors_df, 6).matrix.ravel()) == [
        0,
        1,
        1e3,
        1e6,
    ]


@PARAMETRIZE_TABLES
@pytest.mark.parametrize("job", ["open_ended_clusters"])
def test_theme_centroids_match_mean_answer_embeddings(run):
    answers = run_reference_query(run.folder, "request_embeddings").to_pandas()
    rows = run.rows.to_pandas().merge(answers, how="outer", validate="1:1")
    assert len(rows) == len(answers) == run.rows.num_rows
    assert rows.cluster_no.isna().equals(rows.embedding.isna())
    assert rows.distance.isna().equals(rows.embedding.isna())
    rows = rows.dropna()
    points = np.stack(rows.embedding)
    labels = rows.cluster_no.to_numpy()
    assert set(labels) == set(range(12))
    expected_dists = np.linalg.norm(
        points - compute_assigned_centroids(points, labels), axis=1
    )
    assert rows.distance.to_numpy() == pytest.approx(expected_dists, abs=0.01)
    assert_explained_variance(points, labels, 12, 0.8)


def test_sweep_leaves_caching_to_estimators_and_fits_sequentially_on_low_memory(spark):
    events = []

    class SpyKMeans(KMeans):
        def fit(self, dataset):
            events.append(dataset.storageLevel)
            model = super().fit(dataset)
            events.append("done")
            return model

    vectors_df = spark.range(0, 60, 1, 2).selectExpr(
        "array(double(id % 3), id / 1000) AS vector"
    )
    runs = clustering.plan_sweep([2, 3], {"watched": SpyKMeans(seed=1)})
    models = clustering.run_sweep(vectors_df, runs, bytes_per_core=1)
    assert events == [StorageLevel.NONE, "done"] * 2
    assert [len(model.clusterCenters()) for model in models.values()] == [2, 3]


def test_feasible_runs_produce_k_clusters_on_heavily_duplicated_data(spark):
    distinct = np.random.default_rng(4).uniform(0, 100, size=(12, 55))
    points = np.repeat(distinct, [300, 250, 200, 150, *[1] * 8], axis=0)
    vectors_df = spark.createDataFrame(pa.table({"vector": list(points)})).coalesce(2)
    planned_runs = clustering.plan_sweep([6, 7, 8, 9, 13], ["kmeans", "bisecting"])
    models = clustering.run_sweep(
        vectors_df, clustering.filter_feasible_runs(planned_runs, vectors_df)
    )
    assert list(models) == [name for name in planned_runs if not name.endswith("13")]
    clusters = clustering.with_clusters(vectors_df, models).toArrow()
    for name, model in models.items():
        assert (
            len(model.clusterCenters()) == len(clusters[name].unique()) == int(name[-1])
        )
    predictions = {
        point[0]: models["bisecting_9"].predict(Vectors.dense(point))
        for point in distinct
    }
    assert all(
        row["bisecting_9"] == predictions[row["vector"][0]]
        for row in clusters.to_pylist()
    )


@PARAMETRIZE_TABLES
@pytest.mark.parametrize("job", ["model_choice_rollout"])
def test_rollout_computes_silhouette_per_model_and_selects_highest(run):
    features = (
        run_reference_query(run.folder, "profile_features")
        .to_pandas()
        .query("is_high_streamer == 1")
    )
    sort_keys = ["country_code", "profile_end", "customer_id", "minutes_viewed"]
    features = features.sort_values(sort_keys)
    points = features[GENRES].to_numpy()
    actual = run.rows.to_pandas().sort_values(sort_keys)
    scores = {}
    for name, rows in actual.query("source == 'training'").groupby("model"):
        k = int(name[-1])
        labels = rows.cluster_no.to_numpy()
        assert rows.minutes_viewed.to_numpy() == pytest.approx(
            features.minutes_viewed, abs=1e-9
        )
        assert set(labels) == set(range(k))
        scores[name] = compute_silhouette(points, labels)
        assert rows.silscore.to_numpy() == pytest.approx(scores[name])
        assert nearest_centroid_agreement(points, labels) >= (
            0.98 if "kmeans" in name else 0.8
        )
        assert_explained_variance(points, labels, k, 1 / 2)
    assert len(scores) == 8
    best_model = max(scores, key=lambda name: round(scores[name], 9))
    assert set(actual.model[actual.is_chosen]) == {best_model}
    assert actual.is_chosen[actual.source == "delivery"].all()


def test_custom_estimator_preserves_params_and_saved_model_labels_new_data(
    spark, tmp_path
):
    lines = [
        ("profiles_mkt1_XA_20240630/a.tsv", n, samples.make_profile_line(n))
        for n in range(40)
    ]
    profiles = [samples.make_profile(n) for n in range(40)]
    tables = {"viewer_profiles": profiles, "unload_lines": lines}
    data_dir = samples.write(tmp_path / "data", tables)
    estimators = {"by_angle": KMeans(distanceMeasure="cosine", maxIter=3, seed=5)}
    output_dir = f"{tmp_path}/o"
    rows = jobs.model_choice_rollout(
        spark, data_dir, output_dir, [3], estimators
    ).collect()
    saved_model = KMeansModel.load(f"{output_dir}/models/by_angle_3")
    assert (saved_model.getDistanceMeasure(), saved_model.getMaxIter()) == ("cosine", 3)
    assert (saved_model.getK(), estimators["by_angle"].getK()) == (3, 2)

    training_labels, delivery_labels = (
        {row.customer_id: row.cluster_no for row in rows if row.source == source}
        for source in ("training", "delivery")
    )
    assert (
        len(delivery_labels) == 40 and training_labels.items() < delivery_labels.items()
    )
    inference_dir = samples.write(tmp_path / "later", {"unload_lines": lines})
    predictions_df = jobs.saved_model_labels(spark, inference_dir, output_dir)
    assert (
        dict(predictions_df.select("customer_id", "cluster_no").collect())
        == delivery_labels
    )
