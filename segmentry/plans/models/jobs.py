"""Jobs that train new centroids or evaluate the stored ones, using the high streamers."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.functions.dates import format_date_tag
from segmentry.functions.text import composite_key, split_composite_key
from segmentry.operators import clustering, diagnostics, features, scoring
from segmentry.operators.bounded import collect_parameters, broadcast_if_small
from segmentry.operators.reshape import explode_by_kind, feature_names
from segmentry.plans.deliveries.jobs import profile_unload_ingest
from segmentry.plans.inputs import (
    HIGH_STREAMER_FILTER,
    profile_vectors,
    score_high_streamers,
    load_vectors_and_centres,
)
from segmentry.schema import KINDS, TABLES, UNLOAD_KEYS, UNLOAD_FIELDS
from segmentry.session import create_empty_df, run_concurrently
from segmentry.sources.partitioned import (
    PartitionedTable,
    partition_filter,
    collect_partitions,
)
from segmentry.sources.publications import publish_centroids, read_centroids
from segmentry.sources.tables import Tables
from segmentry.workspace import materialize, resolve_output_folder, write_table

# Default number of segments, used when there are no stored centroids to infer K from.
DEFAULT_K = {"genre": 8, "habit": 5}

_NEAREST_CENTRE_EXPRS = ["nearest.sid AS cluster_id", "nearest.distance"]
_RESCALED_MINUTES_SQL = f"{features.feature('minutes_viewed')} AS minutes_viewed"
_MEMBER_FIELDS = {**UNLOAD_FIELDS, "customer_id": "bigint", "minutes_viewed": "double"}
_ASSIGNMENT_FIELDS = {"model": "string", **_MEMBER_FIELDS, "cluster_no": "int"}


def _select_training_rows(vectors: DataFrame, kind: str, *keep: str) -> DataFrame:
    return vectors.filter(HIGH_STREAMER_FILTER).selectExpr(
        *keep, f"{kind}_vector AS vector"
    )


def _train_per_unload(tables: Tables, kind: str, output_dir: str | None) -> DataFrame:
    spark = tables.spark
    vectors, stored_centres = load_vectors_and_centres(tables, [kind])
    training_df = materialize(
        _select_training_rows(vectors, kind, *UNLOAD_KEYS), UNLOAD_KEYS
    )
    training_actions = {}
    for market, end_date in collect_partitions(training_df, UNLOAD_KEYS):
        k = (
            len(stored_centres[kind][market].ids)
            if market in stored_centres[kind]
            else DEFAULT_K[kind]
        )
        partition_df = training_df.filter(
            partition_filter(UNLOAD_KEYS, [(market, end_date)])
        )
        training_actions[f"{market}/{end_date}"] = partial(
            clustering.train_centres, partition_df, k
        )
    models = dict(
        zip(training_actions, run_concurrently(spark, training_actions.values()))
    )

    centres_df = clustering.centres_to_dataframe(spark, models).withColumns(
        split_composite_key("model", UNLOAD_FIELDS)
    )
    scope_expr = f"concat(country_code, '_', {format_date_tag('profile_end')})"
    publish_centroids(
        centres_df, kind, scope_expr, resolve_output_folder(spark, output_dir)
    )

    scores = scoring.ranked_centres("model", "vector", models, links={}, n_nearest=1)
    members_df = (
        training_df.withColumn("model", composite_key(*UNLOAD_KEYS))
        .withColumn("nearest", F.get(scores, 0))
        .selectExpr("model", *_NEAREST_CENTRE_EXPRS)
    )
    return diagnostics.describe_centres(centres_df, members_df).selectExpr(
        *UNLOAD_KEYS,
        "int(cluster_id) AS center_id",
        "int(count(*) OVER (PARTITION BY model)) AS k",
        "n_training",
        "centre",
        "n_members",
        "wss",
    )


def genre_centroid_training(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and publish new genre centroids for each unload, using its market's current K."""
    return _train_per_unload(Tables(spark, data_dir), "genre", output_dir)


def habit_centroid_training(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and publish new habit centroids for each unload, using its market's current K."""
    return _train_per_unload(Tables(spark, data_dir), "habit", output_dir)


def _save_and_evaluate_models(
    training_df: DataFrame, models: Mapping[str, clustering.Model], folder: str
) -> DataFrame:
    """Save each model to ``models/<name>`` and return its per-cluster evaluation metrics."""
    centres = {name: clustering.get_centres(model) for name, model in models.items()}
    actions = [partial(diagnostics.compare_models, training_df, centres)]
    for name, model in models.items():
        actions.append(
            partial(model.write().overwrite().save, f"{folder}/models/{name}")
        )
    return run_concurrently(training_df.sparkSession, actions)[0]


def model_selection_sweep(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ks: Sequence[int] = range(6, 10),
    algorithms: clustering.Algorithms = tuple(clustering.ALGORITHMS),
    kind: str = "genre",
) -> DataFrame:
    """Compare algorithms and values of K by cluster size, separation, cost and silhouette.

    Returns one row per run and centroid. Each model is saved to ``models/<algorithm>_<k>``. A run
    is skipped only if K exceeds the number of distinct profiles.
    """
    runs = clustering.plan_sweep(ks, algorithms)
    training_df = materialize(
        _select_training_rows(profile_vectors(Tables(spark, data_dir)), kind)
    )
    models = clustering.run_sweep(
        training_df, clustering.filter_feasible_runs(runs, training_df)
    )
    centres_df = _save_and_evaluate_models(
        training_df, models, resolve_output_folder(spark, output_dir)
    )
    n_training_expr = "sum(n_members) OVER (PARTITION BY model)"
    return centres_df.join(
        diagnostics.compute_centre_separation(centres_df, ["model"]), "model"
    ).selectExpr(
        "regexp_replace(model, '_[0-9]+$', '') AS algo",
        "int(n_centroids) AS k_cluster",
        "int(cluster_id) AS center_id",
        f"{n_training_expr} AS n_training",
        "centre",
        "n_members",
        f"100 * n_members / {n_training_expr} AS percent",
        "min_centroid_dist",
        "max_centroid_dist",
        "mean_centroid_dist",
        "sum(wss) OVER (PARTITION BY model) AS wss",
        "silscore",
    )


def sweep_assignments(
    spark: SparkSession,
    data_dir: str,
    ks: Sequence[int] = range(4, 7),
    algorithms: clustering.Algorithms = tuple(clustering.ALGORITHMS),
    kind: str = "habit",
) -> DataFrame:
    """Return each high streamer's cluster under every model of a sweep, to show how clusters split."""
    runs = clustering.plan_sweep(ks, algorithms)
    key_columns = [*UNLOAD_KEYS, "customer_id"]
    training_df = materialize(
        _select_training_rows(
            profile_vectors(Tables(spark, data_dir)), kind, *key_columns
        )
    )
    models = clustering.run_sweep(training_df, runs)
    if not models:
        return training_df.selectExpr(
            *key_columns, *(f"int(NULL) AS {name}" for name in runs)
        )
    return clustering.with_clusters(training_df, models).drop("vector")


def saved_model_labels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    model: str | None = None,
    delivery_no: int = 0,
    delivery_dir: str | None = None,
) -> DataFrame:
    """Label a delivery with a genre model saved by a sweep, by default the one marked ``is_chosen``.

    No model is trained. The labels overwrite the partitions for the same markets and end dates.
    """
    if model is None:
        chosen_row = (
            spark.read.parquet(f"{output_dir}/model_scores").filter("is_chosen").first()
        )
        if chosen_row is None:
            return create_empty_df(spark, _ASSIGNMENT_FIELDS)
        model = chosen_row.model
    saved_model = DefaultParamsReader.loadParamsInstance(
        f"{output_dir}/models/{model}", spark
    )
    ingested_df = profile_unload_ingest(
        spark, data_dir, output_dir, delivery_no, delivery_dir
    )
    tables = Tables(
        spark,
        data_dir,
        {"viewer_profiles": ingested_df.select(*TABLES["viewer_profiles"])},
    )
    vectors = profile_vectors(tables, [_RESCALED_MINUTES_SQL]).selectExpr(
        "*", "genre_vector AS vector"
    )
    labels_df = clustering.with_clusters(vectors, {"cluster_no": saved_model})
    partitions = collect_partitions(ingested_df, UNLOAD_KEYS)
    table = PartitionedTable(
        spark, f"{output_dir}/delivery_labels", _ASSIGNMENT_FIELDS, UNLOAD_KEYS
    )
    table.replace_partitions(labels_df.withColumn("model", F.lit(model)), partitions)
    return table.read(partitions)


def model_choice_rollout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ks: Sequence[int] = range(6, 10),
    algorithms: clustering.Algorithms = tuple(clustering.ALGORITHMS),
) -> DataFrame:
    """Fit and save genre models, select the best by silhouette, and label the next delivery with it.

    ``model_scores`` and ``training_assignments`` come from the same fitted models, and
    :func:`saved_model_labels` can rerun the labelling step later. Returns the assignments of every
    training row under every model, and of every delivered row under the selected model.
    """
    runs = clustering.plan_sweep(ks, algorithms)
    folder = resolve_output_folder(spark, output_dir)
    vectors = profile_vectors(Tables(spark, data_dir), [_RESCALED_MINUTES_SQL])
    training_df = materialize(_select_training_rows(vectors, "genre", *_MEMBER_FIELDS))
    models = clustering.run_sweep(
        training_df, clustering.filter_feasible_runs(runs, training_df)
    )
    assignments_df = clustering.with_clusters(training_df, models)

    metrics_df = _save_and_evaluate_models(
        assignments_df.select("vector", *models), models, folder
    )
    scores_df = metrics_df.select("model", "silscore").distinct()
    best_row = scores_df.orderBy(F.round("silscore", 9).desc(), "model").first()
    scores_df = scores_df.withColumn(
        "is_chosen", F.col("model") == F.lit(best_row and best_row.model)
    )
    scores_df = write_table(scores_df, f"{folder}/model_scores")
    wide_df = write_table(
        assignments_df.drop("vector"), f"{folder}/training_assignments"
    )

    labels_df = saved_model_labels(spark, data_dir, folder).selectExpr(
        "'delivery' AS source", "*"
    )
    if models:
        long_df = wide_df.unpivot(
            list(_MEMBER_FIELDS), list(models), "model", "cluster_no"
        )
        labels_df = labels_df.unionByName(
            long_df.selectExpr("'training' AS source", "*")
        )
    return labels_df.join(broadcast_if_small(scores_df), "model")


def segmentation_from_scratch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_segments: Mapping[str, int] = DEFAULT_K,
) -> DataFrame:
    """Segment an audience that has no centroids yet.

    Centroids are trained on the high streamers and published. All customers are then labelled from
    the published files, as in every later refresh.
    """
    folder = resolve_output_folder(spark, output_dir)
    vectors = materialize(profile_vectors(Tables(spark, data_dir)))

    def train_and_publish(kind: str) -> scoring.Centres:
        trained_centres = clustering.train_centres(
            _select_training_rows(vectors, kind), n_segments[kind]
        )
        centres_df = clustering.centres_to_dataframe(spark, {"all": trained_centres})
        file_names = publish_centroids(centres_df, kind, "model", folder)
        centroid_rows = collect_parameters(
            read_centroids(spark, folder, file_names, kind), "centroids"
        )
        return scoring.Centres.from_rows(sorted(centroid_rows))

    published_centres = run_concurrently(
        spark, [partial(train_and_publish, kind) for kind in KINDS]
    )
    nearest_by_kind, select_exprs = {}, []
    for kind, centres in zip(KINDS, published_centres):
        nearest_by_kind[kind] = scoring.nearest_centre_per_model(
            f"{kind}_vector", {kind: centres}
        )[kind]
        select_exprs += [
            f"int({kind}.sid) AS {kind}_cluster",
            f"{kind}.distance AS {kind}_distance",
        ]
    assignments_df = vectors.withColumns(nearest_by_kind)
    return assignments_df.selectExpr(
        *UNLOAD_KEYS, "customer_id", "is_high_streamer", *select_exprs
    )


def centroid_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit k-means on current profiles, warm-starting from the stored centroids to keep segment IDs."""
    tables = Tables(spark, data_dir)
    vectors, stored_centres = load_vectors_and_centres(tables)
    initial_centres = {
        f"{market}/{end_date}/{kind}": stored_centres[kind][market]
        for market, end_date in collect_partitions(
            tables["viewer_profiles"], UNLOAD_KEYS
        )
        for kind in KINDS
        if market in stored_centres[kind]
    }
    points_df = explode_by_kind(
        vectors.filter(HIGH_STREAMER_FILTER), UNLOAD_KEYS, vector="{kind}_vector"
    )
    centres_df = clustering.refit(
        points_df.withColumn("model", composite_key(*UNLOAD_KEYS, "kind")),
        initial_centres,
    )
    coordinates = F.map_from_arrays(feature_names("kind"), "centre")
    return centres_df.withColumns(
        split_composite_key("model", {**UNLOAD_FIELDS, "kind": "string"})
    ).select(
        *UNLOAD_KEYS,
        "kind",
        "cluster_id",
        F.explode(coordinates).alias("feature", "value"),
        "n_members",
    )


def segment_fit_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored segment's size and within-cluster sum of squares on current high streamers."""
    return diagnostics.compute_fit_cost(score_high_streamers(Tables(spark, data_dir)))


def segment_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silhouette scores on current high streamers, per stored segment and overall."""
    members_df = diagnostics.get_segment_members(
        score_high_streamers(Tables(spark, data_dir), n_nearest=1)
    )
    scores_df = diagnostics.silhouettes(
        materialize(members_df), diagnostics.SEGMENTATION_KEYS
    )
    return scores_df.drop("wss").withColumnRenamed("cluster_id", "segment_id")


def centroid_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the distances between each market's stored centroids and identify the closest pair."""
    return diagnostics.compute_centre_separation(
        Tables(spark, data_dir).centroids(), ["country_code", "kind"]
    )


def centroid_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each segment's drift from its centroid and its most shifted feature, to guide retraining."""
    tables = Tables(spark, data_dir)
    members_df = diagnostics.get_segment_members(
        score_high_streamers(tables, n_nearest=1)
    )
    return diagnostics.compute_centroid_drift(members_df, tables.centroids())
