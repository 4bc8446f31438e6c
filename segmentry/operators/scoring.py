"""Compute distances to segment centres, membership probabilities and segment labels.

Each row's distances are stored in a single array, sorted nearest first. The label, the runner-up
and the sum that normalises the probabilities are all derived from that array, so scoring needs no
shuffle, and rows with duplicate customer IDs are scored independently.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from segmentry.functions.vectors import (
    METRICS,
    Metric,
    to_list_array,
    to_matrix,
    batch_udf,
    distance_matrix,
    euclidean,
    rounded_metric,
    group_indices_by_key,
)
from segmentry.operators.bounded import collect_parameters
from segmentry.operators.reshape import explode_by_kind, names_array_sql
from segmentry.schema import KINDS, UNLOAD_KEYS

# A link function maps distances to affinities, which are normalised per row into probabilities.
Link = Callable[[np.ndarray], np.ndarray]

LINKS: dict[str, Link] = {
    "inverse": lambda distances: 1 / distances,
    "sqre_inverse": lambda distances: 1 / distances**2,
    "sqrt_inverse": lambda distances: 1 / np.sqrt(distances),
}
DEFAULT_LINKS = {"probability": LINKS["inverse"]}


class Centres(NamedTuple):
    """Cluster centres of one segmentation model. Distance ties resolve to the earlier centre."""

    ids: np.ndarray
    matrix: np.ndarray

    @classmethod
    def from_rows(cls, rows: Sequence[Row]) -> "Centres":
        """Build centres from rows of ``cluster_id`` and ``centre``, preserving their order."""
        ids = np.array([row.cluster_id for row in rows], dtype=np.int64)
        return cls(ids, np.array([row.centre for row in rows], dtype=np.float64))


# Stored segmentation models, keyed by kind and then by market.
StoredCentres = Mapping[str, Mapping[str, Centres]]


def collect_centres(centroids: DataFrame) -> StoredCentres:
    """Collect ``kind, country_code, cluster_id, line_no, centre`` to the driver, in file order."""
    rows = collect_parameters(centroids, "centroids")
    rows_by_model = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.line_no, row.cluster_id)):
        rows_by_model[row.kind, row.country_code].append(row)
    models = {kind: {} for kind in KINDS}
    for (kind, market), model_rows in rows_by_model.items():
        models[kind][market] = Centres.from_rows(model_rows)
        if not np.isfinite(models[kind][market].matrix).all():
            raise ValueError(
                f"the {kind} centroids of {market} have a missing or infinite value"
            )
    return models


def _get_option(options: Mapping, name: str, option_type: str):
    if name not in options:
        raise ValueError(
            f"unknown {option_type} {name!r}; choose from {', '.join(options)}"
        )
    return options[name]


def get_link(name: str) -> Link:
    """Return the named link function, or raise ``ValueError`` if it is unknown."""
    return _get_option(LINKS, name, "link")


def resolve_metrics(metrics: Iterable[str] | Mapping[str, Metric]) -> dict[str, Metric]:
    """Look up built-in distance metrics by name, or copy a mapping of custom metrics."""
    if isinstance(metrics, Mapping):
        return dict(metrics)
    return {name: _get_option(METRICS, name, "distance measure") for name in metrics}


def scores_type(links: Iterable[str] = DEFAULT_LINKS) -> str:
    """Return the DDL type of a scores array: ``sid``, ``distance`` and a probability per link."""
    fields_ddl = ", ".join(f"{name}: double" for name in ["distance", *links])
    return f"array<struct<sid: bigint, {fields_ddl}>>"


def _build_scores_array(
    ids: np.ndarray, scores: Mapping[str, np.ndarray]
) -> pa.ListArray:
    is_valid = ~np.isnan(scores["distance"])
    fields = [
        pa.array(matrix[is_valid], from_pandas=True)
        for matrix in [ids, *scores.values()]
    ]
    return to_list_array(
        pa.StructArray.from_arrays(fields, ["sid", *scores]), is_valid.sum(axis=1)
    )


def _compute_probabilities(distances: np.ndarray, link: Link) -> np.ndarray:
    affinities = link(np.where(distances > 0, distances, np.nan))
    return affinities / affinities.sum(axis=1, keepdims=True)


def ranked_centres(
    key: Column | str,
    vector: Column | str,
    models: Mapping[str, Centres],
    metric: Metric = euclidean,
    links: Mapping[str, Link] = DEFAULT_LINKS,
    n_nearest: int | None = None,
    tie_decimals: int | None = None,
) -> Column:
    """Score ``vector`` against the centres of the model selected by ``key``, nearest first.

    ``links`` maps probability field names to link functions. A vector that lies exactly on a centre
    keeps its distances but gets null probabilities. Probabilities are normalised over all centres,
    even if only ``n_nearest`` are returned. Centres with a NaN distance are dropped, and a key with
    no model yields an empty array. Distances that are equal to ``tie_decimals`` places are ties.
    """
    max_centres = max((len(centres.ids) for centres in models.values()), default=0)

    @batch_udf(scores_type(links))
    def rank_centres(keys: pa.Array, vectors: pa.Array) -> pa.Array:
        points = to_matrix(vectors)
        ids = np.zeros((len(points), max_centres), dtype=np.int64)
        scores = {name: np.full(ids.shape, np.nan) for name in ["distance", *links]}
        for model_key, row_indices in group_indices_by_key(keys):
            if centres := models.get(model_key):
                distances = distance_matrix(points[row_indices], centres.matrix, metric)
                index = row_indices, slice(len(centres.ids))
                sort_keys = (
                    distances if tie_decimals is None else distances.round(tie_decimals)
                )
                order = np.argsort(sort_keys, axis=1, kind="stable")
                ids[index], distances = centres.ids[order], np.take_along_axis(
                    distances, order, 1
                )
                scores["distance"][index] = distances
                for name, link in links.items():
                    scores[name][index] = _compute_probabilities(distances, link)
        nearest_scores = {
            name: matrix[:, :n_nearest] for name, matrix in scores.items()
        }
        return _build_scores_array(ids[:, :n_nearest], nearest_scores)

    return rank_centres(key, vector)


def nearest_centre_per_model(
    vector: Column | str, models: Mapping[str, Centres]
) -> Column:
    """Map each model name to ``(sid, distance)`` of its nearest centre by Euclidean distance."""
    models = {name: centres for name, centres in models.items() if len(centres.ids)}

    @batch_udf(scores_type([]))
    def find_nearest_centres(vectors: pa.Array) -> pa.Array:
        points = to_matrix(vectors)
        ids = np.zeros((len(points), len(models)), dtype=np.int64)
        min_distances = np.zeros((len(points), len(models)))
        for i, centres in enumerate(models.values()):
            distances = distance_matrix(points, centres.matrix, euclidean)
            ids[:, i] = centres.ids[distances.argmin(axis=1)]
            min_distances[:, i] = distances.min(axis=1)
        return _build_scores_array(ids, {"distance": min_distances})

    model_names = F.expr(f"cast({names_array_sql(models)} AS array<string>)")
    return F.map_from_arrays(model_names, find_nearest_centres(vector))


def score(
    vectors: DataFrame, centres: StoredCentres, kinds: Sequence[str] = KINDS, **options
) -> DataFrame:
    """Add ``<kind>_scores`` for each ``<kind>_vector``, using :func:`ranked_centres` by market."""
    score_columns = {
        f"{kind}_scores": ranked_centres(
            "country_code", f"{kind}_vector", centres[kind], **options
        )
        for kind in kinds
    }
    return vectors.withColumns(score_columns)


def label(scored: DataFrame, kinds: Sequence[str] = KINDS) -> DataFrame:
    """Add the nearest segment's ID and membership probability for each kind.

    Rows are dropped if their market has no centroids for one or more of the kinds.
    """
    return scored.where(
        " AND ".join(f"size({kind}_scores) > 0" for kind in kinds)
    ).selectExpr(
        "*",
        *(f"get({kind}_scores, 0).sid AS segment_{kind}_id" for kind in kinds),
        *(f"get({kind}_scores, 0).probability AS {kind}_probability" for kind in kinds),
    )


def explode_scores(scored: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Explode both score arrays to long format, with one row per profile, kind and centroid."""
    id_columns = [*id_columns, "customer_id", "is_high_streamer"]
    return explode_by_kind(scored, id_columns, scores="{kind}_scores").selectExpr(
        "kind", *id_columns, "inline(scores)"
    )


def assign_by_metrics(
    vectors: DataFrame,
    market_centres: Mapping[str, Centres],
    metrics: Mapping[str, Metric],
) -> DataFrame:
    """Find each row's nearest genre centroid per metric, rounding distances to 9 decimals."""
    id_columns = [*UNLOAD_KEYS, "customer_id"]
    nearest = [
        ranked_centres(
            "country_code",
            "genre_vector",
            market_centres,
            rounded_metric(metric, 9),
            {},
            n_nearest=1,
        )
        for metric in metrics.values()
    ]
    by_metric = F.map_from_arrays(F.lit(list(metrics)), F.array(*nearest))
    return (
        vectors.where(F.col("country_code").isin(*market_centres))
        .select(*id_columns, by_metric.alias("by_metric"))
        .selectExpr(*id_columns, "explode(by_metric) AS (metric, nearest)")
        .selectExpr(
            *id_columns,
            "metric",
            "inline_outer(nearest) AS (segment_genre_id, distance)",
        )
    )
