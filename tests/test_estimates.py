"""Test that approximate jobs match exact results within their error bounds."""

import math

import numpy as np
import pytest

from segmentry import statements
from segmentry.operators import features, reports, titles, typicality
from segmentry.sources.tables import Tables
from tests.compare import assert_same_rows, query, run_reference_query

PARAMETRIZE_TABLES = pytest.mark.parametrize("tables", ["odd", "given"])


def _read_sorted_values_by_key(
    folder: str, source_sql: str, keys: str, group_by: str = "ALL"
) -> dict[tuple, list]:
    values_expr = "coalesce(list(value ORDER BY value) FILTER (value IS NOT NULL), [])"
    rows = query(
        folder, f"SELECT {keys}, {values_expr} FROM ({source_sql}) GROUP BY {group_by}"
    )
    return {tuple(key): values for *key, values in zip(*rows.to_pydict().values())}


def _assert_within_rank_error(
    estimate, values: list, quantile: float, rank_error: float
) -> None:
    if not values:
        assert estimate is None
        return
    ranks = 1 + np.flatnonzero(np.isclose(values, estimate, rtol=1e-12, atol=1e-12))
    target_rank = max(1, math.ceil(quantile * len(values)))
    tolerance = rank_error * len(values) + 1 if rank_error else 0
    assert np.abs(ranks - target_rank).min() <= tolerance


@PARAMETRIZE_TABLES
@pytest.mark.parametrize("job", ["approx_activity_medians"])
def test_activity_medians_are_within_rank_error(run):
    source_sql = f"""
        SELECT *, unnest(['minutes_viewed', 'titles_viewed']) AS metric,
               unnest([minutes_viewed, titles_viewed]) AS value
        FROM ({statements.load("finite_profiles")}) WHERE customer_id IS NOT NULL"""
    groups = _read_sorted_values_by_key(
        run.folder, source_sql, "country_code, profile_end, metric"
    )
    assert run.rows.num_rows == len(groups)
    for *key, n_values, median in zip(*run.rows.to_pydict().values()):
        assert n_values == len(groups[tuple(key)])
        _assert_within_rank_error(median, groups[tuple(key)], 0.5, 0.001)


@PARAMETRIZE_TABLES
@pytest.mark.parametrize("job", ["approx_probability_quartiles"])
def test_probability_quartiles_are_within_rank_error_with_exact_min_and_max(run):
    source_sql = (
        f"SELECT *, probability AS value FROM ({statements.load('segment_members')})"
    )
    keys = "country_code, profile_end, kind, segment_id, is_high_streamer"
    groups = _read_sorted_values_by_key(run.folder, source_sql, keys)
    assert run.rows.num_rows == len(groups)
    for row in zip(*run.rows.to_pydict().values()):
        values, (n_values, *estimates) = groups[row[:5]], row[5:]
        assert n_values == len(values)
        for estimate, quantile in zip(estimates, [0, 0.25, 0.5, 0.75, 1], strict=True):
            _assert_within_rank_error(
                estimate, values, quantile, 0.0001 if 0 < quantile < 1 else 0
            )


@PARAMETRIZE_TABLES
@pytest.mark.parametrize("job", ["approx_segment_medians"])
def test_segment_medians_are_within_rank_error(run):
    groups = _read_sorted_values_by_key(
        run.folder,
        statements.load("dashboard_values"),
        "country_code, profile_end, segment_genre_id, category",
        "country_code, profile_end, category, ROLLUP (segment_genre_id)",
    )
    assert run.rows.num_rows == len(groups)
    for *key, n_values, median in zip(*run.rows.to_pydict().values()):
        assert n_values == len(groups[tuple(key)])
        _assert_within_rank_error(median, groups[tuple(key)], 0.5, 0.0001)


@pytest.fixture(scope="module")
def large_group(spark):
    """Build a group far larger than a sketch retains, with values drifting across partitions."""
    value_expr = "exp(id / 40000 + rand(1)) AS value"
    values_df = spark.range(0, 160_000, 1, 40).selectExpr(
        "id AS customer_id", value_expr
    )
    metric_cols = [
        "minutes_viewed",
        "titles_viewed",
        "genre_probability",
        "habit_probability",
    ]
    constant_cols = ["segment_genre_id", "segment_habit_id", "is_high_streamer"]
    df = values_df.selectExpr(
        *["*", "'XA' AS country_code", "DATE '2024-03-31' AS profile_end"],
        *(f"value AS {name}" for name in metric_cols),
        *(f"1 AS {name}" for name in constant_cols),
        f"array_repeat(value, {len(reports.CATEGORIES)}) AS categories",
    )
    return df, sorted(values_df.toArrow()["value"].to_pylist())


def test_activity_sketches_are_within_rank_error_on_large_group(large_group):
    df, values = large_group
    medians = features.approximate_activity_medians(df, 0.001).collect()
    assert [row.n_values for row in medians] == [len(values)] * 2
    for row in medians:
        _assert_within_rank_error(row.value, values, 0.5, 0.001)


def test_quartile_sketches_are_within_rank_error_on_large_group(large_group):
    df, values = large_group
    genre, habit = typicality.approximate_five_number_summary(df, 0.0001).collect()
    for name, quantile in typicality.QUARTILES.items():
        _assert_within_rank_error(genre[name], values, quantile, 0.0001)
        _assert_within_rank_error(habit[name], values, quantile, 0.0001)


def test_dashboard_sketches_are_within_rank_error_on_large_group(large_group):
    df, values = large_group
    medians = reports.approximate_dashboard_medians(df, 0.0001).collect()
    assert len(medians) == 2 * len(reports.CATEGORIES)
    for row in medians:
        _assert_within_rank_error(row["median"], values, 0.5, 0.0001)


@PARAMETRIZE_TABLES
@pytest.mark.parametrize("job", ["approx_title_reach"])
def test_title_reach_has_exact_hours_and_viewer_counts_within_tolerance(run):
    exact = query(
        run.folder,
        """SELECT country_code, profile_end, gti, count(*) AS n_rows,
                  sum(seconds_viewed) FILTER (isfinite(seconds_viewed)) / 3600 AS hours_viewed,
                  count(DISTINCT customer_id) AS viewers
           FROM title_streams WHERE gti IS NOT NULL GROUP BY ALL""",
    )
    assert_same_rows(
        run.rows.drop_columns("approx_viewers"), exact.drop_columns("viewers")
    )
    joined = run.rows.join(exact, ["country_code", "profile_end", "gti"])
    estimates = joined["approx_viewers"].to_numpy()
    viewers = joined["viewers"].to_numpy()
    assert (np.abs(estimates - viewers) <= np.maximum(2, 0.05 * viewers)).all()


def test_popular_title_reach_is_within_tolerance_and_ignores_duplicates(spark, odd_dir):
    viewers_df = spark.range(300_000).selectExpr(
        "id AS customer_id", "string(id % 3 = 0) AS gti"
    )
    streams_df = (
        Tables(spark, odd_dir)["title_streams"].limit(0).unionByName(viewers_df, True)
    )

    def collect_reach(df) -> dict:
        return dict(
            titles.approximate_reach(df).select("gti", "approx_viewers").collect()
        )

    baseline = collect_reach(streams_df)
    assert baseline == pytest.approx({"true": 100_000, "false": 200_000}, rel=0.03)
    assert (
        collect_reach(
            streams_df.union(streams_df.where("customer_id % 7 = 0")).repartition(3)
        )
        == baseline
    )


@PARAMETRIZE_TABLES
@pytest.mark.parametrize("job", ["approx_similar_plots"])
def test_similar_plots_achieve_90_percent_recall_at_5(run):
    plots = run_reference_query(run.folder, "plot_embeddings").drop_null()
    index_by_gti = {gti: i for i, gti in enumerate(plots["gti"].to_pylist())}
    vectors = np.array(plots["embedding"].to_pylist())
    similarities = vectors @ vectors.T
    np.fill_diagonal(similarities, -np.inf)
    actual = run.rows.to_pandas().sort_values(["gti", "rank"])
    assert actual["rank"].tolist() == [1, 2, 3, 4, 5] * len(vectors)
    assert not actual.duplicated(["gti", "neighbour_gti"]).any()
    assert (np.diff(actual.similarity.to_numpy().reshape(-1, 5)) <= 0).all()
    query_idx = actual.gti.map(index_by_gti)
    neighbour_idx = actual.neighbour_gti.map(index_by_gti)
    assert actual.similarity.to_numpy() == pytest.approx(
        similarities[query_idx, neighbour_idx], abs=0.000501
    )
    assert (
        similarities[query_idx, neighbour_idx]
        >= np.sort(similarities)[query_idx, -5] - 1e-6
    ).mean() >= 0.9
