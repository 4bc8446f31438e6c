"""Tests for feature, scoring, quartile and window logic against hand-computed results."""

from datetime import date
from math import nan

import numpy as np
import pytest

from segmentry.operators import features, markets, reports, scoring, typicality
from segmentry.operators.markets import MarketConfig
from segmentry.plans.inputs import compute_current_labels
from segmentry.plans.segments import jobs
from segmentry.schema import SHARES, TABLES, to_ddl
from segmentry.sources.tables import Tables
from tests.compare import run_reference_query
from tests.samples import MARCH, make_centroid, make_profile, table


def create_profiles_and_stats(spark, *rows: dict):
    profiles = spark.createDataFrame(table("viewer_profiles", list(rows)))
    return profiles, features.scaling_stats(profiles)


def make_active_profile(
    customer_id: int, minutes: float | None, titles: int, **overrides
) -> dict:
    return make_profile(
        customer_id, minutes_viewed=minutes, titles_viewed=titles, **overrides
    )


def test_medians_and_mean_rating_are_computed_before_outlier_removal(spark):
    profiles, stats = create_profiles_and_stats(
        spark,
        make_active_profile(1, 10.0, 1, avg_ratings=nan),
        make_active_profile(2, 20.0, 2, avg_ratings=4.0),
        make_active_profile(3, 30.0, 3, avg_ratings=None),
        make_active_profile(4, 40.0, 1000, avg_ratings=8.0),
        make_active_profile(5, 50.0, 5, avg_ratings=None, minutes_per_day=600.0),
        make_active_profile(6, None, 9, avg_ratings=None),
        make_active_profile(7, None, 1, avg_ratings=None),
    )
    flagged = features.flag_streamers(profiles, stats).collect()
    assert {
        row.customer_id: (row.is_high_streamer, row.avg_ratings) for row in flagged
    } == {
        1: (0, 6.0),
        2: (0, 4.0),
        3: (1, 6.0),
        6: (None, 6.0),
        7: (0, 6.0),
    }


def test_scaling_uses_high_streamer_range_without_clipping(spark):
    profiles, stats = create_profiles_and_stats(
        spark,
        make_active_profile(1, 100.0, 1, avg_awards=0.0, drama=25.0),
        make_active_profile(2, 200.0, 2, avg_awards=2.0, drama=300.0),
        make_active_profile(3, 400.0, 3, avg_awards=6.0, drama=0.0),
    )
    rows = features.feature_columns(profiles, stats).orderBy("customer_id").collect()
    assert [(row.avg_awards, row.drama) for row in rows] == [
        (-50, 25),
        (0, 150),
        (100, 0),
    ]


def test_constant_feature_drops_and_reports_all_rows(spark):
    rows = [make_active_profile(n, 9.0 * n, n, avg_awards=1.0) for n in (1, 2, 3)]
    (report,) = features.dropped_rows_report(
        *create_profiles_and_stats(spark, *rows)
    ).collect()
    assert (report.n_high_dropped, report.n_low_dropped, report.n_rows) == (2, 1, 3)


def scored(spark, **options):
    centres = scoring.Centres(np.array([9, 4, 7]), np.array([[4.0], [4.0], [1.0]]))
    vectors = spark.createDataFrame(
        [(1, "XA", [3.0]), (2, "XA", [1.0]), (3, "XB", [3.0])],
        "customer_id bigint, country_code string, genre_vector array<double>",
    )
    return scoring.score(vectors, {"genre": {"XA": centres}}, ["genre"], **options)


@pytest.mark.parametrize("n_nearest", [None, 1])
def test_label_breaks_ties_by_centroid_order_and_skips_markets_without_centroids(
    spark, n_nearest
):
    labels = scoring.label(scored(spark, n_nearest=n_nearest), ["genre"])
    assert labels.select("segment_genre_id", "genre_probability").collect() == [
        (9, 0.4),
        (7, None),
    ]


@pytest.mark.parametrize(
    "link, far_affinity",
    [("inverse", 1 / 2), ("sqre_inverse", 1 / 4), ("sqrt_inverse", 2**-0.5)],
)
def test_link_probabilities_are_normalized_and_null_at_zero_distance(
    spark, link, far_affinity
):
    links = {"p": scoring.get_link(link)}
    rows = scored(spark, links=links).selectExpr("inline(genre_scores)").collect()
    expected = np.array([1, 1, far_affinity]) / (2 + far_affinity)
    assert [row.p for row in rows[:3]] == pytest.approx(expected)
    assert [(row.distance, row.p) for row in rows[3:]] == [
        (0, None),
        (3, None),
        (3, None),
    ]


def test_unknown_links_and_metrics_fail_fast():
    with pytest.raises(ValueError, match="unknown link"):
        jobs.link_function_scores(None, "nowhere", links=["cubic"])
    with pytest.raises(ValueError, match="unknown distance measure"):
        jobs.distance_metric_assignments(None, "nowhere", metrics=["hamming"])


def test_supports_custom_distance_metric(spark, odd_dir):
    metrics = {"widest": lambda points, centre: np.abs(points - centre).max(axis=1)}
    actual = jobs.distance_metric_assignments(spark, odd_dir, metrics).toPandas()
    pairs = (
        run_reference_query(odd_dir, "centroid_distances")
        .to_pandas()
        .query("kind == 'genre'")
    )
    distances = pairs.assign(
        gap=np.abs(np.stack(pairs.vector) - np.stack(pairs.centre)).max(axis=1)
    )
    assert sorted(actual.distance) == pytest.approx(
        sorted(distances.groupby("row_id").gap.min())
    )


def test_centroid_with_null_feature_raises(spark):
    rows = table(
        "habit_centroids",
        [make_centroid("habit", 1, "XA", 1, 1) | {"minutes_tv": None}],
    )
    tables = Tables(spark, "nowhere", {"habit_centroids": spark.createDataFrame(rows)})
    with pytest.raises(ValueError, match="habit centroids of XA"):
        scoring.collect_centres(tables.centroids(["habit"]))


def test_labelling_does_not_shuffle_profiles(spark, odd_dir, capsys):
    compute_current_labels(Tables(spark, odd_dir)).explain()
    plan = capsys.readouterr().out
    assert "Exchange hashpartitioning" not in plan
    assert plan.count("FileScan") == plan.count("ArrowEvalPython") == 1


@pytest.fixture(scope="module")
def ranked(spark):
    probabilities = [0.1, 0.2, 0.3, 0.4, 0.4 + 1e-12, 0.6, 0.7, 0.8, None]
    labels = spark.createDataFrame(
        [
            ("XA", MARCH, n, 1, 11, 51, value, 0.5)
            for n, value in enumerate(probabilities)
        ],
        """country_code string, profile_end date, customer_id bigint, is_high_streamer int,
           segment_genre_id bigint, segment_habit_id bigint,
           genre_probability double, habit_probability double""",
    )
    return typicality.with_quartiles(labels, typicality.compute_quartile_cuts(labels))


def test_second_quartile_bounds_are_inclusive(ranked):
    rows = ranked.orderBy("customer_id").collect()
    assert [row.genre_prototypical_quartile for row in rows] == [
        1,
        2,
        2,
        2,
        2,
        3,
        4,
        4,
        None,
    ]
    assert {row.habit_prototypical_quartile for row in rows} == {2}


def test_null_quartile_is_distinct_from_subtotals(ranked):
    measures = [
        "10D minutes_viewed",
        "int(customer_id) titles_viewed",
        "0.5D days_active_rate",
    ]
    labels = ranked.selectExpr(
        "*", *measures, f"array_repeat(25D, {len(SHARES)}) AS percentages"
    )
    stats = reports.compute_summary_stats(labels).where(
        "kind = 'genre' AND prototypical_quartile IS NULL"
    )
    assert {
        r.level: (r.n_rows, r.mean_titles_viewed, r.mean_drama) for r in stats.collect()
    } == {
        "quartile": (1, 8, 0.25),
        "streamer": (9, 4, 0.25),
        "segment": (9, 4, 0.25),
        "overall": (9, 4, 0.25),
    }


@pytest.mark.parametrize(
    "end, settings, prev_end, tag",
    [
        (date(2020, 3, 31), [], date(2019, 12, 31), "20170401_20200331"),
        (
            date(2024, 2, 29),
            [MarketConfig("XA", 1, 1, 1)],
            date(2024, 1, 31),
            "20230301_20240229",
        ),
        (
            date(2024, 5, 15),
            [MarketConfig("XB", 1, 1, 1)],
            date(2024, 2, 29),
            "20210516_20240515",
        ),
    ],
)
def test_window_bounds_use_calendar_arithmetic(spark, end, settings, prev_end, tag):
    unloads = spark.sql(f"SELECT 'XA' AS country_code, DATE '{end}' AS profile_end")
    assert markets.collect_windows(unloads, settings) == [("XA", end, prev_end, tag)]


def test_read_markets_deduplicates_by_country(spark):
    rows = [(8, "XA", 6, 6, 6), (5, "XA", None, 2, None)]
    settings = spark.createDataFrame(rows, to_ddl(TABLES["markets"]))
    assert markets.read_markets(settings) == [MarketConfig("XA", 5, 3, 2, 1000)]
