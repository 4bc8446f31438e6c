"""Tests for reports on small synthetic datasets with hand-computed expected results."""

from datetime import date
from math import nan

import numpy as np
import pytest
from pytest import approx

from segmentry.operators import (
    campaigns,
    diagnostics,
    history,
    overlap,
    scoring,
    segments,
    titles,
    typicality,
)
from segmentry.operators.markets import (
    MarketConfig,
    filter_windows_with_previous,
    get_unload_keys,
    collect_windows,
)
from segmentry.schema import FEATURES, GENRES, UNLOAD_KEYS
from segmentry.workspace import materialize
from tests import samples
from tests.samples import DECEMBER, MARCH

SEPTEMBER = date(2023, 9, 30)


def rows(df, *drop_cols: str) -> list[tuple]:
    """Drop the unload keys and ``drop_cols``, then return the rows as tuples sorted nulls first."""
    collected = df.drop(*UNLOAD_KEYS, *drop_cols).collect()
    return sorted(
        map(tuple, collected),
        key=lambda row: [(value is not None, value) for value in row],
    )


@pytest.fixture(scope="module")
def archive(spark):
    """Build a label archive from snapshots of (customer, genre segment, high-streamer flag, genre quartile)."""
    snapshots = {
        SEPTEMBER: [(1, 10, 1, 4), (4, 20, 0, 1)],
        DECEMBER: [(1, 10, 1, 4), (2, 10, 1, 4), (3, 10, 0, 4), (5, 20, 0, None)],
        MARCH: [(1, 10, 1, 4)] * 2
        + [(2, 10, 0, 1), (2, 20, 0, 1), (3, 20, 1, 2), (4, 20, 0, 3)],
    }
    labels = [
        (1, "XA", profile_end, customer_id, segment, 50, is_high_streamer, quartile, 1)
        for profile_end, members in snapshots.items()
        for customer_id, segment, is_high_streamer, quartile in members
    ]
    return spark.createDataFrame(samples.table("label_archive", labels))


@pytest.fixture(scope="module")
def pairs(archive):
    windows = collect_windows(archive, [])
    return filter_windows_with_previous(windows, get_unload_keys(windows))


@pytest.fixture(scope="module")
def viewing(spark):
    """Build streams where title a has viewers 1, 2, 3 and 9 (unlabelled), b has 1, and c has 3 and 9."""
    events = [
        (1, "a", 3600),
        (1, "a", 3600),
        (1, "b", 1800),
        (2, "a", nan),
        (3, "a", 1800),
    ]
    events += [
        (3, "c", -1800),
        (9, "a", 60),
        (9, "c", 60),
        (None, "a", 60),
        (2, None, nan),
    ]
    streams = [
        (customer_id, "TV", None, gti, f"{gti}{customer_id}", seconds, "XA", MARCH)
        for customer_id, gti, seconds in events
    ]
    return spark.createDataFrame(samples.table("title_streams", streams))


def test_distinctive_titles(viewing, archive):
    actual_df = titles.get_distinctive_titles(
        viewing, archive, [MarketConfig("XA", min_customers=0)], 20
    )
    assert rows(actual_df) == [
        (10, 1, "b", 1, 0.5, 2.0),
        (10, 2, "a", 2, 1.0, approx(4 / 3)),
        (20, 1, "c", 1, approx(1 / 3), approx(4 / 3)),
        (20, 2, "a", 2, approx(2 / 3), approx(8 / 9)),
    ]


def test_audience_mix_breaks_ties_by_lowest_segment_id(viewing, archive):
    assert rows(titles.compute_audience_mix(viewing, archive)) == [
        ("a", 3, 2, 10, approx(2 / 3), approx(2 / 3)),
        ("b", 1, 1, 10, 1.0, 1.0),
        ("c", 1, 1, 20, 1.0, 1.0),
    ]


def test_concept_reach_counts_distinct_viewers_across_titles(spark, viewing, archive):
    similar_titles_df = spark.sql(
        "FROM VALUES (7, 'a'), (7, 'b'), (8, 'c') AS similar(concept_id, gti)"
    )
    assert rows(titles.compute_concept_reach(similar_titles_df, viewing, archive)) == [
        (7, 10, 2, 2, 1.0),
        (7, 20, 2, 3, approx(2 / 3)),
        (8, 20, 1, 3, approx(1 / 3)),
    ]


def test_top_titles_by_habit_counts_repeat_streams_but_deduplicates_labels(
    viewing, archive
):
    assert rows(titles.get_top_titles_by_habit(viewing, archive, 100)) == [
        (50, 0, 1, "a", "a2", None, 1),
        (50, 1, 1, "a", "a3", 2.5, 2),
        (50, 1, 2, "b", "b1", 0.5, 1),
        (50, 1, 3, "c", "c3", -0.5, 1),
    ]


def test_label_coverage(viewing, archive):
    actual_df = titles.compute_label_coverage(
        titles.compute_viewer_counts(viewing, archive)
    )
    assert rows(actual_df) == [
        (0, 0, 2, 0, None),
        (0, 0, 4, 0, None),
        (3, 1, 1, 1, 0.75),
    ]


def test_viewing_time_reconciliation_respects_tolerance_boundary(spark, viewing):
    minutes = [(1, 151.0), (1, 10.0), (2, 5.0), (3, 61 / 60), (4, 5.0)]
    profiles = [
        samples.make_profile(customer_id, minutes_viewed=n)
        for customer_id, n in minutes
    ]
    profiles = spark.createDataFrame(samples.table("viewer_profiles", profiles))
    assert rows(titles.reconcile_viewing_time(profiles, viewing, 60)) == [
        (1, 1, 1, 1, 1)
    ]
    assert rows(titles.reconcile_viewing_time(profiles, viewing, 61)) == [
        (1, 1, 1, 2, 0)
    ]


def test_recommendations_use_lowest_segment_id_and_exclude_watched_titles(
    viewing, archive
):
    actual_df = campaigns.recommend_titles(viewing, archive, 10)
    assert rows(actual_df) == [
        (2, 1, 10, "b", 1),
        (4, 1, 20, "a", 1),
        (4, 2, 20, "c", 1),
    ]


def test_slates_greedily_add_titles_until_incremental_reach_is_zero(viewing, archive):
    extra_stream_df = (
        viewing.filter("gti = 'b'")
        .replace({1: 4}, subset="customer_id")
        .replace({"b": "d"})
    )
    assert rows(campaigns.build_slates(viewing.union(extra_stream_df), archive, 4)) == [
        (10, 1, "a", 2, 2, 2, 1.0),
        (20, 1, "a", 2, 2, 2, approx(2 / 3)),
        (20, 2, "d", 1, 1, 3, 1.0),
    ]


def test_audience_overlap_includes_unlabelled_customers(viewing):
    assert rows(overlap.find_similar_audiences(viewing, 10)) == [
        ("a", 1, "c", 4, 2, 2, 0.5),
        ("a", 2, "b", 4, 1, 1, 0.25),
        ("b", 1, "a", 1, 4, 1, 0.25),
        ("c", 1, "a", 2, 4, 2, 0.5),
    ]


def test_retention(archive, pairs):
    actual_df = history.retention(archive, pairs).filter(f"profile_end = '{MARCH}'")
    assert rows(actual_df) == [
        (10, 4, 3, 2, 1, 0, approx(2 / 3)),
        (20, None, 1, 0, 0, 1, 0.0),
    ]


def test_streamer_transitions_leave_empty_cells_null(archive, pairs):
    assert rows(
        history.streamer_transitions(archive, pairs).filter(f"profile_end = '{MARCH}'")
    ) == [
        ("high", 2, 0.5, 0.5, None),
        ("joined", 1, None, 1.0, None),
        ("low", 2, 0.5, None, 0.5),
    ]


def test_spells_end_on_segment_change_or_gap(archive):
    assert rows(history.get_segment_spells(archive)) == [
        (1, SEPTEMBER, MARCH, 10, 3, True),
        (2, DECEMBER, MARCH, 10, 2, True),
        (3, DECEMBER, DECEMBER, 10, 1, False),
        (3, MARCH, MARCH, 20, 1, True),
        (4, SEPTEMBER, SEPTEMBER, 20, 1, False),
        (4, MARCH, MARCH, 20, 1, True),
        (5, DECEMBER, DECEMBER, 20, 1, False),
    ]


def test_forecast(archive):
    """Segment 10 retains 60% of its customers; the rest move to segment 20, which has 100% churn."""
    actual_df = history.forecast_segment_sizes(
        archive, collect_windows(archive, []), 2
    ).filter("kind = 'genre'")
    assert rows(actual_df, "kind") == [
        *[(1, None, 3.0), (1, 10, approx(1.2)), (1, 20, approx(0.8))],
        *[(2, None, approx(3.8)), (2, 10, approx(0.72)), (2, 20, approx(0.48))],
    ]


def make_centres_on_first_feature(
    kind: str, coordinates: dict[int, float]
) -> scoring.Centres:
    matrix = np.zeros((len(coordinates), len(FEATURES[kind])))
    matrix[:, 0], matrix[:, 1] = list(coordinates.values()), 4
    return scoring.Centres(np.array(list(coordinates)), matrix)


CENTRES = {
    "genre": {
        "XA": make_centres_on_first_feature("genre", {10: 0, 20: 10, 30: 1e9}),
        "XB": make_centres_on_first_feature("genre", {70: 2, 80: 7}),
    },
    "habit": {"XA": make_centres_on_first_feature("habit", {50: 0, 60: 10})},
}


@pytest.fixture(scope="module")
def scored(spark):
    """Score profiles against centroids. Only the first feature varies; the second is always 4."""
    values_sql = "VALUES (1L, 1D, 1D), (2, 3, 9), (3, 5, 1), (4, 7, 9) AS t(customer_id, genre, habit)"
    vectors_df = spark.sql(f"FROM {values_sql}").selectExpr(
        *["'XA' AS country_code", f"DATE '{MARCH}' AS profile_end", "customer_id"],
        "1 AS is_high_streamer",
        *(
            f"array({kind}, 4) || array_repeat(0D, {len(feature_names) - 2}) AS {kind}_vector"
            for kind, feature_names in FEATURES.items()
        ),
    )
    return materialize(scoring.label(scoring.score(vectors_df, CENTRES)))


def test_crosstab_deduplicates_customers(scored):
    assert rows(
        segments.compute_crosstab(scored.union(scored.filter("customer_id = 1")))
    ) == [
        (10, 50, 2, approx(2 / 3), 1.0, approx(4 / 3)),
        (10, 60, 1, approx(1 / 3), 0.5, approx(2 / 3)),
        (20, 60, 1, 1.0, 0.5, 2.0),
    ]


def test_most_typical_members(scored):
    actual_df = typicality.get_most_typical_members(scored.union(scored), 2).filter(
        "kind = 'genre'"
    )
    expected = [
        (10, 1, 1, approx(0.9)),
        (10, 2, 2, approx(0.7)),
        (20, 1, 4, approx(0.7)),
    ]
    assert rows(actual_df, "kind") == expected


def test_borderline_members(scored):
    assert rows(typicality.get_borderline_members(scored, 0.9)) == [
        ("genre", 3, 1, 10, 5.0, 20, 5.0)
    ]


def test_genre_index_excludes_unwatched_genres(scored):
    assert rows(segments.genre_index(scored, 5)) == [
        (10, 1, GENRES[1], 4.0, 4.0, 100.0),
        (10, 2, GENRES[0], 3.0, 4.0, 75.0),
        (20, 1, GENRES[0], 7.0, 4.0, 175.0),
        (20, 2, GENRES[1], 4.0, 4.0, 100.0),
    ]


def test_match_across_markets(scored):
    assert rows(segments.match_across_markets(scored, CENTRES["genre"])) == [
        (10, "XB", 70, 2, approx(2 / 3), 1.0),
        (10, "XB", 80, 1, approx(1 / 3), 2.0),
        (20, "XB", 80, 1, 1.0, 0.0),
    ]


def test_centroid_drift(spark, scored):
    centroid_rows = [
        ("XA", "genre", int(n), row.tolist()) for n, row in zip(*CENTRES["genre"]["XA"])
    ]
    centroids_df = spark.createDataFrame(
        centroid_rows, ["country_code", "kind", "cluster_id", "centre"]
    )
    assert rows(
        diagnostics.compute_centroid_drift(
            diagnostics.get_segment_members(scored), centroids_df
        ),
        "kind",
    ) == [
        (10, 3, approx(3), GENRES[0], approx(3)),
        (20, 1, approx(3), GENRES[0], approx(-3)),
    ]


def test_fit_cost_includes_empty_clusters(scored):
    assert rows(
        diagnostics.compute_fit_cost(scored).filter("kind = 'genre'"), "kind"
    ) == [
        (10, 3, 75.0, 35.0, 44.0),
        (20, 1, 25.0, 9.0, 44.0),
        (30, 0, 0.0, 0.0, 44.0),
    ]
