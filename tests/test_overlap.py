"""Test audience overlap results and shuffle behaviour on edge-case and skewed viewing data."""

import random
import re
from collections import defaultdict

import pyarrow as pa
import pytest

from segmentry.operators import overlap
from segmentry.workspace import materialize
from tests import plans
from tests.samples import DECEMBER, MARCH

VIEWING_SCHEMA = "country_code string, profile_end date, customer_id bigint, gti string"


def create_viewing_df(spark, rows: list[tuple]):
    columns = re.findall(r"(\w+) \w+", VIEWING_SCHEMA)
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), columns), VIEWING_SCHEMA
    )


def brute_force_top_overlaps(rows: list[tuple], k: int) -> list[tuple]:
    audiences_by_unload = defaultdict(lambda: defaultdict(set))
    for country, end_date, customer, gti in (row for row in rows if None not in row):
        audiences_by_unload[country, end_date][gti].add(customer)
    results = []
    for unload, audiences in audiences_by_unload.items():
        for gti, viewers in audiences.items():
            pairs = [
                (
                    other_gti,
                    len(viewers),
                    len(other_viewers),
                    len(viewers & other_viewers),
                    len(viewers & other_viewers) / len(viewers | other_viewers),
                )
                for other_gti, other_viewers in audiences.items()
                if other_gti != gti and viewers & other_viewers
            ]
            pairs.sort(key=lambda pair: (-pair[4], -pair[3], pair[0]))
            results += [
                (*unload, gti, rank, *pair) for rank, pair in enumerate(pairs[:k], 1)
            ]
    return sorted(results)


@pytest.fixture(scope="module")
def skewed_rows() -> list[tuple]:
    """Build synthetic rows: hot titles, a long tail, a shared account, duplicates and null keys."""
    rng = random.Random(5)
    gtis = ["", "É", "e", *(f"t{n}" for n in range(150))]
    rows = [
        (*unload, customer, gti)
        for unload, n_customers in (
            (("XA", MARCH), 400),
            (("XA", DECEMBER), 40),
            (("", MARCH), 9),
        )
        for customer in range(n_customers)
        for gti in rng.choices(
            gtis, [1 / (n + 1) for n in range(153)], k=rng.randint(1, 12)
        )
    ]
    rows += [("XA", MARCH, -1, gti) for gti in gtis] + [("XB", MARCH, 1, "alone")]
    rows += [("XC", MARCH, customer, gti) for customer in range(120) for gti in "ab"]
    null_key_rows = [
        (*row[:i], None, *row[i + 1 :]) for row in rows[:60] for i in range(4)
    ]
    return rows + rows[::7] + null_key_rows


@pytest.mark.parametrize("limits", [{}, {"tile_viewers": 60, "block_pairs": 200}])
def test_overlaps_match_brute_force(spark, skewed_rows, limits):
    result_df = overlap.find_similar_audiences(
        create_viewing_df(spark, skewed_rows), 4, **limits
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_overlaps(
        skewed_rows, 4
    )


def test_hot_title_retains_top_pairs_across_batches_of_large_tile(spark):
    rng = random.Random(6)
    rows = [
        ("XA", MARCH, n, f"t{gti}")
        for n in range(60)
        for gti in rng.sample(range(900), 150)
    ]
    rows += [
        ("XA", MARCH, n, f"hit{start}") for start in (0, 30) for n in range(start, 160)
    ]
    assert 60 * 150**2 > 4 * overlap._PAIRS_PER_BATCH
    result_df = overlap.find_similar_audiences(create_viewing_df(spark, rows), 5)
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_overlaps(rows, 5)


def test_baskets_are_not_replicated_for_hot_titles(spark):
    rows = [
        ("XA", MARCH, customer, f"t{n:02d}") for customer in range(4) for n in range(30)
    ]
    rows.append(("XA", MARCH, 0, "rare"))
    with plans.capture_plans(spark) as executed_plans:
        result_df = overlap.find_similar_audiences(
            create_viewing_df(spark, rows), 2, tile_viewers=3
        )
    assert plans.find_python_operators(executed_plans) == ["FlatMapGroupsInArrow"]
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_overlaps(rows, 2)


def test_ranked_pairs_are_not_shuffled_after_explode(spark, skewed_rows):
    result_df = overlap.find_similar_audiences(create_viewing_df(spark, skewed_rows), 4)
    with plans.capture_plans(spark) as executed_plans:
        materialize(result_df)
    shuffles = [
        node
        for node in plans.iter_nodes(executed_plans)
        if node["nodeName"] == "Exchange"
    ]
    assert any(
        "posexplode" in node["simpleString"]
        for node in plans.iter_nodes(executed_plans)
    )
    assert not any(
        "posexplode" in node["simpleString"] for node in plans.iter_nodes(shuffles)
    )
