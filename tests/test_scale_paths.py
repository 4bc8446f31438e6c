"""Tests for large-data and skew code paths, triggered on small data by lowering thresholds."""

import math
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from segmentry.operators import bounded, matrices, overlap, ranking, titles
from segmentry.operators.balance import salted_join
from segmentry.operators.quantiles import exact_quantiles
from segmentry.sources.tables import Tables
from tests import plans
from tests.compare import assert_same_rows, run_reference_query


@pytest.fixture(scope="module")
def shuffling(spark):
    """Return a session with auto-broadcast and partition coalescing off to mimic large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.mark.parametrize("limits", [{}, {"resolution": 1, "parts": 8}])
def test_exact_quantiles_match_full_sort(spark, limits):
    rng = random.Random(3)
    groups = {
        "spread": [rng.lognormvariate(0, 9) * rng.choice([-1, 1]) for _ in range(2000)],
        "crowded": [1 + rng.randrange(3000) * 2.0**-52 for _ in range(2000)] + [1.001],
        "hot value": [7.0] * 1000 + [rng.uniform(6.99, 7.01) for _ in range(2000)],
        "extremes": [-1.7e308, -5e-324, -0.0, 0.0, 5e-324, 1e-323, 1.7e308, None],
        "one": [4.0],
        "only nulls": [None, None],
        None: [3.0, 1.0],
    }
    rows = [
        {"key": key, "value": value}
        for key, values in groups.items()
        for value in values
    ]
    fractions = [0.0, 0.25, 0.5, 0.75, 1.0]
    expected = {}
    for key, values in groups.items():
        non_null = sorted(value for value in values if value is not None)
        for fraction in fractions:
            rank = max(1, math.ceil(fraction * len(non_null)))
            expected[key, fraction] = len(non_null), (
                non_null[rank - 1] if non_null else None
            )
    df = spark.createDataFrame(pa.Table.from_pylist(rows))
    actual = exact_quantiles(df, ["key"], fractions, **limits).collect()
    assert len(actual) == len(expected)
    assert {
        (row.key, row.fraction): (row.n_values, row.value) for row in actual
    } == expected


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_splits_hot_key_and_preserves_rows(shuffling, how):
    key_expr = "CASE WHEN id % 3 = 0 THEN 5 WHEN id % 100 = 1 THEN NULL ELSE id % 900 END AS key"
    facts = shuffling.range(0, 30_000, 1, 16).selectExpr("id", key_expr)
    dimension = shuffling.range(1000).selectExpr("id % 800 AS key", "id AS label")
    joined = salted_join(facts, dimension, ["key"], how, hot_key_rows=500)
    rows = joined.withColumn("task", F.spark_partition_id()).toArrow()
    assert_same_rows(
        rows.drop_columns("task"), facts.join(dimension, "key", how).toArrow()
    )
    hot_rows_per_task = Counter(
        row["task"] for row in rows.to_pylist() if row["key"] == 5
    )
    assert max(hot_rows_per_task.values()) < hot_rows_per_task.total() / 2


@pytest.fixture(scope="module")
def contenders(shuffling):
    return shuffling.range(0, 3000, 1, 4).selectExpr(
        "id",
        "nullif(id % 2, 0) AS chart",
        "nullif(hash(id) % 50, 0) AS a",
        "hash(-id) % 7 AS b",
    )


def test_top_k_by_any_returns_exact_ranks_for_split_groups(contenders):
    orderings = {"by_a": "a DESC NULLS LAST, id", "by_b": "b DESC, id"}
    unsplit = ranking.top_k_by_any(contenders, ["chart"], orderings, 10).toArrow()
    split = ranking.top_k_by_any(
        contenders, ["chart"], orderings, 10, rows_per_sort=400
    ).toArrow()
    assert_same_rows(split, unsplit)
    assert max(split["by_a"].to_pylist()) > 1000


@pytest.mark.parametrize("k", [3, 1200])
def test_top_k_matches_sort_and_limit(contenders, k):
    actual = (
        ranking.top_k(contenders, ["chart"], "b, id", k)
        .filter("chart = 1")
        .orderBy("rank")
    )
    expected = contenders.filter("chart = 1").orderBy("b", "id").limit(k)
    assert actual.drop("rank").collect() == expected.collect()


def test_top_k_applies_group_limit_before_shuffle(contenders, capsys):
    ranking.top_k(contenders, ["chart"], "b, id", 3).explain()
    assert "WindowGroupLimit" in capsys.readouterr().out.split("Exchange")[1]


def test_row_numbers_are_contiguous_across_partitions(contenders):
    numbered = ranking.number_rows(contenders.orderBy(F.desc("id")), "place")
    assert len(numbered.inputFiles()) > 1
    assert dict(numbered.select("id", "place").collect()) == {
        n: 2999 - n for n in range(3000)
    }


def test_broadcast_if_small_respects_row_limit(shuffling, capsys):
    facts = shuffling.range(1000)
    dimension = shuffling.range(50)
    for max_rows, is_broadcast in ((50, True), (49, False)):
        joined = facts.join(bounded.broadcast_if_small(dimension, max_rows), "id")
        joined.explain()
        assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast
        assert joined.count() == 50


def test_collect_parameters_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="too many centroids"):
        bounded.collect_parameters(spark.range(bounded.MAX_ROWS + 1), "centroids")


def test_words_outside_broadcast_vocabulary_get_ids(shuffling, odd_dir):
    documents = Tables(shuffling, odd_dir)["documents"]
    vocabulary = matrices.build_vocabulary(documents, "text")
    entries = matrices.build_word_id_entries(
        documents, "doc_id", "text", vocabulary, broadcast_words=3
    )
    expected = run_reference_query(odd_dir, "document_word_matrix").select(
        entries.columns
    )
    assert_same_rows(entries.toArrow(), expected)


def test_byte_size_is_checked_before_collecting_wide_rows(spark):
    df = spark.range(10).selectExpr(
        "id", "array(struct(repeat('x', int(id) * 100))) AS nested"
    )
    assert (
        bounded._collect_if_small(df, 100, 5000).to_pylist() == df.toArrow().to_pylist()
    )
    with plans.capture_plans(spark) as executed_plans:
        assert bounded._collect_if_small(df, 100, 4500) is None
    assert len(executed_plans) == 1


def test_viewer_counts_identify_hot_keys_and_preserve_coverage(spark, odd_dir):
    tables = Tables(spark, odd_dir)
    viewer_counts = titles.compute_viewer_counts(
        tables["title_streams"], tables["label_archive"], hot_key_rows=99
    )
    (hot_account,) = viewer_counts.filter("customer_id IS NOT NULL").collect()
    assert hot_account.customer_id == 3 and hot_account.n_rows > 540
    coverage = titles.compute_label_coverage(viewer_counts).toArrow()
    assert_same_rows(coverage, run_reference_query(odd_dir, "viewing_label_coverage"))


def test_audience_overlap_is_exact_across_multiple_tiles(shuffling, odd_dir):
    actual = overlap.find_similar_audiences(
        Tables(shuffling, odd_dir)["title_streams"], 10, 6
    )
    assert_same_rows(
        actual.toArrow(), run_reference_query(odd_dir, "title_audience_overlap")
    )


def test_large_baskets_are_replicated_in_batches_without_gti_column(spark):
    streams = spark.range(90).selectExpr(
        "'XA' AS country_code",
        "DATE '2024-03-31' AS profile_end",
        "id % 3 AS customer_id",
        "format_string('t%02d', id div 3) AS gti",
    )
    with plans.capture_plans(spark) as executed_plans:
        actual = overlap.find_similar_audiences(streams, 1, tile_viewers=3)
    assert sorted(row[2:] for row in actual.collect()) == [
        (f"t{n:02d}", 1, "t00" if n else "t01", 3, 3, 3, 1.0) for n in range(30)
    ]
    batch_nodes = [
        node
        for node in plans.iter_nodes(executed_plans)
        if node["nodeName"] == "FlatMapGroupsInArrow"
    ]
    assert len(batch_nodes) == math.ceil(30 / overlap.WAVE_COPIES)
    assert not any("gti" in batch_node["simpleString"] for batch_node in batch_nodes)
    assert actual.sparkSession is spark


@pytest.mark.parametrize("tables", ["given"])
@pytest.mark.parametrize("job", ["top_titles_by_segment", "quarterly_refresh"])
def test_title_streams_is_scanned_twice(spark, run, job, tables):
    assert (
        len(
            plans.find_table_scans(
                plans.get_executed_plans(spark, f"{job} on {tables}"), "title_streams"
            )
        )
        == 2
    )


@pytest.mark.parametrize("max_keys, n_left", [(3, 3), (2, 100)])
def test_prefilter_applies_only_within_key_limit(spark, max_keys, n_left):
    keys = spark.range(30).selectExpr("id % 3 AS id")
    assert bounded.prefilter_by_keys(spark.range(100), keys, max_keys).count() == n_left
