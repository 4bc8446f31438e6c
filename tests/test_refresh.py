"""Tests for refresh output files, reruns, and recovery from failures and corrupt output."""

import csv
import json
import os
import shutil
from pathlib import Path

import pytest
from pyspark import TaskContext

from segmentry.plans.refresh import jobs, steps
from segmentry.schema import GENRES
from segmentry.sources.refresh_store import RefreshStore
from segmentry.sources.tables import Tables
from tests import samples
from tests.compare import assert_same_rows, run_reference_query
from tests.samples import DECEMBER, FEBRUARY, MARCH

XA_PARTITION_PATH = "country_code=XA/window_tag=20210401_20240331"


@pytest.fixture(scope="module")
def refreshed(spark, odd_dir, tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("refreshed")
    jobs.quarterly_refresh(spark, odd_dir, str(folder))
    return folder


@pytest.fixture
def own_copy(refreshed, tmp_path) -> Path:
    return shutil.copytree(refreshed, tmp_path / "output")


def read_csv_rows(path: Path) -> list[list[str]]:
    with path.open(newline="", encoding="utf-8") as file:
        return list(csv.reader(file))


def read_xa_march_rows(folder: str, query_name: str) -> list[dict]:
    rows = run_reference_query(folder, query_name).to_pylist()
    return [
        row
        for row in rows
        if (row["country_code"], row["profile_end"]) == ("XA", MARCH)
    ]


def shards(folder: Path) -> set[Path]:
    return set(folder.rglob("part-*"))


def test_score_shards_have_five_fields_and_no_header(refreshed, odd_dir):
    folder = refreshed / "scores" / "kind=habit" / XA_PARTITION_PATH
    lines = [line for shard in shards(folder) for line in read_csv_rows(shard)]
    expected = [
        row
        for row in read_xa_march_rows(odd_dir, "segment_scores")
        if row["kind"] == "habit"
    ]
    assert {len(line) for line in lines} == {5}
    assert sorted(tuple(map(int, line[:3])) for line in lines) == sorted(
        (row["customer_id"], row["is_high_streamer"], row["sid"]) for row in expected
    )


def test_label_file_and_shards_contain_same_rows(refreshed, odd_dir):
    expected = sorted(
        [
            "" if value is None else str(value)
            for key, value in row.items()
            if key != "profile_end"
        ]
        for row in read_xa_march_rows(odd_dir, "quartile_labels")
    )
    folder = refreshed / "quartile_labels" / "market=XA" / "profile_end=2024-03-31"
    assert (
        sorted(line for shard in shards(folder) for line in read_csv_rows(shard))
        == expected
    )
    assert (
        sorted(read_csv_rows(refreshed / "label_files" / "labels_20240331_xa.csv"))
        == expected
    )
    assert not list(refreshed.rglob("_staging*"))


def test_sizes_report_is_single_file_sorted_by_segment(refreshed, odd_dir):
    header, *lines = read_csv_rows(
        refreshed / "reports" / "genre_sizes_xa_20210401_20240331.csv"
    )
    sizes = [
        row
        for row in read_xa_march_rows(odd_dir, "segment_sizes")
        if row["kind"] == "genre"
    ]
    assert header == ["segment_id", "n_customers", "size_pct"]
    assert [list(map(float, line)) for line in lines] == sorted(
        [row[name] for name in header] for row in sizes
    )


def test_dashboard_file_preserves_segment_names(refreshed):
    header, *lines = read_csv_rows(
        refreshed / "reports" / "app_stats_xa_20210401_20240331.csv"
    )
    assert header == ["Country", "Statistic", "Category", "Date", "Value", "Segment"]
    assert {line[5] for line in lines} >= {"Overall", 'Night, "late" ', "13"}


def test_top_titles_file_preserves_special_characters(refreshed):
    header, *lines = read_csv_rows(
        refreshed / "reports" / "top_titles_xa_20210401_20240331.csv"
    )
    assert {len(line) for line in lines} == {len(header)}
    titles = {line[header.index("title")] for line in lines}
    assert titles >= {' A, "B" \\', "two\nlines", "cr\rhere", "😀"}
    assert (refreshed / "reports" / "coverage_xa_20210401_20240331.csv").is_file()


def test_transition_matrix_has_joined_churned_and_empty_cells(refreshed, odd_dir):
    header, *lines = read_csv_rows(
        refreshed / "reports" / "genre_transitions_xa_20231231_20240331.csv"
    )
    assert (header[-1], lines[-1][0], lines[-1][-1]) == ("churned", "joined", "")
    cells = {
        (line[0], target): float(share)
        for line in lines
        for target, share in zip(header[1:], line[1:], strict=True)
        if share
    }
    assert cells == {
        (
            str(row["prev_segment_id"] or "joined"),
            str(row["curr_segment_id"] or "churned"),
        ): (row["share"])
        for row in read_xa_march_rows(odd_dir, "refresh_restart")
        if row["kind"] == "genre"
    }


def test_manifests_report_dropped_row_counts(refreshed, odd_dir):
    for row in run_reference_query(odd_dir, "profile_drop_report").to_pylist():
        file_name = f"{row['country_code'].lower()}_{row['profile_end']:%Y%m%d}.json"
        manifest = json.loads((refreshed / "manifests" / file_name).read_text())
        for field in ("n_high_dropped", "n_low_dropped"):
            assert manifest[field] == row[field]


def test_refresh_is_idempotent(spark, odd_dir, refreshed, own_copy):
    outputs = jobs.quarterly_refresh(spark, odd_dir, str(own_copy))
    assert_same_rows(
        outputs.toArrow(), run_reference_query(odd_dir, "quarterly_refresh")
    )
    for folder in ("reports", "label_files"):
        assert sorted(os.listdir(own_copy / folder)) == sorted(
            os.listdir(refreshed / folder)
        )


def test_rerun_overwrites_only_its_windows_even_when_empty(spark, own_copy, tmp_path):
    profiles = [samples.make_profile(customer_id) for customer_id in range(9)]
    profiles.append(samples.make_profile(1, "XB", FEBRUARY))
    data_dir = samples.write(
        tmp_path / "data",
        samples.make_edge_case_tables() | {"viewer_profiles": profiles},
    )
    december_shards = {shard for shard in shards(own_copy) if "_20231231" in str(shard)}
    assert jobs.segment_refresh(spark, data_dir, str(own_copy)).count() == 9
    assert december_shards and december_shards <= shards(own_copy)
    store = RefreshStore(spark, str(own_copy))
    label_partitions = (
        store.labels.read().select("country_code", "profile_end").distinct().collect()
    )
    assert set(label_partitions) == {("XA", MARCH), ("XA", DECEMBER)}
    assert (
        store.read_scores(Tables(spark, data_dir).windows("viewer_profiles")).count()
        == 9 * 8
    )


def test_restart_skips_completed_scoring(spark, odd_dir, own_copy):
    shards_before = shards(own_copy)
    transitions = jobs.refresh_restart(spark, odd_dir, str(own_copy))
    assert_same_rows(
        transitions.toArrow(), run_reference_query(odd_dir, "refresh_restart")
    )
    assert shards(own_copy) == shards_before


def test_partial_outputs_block_report_step_and_are_rescored(spark, odd_dir, own_copy):
    shard = min(shards(own_copy / "scores" / "kind=genre" / XA_PARTITION_PATH))
    # Simulate corruption by truncating a score file.
    shard.write_bytes(shard.read_bytes()[:100])
    tables = Tables(spark, odd_dir)
    store = RefreshStore(spark, str(own_copy))
    windows = tables.windows("viewer_profiles")
    store.begin_scoring(
        next(window for window in windows if window.country_code == "XB")
    )
    pending = steps.find_unscored_windows(store, windows)
    assert [window.unload for window in pending] == [("XA", MARCH), ("XB", FEBRUARY)]
    with pytest.raises(RuntimeError, match="scoring has not finished"):
        steps.ReportStep(tables, store, windows)

    transitions = jobs.refresh_restart(spark, odd_dir, str(own_copy))
    assert_same_rows(
        transitions.toArrow(), run_reference_query(odd_dir, "refresh_restart")
    )
    assert (
        store.read_scores(windows).count()
        == run_reference_query(odd_dir, "segment_scores").num_rows
    )


def test_report_step_does_not_run_if_scoring_fails(spark, tmp_path):
    invalid_centroids = [
        samples.make_centroid("habit", 1, "XA", 1, 1) | {"minutes_tv": None}
    ]
    data_dir = samples.write(
        tmp_path / "data",
        samples.make_edge_case_tables() | {"habit_centroids": invalid_centroids},
    )
    with pytest.raises(ValueError, match="missing or infinite"):
        jobs.quarterly_refresh(spark, data_dir, str(tmp_path / "output"))
    assert not (tmp_path / "output").exists()


def test_task_retries_do_not_duplicate_rows(spark, odd_dir, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is lost")

    profiles = Tables(spark, odd_dir)["viewer_profiles"]
    flaky_tables = {
        "viewer_profiles": profiles.mapInArrow(fail_first_attempt, profiles.schema)
    }
    labels = steps.score_all(Tables(spark, odd_dir, flaky_tables), str(tmp_path))
    assert_same_rows(labels.toArrow(), run_reference_query(odd_dir, "segment_refresh"))


def test_label_store_overwrite_is_idempotent(spark, odd_dir, tmp_path):
    jobs.label_store_overwrite(spark, odd_dir, str(tmp_path))
    second_run = jobs.label_store_overwrite(spark, odd_dir, str(tmp_path))
    assert_same_rows(
        second_run.toArrow(), run_reference_query(odd_dir, "label_store_overwrite")
    )


def test_label_merge_is_idempotent(spark, odd_dir, tmp_path):
    first_run = jobs.label_change_merge(spark, odd_dir, str(tmp_path)).toArrow()
    shards_before = shards(tmp_path)
    second_run = jobs.label_change_merge(spark, odd_dir, str(tmp_path)).toArrow()
    assert shards(tmp_path) == shards_before
    assert set(second_run["change"].to_pylist()) == {"kept", "confirmed"}
    columns = first_run.column_names[:5]
    stored_labels = spark.read.parquet(str(tmp_path / "standing_labels")).select(
        *columns
    )
    assert_same_rows(stored_labels.toArrow(), first_run.select(columns))


def test_merge_rewrites_only_changed_customer_bucket(spark, odd_dir, tmp_path):
    jobs.label_change_merge(spark, odd_dir, str(tmp_path / "output"))
    shards_before = shards(tmp_path / "output")
    tables = samples.make_edge_case_tables()
    # Give a duplicate row a new customer ID, which leaves all statistics unchanged.
    tables["viewer_profiles"][-1] = tables["viewer_profiles"][-1] | {"customer_id": 777}
    data_dir = samples.write(tmp_path / "data", tables)
    merged = jobs.label_change_merge(spark, data_dir, str(tmp_path / "output"))
    assert [
        row.customer_id for row in merged.filter("change = 'inserted'").collect()
    ] == [777]
    assert (
        len({shard.parent for shard in shards(tmp_path / "output") ^ shards_before})
        == 1
    )


def test_rerun_clears_stale_outputs(spark, own_copy, tmp_path):
    tables = samples.make_edge_case_tables()
    without_xb = [
        row for row in tables["habit_centroids"] if row["country_code"] != "XB"
    ]
    overrides = {"label_archive": [], "habit_centroids": without_xb}
    stale_files = [
        *own_copy.glob("reports/*_xb_*"),
        *own_copy.glob("reports/*transitions*_20231231.csv"),
    ]
    stale_files = [path for path in stale_files if path.suffix == ".csv"]
    assert (
        len(stale_files) == 11
        and sum(len(read_csv_rows(path)) > 1 for path in stale_files) >= 10
    )

    data_dir = samples.write(tmp_path / "data", tables | overrides)
    outputs = jobs.quarterly_refresh(spark, data_dir, str(own_copy)).toArrow()
    assert_same_rows(outputs, run_reference_query(data_dir, "quarterly_refresh"))
    assert [len(read_csv_rows(path)) for path in stale_files] == [1] * len(stale_files)
    assert read_csv_rows(own_copy / "label_files" / "labels_20240229_xb.csv") == []
    assert (
        RefreshStore(spark, str(own_copy))
        .read_label_folders([("XB", FEBRUARY)])
        .isEmpty()
    )


def test_outlier_thresholds_control_which_customers_are_labelled(spark, odd_dir):
    thresholds = {"max_minutes_per_day": 601, "max_titles_viewed": 999}
    labels = jobs.segment_refresh(spark, odd_dir, settings=thresholds)
    labelled_ids = {row.customer_id for row in labels.collect()}
    baseline_ids = set(
        run_reference_query(odd_dir, "segment_refresh")["customer_id"].to_pylist()
    )
    assert (labelled_ids - baseline_ids, baseline_ids - labelled_ids) == ({103}, {104})


def test_resume_with_new_settings_recomputes_scores_and_top_titles(
    spark, odd_dir, own_copy
):
    settings = {"metric": "manhattan", "link": "sqrt_inverse", "top_titles": 1}
    jobs.quarterly_refresh(
        spark, odd_dir, str(own_copy), resume=True, settings=settings
    )
    profile = samples.make_profile(9)
    centroids = samples.make_edge_case_tables()["genre_centroids"][:5]
    shares = {name: 100 * profile[name] / profile["minutes_viewed"] for name in GENRES}
    distances = [
        sum(abs(shares[name] - row[name]) for name in GENRES) for row in centroids
    ]
    total_affinity = sum(distance**-0.5 for distance in distances)
    folder = own_copy / "scores" / "kind=genre" / XA_PARTITION_PATH
    lines = [
        line
        for shard in shards(folder)
        for line in read_csv_rows(shard)
        if line[0] == "9"
    ]
    assert {int(line[2]): list(map(float, line[3:])) for line in lines} == {
        row["cluster_id"]: pytest.approx([distance, distance**-0.5 / total_affinity])
        for row, distance in zip(centroids, distances)
    }
    _, *top_titles = read_csv_rows(
        own_copy / "reports" / "top_titles_xa_20210401_20240331.csv"
    )
    assert top_titles and all("1" in line[2:4] for line in top_titles)


def test_trial_with_default_settings_leaves_labels_and_outputs_unchanged(
    spark, odd_dir, own_copy
):
    shards_before = shards(own_copy)
    rows = jobs.refresh_settings_impact(
        spark, odd_dir, str(own_copy), settings={}
    ).collect()
    assert (
        sum(row.n_rows for row in rows)
        == 2 * run_reference_query(odd_dir, "segment_refresh").num_rows
    )
    assert all(row.standard_segment_id == row.trial_segment_id for row in rows)
    assert not any(row.n_quartile_up or row.n_quartile_down for row in rows)
    assert shards(own_copy) - shards(own_copy / "trial") == shards_before
    assert shards(own_copy / "trial" / "scores") and shards(
        own_copy / "trial" / "labels"
    )
