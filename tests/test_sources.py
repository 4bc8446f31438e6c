"""Tests for file ingestion, single-file exports and the shared workspace folder."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.compute as pc
import pytest

from segmentry import workspace
from segmentry.plans.deliveries import jobs
from segmentry.plans.segments.jobs import link_function_scores
from segmentry.sources import deliveries, delimited, exports
from segmentry.sources.files import HadoopFileSystem
from segmentry.sources.partitioned import partition_filter
from segmentry.sources.tables import Tables
from tests import plans, samples
from tests.compare import assert_same_rows, run_reference_query


def test_rejected_lines_are_stored_with_reason(spark, odd_dir, tmp_path):
    jobs.profile_unload_ingest(spark, odd_dir, str(tmp_path))
    rejected = deliveries.PROFILE_LAYOUT.rejected(spark, str(tmp_path)).collect()
    raw_lines = {
        (path, line_no): text
        for path, line_no, text in samples.make_edge_case_tables()["unload_lines"]
    }
    assert sorted(
        (row.file_path, row.line_no, row.reason) for row in rejected
    ) == sorted(
        (row["file_path"], row["line_no"], row["verdict"])
        for row in run_reference_query(odd_dir, "judged_lines").to_pylist()
        if row["family"] == "profiles"
        and row["verdict"] in ("malformed", "no_customer")
    )
    assert all(
        row.line_text == raw_lines[row.file_path, row.line_no] for row in rejected
    )


def test_reloaded_batch_overwrites_and_late_batch_appends(spark, tmp_path):
    def load_batch(batch_id: int, *raw_lines: str) -> None:
        rows = [
            ("titles_mkt1_XA_20240331/a.tsv", *line) for line in enumerate(raw_lines, 1)
        ]
        lines = spark.createDataFrame(samples.table("unload_lines", rows))
        deliveries.TITLE_LAYOUT.load(lines, batch_id, str(tmp_path))

    load_batch(0, "1\tTV", "two\tTV")
    load_batch(1, "3\tTV")
    load_batch(0, "1\tTV", "2\tTV")
    accepted = deliveries.TITLE_LAYOUT.accepted(spark, str(tmp_path)).collect()
    assert sorted(row.customer_id for row in accepted) == [1, 2, 3]
    assert deliveries.TITLE_LAYOUT.rejected(spark, str(tmp_path)).isEmpty()


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    files = {
        "a b+c/big%20.tsv": [f"line {n}" * (n % 3) for n in range(2000)],
        "top.tsv": ["é"],
    }
    for name, lines in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("\n".join(lines) + "\n", encoding="utf-8")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    assert sorted(delimited.read_delivery(session, str(tmp_path)).collect()) == [
        (name, *line) for name, lines in files.items() for line in enumerate(lines, 1)
    ]


def test_lookup_file_missing_required_column_raises(spark, tmp_path):
    (tmp_path / "names.csv").write_text("segment_genre_id\n1\n")
    with pytest.raises(Exception, match="segment_easy_name"):
        delimited.read_lookup(spark, str(tmp_path / "names.csv"), "segment_names", "XA")


def read_visible_files(folder: Path) -> dict[str, str]:
    return {
        path.name: path.read_text() for path in folder.iterdir() if path.name[0] != "."
    }


def test_publish_csv_overwrites_one_sorted_file_per_name(spark, tmp_path):
    df = spark.range(0, 6, 1, 3).selectExpr(
        "5 - id AS n", "concat(id % 2, '.csv') AS file_name"
    )
    exports.publish_csv(df, str(tmp_path), {"N": "n"}, ["n"])
    assert read_visible_files(tmp_path) == {
        "0.csv": "N\n1\n3\n5\n",
        "1.csv": "N\n0\n2\n4\n",
    }
    exports.publish_csv(df.filter("n = 3"), str(tmp_path), {"N": "n"}, ["n"], ["1.csv"])
    assert read_visible_files(tmp_path) == {"0.csv": "N\n3\n", "1.csv": "N\n"}


def test_failed_publish_preserves_existing_file_and_cleans_up_staging(spark, tmp_path):
    (tmp_path / "a.txt").write_text("earlier")
    lines = spark.range(3).selectExpr(
        "'a.txt' AS file_name", "string(1 / id) AS line_text"
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        exports.publish_lines(lines, str(tmp_path))
    assert read_visible_files(tmp_path) == {"a.txt": "earlier"}


def test_moving_file_onto_directory_raises(spark, tmp_path):
    (tmp_path / "folder").mkdir()
    (tmp_path / "file").write_text("")
    with pytest.raises(IsADirectoryError):
        HadoopFileSystem(spark).move(str(tmp_path / "file"), str(tmp_path / "folder"))


def test_partition_filter_is_pushed_down_to_scan(spark, odd_dir, capsys):
    predicate = partition_filter(
        ["country_code", "profile_end"], [("XA", samples.MARCH)]
    )
    Tables(spark, odd_dir)["title_streams"].filter(predicate).select("gti").explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert "EqualTo(country_code,XA), EqualTo(profile_end,2024-03-31)" in plan
    assert "ReadSchema: struct<gti:string,country_code:string,profile_end:date>" in plan


def test_materialize_writes_to_shared_folder(spark):
    files = workspace.materialize(spark.range(3)).inputFiles()
    shared_folder = workspace.get_shared_folder(spark).removeprefix("file:")
    assert files and all(shared_folder in path for path in files)


def mock_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_shared_folder_uses_checkpoint_dir_or_falls_back_to_warehouse():
    warehouse_conf = {"spark.sql.warehouse.dir": "hdfs:///warehouse"}
    session = mock_cluster_session(
        warehouse_conf | {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert workspace.get_shared_folder(session) == "hdfs:///shared"
    assert workspace.get_shared_folder(mock_cluster_session(warehouse_conf)).startswith(
        "hdfs:///warehouse/"
    )


def test_repartition_by_file_assigns_one_partition_per_known_file(spark):
    file_names = [f"{n}.csv" for n in range(20)]
    df = spark.range(200).selectExpr("concat(id % 20, '.csv') AS file_name")
    assignments = (
        exports._repartition_by_file(df, file_names)
        .selectExpr("spark_partition_id()", "file_name")
        .collect()
    )
    assert len(set(assignments)) == len(dict(assignments)) == len(file_names)


def test_single_unload_job_pushes_down_filters_and_matches_reference(spark, odd_dir):
    with plans.capture_plans(spark) as executed_plans:
        actual = link_function_scores(
            spark, odd_dir, market="xa", end_date="20231231"
        ).toArrow()
    scans = plans.find_table_scans(executed_plans, "viewer_profiles")
    expected_filters = "EqualTo(country_code,XA), EqualTo(profile_end,2023-12-31)"
    assert scans and all(expected_filters in scan["PushedFilters"] for scan in scans)
    in_december = pc.field("profile_end") == samples.DECEMBER
    assert_same_rows(
        actual, run_reference_query(odd_dir, "link_function_scores").filter(in_december)
    )


def test_delivery_is_scored_with_existing_rows_from_same_unloads(spark, tmp_path):
    june = date(2024, 6, 30)
    unloads = {samples.MARCH: range(500, 530), june: range(20)}
    lines = [
        (f"profiles_mkt1_XA_{end:%Y%m%d}/a.tsv", n, samples.make_profile_line(n))
        for end, customer_ids in unloads.items()
        for n in customer_ids
    ]
    new_profiles = [
        samples.make_profile(n) | {"profile_end": end}
        for end in unloads
        for n in unloads[end]
    ]
    tables = samples.make_edge_case_tables()
    existing_profiles = [
        row
        for row in tables["viewer_profiles"]
        if (row["country_code"], row["profile_end"]) == ("XA", samples.MARCH)
    ]
    raw_dir = samples.write(tmp_path / "raw", tables | {"unload_lines": lines})
    loaded_dir = samples.write(
        tmp_path / "loaded",
        tables | {"viewer_profiles": existing_profiles + new_profiles},
    )
    assert_same_rows(
        jobs.delivery_refresh(spark, raw_dir).toArrow(),
        run_reference_query(loaded_dir, "segment_refresh"),
    )
