"""Tests that streams match batch results regardless of row order, batching, restarts or replays."""

import random
import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from segmentry.catalog import JOBS
from segmentry.schema import UNLOAD_KEYS
from segmentry.sources.partitioned import PartitionedTable
from segmentry.streaming.state import KeyedLog, merge_stream
from tests import plans, samples
from tests.compare import assert_same_rows, run_reference_query

SOURCES = {
    "streaming_unload_ingest": "unload_lines",
    "streaming_genre_scoring": "viewer_profiles",
    "streaming_segment_sizes": "label_archive",
    "streaming_title_totals": "title_streams",
    "streaming_current_labels": "label_archive",
    "streaming_request_embeddings": "text_requests",
    "streaming_daily_concept_counts": "text_requests",
}


def run_stream_with_restart(spark, job: str, folder: Path) -> pa.Table:
    """Stream shuffled rows from three files, simulating a crash just before the second commit."""
    tables = samples.make_edge_case_tables()
    rows = tables.pop(SOURCES[job])
    random.Random(5).shuffle(rows)
    data_dir = samples.write(folder / "data", tables)
    output_dir = folder / "output"
    source_dir = folder / "data" / f"{SOURCES[job]}.parquet"
    source_dir.mkdir()

    def write_source_file(index: int) -> None:
        pq.write_table(
            samples.table(SOURCES[job], rows[index::3]), source_dir / f"{index}.parquet"
        )

    write_source_file(0)
    write_source_file(1)
    JOBS[job](spark, data_dir, str(output_dir), max_bytes=1)
    (commits_dir,) = output_dir.glob("*/checkpoint/commits")
    for name in ("1", ".1.crc"):
        (commits_dir / name).unlink()
    write_source_file(2)
    result = JOBS[job](spark, data_dir, str(output_dir), max_bytes=1).toArrow()
    assert sorted(path.name for path in commits_dir.glob("[0-9]")) == ["0", "1", "2"]
    assert not list(output_dir.glob("*/journal/*/*.parquet"))
    return result


@pytest.fixture(scope="module")
def resumed(spark, tmp_path_factory):
    with ThreadPoolExecutor(len(SOURCES)) as pool:
        yield {
            job: pool.submit(
                run_stream_with_restart, spark, job, tmp_path_factory.mktemp(job)
            )
            for job in SOURCES
        }


@pytest.mark.parametrize("job", SOURCES)
def test_resumed_stream_does_not_drop_or_duplicate_rows(resumed, odd_dir, job):
    assert_same_rows(resumed[job].result(), run_reference_query(odd_dir, job))


@pytest.mark.parametrize("job", ["streaming_segment_sizes", "segment_size_history"])
def test_supports_tables_partitioned_by_unload(spark, odd_dir, tmp_path, job):
    labels = pq.read_table(f"{odd_dir}/label_archive.parquet")
    pq.write_to_dataset(labels, tmp_path / "label_archive.parquet", UNLOAD_KEYS)
    assert_same_rows(
        JOBS[job](spark, str(tmp_path)).toArrow(), run_reference_query(odd_dir, job)
    )


def test_merge_stream_recovers_from_partial_overwrite(spark, tmp_path):
    class CrashingTable(PartitionedTable):
        def replace_partitions(self, df, expected_partitions=()):
            if not self.exists():
                return super().replace_partitions(df)
            super().replace_partitions(df.filter("key = 'a'"))
            raise OSError("the machine is lost")

    def run_merge(table_cls) -> dict:
        reader = spark.readStream.schema("key string, n bigint").option(
            "maxFilesPerTrigger", 1
        )
        table = table_cls(
            spark, f"{tmp_path}/table", {"key": "string", "n": "bigint"}, ["key"]
        )
        totals = merge_stream(
            reader.parquet(f"{tmp_path}/source"),
            lambda batch_df, _: batch_df,
            lambda df: df.groupBy("key").agg(F.sum("n").alias("n")),
            table,
            str(tmp_path),
        )
        return dict(totals.collect())

    (tmp_path / "source").mkdir()
    for n in (1, 10):
        pq.write_table(
            pa.table({"key": ["a", "b"], "n": [n, 2 * n]}), tmp_path / "source" / f"{n}"
        )
    with pytest.raises(StreamingQueryException, match="the machine is lost"):
        run_merge(CrashingTable)
    assert run_merge(PartitionedTable) == {"a": 11, "b": 22}


def test_large_batch_scales_partitions_without_changing_caller_conf(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.range(1_000_000).write.parquet(f"{tmp_path}/source")
    rows_per_task = merge_stream(
        session.readStream.schema("id bigint").parquet(f"{tmp_path}/source"),
        lambda batch_df, _: batch_df.distinct().select(
            F.spark_partition_id().alias("task")
        ),
        lambda df: df.groupBy("task").count(),
        PartitionedTable(
            session, f"{tmp_path}/table", {"task": "int", "count": "bigint"}, ["task"]
        ),
        str(tmp_path),
    )
    counts = dict(rows_per_task.collect()).values()
    assert sum(counts) == 1_000_000 and max(counts) <= 400_000
    assert session.conf.get("spark.sql.shuffle.partitions") == "1"


def test_keyed_log_reads_only_batch_keys_and_replay_is_idempotent(spark, tmp_path):
    log = KeyedLog(spark, f"{tmp_path}/log", {"key": "bigint", "part": "int"}, ["part"])
    observed_keys = []

    def append_batch(start: int, end: int, batch_id: int) -> list[int]:
        keys = spark.range(start, end).selectExpr("id AS key", "int(id div 10) AS part")

        def find_new_keys(existing_df):
            observed_keys.append(sorted(row.key for row in existing_df.collect()))
            assert all(
                re.search("/part=[23]/", path) for path in existing_df.inputFiles()
            )
            return keys.join(existing_df, "key", "left_anti")

        return sorted(
            row.key for row in log.extend(keys, batch_id, find_new_keys).collect()
        )

    assert append_batch(0, 25, 0) == list(range(25))
    assert append_batch(23, 32, 1) == append_batch(23, 32, 1) == list(range(25, 32))
    assert append_batch(24, 26, 2) == append_batch(0, 0, 3) == []
    assert observed_keys == [[], [23, 24], [23, 24], [24, 25], []]
    assert sorted(row.key for row in log.read().collect()) == list(range(32))


def list_bucket_files(folder: Path) -> set[tuple[Path, Path]]:
    buckets = folder.rglob("bucket=*")
    return {(bucket, path) for bucket in buckets for path in bucket.rglob("*.parquet")}


@pytest.mark.parametrize(
    "job, n_tables",
    [
        ("streaming_current_labels", 1),
        ("streaming_segment_sizes", 1),
        ("streaming_title_totals", 2),
    ],
)
def test_single_row_batch_reads_and_writes_only_its_bucket(
    spark, tmp_path, job, n_tables
):
    tables = samples.make_edge_case_tables()
    source_name = SOURCES[job]
    rows = tables.pop(source_name)
    data_dir = samples.write(tmp_path / "data", tables)
    output_dir = tmp_path / "output"
    source_dir = tmp_path / "data" / f"{source_name}.parquet"
    source_dir.mkdir()
    pq.write_table(samples.table(source_name, rows[:-1]), source_dir / "0.parquet")
    JOBS[job](spark, data_dir, str(output_dir))
    files_before = list_bucket_files(output_dir)
    assert len({bucket.name for bucket, _ in files_before}) == 8

    pq.write_table(samples.table(source_name, rows[-1:]), source_dir / "1.parquet")
    with plans.capture_plans(spark) as executed_plans:
        result = JOBS[job](spark, data_dir, str(output_dir))
    assert (
        len({bucket for bucket, _ in list_bucket_files(output_dir) - files_before})
        == n_tables
    )
    customer_scans = plans.find_table_scans(executed_plans, "/customers")
    table_scans = plans.find_table_scans(executed_plans, "/table")
    assert customer_scans or table_scans
    assert all(
        re.search(r"\(1 paths\).*/bucket=\d]", s["Location"]) for s in customer_scans
    )
    assert all(
        "(1 paths)" in s["Location"] and "/table/" in s["Location"] for s in table_scans
    )
    for scan in plans.find_table_scans(executed_plans, "label_archive.parquet]"):
        assert (
            "EqualTo(country_code,XA), LessThanOrEqual(profile_end"
            in scan["PushedFilters"]
        )
    assert_same_rows(result.toArrow(), run_reference_query(data_dir, job))
