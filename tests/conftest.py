"""Shared fixtures: a local Spark session, input tables and job results computed in the background."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pytest

from segmentry.catalog import JOBS
from segmentry.session import build_session
from tests import samples

# Tests run thousands of tiny plans, so the JVM is tuned for fast warm-up rather than throughput.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)
UNLOGGED_EVENTS = [
    *(f"SparkListener{event}" for event in "TaskStart TaskEnd JobStart".split()),
    *(f"SparkListenerStage{event}" for event in "Submitted Completed".split()),
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
]


class JobResult(NamedTuple):
    """A job's output rows and its input folder."""

    rows: pa.Table
    folder: str


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            # Allow one retry per task, as would be needed after executor loss.
            "spark.master": "local[*, 2]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # The event log records every plan that a job executes.
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
            "spark.eventLog.excludedPatterns": ",".join(UNLOGGED_EVENTS),
            "spark.sql.maxMetadataStringLength": "500",
            "spark.sql.ui.explainMode": "simple",
            # Use a non-UTC zone, since results must not depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def folders(tmp_path_factory) -> dict[str, str]:
    """Return the folders of the sample (``given``), edge-case (``odd``) and ``empty`` datasets."""
    return {
        "given": str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"),
        "odd": samples.write(
            tmp_path_factory.mktemp("odd"), samples.make_edge_case_tables()
        ),
        "empty": samples.write(
            tmp_path_factory.mktemp("empty"), samples.make_empty_tables()
        ),
    }


@pytest.fixture(scope="session")
def odd_dir(folders) -> str:
    return folders["odd"]


def pytest_collection_modifyitems(items):
    items.sort(key=lambda item: "run" in item.fixturenames)


@pytest.fixture(scope="session", autouse=True)
def start_runs_early(request):
    """Run the jobs concurrently with earlier tests, since one small job leaves most cores idle."""
    if any("run" in item.fixturenames for item in request.session.items):
        request.getfixturevalue("runs")


@pytest.fixture(scope="session")
def runs(request, spark, folders):
    """Submit each job run that the selected tests need, and yield futures by ``(job, tables)``."""

    def run_job(job: str, tables: str) -> JobResult:
        spark.sparkContext.clearJobTags()
        spark.sparkContext.addJobTag(f"{job} on {tables}")
        return JobResult(JOBS[job](spark, folders[tables]).toArrow(), folders[tables])

    required_runs = dict.fromkeys(
        (item.callspec.params["job"], item.callspec.params["tables"])
        for item in request.session.items
        if "run" in item.fixturenames
    )
    pool = ThreadPoolExecutor(5)
    yield {key: pool.submit(run_job, *key) for key in required_runs}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def run(runs, job, tables) -> JobResult:
    """Wait for and return the result of the test's ``job`` on its ``tables``."""
    return runs[job, tables].result()
