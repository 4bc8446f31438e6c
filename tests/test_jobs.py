"""Test jobs for parity with DuckDB reference queries, empty input handling and scalable plans."""

import inspect

import pyarrow as pa
import pytest

from segmentry import statements
from segmentry.catalog import JOBS
from segmentry.workspace import materialize
from tests import plans
from tests.compare import assert_same_rows, run_reference_query


def _has_no_required_plugin(job: str) -> bool:
    extra_parameters = list(inspect.signature(JOBS[job]).parameters.values())[2:]
    return all(
        parameter.default is not parameter.empty for parameter in extra_parameters
    )


STANDALONE_JOBS = list(filter(_has_no_required_plugin, JOBS))
SQL_JOBS = [job for job in JOBS if job in statements.names()]


@pytest.mark.parametrize("job", SQL_JOBS)
@pytest.mark.parametrize("tables", ["odd", "given"])
def test_job_matches_reference_query(run, job):
    assert run.rows.num_rows > 0
    assert_same_rows(run.rows, run_reference_query(run.folder, job))


@pytest.mark.parametrize("job", STANDALONE_JOBS)
@pytest.mark.parametrize("tables", ["empty"])
def test_empty_input_returns_no_rows(run):
    assert run.rows.num_rows == 0


@pytest.mark.parametrize("job", STANDALONE_JOBS)
@pytest.mark.parametrize("tables", ["given"])
def test_executed_plans_have_no_unscalable_operators(spark, run, job, tables):
    executed_plans = plans.get_executed_plans(spark, f"{job} on {tables}")
    assert executed_plans and plans.find_unscalable_operators(executed_plans) == []


def test_plan_check_detects_operators_upstream_of_materialization(spark):
    df = spark.range(0, 4, 1, 2)
    with plans.capture_plans(spark) as executed_plans:
        numbered_df = df.selectExpr("row_number() OVER (ORDER BY id) AS n")
        materialized_df = materialize(numbered_df.crossJoin(df))
        materialized_df.count()
    assert set(plans.find_unscalable_operators(executed_plans)) == {
        "BroadcastNestedLoopJoin",
        "SinglePartition",
    }


@pytest.mark.parametrize(
    "change",
    [
        {"id": [1, 1]},
        {"share": [0.5, 0.0]},
        {"share": [0.501, None]},
        {"vector": [[1.0, 2.0], []]},
    ],
)
def test_assert_same_rows_detects_changes_and_ignores_row_order(change):
    columns = {"id": [1, 2], "share": [0.5, None], "vector": [[1.0], [2.0]]}
    assert_same_rows(pa.table(columns).take([1, 0]), pa.table(columns))
    with pytest.raises(AssertionError):
        assert_same_rows(pa.table(columns | change), pa.table(columns))
