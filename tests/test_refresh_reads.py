"""Tests for table scan counts and previous-label lookup in the refresh report step."""

from pathlib import Path

import pytest

from segmentry.plans.refresh import jobs, steps
from segmentry.sources.refresh_store import RefreshStore
from segmentry.sources.tables import Tables
from tests import plans, samples
from tests.compare import assert_same_rows, run_reference_query
from tests.samples import DECEMBER, MARCH


@pytest.fixture(scope="module")
def doubled_dir(tmp_path_factory) -> str:
    """Write the edge-case tables, duplicating every row of the large tables."""
    tables = samples.make_edge_case_tables()
    for name in ("viewer_profiles", "title_streams", "label_archive"):
        tables[name] *= 2
    return samples.write(tmp_path_factory.mktemp("doubled"), tables)


@pytest.fixture(scope="module")
def refresh(spark, doubled_dir):
    with plans.capture_plans(spark) as executed_plans:
        outputs = jobs.quarterly_refresh(spark, doubled_dir)
    return outputs, executed_plans


@pytest.mark.parametrize("table", ["/labels/", "label_archive.parquet"])
def test_reports_share_cached_scan(refresh, table):
    _, executed_plans = refresh
    assert plans.find_table_scans(executed_plans, table)
    assert not plans.find_table_scans(plans.exclude_cached_scans(executed_plans), table)


def test_only_summary_reads_shares_uncached(refresh):
    _, executed_plans = refresh
    scans = plans.find_table_scans(
        plans.exclude_cached_scans(executed_plans), "/scored_profiles/"
    )
    assert sum("percentages" in scan["ReadSchema"] for scan in scans) == 1


def test_output_counts_come_from_files_with_edge_case_and_duplicate_rows(
    spark, refresh, doubled_dir
):
    outputs, _ = refresh
    with plans.capture_plans(spark) as executed_plans:
        assert_same_rows(
            outputs.toArrow(), run_reference_query(doubled_dir, "quarterly_refresh")
        )
    assert plans.find_table_scans(
        executed_plans, "/labels/"
    ) and plans.find_table_scans(executed_plans, "/scores/")
    assert plans.exclude_cached_scans(executed_plans) == executed_plans


def test_previous_labels_come_from_current_or_earlier_run(spark, tmp_path: Path):
    profiles = [samples.make_profile(n, "XA", DECEMBER) for n in range(20)]
    profiles += [samples.make_profile(n, "XA", MARCH) for n in range(5, 30)]
    data_dir = samples.write(
        tmp_path / "in", samples.make_edge_case_tables() | {"viewer_profiles": profiles}
    )
    tables = Tables(spark, data_dir)
    store = RefreshStore(spark, str(tmp_path / "output"))
    windows = tables.windows("viewer_profiles")
    steps.run_scoring_step(tables, store, windows)
    all_transitions = steps.ReportStep(tables, store, windows).transitions
    march_transitions = steps.ReportStep(
        tables, store, windows[-1:]
    ).transitions.toArrow()
    assert_same_rows(
        all_transitions.toArrow(), run_reference_query(data_dir, "refresh_restart")
    )
    assert march_transitions.num_rows > 0
    assert_same_rows(
        march_transitions, all_transitions.filter(f"profile_end = '{MARCH}'").toArrow()
    )
