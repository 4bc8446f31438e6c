"""Helpers for inspecting a Spark session's executed physical plans via its event log."""

import json
import re
import uuid
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

_plans_by_tag = defaultdict(list)
_bytes_read = defaultdict(int)


def get_executed_plans(spark, tag: str) -> list[dict]:
    """Return the plan trees of all SQL executions so far with the given job tag."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(120_000)
    (log_path,) = Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")
    with log_path.open("rb") as log_file:
        log_file.seek(_bytes_read[log_path])
        while (line := log_file.readline()).endswith(b"\n"):
            _bytes_read[log_path] += len(line)
            if b"SQLExecutionStart" in line[:100]:
                event = json.loads(line)
                for event_tag in event["jobTags"]:
                    _plans_by_tag[event_tag].append(event["sparkPlanInfo"])
    return _plans_by_tag[tag]


@contextmanager
def capture_plans(spark) -> Iterator[list[dict]]:
    """Yield a list that is populated on exit with the plans executed inside the block."""
    tag, captured_plans = uuid.uuid4().hex, []
    spark.sparkContext.addJobTag(tag)
    try:
        yield captured_plans
    finally:
        spark.sparkContext.removeJobTag(tag)
    captured_plans += get_executed_plans(spark, tag)


def iter_nodes(plans: list[dict]) -> Iterator[dict]:
    """Yield all plan nodes, skipping subqueries that only exist for potential broadcast reuse."""
    for plan in plans:
        if plan["nodeName"] != "SubqueryAdaptiveBroadcast":
            yield plan
            yield from iter_nodes(plan["children"])


def find_table_scans(plans: list[dict], table: str) -> list[dict]:
    """Return the metadata of every scan of the given table."""
    node_metadata = (node["metadata"] for node in iter_nodes(plans))
    return [scan for scan in node_metadata if table in scan.get("Location", "")]


def exclude_cached_scans(plans: list[dict]) -> list[dict]:
    """Return the plans without cache scans, whose subtrees repeat the cached data's lineage."""
    uncached_plans = (plan for plan in plans if plan["nodeName"] != "InMemoryTableScan")
    return [
        plan | {"children": exclude_cached_scans(plan["children"])}
        for plan in uncached_plans
    ]


def find_unscalable_operators(plans: list[dict]) -> list[str]:
    """Return the names of operators that scale poorly.

    Flags Cartesian and nested loop joins, row-at-a-time Python UDFs, and
    single-partition shuffles without a preceding partial aggregation.
    """
    operators = []
    for node in iter_nodes(plans):
        if re.search(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython", node["nodeName"]
        ):
            operators.append(node["nodeName"])
        elif node["simpleString"].startswith("Exchange SinglePartition"):
            if "partial_" not in node["children"][0]["simpleString"]:
                operators.append("SinglePartition")
    return operators


def find_python_operators(plans: list[dict]) -> list[str]:
    """Return the names of operators that run Python on the executors."""
    names = (node["nodeName"] for node in iter_nodes(plans))
    return [name for name in names if re.search("Python|Pandas|Arrow", name)]
