"""Connected components using per-task edge contraction and pointer jumping across tasks.

Edges point from a node to a smaller *parent*. Each task contracts a bounded partition of the edges
into stars, which preserves the components and never increases the edge count. Between contractions,
each edge is redirected to its parent's minimum parent. These small-star and large-star steps
converge to one star per component in O(log n) rounds, or O(log^2 n) in the worst case. A node's
children are never collected together, and a node has at most one parent from each task.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentry.llm.staging import materialize
from segmentry.operators.balance import salted_join

EDGES_PER_TASK = 2**19


def _contract_to_stars(edges: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique(
        np.append(edges["node"], edges["parent"]), return_inverse=True
    )
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while np.any(roots != roots[roots]):
            roots = roots[roots]
        endpoints = roots[endpoints]
    return pa.table({"node": nodes, "parent": nodes[roots]}).filter(
        nodes != nodes[roots]
    )


def _find_inner_nodes(edges: DataFrame) -> DataFrame:
    """Find nodes with multiple parents, or a parent and a child, and each one's ``lowest`` parent."""
    endpoints = edges.selectExpr(
        "stack(2, node, parent, parent, NULL) AS (parent, above)"
    )
    nodes = endpoints.groupBy("parent").agg(
        F.min("above").alias("lowest"), F.count("*").alias("n_rows")
    )
    return materialize(nodes.filter("lowest IS NOT NULL AND n_rows > 1"))


def connected_components(
    input_edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``node, component`` rows, using each component's smallest node as its id.

    The smallest node itself is omitted. ``input_edges`` must be a materialized two-column table.
    """
    n_tasks = input_edges.count() // edges_per_task + 1

    def contract_edges(edges: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        partitions = edges.withColumn(
            "task", F.pmod(F.xxhash64(*partition_cols), F.lit(n_tasks))
        ).groupBy("task")
        return materialize(
            partitions.applyInArrow(_contract_to_stars, "node long, parent long")
        )

    edges = contract_edges(input_edges.toDF("node", "parent"), ["node", "parent"])
    while not (inner_nodes := _find_inner_nodes(edges)).isEmpty():
        joined = salted_join(
            edges, inner_nodes, ["parent"], "left", key_rows=inner_nodes.drop("lowest")
        )
        redirected_edges = joined.selectExpr(
            "node", "coalesce(lowest, parent) AS parent"
        )
        edges = contract_edges(redirected_edges, ["node"])
    return edges.withColumnRenamed("parent", "component")
