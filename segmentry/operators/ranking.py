"""Ranking and row numbering without shuffling a large group or a whole table to one task.

An *ordering* is the text of an ``ORDER BY`` clause.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentry.functions.numeric import array_of
from segmentry.operators.balance import replicate_hot_rows, salt_hot_rows
from segmentry.operators.bounded import collect_parameters, materialize_summary
from segmentry.session import copy_session, bind_to_session
from segmentry.workspace import materialize

ROWS_PER_SORT = 500_000

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
_NUMBERING_SETTINGS = {
    # The DataSource V2 Parquet reader gets a partition's count and minimum from file footers.
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
    # Each task writes to one partition directory, so no sort by partition column is needed.
    "spark.sql.maxConcurrentOutputFileWriters": "2",
}


def _over_clause(keys: Sequence[str], ordering: str) -> str:
    return f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {ordering})"


def top_k(df: DataFrame, keys: Sequence[str], ordering: str, k: int) -> DataFrame:
    """Return the top ``k`` rows of each group with their 1-based ``rank``.

    Each input partition is reduced to its local top ``k`` rows per group before the final shuffle.
    Spark does this automatically for a small ``k``; for a large one it is done explicitly.
    """

    def rank_and_limit(input_df: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
        ranked_df = input_df.selectExpr(
            "*", f"row_number() {_over_clause(partition_keys, ordering)} AS rank"
        )
        return ranked_df.filter(f"rank <= {k:d}")

    if k > int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        tagged_df = df.selectExpr("*", "spark_partition_id() AS _part")
        df = rank_and_limit(tagged_df, [*keys, "_part"]).drop("_part", "rank")
    return rank_and_limit(df, keys)


def top_k_by_any(
    df: DataFrame,
    keys: Sequence[str],
    orderings: Mapping[str, str],
    k: int,
    rows_per_sort: int = ROWS_PER_SORT,
) -> DataFrame:
    """Return rows in their group's top ``k`` under any ordering, with their exact rank under each.

    ``orderings`` maps each rank column name to an ordering without ties. A top row under one
    ordering may rank low under another, so partitions cannot be truncated as in :func:`top_k`.
    Instead, a group too large for one sort is salted, and its few top rows are replicated to every
    salt to count the rows that precede them there. ``df`` is scanned several times.
    """
    n_salts = F.expr(f"ceil(count(*) / {rows_per_sort:d}) AS _n_salts")
    hot_groups_df = materialize_summary(
        df.groupBy(*keys).agg(n_salts).filter("_n_salts > 1")
    )
    if hot_groups_df.isEmpty():
        ranks = (
            f"row_number() {_over_clause(keys, ordering)} AS {name}"
            for name, ordering in orderings.items()
        )
        return df.selectExpr("*", *ranks).filter(
            f"array_min({array_of(orderings)}) <= {k:d}"
        )

    top_k_dfs = (
        top_k(df, keys, ordering, k).drop("rank") for ordering in orderings.values()
    )
    top_rows_df = reduce(DataFrame.union, top_k_dfs).distinct()
    replicated_df = replicate_hot_rows(top_rows_df, hot_groups_df).selectExpr(
        "*", "0 AS _own"
    )
    salted_df = salt_hot_rows(df, hot_groups_df).selectExpr("*", "1 AS _own")
    salted_keys = [*keys, "_salt"]
    partial_ranks = (
        f"sum(_own) {_over_clause(salted_keys, ordering)} AS {name}"
        for name, ordering in orderings.items()
    )
    return (
        replicated_df.union(salted_df)
        .selectExpr("*", *partial_ranks)
        .filter("_own = 0")
        .groupBy(*df.columns)
        .agg(*(F.expr(f"int(sum({name})) AS {name}") for name in orderings))
    )


def number_rows(sorted_df: DataFrame, index_col: str) -> DataFrame:
    """Add a consecutive 0-based row index to a sorted DataFrame.

    The rows are materialized to fix their partitioning. Converting per-partition positions into
    global ones then only requires the partition sizes, which are read from the Parquet footers.
    """
    spark = sorted_df.sparkSession
    id_exprs = [
        "spark_partition_id() AS _part",
        f"monotonically_increasing_id() AS {index_col}",
    ]
    tagged_df = bind_to_session(
        copy_session(spark, _NUMBERING_SETTINGS), sorted_df.selectExpr("*", *id_exprs)
    )
    materialized_df = materialize(tagged_df, ["_part"])
    stats_df = materialized_df.groupBy("_part").agg(F.min(index_col), F.count("*"))
    stats = {
        partition: (first_id, n_rows)
        for partition, first_id, n_rows in collect_parameters(stats_df, "partitions")
    }
    offsets, n_preceding = [], 0
    for partition in range(max(stats, default=0) + 1):
        first_id, n_rows = stats.get(partition, (0, 0))
        offsets.append(f"{n_preceding - first_id}L")
        n_preceding += n_rows
    global_index = F.expr(f"{index_col} + {array_of(offsets)}[_part]")
    return bind_to_session(
        spark, materialized_df.withColumn(index_col, global_index).drop("_part")
    )
