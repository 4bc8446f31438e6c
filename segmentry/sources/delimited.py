"""Readers that load delimited files from their source location into the input table schemas."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmentry.operators.bounded import broadcast_if_small
from segmentry.operators.markets import MarketConfig
from segmentry.schema import TABLES, UNLOAD_KEYS
from segmentry.sources.deliveries import Layout
from segmentry.sources.files import HadoopFileSystem, require_input
from segmentry.workspace import materialize

log = logging.getLogger(__name__)


def load_unload(
    spark: SparkSession,
    path: str,
    layout: Layout,
    market: MarketConfig,
    end_date: date,
    folder: str,
) -> DataFrame:
    """Load the files at ``path`` as one unload of a delivery, and return its accepted rows.

    The text is parsed once, using the standard delivery rules. Accepted and rejected lines overwrite
    those of any earlier load under ``deliveries/<country>_<end_date>`` in ``folder``.
    """
    unload_name = f"{market.country_code.lower()}_{end_date:%Y%m%d}"
    file_name = F.expr("coalesce(nullif(replace(file_path, '/', '_'), ''), 'lines')")
    delivery_path = F.concat(
        F.lit(f"{layout.name}_mkt{market.marketplace_id or 0}_{unload_name}/"),
        file_name,
    )
    folder = f"{folder}/deliveries/{unload_name}"
    layout.load(
        read_delivery(spark, path).withColumn("file_path", delivery_path), 0, folder
    )
    if n_rejected := layout.rejected(spark, folder).count():
        log.warning("%d lines of %s are set aside in %s", n_rejected, path, folder)
    return layout.accepted(spark, folder).selectExpr(*layout.fields, *UNLOAD_KEYS)


def read_lookup(
    spark: SparkSession, path: str, table_name: str, country_code: str
) -> DataFrame:
    """Read one market's centroid or segment name CSV into the schema of ``table_name``.

    Columns are matched by header name. Extra columns are ignored; a missing column raises an error.
    """
    with require_input(table_name, path):
        df = spark.read.csv(path, header=True, multiLine=True, escape='"')
    df = df.withColumns(
        {
            "country_code": F.lit(country_code.upper()),
            "line_no": F.monotonically_increasing_id() + 1,
        }
    )
    return df.selectExpr(
        *(
            f"{sql_type}({name}) AS {name}"
            for name, sql_type in TABLES[table_name].items()
        )
    )


def read_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Read all text files under ``folder`` as rows of ``file_path, line_no, line_text``.

    Large files are still split across tasks. Each task numbers the lines in its own block, and
    offsets from the blocks' cumulative line counts convert those to line numbers within the file.
    """
    depth = HadoopFileSystem(spark).depth(folder)
    relative_path_expr = f"array_join(slice(split(unescaped, '/+'), {depth + 2}, 1000), '/') AS file_path"
    with require_input("delivered files", folder):
        raw_df = spark.read.text(folder, recursiveFileLookup=True)
    lines = materialize(
        raw_df.selectExpr(
            "url_decode(replace(parse_url(_metadata.file_path, 'PATH'), '+', '%2B')) AS unescaped",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS serial",
            "value AS line_text",
        ).selectExpr(relative_path_expr, "block", "serial", "line_text")
    )
    block_keys = ["file_path", "block"]
    cumulative_window = Window.partitionBy("file_path").orderBy("block")
    offsets = (
        lines.groupBy(*block_keys)
        .agg(F.count("*").alias("n"), F.max("serial").alias("last"))
        .select(
            *block_keys,
            (F.sum("n").over(cumulative_window) - F.col("last")).alias("shift"),
        )
    )
    lines_with_offsets = lines.join(broadcast_if_small(offsets), block_keys)
    return lines_with_offsets.selectExpr(
        "file_path", "serial + shift AS line_no", "line_text"
    )
