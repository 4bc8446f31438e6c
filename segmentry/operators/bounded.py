"""Size guards for collect and broadcast operations."""

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from segmentry.workspace import materialize

MAX_ROWS = 100_000
MAX_BYTES = 32 * 1024**2
MAX_FILTER_KEYS = 2**20
MAX_MODEL_ROWS = 2**20
MAX_MODEL_BYTES = 512 * 1024**2


def _bytes(expr: str, data_type: DataType) -> str:
    """Build SQL that estimates a value's size in bytes, counting 8 per number, date and offset."""
    if isinstance(data_type, StringType | BinaryType):
        return f"8L + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            _bytes(f"{expr}.`{field.name}`", field.dataType) for field in data_type
        )
    if isinstance(data_type, MapType):
        keys_size = _bytes(f"map_keys({expr})", ArrayType(data_type.keyType))
        return f"{keys_size} + {_bytes(f'map_values({expr})', ArrayType(data_type.valueType))}"
    if isinstance(data_type, ArrayType):
        item_size = _bytes("item", data_type.elementType)
        return (
            f"coalesce(aggregate({expr}, 8L, (total, item) -> total + {item_size}), 8L)"
        )
    return "8L"


def _row_bytes(df: DataFrame) -> str:
    return " + ".join(_bytes(f"`{field.name}`", field.dataType) for field in df.schema)


def _collect_if_small(df: DataFrame, max_rows: int, max_bytes: int) -> pa.Table | None:
    """Collect all rows if they fit within both limits, otherwise return None.

    The limits also bound the data sent to the driver. One job is enough if no row exceeds
    ``max_bytes / max_rows``. Larger rows are nulled out in the first pass and fetched only after
    the total size has been checked.
    """
    row_fits = f"_bytes <= {max_bytes // max(max_rows, 1):d}"
    masked_columns = (
        f"IF({row_fits}, `{name}`, NULL) AS `{name}`" for name in df.columns
    )
    with_sizes = df.selectExpr("*", f"{_row_bytes(df)} AS _bytes").selectExpr(
        *masked_columns, "_bytes"
    )
    table = with_sizes.limit(max_rows + 1).toArrow()
    sizes = table["_bytes"].to_numpy()
    if len(sizes) > max_rows or sizes.sum() > max_bytes:
        return None
    is_complete = sizes.max(initial=0) * max_rows <= max_bytes
    return table.drop_columns("_bytes") if is_complete else df.limit(max_rows).toArrow()


def collect_parameters(df: DataFrame, description: str) -> list[Row]:
    """Collect rows whose count is independent of audience size, such as centroids or dates."""
    rows = df.limit(MAX_ROWS + 1).collect()
    if len(rows) > MAX_ROWS:
        raise ValueError(f"too many {description}: more than {MAX_ROWS}")
    return rows


def collect_model(df: DataFrame, description: str) -> pa.Table:
    """Collect the weights of a fixed-size model that every task needs."""
    table = _collect_if_small(df, MAX_MODEL_ROWS, MAX_MODEL_BYTES)
    if table is None:
        raise ValueError(
            f"too many {description}: over {MAX_MODEL_ROWS} rows or {MAX_MODEL_BYTES} bytes"
        )
    return table


def materialize_summary(df: DataFrame, max_rows: int = MAX_ROWS) -> DataFrame:
    """Materialize a summary in driver memory if it is small, otherwise as a shared table."""
    if df.isLocal():
        return df
    table = _collect_if_small(df, max_rows, MAX_BYTES)
    if table is None:
        return materialize(df)
    return df.sparkSession.createDataFrame(table, df.schema)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_ROWS) -> DataFrame:
    """Materialize ``df`` and broadcast it if it is small, otherwise fall back to a shuffle join.

    The size is checked up front because adaptive query execution would detect a small summary only
    after it has started shuffling the large side.
    """
    materialized = materialize_summary(df, max_rows)
    return F.broadcast(materialized) if materialized.isLocal() else materialized


def prefilter_by_keys(
    df: DataFrame, keys: DataFrame, max_keys: int = MAX_FILTER_KEYS
) -> DataFrame:
    """Filter ``df`` with a broadcast semi-join on ``keys`` if the key set is small enough.

    This is only an optimization to reduce the shuffle in a later join or aggregation. If the key
    set is too large, ``df`` is returned unfiltered.
    """
    table = _collect_if_small(keys.distinct(), max_keys, MAX_BYTES)
    if table is None:
        return df
    broadcast_keys = F.broadcast(keys.sparkSession.createDataFrame(table, keys.schema))
    return df.join(broadcast_keys, keys.columns, "left_semi")
