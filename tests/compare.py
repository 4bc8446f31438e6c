"""Helpers that compare results, ignoring row order and floating-point error."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from segmentry import statements


def query(folder: str | Path, sql: str) -> pa.Table:
    """Run DuckDB SQL over the tables in ``folder``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def run_reference_query(folder: str | Path, name: str) -> pa.Table:
    """Run the named reference SQL statement over the tables in ``folder``."""
    return query(folder, statements.load(name))


def _get_column_types(table: pa.Table) -> list[tuple]:
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by non-float scalar columns, then by floats at reduced precision to mask rounding error."""
    scalar_columns = [
        column for column in table.columns if not pa.types.is_list(column.type)
    ]
    float_columns = [
        column for column in scalar_columns if pa.types.is_floating(column.type)
    ]
    sort_keys = [
        column for column in scalar_columns if not pa.types.is_floating(column.type)
    ]
    sort_keys += [column.cast(pa.float32()) for column in float_columns] + float_columns
    key_table = pa.table({str(index): key for index, key in enumerate(sort_keys)})
    return table.take(
        pc.sort_indices(
            key_table, [(name, "ascending") for name in key_table.column_names]
        )
    )


def _are_close(got: pa.ChunkedArray, wanted: pa.ChunkedArray) -> bool:
    if not got.is_null().equals(wanted.is_null()):
        return False
    if pa.types.is_list(got.type):
        same_lengths = pc.list_value_length(got).equals(pc.list_value_length(wanted))
        return same_lengths and _are_close(
            pc.list_flatten(got), pc.list_flatten(wanted)
        )
    if pa.types.is_floating(got.type):
        return np.allclose(got.drop_null(), wanted.drop_null(), rtol=1e-8, atol=1e-8)
    return got.equals(wanted)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns and rows, including duplicates."""
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{actual.schema}\nis not\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    actual_sorted = _sort_rows(actual)
    expected_sorted = _sort_rows(expected)
    if all(map(_are_close, actual_sorted.columns, expected_sorted.columns)):
        return
    for index in range(actual_sorted.num_rows):
        actual_row = actual_sorted.slice(index, 1)
        expected_row = expected_sorted.slice(index, 1)
        if not all(map(_are_close, actual_row.columns, expected_row.columns)):
            break
    raise AssertionError(
        f"got    {actual_row.to_pylist()}\nwanted {expected_row.to_pylist()}"
    )
