"""Reshape DataFrames from wide to long format."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentry.functions.numeric import array_of
from segmentry.schema import FEATURES, KINDS


def names_array_sql(names: Iterable[str]) -> str:
    """Return SQL for an array literal of ``names``."""
    return array_of(f"'{name}'" for name in names)


def explode_by_kind(
    df: DataFrame, keep: Sequence[str], **sql_templates: str
) -> DataFrame:
    """Return one row per input row and kind, so that one scan serves both segmentations.

    Each keyword names an output column and gives its SQL, with a ``{kind}`` placeholder where the
    genre and habit versions differ:
    ``explode_by_kind(labels_df, ["customer_id"], segment_id="segment_{kind}_id")``.
    """
    fields = ", ".join(
        f"'{name}', {template}" for name, template in sql_templates.items()
    )
    structs = (
        f"named_struct('kind', '{kind}', {fields.format(kind=kind)})" for kind in KINDS
    )
    return df.selectExpr(*keep, f"inline({array_of(structs)})")


def feature_names(kind_col: str) -> Column:
    """Return the feature names, in vector order, for the kind in ``kind_col``."""
    map_entries = (
        f"'{kind}', {names_array_sql(features)}" for kind, features in FEATURES.items()
    )
    return F.expr(f"map({', '.join(map_entries)})[{kind_col}]")


def melt(
    df: DataFrame,
    keep: Sequence[str],
    columns: Sequence[str],
    name_col: str,
    value_col: str = "value",
) -> DataFrame:
    """Unpivot numeric ``columns`` into rows holding the column name and its value as a double.

    Exploding one array generates much less code than ``unpivot`` does for dozens of columns.
    """
    values_sql = array_of(f"double(`{column}`)" for column in columns)
    long_df = df.selectExpr(
        *keep, f"posexplode({values_sql}) AS (_column, {value_col})"
    )
    return long_df.selectExpr(
        *keep, f"{names_array_sql(columns)}[_column] AS {name_col}", value_col
    )
