"""Column expressions for tokenizing text and parsing single-column CSV."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a single-field CSV record, quoted or unquoted. Possessive quantifiers keep matching time
# linear and stack depth constant, regardless of input length.
_CSV_RECORD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\r\n][^,\r\n]*+)'
_ONE_COLUMN_CSV_PATTERN = rf"\A[\r\n]*+(?:{_CSV_RECORD_PATTERN}(?:[\r\n]++|\z))*+\z"

_WORD_PATTERN = r"[^ \t\r\n]+"


def words(text: Column | str) -> Column:
    """Split text into words on spaces, tabs and line breaks. Null input yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_WORD_PATTERN), 0)


def has_words(text: Column | str) -> Column:
    """Check whether the text contains at least one word. Null input yields false."""
    return F.coalesce(F.rlike(text, F.lit(_WORD_PATTERN)), F.lit(False))


def is_one_column_csv(text: Column) -> Column:
    """Check that every record has exactly one field and every quoted field is properly closed."""
    return text.rlike(_ONE_COLUMN_CSV_PATTERN)


def extract_csv_records(text: Column) -> Column:
    """Extract the records from valid single-column CSV text, preserving their quotes."""
    return F.regexp_extract_all(text, F.lit(_CSV_RECORD_PATTERN), 0)


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted CSV field and unescape its doubled quotes."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def composite_key(*columns: Column | str) -> Column:
    """Concatenate non-null key columns into a single string, such as ``XA/2024-03-31``."""
    return F.concat_ws("/", *columns)


def split_composite_key(key: str, fields: Mapping[str, str]) -> dict[str, Column]:
    """Split a :func:`composite_key` back into its typed columns."""
    return {
        name: F.expr(f"cast(split_part({key}, '/', {position}) AS {sql_type})")
        for position, (name, sql_type) in enumerate(fields.items(), 1)
    }
