"""Numeric helpers that treat NaN, infinity and division by zero as missing values.

These helpers take and return SQL strings: a profile has 90 columns, and a single ``selectExpr`` is
much faster to build than the equivalent ``Column`` expressions.
"""

from collections.abc import Iterable


def is_finite(value: str) -> str:
    """Check whether ``value`` is neither NaN nor infinite. Null input yields null."""
    return f"abs({value}) < double('Infinity')"


def finite_or_null(value: str) -> str:
    """Return ``value``, or null if it is NaN or infinite."""
    return f"IF({is_finite(value)}, {value}, double(NULL))"


def safe_divide(numerator: str, denominator: str) -> str:
    """Return the quotient, or null if it is undefined or overflows."""
    return finite_or_null(f"try_divide({numerator}, {denominator})")


def all_finite(values: Iterable[str]) -> str:
    """Check that no value is null, NaN or infinite. The result is never null.

    Any such value propagates through the sum, so a single comparison checks them all.
    """
    total = " + ".join(f"abs({value})" for value in values)
    return f"coalesce({is_finite(total)}, false)"


def array_of(values: Iterable[str]) -> str:
    """Combine the values into an array expression."""
    return f"array({', '.join(values)})"


def array_sum(values: str) -> str:
    """Sum an array of doubles, returning null if any element is null."""
    return f"aggregate({values}, 0D, (total, addend) -> total + addend)"


def euclidean_distance(left: str, right: str) -> str:
    """Return the Euclidean distance between two arrays. No codegen, so use on small tables only."""
    return (
        f"sqrt({array_sum(f'zip_with({left}, {right}, (x, y) -> (x - y) * (x - y))')})"
    )
