"""Rounding and division with explicit semantics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def round_half_up(col: Column | str, places: int = 2) -> Column:
    """Round to ``places`` decimals, halves away from zero (SQL report style).

    Spark rounds the shortest decimal form of the double, so 0.125 -> 0.13.
    """
    return F.round(_c(col), places)


def round_half_even(col: Column | str, places: int = 2) -> Column:
    """Round to ``places`` decimals, halves to even on the binary value.

    This is NumPy's ``round``: scale, round to the nearest integer with ties
    to even, scale back.  0.125 -> 0.12.
    """
    scale = float(10**places)
    return F.rint(_c(col) * F.lit(scale)) / F.lit(scale)


def safe_divide(num: Column | str, den: Column | str) -> Column:
    """Division that yields NULL for a zero or NULL divisor instead of failing."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double"))
