"""Calendar helpers for Monday-start weeks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utc_week_start(ts: Column | str) -> Column:
    """Monday of the UTC week holding a timestamp, independent of the session time zone."""
    utc_day = F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))
    return F.trunc(utc_day, "week")


def days_after(date: Column | str, days: int) -> Column:
    """Midnight UTC ``days`` after a date, as a timestamp (no session time zone involved)."""
    return F.timestamp_seconds((F.unix_date(_c(date)) + F.lit(days)).cast("long") * F.lit(86_400))


def season_of(date: Column | str) -> Column:
    """Meteorological season of a date's month: Dec-Feb Winter, Mar-May Spring,
    Jun-Aug Summer, Sep-Nov Fall."""
    m = F.month(_c(date))
    return (
        F.when(m.isin(12, 1, 2), F.lit("Winter"))
        .when(m.isin(3, 4, 5), F.lit("Spring"))
        .when(m.isin(6, 7, 8), F.lit("Summer"))
        .when(m.isin(9, 10, 11), F.lit("Fall"))
    )


def iso_week(date: Column | str) -> Column:
    """ISO-8601 week number (2024-12-30 is week 1)."""
    return F.weekofyear(_c(date))


def is_monday(date: Column | str) -> Column:
    return F.weekday(_c(date)) == 0
