"""Timestamp arithmetic in UTC, independent of the session time zone."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    date_from_unix_date,
    floor,
    inline,
    lit,
    pmod,
    struct,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_MICROS_PER_SECOND = 1_000_000


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / DAY).cast("int"))


def interval_start(
    timestamp: Column | str, seconds: Column | int, offset: int = 0
) -> Column:
    """Floor a timestamp to a fixed-width interval, aligned to ``offset`` seconds after midnight."""
    epoch = unix_seconds(timestamp)
    return timestamp_seconds(epoch - pmod(epoch - offset, seconds))


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add ``seconds`` to a timestamp."""
    return timestamp_micros(
        unix_micros(timestamp) + lit(seconds).cast("long") * _MICROS_PER_SECOND
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds elapsed from ``start`` to ``end``, including the fractional part."""
    return (unix_micros(end) - unix_micros(start)) / _MICROS_PER_SECOND


def explode_periods(date_col: str, grains: Iterable[str]) -> Column:
    """Generate a ``grain, period_start`` row for each grain: day, week, month, quarter or year."""
    starts = {
        grain: col(date_col) if grain == "day" else trunc(date_col, grain)
        for grain in grains
    }
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in starts.items()
    ]
    return inline(array(*periods))
