"""Window frames for daily time series partitioned by symbol.

A symbol has at most one row per date, so partition size is bounded by the date range regardless of
trading activity. For series without such a bound, use :mod:`wickworks.operators.ordered`.
"""

from collections.abc import Callable

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lag, try_divide, zeroifnull

BLOCK_ROWS = 10


def date_window(*keys: str) -> WindowSpec:
    """Return a window partitioned by ``keys`` (``symbol`` by default) and ordered by date."""
    return Window.partitionBy(*(keys or ["symbol"])).orderBy("date")


def trailing_window(window: WindowSpec, n_rows: int) -> WindowSpec:
    """Return a frame of the last ``n_rows`` rows, including the current row."""
    return window.rowsBetween(1 - n_rows, Window.currentRow)


def preceding_window(window: WindowSpec, n_rows: int | None = None) -> WindowSpec:
    """Return a frame of the ``n_rows`` rows before the current row, or all preceding rows by default."""
    return window.rowsBetween(
        Window.unboundedPreceding if n_rows is None else -n_rows, -1
    )


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Return a frame of all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def aggregate_in_blocks(
    aggregate: Callable[[WindowSpec], Column],
    window: WindowSpec,
    n_rows: int,
    skip: int = 0,
    size: int = BLOCK_ROWS,
) -> list[Column]:
    """Return ``aggregate(frame)`` for each block of the last ``n_rows`` rows, after skipping the last ``skip``.

    Spark recomputes a sliding frame for every row. This aggregates one small block per row and fetches
    earlier blocks with ``lag``, so a 200-row frame takes 30 operations. Unlike subtracting cumulative sums,
    it does not carry rounding error from an outlier price into later rows. Blocks have ``size`` rows and are
    returned newest first, with any remainder in the last. A block before the start of the series is null or empty.
    """
    n_full_blocks, remainder = divmod(n_rows, size)
    block = aggregate(trailing_window(window, size))
    blocks = [lag(block, skip + i * size).over(window) for i in range(n_full_blocks)]
    frame_start = 1 - skip - n_rows
    return (
        [
            *blocks,
            aggregate(window.rowsBetween(frame_start, frame_start + remainder - 1)),
        ]
        if remainder
        else blocks
    )


def rolling_mean(value: Column | str, window: WindowSpec, n_rows: int) -> Column:
    """Compute the mean of the last ``n_rows`` rows. Equivalent to ``avg(value)``, but much faster on large frames."""
    total = sum(
        zeroifnull(block)
        for block in aggregate_in_blocks(F.sum(value).over, window, n_rows)
    )
    before_frame = window.rowsBetween(Window.unboundedPreceding, -n_rows)
    return try_divide(
        total,
        count(value).over(cumulative_window(window)) - count(value).over(before_frame),
    )
