"""The five core technical indicators (moving average, RSI, Bollinger Bands, ATR, OBV) and related measures.

Each is a column expression over bars with ``high``, ``low``, ``close``, ``volume`` and ``prev_close``. Window
frames count rows, not calendar days, and a short history uses the available rows. Nulls count towards the
frame size but are excluded from the mean. ``window`` defaults to partitioning by symbol and ordering by
date, and all five indicators share one shuffle and one sort.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    greatest,
    inline,
    lag,
    least,
    lit,
    row_number,
    signum,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from wickworks.functions.prices import (
    as_double,
    close_change,
    signed_volume,
    true_range,
    typical_price,
)
from wickworks.functions.windows import (
    date_window,
    rolling_mean,
    cumulative_window,
    trailing_window,
)

# Conventional indicator periods, and the Bollinger Band offset in standard deviations.
MOVING_AVERAGE_PERIOD = 50
RSI_PERIOD = 14
BOLLINGER_PERIOD = 20
BOLLINGER_DEVIATIONS = 2
ATR_PERIOD = 14

# Number of preceding bars the trailing indicators need, including previous closes.
LOOKBACK = max(MOVING_AVERAGE_PERIOD, RSI_PERIOD, BOLLINGER_PERIOD, ATR_PERIOD)

INDICATOR_COLUMNS = (
    "moving_average",
    "rsi_14",
    "bollinger_upper",
    "bollinger_lower",
    "atr",
    "obv",
)


def moving_average(
    period: int = MOVING_AVERAGE_PERIOD, window: WindowSpec | None = None
) -> Column:
    """Return the mean close over the current row and ``period`` preceding rows (``period + 1`` in total)."""
    return rolling_mean("close", window or date_window(), period + 1)


def rsi(period: int = RSI_PERIOD, window: WindowSpec | None = None) -> Column:
    """Return the relative strength index from simple means of gains and losses, or 100 if there are no losses."""
    frame = trailing_window(window or date_window(), period)
    gains = F.sum(greatest(close_change(), lit(0.0))).over(frame)
    losses = F.sum(greatest(-close_change(), lit(0.0))).over(frame)
    return coalesce(100 - 100 / (1 + try_divide(gains, losses)), lit(100.0))


def atr(period: int = ATR_PERIOD, window: WindowSpec | None = None) -> Column:
    """Return the average true range, using a simple mean."""
    return avg(true_range()).over(trailing_window(window or date_window(), period))


def obv(window: WindowSpec | None = None) -> Column:
    """Return on-balance volume: the running total of volume signed by price direction, starting at 0."""
    return F.sum(signed_volume()).over(cumulative_window(window or date_window()))


def with_bollinger_bands(
    bars: DataFrame, period: int = BOLLINGER_PERIOD, window: WindowSpec | None = None
) -> DataFrame:
    """Add ``bollinger_middle`` (the mean close) and the bands ``bollinger_offset`` above and below it.

    The offset is two sample standard deviations, so the bands are null until there are two closes.
    """
    frame = trailing_window(window or date_window(), period)
    rolling_stats = {
        "bollinger_middle": avg("close").over(frame),
        "bollinger_offset": BOLLINGER_DEVIATIONS * stddev_samp("close").over(frame),
    }
    middle, offset = map(col, rolling_stats)
    bands = {"bollinger_upper": middle + offset, "bollinger_lower": middle - offset}
    return bars.withColumns(rolling_stats).withColumns(bands)


def with_indicators(bars: DataFrame, window: WindowSpec | None = None) -> DataFrame:
    """Add all ``INDICATOR_COLUMNS``. Spark prunes any that are not selected downstream."""
    window = window or date_window()
    # Add these columns in one call so that they share a single pass over the rows.
    indicators = {
        "moving_average": moving_average(window=window),
        "rsi_14": rsi(window=window),
        "atr": atr(window=window),
        "obv": obv(window),
    }
    return (
        with_bollinger_bands(bars, window=window)
        .withColumns(indicators)
        .drop("bollinger_middle", "bollinger_offset")
    )


def compute_moving_averages(days: DataFrame, periods: Sequence[int]) -> DataFrame:
    """Return one row per symbol, date and period, with the moving average and the number of days it covers."""
    periods = sorted(set(periods))
    if not periods or periods[0] < 0:
        raise ValueError(f"periods must be given and not negative, got {periods}")
    window = date_window()
    wide_df = days.select(
        "symbol",
        "date",
        row_number().over(window).alias("position"),
        *[
            moving_average(period, window).alias(f"average_{period}")
            for period in periods
        ],
    )
    period_structs = [
        struct(
            lit(period).alias("period"),
            col(f"average_{period}").alias("moving_average"),
            least("position", lit(period + 1)).alias("day_count"),
        )
        for period in periods
    ]
    return wide_df.select("symbol", "date", inline(array(*period_structs)))


def compute_oscillators(
    days: DataFrame, period: int = 14, smoothing: int = 3
) -> DataFrame:
    """Compute the stochastic oscillator and money flow index, from 0 to 100 and null if there is no movement.

    ``stochastic_k`` is the close's position in the period's range and ``stochastic_d`` is its moving average.
    If a close lies outside the day's reported range, the range is widened to include it.
    ``money_flow`` is the traded value on up days as a percentage of that on up and down days in the period.
    """
    frame = trailing_window(date_window(), period)
    typical = col("typical_price")
    lowest = col("lowest")
    highest = col("highest")
    flow = col("flow")
    intermediate_columns = {
        "lowest": as_double(F.min(least("low", "close")).over(frame)),
        "highest": F.max(greatest("high", "close")).over(frame),
        "flow": signum(typical - lag(typical).over(date_window()))
        * typical
        * col("volume"),
    }
    inflow = F.sum(greatest(flow, lit(0.0))).over(frame)
    total_flow = F.sum(F.abs(flow)).over(frame)
    return (
        days.withColumn("typical_price", typical_price())
        .withColumns(intermediate_columns)
        .withColumn(
            "stochastic_k",
            when(highest > lowest, 100 * (col("close") - lowest) / (highest - lowest)),
        )
        .select(
            "symbol",
            "date",
            "stochastic_k",
            avg("stochastic_k")
            .over(trailing_window(date_window(), smoothing))
            .alias("stochastic_d"),
            (100 * try_divide(inflow, total_flow)).alias("money_flow"),
        )
    )
