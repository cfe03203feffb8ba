"""Intraday metrics.

Bars can be a fraction of a second apart, so session length does not bound a liquid symbol's row count. Windows
here therefore run either over bars aggregated to intervals of a minute or more, or over a chunked series.
"""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    dense_rank,
    explode,
    floor,
    greatest,
    lag,
    lead,
    lit,
    log,
    max_by,
    min_by,
    row_number,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from wickworks.functions.clock import (
    MINUTE,
    interval_start,
    seconds_between,
    add_seconds,
)
from wickworks.functions.prices import (
    as_double,
    signed_volume,
    simple_return,
    turnover,
    typical_price,
)
from wickworks.functions.windows import cumulative_window
from wickworks.operators.indicators import INDICATOR_COLUMNS, LOOKBACK, with_indicators
from wickworks.operators.joins import broadcast_if_small
from wickworks.operators.ordered import (
    ChunkedSeries,
    running_max,
    running_min,
    running_sum,
)
from wickworks.session import materialize

SYMBOL_DAY_KEY = ["symbol", "date"]


def _session_slot_index(slot_minutes: int) -> Column:
    """Return the zero-based index of the bar's ``slot_minutes`` slot, counted from the session open."""
    return floor(
        seconds_between("opens_at", "datetime") / (slot_minutes * MINUTE)
    ).cast("int")


def intraday_indicators(bars: DataFrame, pieces: int | None = None) -> DataFrame:
    """Compute the five indicators per bar, with no daily reset. ``bars`` must be unique by symbol and timestamp."""

    def with_trailing_indicators(df: DataFrame, window: WindowSpec) -> DataFrame:
        return with_indicators(
            df.withColumn("prev_close", lag("close").over(window)), window
        ).drop("obv")

    input_df = bars.select("symbol", "datetime", "high", "low", "close", "volume")
    series = ChunkedSeries(input_df, ["symbol"], ["datetime"], pieces)
    indicators = series.sliding(
        with_trailing_indicators, before=LOOKBACK, obv=running_sum(signed_volume())
    )
    return indicators.select(
        "symbol", "datetime", "close", "prev_close", *INDICATOR_COLUMNS
    )


def compute_session_vwap(bars: DataFrame, pieces: int | None = None) -> DataFrame:
    """Compute the day's running volume, VWAP (from typical prices), high and low at each bar."""
    traded_value = (typical_price() * col("volume")).alias("value")
    input_df = bars.select(
        *SYMBOL_DAY_KEY, "datetime", "high", "low", "volume", traded_value
    )
    cumulative_df = ChunkedSeries(
        input_df, SYMBOL_DAY_KEY, ["datetime"], pieces
    ).running(
        cumulative_volume=running_sum("volume"),
        cumulative_value=running_sum("value"),
        day_high=running_max("high"),
        day_low=running_min("low"),
    )
    vwap = try_divide("cumulative_value", "cumulative_volume").alias("vwap")
    return cumulative_df.select(
        "symbol", "datetime", "cumulative_volume", vwap, "day_high", "day_low"
    )


def forward_fill_minute_grid(session_bars: DataFrame) -> DataFrame:
    """Return one row per minute of each session in which a symbol traded, forward-filling the last price."""
    minute_bars = session_bars.groupBy(
        *SYMBOL_DAY_KEY,
        "opens_at",
        "closes_at",
        _session_slot_index(1).alias("traded_minute"),
    ).agg(
        count("*").alias("bar_count"),
        F.sum("volume").alias("volume"),
        max_by("close", "datetime").alias("close"),
        F.max("datetime").alias("price_time"),
    )
    # Explode each traded minute to cover the gap after it; the first also covers the gap since the open.
    minute_window = Window.partitionBy(*SYMBOL_DAY_KEY).orderBy("traded_minute")
    session_minutes = ceil(seconds_between("opens_at", "closes_at") / MINUTE)
    fill_bounds = {
        "first": when(row_number().over(minute_window) == 1, 0)
        .otherwise(col("traded_minute"))
        .cast("long"),
        "last": coalesce(lead("traded_minute").over(minute_window), session_minutes)
        - 1,
    }
    minute = col("minute")
    has_bars = minute == col("traded_minute")
    has_price = minute >= col("traded_minute")
    return (
        minute_bars.withColumns(fill_bounds)
        .withColumn("minute", explode(sequence("first", "last")))
        .select(
            *SYMBOL_DAY_KEY,
            add_seconds("opens_at", minute * MINUTE).alias("minute_start"),
            *[
                when(has_bars, col(name)).otherwise(0).alias(name)
                for name in ("bar_count", "volume")
            ],
            *[
                when(has_price, col(name)).alias(name)
                for name in ("close", "price_time")
            ],
        )
    )


def compute_realized_volatility(
    bars: DataFrame, interval_minutes: int = 5
) -> DataFrame:
    """Compute realized and jump-robust bipower volatility per symbol and date, from interval log returns."""
    interval_window = Window.partitionBy(*SYMBOL_DAY_KEY).orderBy("interval")
    abs_return = col("move")
    return (
        bars.groupBy(
            *SYMBOL_DAY_KEY,
            interval_start("datetime", interval_minutes * MINUTE).alias("interval"),
        )
        .agg(as_double(max_by("close", "datetime")).alias("price"))
        .withColumn(
            "move", F.abs(log(col("price") / lag("price").over(interval_window)))
        )
        .withColumn("previous_move", lag(abs_return).over(interval_window))
        .groupBy(*SYMBOL_DAY_KEY)
        .agg(
            count(abs_return).cast("int").alias("return_count"),
            sqrt(F.sum(abs_return * abs_return)).alias("realized_volatility"),
            sqrt(math.pi / 2 * F.sum(abs_return * col("previous_move"))).alias(
                "bipower_volatility"
            ),
            F.max(abs_return).alias("largest_move"),
        )
        .filter(col("return_count") >= 2)
    )


def compute_volume_profile(
    session_bars: DataFrame, slot_minutes: int = 15
) -> DataFrame:
    """Compute each symbol's mean share of session volume per time slot."""
    slots = (
        session_bars.groupBy(
            *SYMBOL_DAY_KEY, _session_slot_index(slot_minutes).alias("slot")
        )
        .agg(F.sum(greatest("volume", lit(0.0))).alias("volume"))
        .filter(col("volume") > 0)
        .repartition("symbol")
        .withColumn(
            "share",
            col("volume") / F.sum("volume").over(Window.partitionBy(*SYMBOL_DAY_KEY)),
        )
        .withColumn(
            "session", dense_rank().over(Window.partitionBy("symbol").orderBy("date"))
        )
        .groupBy("symbol", "slot")
        .agg(
            F.sum("volume").alias("volume"),
            count("*").cast("int").alias("session_count"),
            F.sum("share").alias("shares"),
            F.max("session").alias("last_session"),
        )
    )
    mean_share = col("shares") / F.max("last_session").over(
        Window.partitionBy("symbol")
    )
    return slots.select(
        "symbol", "slot", "volume", "session_count", mean_share.alias("mean_share")
    )


def opening_range_breakouts(
    session_bars: DataFrame, opening_minutes: int = 30
) -> DataFrame:
    """Find each session's opening range, the first later close outside it, and the breakout-to-close return."""
    opening_flag = (_session_slot_index(opening_minutes) == 0).alias("opening")
    bars = materialize(
        session_bars.select(
            *SYMBOL_DAY_KEY, opening_flag, "datetime", "high", "low", "close"
        )
    )
    is_opening = col("opening")
    close = col("close")
    sessions = materialize(
        bars.groupBy(*SYMBOL_DAY_KEY)
        .agg(
            F.max(when(is_opening, col("high"))).alias("range_high"),
            F.min(when(is_opening, col("low"))).alias("range_low"),
            max_by(close, "datetime").alias("last_close"),
        )
        .filter(col("range_high").isNotNull())
    )
    above_range = close > col("range_high")
    below_range = close < col("range_low")
    breakouts = (
        bars.join(broadcast_if_small(sessions), SYMBOL_DAY_KEY)
        .filter(~is_opening & (above_range | below_range))
        .groupBy(*SYMBOL_DAY_KEY)
        .agg(
            F.min("datetime").alias("breakout_time"),
            min_by(close, "datetime").alias("close"),
        )
    )
    return sessions.join(breakouts, SYMBOL_DAY_KEY, "left").select(
        *SYMBOL_DAY_KEY,
        "range_high",
        "range_low",
        "breakout_time",
        when(above_range, "up").when(below_range, "down").alias("direction"),
        simple_return("last_close", "close").alias("return_to_close"),
    )


def volume_at_price(
    bars: DataFrame, level_width: float = 0.002, tail_fraction: float = 0.15
) -> DataFrame:
    """Compute the VWAP of the highest-volume price level and the value area, per symbol and date.

    Closes are bucketed into levels about ``level_width`` wide, as a fraction of the price. The value area
    is the range left after trimming whole levels from each end, up to ``tail_fraction`` of the volume per side.
    """
    levels = (
        bars.filter((col("close") > 0) & (col("volume") > 0))
        .groupBy(*SYMBOL_DAY_KEY, floor(log("close") / level_width).alias("level"))
        .agg(
            F.sum("volume").alias("volume"),
            F.sum(turnover()).alias("turnover"),
            F.min("close").alias("lowest"),
            F.max("close").alias("highest"),
        )
    )
    day_window = Window.partitionBy(*SYMBOL_DAY_KEY)
    volume = col("volume")
    cumulative_share = F.sum(volume).over(
        cumulative_window(day_window.orderBy("level"))
    ) / F.sum(volume).over(day_window)
    return (
        levels.withColumn("share_up_to", cumulative_share)
        .groupBy(*SYMBOL_DAY_KEY)
        .agg(
            F.sum(volume).alias("volume"),
            max_by(col("turnover") / volume, struct(volume, "level")).alias(
                "busiest_price"
            ),
            F.min(when(col("share_up_to") > tail_fraction, col("lowest"))).alias(
                "value_low"
            ),
            F.min(when(col("share_up_to") >= 1 - tail_fraction, col("highest"))).alias(
                "value_high"
            ),
        )
    )
