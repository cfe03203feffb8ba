"""Aggregate bars into longer candles.

A *partial* is a candle aggregated from a subset of a period's bars, together with the sort keys of its
first and last bar. Partials for the same period can therefore be merged in any order, which is how
late-arriving data is merged into stored daily candles and how long candles are built from short ones.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    trunc,
    year,
)

from wickworks.functions.cells import parse_number
from wickworks.functions.clock import HOUR, MINUTE, explode_periods, interval_start
from wickworks.functions.prices import OHLCV, bar_changes, simple_return
from wickworks.operators.bars import (
    build_stock_file_lookup,
    parse_timestamped_lines,
    with_prev_close,
)
from wickworks.session import repartition_by_input_size

SUMMARY_COLUMNS = (
    "symbol",
    "date",
    *OHLCV,
    "prev_close",
    "absolute_change",
    "percentage_change",
)
PARTIAL_SCHEMA = (
    "first_bar struct<datetime: timestamp, row_id: bigint, open: float>, "
    "last_bar struct<datetime: timestamp, row_id: bigint, close: float>, "
    "high float, low float, volume double, bar_count bigint"
)

# Intraday candles are aligned to the regular session open, 03:45 UTC.
DEFAULT_SESSION_OPEN = 3 * HOUR + 45 * MINUTE

# Decimal literals: the number of possible row ids (including null, which sorts first) and the offset of row id 0.
_ROW_IDS = f"{2**64 + 1}BD"
_ID_ZERO = f"{2**63 + 1}BD"


def merge_partials(
    partials: DataFrame, keys: Sequence[Column | str], *extra_aggs: Column
) -> DataFrame:
    """Merge partials into one per key, computing any extra aggregates."""
    return partials.groupBy(*keys).agg(
        F.min("first_bar").alias("first_bar"),
        F.max("last_bar").alias("last_bar"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.sum("volume").alias("volume"),
        F.sum("bar_count").alias("bar_count"),
        *extra_aggs,
    )


def roll_up(bars: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Aggregate bars into one partial per key, ordering them by timestamp and then by ``row_id``.

    Both are packed into one numeric sort key, because aggregating a struct or string would make Spark sort
    all of a task's bars. Numeric values allow a hash aggregation, which keeps just one entry per key.
    """
    sort_key = expr(
        f"cast(unix_micros(datetime) as decimal(19)) * {_ROW_IDS} + coalesce(row_id + {_ID_ZERO}, 0)"
    )

    def unpack_bar(key_col: str, price_col: str) -> Column:
        encoded_id = f"pmod({key_col}, cast({_ROW_IDS} as decimal(38)))"
        timestamp = expr(
            f"timestamp_micros(({key_col} - {encoded_id}) div {_ROW_IDS}) as datetime"
        )
        return struct(
            timestamp,
            expr(f"try_cast({encoded_id} - {_ID_ZERO} as bigint) as row_id"),
            price_col,
        )

    aggregates = {
        "first_bar": F.min("position"),
        "last_bar": F.max("position"),
        "open": min_by("open", "position"),
        "close": max_by("close", "position"),
        "high": F.max("high"),
        "low": F.min("low"),
        "volume": F.sum("volume"),
        "bar_count": count("*"),
    }
    groups = bars.withColumn("position", sort_key).groupBy(*keys)
    partials = groups.agg(
        *[aggregate.alias(name) for name, aggregate in aggregates.items()]
    )
    boundary_bars = {
        "first_bar": unpack_bar("first_bar", "open"),
        "last_bar": unpack_bar("last_bar", "close"),
    }
    return partials.withColumns(boundary_bars).drop("open", "close")


def finalize_candles(partials: DataFrame) -> DataFrame:
    """Convert fully merged partials to candles, using the first bar's open and last bar's close even if null."""
    price_cols = {"open": col("first_bar.open"), "close": col("last_bar.close")}
    return partials.withColumns(price_cols).drop("first_bar", "last_bar")


def day_parts(lines: DataFrame, stocks: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate lines into one partial per known symbol, UTC date and ``extra_keys``, with the stock's industry.

    Lines are aggregated map-side before the join to the stock table, so raw minute lines are never
    shuffled, regardless of stock table size or file skew.
    """
    partials = roll_up(
        parse_timestamped_lines(lines), ["file_name", "date", *extra_keys]
    )
    return partials.join(build_stock_file_lookup(stocks, "industry"), "file_name").drop(
        "file_name"
    )


def summarize_days(partials: DataFrame) -> DataFrame:
    """Convert full-day partials to daily candles with the previous close and the intraday change."""
    return with_prev_close(finalize_candles(partials)).withColumns(bar_changes())


def daily_summary(lines: DataFrame, stocks: DataFrame) -> DataFrame:
    """Return the summary columns and ``industry`` for each known symbol and UTC date with at least one bar."""
    return summarize_days(day_parts(lines, stocks)).select(*SUMMARY_COLUMNS, "industry")


def build_candle_aggregates(order_col: str) -> list[Column]:
    """Build the OHLCV aggregates that combine shorter candles; ``order_col`` must be unique within each group."""
    return [
        min_by("open", order_col).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", order_col).alias("close"),
        F.sum("volume").alias("volume"),
    ]


def intraday_candles(bars: DataFrame, widths: Sequence[int] = (5, 15, 60)) -> DataFrame:
    """Candles of several widths in minutes, each a multiple of the narrowest, from one pass over the bars."""
    min_width = min(widths)
    if any(width % min_width for width in widths):
        raise ValueError(
            f"every width must be a multiple of the narrowest, got {list(widths)}"
        )

    def bucket_start(timestamp_col: str, minutes: Column | int) -> Column:
        return interval_start(timestamp_col, minutes * MINUTE, DEFAULT_SESSION_OPEN)

    # No candle crosses a span boundary, so one shuffle covers all widths. Repartition first: there can be nearly
    # as many base candles as bars, and a map-side aggregation would have to hold them all in memory.
    partitioned = repartition_by_input_size(
        bars.withColumn("span", bucket_start("datetime", math.lcm(*widths))),
        "symbol",
        "span",
    )
    base_candles = finalize_candles(
        roll_up(
            partitioned,
            [
                "symbol",
                "span",
                bucket_start("datetime", min_width).alias("narrow_start"),
            ],
        )
    )
    return (
        base_candles.withColumn("width_minutes", explode(lit(sorted(set(widths)))))
        .groupBy(
            "symbol",
            "span",
            "width_minutes",
            bucket_start("narrow_start", col("width_minutes")).alias("candle_start"),
        )
        .agg(
            *build_candle_aggregates("narrow_start"),
            F.sum("bar_count").alias("bar_count"),
        )
        .drop("span")
    )


def period_bars(
    daily_bars: DataFrame, grains: Sequence[str] = ("week", "month", "quarter", "year")
) -> DataFrame:
    """Resample daily bars to calendar periods, including incomplete periods."""
    # One shuffle by symbol covers both the aggregation for every grain and the previous-period lag.
    bars = (
        daily_bars.repartition("symbol")
        .select("*", explode_periods("date", grains))
        .groupBy("symbol", "grain", "period_start")
        .agg(
            *build_candle_aggregates("date"), count("*").cast("int").alias("day_count")
        )
    )
    prev_close = lag("close").over(
        Window.partitionBy("symbol", "grain").orderBy("period_start")
    )
    return bars.withColumns(
        {
            "prev_close": prev_close,
            "percentage_change": bar_changes()["percentage_change"],
        }
    )


def get_month_end_closes(daily_bars: DataFrame) -> DataFrame:
    """Return each symbol's last close per calendar month; ``month`` is the first day of the month."""
    month = trunc("date", "month").alias("month")
    return daily_bars.groupBy("symbol", month).agg(
        max_by("close", "date").alias("close")
    )


def close_months_ago(months: int) -> Column:
    """Return the close exactly ``months`` calendar months earlier, or null, in :func:`get_month_end_closes` output."""
    month_window = Window.partitionBy("symbol").orderBy(
        year("month") * 12 + F.month("month")
    )
    return F.max("close").over(month_window.rangeBetween(-months, -months))


def compute_monthly_returns(daily_bars: DataFrame) -> DataFrame:
    """Compute each symbol's ``month_return`` where both the month and the previous month have a close."""
    month_return = simple_return("close", close_months_ago(1)).alias("month_return")
    return (
        get_month_end_closes(daily_bars)
        .select("symbol", "month", month_return)
        .filter(col("month_return").isNotNull())
    )


def merge_daily_history(archive: DataFrame, summary: DataFrame) -> DataFrame:
    """Merge archive and minute-file daily bars, preferring the minute files when both have a symbol and date."""

    def with_origin(daily_bars: DataFrame, origin: str) -> DataFrame:
        daily_bars = daily_bars.withColumn("volume", col("volume").cast("double"))
        return daily_bars.select("symbol", "date", lit(origin).alias("origin"), *OHLCV)

    daily_bars = with_origin(archive, "archive").unionByName(
        with_origin(summary, "minute_files")
    )
    dedup_window = Window.partitionBy("symbol").orderBy("date", "origin")
    is_superseded = lead("date").over(dedup_window).eqNullSafe(col("date"))
    return with_prev_close(
        daily_bars.withColumn("superseded", is_superseded)
        .filter("not superseded")
        .drop("superseded")
    )
