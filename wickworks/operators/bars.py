"""Build bars from the three raw inputs: minute file lines, the live feed and the end-of-day archive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, broadcast, col, explode, lag, max_by

from wickworks.functions.cells import symbol_to_filename, parse_instant, parse_number
from wickworks.functions.clock import utc_date
from wickworks.functions.prices import (
    OHLCV,
    has_valid_prices,
    simple_return,
    traded_volume,
)
from wickworks.functions.windows import date_window


def parse_minute_lines(
    lines: DataFrame, numeric_cols: Sequence[str] = OHLCV
) -> DataFrame:
    """Parse each line's ``datetime``, UTC ``date`` and ``numeric_cols``; unparseable values become null."""
    # Predicate pushdown would duplicate the parsing in any later timestamp filter. Spark cannot push a filter
    # through a generator, so the single-element explode ensures each timestamp is parsed exactly once.
    parsed = lines.withColumn("datetime", explode(array(parse_instant("date"))))
    return parsed.withColumns(
        {
            "date": utc_date("datetime"),
            **{name: parse_number(name) for name in numeric_cols},
        }
    )


def parse_timestamped_lines(
    lines: DataFrame, numeric_cols: Sequence[str] = OHLCV
) -> DataFrame:
    """Parse the lines and keep those with a valid timestamp, regardless of source file."""
    return parse_minute_lines(lines, numeric_cols).filter(col("datetime").isNotNull())


def build_stock_file_lookup(stocks: DataFrame, *attributes: str) -> DataFrame:
    """Build a lookup from each stock's minute-bar ``file_name`` to its symbol and the given attributes."""
    return stocks.select(
        symbol_to_filename("symbol").alias("file_name"), "symbol", *attributes
    )


def filter_known_symbols(df: DataFrame, stocks: DataFrame) -> DataFrame:
    """Keep the rows whose symbol is in the stock table.

    The stock table grows with the market, so joins to it have no broadcast hint. Spark broadcasts it while it
    is under the size threshold, and otherwise uses a shuffle join and splits skewed partitions.
    """
    return df.join(stocks, "symbol", "left_semi").select(*df.columns)


def with_industry(df: DataFrame, stocks: DataFrame) -> DataFrame:
    """Add ``industry`` from the stock table, dropping rows with unknown symbols."""
    return df.join(stocks.select("symbol", "industry"), "symbol")


def minute_bars(lines: DataFrame, stocks: DataFrame, *attributes: str) -> DataFrame:
    """Return one bar per line with a valid timestamp in a known symbol's file, keeping duplicates."""
    bars = parse_timestamped_lines(lines).join(
        build_stock_file_lookup(stocks, *attributes), "file_name"
    )
    return bars.select("row_id", "symbol", "datetime", "date", *OHLCV, *attributes)


def get_latest_versions(
    df: DataFrame, keys: Sequence[str], version_col: str, *extra_aggs: Column
) -> DataFrame:
    """Return the row with the highest ``version_col`` per key; rows that tie must be exact duplicates.

    Uses an aggregation rather than a window, so each key is deduplicated map-side before the shuffle.
    """
    values = [
        max_by(name, version_col).alias(name)
        for name in df.columns
        if name not in (*keys, version_col)
    ]
    return df.groupBy(*keys).agg(
        F.max(version_col).alias(version_col), *values, *extra_aggs
    )


def filter_valid_bars(bars: DataFrame) -> DataFrame:
    """Keep bars with finite, positive OHLC prices, and replace missing or negative volume with 0."""
    return bars.filter(has_valid_prices()).withColumn("volume", traded_volume())


def archive_days(daily_bars: DataFrame) -> DataFrame:
    """Deduplicate the archive to the latest record per symbol and date, then drop bars with invalid prices."""
    return filter_valid_bars(
        get_latest_versions(daily_bars, ["symbol", "date"], "row_id")
    ).drop("row_id")


def feed_bars(messages: DataFrame, *attributes: str) -> DataFrame:
    """Deduplicate the feed to the latest message per symbol and timestamp, then drop bars with invalid prices.

    Pass the symbol's string columns as ``attributes``: grouping by them allows a hash aggregation, whereas
    aggregating them does not.
    """
    latest = filter_valid_bars(
        get_latest_versions(messages, ["symbol", "datetime", *attributes], "msg_id")
    )
    return latest.withColumn("date", utc_date("datetime"))


def filter_session_bars(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Keep bars that start within their date's trading session, adding ``opens_at`` and ``closes_at``."""
    in_session = (col("datetime") >= col("opens_at")) & (
        col("datetime") < col("closes_at")
    )
    # Safe to broadcast: the calendar has one row per date, regardless of the number of symbols.
    return bars.join(broadcast(calendar), "date").filter(in_session)


def with_prev_close(daily_bars: DataFrame) -> DataFrame:
    """Add the close of the symbol's previous bar as ``prev_close``, regardless of date gaps."""
    return daily_bars.withColumn("prev_close", lag("close").over(date_window()))


def daily_returns(daily_bars: DataFrame) -> DataFrame:
    """Return ``symbol``, ``date`` and the close-to-close ``daily_return``, excluding each symbol's first day."""
    daily_return = simple_return("close", lag("close").over(date_window()))
    return daily_bars.select(
        "symbol", "date", daily_return.alias("daily_return")
    ).filter(col("daily_return").isNotNull())


def with_market_return(returns: DataFrame) -> DataFrame:
    """Add ``market_return``, the equal-weighted mean of all symbols' returns on each date."""
    market = returns.groupBy("date").agg(avg("daily_return").alias("market_return"))
    # Safe to broadcast: the market series has one row per date.
    return returns.join(broadcast(market), "date")
