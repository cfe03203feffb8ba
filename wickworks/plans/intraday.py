"""Intraday analytics jobs over the minute files and the recorded live feed."""

from pyspark.sql import DataFrame, SparkSession

from wickworks.operators import candles, intraday, sketches
from wickworks.operators.bars import minute_bars, filter_session_bars
from wickworks.operators.quality import deduplicate_bars
from wickworks.plans.inputs import MarketData
from wickworks.sinks.parquet import overwrite_table


def _load_sector_bars(market: MarketData) -> DataFrame:
    return minute_bars(market.minute_lines, market.stocks, "industry")


def intraday_candles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resample minute bars to 5-, 15- and 60-minute candles and write the result."""
    return overwrite_table(
        candles.intraday_candles(MarketData(spark, data_dir).minute_bars),
        output_dir,
        "intraday_candles",
    )


def intraday_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all five indicators per bar over each stock's full, deduplicated minute history."""
    return intraday.intraday_indicators(
        deduplicate_bars(MarketData(spark, data_dir).minute_bars)
    )


def intraday_volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's typical session volume distribution in 15-minute buckets, for scheduling large orders."""
    market = MarketData(spark, data_dir)
    return intraday.compute_volume_profile(
        filter_session_bars(market.minute_bars, market.calendar)
    )


def volume_at_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's daily point of control (highest-volume price) and value area (70% of volume)."""
    return intraday.volume_at_price(MarketData(spark, data_dir).minute_bars)


def bar_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of per-bar returns by sector and month, for setting alert thresholds."""
    return sketches.estimate_return_quantiles(
        _load_sector_bars(MarketData(spark, data_dir))
    )


def bar_coverage_estimates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily sketches and use them to estimate distinct stocks and stock-minutes per sector and period."""
    daily_sketches = sketches.coverage_sketches(
        _load_sector_bars(MarketData(spark, data_dir))
    )
    return sketches.estimate_coverage(
        overwrite_table(daily_sketches, output_dir, "coverage_sketches")
    )


def session_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running VWAP, high and low per stock and day from the feed."""
    return intraday.compute_session_vwap(MarketData(spark, data_dir).feed_bars)


def minute_grid_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the feed to a one-minute grid per session, forward-filling the price for minutes with no bar."""
    market = MarketData(spark, data_dir)
    return intraday.forward_fill_minute_grid(
        filter_session_bars(market.feed_bars, market.calendar)
    )


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's daily realized volatility and a jump-robust estimate from five-minute feed returns."""
    return intraday.compute_realized_volatility(MarketData(spark, data_dir).feed_bars)


def opening_range_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 30-minute opening range, first breakout and subsequent move per stock and session."""
    market = MarketData(spark, data_dir)
    return intraday.opening_range_breakouts(
        filter_session_bars(market.feed_bars, market.calendar)
    )
