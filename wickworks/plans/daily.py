"""Jobs that aggregate minute bars into a daily summary and compute indicators on it."""

from pyspark.sql import DataFrame, SparkSession

from wickworks.functions import prices
from wickworks.operators import candles, market
from wickworks.operators.bars import filter_known_symbols
from wickworks.operators.indicators import INDICATOR_COLUMNS, with_indicators
from wickworks.plans.inputs import MarketData
from wickworks.plans.warehouse import Warehouse
from wickworks.sinks.parquet import overwrite_table


def _replace_result(
    name: str, spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    warehouse = Warehouse(spark, output_dir)
    warehouse.replace_result(name, MarketData(spark, data_dir).daily_summary)
    return warehouse.results[name].read()


def daily_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each stock's daily OHLCV bars, with the previous close and daily change."""
    return _replace_result("daily_summary", spark, data_dir, output_dir)


def moving_average_50(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each stock's simple moving average of the close over the current and 50 preceding days."""
    return _replace_result("moving_average_50", spark, data_dir, output_dir)


def rsi_14(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each stock's 14-day relative strength index (RSI)."""
    return _replace_result("rsi_14", spark, data_dir, output_dir)


def bollinger_20(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each stock's Bollinger Bands: two standard deviations around the 20-day mean close."""
    return _replace_result("bollinger_20", spark, data_dir, output_dir)


def atr_14(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each stock's 14-day average true range (ATR)."""
    return _replace_result("atr_14", spark, data_dir, output_dir)


def obv(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write each stock's on-balance volume (OBV), which adds volume on up days and subtracts it on down days."""
    return _replace_result("obv", spark, data_dir, output_dir)


def all_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily summary with true range and all five indicators in one query plan, without writing tables."""
    indicators_df = with_indicators(MarketData(spark, data_dir).daily_summary)
    return indicators_df.select(
        *candles.SUMMARY_COLUMNS,
        prices.true_range().alias("true_range"),
        *INDICATOR_COLUMNS
    )


def backfill_indicators(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write indicators over the end-of-day archive and the daily summary, using the archive to warm up the windows."""
    source = MarketData(spark, data_dir)
    history_df = candles.merge_daily_history(
        filter_known_symbols(source.archive_days, source.stocks), source.daily_summary
    )
    columns = (
        "symbol",
        "date",
        "origin",
        "close",
        "volume",
        "prev_close",
        *INDICATOR_COLUMNS,
    )
    return overwrite_table(
        with_indicators(history_df).select(*columns), output_dir, "indicator_history"
    )


def latest_indicator_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a screener with each stock's latest close, indicators, RSI zone and RSI rank within its industry."""
    source = MarketData(spark, data_dir)
    return market.build_indicator_screen(source.daily_summary, source.stocks)


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten gainers and losers, with company and industry."""
    source = MarketData(spark, data_dir)
    return market.top_movers(source.daily_summary, source.stocks)
