"""Sector averages, weights, indices and allocations."""

from pyspark.sql import DataFrame, SparkSession

from wickworks.models.risk_parity import compute_yearly_risk_parity
from wickworks.operators import sectors
from wickworks.operators.bars import daily_returns, with_industry
from wickworks.operators.corporate_actions import adjusted_prices
from wickworks.plans.inputs import MarketData
from wickworks.session import materialize
from wickworks.sinks.parquet import overwrite_table


def _load_market_caps(market: MarketData) -> DataFrame:
    closes = market.daily_summary.select("symbol", "date", "industry", "close")
    return sectors.with_market_cap(closes, market.table("share_counts"))


def _load_stock_returns(market: MarketData) -> DataFrame:
    return with_industry(daily_returns(market.archive_days), market.stocks)


def sector_daily_change(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each sector's equal-weighted daily absolute and percentage change."""
    return overwrite_table(
        sectors.compute_sector_daily_change(MarketData(spark, data_dir).daily_summary),
        output_dir,
        "sector_summary",
    )


def sector_moving_average_50(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the moving average of each sector's mean close over the current date and the 50 preceding dates."""
    averages = sectors.compute_sector_moving_average(
        MarketData(spark, data_dir).daily_summary
    )
    return overwrite_table(averages, output_dir, "sector_moving_average_50")


def sector_weight_turnover(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each stock's daily weight in its sector by traded value."""
    return overwrite_table(
        sectors.compute_turnover_weights(MarketData(spark, data_dir).daily_summary),
        output_dir,
        "sector_weights",
    )


def sector_market_cap(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each sector's daily market cap, and return each stock's market cap and weight in its sector."""
    market_caps = materialize(_load_market_caps(MarketData(spark, data_dir)))
    return sectors.compute_market_cap_weights(
        market_caps,
        overwrite_table(
            sectors.aggregate_sector_caps(market_caps), output_dir, "sector_market_cap"
        ),
    )


def capped_sector_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily market-cap index weights, capping each stock at twice the equal weight."""
    return sectors.compute_capped_weights(
        _load_market_caps(MarketData(spark, data_dir))
    )


def sector_cap_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cap-weighted index per sector with a base value of 1000, adjusted for splits and dividends."""
    market = MarketData(spark, data_dir)
    adjusted = adjusted_prices(market.archive_days, market.table("corporate_actions"))
    return sectors.build_cap_weighted_index(
        adjusted, market.table("share_counts"), market.stocks
    )


def sector_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sectors by monthly return and include the previous month's rank."""
    market = MarketData(spark, data_dir)
    return sectors.compute_sector_rotation(market.archive_days, market.stocks)


def sector_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of daily sector returns for each quarter."""
    return sectors.compute_sector_correlations(
        _load_stock_returns(MarketData(spark, data_dir))
    )


def sector_risk_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly risk parity weights, giving each sector an equal risk contribution."""
    return compute_yearly_risk_parity(
        sectors.sector_returns(_load_stock_returns(MarketData(spark, data_dir)))
    )
