"""Correlation, similarity and pairs trading jobs over the end-of-day archive."""

from pyspark.sql import DataFrame, SparkSession

from wickworks.operators import analogues, correlations, pairs_trading, similarity
from wickworks.operators.bars import with_industry
from wickworks.operators.corporate_actions import adjusted_prices
from wickworks.plans.inputs import MarketData
from wickworks.session import materialize


def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each stock's top five sector peers by return correlation."""
    market = MarketData(spark, data_dir)
    return correlations.correlated_peers(market.archive_days, market.stocks)


def correlation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of highly correlated stocks within each sector."""
    market = MarketData(spark, data_dir)
    return correlations.correlation_groups(market.archive_days, market.stocks)


def correlation_spanning_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the maximum spanning tree of each sector's correlation graph, to show market structure."""
    market = MarketData(spark, data_dir)
    return correlations.build_correlation_spanning_tree(
        market.archive_days, market.stocks
    )


def similar_stock_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of stocks with highly similar price movements across the whole market."""
    return similarity.find_similar_pairs(MarketData(spark, data_dir).archive_days)


def chart_analogues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five historical windows, from any stock, most similar to each stock's last 20 days, with outcomes."""
    return analogues.find_chart_analogues(MarketData(spark, data_dir).adjusted_closes)


def pairs_trading_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest cointegrated pairs per sector, selected on two quarters of adjusted prices and traded in the next."""
    market = MarketData(spark, data_dir)
    adjusted = adjusted_prices(market.archive_days, market.table("corporate_actions"))
    prices = materialize(
        with_industry(
            adjusted.selectExpr("symbol", "date", "adjusted_close as price"),
            market.stocks,
        )
    )
    return pairs_trading.backtest_pairs(
        prices, pairs_trading.find_cointegrated_pairs(prices)
    )
