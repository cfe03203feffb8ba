"""Jobs that fit models to the end-of-day archive."""

from pyspark.sql import DataFrame, SparkSession

from wickworks.models import clusters, factors, forecasts, garch, industries, regimes
from wickworks.plans.inputs import MarketData
from wickworks.session import resolve_output_dir
from wickworks.sinks.parquet import overwrite_table


def next_day_direction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a classifier that predicts whether the next close is higher, and score the last 90 days."""
    model_path = f"{resolve_output_dir(spark, output_dir)}/direction_model"
    return forecasts.next_day_direction(
        MarketData(spark, data_dir).archive_days, model_path
    )


def range_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a model that forecasts the next true range for position sizing, and score the last 90 days."""
    model_path = f"{resolve_output_dir(spark, output_dir)}/range_model"
    return forecasts.range_forecast(
        MarketData(spark, data_dir).archive_days, model_path
    )


def garch_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH(1,1) model per stock and forecast next-day volatility."""
    return garch.garch_volatility(MarketData(spark, data_dir).archive_days)


def stock_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign stocks to four clusters by volatility, daily range and liquidity, and write the centroids."""
    assignments, centroids = clusters.cluster_stocks(
        clusters.compute_stock_features(MarketData(spark, data_dir).archive_days)
    )
    overwrite_table(centroids.coalesce(1), output_dir, "cluster_centres")
    return assignments


def return_factors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the top three factors explaining daily returns, and write each stock's factor loadings."""
    daily_factors, loadings = factors.compute_return_factors(
        MarketData(spark, data_dir).archive_days
    )
    overwrite_table(loadings, output_dir, "factor_loadings")
    return daily_factors


def infer_missing_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each symbol's sector from its returns, to fill missing stock table values and cross-check existing ones."""
    market = MarketData(spark, data_dir)
    return industries.infer_industries(market.archive_days, market.stocks)


def market_regimes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a model of low- and high-volatility regimes, and label each stock-day with its regime."""
    series = regimes.build_feature_series(MarketData(spark, data_dir).archive_days)
    model = regimes.fit_regimes(series)
    overwrite_table(model.to_frame(spark).coalesce(1), output_dir, "regime_model")
    return regimes.label_regimes(series, model)
