"""Trend, signal, backtest and risk jobs over the end-of-day archive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wickworks.operators import (
    backtests,
    candles,
    corporate_actions,
    indicators,
    market,
    portfolios,
    risk,
    signals,
    smoothing,
)
from wickworks.operators.bars import daily_returns
from wickworks.operators.stock_list import build_history, get_snapshot_dates
from wickworks.plans.inputs import MarketData
from wickworks.session import materialize
from wickworks.sinks.parquet import overwrite_table

DEFAULT_PERIODS = (5, 10, 20, 50, 100, 200)


def period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars to weekly, monthly, quarterly and yearly bars with price changes."""
    return candles.period_bars(MarketData(spark, data_dir).archive_days)


def adjusted_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write split- and dividend-adjusted price history, so that returns have no artificial jumps."""
    source = MarketData(spark, data_dir)
    adjusted = corporate_actions.adjusted_prices(
        source.archive_days, source.table("corporate_actions")
    )
    return overwrite_table(adjusted, output_dir, "adjusted_prices")


def symbol_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each symbol change to the company's current symbol, so that earlier history can be joined to it."""
    return corporate_actions.resolve_symbol_lineage(
        MarketData(spark, data_dir).table("corporate_actions")
    )


def company_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the archive keyed by current symbol, so that indicators are continuous across symbol changes."""
    source = MarketData(spark, data_dir)
    history = corporate_actions.build_company_history(
        source.archive_days, source.table("corporate_actions")
    )
    return overwrite_table(history, output_dir, "company_history")


def action_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market-relative returns for the five days before and after each type of corporate action."""
    source = MarketData(spark, data_dir)
    return corporate_actions.run_event_study(
        source.archive_days, source.table("corporate_actions")
    )


def moving_average_periods(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    periods: Sequence[int] = DEFAULT_PERIODS,
) -> DataFrame:
    """Compute and write moving averages for the given periods."""
    averages = indicators.compute_moving_averages(
        MarketData(spark, data_dir).archive_days, periods
    )
    return overwrite_table(averages, output_dir, "moving_averages")


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12- and 26-day EMAs of the close, plus the MACD line, signal line and histogram."""
    return smoothing.macd(MarketData(spark, data_dir).archive_days)


def smoothed_rsi_atr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RSI and ATR with the smoothing used by charting tools."""
    return smoothing.compute_smoothed_rsi_atr(MarketData(spark, data_dir).archive_days)


def stochastic_money_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stochastic oscillator and money flow index, used to cross-check RSI signals."""
    return indicators.compute_oscillators(MarketData(spark, data_dir).archive_days)


def moving_average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find golden and death crosses of the 50- and 200-period moving averages."""
    return signals.find_moving_average_crossovers(
        MarketData(spark, data_dir).archive_days
    )


def rsi_extreme_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each stock's overbought and oversold episodes, with their duration and magnitude."""
    return signals.find_rsi_extreme_episodes(MarketData(spark, data_dir).archive_days)


def bollinger_squeezes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when Bollinger bandwidth is at a 60-day low, and the subsequent breakout."""
    return signals.find_bollinger_squeezes(MarketData(spark, data_dir).archive_days)


def obv_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new 20-day highs and lows that on-balance volume does not confirm."""
    return signals.find_obv_divergences(MarketData(spark, data_dir).archive_days)


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days with over three times the baseline volume, flagging those explained by a corporate action."""
    source = MarketData(spark, data_dir)
    return signals.detect_volume_spikes(
        source.archive_days, source.table("corporate_actions")
    )


def signal_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize 1-, 5- and 20-day forward returns per indicator signal, with all days as the baseline."""
    return signals.summarize_signal_forward_returns(
        MarketData(spark, data_dir).archive_days
    )


def crossover_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a moving-average crossover strategy on each stock for nine pairs of periods."""
    return backtests.crossover_backtest(MarketData(spark, data_dir).archive_days)


def atr_trailing_stop_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backtested trades of a strategy that buys 20-day highs and exits on a 3-ATR trailing stop."""
    return backtests.backtest_trailing_stop(MarketData(spark, data_dir).archive_days)


def portfolio_backtest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest holding all stocks above their moving average; write monthly rebalances, return equity net of costs."""
    equity, weights = portfolios.backtest_trend_portfolio(
        MarketData(spark, data_dir).adjusted_closes
    )
    overwrite_table(weights, output_dir, "rebalancings")
    return equity


def portfolio_risk_simulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate 10- and 20-session tail losses per sector, resampling whole days to preserve cross-stock correlation."""
    source = MarketData(spark, data_dir)
    return portfolios.simulate_tail_losses(source.adjusted_closes, source.stocks)


def yearly_highs_lows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's rolling 52-week high and low, flagging the days that set new ones."""
    return risk.yearly_highs_lows(MarketData(spark, data_dir).archive_days)


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's maximum drawdown, its recovery, and the longest drawdown duration."""
    return risk.max_drawdown(MarketData(spark, data_dir).archive_days)


def rolling_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's rolling 60-day beta, alpha and correlation against the equal-weighted market."""
    return risk.compute_rolling_beta(
        daily_returns(MarketData(spark, data_dir).archive_days)
    )


def value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's historical 95% value at risk (VaR), expected shortfall and VaR breaches."""
    return risk.value_at_risk(daily_returns(MarketData(spark, data_dir).archive_days))


def liquidity_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's monthly turnover, price impact and implied spread, to estimate transaction costs."""
    source = MarketData(spark, data_dir)
    daily_bars = corporate_actions.with_adjustment_factors(
        source.archive_days, source.table("corporate_actions")
    )
    return risk.compute_liquidity_measures(daily_bars)


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily market breadth: advancers and decliners, their volumes, and the advance-decline line."""
    return market.compute_market_breadth(MarketData(spark, data_dir).archive_days)


def turnover_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume and traded value over every combination of sector, series and month, for dashboards."""
    source = MarketData(spark, data_dir)
    return market.build_turnover_cube(source.archive_days, source.stocks)


def momentum_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure momentum using the monthly returns of quintiles ranked by prior six-month return."""
    return market.compute_momentum_quintiles(MarketData(spark, data_dir).archive_days)


def survivorship_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the monthly return bias from backtesting on the current stock list instead of the point-in-time list.

    Returns are adjusted for splits and dividends. A company that only changed its symbol counts as a survivor.
    """
    source = MarketData(spark, data_dir)
    stock_list = source.table("stock_list")
    actions = source.table("corporate_actions")
    lineage = materialize(corporate_actions.resolve_symbol_lineage(actions))
    listing_history = corporate_actions.map_to_current_symbols(
        build_history(stock_list, get_snapshot_dates(stock_list)), lineage, "valid_from"
    )
    return market.measure_survivorship_bias(
        corporate_actions.get_adjusted_company_closes(
            source.archive_days, actions, lineage
        ),
        listing_history,
    )
