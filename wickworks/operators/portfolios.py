"""Portfolio analytics: backtesting with transaction costs and bootstrap simulation of tail losses."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    dense_rank,
    explode,
    expr,
    greatest,
    inline,
    lead,
    lit,
    pmod,
    product,
    row_number,
    size,
    trunc,
    unix_date,
    when,
    xxhash64,
    zeroifnull,
)

from wickworks.functions.prices import exceeds
from wickworks.functions.windows import date_window, preceding_window, cumulative_window
from wickworks.operators.bars import daily_returns, with_industry
from wickworks.operators.correlations import MIN_DATES
from wickworks.operators.indicators import MOVING_AVERAGE_PERIOD, moving_average
from wickworks.operators.joins import with_group_aggregates
from wickworks.operators.signals import with_prior_day_count
from wickworks.operators.tiles import as_matrix, collect_series
from wickworks.session import materialize

SCENARIOS_PER_BATCH = 2048


def backtest_trend_portfolio(
    closes: DataFrame, period: int = MOVING_AVERAGE_PERIOD, cost_rate: float = 0.001
) -> tuple[DataFrame, DataFrame]:
    """Backtest an equal-weighted portfolio of stocks above their moving average, rebalanced at month end.

    Returns the daily equity curve and each symbol's old and new weights at every rebalance. Missing prices are
    forward-filled, and the portfolio holds cash if no stock qualifies. A month's growth depends only on the
    previous rebalance's selection, so months are computed in parallel and then compounded.
    """
    is_above_average = (col("earlier_days") >= period) & exceeds(
        "close", moving_average(period)
    )
    closes = materialize(
        with_prior_day_count(closes).withColumn("above", is_above_average)
    )
    # The calendar and all other inputs to broadcasts and unpartitioned windows have at most one row per date.
    window = Window.orderBy("date")
    month = trunc("date", "month")
    calendar = materialize(
        closes.select("date")
        .distinct()
        .withColumns(
            {
                "day": row_number().over(window),
                "month": dense_rank().over(Window.orderBy(month)),
            }
        )
        .withColumn("last_day", F.max("day").over(Window.partitionBy("month")))
    )
    is_month_end = col("day") == col("last_day")
    prices = closes.join(broadcast(calendar), "date")
    selected = prices.filter(is_month_end & col("above")).select(
        "symbol", "month", col("close").alias("entry")
    )
    holdings = selected.withColumn("month", col("month") + 1)
    fill_end_day = coalesce(
        lead("day").over(date_window("symbol", "month")) - 1, "last_day"
    )
    gains = materialize(
        prices.join(holdings, ["symbol", "month"])
        .withColumn("until", fill_end_day)
        .selectExpr(
            "symbol",
            "month",
            "last_day",
            "explode(sequence(day, until)) as day",
            "close / entry - 1 as gain",
        )
    )
    position_counts = broadcast(selected.groupBy("month").count())
    daily_portfolio = materialize(
        calendar.join(
            gains.groupBy("day").agg(F.sum("gain").alias("gains")), "day", "left"
        )
        .join(
            position_counts.selectExpr("month + 1 as month", "count as held"),
            "month",
            "left",
        )
        .join(position_counts.selectExpr("month", "count as chosen"), "month", "left")
        .withColumn("growth", 1 + zeroifnull(col("gains") / col("held")))
    )
    weights = (
        holdings.join(
            gains.filter(is_month_end).select("symbol", "month", "gain"),
            ["symbol", "month"],
            "left",
        )
        .join(
            selected.withColumnRenamed("entry", "new_entry"),
            ["symbol", "month"],
            "full",
        )
        .join(broadcast(daily_portfolio.filter(is_month_end)), "month")
        .selectExpr(
            "date",
            "symbol",
            "nvl2(entry, (1 + zeroifnull(gain)) / held / growth, 0) as old_weight",
            "nvl2(new_entry, 1 / chosen, 0) as new_weight",
        )
    )
    turnover = weights.groupBy("date").agg(
        expr("sum(abs(new_weight - old_weight)) as turnover")
    )
    net_growth = col("growth") * (1 - cost_rate * col("turnover"))
    month_start_equity = product(when(is_month_end, net_growth)).over(
        preceding_window(window)
    )
    equity = (
        daily_portfolio.join(turnover, "date", "left")
        .fillna(0, ["turnover", "held", "chosen"])
        .withColumn("equity", net_growth * coalesce(month_start_equity, lit(1.0)))
        .select(
            "date",
            when(is_month_end, col("chosen"))
            .otherwise(col("held"))
            .alias("position_count"),
            "turnover",
            "equity",
            (
                col("equity")
                / greatest(F.max("equity").over(cumulative_window(window)), lit(1.0))
            ).alias("peak_ratio"),
        )
    )
    return equity, weights


def simulate_tail_losses(
    closes: DataFrame,
    stocks: DataFrame,
    horizons: Sequence[int] = (10, 20),
    confidence_levels: Sequence[int] = (95, 99),
    num_scenarios: int = 2**17,
    block_size: int = 128,
    seed: int = 0,
) -> DataFrame:
    """Estimate value at risk and expected shortfall per horizon for each industry's equal-weighted portfolio.

    A scenario is a sequence of trading days sampled with replacement, over which each stock's returns compound.
    Each task values a block of stocks under the same seeded scenarios, and the block values are then summed.
    """
    series = materialize(
        collect_series(
            daily_returns(closes), ["symbol"], unix_date("date"), "daily_return"
        )
    )
    dates = np.sort(
        series.select(explode("points.step").alias("step"))
        .agg(collect_set("step"))
        .first()[0]
    )

    def simulate_block(block: pa.Table) -> pa.Table:
        steps, returns = as_matrix(block.sort_by("symbol")["points"])
        growth = np.ones((len(dates), len(block)))
        growth[np.searchsorted(dates, steps)] += np.nan_to_num(returns.T)
        values = _compute_scenario_values(
            growth,
            _sample_scenario_days(len(dates), max(horizons), num_scenarios, seed),
        )
        columns = {
            "horizon": pa.array(horizons, pa.int32()),
            "values": [values[horizon - 1] for horizon in horizons],
        }
        return pa.table(
            {
                key: pa.repeat(block[key][0], len(horizons))
                for key in ("industry", "stock_count")
            }
            | columns
        )

    @arrow_udf(
        "array<struct<confidence: int, value_at_risk: double, expected_shortfall: double>>"
    )
    def compute_tail_risk(values: pa.Array, counts: pa.Array) -> pa.Array:
        # Round to remove floating-point differences caused by the order in which blocks are summed.
        losses = [
            np.sort(1 - sums.values.to_numpy() / count.as_py()).round(10)
            for sums, count in zip(values, counts)
        ]
        tail_losses = [
            [
                (level, row[num_scenarios * level // 100 :])
                for level in confidence_levels
            ]
            for row in losses
        ]
        measures = [
            [(level, tail[0], max(tail[0], tail.mean())) for level, tail in row]
            for row in tail_losses
        ]
        fields = {
            "confidence": pa.int32(),
            "value_at_risk": pa.float64(),
            "expected_shortfall": pa.float64(),
        }
        return pa.array(measures, pa.list_(pa.struct(fields)))

    constituents = with_industry(series.filter(size("points") >= MIN_DATES), stocks)
    return (
        with_group_aggregates(
            constituents, ["industry"], F.count("*").alias("stock_count")
        )
        .withColumn(
            "block", pmod(xxhash64("symbol"), ceil(col("stock_count") / block_size))
        )
        .groupBy("industry", "block")
        .applyInArrow(
            simulate_block,
            "industry string, stock_count bigint, horizon int, values array<double>",
        )
        .groupBy("industry", "horizon", "stock_count")
        .agg(
            vector_to_array(Summarizer.sum(array_to_vector(col("values")))).alias(
                "values"
            )
        )
        .select(
            "industry",
            "horizon",
            "stock_count",
            inline(compute_tail_risk("values", "stock_count")),
        )
        .select(
            "industry",
            "horizon",
            "confidence",
            "stock_count",
            "value_at_risk",
            "expected_shortfall",
        )
    )


def _sample_scenario_days(
    num_dates: int, num_steps: int, num_scenarios: int, seed: int
) -> np.ndarray:
    """Sample a day index per step and scenario, using all days equally often per step to stabilise tail estimates."""
    rng = np.random.default_rng(seed)
    return np.stack(
        [
            rng.permutation(np.resize(rng.permutation(num_dates), num_scenarios))
            for _ in range(num_steps)
        ]
    )


def _compute_scenario_values(
    growth: np.ndarray, scenario_days: np.ndarray
) -> np.ndarray:
    """Return the portfolio value after each step of each scenario, starting with one unit invested per stock."""
    values = np.empty(scenario_days.shape)
    for start in range(0, scenario_days.shape[1], SCENARIOS_PER_BATCH):
        batch = slice(start, start + SCENARIOS_PER_BATCH)
        position_values = 1.0
        for step, day_indices in enumerate(scenario_days[:, batch]):
            position_values = position_values * growth[day_indices]
            values[step, batch] = position_values.sum(axis=1)
    return values
