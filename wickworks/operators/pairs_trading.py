"""Pairs trading: find cointegrated stocks on historical prices, then trade their spread in the next quarter.

Each calendar quarter is a trading period, and the preceding quarters are its formation period. To avoid
look-ahead bias, pair selection, hedge ratios and entry thresholds use no data from the trading period.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    log,
    max_by,
    min_by,
    product,
    row_number,
    signum,
    size,
    struct,
    trunc,
    when,
)

from wickworks.functions.windows import date_window, cumulative_window
from wickworks.operators.per_symbol import Arrays
from wickworks.operators.tiles import BLOCK_SIZE, Tile, collect_series, map_tiles
from wickworks.session import materialize

# The asymptotic 1% critical value of the Engle-Granger test for two series (MacKinnon, 2010).
CRITICAL_VALUE = -3.9
MIN_STEPS = 60

PAIR_PERIOD_KEY = ["trading_start", "symbol", "partner"]
_FIT_COLUMNS = ("test_statistic", "hedge_ratio", "intercept", "spread_deviation")


def find_cointegrated_pairs(
    prices: DataFrame,
    formation_quarters: int = 2,
    critical_value: float = CRITICAL_VALUE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Find each stock's most strongly cointegrated partner in its industry for each trading period.

    ``prices`` has ``symbol``, ``date``, ``industry`` and an adjusted ``price``. Every pair in an industry is
    tested by regressing one log price on the other and running a Dickey-Fuller test on the residuals. A pair
    qualifies if it passes with a positive hedge ratio. Mutual matches are deduplicated, keeping the direction
    with the lower test statistic.
    """

    def find_best_partners(tile: Tile) -> Iterator[Arrays]:
        for left, right in tile.directions():
            fit = _engle_granger(
                tile.values[left], tile.values[right], np.diff(tile.steps) == 1
            )
            passes = (
                (fit["test_statistic"] < critical_value)
                & (fit["hedge_ratio"] > 0)
                & (left[:, None] != right)
            )
            rows = np.flatnonzero(passes.any(axis=1))
            best_idx = np.where(passes, fit["test_statistic"], np.inf).argmin(axis=1)[
                rows
            ]
            pair_symbols = {
                "symbol": tile.symbols[left[rows]],
                "partner": tile.symbols[right[best_idx]],
            }
            yield pair_symbols | {
                name: matrix[rows, best_idx] for name, matrix in fit.items()
            }

    # One row per date, so this is small enough for an unpartitioned window and a broadcast.
    sessions = (
        prices.select("date")
        .distinct()
        .withColumn("session", row_number().over(Window.orderBy("date")))
    )
    trading_starts = [
        add_months(trunc("date", "quarter"), 3 * i)
        for i in range(1, formation_quarters + 1)
    ]
    formation_prices = (
        prices.join(broadcast(sessions), "date")
        .withColumns({"log_price": log("price")})
        .withColumn("trading_start", explode(array(*trading_starts)))
        .filter(col("trading_start") <= prices.agg(F.max("date")).scalar())
    )
    group_keys = ["industry", "trading_start"]
    series = collect_series(
        formation_prices, [*group_keys, "symbol"], col("session"), "log_price"
    )
    output_ddl = ", ".join(
        [
            "symbol string",
            "partner string",
            *[f"{name} double" for name in _FIT_COLUMNS],
        ]
    )
    eligible_series = materialize(series.filter(size("points") > MIN_STEPS))
    pairs = map_tiles(
        eligible_series, group_keys, find_best_partners, output_ddl, block_size
    )
    best_pair = min_by(
        struct(*pairs.columns), struct("test_statistic", "partner")
    ).alias("pair")
    for dedup_keys in (
        [col("symbol")],
        [least("symbol", "partner"), greatest("symbol", "partner")],
    ):
        pairs = (
            pairs.groupBy("trading_start", *dedup_keys).agg(best_pair).select("pair.*")
        )
    return pairs


def _engle_granger(
    y_series: np.ndarray, x_series: np.ndarray, is_consecutive: np.ndarray
) -> Arrays:
    """Run the Engle-Granger test of each ``y_series`` row on each ``x_series`` row over their shared sessions."""
    y_mean = np.nanmean(y_series, axis=1)[:, None]
    x_mean = np.nanmean(x_series, axis=1)[:, None]
    y, x = y_series - y_mean, x_series - x_mean

    def nandot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.nan_to_num(left) @ np.nan_to_num(right).T

    def sum_residual_products(
        y1: np.ndarray, x1: np.ndarray, y2: np.ndarray, x2: np.ndarray
    ) -> np.ndarray:
        """Sum (y1 - intercept - slope * x1) * (y2 - intercept - slope * x2) using its expanded form."""
        has_y = ~np.isnan(y1) * 1.0
        has_x = ~np.isnan(x1) * 1.0
        return (
            nandot(y1 * y2, has_x)
            + slope * (slope * nandot(has_y, x1 * x2) - nandot(y1, x2) - nandot(y2, x1))
            + intercept
            * (
                intercept * nandot(has_y, has_x)
                + slope * nandot(has_y, x1 + x2)
                - nandot(y1 + y2, has_x)
            )
        )

    def get_lag_pairs(series: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        is_valid = is_consecutive & ~np.isnan(np.diff(series))
        return np.where(is_valid, series[:, :-1], np.nan), np.where(
            is_valid, series[:, 1:], np.nan
        )

    with np.errstate(divide="ignore", invalid="ignore"):
        has_y = ~np.isnan(y) * 1.0
        has_x = ~np.isnan(x) * 1.0
        count = nandot(has_y, has_x)
        sum_y = nandot(y, has_x)
        sum_x = nandot(has_y, x)
        slope = (nandot(y, x) - sum_y * sum_x / count) / (
            nandot(has_y, x * x) - sum_x**2 / count
        )
        intercept = (sum_y - slope * sum_x) / count
        spread_std = np.sqrt(sum_residual_products(y, x, y, x) / (count - 2))

        (y0, y1), (x0, x1) = get_lag_pairs(y), get_lag_pairs(x)
        num_steps = nandot(~np.isnan(y0) * 1.0, ~np.isnan(x0) * 1.0)
        lag_sum_sq = sum_residual_products(y0, x0, y0, x0)
        cross_sum = sum_residual_products(y0, x0, y1, x1)
        error_variance = (
            sum_residual_products(y1, x1, y1, x1) - cross_sum**2 / lag_sum_sq
        ) / (num_steps - 1)
        t_stat = (cross_sum / lag_sum_sq - 1) / np.sqrt(error_variance / lag_sum_sq)
        # A spread within price rounding error indicates a duplicated series, not a tradable pair.
        is_testable = (
            (num_steps >= MIN_STEPS) & (spread_std > 1e-5) & np.isfinite(t_stat)
        )
        intercept = intercept + y_mean - slope * x_mean.T
    return dict(
        zip(
            _FIT_COLUMNS,
            (np.where(is_testable, t_stat, np.nan), slope, intercept, spread_std),
            strict=True,
        )
    )


def backtest_pairs(
    prices: DataFrame, pairs: DataFrame, entry_score: float = 2.0, cost: float = 0.001
) -> DataFrame:
    """Backtest each pair over its quarter and return its trade count, net return and maximum drawdown.

    A mean-reversion position opens when the closing spread is more than ``entry_score`` standard deviations
    from its mean, and closes when the spread crosses the mean or the quarter ends. One unit of capital is split
    between the legs by the hedge ratio. ``cost`` is the fraction of capital paid on each entry and exit.
    """
    quotes = prices.select(
        trunc("date", "quarter").alias("trading_start"), "symbol", "date", "price"
    )
    partner_quotes = quotes.select(
        col("symbol").alias("partner"), "date", col("price").alias("partner_price")
    )
    window = date_window(*PAIR_PERIOD_KEY)
    hedge_ratio = col("hedge_ratio")
    z_score = col("score")
    spread = log("price") - col("intercept") - hedge_ratio * log("partner_price")
    symbol_ret, partner_ret = (
        col(leg) / lag(leg).over(window) - 1 for leg in ("price", "partner_price")
    )
    signal = (
        when(lead("date").over(window).isNull(), 0.0)
        .when(F.abs(z_score) > entry_score, -signum(z_score))
        .when(z_score * lag(z_score, 1, 0.0).over(window) <= 0, 0.0)
    )
    position = col("position")
    prev_position = col("held")
    net_return = coalesce(
        prev_position * col("spread_return"), lit(0.0)
    ) - cost * F.abs(position - prev_position)
    return (
        pairs.join(quotes, ["trading_start", "symbol"])
        .join(partner_quotes, ["partner", "date"])
        .withColumn("score", spread / col("spread_deviation"))
        .withColumns(
            {
                "order": signal,
                "spread_return": (symbol_ret - hedge_ratio * partner_ret)
                / (1 + hedge_ratio),
            }
        )
        .withColumn(
            "position", last("order", ignorenulls=True).over(cumulative_window(window))
        )
        .withColumn("held", lag(position, 1, 0.0).over(window))
        .withColumn(
            "equity",
            product(greatest(1 + net_return, lit(0.0))).over(cumulative_window(window)),
        )
        .withColumn(
            "peak", greatest(F.max("equity").over(cumulative_window(window)), lit(1.0))
        )
        .groupBy(*PAIR_PERIOD_KEY, "industry", *_FIT_COLUMNS)
        .agg(
            count_if((position != 0) & (position != prev_position))
            .cast("int")
            .alias("trade_count"),
            count_if(prev_position != 0).cast("int").alias("days_held"),
            (max_by("equity", "date") - 1).alias("net_return"),
            F.max(1 - col("equity") / col("peak")).alias("max_drawdown"),
        )
    )
