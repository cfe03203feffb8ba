"""Test pair selection against per-pair regressions, and the backtest against a day-by-day simulation."""

import datetime as dt
import itertools

import numpy as np
import pandas as pd
import pytest

from tests.markets import make_archive_rows, weekdays, write_market_tables
from wickworks.operators.pairs_trading import (
    CRITICAL_VALUE,
    MIN_STEPS,
    find_cointegrated_pairs,
    backtest_pairs,
)
from wickworks.plans.relations import pairs_trading_backtest
from wickworks.session import create_literal_df

DATES = weekdays(dt.date(2023, 1, 2), dt.date(2023, 9, 29))
QUARTERS = [dt.date(2023, month, 1) for month in (4, 7, 10)]


@pytest.fixture(scope="module")
def closes() -> pd.DataFrame:
    """Generate random-walk closes with cointegrated A/B pairs, a constant series, a duplicate and a few gaps."""
    rng = np.random.default_rng(9)
    walks = pd.DataFrame(
        rng.normal(0, 0.02, (len(DATES), 5)).cumsum(axis=0), DATES
    ).add_prefix("A")
    cointegrated = {
        f"B{i}": 0.8 * walks[f"A{i}"] + rng.normal(0, 0.01, len(DATES))
        for i in range(3)
    }
    prices = 50 * np.exp(walks.assign(**cointegrated, FLAT=0.0, COPY=walks.A4))
    return prices.mask(rng.random(prices.shape) < 0.01)


@pytest.fixture(scope="module")
def prices(spark, closes):
    rows = [
        (symbol, date, "Mills", price)
        for (date, symbol), price in closes.stack().items()
    ]
    return create_literal_df(
        spark, rows, "symbol string, date date, industry string, price double"
    )


def engle_granger(y: pd.Series, x: pd.Series) -> tuple[float, ...] | None:
    both_present = y.notna() & x.notna()
    if x[both_present].std() < 1e-9:
        return None
    slope, intercept = np.polyfit(x[both_present], y[both_present], 1)
    spread = y - intercept - slope * x
    spread_std = np.sqrt((spread**2).sum() / (both_present.sum() - 2))
    lagged_spread, spread_diff = (
        pd.DataFrame({"level": spread.shift(), "change": spread.diff()})
        .dropna()
        .values.T
    )
    if len(lagged_spread) < MIN_STEPS or spread_std < 1e-5 or slope <= 0:
        return None
    reversion_coef = lagged_spread @ spread_diff / (lagged_spread @ lagged_spread)
    residual_variance = ((spread_diff - reversion_coef * lagged_spread) ** 2).sum() / (
        len(lagged_spread) - 1
    )
    return (
        reversion_coef / np.sqrt(residual_variance / (lagged_spread @ lagged_spread)),
        slope,
        intercept,
        spread_std,
    )


@pytest.mark.parametrize("block_size", [3, 1000])
def test_selects_most_cointegrated_partner_per_stock(closes, prices, block_size):
    expected = {}
    for start in QUARTERS[:-1]:
        log_prices = np.log(closes[closes.index < start])
        fits = {
            (a, b): engle_granger(log_prices[a], log_prices[b])
            for a, b in itertools.permutations(log_prices, 2)
        }
        seen_symbols = set()
        for fit, a, b in sorted(
            (fit, *pair)
            for pair, fit in fits.items()
            if fit and fit[0] < CRITICAL_VALUE
        ):
            if a not in seen_symbols and (start, b, a) not in expected:
                expected[start, a, b] = pytest.approx(fit, rel=1e-6)
            seen_symbols.add(a)
    actual = {
        (pair.trading_start, pair.symbol, pair.partner): (
            pair.test_statistic,
            pair.hedge_ratio,
            *pair[-2:],
        )
        for pair in find_cointegrated_pairs(prices, block_size=block_size).collect()
    }
    assert len(actual) >= 3 and actual == expected


def test_backtest_matches_daily_simulation(closes, prices):
    results = backtest_pairs(
        prices, find_cointegrated_pairs(prices), entry_score=1.5, cost=0.002
    ).collect()
    assert sum(pair.trade_count for pair in results) > 10
    for pair in results:
        end = QUARTERS[QUARTERS.index(pair.trading_start) + 1]
        leg_prices = closes.loc[
            pair.trading_start : end - dt.timedelta(1), [pair.symbol, pair.partner]
        ].dropna()
        z_scores = (
            np.log(leg_prices) @ [1, -pair.hedge_ratio] - pair.intercept
        ) / pair.spread_deviation
        spread_returns = (
            leg_prices.pct_change().fillna(0)
            @ [1, -pair.hedge_ratio]
            / (1 + pair.hedge_ratio)
        )
        position = 0
        trade_count = 0
        days_held = 0
        equity = [1.0]
        for date, z_score in z_scores.items():
            prev_position = position
            if date == leg_prices.index[-1]:
                position = 0
            elif abs(z_score) > 1.5:
                position = -np.sign(z_score)
            elif prev_position * z_score >= 0:
                position = 0
            trade_count = trade_count + (position not in (0, prev_position))
            days_held = days_held + (prev_position != 0)
            equity.append(
                equity[-1]
                * (
                    1
                    + prev_position * spread_returns[date]
                    - 0.002 * abs(position - prev_position)
                )
            )
        max_drawdown = (1 - equity / np.maximum.accumulate(equity)).max()
        actual = (pair.trade_count, pair.days_held, pair.net_return, pair.max_drawdown)
        assert actual == pytest.approx(
            (trade_count, days_held, equity[-1] - 1, max_drawdown)
        )


def test_pairs_use_split_adjusted_prices_and_stay_within_sector(
    spark, closes, tmp_path
):
    unadjusted_closes = closes[["A0", "B0", "A1", "B1"]].copy()
    unadjusted_closes.loc[DATES[60] :, "A0"] /= 5
    data_dir = write_market_tables(
        tmp_path,
        daily_bars=make_archive_rows(unadjusted_closes),
        stocks=[
            (symbol, symbol, "Cafés" if symbol == "B1" else "Mills", "EQ", symbol)
            for symbol in unadjusted_closes
        ],
        corporate_actions=[(1, "A0", DATES[60], "split", 5.0, None, None, None)],
    )
    (pair,) = [
        pair
        for pair in pairs_trading_backtest(spark, data_dir).collect()
        if pair.trading_start == QUARTERS[1]
    ]
    assert {pair.symbol, pair.partner} == {"A0", "B0"} and pair.net_return > 0
