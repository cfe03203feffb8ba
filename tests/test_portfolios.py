"""Test portfolio jobs and chart similarity search against reference loops over adjusted prices."""

import datetime as dt
from math import comb

import numpy as np
import pandas as pd
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from tests.comparing import run_sql_definition
from tests.markets import (
    make_archive_rows,
    create_stocks_df,
    weekdays,
    write_market_tables,
)
from wickworks.operators.analogues import find_chart_analogues
from wickworks.operators.portfolios import simulate_tail_losses
from wickworks.plans import history, relations
from wickworks.plans.inputs import MarketData


def adjusted_closes(data_dir: str) -> pd.DataFrame:
    return run_sql_definition(data_dir, "adjusted_prices").pivot(
        index="date", columns="symbol", values="adjusted_close"
    )


def test_backtest_matches_daily_simulation(spark, data_dir, tmp_path):
    closes = adjusted_closes(data_dir)
    above_sma = (
        closes.apply(
            lambda series: series.dropna() - series.dropna().rolling(51).mean()
        ).reindex(closes.index)
        > 1e-6
    )
    month_ends = set({(date.year, date.month): date for date in closes.index}.values())
    shares = pd.Series(0.0, closes.columns)
    cash = 1.0
    peak = 1.0
    expected = []
    for date, prices in closes.ffill().fillna(1.0).iterrows():
        equity, turnover = cash + shares @ prices, 0.0
        if date in month_ends:
            weights = above_sma.loc[date] / max(1, above_sma.loc[date].sum())
            turnover = (weights - shares * prices / equity).abs().sum()
            equity *= 1 - 0.001 * turnover
            shares = weights * equity / prices
            cash = equity * (not weights.any())
        peak = max(peak, equity)
        expected.append(((shares > 0).sum(), turnover, equity, equity / peak))
    actual = (
        history.portfolio_backtest(spark, data_dir, str(tmp_path))
        .toPandas()
        .set_index("date")
        .sort_index()
    )
    assert list(actual.index) == list(closes.index) and actual.turnover.max() > 0.5
    np.testing.assert_allclose(actual, expected, rtol=1e-9, atol=1e-9)
    rebalancings = pd.read_parquet(tmp_path / "rebalancings")
    assert (
        rebalancings.new_weight - rebalancings.old_weight
    ).abs().sum() == pytest.approx(actual.turnover.sum())


def test_tail_losses_of_correlated_stocks_match_binomial_distribution(spark, tmp_path):
    dates = weekdays(dt.date(2023, 1, 2), dt.date(2023, 12, 29))[:101]
    falling_prices = 100 * 0.5 ** (np.arange(101) // 10)
    closes = pd.DataFrame(
        {
            "A": falling_prices,
            "B": falling_prices,
            "FLAT": 5.0,
            "YOUNG": [np.nan] * 60 + [1.0] * 41,
        },
        dates,
    )
    market = MarketData(
        spark, write_market_tables(tmp_path, daily_bars=make_archive_rows(closes))
    )
    rows = simulate_tail_losses(
        market.archive_days, create_stocks_df(spark, *closes), block_size=1
    ).collect()
    assert sorted(row[:4] for row in rows) == [
        ("Mills", horizon, confidence, 3)
        for horizon in (10, 20)
        for confidence in (95, 99)
    ]
    for row in rows:
        drop_counts, tail_prob = (
            np.arange(row.horizon, -1, -1),
            1 - row.confidence / 100,
        )
        probs = np.array(
            [
                comb(row.horizon, n) * 0.1**n * 0.9 ** (row.horizon - n)
                for n in drop_counts
            ]
        )
        losses, tail_weights = 2 / 3 * (1 - 0.5**drop_counts), np.diff(
            probs.cumsum().clip(max=tail_prob), prepend=0
        )
        bounds = [
            losses[np.searchsorted(probs.cumsum(), tail_prob + tolerance)]
            for tolerance in (0.005, -0.005)
        ]
        assert bounds[0] - 1e-9 <= row.value_at_risk <= bounds[1] + 1e-9
        assert row.expected_shortfall == pytest.approx(
            tail_weights @ losses / tail_prob, rel=0.005
        )


def assert_valid_matches(data_dir: str, matches: pd.DataFrame) -> float:
    """Validate matches by brute force and return the fraction within 0.01 of the best similarity for their rank."""
    charts, unknown_outcome = {}, (dt.date.max, None)
    for symbol, closes in adjusted_closes(data_dir).items():
        closes = closes.dropna()
        for start_idx, chart in enumerate(
            sliding_window_view(closes, 20) if len(closes) >= 20 else []
        ):
            if np.ptp(chart) > 1e-6:
                vector = (chart - chart.mean()) / np.linalg.norm(chart - chart.mean())
                outcome_idx = start_idx + 24
                outcome = (
                    (
                        closes.index[outcome_idx],
                        closes.iloc[outcome_idx] / chart[-1] - 1,
                    )
                    if outcome_idx < len(closes)
                    else unknown_outcome
                )
                charts[symbol, closes.index[start_idx + 19]] = (
                    vector,
                    closes.index[start_idx],
                    start_idx + 20 == len(closes),
                    *outcome,
                )
    charts = pd.DataFrame(
        charts, ["vector", "begins", "is_last", "known_on", "forward_return"]
    ).T
    vectors = np.stack(charts.vector)
    is_near_optimal = []
    for (symbol, _), pattern in charts[charts.is_last.astype(bool)].iterrows():
        exact_similarities = pd.Series(vectors @ pattern.vector, charts.index)[
            charts.known_on < pattern.begins
        ]
        symbol_matches = matches[matches.symbol == symbol].sort_values("match_rank")
        keys = list(zip(symbol_matches.match_symbol, symbol_matches.match_date))
        assert list(symbol_matches.match_rank) == list(
            range(1, min(5, len(exact_similarities)) + 1)
        ) and len(set(keys)) == len(keys)
        assert list(symbol_matches.similarity) == pytest.approx(
            sorted(exact_similarities[keys], reverse=True)
        )
        assert list(symbol_matches.forward_return) == pytest.approx(
            list(charts.forward_return[keys]), abs=1e-9
        )
        is_near_optimal += list(
            symbol_matches.similarity.to_numpy()
            >= exact_similarities.nlargest(5).to_numpy() - 0.01
        )
    assert len(is_near_optimal) == len(matches) > 0
    return np.mean(is_near_optimal)


def test_chart_analogues_are_near_optimal(spark, data_dir):
    assert (
        assert_valid_matches(
            data_dir, relations.chart_analogues(spark, data_dir).toPandas()
        )
        >= 0.97
    )


def test_falls_back_to_full_search_when_probed_cells_have_too_few_candidates(
    spark, tmp_path
):
    dates = weekdays(dt.date(2023, 1, 2), dt.date(2023, 12, 29))[:47]
    rising_prices = np.arange(1.0, 48)
    closes = pd.DataFrame(
        {f"S{power}": rising_prices**power for power in range(1, 4)}, dates
    )
    data_dir = write_market_tables(tmp_path, daily_bars=make_archive_rows(closes))
    matches_df = find_chart_analogues(
        MarketData(spark, data_dir).adjusted_closes, probes=1, block_rows=2
    )
    assert assert_valid_matches(data_dir, matches_df.toPandas()) == 1
