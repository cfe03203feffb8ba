"""Test that approximate statistics match the exact values within their stated error bounds."""

import numpy as np
import pandas as pd
import pytest

from tests.comparing import run_sql_definition
from wickworks.operators.sketches import QUANTILES
from wickworks.plans.intraday import bar_coverage_estimates, bar_return_quantiles


def load_sector_bars(data_dir: str) -> pd.DataFrame:
    return run_sql_definition(data_dir, "minute_bars").merge(
        pd.read_parquet(f"{data_dir}/stocks.parquet"), on="symbol"
    )


def test_return_quantiles_are_within_rank_error_bound(spark, data_dir):
    bars = (
        load_sector_bars(data_dir)
        .query("open > 0 and close > 0")
        .astype({"open": float, "close": float})
    )
    months = bars.date.map(lambda date: date.replace(day=1))
    returns_by_group = dict(
        list(((bars.close - bars.open) / bars.open).groupby([bars.industry, months]))
    )
    for row in bar_return_quantiles(spark, data_dir).collect():
        returns = np.sort(returns_by_group.pop((row.industry, row.month)))
        assert row.bar_count == len(returns)
        for name, quantile in QUANTILES.items():
            ranks = np.flatnonzero(returns == row[name]) + 1
            assert abs(ranks - quantile * len(returns)).min() <= len(returns) / 1000 + 1
    assert not returns_by_group


def test_daily_sketches_estimate_coverage_at_every_grain(spark, data_dir, tmp_path):
    bars = load_sector_bars(data_dir)
    bars["stock_minute"] = bars.symbol + bars.datetime.dt.floor("min").astype(str)
    estimates = {
        tuple(row[:3]): row
        for row in bar_coverage_estimates(spark, data_dir, str(tmp_path)).collect()
    }
    for grain, frequency in {"day": "D", "week": "W", "month": "M"}.items():
        period_starts = bars.datetime.dt.to_period(frequency).dt.start_time.dt.date
        for (industry, period_start), group in bars.groupby(
            ["industry", period_starts]
        ):
            row = estimates.pop((industry, grain, period_start))
            assert row.bar_count == len(group)
            exact_counts = (group.symbol.nunique(), group.stock_minute.nunique())
            assert (row.symbol_estimate, row.minute_estimate) == pytest.approx(
                exact_counts, rel=0.03
            )
    assert not estimates
    assert (
        len(pd.read_parquet(tmp_path / "coverage_sketches"))
        == bars.groupby(["industry", "date"]).ngroups
    )
