"""Test that capped index weights and risk parity allocations satisfy their defining constraints."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from tests.comparing import run_sql_definition
from wickworks.operators.sectors import compute_capped_weights
from wickworks.plans.sectors import capped_sector_weights, sector_risk_parity
from wickworks.session import create_literal_df


def redistributed(caps: pd.Series) -> pd.Series:
    """Cap weights at twice the equal weight, redistributing the excess until none exceeds the limit."""
    limit, weights = 2 / len(caps), caps / caps.sum()
    while (weights > limit).any():
        is_capped = weights >= limit
        weights = (caps * (1 - limit * is_capped.sum()) / caps[~is_capped].sum()).mask(
            is_capped, limit
        )
    return weights


def test_capped_weights_match_iterative_redistribution(spark, data_dir):
    caps = (
        run_sql_definition(data_dir, "sector_market_cap")
        .dropna(subset="market_cap")
        .set_index(["symbol", "date"])
        .sort_index()
    )
    caps_by_sector = caps.groupby(["industry", "date"]).market_cap
    weights = (
        capped_sector_weights(spark, data_dir)
        .toPandas()
        .set_index(["symbol", "date"])
        .sort_index()
    )
    assert weights.index.equals(caps.index)
    np.testing.assert_allclose(weights.raw_weight, caps.weight, rtol=1e-9)
    np.testing.assert_allclose(
        weights.weight_limit, 2 / caps_by_sector.transform("size"), rtol=1e-9
    )
    np.testing.assert_allclose(
        weights.capped_weight, caps_by_sector.transform(redistributed), rtol=1e-9
    )


def test_capped_weights_are_correct_when_sector_spans_chunks(spark):
    caps = pd.Series({f"S{i}": 3.0 ** (i // 2) for i in range(61)})
    constituents = [
        (symbol, "Mills", dt.date(2024, 1, 1), cap) for symbol, cap in caps.items()
    ]
    df = create_literal_df(
        spark,
        constituents,
        "symbol string, industry string, date date, market_cap double",
    )
    weights = dict(
        compute_capped_weights(df, pieces=9).select("symbol", "capped_weight").collect()
    )
    assert weights == pytest.approx(redistributed(caps).to_dict(), rel=1e-9, abs=0)


def test_sectors_have_equal_risk_contributions(spark, data_dir):
    returns = run_sql_definition(data_dir, "sector_returns")
    allocations = (
        sector_risk_parity(spark, data_dir)
        .toPandas()
        .set_index(["year", "industry"])
        .sort_index()
    )
    for year, group in returns.groupby([date.year for date in returns.date]):
        return_matrix = group.pivot(
            index="date", columns="industry", values="daily_return"
        ).fillna(0.0)
        if len(return_matrix) < 20:
            assert year not in allocations.index
            continue
        covariance = return_matrix.cov() + 1e-8 * np.eye(return_matrix.shape[1])
        allocation = allocations.loc[year]
        risk_contributions = allocation.weight * (covariance @ allocation.weight)
        assert allocation.weight.min() > 0 and allocation.weight.sum() == pytest.approx(
            1
        )
        np.testing.assert_allclose(
            risk_contributions, risk_contributions.mean(), rtol=1e-9
        )
        np.testing.assert_allclose(
            allocation.portfolio_volatility,
            np.sqrt(risk_contributions.sum()),
            rtol=1e-9,
        )
