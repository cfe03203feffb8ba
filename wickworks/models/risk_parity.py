"""Risk parity allocation, in which each industry contributes an equal share of portfolio risk."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import year

# Added to the diagonal to keep the covariance invertible when an industry's returns are constant or duplicated.
RIDGE = 1e-8


def compute_yearly_risk_parity(
    sector_returns: DataFrame, min_dates: int = 20
) -> DataFrame:
    """Compute risk parity weights by industry and the resulting portfolio volatility for each calendar year.

    Each yearly group has one row per industry and date. Missing returns are filled with 0.
    """

    def allocate(year_pdf: pd.DataFrame) -> pd.DataFrame:
        returns = year_pdf.pivot(
            index="date", columns="industry", values="daily_return"
        ).fillna(0.0)
        if len(returns) < min_dates:
            return pd.DataFrame()
        covariance = returns.cov().to_numpy() + RIDGE * np.eye(returns.shape[1])
        weights = _solve_risk_parity_weights(covariance)
        return pd.DataFrame(
            {
                "year": year_pdf["year"].iloc[0],
                "industry": returns.columns,
                "weight": weights,
                "portfolio_volatility": np.sqrt(weights @ covariance @ weights),
            }
        )

    schema = "year int, industry string, weight double, portfolio_volatility double"
    return (
        sector_returns.withColumn("year", year("date"))
        .groupBy("year")
        .applyInPandas(allocate, schema)
    )


def _solve_risk_parity_weights(covariance: np.ndarray) -> np.ndarray:
    """Minimise x'Cx / 2 - sum(log x) by damped Newton steps (Spinu, 2013), then scale the weights to sum to 1."""
    volatility = np.sqrt(np.diag(covariance))
    correlation = covariance / np.outer(volatility, volatility)
    scaled_weights = np.ones(len(covariance))
    for _ in range(1000):
        gradient = correlation @ scaled_weights - 1 / scaled_weights
        step = np.linalg.solve(correlation + np.diag(scaled_weights**-2), gradient)
        decrement = np.sqrt(abs(gradient @ step))
        scaled_weights = scaled_weights - step / (1 + decrement)
        if decrement < 1e-10:
            break
    weights = scaled_weights / volatility
    return weights / weights.sum()
