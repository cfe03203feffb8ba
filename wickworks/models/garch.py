"""Per-symbol GARCH(1,1) volatility models (Bollerslev, 1986), fitted by maximum likelihood."""

import itertools
import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log

from wickworks.functions.prices import as_double
from wickworks.operators.bars import with_prev_close
from wickworks.operators.per_symbol import Arrays, apply_per_symbol

_START_ALPHAS = (0.0, 0.05, 0.1, 0.15, 0.3)
_START_BETAS = (0.0, 0.5, 0.8, 0.9)
_STEP_SIZES = 0.5 ** np.arange(10)
_LOWER_BOUNDS = np.array([1e-6, 0.0, 0.0])
_MAX_PERSISTENCE = 0.9999


def garch_volatility(daily_bars: DataFrame, min_returns: int = 100) -> DataFrame:
    """Return the fitted parameters, log-likelihood and next-day volatility for each symbol with a non-constant price.

    The variance starts at the mean squared log return and follows omega + alpha * r² + beta * variance.
    """
    symbol_window = Window.partitionBy("symbol")
    squared_returns = (
        with_prev_close(daily_bars)
        .filter(col("prev_close").isNotNull())
        .select(
            "symbol",
            "date",
            (log(as_double("close") / col("prev_close")) ** 2).alias("square"),
        )
        .withColumn(
            "usable",
            (count("*").over(symbol_window) >= min_returns)
            & (F.max("square").over(symbol_window) > 0),
        )
        .filter("usable")
        .drop("usable")
    )
    schema = "return_count int, omega double, alpha double, beta double, log_likelihood double, next_volatility double"
    return apply_per_symbol(squared_returns, _fit_garch, schema)


def _fit_garch(history: Arrays) -> Arrays:
    """Fit by Fisher scoring, initialized by grid search, on squared returns scaled to a mean of 1."""
    scale = history["square"].mean()
    squared_returns = history["square"] / scale
    grid = [
        (1 - a - b, a, b)
        for a, b in itertools.product(_START_ALPHAS, _START_BETAS)
        if a + b < _MAX_PERSISTENCE
    ]
    log_likelihood, parameters, variances = _select_max_likelihood(
        np.array(grid), squared_returns
    )
    for _ in range(50):
        candidates = parameters + _STEP_SIZES[:, None] * _fisher_scoring_step(
            parameters, variances[:-1], squared_returns
        )
        candidates = np.maximum(candidates, _LOWER_BOUNDS)
        candidates[:, 1:] /= np.maximum(
            candidates[:, 1:].sum(axis=1, keepdims=True) / _MAX_PERSISTENCE, 1
        )
        best_fit = _select_max_likelihood(candidates, squared_returns)
        if not best_fit[0] > log_likelihood + 1e-4:
            break
        log_likelihood, parameters, variances = best_fit
    fitted = {
        "return_count": len(squared_returns),
        "omega": parameters[0] * scale,
        "alpha": parameters[1],
        "beta": parameters[2],
        "log_likelihood": log_likelihood
        - len(squared_returns) * math.log(2 * math.pi * scale) / 2,
        "next_volatility": math.sqrt(variances[-1] * scale),
    }
    return {name: np.array([value]) for name, value in fitted.items()}


def _select_max_likelihood(
    candidates: np.ndarray, squared_returns: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the log-likelihood (up to a constant), parameters and variances of the best (omega, alpha, beta) row."""
    omega, alpha, beta = candidates.T[:, :, None]
    variances = _exponential_decay_cumsum(
        np.hstack([np.ones_like(omega), omega + alpha * squared_returns]), beta
    )
    log_likelihoods = (
        -(np.log(variances[:, :-1]) + squared_returns / variances[:, :-1]).sum(axis=1)
        / 2
    )
    best_idx = log_likelihoods.argmax()
    return log_likelihoods[best_idx], candidates[best_idx], variances[best_idx]


def _fisher_scoring_step(
    parameters: np.ndarray, variances: np.ndarray, squared_returns: np.ndarray
) -> np.ndarray:
    regressors = np.stack([np.ones_like(squared_returns), squared_returns, variances])[
        :, :-1
    ]
    gradients = _exponential_decay_cumsum(regressors, parameters[2]) / variances[1:]
    residuals = squared_returns[1:] / variances[1:] - 1
    is_free = (parameters > _LOWER_BOUNDS) | (gradients @ residuals > 0)
    step = np.zeros(3)
    step[is_free] = np.linalg.lstsq(gradients[is_free].T, residuals)[0]
    return step


def _exponential_decay_cumsum(
    values: np.ndarray, decay: np.ndarray | float
) -> np.ndarray:
    """Compute y[t] = values[t] + decay * y[t - 1] along each row, in log2(n) vectorized steps."""
    sums, shift = values.copy(), 1
    while shift < sums.shape[1]:
        sums[:, shift:] += decay * sums[:, :-shift]
        decay, shift = decay * decay, shift * 2
    return sums
