"""Test models against brute-force references, known data-generating processes and holdout data."""

import datetime as dt
import itertools
import math

import numpy as np
import pandas as pd
import pytest

from tests.comparing import run_sql_definition, compute_return_vectors
from tests.markets import make_archive_rows, weekdays, write_market_tables
from wickworks.plans import learning

DATES = weekdays(dt.date(2022, 1, 3), dt.date(2023, 12, 29))


def make_symbol_frame(values: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame(values, DATES).add_prefix("S")


def generate_volatility_regimes(
    rng: np.random.Generator, num_symbols: int
) -> pd.DataFrame:
    return make_symbol_frame(
        (rng.random((len(DATES), num_symbols)) < 0.02).cumsum(axis=0) % 2 == 1
    )


def get_holdout_examples(data_dir: str) -> pd.DataFrame:
    """Return the holdout rows with their next-day targets and rolling median range baseline."""
    daily_bars = run_sql_definition(data_dir, "archive_days").sort_values(
        ["symbol", "date"]
    )
    high, low, close = (
        daily_bars[name].astype(float) for name in ("high", "low", "close")
    )
    prev_close, next_close = (
        close.groupby(daily_bars.symbol).shift(offset) for offset in (1, -1)
    )
    true_range = np.maximum(
        high - low, np.maximum(abs(high - prev_close), abs(low - prev_close))
    )
    ranges = (true_range / prev_close).groupby(daily_bars.symbol)
    daily_bars = daily_bars.assign(
        went_up=next_close > close,
        actual_range=ranges.shift(-1),
        baseline_range=ranges.transform(lambda group: group.rolling(20).median()),
    )
    is_holdout = daily_bars.date >= daily_bars.date.max() - dt.timedelta(90)
    return daily_bars[
        is_holdout
        & next_close.notna()
        & (daily_bars.groupby("symbol").cumcount() >= 20)
    ].reset_index(drop=True)


def assert_scores_match_examples(
    scores: pd.DataFrame, examples: pd.DataFrame, *columns: str
) -> None:
    compare_cols = ["symbol", "date", *columns]
    pd.testing.assert_frame_equal(
        scores.sort_values(compare_cols[:2], ignore_index=True)[compare_cols],
        examples[compare_cols],
        rtol=1e-9,
    )


def test_direction_model_scores_last_90_days(spark, data_dir):
    scores = learning.next_day_direction(spark, data_dir).toPandas()
    assert_scores_match_examples(scores, get_holdout_examples(data_dir), "went_up")
    assert (
        -np.log(
            scores.up_probability.where(scores.went_up, 1 - scores.up_probability)
        ).mean()
        < 0.7
    )


def test_direction_model_learns_momentum_without_lookahead_bias(spark, tmp_path):
    returns = (
        make_symbol_frame(np.random.default_rng(1).normal(0, 0.03, (len(DATES), 12)))
        .ewm(alpha=0.5)
        .mean()
    )
    closes = 100 * (1 + returns).cumprod()
    perturbed_closes = pd.concat([closes[:-10], closes[-10:] * 3])
    scores, perturbed_scores = (
        learning.next_day_direction(
            spark,
            write_market_tables(tmp_path / name, daily_bars=make_archive_rows(history)),
        )
        .orderBy("symbol", "date")
        .toPandas()
        for name, history in {"one": closes, "other": perturbed_closes}.items()
    )
    assert ((scores.up_probability > 0.5) == scores.went_up).mean() > 0.62
    before_perturbation = scores.date < DATES[-10]
    np.testing.assert_allclose(
        scores.up_probability[before_perturbation],
        perturbed_scores.up_probability[before_perturbation],
        atol=1e-6,
    )


def test_range_forecast_is_no_worse_than_median_baseline(spark, data_dir, tmp_path):
    scores = learning.range_forecast(spark, data_dir, str(tmp_path)).toPandas()
    assert_scores_match_examples(
        scores, get_holdout_examples(data_dir), "actual_range", "baseline_range"
    )
    errors = (
        scores[["forecast_range", "baseline_range"]]
        .sub(scores.actual_range, axis=0)
        .abs()
        .clip(upper=0.1)
        .mean()
    )
    assert (
        scores.forecast_range.min() >= 0
        and errors.forecast_range <= 1.01 * errors.baseline_range
    )
    assert pd.read_parquet(tmp_path / "range_model").coefficient.any()


def reference_garch(
    squared_returns: np.ndarray, omega: float, alpha: float, beta: float
) -> tuple[float, float]:
    """Compute the GARCH(1,1) log-likelihood and next-day volatility with a sequential loop."""
    variance = squared_returns.mean()
    log_likelihood = 0.0
    for squared_return in squared_returns:
        log_likelihood -= (
            math.log(2 * math.pi * variance) + squared_return / variance
        ) / 2
        variance = omega + alpha * squared_return + beta * variance
    return log_likelihood, math.sqrt(variance)


def test_garch_fits_match_reference_and_beat_grid_search(spark, data_dir):
    closes = (
        run_sql_definition(data_dir, "archive_days")
        .sort_values("date")
        .groupby("symbol")
        .close
    )
    squared_returns_by_symbol = {
        symbol: np.diff(np.log(group.astype(float))) ** 2 for symbol, group in closes
    }
    fits = learning.garch_volatility(spark, data_dir).collect()
    eligible_symbols = [
        symbol
        for symbol, values in squared_returns_by_symbol.items()
        if len(values) >= 100 and values.any()
    ]
    assert sorted(fit.symbol for fit in fits) == eligible_symbols
    for fit in fits:
        squared_returns = squared_returns_by_symbol[fit.symbol]
        assert (
            fit.omega > 0 and min(fit.alpha, fit.beta) >= 0 and fit.alpha + fit.beta < 1
        )
        actual = (fit.return_count, fit.log_likelihood, fit.next_volatility)
        assert actual == pytest.approx(
            (
                len(squared_returns),
                *reference_garch(squared_returns, fit.omega, fit.alpha, fit.beta),
            ),
            rel=1e-9,
        )
        for alpha, beta in itertools.product([0, 0.05, 0.1, 0.15], [0, 0.5, 0.8]):
            assert (
                fit.log_likelihood
                > reference_garch(
                    squared_returns,
                    squared_returns.mean() * (1 - alpha - beta),
                    alpha,
                    beta,
                )[0]
                - 1e-6
            )


def within_cluster_sum_of_squares(points: pd.DataFrame, labels: pd.Series) -> float:
    return ((points - points.groupby(labels).transform("mean")) ** 2).values.sum()


def test_clusters_converge_and_are_tighter_than_volatility_quartiles(
    spark, data_dir, tmp_path
):
    daily_bars = (
        run_sql_definition(data_dir, "archive_days")
        .sort_values("date")
        .astype(dict.fromkeys(["high", "low", "close"], float))
    )
    daily_bars = daily_bars.groupby("symbol").filter(lambda group: len(group) >= 61)
    features = pd.DataFrame(
        {
            "volatility": daily_bars.groupby("symbol")
            .close.pct_change()
            .groupby(daily_bars.symbol)
            .std(),
            "mean_range": ((daily_bars.high - daily_bars.low) / daily_bars.close)
            .groupby(daily_bars.symbol)
            .mean(),
            "liquidity": np.log1p(daily_bars.close * daily_bars.volume)
            .groupby(daily_bars.symbol)
            .mean(),
        }
    )
    assignments = (
        learning.stock_clusters(spark, data_dir, str(tmp_path))
        .toPandas()
        .set_index("symbol")
        .sort_index()
    )
    pd.testing.assert_frame_equal(assignments[features.columns], features, rtol=1e-9)

    scaled_features = (features - features.mean()) / features.std()
    centroids = scaled_features.groupby(assignments.cluster).mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    assert list(
        ((scaled_features.values[:, None] - centroids.values) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    ) == list(assignments.cluster)
    quartiles = pd.qcut(features.volatility.rank(method="first"), 4, labels=False)
    assert within_cluster_sum_of_squares(
        scaled_features, assignments.cluster
    ) <= within_cluster_sum_of_squares(scaled_features, quartiles)
    stored_centroids = (
        pd.read_parquet(tmp_path / "cluster_centres")
        .drop(columns="part")
        .set_index("cluster")
        .sort_index()
    )
    np.testing.assert_allclose(
        stored_centroids, features.groupby(assignments.cluster).mean(), atol=1e-9
    )


def test_factors_match_principal_components(spark, data_dir, tmp_path):
    vectors = compute_return_vectors(data_dir)
    result = learning.return_factors(spark, data_dir, str(tmp_path)).toPandas()
    factors = result.pivot(index="date", columns="factor", values="factor_value")
    loadings = pd.read_parquet(tmp_path / "factor_loadings").pivot(
        index="symbol", columns="factor", values="loading"
    )
    explained_variance_ratios = np.linalg.svd(vectors, compute_uv=False)[:3] ** 2 / len(
        vectors
    )
    np.testing.assert_allclose(factors.T @ factors, np.eye(3), atol=1e-9)
    np.testing.assert_allclose(loadings, vectors @ factors, atol=1e-9)
    np.testing.assert_allclose(
        (loadings**2).mean(), explained_variance_ratios, rtol=1e-6
    )
    np.testing.assert_allclose(
        result.groupby("factor").explained_share.max(),
        explained_variance_ratios,
        rtol=1e-6,
    )


def test_factors_handle_multi_decade_history(spark, tmp_path):
    dates = weekdays(dt.date(1985, 1, 1), dt.date(2023, 12, 31))
    returns = pd.DataFrame(
        np.random.default_rng(4).normal(0, 0.01, (len(dates), 4)), dates
    ).add_prefix("S")
    data_dir = write_market_tables(
        tmp_path, daily_bars=make_archive_rows(100 * (1 + returns).cumprod())
    )
    result = learning.return_factors(spark, data_dir).toPandas()
    assert len(result) == 3 * (len(dates) - 1) > 30_000
    explained_variance_ratios = (
        np.linalg.svd(compute_return_vectors(data_dir), compute_uv=False)[:3] ** 2 / 4
    )
    np.testing.assert_allclose(
        result.groupby("factor").explained_share.max(),
        explained_variance_ratios,
        rtol=1e-6,
    )


def test_infers_industry_for_unlabelled_and_mislabelled_stocks(spark, tmp_path):
    rng = np.random.default_rng(2)
    sector_returns = np.tile(rng.normal(0, 0.01, (len(DATES), 3)), 6)
    closes = (
        100
        * (
            1
            + make_symbol_frame(
                sector_returns + rng.normal(0, 0.02, sector_returns.shape)
            )
        ).cumprod()
    ).assign(FLAT=5.0)
    true_labels = {f"S{i}": f"Sector {i % 3}" for i in range(18)}
    labels = {
        symbol: industry
        for symbol, industry in true_labels.items()
        if symbol not in ("S0", "S1")
    }
    labels |= {"S3": "Sector 2", "S4": "Its own"}
    stocks = [
        (symbol, symbol, industry, "EQ", symbol) for symbol, industry in labels.items()
    ]
    data_dir = write_market_tables(
        tmp_path, daily_bars=make_archive_rows(closes), stocks=stocks
    )
    most_common_label = "Sector 2"
    expected = [
        (symbol, labels.get(symbol), industry)
        for symbol, industry in (true_labels | {"FLAT": most_common_label}).items()
    ]
    assert sorted(
        map(tuple, learning.infer_missing_industry(spark, data_dir).collect())
    ) == sorted(expected)


def test_recovers_hidden_regimes(spark, tmp_path):
    rng = np.random.default_rng(3)
    is_turbulent = generate_volatility_regimes(rng, 15)
    volatility = 0.01 + 0.02 * is_turbulent
    closes = 100 * (1 + volatility * rng.normal(size=is_turbulent.shape)).cumprod()
    ranges = volatility * rng.lognormal(0.5, 0.3, is_turbulent.shape)
    data_dir = write_market_tables(
        tmp_path / "in", daily_bars=make_archive_rows(closes, ranges)
    )
    labels = learning.market_regimes(spark, data_dir, str(tmp_path)).toPandas()
    predicted_turbulent = (
        labels.pivot(index="date", columns="symbol", values="regime")[
            is_turbulent.columns
        ]
        == "turbulent"
    )
    assert (predicted_turbulent.values == is_turbulent.values).mean() > 0.93
    assert (
        pd.read_parquet(tmp_path / "regime_model")
        .stay_probability.between(0.93, 0.995)
        .all()
    )


def test_assigns_regime_to_every_daily_bar(spark, awkward):
    labels = learning.market_regimes(spark, awkward).toPandas()
    daily_bars = run_sql_definition(awkward, "archive_days")
    assert sorted(zip(labels.symbol, labels.date, strict=True)) == sorted(
        zip(daily_bars.symbol, daily_bars.date, strict=True)
    )
    assert labels.turbulent_probability.between(0, 1).all()
