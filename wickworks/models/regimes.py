"""Calm and turbulent regimes: one two-state hidden Markov model shared by all symbols.

The daily features are absolute return, range and volume, each standardised against the symbol's own
history. The model is fitted by Baum-Welch: tasks run the forward-backward algorithm on their symbols,
and only a small vector of sufficient statistics is aggregated between iterations. Probabilities are
smoothed over the full history, so they carry look-ahead bias and must not be used as a trading signal.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    lit,
    log,
    nullif,
    sort_array,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from wickworks.functions.prices import simple_return, true_range
from wickworks.functions.statistics import clamp
from wickworks.operators.bars import with_prev_close
from wickworks.session import create_literal_df, materialize

REGIMES = ("calm", "turbulent")
FEATURES = ("move", "range", "volume")

_SYMBOLS_PER_BATCH = 1000
_MIN_VARIANCE = 0.05


@dataclass(frozen=True)
class RegimeModel:
    """Transition probabilities and Gaussian emission parameters for each regime."""

    transitions: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    @classmethod
    def from_counts(cls, stats: np.ndarray) -> "RegimeModel":
        """Estimate a model from :func:`_compute_sufficient_stats` output, ordering regimes by ascending mean range."""
        transition_counts, day_counts, sums, sums_sq = np.split(
            stats.reshape(2, -1), [2, 3, 3 + len(FEATURES)], axis=1
        )
        transition_counts = transition_counts + 1
        day_counts = day_counts + 1e-9
        means = sums / day_counts
        variances = np.maximum(sums_sq / day_counts - means**2, _MIN_VARIANCE)
        order = np.argsort(means[:, FEATURES.index("range")], kind="stable")
        transitions = transition_counts / transition_counts.sum(axis=1, keepdims=True)
        return cls(transitions[np.ix_(order, order)], means[order], variances[order])

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = zip(
            REGIMES,
            np.diag(self.transitions),
            *self.means.T,
            *self.variances.T,
            strict=True,
        )
        moments = [
            f"{feature}_{moment} double"
            for moment in ("mean", "variance")
            for feature in FEATURES
        ]
        return create_literal_df(
            spark,
            rows,
            ", ".join(["regime string", "stay_probability double", *moments]),
        )


def build_feature_series(daily_bars: DataFrame) -> DataFrame:
    """Materialize one row per symbol with a date-sorted ``days`` array of standardised features."""
    daily_bars = with_prev_close(daily_bars).withColumn(
        "base", coalesce("prev_close", "open")
    )
    raw_features = {
        "move": sqrt(F.abs(clamp(simple_return("close", "base"), -0.15, 0.15))),
        "range": log(clamp(true_range() / col("base"), 0.0, 0.2) + 0.01),
        "volume": log(nullif(col("volume"), lit(0))),
    }
    symbol_window = Window.partitionBy("symbol")

    def standardise(name: str):
        z_score = try_divide(
            col(name) - avg(name).over(symbol_window),
            stddev_pop(name).over(symbol_window),
        )
        return clamp(coalesce(z_score, lit(0.0)), -3.0, 3.0)

    return materialize(
        daily_bars.withColumns(raw_features)
        .withColumns({name: standardise(name) for name in FEATURES})
        .groupBy("symbol")
        .agg(sort_array(collect_list(struct("date", *FEATURES))).alias("days"))
    )


def fit_regimes(
    series: DataFrame, max_iterations: int = 30, tolerance: float = 1e-4
) -> RegimeModel:
    """Run Baum-Welch until an iteration improves the mean log-likelihood per day by less than ``tolerance``."""
    initial_means = np.repeat([[-0.4], [0.8]], len(FEATURES), axis=1)
    model = RegimeModel(
        np.array([[0.97, 0.03], [0.06, 0.94]]),
        initial_means,
        np.full_like(initial_means, 0.7),
    )
    prev_log_likelihood = -np.inf
    for _ in range(max_iterations):
        totals = _aggregate_sufficient_stats(series, model)
        if not len(totals):
            break
        model = RegimeModel.from_counts(totals[2:])
        log_likelihood = totals[0] / totals[1]
        if log_likelihood - prev_log_likelihood < tolerance:
            break
        prev_log_likelihood = log_likelihood
    return model


def label_regimes(series: DataFrame, model: RegimeModel) -> DataFrame:
    """Return the most likely ``regime`` and the ``turbulent_probability`` for each symbol and date."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            features, mask = _pad_sequences(batch["days"])
            probs = _forward_backward(model, features, mask)[0][mask, 1]
            symbols = batch["symbol"].take(np.nonzero(mask)[0])
            dates = pc.struct_field(pc.list_flatten(batch["days"]), "date")
            yield pa.record_batch(
                {
                    "symbol": symbols,
                    "date": dates,
                    "turbulent_probability": probs.clip(0, 1),
                }
            )

    scored = series.mapInArrow(
        score_batches, "symbol string, date date, turbulent_probability double"
    )
    regime = when(col("turbulent_probability") > 0.5, REGIMES[1]).otherwise(REGIMES[0])
    return scored.select(
        "symbol", "date", regime.alias("regime"), "turbulent_probability"
    )


def _aggregate_sufficient_stats(series: DataFrame, model: RegimeModel) -> np.ndarray:
    def compute_batch_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            stats = _compute_sufficient_stats(model, *_pad_sequences(batch["days"]))
            yield pa.record_batch({"entry": np.arange(len(stats)), "amount": stats})

    totals = (
        series.mapInArrow(compute_batch_stats, "entry bigint, amount double")
        .groupBy("entry")
        .sum("amount")
        .collect()
    )
    return np.array([amount for _, amount in sorted(totals)])


def _compute_sufficient_stats(
    model: RegimeModel, features: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Return the log-likelihood, day count, and per-regime expected transitions, days, sums and sums of squares."""
    posterior, transition_counts, log_likelihood = _forward_backward(
        model, features, mask
    )
    weights, obs = posterior[mask].T, features[mask]
    per_regime = np.hstack(
        [
            transition_counts,
            weights.sum(axis=1, keepdims=True),
            weights @ obs,
            weights @ obs**2,
        ]
    )
    return np.concatenate([[log_likelihood, len(obs)], per_regime.ravel()])


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch.slice(start, _SYMBOLS_PER_BATCH)
            for start in range(0, len(batch), _SYMBOLS_PER_BATCH)
        )


def _pad_sequences(sequences: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a right-padded array of shape (symbol, day, feature) and a mask of the observed days."""
    lengths = pc.list_value_length(sequences).to_numpy()
    flat = pc.list_flatten(sequences)
    mask = np.arange(lengths.max()) < lengths[:, None]
    features = np.zeros((*mask.shape, len(FEATURES)))
    features[mask] = np.column_stack(
        [pc.struct_field(flat, name).to_numpy() for name in FEATURES]
    )
    return features, mask


def _forward_backward(
    model: RegimeModel, features: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the daily posterior regime probabilities, expected transition counts and log-likelihood."""
    deviance = (features[:, :, None, :] - model.means) ** 2 / model.variances + np.log(
        2 * np.pi * model.variances
    )
    density = np.where(
        mask[:, :, None], np.exp(-deviance.sum(axis=3) / 2) + 1e-300, 1.0
    )
    forward = np.empty_like(density)
    backward = np.ones_like(density)
    scale = np.empty((*mask.shape, 1))
    prior = np.full((len(density), 2), 0.5)
    for day in range(mask.shape[1]):
        joint = prior * density[:, day]
        scale[:, day] = joint.sum(axis=1, keepdims=True)
        forward[:, day] = joint / scale[:, day]
        prior = forward[:, day] @ model.transitions
    scaled_density = density / scale
    for day in range(mask.shape[1] - 1, 0, -1):
        backward[:, day - 1] = (
            scaled_density[:, day] * backward[:, day]
        ) @ model.transitions.T
    has_next = mask[:, 1:]
    transition_counts = model.transitions * (
        forward[:, :-1][has_next].T @ (scaled_density * backward)[:, 1:][has_next]
    )
    return forward * backward, transition_counts, np.log(scale[mask]).sum()
