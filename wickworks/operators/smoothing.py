"""Exponentially smoothed indicators, which depend on a symbol's full history."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from wickworks.functions.prices import as_double, close_change, true_range
from wickworks.operators.bars import with_prev_close
from wickworks.operators.per_symbol import Arrays, apply_per_symbol

MACD_SCHEMA = (
    "ema_12 double, ema_26 double, macd double, macd_signal double, histogram double"
)
MACD_AVERAGES = ("ema_12", "ema_26", "macd_signal")


def _compute_ema(values: np.ndarray, alpha: float) -> np.ndarray:
    """Compute the exponential moving average (EMA) with smoothing factor ``alpha``, seeded with the first value."""
    return pd.Series(values).ewm(alpha=alpha, adjust=False).mean().to_numpy()


def compute_macd(
    closes: np.ndarray, initial_emas: Sequence[float] | None = None
) -> Arrays:
    """Compute the ``MACD_SCHEMA`` columns, resuming from ``initial_emas`` (in ``MACD_AVERAGES`` order) if given."""

    def compute_seeded_ema(values: np.ndarray, span: int, seed: float) -> np.ndarray:
        return _compute_ema(np.concatenate([[seed], values]), 2 / (span + 1))[1:]

    fast_seed, slow_seed, signal_seed = initial_emas or (closes[0], closes[0], 0.0)
    fast = compute_seeded_ema(closes, 12, fast_seed)
    slow = compute_seeded_ema(closes, 26, slow_seed)
    macd_line = fast - slow
    signal = compute_seeded_ema(macd_line, 9, signal_seed)
    return {
        "ema_12": fast,
        "ema_26": slow,
        "macd": macd_line,
        "macd_signal": signal,
        "histogram": macd_line - signal,
    }


def macd(daily_bars: DataFrame) -> DataFrame:
    """Compute the fast and slow EMAs of the close, the MACD line, signal line and histogram for each symbol."""

    def compute_for_symbol(history: Arrays) -> Arrays:
        return {"date": history["date"], **compute_macd(history["close"])}

    closes_df = daily_bars.select("symbol", "date", as_double("close").alias("close"))
    return apply_per_symbol(closes_df, compute_for_symbol, f"date date, {MACD_SCHEMA}")


def compute_smoothed_rsi_atr(daily_bars: DataFrame, period: int = 14) -> DataFrame:
    """Compute RSI and ATR with Wilder's smoothing, seeded with the simple mean of the first ``period`` changes."""

    def apply_wilder_smoothing(values: np.ndarray) -> np.ndarray:
        if len(values) < period:
            return values[:0]
        return _compute_ema(
            np.concatenate([[values[:period].mean()], values[period:]]), 1 / period
        )

    def compute_for_symbol(history: Arrays) -> Arrays:
        return {
            "date": history["date"][period - 1 :],
            "gain": apply_wilder_smoothing(np.maximum(history["change"], 0)),
            "loss": apply_wilder_smoothing(np.maximum(-history["change"], 0)),
            "smoothed_atr": apply_wilder_smoothing(history["true_range"]),
        }

    changes_df = (
        with_prev_close(daily_bars)
        .where(col("prev_close").isNotNull())
        .select(
            "symbol",
            "date",
            close_change().alias("change"),
            true_range().alias("true_range"),
        )
    )
    smoothed_df = apply_per_symbol(
        changes_df,
        compute_for_symbol,
        "date date, gain double, loss double, smoothed_atr double",
    )
    gain, loss = col("gain"), col("loss")
    rsi = when(loss == 0, 100.0).otherwise(100 * (gain / (gain + loss)))
    return smoothed_df.select(
        "symbol", "date", rsi.alias("smoothed_rsi"), "smoothed_atr"
    )
