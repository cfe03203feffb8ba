"""Backtests of simple trading rules on each symbol's daily history, ignoring transaction costs."""

import itertools
import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lag,
    lit,
    max_by,
    min_by,
    product,
    struct,
    when,
)

from wickworks.functions.prices import TOLERANCE, as_double, exceeds, simple_return
from wickworks.functions.windows import date_window, preceding_window, cumulative_window
from wickworks.operators.bars import with_prev_close
from wickworks.operators.indicators import atr, moving_average
from wickworks.operators.per_symbol import Arrays, apply_per_symbol
from wickworks.operators.signals import with_prior_day_count


def crossover_backtest(
    daily_bars: DataFrame,
    fast_periods: Sequence[int] = (5, 10, 20),
    slow_periods: Sequence[int] = (50, 100, 200),
) -> DataFrame:
    """Backtest each period pair, holding a symbol when the prior day's fast moving average exceeded the slow one.

    Each rule adds columns rather than rows, so the bars are sorted once regardless of the parameter grid size.
    """
    rules = {
        f"{fast}_{slow}": (fast, slow)
        for fast, slow in itertools.product(fast_periods, slow_periods)
    }
    window = date_window()
    history = cumulative_window(window)
    averages = {
        f"average_{period}": moving_average(period, window)
        for period in {*fast_periods, *slow_periods}
    }
    position_cols = {}
    equity_cols = {}
    ratio_cols = {}
    rule_metrics = []
    for rule, (fast, slow) in rules.items():
        held, entered, equity, ratio = (
            f"{name}_{rule}" for name in ("held", "entered", "equity", "ratio")
        )
        position_cols[held] = lag(
            exceeds(f"average_{fast}", f"average_{slow}"), 1, False
        ).over(window)
        equity_cols[entered] = col(held) & ~lag(held, 1, False).over(window)
        equity_cols[equity] = product(
            when(col(held), col("growth")).otherwise(1.0)
        ).over(history)
        ratio_cols[ratio] = col(equity) / F.max(equity).over(history)
        rule_metrics.append(
            struct(
                lit(fast).alias("fast_period"),
                lit(slow).alias("slow_period"),
                count_if(held).cast("int").alias("days_held"),
                count_if(entered).cast("int").alias("entry_count"),
                max_by(equity, "date").alias("final_equity"),
                F.min(ratio).alias("worst_ratio"),
            )
        )
    buy_and_hold = as_double(max_by("close", "date")) / min_by("close", "date")
    return (
        daily_bars.withColumns(
            {**averages, "growth": as_double("close") / lag("close").over(window)}
        )
        .withColumns(position_cols)
        .withColumns(equity_cols)
        .withColumns(ratio_cols)
        .groupBy("symbol")
        .agg(
            array(*rule_metrics).alias("outcomes"),
            buy_and_hold.alias("buy_hold_equity"),
        )
        .select("symbol", inline("outcomes"), "buy_hold_equity")
    )


def backtest_trailing_stop(
    daily_bars: DataFrame, breakout_days: int = 20, atr_multiple: float = 3
) -> DataFrame:
    """Backtest entering on a new closing high and exiting when the close falls below an ATR trailing stop."""
    is_new_high = col("close") > F.max("close").over(
        preceding_window(date_window(), breakout_days)
    )
    signals = with_prior_day_count(with_prev_close(daily_bars)).select(
        "symbol",
        "date",
        "close",
        ((col("earlier_days") >= breakout_days) & is_new_high).alias("breakout"),
        (as_double("close") - atr_multiple * atr()).alias("stop"),
    )
    trades = apply_per_symbol(
        signals,
        _simulate_trades,
        "entry_date date, entry_close float, exit_date date, exit_close float, last_stop double",
    )
    trade_return = simple_return("exit_close", "entry_close").alias("trade_return")
    return trades.select(
        "symbol",
        "entry_date",
        "entry_close",
        "exit_date",
        "exit_close",
        trade_return,
        "last_stop",
    )


def _simulate_trades(history: Arrays) -> Arrays:
    entries, exits, stops = [], [], []
    rows = zip(
        *(history[name].tolist() for name in ("close", "breakout", "stop")), strict=True
    )
    for day, (close, breakout, stop) in enumerate(rows):
        if len(entries) == len(exits):
            if breakout:
                entries.append(day)
                stops.append(stop)
        elif stops[-1] - close > TOLERANCE:
            exits.append(day)
        else:
            stops[-1] = max(stops[-1], stop)
    exit_padding = (0, len(entries) - len(exits))
    return {
        "entry_date": history["date"][entries],
        "entry_close": history["close"][entries],
        "exit_date": np.pad(
            history["date"][exits], exit_padding, constant_values=np.datetime64("NaT")
        ),
        "exit_close": np.pad(
            history["close"][exits], exit_padding, constant_values=math.nan
        ),
        "last_stop": np.array(stops),
    }
