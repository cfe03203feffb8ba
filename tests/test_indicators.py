"""Tests for the daily summary and the five indicators, using inputs small enough to verify by hand."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, avg, xxhash64

from tests.comparing import assert_same_rows
from tests.markets import minute_lines, create_stocks_df
from wickworks.functions.windows import (
    date_window,
    aggregate_in_blocks,
    rolling_mean,
    trailing_window,
)
from wickworks.operators import indicators
from wickworks.operators.candles import daily_summary, intraday_candles
from wickworks.plans.inputs import MarketData
from wickworks.session import create_literal_df

START_DATE = dt.date(2024, 1, 1)


def compute_daily_indicators(spark, bars):
    """Compute the daily summary and indicators for a single stock with one bar per day."""
    lines_df = minute_lines(
        spark,
        [
            ("A", f"{START_DATE + dt.timedelta(day)} 04:00:00", *bar)
            for day, bar in enumerate(bars)
        ],
    )
    return (
        indicators.with_indicators(
            daily_summary(lines_df, create_stocks_df(spark, "A"))
        )
        .orderBy("date")
        .toPandas()
    )


def test_indicators_match_hand_computed_values(spark):
    bars = [
        (10, 12, 9, 11, 100),
        (11, 13, 10, 12, 200),
        (0, 12, 9, 12, 50),
        (12, 12, 9, 10, None),
        (10, 10.1, 9, 9.1, 7),
    ]
    expected = {
        "prev_close": [np.nan, 11, 12, 12, 10],
        "absolute_change": [1, 1, 12, -2, -0.9],
        "percentage_change": [0.1, 0.090909, 0, -0.166667, -0.09],
        "moving_average": [11, 11.5, 11.666667, 11.25, 10.82],
        "rsi_14": [100, 100, 100, 33.333333, 25.641028],
        "bollinger_upper": [np.nan, 12.914214, 12.821367, 13.164854, 13.359291],
        "bollinger_lower": [np.nan, 10.085786, 10.511966, 9.335146, 8.280709],
        "atr": [3, 3, 3, 3, 2.62],
        "obv": [0, 200, 200, 200, 193],
    }
    actual = compute_daily_indicators(spark, bars)
    for column, values in expected.items():
        np.testing.assert_allclose(
            actual[column], values, atol=1e-6, rtol=0, err_msg=column
        )


def test_moving_average_includes_current_and_fifty_preceding_days(spark):
    assert (
        compute_daily_indicators(
            spark, [[close] * 5 for close in range(1, 61)]
        ).moving_average.iloc[-1]
        == 35
    )


def test_outlier_outside_window_does_not_affect_indicators(spark):
    price = float(np.float32(10.1))
    last_row = compute_daily_indicators(
        spark, [[3e38, 3e38, 1e-30, 3e38, 1]] + [[price] * 5] * 60
    ).iloc[-1]
    assert (
        last_row.moving_average,
        last_row.bollinger_upper,
        last_row.bollinger_lower,
    ) == (price, price, price)
    assert (last_row.rsi_14, last_row.atr) == (100, 0)


def test_open_and_close_are_selected_by_timestamp_then_row_id_even_if_unparseable(
    spark,
):
    lines_df = minute_lines(
        spark,
        [
            ("A", "2024-01-01 09:00:00", 5, 6, 4, 5, 1),
            ("A", "2024-01-01 09:30:00+05:30", "x", 9, 3, 1, 2),
            ("A", "2024-01-01 04:00:00", 2, None, None, 2, None),
            ("A", "2024-01-01T09:00:00Z", 7, 8, 6, 7, 4),
        ],
    )
    (summary,) = daily_summary(lines_df, create_stocks_df(spark, "A")).collect()
    assert (summary.open, summary.high, summary.low, summary.close, summary.volume) == (
        None,
        9,
        3,
        7,
        7,
    )
    assert (summary.absolute_change, summary.percentage_change) == (None, 0)


def test_indicators_are_independent_of_other_symbols_and_row_order(spark, awkward):
    market = MarketData(spark, awkward)
    single_symbol_df = (
        market.minute_lines.where("file_name = 'HOT_minute.csv'")
        .orderBy(xxhash64("row_id"))
        .repartition(7)
    )
    assert_same_rows(
        indicators.with_indicators(daily_summary(single_symbol_df, market.stocks)),
        indicators.with_indicators(market.daily_summary).where("symbol = 'HOT'"),
    )


@pytest.mark.parametrize("rows", [1, 9, 10, 11, 40, 57])
def test_blockwise_aggregation_matches_sliding_window(spark, rows):
    closes = [day * 37 % 101 if day % 60 > 24 else None for day in range(260)]
    records = [
        (f"S{day % 2}", START_DATE + dt.timedelta(day), close)
        for day, close in enumerate(closes)
    ]
    daily_df = create_literal_df(
        spark, records, "symbol string, date date, close float"
    )
    blockwise_exprs = {
        "mean": rolling_mean("close", date_window(), rows),
        "earlier_low": array_min(
            array(
                *aggregate_in_blocks(F.min("close").over, date_window(), rows, skip=2)
            )
        ),
    }
    sliding_exprs = {
        "mean": avg("close").over(trailing_window(date_window(), rows)),
        "earlier_low": F.min("close").over(date_window().rowsBetween(-rows - 1, -2)),
    }
    assert_same_rows(
        daily_df.withColumns(blockwise_exprs), daily_df.withColumns(sliding_exprs)
    )


def test_rejects_invalid_periods_and_candle_intervals(spark, empty):
    market = MarketData(spark, empty)
    with pytest.raises(ValueError, match="not negative"):
        indicators.compute_moving_averages(market.archive_days, [5, -1])
    with pytest.raises(ValueError, match="multiple of the narrowest"):
        intraday_candles(market.minute_bars, [5, 12])
