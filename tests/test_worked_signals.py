"""Test signals and risk measures on synthetic series against hand-calculated results."""

import datetime as dt

from pytest import approx

from wickworks.operators import indicators, risk, signals
from wickworks.session import create_literal_df

DAILY_BARS_SCHEMA = "symbol string, date date, open float, high float, low float, close float, volume bigint"
RETURNS_SCHEMA = "symbol string, date date, daily_return double"


def day(offset: int) -> dt.date:
    return dt.date(2023, 1, 1) + dt.timedelta(offset)


def create_daily_bars_df(spark, closes, volumes=None):
    bars = enumerate(zip(closes, volumes or [10] * len(closes), strict=True))
    return create_literal_df(
        spark,
        [("A", day(offset), *[close] * 4, volume) for offset, (close, volume) in bars],
        DAILY_BARS_SCHEMA,
    )


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.drop("symbol").collect()))


def test_crossover_is_counted_once_when_averages_are_temporarily_equal(spark):
    crossovers_df = signals.find_moving_average_crossovers(
        create_daily_bars_df(spark, [9, 6, 3, 3, 3, 6, 9, 3, 3]), fast=1, slow=2
    )
    assert rows(crossovers_df) == [(day(5), "golden", 4.5, 4), (day(8), "death", 3, 5)]


def test_rsi_episode_spans_consecutive_overbought_or_oversold_days(spark):
    episodes_df = signals.find_rsi_extreme_episodes(
        create_daily_bars_df(spark, [*range(100, 116), 102, 67])
    )
    assert rows(episodes_df) == [
        (day(14), day(15), "overbought", 2, 100, False),
        (day(17), day(17), "oversold", 1, approx(100 * 12 / (12 + 13 + 35)), True),
    ]


def test_bollinger_squeeze_reports_first_breakout(spark):
    closes = [120] + [100] * 21 + [90]
    assert rows(
        signals.find_bollinger_squeezes(create_daily_bars_df(spark, closes), lookback=1)
    ) == [(day(20), 0, day(22), "down")]


def test_new_price_extreme_on_low_volume_is_obv_divergence(spark):
    bars_df = create_daily_bars_df(
        spark, [10, 12, 11, 13, 14, 9], [0, 100, 80, 10, 500, 5]
    )
    assert rows(signals.find_obv_divergences(bars_df, lookback=2)) == [
        (day(3), "bearish", 13, 30, 100),
        (day(5), "bullish", 9, 525, 30),
    ]


def test_volume_spike_exceeds_three_times_trailing_median(spark):
    bars_df = create_daily_bars_df(spark, [1] * 9, [10, 20, 45, 10, 10, 31, 10, 10, 40])
    actions_df = create_literal_df(
        spark, [("A", day(11))], "symbol string, ex_date date"
    )
    spikes_df = signals.detect_volume_spikes(bars_df, actions_df, lookback=2)
    assert rows(spikes_df) == [(day(5), 31, 10, 3.1, False), (day(8), 40, 10, 4, True)]


def test_signal_forward_returns_include_all_days_baseline(spark):
    forward_returns_df = signals.summarize_signal_forward_returns(
        create_daily_bars_df(spark, [100] * 51 + [50, 100]), horizons=[1]
    )
    assert rows(forward_returns_df) == [
        ("any_day", 1, 2, 0.25, 0.25, 0.5),
        ("below_band", 1, 1, 1, 1, 1),
        ("overbought", 1, 1, -0.5, -0.5, 0),
        ("oversold", 1, 1, 1, 1, 1),
    ]


def test_rolling_beta_and_alpha_use_equal_weighted_market_return(spark):
    market_returns = [(day(offset), (offset % 7 - 3) / 100) for offset in range(60)]
    coefficients = {"A": (1.5, 0.001), "B": (0.5, -0.001)}
    returns = [
        (symbol, date, beta * market_return + alpha)
        for symbol, (beta, alpha) in coefficients.items()
        for date, market_return in market_returns
    ]
    assert rows(
        risk.compute_rolling_beta(create_literal_df(spark, returns, RETURNS_SCHEMA))
    ) == [
        (day(59), approx(0.5), approx(-0.001), approx(1)),
        (day(59), approx(1.5), approx(0.001), approx(1)),
    ]


def test_value_at_risk_is_fifth_worst_loss_of_previous_100_days(spark):
    daily_returns = [*[(50 - offset) / 100 for offset in range(100)], -0.45, -0.46]
    returns_df = create_literal_df(
        spark,
        [
            ("A", day(offset), daily_return)
            for offset, daily_return in enumerate(daily_returns)
        ],
        RETURNS_SCHEMA,
    )
    assert rows(risk.value_at_risk(returns_df)) == [
        (day(100), -0.45, 0.45, approx(0.47), False),
        (day(101), -0.46, 0.45, approx(0.47), True),
    ]


def test_max_drawdown_can_differ_from_longest_drawdown(spark):
    assert rows(
        risk.max_drawdown(create_daily_bars_df(spark, [8, 8, 4, 9, 8, 7, 8]))
    ) == [(0.5, day(1), day(2), day(3), 3)]


def test_stochastic_oscillator_stays_bounded_when_close_is_outside_high_low_range(
    spark,
):
    bars = [(12, 8, 10), (11, 9, 20), (9, 11, 2), (11, 9, 11)]
    bars_df = create_literal_df(
        spark,
        [("A", day(offset), 10, *bar, 1) for offset, bar in enumerate(bars)],
        DAILY_BARS_SCHEMA,
    )
    assert [row[1] for row in rows(indicators.compute_oscillators(bars_df))] == [
        50,
        100,
        0,
        50,
    ]
