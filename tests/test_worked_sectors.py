"""Test sector and price jobs on small synthetic datasets against hand-calculated results."""

import datetime as dt

import pandas as pd
import pytest
from pytest import approx

from tests.markets import (
    make_archive_rows,
    utc_datetime,
    add_row_ids,
    weekdays,
    write_market_tables,
)
from wickworks.plans import daily, history, intraday, quality, sectors

MON, TUE, WED, THU, FRI = WEEK = weekdays(dt.date(2024, 1, 1), dt.date(2024, 1, 5))
PRIOR_DATES = weekdays(dt.date(2023, 12, 27), dt.date(2023, 12, 29))


def rows(df, *columns) -> list[tuple]:
    return sorted(map(tuple, df.select(*columns).collect()))


@pytest.fixture(scope="module")
def market(tmp_path_factory) -> str:
    """Write tables with A and B in Mills and C in Banks. In the archive, A splits 2:1 and B pays a dividend of 10."""
    daily_values = [
        ("A", MON, 10, 12, 100),
        ("B", MON, 30, 38, 100),
        ("A", TUE, 12, 15, 0),
        ("B", TUE, "x", 40, 0),
    ]
    daily_values += [("C", MON, 0, 5, 10), ("C", FRI, 5, 4, 10)]
    lines = [
        (
            f"{symbol}_minute.csv",
            f"{date} 04:00:00",
            *map(str, (open_, close, close, close, volume)),
            None,
            FRI,
        )
        for symbol, date, open_, close, volume in daily_values
    ]
    feed_bars = [
        (0, 10.0, 0),
        (1, 10.0, 1),
        (2, 99.0, 5),
        (2, 20.0, 3),
        (24 * 60, 7.0, 2),
    ]
    actions = [
        ("A", PRIOR_DATES[1], "split", 2.0, None),
        ("B", PRIOR_DATES[2], "dividend", None, 10.0),
    ]
    filings = [
        ("A", PRIOR_DATES[0], 10),
        ("A", PRIOR_DATES[1], 99),
        ("A", PRIOR_DATES[1], 20),
        ("B", PRIOR_DATES[0], 20),
    ]
    return write_market_tables(
        tmp_path_factory.mktemp("worked"),
        stocks=[
            (symbol, symbol, "Banks" if symbol == "C" else "Mills", "EQ", symbol)
            for symbol in "ABC"
        ],
        minute_lines=add_row_ids(lines),
        daily_bars=make_archive_rows(
            pd.DataFrame(
                {"A": [20.0, 11.0, 11.0], "B": [40.0, 40.0, 33.0]}, PRIOR_DATES
            )
        ),
        corporate_actions=add_row_ids((*action, None, None) for action in actions),
        share_counts=add_row_ids(filings),
        trading_calendar=[
            (date, utc_datetime(date, 3, 45), utc_datetime(date, 10))
            for date in WEEK
            if date != WED
        ],
        bar_feed=add_row_ids(
            (
                "A",
                utc_datetime(MON, 4, minute),
                *[price] * 4,
                volume,
                utc_datetime(FRI, 0),
            )
            for minute, price, volume in feed_bars
        ),
    )


def test_sector_daily_change_uses_mean_open_and_close(spark, market):
    assert rows(sectors.sector_daily_change(spark, market), "*") == [
        ("Banks", MON, 1, 0, 5, 5, 0),
        ("Banks", FRI, 1, 5, 4, -1, -0.2),
        ("Mills", MON, 2, 20, 25, 5, 0.25),
        ("Mills", TUE, 1, 12, 15, 3, 0.25),
    ]


def test_sector_moving_average_weights_dates_equally(spark, market):
    averages = rows(
        sectors.sector_moving_average_50(spark, market),
        "industry",
        "date",
        "moving_average",
    )
    assert averages == [
        ("Banks", MON, 5),
        ("Banks", FRI, 4.5),
        ("Mills", MON, 25),
        ("Mills", TUE, 20),
    ]


def test_turnover_weights_are_null_when_sector_turnover_is_zero(spark, market):
    weights_df = sectors.sector_weight_turnover(spark, market).where(
        "industry = 'Mills'"
    )
    assert rows(weights_df, "date", "symbol", "sector_turnover", "weight") == [
        (MON, "A", 5000, 0.24),
        (MON, "B", 5000, 0.76),
        (TUE, "A", 0, None),
        (TUE, "B", 0, None),
    ]


def test_market_cap_uses_amended_share_count(spark, market):
    market_cap_df = sectors.sector_market_cap(spark, market).where(f"date = '{MON}'")
    assert rows(
        market_cap_df,
        "symbol",
        "shares_outstanding",
        "market_cap",
        "sector_cap",
        "weight",
    ) == [
        ("A", 20, 240, 1000, 0.24),
        ("B", 20, 760, 1000, 0.76),
        ("C", None, None, None, None),
    ]


def test_prices_are_back_adjusted_for_splits_and_dividends(spark, market):
    adjusted = rows(
        history.adjusted_prices(spark, market),
        "symbol",
        "date",
        "adjusted_close",
        "adjusted_volume",
    )
    assert [row[2:] for row in adjusted] == [
        (10, 2000),
        (11, 1000),
        (11, 1000),
        (30, 1000),
        (30, 1000),
        (33, 1000),
    ]


def test_sector_index_weights_adjusted_returns_by_previous_day_market_cap(
    spark, market
):
    first_return = 0.1 * 200 / (200 + 800)
    second_return = 0.1 * 800 / (220 + 800)
    assert rows(
        sectors.sector_cap_index(spark, market), "date", "index_return", "index_level"
    ) == [
        (PRIOR_DATES[1], approx(first_return), approx(1020)),
        (PRIOR_DATES[2], approx(second_return), approx(1020 * (1 + second_return))),
    ]


def test_backfilled_indicators_include_archive_history(spark, market):
    indicators_df = daily.backfill_indicators(spark, market).where(
        f"symbol = 'A' and date = '{MON}'"
    )
    assert rows(
        indicators_df, "origin", "prev_close", "moving_average", "rsi_14", "obv"
    ) == [
        (
            "minute_files",
            11,
            (20 + 11 + 11 + 12) / 4,
            approx(100 * 1 / (1 + 9)),
            -1000 + 100,
        )
    ]


def test_missing_session_gap_spans_holidays(spark, market):
    assert rows(quality.missing_sessions(spark, market), "*") == [
        ("A", THU, FRI, 2, True),
        ("B", THU, FRI, 2, True),
        ("C", TUE, THU, 2, False),
    ]


def test_top_movers_require_positive_open(spark, market):
    assert rows(
        daily.top_movers(spark, market), "date", "side", "mover_rank", "symbol"
    ) == [
        (MON, "gainer", 1, "B"),
        (MON, "gainer", 2, "A"),
        (TUE, "gainer", 1, "A"),
        (FRI, "loser", 1, "C"),
    ]


def test_market_breadth_counts_unadjusted_price_changes(spark, market):
    breadth = rows(
        history.market_breadth(spark, market),
        "date",
        "decliners",
        "unchanged",
        "advance_decline_line",
    )
    assert [row[1:] for row in breadth] == [(0, 0, 0), (1, 1, -1), (1, 1, -2)]


def test_session_vwap_applies_corrections_and_resets_daily(spark, market):
    vwap_rows = rows(
        intraday.session_vwap(spark, market),
        "datetime",
        "cumulative_volume",
        "vwap",
        "day_high",
        "day_low",
    )
    assert [row[1:] for row in vwap_rows] == [
        (0, None, 10, 10),
        (1, 10, 10, 10),
        (4, 17.5, 20, 10),
        (2, 7, 7, 7),
    ]
