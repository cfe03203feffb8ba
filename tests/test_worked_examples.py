"""Test batch jobs on small synthetic datasets against hand-calculated results."""

import datetime as dt

import pandas as pd
import pytest

from tests.markets import (
    make_archive_rows,
    minute_lines,
    add_row_ids,
    create_stocks_df,
    weekdays,
    write_market_tables,
)
from wickworks.operators.bars import minute_bars
from wickworks.operators.intraday import volume_at_price
from wickworks.plans import history, quality

WEEK = weekdays(dt.date(2023, 1, 2), dt.date(2023, 1, 6))


def test_company_history_follows_renames_and_separates_reused_symbols(spark, tmp_path):
    closes = {
        "OLD": [1, 2, None, None, 90],
        "MID": [None, None, 3, None, None],
        "NEW": [None, None, None, 4, 5],
    }
    renames = [("OLD", WEEK[2], "MID"), ("MID", WEEK[3], "NEW")]
    data_dir = write_market_tables(
        tmp_path,
        daily_bars=make_archive_rows(pd.DataFrame(closes, WEEK)),
        corporate_actions=add_row_ids(
            (old, date, "rename", None, None, new, None) for old, date, new in renames
        ),
    )
    history_df = history.company_history(spark, data_dir).orderBy("symbol", "date")
    assert list(
        map(
            tuple,
            history_df.select("symbol", "traded_as", "close", "prev_close").collect(),
        )
    ) == [
        ("NEW", "OLD", 1, None),
        ("NEW", "OLD", 2, 1),
        ("NEW", "MID", 3, 2),
        ("NEW", "NEW", 4, 3),
        ("NEW", "NEW", 5, 4),
        ("OLD", "OLD", 90, None),
    ]


def test_survivorship_bias_is_positive_when_gainer_replaces_loser(spark, tmp_path):
    month_ends = [dt.date(2023, 1, 31), dt.date(2023, 2, 28)]
    closes = pd.DataFrame(
        {"STAYS": [100.0, 100.0], "LEAVES": [100.0, 50.0], "JOINS": [100.0, 200.0]},
        month_ends,
    )
    snapshots = {
        dt.date(2023, 1, 1): ["STAYS", "LEAVES"],
        dt.date(2023, 7, 1): ["STAYS", "JOINS"],
    }
    stock_rows = [
        (date, symbol, "Mills", symbol, "EQ", symbol)
        for date, symbols in snapshots.items()
        for symbol in symbols
    ]
    data_dir = write_market_tables(
        tmp_path,
        daily_bars=make_archive_rows(closes),
        stock_list=add_row_ids(stock_rows),
    )
    (february,) = history.survivorship_bias(spark, data_dir).collect()
    assert (february.listed_return, february.survivor_return, february.bias) == (
        -0.25,
        0.5,
        0.75,
    )


def test_implied_spread_reflects_bid_ask_bounce_and_is_zero_for_constant_close(
    spark, tmp_path
):
    closes = pd.DataFrame(
        {"BOUNCES": [100.0, 101.0, 100.0, 101.0, 100.0], "STEADY": [100.0] * 5}, WEEK
    )
    liquidity_df = history.liquidity_measures(
        spark, write_market_tables(tmp_path, daily_bars=make_archive_rows(closes))
    )
    bouncing_row, steady_row = liquidity_df.orderBy("symbol").collect()
    assert bouncing_row.implied_spread == pytest.approx(
        2 * (1 / 100 + 1 / 101) / 3**0.5
    )
    assert (
        steady_row.implied_spread,
        steady_row.price_impact,
        steady_row.unchanged_share,
    ) == (0, 0, 1)


def test_survivorship_bias_accounts_for_splits_and_renames(spark, tmp_path):
    month_ends = [dt.date(2023, 1, 31), dt.date(2023, 2, 28)]
    rename_date = dt.date(2023, 2, 10)
    closes = {
        "OLD": [100.0, None],
        "NEW": [None, 55.0],
        "LEAVES": [100.0, 55.0],
        "STAYS": [100.0, 110.0],
    }
    snapshots = {
        dt.date(2023, 1, 1): ["OLD", "LEAVES", "STAYS"],
        dt.date(2023, 7, 1): ["NEW", "STAYS"],
    }
    stock_rows = [
        (date, symbol, "Mills", symbol, "EQ", symbol)
        for date, symbols in snapshots.items()
        for symbol in symbols
    ]
    splits = [
        (symbol, dt.date(2023, 2, 20), "split", 2.0, None, None, None)
        for symbol in ("NEW", "LEAVES")
    ]
    data_dir = write_market_tables(
        tmp_path,
        daily_bars=make_archive_rows(pd.DataFrame(closes, month_ends)),
        stock_list=add_row_ids(stock_rows),
        corporate_actions=add_row_ids(
            [("OLD", rename_date, "rename", None, None, "NEW", None), *splits]
        ),
    )
    (february,) = history.survivorship_bias(spark, data_dir).drop("month").collect()
    assert tuple(february) == pytest.approx((3, 0.1, 2, 0.1, 0))


def test_liquidity_uses_split_adjusted_spread_and_unadjusted_turnover(spark, tmp_path):
    closes = pd.DataFrame(
        {"PLAIN": [100, 102, 100, 102, 100], "SPLITS": [100, 102, 50, 51, 50]},
        WEEK,
        dtype=float,
    )
    split = ("SPLITS", WEEK[2], "split", 2.0, None, None, None)
    data_dir = write_market_tables(
        tmp_path,
        daily_bars=make_archive_rows(closes),
        corporate_actions=add_row_ids([split]),
    )
    baseline_row, split_row = (
        history.liquidity_measures(spark, data_dir).orderBy("symbol").collect()
    )
    assert split_row.implied_spread == pytest.approx(baseline_row.implied_spread)
    assert (baseline_row.mean_turnover, split_row.mean_turnover) == (101_000, 63_250)


def test_event_study_tracks_company_across_rename(spark, tmp_path):
    closes = {
        "OLD": [10.0, 10.0, None, None, None],
        "NEW": [None, None, 12.0, 12.0, 12.0],
        "OTHER": [10.0] * 5,
    }
    rename = add_row_ids([("OLD", WEEK[2], "rename", None, None, "NEW", None)])
    data_dir = write_market_tables(
        tmp_path,
        daily_bars=make_archive_rows(pd.DataFrame(closes, WEEK)),
        corporate_actions=rename,
    )
    study_df = (
        history.action_event_study(spark, data_dir)
        .where("kind = 'rename'")
        .select("day_offset", "mean_excess")
    )
    assert dict(study_df.collect()) == pytest.approx({-1: 0, 0: 0.1, 1: 0, 2: 0})


def test_split_audit_assigns_status_to_every_announced_split(spark, tmp_path):
    splits = [
        ("A", WEEK[0] - dt.timedelta(9)),
        *[("A", WEEK[day]) for day in (0, 1, 2, 4)],
        ("B", WEEK[1]),
    ]
    data_dir = write_market_tables(
        tmp_path,
        daily_bars=make_archive_rows(
            pd.DataFrame({"A": [100.0, 50.0, 50.0, 10.0]}, WEEK[:4])
        ),
        corporate_actions=add_row_ids(
            (*split, "split", 2.0, None, None, None) for split in splits
        ),
    )
    statuses = [
        row.status
        for row in quality.split_audit(spark, data_dir)
        .orderBy("symbol", "date")
        .collect()
    ]
    assert statuses == [
        *["unverifiable"] * 2,
        "confirmed",
        "contradicted",
        "unannounced",
        *["unverifiable"] * 2,
    ]


def test_value_area_excludes_low_volume_tails(spark):
    volume_by_price = {90: 10, 95: 20, 100: 45, 105: 15, 110: 10}
    bars = [
        ("A", "2024-01-01 04:00:00", *[price] * 4, volume)
        for price, volume in volume_by_price.items()
    ]
    (profile,) = volume_at_price(
        minute_bars(minute_lines(spark, bars), create_stocks_df(spark, "A"))
    ).collect()
    assert (
        profile.volume,
        profile.value_low,
        profile.busiest_price,
        profile.value_high,
    ) == (100, 95, 100, 105)


def test_late_bar_revises_close_only_if_last_of_day(spark, tmp_path):
    bars = [(5, "10", 2), (4, "20", 3), (6, "30", 4)]
    lines = [
        (
            "A_minute.csv",
            f"2024-01-01 0{hour}:00:00",
            *[close] * 4,
            "1",
            None,
            dt.date(2024, month, 1),
        )
        for hour, close, month in bars
    ]
    data_dir = write_market_tables(
        tmp_path,
        minute_lines=add_row_ids(lines),
        stocks=[("A", "A Ltd.", "Mills", "EQ", "1")],
    )
    revisions = (
        quality.delivery_revisions(spark, data_dir).orderBy("delivered_on").collect()
    )
    assert [
        (row.close_before, row.close_after, row.volume_after) for row in revisions
    ] == [(10, 10, 2), (10, 30, 3)]
