"""Test the physical plan properties that the core jobs rely on to scale."""

import re
from itertools import pairwise

import pytest

from tests.comparing import assert_same_rows, get_physical_plan
from wickworks.functions.prices import OHLCV
from wickworks.operators import candles
from wickworks.plans.catalog import JOBS
from wickworks.plans.inputs import MarketData
from wickworks.plans.warehouse import Warehouse
from wickworks.session import create_literal_df, materialize


def get_shuffle_keys(plan: str) -> list[list[str]]:
    """Return the key columns of each hash shuffle, ordered from the scan upwards."""
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"Arguments: hashpartitioning\((.*)\)", plan)
    ]


def test_summary_and_indicators_use_one_scan_and_two_shuffles_of_daily_rows(
    spark, awkward
):
    plan = get_physical_plan(JOBS["all_indicators"](spark, awkward))
    assert plan.count("minute_lines.parquet") == 1
    assert get_shuffle_keys(plan) == [["file_name", "date"], ["symbol"]]
    assert "partial_min" in plan and "extra#" not in plan and "Python" not in plan


def test_minute_lines_are_aggregated_before_joining_large_stock_table(spark, awkward):
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    market = MarketData(no_broadcast_session, awkward)
    plan = get_physical_plan(candles.day_parts(market.minute_lines, market.stocks))
    assert "Broadcast" not in plan and get_shuffle_keys(plan)[0] == [
        "file_name",
        "date",
    ]


@pytest.mark.parametrize("limit, is_prefiltered", [(10**6, True), (0, False)])
def test_rebuild_does_not_shuffle_raw_minute_lines(
    spark, awkward, tmp_path, monkeypatch, limit, is_prefiltered
):
    def spy_materialize(df):
        plans.append(get_physical_plan(df))
        return materialize(df)

    plans = []
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr("wickworks.operators.joins.BROADCAST_BYTES", limit)
    monkeypatch.setattr("wickworks.plans.warehouse.materialize", spy_materialize)
    market = MarketData(no_broadcast_session, awkward)
    warehouse = Warehouse(no_broadcast_session, str(tmp_path))
    warehouse.replace_result(
        "daily_summary", market.daily_summary.filter("symbol = 'a&b'")
    )
    warehouse.rebuild(["HOT"], market.minute_lines, market.stocks)
    assert get_shuffle_keys(plans[0])[0] == ["file_name", "date", "delivered_on"]
    assert ("Broadcast" in plans[0]) == is_prefiltered
    expected_df = market.daily_summary.filter("symbol in ('a&b', 'HOT')").drop(
        "industry"
    )
    assert_same_rows(warehouse.results["daily_summary"].read(), expected_df)


def test_scan_prunes_unused_columns(spark, awkward):
    plan = get_physical_plan(
        JOBS["all_indicators"](spark, awkward).select("symbol", "date", "rsi_14")
    )
    assert (
        "ReadSchema: struct<row_id:bigint,file_name:string,date:string,close:string>"
        in plan
    )


@pytest.mark.parametrize(
    "name",
    ["period_bars", "crossover_backtest", "yearly_highs_lows", "max_drawdown", "macd"],
)
def test_restatements_are_deduplicated_before_single_shuffle_by_symbol(
    spark, awkward, name
):
    assert get_shuffle_keys(get_physical_plan(JOBS[name](spark, awkward))) == [
        ["symbol", "date"],
        ["symbol"],
    ]


def test_top_movers_applies_window_group_limit_before_shuffle(spark, awkward):
    assert "row_number(), 10, Partial" in get_physical_plan(
        JOBS["top_movers"](spark, awkward)
    )


@pytest.mark.parametrize("apart_by", [(), ("delivered_on",)])
def test_minute_lines_are_hash_aggregated_without_sort(spark, awkward, apart_by):
    market = MarketData(spark, awkward)
    plan = get_physical_plan(
        candles.day_parts(market.minute_lines, market.stocks, *apart_by)
    )
    assert "HashAggregate" in plan and "Sort" not in plan and "ObjectHash" not in plan


def test_roll_up_preserves_extreme_timestamps_and_row_ids(spark):
    epoch_micros = [-62_135_596_800 * 10**6, -1, 0, 1, 253_402_300_799 * 10**6]
    sort_keys = [
        (micros, row_id)
        for micros in epoch_micros
        for row_id in (None, -(2**63), -1, 0, 2**63 - 1)
    ]
    pairs = list(enumerate(pairwise(sort_keys)))
    rows = [
        (key, *sort_key, price)
        for key, pair in pairs
        for sort_key, price in zip(pair, (None, 2.0))
    ]
    bars_df = create_literal_df(
        spark, rows[::-1], "key int, micros bigint, row_id bigint, price float"
    ).selectExpr(
        "key",
        "row_id",
        "timestamp_micros(micros) as datetime",
        *[f"price as {name}" for name in OHLCV],
    )
    boundary_exprs = [
        expr
        for bar_col in ("first_bar", "last_bar")
        for expr in (f"unix_micros({bar_col}.datetime)", f"{bar_col}.row_id")
    ]
    actual = (
        candles.roll_up(bars_df, ["key"])
        .selectExpr("key", *boundary_exprs, "first_bar.open", "last_bar.close")
        .collect()
    )
    assert sorted(map(tuple, actual)) == [
        (key, *first, *last, None, 2.0) for key, (first, last) in pairs
    ]
