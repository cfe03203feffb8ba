"""Test that jobs that explode rows scale their partition count, not their partition size, with the input."""

import math
from pathlib import Path

from tests.comparing import assert_same_rows, run_sql
from wickworks.operators import candles, risk
from wickworks.plans.inputs import MarketData
from wickworks.plans.sql import load_sql


def shrink_task_size(monkeypatch, market: MarketData, *tables: str) -> int:
    """Lower the bytes per task so the tables need more tasks than there are cores, and return the task count."""
    total_bytes = sum(
        Path(market.data_dir, f"{name}.parquet").stat().st_size for name in tables
    )
    bytes_per_task = total_bytes // (market.spark.sparkContext.defaultParallelism + 5)
    monkeypatch.setattr("wickworks.session.FILE_BYTES_PER_TASK", bytes_per_task)
    return math.ceil(total_bytes / bytes_per_task)


def test_intraday_candles_partition_count_scales_with_input_size(
    spark, awkward, monkeypatch
):
    market = MarketData(spark, awkward)
    expected_partitions = shrink_task_size(
        monkeypatch, market, "minute_lines", "stocks"
    )
    result_df = candles.intraday_candles(market.minute_bars)
    assert result_df.rdd.getNumPartitions() == expected_partitions
    assert_same_rows(result_df, run_sql(awkward, load_sql("intraday_candles")))


def test_52_week_highs_lows_partition_count_scales_with_input_size(
    spark, awkward, monkeypatch
):
    market = MarketData(spark, awkward)
    expected_partitions = shrink_task_size(monkeypatch, market, "daily_bars")
    result_df = risk.yearly_highs_lows(market.archive_days)
    assert result_df.rdd.getNumPartitions() == expected_partitions
    assert_same_rows(result_df, run_sql(awkward, load_sql("yearly_highs_lows")))
