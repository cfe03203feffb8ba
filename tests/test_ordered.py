"""Test that chunked series give the same results as a single window over the full series."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, median

from tests.comparing import assert_same_rows, run_sql
from wickworks.operators import intraday, quality
from wickworks.operators.ordered import (
    CHUNK_COLUMN,
    ChunkedSeries,
    compute_exact_medians,
    running_count,
    running_max,
    running_sum,
)
from wickworks.plans.inputs import MarketData
from wickworks.plans.sql import load_sql
from wickworks.session import create_literal_df


def full_series_window():
    return Window.partitionBy("key").orderBy("step")


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(1)
    lengths = {"hot": 200, "lone": 1, "pair": 2, "usual": 40, "other": 57}
    records = [
        (key, step, rng.randrange(-50, 50))
        for key, length in lengths.items()
        for step in range(length)
    ]
    rng.shuffle(records)
    return create_literal_df(spark, records, "key string, step int, value bigint")


@pytest.mark.parametrize("pieces", [1, 7, 100])
def test_sliding_windows_span_chunk_boundaries(rows, pieces):
    def add_sliding_sum(df, window):
        return df.withColumn("around", F.sum("value").over(window.rowsBetween(-9, 4)))

    chunked_df = ChunkedSeries(rows, ["key"], ["step"], pieces).sliding(
        add_sliding_sum, before=9, after=4
    )
    assert_same_rows(
        chunked_df.drop(CHUNK_COLUMN), add_sliding_sum(rows, full_series_window())
    )


@pytest.mark.parametrize("pieces", [1, 7, 100])
def test_running_aggregates_span_chunk_boundaries(rows, pieces):
    series = ChunkedSeries(rows, ["key"], ["step"], pieces)
    chunked_df = series.running(
        total=running_sum("value"), peak=running_max("value"), position=running_count()
    )
    aggregates = {"total": F.sum, "peak": F.max, "position": count}
    expected_df = rows.withColumns(
        {
            name: agg_fn("value").over(full_series_window())
            for name, agg_fn in aggregates.items()
        }
    )
    assert_same_rows(chunked_df.drop(CHUNK_COLUMN), expected_df)


def test_hot_key_is_split_into_small_chunks(rows):
    chunk_sizes_df = (
        ChunkedSeries(rows, ["key"], ["step"], 10)
        .rows.groupBy("key", CHUNK_COLUMN)
        .count()
    )
    assert chunk_sizes_df.agg(F.max("count")).first()[0] <= 35


def test_jobs_match_sql_when_chunks_are_shorter_than_windows(spark, awkward):
    bars_df = MarketData(spark, awkward).minute_bars
    results = {
        "intraday_indicators": intraday.intraday_indicators(
            quality.deduplicate_bars(bars_df), pieces=150
        ),
        "price_spike_filter": quality.detect_price_spikes(bars_df, pieces=150),
    }
    for name, result_df in results.items():
        assert_same_rows(result_df, run_sql(awkward, load_sql(name)))


def test_medians_are_exact_in_small_large_and_tied_groups(spark):
    rng = random.Random(2)
    groups = {
        "one": [3.0],
        "even": [4.0, 1.0, 2.0, 9.0],
        "large odd": [rng.gauss(0, 1) for _ in range(20_001)],
        "large even": [rng.expovariate(1) for _ in range(1000)],
        "mostly tied": [rng.choice([0.0, 0.0, rng.gauss(0, 1)]) for _ in range(9000)],
        "two halves": [-1.0, 5.0] * 3000,
    }
    records = [(key, value) for key, values in groups.items() for value in values]
    df = create_literal_df(spark, records, "key string, value double").repartition(5)
    expected_df = df.groupBy("key").agg(
        count("*").alias("count"), median("value").alias("median")
    )
    assert_same_rows(
        compute_exact_medians(df, ["key"], "value"), expected_df, tolerance=1e-15
    )
