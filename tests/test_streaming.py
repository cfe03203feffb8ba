"""Test streaming jobs on synthetic messages, restarting the job for each batch and replaying the last batch."""

import datetime as dt
import math
from functools import partial

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows, run_sql, unreadable
from tests.markets import (
    create_arrow_table,
    utc_datetime,
    generate_edge_case_tables,
    create_stocks_df,
)
from wickworks.plans.inputs import MarketData
from wickworks.plans.sql import load_sql
from wickworks.session import create_literal_df
from wickworks.streaming.alerts import BandAlerts, PriceJumps
from wickworks.streaming.bars import BarUpsert, LiveDailySummary, SectorTurnover
from wickworks.streaming.base import StreamJob
from wickworks.streaming.charts import LiveCandles, LiveMacd
from wickworks.streaming.indicators import IndicatorRefresh
from wickworks.streaming.monitoring import FeedHealth, ActivitySessions

MONDAY = dt.date(2024, 4, 29)
MIDNIGHT = 24 * 60


def timestamp_at_minute(minute: float) -> dt.datetime:
    return utc_datetime(MONDAY, 0, 0, 60 * minute)


def make_message(msg_id, minute, close=100.0, volume=10, symbol="A", delay=60):
    return (
        msg_id,
        symbol,
        timestamp_at_minute(minute),
        *[close] * 4,
        volume,
        timestamp_at_minute(minute) + dt.timedelta(seconds=delay),
    )


def values(df, *columns) -> list[tuple]:
    return sorted(
        tuple(row.values()) for row in df.select(*columns).toArrow().to_pylist()
    )


@pytest.fixture
def play(spark, tmp_path):
    def run(job_class, batches, *static_inputs, table="bar_feed"):
        create_job = partial(
            job_class, spark, *static_inputs, output_dir=str(tmp_path / "job")
        )
        landing_dir = tmp_path / "landing"
        landing_dir.mkdir()
        for index, batch in enumerate(batches):
            pq.write_table(
                create_arrow_table(table, batch), landing_dir / f"{index}.parquet"
            )
            create_job().follow(str(landing_dir)).awaitTermination()
        # Delete the last checkpoint commit to simulate a crash just after the batch was written.
        commits_dir = tmp_path / "job" / "progress" / "commits"
        last_batch_id = max(
            int(commit_file.name) for commit_file in commits_dir.glob("[0-9]*")
        )
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink()
        job = create_job()
        replay_query = job.follow(str(landing_dir))
        replay_query.awaitTermination()
        assert replay_query.recentProgress[0].batchId == last_batch_id
        return job

    return run


def test_upsert_keeps_highest_msg_id_regardless_of_arrival_order(spark, play):
    original = make_message(1, 0)
    correction = make_message(5, 0, close=math.inf, volume=None)
    unmatched = make_message(2, 0, symbol="a")
    batches = [
        [original, original, make_message(3, MIDNIGHT)],
        [correction],
        [make_message(4, 0, close=7.0), correction, unmatched],
    ]
    job = play(BarUpsert, batches, create_stocks_df(spark, "A"))
    bars = values(job.result(), "msg_id", "close", "volume", "version_count")
    assert bars == [(3, 100, 10, 1), (5, math.inf, None, 3)]
    assert values(job.set_aside.read(), "msg_id", "symbol") == [(2, "a")]


def test_daily_summary_excludes_superseded_bars(spark, play):
    redelivered = make_message(2, 6, close=110.0)
    batches = [
        [
            make_message(1, 5, close=999.0),
            redelivered,
            make_message(3, MIDNIGHT),
            make_message(4, 5, symbol="GHOST"),
        ],
        [
            make_message(5, 5, close=90.0, volume=-1),
            make_message(6, MIDNIGHT, close=0.0),
            make_message(7, 4),
            redelivered,
        ],
    ]
    summary_df = play(LiveDailySummary, batches, create_stocks_df(spark, "A")).result()
    assert values(summary_df, "*") == [("A", MONDAY, 100, 110, 90, 110, 20, 3, 10, 0.1)]


def test_turnover_counts_on_time_bars_in_three_sliding_windows(spark, play):
    batches = [
        [
            make_message(1, MIDNIGHT - 1, volume=1),
            make_message(2, MIDNIGHT, volume=7),
            make_message(3, 60),
        ],
        [
            make_message(4, MIDNIGHT, volume=2, delay=600),
            make_message(5, MIDNIGHT, delay=600.001),
            make_message(6, 60, close=None),
        ],
    ]
    turnover_df = play(SectorTurnover, batches, create_stocks_df(spark, "A")).result()
    assert values(turnover_df, "window_start", "bar_count", "turnover") == [
        (timestamp_at_minute(MIDNIGHT - 15), 1, 100),
        (timestamp_at_minute(MIDNIGHT - 10), 2, 300),
        (timestamp_at_minute(MIDNIGHT - 5), 2, 300),
        (timestamp_at_minute(MIDNIGHT), 1, 200),
    ]


def test_band_alerts_use_latest_bands_before_message_date(spark, play):
    friday = dt.date(2024, 4, 26)
    bands = [
        ("A", friday, 101.0, 99.0),
        ("A", MONDAY, None, None),
        ("B", MONDAY, 2.0, 1.0),
    ]
    bands = create_literal_df(
        spark,
        bands,
        "symbol string, date date, bollinger_upper double, bollinger_lower double",
    )
    batches = [
        [
            make_message(1, 9, close=102.0),
            make_message(2, 1, close=101.0),
            make_message(3, MIDNIGHT, close=500.0),
        ],
        [
            make_message(1, 9, close=102.0),
            make_message(4, 8, close=103.0),
            make_message(5, 8, close=98.0),
            make_message(6, 0, symbol="B"),
        ],
    ]
    job = play(BandAlerts, batches, bands)
    alerts = values(
        job.result(), "side", "message_count", "first_close", "band", "band_date"
    )
    assert alerts == [("above", 2, 103, 101, friday), ("below", 1, 98, 99, friday)]


def test_price_jump_is_reported_once_regardless_of_arrival_order(play):
    later = make_message(1, MIDNIGHT + 2, close=103.0)
    earlier = make_message(2, MIDNIGHT - 3)
    exactly_two_percent = make_message(3, MIDNIGHT + 2, close=102.0)
    correction = make_message(4, MIDNIGHT + 2, close=90.0)
    jumps_df = play(
        PriceJumps,
        [[later, later], [earlier, exactly_two_percent], [later, earlier, correction]],
    ).result()
    assert values(jumps_df, "msg_id", "earlier_msg_id") == [(1, 2), (4, 2)]


def test_late_bar_merges_two_sessions_across_midnight(play):
    batches = [
        [
            make_message(1, MIDNIGHT - 20),
            make_message(2, MIDNIGHT + 10),
            make_message(3, MIDNIGHT + 25.5),
            make_message(4, 0, symbol="B"),
        ],
        [make_message(5, MIDNIGHT - 5, close=None), make_message(6, MIDNIGHT - 20)],
    ]
    assert values(play(ActivitySessions, batches).result(), "*") == [
        (
            "A",
            timestamp_at_minute(MIDNIGHT - 20),
            timestamp_at_minute(MIDNIGHT + 10),
            3,
        ),
        (
            "A",
            timestamp_at_minute(MIDNIGHT + 25.5),
            timestamp_at_minute(MIDNIGHT + 25.5),
            1,
        ),
        ("B", timestamp_at_minute(0), timestamp_at_minute(0), 1),
    ]


def test_feed_health_deduplicates_redelivered_messages(play):
    late_message = make_message(1, 0, delay=601)
    batches = [
        [late_message, make_message(2, 5, delay=-1)],
        [
            late_message,
            make_message(3, 1, close=math.nan, delay=600),
            make_message(4, 59),
        ],
    ]
    assert values(play(FeedHealth, batches).result(), "*") == [
        (timestamp_at_minute(0), 4, 3, 1, 1, 1, 400, 601),
        (timestamp_at_minute(60), 1, 1, 0, 0, 0, 60, 60),
    ]


@pytest.mark.parametrize(
    "job_class",
    [
        BarUpsert,
        LiveDailySummary,
        SectorTurnover,
        BandAlerts,
        PriceJumps,
        ActivitySessions,
        FeedHealth,
    ],
)
def test_batch_does_not_read_or_rewrite_unaffected_partitions(
    spark, tmp_path, job_class
):
    def create_job(name):
        return job_class(
            spark, *static_inputs.get(job_class, []), output_dir=str(tmp_path / name)
        )

    def create_batch_df(minutes):
        messages = [
            make_message(minute, minute, close=100.0 + minute % 60)
            for minute in minutes
        ]
        return spark.createDataFrame(create_arrow_table("bar_feed", messages))

    bands = [("A", dt.date(2024, month, 1), 101.0, 99.0) for month in (1, 2, 3)]
    bands = create_literal_df(
        spark,
        bands,
        "symbol string, date date, bollinger_upper double, bollinger_lower double",
    )
    static_inputs = dict.fromkeys(
        [BarUpsert, LiveDailySummary, SectorTurnover], [create_stocks_df(spark, "A")]
    )
    static_inputs[BandAlerts] = [bands]
    earlier_minutes = [270 - 7 * MIDNIGHT, 270, 275]
    afternoon_minutes = [570, 575]
    incremental_job = create_job("stepwise")
    single_batch_job = create_job("at once")
    first_batch = incremental_job.prepare(create_batch_df(earlier_minutes))
    second_batch = incremental_job.prepare(create_batch_df(afternoon_minutes))
    incremental_job.absorb(first_batch, 0)
    with unreadable(
        tmp_path / "stepwise",
        "*/slot=*",
        "*/da*=2024-04-22",
        "bands_in_force/month=2024-*",
    ):
        incremental_job.absorb(second_batch, 1)
    single_batch_job.absorb(
        single_batch_job.prepare(create_batch_df(earlier_minutes + afternoon_minutes)),
        0,
    )
    assert not single_batch_job.result().isEmpty()
    assert_same_rows(incremental_job.result(), single_batch_job.result())


def test_refreshed_indicators_match_batch_results(spark, awkward, play):
    lines = generate_edge_case_tables()["minute_lines"]
    batches = [lines[len(lines) // 2 :], [], lines[: len(lines) // 2]]
    job = play(
        IndicatorRefresh,
        batches,
        MarketData(spark, awkward).stocks,
        table="minute_lines",
    )
    assert_same_rows(
        job.result(),
        run_sql(awkward, load_sql("all_indicators")).drop_columns("true_range"),
    )


def test_candle_applies_on_time_corrections_and_is_emitted_after_watermark(play):
    future_dated = make_message(4, 900, delay=-50_000)
    too_late = make_message(7, 2, close=1.0, delay=601)
    batches = [
        [
            make_message(1, 0, close=999.0),
            make_message(2, 4, close=101.0),
            make_message(3, 7),
            future_dated,
        ],
        [
            make_message(5, 0, close=99.0, delay=540),
            make_message(2, 4, close=101.0),
            make_message(6, 3, close=math.nan, delay=420),
        ],
        [too_late, make_message(8, 15)],
    ]
    assert values(play(LiveCandles, batches).result(), "*") == [
        ("A", timestamp_at_minute(0), 99, 101, 99, 101, 20, 2)
    ]


def test_out_of_order_backlog_keeps_on_time_messages_and_session_end_flushes_candles(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(StreamJob, "files_per_batch", 1)
    for index, symbol in enumerate("ABC"):
        messages = [
            make_message(10 * index + step, 60 * step, symbol=symbol)
            for step in range(3)
        ]
        pq.write_table(
            create_arrow_table("bar_feed", messages), tmp_path / f"{symbol}.parquet"
        )
    candles_job = LiveCandles(spark)
    macd_job = LiveMacd(spark)
    assert candles_job.run(str(tmp_path)) == 0 and candles_job.result().count() == 6
    candles_job.end_session(timestamp_at_minute(120))
    assert candles_job.run(str(tmp_path)) == macd_job.run(candles_job.table.path) == 0
    expected = [
        (symbol, timestamp_at_minute(60 * step))
        for symbol in "ABC"
        for step in range(3)
    ]
    assert all(
        values(job.result(), "symbol", "candle_start") == expected
        for job in (candles_job, macd_job)
    )
    pq.write_table(
        create_arrow_table("bar_feed", [make_message(99, 30)]),
        tmp_path / "held up.parquet",
    )
    assert candles_job.run(str(tmp_path)) == 1


def test_live_macd_restores_ema_state_after_restart(spark, tmp_path):
    closes = pd.Series([100.0 + step * 7 % 11 for step in range(40)])
    messages = [make_message(step, 5 * step, close) for step, close in closes.items()]
    candles_job = LiveCandles(spark)
    macd_job = LiveMacd(spark)
    for index, batch in enumerate([messages[:15], messages[15:]]):
        pq.write_table(
            create_arrow_table("bar_feed", batch), tmp_path / f"{index}.parquet"
        )
        candles_job.follow(str(tmp_path)).awaitTermination()
        macd_job.follow(candles_job.table.path).awaitTermination()
    fast_ema, slow_ema = (
        closes[:-3].ewm(span=span, adjust=False).mean() for span in (12, 26)
    )
    macd_pdf = macd_job.result().orderBy("candle_start").toPandas()
    assert list(macd_pdf.macd) == pytest.approx(list(fast_ema - slow_ema))
    assert list(macd_pdf.macd_signal) == pytest.approx(
        list((fast_ema - slow_ema).ewm(span=9, adjust=False).mean())
    )
