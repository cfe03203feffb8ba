"""Candles and MACD for live charts. Output is append-only, so the streaming state stays small."""

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, timestamp_micros, unix_micros, window
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from wickworks.functions.clock import MINUTE, seconds_between
from wickworks.functions.prices import OHLCV
from wickworks.operators.bars import get_latest_versions, filter_valid_bars
from wickworks.operators.candles import build_candle_aggregates
from wickworks.operators.smoothing import MACD_AVERAGES, MACD_SCHEMA, compute_macd
from wickworks.session import create_literal_df
from wickworks.sinks.parquet import SINGLE_PARTITION, Table
from wickworks.sources.tables import stream_files
from wickworks.streaming.base import LATENESS_THRESHOLD, StreamJob


class AppendJob(StreamJob):
    """A job that appends rows to its ``table`` exactly once, using Spark's file sink."""

    # Files may be out of event-time order, so process the backlog as a single batch. If it were split, the first
    # batch could advance the watermark, or a symbol's moving averages, past rows in later batches.
    files_per_batch = None

    table_name: str
    table_columns: str

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        self.table = Table(
            spark, f"{self.folder}/{self.table_name}", self.table_columns
        )

    def appending(self, df: DataFrame) -> DataStreamWriter:
        return (
            df.select(*self.table.columns)
            .writeStream.format("parquet")
            .option("path", self.table.path)
        )

    def result(self) -> DataFrame:
        return self.table.read()


class LiveCandles(AppendJob):
    """Aggregate on-time messages into five-minute candles, each emitted ten minutes after its window ends.

    Until then, a correction replaces the original bar. Messages with an event time after their receipt time are
    dropped, since they would advance the watermark past bars that have yet to arrive. The watermark stalls while
    the feed is idle, so a session's last candles are held until the next session or a call to ``end_session``.
    """

    WIDTH = 5 * MINUTE

    table_name = "candles"
    table_columns = (
        "symbol string, candle_start timestamp, open float, high float, low float, close float, "
        "volume bigint, bar_count bigint"
    )

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        self.ticks = Table(spark, f"{self.folder}/ticks", "datetime timestamp")

    def end_session(self, closed_at: dt.datetime) -> None:
        """Write a heartbeat row to advance the watermark, so the next batch flushes candles up to ``closed_at``."""
        closed_at = closed_at.replace(tzinfo=closed_at.tzinfo or dt.UTC)
        heartbeat_time = closed_at + dt.timedelta(
            seconds=self.WIDTH + LATENESS_THRESHOLD
        )
        self.ticks.append(
            create_literal_df(self.spark, [[heartbeat_time]], self.ticks.schema)
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        # Use a glob because, unlike a directory path, it does not have to match anything yet.
        heartbeats = stream_files(
            self.spark,
            f"{self.ticks.path}/{SINGLE_PARTITION.column}=*",
            self.ticks.schema,
        )
        # A streaming aggregation allows only one event-time key, so convert the bar timestamp to epoch microseconds.
        bar_micros = unix_micros("datetime").alias("bar")
        messages = (
            stream_df.where(
                seconds_between("datetime", "received_at").between(
                    0, LATENESS_THRESHOLD
                )
            )
            .unionByName(heartbeats, allowMissingColumns=True)
            .withWatermark("datetime", f"{LATENESS_THRESHOLD} seconds")
            .select(
                window("datetime", f"{self.WIDTH} seconds"),
                "symbol",
                bar_micros,
                "msg_id",
                *OHLCV,
            )
        )
        bars = filter_valid_bars(
            get_latest_versions(messages, ["window", "symbol", "bar"], "msg_id")
        )
        candles = bars.groupBy("window", "symbol").agg(
            *build_candle_aggregates("bar"), count("*").alias("bar_count")
        )
        return self.appending(candles.withColumn("candle_start", col("window.start")))


class LiveMacd(AppendJob):
    """Compute MACD incrementally from the ``LiveCandles`` table. State holds three moving averages per symbol."""

    input_columns = LiveCandles.table_columns

    table_name = "macd"
    table_columns = f"symbol string, candle_start timestamp, {MACD_SCHEMA}"

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        closes_df = stream_df.selectExpr(
            "symbol", "unix_micros(candle_start) as start", "double(close) as close"
        )
        macd_df = closes_df.groupBy("symbol").applyInPandasWithState(
            _update_macd_state,
            outputStructType=f"symbol string, start bigint, close double, {MACD_SCHEMA}",
            stateStructType=", ".join(f"{name} double" for name in MACD_AVERAGES),
            outputMode="append",
            timeoutConf=GroupStateTimeout.NoTimeout,
        )
        return self.appending(
            macd_df.withColumn("candle_start", timestamp_micros("start"))
        )


def _update_macd_state(
    _: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Compute MACD for one symbol's new candles and update its state.

    The candle count is bounded by elapsed time, not trading volume, so a batch can be sorted in memory.
    """
    candles = pd.concat(chunks).sort_values("start")
    macd_values = compute_macd(candles["close"].to_numpy(), state.getOption)
    state.update(tuple(float(macd_values[name][-1]) for name in MACD_AVERAGES))
    yield candles.assign(**macd_values)
