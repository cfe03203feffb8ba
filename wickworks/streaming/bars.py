"""Live bars and their aggregates, updated as corrections and late messages arrive."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode, lit

from wickworks.functions.clock import (
    MINUTE,
    interval_start,
    seconds_between,
    add_seconds,
)
from wickworks.functions.prices import bar_changes, turnover
from wickworks.operators.bars import (
    feed_bars,
    filter_known_symbols,
    get_latest_versions,
    with_industry,
)
from wickworks.operators.candles import build_candle_aggregates
from wickworks.operators.joins import broadcast_if_small
from wickworks.sinks.parquet import Table
from wickworks.sources.tables import SCHEMAS
from wickworks.streaming.base import (
    BY_BATCH,
    LATENESS_THRESHOLD,
    JournaledBatch,
    JournalJob,
    RollUpJob,
    by_slot,
)


class BarUpsert(JournalJob):
    """Upsert the latest message per symbol and timestamp as is, and quarantine unknown symbols in ``set_aside``."""

    journal_columns = SCHEMAS["bar_feed"]
    table_name = "bars"
    table_columns = (
        "symbol string, datetime timestamp, msg_id bigint, open float, high float, low float, close float, "
        "volume bigint, received_at timestamp, version_count bigint"
    )
    table_partitioning = by_slot("datetime")

    def __init__(
        self, spark: SparkSession, stocks: DataFrame, output_dir: str | None = None
    ):
        super().__init__(spark, output_dir)
        self.stocks = stocks
        quarantine_schema = f"{self.input_columns}, batch bigint"
        self.set_aside = Table(
            spark, f"{self.folder}/unknown_symbols", quarantine_schema, [BY_BATCH]
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        unmatched_messages = batch.join(self.stocks, "symbol", "left_anti")
        self.set_aside.replace_partitions(
            unmatched_messages.withColumn("batch", lit(batch_id))
        )
        super().absorb(filter_known_symbols(batch, self.stocks), batch_id)

    def restate(self, batch: JournaledBatch) -> None:
        affected_keys = batch.touched("symbol", "datetime")
        messages = (
            batch.matching(affected_keys).drop("batch", "date", "slot").distinct()
        )
        latest_bars = get_latest_versions(
            messages, affected_keys.columns, "msg_id", count("*").alias("version_count")
        )
        self.table.upsert(latest_bars, affected_keys, batch.slots)


class LiveDailySummary(RollUpJob):
    """Maintain a running daily candle for each known stock. A corrected bar fully replaces its earlier version."""

    journal_columns = SCHEMAS["bar_feed"]
    partial_columns = "symbol string, date date, open float, high float, low float, close float, volume bigint, bar_count bigint"
    table_name = "daily_summary"
    table_columns = (
        f"{partial_columns}, absolute_change float, percentage_change double"
    )

    def __init__(
        self, spark: SparkSession, stocks: DataFrame, output_dir: str | None = None
    ):
        super().__init__(spark, output_dir)
        self.stocks = stocks

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_known_symbols(stream, self.stocks)

    def summarize(self, entries: DataFrame, group_keys: Sequence[str]) -> DataFrame:
        return (
            feed_bars(entries)
            .groupBy(*group_keys)
            .agg(*build_candle_aggregates("datetime"), count("*").alias("bar_count"))
        )

    def roll_up(self, affected_keys: DataFrame, dates: frozenset[dt.date]) -> None:
        hourly_partials = self.partials_of(affected_keys, dates)
        daily_candles = hourly_partials.groupBy(*self.key).agg(
            *build_candle_aggregates("slot"), F.sum("bar_count").alias("bar_count")
        )
        self.table.upsert(
            daily_candles.withColumns(bar_changes()), affected_keys, dates
        )


class SectorTurnover(JournalJob):
    """Aggregate volume and turnover per industry over sliding windows, excluding late messages.

    Lateness is measured from each message's event time to its receive time, so results do not depend on batching.
    """

    WIDTH, SLIDE = 15 * MINUTE, 5 * MINUTE

    journal_columns = f"{SCHEMAS['bar_feed']}, industry string"
    table_name = "sector_turnover"
    table_columns = "industry string, window_start timestamp, bar_count bigint, volume bigint, turnover double"
    table_partitioning = by_slot("window_start")

    def __init__(
        self, spark: SparkSession, stocks: DataFrame, output_dir: str | None = None
    ):
        super().__init__(spark, output_dir)
        self.stocks = stocks

    def prepare(self, stream: DataFrame) -> DataFrame:
        return with_industry(
            stream.filter(
                seconds_between("datetime", "received_at") <= LATENESS_THRESHOLD
            ),
            self.stocks,
        )

    def restate(self, batch: JournaledBatch) -> None:
        group_keys = ["industry", "window_start"]
        affected_windows = broadcast_if_small(
            self._in_windows(batch.entries()).select(*group_keys).distinct()
        )
        slide_starts = array(
            *[
                add_seconds("window_start", offset)
                for offset in range(0, self.WIDTH, self.SLIDE)
            ]
        )
        messages = (
            batch.nearby()
            .withColumn("step", interval_start("datetime", self.SLIDE))
            .join(
                affected_windows.withColumn("step", explode(slide_starts)),
                ["industry", "step"],
                "left_semi",
            )
        )
        totals = (
            self._in_windows(feed_bars(messages, "industry"))
            .groupBy(*group_keys)
            .agg(
                count("*").alias("bar_count"),
                F.sum("volume").alias("volume"),
                F.sum(turnover()).alias("turnover"),
            )
        )
        self.table.upsert(
            totals.join(affected_windows, group_keys, "left_semi"),
            affected_windows,
            batch.shifted_slots(-1, 0),
        )

    def _in_windows(self, df: DataFrame) -> DataFrame:
        window = F.window("datetime", f"{self.WIDTH} seconds", f"{self.SLIDE} seconds")
        return df.withColumn("window_start", window["start"])
