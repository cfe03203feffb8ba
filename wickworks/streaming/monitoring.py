"""Monitor the live feed for trading halts, outages, duplicate deliveries and latency."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    avg,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    lag,
)

from wickworks.functions.clock import (
    HOUR,
    MINUTE,
    interval_start,
    seconds_between,
    add_seconds,
    utc_date,
)
from wickworks.functions.prices import has_valid_prices
from wickworks.functions.windows import cumulative_window
from wickworks.session import materialize_with_metric
from wickworks.streaming.base import (
    LATENESS_THRESHOLD,
    JournaledBatch,
    JournalJob,
    RollUpJob,
    by_utc_date,
)


class ActivitySessions(RollUpJob):
    """Sessionize each symbol's bars, splitting on gaps of over 15 minutes. A late bar can merge two sessions.

    Bars in the same 15-minute bucket always belong to the same session, so they are pre-aggregated by bucket
    before any window function is applied.
    """

    MAX_PAUSE = 15 * MINUTE

    journal_columns = "symbol string, datetime timestamp"
    table_name = "trading_spells"
    table_columns = (
        "symbol string, spell_start timestamp, spell_end timestamp, bar_count bigint"
    )
    table_partitioning = by_utc_date("spell_end")
    partial_columns = f"{table_columns}, date date"

    def summarize(self, entries_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        return entries_df.groupBy(
            *key_cols, interval_start("datetime", self.MAX_PAUSE)
        ).agg(
            F.min("datetime").alias("spell_start"),
            F.max("datetime").alias("spell_end"),
            count_distinct("datetime").alias("bar_count"),
        )

    def roll_up(self, keys_df: DataFrame, dates: frozenset[dt.date]) -> None:
        """Recompute and upsert sessions, reading an adjacent date only if a session could cross midnight into it."""
        symbols = keys_df.select("symbol")
        loaded_dates = frozenset()
        bounds = (
            add_seconds("spell_start", -self.MAX_PAUSE),
            add_seconds("spell_end", self.MAX_PAUSE),
        )
        dates_expr = array_union(
            *[collect_set(utc_date(bound).cast("string")) for bound in bounds]
        )
        while dates != loaded_dates:
            sessions, needed_dates = materialize_with_metric(
                self._joined(self.partials_of(symbols, dates)), dates_expr
            )
            loaded_dates = dates
            dates = dates.union(map(dt.date.fromisoformat, needed_dates))
        self.table.upsert(sessions, symbols, dates)

    def _joined(self, intervals_df: DataFrame) -> DataFrame:
        """Merge disjoint bar intervals into sessions where the gap between them is at most ``MAX_PAUSE``."""
        symbol_window = Window.partitionBy("symbol").orderBy("spell_start")
        gap_seconds = seconds_between(
            lag("spell_end").over(symbol_window), "spell_start"
        )
        return (
            intervals_df.withColumn("resumes", gap_seconds > self.MAX_PAUSE)
            .withColumn(
                "spell", count_if("resumes").over(cumulative_window(symbol_window))
            )
            .groupBy("symbol", "spell")
            .agg(
                F.min("spell_start").alias("spell_start"),
                F.max("spell_end").alias("spell_end"),
                F.sum("bar_count").alias("bar_count"),
            )
        )


class FeedHealth(JournalJob):
    """Compute latency and counts of deliveries and of distinct, late, early and invalid messages per arrival hour."""

    journal_columns = "hour_start timestamp, msg_id bigint, delay double, bad boolean"
    filed_by = "received_at"
    table_name = "feed_health"
    table_columns = (
        "hour_start timestamp, delivery_count bigint, message_count bigint, late_count bigint, "
        "early_count bigint, bad_count bigint, mean_delay double, max_delay double"
    )
    table_partitioning = by_utc_date("hour_start")

    def entries(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.select(
            "*",
            interval_start("received_at", HOUR).alias("hour_start"),
            seconds_between("datetime", "received_at").alias("delay"),
            (~has_valid_prices()).alias("bad"),
        )

    def restate(self, batch: JournaledBatch) -> None:
        keys_df = batch.touched("hour_start")
        messages = (
            batch.matching(keys_df)
            .groupBy("hour_start", "msg_id", "delay", "bad")
            .count()
        )
        hourly_metrics = messages.groupBy("hour_start").agg(
            F.sum("count").alias("delivery_count"),
            count("*").alias("message_count"),
            count_if(col("delay") > LATENESS_THRESHOLD).alias("late_count"),
            count_if(col("delay") < 0).alias("early_count"),
            count_if("bad").alias("bad_count"),
            avg("delay").alias("mean_delay"),
            F.max("delay").alias("max_delay"),
        )
        self.table.upsert(hourly_metrics, keys_df, batch.dates)
