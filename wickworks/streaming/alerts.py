"""Alerts on live prices. Each message is evaluated independently, and corrections do not retract alerts."""

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    explode,
    floor,
    greatest,
    lead,
    lit,
    log,
    struct,
    when,
)

from wickworks.functions.clock import MINUTE, add_seconds
from wickworks.functions.prices import exceeds, is_finite_positive, simple_return
from wickworks.functions.windows import date_window
from wickworks.operators.joins import broadcast_if_small
from wickworks.session import materialize
from wickworks.sinks.parquet import Partitioning, Table
from wickworks.streaming.base import BY_BATCH, JournaledBatch, JournalJob, RollUpJob

_PRICE_COLUMNS = "msg_id bigint, symbol string, datetime timestamp, close float"


def _filter_valid_prices(stream: DataFrame) -> DataFrame:
    return stream.filter(is_finite_positive("close")).select(
        "msg_id", "symbol", "datetime", "close"
    )


class BandAlerts(RollUpJob):
    """Aggregate messages that close outside the latest prior day's Bollinger ``bands``, by symbol, date and side.

    On startup, the bands are stored partitioned by the month of their last effective date. Each micro-batch then
    skips partitions that expired before its earliest date, so a live feed reads only each symbol's latest bands.
    """

    key = ("symbol", "date", "side")
    journal_columns = f"{_PRICE_COLUMNS}, side string, band double, band_date date"
    table_name = "band_alerts"
    table_columns = partial_columns = (
        "symbol string, date date, side string, message_count bigint, first_datetime timestamp, "
        "first_close float, band double, band_date date"
    )

    def __init__(
        self, spark: SparkSession, bands: DataFrame, output_dir: str | None = None
    ):
        super().__init__(spark, output_dir)
        self.bands = bands
        self.in_force = Table(
            spark,
            f"{self.folder}/bands_in_force",
            "symbol string, band_date date, until date, bollinger_upper double, bollinger_lower double",
            [Partitioning("month", "trunc(until, 'month')")],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        valid_until = coalesce(lead("date").over(date_window()), lit(dt.date.max))
        self.in_force.replace(
            self.bands.withColumn("until", valid_until).withColumnRenamed(
                "date", "band_date"
            )
        )
        return _filter_valid_prices(stream)

    def entries(self, batch: DataFrame) -> DataFrame:
        symbol_dates = broadcast_if_small(batch.select("symbol", "date").distinct())
        first_month = (
            symbol_dates.agg(F.min("date")).first()[0] or dt.date.max
        ).replace(day=1)
        bands = self.in_force.read(
            [month for month in self.in_force.partitions() if month >= str(first_month)]
        )
        effective_bands = broadcast_if_small(
            bands.join(symbol_dates, "symbol").filter(
                "band_date < date and date <= until"
            )
        )
        is_above = exceeds("close", "bollinger_upper")
        is_below = exceeds("bollinger_lower", "close")
        breach_columns = {
            "side": when(is_above, "above").otherwise("below"),
            "band": when(is_above, col("bollinger_upper")).otherwise(
                col("bollinger_lower")
            ),
        }
        return (
            batch.join(effective_bands, ["symbol", "date"])
            .filter(is_above | is_below)
            .withColumns(breach_columns)
        )

    def summarize(self, entries: DataFrame, group_keys: Sequence[str]) -> DataFrame:
        messages = entries.withColumnsRenamed(
            {"datetime": "first_datetime", "close": "first_close"}
        )
        return _aggregate_with_earliest(
            messages.groupBy(*group_keys), count_distinct("msg_id"), "msg_id"
        )

    def roll_up(self, affected_keys: DataFrame, dates: frozenset[dt.date]) -> None:
        grouped_partials = self.partials_of(affected_keys, dates).groupBy(*self.key)
        self.table.upsert(
            _aggregate_with_earliest(grouped_partials, F.sum("message_count")),
            affected_keys,
            dates,
        )


def _aggregate_with_earliest(
    grouped: GroupedData, message_count: Column, *tiebreakers: str
) -> DataFrame:
    earliest = F.min(
        struct("first_datetime", *tiebreakers, "first_close", "band", "band_date")
    )
    return grouped.agg(
        message_count.alias("message_count"), earliest.alias("earliest")
    ).select("*", "earliest.*")


class PriceJumps(JournalJob):
    """Detect pairs of messages for a symbol, exactly five minutes apart, whose closes differ by more than 2%.

    Each pair is emitted exactly once, by the micro-batch in which its second message arrives.
    """

    SPAN = 5 * MINUTE
    THRESHOLD = 0.02
    LEVEL_WIDTH = 0.001

    journal_columns = _PRICE_COLUMNS
    table_name = "price_jumps"
    table_columns = (
        "msg_id bigint, earlier_msg_id bigint, symbol string, datetime timestamp, close float, "
        "earlier_close float, price_change double"
    )
    table_partitioning = BY_BATCH

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _filter_valid_prices(stream)

    def restate(self, batch: JournaledBatch) -> None:
        join_keys = ["symbol", "datetime"]
        candidate_times = array(
            *[add_seconds("datetime", offset) for offset in (-self.SPAN, 0, self.SPAN)]
        )
        candidate_keys = batch.touched(*join_keys).withColumn(
            "datetime", explode(candidate_times)
        )
        messages = materialize(
            batch.nearby()
            .join(candidate_keys, join_keys, "left_semi")
            .groupBy(*join_keys, "msg_id", "close")
            .agg(F.min("batch").alias("first_seen"))
        )
        jumps = (
            self._pairs_far_apart(messages)
            .withColumn("batch", greatest("first_seen", "earlier_first_seen"))
            .withColumn("price_change", simple_return("close", "earlier_close"))
            .filter(
                (col("batch") == batch.batch_id)
                & (F.round(F.abs("price_change"), 9) > self.THRESHOLD)
            )
        )
        self.table.replace_partitions(jumps)

    def _pairs_far_apart(self, messages: DataFrame) -> DataFrame:
        """Return candidate message pairs, five minutes apart, whose closes differ by roughly the threshold or more.

        A bar can have any number of corrections, so narrow log-price buckets are joined before individual messages.
        This keeps the cost proportional to the number of alerts, even when both bars have many corrections.
        """
        join_keys = ["symbol", "datetime"]
        later = messages.withColumn("level", floor(log("close") / self.LEVEL_WIDTH))
        earlier = later.withColumn(
            "datetime", add_seconds("datetime", self.SPAN)
        ).withColumnsRenamed(
            {name: f"earlier_{name}" for name in later.columns if name not in join_keys}
        )
        min_level_gap = math.floor(math.log1p(self.THRESHOLD) / self.LEVEL_WIDTH)
        return (
            later.select(*join_keys, "level")
            .distinct()
            .join(earlier.select(*join_keys, "earlier_level").distinct(), join_keys)
            .filter(F.abs(col("level") - col("earlier_level")) >= min_level_gap)
            .join(later, [*join_keys, "level"])
            .join(earlier, [*join_keys, "earlier_level"])
        )
