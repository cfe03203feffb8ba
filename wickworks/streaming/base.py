"""Base classes for streaming jobs: checkpointing, and a journal from which results are recomputed."""

import datetime as dt
import logging
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wickworks.functions.clock import DAY, HOUR, MINUTE, utc_date
from wickworks.operators.joins import broadcast_if_small
from wickworks.session import resolve_output_dir
from wickworks.sinks.parquet import Partitioning, Table
from wickworks.sources.tables import SCHEMAS, stream_files

log = logging.getLogger(__name__)

BY_DATE = Partitioning("date", "date")
BY_BATCH = Partitioning("batch", "batch")

# A message is late if it is received more than this many seconds after its bar's start time.
LATENESS_THRESHOLD = 10 * MINUTE


def by_utc_date(timestamp_col: str) -> Partitioning:
    """Partition a table by the UTC date of a timestamp column."""
    return Partitioning(
        "day",
        f"date_from_unix_date(cast(floor(unix_seconds({timestamp_col}) / {DAY}) as int))",
    )


def by_slot(timestamp_col: str) -> Partitioning:
    """Partition a table by the *slot* (hours since the Unix epoch) of a timestamp column."""
    return Partitioning("slot", f"floor(unix_seconds({timestamp_col}) / {HOUR})")


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in one directory, from which a new instance resumes."""

    input_columns = SCHEMAS["bar_feed"]
    files_per_batch: int | None = 10_000

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.folder = resolve_output_dir(spark, output_dir)

    def run(self, landing_dir: str, interval: str | None = None) -> int:
        """Run the query until it terminates. Log and return the number of rows dropped by the watermark."""
        query = self.follow(landing_dir, interval)
        dropped_by_batch = {}
        terminated = False
        while not terminated:
            terminated = query.awaitTermination(10)
            for progress in query.recentProgress:
                dropped = sum(
                    operator.numRowsDroppedByWatermark
                    for operator in progress.stateOperators
                )
                if dropped and progress.batchId not in dropped_by_batch:
                    dropped_by_batch[progress.batchId] = dropped
                    log.warning(
                        "batch %d dropped %d rows that landed after the watermark",
                        progress.batchId,
                        dropped,
                    )
        return sum(dropped_by_batch.values())

    def follow(self, landing_dir: str, interval: str | None = None) -> StreamingQuery:
        """Start streaming Parquet files with the ``input_columns`` schema from ``landing_dir``."""
        return self.start(
            stream_files(
                self.spark, landing_dir, self.input_columns, self.files_per_batch
            ),
            interval,
        )

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Trigger a micro-batch every ``interval`` (e.g. ``"1 minute"``); if unset, process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.writer(stream_df)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .start()
        )

    def end_session(self, closed_at: dt.datetime) -> None:
        """Signal that all bars up to ``closed_at`` have arrived. A no-op unless the job waits for late data."""

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and return a writer configured with its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the results written so far."""


@dataclass(frozen=True)
class JournaledBatch:
    """A micro-batch just written to the journal, and the slots it affects."""

    journal: Table
    batch_id: int
    slots: frozenset[int]

    @property
    def dates(self) -> frozenset[dt.date]:
        return frozenset(
            dt.date(1970, 1, 1) + dt.timedelta(slot * HOUR // DAY)
            for slot in self.slots
        )

    def entries(self) -> DataFrame:
        """Return the journal entries written by this batch."""
        return self.journal.read(self.slots).filter(col("batch") == self.batch_id)

    def touched(self, *key_cols: str) -> DataFrame:
        """Eagerly compute this batch's distinct keys, with a broadcast hint if the result is small."""
        return broadcast_if_small(self.entries().select(*key_cols).distinct())

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return all journal entries in this batch's slots that match a key in ``keys_df``."""
        return self.journal.read(self.slots).join(keys_df, keys_df.columns, "left_semi")

    def shifted_slots(self, *offsets: int) -> frozenset[int]:
        return frozenset(slot + offset for slot in self.slots for offset in offsets)

    def nearby(self) -> DataFrame:
        """Return all journal entries in this batch's slots and the adjacent slots."""
        return self.journal.read(self.shifted_slots(-1, 0, 1))


class JournalJob(StreamJob):
    """A job that writes each micro-batch to a journal and then recomputes the affected result rows.

    The journal is partitioned by slot and batch, so a replayed batch overwrites its own partitions. Results
    are computed only from the journal, so they are independent of batch boundaries and arrival order.
    """

    journal_columns: str
    filed_by = "datetime"
    table_name: str
    table_columns: str
    table_partitioning: Partitioning

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        self.journal = Table(
            spark,
            f"{self.folder}/journal",
            f"{self.journal_columns}, date date, slot bigint, batch bigint",
            [by_slot(self.filed_by)],
            subfolders=[BY_BATCH],
        )
        self.table = Table(
            spark,
            f"{self.folder}/{self.table_name}",
            self.table_columns,
            [self.table_partitioning],
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return self.prepare(stream_df).writeStream.foreachBatch(self.absorb)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply stateless transformations: filters and stream-static joins."""
        return stream_df

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the tables with a micro-batch. After a failure, Spark retries with the same batch ID."""
        slot = expr(by_slot(self.filed_by).expression)
        enriched_df = batch_df.withColumns(
            {"date": utc_date(self.filed_by), "slot": slot, "batch": lit(batch_id)}
        )
        write_result = self.journal.replace_partitions(self.entries(enriched_df))
        if write_result.row_count:
            self.restate(
                JournaledBatch(
                    self.journal, batch_id, frozenset(map(int, write_result.partitions))
                )
            )

    def entries(self, batch_df: DataFrame) -> DataFrame:
        """Convert a micro-batch to journal rows. The input already has ``date``, ``slot`` and ``batch`` columns."""
        return batch_df

    @abstractmethod
    def restate(self, batch: JournaledBatch) -> None:
        """Recompute and write the results that depend on the batch's entries."""

    def result(self) -> DataFrame:
        return self.table.read()


class RollUpJob(JournalJob):
    """A journal job that rolls up per-slot partial aggregates (``partials``), recomputing only the affected ones."""

    key: Sequence[str] = ("symbol", "date")
    partial_columns: str
    table_partitioning = BY_DATE

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        self.partials = Table(
            spark,
            f"{self.folder}/partials",
            f"{self.partial_columns}, slot bigint",
            [BY_DATE],
        )

    def restate(self, batch: JournaledBatch) -> None:
        keys_df = batch.touched(*self.key, "slot")
        self.partials.upsert(
            self.summarize(batch.matching(keys_df), keys_df.columns),
            keys_df,
            batch.dates,
        )
        self.roll_up(keys_df.select(*self.key), batch.dates)

    @abstractmethod
    def summarize(self, entries_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Compute partial aggregates over whole slots; ``key_cols`` includes the slot."""

    @abstractmethod
    def roll_up(self, keys_df: DataFrame, dates: frozenset[dt.date]) -> None:
        """Recompute and write the result rows for the affected keys from their partial aggregates."""

    def partials_of(self, keys_df: DataFrame, dates: frozenset[dt.date]) -> DataFrame:
        return self.partials.read(dates).join(keys_df, keys_df.columns, "left_semi")
