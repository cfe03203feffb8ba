"""An incrementally loaded table of minute bars, with file compaction."""

import logging
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, expr, lit, zeroifnull

from wickworks.plans.warehouse import BY_MONTH
from wickworks.session import resolve_output_dir
from wickworks.sinks.parquet import Table

log = logging.getLogger(__name__)

SCHEMA = (
    "row_id bigint, symbol string, datetime timestamp, date date, open float, high float, low float, close float, "
    "volume float, piece string"
)
SORT_COLUMNS = ("symbol", "datetime", "row_id")
COMPACTED = "compacted"


@dataclass(frozen=True)
class CompactionResult:
    """Compaction metrics. ``pieces_before`` maps each month's start date to its batch count before compaction."""

    pieces_before: dict
    files_before: int
    files_after: int


class BarStore:
    """Minute bars partitioned by UTC month. The ``piece`` column identifies the batch that wrote each row."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.folder = resolve_output_dir(spark, output_dir)
        self.table = Table(
            spark, f"{self.folder}/bar_store", SCHEMA, [BY_MONTH], SORT_COLUMNS
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("piece")

    def add(self, batch_id: str, bars: DataFrame) -> None:
        """Append a batch of bars as new files, leaving existing files unchanged."""
        self.table.append(bars.withColumn("piece", lit(batch_id)))

    def compact(self, target_bytes: int = 128 * 2**20) -> CompactionResult:
        """Compact each monthly partition that has multiple batches into files of about ``target_bytes``.

        Old files are removed only after all new files are written, so a failure neither loses nor duplicates bars.
        Range partitioning by symbol and time spreads skewed symbols across files and enables data skipping.
        """
        batch_count = count_distinct("piece").alias("pieces")
        batches_per_month = dict(
            self.table.read()
            .groupBy(expr(BY_MONTH.expression))
            .agg(batch_count)
            .collect()
        )
        files_before = len(self.table.read().inputFiles())
        if fragmented_months := [
            month for month, count in batches_per_month.items() if count > 1
        ]:
            file_count = ceil(
                self.table.size_in_bytes(fragmented_months) / target_bytes
            )
            bars = self.table.read(fragmented_months).repartitionByRange(
                file_count, expr(BY_MONTH.expression), *SORT_COLUMNS
            )
            self.rewrite(bars.withColumn("piece", lit(COMPACTED)))
        result = CompactionResult(
            batches_per_month, files_before, len(self.table.read().inputFiles())
        )
        log.info(
            "compacted %d months: %d files before, %d after",
            len(fragmented_months),
            files_before,
            result.files_after,
        )
        return result

    def rewrite(self, bars: DataFrame) -> None:
        """Overwrite the monthly partitions present in ``bars``, writing one file per task and month."""
        self.table.replace_partitions(bars, gather=False)

    def monthly_digest(self) -> DataFrame:
        """Return row counts, time ranges and checksums per symbol and month. Compaction must preserve these."""
        checksums = [
            zeroifnull(F.sum(F.abs(name))).alias(f"{name}_sum")
            for name in ("close", "volume")
        ]
        return (
            self.read()
            .groupBy("symbol", expr(BY_MONTH.expression).alias("month"))
            .agg(
                F.count("*").alias("bar_count"),
                F.min("datetime").alias("first_datetime"),
                F.max("datetime").alias("last_datetime"),
                *checksums,
            )
        )
