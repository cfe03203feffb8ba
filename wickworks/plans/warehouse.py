"""Storage and maintenance of the market tables: stocks, the daily summary and the five indicators."""

import logging
import re
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    collect_set,
    expr,
    greatest,
    lit,
    max_by,
    trunc,
    when,
    zeroifnull,
)

from wickworks.functions.prices import OHLCV, PRICE_COLUMNS, bar_changes
from wickworks.functions.windows import preceding_window
from wickworks.operators import candles
from wickworks.operators.bars import (
    filter_known_symbols,
    build_stock_file_lookup,
    with_prev_close,
)
from wickworks.operators.indicators import LOOKBACK, with_indicators
from wickworks.operators.joins import broadcast_if_small, prefilter_by_keys
from wickworks.operators.stock_list import resolve_stock_inserts
from wickworks.plans.metrics import METRICS_SCHEMA, RunMetrics
from wickworks.plans.results import DAY_KEY, RESULT_SPECS
from wickworks.session import (
    create_literal_df,
    materialize,
    materialize_with_metric,
    resolve_output_dir,
    run_concurrently,
    repartition_by_input_size,
)
from wickworks.sinks.parquet import Partitioning, Table, list_partitions
from wickworks.sources.tables import SCHEMAS

log = logging.getLogger(__name__)

BY_MONTH = Partitioning("month", "trunc(date, 'month')")
DEFAULT_BUCKETS = 4


class Warehouse:
    """A set of tables under one directory, each created on its first write.

    In addition to ``results``, ``parts`` stores partial aggregates per delivery, symbol and date, so a day can
    be recomputed for late-arriving data without rereading any minute files. ``months`` stores day counts per
    symbol and month, which determine the partitions needed for the indicator lookback.

    Results and partials are partitioned by month and symbol hash bucket, so a delivery rewrites only its months
    and a rebuild only its buckets. An existing warehouse keeps its bucket count and ignores ``buckets``.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        buckets: int = DEFAULT_BUCKETS,
    ):
        self.spark = spark
        self.folder = resolve_output_dir(spark, output_dir)
        for _, bucket_column in list_partitions(spark, f"{self.folder}/day_parts", 2)[
            :1
        ]:
            buckets = int(bucket_column.removeprefix("bucket_of_"))
        partition_by = [
            BY_MONTH,
            Partitioning(f"bucket_of_{buckets}", f"pmod(xxhash64(symbol), {buckets})"),
        ]

        def build_daily_table(name: str, schema: str) -> Table:
            return Table(spark, f"{self.folder}/{name}", schema, partition_by, DAY_KEY)

        self.stocks = Table(spark, f"{self.folder}/stocks", SCHEMAS["stocks"])
        self.deliveries = Table(spark, f"{self.folder}/deliveries", "delivery string")
        self.metrics = Table(spark, f"{self.folder}/run_metrics", METRICS_SCHEMA)
        self.parts = build_daily_table(
            "day_parts",
            f"symbol string, date date, {candles.PARTIAL_SCHEMA}, delivery string",
        )
        self.results = {
            name: build_daily_table(name, spec.schema)
            for name, spec in RESULT_SPECS.items()
        }
        self.months = Table(
            spark,
            f"{self.folder}/symbol_months",
            "symbol string, date date, day_count bigint, highest_row_id bigint",
            [BY_MONTH],
        )

    def load_stock_list(
        self, lines: DataFrame, initial_stocks: DataFrame | None = None
    ) -> int:
        """Append new stocks from the stock list and return the number of candidate lines.

        A missing or empty stock table is seeded with ``initial_stocks``, if provided.
        """
        should_seed = initial_stocks is not None and (
            not self.stocks.exists() or self.stocks.read().isEmpty()
        )
        new_stocks, candidate_count = resolve_stock_inserts(
            lines, initial_stocks if should_seed else self.stocks.read()
        )
        inserted_count = self.stocks.append(
            initial_stocks.select(new_stocks.columns).union(new_stocks)
            if should_seed
            else new_stocks
        ).row_count
        log.info(
            "offered %d stock list lines; the stock table grew by %d rows",
            candidate_count,
            inserted_count,
        )
        return candidate_count

    def load_minute_lines(self, lines: DataFrame, stocks: DataFrame) -> int:
        """Overwrite the partials from ``lines``, with one delivery per ``delivered_on``, and return the bar count."""
        observation = Observation()
        partials = self.parts.gathered(_build_delivery_partials(lines, stocks))
        self.parts.replace(
            partials.observe(observation, F.sum("bar_count").alias("count")),
            gather=False,
        )
        return observation.get["count"] or 0

    def summary_of_parts(self) -> DataFrame:
        """Compute the daily summary from all stored partial aggregates."""
        return _summarize_partials(self.parts.read())

    def replace_result(self, name: str, summary: DataFrame) -> int:
        """Overwrite one result table from a daily summary and return the number of rows written."""
        spec = RESULT_SPECS[name]
        return (
            self.results[name].replace(spec.labelled(spec.calculate(summary))).row_count
        )

    def replace_results(self, metrics: RunMetrics | None = None) -> None:
        """Overwrite all result tables from the stored partials, and only then mark their deliveries as merged.

        All six tables share one computation and one shuffle. ``metrics`` times each table's write and
        attributes the shared computation to the daily summary.
        """
        metrics = metrics or RunMetrics()
        with metrics.charging("daily_summary"):
            daily_results = materialize(
                self.parts.gathered(with_indicators(self.summary_of_parts()))
            )

        def write_result(name: str) -> int:
            return (
                self.results[name]
                .replace(RESULT_SPECS[name].labelled(daily_results), gather=False)
                .row_count
            )

        run_concurrently(
            self.spark,
            lambda name: metrics.measure(name, write_result, name),
            RESULT_SPECS,
        )
        self.record_loaded_deliveries()

    def record_loaded_deliveries(self) -> None:
        """Overwrite the monthly day counts and the delivery log to mark the results as in sync with the partials."""
        partials = self.parts.read()
        updates = {
            self.months: _count_days_per_month(partials),
            self.deliveries: partials.select("delivery").distinct(),
        }
        run_concurrently(
            self.spark, lambda table: table.replace(updates[table]), updates
        )

    def deliveries_on_record(self) -> set[str]:
        """Return the names of the deliveries already merged into the result tables."""
        return {row.delivery for row in self.deliveries.read().collect()}

    def numbered_on(self, lines: DataFrame) -> DataFrame:
        """Offset zero-based row IDs, such as those of a new download, to follow the highest stored ``row_id``."""
        max_row_id = self.months.read().agg(F.max("highest_row_id")).first()[0]
        return lines.withColumn("row_id", col("row_id") + (max_row_id or 0) + 1)

    def merge_delivery(
        self, delivery: str, lines: DataFrame, stocks: DataFrame
    ) -> bool:
        """Merge a delivery and record it. Return False without making changes if it is already merged."""
        merged_deliveries = self.deliveries_on_record()
        if delivery in merged_deliveries:
            log.info("delivery %s is already merged", delivery)
            return False
        self.fold_in(
            delivery,
            lines,
            stocks,
            settled=col("delivery").isin(list(merged_deliveries)),
        )
        self.deliveries.append(
            create_literal_df(self.spark, [[delivery]], self.deliveries.schema)
        )
        return True

    def fold_in(
        self,
        delivery: str,
        lines: DataFrame,
        stocks: DataFrame,
        settled: Column | bool = False,
    ) -> None:
        """Upsert the days affected by ``lines``, and all later days for those symbols, into every result table.

        The new partials replace any with the same delivery name, so retrying after a failure is idempotent.
        Partials of other deliveries matching ``settled`` will not be retried, so they are compacted into one row
        per affected symbol and date.
        """
        new_partials = candles.day_parts(lines, stocks).withColumn(
            "delivery", lit(validate_name(delivery))
        )
        new_partials, delivery_partitions = materialize_with_metric(
            new_partials.drop("industry"), collect_set(self.parts.partition_of_row())
        )
        if not delivery_partitions:
            return
        affected_days = broadcast_if_small(new_partials.select(*DAY_KEY))
        other_partials = (
            self.parts.read(delivery_partitions)
            .join(affected_days, DAY_KEY, "left_semi")
            .filter(col("delivery") != delivery)
        )
        pending_delivery = when(~lit(settled), col("delivery")).alias("apart")
        compacted = candles.merge_partials(
            other_partials,
            [*DAY_KEY, pending_delivery],
            F.max("delivery").alias("delivery"),
        ).drop("apart")
        self.parts.upsert(
            compacted.unionByName(new_partials), affected_days, delivery_partitions
        )

        affected_symbols = broadcast_if_small(
            new_partials.groupBy("symbol").agg(F.min("date").alias("first_touched"))
        )
        recomputed, partitions = materialize_with_metric(
            self._restated(affected_symbols, delivery_partitions),
            collect_set(self.parts.partition_of_row()),
        )
        upsert_keys = broadcast_if_small(recomputed.select(*DAY_KEY))
        day_counts = _count_days_per_month(self.parts.read(delivery_partitions))
        updates = {
            self.results[name]: (
                RESULT_SPECS[name].labelled(recomputed),
                upsert_keys,
                partitions,
            )
            for name in RESULT_SPECS
        }
        updates[self.months] = (
            day_counts,
            day_counts.select(*DAY_KEY),
            {partition.split("/")[0] for partition in delivery_partitions},
        )
        run_concurrently(
            self.spark, lambda table: table.upsert(*updates[table]), updates
        )

    def rebuild(
        self, symbols: DataFrame | Iterable[str], lines: DataFrame, stocks: DataFrame
    ) -> None:
        """Recompute the given symbols from ``lines`` in every existing table, leaving other symbols unchanged."""
        if not isinstance(symbols, DataFrame):
            symbols = create_literal_df(
                self.spark, [[symbol] for symbol in symbols], "symbol string"
            )
        selected_stocks = filter_known_symbols(stocks, symbols)
        partials = materialize(
            _build_delivery_partials(
                prefilter_by_keys(
                    lines, build_stock_file_lookup(selected_stocks).select("file_name")
                ),
                selected_stocks,
            )
        )
        summary = materialize(_summarize_partials(partials))
        updates = (
            {self.parts: partials, self.months: _count_days_per_month(partials)}
            if self.parts.exists()
            else {}
        )
        for name, spec in RESULT_SPECS.items():
            if self.results[name].exists():
                updates[self.results[name]] = spec.labelled(spec.calculate(summary))
        run_concurrently(
            self.spark,
            lambda table: table.upsert(
                updates[table], selected_stocks.select("symbol")
            ),
            updates,
        )

    def side_by_side(self) -> DataFrame:
        """Combine the six result tables into one wide row per symbol and date, using a single shuffle."""
        result_dfs = [table.read().drop("period") for table in self.results.values()]
        unioned = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), result_dfs
        )
        aggregates = [
            expr(f"max({name}) AS {name}")
            for name in unioned.columns
            if name not in DAY_KEY
        ]
        # Keys are unique per table, so map-side aggregation would buffer a task's entire input without reducing it.
        return (
            repartition_by_input_size(unioned, *DAY_KEY)
            .groupBy(*DAY_KEY)
            .agg(*aggregates)
        )

    def _restated(
        self, affected_symbols: DataFrame, delivery_partitions: Iterable[str]
    ) -> DataFrame:
        """Recompute each symbol's results from ``first_touched`` onward, using earlier stored rows as lookback."""
        lookback_partitions, forward_partitions = self._partitions_around(
            affected_symbols
        )

        def read_affected(
            table: Table, partitions: Iterable[str], comparison: str
        ) -> DataFrame:
            return (
                table.read(set(partitions))
                .join(affected_symbols, "symbol")
                .filter(f"date {comparison} first_touched")
            )

        key_columns = [*DAY_KEY, "first_touched"]
        # Omit volume from the lookback rows because the stored on-balance volume (OBV) already includes it.
        lookback_days = read_affected(
            self.results["daily_summary"], lookback_partitions, "<"
        ).select(*key_columns, *PRICE_COLUMNS)
        obv_by_symbol = read_affected(
            self.results["obv"], lookback_partitions, "<"
        ).groupBy("symbol")
        recomputed_days = candles.finalize_candles(
            candles.merge_partials(
                read_affected(
                    self.parts, [*forward_partitions, *delivery_partitions], ">="
                ),
                key_columns,
            )
        )
        daily_bars = recomputed_days.select(*key_columns, *OHLCV).unionByName(
            lookback_days, allowMissingColumns=True
        )
        return (
            with_indicators(with_prev_close(daily_bars).withColumns(bar_changes()))
            .filter("date >= first_touched")
            .join(
                obv_by_symbol.agg(max_by("obv", "date").alias("balance")),
                "symbol",
                "left",
            )
            .withColumn("obv", col("obv") + zeroifnull("balance"))
        )

    def _partitions_around(
        self, affected_symbols: DataFrame
    ) -> tuple[list[str], list[str]]:
        """Return the lookback and forward partitions for the affected symbols.

        Lookback partitions hold each symbol's last ``LOOKBACK`` rows before ``first_touched``, regardless of
        age. Forward partitions hold its rows from that date onward.
        """
        month = col("date")
        first_month = trunc("first_touched", "month")
        later_months_window = preceding_window(
            Window.partitionBy("symbol").orderBy(month.desc())
        )
        rows_between = zeroifnull(
            F.sum(when(month < first_month, col("day_count"))).over(later_months_window)
        )
        required_months = (
            self.months.read()
            .join(affected_symbols, "symbol")
            .withColumn("gap", rows_between)
            .filter(f"gap < {LOOKBACK}")
        )
        conditions = (month <= first_month, month >= first_month)
        return required_months.agg(
            *[
                collect_set(when(condition, self.parts.partition_of_row()))
                for condition in conditions
            ]
        ).first()


def validate_name(name: str) -> str:
    """Validate that a delivery or run name is safe to use in a path, and return it."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", name):
        raise ValueError(
            f"a name is a letter or digit followed by letters, digits, '_', '.' or '-', got {name!r}"
        )
    return name


def _build_delivery_partials(lines: DataFrame, stocks: DataFrame) -> DataFrame:
    partials = candles.day_parts(lines, stocks, "delivered_on")
    return partials.withColumn("delivery", col("delivered_on").cast("string"))


def _count_days_per_month(partials: DataFrame) -> DataFrame:
    return partials.groupBy("symbol", trunc("date", "month").alias("date")).agg(
        bit_count(bit_or(expr("shiftleft(1L, day(date))")))
        .cast("long")
        .alias("day_count"),
        F.max(greatest("first_bar.row_id", "last_bar.row_id")).alias("highest_row_id"),
    )


def _summarize_partials(partials: DataFrame) -> DataFrame:
    # Partials are pre-aggregated, so one shuffle by symbol covers both the merge and the window functions.
    return candles.summarize_days(
        candles.merge_partials(partials.repartition("symbol"), DAY_KEY)
    )
