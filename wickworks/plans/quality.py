"""Data quality checks on the minute files, the live feed and the end-of-day archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from wickworks.functions.prices import OHLCV
from wickworks.operators import corporate_actions, quality
from wickworks.operators.bars import filter_known_symbols
from wickworks.operators.candles import day_parts
from wickworks.plans.inputs import MarketData
from wickworks.session import materialize, resolve_output_dir, run_concurrently
from wickworks.sinks.parquet import (
    Partitioning,
    Table,
    overwrite_table,
    writing_unsorted,
)


def minute_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each minute file's load status and data quality, and the stocks that have no file."""
    market = MarketData(spark, data_dir)
    return quality.audit_files(market.minute_lines, market.stocks)


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid minute lines with their raw values and failure reasons; write valid lines as typed rows.

    The two outputs are the ``verdict=quarantine`` and ``verdict=clean`` partitions of ``validated_lines``, so
    both are written in a single pass and committed together.
    """
    market = MarketData(spark, data_dir)
    is_valid = col("reasons") == ""
    validated_df = quality.validate_lines(market.minute_lines, market.stocks).select(
        "row_id",
        "file_name",
        *[
            when(is_valid, col(name)).alias(name)
            for name in ("symbol", "datetime", "date", *OHLCV)
        ],
        *[when(~is_valid, col(name)).alias(name) for name in ("raw", "reasons")],
        when(is_valid, "clean").otherwise("quarantine").alias("verdict"),
    )
    path = f"{resolve_output_dir(spark, output_dir)}/validated_lines"
    validated_table = Table(
        spark, path, validated_df.schema, [Partitioning("verdict", "verdict")]
    )
    with writing_unsorted(spark, folders=2):
        validated_table.replace(validated_df, gather=False)
    clean_df = validated_table.read(["clean"])
    quarantine_df = validated_table.read(["quarantine"])
    dfs_to_count = [market.minute_lines, clean_df, quarantine_df]
    input_count, clean_count, quarantine_count = run_concurrently(
        spark, lambda df: df.count(), dfs_to_count
    )
    if clean_count + quarantine_count != input_count:
        raise RuntimeError(
            f"{input_count} lines were offered, but {clean_count} are clean and {quarantine_count} in quarantine"
        )
    return quarantine_df.select("row_id", "file_name", "reasons")


def deduplicate_minute_bars(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one bar per symbol and timestamp, and report the duplicates and conflicts that inflate daily volume."""
    bars = materialize(MarketData(spark, data_dir).minute_bars)
    return quality.summarize_duplicate_bars(
        bars,
        overwrite_table(
            quality.deduplicate_bars(bars), output_dir, "unique_minute_bars"
        ),
    )


def missing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of consecutive sessions in which a stock has no bars, which row-based windows silently skip."""
    market = MarketData(spark, data_dir)
    return quality.find_missing_sessions(market.daily_summary, market.calendar)


def reconcile_feed_with_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile the live feed with the delivered files, write the discrepancies and return outcome counts."""
    market = MarketData(spark, data_dir)
    messages = filter_known_symbols(market.table("bar_feed"), market.stocks)
    comparison_df = materialize(
        quality.compare_feed_with_files(market.minute_bars, messages)
    )
    overwrite_table(
        comparison_df.filter(col("outcome") != "matching"),
        output_dir,
        "feed_discrepancies",
    )
    return quality.count_outcomes(comparison_df)


def price_spike_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bad ticks: minute closes that deviate sharply from nearby bars and would distort ranges and bands."""
    return quality.detect_price_spikes(MarketData(spark, data_dir).minute_bars)


def delivery_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days revised by late-arriving bars, to explain why a published close or volume has changed."""
    market = MarketData(spark, data_dir)
    return quality.compute_delivery_revisions(
        day_parts(market.minute_lines, market.stocks, "delivered_on")
    )


def stale_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more archive days with an unchanged close, which make a stock appear risk-free."""
    return quality.find_stale_price_runs(MarketData(spark, data_dir).archive_days)


def split_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate announced splits against prices, and flag split-like price jumps with no announcement."""
    market = MarketData(spark, data_dir)
    return corporate_actions.audit_splits(
        market.archive_days, market.table("corporate_actions")
    )
