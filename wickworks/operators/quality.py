"""Data quality checks that catch problems in incoming bars before indicators are computed."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count_if,
    explode,
    greatest,
    lag,
    least,
    lit,
    max_by,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from wickworks.functions.cells import symbol_of_file
from wickworks.functions.clock import utc_date
from wickworks.functions.prices import OHLCV, PRICE_COLUMNS, as_double
from wickworks.functions.statistics import median_of_sorted
from wickworks.functions.windows import date_window, preceding_window, cumulative_window
from wickworks.operators.bars import (
    get_latest_versions,
    build_stock_file_lookup,
    parse_minute_lines,
)
from wickworks.operators.joins import broadcast_if_small
from wickworks.operators.ordered import ChunkedSeries
from wickworks.session import materialize

BAR_KEY = ["symbol", "datetime"]
OUTCOMES = ("matching", "differing", "file_only", "feed_only")


def audit_files(lines: DataFrame, stocks: DataFrame) -> DataFrame:
    """Return the load status and error counts for each minute file, plus a row for each stock with no file."""
    counts = {
        "line_count": F.count("*"),
        "bad_time_lines": count_if(col("datetime").isNull()),
        "bad_number_cells": sum(F.count("*") - F.count(name) for name in OHLCV),
    }
    file_stats = (
        parse_minute_lines(lines)
        .groupBy("file_name")
        .agg(
            *[count.alias(name) for name, count in counts.items()],
            F.min("datetime").alias("first_datetime"),
            F.max("datetime").alias("last_datetime"),
        )
    )
    file_symbol = symbol_of_file("file_name")
    status = (
        when(col("line_count").isNull(), "no_file")
        .when(file_symbol.isNull(), "bad_name")
        .when(col("symbol").isNull(), "unknown_symbol")
        .otherwise("loaded")
    )
    return file_stats.join(build_stock_file_lookup(stocks), "file_name", "full").select(
        "file_name",
        file_symbol.alias("symbol"),
        status.alias("status"),
        *[coalesce(name, lit(0)).alias(name) for name in counts],
        "first_datetime",
        "last_datetime",
    )


def validate_lines(lines: DataFrame, stocks: DataFrame) -> DataFrame:
    """Parse each line, keeping its ``raw`` values and listing any failed checks in comma-separated ``reasons``."""
    open_, high, low, close = map(col, PRICE_COLUMNS)
    checks = {
        "unknown_file": col("symbol").isNull(),
        "bad_time": col("datetime").isNull(),
        "bad_number": sum(col(name).isNull().cast("int") for name in OHLCV) > 0,
        "bad_price": least(*PRICE_COLUMNS) <= 0,
        "bad_volume": col("volume") < 0,
        "bad_range": (high < greatest(low, open_, close)) | (low > least(open_, close)),
    }
    parsed = parse_minute_lines(
        lines.withColumn("raw", struct("date", *OHLCV, "extra"))
    )
    reasons = concat_ws(",", *[when(failed, name) for name, failed in checks.items()])
    return parsed.join(build_stock_file_lookup(stocks), "file_name", "left").withColumn(
        "reasons", reasons
    )


def deduplicate_bars(bars: DataFrame) -> DataFrame:
    """Keep the latest row per symbol and timestamp, recording the original number of rows in ``line_count``."""
    return get_latest_versions(
        bars, BAR_KEY, "row_id", F.count("*").alias("line_count")
    )


def summarize_duplicate_bars(bars: DataFrame, deduplicated: DataFrame) -> DataFrame:
    """Return the number of distinct versions and the volume of the dropped rows for each duplicated bar key."""
    duplicates = deduplicated.filter(col("line_count") > 1).select(
        *BAR_KEY, col("row_id").alias("kept_row_id")
    )
    dropped_volume = when(col("row_id") != col("kept_row_id"), col("volume"))
    versions = (
        bars.join(broadcast_if_small(duplicates), BAR_KEY)
        .groupBy(*BAR_KEY, "kept_row_id", struct(*OHLCV))
        .agg(
            F.count("*").alias("copies"), F.sum(dropped_volume).alias("dropped_volume")
        )
    )
    return versions.groupBy(*BAR_KEY).agg(
        F.sum("copies").alias("line_count"),
        F.count("*").alias("version_count"),
        F.max("kept_row_id").alias("kept_row_id"),
        coalesce(F.sum("dropped_volume"), lit(0.0)).alias("surplus_volume"),
    )


def find_missing_sessions(daily_bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Find gaps of consecutive missing sessions between each symbol's first date and the market's last date."""
    traded_dates = materialize(
        daily_bars.groupBy("symbol").agg(collect_set("date").alias("dates"))
    )
    market_end = traded_dates.agg(F.max(array_max("dates"))).first()[0]
    sessions = calendar.filter(col("date") <= lit(market_end)).agg(
        sort_array(collect_list("date"))
    )
    session_numbers = sessions.toDF("dates").select(
        posexplode("dates").alias("session", "date")
    )
    missing_sessions = traded_dates.select(
        "symbol",
        array_min("dates").alias("first_date"),
        array_max("dates").alias("last_date"),
        array_except(sessions.scalar(), "dates").alias("missed"),
    )
    missing_sessions = (
        missing_sessions.select(
            "symbol", "first_date", "last_date", explode("missed").alias("date")
        )
        .filter(col("date") > col("first_date"))
        .join(broadcast(session_numbers), "date")
    )
    gap_id = col("session") - row_number().over(
        Window.partitionBy("symbol").orderBy("session")
    )
    return (
        missing_sessions.withColumn("gap", gap_id)
        .groupBy("symbol", "gap")
        .agg(
            F.min("date").alias("first_missing"),
            F.max("date").alias("last_missing"),
            F.count("*").cast("int").alias("session_count"),
            (F.max("last_date") < F.max("date")).alias("ongoing"),
        )
        .drop("gap")
    )


def compare_feed_with_files(file_bars: DataFrame, messages: DataFrame) -> DataFrame:
    """Reconcile the latest file and feed bars on dates both cover, with an ``outcome`` per symbol and timestamp."""

    def prepare_source(
        df: DataFrame, source: str, version_col: str, values: list[Column]
    ) -> DataFrame:
        return df.select(
            *BAR_KEY,
            "date",
            col(version_col).alias(f"{source}_id"),
            struct(*values).alias(source),
        )

    messages = messages.withColumn("date", utc_date("datetime"))
    finite_prices = [
        when(F.abs(name) < float("inf"), col(name)).alias(name)
        for name in PRICE_COLUMNS
    ]
    feed = prepare_source(
        messages,
        "feed",
        "msg_id",
        [*finite_prices, col("volume").cast("float").alias("volume")],
    )
    files = prepare_source(file_bars, "file", "row_id", list(map(col, OHLCV)))
    # Distinct dates are bounded by the calendar, so they are safe to broadcast. The files have a much longer
    # history than the feed, so filter them to the feed's dates before materializing or shuffling.
    files = materialize(
        files.join(broadcast(feed.select("date").distinct()), "date", "left_semi")
    )
    feed = feed.join(broadcast(files.select("date").distinct()), "date", "left_semi")
    latest_bars = (
        files.unionByName(feed, allowMissingColumns=True)
        .groupBy(*BAR_KEY, "date")
        .agg(
            max_by("file", "file_id").alias("file"),
            max_by("feed", "feed_id").alias("feed"),
        )
    )
    outcome = (
        when(col("feed").isNull(), "file_only")
        .when(col("file").isNull(), "feed_only")
        .when(col("file") == col("feed"), "matching")
        .otherwise("differing")
    )
    return latest_bars.withColumn("outcome", outcome)


def count_outcomes(reconciled: DataFrame) -> DataFrame:
    """Count the bars with each reconciliation outcome per symbol and date."""
    counts = [
        count_if(col("outcome") == outcome).alias(outcome) for outcome in OUTCOMES
    ]
    return reconciled.groupBy("symbol", "date").agg(*counts)


def detect_price_spikes(
    bars: DataFrame,
    radius: int = 5,
    min_neighbours: int = 4,
    ratio: float = 1.25,
    pieces: int | None = None,
) -> DataFrame:
    """Find bars whose close differs from the median of their same-day neighbours by a factor above ``ratio``."""

    def with_neighbours(df: DataFrame, window: WindowSpec) -> DataFrame:
        closes = [
            lag("close", offset).over(window)
            for offset in range(-radius, radius + 1)
            if offset
        ]
        return df.withColumn("neighbours", array(*closes))

    keys = ["symbol", "date"]
    order_by = ["datetime", "row_id"]
    close = as_double("close")
    median = col("neighbour_median")
    prices = materialize(bars.select(*keys, *order_by, "close")).filter(close > 0)
    # The median is bounded by the min and max, so only shuffle days whose max/min close exceeds the ratio,
    # and only sort the neighbours of bars that differ from at least one neighbour by more than that ratio.
    candidate_days = (
        prices.groupBy(*keys)
        .agg((F.max(close) > ratio * F.min(close)).alias("uneven"))
        .filter("uneven")
    )
    series = ChunkedSeries(
        prices.join(broadcast_if_small(candidate_days), keys, "left_semi"),
        keys,
        order_by,
        pieces,
    )
    is_candidate = (close > ratio * array_min("neighbours")) | (
        array_max("neighbours") > ratio * close
    )
    return (
        series.sliding(with_neighbours, before=radius, after=radius)
        .filter(is_candidate)
        .withColumn("neighbours", sort_array(array_compact("neighbours")))
        .filter(size("neighbours") >= min_neighbours)
        .withColumn(
            "neighbour_median", median_of_sorted("neighbours", size("neighbours"))
        )
        .filter((close > ratio * median) | (median > ratio * close))
        .select("row_id", "symbol", "datetime", "close", "neighbour_median")
    )


def compute_delivery_revisions(partial_aggregates: DataFrame) -> DataFrame:
    """Return each day's close and volume before and after each follow-up delivery, ordered by ``delivered_on``."""
    delivery_window = Window.partitionBy("symbol", "date").orderBy("delivered_on")
    frames = {
        "before": preceding_window(delivery_window),
        "after": cumulative_window(delivery_window),
    }
    return partial_aggregates.select(
        "symbol",
        "date",
        "delivered_on",
        F.min("delivered_on").over(frames["before"]).alias("first_delivered_on"),
        col("bar_count").alias("added_bars"),
        *[
            F.max("last_bar").over(frame)["close"].alias(f"close_{suffix}")
            for suffix, frame in frames.items()
        ],
        *[
            F.sum("volume").over(frame).alias(f"volume_{suffix}")
            for suffix, frame in frames.items()
        ],
    ).filter(col("first_delivered_on").isNotNull())


def find_stale_price_runs(daily_bars: DataFrame, min_days: int = 3) -> DataFrame:
    """Find each symbol's runs of at least ``min_days`` consecutive daily bars with the same close."""
    close_changed = col("close") != lag("close").over(date_window())
    return (
        daily_bars.withColumn(
            "run", count_if(close_changed).over(cumulative_window(date_window()))
        )
        .groupBy("symbol", "run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").cast("int").alias("day_count"),
            F.max("close").alias("close"),
            F.sum("volume").alias("volume"),
        )
        .filter(col("day_count") >= min_days)
        .drop("run")
    )
