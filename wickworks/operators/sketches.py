"""Approximate statistics of minute bars using fixed-size, mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    trunc,
    when,
    xxhash64,
)

from wickworks.functions.clock import MINUTE, explode_periods, interval_start
from wickworks.functions.prices import bar_changes

QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def estimate_return_quantiles(bars: DataFrame, accuracy: int = 5000) -> DataFrame:
    """Estimate open-to-close return quantiles per industry and month, within ``1 / accuracy`` relative rank error."""
    has_positive_prices = (col("open") > 0) & (col("close") > 0)
    returns_df = bars.withColumn(
        "bar_return", when(has_positive_prices, bar_changes()["percentage_change"])
    )
    return (
        returns_df.groupBy("industry", trunc("date", "month").alias("month"))
        .agg(
            count("bar_return").alias("bar_count"),
            percentile_approx("bar_return", list(QUANTILES.values()), accuracy).alias(
                "quantiles"
            ),
        )
        .filter(col("bar_count") > 0)
        .withColumns(
            {name: col("quantiles")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("quantiles")
    )


def coverage_sketches(bars: DataFrame, precision: int = 14) -> DataFrame:
    """Compute the bar count and HyperLogLog sketches of symbols and symbol-minutes per industry and date.

    At the default precision a sketch takes at most 16 KB and has a standard error of 0.8%.
    """
    symbol_minute_hash = xxhash64("symbol", interval_start("datetime", MINUTE))
    return bars.groupBy("industry", "date").agg(
        count("*").alias("bar_count"),
        hll_sketch_agg(xxhash64("symbol"), precision).alias("symbols"),
        hll_sketch_agg(symbol_minute_hash, precision).alias("minutes"),
    )


def estimate_coverage(
    sketches: DataFrame, grains: Sequence[str] = ("day", "week", "month")
) -> DataFrame:
    """Estimate distinct symbol and symbol-minute counts per industry and period by merging the daily sketches."""
    return (
        sketches.select("*", explode_periods("date", grains))
        .groupBy("industry", "grain", "period_start")
        .agg(
            F.sum("bar_count").alias("bar_count"),
            hll_sketch_estimate(hll_union_agg("symbols")).alias("symbol_estimate"),
            hll_sketch_estimate(hll_union_agg("minutes")).alias("minute_estimate"),
        )
    )
