"""Sector figures. Inputs carry each stock's ``industry``, and no industry's stocks meet in one task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    covar_pop,
    lag,
    least,
    lit,
    product,
    row_number,
    trunc,
    try_divide,
    var_pop,
    when,
)

from wickworks.functions.prices import as_double, bar_changes, turnover
from wickworks.functions.statistics import pearson
from wickworks.functions.windows import date_window, cumulative_window
from wickworks.operators.bars import get_latest_versions, with_industry
from wickworks.operators.candles import compute_monthly_returns
from wickworks.operators.indicators import MOVING_AVERAGE_PERIOD, moving_average
from wickworks.operators.joins import (
    as_of_join,
    broadcast_if_small,
    with_group_aggregates,
)
from wickworks.operators.ordered import ChunkedSeries, running_count, running_sum

SECTOR_DAY_KEY = ["industry", "date"]
INDEX_BASE = 1000


def compute_sector_daily_change(summary: DataFrame) -> DataFrame:
    """Each industry's mean open and close per date, over the stocks that have both, and the change."""
    return (
        summary.filter(col("open").isNotNull() & col("close").isNotNull())
        .groupBy(*SECTOR_DAY_KEY)
        .agg(
            count("*").alias("stock_count"),
            avg("open").alias("avg_open"),
            avg("close").alias("avg_close"),
        )
        .withColumns(bar_changes("avg_open", "avg_close"))
    )


def compute_sector_moving_average(
    summary: DataFrame, period: int = MOVING_AVERAGE_PERIOD
) -> DataFrame:
    """The moving average of each industry's mean close, every date weighing the same."""
    average = moving_average(period, date_window("industry"))
    return (
        compute_sector_daily_change(summary)
        .withColumn("close", col("avg_close"))
        .select(
            *SECTOR_DAY_KEY,
            "avg_close",
            average.alias("moving_average"),
            lit(period).alias("period"),
        )
    )


def compute_turnover_weights(summary: DataFrame) -> DataFrame:
    """Each stock's share of its industry's traded value on each date."""
    traded = summary.select("symbol", *SECTOR_DAY_KEY, turnover().alias("turnover"))
    weight = try_divide("turnover", "sector_turnover").alias("weight")
    return with_group_aggregates(
        traded, SECTOR_DAY_KEY, F.sum("turnover").alias("sector_turnover")
    ).select("symbol", "date", "industry", "turnover", "sector_turnover", weight)


def with_market_cap(days: DataFrame, share_counts: DataFrame) -> DataFrame:
    """Add the ``shares_outstanding`` in force on each day, as last amended, and ``market_cap``."""
    filings = share_counts.filter(col("shares_outstanding") > 0)
    in_force = get_latest_versions(
        filings, ["symbol", "effective_date"], "filing_id"
    ).drop("filing_id")
    market_cap = when(col("close") > 0, as_double("close") * col("shares_outstanding"))
    joined = as_of_join(days, in_force, "symbol", "date", "effective_date")
    return joined.drop("effective_date").withColumn("market_cap", market_cap)


def aggregate_sector_caps(caps: DataFrame) -> DataFrame:
    """Each industry's total capitalisation per date, from the rows of :func:`with_market_cap`."""
    return caps.groupBy(*SECTOR_DAY_KEY).agg(F.sum("market_cap").alias("sector_cap"))


def compute_market_cap_weights(caps: DataFrame, totals: DataFrame) -> DataFrame:
    """Each stock's share of the ``totals`` of :func:`sector_caps`."""
    weight = (col("market_cap") / col("sector_cap")).alias("weight")
    return caps.join(totals, SECTOR_DAY_KEY).select(
        "symbol",
        "date",
        "industry",
        "shares_outstanding",
        "market_cap",
        "sector_cap",
        weight,
    )


def compute_capped_weights(
    caps: DataFrame, multiple: float = 2, pieces: int | None = None
) -> DataFrame:
    """Capitalisation weights limited to ``multiple`` times the equal weight, the excess passed on.

    If the j largest stocks stand at the limit, the rest must be scaled by (1 - j * limit) over their
    total. The right scale is the greatest of these over all j, so one ordered pass finds it and nothing
    has to be redistributed again and again.
    """
    if multiple < 1:
        raise ValueError(
            f"weights under {multiple} times the equal weight cannot add up to 1"
        )
    members = caps.select("symbol", *SECTOR_DAY_KEY, "market_cap").filter(
        col("market_cap").isNotNull()
    )
    series = ChunkedSeries(members, SECTOR_DAY_KEY, ["market_cap", "symbol"], pieces)
    sectors = series.rows.groupBy(*SECTOR_DAY_KEY).agg(
        count("*").alias("size"), F.sum("market_cap").alias("sector_cap")
    )
    size = col("size")
    left_over = (size - multiple * (size - col("uncapped"))) / size
    scales = broadcast_if_small(
        series.running(
            uncapped=running_count(), uncapped_total=running_sum("market_cap")
        )
        .join(broadcast_if_small(sectors), SECTOR_DAY_KEY)
        .groupBy(*SECTOR_DAY_KEY, "size")
        .agg(
            F.max("sector_cap").alias("sector_cap"),
            F.max(left_over / col("uncapped_total")).alias("scale"),
        )
    )
    return series.rows.join(scales, SECTOR_DAY_KEY).select(
        "symbol",
        "date",
        "industry",
        (col("market_cap") / col("sector_cap")).alias("raw_weight"),
        (multiple / size).alias("weight_limit"),
        least(multiple / size, col("scale") * col("market_cap")).alias("capped_weight"),
    )


def build_cap_weighted_index(
    adjusted: DataFrame, share_counts: DataFrame, stocks: DataFrame
) -> DataFrame:
    """A chain-linked index per industry: adjusted returns weighted by the previous day's capitalisation."""
    caps = with_market_cap(
        adjusted.select("symbol", "date", "close", "adjusted_close"), share_counts
    )
    moves = caps.select(
        "symbol",
        "date",
        (col("adjusted_close") / lag("adjusted_close").over(date_window())).alias(
            "growth"
        ),
        lag("market_cap").over(date_window()).alias("weight"),
    ).filter(col("weight").isNotNull())
    growth = F.sum(col("weight") * col("growth")) / F.sum("weight")
    level = INDEX_BASE * product("growth").over(
        cumulative_window(date_window("industry"))
    )
    return (
        with_industry(moves, stocks)
        .groupBy(*SECTOR_DAY_KEY)
        .agg(count("*").alias("stock_count"), growth.alias("growth"))
        .select(
            *SECTOR_DAY_KEY,
            "stock_count",
            (col("growth") - 1).alias("index_return"),
            level.alias("index_level"),
        )
    )


def compute_sector_rotation(days: DataFrame, stocks: DataFrame) -> DataFrame:
    """The industries ranked by their stocks' mean monthly return, with the previous month's rank."""
    best_first = Window.partitionBy("month").orderBy(
        F.round("mean_return", 9).desc(), "industry"
    )
    by_month = Window.partitionBy("industry").orderBy("month")
    follows = lag("month").over(by_month) == add_months("month", -1)
    return (
        with_industry(compute_monthly_returns(days), stocks)
        .groupBy("industry", "month")
        .agg(count("*").alias("stock_count"), avg("month_return").alias("mean_return"))
        .withColumn("sector_rank", row_number().over(best_first))
        .withColumn("previous_rank", when(follows, lag("sector_rank").over(by_month)))
    )


def sector_returns(returns: DataFrame) -> DataFrame:
    """The plain mean of the stocks' ``daily_return`` per industry and date."""
    return returns.groupBy(*SECTOR_DAY_KEY).agg(
        avg("daily_return").alias("daily_return")
    )


def compute_sector_correlations(returns: DataFrame, min_dates: int = 20) -> DataFrame:
    """Each quarter's correlation matrix of the industries' returns, as its upper triangle."""
    # Stocks are averaged away first: the pairs are those of the industries, which are the result itself.
    sectors = sector_returns(returns)
    a, b = (sectors.toDF(f"industry_{side}", "date", f"return_{side}") for side in "ab")
    correlation = pearson(
        covar_pop("return_a", "return_b"), var_pop("return_a"), var_pop("return_b")
    )
    return (
        a.join(b, "date")
        .filter(col("industry_a") < col("industry_b"))
        .groupBy(trunc("date", "quarter").alias("quarter"), "industry_a", "industry_b")
        .agg(
            count("*").cast("int").alias("date_count"), correlation.alias("correlation")
        )
        .filter(col("date_count") >= min_dates)
    )
