"""Market-wide analytics: breadth, top movers, turnover totals, screens and momentum quintiles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_set,
    count_distinct,
    count_if,
    datediff,
    desc,
    expr,
    lit,
    max_by,
    row_number,
    struct,
    trunc,
    when,
)

from wickworks.functions.prices import as_double, exceeds, simple_return, turnover
from wickworks.functions.windows import preceding_window, cumulative_window
from wickworks.operators.bars import with_prev_close
from wickworks.operators.candles import (
    close_months_ago,
    get_month_end_closes,
    compute_monthly_returns,
)
from wickworks.operators.indicators import (
    INDICATOR_COLUMNS,
    moving_average,
    with_indicators,
)
from wickworks.operators.ordered import ChunkedSeries, running_count
from wickworks.operators.signals import classify_rsi_zone
from wickworks.session import materialize


def compute_market_breadth(days: DataFrame) -> DataFrame:
    """Compute advancer and decliner counts, their volumes, and the advance-decline line for each date."""
    is_advancer = col("close") > col("prev_close")
    is_decliner = col("close") < col("prev_close")
    daily_breadth = (
        with_prev_close(days)
        .withColumn("moving_average", moving_average())
        .groupBy("date")
        .agg(
            F.count("*").alias("symbol_count"),
            count_if(is_advancer).alias("advancers"),
            count_if(is_decliner).alias("decliners"),
            count_if(col("close") == col("prev_close")).alias("unchanged"),
            F.sum(when(is_advancer, col("volume")).otherwise(0)).alias("up_volume"),
            F.sum(when(is_decliner, col("volume")).otherwise(0)).alias("down_volume"),
            count_if(exceeds("close", "moving_average")).alias("above_average"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per date.
    advance_decline_line = F.sum(col("advancers") - col("decliners")).over(
        cumulative_window(Window.orderBy("date"))
    )
    return daily_breadth.withColumn("advance_decline_line", advance_decline_line)


def top_movers(summary: DataFrame, stocks: DataFrame, count: int = 10) -> DataFrame:
    """Return each date's top gainers and losers by open-to-close percentage change."""
    change = col("percentage_change")
    rank_window = Window.partitionBy("date", "side").orderBy(
        F.abs(change).desc(), "symbol"
    )
    # Filtering on the rank lets each task shuffle only its local top rows for a date.
    movers = (
        summary.filter((col("open") > 0) & (col("close") > 0) & (change != 0))
        .select(
            "date",
            when(change > 0, "gainer").otherwise("loser").alias("side"),
            "symbol",
            "close",
            change,
        )
        .withColumn("mover_rank", row_number().over(rank_window))
        .filter(col("mover_rank") <= count)
    )
    return movers.join(stocks, "symbol").select(
        "date",
        "side",
        "mover_rank",
        "symbol",
        "company_name",
        "industry",
        "close",
        "percentage_change",
    )


def build_turnover_cube(days: DataFrame, stocks: DataFrame) -> DataFrame:
    """Build a cube of volume and turnover by industry, series and month. Rolled-up dimensions are null."""
    measures = ("day_count", "volume", "turnover")
    # Pre-aggregate by symbol and month because the cube expands each input row into eight.
    monthly_totals = days.groupBy("symbol", trunc("date", "month").alias("month")).agg(
        F.count("*").alias("day_count"),
        F.sum("volume").alias("volume"),
        F.sum(turnover()).alias("turnover"),
    )
    return (
        monthly_totals.join(stocks, "symbol")
        .cube("industry", "series", "month")
        .agg(
            count_distinct("symbol").alias("symbol_count"),
            *[F.sum(name).alias(name) for name in measures],
        )
    )


def build_indicator_screen(summary: DataFrame, stocks: DataFrame) -> DataFrame:
    """Return every stock with its latest close, indicators, RSI zone and RSI rank within its industry."""
    screen_columns = ("date", "close", *INDICATOR_COLUMNS)
    latest = materialize(
        with_indicators(summary)
        .filter(col("close").isNotNull())
        .groupBy("symbol")
        .agg(max_by(struct("industry", *screen_columns), "date").alias("latest"))
        .select("symbol", "latest.*", F.round("latest.rsi_14", 4).alias("rsi_level"))
    )
    # Rank distinct RSI levels (0 to 100 at four decimals) to bound the window size for any industry.
    higher_rsi_window = preceding_window(
        Window.partitionBy("industry").orderBy(desc("rsi_level"))
    )
    rank = 1 + coalesce(F.sum("count").over(higher_rsi_window), lit(0))
    ranks = (
        latest.groupBy("industry", "rsi_level")
        .count()
        .withColumn("industry_rank", rank.cast("int"))
    )
    ranked = latest.join(ranks, ["industry", "rsi_level"]).drop("industry")
    return stocks.join(ranked, "symbol", "left").select(
        "symbol",
        "industry",
        *screen_columns,
        classify_rsi_zone(col("rsi_level")).alias("rsi_zone"),
        "industry_rank",
        datediff(latest.agg(F.max("date")).scalar(), "date").alias("days_stale"),
    )


def compute_momentum_quintiles(
    days: DataFrame, lookback_months: int = 6, pieces: int | None = None
) -> DataFrame:
    """Rank each month's symbols into quintiles by past return, and compute each quintile's mean return that month."""
    eligible = (
        get_month_end_closes(days)
        .withColumns(
            {
                "entry": close_months_ago(1),
                "base": close_months_ago(lookback_months + 1),
            }
        )
        .filter(col("entry").isNotNull() & col("base").isNotNull())
        .select(
            "month",
            "symbol",
            (as_double("entry") / col("base")).alias("past_growth"),
            simple_return("close", "entry").alias("holding_return"),
        )
    )
    series = ChunkedSeries(eligible, ["month"], ["past_growth", "symbol"], pieces)
    monthly_counts = series.rows.groupBy("month").agg(F.count("*").alias("size"))
    quintile = expr("cast(5 * (position - 1) div size + 1 as int)").alias("quintile")
    # The counts have one row per month, so they are safe to broadcast.
    return (
        series.running(position=running_count())
        .join(broadcast(monthly_counts), "month")
        .groupBy("month", quintile)
        .agg(
            F.count("*").alias("stock_count"),
            avg(col("past_growth") - 1).alias("mean_score"),
            avg("holding_return").alias("mean_return"),
        )
    )


def measure_survivorship_bias(days: DataFrame, listing_history: DataFrame) -> DataFrame:
    """Compare the mean monthly return of currently listed stocks with that of stocks listed at each month's start."""
    # The collected sets stay small: a company has at most a few versions per stock list snapshot.
    versions = listing_history.groupBy("symbol").agg(
        collect_set(struct("valid_from", "valid_to")).alias("versions")
    )
    was_listed = expr(
        "exists(versions, v -> v.valid_from <= month and (v.valid_to is null or month < v.valid_to))"
    )
    is_survivor = expr("exists(versions, v -> v.valid_to is null)")
    listed_return, survivor_return = (
        when(condition, col("month_return")) for condition in (was_listed, is_survivor)
    )
    return (
        compute_monthly_returns(days)
        .join(versions, "symbol", "left")
        .groupBy("month")
        .agg(
            F.count(listed_return).alias("listed_count"),
            avg(listed_return).alias("listed_return"),
            F.count(survivor_return).alias("survivor_count"),
            avg(survivor_return).alias("survivor_return"),
        )
        .withColumn("bias", col("survivor_return") - col("listed_return"))
    )
