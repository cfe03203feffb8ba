"""Per-symbol risk measures over a daily history."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    covar_pop,
    covar_samp,
    desc,
    explode,
    expr,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    named_struct,
    pmod,
    row_number,
    sort_array,
    sqrt,
    struct,
    trunc,
    try_divide,
    unix_date,
    var_pop,
    when,
)

from wickworks.functions.prices import as_double, simple_return, turnover
from wickworks.functions.statistics import pearson
from wickworks.functions.windows import (
    BLOCK_ROWS,
    date_window,
    aggregate_in_blocks,
    preceding_window,
    cumulative_window,
)
from wickworks.operators.bars import with_market_return
from wickworks.session import repartition_by_input_size


def yearly_highs_lows(daily_bars: DataFrame, calendar_days: int = 364) -> DataFrame:
    """Compute the trailing 52-week high and low, and flag days that set a new high or low.

    Dates are split into buckets of ``calendar_days``. Each lookback covers a prefix of the current bucket and a
    suffix of the previous one, so two running extremes replace a sliding frame that would rescan a year per row.
    """
    epoch_day = unix_date("date")
    from_prev_bucket = col("borrowed")
    bucketed_bars = (
        repartition_by_input_size(daily_bars, "symbol")
        .withColumn("borrowed", explode(lit([False, True])))
        .withColumn(
            "lap", floor(epoch_day / calendar_days) + from_prev_bucket.cast("int")
        )
        .withColumn("lap_day", pmod(epoch_day, calendar_days))
    )
    bucket_window = Window.partitionBy("symbol", "lap")
    prefix = preceding_window(bucket_window.orderBy("lap_day", from_prev_bucket))
    suffix = preceding_window(
        bucket_window.orderBy(desc("lap_day"), from_prev_bucket.desc())
    )

    def aggregate_lookback(
        agg: Callable[[Column], Column], value: Column
    ) -> tuple[Column, Column]:
        return agg(when(~from_prev_bucket, value)).over(prefix), agg(
            when(from_prev_bucket, value)
        ).over(suffix)

    prior_extremes = {
        "best": greatest(*aggregate_lookback(F.max, struct("high", "date"))),
        "lowest": least(*aggregate_lookback(F.min, col("low"))),
    }
    high_date = when(col("best.high") > col("high"), col("best.date")).otherwise(
        col("date")
    )
    return (
        bucketed_bars.withColumns(prior_extremes)
        .filter(~from_prev_bucket)
        .select(
            "symbol",
            "date",
            greatest("high", "best.high").alias("high_52w"),
            least("low", "lowest").alias("low_52w"),
            high_date.alias("high_date"),
            coalesce(col("high") > col("best.high"), lit(False)).alias("new_high"),
            coalesce(col("low") < col("lowest"), lit(False)).alias("new_low"),
        )
    )


def max_drawdown(daily_bars: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown on closing prices, its dates, and the longest underwater period."""
    running_window = cumulative_window(date_window())
    drawdowns = (
        daily_bars.withColumn(
            "level", as_double("close") / F.max("close").over(running_window)
        )
        .withColumn(
            "peak_date",
            F.max(when(col("level") == 1, col("date"))).over(running_window),
        )
        .groupBy("symbol", "peak_date")
        .agg(
            F.min(struct("level", "date")).alias("trough"),
            (count("*") - 1).alias("underwater"),
        )
        .withColumn(
            "recovery_date",
            lead("peak_date").over(Window.partitionBy("symbol").orderBy("peak_date")),
        )
    )
    max_drawdowns = drawdowns.groupBy("symbol").agg(
        F.min(struct("trough", "peak_date", "recovery_date")).alias("worst"),
        F.max("underwater").cast("int").alias("longest_underwater"),
    )
    has_drawdown = col("longest_underwater") > 0
    return max_drawdowns.select(
        "symbol",
        (1 - col("worst.trough.level")).alias("max_drawdown"),
        when(has_drawdown, col("worst.peak_date")).alias("peak_date"),
        when(has_drawdown, col("worst.trough.date")).alias("trough_date"),
        when(has_drawdown, col("worst.recovery_date")).alias("recovery_date"),
        "longest_underwater",
    )


def compute_rolling_beta(returns: DataFrame, window_size: int = 60) -> DataFrame:
    """Compute each symbol's rolling beta, alpha and correlation against the equal-weighted market return."""
    beta = try_divide("cov_xy", "cov_xx")
    return _compute_rolling_moments(
        with_market_return(returns), "market_return", "daily_return", window_size
    ).select(
        "symbol",
        "date",
        beta.alias("beta"),
        (col("mean_y") - beta * col("mean_x")).alias("alpha"),
        pearson(col("cov_xy"), col("cov_xx"), col("cov_yy")).alias("correlation"),
    )


def _compute_rolling_moments(
    df: DataFrame, x: str, y: str, window_size: int
) -> DataFrame:
    """Compute the means and covariances of two columns over each full window of ``window_size`` days.

    The window is split into equal blocks. Total covariance is the mean within-block covariance plus the covariance
    of the block means. Block means are centred on the first block's mean so a constant column gives exactly 0.
    """
    block_size = window_size if window_size % BLOCK_ROWS else BLOCK_ROWS
    moments = {
        "x": avg(x),
        "y": avg(y),
        "xx": var_pop(x),
        "yy": var_pop(y),
        "xy": covar_pop(x, y),
    }
    blocks = [f"blocks[{index}]" for index in range(window_size // block_size)]

    def compute_block_moments(frame: WindowSpec) -> Column:
        return named_struct(
            *[
                arg
                for name, moment in moments.items()
                for arg in (lit(name), moment.over(frame))
            ]
        )

    def mean_sql(terms: Iterable[str]) -> str:
        return f"(({' + '.join(terms)}) / {len(blocks)})"

    def pooled_moment_sql(moment: str) -> str:
        return mean_sql(f"{block}.{moment}" for block in blocks)

    def covariance_sql(a: str, b: str) -> str:
        deltas_a, deltas_b = (
            [f"({block}.{field} - blocks[0].{field})" for block in blocks]
            for field in (a, b)
        )
        products = (f"{u} * {v}" for u, v in zip(deltas_a, deltas_b, strict=True))
        return f"{pooled_moment_sql(a + b)} + ({mean_sql(products)} - {mean_sql(deltas_a)} * {mean_sql(deltas_b)})"

    window_columns = {
        "position": row_number().over(date_window()),
        "blocks": array(
            *aggregate_in_blocks(
                compute_block_moments, date_window(), window_size, size=block_size
            )
        ),
    }
    return (
        df.withColumns(window_columns)
        .filter(col("position") >= window_size)
        .withColumns(
            {f"mean_{field}": expr(pooled_moment_sql(field)) for field in "xy"}
        )
        .withColumns(
            {f"cov_{a}{b}": expr(covariance_sql(a, b)) for a, b in ("xx", "yy", "xy")}
        )
    )


def value_at_risk(
    returns: DataFrame, window_size: int = 100, tail_size: int = 5
) -> DataFrame:
    """Compute historical VaR and expected shortfall from the worst ``tail_size`` of ``window_size`` prior returns."""

    def collect_worst_returns(frame: WindowSpec) -> Column:
        return F.slice(
            sort_array(collect_list("daily_return").over(frame)), 1, tail_size
        )

    window_columns = {
        "position": row_number().over(date_window()),
        "worst": sort_array(
            concat(
                *aggregate_in_blocks(
                    collect_worst_returns, date_window(), window_size, skip=1
                )
            )
        ),
    }
    threshold = col("worst")[tail_size - 1]
    # Average the losses beyond the threshold so rounding cannot push expected shortfall below value at risk.
    mean_excess_loss = (
        sum(threshold - col("worst")[index] for index in range(tail_size)) / tail_size
    )
    return (
        returns.withColumns(window_columns)
        .filter(col("position") > window_size)
        .select(
            "symbol",
            "date",
            "daily_return",
            (-threshold).alias("value_at_risk"),
            (mean_excess_loss - threshold).alias("expected_shortfall"),
            (col("daily_return") < threshold).alias("breached"),
        )
    )


def compute_liquidity_measures(daily_bars: DataFrame) -> DataFrame:
    """Compute monthly liquidity measures per symbol from days with a non-null return.

    ``price_impact`` is the mean absolute return per million traded (Amihud, 2002). ``implied_spread`` is the
    bid-ask spread implied by negative serial covariance of returns (Roll, 1984), or 0 if there is none.
    Returns use closes adjusted by ``price_factor`` so splits do not count as price moves; turnover is unadjusted.
    """
    daily_return = col("move")
    adjusted_close = col("close") * col("price_factor")
    neg_autocovariance = greatest(-covar_samp(daily_return, "previous_move"), lit(0.0))
    return (
        daily_bars.withColumn(
            "move",
            simple_return(adjusted_close, lag(adjusted_close).over(date_window())),
        )
        .withColumn("previous_move", lag(daily_return).over(date_window()))
        .filter(daily_return.isNotNull())
        .groupBy("symbol", trunc("date", "month").alias("month"))
        .agg(
            count("*").cast("int").alias("day_count"),
            avg(turnover()).alias("mean_turnover"),
            avg(try_divide(1e6 * F.abs(daily_return), turnover())).alias(
                "price_impact"
            ),
            (2 * sqrt(neg_autocovariance)).alias("implied_spread"),
            avg((F.abs(daily_return) < 1e-12).cast("int")).alias("unchanged_share"),
        )
    )
