"""Trading signals derived from indicators on daily bars, and their forward returns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    bool_or,
    col,
    collect_list,
    count,
    date_add,
    explode,
    expr,
    first,
    inline,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
)

from wickworks.functions.prices import exceeds, simple_return
from wickworks.functions.statistics import median_of_sorted
from wickworks.functions.windows import (
    date_window,
    aggregate_in_blocks,
    preceding_window,
)
from wickworks.operators import indicators
from wickworks.operators.bars import with_prev_close
from wickworks.operators.ordered import compute_exact_medians
from wickworks.session import materialize

# Standard RSI thresholds.
OVERBOUGHT = 70
OVERSOLD = 30


def classify_rsi_zone(rsi: Column) -> Column:
    """Classify an RSI value as ``overbought``, ``oversold`` or ``neutral``. Null input returns null."""
    return (
        when(rsi > OVERBOUGHT, "overbought")
        .when(rsi < OVERSOLD, "oversold")
        .when(rsi.isNotNull(), "neutral")
    )


def with_prior_day_count(daily_bars: DataFrame) -> DataFrame:
    """Add ``earlier_days``, the number of preceding trading days for the symbol."""
    return daily_bars.withColumn("earlier_days", row_number().over(date_window()) - 1)


def find_moving_average_crossovers(
    daily_bars: DataFrame, fast: int = 50, slow: int = 200
) -> DataFrame:
    """Return the days when the fast moving average crosses the slow one, once both windows are full."""
    averages = {
        "fast_average": indicators.moving_average(fast),
        "slow_average": indicators.moving_average(slow),
    }
    direction = when(exceeds(*averages), "golden").when(
        exceeds(*reversed(averages)), "death"
    )
    return (
        with_prior_day_count(daily_bars)
        .withColumns(averages)
        .withColumn("direction", direction)
        .filter((col("earlier_days") >= slow) & col("direction").isNotNull())
        .withColumn("previous", lag("direction").over(date_window()))
        .filter(col("direction") != col("previous"))
        .select("symbol", "date", "direction", *averages)
    )


def find_rsi_extreme_episodes(daily_bars: DataFrame) -> DataFrame:
    """Return one row per run of consecutive trading days with a symbol's RSI overbought or oversold."""
    extreme_days_df = (
        with_prior_day_count(with_prev_close(daily_bars))
        .withColumn("rsi_14", indicators.rsi())
        .withColumns(
            {
                "zone": classify_rsi_zone(F.round("rsi_14", 6)),
                "is_last": lead("date").over(date_window()).isNull(),
            }
        )
        .filter(
            (col("earlier_days") >= indicators.RSI_PERIOD) & (col("zone") != "neutral")
        )
    )
    episode_id = col("earlier_days") - row_number().over(date_window("symbol", "zone"))
    return (
        extreme_days_df.withColumn("episode", episode_id)
        .groupBy("symbol", "zone", "episode")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            count("*").cast("int").alias("day_count"),
            when(col("zone") == "overbought", F.max("rsi_14"))
            .otherwise(F.min("rsi_14"))
            .alias("extreme_rsi"),
            bool_or("is_last").alias("ongoing"),
        )
        .select(
            "symbol",
            "start_date",
            "end_date",
            "zone",
            "day_count",
            "extreme_rsi",
            "ongoing",
        )
    )


def find_bollinger_squeezes(
    daily_bars: DataFrame, lookback: int = 60, lookahead: int = 20
) -> DataFrame:
    """Return the days when bandwidth hits a ``lookback``-day low, with the first breakout within ``lookahead`` days."""
    breakout_side = when(exceeds("close", "bollinger_upper"), "up").when(
        exceeds("bollinger_lower", "close"), "down"
    )
    bands_df = (
        indicators.with_bollinger_bands(with_prior_day_count(daily_bars))
        .withColumn(
            "earlier_bands", col("earlier_days") - (indicators.BOLLINGER_PERIOD - 1)
        )
        .withColumns(
            {
                "bandwidth": 2 * col("bollinger_offset") / col("bollinger_middle"),
                "side": breakout_side,
            }
        )
    )
    lookahead_window = date_window().rowsBetween(1, lookahead)
    window_columns = {
        "narrowest_before": array_min(
            array(
                *aggregate_in_blocks(
                    F.min("bandwidth").over, date_window(), lookback, skip=1
                )
            )
        ),
        "breakout_date": F.min(when(col("side").isNotNull(), col("date"))).over(
            lookahead_window
        ),
        "direction": first("side", ignorenulls=True).over(lookahead_window),
    }
    return (
        bands_df.withColumns(window_columns)
        .filter(
            (col("earlier_bands") >= lookback)
            & (col("narrowest_before") - col("bandwidth") > 1e-9)
        )
        .select("symbol", "date", "bandwidth", "breakout_date", "direction")
    )


def find_obv_divergences(daily_bars: DataFrame, lookback: int = 20) -> DataFrame:
    """Return new ``lookback``-day closing highs or lows that on-balance volume does not confirm."""
    lookback_window = preceding_window(date_window(), lookback)
    prior_extremes = {
        "highest_close": F.max("close").over(lookback_window),
        "lowest_close": F.min("close").over(lookback_window),
        "highest_obv": F.max("obv").over(lookback_window),
        "lowest_obv": F.min("obv").over(lookback_window),
    }
    is_bearish = expr("close > highest_close and obv < highest_obv")
    is_bullish = expr("close < lowest_close and obv > lowest_obv")
    return (
        with_prior_day_count(with_prev_close(daily_bars))
        .withColumn("obv", indicators.obv())
        .withColumns(prior_extremes)
        .filter((col("earlier_days") >= lookback) & (is_bearish | is_bullish))
        .select(
            "symbol",
            "date",
            when(is_bearish, "bearish").otherwise("bullish").alias("kind"),
            "close",
            "obv",
            when(is_bearish, col("highest_obv"))
            .otherwise(col("lowest_obv"))
            .alias("prior_obv_extreme"),
        )
    )


def detect_volume_spikes(
    daily_bars: DataFrame,
    actions: DataFrame,
    lookback: int = 20,
    multiplier: float = 3,
    tolerance_days: int = 3,
) -> DataFrame:
    """Return days with volume above ``multiplier`` times the trailing median, flagging nearby corporate actions."""
    recent_volumes = sort_array(
        collect_list("volume").over(preceding_window(date_window(), lookback))
    )
    spikes_df = (
        with_prior_day_count(daily_bars)
        .withColumn("recent", recent_volumes)
        .withColumn("median_volume", median_of_sorted("recent", lit(lookback)))
        .filter(col("earlier_days") >= lookback)
        .filter(
            (col("volume") > multiplier * col("median_volume"))
            & (col("median_volume") > 0)
        )
    )
    day_offsets = sequence(lit(-tolerance_days), lit(tolerance_days))
    action_dates_df = (
        actions.select("symbol", "ex_date", explode(day_offsets).alias("offset"))
        .select(
            "symbol",
            date_add("ex_date", "offset").alias("date"),
            lit(True).alias("near_action"),
        )
        .distinct()
    )
    return spikes_df.join(action_dates_df, ["symbol", "date"], "left").select(
        "symbol",
        "date",
        "volume",
        "median_volume",
        (col("volume") / col("median_volume")).alias("volume_ratio"),
        col("near_action").isNotNull().alias("near_action"),
    )


def summarize_signal_forward_returns(
    daily_bars: DataFrame, horizons: Sequence[int] = (1, 5, 20)
) -> DataFrame:
    """Compute market-wide forward return statistics per signal and horizon; ``any_day`` is the baseline."""
    signals = {
        "oversold": exceeds(lit(OVERSOLD), "rsi_14"),
        "overbought": exceeds("rsi_14", lit(OVERBOUGHT)),
        "below_band": exceeds("bollinger_lower", "close"),
        "above_band": exceeds("close", "bollinger_upper"),
        "above_average": exceeds("close", "moving_average"),
        "any_day": lit(True),
    }
    forward_returns = {
        f"after_{horizon}": simple_return(
            lead("close", horizon).over(date_window()), "close"
        )
        for horizon in horizons
    }
    signals_df = materialize(
        indicators.with_indicators(with_prior_day_count(with_prev_close(daily_bars)))
        .withColumns(forward_returns)
        .filter(col("earlier_days") >= indicators.MOVING_AVERAGE_PERIOD)
        .select(
            *[condition.alias(name) for name, condition in signals.items()],
            *forward_returns,
        )
    )
    return_structs = [
        struct(lit(h).alias("horizon"), col(f"after_{h}").alias("forward_return"))
        for h in horizons
    ]
    events_df = (
        signals_df.unpivot(list(forward_returns), list(signals), "signal_name", "given")
        .filter("given")
        .select("signal_name", inline(array(*return_structs)))
        .filter(col("forward_return").isNotNull())
    )
    stats_df = compute_exact_medians(
        events_df,
        ["signal_name", "horizon"],
        "forward_return",
        avg("forward_return").alias("mean_return"),
        avg((col("forward_return") > 0).cast("int")).alias("win_rate"),
    )
    return stats_df.selectExpr(
        "signal_name",
        "horizon",
        "count as event_count",
        "mean_return",
        "median as median_return",
        "win_rate",
    )
