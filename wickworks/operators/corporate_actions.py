"""Splits, dividends and symbol changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    datediff,
    desc,
    lag,
    last,
    lead,
    lit,
    max_by,
    posexplode,
    product,
    sqrt,
    stddev_samp,
    struct,
    when,
    zeroifnull,
)

from wickworks.functions.prices import (
    OHLCV,
    PRICE_COLUMNS,
    as_double,
    is_finite_positive,
)
from wickworks.functions.windows import date_window, preceding_window, cumulative_window
from wickworks.operators.bars import (
    daily_returns,
    get_latest_versions,
    with_market_return,
    with_prev_close,
)
from wickworks.operators.graphs import resolve_chain_ends
from wickworks.operators.joins import as_of_join
from wickworks.session import materialize


def get_splits_and_dividends(actions: DataFrame) -> DataFrame:
    """Return the latest valid split ``ratio`` and dividend ``amount`` announced for each symbol and ex-``date``."""
    is_split = (col("kind") == "split") & is_finite_positive("ratio")
    is_dividend = (col("kind") == "dividend") & is_finite_positive("amount")
    return (
        actions.filter(is_split | is_dividend)
        .groupBy("symbol", col("ex_date").alias("date"))
        .agg(
            max_by("ratio", when(is_split, col("action_id"))).alias("ratio"),
            max_by("amount", when(is_dividend, col("action_id"))).alias("amount"),
        )
    )


def adjusted_prices(daily_bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Back-adjust daily bars for all later splits and dividends to remove artificial price jumps on ex-dates."""
    return with_adjustment_factors(daily_bars, actions).select(
        "symbol",
        "date",
        "close",
        "price_factor",
        *[
            (col(name) * col("price_factor")).alias(f"adjusted_{name}")
            for name in PRICE_COLUMNS
        ],
        (col("volume") * col("share_factor")).alias("adjusted_volume"),
    )


def adjusted_closes(daily_bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Return ``symbol``, ``date`` and the adjusted ``close``."""
    return with_adjustment_factors(daily_bars, actions).selectExpr(
        "symbol", "date", "close * price_factor as close"
    )


def with_adjustment_factors(daily_bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Add the cumulative ``price_factor`` and ``share_factor`` of all later splits and dividends.

    A dividend's factor is based on the last close before its ex-date. The dividend is ignored if there is
    no prior close or its amount is at least that close.
    """
    # Union actions and bars into one timeline per symbol, where an action sorts before the bar on its ex-date.
    timeline = daily_bars.unionByName(
        get_splits_and_dividends(actions), allowMissingColumns=True
    )
    is_bar = col("close").isNotNull()
    earlier_window = preceding_window(
        Window.partitionBy("symbol").orderBy("date", is_bar)
    )
    later_window = preceding_window(
        Window.partitionBy("symbol").orderBy(desc("date"), is_bar.desc())
    )
    dividend_factor = 1 - col("amount") / last("close", ignorenulls=True).over(
        earlier_window
    )
    ratio = coalesce("ratio", lit(1.0))
    factor = when(col("retained") > 0, col("retained")).otherwise(1.0) / ratio
    factors = {
        "price_factor": coalesce(product(factor).over(later_window), lit(1.0)),
        "share_factor": coalesce(product(ratio).over(later_window), lit(1.0)),
    }
    return (
        timeline.withColumn("retained", dividend_factor)
        .withColumns(factors)
        .filter(is_bar)
        .select(*daily_bars.columns, *factors)
    )


def resolve_symbol_lineage(actions: DataFrame) -> DataFrame:
    """Resolve each rename to the final symbol and ex-date in its chain, with the number of renames to reach it."""
    announced = actions.filter((col("kind") == "rename") & (col("new_symbol") != ""))
    renames = materialize(
        get_latest_versions(announced, ["symbol", "ex_date"], "action_id").select(
            "symbol", "ex_date", "new_symbol"
        )
    )
    # Renames to the same symbol on the same date share the rest of their chain, so they are traversed as one node.
    node_key = struct("new_symbol", "ex_date")
    nodes = renames.select("new_symbol", "ex_date").distinct()
    successors = renames.select(node_key.alias("next"), "symbol", "ex_date").toDF(
        "next", "new_symbol", "left_on"
    )
    edges = as_of_join(
        nodes, successors, "new_symbol", "ex_date", "left_on", strict=True, forward=True
    )
    chains = resolve_chain_ends(edges.select(node_key.alias("node"), "next")).select(
        "node.*",
        col("end.new_symbol").alias("current_symbol"),
        col("end.ex_date").alias("last_ex_date"),
        (col("hops") + 1).alias("rename_count"),
    )
    return renames.join(chains, ["new_symbol", "ex_date"]).select(
        "symbol",
        "ex_date",
        "new_symbol",
        "current_symbol",
        "last_ex_date",
        "rename_count",
    )


def build_company_history(daily_bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Map daily bars to each company's current ``symbol``, adding the ``traded_as`` symbol and ``prev_close``.

    If rename chains merge and several symbols traded on the same date, keep the one with the fewest renames
    to the current symbol.
    """
    return _apply_symbol_lineage(daily_bars, resolve_symbol_lineage(actions))


def map_to_current_symbols(
    df: DataFrame, lineage: DataFrame, date_col: str
) -> DataFrame:
    """Replace ``symbol`` with the company's current symbol. Input rows on a rename's ex-date may use the old one."""
    renames = lineage.selectExpr("symbol", "ex_date as renamed_on", "current_symbol")
    lookup = as_of_join(
        df.select("symbol", date_col).distinct(),
        renames,
        "symbol",
        date_col,
        "renamed_on",
        forward=True,
    )
    renamed = df.join(lookup, ["symbol", date_col]).withColumn(
        "symbol", coalesce("current_symbol", "symbol")
    )
    return renamed.select(*df.columns)


def get_adjusted_company_closes(
    daily_bars: DataFrame, actions: DataFrame, lineage: DataFrame
) -> DataFrame:
    """Return adjusted closes by current symbol, so returns are continuous across splits and renames."""
    return adjusted_closes(
        _apply_symbol_lineage(daily_bars, lineage),
        map_to_current_symbols(actions, lineage, "ex_date"),
    )


def _apply_symbol_lineage(daily_bars: DataFrame, lineage: DataFrame) -> DataFrame:
    renames = lineage.select("symbol", "ex_date", "current_symbol", "rename_count")
    candidate_bar = struct(
        zeroifnull("rename_count").alias("renames"),
        col("symbol").alias("traded_as"),
        *OHLCV,
    )
    return with_prev_close(
        as_of_join(
            daily_bars, renames, "symbol", "date", "ex_date", strict=True, forward=True
        )
        .groupBy(coalesce("current_symbol", "symbol").alias("symbol"), "date")
        .agg(F.min(candidate_bar).alias("day"))
        .select("symbol", "date", "day.*")
        .drop("renames")
    )


def audit_splits(
    daily_bars: DataFrame,
    actions: DataFrame,
    tolerance: float = 1.25,
    jump_threshold: float = 1.8,
) -> DataFrame:
    """Reconcile announced split ratios with the ratios implied by overnight price moves, assigning a ``status``.

    A split is ``confirmed`` if the two agree within a factor of ``tolerance``, and ``contradicted`` otherwise. A
    move by a factor of ``jump_threshold`` or more without a split is ``unannounced``. A split missing a bar
    before or after it is ``unverifiable`` and is reported on its own ex-date.
    """
    splits = (
        get_splits_and_dividends(actions)
        .filter(col("ratio").isNotNull())
        .drop("amount")
    )
    is_bar = col("close").isNotNull()
    # In descending date order, each split sorts after the first bar on or after its ex-date.
    reverse_window = cumulative_window(
        Window.partitionBy("symbol").orderBy(desc("date"), is_bar.desc())
    )
    bar_date = when(is_bar, col("date"))
    has_prior_bar = F.min(bar_date).over(Window.partitionBy("symbol")) < col("date")
    implied = col("implied_ratio")
    announced = col("announced_ratio")
    status = (
        when((implied / announced).between(1 / tolerance, tolerance), "confirmed")
        .when(announced.isNotNull() & implied.isNull(), "unverifiable")
        .when(announced.isNotNull(), "contradicted")
        .when(
            (implied >= jump_threshold) | (implied <= 1 / jump_threshold), "unannounced"
        )
    )
    return (
        daily_bars.unionByName(splits, allowMissingColumns=True)
        .withColumn(
            "date",
            coalesce(when(has_prior_bar, F.min(bar_date).over(reverse_window)), "date"),
        )
        .groupBy("symbol", "date")
        .agg(
            product("ratio").alias("announced_ratio"),
            F.max("open").alias("open"),
            F.max("close").alias("close"),
        )
        .withColumn(
            "implied_ratio", lag(as_double("close")).over(date_window()) / col("open")
        )
        .select("symbol", "date", announced, implied, status.alias("status"))
        .dropna(subset="status")
    )


def run_event_study(
    daily_bars: DataFrame,
    actions: DataFrame,
    max_offset: int = 5,
    max_gap_days: int = 7,
) -> DataFrame:
    """Compute the mean adjusted excess return over the market by action kind and day offset from the ex-date.

    Companies are tracked across renames. Day 0 is the company's first day with a return on or after the
    ex-date, provided it falls within ``max_gap_days``.
    """
    lineage = materialize(resolve_symbol_lineage(actions))
    returns = materialize(
        daily_returns(get_adjusted_company_closes(daily_bars, actions, lineage))
    )
    excess = with_market_return(returns).withColumn(
        "excess", col("daily_return") - col("market_return")
    )
    window_returns = array(
        *[
            lead("excess", offset).over(date_window())
            for offset in range(-max_offset, max_offset + 1)
        ]
    )
    events = map_to_current_symbols(
        actions.select("symbol", "kind", "ex_date"), lineage, "ex_date"
    ).distinct()
    event_windows = as_of_join(
        events.drop("kind").distinct(),
        excess.select("symbol", "date", window_returns.alias("around")),
        "symbol",
        "ex_date",
        "date",
        forward=True,
    )
    cumulative = F.sum("mean_excess").over(
        cumulative_window(Window.partitionBy("kind").orderBy("day_offset"))
    )
    return (
        event_windows.filter(datediff("date", "ex_date") <= max_gap_days)
        .join(events, ["symbol", "ex_date"])
        .select("kind", posexplode("around").alias("position", "excess"))
        .filter(col("excess").isNotNull())
        .groupBy("kind", (col("position") - max_offset).alias("day_offset"))
        .agg(
            count("*").alias("event_count"),
            avg("excess").alias("mean_excess"),
            (stddev_samp("excess") / sqrt(count("*"))).alias("standard_error"),
        )
        .withColumn("cumulative_excess", cumulative)
    )
