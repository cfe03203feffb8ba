"""Industry classification of symbols by correlation with industry mean returns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    covar_pop,
    desc,
    inline,
    lit,
    min_by,
    size,
    struct,
    try_divide,
    unix_date,
    var_pop,
    when,
)

from wickworks.functions.statistics import pearson
from wickworks.operators.bars import daily_returns
from wickworks.operators.joins import broadcast_if_small
from wickworks.operators.tiles import collect_series
from wickworks.session import materialize


def infer_industries(
    daily_bars: DataFrame, stocks: DataFrame, min_returns: int = 60
) -> DataFrame:
    """Return each symbol's stored ``industry``, if any, and the industry whose mean return it correlates with most.

    Industry means are leave-one-out, so a symbol's own label cannot leak into its prediction and mislabelled
    symbols can be detected. A symbol with no defined correlation gets the most common label among the others.
    """
    series = collect_series(
        daily_returns(daily_bars), ["symbol"], unix_date("date"), "daily_return"
    )
    labels = stocks.select("symbol", "industry")
    series = materialize(
        series.filter(size("points") >= min_returns).join(labels, "symbol", "left")
    )
    labelled = series.filter(col("industry").isNotNull()).withColumnRenamed(
        "industry", "candidate"
    )

    industry_daily_totals = (
        labelled.select("candidate", inline("points"))
        .groupBy("candidate", "step")
        .agg(F.sum("value").alias("total"), count("*").alias("members"))
    )
    is_member = col("industry").eqNullSafe(col("candidate")).cast("int")
    peer_mean = try_divide(
        col("total") - is_member * col("value"), col("members") - is_member
    )
    correlation = pearson(
        covar_pop("value", "peers"), var_pop("value"), var_pop("peers")
    )
    best_matches = (
        series.select("symbol", "industry", inline("points"))
        .join(broadcast_if_small(industry_daily_totals), "step")
        .withColumn("peers", peer_mean)
        .filter(col("peers").isNotNull())
        .groupBy("symbol", "candidate")
        .agg(correlation.alias("correlation"))
        .filter(col("correlation").isNotNull())
        .groupBy("symbol")
        .agg(
            min_by("candidate", struct(-col("correlation"), "candidate")).alias(
                "closest"
            )
        )
    )

    # The top two labels are enough: excluding one symbol can only promote the second most common.
    top_labels = (
        labelled.groupBy("candidate")
        .count()
        .orderBy(desc("count"), "candidate")
        .limit(2)
        .collect()
    )
    fallback = lit(None).cast("string")
    if top_labels:
        (first, first_count), (second, second_count) = (*top_labels, (None, 0))[:2]
        promote_second = second_count > first_count - 1 or (
            second_count == first_count - 1 and (second or "") < first
        )
        fallback = when(
            lit(promote_second) & (col("industry") == first), lit(second)
        ).otherwise(first)
    return series.join(best_matches, "symbol", "left").select(
        "symbol", "industry", coalesce("closest", fallback).alias("predicted_industry")
    )
