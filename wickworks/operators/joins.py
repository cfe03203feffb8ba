"""Join patterns that have no built-in Spark operator."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    desc,
    last,
    lit,
    octet_length,
    struct,
    zeroifnull,
)

from wickworks.functions.windows import cumulative_window
from wickworks.session import materialize, materialize_with_metric

BROADCAST_BYTES = 32 * 2**20


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_date: str,
    right_date: str,
    *,
    strict: bool = False,
    forward: bool = False,
) -> DataFrame:
    """Left join each row to the latest right row with the same key on or before its date.

    ``forward`` matches the earliest row on or after the date instead, and ``strict`` excludes equal dates. Both
    sides are unioned and scanned in one sorted pass per key, which avoids generating candidate pairs. Each side
    must have at most one row per key and date, so the number of dates bounds the window partition size.
    """
    right_columns = [name for name in right.columns if name != key]
    left_rows = left.select(
        key, col(left_date).alias("_at"), struct(*left.columns).alias("_left")
    )
    right_rows = right.select(
        key, col(right_date).alias("_at"), struct(*right_columns).alias("_right")
    )
    tie_breaker = col("_right" if strict else "_left").isNotNull()
    window = Window.partitionBy(key).orderBy(
        desc("_at") if forward else asc("_at"), tie_breaker
    )
    return (
        left_rows.unionByName(right_rows, allowMissingColumns=True)
        .withColumn(
            "_match", last("_right", ignorenulls=True).over(cumulative_window(window))
        )
        .filter(col("_left").isNotNull())
        .select(
            *[name if name == key else f"_left.{name}" for name in left.columns],
            "_match.*",
        )
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if its size is at most ``BROADCAST_BYTES``.

    Spark overestimates the size of anything derived from a large table, and shuffles the other side of the
    join before the actual size is known. Above the limit the join does shuffle, and Spark splits skewed
    partitions. Columns must be strings or fixed-width types.
    """
    materialized, is_small = _materialize_and_check_size(df)
    return broadcast(materialized) if is_small else materialized


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join ``df`` to ``keys_df`` if the keys are small enough to broadcast; otherwise return ``df`` as is.

    This never shuffles ``df``. Use it only as an optimization before a step that drops unmatched rows anyway.
    """
    materialized, is_small = _materialize_and_check_size(keys_df)
    return (
        df.join(broadcast(materialized), keys_df.columns, "left_semi")
        if is_small
        else df
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Join group aggregates onto each row, avoiding a window that would put a whole group in one task."""
    df = materialize(df)
    return df.join(broadcast_if_small(df.groupBy(*keys).agg(*aggregates)), list(keys))


def _materialize_and_check_size(df: DataFrame) -> tuple[DataFrame, bool]:
    """Return the materialized DataFrame and whether its estimated size is at most ``BROADCAST_BYTES``."""
    string_sizes = [
        zeroifnull(octet_length(name)) for name, dtype in df.dtypes if dtype == "string"
    ]
    materialized, size_bytes = materialize_with_metric(
        df, F.sum(sum(string_sizes, lit(16 * len(df.columns))))
    )
    return materialized, (size_bytes or 0) <= BROADCAST_BYTES
