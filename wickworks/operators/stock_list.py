"""Load stock list snapshots into the stock table and a versioned (SCD Type 2) history."""

import datetime as dt
import itertools
import operator
from collections.abc import Iterator, Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    coalesce,
    col,
    collect_set,
    get,
    lag,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from wickworks.functions.windows import cumulative_window
from wickworks.session import materialize, materialize_with_metric

ATTRIBUTES = ("company_name", "industry", "series", "isin_code")
STOCK_COLUMNS = ("symbol", *ATTRIBUTES)
UNIQUE_KEYS = ("symbol", "isin_code")
HISTORY_SCHEMA = (
    "symbol string, valid_from date, valid_to date, version int, company_name string, industry string, "
    "series string, isin_code string"
)


def filter_complete_lines(source_df: DataFrame) -> DataFrame:
    """Keep rows in which none of the ``STOCK_COLUMNS`` is null or empty."""
    return source_df.filter(
        reduce(operator.and_, [col(name) != "" for name in STOCK_COLUMNS])
    )


def find_new_stocks(
    source_df: DataFrame, stocks: DataFrame, rows_per_task: int = 100_000
) -> DataFrame:
    """Return the source rows that would be added to ``stocks`` if inserted sequentially in ``row_id`` order."""
    return resolve_stock_inserts(source_df, stocks, rows_per_task)[0]


def resolve_stock_inserts(
    source_df: DataFrame, stocks: DataFrame, rows_per_task: int = 100_000
) -> tuple[DataFrame, int]:
    """Return the rows to insert (see ``find_new_stocks``) and the source row count, reading the source once.

    A row is skipped if its symbol or ISIN already exists, and skipped rows do not block later ones.
    A parallel pass accepts every row that is the earliest candidate for both of its keys. This resolves
    everything except chains of rows that each share a key with the previous one. To avoid one pass per row
    on long chains, every second pass processes the earliest ``rows_per_task`` pending rows sequentially.
    """
    source_df, source_count = materialize_with_metric(source_df, F.count(lit(1)))
    candidates_df = (
        filter_complete_lines(source_df)
        .groupBy(*UNIQUE_KEYS)
        .agg(
            F.min(struct("row_id", "company_name", "industry", "series")).alias("first")
        )
        .select(*UNIQUE_KEYS, "first.*")
    )
    passes = itertools.cycle(
        [
            _filter_earliest_on_both_keys,
            partial(_resolve_earliest_candidates, count=rows_per_task),
        ]
    )
    pending_df, pending_count = materialize_with_metric(
        drop_key_conflicts(candidates_df, stocks), F.count("row_id")
    )
    inserts_df = pending_df.limit(0)
    while pending_count:
        accepted_df = materialize(next(passes)(pending_df))
        inserts_df = inserts_df.unionByName(accepted_df)
        pending_df, pending_count = materialize_with_metric(
            drop_key_conflicts(pending_df, accepted_df), F.count("row_id")
        )
    return inserts_df.select(*STOCK_COLUMNS), source_count


def drop_key_conflicts(claims: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Drop candidate rows whose symbol or ISIN already appears in ``existing_df``."""
    for key in UNIQUE_KEYS:
        claims = claims.join(existing_df.select(key), key, "left_anti")
    return claims


def _filter_earliest_on_both_keys(claims: DataFrame) -> DataFrame:
    earliest_df = claims
    for key in UNIQUE_KEYS:
        earliest_df = earliest_df.join(
            claims.groupBy(key).agg(F.min("row_id").alias("row_id")),
            "row_id",
            "left_semi",
        )
    return earliest_df


def _resolve_earliest_candidates(claims: DataFrame, count: int) -> DataFrame:
    earliest_df = (
        claims.orderBy("row_id").limit(count).coalesce(1).sortWithinPartitions("row_id")
    )
    return earliest_df.mapInArrow(_deduplicate_in_order, earliest_df.schema)


def _deduplicate_in_order(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    seen_symbols, seen_isins = set(), set()
    for batch in batches:
        keep_mask = []
        for symbol, isin in zip(
            *(batch[key].to_pylist() for key in UNIQUE_KEYS), strict=True
        ):
            keep_mask.append(symbol not in seen_symbols and isin not in seen_isins)
            if keep_mask[-1]:
                seen_symbols.add(symbol)
                seen_isins.add(isin)
        yield batch.filter(pa.array(keep_mask, pa.bool_()))


def get_snapshot_dates(source_df: DataFrame) -> list[dt.date]:
    """Return all snapshot dates in ascending order, including snapshots with no complete rows."""
    return sorted(source_df.agg(collect_set("list_date")).first()[0])


def _deduplicate_listings(source_df: DataFrame) -> DataFrame:
    """Return the attributes of the first complete row per symbol and snapshot."""
    first_attributes = min_by(struct(*ATTRIBUTES), "row_id")
    return (
        filter_complete_lines(source_df)
        .groupBy("symbol", "list_date")
        .agg(first_attributes.alias("listed"))
    )


def build_history(source_df: DataFrame, snapshot_dates: Sequence[dt.date]) -> DataFrame:
    """Build the SCD Type 2 history, with one row per symbol and run of consecutive snapshots with equal attributes.

    ``valid_to`` is the date of the snapshot that changed or dropped the symbol, or null for a current version.
    """
    dates = lit(list(snapshot_dates)).cast("array<date>")
    listings_df = _deduplicate_listings(
        source_df.filter(array_contains(dates, col("list_date")))
    )
    snapshot_position = array_position(dates, col("list_date")).cast("int")
    listings_df = listings_df.withColumn("next_edition", get(dates, snapshot_position))
    symbol_window = Window.partitionBy("symbol").orderBy("list_date")
    is_same_version = (lag("next_edition").over(symbol_window) == col("list_date")) & (
        lag("listed").over(symbol_window) == col("listed")
    )
    return (
        listings_df.withColumn("opens", when(is_same_version, 0).otherwise(1))
        .withColumn(
            "version", F.sum("opens").over(cumulative_window(symbol_window)).cast("int")
        )
        .groupBy("symbol", "version", "listed")
        .agg(
            F.min("list_date").alias("valid_from"),
            max_by("next_edition", "list_date").alias("valid_to"),
        )
        .select("symbol", "valid_from", "valid_to", "version", "listed.*")
    )


def merge_snapshot(
    history_df: DataFrame, source_df: DataFrame, snapshot_date: dt.date
) -> DataFrame:
    """Merge the next snapshot into the history, expiring changed or missing versions and inserting new ones.

    Merging the latest snapshot is idempotent.
    """
    listings_df = _deduplicate_listings(
        source_df.filter(col("list_date") == snapshot_date)
    ).drop("list_date")
    attributes = struct(*ATTRIBUTES)
    is_current = col("valid_to").isNull()
    should_expire = is_current & ~attributes.eqNullSafe(col("listed"))
    existing_versions_df = history_df.join(listings_df, "symbol", "left").withColumn(
        "valid_to", when(should_expire, lit(snapshot_date)).otherwise(col("valid_to"))
    )
    latest_versions_df = history_df.groupBy("symbol").agg(
        F.max("version").alias("version"),
        F.max(when(is_current, attributes)).alias("current"),
    )
    new_versions_df = (
        listings_df.join(latest_versions_df, "symbol", "left")
        .filter(~col("listed").eqNullSafe(col("current")))
        .select(
            "symbol",
            lit(snapshot_date).alias("valid_from"),
            lit(None).cast("date").alias("valid_to"),
            (coalesce("version", lit(0)) + 1).alias("version"),
            "listed.*",
        )
    )
    return existing_versions_df.drop("listed").unionByName(new_versions_df)
