"""Test the tables that the data quality jobs write alongside their reports."""

import datetime as dt

import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq

from tests.comparing import assert_same_rows, run_sql_definition, run_sql
from tests.markets import make_archive_rows, weekdays, write_market_tables
from wickworks.plans import quality
from wickworks.plans.sql import load_sql


def test_valid_lines_are_parsed_and_invalid_lines_are_quarantined_raw(
    spark, awkward, tmp_path
):
    is_invalid = pc.field("row_id").isin(
        quality.quarantine_bad_lines(spark, awkward, str(tmp_path)).toArrow()["row_id"]
    )
    lines = pq.read_table(f"{awkward}/minute_lines.parquet").drop_columns(
        "delivered_on"
    )
    bars = run_sql(awkward, load_sql("minute_bars"))
    clean_df = spark.read.parquet(f"{tmp_path}/validated_lines/verdict=clean")
    quarantine_df = spark.read.parquet(f"{tmp_path}/validated_lines/verdict=quarantine")
    assert_same_rows(clean_df.select(*bars.column_names), bars.filter(~is_invalid))
    assert_same_rows(
        quarantine_df.select("row_id", "file_name", "raw.*"), lines.filter(is_invalid)
    )
    assert clean_df.count() + quarantine_df.count() == len(lines)


def test_deduplication_keeps_last_row_per_symbol_and_timestamp(
    spark, awkward, tmp_path
):
    quality.deduplicate_minute_bars(spark, awkward, str(tmp_path))
    bars = run_sql(awkward, load_sql("minute_bars"))
    last_row_ids = bars.group_by(["symbol", "datetime"]).aggregate([("row_id", "max")])[
        "row_id_max"
    ]
    deduplicated_df = spark.read.parquet(f"{tmp_path}/unique_minute_bars").select(
        *bars.column_names
    )
    assert_same_rows(
        deduplicated_df, bars.filter(pc.field("row_id").isin(last_row_ids))
    )


def test_reconciliation_writes_all_feed_discrepancies(spark, awkward, tmp_path):
    quality.reconcile_feed_with_files(spark, awkward, str(tmp_path))
    expected = run_sql_definition(awkward, "reconcile_feed_with_files")[
        ["differing", "file_only", "feed_only"]
    ].sum()
    assert (
        pd.read_parquet(tmp_path / "feed_discrepancies")
        .outcome.value_counts()
        .to_dict()
        == expected.to_dict()
    )


def test_split_audit_checks_first_affected_trading_day(spark, tmp_path):
    dates = weekdays(dt.date(2023, 1, 5), dt.date(2023, 1, 12))
    saturday = dt.date(2023, 1, 7)
    splits = [
        (1, saturday, 3.0),
        (2, saturday, 2.0),
        (3, dates[3], 5.0),
        (4, dt.date(2023, 2, 1), 2.0),
    ]
    data_dir = write_market_tables(
        tmp_path,
        daily_bars=make_archive_rows(
            pd.DataFrame({"A": [99.0, 100.0, 50.0, 50.0, 500.0, 510.0]}, dates)
        ),
        corporate_actions=[
            (action_id, "A", date, "split", ratio, None, None, None)
            for action_id, date, ratio in splits
        ],
    )
    assert sorted(
        tuple(row[1:]) for row in quality.split_audit(spark, data_dir).collect()
    ) == [
        (dates[2], 2, 2, "confirmed"),
        (dates[3], 5, 1, "contradicted"),
        (dates[4], None, 0.1, "unannounced"),
        (dt.date(2023, 2, 1), 2, None, "unverifiable"),
    ]
