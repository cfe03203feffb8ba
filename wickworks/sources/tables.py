"""Schemas and readers for the market tables, each stored as one Parquet file or directory."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "minute_lines": (
        "row_id bigint, file_name string, date string, open string, high string, low string, "
        "close string, volume string, extra string, delivered_on date"
    ),
    "stock_list": (
        "row_id bigint, list_date date, company_name string, industry string, symbol string, "
        "series string, isin_code string"
    ),
    "stocks": "symbol string, company_name string, industry string, series string, isin_code string",
    "bar_feed": (
        "msg_id bigint, symbol string, datetime timestamp, open float, high float, low float, "
        "close float, volume bigint, received_at timestamp"
    ),
    "daily_bars": (
        "row_id bigint, symbol string, date date, open float, high float, low float, close float, "
        "volume bigint"
    ),
    "share_counts": "filing_id bigint, symbol string, effective_date date, shares_outstanding bigint",
    "corporate_actions": (
        "action_id bigint, symbol string, ex_date date, kind string, ratio double, amount double, "
        "new_symbol string, remark string"
    ),
    "trading_calendar": "date date, opens_at timestamp, closes_at timestamp",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_files(
    spark: SparkSession,
    input_dir: str,
    schema: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory or its subdirectories."""
    options = (
        {"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {}
    )
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup=True, **options)
        .parquet(input_dir)
    )
