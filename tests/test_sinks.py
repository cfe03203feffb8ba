import datetime as dt
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import raise_error
from wickworks.session import create_literal_df
from wickworks.sinks.parquet import Partitioning, Table

SCHEMA = "symbol string, date date, close double"
JANUARY, FEBRUARY, MARCH = (dt.date(2024, month, 15) for month in (1, 2, 3))
EXISTING_ROWS = [
    ("A", JANUARY, 1.0),
    ("A", FEBRUARY, 2.0),
    ("B", FEBRUARY, None),
    ("B", MARCH, 4.0),
]


def collect_sorted_rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def create_failing_df(spark):
    close_expr = "if(id < 99, 1d, raise_error('made-up failure')) as close"
    return spark.range(0, 100, 1, 2).selectExpr(
        "string(id) as symbol", "date '2024-01-15' as date", close_expr
    )


@pytest.fixture
def table(spark, tmp_path):
    table = Table(
        spark,
        str(tmp_path / "closes"),
        SCHEMA,
        [Partitioning("month", "trunc(date, 'month')")],
    )
    assert not table.exists() and table.read().isEmpty()
    assert table.replace(
        create_literal_df(spark, EXISTING_ROWS, SCHEMA)
    ).row_count == len(EXISTING_ROWS)
    return table


def test_replace_overwrites_all_existing_rows(spark, table):
    table.replace(create_literal_df(spark, EXISTING_ROWS[:1], SCHEMA))
    assert collect_sorted_rows(table.read()) == EXISTING_ROWS[:1]
    assert table.replace(create_literal_df(spark, [], SCHEMA)).row_count == 0
    assert table.read().isEmpty()


def test_upsert_rewrites_only_affected_partitions(spark, table):
    march_partition = Path(table.path, "month=2024-03-01")
    original_files = set(march_partition.iterdir())
    for _ in range(2):
        table.upsert(
            create_literal_df(spark, [("A", FEBRUARY, 9.0)], SCHEMA),
            create_literal_df(spark, [["A"]], "symbol string"),
        )
        assert collect_sorted_rows(table.read()) == [
            ("A", FEBRUARY, 9.0),
            *EXISTING_ROWS[2:],
        ]
    assert set(march_partition.iterdir()) == original_files


def test_failed_upsert_leaves_table_unchanged(spark, table):
    failing_df = table.read().withColumn(
        "close", raise_error("made-up failure").cast("double")
    )
    with pytest.raises(Exception, match="made-up failure"):
        table.upsert(failing_df, create_literal_df(spark, [["A"]], "symbol string"))
    assert collect_sorted_rows(table.read()) == EXISTING_ROWS


@pytest.mark.parametrize("partitioned", [True, False])
def test_failed_replace_leaves_table_unchanged(spark, table, tmp_path, partitioned):
    table = table if partitioned else Table(spark, str(tmp_path / "plain"), SCHEMA)
    table.replace(create_literal_df(spark, EXISTING_ROWS, SCHEMA))
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(create_failing_df(spark), gather=False)
    assert collect_sorted_rows(table.read()) == EXISTING_ROWS
    table.replace(create_literal_df(spark, [], SCHEMA))
    assert table.read().isEmpty()


def test_task_retries_do_not_lose_or_duplicate_rows(spark, table):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up executor loss")

    df = spark.range(0, 3000, 1, 3).selectExpr(
        "string(id) as symbol", "date '2024-01-15' as date", "1d as close"
    )
    assert (
        table.replace(df.mapInArrow(fail_first_attempt, SCHEMA), gather=False).row_count
        == 3000
    )
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(df)


def test_upsert_rejects_mismatched_partitioning(spark, table):
    table_by_year = Table(
        spark, table.path, SCHEMA, [Partitioning("year", "year(date)")]
    )
    with pytest.raises(ValueError, match="not partitioned by year"):
        table_by_year.upsert(table.read(), table.read().select("symbol"))
