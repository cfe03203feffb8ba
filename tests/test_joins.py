import datetime as dt
import random

import pytest
from pyspark.sql.functions import col, lit, repeat

from tests.comparing import assert_same_rows, get_physical_plan, run_sql
from tests.markets import generate_edge_case_tables, add_row_ids, write_market_tables
from wickworks.operators import joins
from wickworks.plans.catalog import JOBS
from wickworks.plans.sql import load_sql
from wickworks.session import create_literal_df


@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize("strict", [False, True])
def test_as_of_join_matches_nearest_date_in_given_direction(spark, strict, forward):
    rng = random.Random(4)
    dates = [dt.date(2024, 1, day) for day in range(1, 21)]
    left = [(key, date) for key in "abc" for date in rng.sample(dates, 14)]
    right = [
        (key, date, rng.choice([None, 1, 2]))
        for key in "bcd"
        for date in rng.sample(dates, 6)
    ]

    def find_nearest(key, date):
        rows_by_distance = {
            (since - date if forward else date - since).days: (since, value)
            for right_key, since, value in right
            if right_key == key
        }
        return rows_by_distance.get(
            min((days for days in rows_by_distance if days >= strict), default=None),
            (None, None),
        )

    joined_df = joins.as_of_join(
        create_literal_df(spark, left, "key string, date date"),
        create_literal_df(spark, right, "key string, since date, value int"),
        "key",
        "date",
        "since",
        strict=strict,
        forward=forward,
    )
    assert sorted(map(tuple, joined_df.collect())) == sorted(
        (*row, *find_nearest(*row)) for row in left
    )


@pytest.mark.parametrize("limit, is_broadcast", [(10**6, True), (1000, False)])
def test_broadcasts_only_within_size_limit(spark, monkeypatch, limit, is_broadcast):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    large_df = spark.range(5_000_000).select((col("id") % 10).alias("key"))
    labels_df = large_df.distinct().withColumn("label", repeat(lit("x"), 100))
    assert (
        "Broadcast"
        in get_physical_plan(large_df.join(joins.broadcast_if_small(labels_df), "key"))
    ) == is_broadcast


@pytest.mark.parametrize(
    "name", ["deduplicate_minute_bars", "opening_range_breakouts", "volume_at_price"]
)
def test_skew_join_splits_hot_keys_when_broadcast_is_disabled(
    spark, tmp_path, monkeypatch, name
):
    tables = generate_edge_case_tables()
    lines = [line[1:] for line in tables["minute_lines"]]
    duplicate_line = (
        "HOT_minute.csv",
        "2024-01-05 04:00:00",
        "1",
        "2",
        "1",
        "2",
        "10",
        None,
        dt.date(2024, 2, 1),
    )
    data_dir = write_market_tables(
        tmp_path,
        **tables
        | {"minute_lines": add_row_ids(lines + [duplicate_line] * (len(lines) // 2))},
    )
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "12",
        "spark.sql.files.maxPartitionBytes": "40k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.05",
    }
    skew_session = spark.newSession()
    for setting, value in skew_conf.items():
        skew_session.conf.set(setting, value)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    result_df = JOBS[name](skew_session, data_dir)
    assert_same_rows(result_df, run_sql(data_dir, load_sql(name)))
    assert "skew=true" in get_physical_plan(result_df)
