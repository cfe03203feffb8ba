from collections import Counter

from pyspark.sql.functions import spark_partition_id

from tests.llm.corpora import finely_divided
from wickworks.llm.skew import salted_lookup_join


def test_skewed_key_is_distributed_across_partitions(spark):
    skewed_df = spark.range(7000).selectExpr("id", "greatest(id, 6000) AS key")
    lookup_df = spark.range(6900).selectExpr("id AS key", "-id AS value")
    with finely_divided(spark, partitions=7):
        joined_rows = (
            salted_lookup_join(skewed_df, lookup_df, ["key"], "id")
            .withColumn("task", spark_partition_id())
            .collect()
        )
    assert sorted((row.id, row.value) for row in joined_rows) == [
        (row_id, -max(row_id, 6000)) for row_id in range(6900)
    ]
    assert max(Counter(row.task for row in joined_rows).values()) < len(joined_rows) / 2


def test_left_join_keeps_unmatched_rows(spark):
    left_df = spark.range(30).selectExpr("id", "nullif(id % 3, 2) AS key")
    joined_df = salted_lookup_join(
        left_df,
        spark.range(1).selectExpr("id AS key", "'found' AS value"),
        ["key"],
        "id",
        "left",
    )
    assert sorted(joined_df.select("id", "value").collect()) == [
        (row_id, None if row_id % 3 else "found") for row_id in range(30)
    ]
