from wickworks.plans.quality import quarantine_bad_lines
from wickworks.sinks.parquet import Table


def write_plan_has_sort(spark) -> bool:
    create_table_sql = "CREATE TABLE lines USING parquet PARTITIONED BY (verdict) AS SELECT 1 AS id, 0 AS verdict"
    if not spark.catalog.tableExists("lines"):
        spark.sql(create_table_sql)
    return (
        "Sort"
        in spark.sql(
            "EXPLAIN INSERT INTO lines SELECT int(id), int(id % 2) FROM range(9)"
        ).first()[0]
    )


def test_writes_clean_and_quarantine_partitions_without_sort(
    spark, awkward, monkeypatch
):
    original_replace, sort_flags = Table.replace, []

    def spy_replace(table, rows, gather):
        sort_flags.append(write_plan_has_sort(spark))
        return original_replace(table, rows, gather)

    monkeypatch.setattr(Table, "replace", spy_replace)
    assert quarantine_bad_lines(spark, awkward).count() > 0
    assert sort_flags == [False] and write_plan_has_sort(spark)
