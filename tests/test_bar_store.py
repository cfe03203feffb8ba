import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, when

from tests.comparing import assert_same_rows
from wickworks.plans.bar_store import BarStore
from wickworks.plans.inputs import MarketData


class FailingStore(BarStore):
    def rewrite(self, bars_df):
        error_expr = when(F.month("date") == 2, raise_error("made-up failure"))
        super().rewrite(bars_df.withColumn("close", error_expr.otherwise(col("close"))))


def test_compaction_rewrites_only_fragmented_partitions_and_preserves_data_on_failure(
    spark, awkward, tmp_path
):
    def list_files(month="*"):
        return set(Path(store.table.path).glob(f"month={month}/*.parquet"))

    bars_df = MarketData(spark, awkward).minute_bars
    store = BarStore(spark, str(tmp_path))
    is_late = (col("row_id") % 2 == 0) & (F.month("date") < 3)
    store.add("first", bars_df.filter(~is_late))
    store.add("second", bars_df.filter(is_late))
    original_files = list_files()
    march_files = list_files("2024-03-01")
    with pytest.raises(Exception, match="made-up failure"):
        FailingStore(spark, str(tmp_path)).compact(target_bytes=10_000)
    assert list_files() == original_files
    assert_same_rows(store.read(), bars_df)

    report = store.compact()
    assert report.pieces_before == {
        dt.date(2024, month, 1): count for month, count in {1: 2, 2: 2, 3: 1}.items()
    }
    assert (report.files_before, report.files_after) == (
        5,
        3,
    ) and list_files() & original_files == march_files
    assert_same_rows(store.read(), bars_df)
    compacted_files = list_files()
    assert (
        set(store.compact().pieces_before.values()) == {1}
        and list_files() == compacted_files
    )

    store.add("third", bars_df.filter(F.month("date") == 3))
    store.compact(target_bytes=store.table.size_in_bytes(["2024-03-01"]) // 4 + 1)
    assert len(list_files("2024-03-01")) == 4
