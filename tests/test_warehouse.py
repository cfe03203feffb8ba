"""Test that full runs, incremental merges, rebuilds and resumed runs all match a full recomputation."""

import datetime as dt
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, monotonically_increasing_id, raise_error

from tests.comparing import assert_same_rows, run_sql, unreadable
from tests.markets import minute_lines, create_stocks_df, weekdays
from wickworks.operators.candles import daily_summary
from wickworks.operators.indicators import with_indicators
from wickworks.plans.inputs import MarketData
from wickworks.plans.metrics import RunMetrics
from wickworks.plans.results import RESULT_SPECS
from wickworks.plans.resumable import IncompleteTableError, ResumableRun
from wickworks.plans.sql import load_sql
from wickworks.plans.warehouse import Warehouse


def compute_expected_indicators(data_dir: str) -> pa.Table:
    return run_sql(data_dir, load_sql("all_indicators")).drop_columns("true_range")


def list_data_files(directory: str | Path) -> set[Path]:
    """Spark never uses a file name twice, so equal sets mean that nothing was rewritten."""
    return set(Path(directory).rglob("*.parquet"))


def test_run_name_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(ValueError, match="letter or digit"):
        ResumableRun(Warehouse(spark, str(tmp_path)), "../stocks")


def test_late_data_recomputes_later_rows_without_rewriting_earlier_months(
    spark, tmp_path
):
    def create_lines_df(*daily_closes):
        return minute_lines(
            spark,
            [
                ("A", f"2024-{day} 04:00:00", *[close] * 4, 10)
                for day, close in daily_closes
            ],
        )

    warehouse = Warehouse(spark, str(tmp_path))
    stocks = create_stocks_df(spark, "A")
    warehouse.load_minute_lines(create_lines_df(("01-10", 5), ("03-10", 6)), stocks)
    warehouse.replace_results()
    january_files = list_data_files(tmp_path / "obv" / "month=2024-01-01")
    late_df = warehouse.numbered_on(
        create_lines_df(("03-10", 7), ("02-10", 9)).withColumn(
            "row_id", monotonically_increasing_id()
        )
    )
    # The first attempt simulates a merge that failed just before it was recorded.
    warehouse.fold_in("late", late_df, stocks)
    assert warehouse.merge_delivery("late", late_df, stocks)
    result_df = (
        warehouse.side_by_side()
        .orderBy("date")
        .select("close", "prev_close", "volume", "obv")
    )
    assert list(map(tuple, result_df.collect())) == [
        (5, None, 10, 0),
        (9, 5, 10, 10),
        (7, 9, 20, -10),
    ]
    assert (
        january_files
        and list_data_files(tmp_path / "obv" / "month=2024-01-01") == january_files
    )


def test_merging_new_day_skips_old_partials_and_reads_only_lookback_rows(
    spark, tmp_path
):
    def make_bars(symbol, start_date, end_date):
        dates = weekdays(
            dt.date.fromisoformat(start_date), dt.date.fromisoformat(end_date)
        )
        return [
            (
                symbol,
                f"{date} 04:00:00",
                50,
                99,
                1,
                20 + date.toordinal() * 7 % 31,
                date.day,
            )
            for date in dates
        ]

    old_bars = make_bars("BUSY", "2023-01-01", "2023-12-31") + make_bars(
        "HALTED", "2023-01-01", "2023-05-31"
    )
    new_bars = [
        bar
        for symbol in ("BUSY", "HALTED", "FRESH")
        for bar in make_bars(symbol, "2024-01-02", "2024-01-02")
    ]
    warehouse = Warehouse(spark, str(tmp_path), buckets=2)
    stocks = create_stocks_df(spark, "BUSY", "HALTED", "FRESH")
    warehouse.load_minute_lines(minute_lines(spark, old_bars), stocks)
    warehouse.replace_results()
    with unreadable(tmp_path, "day_parts", "[!s]*/month=2023-0[126789]-01"):
        warehouse.merge_delivery(
            "new", warehouse.numbered_on(minute_lines(spark, new_bars)), stocks
        )
    expected_df = with_indicators(
        daily_summary(minute_lines(spark, old_bars + new_bars), stocks)
    )
    assert_same_rows(
        warehouse.side_by_side(), expected_df.select(warehouse.side_by_side().columns)
    )


def test_merge_succeeds_after_failed_load_and_compacts_committed_partials(
    spark, tmp_path
):
    def create_lines_df(hour, close):
        return minute_lines(
            spark, [("A", f"2024-01-10 0{hour}:00:00", *[close] * 4, 10)]
        )

    warehouse = Warehouse(spark, str(tmp_path))
    stocks = create_stocks_df(spark, "A")
    warehouse.load_minute_lines(create_lines_df(4, 5), stocks)
    warehouse.replace_results()
    failing_df = warehouse.parts.read().withColumn(
        "high", raise_error("made-up failure").cast("float")
    )
    with pytest.raises(Exception, match="made-up failure"):
        warehouse.parts.replace(failing_df, gather=False)
    # Simulate a merge that failed just before it was recorded and is retried after another merge.
    warehouse.fold_in("second", create_lines_df(5, 9), stocks)
    warehouse.merge_delivery("third", create_lines_df(6, 7), stocks)
    warehouse.merge_delivery("second", create_lines_df(5, 9), stocks)
    assert warehouse.side_by_side().select(
        "open", "high", "close", "volume"
    ).collect() == [(5, 9, 7, 30)]
    assert warehouse.parts.read().count() == 2


def test_single_symbol_rebuild_does_not_rewrite_other_buckets(spark, awkward, tmp_path):
    market = MarketData(spark, awkward)
    warehouse = Warehouse(spark, str(tmp_path), buckets=3)
    warehouse.load_minute_lines(market.minute_lines, market.stocks)
    warehouse.replace_results()
    files_before = list_data_files(tmp_path) - list_data_files(warehouse.months.path)
    Warehouse(spark, str(tmp_path)).rebuild(["HOT"], market.minute_lines, market.stocks)
    assert {file.parent.name for file in files_before} >= {
        f"bucket_of_3={bucket}" for bucket in range(3)
    }
    assert (
        len({file.parent.name for file in files_before - list_data_files(tmp_path)})
        == 1
    )


def test_metrics_attribute_summary_computation_time_to_daily_summary_step(
    spark, tmp_path
):
    class SlowWarehouse(Warehouse):
        def summary_of_parts(self):
            return (
                super()
                .summary_of_parts()
                .filter("java_method('java.lang.Thread', 'sleep', 3000L) is not null")
            )

    warehouse = SlowWarehouse(spark, str(tmp_path))
    metrics = RunMetrics()
    warehouse.load_minute_lines(
        minute_lines(spark, [("A", "2024-01-10 04:00:00", *[1] * 5)]),
        create_stocks_df(spark, "A"),
    )
    warehouse.replace_results(metrics)
    assert {step.step: step.seconds for step in metrics.steps}["daily_summary"] > 3


def test_rebuild_changes_only_selected_symbols(spark, awkward, tmp_path):
    market = MarketData(spark, awkward)
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.load_minute_lines(
        market.minute_lines.filter("delivered_on < date '2024-04-01'"), market.stocks
    )
    warehouse.replace_results()
    stale_results = warehouse.side_by_side().toArrow()
    rebuilt_symbols = ["HOT", "a&b"]
    removed_symbol = "é"
    lines_df = market.minute_lines.filter(
        col("file_name") != f"{removed_symbol}_minute.csv"
    )
    warehouse.rebuild(
        [*rebuilt_symbols, removed_symbol, "GHOST"], lines_df, market.stocks
    )
    symbol = pc.field("symbol")
    expected = [
        compute_expected_indicators(awkward).filter(symbol.isin(rebuilt_symbols)),
        stale_results.filter(~symbol.isin([*rebuilt_symbols, removed_symbol])),
    ]
    assert_same_rows(warehouse.side_by_side(), pa.concat_tables(expected))


def test_resumed_run_writes_only_incomplete_tables(spark, awkward, tmp_path):
    class FailingWarehouse(Warehouse):
        def replace_result(self, name, summary):
            if name == "rsi_14":
                super().replace_result(name, summary.filter("symbol = 'HOT'"))
                raise OSError("made-up failure")
            return super().replace_result(name, summary)

    market = MarketData(spark, awkward)
    with pytest.raises(OSError, match="made-up failure"):
        ResumableRun(FailingWarehouse(spark, str(tmp_path)), "night").attempt(
            market.minute_lines, market.stocks
        )
    run = ResumableRun(Warehouse(spark, str(tmp_path)), "night")
    with pytest.raises(IncompleteTableError):
        run.read("rsi_14")

    completed_files = list_data_files(tmp_path) - list_data_files(tmp_path / "rsi_14")
    assert run.attempt(market.minute_lines.limit(0), market.stocks) == ["rsi_14"]
    assert completed_files <= list_data_files(tmp_path)
    assert run.completed() == {**dict.fromkeys(RESULT_SPECS, 1), "rsi_14": 2}
    assert_same_rows(run.warehouse.side_by_side(), compute_expected_indicators(awkward))
    assert run.warehouse.deliveries_on_record() == {
        "2024-02-01",
        "2024-03-01",
        "2024-04-01",
    }

    files_before = list_data_files(tmp_path)
    assert run.attempt(market.minute_lines, market.stocks) == []
    assert list_data_files(tmp_path) == files_before
