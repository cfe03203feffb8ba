"""Test stock list loading. All companies and ISIN codes are fictional."""

import datetime as dt
import random

import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows, insert_stocks_sequentially
from tests.markets import add_row_ids, create_stocks_df
from wickworks.operators import stock_list
from wickworks.plans.inputs import MarketData
from wickworks.session import create_literal_df
from wickworks.sources.tables import SCHEMAS


def create_stock_list_df(spark, keys):
    rows = [
        (dt.date(2024, 1, 1), f"Line {n}", "Mills", symbol, "EQ", isin_code)
        for n, (symbol, isin_code) in enumerate(keys)
    ]
    return create_literal_df(spark, add_row_ids(rows), SCHEMAS["stock_list"])


def test_skipped_or_incomplete_rows_do_not_block_later_inserts(spark):
    keys = [
        ("A", ""),
        (None, "1"),
        ("A", "1"),
        ("A", "2"),
        ("B", "2"),
        ("C", "code OLD"),
        ("C", "3"),
    ]
    inserted_df = stock_list.find_new_stocks(
        create_stock_list_df(spark, keys), create_stocks_df(spark, "OLD")
    )
    assert dict(inserted_df.select("symbol", "isin_code").collect()) == {
        "A": "1",
        "B": "2",
        "C": "3",
    }


@pytest.mark.parametrize("lines_per_task", [12, 100_000])
def test_key_conflict_resolution_matches_sequential_inserts(spark, lines_per_task):
    rng = random.Random(5)
    random_conflicts = [
        (f"S{rng.randrange(60)}", f"code S{rng.randrange(60)}") for _ in range(200)
    ]
    chained_conflicts = [(f"LINK{i // 2}", f"link {(i + 1) // 2}") for i in range(40)]
    hot_key_conflicts = [(f"S{i}", "shared") for i in range(100)]
    stock_list_df = create_stock_list_df(
        spark, random_conflicts + chained_conflicts + hot_key_conflicts
    )
    stocks_df = create_stocks_df(spark, "S1", "S2")
    inserted_df = stock_list.find_new_stocks(stock_list_df, stocks_df, lines_per_task)
    assert_same_rows(
        inserted_df,
        insert_stocks_sequentially(stock_list_df.toArrow(), stocks_df.toArrow()),
    )


def test_full_list_load_matches_sequential_inserts(spark, data_dir):
    market = MarketData(spark, data_dir)
    tables = [
        pq.read_table(f"{market.data_dir}/{name}.parquet")
        for name in ("stock_list", "stocks")
    ]
    assert_same_rows(
        stock_list.find_new_stocks(market.table("stock_list"), market.stocks),
        insert_stocks_sequentially(*tables),
    )
