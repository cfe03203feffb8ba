"""End-to-end CLI tests, from CSV files to database tables. Companies and prices are synthetic."""

import datetime as dt
import uuid

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.comparing import run_sql_definition
from tests.markets import utc_datetime
from wickworks.cli import main
from wickworks.plans.catalog import JOBS

STOCK_LIST_CSV = "Company Name,Industry,Symbol,Series,ISIN Code\nAb,Mills,A&B,EQ,1\nCd,Mills,C,EQ,2\n"


def write_closes(output_dir, symbol: str, closes: dict[int, float]) -> None:
    output_dir.mkdir(exist_ok=True)
    lines = [
        f"2024-01-{day:02} 09:15:00+05:30,1,99,1,{close},100\n"
        for day, close in closes.items()
    ]
    (output_dir / f"{symbol}_minute.csv").write_text(
        "date,open,high,low,close,volume\n" + "".join(lines)
    )


def test_completed_single_symbol_run_is_skipped_on_resume(spark, tmp_path):
    (tmp_path / "list.csv").write_text(STOCK_LIST_CSV)
    write_closes(tmp_path / "files", "A&B", {1: 10})
    path_options = {
        "--warehouse": "warehouse",
        "--stock-list": "list.csv",
        "--minute-files": "files",
    }
    args = [f"{flag}={tmp_path / path}" for flag, path in path_options.items()]
    for close in (7, 9):
        write_closes(tmp_path / "files", "C", {1: close})
        main(["run", "--resumable=night", "--symbols=C", *args], spark)
        assert list(
            pd.read_parquet(tmp_path / "warehouse" / "daily_summary").close
        ) == [7]


def test_job_command_writes_result(spark, awkward, tmp_path):
    main(["job", "max_drawdown", "--data", awkward, "--output", str(tmp_path)], spark)
    assert len(pd.read_parquet(tmp_path / "results" / "max_drawdown")) == len(
        run_sql_definition(awkward, "max_drawdown")
    )


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["job", "--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_publish_rejects_warehouse_without_stock_table(spark, tmp_path):
    with pytest.raises(SystemExit, match="has no stock table"):
        main(
            [
                "publish",
                "--warehouse",
                str(tmp_path),
                "--url",
                "jdbc:derby:memory:unused",
            ],
            spark,
        )
