"""Turn minute bars and a stock list into daily summaries, indicators and market analytics."""

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from wickworks.operators.stock_list import UNIQUE_KEYS
from wickworks.plans.catalog import JOBS, stores_tables
from wickworks.plans.metrics import format_prometheus_metrics
from wickworks.plans.resumable import ResumableRun
from wickworks.plans.runs import publish_results, run_market
from wickworks.plans.warehouse import DEFAULT_BUCKETS, Warehouse
from wickworks.session import build_session
from wickworks.sinks.database import Database
from wickworks.sinks.parquet import overwrite_table
from wickworks.sources.csv_files import read_minute_files, read_stock_list
from wickworks.streaming.catalog import STREAMS

Options = argparse.Namespace


def run_command(spark: SparkSession, options: Options) -> None:
    """Load a stock list and a directory of minute files, overwrite all results, and publish them if a URL is given."""
    warehouse = Warehouse(spark, options.warehouse, options.buckets)
    database = options.url and _build_database(options)
    stock_list = read_stock_list(spark, options.stock_list)
    if options.resumable:
        warehouse.load_stock_list(stock_list)
        stocks = warehouse.stocks.read()
        ResumableRun(warehouse, options.resumable).attempt(
            _read_minute_lines(options, stocks), stocks
        )
        if database:
            publish_command(spark, options)
    else:
        run_market(
            warehouse,
            stock_list,
            partial(_read_minute_lines, options),
            database=database,
        ).show(truncate=False)


def merge_command(spark: SparkSession, options: Options) -> None:
    """Incrementally merge a delivery of minute files. Merging an already recorded delivery is a no-op."""
    warehouse = _open_existing_warehouse(spark, options)
    stocks = warehouse.stocks.read()
    warehouse.merge_delivery(
        options.delivery,
        warehouse.numbered_on(_read_minute_lines(options, stocks)),
        stocks,
    )


def rebuild_command(spark: SparkSession, options: Options) -> None:
    """Recompute the selected symbols from all their minute files, leaving other symbols unchanged."""
    warehouse = _open_existing_warehouse(spark, options)
    stocks = warehouse.stocks.read()
    warehouse.rebuild(options.symbols, _read_minute_lines(options, stocks), stocks)


def publish_command(spark: SparkSession, options: Options) -> None:
    """Copy the stock table and the six result tables to a relational database."""
    warehouse = _open_existing_warehouse(spark, options)
    database = _build_database(options)
    database.replace({"stocks": warehouse.stocks.read()}, UNIQUE_KEYS)
    publish_results(warehouse, database)


def metrics_command(spark: SparkSession, options: Options) -> None:
    """Print row counts and durations for all recorded runs in Prometheus text format."""
    print(
        format_prometheus_metrics(
            _open_existing_warehouse(spark, options).metrics.read()
        ),
        end="",
    )


def job_command(spark: SparkSession, options: Options) -> None:
    """Run one batch job on a directory of market tables, and write its result to <output>/results/<name>."""
    job_kwargs = {"output_dir": options.output} if stores_tables(options.name) else {}
    result_df = JOBS[options.name](spark, options.data, **job_kwargs)
    overwrite_table(result_df, f"{options.output}/results", options.name).show(
        truncate=False
    )


def stream_command(spark: SparkSession, options: Options) -> None:
    """Run one streaming job on a landing directory of Parquet files, resuming from its checkpoint."""
    warehouse = _open_existing_warehouse(spark, options)
    job = STREAMS[options.name].create(
        warehouse, f"{warehouse.folder}/live/{options.name}"
    )
    if options.session_end:
        job.end_session(options.session_end)
    job.run(options.landing, options.interval)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wickworks", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        action: Callable,
        *parents: argparse.ArgumentParser,
        epilog: str | None = None,
    ):
        subparser = subparsers.add_parser(
            name,
            help=action.__doc__,
            description=action.__doc__,
            epilog=epilog,
            parents=parents,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(action=action)
        return subparser

    warehouse_parser = argparse.ArgumentParser(add_help=False)
    warehouse_parser.add_argument(
        "--warehouse", required=True, help="the folder of the stored tables"
    )
    files_parser = argparse.ArgumentParser(add_help=False)
    files_parser.add_argument(
        "--minute-files", required=True, help="a folder of <SYMBOL>_minute.csv files"
    )
    files_parser.set_defaults(symbols=None)
    jdbc_parser = argparse.ArgumentParser(add_help=False)
    jdbc_parser.add_argument(
        "--properties",
        type=Path,
        help="a file of key=value lines, such as user and password",
    )

    run_parser = add_command(
        "run", run_command, warehouse_parser, files_parser, jdbc_parser
    )
    run_parser.add_argument("--stock-list", required=True, help="the stock list CSV")
    run_parser.add_argument(
        "--symbols",
        nargs="+",
        help="for a quick trial: the tables will hold only these symbols",
    )
    run_parser.add_argument(
        "--resumable",
        metavar="NAME",
        help="record each table; a rerun of this name skips those done",
    )
    run_parser.add_argument("--url", help="the JDBC URL of a database to publish to")
    run_parser.add_argument(
        "--buckets",
        type=int,
        default=DEFAULT_BUCKETS,
        help="groups of symbols in a new warehouse",
    )

    merge_parser = add_command("merge", merge_command, warehouse_parser, files_parser)
    merge_parser.add_argument(
        "--delivery", required=True, help="a name for the download, such as 2024-05"
    )

    rebuild_parser = add_command(
        "rebuild", rebuild_command, warehouse_parser, files_parser
    )
    rebuild_parser.add_argument("--symbols", nargs="+", required=True)

    publish_parser = add_command(
        "publish", publish_command, warehouse_parser, jdbc_parser
    )
    publish_parser.add_argument("--url", required=True, help="a JDBC URL")

    add_command("metrics", metrics_command, warehouse_parser)

    job_parser = add_command("job", job_command, epilog=_format_help_listing(JOBS))
    job_parser.add_argument("name", choices=JOBS, metavar="name")
    job_parser.add_argument(
        "--data", required=True, help="the folder of the market tables"
    )
    job_parser.add_argument(
        "--output", required=True, help="the folder for the job's tables and result"
    )

    stream_listing = _format_help_listing(
        {name: stream.job for name, stream in STREAMS.items()}
    )
    stream_parser = add_command(
        "stream", stream_command, warehouse_parser, epilog=stream_listing
    )
    stream_parser.add_argument("name", choices=STREAMS, metavar="name")
    stream_parser.add_argument(
        "--landing", required=True, help="the folder in which files arrive"
    )
    stream_parser.add_argument(
        "--interval", help="such as '1 minute'; without it the job catches up and stops"
    )
    stream_parser.add_argument(
        "--session-end",
        type=dt.datetime.fromisoformat,
        help="a time up to which all bars have landed",
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("wickworks").setLevel(logging.INFO)
    options.action(spark or build_session(), options)


def _open_existing_warehouse(spark: SparkSession, options: Options) -> Warehouse:
    warehouse = Warehouse(spark, options.warehouse)
    if not warehouse.stocks.exists():
        raise SystemExit(
            f"{warehouse.folder} has no stock table; create it with the run command"
        )
    return warehouse


def _read_minute_lines(options: Options, stocks: DataFrame) -> DataFrame:
    selected_stocks = (
        stocks.filter(stocks.symbol.isin(options.symbols))
        if options.symbols
        else stocks
    )
    return read_minute_files(stocks.sparkSession, options.minute_files, selected_stocks)


def _build_database(options: Options) -> Database:
    return Database(
        options.url, _read_properties(options.properties) if options.properties else {}
    )


def _read_properties(path: Path) -> dict[str, str]:
    pairs = [
        line.split("=", 1)
        for line in path.read_text().splitlines()
        if "=" in line and not line.startswith("#")
    ]
    return {key.strip(): value.strip() for key, value in pairs}


def _format_help_listing(jobs: dict) -> str:
    return "\n".join(
        f"{name:28}{inspect.getdoc(job).splitlines()[0]}" for name, job in jobs.items()
    )
