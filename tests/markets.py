"""Market data generators for tests. All rows are synthetic, and the malformed values are intentional."""

import datetime as dt
import math
import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wickworks.session import create_literal_df
from wickworks.sources.tables import SCHEMAS

UTC = dt.timezone.utc
INDIA = dt.timezone(dt.timedelta(hours=5, minutes=30))

ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "float": pa.float32(),
    "double": pa.float64(),
}

# The last two "Mills" symbols sort differently by code point than by UTF-16 code unit.
INDUSTRIES = {
    "Mills": [
        "HOT",
        "A&B",
        "C-D",
        "E F",
        "TWIN1",
        "TWIN2",
        "TWIN3",
        "FLAT",
        "LULL",
        "Ｚ",
        "𝒜",
    ],
    "mills ": ["a&b", "P+Q", "100%", "_X", "ONEDAY", "IDLE"],
    "Cafés": ["é"],
}
STORED_SYMBOLS = [symbol for symbols in INDUSTRIES.values() for symbol in symbols]
TRADED_SYMBOLS = [symbol for symbol in STORED_SYMBOLS if symbol != "IDLE"] + [
    "GHOST",
    "NEW0",
]

EDGE_CASE_NUMBERS = [
    *[
        None,
        "",
        " ",
        "x",
        "nan",
        "inf",
        "-Infinity",
        "1,204.50",
        "12.3.4",
        "1f",
        "2d",
        "0x1p3",
        "1e39",
        "1e",
        "١٢",
    ],
    *[
        " 12",
        "\x0112",
        " 12.5\t",
        "\n7\r",
        "+3",
        "-4.5",
        ".5",
        "6.",
        "1.2e+03",
        "0",
        "-0",
        "007",
        "16777217",
    ],
]
EDGE_CASE_TIMESTAMPS = [
    *[
        None,
        "",
        "date",
        "2024-01-05",
        "2024-02-30 04:00:00",
        "2024-01-05 24:00:00",
        "2024-01-05 04:00:60",
    ],
    *[
        "2024-1-5 04:00:00",
        "2024-01-05 04:00",
        "2024-01-05 04:00:00.1234567",
        "2024-01-05 04:00:00 UTC",
    ],
    *[
        "2024-01-05 04:00:00+0530",
        "2024-01-05 04:00:00+25:00",
        "\t2024-01-05T04:00:00.5 \n",
    ],
    *[
        "2024-01-06 02:00:00+05:30",
        "2024-01-05 20:00:00-08:00",
        "2024-01-07T23:59:59.999999Z",
    ],
]


def write_market_tables(output_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all eight market tables as Parquet. Omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            create_arrow_table(table_name, tables.get(table_name, [])),
            output_dir / f"{table_name}.parquet",
            row_group_size=500,
        )
    return str(output_dir)


def create_arrow_table(table_name: str, rows: Iterable[Sequence]) -> pa.Table:
    schema = pa.schema(
        [
            (column, ARROW_TYPES[dtype])
            for column, dtype in map(str.split, SCHEMAS[table_name].split(", "))
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_stocks_df(spark: SparkSession, *symbols: str) -> DataFrame:
    rows = [
        (symbol, f"{symbol} Ltd.", "Mills", "EQ", f"code {symbol}")
        for symbol in symbols
    ]
    return create_literal_df(spark, rows, SCHEMAS["stocks"])


def minute_lines(spark: SparkSession, bars: Iterable[Sequence]) -> DataFrame:
    """Build a ``minute_lines`` DataFrame from (symbol, timestamp string, open, high, low, close, volume) bars, in order."""
    rows = [
        (
            f"{symbol}_minute.csv",
            *[None if cell is None else str(cell) for cell in cells],
            None,
            dt.date(2024, 6, 1),
        )
        for symbol, *cells in bars
    ]
    return create_literal_df(spark, add_row_ids(rows), SCHEMAS["minute_lines"])


def make_archive_rows(
    closes: pd.DataFrame, range_fractions: pd.DataFrame | float = 0.01
) -> list[tuple]:
    """Build daily bar rows from a date-by-symbol frame of closes, with high-low ranges as a fraction of the close."""
    half_ranges = (closes * range_fractions / 2).stack()
    return add_row_ids(
        (symbol, date, close, close + half_range, close - half_range, close, 1000)
        for ((date, symbol), close), half_range in zip(
            closes.stack().items(), half_ranges, strict=True
        )
    )


def utc_datetime(
    date: dt.date, hour: int, minute: int = 0, second: float = 0
) -> dt.datetime:
    return dt.datetime.combine(date, dt.time(), UTC) + dt.timedelta(
        hours=hour, minutes=minute, seconds=second
    )


def weekdays(start_date: dt.date, end_date: dt.date) -> list[dt.date]:
    days = (
        start_date + dt.timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    )
    return [day for day in days if day.weekday() < 5]


def add_row_ids(rows: Iterable[Sequence]) -> list[tuple]:
    """Prepend an increasing ID to each row. IDs only guarantee ordering, so these start negative and have gaps."""
    return [(3 * index - 50, *row) for index, row in enumerate(rows)]


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate a small dataset with every type of data quality issue, ties, and skew (one symbol has a third of the bars)."""
    rng = random.Random(7)
    archive_dates = weekdays(dt.date(2022, 10, 3), dt.date(2024, 1, 3))
    recent_dates = weekdays(dt.date(2024, 1, 1), dt.date(2024, 3, 29))
    feed = _generate_feed(rng, recent_dates[-3:])
    session_dates = [
        date for date in sorted({*archive_dates, *recent_dates}) if date.day != 17
    ]
    share_counts = [None, 0, -5, *[10**power for power in range(3, 9)]]
    return {
        "stocks": [
            (
                symbol,
                f"{symbol} Ltd.",
                industry,
                "EQ" if len(symbol) % 2 else "BE",
                f"code {symbol}",
            )
            for industry, symbols in INDUSTRIES.items()
            for symbol in symbols
        ],
        "trading_calendar": [
            (
                date,
                utc_datetime(date, 3, 45, 20 * (date.day == 28)),
                utc_datetime(date, 5 if date.day == 27 else 10),
            )
            for date in session_dates
        ],
        "minute_lines": add_row_ids(
            _generate_minute_lines(rng, recent_dates[:-1], feed)
        ),
        "bar_feed": feed,
        "daily_bars": add_row_ids(_generate_daily_bars(rng, archive_dates)),
        "stock_list": add_row_ids(_generate_stock_list(rng)),
        "share_counts": add_row_ids(
            (
                symbol,
                rng.choice(archive_dates[::40] + recent_dates[::20]),
                rng.choice(share_counts),
            )
            for symbol in TRADED_SYMBOLS[1:] * 7
        ),
        "corporate_actions": add_row_ids(
            _generate_corporate_actions(rng, archive_dates)
        ),
    }


def _generate_bar(rng: random.Random, price: float) -> list:
    open_, close = (round(price * rng.uniform(0.985, 1.015), 1) for _ in range(2))
    return [
        open_,
        max(open_, close) + 0.5,
        min(open_, close) - 0.5,
        close,
        rng.randrange(5000),
    ]


def _corrupt_bar(rng: random.Random, bar: list, error_rate: float) -> list:
    if rng.random() < error_rate:
        bar[rng.randrange(4)] = rng.choice(
            [None, math.nan, math.inf, -math.inf, 0.0, -3.0, 1000.0, 0.01]
        )
    if rng.random() < error_rate:
        bar[4] = rng.choice([None, 0, -7, 16_777_217])
    return bar


def _generate_minute_lines(
    rng: random.Random, dates: list[dt.date], feed: list[tuple]
) -> list[tuple]:
    file_names = [f"{symbol}_minute.csv" for symbol in TRADED_SYMBOLS] + [
        "HOT.csv",
        "HOT_minute.csv.bak",
        "_minute.csv",
    ]
    bars = [
        (f"{symbol}_minute.csv", bar_time, bar)
        for _, symbol, bar_time, *bar, _ in feed[::2]
        if bar_time.date() == dates[-1]
    ]
    for file_name in file_names:
        price = 100.0
        for date in (
            dates[:1]
            if file_name.startswith("ONEDAY")
            else rng.sample(dates, len(dates) - 7)
        ):
            price = 100 + (price * rng.uniform(0.96, 1.04) - 100) / 2
            for _ in range(
                40 if file_name == "HOT_minute.csv" else rng.randrange(1, 8)
            ):
                bar_time = utc_datetime(
                    date, 3, 40 + rng.randrange(0, 90, 5), rng.choice([0, 0, 0, 0.25])
                )
                bar = (
                    [50, 50, 50, 50, 10]
                    if file_name.startswith("FLAT")
                    else _corrupt_bar(rng, _generate_bar(rng, price), 0.04)
                )
                bars += [(file_name, bar_time, bar)] * rng.choice([1] * 12 + [3])
    bars += [bars[400]] * 300
    rng.shuffle(bars)
    rows = []
    for file_name, bar_time, bar in bars:
        naive_time = bar_time.replace(tzinfo=None)
        time_str = rng.choice(
            [
                str(naive_time),
                f"{naive_time.isoformat()}Z",
                str(bar_time.astimezone(INDIA)),
            ]
        )
        cells = [
            rng.choice(EDGE_CASE_NUMBERS) if rng.random() < 0.03 else str(value)
            for value in bar
        ]
        delivered_on = dt.date(
            2024, min(bar_time.month + rng.choice([1] * 9 + [3]), 4), 1
        )
        extra_fields = rng.choice([None] * 9 + ['1,"2",\n3'])
        rows.append(
            (
                file_name,
                rng.choice(EDGE_CASE_TIMESTAMPS) if rng.random() < 0.03 else time_str,
                *cells,
                extra_fields,
                delivered_on,
            )
        )
    return rows


def _generate_feed(rng: random.Random, dates: list[dt.date]) -> list[tuple]:
    messages = []
    minutes = [*range(0, 20), *range(220, 320), *range(595, 605), *range(1420, 1440)]
    for symbol in ["HOT", "A&B", "E F", "a&b", "é", "FLAT", "IDLE", "GHOST"]:
        for date in dates:
            for _ in range(250 if symbol == "HOT" else rng.choice([4, 60, 90])):
                bar_time = utc_datetime(
                    date,
                    0,
                    rng.choice(minutes),
                    rng.choice([0, 0.5, 20, 40]) if symbol == "HOT" else 0,
                )
                delay = dt.timedelta(
                    seconds=rng.choice(
                        [61.25] * 12 + [-0.5, 0, 600, 600.000001, 170_000]
                    )
                )
                bar = _corrupt_bar(
                    rng, _generate_bar(rng, 98 + bar_time.hour % 3 * 2), 0.08
                )
                messages.append((symbol, bar_time, *bar, bar_time + delay))
    rng.shuffle(messages)
    messages = add_row_ids(messages)
    return sorted(
        messages + messages[::30] + messages[:1] * 200, key=lambda message: message[-1]
    )


def _generate_daily_bars(rng: random.Random, dates: list[dt.date]) -> list[tuple]:
    rows = []
    industry_returns = {
        industry: [rng.gauss(0, 0.02) for _ in dates]
        for industry in (*INDUSTRIES, None)
    }
    for symbol in TRADED_SYMBOLS:
        industry = next(
            (name for name, symbols in INDUSTRIES.items() if symbol in symbols), None
        )
        symbol_rng = random.Random(
            "TWIN" if symbol.startswith("TWIN") or symbol in "Ｚ𝒜" else symbol
        )
        price = 200.0
        noise_std = symbol_rng.choice([0.002, 0.02])
        for index, date in enumerate(dates[: {"ONEDAY": 1, "C-D": 90}.get(symbol)]):
            price *= math.exp(
                industry_returns[industry][index] + symbol_rng.gauss(0, noise_std)
            )
            bar = _corrupt_bar(
                symbol_rng,
                _generate_bar(symbol_rng, price),
                0.01 if symbol in ("A&B", "P+Q", "é") else 0,
            )
            if symbol == "FLAT" or (symbol == "LULL" and index < 130):
                bar = [200.0, 200.0, 200.0, 200.0, 0]
            if symbol_rng.random() < 0.03:
                rows.insert(
                    0,
                    (
                        symbol,
                        date,
                        *_corrupt_bar(symbol_rng, _generate_bar(symbol_rng, 7), 0.5),
                    ),
                )
            if symbol != "_X" or date.month != 5:
                rows.append((symbol, date, *bar))
    return rows + [rows[-1]] * 100 + [("HOT", dates[30], None, 1.0, 1.0, 1.0, 1)]


def _generate_stock_list(rng: random.Random) -> list[tuple]:
    rows = [(dt.date(2021, 1, 1), "Newcomer", "Mills", "NEW0", "EQ", "code new")]
    for snapshot_date in [
        dt.date(2021 + half_year // 2, 1 + 6 * (half_year % 2), 1)
        for half_year in range(6)
    ]:
        for symbol in (
            rng.sample(
                STORED_SYMBOLS
                + [f"NEW{number}" for number in range(9)]
                + [" HOT", "NA"],
                24,
            )
            * 2
        ):
            company_name = rng.choice(
                [f"{symbol} Ltd."] * 8 + [' "Quoted", Sons\\ &\nCo. ']
            )
            cells = [
                company_name,
                "Mills",
                symbol,
                "EQ",
                rng.choice([f"code {symbol}"] * 6 + ["code NEW1", "code HOT"]),
            ]
            if rng.random() < 0.15 or snapshot_date == dt.date(2022, 1, 1):
                cells[rng.randrange(5)] = rng.choice([None, ""])
            rows.append((snapshot_date, *cells))
    chained_rows = [
        (
            snapshot_date,
            "Chain",
            "Mills",
            f"LINK{step // 2}",
            "EQ",
            f"link {(step + 1) // 2}",
        )
        for step in range(15)
    ]
    return rows + chained_rows


def _generate_corporate_actions(
    rng: random.Random, dates: list[dt.date]
) -> list[tuple]:
    ex_dates = [
        dates[0],
        dates[0] - dt.timedelta(9),
        dates[-1] + dt.timedelta(9),
        dt.date(2023, 4, 1),
        *dates[40::60],
    ]
    rows = []
    for symbol in TRADED_SYMBOLS[:4] * 12 + TRADED_SYMBOLS[9:] * 3:
        action_type = rng.choice(["split", "dividend", "dividend", "meeting", "Split"])
        ratio = rng.choice([None, 0.0, -2.0, math.nan, math.inf, 0.2, 2.0, 5.0])
        amount = rng.choice([None, 0.0, math.nan, 1e6, 1.5, 4.0, 9.0])
        rows.append(
            (symbol, rng.choice(ex_dates), action_type, ratio, amount, None, None)
        )
    for _ in range(60):
        old_symbol = rng.choice(TRADED_SYMBOLS[:6])
        new_symbol = rng.choice([*TRADED_SYMBOLS[:7], None, ""])
        rows.append(
            (
                old_symbol,
                rng.choice(ex_dates),
                "rename",
                None,
                None,
                new_symbol,
                "renamed",
            )
        )
    return rows
