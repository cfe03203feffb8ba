"""Tests for parsing text cells. Inputs are synthetic, and most are intentionally malformed."""

import datetime as dt
import random
import re

import numpy as np

from tests.markets import EDGE_CASE_NUMBERS, EDGE_CASE_TIMESTAMPS, UTC
from wickworks.functions.cells import parse_instant, parse_number, symbol_of_file
from wickworks.functions.clock import utc_date
from wickworks.session import create_literal_df

ASCII_WHITESPACE = " \t\n\x0b\f\r"


def read(spark, parser, cells) -> dict:
    parsed_df = create_literal_df(
        spark, [[cell] for cell in cells], "cell string"
    ).withColumn("value", parser("cell"))
    return {row["cell"]: row["value"] for row in parsed_df.toArrow().to_pylist()}


def mutate_texts(texts: list[str], alphabet: str, count: int) -> list[str]:
    """Return ``count`` random variants of ``texts``, each with up to two characters inserted, deleted or replaced."""
    rng, results = random.Random(3), []
    for _ in range(count):
        text = rng.choice(texts)
        for _ in range(rng.randint(1, 2)):
            offset = rng.randrange(len(text) + 1)
            text = (
                text[:offset]
                + rng.choice(["", *alphabet])
                + text[offset + rng.randint(0, 1) :]
            )
        results.append(text)
    return results


def reference_parse_number(cell: str | None) -> float | None:
    if not re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?",
        (cell or "").strip(ASCII_WHITESPACE),
        re.ASCII,
    ):
        return None
    with np.errstate(over="ignore"):
        number = np.float32(cell)
    return float(number) if np.isfinite(number) else None


def reference_parse_timestamp(cell: str | None) -> dt.datetime | None:
    text = (cell or "").strip(ASCII_WHITESPACE)
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\d[ T](?!24)\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?",
        text,
        re.ASCII,
    ):
        return None
    try:
        timestamp = dt.datetime.fromisoformat(text)
    except ValueError:
        return None
    timestamp = timestamp.replace(tzinfo=timestamp.tzinfo or UTC)
    return timestamp if abs(timestamp.utcoffset()) <= dt.timedelta(hours=18) else None


def test_parse_number_returns_finite_value_or_null(spark):
    cells = EDGE_CASE_NUMBERS + mutate_texts(
        ["1204.50", "-0.5", "1.2e+03", "7", "3.4e38"],
        "0123456789.,+-eEfFdDxp _\t",
        4000,
    )
    assert read(spark, parse_number, cells) == {
        cell: reference_parse_number(cell) for cell in cells
    }


def test_parse_instant_returns_valid_timestamp_or_null(spark):
    valid_timestamps = [
        "2024-02-29 09:15:00+05:30",
        "2024-03-10 02:30:00",
        "2023-12-31T23:59:59.125Z",
    ]
    cells = (
        EDGE_CASE_TIMESTAMPS
        + valid_timestamps
        + mutate_texts(valid_timestamps, "0123456789:-+.TZz ", 6000)
    )
    assert read(spark, parse_instant, cells) == {
        cell: reference_parse_timestamp(cell) for cell in cells
    }


def test_bar_date_uses_utc(spark):
    expected_dates = {
        "2024-01-06 02:00:00+05:30": dt.date(2024, 1, 5),
        "2024-01-05 20:00:00-08:00": dt.date(2024, 1, 6),
        "2024-01-05 00:00:00": dt.date(2024, 1, 5),
        "1969-12-31 23:59:59.5": dt.date(1969, 12, 31),
    }
    assert (
        read(spark, lambda cell: utc_date(parse_instant(cell)), expected_dates)
        == expected_dates
    )


def test_symbol_is_file_name_without_suffix(spark):
    expected_symbols = {
        "A&B_minute.csv": "A&B",
        "C-D_minute.csv": "C-D",
        "E F_minute.csv": "E F",
        "X_minute.csv_minute.csv": "X_minute.csv",
        **dict.fromkeys(["_minute.csv", "X.csv", "X_minute.csv.bak", "X_MINUTE.csv"]),
    }
    assert read(spark, symbol_of_file, expected_symbols) == expected_symbols
