"""Strict parsers for the string fields of minute files. Malformed values become null."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, col, concat, expr, left, length, lit, when

MINUTE_FILE_SUFFIX = "_minute.csv"

_ASCII_WHITESPACE = " \t\n\x0b\f\r"
_DECIMAL_PATTERN = r"^\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\s*\z"
_TIMESTAMP_PREFIX_PATTERN = r"^\s*(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
_ZONED_TIMESTAMP_PATTERN = (
    _TIMESTAMP_PREFIX_PATTERN + r"(?:Z|[+-][0-9]{2}:[0-9]{2})\s*\z"
)
_NAIVE_TIMESTAMP_PATTERN = _TIMESTAMP_PREFIX_PATTERN + r"\s*\z"


def parse_number(cell: str) -> Column:
    """Parse the named column's decimal string, with optional sign and exponent, as a finite 32-bit float.

    A plain cast would also accept ``nan``, ``1f`` and ``0x1p3``. None of those both starts with 1-9 and ends
    in a digit, so typical values take a fast path that skips the regex, which is more expensive than the cast.
    """
    starts_with_1_to_9 = f"{cell} >= '1' and {cell} < ':'"
    can_skip_regex = f"{starts_with_1_to_9} and contains('0123456789', substring({cell}, -1)) and not contains({cell}, ',')"
    parse_expr = f"if({can_skip_regex} or {cell} rlike r'{_DECIMAL_PATTERN}', try_cast({cell} as float), null)"
    # Modulo infinity preserves finite values and turns overflows into NaN. A comparison would reference the
    # expression twice, making Spark evaluate it even for rows that a later filter or join drops.
    return expr(f"nanvl({parse_expr} % float('inf'), float(null))")


def parse_instant(cell: str) -> Column:
    """Parse the named column as ``yyyy-MM-dd HH:mm:ss``, with optional ``T``, fraction and offset (default UTC)."""
    text = col(cell)
    as_utc = concat(btrim(text, lit(_ASCII_WHITESPACE)), lit("Z"))
    return (
        when(text.rlike(_ZONED_TIMESTAMP_PATTERN), text)
        .when(text.rlike(_NAIVE_TIMESTAMP_PATTERN), as_utc)
        .try_cast("timestamp")
    )


def symbol_of_file(file_name: str) -> Column:
    """Extract the non-empty symbol from a ``<SYMBOL>_minute.csv`` file name; return null for any other name."""
    name_col = col(file_name)
    is_minute_file = name_col.endswith(MINUTE_FILE_SUFFIX) & (
        name_col != MINUTE_FILE_SUFFIX
    )
    return when(
        is_minute_file, left(name_col, length(name_col) - len(MINUTE_FILE_SUFFIX))
    )


def symbol_to_filename(symbol: str) -> Column:
    """Return the name of the file that holds a symbol's minute bars."""
    return concat(symbol, lit(MINUTE_FILE_SUFFIX))
