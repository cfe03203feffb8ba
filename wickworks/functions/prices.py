"""Price arithmetic. Prices are stored as 32-bit floats and cast to double before any calculation."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit

PRICE_COLUMNS = ("open", "high", "low", "close")
OHLCV = (*PRICE_COLUMNS, "volume")

# Prices within this tolerance are treated as equal, so floating-point error never triggers a signal.
TOLERANCE = 1e-6


def as_double(value: Column | str) -> Column:
    return expr(f"double({value})") if isinstance(value, str) else value.cast("double")


def is_finite_positive(*columns: str) -> Column:
    """Check that all columns are finite and positive.

    Spark orders NaN above infinity, so the upper bound excludes both.
    """
    return expr(
        " and ".join(f"{name} > 0 and {name} < float('inf')" for name in columns)
    )


def has_valid_prices() -> Column:
    """Check that all four OHLC prices are finite and positive. The result is never null."""
    return coalesce(is_finite_positive(*PRICE_COLUMNS), lit(False))


def traded_volume() -> Column:
    """Return the volume, treating null and negative values as 0."""
    return expr("greatest(volume, 0)")


def turnover() -> Column:
    """Return the traded value of a bar (close times volume)."""
    return expr("double(close) * volume")


def typical_price() -> Column:
    return expr("(double(high) + low + close) / 3")


def close_change() -> Column:
    """Return the price change from the previous close."""
    return expr("double(close) - prev_close")


def simple_return(price: Column | str, base_price: Column | str) -> Column:
    return as_double(price) / as_double(base_price) - 1


def exceeds(price: Column | str, reference: Column | str) -> Column:
    """Check whether ``price`` exceeds ``reference`` by more than ``TOLERANCE``."""
    return as_double(price) - as_double(reference) > TOLERANCE


def bar_changes(open_col: str = "open", close_col: str = "close") -> dict[str, Column]:
    """Return the open-to-close change, both absolute and as a fraction of the open (0 if the open is 0 or null)."""
    return {
        "absolute_change": expr(f"{close_col} - {open_col}"),
        "percentage_change": expr(
            f"if({open_col} != 0, (double({close_col}) - {open_col}) / {open_col}, 0)"
        ),
    }


def true_range() -> Column:
    """Return the high-low range extended to the previous close, ignoring terms with a null operand."""
    return expr(
        "greatest(double(high) - low, abs(double(high) - prev_close), abs(double(low) - prev_close))"
    )


def signed_volume() -> Column:
    """Return the volume signed by the change from the previous close, or 0 if any input is null."""
    return expr(
        "coalesce(case when close > prev_close then volume when close < prev_close then -volume end, 0)"
    )
