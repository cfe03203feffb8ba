"""Statistical helpers for cases that Spark's built-in functions do not cover or would fail on."""

from pyspark.sql import Column
from pyspark.sql.functions import get, greatest, least, lit, shiftright, sqrt, when


def median_of_sorted(values: Column | str, count: Column) -> Column:
    """Return the median of the first ``count`` elements of a sorted array."""
    lower = get(values, shiftright(count - 1, 1))
    upper = get(values, shiftright(count, 1))
    return (lower.cast("double") + upper.cast("double")) / 2


def pearson(covariance: Column, variance_a: Column, variance_b: Column) -> Column:
    """Compute the Pearson correlation, clamped to [-1, 1]. Return null if either variable is constant."""
    correlation = covariance / (sqrt(variance_a) * sqrt(variance_b))
    return when((variance_a > 0) & (variance_b > 0), clamp(correlation, -1.0, 1.0))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a non-null value to ``[low, high]``."""
    return least(greatest(value, lit(low)), lit(high))
