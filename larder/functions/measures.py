"""Numeric column expressions shared across marts."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    percentile_approx,
    try_divide,
    try_multiply,
)

# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is zero or null."""
    return try_divide(try_multiply(lit(100.0), numerator), denominator)


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning zero if it has no non-null values."""
    return coalesce(F.sum(column), lit(0))


def approx_percentiles(column: str, quantiles: Mapping[str, float]) -> list[Column]:
    """Return one aggregate per named quantile. They share a sketch, so they are monotonic and need only one pass."""
    estimates = percentile_approx(column, list(quantiles.values()), PERCENTILE_ACCURACY)
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]


def fahrenheit_to_celsius(degrees: Column) -> Column:
    """Convert Fahrenheit to Celsius, multiplying before dividing so that 50 F is exactly 10 C."""
    return (degrees - 32.0) * 5.0 / 9.0
