"""Sums, ratios and display labels with consistent null handling."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_number,
    lit,
    signum,
    translate,
    try_divide,
    when,
)

SECONDS_PER_HOUR = 3600


def sum_or_zero(column: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(column), lit(0))


def sum_columns(*names: str) -> list[Column]:
    """Apply `sum_or_zero` to each named column, keeping the column names."""
    return [sum_or_zero(name).alias(name) for name in names]


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator`, or null if `denominator` is not positive."""
    return when(signum(denominator) > 0, try_divide(numerator, denominator))


def is_true(condition: Column) -> Column:
    """Evaluate `condition`, treating null as false."""
    return coalesce(condition, lit(False))


def fraction_or_null(column: str) -> Column:
    """Return the column's value if it is between 0 and 1 inclusive, otherwise null."""
    return when(col(column).between(0, 1), col(column))


def format_percent(column: str) -> Column:
    """Format a fraction as a percentage with two decimal places, such as `7.50%`."""
    return concat(translate(format_number(col(column) * 100, 2), ",", ""), lit("%"))
