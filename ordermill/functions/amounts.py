"""Exact arithmetic on money and counts.

Amounts stay decimal from the scan to the final aggregation, so totals don't depend on the order in which
partitions are summed, and ties round away from zero without floating-point error.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit
from pyspark.sql.types import DecimalType

# The type of stored totals: wide enough for any sum of prices, narrow enough for common databases.
TOTAL_DECIMAL_TYPE = "decimal(28,2)"


def rounded_ratio_sql(numerator: str, denominator: str, digits: int) -> str:
    """Return the SQL expression for `rounded_ratio`, for use in view definitions."""
    # Decimal division rounds its last digit, which could cause a double-rounding error. Subtracting the
    # remainder first gives an exact quotient, truncated to `digits + 1` decimal places.
    scale = 10 ** (digits + 1)
    scaled = f"(CAST({numerator} AS decimal(32,2)) * {scale})"
    divisor = f"nullif({denominator}, 0)"
    return f"round(({scaled} - {scaled} % {divisor}) / {divisor} / {scale}, {digits})"


def rounded_mean_sql(column: str, digits: int) -> str:
    """Return the SQL expression for `rounded_mean`, for use in view definitions."""
    return rounded_ratio_sql(f"sum({column})", f"count({column})", digits)


def rounded_ratio(numerator: str, denominator: str, digits: int) -> Column:
    """Return the rounded ratio of two SQL expressions over amounts or counts, or null if the denominator is 0."""
    return expr(rounded_ratio_sql(numerator, denominator, digits))


def rounded_mean(column: str, digits: int) -> Column:
    """Aggregate a column to the rounded mean of its non-null values, or null if there are none."""
    return expr(rounded_mean_sql(column, digits))


def percentage(part: str, total: str, digits: int) -> Column:
    """Return `part` as a rounded percentage of `total`, or null if `total` is 0."""
    return rounded_ratio(f"100 * ({part})", total, digits)


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return coalesce(F.sum(column), lit(0))


def cast_decimals_to_double(report: DataFrame) -> DataFrame:
    """Cast a final report's decimal columns to double, the type that charts and notebooks expect."""
    decimal_columns = [
        field.name for field in report.schema if isinstance(field.dataType, DecimalType)
    ]
    return report.withColumns(
        {name: col(name).cast("double") for name in decimal_columns}
    )
