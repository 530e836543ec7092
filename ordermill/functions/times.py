"""Timezone-naive date and timestamp helpers.

Values are never cast to timezone-aware timestamps, so results don't depend on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    datediff,
    expr,
    extract,
    lit,
    month,
    substring,
    trunc,
    year,
)

# The only accepted timestamp format: yyyy-MM-dd HH:mm:ss, with year 0001 or later.
TIMESTAMP_PATTERN = r"\A(?!0000)\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d\z"


def parse_timestamp_sql(column: str) -> str:
    """Return the SQL expression for `parse_timestamp`, for use in view definitions."""
    return f"CASE WHEN {column} RLIKE r'{TIMESTAMP_PATTERN}' THEN try_cast({column} AS timestamp_ntz) END"


def parse_timestamp(column: str) -> Column:
    """Parse a string column as timestamp_ntz, returning null for empty strings, other formats and invalid dates."""
    return expr(parse_timestamp_sql(column))


def day_of(timestamp: Column | str) -> Column:
    """Cast a timestamp to a date."""
    return (col(timestamp) if isinstance(timestamp, str) else timestamp).cast("date")


def month_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its month."""
    return trunc(day_of(timestamp), "month").cast("timestamp_ntz")


def month_label(timestamp: Column | str) -> Column:
    """Format a timestamp as yyyy-MM."""
    return substring(day_of(timestamp).cast("string"), 1, 7)


def month_number(timestamp: Column | str) -> Column:
    """Return a month index counted from year 0, so consecutive calendar months differ by one."""
    return year(day_of(timestamp)) * 12 + month(day_of(timestamp))


def calendar_days(start: Column | str, end: Column | str) -> Column:
    """Count calendar days from `start` to `end`: 23:00 to 01:00 the next day is 1."""
    return datediff(day_of(end), day_of(start))


def elapsed_days(start: Column, end: Column) -> Column:
    """Count 24-hour periods from `start` to `end`, truncating toward zero: 23:00 to 01:00 the next day is 0."""
    return extract(lit("DAY"), end - start)


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Count seconds from `start` to `end`, truncating toward zero."""
    return (end - start).cast("bigint")
