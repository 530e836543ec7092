"""Declarative definitions of data quality checks and suites. `ordermill.quality.evaluation` runs them."""

import json
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.types import NumericType, StringType, StructType

from ordermill.functions.columns import column_named
from ordermill.functions.text import contains_match

# Row checks evaluate each row independently; frequency checks need the row count per value.
ROW_CHECKS = ("not_null", "in_set", "between", "match_regex")
FREQUENCY_CHECKS = ("unique", "unique_proportion")
CHECK_TYPES = (*ROW_CHECKS, *FREQUENCY_CHECKS, "row_count")


@dataclass(frozen=True)
class Check:
    """A data quality expectation for a table. Bounds are inclusive, and None means unbounded."""

    check_type: str
    column: str | None = None
    min_value: float | None = None
    max_value: float | None = None
    value_set: tuple[str, ...] | None = None
    regex: str | None = None
    severity: str = "critical"

    def __post_init__(self):
        if self.value_set is not None:
            values = tuple(str(value) for value in self.value_set if value is not None)
            object.__setattr__(self, "value_set", values)

    @property
    def label(self) -> str:
        """A short name, such as not_null:order_id."""
        return (
            self.check_type
            if self.check_type == "row_count"
            else f"{self.check_type}:{self.column}"
        )

    @property
    def parameters(self) -> str:
        """The parameters that are set, as JSON."""
        params = {
            name: getattr(self, name)
            for name in ("min_value", "max_value", "value_set", "regex")
        }
        return json.dumps(
            {name: value for name, value in params.items() if value is not None}
        )

    def fault(self, schema: StructType) -> str | None:
        """Return the reason this check cannot run against `schema`, or None if it can."""
        if self.check_type not in CHECK_TYPES:
            return "unknown check type"
        if self.check_type == "row_count":
            return None
        if self.column not in schema.names:
            return "unknown column"
        data_type = schema[self.column].dataType
        if self.check_type == "in_set" and self.value_set is None:
            return "no value set"
        if self.check_type == "between" and not isinstance(data_type, NumericType):
            return "range on a column that is not numeric"
        if self.check_type == "match_regex" and not isinstance(data_type, StringType):
            return "pattern on a column that is not text"
        if self.check_type == "match_regex" and self.regex is None:
            return "no pattern"
        return None

    def _within_bounds(self, value: Column) -> Column:
        """Return a predicate that is true when `value` is non-null and within this check's bounds."""
        in_bounds = value.isNotNull()
        if self.min_value is not None:
            in_bounds &= value >= self.min_value
        if self.max_value is not None:
            in_bounds &= value <= self.max_value
        return in_bounds

    def is_violated(self) -> Column:
        """Return a predicate for rows that fail this check (ROW_CHECKS only). Nulls fail only `not_null`."""
        value = column_named(self.column)
        match self.check_type:
            case "not_null":
                return value.isNull()
            case "in_set":
                return value.isNotNull() & ~value.cast("string").isin(
                    list(self.value_set)
                )
            case "between":
                return value.isNotNull() & ~self._within_bounds(value)
            case "match_regex":
                return value.isNotNull() & ~contains_match(value, self.regex)
        raise ValueError(f"{self.label} cannot be judged from one row")


@dataclass(frozen=True)
class Suite:
    """A named collection of checks on one table. Duplicate checks are removed."""

    name: str
    table: str
    checks: tuple[Check, ...]

    def __post_init__(self):
        object.__setattr__(self, "checks", tuple(dict.fromkeys(self.checks)))

    @property
    def checks_on_rows(self) -> tuple[Check, ...]:
        """The checks that individual rows can fail, excluding table-level row count and cardinality checks."""
        return tuple(
            check
            for check in self.checks
            if check.check_type in (*ROW_CHECKS, "unique")
        )


def not_null(column: str) -> Check:
    """Expect the column to contain no nulls."""
    return Check("not_null", column)


def unique(column: str) -> Check:
    """Expect unique values. Every row with a duplicated value counts as unexpected."""
    return Check("unique", column)


def in_set(column: str, values: Iterable) -> Check:
    """Expect every non-null value, cast to string, to be in `values`."""
    return Check("in_set", column, value_set=tuple(values))


def between(
    column: str, min_value: float | None = None, max_value: float | None = None
) -> Check:
    """Expect every non-null value in a numeric column to be within the bounds."""
    return Check("between", column, min_value, max_value)


def match_regex(column: str, regex: str) -> Check:
    """Expect every non-null string to contain a match for the Perl-style regex. Anchor it to match whole values."""
    return Check("match_regex", column, regex=regex)


def row_count(min_value: float | None = None, max_value: float | None = None) -> Check:
    """Expect the table's row count to be within the bounds."""
    return Check("row_count", None, min_value, max_value)


def unique_proportion(
    column: str, min_value: float | None = None, max_value: float | None = None
) -> Check:
    """Expect the ratio of distinct to non-null values to be within the bounds. An empty or all-null column fails."""
    return Check("unique_proportion", column, min_value, max_value)
