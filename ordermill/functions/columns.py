"""Helpers for column names and expressions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    min_by,
    named_struct,
    struct,
    when,
)


def quote_identifier(name: str) -> str:
    """Quote a name as a SQL identifier, allowing it to contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column_named(name: str) -> Column:
    """Reference a column by its literal name, without interpreting dots or backticks."""
    return col(quote_identifier(name))


def sanitize_column_names(header_names: Iterable[str]) -> list[str]:
    """Append underscores until names are non-empty and case-insensitively unique, as table columns require."""
    names, seen = [], {""}
    for name in header_names:
        while name.lower() in seen:
            name += "_"
        seen.add(name.lower())
        names.append(name)
    return names


def explode_rows(rows: Iterable[Mapping[str, Column]]) -> Column:
    """Generate one row per mapping of column names to values. All mappings must have the same keys.

    The values may be aggregates, so a single pass over a table can produce a multi-row report.
    """
    rows = list(rows)
    name_literals = {name: lit(name) for name in rows[0]}
    structs = (
        named_struct(
            *(arg for name in name_literals for arg in (name_literals[name], row[name]))
        )
        for row in rows
    )
    return inline(array(*structs))


def most_frequent_value(value_col: str, count_col: str) -> Column:
    """Aggregate value counts to the most frequent non-null value, breaking ties by smallest value."""
    return min_by(
        value_col,
        when(col(value_col).isNotNull(), struct(-col(count_col), col(value_col))),
    )
