"""Helpers for unioning DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls.

    Followed by a `groupBy`, this acts as a full outer join of aggregates in one shuffle with map-side combining.
    """
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_by_table(
    reports: Mapping[str, DataFrame], name_column: str = "table_name"
) -> DataFrame:
    """Union per-table reports, adding the table name as the first column."""
    return union_all(
        report.select(lit(name).alias(name_column), "*")
        for name, report in reports.items()
    )
