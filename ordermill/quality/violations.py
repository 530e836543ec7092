"""Report the rows and values that fail data quality checks, to support remediation."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    when,
)

from ordermill.functions.columns import explode_rows, column_named
from ordermill.operators.combine import union_all
from ordermill.operators.lookup import lookup_join
from ordermill.operators.ordering import top_n_per_group
from ordermill.quality.checks import ROW_CHECKS, Check, Suite
from ordermill.quality.evaluation import require_runnable


def find_violating_rows(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return the full rows that fail a row-level or uniqueness check, with the check labels in `broken_checks`."""
    flagged, predicates = _flag_rows(df, checks)
    labels = [
        when(is_violated, check.label) for check, is_violated in predicates.items()
    ]
    failed_checks = array_compact(array(*labels).cast("array<string>")).alias(
        "broken_checks"
    )
    has_violation = coalesce(*labels, lit(None)).isNotNull()
    return flagged.filter(has_violation).select(
        *map(column_named, df.columns), failed_checks
    )


def compare_violations(
    before: DataFrame, after: DataFrame, checks: Sequence[Check], key: str
) -> DataFrame:
    """Return before and after violation counts and a verdict for each check and `key` failing in either table version.

    The verdict is 'persisting' if the key fails in both versions. If it fails only in `after`, it is 'regressed',
    or 'new' if the key did not exist before. If it fails only in `before`, it is 'fixed', or 'removed' if the key
    no longer exists. The versions are unioned and aggregated by key, so duplicate keys cause no join fan-out.
    """

    def select_violation_flags(df: DataFrame, is_later: bool) -> DataFrame:
        flagged, predicates = _flag_rows(df, row_checks)
        return flagged.select(
            column_named(key), lit(is_later), *predicates.values()
        ).toDF("key", "is_later", *flag_columns)

    def build_result_exprs(check: Check, flag_column: str) -> dict[str, Column]:
        is_later = col("is_later")
        before_count = count_if(col(flag_column) & ~is_later)
        after_count = count_if(col(flag_column) & is_later)
        verdict = (
            when((before_count > 0) & (after_count > 0), "persisting")
            .when(
                after_count > 0, when(bool_and(is_later), "new").otherwise("regressed")
            )
            .when(
                before_count > 0, when(bool_or(is_later), "fixed").otherwise("removed")
            )
        )
        check_fields = {
            "check_type": lit(check.check_type),
            "column_name": lit(check.column),
        }
        return {
            **check_fields,
            "violations_before": before_count,
            "violations_after": after_count,
            "verdict": verdict,
        }

    row_checks = Suite("compared", "table", tuple(checks)).checks_on_rows
    flag_columns = [f"breaks_{index}" for index in range(len(row_checks))]
    results = (
        select_violation_flags(before, False)
        .union(select_violation_flags(after, True))
        .groupBy("key")
        .agg(explode_rows(map(build_result_exprs, row_checks, flag_columns)))
    )
    result_columns = ("violations_before", "violations_after", "verdict")
    return results.dropna(subset="verdict").select(
        "check_type", "column_name", col("key").alias(key), *result_columns
    )


def list_violations(
    violating_rows: DataFrame, checks: Sequence[Check], id_column: str
) -> DataFrame:
    """Explode `find_violating_rows` output into one row per record and failed check, with `row_id` and `bad_value`."""
    candidates = explode_rows(
        {
            "check_type": lit(check.check_type),
            "column_name": lit(check.column),
            "row_id": column_named(id_column).cast("string"),
            "bad_value": column_named(check.column).cast("string"),
            "is_broken": array_contains("broken_checks", check.label),
        }
        for check in {check.label: check for check in checks if check.column}.values()
    )
    return violating_rows.select(candidates).filter("is_broken").drop("is_broken")


def get_top_unexpected_values(
    tables: Mapping[str, DataFrame], suites: Iterable[Suite], top_n: int = 20
) -> DataFrame:
    """Return the `top_n` most frequent unexpected values and the total violation count for each value check."""
    checks = [
        (suite.table, check)
        for suite in suites
        for check in suite.checks
        if check.check_type in ("unique", "in_set", "between", "match_regex")
    ]
    unexpected_values = union_all(
        _count_unexpected_values(tables[table], check).select(
            lit(index).alias("check_no"),
            lit(table).alias("table_name"),
            lit(check.check_type).alias("check_type"),
            lit(check.column).alias("column_name"),
            col("value").cast("string").alias("bad_value"),
            "row_count",
        )
        for index, (table, check) in enumerate(checks)
    )
    totals = unexpected_values.groupBy("check_no").agg(
        F.sum("row_count").alias("unexpected_count")
    )
    top_values = top_n_per_group(
        unexpected_values,
        ["check_no"],
        [desc("row_count"), "bad_value"],
        top_n,
        "value_rank",
    )
    return top_values.join(totals, "check_no").drop("check_no")


def _flag_rows(
    df: DataFrame, checks: Sequence[Check]
) -> tuple[DataFrame, dict[Check, Column]]:
    """Return `df` with duplicate flags added, and a violation predicate on it per row-level or uniqueness check."""
    require_runnable(df, checks)
    flagged, predicates = df, {}
    for index, check in enumerate(checks):
        if check.check_type == "unique":
            flag_column = f"_repeated_{index}"
            duplicates = _count_unexpected_values(df, check).select(
                col("value").alias(check.column), lit(True).alias(flag_column)
            )
            flagged, predicates[check] = lookup_join(
                flagged, duplicates, check.column, sample_from=df
            ), col(flag_column)
        elif check.check_type in ROW_CHECKS:
            predicates[check] = check.is_violated()
    return flagged, predicates


def _count_unexpected_values(df: DataFrame, check: Check) -> DataFrame:
    """Return each `value` that fails the check, with its `row_count`."""
    value = column_named(check.column)
    is_unique_check = check.check_type == "unique"
    candidates = df.filter(
        value.isNotNull() if is_unique_check else check.is_violated()
    )
    counts = candidates.groupBy(value.alias("value")).agg(count("*").alias("row_count"))
    return counts.filter(col("row_count") > 1) if is_unique_check else counts
