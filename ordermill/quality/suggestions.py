"""Suggest data quality checks for tables that have none by profiling their data.

The input is assumed to contain bad records already. A check is therefore suggested when nearly all rows pass it,
so that it captures the column's intended constraint and flags existing violations instead of accepting them.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import astuple
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    ceil,
    col,
    collect_list,
    count_if,
    floor,
    greatest,
    least,
    lit,
    log10,
    sort_array,
    sqrt,
    struct,
    when,
)

from ordermill.functions.amounts import sum_or_zero
from ordermill.functions.text import to_java_pattern
from ordermill.quality import checks
from ordermill.quality.profiling import compute_value_frequencies
from ordermill.quality.rules import RULES_SCHEMA, run_rules
from ordermill.sources.scratch import materialized
from ordermill.sources.tables import create_small_df

# Minimum fraction of rows that must pass a check for it to be suggested.
MIN_PASS_RATE = 0.95
# A column is high-cardinality if its value set is larger than this factor times the square root of its row count.
# An unbounded value set quickly exceeds that limit.
HIGH_CARDINALITY_FACTOR = 5
# A value this many times less frequent than comparable values is treated as invalid.
RARE_VALUE_FACTOR = 20
# Candidate string formats, most specific first.
FORMAT_PATTERNS = (
    r"^[0-9a-f]{16}$",
    r"^[0-9a-f]{32}$",
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$",
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
    r"^[0-9]+$",
    r"^[A-Z]{2}$",
    r"^[a-z]+(_[a-z]+)*+$",
    r"^[\p{Ll}]+( [\p{Ll}]+)*+$",
    r"(?s)^\S(.*\S)?$",
)


def suggest_rules(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Suggest one suite per table in the rules table schema, with each rule's `reason` and trial run result.

    Rules that pass on the current data are marked critical. Rules with existing violations are warnings.
    """
    spark = next(iter(tables.values())).sparkSession
    suggestions = [
        (stats.table_name, check, reason + _sample_size_caveat(stats))
        for stats in _collect_column_stats(tables)
        for check, reason in _suggest_column_checks(
            stats, is_first=stats.column_name == tables[stats.table_name].columns[0]
        )
    ]
    rows = [
        (rule_id, f"{table}_suggested", table, *astuple(check), reason)
        for rule_id, (table, check, reason) in enumerate(suggestions, 1)
    ]
    results = run_rules(
        create_small_df(spark, rows, f"{RULES_SCHEMA}, reason string"), tables
    )
    return results.withColumn(
        "severity", when(col("status") == "passed", "critical").otherwise("warning")
    )


def _collect_column_stats(tables: Mapping[str, DataFrame]) -> list[Row]:
    """Collect one row of statistics per column, computed from its value frequencies."""
    row_count, value = col("rows"), col("value")

    def count_rows_where(condition: Column) -> Column:
        return sum_or_zero(when(condition, row_count))

    with materialized(compute_value_frequencies(tables)) as frequencies:
        # Bin numbers by their two leading digits, so a column has at most a few thousand bins.
        bin_width = F.pow(10, floor(log10(greatest(F.abs("number"), lit(10)))) - 1)
        scaled = col("number") / bin_width
        bins = (
            frequencies.filter(F.abs("number") < math.inf)
            .groupBy(
                "column_no",
                (floor(scaled) * bin_width).alias("low"),
                (ceil(scaled) * bin_width).alias("high"),
            )
            .agg(F.sum(row_count).alias("rows"))
            .groupBy("column_no")
            .agg(sort_array(collect_list(struct("low", "high", "rows"))).alias("bins"))
        )
        totals = frequencies.groupBy("column_no", "table_name", "column_name").agg(
            F.sum(row_count).alias("rows"),
            count_rows_where(value.isNotNull()).alias("values"),
            F.count(value).alias("distinct"),
            array(
                *(
                    count_rows_where(value.rlike(to_java_pattern(pattern)))
                    for pattern in FORMAT_PATTERNS
                )
            ).alias("format_rows"),
        )
        value_sets = _infer_value_sets(
            frequencies.filter(value.isNotNull() & col("number").isNull())
        )
        column_stats = (
            totals.join(bins, "column_no", "left")
            .join(value_sets, "column_no", "left")
            .collect()
        )
    return sorted(column_stats, key=lambda stats: stats.column_no)


def _infer_value_sets(frequencies: DataFrame) -> DataFrame:
    """Infer the allowed values (`members`) of each categorical column and count the rows they cover (`member_rows`).

    A value is allowed if it repeats and is not rare relative to other repeated values. Only sets that pass the
    coverage and cardinality thresholds are collected, which caps each at a few times the square root of the row count.
    """
    row_count = col("rows")
    is_member = col("is_member")
    # Both broadcast DataFrames have only one row per column.
    avg_frequencies = broadcast(
        frequencies.filter(row_count > 1)
        .groupBy("column_no")
        .agg(avg(row_count).alias("typical"))
    )
    flagged = frequencies.join(avg_frequencies, "column_no")
    flagged = flagged.withColumn(
        "is_member", (row_count > 1) & (row_count * RARE_VALUE_FACTOR >= col("typical"))
    )
    meets_pass_rate = F.sum(when(is_member, row_count)) >= MIN_PASS_RATE * F.sum(
        row_count
    )
    is_low_cardinality = count_if(is_member) <= least(
        HIGH_CARDINALITY_FACTOR * sqrt(F.sum(row_count)), F.sum(row_count) / 5
    )
    categorical_columns = (
        flagged.groupBy("column_no")
        .agg((meets_pass_rate & is_low_cardinality).alias("is_closed"))
        .filter("is_closed")
    )
    return (
        flagged.filter(is_member)
        .join(broadcast(categorical_columns), "column_no")
        .groupBy("column_no")
        .agg(
            sort_array(collect_list("value")).alias("members"),
            F.sum(row_count).alias("member_rows"),
        )
    )


def _suggest_column_checks(
    stats: Row, is_first: bool
) -> Iterator[tuple[checks.Check, str]]:
    name = stats.column_name
    if is_first:
        yield checks.row_count(
            stats.rows // 2, stats.rows * 2
        ), f"the table has {stats.rows} rows today"
    if stats.values >= MIN_PASS_RATE * stats.rows:
        yield checks.not_null(name), f"{stats.values} of {stats.rows} rows have a value"
    if stats.bins:
        yield _suggest_range_check(stats)
    elif stats.values:
        yield from _suggest_text_checks(stats, is_first)


def _sample_size_caveat(stats: Row) -> str:
    """Return a small-sample warning if needed. By the rule of three, n values cannot rule out a 3/n failure rate."""
    return (
        f"; thin evidence: only {stats.values} values"
        if stats.values * (1 - MIN_PASS_RATE) < 3
        else ""
    )


def _suggest_range_check(stats: Row) -> tuple[checks.Check, str]:
    """Suggest a range check that covers at least the 0.5th to 99.5th percentiles."""
    bins = sorted(stats.bins)
    tail_count = 0.005 * stats.values
    lower_bin = _find_bin_at_cumulative_count(bins, tail_count)
    upper_bin = _find_bin_at_cumulative_count(bins[::-1], tail_count)
    # Counts and codes are small integers, so each value has its own bin.
    if (
        sum(bin_.rows for bin_ in bins if bin_.low == bin_.high)
        >= MIN_PASS_RATE * stats.values
    ):
        low = _find_tail_boundary(bins[bins.index(lower_bin) :: -1]).low
        high = _find_tail_boundary(bins[bins.index(upper_bin) :]).high
    else:
        # Continuous measures need headroom, so round their bounds outward to a power of ten beyond the tails.
        low = -_ceil_to_power_of_ten(
            -max(min(lower_bin.low / 4, lower_bin.low * 4), bins[0].low)
        )
        high = _ceil_to_power_of_ten(
            min(max(upper_bin.high / 4, upper_bin.high * 4), bins[-1].high)
        )
    return (
        checks.between(stats.column_name, low, high),
        f"99% of values lie from {lower_bin.low:g} to {upper_bin.high:g}",
    )


def _find_tail_boundary(tail_bins: list[Row]) -> Row:
    """Scan the tail outward and return the last bin before any outliers.

    Values beyond a sharp frequency drop or a gap are outliers. So is a rare 0, which is usually a placeholder
    for a missing value.
    """
    for inner, outer in pairwise(tail_bins):
        is_gap = abs(outer.low - inner.low) > max(1, abs(inner.low) / 2)
        if (
            outer.rows * RARE_VALUE_FACTOR < inner.rows
            or is_gap
            or outer.low == outer.high == 0
        ):
            return inner
    return tail_bins[-1]


def _ceil_to_power_of_ten(number: float) -> float:
    """Round up to the nearest signed power of ten, leaving 0 unchanged."""
    if number == 0:
        return 0.0
    magnitude = math.log10(abs(number))
    return (
        10.0 ** math.ceil(magnitude) if number > 0 else -(10.0 ** math.floor(magnitude))
    )


def _find_bin_at_cumulative_count(bins: list[Row], threshold: float) -> Row:
    cumulative_counts = accumulate(bin_.rows for bin_ in bins)
    return next(
        (bin_ for bin_, count in zip(bins, cumulative_counts) if count > threshold),
        bins[-1],
    )


def _suggest_text_checks(
    stats: Row, is_first: bool
) -> Iterator[tuple[checks.Check, str]]:
    name = stats.column_name
    distinct_ratio = stats.distinct / stats.values
    if stats.members:
        coverage = stats.member_rows / stats.values
        yield checks.in_set(
            name, stats.members
        ), f"{len(stats.members)} values make up {coverage:.1%} of the column"
        return
    matching_formats = [
        (pattern, count)
        for pattern, count in zip(FORMAT_PATTERNS, stats.format_rows)
        if count >= MIN_PASS_RATE * stats.values
    ]
    for pattern, count in matching_formats[:1]:
        yield checks.match_regex(
            name, pattern
        ), f"{count} of {stats.values} values have this format"
    if name.endswith("_id") and distinct_ratio >= 0.5:
        # Only an ID in the first column is treated as the primary key. Foreign keys may legitimately repeat.
        min_proportion = math.floor(95 * distinct_ratio) / 100
        check = (
            checks.unique(name)
            if is_first and distinct_ratio >= 0.98
            else checks.unique_proportion(name, min_proportion)
        )
        yield check, f"{distinct_ratio:.1%} of these ids are distinct"
