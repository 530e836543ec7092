"""Tests for data quality checks, stored suites, user-defined rules and rule suggestions."""

import re
from collections import Counter
from decimal import Decimal

import pytest

from ordermill.quality import checks, queries
from ordermill.quality.checks import Suite
from ordermill.quality.rules import run_rules
from ordermill.quality.suggestions import suggest_rules
from ordermill.quality.suites import ORDERS_SUITE, load_suite, save_suite
from ordermill.quality.violations import compare_violations, find_violating_rows
from ordermill.sources.tables import RAW_COLUMNS, create_small_df
from tests.support import assert_rows, create_source_df, read_rows


@pytest.fixture
def table(spark):
    rows = [("a", 1), ("a", 5), ("a", 6), ("B", None), (None, 0), (None, 1)]
    return create_small_df(spark, rows, "`odd.name` string, n int")


def test_repeated_regex_group_handles_long_text_without_blocking_other_rules(spark):
    reviews_df = create_source_df(
        spark,
        "raw_reviews",
        {"review_text": "word word\n" * 20_000},
        {"review_text": "?"},
        {},
    )
    base_rule = {
        "suite_name": "s",
        "table_name": "raw_reviews",
        "column_name": "review_text",
    }
    rule_specs = [
        ("match_regex", r"^(.|\n)*$"),
        ("match_regex", r"^(\w+\s){1,}$"),
        ("not_null", None),
    ]
    rules = (
        {**base_rule, "rule_id": n, "check_type": check_type, "regex": regex}
        for n, (check_type, regex) in enumerate(rule_specs)
    )
    results_df = run_rules(
        create_source_df(spark, "check_rules", *rules), {"raw_reviews": reviews_df}
    )
    expected = [(0, "passed", 0), (1, "failed", 1), (2, "failed", 1)]
    assert_rows(results_df.select("rule_id", "status", "unexpected_count"), expected)


def test_large_rule_set_runs_in_chunks(spark, table):
    generated_df = spark.range(10_001).selectExpr(
        "id AS rule_id",
        "'facts' AS table_name",
        "'row_count' AS check_type",
        "double(id % 10) AS min_value",
    )
    rules_df = create_source_df(spark, "check_rules").unionByName(
        generated_df, allowMissingColumns=True
    )
    results_df = run_rules(rules_df, {"facts": table}, checks_per_chunk=4).select(
        "rule_id", "status"
    )
    assert_rows(
        results_df,
        [
            (rule_id, "passed" if rule_id % 10 <= 6 else "failed")
            for rule_id in range(10_001)
        ],
    )


def test_compares_violations_between_table_versions(spark):
    before_df, after_df = (
        create_small_df(spark, rows, "id string, n int")
        for rows in (
            [
                ("kept", None),
                ("kept", None),
                ("mended", None),
                ("gone", None),
                ("spoilt", 1),
                (None, None),
            ],
            [
                ("kept", None),
                ("mended", 1),
                ("spoilt", None),
                ("added", None),
                ("sound", 1),
                (None, None),
            ],
        )
    )
    assert_rows(
        compare_violations(
            before_df, after_df, [checks.not_null("n"), checks.unique("id")], "id"
        ).drop("check_type"),
        [
            ("n", "kept", 2, 1, "persisting"),
            ("id", "kept", 2, 0, "fixed"),
            ("n", "mended", 1, 0, "fixed"),
            ("n", "gone", 1, 0, "removed"),
            ("n", "spoilt", 0, 1, "regressed"),
            ("n", "added", 0, 1, "new"),
            ("n", None, 1, 1, "persisting"),
        ],
    )


def test_violating_rows_include_all_columns_and_failed_checks(table):
    violations_df = find_violating_rows(
        table, [checks.unique("n"), checks.not_null("odd.name"), checks.row_count(9)]
    )
    expected = [
        ("a", 1, ["unique:n"]),
        (None, 0, ["not_null:odd.name"]),
        (None, 1, ["unique:n", "not_null:odd.name"]),
    ]
    assert_rows(violations_df, expected)
    assert find_violating_rows(table, [checks.row_count(9)]).isEmpty()


def test_save_suite_overwrites_existing_suite(warehouse):
    save_suite(warehouse, ORDERS_SUITE)
    assert load_suite(warehouse, "orders_suite") == ORDERS_SUITE
    save_suite(
        warehouse,
        Suite("orders_suite", "orders", (checks.row_count(1), checks.row_count(1))),
    )
    assert load_suite(warehouse, "orders_suite").checks == (checks.row_count(1),)


def compute_expected_rule_result(rule, tables):
    """Evaluate a rule in plain Python and return (status, element count, unexpected count, observed value)."""
    check_type = rule["check_type"]
    column = rule["column_name"]
    error_result = ("error", None, None, None)
    if rule["table_name"] not in tables:
        return error_result
    rows = tables[rule["table_name"]]
    types = RAW_COLUMNS[rule["table_name"].removeprefix("raw_")]

    def is_within_bounds(value):
        low, high = rule["min_value"], rule["max_value"]
        return (
            value is not None
            and (low is None or float(value) >= low)
            and (high is None or float(value) <= high)
        )

    def build_metric_result(value):
        return (
            "passed" if is_within_bounds(value) else "failed",
            len(rows),
            None,
            value,
        )

    def build_count_result(unexpected_count):
        return (
            "failed" if unexpected_count else "passed",
            len(rows),
            unexpected_count,
            None,
        )

    if check_type == "row_count":
        return build_metric_result(len(rows))
    if column not in types:
        return error_result
    values = [row[column] for row in rows if row[column] is not None]
    if check_type == "unique_proportion":
        return build_metric_result(len(set(values)) / len(values) if values else None)
    if check_type == "not_null":
        return build_count_result(len(rows) - len(values))
    if check_type == "unique":
        return build_count_result(
            sum(count for count in Counter(values).values() if count > 1)
        )
    if check_type == "in_set" and rule["value_set"] is not None:
        return build_count_result(
            sum(str(value) not in rule["value_set"] for value in values)
        )
    if check_type == "between" and types[column] != "string":
        return build_count_result(sum(not is_within_bounds(value) for value in values))
    if (
        check_type == "match_regex"
        and types[column] == "string"
        and rule["regex"] not in (None, "(")
    ):
        return build_count_result(
            sum(not re.search(rule["regex"], value) for value in values)
        )
    return error_result


def test_stored_rule_results_match_reference(spark, any_dir):
    tables = {f"raw_{name}": read_rows(any_dir, f"raw_{name}") for name in RAW_COLUMNS}
    rules = read_rows(any_dir, "check_rules")
    expected = [
        (
            rule["rule_id"],
            rule["suite_name"],
            *compute_expected_rule_result(rule, tables),
        )
        for rule in rules
    ]
    failed_suites = {suite for _, suite, status, *_ in expected if status != "passed"}
    assert_rows(
        queries.run_check_rules(spark, any_dir),
        [(*row, row[1] not in failed_suites) for row in expected],
    )


def test_suggested_rules_exclude_outliers_and_detect_regressions(spark):
    valid_rows = [
        {
            "order_id": f"{n:016x}",
            "payment_method": ("card", "wallet")[n % 2],
            "installments": n % 6 + 1,
        }
        for n in range(1000)
    ]
    outliers = [{"order_id": "oops", "payment_method": "barter", "installments": 0}]
    rules_df = suggest_rules(
        {
            "raw_payments": create_source_df(
                spark, "raw_payments", *valid_rows, *outliers
            )
        }
    )
    suggestions = {
        (rule.check_type, rule.column_name): rule for rule in rules_df.collect()
    }
    assert suggestions["in_set", "payment_method"].value_set == ["card", "wallet"]
    assert (
        suggestions["between", "installments"].min_value,
        suggestions["between", "installments"].max_value,
    ) == (1, 6)
    assert suggestions["unique", "order_id"].severity == "critical"
    assert suggestions["match_regex", "order_id"].severity == "warning"
    assert ("not_null", "payment_value") not in suggestions

    def get_failed_check_types(df):
        results_df = run_rules(
            rules_df.select(create_source_df(spark, "check_rules").columns),
            {"raw_payments": df},
        )
        return {
            rule.check_type for rule in results_df.collect() if rule.status != "passed"
        }

    assert (
        get_failed_check_types(create_source_df(spark, "raw_payments", *valid_rows))
        == set()
    )
    assert get_failed_check_types(
        create_source_df(
            spark, "raw_payments", *valid_rows[:100], *valid_rows[:100], {}
        )
    ) == {"row_count", "unique", "not_null"}


def test_suggested_ranges_include_sparse_tails_and_use_rounded_bounds(spark):
    sequence_numbers = [1] * 1500 + [2] * 400 + [3] * 60 + [4] * 8 + [5] * 1 + [0, 40]
    payments = [
        {"payment_seq": seq, "payment_value": Decimal(20 + n % 700)}
        for n, seq in enumerate(sequence_numbers)
    ]
    rules_df = suggest_rules(
        {"raw_payments": create_source_df(spark, "raw_payments", *payments)}
    ).filter("check_type = 'between'")
    expected = [("payment_seq", 1, 5), ("payment_value", 10, 1000)]
    assert_rows(rules_df.select("column_name", "min_value", "max_value"), expected)


def test_suggested_value_sets_are_complete_and_flag_small_samples(spark):
    tables = {
        "many": spark.range(5200).selectExpr("concat('kind_', id % 52) AS category"),
        "few": spark.range(12).selectExpr("if(id < 6, 'yes', 'no') AS answer"),
    }
    in_set_rules = {
        rule.table_name: rule
        for rule in suggest_rules(tables).filter("check_type = 'in_set'").collect()
    }
    assert (
        len(in_set_rules["many"].value_set),
        in_set_rules["many"].unexpected_count,
    ) == (52, 0)
    assert in_set_rules["few"].value_set == ["no", "yes"]
    assert ["thin evidence" in in_set_rules[name].reason for name in tables] == [
        False,
        True,
    ]


def test_suggested_rules_run_without_errors(spark, any_dir):
    suggestions = queries.suggest_check_suites(spark, any_dir).collect()
    unchecked_tables = ("raw_products", "raw_sellers", "raw_payments", "raw_reviews")
    non_empty_tables = {name for name in unchecked_tables if read_rows(any_dir, name)}
    assert {rule.table_name for rule in suggestions} == non_empty_tables
    assert all(rule.status != "error" for rule in suggestions)
    assert all(
        (rule.unexpected_count or 0) <= 0.05 * rule.element_count
        for rule in suggestions
    )
