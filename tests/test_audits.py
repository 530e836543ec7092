"""Tests for audits, monitors and repairs, using datasets small enough to verify manually."""

from datetime import date, datetime, timedelta

from ordermill.quality.checks import not_null
from ordermill.quality.impact import compute_revenue_at_risk
from ordermill.quality.master_data import repair_customers
from ordermill.quality.monitors import detect_violation_spikes
from ordermill.quality.reconciliation import build_revenue_bridge, diff_tables
from ordermill.quality.suites import ORDERS_SUITE
from ordermill.sources.tables import raw_schema, read_raw, create_small_df
from tests.support import assert_rows, create_source_df, item, order


def test_diff_counts_duplicates_and_is_null_safe(spark):
    schema = "id string, colour string, size int"
    unchanged = [("same", None, 1), ("twice", "red", 1), ("twice", "blue", 1)]
    before = [
        *unchanged,
        ("gone", "red", 1),
        ("filled", None, 1),
        ("copied", "red", 1),
        (None, "red", 1),
    ]
    after = [
        *unchanged,
        ("new", "red", 1),
        ("filled", "", 1),
        *[("copied", "red", 1)] * 2,
        (None, "blue", 2),
    ]
    assert_rows(
        diff_tables(
            create_small_df(spark, before, schema),
            create_small_df(spark, after, schema),
            "id",
        ),
        [
            ("gone", "removed", 1, 0, None),
            ("new", "added", 0, 1, None),
            ("filled", "changed", 1, 1, "colour"),
            ("copied", "changed", 1, 2, ""),
            (None, "changed", 1, 1, "colour,size"),
        ],
    )


def test_detects_spike_and_ignores_baseline_violations(spark):
    nulls_per_day = [9, 4, 5, 6, 5, 30]
    rows = [
        (datetime(2024, 3, 1) + timedelta(days=day), None if i < null_count else "c")
        for day, null_count in enumerate(nulls_per_day)
        for i in range(100)
    ]
    daily_df = detect_violation_spikes(
        create_small_df(spark, rows, "at timestamp_ntz, customer string"),
        [not_null("customer")],
        "at",
    )
    assert_rows(
        daily_df.select("day", "is_spike"),
        [(date(2024, 3, day), day == 6) for day in range(1, 7)],
    )


def test_revenue_at_risk_counts_each_order_once_per_check(spark):
    orders_df = create_source_df(
        spark,
        "raw_orders",
        order("a"),
        order("a", status="lost"),
        order("b"),
        order(None),
    )
    items_df = create_source_df(
        spark,
        "raw_order_items",
        item("a", "10.00"),
        item("b", "25.00"),
        item(None, "5.00"),
    )
    impact_df = compute_revenue_at_risk(
        {"orders": orders_df}, [ORDERS_SUITE], items_df
    ).filter("unexpected_count > 0")
    assert_rows(
        impact_df.drop("table_name"),
        [
            ("not_null", "order_id", 1, 0, 0, 0),
            ("unique", "order_id", 2, 1, 10, 25),
            ("in_set", "order_status", 1, 1, 10, 25),
        ],
    )


def test_customer_repair_requires_majority_value(spark):
    customers = [
        ("a", None, 1, "aaa", "QA"),
        ("a", "p", 1, "rio", "QA"),
        ("b", "q", 1, "RIO ", "QB"),
        ("c", "r", 2, "rio", "QC"),
        ("d", "s", 2, None, "QD"),
        (None, "t", 3, "rio", "QE"),
    ]
    assert_rows(
        repair_customers(create_small_df(spark, customers, raw_schema("customers"))),
        [
            ("a", "p", 1, "rio", "QA", 2, ""),
            ("b", "q", 1, "rio", "QA", 1, "customer_city,customer_state"),
            ("c", "r", 2, "rio", "QC", 1, ""),
            ("d", "s", 2, None, "QD", 1, ""),
        ],
    )


def test_repair_imputes_state_from_unambiguous_zip_and_ignores_invalid_zip(spark):
    zip_states = [(1, "QA"), (1, None), (-1, "QB"), (-1, "QB"), (-1, "QC")]
    customers = [
        (str(n), "p", prefix, "rio", state)
        for n, (prefix, state) in enumerate(zip_states)
    ]
    repaired_df = repair_customers(
        create_small_df(spark, customers, raw_schema("customers"))
    ).filter("repairs != ''")
    assert_rows(repaired_df.select("customer_id", "customer_state"), [("1", "QA")])


def test_revenue_bridge_reconciles_exactly(spark, awkward_dir):
    amounts = dict(
        build_revenue_bridge(
            *read_raw(spark, awkward_dir, "orders", "order_items", "products")
        ).collect()
    )
    assert all(amounts.values())
    assert (
        amounts["raw_items"] + amounts["no_order"] + amounts["repeated_orders"]
        == amounts["order_metrics"]
    )
    assert amounts["order_metrics"] + amounts["negative_prices"] == amounts["mart"]
    assert (
        amounts["raw_items"] + amounts["no_category"] + amounts["repeated_products"]
        == amounts["categories"]
    )
