"""Tests for reports, using small inputs with hand-computed results."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from ordermill.models.orders import order_metrics
from ordermill.quality.monitors import fit_and_check_price_bounds, detect_price_outliers
from ordermill.reports.categories import frequent_category_sets, sales_cube
from ordermill.reports.customers import (
    cohort_revenue,
    customer_growth,
    segment_migration,
)
from ordermill.reports.delivery import shipping_compliance
from ordermill.sources.scratch import materialize
from tests.support import assert_rows, create_source_df, item, order, update

JANUARY, FEBRUARY, APRIL = (datetime(2024, month, 1) for month in (1, 2, 4))


@pytest.fixture(scope="module")
def metrics(spark):
    """Return order metrics: Ann spends 100 in Jan, 450 in Feb and 1 in Apr; Bob 20 and 30 in Feb; a guest 60 in Jan."""
    orders = [
        order(
            "a1",
            "ann",
            purchased="2024-01-10 23:00:00",
            delivered="2024-01-11 01:00:00",
        ),
        order(
            "a2",
            "ann",
            purchased="2024-02-10 10:00:00",
            delivered="2024-02-14 09:00:00",
        ),
        order("a3", "ann", "shipped", purchased="2024-04-10 10:00:00"),
        order("b1", "bob", purchased="2024-02-01 00:00:00"),
        order("b2", "bob", None, purchased="2024-02-29 23:59:59"),
        order("g1", None, "shipped", purchased="2024-01-31 10:00:00"),
        order("without items", "cy"),
    ]
    prices = {
        "a1": "100.00",
        "a2": "450.00",
        "a3": "1.00",
        "b1": "20.00",
        "b2": "30.00",
        "g1": "60.00",
    }
    items_df = create_source_df(
        spark, "raw_order_items", *map(item, prices, prices.values())
    )
    return materialize(
        order_metrics(create_source_df(spark, "raw_orders", *orders), items_df)
    )


def create_products_df(spark, **categories):
    product_rows = (
        {"product_id": product_id, "product_category_name": category}
        for product_id, category in categories.items()
    )
    return create_source_df(spark, "raw_products", *product_rows)


def with_shipping_deadline(row, deadline):
    return {**row, "shipping_limit_date": deadline}


def test_month_over_month_growth_is_null_without_previous_month(metrics):
    expected = [
        (JANUARY, 160, None, 1, 0, 1),
        (FEBRUARY, 500, 212.5, 1, 1, 2),
        (APRIL, 1, None, 0, 1, 2),
    ]
    assert_rows(customer_growth(metrics), expected)


def test_cohort_age_uses_calendar_months(metrics):
    ann_rows = [
        (JANUARY, months, 1, 1, revenue, 1.0)
        for months, revenue in [(0, 100), (1, 450), (3, 1)]
    ]
    assert_rows(cohort_revenue(metrics), [*ann_rows, (FEBRUARY, 0, 1, 2, 50, 1.0)])


def test_segment_migration_uses_cumulative_customer_value(metrics):
    ann_transitions = [
        (JANUARY, "new", "low_value"),
        (FEBRUARY, "low_value", "high_value"),
        (APRIL, "high_value", "high_value"),
    ]
    assert_rows(
        segment_migration(metrics),
        [
            (*transition, 1)
            for transition in [*ann_transitions, (FEBRUARY, "new", "low_value")]
        ],
    )


def test_sales_cube_counts_distinct_orders_and_distinguishes_nulls_from_subtotals(
    spark,
):
    items = [
        item("a", "1.00"),
        item("a", "2.00", product="unlisted"),
        item("a", "-4.00"),
    ]
    cube_df = sales_cube(
        create_source_df(spark, "raw_orders", order("a"), order("a")),
        create_source_df(spark, "raw_order_items", *items),
        create_source_df(
            spark, "raw_customers", {"customer_id": "c1", "customer_state": "QA"}
        ),
        create_products_df(spark, p1="toys"),
    )
    month_state_groups = [
        (0, JANUARY, "QA"),
        (2, JANUARY, None),
        (4, None, "QA"),
        (6, None, None),
    ]
    category_cells = [(0, "toys", 1, 1, 1), (0, None, 1, 1, 2), (1, None, 2, 1, 3)]
    assert_rows(
        cube_df,
        [
            (grouping_id + category_bit, *keys, *cell)
            for grouping_id, *keys in month_state_groups
            for category_bit, *cell in category_cells
        ],
    )


def test_frequent_category_sets_report_support_and_lift(spark):
    baskets = ["xyz", "xyzz", "xy", "x", "w", "?"]
    items = (
        item(str(i), product=product_id)
        for i, basket in enumerate(baskets)
        for product_id in basket
    )
    products_df = create_products_df(spark, w="w", x="x", y="y", z="z")
    itemsets_df = frequent_category_sets(
        create_source_df(spark, "raw_order_items", *items), products_df, min_baskets=2
    )
    assert_rows(
        itemsets_df,
        [
            ("x|y", 2, 3, 5 / 4),
            ("x|z", 2, 2, 5 / 4),
            ("y|z", 2, 2, 5 / 3),
            ("x|y|z", 3, 2, 25 / 12),
        ],
    )


def test_price_outliers_differ_from_median_by_more_than_factor_of_five(spark):
    prices = ["1.99", "2.00", "9.00", "11.00", "50.00", "50.01"]
    low_volume_items = [
        item("b", price, product="p2") for price in ("1.00", "1.00", "1.00", "99.00")
    ]
    outliers_df = detect_price_outliers(
        create_source_df(
            spark,
            "raw_order_items",
            *(item("a", price) for price in prices),
            *low_volume_items,
        )
    )
    assert_rows(
        outliers_df.select("price", "median_price"),
        [(Decimal("1.99"), 10), (Decimal("50.01"), 10)],
    )


def test_fits_price_bounds_for_constant_and_varying_prices(spark):
    # The logarithms of 5, 10 and 20 have mean ln 10 and standard deviation ln 2.
    train_items = [
        *[item("a", "49999.99")] * 30,
        *(item("a", price, product="p2") for price in ("5", "10", "20")),
    ]
    holdout_items = [
        item("b", "49999.99"),
        item("b", "50000.00"),
        item("b", "1.25", product="p2"),
    ]
    items = [
        *(with_shipping_deadline(row, "2024-06-30 23:59:59") for row in train_items),
        *(with_shipping_deadline(row, "2024-07-01 00:00:00") for row in holdout_items),
    ]
    products_df = create_products_df(spark, p1="cars", p2="toys")
    bounds_df = fit_and_check_price_bounds(
        create_source_df(spark, "raw_order_items", *items),
        products_df,
        date(2024, 7, 1),
        min_rows=3,
    )
    assert_rows(
        bounds_df,
        [("cars", 30, 49999.99, 49999.99, 2, 1), ("toys", 3, 1.25, 80.0, 1, 0)],
    )


def test_shipping_compliance_uses_earliest_deadline_and_first_shipment(spark):
    deadlines = [
        ("a", "01 09"),
        ("a", "09 00"),
        ("b", "01 12"),
        ("c", "09 00"),
        ("unshipped", "01 00"),
    ]
    items = (
        with_shipping_deadline(item(order_id), f"2024-03-{day_hour}:00:00")
        for order_id, day_hour in deadlines
    )
    updates = [
        update(i, order_id, "2024-03-01 12:00:00", "shipped")
        for i, order_id in enumerate("abc")
    ]
    updates_df = create_source_df(
        spark, "order_updates", *updates, update(3, "a", "2024-03-08", "shipped")
    )
    compliance_df = shipping_compliance(
        create_source_df(spark, "raw_order_items", *items), updates_df
    )
    assert_rows(compliance_df, [("s1", 3, 1, Decimal("33.3"), 3)])
