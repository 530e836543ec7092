"""Default check suites for raw tables and models, and helpers to save and load suites by name."""

from dataclasses import asdict
from urllib.parse import quote

from ordermill.models.domain import ORDER_STATUSES
from ordermill.quality.checks import (
    Check,
    Suite,
    between,
    in_set,
    not_null,
    row_count,
    unique,
    unique_proportion,
)
from ordermill.sources import files
from ordermill.sources.warehouse import Warehouse

# Business expectations for each full load of the raw tables.
ORDERS_SUITE = Suite(
    "orders_suite",
    "orders",
    (
        not_null("order_id"),
        not_null("customer_id"),
        not_null("order_purchase_timestamp"),
        unique("order_id"),
        in_set("order_status", ORDER_STATUSES),
        row_count(90_000, 120_000),
    ),
)
ORDER_ITEMS_SUITE = Suite(
    "order_items_suite",
    "order_items",
    (
        not_null("order_id"),
        not_null("product_id"),
        not_null("seller_id"),
        between("price", 0, 10_000),
        between("freight_value", 0, 5_000),
    ),
)
CUSTOMERS_SUITE = Suite(
    "customers_suite",
    "customers",
    (
        not_null("customer_id"),
        not_null("customer_state"),
        between("customer_zip_code_prefix", 0, 99_999),
        unique_proportion("customer_unique_id", 0.95),
    ),
)
DEFAULT_SUITES = (ORDERS_SUITE, ORDER_ITEMS_SUITE, CUSTOMERS_SUITE)
CHECKED_TABLES = tuple(suite.table for suite in DEFAULT_SUITES)

# Row-level checks for the order change feed, keyed by the name of their daily violation count.
FEED_CHECKS = {
    "null_order_ids": not_null("order_id"),
    "null_customer_ids": not_null("customer_id"),
    "null_timestamps": not_null("order_purchase_timestamp"),
    "invalid_statuses": in_set("order_status", ORDER_STATUSES),
}

# Key constraint tests for the staging views and the order mart.
MART_TESTS = Suite(
    "mart_order_metrics_keys",
    "mart_order_metrics",
    (not_null("order_id"), unique("order_id")),
)
MODEL_TESTS = (
    Suite(
        "stg_orders_keys",
        "stg_orders",
        (not_null("order_id"), unique("order_id"), not_null("customer_id")),
    ),
    Suite(
        "stg_order_items_keys",
        "stg_order_items",
        (not_null("order_id"), not_null("product_id")),
    ),
    Suite(
        "stg_customers_keys",
        "stg_customers",
        (not_null("customer_id"), unique("customer_id")),
    ),
    MART_TESTS,
)


def save_suite(warehouse: Warehouse, suite: Suite) -> None:
    """Save a suite as JSON, overwriting any existing suite with the same name."""
    files.write_json(warehouse.spark, _suite_path(warehouse, suite.name), asdict(suite))


def load_suite(warehouse: Warehouse, name: str) -> Suite:
    """Load a saved suite by name."""
    document = files.read_json(warehouse.spark, _suite_path(warehouse, name))
    return Suite(
        document["name"],
        document["table"],
        tuple(Check(**check) for check in document["checks"]),
    )


def _suite_path(warehouse: Warehouse, name: str) -> str:
    return warehouse.path(f"suites/{quote(name, safe='')}.json")
