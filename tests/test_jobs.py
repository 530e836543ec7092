"""Tests for batch job outputs, including after reruns and interrupted runs."""

from datetime import datetime

import pytest

from ordermill.plans import nightly, queries
from ordermill.plans.validate import validate_months
from ordermill.quality.checks import row_count
from ordermill.quality.suites import CUSTOMERS_SUITE, load_suite
from tests.support import assert_rows, create_source_df, item, order, write_data_folder


@pytest.fixture
def small_dir(spark, tmp_path):
    orders = [
        order("a"),
        order("b", purchased="2024-02-01 00:00:00"),
        order("b", status="lost"),
    ]
    return write_data_folder(
        tmp_path / "data",
        raw_orders=orders,
        raw_order_items=[item("a"), item("b", "-2.00")],
    )


def test_validation_persists_suites_and_results_and_logs_failures(
    spark, small_dir, warehouse, caplog
):
    queries.validate_raw_tables(spark, small_dir, warehouse.location)
    assert load_suite(warehouse, "customers_suite") == CUSTOMERS_SUITE
    assert warehouse.read("validation_results").count() == 15
    assert "FAILED: customers,order_items,orders" in caplog.text


def test_invalid_rows_are_written_with_all_columns(spark, small_dir, warehouse):
    queries.unexpected_rows(spark, small_dir, warehouse.location)
    invalid_df = warehouse.read("unexpected_orders")
    assert invalid_df.columns == [
        *create_source_df(spark, "raw_orders").columns,
        "broken_checks",
    ]
    expected = [
        ("delivered", ["unique:order_id"]),
        ("lost", ["unique:order_id", "in_set:order_status"]),
    ]
    assert_rows(invalid_df.select("order_status", "broken_checks"), expected)


def test_revalidation_overwrites_only_affected_months(spark, warehouse):
    january_order = order("a")
    february_order = order("b", purchased="2024-02-01 00:00:00")

    def validate_and_get_counts(*orders, months=None):
        history_df = validate_months(
            warehouse, create_source_df(spark, "raw_orders", *orders), months
        )
        return history_df.filter("check_type = 'unique'").select(
            "month", "element_count"
        )

    validate_and_get_counts(january_order, february_order, order("c", purchased="junk"))
    assert_rows(
        validate_and_get_counts(january_order, january_order),
        [(datetime(2024, 1, 1), 2), (datetime(2024, 2, 1), 1), (None, 1)],
    )
    assert_rows(
        validate_and_get_counts(january_order, months=["2024-02"]),
        [(datetime(2024, 1, 1), 2), (None, 1)],
    )
    undated_order = order("d", purchased=None)
    assert_rows(
        validate_and_get_counts(
            january_order, undated_order, undated_order, months=["none"]
        ),
        [(datetime(2024, 1, 1), 2), (None, 2)],
    )


def test_nightly_run_without_exports_is_not_marked_complete(warehouse, tmp_path):
    for _ in range(2):
        with pytest.raises(RuntimeError, match="incomplete"):
            nightly.run_nightly(warehouse, str(tmp_path), "2024-03-01")
