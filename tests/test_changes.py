"""Tests for change log merges: late and replayed updates, orders changing month, and mid-batch failures."""

from datetime import datetime

import pytest

from ordermill.plans.changes import (
    CurrentOrders,
    CurrentRevenue,
    split_batches_by_arrival,
)
from tests.support import (
    assert_rows,
    crash_before_commit,
    create_source_df,
    item,
    order,
    update,
)

MARCH = "2024-03-05 10:00:00"
APRIL = "2024-04-05 10:00:00"


def test_batches_contain_each_row_once_in_arrival_order(spark):
    updates = [
        update(n, "a", "2023-09-03", received=f"2023-09-03 00:{59 - n}:00")
        for n in range(30)
    ]
    batches = split_batches_by_arrival(
        create_source_df(spark, "order_updates", *updates), 3
    )
    ids_per_batch = [[row.update_id for row in batch.collect()] for batch in batches]
    assert ids_per_batch == [list(range(20, 30)), list(range(10, 20)), list(range(10))]


def test_stale_updates_do_not_overwrite_newer_or_restore_deleted_orders(
    spark, warehouse
):
    orders = CurrentOrders(warehouse)
    orders.start_from(
        create_source_df(
            spark,
            "raw_orders",
            order("a"),
            order("a"),
            order("b"),
            order(None),
            order(None),
        )
    )
    newer = [
        update(5, "a", "2024-02-02", None, purchased=MARCH),
        update(6, "b", "2024-02-02", deleted=True),
    ]
    older = [
        update(9, "a", "2024-02-01"),
        update(4, "b", "2024-02-02"),
        update(7, None, "2024-02-03"),
    ]
    for batch in (newer, older, newer):
        orders.apply(create_source_df(spark, "order_updates", *batch))
        current_df = orders.read().select("order_id", "order_status", "last_update_id")
        assert_rows(
            current_df,
            [("a", None, 5), (None, "delivered", None), (None, "delivered", None)],
        )


def test_crash_before_commit_leaves_orders_unchanged(spark, warehouse):
    orders = CurrentOrders(warehouse)
    orders.start_from(create_source_df(spark, "raw_orders", order("a")))
    before = orders.read().collect()
    with crash_before_commit("current_orders"):
        orders.apply(
            create_source_df(
                spark, "order_updates", update(1, "a", "2024-02-02", purchased=MARCH)
            )
        )
    assert_rows(orders.read(), before)


@pytest.mark.parametrize(
    "stopped_at",
    ["current_monthly_revenue", "current_order_metrics", "applied_changes"],
)
def test_retry_after_crash_drops_empty_month_and_preserves_other_partitions(
    spark, warehouse, stopped_at
):
    revenue = CurrentRevenue(
        warehouse,
        create_source_df(
            spark, "raw_order_items", item("a", "1.00"), item("b", "2.00")
        ),
    )
    revenue.start_from(
        create_source_df(spark, "raw_orders", order("a"), order("b", purchased=APRIL))
    )
    april_files = {path for path in revenue.read().inputFiles() if "2024-04" in path}
    updates_df = create_source_df(
        spark, "order_updates", update(1, "a", "2024-05-01", purchased=MARCH)
    )
    with crash_before_commit(stopped_at):
        revenue.apply(updates_df)
    revenue.apply(updates_df)
    assert_rows(
        revenue.read(),
        [(datetime(2024, 3, 1), 1, 1, 1), (datetime(2024, 4, 1), 2, 1, 1)],
    )
    assert april_files and april_files < set(revenue.read().inputFiles())
