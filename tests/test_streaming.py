"""Test streaming job output after each micro-batch, across restarts and crashes between a write and its commit."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import partial
from unittest.mock import patch
from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from ordermill.cli import STREAMS
from ordermill.operators import lookup
from ordermill.plans.changes import ORDER_COLUMNS, CurrentOrders
from ordermill.sources.atomic import AtomicTable
from ordermill.streaming import feed_health, file_ingest, fulfilment, sales
from ordermill.streaming.histories import MAX_ROWS_IN_STATE
from ordermill.streaming.runtime import read_parquet_stream
from tests.by_hand import load_ledger
from tests.support import (
    SCHEMAS,
    create_arrow_table,
    assert_rows,
    crash_before_commit,
    make_csv_file_row,
    create_source_df,
    item,
    order,
    read_rows,
    count_input_rows,
    update,
)


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Write rows to each feed's input directory, then run the job until all available data is processed."""

    def run(job, **feeds):
        for name, rows in feeds.items():
            (tmp_path / name).mkdir(exist_ok=True)
            if rows:
                pq.write_table(
                    create_arrow_table(name, rows),
                    tmp_path / name / f"{uuid4().hex}.parquet",
                )
        job(
            warehouse,
            *(
                read_parquet_stream(spark, str(tmp_path / name), SCHEMAS[name])
                for name in feeds
            ),
        ).awaitTermination()

    return run


def test_orders_and_items_join_in_any_arrival_order(deliver, warehouse):
    def read_metrics():
        return warehouse.read("live_order_metrics").select(
            "order_id", "total_value", "items_count", "delivery_days"
        )

    job = sales.maintain_order_metrics
    deliver(job, raw_orders=[order("a")], raw_order_items=[item("b", "2.00")])
    assert_rows(read_metrics(), [])
    with crash_before_commit("live_order_metrics"):
        deliver(job, raw_orders=[order("b")], raw_order_items=[item("a", "1.00")])
    deliver(job, raw_orders=[], raw_order_items=[])
    assert_rows(read_metrics(), [("a", 1, 1, None), ("b", 2, 1, None)])
    deliver(
        job,
        raw_orders=[order("a", delivered="2024-01-13 00:00:00")],
        raw_order_items=[item("a", "4.00")],
    )
    assert_rows(read_metrics(), [("a", 10, 4, 3), ("b", 2, 1, None)])


def test_category_revenue_ignores_redeliveries_and_replays(spark, deliver, warehouse):
    products_df = create_source_df(
        spark, "raw_products", {"product_id": "p1", "product_category_name": "toys"}
    )
    job = partial(sales.maintain_category_revenue, products=products_df)
    original_overwrite = AtomicTable.overwrite

    def overwrite_and_crash(*args):
        original_overwrite(*args)
        raise OSError("power cut")

    deliver(
        job, raw_order_items=[item("a", "1.00"), item("a", "1.00"), item("a", "-5.00")]
    )
    with patch.object(AtomicTable, "overwrite", overwrite_and_crash), pytest.raises(
        Exception, match="power cut"
    ):
        deliver(
            job,
            raw_order_items=[
                item("a", "1.00"),
                item("b", "1.01"),
                item("c", "3.00", product=None),
            ],
        )
    deliver(job, raw_order_items=[item("b", "1.01"), item("c", "3.00", product=None)])
    assert_rows(
        warehouse.read("category_revenue"),
        [("toys", 2, Decimal("2.01"), Decimal("1.01")), (None, 1, 3, 3)],
    )


def test_each_invalid_update_is_counted_and_quarantined_once(deliver, warehouse):
    invalid_update = update(1, None, "2024-03-01", "lost")
    deliver(
        feed_health.monitor_quality,
        order_updates=[invalid_update, update(2, "a", "2024-06-01")],
    )
    with crash_before_commit("feed_quality"):
        deliver(
            feed_health.monitor_quality,
            order_updates=[invalid_update, update(3, "a", "2024-03-01", customer=None)],
        )
    deliver(feed_health.monitor_quality, order_updates=[])
    expected = [
        (date(2024, 3, 1), 2, 1, 1, 0, 1, False),
        (date(2024, 6, 1), 1, 0, 0, 0, 0, True),
    ]
    assert_rows(warehouse.read("feed_quality"), expected)
    assert_rows(warehouse.read("feed_quarantine").select("update_id"), [(1,), (3,)])


def test_every_delivery_is_counted_in_four_sliding_windows(deliver, warehouse):
    late_update = update(1, "a", "2023-09-02 22:59:59", received="2023-09-03 00:00:00")
    deliver(feed_health.monitor_freshness, order_updates=[late_update])
    deliver(
        feed_health.monitor_freshness,
        order_updates=[late_update, update(2, "a", "2023-09-03 05:59:59")],
    )
    window_starts = [
        *(datetime(2023, 9, 2, hour) for hour in (6, 12, 18)),
        datetime(2023, 9, 3),
    ]
    assert_rows(
        warehouse.read("feed_freshness"),
        [(start, 3, 2, 1, 3601) for start in window_starts],
    )


def test_status_board_drops_statuses_with_no_orders(deliver, warehouse):
    job = fulfilment.maintain_status_board
    deliver(
        job,
        order_updates=[
            update(1, "a", "2024-03-01", "created"),
            update(2, "b", "2024-03-02", "created"),
        ],
    )
    assert_rows(
        warehouse.read("status_board"), [("created", 2, datetime(2024, 3, 1), 100)]
    )
    deliver(
        job,
        order_updates=[
            update(4, "a", "2024-03-04", "shipped"),
            update(5, "b", "2024-03-04", deleted=True),
        ],
    )
    deliver(job, order_updates=[update(3, "b", "2024-03-03", "approved")])
    assert_rows(
        warehouse.read("status_board"), [("shipped", 1, datetime(2024, 3, 4), 100)]
    )


@pytest.mark.parametrize("stopped_at", ["order_statuses", "status_board"])
def test_status_board_recomputes_oldest_change_after_crash(
    deliver, warehouse, stopped_at
):
    job = fulfilment.maintain_status_board
    deliver(
        job,
        order_updates=[
            update(1, "a", "2024-01-05", "created"),
            update(2, "b", "2024-02-05", "created"),
        ],
    )
    with crash_before_commit(stopped_at):
        deliver(job, order_updates=[update(3, "a", "2024-03-05", "shipped")])
    deliver(job, order_updates=[])
    expected = [
        ("created", 1, datetime(2024, 2, 5), 50),
        ("shipped", 1, datetime(2024, 3, 5), 50),
    ]
    assert_rows(warehouse.read("status_board"), expected)


def test_change_feed_is_merged_into_snapshot_across_restarts(spark, deliver, warehouse):
    job = partial(
        fulfilment.maintain_current_orders,
        orders=create_source_df(spark, "raw_orders", order("a"), order("b")),
    )
    deliver(job, order_updates=[update(5, "a", "2024-03-02", deleted=True)])
    with crash_before_commit("current_orders"):
        deliver(
            job,
            order_updates=[update(4, "a", "2024-03-01"), update(6, "c", "2024-03-03")],
        )
    deliver(job, order_updates=[])
    assert_rows(
        CurrentOrders(warehouse).read().select("order_id", "last_update_id"),
        [("b", None), ("c", 6)],
    )


def test_alert_is_raised_on_timeout_and_retracted_by_late_update(deliver, warehouse):
    def deliver_and_read_alerts(*updates):
        deliver(fulfilment.alert_slow_shipments, order_updates=updates)
        return warehouse.read("slow_shipments")

    shipped_at = datetime(2024, 3, 1)
    shipped_updates = [
        update(1, "a", "2024-03-01", "shipped"),
        update(2, "b", "2024-03-01", "shipped"),
    ]
    assert_rows(
        deliver_and_read_alerts(
            *shipped_updates, update(3, "c", "2024-03-15", "created")
        ),
        [],
    )
    assert_rows(
        deliver_and_read_alerts(update(4, None, "2024-03-15 00:00:01")),
        [("a", shipped_at, None), ("b", shipped_at, None)],
    )
    closing_updates = [
        update(5, "a", "2024-03-15"),
        update(6, "b", "2024-03-20"),
        update(7, "b", "2024-02-01"),
    ]
    assert_rows(
        deliver_and_read_alerts(*closing_updates),
        [("b", shipped_at, datetime(2024, 3, 20))],
    )
    assert_rows(deliver_and_read_alerts(update(8, "b", "2024-01-31", "shipped")), [])


def test_pending_shipment_is_dropped_when_closed_or_superseded_by_earlier_shipment(
    deliver, warehouse
):
    job = fulfilment.alert_slow_shipments
    deliver(
        job,
        order_updates=[
            update(n, order_id, "2024-03-05", "shipped")
            for n, order_id in enumerate("abc")
        ],
    )
    deliver(
        job,
        order_updates=[
            update(3, "a", "2024-03-06"),
            update(4, "b", "2024-03-04", "shipped"),
        ],
    )
    with crash_before_commit("slow_shipments"):
        deliver(job, order_updates=[update(5, "d", "2024-04-01", "created")])
    deliver(job, order_updates=[])
    expected = [("b", datetime(2024, 3, 4), None), ("c", datetime(2024, 3, 5), None)]
    assert_rows(warehouse.read("slow_shipments"), expected)


def test_metrics_are_exact_when_items_exceed_state_limit(deliver, warehouse):
    items = [item("hot", f"{n}.00") for n in range(3 * MAX_ROWS_IN_STATE)]
    deliver(
        sales.maintain_order_metrics,
        raw_orders=[order("hot")],
        raw_order_items=items[:100],
    )
    deliver(
        sales.maintain_order_metrics,
        raw_orders=[order("hot", "c2")],
        raw_order_items=items[100:],
    )
    metrics_df = warehouse.read("live_order_metrics").select(
        "customer_id", "total_value", "items_count"
    )
    assert_rows(
        metrics_df,
        [
            (customer_id, sum(range(len(items))), len(items))
            for customer_id in ("c1", "c2")
        ],
    )


def test_metrics_are_exact_when_duplicate_orders_exceed_state_limit(deliver, warehouse):
    customer_ids = [f"c{n}" for n in range(2 * MAX_ROWS_IN_STATE)]
    orders = [
        order("hot", customer_id) for customer_id in customer_ids for _ in range(2)
    ]
    deliver(
        sales.maintain_order_metrics,
        raw_orders=orders[:101],
        raw_order_items=[item("hot", "1.00")],
    )
    deliver(
        sales.maintain_order_metrics,
        raw_orders=orders[101:],
        raw_order_items=[item("hot", "2.00", position=None)],
    )
    metrics_df = warehouse.read("live_order_metrics").select(
        "customer_id", "total_value", "items_count"
    )
    assert_rows(metrics_df, [(customer_id, 6, 2) for customer_id in customer_ids])


def test_batch_is_reread_only_for_its_log_and_matched_orders(
    spark, as_if_large, deliver, warehouse
):
    orders = [order(str(n)) for n in range(100)]
    items = [item(str(n)) for n in range(90, 200)]
    rows_read = count_input_rows(
        spark,
        lambda: deliver(
            sales.maintain_order_metrics, raw_orders=orders, raw_order_items=items
        ),
    )
    matched_count = 10
    source_rows_read = 2 * len(orders) + len(items)
    assert warehouse.count("live_order_metrics") == matched_count
    assert rows_read <= source_rows_read + len(orders) + 2 * matched_count


def test_join_drops_null_keys_but_keeps_empty_keys_null_values_and_duplicates(
    deliver, warehouse
):
    blank_order = order("", customer=None, status=None, purchased="junk")
    orders = [
        order(None),
        blank_order,
        blank_order,
        order("a"),
        order("a"),
        order("alone"),
    ]
    items = [
        item(None),
        item("", None, position=None),
        item("a", "1.00"),
        item("a", "1.00"),
        item("stray"),
    ]
    deliver(
        sales.maintain_order_metrics, raw_orders=orders[::2], raw_order_items=items[::2]
    )
    deliver(
        sales.maintain_order_metrics,
        raw_orders=orders[1::2],
        raw_order_items=items[1::2],
    )
    deliver(
        sales.maintain_order_metrics, raw_orders=[], raw_order_items=[item("stray")]
    )
    metrics_df = warehouse.read("live_order_metrics").select(
        "order_id", "customer_id", "total_value", "items_count"
    )
    assert_rows(metrics_df, [("", None, None, 0), ("a", "c1", 4, 4)])


def test_skewed_order_is_reloaded_and_salted_when_its_items_arrive(
    as_if_large, deliver, warehouse
):
    orders = [order("hot", f"c{n}") for n in range(3 * MAX_ROWS_IN_STATE)]
    with patch.object(
        lookup, "_salted_join", wraps=lookup._salted_join
    ) as salted_join_spy:
        deliver(sales.maintain_order_metrics, raw_orders=orders, raw_order_items=[])
        assert not salted_join_spy.called
        deliver(
            sales.maintain_order_metrics,
            raw_orders=[],
            raw_order_items=[item("hot", "1.00")],
        )
        assert any(
            "value" in call.args[1].columns for call in salted_join_spy.call_args_list
        )
    metrics_df = warehouse.read("live_order_metrics").select(
        "customer_id", "total_value"
    )
    assert_rows(metrics_df, [(row["customer_id"], 1) for row in orders])


@pytest.mark.parametrize("name", ["order_metrics", "status_board", "slow_shipments"])
def test_state_has_one_entry_per_order_regardless_of_row_count(deliver, name):
    queries = []

    def job(*args):
        queries.append(STREAMS[name].job(*args))
        return queries[-1]

    indexed_keys = list(enumerate("abc" * 20))
    if name == "order_metrics":
        deliver(
            job,
            raw_orders=list(map(order, "abc")),
            raw_order_items=[item(key, f"{n}.00") for n, key in indexed_keys],
        )
    else:
        deliver(
            job,
            order_updates=[
                update(n, key, f"2024-03-01 00:00:{n:02d}", "shipped")
                for n, key in indexed_keys
            ],
        )
    assert (
        sum(
            state.numRowsUpdated
            for progress in queries[0].recentProgress
            for state in progress.stateOperators
        )
        == 3
    )


@pytest.mark.parametrize(
    "name", ["order_metrics", "upsert_orders", "status_board", "slow_shipments"]
)
def test_rows_read_for_single_order_batch_do_not_scale_with_history(
    spark, deliver, warehouse, name
):
    snapshot_df = spark.range(20_000).selectExpr(
        *(f"md5(concat(id, '{name}')) AS {name}" for name in ORDER_COLUMNS)
    )
    job = (
        partial(STREAMS[name].job, orders=snapshot_df)
        if STREAMS[name].tables
        else STREAMS[name].job
    )

    def deliver_orders(order_numbers, status, day):
        if name == "order_metrics":
            order_ids = list(map(str, order_numbers))
            deliver(
                job,
                raw_orders=list(map(order, order_ids)),
                raw_order_items=list(map(item, order_ids)),
            )
        else:
            event_times = {
                n: datetime(2024, 3, day) + timedelta(seconds=n) for n in order_numbers
            }
            deliver(
                job,
                order_updates=[
                    update(day * 10_000 + n, str(n), str(ts), status)
                    for n, ts in event_times.items()
                ],
            )

    deliver_orders(range(200), "shipped", day=1)
    short_history_reads = count_input_rows(
        spark, lambda: deliver_orders([50], "delivered", day=2)
    )
    deliver_orders(range(200, 2000), "shipped", day=1)
    long_history_reads = count_input_rows(
        spark, lambda: deliver_orders([60], "delivered", day=3)
    )
    assert 0 < long_history_reads <= short_history_reads + 10 < 200


def test_resent_file_replaces_its_records_in_any_arrival_order(deliver, warehouse):
    # The files with malformed quoting are synthetic test data.
    initial_files = [
        make_csv_file_row(1, "orders", "order_id\nold", "x"),
        make_csv_file_row(2, "orders", 'order_id\n"cut', "y"),
    ]
    initial_files += [make_csv_file_row(3, "orders", "order_id\ngone", "z")]
    resent_files = [
        make_csv_file_row(7, "orders", "note,order_id\nhi,new", "x"),
        make_csv_file_row(8, "orders", "order_id\nmended", "y"),
    ]
    resent_files += [make_csv_file_row(9, "orders", '"', "z")]
    deliver(file_ingest.ingest_files, csv_files=initial_files)
    with crash_before_commit("load_ledger"):
        deliver(file_ingest.ingest_files, csv_files=resent_files)
    deliver(
        file_ingest.ingest_files,
        csv_files=[make_csv_file_row(5, "orders", "order_id\nstale", "x")],
    )
    landed_df = warehouse.read("landed_orders").select(
        "file_name", "order_id", "other_fields"
    )
    assert_rows(landed_df, [("x", "new", {"note": "hi"}), ("y", "mended", {})])
    assert_rows(
        warehouse.read("rejected_files").select("file_name", "fault"),
        [("z", "bad_quoting")],
    )
    assert_rows(
        warehouse.read("load_ledger").select("file_id", "rows_loaded"),
        [(7, 1), (8, 1), (9, 0)],
    )


def test_load_ledger_matches_source_files_and_landed_row_counts(
    deliver, warehouse, awkward_dir
):
    files = read_rows(awkward_dir, "csv_files")
    for batch in (files[1::2], files[::2]):
        deliver(file_ingest.ingest_files, csv_files=batch)
    ledger_df = warehouse.read("load_ledger")
    assert_rows(ledger_df.drop("kept_in", "batch_id"), load_ledger(awkward_dir))
    for table, row_count in (
        ledger_df.filter("status = 'loaded'")
        .groupBy("kept_in")
        .sum("rows_loaded")
        .collect()
    ):
        assert warehouse.read(table).count() == row_count
