"""Tests for model and report business rules, using small inputs with hand-computed results."""

from datetime import datetime
from decimal import Decimal

from ordermill.models.domain import SegmentThresholds
from ordermill.models.history import build_status_history
from ordermill.models.orders import customer_stats, order_metrics
from ordermill.reports.customers import lifetime_value_deciles
from ordermill.reports.orders import payment_mix, status_transitions
from tests.support import assert_rows, create_source_df, item, order, update


def compute_order_metrics(spark, orders, items):
    return order_metrics(
        create_source_df(spark, "raw_orders", *orders),
        create_source_df(spark, "raw_order_items", *items),
    )


def compute_single_order_metrics(spark, prices):
    order_ids = [str(i) for i in range(len(prices))]
    return compute_order_metrics(
        spark,
        [order(order_id, customer=order_id) for order_id in order_ids],
        list(map(item, order_ids, prices)),
    )


def test_segment_thresholds_are_exclusive_and_configurable(spark):
    metrics_df = compute_single_order_metrics(
        spark, ["100.00", "100.01", "500.00", "500.01", None]
    )

    def get_segments(*thresholds):
        stats_df = customer_stats(metrics_df, SegmentThresholds(*thresholds)).orderBy(
            "customer_id"
        )
        return [
            row.customer_segment.removesuffix("_value") for row in stats_df.collect()
        ]

    assert get_segments() == ["low", "mid", "mid", "high", "low"]
    assert get_segments(50, 100) == ["mid", "high", "high", "high", "low"]


def test_tied_customers_are_distributed_across_deciles(spark):
    sparse_deciles_df = lifetime_value_deciles(
        customer_stats(compute_single_order_metrics(spark, ["5.00"] * 3))
    )
    assert_rows(
        sparse_deciles_df.select("decile", "customers"), [(1, 1), (4, 1), (7, 1)]
    )
    full_deciles_df = lifetime_value_deciles(
        customer_stats(compute_single_order_metrics(spark, ["5.00"] * 25))
    )
    assert_rows(
        full_deciles_df.select("decile", "customers"),
        [(decile, 2 + decile % 2) for decile in range(1, 11)],
    )


def test_deletion_closes_status_period(spark, as_if_large):
    changes = [
        ("created", False),
        ("created", False),
        ("created", True),
        ("created", False),
        (None, False),
    ]
    updates = [
        update(n, "a", f"2024-01-0{n + 1}", status, deleted)
        for n, (status, deleted) in enumerate(changes)
    ]
    jan_1, jan_3, jan_4, jan_5 = (datetime(2024, 1, day) for day in (1, 3, 4, 5))
    assert_rows(
        build_status_history(
            create_source_df(spark, "order_updates", *reversed(updates), updates[0])
        ).drop("order_id"),
        [
            (1, "created", jan_1, jan_3, False),
            (2, "created", jan_4, jan_5, False),
            (3, None, jan_5, None, True),
        ],
    )


def test_status_transitions_report_duration_and_classification(spark):
    statuses = ["created", "shipped", "approved", "canceled", "delivered", "lost"]
    updates = [
        update(n, "a", f"2024-01-01 0{n}:{n}0:00", status)
        for n, status in enumerate(statuses)
    ]
    transitions_df = status_transitions(
        create_source_df(spark, "order_updates", *updates)
    )
    verdicts = ["forward", "backward", "forward", "reopened", "unknown_status"]
    expected = [
        (status, Decimal("1.2"), verdict) for status, verdict in zip(statuses, verdicts)
    ]
    assert_rows(transitions_df.select("from_status", "avg_hours", "verdict"), expected)


def test_transition_across_deletion_is_classified_as_restored(spark):
    updates = [
        update(1, "a", "2024-01-01 00:00:00", "created"),
        update(2, "a", "2024-01-01 01:00:00", "created", deleted=True),
        update(3, "a", "2024-01-11 01:00:00", "approved"),
        update(4, "a", "2024-01-11 02:00:00", "approved", deleted=True),
        update(5, "a", "2024-01-11 02:00:00", "shipped"),
        update(6, "a", "2024-01-12 00:00:00", "shipped", deleted=True),
    ]
    expected = [
        ("created", "approved", "restored", 1, 241, 241),
        ("approved", "shipped", "restored", 1, 1, 1),
    ]
    assert_rows(
        status_transitions(create_source_df(spark, "order_updates", *updates)), expected
    )


def test_duplicate_orders_do_not_fan_out_payments(spark):
    payment_specs = [
        ("a", "card", 1),
        ("a", "card", 2),
        ("a", "wallet", 1),
        ("unknown", "card", 9),
    ]
    payments = [
        {
            "order_id": order_id,
            "payment_method": method,
            "payment_value": Decimal(value),
        }
        for order_id, method, value in payment_specs
    ]
    mix_df = payment_mix(
        create_source_df(spark, "raw_payments", *payments),
        create_source_df(spark, "raw_orders", order("a"), order("a")),
    )
    january = datetime(2024, 1, 1)
    assert_rows(
        mix_df.drop("avg_installments"),
        [
            (january, "card", 1, 2, 3, 75),
            (january, "wallet", 1, 1, 1, 25),
            (None, "card", 1, 1, 9, 100),
        ],
    )
