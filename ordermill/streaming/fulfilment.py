"""Streaming jobs that maintain current orders, the status board and shipment alerts from the change feed."""

from datetime import timedelta

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    nullif,
    struct,
    to_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from ordermill.functions.amounts import percentage
from ordermill.functions.columns import explode_rows
from ordermill.functions.times import month_label
from ordermill.models.history import CHANGE_SORT_COLUMNS
from ordermill.operators.lookup import salted_join_and_aggregate
from ordermill.plans.changes import CurrentOrders
from ordermill.sources.atomic import AtomicTable
from ordermill.sources.scratch import materialized
from ordermill.sources.warehouse import Warehouse
from ordermill.streaming.histories import OrderHistories
from ordermill.streaming.runtime import start

CLOSING_STATUSES = ("delivered", "canceled")


def maintain_current_orders(
    warehouse: Warehouse,
    updates: DataFrame,
    orders: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain `current_orders` by merging the change feed into the initial `orders` snapshot.

    The table stores each order's latest change, so the query is stateless. Read it with `CurrentOrders.read`.
    """
    table = CurrentOrders(warehouse)
    if not table.exists():
        table.start_from(orders)
    return start(updates, warehouse, "current_orders", table.defer, "append", every)


def maintain_status_board(
    warehouse: Warehouse, updates: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain `status_board`: the order count, percentage of total and oldest change per current status.

    Status transitions are derived from each order's history, logged as deltas in `order_statuses` and added to
    running counts per status and month of change. A minimum cannot be retracted incrementally, so a month's deltas
    are reread if and only if the order with its oldest change is retracted.
    """
    changes = updates.select(
        "order_id", *CHANGE_SORT_COLUMNS, "order_status", "is_deleted"
    )
    histories = OrderHistories(warehouse, "status_changes", changes)
    status_log = warehouse.atomic("order_statuses", month_label("changed_at"))
    counts_table = warehouse.atomic("status_months")
    board_table = warehouse.atomic("status_board")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with histories.recall(batch_df, batch_id) as history, materialized(
            _compute_status_deltas(history.rows)
        ) as deltas:
            status_log.append(deltas, batch_id)
            counts_table.overwrite(
                _aggregate_counts_by_month(
                    _apply_status_deltas(deltas, counts_table, status_log)
                ),
                batch_id,
            )
        by_status = counts_table.read().groupBy("order_status")
        board = by_status.agg(
            F.sum("orders").alias("orders"), F.min("changed_at").alias("oldest_change")
        )
        board_table.overwrite(
            board.withColumn(
                "pct_of_total", percentage("orders", "sum(orders) OVER ()", 1)
            )
        )

    return start(
        histories.stream, warehouse, "status_board", process_batch, "update", every
    )


def _compute_status_deltas(changes: DataFrame) -> DataFrame:
    """Return a batch's net change in the `orders` count per status and change timestamp."""
    change = struct(*CHANGE_SORT_COLUMNS, "order_status", "is_deleted")
    addition = {"change": F.max(change), "orders": lit(1)}
    retraction = {"change": F.max(when(~col("is_new"), change)), "orders": lit(-1)}
    order_deltas = changes.groupBy("order_id").agg(explode_rows([addition, retraction]))
    return _sum_deltas(
        order_deltas.select("change.*", "orders").filter(~col("is_deleted"))
    )


def _sum_deltas(deltas: DataFrame) -> DataFrame:
    return (
        deltas.groupBy("order_status", "changed_at")
        .agg(F.sum("orders").alias("orders"))
        .filter("orders != 0")
    )


def _apply_status_deltas(
    deltas: DataFrame, counts_table: AtomicTable, status_log: AtomicTable
) -> DataFrame:
    """Return partial counts that sum to the new totals. Each month's earliest positive row is its oldest change."""
    if not counts_table.exists():
        return deltas
    previous_counts = counts_table.read()
    stale_months = status_log.partitions_of(
        previous_counts.drop("orders").intersect(
            deltas.filter("orders < 0").drop("orders")
        )
    )
    incremental_counts = previous_counts.unionByName(deltas).filter(
        ~month_label("changed_at").isin(list(stale_months))
    )
    return incremental_counts.unionByName(_sum_deltas(status_log.read(stale_months)))


def _aggregate_counts_by_month(counts: DataFrame) -> DataFrame:
    oldest_change = F.min(when(col("orders") > 0, col("changed_at")))
    by_month = counts.groupBy("order_status", month_label("changed_at").alias("month"))
    return by_month.agg(
        oldest_change.alias("changed_at"), F.sum("orders").alias("orders")
    ).drop("month")


def alert_slow_shipments(
    warehouse: Warehouse,
    updates: DataFrame,
    every: str | None = None,
    allowed: timedelta = timedelta(days=14),
) -> StreamingQuery:
    """Maintain `slow_shipments`: orders not delivered, canceled or deleted within `allowed` of shipping.

    Deadlines use event time, the maximum `changed_at` seen so far. Each batch evaluates its own orders and those
    whose deadline has just expired, so an alert fires without another update to the order, and a late update can
    retract it. Pending shipments are partitioned by deadline date, and only the dates the batch spans are read.
    """
    events = _extract_shipment_events(updates)
    histories = OrderHistories(
        warehouse, "shipment_events", events, F.max("changed_at").alias("now")
    )
    event_time_table = warehouse.atomic("feed_clock")
    alerts_table = warehouse.keyed("slow_shipments")
    deadline = col("shipped_at") + lit(allowed)
    pending_table = warehouse.atomic("waiting_shipments", to_date(deadline))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with histories.recall(batch_df, batch_id) as history, materialized(
            _aggregate_shipments(history.rows)
        ) as shipments:
            time_range = _advance_event_time(event_time_table, history.orders, batch_id)
            previous_time, current_time = (
                lit(timestamp).cast("timestamp_ntz") for timestamp in time_range
            )
            pending_table.append(
                _build_shipment_updates(shipments)
                .filter(deadline >= current_time)
                .withColumn("batch_id", lit(batch_id)),
                batch_id,
            )
            due_dates = [
                day
                for day in pending_table.partitions()
                if time_range[0] and time_range[0][:10] <= day <= time_range[1][:10]
            ]
            overdue = _get_open_shipments(
                pending_table.read(due_dates).filter(
                    (previous_time <= deadline) & (deadline < current_time)
                )
            )

            is_slow = coalesce("closed_at", current_time) > deadline
            slow_shipments = shipments.filter(is_slow).select(
                "order_id", "shipped_at", "closed_at"
            )
            alerts = slow_shipments.unionByName(
                overdue.join(shipments, "order_id", "left_anti"),
                allowMissingColumns=True,
            )
            alerts_table.change(
                alerts,
                batch_id,
                removed_keys=shipments.filter(~is_slow).select("order_id"),
            )

    return start(
        histories.stream, warehouse, "slow_shipments", process_batch, "update", every
    )


def _extract_shipment_events(updates: DataFrame) -> DataFrame:
    """Extract shipped and closed events. Other updates get a null order_id and only advance event time."""
    status = col("order_status")
    event = when(col("is_deleted") | status.isin(*CLOSING_STATUSES), "closed").when(
        status == "shipped", "shipped"
    )
    order_id = when(event.isNotNull(), col("order_id"))
    return updates.select(
        order_id.alias("order_id"), event.alias("event"), "changed_at"
    )


def _advance_event_time(
    event_time_table: AtomicTable, orders: DataFrame, batch_id: int
) -> Row:
    """Store the event time before and after a batch, and return both as strings to avoid time zone conversion."""
    times = orders.select(lit(None).cast("timestamp_ntz").alias("before"), "now")
    if event_time_table.exists():
        times = times.union(event_time_table.read().select("now", "now"))
    event_time_table.overwrite(
        times.agg(*(F.max(name).alias(name) for name in times.columns)), batch_id
    )
    return (
        event_time_table.read()
        .select(*(col(name).cast("string") for name in times.columns))
        .first()
    )


def _aggregate_shipments(events: DataFrame) -> DataFrame:
    """Return each shipped order's first ship time, first close at or after it, and pre-batch first ship time."""
    changed_at = col("changed_at")
    ship_time_aggs = [
        F.min(changed_at).alias("shipped_at"),
        F.min(when(~col("is_new"), changed_at)).alias("shipped_before"),
    ]
    shipped = (
        events.filter(col("event") == "shipped")
        .groupBy("order_id")
        .agg(*ship_time_aggs)
    )
    closed_at = F.min(
        when((col("event") == "closed") & (changed_at >= col("shipped_at")), changed_at)
    ).alias("closed_at")
    return salted_join_and_aggregate(
        events,
        shipped,
        "order_id",
        lambda joined: joined.groupBy(shipped.columns).agg(closed_at),
    )


def _build_shipment_updates(shipments: DataFrame) -> DataFrame:
    """Emit an `is_open` flag per shipment, closing any that was just superseded by an earlier ship time."""
    current = {"shipped_at": col("shipped_at"), "is_open": col("closed_at").isNull()}
    superseded = {
        "shipped_at": nullif("shipped_before", "shipped_at"),
        "is_open": lit(False),
    }
    return shipments.select("order_id", explode_rows([current, superseded]))


def _get_open_shipments(shipment_updates: DataFrame) -> DataFrame:
    latest = shipment_updates.groupBy("order_id", "shipped_at").agg(
        max_by("is_open", "batch_id").alias("is_open")
    )
    return latest.filter("is_open").drop("is_open")
