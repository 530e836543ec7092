"""Incremental updates of orders and their downstream revenue tables from the change log.

The tables are partitioned by purchase month, and a batch rewrites only the affected partitions. The last applied
change is tracked per order, including deletes, so that an older, late-arriving change cannot overwrite it.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx

from ordermill.functions.times import month_label
from ordermill.models.history import (
    CHANGE_SORT_COLUMNS,
    get_latest_changes,
    get_unapplied_changes,
    apply_order_changes,
)
from ordermill.models.orders import (
    monthly_revenue,
    select_order_headers,
    order_metrics,
    purchase_time,
)
from ordermill.operators.lookup import lookup_join
from ordermill.operators.merge import Rollup, merge
from ordermill.session import estimate_size_bytes
from ordermill.sources.scratch import materialized
from ordermill.sources.tables import RAW_COLUMNS, create_small_df
from ordermill.sources.warehouse import Warehouse

ORDER_COLUMNS = tuple(RAW_COLUMNS["orders"])
APPLIED_CHANGES_SCHEMA = "order_id string, changed_at timestamp_ntz, update_id bigint"


def split_batches_by_arrival(
    change_log: DataFrame, max_batches: int
) -> list[DataFrame]:
    """Split a change log into at most `max_batches` batches of similar size, in order of `received_at`."""
    if max_batches < 2:
        return [change_log]
    quantiles = [i / max_batches for i in range(1, max_batches)]
    cutoffs = (
        change_log.agg(
            percentile_approx("received_at", quantiles).cast("array<string>")
        ).first()[0]
        or []
    )
    batches, remaining = [], change_log
    for cutoff in dict.fromkeys(cutoffs):
        received_by_cutoff = col("received_at") <= lit(cutoff).cast("timestamp_ntz")
        batches.append(remaining.filter(received_by_cutoff))
        remaining = change_log.filter(~received_by_cutoff)
    return [*batches, remaining]


class CurrentOrders:
    """Maintains `current_orders`: an orders snapshot with all changes so far merged in.

    `apply` merges a large batch immediately. `defer` appends a small batch to a pending log for merge-on-read.
    """

    def __init__(self, warehouse: Warehouse):
        self._table = warehouse.atomic("current_orders", month_label(purchase_time()))
        self._pending = warehouse.batch_log("pending/current_orders")

    def exists(self) -> bool:
        """Return whether the table has been initialized."""
        return self._table.exists()

    def start_from(self, orders: DataFrame) -> None:
        """Initialize the table from a full snapshot, discarding any existing state."""
        change_defaults = {
            "update_id": lit(None).cast("bigint"),
            "changed_at": lit(None).cast("timestamp_ntz"),
            "is_deleted": lit(False),
        }
        self._clear_pending()
        self._table.overwrite(
            orders.select(*ORDER_COLUMNS).withColumns(change_defaults)
        )

    def apply(self, updates: DataFrame) -> None:
        """Merge a batch atomically. Changes that are not newer than the stored ones are ignored."""
        stored = self._table.read()
        applied = stored.filter(col("update_id").isNotNull())
        with materialized(
            get_unapplied_changes(updates.select(stored.columns), applied)
        ) as changes:
            merge(self._table, changes, changes.select("order_id"))

    def defer(self, updates: DataFrame, batch_id: int) -> None:
        """Atomically append a micro-batch to the pending log, and merge the log once it is as large as the table."""
        stored = self._table.read()
        changes = get_latest_changes(updates.select(stored.columns))
        self._pending.append(changes.withColumn("batch_id", lit(batch_id)), batch_id)
        if estimate_size_bytes(self._pending.read()) >= estimate_size_bytes(stored):
            self.apply(self._pending.read())
            self._clear_pending()

    def read(self) -> DataFrame:
        """Return the current orders, including pending changes. `last_update_id` is null for unchanged rows."""
        # Read the pending log first: if it is merged concurrently, its changes are seen twice rather than missed.
        pending = self._pending.read() if self._pending.folders() else None
        stored = self._table.read()
        if pending is not None:
            stored = apply_order_changes(
                stored,
                get_unapplied_changes(
                    pending, stored.filter(col("update_id").isNotNull())
                ),
            )
        return stored.filter(~col("is_deleted")).select(
            *ORDER_COLUMNS, col("update_id").alias("last_update_id")
        )

    def _clear_pending(self) -> None:
        if self._pending.folders():
            self._pending.overwrite(self._pending.read(()))


class CurrentRevenue:
    """Incrementally maintains `current_order_metrics` and `current_monthly_revenue` to match a full rebuild.

    Each change contains the full order row, so no copy of the orders is needed, only the `applied_changes` log.
    That log is committed last, so an interrupted batch is treated as unapplied on retry.
    """

    def __init__(self, warehouse: Warehouse, order_items: DataFrame):
        self._items = order_items.select("order_id", "order_item_id", "price")
        self._applied = warehouse.atomic("applied_changes", month_label("changed_at"))
        self._tables = Rollup(
            warehouse.atomic(
                "current_order_metrics", month_label("order_purchase_timestamp")
            ),
            warehouse.atomic("current_monthly_revenue", month_label("month")),
            monthly_revenue,
        )

    def exists(self) -> bool:
        """Return whether the tables have been initialized."""
        return self._applied.exists()

    def start_from(self, orders: DataFrame) -> None:
        """Initialize the tables from a full snapshot, discarding any existing state."""
        self._tables.overwrite(order_metrics(orders, self._items))
        self._applied.overwrite(
            create_small_df(orders.sparkSession, [], APPLIED_CHANGES_SCHEMA)
        )

    def apply(self, updates: DataFrame) -> None:
        """Merge a batch of changes, rewriting only the months with inserted, updated or deleted orders."""
        with materialized(
            get_unapplied_changes(updates, self._applied.read())
        ) as changes:
            upserts = changes.filter(~col("is_deleted"))
            metrics = order_metrics(
                upserts,
                lookup_join(
                    self._items, upserts.select("order_id"), "order_id", "left_semi"
                ),
            )
            self._tables.merge(metrics, select_order_headers(changes), "order_id")
            self._applied.append(changes.select("order_id", *CHANGE_SORT_COLUMNS))

    def read(self) -> DataFrame:
        """Return the current monthly revenue."""
        return self._tables.summary.read()


def apply_change_log(
    target: CurrentOrders | CurrentRevenue,
    orders: DataFrame,
    change_log: DataFrame,
    max_batches: int,
) -> DataFrame:
    """Initialize `target` from the `orders` snapshot if needed, apply `change_log` in batches and return the result."""
    if not target.exists():
        target.start_from(orders)
    for batch in split_batches_by_arrival(change_log, max_batches):
        target.apply(batch)
    return target.read()
