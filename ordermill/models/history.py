"""Order change data capture (CDC): the latest change per order and SCD Type 2 status history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    lag,
    lead,
    max_by,
    min_by,
    struct,
    when,
)

from ordermill.operators.lookup import lookup_join
from ordermill.operators.ordering import with_range_blocks

# An order's changes are sequenced by these columns, regardless of arrival time.
CHANGE_SORT_COLUMNS = ("changed_at", "update_id")


def get_latest_changes(updates: DataFrame) -> DataFrame:
    """Return the latest change per order with all input columns. Supports batch and streaming DataFrames."""
    payload_columns = [
        name
        for name in updates.columns
        if name not in ("order_id", *CHANGE_SORT_COLUMNS)
    ]
    return (
        updates.filter(col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.max(struct(*CHANGE_SORT_COLUMNS, *payload_columns)).alias("latest"))
        .select("order_id", "latest.*")
    )


def get_unapplied_changes(updates: DataFrame, applied_changes: DataFrame) -> DataFrame:
    """Return the latest change per order, unless `applied_changes` already has that change or a later one.

    `applied_changes` is first filtered to the batch's orders, so a small batch does not shuffle a large table.
    """
    latest_changes = get_latest_changes(updates)
    applied_versions = applied_changes.join(
        latest_changes.select("order_id"), "order_id", "left_semi"
    ).select(
        col("order_id").alias("applied_id"),
        struct(*CHANGE_SORT_COLUMNS).alias("applied"),
    )
    is_stale = (col("order_id") == col("applied_id")) & (
        struct(*CHANGE_SORT_COLUMNS) <= col("applied")
    )
    return latest_changes.join(applied_versions, is_stale, "left_anti").select(
        updates.columns
    )


def apply_order_changes(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply upserts and deletes. `changes` has one row per order, which replaces or deletes all of its rows."""
    unchanged_orders = lookup_join(
        orders, changes.select("order_id"), "order_id", "left_anti"
    )
    return unchanged_orders.unionByName(
        changes.filter(~col("is_deleted")).select(orders.columns)
    )


def build_status_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per contiguous status period of an order, numbered by `version`.

    A delete closes the current period without emitting a row. The change log is range-partitioned into blocks,
    so a heavily skewed order is still spread across many tasks.
    """
    changes = (
        updates.filter(col("order_id").isNotNull())
        .select("order_id", *CHANGE_SORT_COLUMNS, "is_deleted", "order_status")
        .distinct()
    )
    state = struct(
        "is_deleted",
        when(~col("is_deleted"), col("order_status")).alias("order_status"),
    )
    block_window = Window.partitionBy("order_id", "block").orderBy(*CHANGE_SORT_COLUMNS)
    run_starts = (
        with_range_blocks(changes, "order_id", *CHANGE_SORT_COLUMNS)
        .withColumn("state", state)
        .withColumn("before", lag("state").over(block_window))
        .filter(~col("state").eqNullSafe(col("before")))
    )
    periods = run_starts.join(
        _compute_block_boundary_state(run_starts), ["order_id", "block"]
    ).filter(col("before").isNotNull() | ~col("continues"))
    version = col("earlier_versions") + count_if(~col("is_deleted")).over(block_window)
    valid_to = coalesce(lead("changed_at").over(block_window), col("next_start"))
    return (
        periods.withColumns({"version": version.cast("int"), "valid_to": valid_to})
        .filter(~col("is_deleted"))
        .select(
            "order_id",
            "version",
            "order_status",
            col("changed_at").alias("valid_from"),
            "valid_to",
            col("valid_to").isNull().alias("is_current"),
        )
    )


def _compute_block_boundary_state(run_starts: DataFrame) -> DataFrame:
    """Compute the state needed to merge periods across block boundaries, per order and block.

    `continues`: whether the block's first state equals the previous block's last state.
    `earlier_versions`: the number of non-deleted periods that started in earlier blocks.
    `next_start`: the start time of the first period that begins in a later block.
    """
    sort_key = struct(*CHANGE_SORT_COLUMNS)
    block_summaries = run_starts.groupBy("order_id", "block").agg(
        min_by("state", sort_key).alias("first_state"),
        max_by("state", sort_key).alias("last_state"),
        F.min("changed_at").alias("first_start"),
        F.min(when(col("before").isNotNull(), col("changed_at"))).alias("second_start"),
        count_if(~col("is_deleted")).alias("visible_runs"),
    )
    order_window = Window.partitionBy("order_id").orderBy("block")
    following_window = (
        Window.partitionBy("order_id")
        .orderBy(desc("block"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_continuation = col("continues")
    version_count = col("visible_runs") - (
        is_continuation & ~col("first_state.is_deleted")
    ).cast("int")
    first_period_start = when(is_continuation, col("second_start")).otherwise(
        col("first_start")
    )
    return block_summaries.withColumn(
        "continues", col("first_state").eqNullSafe(lag("last_state").over(order_window))
    ).select(
        "order_id",
        "block",
        "continues",
        (F.sum(version_count).over(order_window) - version_count).alias(
            "earlier_versions"
        ),
        F.min(first_period_start).over(following_window).alias("next_start"),
    )
