"""Monitoring of the order change feed for data quality violations, lag and duplicate deliveries.

Rows with the same `update_id` are exact duplicates, so each distinct row is a distinct update.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, window
from pyspark.sql.streaming import StreamingQuery

from ordermill.functions.times import day_of, elapsed_seconds
from ordermill.operators.combine import union_all
from ordermill.quality.suites import FEED_CHECKS
from ordermill.quality.violations import find_violating_rows
from ordermill.sources.scratch import materialized
from ordermill.sources.warehouse import Warehouse
from ordermill.streaming.runtime import deduplicate_stream, merge_running_totals, start

LATENESS_THRESHOLD_SECONDS = 3600


def monitor_quality(
    warehouse: Warehouse, updates: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain daily violation counts in `feed_quality` and append invalid updates to `feed_quarantine`.

    Each update is counted once, on the day of its `changed_at`, no matter how late it arrives.
    """
    quality_table = warehouse.atomic("feed_quality")
    quarantine_table = warehouse.batch_log("feed_quarantine")
    counts = {
        "total_rows": lit(1),
        **{name: check.is_violated() for name, check in FEED_CHECKS.items()},
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with materialized(batch_df, warehouse.spark) as updates_df:
            invalid_df = find_violating_rows(updates_df, list(FEED_CHECKS.values()))
            quarantine_table.append(
                invalid_df.withColumn("batch_id", lit(batch_id)), batch_id
            )
            increments_df = updates_df.select(
                day_of("changed_at").alias("day"),
                *(flag.cast("bigint").alias(name) for name, flag in counts.items())
            )
            totals_df = merge_running_totals(
                quality_table, increments_df, ["day"], dict.fromkeys(counts, F.sum)
            )
            quality_table.overwrite(
                totals_df.withColumn("success", greatest(*FEED_CHECKS) == 0), batch_id
            )

    return start(
        deduplicate_stream(updates),
        warehouse,
        "feed_quality",
        process_batch,
        "update",
        every,
    )


def monitor_freshness(
    warehouse: Warehouse, updates: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain `feed_freshness`: counts of deliveries, distinct updates and late updates, and the maximum lag.

    Metrics are aggregated over 24-hour windows on `received_at` that slide every six hours.
    """
    table = warehouse.atomic("feed_freshness")
    aggregations = {
        "deliveries": F.sum,
        "updates": F.sum,
        "late_updates": F.sum,
        "max_lag_seconds": F.max,
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_update = col("is_update")
        windowed_df = batch_df.groupBy(
            window("received_at", "24 hours", "6 hours").start.alias("window_start")
        ).agg(
            count_if(~is_update).alias("deliveries"),
            count_if(is_update).alias("updates"),
            count_if(is_update & (col("lag") > LATENESS_THRESHOLD_SECONDS)).alias(
                "late_updates"
            ),
            F.max("lag").alias("max_lag_seconds"),
        )
        with materialized(windowed_df, warehouse.spark) as increments_df:
            table.overwrite(
                merge_running_totals(
                    table, increments_df, ["window_start"], aggregations
                ),
                batch_id,
            )

    lag = elapsed_seconds(col("changed_at"), col("received_at"))
    deliveries = updates.select("update_id", "received_at", lag.alias("lag"))
    events = [
        deliveries.withColumn("is_update", lit(False)),
        deduplicate_stream(deliveries).withColumn("is_update", lit(True)),
    ]
    return start(
        union_all(events), warehouse, "feed_freshness", process_batch, "update", every
    )
