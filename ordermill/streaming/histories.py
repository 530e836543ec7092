"""Provide each micro-batch with the full history of its orders without scanning stored tables.

An order's rows are normally held in keyed state. To bound the size of each state value, an order with more than
MAX_ROWS_IN_STATE rows is read from a log instead, and only batches containing such an order scan that log. The
state has one entry per order; log rows bypass it and are not shuffled. Rows for the state are partially aggregated
before the shuffle, so a hot key produces one value per task.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    expr,
    from_json,
    inline,
    lit,
    struct,
    to_json,
    unix_micros,
    when,
)

from ordermill.operators.combine import union_all
from ordermill.operators.lookup import lookup_join
from ordermill.sources.scratch import materialized
from ordermill.sources.warehouse import Warehouse

MAX_ROWS_IN_STATE = 1000

_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


class BatchHistory(NamedTuple):
    """The history of the orders in a micro-batch.

    `rows` holds their records, each with a duplicate count (`copies`) and an `is_new` flag. `orders` holds one row
    per order. `has_crowded` is true if any of them has more than MAX_ROWS_IN_STATE rows.
    """

    rows: DataFrame
    orders: DataFrame
    has_crowded: bool


class OrderHistories:
    """Track order histories. Run a query on `stream` in 'update' output mode and pass each batch to `recall`.

    `extra_aggs` are additional aggregates per order. Rows without an order_id contribute only to those aggregates.
    The same applies to rows of `tallied`, which are not stored but still trigger a history lookup for their orders.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        log_name: str,
        df: DataFrame,
        *extra_aggs: Column,
        tallied: DataFrame | None = None,
    ):
        self._spark = warehouse.spark
        self._log = warehouse.batch_log(log_name)
        # Spark reuses the original batch timestamp on replay.
        arrival_time = unix_micros(current_timestamp())
        timestamped = df.withColumn("_arrival", arrival_time)
        self._schema = timestamped.drop("order_id").schema
        row_struct = struct(*self._schema.names)
        has_order_id = col("order_id").isNotNull()
        serialized = timestamped.withColumn(
            "_row",
            when(has_order_id, to_json(row_struct, _MICROSECOND_TIMESTAMP_OPTIONS)),
        )
        agg_input = (
            serialized
            if tallied is None
            else union_all([serialized, tallied.withColumn("_arrival", arrival_time)])
        )
        # A frequent-items sketch is exact until it has seen more rows than it tracks.
        row_counts = expr(
            f"approx_top_k(_row, {MAX_ROWS_IN_STATE}, {MAX_ROWS_IN_STATE}) FILTER (WHERE _row IS NOT NULL)"
        )
        orders = agg_input.groupBy("order_id").agg(
            count("_row").alias("copies"),
            F.max("_arrival").alias("_latest"),
            row_counts.alias("_rows"),
            *extra_aggs,
        )
        self.stream = union_all(
            [
                orders,
                timestamped.filter(has_order_id).select(
                    "order_id", row_struct.alias("_logged")
                ),
            ]
        )

    @contextmanager
    def recall(
        self, batch_df: DataFrame, batch_id: int, only: Column | None = None
    ) -> Iterator[BatchHistory]:
        """Log a batch of `stream` and yield its orders' full history. `only` filters orders by their aggregates."""
        # Unlike a filter on the `_logged` struct, this predicate lets Parquet skip files of the other row type.
        is_aggregate = col("copies").isNotNull()
        filtered = batch_df if only is None else batch_df.filter(~is_aggregate | only)
        fits_in_state = col("copies") <= MAX_ROWS_IN_STATE
        observation = Observation()
        with materialized(
            filtered.observe(observation, count_if(~fits_in_state).alias("crowded")),
            self._spark,
        ) as staged:
            new_rows = staged.filter(~is_aggregate).select(
                "order_id", col("_logged").alias("item")
            )
            self._log.append(new_rows.withColumn("batch_id", lit(batch_id)), batch_id)
            orders = staged.filter(is_aggregate)
            has_hot_orders = observation.get["crowded"] > 0
            state_rows = orders.filter(fits_in_state).select(
                "order_id", "_latest", inline("_rows").alias("item", "copies")
            )
            history = state_rows.withColumn(
                "item", from_json("item", self._schema, _MICROSECOND_TIMESTAMP_OPTIONS)
            )
            if has_hot_orders:
                hot_orders = orders.filter(~fits_in_state).select("order_id", "_latest")
                log_rows = lookup_join(
                    self._log.read(), hot_orders, "order_id", "inner"
                ).drop("batch_id")
                history = history.unionByName(log_rows.withColumn("copies", lit(1)))
            is_new = (col("item._arrival") == col("_latest")).alias("is_new")
            yield BatchHistory(
                history.select("order_id", "item.*", "copies", is_new).drop("_arrival"),
                orders,
                has_hot_orders,
            )
