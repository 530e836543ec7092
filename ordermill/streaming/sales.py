"""Streaming jobs that compute order metrics and category revenue from orders and order items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from ordermill.functions.amounts import TOTAL_DECIMAL_TYPE, rounded_ratio
from ordermill.models.dimensions import with_category
from ordermill.models.orders import ORDER_KEY, select_order_headers
from ordermill.operators.lookup import salted_join_and_aggregate
from ordermill.sources.scratch import materialized
from ordermill.sources.warehouse import Warehouse
from ordermill.streaming.histories import OrderHistories, BatchHistory
from ordermill.streaming.runtime import deduplicate_stream, merge_running_totals, start


def maintain_order_metrics(
    warehouse: Warehouse,
    orders: DataFrame,
    order_items: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain `live_order_metrics` to match `order_metrics` over all orders and items so far, in any arrival order.

    A stream-stream join would fan out on duplicate order rows. Instead, the orders affected by a batch are
    recomputed from their header rows and running item totals, then upserted.
    """
    items = order_items.select(
        "order_id",
        "price",
        col("order_item_id").isNotNull().cast("int").alias("counted"),
    )
    item_aggs = [
        F.sum("price").cast(TOTAL_DECIMAL_TYPE).alias("value"),
        F.sum("counted").alias("items"),
    ]
    histories = OrderHistories(
        warehouse,
        "order_parts",
        select_order_headers(orders),
        *item_aggs,
        tallied=items
    )
    metrics_table = warehouse.keyed("live_order_metrics")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Metrics need both a header and an item. The item count is null until the first item arrives.
        is_matched = (col("copies") > 0) & col("items").isNotNull()
        with histories.recall(batch_df, batch_id, only=is_matched) as history:
            metrics_table.change(_assemble_orders(history), batch_id)

    return start(
        histories.stream,
        warehouse,
        "live_order_metrics",
        process_batch,
        "update",
        every,
    )


def _assemble_orders(history: BatchHistory) -> DataFrame:
    copies = col("copies")
    headers = history.rows.select(*ORDER_KEY, copies, "delivery_days")
    item_totals = history.orders.select("order_id", "value", "items").hint("merge")
    metric_aggs = [
        F.sum(col("value") * copies).cast(TOTAL_DECIMAL_TYPE).alias("total_value"),
        F.sum(col("items") * copies).alias("items_count"),
        F.max("delivery_days").alias("delivery_days"),
    ]
    return salted_join_and_aggregate(
        headers,
        item_totals,
        "order_id",
        lambda joined: joined.groupBy(*ORDER_KEY).agg(*metric_aggs),
        may_be_hot=history.has_crowded,
    )


def maintain_category_revenue(
    warehouse: Warehouse,
    order_items: DataFrame,
    products: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain `category_revenue`: line count, revenue and average price per category, ignoring duplicate rows.

    Sales are aggregated per product before the join to the static `products`, so best sellers cause no data skew.
    """
    table = warehouse.atomic("category_revenue")
    agg_funcs = {
        "line_count": F.sum,
        "revenue": lambda name: F.sum(name).cast(TOTAL_DECIMAL_TYPE),
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        product_sales = batch_df.groupBy("product_id").agg(
            count("*").alias("line_count"), F.sum("price").alias("revenue")
        )
        with materialized(product_sales, warehouse.spark) as product_sales:
            deltas = with_category(product_sales, products).drop("product_id")
            totals = merge_running_totals(
                table, deltas, ["product_category_name"], agg_funcs
            )
            table.overwrite(
                totals.withColumn(
                    "avg_price", rounded_ratio("revenue", "line_count", 2)
                ),
                batch_id,
            )

    valid_items = order_items.filter(col("order_id").isNotNull() & (col("price") >= 0))
    return start(
        deduplicate_stream(valid_items),
        warehouse,
        "category_revenue",
        process_batch,
        "update",
        every,
    )
