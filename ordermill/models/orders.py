"""Order facts built from the unfiltered raw tables, with customer and monthly aggregates.

Results match a row-level join of orders to items, including fan-out from duplicate rows. To avoid running that
join, items are pre-aggregated per order and each order row is joined to a single total.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from ordermill.functions.amounts import TOTAL_DECIMAL_TYPE, rounded_mean
from ordermill.functions.times import calendar_days, month_start, parse_timestamp
from ordermill.models.dimensions import CATEGORY_COLUMN, with_category
from ordermill.models.domain import DEFAULT_SEGMENT_THRESHOLDS, SegmentThresholds
from ordermill.operators.lookup import salted_join_and_aggregate

ORDER_KEY = ("order_id", "customer_id", "order_status", "order_purchase_timestamp")


def purchase_time() -> Column:
    """Parse the purchase timestamp of a raw order."""
    return parse_timestamp("order_purchase_timestamp")


def delivery_time() -> Column:
    """Parse the delivery timestamp of a raw order."""
    return parse_timestamp("order_delivered_customer_date")


def promised_time() -> Column:
    """Parse the estimated delivery date of a raw order."""
    return parse_timestamp("order_estimated_delivery_date")


def delivery_days() -> Column:
    """Return the calendar days from purchase to delivery for a raw order."""
    return calendar_days(purchase_time(), delivery_time())


def select_order_headers(orders: DataFrame) -> DataFrame:
    """Select the key columns and `delivery_days` from raw orders with a non-null `order_id`."""
    return orders.filter(col("order_id").isNotNull()).select(
        "order_id",
        "customer_id",
        "order_status",
        purchase_time().alias("order_purchase_timestamp"),
        delivery_days().alias("delivery_days"),
    )


def get_order_months(orders: DataFrame) -> DataFrame:
    """Return the `month` of each order's earliest purchase timestamp, dropping orders without one."""
    return (
        orders.groupBy("order_id")
        .agg(month_start(F.min(purchase_time())).alias("month"))
        .dropna()
    )


def aggregate_order_categories(
    items: DataFrame, products: DataFrame, how: str = "left"
) -> DataFrame:
    """Compute `line_count` and `revenue` per order and category. Use how='inner' to drop uncategorised items."""
    line_items = items.filter(col("order_id").isNotNull()).select(
        "order_id", "product_id", "price"
    )
    return (
        with_category(line_items, products, how)
        .groupBy("order_id", CATEGORY_COLUMN)
        .agg(count("*").alias("line_count"), F.sum("price").alias("revenue"))
    )


def aggregate_order_items(
    headers: DataFrame, items: DataFrame, grain: tuple[str, ...], *extra_aggs: Column
) -> DataFrame:
    """Compute `total_value`, `items_count` and `extra_aggs` at the given `grain`, dropping orders without items."""
    totals = (
        items.filter(col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.sum(col("price").try_cast("decimal(18,2)")).alias("value"),
            count("order_item_id").alias("items"),
        )
    )
    aggs = [
        F.sum("value").cast(TOTAL_DECIMAL_TYPE).alias("total_value"),
        F.sum("items").alias("items_count"),
        *extra_aggs,
    ]
    # The totals grow with the number of orders, so force a sort-merge join rather than a broadcast.
    return salted_join_and_aggregate(
        headers,
        totals.hint("merge"),
        "order_id",
        lambda df: df.groupBy(*grain).agg(*aggs),
    )


def order_metrics(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Compute value, item count and delivery days per order. Conflicting delivery days resolve to the maximum."""
    max_delivery_days = F.max("delivery_days").alias("delivery_days")
    return aggregate_order_items(
        select_order_headers(orders), order_items, ORDER_KEY, max_delivery_days
    )


def customer_stats(
    metrics: DataFrame, thresholds: SegmentThresholds = DEFAULT_SEGMENT_THRESHOLDS
) -> DataFrame:
    """Aggregate `order_metrics` into order count, lifetime value, mean delivery days and segment per account."""
    lifetime_value = F.sum("total_value").cast(TOTAL_DECIMAL_TYPE)
    return metrics.groupBy("customer_id").agg(
        count("*").alias("total_orders"),
        lifetime_value.alias("lifetime_value"),
        rounded_mean("delivery_days", 1)
        .cast("decimal(9,1)")
        .alias("avg_delivery_days"),
        thresholds.of(lifetime_value).alias("customer_segment"),
    )


def aggregate_customer_months(metrics: DataFrame) -> DataFrame:
    """Compute `revenue` and `total_orders` per account and purchase `month`. Even skewed accounts yield few rows."""
    return metrics.groupBy(
        "customer_id", month_start("order_purchase_timestamp").alias("month")
    ).agg(F.sum("total_value").alias("revenue"), count("*").alias("total_orders"))


def monthly_revenue(metrics: DataFrame) -> DataFrame:
    """Aggregate `order_metrics` into revenue, distinct customer count and order count per purchase month."""
    return (
        aggregate_customer_months(metrics)
        .groupBy("month")
        .agg(
            F.sum("revenue").cast(TOTAL_DECIMAL_TYPE).alias("revenue"),
            count("customer_id").alias("unique_customers"),
            F.sum("total_orders").alias("total_orders"),
        )
    )
