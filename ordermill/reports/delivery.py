"""Delivery performance reports by state and seller, and review scores by delivery delay."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from ordermill.functions.amounts import percentage, rounded_mean, rounded_ratio
from ordermill.functions.times import calendar_days, elapsed_seconds, parse_timestamp
from ordermill.models.dimensions import get_seller_states, with_customer_state
from ordermill.models.orders import delivery_days, delivery_time, promised_time
from ordermill.operators.combine import union_all
from ordermill.operators.lookup import lookup_join
from ordermill.operators.ordering import value_at_position


def delivery_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return mean, median and p90 delivery days and the late percentage of delivered orders per customer state.

    The percentiles are exact, computed from a histogram of delivery days per state.
    """
    deliveries = (
        orders.filter(col("order_status") == "delivered")
        .select(
            "customer_id",
            delivery_days().alias("days"),
            (calendar_days(promised_time(), delivery_time()) > 0).alias("is_late"),
        )
        .filter(col("days").isNotNull())
    )
    state_window = Window.partitionBy("customer_state")
    histogram = (
        with_customer_state(deliveries, customers)
        .groupBy("customer_state", "days")
        .agg(
            count("*").alias("orders"),
            count("is_late").alias("promised"),
            count_if("is_late").alias("late"),
        )
        .withColumn(
            "rows_before",
            F.sum("orders").over(state_window.orderBy("days")) - col("orders"),
        )
        .withColumn("state_orders", F.sum("orders").over(state_window))
    )
    return histogram.groupBy("customer_state").agg(
        F.sum("orders").alias("deliveries"),
        rounded_ratio("sum(days * orders)", "sum(orders)", 1).alias("avg_days"),
        value_at_position(expr("(state_orders + 1) div 2"), "days", "orders").alias(
            "median_days"
        ),
        value_at_position(
            expr("(9 * state_orders + 9) div 10"), "days", "orders"
        ).alias("p90_days"),
        percentage("sum(late)", "sum(promised)", 1).alias("late_pct"),
    )


def seller_scorecard(
    items: DataFrame, orders: DataFrame, sellers: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return revenue per seller, with averages of each order's longest delivery time and lowest review score."""
    valid_items = items.dropna(subset=["order_id", "seller_id"]).filter(
        col("price") >= 0
    )
    seller_orders = valid_items.groupBy("seller_id", "order_id").agg(
        count("*").alias("line_count"), F.sum("price").alias("revenue")
    )
    deliveries = orders.select("order_id", delivery_days().alias("days"))
    order_outcomes = (
        union_all(
            [
                deliveries,
                _filter_valid_scores(reviews).select("order_id", "review_score"),
            ]
        )
        .groupBy("order_id")
        .agg(F.max("days").alias("days"), F.min("review_score").alias("score"))
    )
    seller_totals = (
        lookup_join(seller_orders, order_outcomes, "order_id", sample_from=valid_items)
        .groupBy("seller_id")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum("revenue").alias("revenue"),
            count("*").alias("orders"),
            rounded_mean("days", 1).alias("avg_delivery_days"),
            rounded_mean("score", 2).alias("avg_review_score"),
        )
    )
    return get_seller_states(sellers).join(seller_totals, "seller_id", "right")


def shipping_compliance(items: DataFrame, updates: DataFrame) -> DataFrame:
    """Return shipped and late order counts, late percentage and average hours late per seller.

    The ship time is an order's first 'shipped' event in the change log. The deadline is the earliest
    shipping limit among the seller's items in that order.
    """
    is_shipped = (col("order_status") == "shipped") & ~col("is_deleted")
    shipments = (
        updates.filter(is_shipped)
        .groupBy("order_id")
        .agg(F.min("changed_at").alias("shipped_at"))
    )
    item_deadlines = items.select(
        "order_id", "seller_id", "shipping_limit_date"
    ).dropna()
    delay_seconds = elapsed_seconds(
        parse_timestamp("shipping_limit_date"), col("shipped_at")
    )
    return (
        lookup_join(item_deadlines, shipments, "order_id", "inner")
        .groupBy("seller_id", "order_id")
        .agg(F.max(delay_seconds).alias("overrun"))
        .dropna(subset="overrun")
        .groupBy("seller_id")
        .agg(
            count("*").alias("shipped_orders"),
            count_if(col("overrun") > 0).alias("late_orders"),
            percentage("count_if(overrun > 0)", "count(*)", 1).alias("late_pct"),
            rounded_ratio(
                "sum(greatest(overrun, 0))", "3600 * count_if(overrun > 0)", 1
            ).alias("avg_hours_late"),
        )
    )


def review_score_by_delay(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate review scores by days from promised to actual delivery. Unknown delays are grouped under null."""
    delays = orders.groupBy("order_id").agg(
        F.max(calendar_days(promised_time(), delivery_time())).alias("delay_days")
    )
    scores = _filter_valid_scores(reviews).distinct().select("order_id", "review_score")
    return (
        lookup_join(scores, delays, "order_id", sample_from=reviews)
        .groupBy("delay_days")
        .agg(
            count("*").alias("reviews"),
            rounded_mean("review_score", 2).alias("avg_score"),
            count_if(col("review_score") == 1).alias("one_star"),
        )
    )


def _filter_valid_scores(reviews: DataFrame) -> DataFrame:
    return reviews.filter(col("review_score").between(1, 5))
