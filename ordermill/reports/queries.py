"""Entry points that run each report against a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.functions.amounts import cast_decimals_to_double
from ordermill.models.orders import customer_stats
from ordermill.models.queries import read_order_metrics
from ordermill.reports import categories, customers, delivery, orders
from ordermill.sources.tables import read_raw, read_table


def customer_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue growth and new, returning and cumulative customer counts per month."""
    return cast_decimals_to_double(
        customers.customer_growth(read_order_metrics(spark, data_dir))
    )


def person_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifetime value and segment per person, across all their accounts."""
    metrics = read_order_metrics(spark, data_dir)
    return cast_decimals_to_double(
        customers.person_lifetime_value(
            metrics, *read_raw(spark, data_dir, "customers")
        )
    )


def cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue and retention for each first-purchase cohort."""
    return cast_decimals_to_double(
        customers.cohort_revenue(read_order_metrics(spark, data_dir))
    )


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer transitions between value segments per month."""
    return customers.segment_migration(read_order_metrics(spark, data_dir))


def lifetime_value_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue distribution across customer lifetime value deciles."""
    return cast_decimals_to_double(
        customers.lifetime_value_deciles(
            customer_stats(read_order_metrics(spark, data_dir))
        )
    )


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's exact distinct buyer count over a trailing 30-day window."""
    return customers.rolling_active_customers(*read_raw(spark, data_dir, "orders"))


def top_categories_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten categories by revenue for each month."""
    tables = read_raw(spark, data_dir, "orders", "order_items", "products")
    return cast_decimals_to_double(categories.top_categories_by_month(*tables))


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cube of revenue and distinct order counts over month, state and category."""
    tables = read_raw(spark, data_dir, "orders", "order_items", "customers", "products")
    return cast_decimals_to_double(categories.sales_cube(*tables))


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of categories bought in the same order."""
    return categories.frequent_category_sets(
        *read_raw(spark, data_dir, "order_items", "products")
    )


def delivery_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean, median and p90 delivery days and the late delivery percentage per customer state."""
    return cast_decimals_to_double(
        delivery.delivery_by_state(*read_raw(spark, data_dir, "orders", "customers"))
    )


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, average delivery time and average review score per seller."""
    tables = read_raw(spark, data_dir, "order_items", "orders", "sellers", "reviews")
    return cast_decimals_to_double(delivery.seller_scorecard(*tables))


def seller_shipping_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late shipment rate and average hours late per seller."""
    items = read_table(spark, data_dir, "raw_order_items")
    updates = read_table(spark, data_dir, "order_updates")
    return cast_decimals_to_double(delivery.shipping_compliance(items, updates))


def review_score_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review scores by days from promised to actual delivery."""
    return cast_decimals_to_double(
        delivery.review_score_by_delay(*read_raw(spark, data_dir, "reviews", "orders"))
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and durations of order status transitions, flagging those that are out of sequence."""
    return cast_decimals_to_double(
        orders.status_transitions(read_table(spark, data_dir, "order_updates"))
    )


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment value, share and mean installments by payment method and purchase month."""
    return cast_decimals_to_double(
        orders.payment_mix(*read_raw(spark, data_dir, "payments", "orders"))
    )
