"""Entry points that run the models on a directory of source tables.

Functions that write take the warehouse location as `target`, which defaults to a new directory under the shared
checkpoint directory. Amounts are stored as exact decimals and cast to doubles in the returned DataFrames.
"""

from pyspark.sql import DataFrame, SparkSession

from ordermill.functions.amounts import cast_decimals_to_double
from ordermill.models import cleaning, history, orders
from ordermill.sources.tables import read_raw, read_table, table_path
from ordermill.sources.warehouse import Warehouse


def read_order_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order metrics from `data_dir` for downstream reports, without writing them."""
    return orders.order_metrics(*read_raw(spark, data_dir, "orders", "order_items"))


def order_metrics(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write each order's value, item count and calendar days to delivery."""
    metrics = read_order_metrics(spark, data_dir)
    return cast_decimals_to_double(
        Warehouse(spark, target).publish("order_metrics", metrics)
    )


def customer_stats(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write each account's order count, lifetime value, mean delivery time and value segment."""
    stats = orders.customer_stats(read_order_metrics(spark, data_dir))
    return cast_decimals_to_double(
        Warehouse(spark, target).publish("customer_stats", stats)
    )


def monthly_revenue(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write revenue, distinct customer count and order count per purchase month."""
    monthly_totals = orders.monthly_revenue(read_order_metrics(spark, data_dir))
    return cast_decimals_to_double(
        Warehouse(spark, target).publish("monthly_revenue", monthly_totals)
    ).orderBy("month")


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into customers by shared person ids."""
    return cleaning.build_identity_clusters(*read_raw(spark, data_dir, "customers"))


def order_status_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 status history of each order in the change log."""
    status_history = history.build_status_history(
        read_table(spark, data_dir, "order_updates")
    )
    return Warehouse(spark, target).publish("order_status_history", status_history)
