"""Queries that run the ML models on a directory of source tables.

Queries with a `cutoff` train only on data before that date and return actuals alongside the predictions.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordermill.learning import anomalies, customers, delivery, forecast, products
from ordermill.sources.tables import read_raw


def delivery_days_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 7, 1)
) -> DataFrame:
    """Return predicted and actual delivery days for orders placed on or after `cutoff`."""
    tables = read_raw(spark, data_dir, "orders", "order_items", "customers", "sellers")
    return delivery.predict_delivery_days(*tables, cutoff)


def repeat_purchase_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 10, 1)
) -> DataFrame:
    """Predict each customer's probability of ordering again within 90 days of `cutoff`."""
    return customers.predict_repeat_purchases(
        *read_raw(spark, data_dir, "orders"), cutoff
    )


def customer_value_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into three segments by recency, frequency and monetary value (RFM)."""
    return customers.cluster_by_value(
        *read_raw(spark, data_dir, "orders", "order_items")
    )


def category_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories for uncategorised products and for a holdout set used to evaluate accuracy."""
    return products.impute_categories(*read_raw(spark, data_dir, "products"))


def daily_orders_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 10, 1)
) -> DataFrame:
    """Return forecast and actual daily orders per state for the four weeks starting at `cutoff`."""
    return forecast.forecast_daily_orders(
        *read_raw(spark, data_dir, "orders", "customers"), cutoff
    )


def order_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order's anomaly score from value, freight, payments and timing, and report what drives it."""
    return anomalies.score_orders(
        *read_raw(spark, data_dir, "orders", "order_items", "payments")
    )
