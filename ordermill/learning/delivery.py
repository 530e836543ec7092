"""Delivery time prediction from features available when an order is placed."""

from datetime import date

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expm1,
    greatest,
    lit,
    log1p,
    month,
    struct,
    when,
    zeroifnull,
)

from ordermill.functions.times import calendar_days, day_of
from ordermill.models.cleaning import filter_unique_keys
from ordermill.models.dimensions import get_seller_states, with_customer_state
from ordermill.models.orders import delivery_time, promised_time, purchase_time
from ordermill.operators.lookup import lookup_join
from ordermill.sources.scratch import materialize

FEATURE_COLUMNS = [
    "log_promised",
    "has_promise",
    "customer_state",
    "same_state",
    "month",
]
NUM_HASH_FEATURES = 512
L2_PENALTY = 0.01
# Shrinkage prior: a seller's mean residual gets 50% weight at this many delivered orders.
SELLER_PRIOR_ORDERS = 5


def predict_delivery_days(
    orders: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    cutoff: date,
) -> DataFrame:
    """Train on orders delivered before `cutoff` and return `predicted_days` for those purchased on or after it.

    Fits a single-pass ridge regression on promised days, route and month, then adds each seller's shrunken mean
    residual, which scales to any number of sellers. Both steps use log-transformed days, so a few very slow
    deliveries don't inflate the predictions. Orders with duplicate IDs are excluded.
    """
    examples = materialize(_build_examples(orders, items, customers, sellers))
    is_training = col("actual_days").isNotNull() & (col("delivered") < lit(cutoff))
    is_scoring = col("purchased") >= lit(cutoff)
    # Pre-aggregate orders with identical features, so the training set grows slowly with the order count.
    grouped = examples.filter(is_training).groupBy(FEATURE_COLUMNS)
    training_df = materialize(
        grouped.agg(avg("label").alias("label"), F.count("*").alias("orders"))
    )
    count, mean, stddev = training_df.agg(
        F.count("*"), avg("label"), F.stddev("label")
    ).first()
    if (stddev or 0) < 1e-9:
        fallback_days = expm1(lit(mean) if count else col("log_promised"))
        return examples.filter(is_scoring).select(
            "order_id", "actual_days", fallback_days.alias("predicted_days")
        )

    hasher = FeatureHasher(
        inputCols=FEATURE_COLUMNS,
        categoricalCols=["month"],
        numFeatures=NUM_HASH_FEATURES,
        outputCol="features",
    )
    model = LinearRegression(
        regParam=L2_PENALTY, solver="normal", weightCol="orders"
    ).fit(hasher.transform(training_df))
    scored = model.transform(hasher.transform(examples))
    effects = (
        scored.filter(is_training)
        .groupBy("seller_id")
        .agg(
            (
                F.sum(col("label") - col("prediction"))
                / (F.count("*") + SELLER_PRIOR_ORDERS)
            ).alias("effect")
        )
    )
    predictions = scored.filter(is_scoring).select(
        "order_id", "seller_id", "actual_days", "prediction"
    )
    days = greatest(expm1(col("prediction") + zeroifnull("effect")), lit(0.0))
    return lookup_join(predictions, effects, "seller_id").select(
        "order_id", "actual_days", F.round(days, 2).alias("predicted_days")
    )


def _build_examples(
    orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame
) -> DataFrame:
    order_dates = orders.select(
        "order_id",
        "customer_id",
        day_of(purchase_time()).alias("purchased"),
        day_of(delivery_time()).alias("delivered"),
        day_of(promised_time()).alias("promised"),
    )
    unique_orders = filter_unique_keys(
        with_customer_state(order_dates, customers), "order_id"
    ).dropna(subset="purchased")
    # Attribute each order to the seller of its first item.
    first_sellers = (
        items.dropna(subset=["order_id", "seller_id"])
        .groupBy("order_id")
        .agg(F.min(struct("order_item_id", "seller_id")).seller_id.alias("seller_id"))
    )
    order_sellers = lookup_join(
        first_sellers, get_seller_states(sellers), "seller_id", sample_from=items
    )
    actual_days = calendar_days("purchased", "delivered")
    promised_days = calendar_days("purchased", "promised")
    return unique_orders.join(order_sellers, "order_id", "left").select(
        "order_id",
        "seller_id",
        "customer_state",
        "purchased",
        "delivered",
        when(actual_days >= 0, actual_days).alias("actual_days"),
        when(actual_days >= 0, log1p(actual_days)).alias("label"),
        log1p(greatest(promised_days, lit(0))).alias("log_promised"),
        coalesce(promised_days >= 0, lit(False)).alias("has_promise"),
        (col("customer_state") == col("seller_state")).alias("same_state"),
        month("purchased").alias("month"),
    )
