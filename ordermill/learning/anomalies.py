"""Multivariate anomaly detection for orders, including those whose features all pass their individual checks."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    concat_ws,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    log1p,
    percentile,
    rint,
    signum,
    sqrt,
    struct,
    try_divide,
    when,
)

from ordermill.functions.amounts import sum_or_zero
from ordermill.functions.columns import explode_rows
from ordermill.functions.times import calendar_days
from ordermill.models.orders import delivery_days, promised_time, purchase_time
from ordermill.operators.combine import union_all
from ordermill.sources.scratch import materialize

# Minimum scale for each log-transformed feature. The floor matters for near-constant features, such as
# the ratio of paid to billed amount, where any deviation would otherwise give an infinite z-score.
MIN_FEATURE_SCALES = {
    "order_value": 0.2,
    "freight": 0.2,
    "items": 0.5,
    "paid_share": 0.03,
    "payments": 0.25,
    "installments": 0.6,
    "delivery_days": 0.2,
    "promised_days": 0.2,
}
# Clip z-scores to this magnitude when estimating correlations, so outliers don't distort the estimate.
Z_SCORE_CLIP = 3.0
SHRINKAGE = 0.05
ANOMALY_THRESHOLD = 6.0


def build_order_features(
    orders: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Compute value, freight, item count, payment and delivery features for each order ID in `orders`."""
    combined = union_all(
        [
            orders.select(
                "order_id",
                lit("order").alias("side"),
                delivery_days().alias("delivery_days"),
                calendar_days(purchase_time(), promised_time()).alias("promised_days"),
            ),
            items.select(
                "order_id", lit("item").alias("side"), "price", "freight_value"
            ),
            payments.select(
                "order_id",
                lit("payment").alias("side"),
                "payment_value",
                "installments",
            ),
        ]
    )
    source = F.col("side")
    value, freight, paid = (
        sum_or_zero(name).cast("double")
        for name in ("price", "freight_value", "payment_value")
    )
    return (
        combined.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            bool_or(source == "order").alias("is_known"),
            value.alias("order_value"),
            freight.alias("freight"),
            count_if(source == "item").alias("items"),
            try_divide(paid, value + freight).alias("paid_share"),
            count_if(source == "payment").alias("payments"),
            *(
                F.max(name).alias(name)
                for name in ("installments", "delivery_days", "promised_days")
            ),
        )
        .filter("is_known")
        .drop("is_known")
    )


def score_orders(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Return each order's features, `anomaly_score`, top contributor (`main_factor`) and `is_anomaly` flag.

    The score is a robust Mahalanobis distance: it increases both with a feature's deviation from the median
    and with unusual combinations, such as high freight for one item. Missing features are imputed with the median.
    `odd_figures` lists univariate outliers; an anomaly with none is purely multivariate.
    Fitting takes two aggregation passes, and the model is an 8x8 precision matrix.
    """
    features = materialize(build_order_features(orders, items, payments))
    log_features = {
        name: signum(name) * log1p(F.abs(F.col(name).cast("double")))
        for name in MIN_FEATURE_SCALES
    }
    quartiles = _compute_quartiles(features, log_features)
    z_exprs = {
        f"z_{name}": _robust_z_score(col, quartiles.get(name), MIN_FEATURE_SCALES[name])
        for name, col in log_features.items()
    }
    standardized = materialize(
        features.withColumns(z_exprs).withColumns(
            {name: _dampen_distance(name) for name in z_exprs}
        )
    )
    z_scores = [F.col(f"z_{name}") for name in log_features]
    precision = np.linalg.inv(_estimate_correlation_matrix(standardized, z_scores))

    # A feature's standardized residual is its deviation from the value predicted by the other features,
    # measured in conditional standard deviations.
    weighted_sums = {
        f"pull_{name}": expr(
            " + ".join(
                f"{weight:.9e} * z_{other}"
                for weight, other in zip(weights, log_features)
            )
        )
        for name, weights in zip(log_features, precision)
    }
    residuals = [
        struct(
            (F.abs(f"pull_{name}") / float(np.sqrt(precision_diag))).alias("surprise"),
            lit(name).alias("name"),
        )
        for name, precision_diag in zip(log_features, precision.diagonal())
    ]
    univariate_outliers = [
        when(F.abs(f"z_{name}") > Z_SCORE_CLIP, name) for name in log_features
    ]
    squared_distance = sum(
        F.col(f"z_{name}") * F.col(f"pull_{name}") for name in log_features
    )
    return (
        standardized.withColumns(weighted_sums)
        .select(
            *features.columns,
            F.round(sqrt(greatest(squared_distance, lit(0.0))), 3).alias(
                "anomaly_score"
            ),
            greatest(*residuals)["name"].alias("main_factor"),
            concat_ws(",", *univariate_outliers).alias("odd_figures"),
        )
        .withColumn("is_anomaly", F.col("anomaly_score") >= ANOMALY_THRESHOLD)
    )


def _compute_quartiles(
    features: DataFrame, log_features: dict[str, Column]
) -> dict[str, list[float] | None]:
    """Compute the quartiles of each log-transformed feature from a histogram with a bin width of 0.01.

    Both the histogram size and the result are independent of partitioning.
    """
    binned = features.select(
        explode_rows(
            {"name": lit(name), "step": rint(col * 100)}
            for name, col in log_features.items()
        )
    )
    histogram = binned.groupBy("name", "step").agg(count("*").alias("rows"))
    quartiles = percentile(F.col("step") / 100, [0.25, 0.5, 0.75], F.col("rows"))
    return dict(histogram.groupBy("name").agg(quartiles).collect())


def _robust_z_score(
    value: Column, quartiles: list[float] | None, min_scale: float
) -> Column:
    q1, median, q3 = quartiles or (0.0, 0.0, 0.0)
    # The interquartile range of a normal distribution is 1.349 standard deviations.
    return coalesce(
        (value - median) * (1 / max((q3 - q1) / 1.349, min_scale)), lit(0.0)
    )


def _dampen_distance(z_score_col: str) -> Column:
    """Log-scale a z-score beyond the anomaly threshold, so one extreme feature doesn't outweigh several outliers."""
    magnitude = F.abs(z_score_col)
    dampened = signum(z_score_col) * (
        ANOMALY_THRESHOLD + log1p(magnitude - ANOMALY_THRESHOLD)
    )
    return when(magnitude > ANOMALY_THRESHOLD, dampened).otherwise(F.col(z_score_col))


def _estimate_correlation_matrix(
    standardized: DataFrame, z_scores: list[Column]
) -> np.ndarray:
    """Estimate the median-centered correlation matrix, with shrinkage toward the identity to keep it invertible."""
    clipped = standardized.select(
        *(
            least(greatest(z, lit(-Z_SCORE_CLIP)), lit(Z_SCORE_CLIP)).alias(f"c{i}")
            for i, z in enumerate(z_scores)
        )
    )
    rows, columns = np.triu_indices(len(z_scores))
    moments = np.zeros((len(z_scores), len(z_scores)))
    moments_df = clipped.selectExpr(
        *(f"zeroifnull(avg(c{row} * c{column}))" for row, column in zip(rows, columns))
    )
    moments[rows, columns] = moments[columns, rows] = list(moments_df.first())
    scales = np.sqrt(np.maximum(moments.diagonal(), 1e-12))
    correlations = (1 - SHRINKAGE) * moments / np.outer(scales, scales)
    np.fill_diagonal(correlations, 1.0)
    return correlations
