"""Repeat purchase prediction and customer segmentation."""

from datetime import date, timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    floor,
    lit,
    log,
    log1p,
    stddev_pop,
    struct,
    unix_date,
    when,
)

from ordermill.functions.times import day_of
from ordermill.models.orders import purchase_time, aggregate_order_items
from ordermill.session import map_concurrently
from ordermill.sources.scratch import materialize, materialized

L2_PENALTY = 1e-4
RECENCY_WINDOW_DAYS = (30, 90, 270)
# Width, in standard deviations, of the grid cells used to pre-aggregate customers before clustering.
GRID_STEP = 0.1
KMEANS_NUM_INITS = 4


def predict_repeat_purchases(
    orders: DataFrame, cutoff: date, horizon_days: int = 90
) -> DataFrame:
    """Predict the `probability` that each customer seen before `cutoff` buys again within the next `horizon_days`.

    The logistic regression is trained on a snapshot from one horizon earlier, whose labels are known by
    `cutoff`. The returned `bought_again` is the actual outcome, for evaluation only, and is not a model input.
    """
    purchases = orders.select(
        "order_id", "customer_id", day_of(purchase_time()).alias("day")
    ).dropna()
    cutoffs = {"then": cutoff - timedelta(days=horizon_days), "now": cutoff}

    def aggregate_order_as_of(as_of_date: date) -> Column:
        age_days = datediff(lit(as_of_date), "day")
        in_horizon = (age_days <= 0) & (age_days > -horizon_days)
        return struct(
            F.max(when(age_days > 0, age_days)).alias("age"),
            bool_or(in_horizon).alias("is_ahead"),
        )

    snapshots = materialize(
        purchases.groupBy("customer_id", "order_id")
        .agg(
            *(
                aggregate_order_as_of(as_of_date).alias(name)
                for name, as_of_date in cutoffs.items()
            )
        )
        .groupBy("customer_id")
        .agg(*(_aggregate_customer_features(col(name)).alias(name) for name in cutoffs))
    )
    training_df, scoring_df = (
        snapshots.select("customer_id", f"{name}.*")
        .filter(col("past_orders") > 0)
        .withColumns(
            {
                "features": array_to_vector("features"),
                "label": col("bought_again").cast("double"),
            }
        )
        for name in cutoffs
    )
    example_count, positive_count = training_df.agg(
        count("*"), count_if("bought_again")
    ).first()
    if 0 < positive_count < example_count:
        # With so few features, IRLS converges in a few passes, whereas L-BFGS needs dozens.
        model = GeneralizedLinearRegression(
            family="binomial", regParam=L2_PENALTY, tol=1e-3
        ).fit(training_df)
        scoring_df = model.transform(scoring_df)
        probability = F.round("prediction", 4)
    else:
        probability = lit((positive_count + 1) / (example_count + 2))
    return scoring_df.select(
        "customer_id", "past_orders", "bought_again", probability.alias("probability")
    )


def _aggregate_customer_features(order: Column) -> Column:
    """Aggregate a customer's orders into frequency, recency and tenure features and a repeat purchase label."""
    age_days = order["age"]
    order_count = count(age_days)
    recent_counts = [
        count_if(age_days <= window_days) for window_days in RECENCY_WINDOW_DAYS
    ]
    features = [
        log1p(feature)
        for feature in (order_count, F.min(age_days), F.max(age_days), *recent_counts)
    ]
    return struct(
        order_count.alias("past_orders"),
        bool_or(order["is_ahead"]).alias("bought_again"),
        array(*features, (order_count > 1).cast("double")).alias("features"),
    )


def cluster_by_value(
    orders: DataFrame, items: DataFrame, num_clusters: int = 3
) -> DataFrame:
    """Segment customers by k-means on log value, log order count and recency; `cluster` 1 has the lowest mean value.

    K-means is fitted with several initializations on weighted grid cells, whose number grows slowly with the
    customer count. Each customer is then assigned to the nearest centroid of the best model.
    """
    purchases = orders.select(
        "order_id", "customer_id", day_of(purchase_time()).alias("day")
    ).dropna()
    customers = materialize(
        aggregate_order_items(
            purchases,
            items.filter(col("price") >= 0),
            ("order_id", "customer_id"),
            F.max("day").alias("day"),
        )
        .groupBy("customer_id")
        .agg(
            F.sum("total_value").cast("double").alias("lifetime_value"),
            count("*").alias("total_orders"),
            unix_date(F.max("day")).alias("last_day"),
        )
    )
    features = [log1p("lifetime_value"), log("total_orders"), -col("last_day")]
    stat_exprs = (struct(avg(feature), stddev_pop(feature)) for feature in features)
    latest_day, *stats = customers.agg(F.max("last_day"), *stat_exprs).first()
    scaled = [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(features, stats)
        if (stddev or 0) > 1e-9
    ]
    with_recency = customers.withColumn(
        "recency_days", lit(latest_day).cast("int") - col("last_day")
    )
    columns = ["customer_id", "lifetime_value", "total_orders", "recency_days"]
    if not scaled:
        return with_recency.select(*columns, lit(1).alias("cluster"))

    grid = customers.groupBy(
        *(floor(value / GRID_STEP).alias(f"cell_{i}") for i, value in enumerate(scaled))
    ).agg(
        array_to_vector(array(*map(avg, scaled))).alias("features"),
        count("*").alias("weight"),
    )
    with materialized(grid) as cells:
        k = min(num_clusters, cells.count())
        estimators = [
            KMeans(
                k=k,
                weightCol="weight",
                initMode="random",
                seed=seed,
                maxIter=40,
                tol=0.003,
            )
            for seed in range(KMEANS_NUM_INITS)
        ]
        models = map_concurrently(
            orders.sparkSession, lambda estimator: estimator.fit(cells), estimators
        )
        best_model = min(models, key=lambda model: model.summary.trainingCost)
    clustered = best_model.transform(
        with_recency.withColumn("features", array_to_vector(array(*scaled)))
    )
    cluster_means = clustered.groupBy("prediction").agg(
        avg("lifetime_value").alias("mean")
    )
    ranked_clusters = lit(
        [
            row.prediction
            for row in cluster_means.orderBy("mean", "prediction").take(num_clusters)
        ]
    )
    return clustered.select(
        *columns,
        array_position(ranked_clusters, col("prediction")).cast("int").alias("cluster"),
    )
