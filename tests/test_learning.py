"""Tests that the ML models beat simple baselines on holdout data, avoid data leakage, and handle dirty data."""

import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from ordermill.learning import (
    anomalies,
    customers,
    delivery,
    forecast,
    products,
    queries,
)
from ordermill.models.orders import purchase_time
from ordermill.models.sql import MODEL_CTES
from ordermill.sources.tables import read_raw
from tests.support import (
    assert_matches_sql,
    assert_rows,
    create_source_df,
    item,
    order,
    run_sql,
    write_data_folder,
)

OCTOBER = date(2024, 10, 1)
JULY = date(2024, 7, 1)

# Per model: reference SQL for its deterministic columns, and a range check for its prediction column.
DETERMINISTIC_CHECKS = {
    queries.delivery_days_model: (
        """SELECT order_id, if(days >= 0, days, NULL) AS actual_days
           FROM (FROM timed_orders QUALIFY count(order_id) OVER (PARTITION BY order_id) = 1)
           WHERE purchase_ts >= '2024-07-01'""",
        lambda days: 0 <= days < math.inf,
    ),
    queries.repeat_purchase_model: (
        """SELECT customer_id, count(DISTINCT order_id) FILTER (purchase_ts < '2024-10-01') AS past_orders,
                  bool_or(purchase_ts::DATE - DATE '2024-10-01' BETWEEN 0 AND 89) AS bought_again
           FROM timed_orders WHERE order_id NOTNULL AND customer_id NOTNULL GROUP BY ALL HAVING past_orders > 0""",
        lambda probability: 0 <= probability <= 1,
    ),
    queries.customer_value_clusters: (
        """SELECT customer_id, sum(price)::DOUBLE AS lifetime_value, count(DISTINCT order_id) AS total_orders,
                  (max(max(purchase_ts::DATE)) OVER () - max(purchase_ts::DATE))::INT AS recency_days
           FROM timed_orders JOIN raw_order_items USING (order_id)
           WHERE customer_id NOTNULL AND purchase_ts NOTNULL AND price >= 0 GROUP BY customer_id""",
        lambda cluster: cluster in (1, 2, 3),
    ),
    queries.category_imputation: (
        """SELECT product_id, product_category_name AS known_category
           FROM (FROM raw_products QUALIFY count(product_id) OVER (PARTITION BY product_id) = 1)
           WHERE product_category_name ISNULL OR product_id[-1] IN ('0', '1', '2')""",
        lambda category: category is not None,
    ),
    queries.daily_orders_forecast: (
        """SELECT state AS customer_state, day, (
               SELECT count(DISTINCT order_id) FROM located_orders o
               WHERE o.state IS NOT DISTINCT FROM days.state AND purchase_ts::DATE = day
           ) AS actual_orders
           FROM (
               SELECT state, DATE '2024-10-01' + unnest(range(28))::INT AS day
               FROM (SELECT DISTINCT state FROM located_orders WHERE order_id NOTNULL AND purchase_ts < '2024-10-01')
           ) days""",
        lambda orders: 0 <= orders < math.inf,
    ),
}


def to_pandas(df):
    return pd.DataFrame(df.collect(), columns=df.columns)


def assert_rows_and_range(spark, data_dir, model):
    reference_sql, is_valid_prediction = DETERMINISTIC_CHECKS[model]
    result_df = model(spark, data_dir)
    assert_matches_sql(
        result_df.drop(result_df.columns[-1]), data_dir, f"{MODEL_CTES} {reference_sql}"
    )
    assert all(is_valid_prediction(row[-1]) for row in result_df.collect())


@pytest.mark.parametrize("model", DETERMINISTIC_CHECKS)
def test_every_expected_row_has_valid_prediction(spark, any_dir, model):
    assert_rows_and_range(spark, any_dir, model)


@pytest.mark.parametrize("model", DETERMINISTIC_CHECKS)
def test_models_run_on_minimal_dataset(spark, tmp_path, model):
    orders = [
        order("a", delivered="2024-01-12 10:00:00"),
        order("b", "c2", delivered="2024-01-19 10:00:00"),
    ]
    orders += [order("c", "c2", purchased="2024-09-30 10:00:00")]
    product_rows = [
        {"product_id": "p9", "product_category_name": "toys"},
        {"product_id": "p1"},
    ]
    data_dir = write_data_folder(
        tmp_path,
        raw_orders=orders,
        raw_order_items=[item("a"), item("c")],
        raw_products=product_rows,
    )
    assert_rows_and_range(spark, data_dir, model)


def test_delivery_predictions_beat_median_baseline(spark, sample_dir):
    sql = f"{MODEL_CTES} SELECT median(days) FROM timed_orders WHERE days >= 0 AND delivered_ts < '2024-07-01'"
    [(median,)] = run_sql(sample_dir, sql)[1]
    pdf = to_pandas(queries.delivery_days_model(spark, sample_dir)).dropna()
    assert (pdf.actual_days - pdf.predicted_days).abs().mean() <= 0.85 * (
        pdf.actual_days - median
    ).abs().mean()


def test_repeat_purchase_model_meets_auc_and_calibration_thresholds(spark, sample_dir):
    pdf = to_pandas(queries.repeat_purchase_model(spark, sample_dir))
    num_pos = pdf.bought_again.sum()
    num_neg = (~pdf.bought_again).sum()
    assert (
        pdf.probability.rank()[pdf.bought_again].sum() - num_pos * (num_pos + 1) / 2
    ) / num_pos / num_neg >= 0.78
    assert abs(pdf.probability.mean() - pdf.bought_again.mean()) <= 0.05


def test_clusters_are_compact_and_ordered_by_lifetime_value(spark, sample_dir):
    pdf = to_pandas(queries.customer_value_clusters(spark, sample_dir))
    features = np.column_stack(
        [np.log1p(pdf.lifetime_value), np.log(pdf.total_orders), pdf.recency_days]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[pdf.cluster == cluster].mean(axis=0) for cluster in (1, 2, 3)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) + 1 == pdf.cluster).mean() >= 0.97
    assert (
        squared_distances[np.arange(len(pdf)), pdf.cluster - 1].sum()
        <= 0.55 * (features**2).sum()
    )
    assert pdf.groupby("cluster").lifetime_value.mean().is_monotonic_increasing


@pytest.mark.parametrize("folder, accuracy", [("sample_dir", 0.55), ("full_dir", 0.7)])
def test_category_imputation_meets_holdout_accuracy(spark, request, folder, accuracy):
    pdf = to_pandas(
        queries.category_imputation(spark, request.getfixturevalue(folder))
    ).dropna()
    assert (pdf.known_category == pdf.predicted_category).mean() >= accuracy


def test_forecast_beats_seasonal_naive_baseline(spark, full_dir):
    sql = f"""{MODEL_CTES} SELECT (state, isodow(purchase_ts)), count(DISTINCT order_id) FROM located_orders
                    WHERE purchase_ts::DATE BETWEEN '2024-09-24' AND '2024-09-30' GROUP BY ALL"""
    last_week = dict(run_sql(full_dir, sql)[1])
    rows = queries.daily_orders_forecast(spark, full_dir).collect()
    naive_error = sum(
        abs(
            row.actual_orders
            - last_week.get((row.customer_state, row.day.isoweekday()), 0)
        )
        for row in rows
    )
    assert (
        sum(abs(row.actual_orders - row.forecast_orders) for row in rows)
        <= 0.9 * naive_error
    )


def test_forecast_is_robust_to_outliers():
    daily_counts = {day: 100 if day % 7 else 40 for day in range(-70, 0)}
    assert forecast.extrapolate_series(
        {**daily_counts, -3: 900, -9: 0}, 7
    ) == pytest.approx([40] + [100] * 6)


def test_forecast_includes_orders_older_than_six_months(spark):
    days = [f"2024-0{month}-{day}" for month in "123" for day in range(10, 29)]
    old_orders = [order(day, purchased=f"{day} 10:00:00") for day in days]
    forecast_df = forecast.forecast_daily_orders(
        create_source_df(spark, "raw_orders", *old_orders),
        create_source_df(spark, "raw_customers"),
        OCTOBER,
    )
    assert [0 < row.forecast_orders < 0.2 for row in forecast_df.collect()] == [
        True
    ] * 28


def test_forecast_handles_short_and_long_histories():
    def forecast_from_history(num_days):
        return forecast.extrapolate_series(
            {day: 100 if day % 7 else 40 for day in range(-num_days, 0)}, 2
        )

    assert forecast_from_history(3) == pytest.approx([100, 100])
    assert (
        forecast_from_history(21)
        == pytest.approx(forecast_from_history(700))
        == [40, 100]
    )


def test_future_outcomes_do_not_leak_into_predictions(spark, sample_dir):
    orders_df, items_df, customers_df, sellers_df = read_raw(
        spark, sample_dir, "orders", "order_items", "customers", "sellers"
    )
    past_orders_df = orders_df.where(purchase_time() < lit(OCTOBER))
    masked_columns = {
        name: when(purchase_time() < lit(JULY), col(name))
        for name in ("order_status", "order_delivered_customer_date")
    }
    for predict, masked_df, label_column in [
        (
            lambda df: customers.predict_repeat_purchases(df, OCTOBER),
            past_orders_df,
            "bought_again",
        ),
        (
            lambda df: forecast.forecast_daily_orders(df, customers_df, OCTOBER),
            past_orders_df,
            "actual_orders",
        ),
        (
            lambda df: delivery.predict_delivery_days(
                df, items_df, customers_df, sellers_df, JULY
            ),
            orders_df.withColumns(masked_columns),
            "actual_days",
        ),
    ]:
        assert_rows(
            predict(masked_df).drop(label_column),
            predict(orders_df).drop(label_column).collect(),
        )


def test_holdout_categories_do_not_leak_into_predictions(spark, sample_dir):
    (products_df,) = read_raw(spark, sample_dir, "products")
    relabelled_category = when(col("product_id").rlike("[012]$"), "other").otherwise(
        col("product_category_name")
    )
    baseline_df, relabelled_df = (
        products.impute_categories(df).drop("known_category")
        for df in (
            products_df,
            products_df.withColumn("product_category_name", relabelled_category),
        )
    )
    assert_rows(baseline_df, relabelled_df.collect())


def test_category_imputation_returns_null_without_training_data(spark):
    assert_rows(
        products.impute_categories(
            create_source_df(spark, "raw_products", {"product_id": "p"})
        ),
        [("p", None, None)],
    )


def test_flags_injected_anomalies_that_pass_quality_checks(spark, sample_dir):
    orders_df, items_df, payments_df = read_raw(
        spark, sample_dir, "orders", "order_items", "payments"
    )
    baseline_pdf = to_pandas(anomalies.score_orders(orders_df, items_df, payments_df))
    assert baseline_pdf.order_id.is_unique and baseline_pdf.is_anomaly.mean() < 0.05
    overpaid_id, high_freight_id = (
        baseline_pdf[baseline_pdf["items"] == 1].nsmallest(2, "anomaly_score").order_id
    )

    def add_amount(column, amount, *order_ids):
        return {
            column: col(column)
            + when(col("order_id").isin(*order_ids), amount).otherwise(0)
        }

    items_df = items_df.withColumns(add_amount("freight_value", 300, high_freight_id))
    payments_df = payments_df.withColumns(
        add_amount("payment_value", 300, high_freight_id, overpaid_id)
    )
    flagged_df = anomalies.score_orders(orders_df, items_df, payments_df).where(
        col("order_id").isin(overpaid_id, high_freight_id)
    )
    expected = [(overpaid_id, "paid_share", True), (high_freight_id, "freight", True)]
    assert_rows(flagged_df.select("order_id", "main_factor", "is_anomaly"), expected)


def test_every_order_has_finite_anomaly_score(spark, any_dir):
    scores_df = queries.order_anomaly_scores(spark, any_dir)
    order_ids_sql = "SELECT DISTINCT order_id FROM raw_orders WHERE order_id NOTNULL"
    assert_matches_sql(scores_df.select("order_id"), any_dir, order_ids_sql)
    assert all(0 <= row.anomaly_score < math.inf for row in scores_df.collect())


def test_anomaly_score_does_not_overflow_on_min_int(spark):
    orders_df = create_source_df(
        spark, "raw_orders", *({"order_id": order_id} for order_id in "abcde")
    )
    payments = [
        {"order_id": order_id, "installments": -(2**31) if order_id == "a" else 1}
        for order_id in "abcde"
    ]
    scores_df = anomalies.score_orders(
        orders_df,
        create_source_df(spark, "raw_order_items"),
        create_source_df(spark, "raw_payments", *payments),
    )
    assert_rows(
        scores_df.where("is_anomaly").select("order_id", "odd_figures"),
        [("a", "installments")],
    )
