"""Tests that sketch estimates stay within their error bounds and that samples are unbiased and deterministic."""

from bisect import bisect_left, bisect_right
from collections import Counter

from pyspark.sql.functions import col, when

from ordermill.models.sql import MODEL_CTES
from ordermill.quality import queries, sketches
from ordermill.sources.tables import read_raw
from tests.support import assert_rows, read_rows, run_sql


def read_non_null_values(data_dir, table, column):
    return [
        row[column]
        for row in read_rows(data_dir, f"raw_{table}")
        if row[column] is not None
    ]


def test_approx_unique_proportions_within_error_bounds(spark, any_dir):
    rows = queries.approx_unique_proportion(spark, any_dir).collect()
    assert len(rows) == 7
    for row in rows:
        values = read_non_null_values(any_dir, row.table_name, row.column_name)
        assert row.distinct_estimate <= row.value_count == len(values)
        assert abs(row.distinct_estimate - len(set(values))) <= max(
            2, 0.03 * len(set(values))
        )
        assert row.mostly_unique == (bool(values) and row.proportion >= 0.95)


def test_approx_customer_rollup_within_error_bounds(spark, any_dir):
    _, exact_counts = run_sql(
        any_dir,
        f"""{MODEL_CTES}
        SELECT grain, CASE WHEN grain <> 'all' THEN date_trunc(grain, purchase_ts)::DATE END,
               count(*), count(DISTINCT customer_id)
        FROM (SELECT *, unnest(['day', 'month', 'year', 'all']) AS grain FROM timed_orders)
        WHERE customer_id NOTNULL AND purchase_ts NOTNULL GROUP BY ALL""",
    )
    estimates = {
        row[:2]: row for row in queries.approx_customer_rollup(spark, any_dir).collect()
    }
    assert len(estimates) == len(exact_counts)
    for grain, period_start, row_count, customer_count in exact_counts:
        assert estimates[grain, period_start].order_rows == row_count
        assert abs(
            estimates[grain, period_start].customers_estimate - customer_count
        ) <= max(2, 0.05 * customer_count)


def test_approx_price_quantiles_within_error_bounds(spark, any_dir):
    sql = f"{MODEL_CTES} SELECT category, list(price::DOUBLE ORDER BY price) FROM categorised_items"
    prices_by_category = dict(
        run_sql(any_dir, f"{sql} WHERE price NOTNULL GROUP BY ALL")[1]
    )
    rows = queries.approx_price_quantiles(spark, any_dir).collect()
    assert len(rows) == len(prices_by_category)
    for row in rows:
        prices = prices_by_category[row.product_category_name]
        assert (row.line_count, row.min_price, row.max_price) == (
            len(prices),
            prices[0],
            prices[-1],
        )
        for name, quantile in sketches.PRICE_QUANTILES.items():
            min_rank = bisect_left(prices, row[name]) + 1
            max_rank = bisect_right(prices, row[name])
            tolerance = 0.002 * len(prices) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(prices)
                <= max_rank + tolerance
            )


def test_approx_heavy_hitters_within_error_bounds(spark, any_dir):
    rows = queries.approx_heavy_keys(spark, any_dir).collect()
    for column in ("customer_id", "order_id", "product_id", "seller_id"):
        counts = Counter(
            read_non_null_values(
                any_dir, "orders" if column == "customer_id" else "order_items", column
            )
        )
        total, heavy_hitters = counts.total(), {
            row.key_value: row for row in rows if row.column_name == column
        }
        assert {
            value for value, count in counts.items() if count >= 0.005 * total
        } <= set(heavy_hitters)
        for value, row in heavy_hitters.items():
            assert counts[value] >= 0.004 * total and row.value_count == total
            assert abs(row.count_estimate - counts[value]) <= 0.001 * total


def test_sketches_stay_accurate_when_cardinality_exceeds_capacity(spark):
    bucket = col("id") % 10_000
    key = (
        when(bucket < 50, "heavy")
        .when(bucket < 89, "light")
        .otherwise(col("id").cast("string"))
    )
    df = spark.range(0, 1_000_000, numPartitions=16).select(key.alias("key"))
    (heavy_hitter,) = sketches.find_heavy_hitters(df, ["key"]).collect()
    assert (
        heavy_hitter.key_value == "heavy"
        and abs(heavy_hitter.count_estimate - 5000) <= 1000
    )
    assert (
        abs(
            sketches.estimate_unique_proportions(df, ["key"]).first().distinct_estimate
            - 991_102
        )
        <= 0.03 * 991_102
    )


def test_audit_sample_is_unbiased_and_stratified_by_status(spark, any_dir):
    sql = "SELECT order_status, list(DISTINCT order_id) FROM raw_orders WHERE order_id NOTNULL GROUP BY ALL"
    sample = queries.audit_sample(spark, any_dir).collect()
    for status, order_ids in run_sql(any_dir, sql)[1]:
        sampled_by_id = {
            row.order_id: row for row in sample if row.order_status == status
        }
        assert len(sampled_by_id) == min(100, len(order_ids)) and set(
            sampled_by_id
        ) <= set(order_ids)
        assert {row[2:] for row in sampled_by_id.values()} == {
            (len(order_ids), len(order_ids) / len(sampled_by_id))
        }
        if len(order_ids) >= 1000:
            assert (
                25
                <= len(
                    set(sampled_by_id) & set(sorted(order_ids)[: len(order_ids) // 2])
                )
                <= 75
            )
    (orders_df,) = read_raw(spark, any_dir, "orders")
    assert_rows(
        sketches.sample_orders_by_status(orders_df.union(orders_df).repartition(5)),
        sample,
    )
