"""Tests for physical plans on large tables: column pruning, shuffle counts, and skew handling."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from ordermill.models.history import get_unapplied_changes
from ordermill.models.orders import order_metrics
from ordermill.models.queries import read_order_metrics
from ordermill.quality import queries as quality
from ordermill.quality.checks import not_null, unique_proportion
from ordermill.reports import queries as reports
from tests.support import create_source_df, update

NUM_ROWS = 60_000


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def create_range_df(spark, **column_exprs):
    """Create a DataFrame of NUM_ROWS rows whose columns are SQL expressions over the row number `id`."""
    return spark.range(0, NUM_ROWS, numPartitions=16).selectExpr(
        *(f"{expr} AS {name}" for name, expr in column_exprs.items())
    )


def test_order_metrics_shuffles_each_side_once_and_prunes_columns(
    spark, as_if_large, sample_dir
):
    plan = get_physical_plan(read_order_metrics(spark, sample_dir))
    assert plan.count("Exchange hashpartitioning") == 2
    assert not re.search("freight_value|product_id|order_estimated_delivery_date", plan)


@pytest.mark.parametrize(
    "query",
    [
        reports.dashboard_cube,
        reports.seller_scorecard,
        quality.referential_integrity,
        quality.csv_schema_inference,
    ],
)
def test_plan_has_no_table_broadcasts_cross_joins_or_python_udfs(
    spark, as_if_large, sample_dir, query
):
    plan = get_physical_plan(query(spark, sample_dir))
    assert not re.search("NestedLoop|Cartesian|EvalPython", plan)
    assert all("_hot_key" in join for join in re.findall("BroadcastHashJoin.*", plan))


def test_order_metrics_avoids_fan_out_and_skew_with_hot_key_on_both_sides(
    spark, as_if_large
):
    order_id_expr = "if(id % 3 = 0, 'hot', string(id))"
    orders_df = create_range_df(
        spark,
        order_id=order_id_expr,
        customer_id="string(id)",
        order_status="'created'",
        order_purchase_timestamp="'2024-01-10 10:00:00'",
        order_delivered_customer_date="string(NULL)",
    )
    metrics_df = order_metrics(
        orders_df,
        create_range_df(spark, order_id=order_id_expr, order_item_id="1", price="1.00"),
    )
    rows = metrics_df.withColumn("task", spark_partition_id()).collect()
    assert Counter(row.items_count for row in rows) == {
        NUM_ROWS // 3: NUM_ROWS // 3,
        1: 2 * NUM_ROWS // 3,
    }
    assert max(Counter(row.task for row in rows).values()) < NUM_ROWS / 6
    assert "_salt" in get_physical_plan(metrics_df)


def test_small_change_batch_uses_broadcast_join_against_large_table(spark):
    applied_df = spark.range(10**9).selectExpr(
        "string(id) AS order_id",
        "timestamp_ntz'2024-01-01' AS changed_at",
        "id AS update_id",
    )
    changes_df = get_unapplied_changes(
        create_source_df(spark, "order_updates", update(1, "7", "2024-02-02")),
        applied_df,
    )
    assert re.search("BroadcastHashJoin.*LeftSemi", get_physical_plan(changes_df))
