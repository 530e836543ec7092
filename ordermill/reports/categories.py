"""Category sales reports by month and state, and market basket analysis.

Items are pre-aggregated to one row per order and category before joining to orders. This prevents join skew
from bulk orders and makes the row count per category equal to its distinct order count.
"""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    grouping,
    grouping_id,
    product,
    row_number,
    size,
    sort_array,
    when,
)

from ordermill.functions.amounts import percentage
from ordermill.functions.times import month_start
from ordermill.models.dimensions import (
    CATEGORY_COLUMN,
    with_category,
    with_customer_state,
)
from ordermill.models.orders import (
    aggregate_order_categories,
    get_order_months,
    purchase_time,
)
from ordermill.operators.ordering import top_n_per_group
from ordermill.sources.scratch import materialize
from ordermill.sources.tables import create_small_df


def top_categories_by_month(
    orders: DataFrame, items: DataFrame, products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each month's `top_n` categories by revenue, with their share of the month's categorised revenue."""
    monthly_sales = (
        aggregate_order_categories(
            items.filter(col("price").isNotNull()), products, "inner"
        )
        .join(get_order_months(orders), "order_id")
        .groupBy("month", CATEGORY_COLUMN)
        .agg(count("*").alias("orders"), F.sum("revenue").alias("revenue"))
        .withColumn("month_revenue", F.sum("revenue").over(Window.partitionBy("month")))
    )
    return top_n_per_group(
        monthly_sales,
        ["month"],
        [desc("revenue"), CATEGORY_COLUMN],
        top_n,
        "category_rank",
    ).select(
        "month",
        CATEGORY_COLUMN,
        "category_rank",
        "orders",
        "revenue",
        percentage("revenue", "month_revenue", 2).alias("revenue_share_pct"),
    )


def sales_cube(
    orders: DataFrame, items: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Build a cube of line counts, exact distinct order counts and revenue by month, customer state and category.

    `rolled_up` is the grouping ID, a bitmask of the rolled-up dimensions: month (4), state (2) and category (1).
    An order has one month and one state, so order counts are additive over those dimensions. When category is
    rolled up, each order is counted only in its first category. The cube can therefore be built from
    pre-aggregated rows, instead of expanding every item into eight grouping sets.
    """
    purchases = orders.select(
        "order_id", "customer_id", purchase_time().alias("purchased")
    )
    order_dimensions = (
        with_customer_state(purchases, customers)
        .groupBy("order_id")
        .agg(
            month_start(F.min("purchased")).alias("month"),
            F.min("customer_state").alias("customer_state"),
        )
    )
    dimensions = ["month", "customer_state", CATEGORY_COLUMN]
    base_aggregates = (
        aggregate_order_categories(items.filter(col("price") >= 0), products)
        .withColumn(
            "is_first",
            row_number().over(Window.partitionBy("order_id").orderBy(CATEGORY_COLUMN))
            == 1,
        )
        .join(order_dimensions, "order_id", "left")
        .groupBy(*dimensions)
        .agg(
            F.sum("line_count").alias("line_count"),
            count("*").alias("orders"),
            count_if("is_first").alias("first_orders"),
            F.sum("revenue").alias("revenue"),
        )
    )
    distinct_orders = when(
        grouping(CATEGORY_COLUMN) == 1, F.sum("first_orders")
    ).otherwise(F.sum("orders"))
    return (
        base_aggregates.cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            F.sum("line_count").alias("line_count"),
            distinct_orders.alias("orders"),
            F.sum("revenue").alias("revenue"),
        )
        .select("rolled_up", *dimensions, "line_count", "orders", "revenue")
    )


def frequent_category_sets(
    items: DataFrame,
    products: DataFrame,
    min_baskets: int = 10,
    support_denominator: int = 500,
) -> DataFrame:
    """Find frequent itemsets of two or more categories bought in the same order.

    An itemset must appear in at least `min_baskets` orders and have a support of at least 1 / `support_denominator`.
    `lift` is the ratio of observed support to the support expected if the categories were independent. Itemsets
    are mined with FP-growth, which avoids enumerating the subsets of each basket.
    """
    order_lines = items.filter(col("order_id").isNotNull()).select(
        "order_id", "product_id"
    )
    baskets = materialize(
        with_category(order_lines, products, "inner")
        .groupBy("order_id")
        .agg(collect_set(CATEGORY_COLUMN).alias("items"))
        .select("items")
    )
    is_multi_category = size("items") > 1
    basket_count, multi_category_count = baskets.agg(
        count("*"), count_if(is_multi_category)
    ).first()
    min_support_count = max(
        min_baskets, math.ceil(basket_count / support_denominator), 1
    )
    if multi_category_count < min_support_count:
        return create_small_df(
            items.sparkSession,
            [],
            "categories string, set_size int, baskets bigint, lift double",
        )

    # FPGrowth uses ceil(minSupport * row count), so subtracting 0.5 yields exactly min_support_count.
    itemsets = (
        FPGrowth(minSupport=(min_support_count - 0.5) / multi_category_count)
        .fit(baskets.filter(is_multi_category))
        .freqItemsets
    )
    category_support = (
        baskets.select(explode("items").alias(CATEGORY_COLUMN))
        .groupBy(CATEGORY_COLUMN)
        .agg((count("*") / basket_count).alias("share"))
    )
    return (
        itemsets.filter(is_multi_category)
        .select(
            sort_array("items").alias("members"),
            "freq",
            explode("items").alias(CATEGORY_COLUMN),
        )
        .join(category_support, CATEGORY_COLUMN)
        .groupBy("members", "freq")
        .agg(product("share").alias("chance"))
        .select(
            array_join("members", "|").alias("categories"),
            size("members").alias("set_size"),
            col("freq").alias("baskets"),
            (col("freq") / basket_count / col("chance")).alias("lift"),
        )
    )
