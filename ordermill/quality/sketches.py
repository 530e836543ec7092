"""Approximate checks and sampling for tables where exact computation is too expensive.

Sketches are built per partition during the scan and then merged, so shuffle size does not grow with cardinality.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    trunc,
    try_divide,
    when,
    xxhash64,
)

from ordermill.functions.columns import explode_rows, column_named
from ordermill.functions.times import day_of
from ordermill.models.dimensions import with_category
from ordermill.models.orders import purchase_time
from ordermill.operators.ordering import top_n_per_group

# HyperLogLog precision (log2 of the bucket count), for standard errors of 0.4% (32 KB) and 0.8% (8 KB).
COLUMN_SKETCH_BITS = 16
DAILY_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
PRICE_QUANTILES = {"p01": 0.01, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# With this many counters, the error in a frequent value's count is below 0.04% of the column's rows.
MAX_TRACKED_VALUES = 10_000


def estimate_unique_proportions(
    df: DataFrame, columns: Sequence[str], min_proportion: float = 0.95
) -> DataFrame:
    """Estimate each column's proportion of distinct values and flag whether it reaches `min_proportion`."""

    def build_count_exprs(name: str) -> dict[str, Column]:
        value_count = count(column_named(name))
        estimate = hll_sketch_estimate(
            _hll_sketch(column_named(name), COLUMN_SKETCH_BITS)
        )
        return {
            "column_name": lit(name),
            "value_count": value_count,
            "distinct_estimate": least(estimate, value_count),
        }

    return (
        df.agg(explode_rows(map(build_count_exprs, columns)))
        .withColumn("proportion", try_divide("distinct_estimate", "value_count"))
        .withColumn(
            "mostly_unique", coalesce(col("proportion") >= min_proportion, lit(False))
        )
    )


def build_daily_customer_sketches(orders: DataFrame) -> DataFrame:
    """Return the order row count and a fixed-size HyperLogLog sketch of customer IDs for each purchase day."""
    return (
        orders.select("customer_id", day_of(purchase_time()).alias("day"))
        .dropna()
        .groupBy("day")
        .agg(
            count("*").alias("order_rows"),
            _hll_sketch(col("customer_id"), DAILY_SKETCH_BITS).alias("customers"),
        )
    )


def roll_up_customer_sketches(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct customers per day, month, year and overall."""
    period_starts = {
        "day": col("day"),
        "month": trunc("day", "month"),
        "year": trunc("day", "year"),
        "all": lit(None).cast("date"),
    }
    periods = explode_rows(
        {"grain": lit(grain), "period_start": start}
        for grain, start in period_starts.items()
    )
    return (
        daily_sketches.select("order_rows", "customers", periods)
        .groupBy("grain", "period_start")
        .agg(
            F.sum("order_rows").alias("order_rows"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("customers_estimate"),
        )
    )


def estimate_price_quantiles(items: DataFrame, products: DataFrame) -> DataFrame:
    """Return the exact price range and approximate quantiles per category (null for uncategorised items)."""
    priced_items = items.select("product_id", col("price").cast("double")).filter(
        col("price").isNotNull()
    )
    quantiles = percentile_approx(
        "price", list(PRICE_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        with_category(priced_items, products)
        .groupBy("product_category_name")
        .agg(
            count("*").alias("line_count"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(PRICE_QUANTILES)
            ),
        )
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.005
) -> DataFrame:
    """Return values that account for at least `min_share` of a column's non-null rows, with estimated counts.

    The threshold is set 10% below `min_share`. This margin exceeds the estimation error, preventing false negatives.
    """
    threshold = 0.9 * min_share
    top_k = int(1 / threshold) + 1
    max_tracked = max(MAX_TRACKED_VALUES, int(50 / min_share))
    unpivoted = df.select(
        explode_rows(
            {"column_name": lit(name), "value": column_named(name).cast("string")}
            for name in columns
        )
    )
    return (
        unpivoted.filter(col("value").isNotNull())
        .groupBy("column_name")
        .agg(
            count("*").alias("value_count"),
            expr(f"approx_top_k(value, {top_k}, {max_tracked})").alias("top"),
        )
        .select(
            "column_name",
            "value_count",
            inline("top").alias("key_value", "count_estimate"),
        )
        .filter(col("count_estimate") >= threshold * col("value_count"))
        .select("column_name", "key_value", "value_count", "count_estimate")
    )


def sample_orders_by_status(
    orders: DataFrame, per_status: int = 100, seed: int = 0
) -> DataFrame:
    """Return a random sample of distinct orders, stratified by status, with sampling weights.

    Orders are selected by a hash of ID, status and `seed`, so the sample is deterministic regardless of
    row order or duplicates.
    """
    distinct_orders = (
        orders.filter(col("order_id").isNotNull())
        .select("order_status", "order_id")
        .distinct()
    )
    sample_hash = xxhash64(lit(seed), "order_status", "order_id")
    sampled = top_n_per_group(
        distinct_orders, ["order_status"], [sample_hash, "order_id"], per_status, "draw"
    )
    strata = distinct_orders.groupBy(col("order_status").alias("stratum")).agg(
        count("*").alias("stratum_size")
    )
    return sampled.join(strata, col("order_status").eqNullSafe(col("stratum"))).select(
        "order_status",
        "order_id",
        "stratum_size",
        (col("stratum_size") / least("stratum_size", lit(per_status))).alias("weight"),
    )


def _hll_sketch(value: Column, bits: int) -> Column:
    # Hash first to support every column type and to count empty strings, which the sketch would otherwise skip.
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), bits)
