"""Why tables that should agree don't: the order tables, the category view, payments and the change log.

Each comparison stacks its tables and groups them by the shared id, so no table multiplies another.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    struct,
    when,
    zeroifnull,
)

from ordermill.functions.amounts import sum_or_zero
from ordermill.functions.columns import as_rows, column_named
from ordermill.functions.times import elapsed_days
from ordermill.models.history import latest_changes
from ordermill.models.orders import delivery_days, delivery_time, purchase_time
from ordermill.operators.combine import union_all
from ordermill.operators.lookup import lookup
from ordermill.sources.scratch import materialize

AMOUNT = "decimal(38,2)"


def compare_order_tables(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per order, its value and delivery days in `order_metrics` and in the mart, and how they disagree."""
    timings = orders.select(
        "order_id",
        lit(1).alias("copy"),
        delivery_days().alias("calendar"),
        elapsed_days(purchase_time(), delivery_time()).alias("elapsed"),
    )
    staged_value = F.sum(when(col("price") >= 0, col("price")))
    sides = (
        union_all(
            [timings, items.select("order_id", "price", lit(True).alias("is_item"))]
        )
        .filter(col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            ((count("copy") > 0) & (count("is_item") > 0)).alias("is_joined"),
            (F.sum("price") * count("copy")).alias("metrics_value"),
            (staged_value * count("copy")).alias("mart_value"),
            F.max("calendar").alias("metrics_days"),
            when(staged_value.isNotNull(), F.max("elapsed")).alias("mart_days"),
        )
    )
    verdict = (
        when(col("mart_value").isNull(), "missing_in_mart")
        .when(col("metrics_value") != col("mart_value"), "value_differs")
        .when(~col("metrics_days").eqNullSafe(col("mart_days")), "days_differ")
        .otherwise("same")
    )
    return sides.filter("is_joined").drop("is_joined").withColumn("verdict", verdict)


def revenue_bridge(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """The steps, to the cent, from raw item revenue to the order tables' and the category view's totals.

    raw_items + no_order + repeated_orders = order_metrics, order_metrics + negative_prices = mart, and
    raw_items + no_category + repeated_products = categories.
    """
    value = col("value")
    negative = col("negative")
    matches = col("matches")
    unmatched = when(matches == 0, -value)
    repeated = when(matches > 1, value * (matches - 1))
    to_orders = {
        "raw_items": value,
        "no_order": unmatched,
        "repeated_orders": repeated,
        "order_metrics": value * matches,
        "negative_prices": -negative * matches,
        "mart": (value - negative) * matches,
    }
    to_categories = {
        "no_category": unmatched,
        "repeated_products": repeated,
        "categories": value * matches,
    }
    categorised = products.filter(col("product_category_name").isNotNull())
    return _bridge_lines(items, orders, "order_id", to_orders).unionByName(
        _bridge_lines(items, categorised, "product_id", to_categories)
    )


def _bridge_lines(
    items: DataFrame, partner: DataFrame, key: str, lines: dict[str, Column]
) -> DataFrame:
    per_key = (
        union_all(
            [
                items.select(key, "price"),
                partner.select(key, lit(1).alias("match")).dropna(),
            ]
        )
        .groupBy(key)
        .agg(
            F.sum("price").alias("value"),
            sum_or_zero(when(col("price") < 0, col("price"))).alias("negative"),
            count("match").alias("matches"),
        )
    )
    return per_key.agg(
        as_rows(
            {"line": lit(name), "amount": sum_or_zero(part).cast(AMOUNT)}
            for name, part in lines.items()
        )
    )


def unsettled_orders(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose payments don't equal their prices plus freight, or that have only one of the two."""
    charges = items.select(
        "order_id", (zeroifnull("price") + zeroifnull("freight_value")).alias("billed")
    )
    receipts = payments.select("order_id", zeroifnull("payment_value").alias("paid"))
    difference = col("difference")
    verdict = (
        when(col("billed").isNull(), "no_items")
        .when(col("paid").isNull(), "no_payment")
        .when(difference < 0, "underpaid")
        .when(difference > 0, "overpaid")
    )
    return (
        union_all([charges, receipts])
        .filter(col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.sum("billed").cast(AMOUNT).alias("billed"),
            F.sum("paid").cast(AMOUNT).alias("paid"),
        )
        .withColumn(
            "difference", (zeroifnull("paid") - zeroifnull("billed")).cast(AMOUNT)
        )
        .withColumn("verdict", verdict)
        .filter(col("verdict").isNotNull())
    )


def table_diff(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """The keys that were 'added', 'removed' or 'changed' between two versions of a table.

    Keys may repeat: a key is changed unless both versions hold the same rows for it equally often. Its
    `changed_columns` are those on which its rows don't all agree, where null equals null.
    """
    sides = [
        before.withColumn("_is_after", lit(False)),
        after.withColumn("_is_after", lit(True)),
    ]
    variants = union_all(sides).groupBy(*map(column_named, before.columns))
    counted = variants.agg(
        count_if(~col("_is_after")).alias("_before"),
        count_if("_is_after").alias("_after"),
    )

    def name_if_varied(name: str) -> Column:
        value = struct(column_named(name))
        return when(F.min(value) != F.max(value), name)

    rows_before = F.sum("_before")
    rows_after = F.sum("_after")
    varied = concat_ws(
        ",", *(name_if_varied(name) for name in before.columns if name != key)
    )
    change = (
        when(rows_before == 0, "added")
        .when(rows_after == 0, "removed")
        .when(bool_or(col("_before") != col("_after")), "changed")
    )
    return (
        counted.groupBy(column_named(key))
        .agg(
            change.alias("change"),
            rows_before.alias("rows_before"),
            rows_after.alias("rows_after"),
            when(change == "changed", varied).alias("changed_columns"),
        )
        .filter(col("change").isNotNull())
    )


def pending_changes(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """The `table_diff` that merging the change log would make to the orders. Nothing is merged."""
    latest = materialize(latest_changes(updates))
    touched = lookup(orders, latest.select("order_id"), "order_id", "left_semi")
    return table_diff(touched, latest.filter(~col("is_deleted")), "order_id")
