"""Audits of key uniqueness, referential integrity and order consistency."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    lit,
    when,
    xxhash64,
)

from ordermill.functions.amounts import sum_or_zero
from ordermill.functions.columns import explode_rows, column_named
from ordermill.models.orders import delivery_time, purchase_time
from ordermill.operators.combine import union_all

# Expected primary key columns of each raw table.
TABLE_KEYS = {
    "orders": ("order_id",),
    "order_items": ("order_id", "order_item_id"),
    "customers": ("customer_id",),
    "products": ("product_id",),
    "sellers": ("seller_id",),
    "payments": ("order_id", "payment_seq"),
    "reviews": ("review_id",),
}


class ForeignKey(NamedTuple):
    """Each value of `column` in the child table should exist in the parent's column of the same name."""

    child: str
    parent: str
    column: str


FOREIGN_KEYS = (
    ForeignKey("orders", "customers", "customer_id"),
    ForeignKey("orders", "order_items", "order_id"),
    ForeignKey("order_items", "orders", "order_id"),
    ForeignKey("order_items", "products", "product_id"),
    ForeignKey("order_items", "sellers", "seller_id"),
    ForeignKey("payments", "orders", "order_id"),
    ForeignKey("reviews", "orders", "order_id"),
)


def count_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return a one-row summary counting duplicate keys, their total and surplus rows, and conflicting keys.

    A key conflicts if its rows are not all identical. Rows are compared by a 64-bit hash, and only within
    the same key, so long strings are never shuffled.
    """
    non_key_cols = [column_named(name) for name in df.columns if name not in key_cols]
    row_hash = xxhash64(
        lit(0), *(part for value in non_key_cols for part in (value.isNull(), value))
    )
    key_stats = df.groupBy(*key_cols).agg(
        count("*").alias("_rows"),
        (F.min(row_hash) != F.max(row_hash)).alias("_differs"),
    )
    row_count = col("_rows")
    has_null_key = array_contains(
        array(*(col(name).isNull() for name in key_cols)), True
    )
    is_duplicate = ~has_null_key & (row_count > 1)
    return key_stats.agg(
        sum_or_zero(row_count).alias("row_count"),
        sum_or_zero(when(has_null_key, row_count)).alias("null_key_rows"),
        count_if(is_duplicate).alias("duplicated_keys"),
        sum_or_zero(when(is_duplicate, row_count)).alias("rows_in_duplicated_keys"),
        sum_or_zero(when(is_duplicate, row_count - 1)).alias("surplus_rows"),
        count_if(is_duplicate & col("_differs")).alias("conflicting_keys"),
    )


def count_orphan_rows(
    tables: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """For each foreign key, count the child rows with no matching parent, which an inner join would silently drop.

    No join is needed. Tables that share a column are unioned and counted per value in one shuffle, which
    covers all foreign keys on that column.
    """
    columns = dict.fromkeys(fk.column for fk in foreign_keys)
    return union_all(
        _count_orphans_for_column(
            tables, column, [fk for fk in foreign_keys if fk.column == column]
        )
        for column in columns
    )


def _count_orphans_for_column(
    tables: Mapping[str, DataFrame], column: str, foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    table_names = list(
        dict.fromkeys(name for fk in foreign_keys for name in (fk.child, fk.parent))
    )
    key_values = union_all(
        tables[name].select(col(column).alias("_value"), lit(index).alias("_table"))
        for index, name in enumerate(table_names)
    )
    key_counts = key_values.groupBy("_value").agg(
        *(
            count_if(col("_table") == index).alias(name)
            for index, name in enumerate(table_names)
        )
    )

    def build_metrics(fk: ForeignKey) -> dict[str, Column]:
        child_count = col(fk.child)
        is_orphan = (
            col("_value").isNotNull() & (child_count > 0) & (col(fk.parent) == 0)
        )
        return {
            "child_table": lit(fk.child),
            "parent_table": lit(fk.parent),
            "child_rows": sum_or_zero(child_count),
            "null_rows": sum_or_zero(when(col("_value").isNull(), child_count)),
            "orphan_rows": sum_or_zero(when(is_orphan, child_count)),
            "orphan_keys": count_if(is_orphan),
            "success": count_if(is_orphan) == 0,
        }

    return key_counts.agg(explode_rows(map(build_metrics, foreign_keys)))


def find_timeline_violations(orders: DataFrame) -> DataFrame:
    """Count rows per order and problem whose timestamps are unparseable or conflict with each other or the status."""
    purchased = col("purchased")
    delivered = col("delivered")
    status = col("order_status")
    violation_conditions = {
        "bad_purchase_time": col("order_purchase_timestamp").isNotNull()
        & purchased.isNull(),
        "bad_delivery_time": col("order_delivered_customer_date").isNotNull()
        & delivered.isNull(),
        "delivered_before_purchase": delivered < purchased,
        "delivered_without_time": (status == "delivered") & delivered.isNull(),
        "time_without_delivered": (status != "delivered") & delivered.isNotNull(),
    }
    violations = array(
        *(when(condition, name) for name, condition in violation_conditions.items())
    )
    return (
        orders.withColumns({"purchased": purchase_time(), "delivered": delivery_time()})
        .select("order_id", explode(violations).alias("problem"))
        .filter(col("problem").isNotNull())
        .groupBy("order_id", "problem")
        .agg(count("*").alias("row_count"))
    )


def find_misnumbered_orders(items: DataFrame) -> DataFrame:
    """Return orders whose n items are not numbered 1 to n, which suggests missing or duplicate rows."""
    position = when(col("order_item_id") >= 1, col("order_item_id"))
    numbered_count = count("position")
    distinct_count = count_distinct("position")
    return (
        items.filter(col("order_id").isNotNull())
        .withColumn("position", position)
        .groupBy("order_id")
        .agg(
            count("*").alias("line_count"),
            (count("*") - numbered_count).alias("unnumbered"),
            (numbered_count - distinct_count).alias("repeated"),
            (coalesce(F.max("position"), lit(0)) - distinct_count).alias("missing"),
        )
        .filter(greatest("unnumbered", "repeated", "missing") > 0)
    )
