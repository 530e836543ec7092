"""Dimension lookups with one row per key, built from master data with duplicate keys and conflicting values.

Conflicts resolve to the minimum value, so joins neither fan out fact rows nor depend on row order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.lookup import lookup_join

CATEGORY_COLUMN = "product_category_name"


def get_min_per_key(df: DataFrame, key: str, attribute: str) -> DataFrame:
    """Return the minimum non-null `attribute` per non-null key, omitting keys that only have null values."""
    return (
        df.dropna(subset=[key, attribute])
        .groupBy(key)
        .agg(F.min(attribute).alias(attribute))
    )


def with_category(
    items: DataFrame, products: DataFrame, how: str = "left"
) -> DataFrame:
    """Add `product_category_name`. An inner join drops the rows whose product has no category."""
    return lookup_join(
        items,
        get_min_per_key(products, "product_id", CATEGORY_COLUMN),
        "product_id",
        how,
    )


def with_customer_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add `customer_state`, or null if it is unknown."""
    return lookup_join(
        orders,
        get_min_per_key(customers, "customer_id", "customer_state"),
        "customer_id",
    )


def get_seller_states(sellers: DataFrame) -> DataFrame:
    """Return one `seller_state` per seller."""
    return get_min_per_key(sellers, "seller_id", "seller_state")
