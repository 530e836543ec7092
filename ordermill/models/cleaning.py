"""Order deduplication and customer identity resolution."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, first, lit, min_by, struct

from ordermill.functions.times import elapsed_seconds
from ordermill.operators.combine import union_all
from ordermill.operators.components import connected_components
from ordermill.operators.lookup import lookup_join
from ordermill.sources.scratch import materialize


def filter_unique_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is non-null and occurs exactly once."""
    payload = struct(*(name for name in df.columns if name != key))
    key_counts = (
        df.dropna(subset=key)
        .groupBy(key)
        .agg(count("*").alias("rows"), first(payload).alias("row"))
    )
    return key_counts.filter(col("rows") == 1).select(key, "row.*")


def deduplicate_by_key(
    df: DataFrame, key: str, order_by: Sequence[Column]
) -> DataFrame:
    """Keep the first row per key, sorted by `order_by` with nulls last, and add its input count as `source_rows`.

    Uses an aggregate so that duplicates are combined map-side, before the shuffle.
    """
    sort_key = struct(
        *(field for column in order_by for field in (column.isNull(), column))
    )
    payload = struct(*(name for name in df.columns if name != key))
    return (
        df.groupBy(key)
        .agg(
            min_by(payload, sort_key).alias("survivor"), count("*").alias("source_rows")
        )
        .select(key, "survivor.*", "source_rows")
    )


def deduplicate_orders(staged_orders: DataFrame) -> DataFrame:
    """Keep one row per order and add the order's input row count as `source_rows`.

    Keeps the row with the latest delivery. Ties are broken by latest purchase, then by smallest status and
    customer id. Nulls sort last.
    """
    order_by = [
        _descending_time_key("delivered_ts"),
        _descending_time_key("purchase_ts"),
        col("order_status"),
        col("customer_id"),
    ]
    return deduplicate_by_key(staged_orders, "order_id", order_by)


def _descending_time_key(timestamp_column: str) -> Column:
    return elapsed_seconds(
        col(timestamp_column), lit("1970-01-01").cast("timestamp_ntz")
    )


def build_identity_clusters(customers: DataFrame) -> DataFrame:
    """Cluster accounts linked by shared person ids, directly or transitively.

    Returns one row per account with `cluster_id` (the cluster's smallest account id) and the cluster's `accounts`
    and `person_ids` counts. Each account is linked only to its person's smallest account id, so a person with
    n accounts produces n edges.
    """
    id_pairs = customers.select("customer_id", "customer_unique_id").dropna(
        subset="customer_id"
    )
    persons = materialize(
        id_pairs.dropna()
        .groupBy("customer_unique_id")
        .agg(F.min("customer_id").alias("first_account"))
    )
    edges = lookup_join(id_pairs, persons, "customer_unique_id", "inner").select(
        "customer_id", "first_account"
    )
    components = connected_components(edges).toDF("customer_id", "cluster_id")

    # Count each person only on their first account to avoid double counting when summing over a cluster.
    first_accounts = persons.select(
        col("first_account").alias("customer_id"), "customer_unique_id"
    )
    accounts = materialize(
        union_all([id_pairs.select("customer_id"), first_accounts, components])
        .groupBy("customer_id")
        .agg(
            coalesce(F.min("cluster_id"), col("customer_id")).alias("cluster_id"),
            count("customer_unique_id").alias("persons"),
        )
    )
    cluster_sizes = accounts.groupBy("cluster_id").agg(
        count("*").alias("accounts"), F.sum("persons").alias("person_ids")
    )
    return lookup_join(accounts, cluster_sizes, "cluster_id").select(
        "customer_id", "cluster_id", "accounts", "person_ids"
    )
