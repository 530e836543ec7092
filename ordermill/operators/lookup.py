"""Fact-to-dimension joins that handle skewed join keys.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle and nothing
reuses that shuffle. These joins are adjacent to aggregations on the join key, so hot keys are salted instead.
"""

import math
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    ifnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    try_divide,
)
from pyspark.sql.types import StructType

from ordermill.functions.columns import column_named
from ordermill.session import estimate_size_bytes
from ordermill.sources.tables import create_small_df

SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 10
# Salt buckets are sized so that this many add up to an average shuffle partition.
SALT_BUCKETS_PER_PARTITION = 16


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "left",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join facts to a dimension that has one row per key. `how` must be inner or a left join type.

    Broadcasts the dimension if it fits the session's broadcast threshold; otherwise uses `salted_lookup_join`.
    """
    if can_broadcast(dimension):
        return facts.join(broadcast(dimension), key, how)
    return salted_lookup_join(facts, dimension, key, how, sample_from)


def salted_lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "left",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Like `lookup_join`, but for a dimension of any size, salting hot keys to mitigate skew.

    Each hot key gets salt buckets in proportion to its share of the facts, and its dimension row is replicated
    per bucket. The shuffle partition count bounds the number of hot keys and replicas, regardless of the data.
    If `facts` is expensive to compute, pass a cheaper DataFrame with the same hot keys as `sample_from`.
    """
    hot = _compute_salt_buckets(facts if sample_from is None else sample_from, key)
    return (
        facts.join(dimension, key, how)
        if hot is None
        else _salted_join(facts, dimension, hot, key, how)
    )


def salted_join_and_aggregate(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    agg_fn: Callable[[DataFrame], DataFrame],
    may_be_hot: bool = True,
) -> DataFrame:
    """Run an inner salted lookup join, then apply `agg_fn`, whose grouping columns must include the join key.

    Only hot-key rows are salted and reshuffled; for all other rows, the aggregation reuses the join's shuffle.
    Set `may_be_hot=False` to skip hot-key detection when every key is known to have few rows.
    """
    hot = _compute_salt_buckets(facts, key) if may_be_hot else None
    if hot is None:
        return agg_fn(facts.join(dimension, key))
    hot_keys = broadcast(hot.select(col("_hot_key").alias(key)))
    salted = _salted_join(
        *(df.join(hot_keys, key, "left_semi") for df in (facts, dimension)),
        hot,
        key,
        "inner"
    )
    return agg_fn(
        facts.join(hot_keys, key, "left_anti").join(dimension, key)
    ).unionByName(agg_fn(salted))


def _compute_salt_buckets(facts: DataFrame, key: str) -> DataFrame | None:
    """Return each `_hot_key` with its salt bucket count (`_pieces`), or None if there are no hot keys."""
    num_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = (
        {}
        if can_broadcast(facts)
        else find_hot_keys(facts, key, max_keys=2 * num_partitions)
    )
    if not shares:
        return None
    return create_small_df(
        facts.sparkSession,
        [
            (value, math.ceil(share * num_partitions * SALT_BUCKETS_PER_PARTITION))
            for value, share in shares.items()
        ],
        StructType()
        .add("_hot_key", facts.schema[key].dataType)
        .add("_pieces", "integer"),
    )


def _salted_join(
    facts: DataFrame, dimension: DataFrame, hot: DataFrame, key: str, how: str
) -> DataFrame:
    def with_bucket_counts(df: DataFrame) -> DataFrame:
        return df.join(
            broadcast(hot), column_named(key).eqNullSafe(col("_hot_key")), "left"
        )

    # Hash the row together with its input partition id, so exact duplicates are also spread across buckets
    # and a retried task assigns every row the same salt.
    num_buckets = ifnull("_pieces", lit(1))
    fact_salt = pmod(
        F.hash(spark_partition_id(), *map(column_named, facts.columns)), num_buckets
    )
    dimension_salts = explode(sequence(lit(0), num_buckets - 1))
    salted_facts = (
        with_bucket_counts(facts).withColumn("_salt", fact_salt).drop(*hot.columns)
    )
    replicated_dimension = (
        with_bucket_counts(dimension)
        .withColumn("_salt", dimension_salts)
        .drop(*hot.columns)
    )
    return salted_facts.join(replicated_dimension, [key, "_salt"], how).drop("_salt")


def can_broadcast(df: DataFrame) -> bool:
    """Whether the planner's size estimate is within spark.sql.autoBroadcastJoinThreshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def find_hot_keys(df: DataFrame, key: str, max_keys: int) -> dict[Any, float]:
    """Return the keys, including null, that account for at least 1/`max_keys` of sampled rows, with their shares.

    Hot keys only affect how work is distributed, so false positives and false negatives do not change results.
    """
    return dict(estimate_hot_key_shares(df, key, max_keys).collect())


def estimate_hot_key_shares(df: DataFrame, key: str, max_keys: int) -> DataFrame:
    """Like `find_hot_keys`, but return a DataFrame. The counting tasks also filter, emitting at most `max_keys` rows."""
    key_counts = (
        df.select(column_named(key).alias("key"))
        .sample(SAMPLE_FRACTION, seed=0)
        .groupBy("key")
        .count()
    )
    row_count = col("count")
    sample_size = key_counts.agg(F.sum("count")).scalar()
    hot_keys = key_counts.filter(
        (row_count >= MIN_SAMPLED_ROWS) & (row_count * max_keys >= sample_size)
    )
    return hot_keys.select("key", try_divide(row_count, sample_size).alias("share"))
