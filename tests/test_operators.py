"""Tests that the shared operators return correct results and distribute hot keys across partitions."""

import random
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from ordermill.operators.components import connected_components
from ordermill.operators.lookup import (
    estimate_hot_key_shares,
    find_hot_keys,
    lookup_join,
)
from ordermill.operators.ordering import (
    fill_missing_days,
    with_range_blocks,
    top_n_per_group,
    with_cumulative_counts,
)
from ordermill.sources.tables import create_small_df
from tests.support import assert_rows, get_executed_plan


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the rows are duplicates with key 7, and a sixth have a null key."""
    key = when(col("id") % 3 == 0, 7).when(col("id") % 6 != 1, col("id") % 5000)
    return spark.range(0, 60_000, numPartitions=40).select(key.alias("key"))


@pytest.fixture
def dimension(spark):
    return (
        spark.range(8000)
        .groupBy((col("id") % 4000).alias("key"))
        .agg(F.max("id").alias("label"))
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_regular_join(as_if_large, facts, dimension, how):
    joined_df = lookup_join(facts, dimension, "key", how)
    assert "_salt" in get_executed_plan(joined_df)
    assert Counter(joined_df.collect()) == Counter(
        facts.join(dimension, "key", how).collect()
    )


def test_lookup_join_distributes_hot_keys_across_partitions(
    as_if_large, facts, dimension
):
    assert find_hot_keys(facts, "key", max_keys=16) == pytest.approx(
        {7: 1 / 3, None: 1 / 6}, abs=0.05
    )
    joined_df = lookup_join(facts, dimension, "key").select(
        "label", spark_partition_id().alias("task")
    )
    assert max(Counter(row.task for row in joined_df.collect()).values()) < 60_000 / 4


@pytest.mark.parametrize("rows_per_key", [1, 2000])
def test_uniform_keys_are_not_collected_to_driver(spark, as_if_large, rows_per_key):
    uniform_df = spark.range(400_000).select(
        expr(f"id div {rows_per_key}").alias("key")
    )
    candidates_df = estimate_hot_key_shares(uniform_df, "key", max_keys=16)
    assert candidates_df.collect() == [] and "TakeOrdered" not in get_executed_plan(
        candidates_df
    )


def test_lookup_join_broadcasts_only_within_threshold(spark, facts, dimension):
    assert "BroadcastHashJoin" in get_executed_plan(
        lookup_join(facts, dimension, "key")
    )
    large_dimension_df = spark.range(3_000_000).select(
        col("id").alias("key"), xxhash64("id").alias("label")
    )
    assert "BuildRight" not in get_executed_plan(
        lookup_join(facts, large_dimension_df, "key")
    )


def test_cumulative_counts_match_brute_force(spark, as_if_large):
    rng = random.Random(3)
    counts = {
        (rng.choice("aaabc"), rng.randrange(400)): rng.randint(1, 5) for _ in range(600)
    }
    histogram_df = create_small_df(
        spark,
        [(*key, count) for key, count in counts.items()],
        "g string, v int, n bigint",
    )

    def count_rows_below(group, upper_bound):
        return sum(
            count
            for (row_group, value), count in counts.items()
            if row_group == group and value < upper_bound
        )

    cumulative_df = with_cumulative_counts(histogram_df, ["g"], col("v"), "n").select(
        "g", "v", "rows_before", "group_rows"
    )
    assert_rows(
        cumulative_df,
        [
            (group, value, count_rows_below(group, value), count_rows_below(group, 400))
            for group, value in counts
        ],
    )


def test_single_group_is_split_into_multiple_range_blocks(spark, as_if_large):
    block_counts = (
        with_range_blocks(spark.range(8000).withColumn("g", lit("all")), "g", "id")
        .groupBy("block")
        .count()
        .collect()
    )
    assert len(block_counts) == 8 and max(row["count"] for row in block_counts) < 2000


def test_top_n_applies_partial_limit_before_shuffle(facts):
    top_df = top_n_per_group(
        facts.withColumn("g", col("key") % 2), ["g"], [desc("key")], 1, "rank"
    )
    assert "Partial" in get_executed_plan(top_df)
    assert_rows(top_df, [(4998, 0, 1), (4999, 1, 1), (None, None, 1)])


def test_missing_days_are_filled_with_zeros(spark):
    daily_df = create_small_df(
        spark, [(date(2023, 9, 4), 2), (date(2023, 9, 1), 5)], "day date, n bigint"
    )
    assert_rows(
        fill_missing_days(daily_df),
        [(date(2023, 9, day), n) for day, n in [(1, 5), (2, 0), (3, 0), (4, 2)]],
    )


@pytest.mark.parametrize("spread_out", [False, True])
def test_connected_components_of_long_chain_star_and_cycle(spark, request, spread_out):
    if spread_out:
        request.getfixturevalue("as_if_large")
    nodes = [f"n{i:03}" for i in range(700)]
    random.Random(5).shuffle(nodes)
    chain = nodes[:400]
    star = nodes[400:690]
    cycle = nodes[690:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    expected = [
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
        if node != min(component)
    ]
    assert_rows(
        connected_components(
            create_small_df(spark, edges + edges[:50], "a string, b string")
        ),
        expected,
    )
