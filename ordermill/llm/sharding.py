"""Assign rows to shards with jump consistent hashing (Lamping and Veach, 2014), using only built-in Spark functions.

The shard depends only on the key and the shard count, so no lookup table is needed. Going from n to n + 1 shards
moves 1/(n + 1) of the keys, all of them to the new shard.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    broadcast,
    col,
    count,
    floor,
    lit,
    monotonically_increasing_id,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from ordermill.functions.columns import column_named
from ordermill.sources.scratch import materialize

# The paper's linear congruential generator is state * MULTIPLIER + 1 modulo 2^64.
MULTIPLIER = 2862933555777941757
# A key needs about ln(num_shards) jumps; for 2^31 shards, the probability of exceeding this limit is below 1e-50.
MOST_JUMPS = 128

_LOW_HALF = (1 << 32) - 1
# Split the multiplier into high * 2^32 + low, with a negative low half so products with 32-bit values cannot overflow.
_MULTIPLIER_HIGH = (MULTIPLIER >> 32) + 1
_MULTIPLIER_LOW = (MULTIPLIER & _LOW_HALF) - (1 << 32)


def jump_hash(key: Column, num_shards: int) -> Column:
    """Return the 0-based shard for a 64-bit key. Matches the published algorithm exactly, with or without ANSI mode."""
    if not 1 <= num_shards < 1 << 31:
        raise ValueError(
            f"The number of shards must be a positive 32-bit integer, not {num_shards}."
        )

    def make_state(high: Column, low: Column, shard: Column, done: Column) -> Column:
        return struct(
            high.alias("high"),
            low.alias("low"),
            shard.alias("shard"),
            done.alias("landed"),
        )

    def jump(state: Column, _: Column) -> Column:
        low = state["low"] * _MULTIPLIER_LOW + 1
        high = (
            state["high"] * _MULTIPLIER_LOW
            + state["low"] * _MULTIPLIER_HIGH
            + shiftright(low, 32)
        )
        high = high.bitwiseAND(_LOW_HALF)
        low = low.bitwiseAND(_LOW_HALF)
        target = floor(
            (state["shard"] + 1) * (float(1 << 31) / (shiftright(high, 1) + 1))
        )
        should_jump = ~state["landed"] & (target < num_shards)
        return when(should_jump, make_state(high, low, target, lit(False))).otherwise(
            state.withField("landed", lit(True))
        )

    initial_state = make_state(
        shiftrightunsigned(key, 32),
        key.bitwiseAND(_LOW_HALF),
        lit(0).cast("long"),
        lit(False),
    )
    iterations = array_repeat(lit(0), min(num_shards - 1, MOST_JUMPS))
    return aggregate(
        iterations, initial_state, jump, lambda state: state["shard"].cast("int")
    )


def shard_of(key: Column, num_shards: int) -> Column:
    """Return the shard for a key of any type. Null is hashed like any other key."""
    return jump_hash(xxhash64(key), num_shards)


def assign_shards(df: DataFrame, num_shards: int, key: str = "doc_id") -> DataFrame:
    """Add or replace `shard` and `slot`, the row's contiguous 0-based index within its shard in key order.

    Rows with the same key share a shard and get consecutive slots in unspecified order; null keys sort first. Only
    the key column affects the assignment, and empty input gives empty output. Slots are computed per block, so no
    single task has to number a whole shard.
    """
    df = df.drop(*{"shard", "slot"} - {key.lower()})
    passthrough_cols = [f"carried_{position}" for position in range(len(df.columns))]
    sort_cols = ("shard", "key", "origin")
    # Including the input partition id in the sort order lets a skewed key be split across blocks.
    keyed = df.select(
        "*",
        shard_of(column_named(key), num_shards),
        column_named(key),
        spark_partition_id(),
    )
    ordered = (
        keyed.toDF(*passthrough_cols, *sort_cols)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    # Range boundaries are sampled, so materialize to keep them stable. Row ids are consecutive within a block.
    blocks = materialize(
        ordered.withColumns(
            {"block": spark_partition_id(), "row": monotonically_increasing_id()}
        )
    )

    block_sizes = blocks.groupBy("shard", "block").agg(
        count("*").alias("rows"), F.min("row").alias("first_row")
    )
    rows_before = F.sum("rows").over(
        Window.partitionBy("shard").orderBy("block")
    ) - col("rows")
    # Safe to broadcast: rows are sorted by shard, so there are fewer (shard, block) pairs than blocks + shards.
    offsets = broadcast(
        block_sizes.select(
            "shard", "block", (rows_before - col("first_row")).alias("shift")
        )
    )
    assigned = blocks.join(offsets, ["shard", "block"]).select(
        *passthrough_cols, "shard", col("row") + col("shift")
    )
    return assigned.toDF(*df.columns, "shard", "slot")


def rows_to_move(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that resharding would move, with `shard` and `new_shard` columns. Requires no shuffle."""
    key_col = column_named(key)
    assigned = df.withColumns(
        {
            "shard": shard_of(key_col, num_shards),
            "new_shard": shard_of(key_col, new_num_shards),
        }
    )
    return assigned.filter(col("shard") != col("new_shard"))


def write_shards(
    df: DataFrame, path: str, num_shards: int, key: str = "doc_id"
) -> None:
    """Write the rows and their slots as Parquet, partitioned into one new `shard=N` directory per shard."""
    assign_shards(df, num_shards, key).write.partitionBy("shard").parquet(path)
