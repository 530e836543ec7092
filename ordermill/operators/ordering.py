"""Order-dependent calculations that avoid sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    lead,
    lit,
    row_number,
    sequence,
    spark_partition_id,
    when,
)

from ordermill.sources.scratch import materialize


def with_range_blocks(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Range-partition the rows by `order_by` and add the partition ID as `block`.

    A window over (group, block) stays bounded regardless of group size, and state can be carried across blocks
    with one summary row per block. Range boundaries are sampled, so the result is materialized to keep them stable.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn("block", spark_partition_id())
    )


def with_cumulative_counts(
    histogram: DataFrame, group_by: Sequence[str], order_by: Column, count_col: str
) -> DataFrame:
    """Add per-group cumulative row counts to a histogram.

    `histogram` has one row per group and distinct value, with the value's frequency in `count_col`.
    Adds `rows_before`, the number of rows in the group that sort before the value, and `group_rows`,
    the group's total row count. Grouping keys must not be null.
    """
    blocks = with_range_blocks(histogram, *group_by, order_by)
    group_window = Window.partitionBy(*group_by)
    offsets = (
        blocks.groupBy(*group_by, "block")
        .agg(F.sum(count_col).alias("block_rows"))
        .select(
            *group_by,
            "block",
            (
                F.sum("block_rows").over(group_window.orderBy("block"))
                - col("block_rows")
            ).alias("offset"),
            F.sum("block_rows").over(group_window).alias("group_rows"),
        )
    )
    running_window = (
        Window.partitionBy(*group_by, "block")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        blocks.join(offsets, [*group_by, "block"])
        .withColumn(
            "rows_before",
            col("offset") + F.sum(count_col).over(running_window) - col(count_col),
        )
        .drop("block", "offset")
    )


def value_at_position(position: Column, value_col: str, count_col: str) -> Column:
    """Return an aggregate expression for the value at a 1-based position in a histogram with `rows_before`."""
    contains_position = (col("rows_before") < position) & (
        position <= col("rows_before") + col(count_col)
    )
    return F.max(when(contains_position, col(value_col)))


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based row number in `rank_col`.

    Spark also applies the limit before the shuffle (for `n` up to
    spark.sql.optimizer.windowGroupLimitThreshold), so a large group shuffles only a few rows per map task.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= n)


def fill_missing_days(daily_counts: DataFrame) -> DataFrame:
    """Add zero-count rows for missing days between the first and last. Expects one row per `day`."""
    last_day = coalesce(
        date_sub(lead("day").over(Window.orderBy("day")), 1), col("day")
    )
    date_ranges = daily_counts.withColumn("last_day", last_day).withColumnRenamed(
        "day", "counted_day"
    )
    days = date_ranges.withColumn(
        "offset", explode(sequence(lit(0), datediff("last_day", "counted_day")))
    )
    count_cols = [name for name in daily_counts.columns if name != "day"]
    return days.select(
        date_add("counted_day", "offset").alias("day"),
        *(
            when(col("offset") == 0, col(name)).otherwise(0).alias(name)
            for name in count_cols
        ),
    )
