"""Customer growth, retention and lifetime value reports.

Orders are pre-aggregated to one row per account and month or day. This bounds each account's window partition
by the number of periods, even for a skewed key such as a guest account that places a third of all orders.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    desc,
    explode,
    expr,
    lag,
    lead,
    least,
    lit,
    try_divide,
    when,
)

from ordermill.functions.amounts import percentage
from ordermill.functions.columns import explode_rows
from ordermill.functions.times import day_of, month_number
from ordermill.models.dimensions import get_min_per_key
from ordermill.models.domain import DEFAULT_SEGMENT_THRESHOLDS, SegmentThresholds
from ordermill.models.orders import (
    aggregate_customer_months,
    customer_stats,
    purchase_time,
)
from ordermill.operators.ordering import fill_missing_days, with_cumulative_counts


def customer_growth(metrics: DataFrame) -> DataFrame:
    """Return monthly revenue, month-over-month growth, and new, returning and cumulative customer counts."""
    customer_months = aggregate_customer_months(metrics).filter(
        col("month").isNotNull()
    )
    is_new = col("month") == F.min("month").over(Window.partitionBy("customer_id"))
    monthly_totals = (
        customer_months.withColumn(
            "is_new", when(col("customer_id").isNotNull(), is_new)
        )
        .groupBy("month")
        .agg(
            F.sum("revenue").alias("revenue"),
            count_if("is_new").alias("new_customers"),
            count_if(~col("is_new")).alias("returning_customers"),
        )
        .withColumn("month_number", month_number("month"))
    )
    month_window = Window.orderBy("month_number")
    return monthly_totals.withColumn(
        "previous", F.sum("revenue").over(month_window.rangeBetween(-1, -1))
    ).select(
        "month",
        "revenue",
        percentage("revenue - previous", "previous", 1).alias("revenue_growth_pct"),
        "new_customers",
        "returning_customers",
        F.sum("new_customers").over(month_window).alias("cumulative_customers"),
    )


def person_lifetime_value(
    metrics: DataFrame,
    customers: DataFrame,
    segments: SegmentThresholds = DEFAULT_SEGMENT_THRESHOLDS,
) -> DataFrame:
    """Return lifetime value and segment per person. Accounts with no known person are grouped under a null key."""
    lifetime_value = F.sum("lifetime_value")
    return (
        customer_stats(metrics)
        .join(
            get_min_per_key(customers, "customer_id", "customer_unique_id"),
            "customer_id",
            "left",
        )
        .groupBy("customer_unique_id")
        .agg(
            count("customer_id").alias("accounts"),
            F.sum("total_orders").alias("total_orders"),
            lifetime_value.alias("lifetime_value"),
            segments.of(lifetime_value).alias("customer_segment"),
        )
    )


def cohort_revenue(metrics: DataFrame) -> DataFrame:
    """Return active customers, orders, revenue and retention by cohort and months since first purchase."""
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        aggregate_customer_months(metrics)
        .dropna(subset=["customer_id", "month"])
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_month",
            (month_number("month") - month_number("cohort_month")).alias(
                "months_since"
            ),
        )
        .agg(
            count("*").alias("active_customers"),
            F.sum("total_orders").alias("total_orders"),
            F.sum("revenue").alias("revenue"),
        )
        .withColumn("retention", col("active_customers") / cohort_size)
    )


def segment_migration(
    metrics: DataFrame, segments: SegmentThresholds = DEFAULT_SEGMENT_THRESHOLDS
) -> DataFrame:
    """Count each month's buyers by previous and current value segment. First-time buyers start from 'new'."""
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    return (
        aggregate_customer_months(metrics)
        .dropna(subset=["customer_id", "month"])
        .withColumn("value_so_far", F.sum("revenue").over(customer_window))
        .withColumn("to_segment", segments.of(col("value_so_far")))
        .withColumn("from_segment", lag("to_segment", 1, "new").over(customer_window))
        .groupBy("month", "from_segment", "to_segment")
        .agg(count("*").alias("customers"))
    )


def lifetime_value_deciles(stats: DataFrame) -> DataFrame:
    """Return exact lifetime value deciles of known customers (1 is highest), with their cumulative share of value.

    Tied customers are aggregated into one row, whose count is then split across the deciles it spans.
    """
    value_counts = (
        stats.dropna(subset=["customer_id", "lifetime_value"])
        .groupBy("lifetime_value")
        .agg(count("*").alias("ties"))
    )
    cumulative_counts = with_cumulative_counts(
        value_counts, [], desc("lifetime_value"), "ties"
    )
    decile_range_sql = "sequence(10 * rows_before div group_rows, 10 * (rows_before + ties - 1) div group_rows)"
    overlap_start_sql = "greatest(rows_before, (tenth * group_rows + 9) div 10)"
    overlap_end_sql = "least(rows_before + ties, ((tenth + 1) * group_rows + 9) div 10)"
    deciles = (
        cumulative_counts.withColumn("tenth", explode(expr(decile_range_sql)))
        .withColumn("members", expr(f"{overlap_end_sql} - {overlap_start_sql}"))
        .filter(col("members") > 0)
        .groupBy((col("tenth") + 1).cast("int").alias("decile"))
        .agg(
            F.sum("members").alias("customers"),
            F.min("lifetime_value").alias("min_value"),
            F.max("lifetime_value").alias("max_value"),
            F.sum(col("lifetime_value") * col("members")).alias("total_value"),
        )
    )
    running_total = F.sum("total_value").over(Window.orderBy("decile")).cast("double")
    grand_total = F.sum("total_value").over(Window.partitionBy()).cast("double")
    return deciles.withColumn(
        "cumulative_share", try_divide(running_total, grand_total)
    )


def rolling_active_customers(orders: DataFrame, window_days: int = 30) -> DataFrame:
    """Return exact distinct buyer counts for each day and for the trailing `window_days` ending on that day.

    Each purchase day starts an active interval that ends at the customer's next purchase day or when the window
    expires. These intervals don't overlap, so a running sum of starts and ends avoids a distinct count per window.
    """
    purchase_days = (
        orders.select("customer_id", day_of(purchase_time()).alias("day"))
        .dropna()
        .distinct()
    )
    next_purchase_day = lead("day").over(
        Window.partitionBy("customer_id").orderBy("day")
    )
    active_intervals = purchase_days.withColumn(
        "until", least(next_purchase_day, date_add("day", window_days))
    )
    start_event = {"day": col("day"), "step": lit(1)}
    end_event = {"day": col("until"), "step": lit(-1)}
    daily_counts = (
        active_intervals.select(explode_rows([start_event, end_event]))
        .groupBy("day")
        .agg(
            count_if(col("step") > 0).alias("day_customers"),
            F.sum("step").alias("change"),
        )
    )
    last_purchase = F.max(when(col("day_customers") > 0, col("day"))).over(
        Window.partitionBy()
    )
    return (
        fill_missing_days(daily_counts)
        .withColumn("active_customers", F.sum("change").over(Window.orderBy("day")))
        .withColumn("last_purchase", last_purchase)
        .filter(col("day") <= col("last_purchase"))
        .select("day", "day_customers", "active_customers")
    )
