"""Anomaly and drift detection using historical baselines instead of fixed thresholds."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    exp,
    expr,
    greatest,
    lag,
    least,
    lit,
    log,
    sort_array,
    sqrt,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from ordermill.functions.times import day_of, month_number, parse_timestamp
from ordermill.models.dimensions import CATEGORY_COLUMN, with_category
from ordermill.models.orders import (
    aggregate_order_categories,
    get_order_months,
    purchase_time,
)
from ordermill.operators.lookup import lookup_join
from ordermill.operators.ordering import (
    fill_missing_days,
    value_at_position,
    with_cumulative_counts,
)
from ordermill.quality.checks import Check
from ordermill.quality.evaluation import run_checks
from ordermill.sources.scratch import materialize


def detect_daily_volume_anomalies(
    orders: DataFrame, weeks: int = 8, factor: float = 2
) -> DataFrame:
    """Compare each day's order row count with the median for the same weekday over the preceding `weeks`.

    A day is 'low' or 'high' if it differs from the baseline by more than a factor of `factor`. Using the median
    prevents a single promotion or outage from skewing the baselines of later weeks.
    """
    purchases = orders.select(day_of(purchase_time()).alias("day"))
    daily_counts = fill_missing_days(
        purchases.groupBy("day").agg(count("*").alias("row_count")).dropna()
    )
    lagged_counts = [
        lag("row_count", 7 * week).over(Window.orderBy("day"))
        for week in range(1, weeks + 1)
    ]
    sorted_counts = sort_array(array(*lagged_counts))
    row_count = col("row_count")
    baseline = col("baseline")
    return daily_counts.withColumn(
        "baseline",
        when(
            lagged_counts[-1].isNotNull(),
            (sorted_counts[(weeks - 1) // 2] + sorted_counts[weeks // 2]) / 2,
        ),
    ).withColumn(
        "verdict",
        when(baseline.isNull(), "no_baseline")
        .when(row_count * factor < baseline, "low")
        .when(row_count > baseline * factor, "high")
        .otherwise("normal"),
    )


def detect_violation_spikes(
    df: DataFrame,
    checks: Sequence[Check],
    time_column: str,
    days: int = 28,
    num_stddevs: float = 4,
    min_rows: int = 3,
) -> DataFrame:
    """Compare each check's daily violations with its rate over the preceding `days`, omitting days with none.

    On dirty data a check fails almost daily, so failure alone is a weak signal. `is_spike` is true if at least `min_rows`
    rows fail and the count is more than `num_stddevs` binomial standard deviations above the expected count.
    """
    daily_results = run_checks(
        df.withColumn("day", day_of(time_column)).dropna(subset="day"),
        checks,
        by=["day"],
    )
    trailing_window = (
        Window.partitionBy("check_no").orderBy(unix_date("day")).rangeBetween(-days, -1)
    )
    observed = col("unexpected_count")
    expected = col("expected_count")
    # Smooth with a pseudocount of 0.5 so that a history without violations still allows for random variation.
    rate = (F.sum(observed).over(trailing_window) + 0.5) / (
        F.sum("element_count").over(trailing_window) + 1
    )
    threshold = expected + num_stddevs * sqrt(
        expected * (1 - expected / col("element_count"))
    )
    return (
        daily_results.select(
            "day",
            "check_type",
            "column_name",
            "element_count",
            observed,
            rate.alias("rate"),
        )
        .withColumn("expected_count", col("rate") * col("element_count"))
        .withColumn(
            "is_spike",
            coalesce((observed >= min_rows) & (observed > threshold), lit(False)),
        )
        .filter(observed > 0)
        .drop("rate")
    )


def compute_category_mix_drift(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute month-over-month drift in the distribution of items across categories, from 0 to 1.

    Drift is the total variation distance. Shares sum to 1 in both months, so it equals the sum of the
    share increases alone, and no rows are needed for categories absent from the current month.
    """
    previous_month_window = (
        Window.partitionBy(CATEGORY_COLUMN).orderBy("month_number").rangeBetween(-1, -1)
    )
    share_delta = col("share") - zeroifnull(F.sum("share").over(previous_month_window))
    monthly_stats = (
        aggregate_order_categories(items, products)
        .join(get_order_months(orders), "order_id")
        .groupBy("month", month_number("month").alias("month_number"), CATEGORY_COLUMN)
        .agg(F.sum("line_count").alias("lines"))
        .withColumn(
            "share", col("lines") / F.sum("lines").over(Window.partitionBy("month"))
        )
        .withColumn("gain", greatest(share_delta, lit(0.0)))
        .groupBy("month", "month_number")
        .agg(
            F.sum("lines").alias("line_count"),
            count("*").alias("category_count"),
            F.sum("gain").alias("gain"),
        )
    )
    has_previous = (
        count("*").over(Window.orderBy("month_number").rangeBetween(-1, -1)) > 0
    )
    drift = when(has_previous, least("gain", lit(1.0)))
    return monthly_stats.select(
        "month", "line_count", "category_count", drift.alias("drift")
    )


def detect_price_outliers(
    items: DataFrame, factor: int = 5, min_rows: int = 5
) -> DataFrame:
    """Return items whose price differs from their product's exact median by more than a factor of `factor`.

    The median is computed from counts per product and price, which avoids shuffling all rows of a hot product to one task.
    """
    priced_items = items.select(
        "order_id", "order_item_id", "product_id", "price"
    ).dropna(subset=["product_id", "price"])
    histogram = priced_items.groupBy("product_id", "price").agg(
        count("*").alias("rows")
    )
    lower_median = value_at_position(expr("(group_rows + 1) div 2"), "price", "rows")
    upper_median = value_at_position(expr("group_rows div 2 + 1"), "price", "rows")
    medians = (
        with_cumulative_counts(histogram, ["product_id"], col("price"), "rows")
        .filter(col("group_rows") >= min_rows)
        .groupBy("product_id")
        .agg(((lower_median + upper_median) / 2).alias("median_price"))
        .filter(col("median_price") > 0)
    )
    price = col("price")
    median = col("median_price")
    return (
        lookup_join(priced_items, medians, "product_id", "inner")
        .filter((price > median * factor) | (price * factor < median))
        .select(*priced_items.columns, median.cast("double"))
    )


def fit_and_check_price_bounds(
    items: DataFrame,
    products: DataFrame,
    cutoff: date,
    num_stddevs: float = 3,
    min_rows: int = 30,
) -> DataFrame:
    """Fit log-normal price bounds per category on items before `cutoff`, and check items from that date onward.

    Items are dated by their shipping deadline. A single scan counts them by category, period and price; both
    fitting and checking use those counts.
    """
    is_checked = day_of(parse_timestamp("shipping_limit_date")) >= lit(cutoff)
    labeled_items = items.select(
        "product_id", "price", is_checked.alias("is_checked")
    ).dropna()
    histogram = materialize(
        with_category(labeled_items, products, "inner")
        .groupBy(CATEGORY_COLUMN, "is_checked", "price")
        .agg(count("*").alias("rows"))
    )
    row_count = col("rows")
    log_price = log("price")
    mean = col("mean")
    training = histogram.filter(~col("is_checked") & (col("price") > 0))
    means = training.groupBy(CATEGORY_COLUMN).agg(
        (F.sum(row_count * log_price) / F.sum(row_count)).alias("mean")
    )
    # Subtract the mean before squaring to avoid catastrophic cancellation when prices are large and nearly equal.
    margin = num_stddevs * sqrt(
        try_divide(F.sum(row_count * (log_price - mean) ** 2), F.sum(row_count) - 1)
    )
    bounds = (
        lookup_join(training, means, CATEGORY_COLUMN, "inner")
        .groupBy(CATEGORY_COLUMN, mean)
        .agg(
            F.sum(row_count).alias("training_rows"),
            F.round(exp(mean - margin), 2).alias("lower_bound"),
            F.round(exp(mean + margin), 2).alias("upper_bound"),
        )
        .drop(mean)
        .filter(col("training_rows") >= min_rows)
    )
    checked_count = when(col("is_checked"), row_count).otherwise(0)
    is_out_of_bounds = (
        ~col("price").cast("double").between(col("lower_bound"), col("upper_bound"))
    )
    return (
        lookup_join(histogram, bounds, CATEGORY_COLUMN, "inner")
        .groupBy(*bounds.columns)
        .agg(
            F.sum(checked_count).alias("checked_rows"),
            F.sum(when(is_out_of_bounds, checked_count).otherwise(0)).alias(
                "unexpected_count"
            ),
        )
    )
