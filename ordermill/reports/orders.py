"""Order status transition and payment mix reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    explode,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from ordermill.functions.amounts import percentage, rounded_ratio
from ordermill.functions.times import elapsed_seconds
from ordermill.models.domain import FINAL_STATUSES, ORDER_STATUSES
from ordermill.models.history import build_status_history
from ordermill.models.orders import get_order_months
from ordermill.operators.lookup import lookup_join


def status_transitions(updates: DataFrame) -> DataFrame:
    """Return transition counts and durations by source status, target status and classification (`verdict`).

    A transition that spans a deletion is 'restored', and its duration includes the time spent deleted. Each period
    is grouped with only the next two, keyed by order and version, so long order histories don't cause skew.
    """
    # Embed the deletion flag in the status so that each deleted interval becomes its own history period.
    state = struct(
        "is_deleted", when(~col("is_deleted"), col("order_status")).alias("status")
    )
    history = build_status_history(
        updates.withColumns({"order_status": state, "is_deleted": lit(False)})
    )
    period = col("order_status").withField("valid_from", col("valid_from"))
    offset = col("distance")
    adjacent_periods = (
        history.select(
            "order_id",
            "version",
            period.alias("period"),
            explode(lit([0, 1, 2])).alias("distance"),
        )
        .groupBy("order_id", col("version") - offset)
        .agg(
            array(*(F.max(when(offset == i, col("period"))) for i in range(3))).alias(
                "periods"
            )
        )
    )
    source, lead_1, lead_2 = (col("periods")[i] for i in range(3))
    target = when(lead_1["is_deleted"], lead_2).otherwise(lead_1)
    verdict = when(lead_1["is_deleted"], "restored").otherwise(
        _classify_transition(source["status"], target["status"])
    )
    return (
        adjacent_periods.filter(~source["is_deleted"] & target.isNotNull())
        .withColumn(
            "seconds", elapsed_seconds(source["valid_from"], target["valid_from"])
        )
        .groupBy(
            source["status"].alias("from_status"),
            target["status"].alias("to_status"),
            verdict.alias("verdict"),
        )
        .agg(
            count("*").alias("transitions"),
            rounded_ratio("sum(seconds)", "3600 * count(*)", 1).alias("avg_hours"),
            rounded_ratio("max(seconds)", "3600", 1).alias("max_hours"),
        )
    )


def _classify_transition(source: Column, target: Column) -> Column:
    from_pos, to_pos = (
        zeroifnull(array_position(lit(list(ORDER_STATUSES)), status))
        for status in (source, target)
    )
    return (
        when(least(from_pos, to_pos) == 0, "unknown_status")
        .when(source.isin(*FINAL_STATUSES), "reopened")
        .when(to_pos < from_pos, "backward")
        .otherwise("forward")
    )


def payment_mix(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Return order and payment counts, value, share of monthly value and mean installments by month and method.

    Payments use their order's month, which is null for unmatched or undated orders. They are pre-aggregated
    to one row per order and method, so a plain count gives the number of distinct orders.
    """
    order_payments = payments.groupBy("order_id", "payment_method").agg(
        count("*").alias("payments"),
        F.sum("payment_value").alias("paid"),
        F.sum("installments").alias("installments"),
        count("installments").alias("plans"),
    )
    return (
        lookup_join(
            order_payments, get_order_months(orders), "order_id", sample_from=payments
        )
        .groupBy("month", "payment_method")
        .agg(
            count("order_id").alias("orders"),
            F.sum("payments").alias("payments"),
            F.sum("paid").alias("paid"),
            rounded_ratio("sum(installments)", "sum(plans)", 1).alias(
                "avg_installments"
            ),
        )
        .withColumn("month_paid", F.sum("paid").over(Window.partitionBy("month")))
        .withColumn("paid_share_pct", percentage("paid", "month_paid", 2))
        .drop("month_paid")
    )
