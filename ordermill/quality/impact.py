"""Revenue impact of failed checks, for prioritizing fixes."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_contains, col, count_if, lit, when

from ordermill.functions.amounts import percentage, sum_or_zero
from ordermill.functions.columns import explode_rows
from ordermill.operators.combine import union_all
from ordermill.quality.checks import Check, Suite
from ordermill.quality.violations import find_violating_rows


def compute_revenue_at_risk(
    tables: Mapping[str, DataFrame], suites: Iterable[Suite], items: DataFrame
) -> DataFrame:
    """Return the violation count, distinct affected orders and their item revenue for each row-level check.

    The checked tables must have an `order_id`. An order that fails several checks counts toward each, so revenue
    shares are not additive. Violations and items are unioned and aggregated by order instead of joined.
    """
    dfs, checks = [items.select("order_id", "price")], []
    for suite in suites:
        violating_rows = find_violating_rows(tables[suite.table], suite.checks)
        dfs.append(
            violating_rows.select(
                "order_id", lit(suite.name).alias("suite"), "broken_checks"
            )
        )
        checks += [(suite, check) for check in suite.checks_on_rows]

    def count_violations(suite: Suite, check: Check) -> Column:
        return count_if(
            (col("suite") == suite.name) & array_contains("broken_checks", check.label)
        )

    def build_metrics(index: int, suite: Suite, check: Check) -> dict[str, Column]:
        violation_count = col("violations")[index]
        is_affected = col("order_id").isNotNull() & (violation_count > 0)
        return {
            "table_name": lit(suite.table),
            "check_type": lit(check.check_type),
            "column_name": lit(check.column),
            "unexpected_count": sum_or_zero(violation_count),
            "orders": count_if(is_affected),
            "revenue": sum_or_zero(when(is_affected, col("value"))),
            "all_revenue": F.sum("value"),
        }

    return (
        union_all(dfs)
        .groupBy("order_id")
        .agg(
            F.sum("price").alias("value"),
            array(*(count_violations(*pair) for pair in checks)).alias("violations"),
        )
        .agg(
            explode_rows(
                build_metrics(index, *pair) for index, pair in enumerate(checks)
            )
        )
        .withColumn("revenue_share_pct", percentage("revenue", "all_revenue", 2))
        .drop("all_revenue")
    )
