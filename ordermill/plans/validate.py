"""Validation jobs that run check suites, store their results and export violating rows for data owners."""

import logging
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame

from ordermill.functions.times import month_label, month_start
from ordermill.models.orders import purchase_time
from ordermill.operators.combine import union_by_table
from ordermill.quality import evaluation, violations
from ordermill.quality.audits import TABLE_KEYS
from ordermill.quality.checks import Suite
from ordermill.quality.suites import (
    ORDERS_SUITE,
    DEFAULT_SUITES,
    load_suite,
    save_suite,
)
from ordermill.sources.scratch import materialized
from ordermill.sources.tables import create_small_df
from ordermill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def validate(
    warehouse: Warehouse,
    tables: Mapping[str, DataFrame],
    suites: Sequence[Suite] = DEFAULT_SUITES,
) -> DataFrame:
    """Save the suites, run each on its full table, and write all results to `validation_results`.

    Each table's pass/fail status is logged. Failed checks are recorded and do not raise exceptions.
    """
    for suite in suites:
        save_suite(warehouse, suite)
    stored_suites = [load_suite(warehouse, suite.name) for suite in suites]
    results = warehouse.publish(
        "validation_results", evaluation.run_suites(tables, stored_suites)
    )
    log_validation_summary(results)
    return results


def log_validation_summary(results: DataFrame) -> DataFrame:
    """Log PASSED or FAILED for each table, warn about any failed tables, and return the per-table summary."""
    summary = evaluation.table_verdicts(results)
    rows = sorted(summary.collect())
    for row in rows:
        passed_text = f"{row.checks_passed} of {row.checks_total}"
        log.info("%s %s: %s checks passed", row.table_name, row.status, passed_text)
    if rows and rows[0].failed_tables:
        log.warning(
            "%d of %d tables passed. FAILED: %s",
            rows[0].tables_passed,
            len(rows),
            rows[0].failed_tables,
        )
    return create_small_df(results.sparkSession, rows, summary.schema)


def validate_months(
    warehouse: Warehouse, orders: DataFrame, months: Collection[str] | None = None
) -> DataFrame:
    """Validate `orders` separately for each purchase month, optionally limited to `months` (yyyy-MM).

    Overwrites only those months' partitions in `validation_history` and returns the full history. Orders without
    a parseable purchase timestamp have a null month, specified as 'none' in `months`. The row-count check is
    skipped because it applies to whole tables.
    """
    orders_with_month = orders.withColumn("month", month_start(purchase_time()))
    history = warehouse.atomic("validation_history", month_label("month"))
    if months is not None:
        orders_with_month = history.rows_in(orders_with_month, months)
    with materialized(
        evaluation.run_checks(
            orders_with_month, ORDERS_SUITE.checks_on_rows, by=["month"]
        )
    ) as results:
        history.replace_partitions(
            results, history.partitions_of(results) if months is None else months
        )
    return history.read()


def extract_violations(
    warehouse: Warehouse,
    tables: Mapping[str, DataFrame],
    suites: Sequence[Suite] = DEFAULT_SUITES,
) -> DataFrame:
    """Write each table's violating rows, with all columns, to `unexpected_<table>` and return all violations."""
    checks = {suite.table: [] for suite in suites}
    for suite in suites:
        checks[suite.table] += suite.checks
    published = warehouse.publish_all(
        {
            f"unexpected_{table}": violations.find_violating_rows(
                tables[table], checks[table]
            )
            for table in checks
        }
    )
    return union_by_table(
        {
            table: violations.list_violations(
                published[f"unexpected_{table}"], checks[table], TABLE_KEYS[table][0]
            )
            for table in checks
        }
    )
