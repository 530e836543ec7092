"""Data quality reports that run on a directory of source tables.

Reports that write output take the warehouse location as `target`, which defaults to a new directory under the
shared checkpoint directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json

from ordermill.functions.amounts import cast_decimals_to_double
from ordermill.models.history import get_latest_changes, apply_order_changes
from ordermill.operators.combine import union_by_table
from ordermill.quality import (
    audits,
    delivered_files,
    impact,
    master_data,
    monitors,
    profiling,
    reconciliation,
    rules,
    sketches,
    suggestions,
    violations,
)
from ordermill.quality.suites import (
    CHECKED_TABLES,
    FEED_CHECKS,
    ORDER_ITEMS_SUITE,
    ORDERS_SUITE,
    DEFAULT_SUITES,
)
from ordermill.sources import deliveries
from ordermill.sources.scratch import materialize
from ordermill.sources.tables import RAW_TABLES, read_raw, read_raw_by_name, read_table
from ordermill.sources.warehouse import Warehouse

ID_COLUMNS = {
    "orders": ("order_id", "customer_id"),
    "order_items": ("order_id", "product_id", "seller_id"),
    "customers": ("customer_id", "customer_unique_id"),
}


def _read_raw_by_prefixed_name(
    spark: SparkSession, data_dir: str, tables: list[str]
) -> dict[str, DataFrame]:
    return {
        f"raw_{name}": df
        for name, df in read_raw_by_name(spark, data_dir, tables).items()
    }


def run_check_rules(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run the stored user-defined rules on the raw tables, and write each rule's result with its parameters."""
    tables = _read_raw_by_prefixed_name(spark, data_dir, list(RAW_TABLES))
    results = rules.run_rules(read_table(spark, data_dir, "check_rules"), tables)
    published = Warehouse(spark, target).publish("rule_outcomes", results)
    return published.select(
        "rule_id",
        "suite_name",
        "status",
        "element_count",
        "unexpected_count",
        "observed_value",
        "suite_passed",
    )


def suggest_check_suites(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Suggest a suite for each raw table without one, and write the suggestions as a rules table."""
    tables = _read_raw_by_prefixed_name(
        spark, data_dir, [name for name in RAW_TABLES if name not in CHECKED_TABLES]
    )
    published = Warehouse(spark, target).publish(
        "suggested_rules", suggestions.suggest_rules(tables)
    )
    return (
        published.withColumn("value_set", to_json("value_set"))
        .drop("fault", "suite_passed")
        .orderBy("rule_id")
    )


def unexpected_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent unexpected values for each value check in the default suites."""
    top_values = violations.get_top_unexpected_values(
        read_raw_by_name(spark, data_dir, CHECKED_TABLES), DEFAULT_SUITES
    )
    return top_values.drop("table_name", "check_type")


def violation_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the orders and revenue affected by violations of each default check on orders and items."""
    tables = read_raw_by_name(spark, data_dir, ["orders", "order_items"])
    return cast_decimals_to_double(
        impact.compute_revenue_at_risk(
            tables, [ORDERS_SUITE, ORDER_ITEMS_SUITE], tables["order_items"]
        )
    )


def violation_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count change log violations per day and check, flagging spikes above the baseline violation rate."""
    checks = list(FEED_CHECKS.values())
    change_log = read_table(spark, data_dir, "order_updates")
    updates = change_log.select(
        "update_id", "changed_at", *(check.column for check in checks)
    ).distinct()
    return monitors.detect_violation_spikes(updates, checks, "changed_at")


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate keys in each raw table, distinguishing exact duplicates from conflicting rows."""
    tables = read_raw_by_name(spark, data_dir)
    return union_by_table(
        {
            name: audits.count_duplicate_keys(tables[name], key)
            for name, key in audits.TABLE_KEYS.items()
        }
    )


def referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan rows for each foreign key relationship between the raw tables."""
    return audits.count_orphan_rows(read_raw_by_name(spark, data_dir))


def order_timeline_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose timestamps are unparseable or inconsistent with each other or with the order status."""
    return audits.find_timeline_violations(*read_raw(spark, data_dir, "orders"))


def item_numbering_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose item sequence numbers have gaps, duplicates or nulls."""
    return audits.find_misnumbered_orders(*read_raw(spark, data_dir, "order_items"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the four tables that the models read."""
    return profiling.profile_columns(
        read_raw_by_name(spark, data_dir, (*CHECKED_TABLES, "products"))
    )


def lineage_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile `order_metrics` with the order mart for each order."""
    return cast_decimals_to_double(
        reconciliation.compare_order_tables(
            *read_raw(spark, data_dir, "orders", "order_items")
        )
    )


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the revenue differences between raw items, the order tables and the category view."""
    return reconciliation.build_revenue_bridge(
        *read_raw(spark, data_dir, "orders", "order_items", "products")
    )


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that are unpaid, underpaid or overpaid, or that have payments but no items."""
    return reconciliation.find_payment_mismatches(
        *read_raw(spark, data_dir, "order_items", "payments")
    )


def pending_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that merging the change log would insert, delete or update, with their changed columns."""
    orders = read_table(spark, data_dir, "raw_orders")
    change_log = read_table(spark, data_dir, "order_updates")
    return reconciliation.diff_pending_changes(orders, change_log)


def check_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the check violations that the change log introduces, fixes or leaves unresolved for each order."""
    orders = read_table(spark, data_dir, "raw_orders")
    change_log = read_table(spark, data_dir, "order_updates")
    merged = apply_order_changes(orders, materialize(get_latest_changes(change_log)))
    return violations.compare_violations(
        orders, merged, ORDERS_SUITE.checks, "order_id"
    )


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's order count with the same weekday in recent weeks."""
    return monitors.detect_daily_volume_anomalies(*read_raw(spark, data_dir, "orders"))


def category_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month drift in the category mix."""
    return monitors.compute_category_mix_drift(
        *read_raw(spark, data_dir, "orders", "order_items", "products")
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items priced far from their product's median, for example due to a misplaced decimal point."""
    return monitors.detect_price_outliers(*read_raw(spark, data_dir, "order_items"))


def learned_price_bounds(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 7, 1)
) -> DataFrame:
    """Fit price bounds per category on items before `cutoff`, and count the later items that fall outside them."""
    return monitors.fit_and_check_price_bounds(
        *read_raw(spark, data_dir, "order_items", "products"), cutoff
    )


def zip_state_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zip prefixes that map to multiple states, with the most frequent state for each."""
    return master_data.find_zip_state_conflicts(*read_raw(spark, data_dir, "customers"))


def city_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer cities with multiple spellings, and map each variant to the most frequent one."""
    return master_data.find_spelling_variants(
        *read_raw(spark, data_dir, "customers"), "customer_city"
    )


def repaired_customers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write one row per `customer_id`, with a standardized city spelling and its zip prefix's majority state."""
    repaired = master_data.repair_customers(*read_raw(spark, data_dir, "customers"))
    return Warehouse(spark, target).publish("repaired_customers", repaired)


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each delivered CSV column from all of its values."""
    parsed = deliveries.parse_latest_files(read_table(spark, data_dir, "csv_files"))
    return deliveries.infer_columns(parsed).drop("position")


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivered files whose columns differ from their table's most common header."""
    return delivered_files.detect_header_drift(read_table(spark, data_dir, "csv_files"))


def zip_format_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count zip prefixes that are not five digits in each customer file, before casting drops leading zeros."""
    files = read_table(spark, data_dir, "csv_files")
    return delivered_files.check_format(
        files,
        "customers",
        "customer_zip_code_prefix",
        delivered_files.ZIP_PREFIX_PATTERN,
    )


def validate_delivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each delivered file for format errors, invalid numbers and default suite violations before loading."""
    return delivered_files.validate_files(
        read_table(spark, data_dir, "csv_files"), DEFAULT_SUITES
    )


def approx_unique_proportion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the proportion of distinct values in each ID column."""
    tables = read_raw_by_name(spark, data_dir, list(ID_COLUMNS))
    return union_by_table(
        {
            name: sketches.estimate_unique_proportions(tables[name], columns)
            for name, columns in ID_COLUMNS.items()
        }
    )


def approx_customer_rollup(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write daily customer sketches, and use them to estimate distinct customers per day, month, year and overall."""
    daily_sketches = sketches.build_daily_customer_sketches(
        *read_raw(spark, data_dir, "orders")
    )
    return sketches.roll_up_customer_sketches(
        Warehouse(spark, target).publish("daily_customer_sketches", daily_sketches)
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles per category, for choosing the bounds of range checks."""
    return sketches.estimate_price_quantiles(
        *read_raw(spark, data_dir, "order_items", "products")
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs with a suspiciously large share of orders or items (heavy hitters), such as a placeholder account."""
    orders, items = read_raw(spark, data_dir, "orders", "order_items")
    customer_heavy_hitters = sketches.find_heavy_hitters(orders, ["customer_id"])
    return customer_heavy_hitters.unionByName(
        sketches.find_heavy_hitters(items, ID_COLUMNS["order_items"])
    )


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible stratified sample of 100 orders per status."""
    return sketches.sample_orders_by_status(*read_raw(spark, data_dir, "orders"))
