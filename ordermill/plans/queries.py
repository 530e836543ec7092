"""Entry points for running the batch jobs on a folder of source tables.

Each job writes to the warehouse at `target`, by default a new folder in the shared checkpoint folder, and
returns a report read back from its output.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ordermill.functions.amounts import cast_decimals_to_double
from ordermill.plans import changes, ingest, validate
from ordermill.quality.suites import CHECKED_TABLES, DEFAULT_SUITES
from ordermill.session import map_concurrently
from ordermill.sources.tables import (
    RAW_TABLES,
    read_raw,
    read_raw_by_name,
    read_table,
    table_path,
)
from ordermill.sources.warehouse import Warehouse

CATCH_UP_BATCHES = 3


def _build_warehouse(
    spark: SparkSession, data_dir: str, target: str | None, *tables: str
) -> Warehouse:
    warehouse = Warehouse(spark, target)
    map_concurrently(
        spark,
        lambda table: warehouse.attach(
            table, table_path(spark, data_dir, f"raw_{table}")
        ),
        tables,
    )
    return warehouse


def ingest_csv_files(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    tables: Sequence[str] = RAW_TABLES,
) -> DataFrame:
    """Load the delivered CSV files into raw tables, and return each table's load result."""
    return ingest.ingest_deliveries(
        Warehouse(spark, target), read_table(spark, data_dir, "csv_files"), tables
    )


def csv_reviews_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the delivered review files, including free-text fields, into a typed table."""
    return ingest.load_reviews(
        Warehouse(spark, target), read_table(spark, data_dir, "csv_files")
    )


def csv_items_quarantine(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the delivered item files, quarantining malformed records, and return each record's outcome."""
    records = ingest.load_items(
        Warehouse(spark, target), read_table(spark, data_dir, "csv_files")
    )
    return records.select(
        "file_name",
        "record_no",
        "outcome",
        "order_id",
        "order_item_id",
        "price",
        "freight_value",
    )


def validate_raw_tables(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run the fifteen default checks on orders, items and customers, and store the results."""
    results = validate.validate(
        Warehouse(spark, target), read_raw_by_name(spark, data_dir, CHECKED_TABLES)
    )
    return results.drop(
        "suite_name", "check_no", "repeated_values", "parameters", "fault"
    )


def validation_by_month(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Validate orders separately for each purchase month, and store the results in the validation history."""
    history = validate.validate_months(
        Warehouse(spark, target), *read_raw(spark, data_dir, "orders")
    )
    return history.select(
        "month",
        "check_type",
        "column_name",
        "element_count",
        "unexpected_count",
        "success",
    )


def unexpected_rows(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write out the rows that fail a default check, and return all violations."""
    return validate.extract_violations(
        Warehouse(spark, target), read_raw_by_name(spark, data_dir, CHECKED_TABLES)
    )


def upsert_orders(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge the change log into a stored copy of the orders in batches, and return the table."""
    orders = read_table(spark, data_dir, "raw_orders")
    change_log = read_table(spark, data_dir, "order_updates")
    return changes.apply_change_log(
        changes.CurrentOrders(Warehouse(spark, target)),
        orders,
        change_log,
        CATCH_UP_BATCHES,
    )


def incremental_monthly_revenue(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Update stored monthly revenue from the change log, rewriting only the affected months."""
    orders, items = read_raw(spark, data_dir, "orders", "order_items")
    change_log = read_table(spark, data_dir, "order_updates")
    revenue = changes.CurrentRevenue(Warehouse(spark, target), items)
    return cast_decimals_to_double(
        changes.apply_change_log(revenue, orders, change_log, CATCH_UP_BATCHES)
    )
