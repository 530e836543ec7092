"""Ingestion jobs that load CSV exports and delivered CSV files into raw tables.

Tables load concurrently and independently. A missing source is skipped with a warning, and a source that
fails leaves its table unchanged and doesn't stop the others.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from itertools import starmap
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, size, when

from ordermill.functions.columns import sanitize_column_names
from ordermill.functions.times import parse_timestamp
from ordermill.operators.combine import union_all
from ordermill.quality.profiling import CONTROL_TOTALS_SCHEMA, compute_control_totals
from ordermill.session import map_concurrently
from ordermill.sources import deliveries, files
from ordermill.sources.csv_folder import RAW_SOURCES, CsvSource, read_csv
from ordermill.sources.database import Database
from ordermill.sources.deliveries import field, field_matches_type, typed_field
from ordermill.sources.scratch import materialized, removing_intermediates
from ordermill.sources.tables import RAW_COLUMNS, RAW_TABLES, create_small_df
from ordermill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class LoadResult(NamedTuple):
    """The result of loading a table: 'loaded' (with a row count), 'missing' or 'failed'."""

    status: str
    rows: int | None = None


def load_folder(
    target: Warehouse | Database,
    folder: str,
    sources: Mapping[str, CsvSource] = RAW_SOURCES,
) -> dict[str, LoadResult]:
    """Overwrite one table per source from a folder of CSV exports."""
    spark = target.spark

    def load_table(table: str) -> LoadResult:
        if not files.count_glob_matches(spark, f"{folder}/{sources[table].pattern}"):
            return _skip_missing_table(table)
        with removing_intermediates(spark):
            return _replace(target, table, read_csv(spark, folder, sources[table]))

    return _load_tables_concurrently(spark, list(sources), load_table)


def ingest_folder(
    warehouse: Warehouse, folder: str, sources: Mapping[str, CsvSource] = RAW_SOURCES
) -> DataFrame:
    """Run `load_folder` and return control totals per loaded column, plus a '*' row per missing or failed source."""
    results = load_folder(warehouse, folder, sources)
    not_loaded = create_small_df(
        warehouse.spark,
        [
            (table, status, "*")
            for table, (status, _) in results.items()
            if status != "loaded"
        ],
        f"table_name string, status string, {CONTROL_TOTALS_SCHEMA}",
    )
    control_totals = [
        compute_control_totals(warehouse.read(table)).withColumns(
            {"table_name": lit(table), "status": lit(status)}
        )
        for table, (status, _) in results.items()
        if status == "loaded"
    ]
    return union_all([not_loaded, *control_totals])


def ingest_deliveries(
    warehouse: Warehouse, csv_files: DataFrame, tables: Sequence[str] = RAW_TABLES
) -> DataFrame:
    """Overwrite each table with the records from its latest delivered files, and return one result row per table.

    A table's schema is the union of its files' columns; all-numeric columns are cast to numeric types.
    A single malformed file fails the load for its table.
    """
    spark = warehouse.spark
    parsed = deliveries.parse_latest_files(csv_files, *tables)
    count_rows = parsed.groupBy("table_name").agg(count("*"), count("fault")).collect()
    counts = dict.fromkeys(tables, (0, 0)) | {
        table: (total, malformed) for table, total, malformed in count_rows
    }
    valid = parsed.filter(
        col("table_name").isin(
            [table for table, (_, malformed) in counts.items() if not malformed]
        )
    )
    with materialized(
        valid.select("header", "records", "table_name"), partition_by=("table_name",)
    ) as staged:

        def load_table(table: str) -> LoadResult:
            file_count, malformed_count = counts[table]
            if not file_count:
                return _skip_missing_table(table)
            if malformed_count:
                log.error(
                    "Table %s was not loaded: %d of its %d files are broken",
                    table,
                    malformed_count,
                    file_count,
                )
                return LoadResult("failed")
            return _replace(
                warehouse,
                table,
                _to_typed_records(staged.filter(col("table_name") == table)),
            )

        results = _load_tables_concurrently(spark, list(counts), load_table)
    return create_small_df(
        spark,
        [
            (table, status, *counts[table], row_count)
            for table, (status, row_count) in results.items()
        ],
        "table_name string, status string, file_count bigint, broken_files bigint, rows_loaded bigint",
    )


def load_reviews(warehouse: Warehouse, csv_files: DataFrame) -> DataFrame:
    """Overwrite `reviews` with the delivered records. Text is kept as is; invalid scores and timestamps become null."""
    records = deliveries.explode_records(
        deliveries.parse_latest_files(csv_files, "reviews")
    )
    typed_records = records.select(
        "file_name", "record_no", *starmap(typed_field, RAW_COLUMNS["reviews"].items())
    )
    reviews = typed_records.withColumn(
        "review_ts", parse_timestamp("review_timestamp")
    ).drop("review_timestamp")
    return warehouse.publish("reviews", reviews)


def load_items(warehouse: Warehouse, csv_files: DataFrame) -> DataFrame:
    """Overwrite `order_items` with the delivered records that match its schema, and quarantine the rest.

    `order_items_quarantine` stores each malformed record's file name, record number, rejection reason,
    header and fields. Returns the rows of both tables with their `outcome`.
    """
    columns = RAW_COLUMNS["order_items"]
    type_mismatches = {
        name: ~field_matches_type(name, data_type)
        for name, data_type in columns.items()
        if data_type != "string"
    }
    reason = (
        when(size("fields") != size("header"), "field_count")
        .when(type_mismatches["order_item_id"], "bad_integer")
        .when(type_mismatches["price"] | type_mismatches["freight_value"], "bad_amount")
    )
    records = deliveries.explode_records(
        deliveries.parse_latest_files(csv_files, "order_items")
    )
    with materialized(
        records.select(
            "file_name", "record_no", reason.alias("reason"), "header", "fields"
        )
    ) as validated:
        typed_cols = [
            field(name).try_cast(data_type).alias(name)
            for name, data_type in columns.items()
        ]
        loaded, quarantined = warehouse.publish_all(
            {
                "order_items": validated.filter(col("reason").isNull()).select(
                    "file_name", "record_no", *typed_cols
                ),
                "order_items_quarantine": validated.filter(col("reason").isNotNull()),
            }
        ).values()
    outcomes = [
        loaded.withColumn("outcome", lit("loaded")),
        quarantined.withColumnRenamed("reason", "outcome"),
    ]
    return union_all(outcomes)


def _to_typed_records(parsed: DataFrame) -> DataFrame:
    columns = sorted(
        deliveries.infer_columns(parsed)
        .select("position", "column_name", "inferred_type")
        .collect()
    )
    typed_cols = [
        field(column.column_name).cast(column.inferred_type) for column in columns
    ]
    return (
        deliveries.explode_records(parsed)
        .select(typed_cols)
        .toDF(*sanitize_column_names(column.column_name for column in columns))
    )


def _replace(target: Warehouse | Database, table: str, df: DataFrame) -> LoadResult:
    target.publish(table, df)
    result = LoadResult("loaded", target.count(table))
    log.info("Loaded %d rows into table %s", result.rows, table)
    return result


def _load_tables_concurrently(
    spark: SparkSession, tables: Sequence[str], load_table: Callable[[str], LoadResult]
) -> dict[str, LoadResult]:
    def try_load_table(table: str) -> LoadResult:
        try:
            return load_table(table)
        except Exception:
            log.exception("Table %s was not loaded", table)
            return LoadResult("failed")

    return dict(zip(tables, map_concurrently(spark, try_load_table, tables)))


def _skip_missing_table(table: str) -> LoadResult:
    log.warning("No files for table %s: skipped", table)
    return LoadResult("missing")
