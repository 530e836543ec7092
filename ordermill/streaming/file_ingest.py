"""Streaming ingestion of CSV files. Each file is loaded exactly once, and a redelivery replaces the earlier version."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    col,
    concat,
    lit,
    map_from_arrays,
    size,
    transform,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from ordermill.operators.merge import merge
from ordermill.session import map_concurrently
from ordermill.sources.deliveries import (
    FILE_KEY,
    field,
    explode_records,
    get_latest_files,
    parse_files,
)
from ordermill.sources.scratch import materialized, removing_intermediates
from ordermill.sources.tables import RAW_COLUMNS, RAW_TABLES
from ordermill.sources.warehouse import Warehouse
from ordermill.streaming.runtime import start

LEDGER_TABLE = "load_ledger"
QUARANTINE_TABLE = "rejected_files"
FALLBACK_TABLE = "landed_other"


def ingest_files(
    warehouse: Warehouse, delivered: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Load each file's records into `landed_TABLE` and maintain `load_ledger`, which has one row per file name.

    Fields are mapped to the table's columns by header name and remain strings; extra columns are stored in the
    `other_fields` map. Files for undeclared tables go to `landed_other`, and malformed files to `rejected_files`.
    The ledger is committed last, so an interrupted batch is replayed with the same input.
    """
    ledger = warehouse.batch_log(LEDGER_TABLE)

    @removing_intermediates(warehouse.spark)
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_df = get_latest_files(
            batch_df, ledger.read() if ledger.exists() else None
        )
        routed_df = parse_files(latest_df).withColumns(
            {"kept_in": _destination_table(), "batch_id": lit(batch_id)}
        )
        with materialized(
            routed_df, warehouse.spark, partition_by=("kept_in",)
        ) as parsed_df:
            entries = _build_ledger_entries(parsed_df)
            existing_entries = (
                ledger.read().join(entries, FILE_KEY, "left_semi")
                if ledger.exists()
                else entries.limit(0)
            )
            with materialized(existing_entries) as replaced_entries:
                _upsert_files(warehouse, parsed_df, replaced_entries, batch_id)

    return start(delivered, warehouse, LEDGER_TABLE, process_batch, "append", every)


def _upsert_files(
    warehouse: Warehouse,
    parsed_df: DataFrame,
    replaced_entries: DataFrame,
    batch_id: int,
) -> None:
    """Upsert parsed files into their destination tables and the ledger, removing the files in `replaced_entries`."""
    ledger = warehouse.batch_log(LEDGER_TABLE)
    entries = _build_ledger_entries(parsed_df)
    old_ids = replaced_entries.select("file_id")
    # All these tables are partitioned by batch, so the ledger identifies the partitions holding the replaced files.
    partitions = ledger.partitions_of(replaced_entries)
    tables = [
        row.kept_in
        for row in entries.unionByName(replaced_entries)
        .select("kept_in")
        .distinct()
        .collect()
    ]

    def upsert_table(table: str) -> None:
        table_df = _build_table_rows(table, parsed_df.filter(col("kept_in") == table))
        merge(warehouse.batch_log(table), table_df, old_ids, batch_id, partitions)

    map_concurrently(warehouse.spark, upsert_table, tables)
    merge(ledger, entries, old_ids, batch_id, partitions)


def _destination_table() -> Column:
    table = col("table_name")
    return (
        when(col("fault").isNotNull(), QUARANTINE_TABLE)
        .when(table.isin(*RAW_TABLES), concat(lit("landed_"), table))
        .otherwise(FALLBACK_TABLE)
    )


def _build_ledger_entries(parsed_df: DataFrame) -> DataFrame:
    is_valid = col("fault").isNull()
    return parsed_df.select(
        *FILE_KEY,
        "file_id",
        when(is_valid, "loaded").otherwise("rejected").alias("status"),
        when(is_valid, size("records"))
        .otherwise(0)
        .cast("bigint")
        .alias("rows_loaded"),
        "kept_in",
        "batch_id",
    )


def _build_table_rows(table: str, parsed_df: DataFrame) -> DataFrame:
    lineage_columns = [*FILE_KEY, "file_id", "batch_id"]
    if table == QUARANTINE_TABLE:
        return parsed_df.select(*lineage_columns, "fault", "file_text")
    declared_columns = list(RAW_COLUMNS.get(table.removeprefix("landed_"), ()))
    extra_columns = array_except("header", lit(declared_columns).cast("array<string>"))
    return explode_records(parsed_df).select(
        *lineage_columns,
        "record_no",
        *(field(name).alias(name) for name in declared_columns),
        map_from_arrays(
            extra_columns, transform(extra_columns, lambda name: field(name))
        ).alias("other_fields"),
    )
