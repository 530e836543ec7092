"""The nightly pipeline: ingest, transform, validate and model. Each stage reads the output of upstream stages."""

import logging
from collections.abc import Mapping
from datetime import datetime, timezone
from urllib.parse import quote

from pyspark.sql import DataFrame

from ordermill.plans.ingest import load_folder
from ordermill.plans.modelling import (
    MODEL_OUTPUTS,
    build_and_test,
    define_staging_views,
)
from ordermill.plans.transform import TRANSFORM_TABLES, transform, transform_in_database
from ordermill.plans.validate import validate
from ordermill.quality.suites import CHECKED_TABLES
from ordermill.session import map_concurrently
from ordermill.sources import files
from ordermill.sources.csv_folder import RAW_SOURCES, CsvSource
from ordermill.sources.database import Database
from ordermill.sources.tables import create_small_df
from ordermill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STAGES = ("ingest", "transform", "validate", "model")


def run_nightly(
    warehouse: Warehouse,
    folder: str,
    run_id: str,
    sources: Mapping[str, CsvSource] = RAW_SOURCES,
    last_stage: str = STAGES[-1],
    database: Database | None = None,
) -> DataFrame:
    """Run the stages through `last_stage` on a folder of CSV exports; return each output's stage and row count.

    Each completed stage writes a marker under `run_id`, such as the run date. Rerunning with the same ID skips
    completed stages and restarts incomplete ones, which is safe because stages only overwrite tables.
    Failed checks are logged and stored without stopping the run. A source that fails to load aborts it.
    If `database` is given, it stores the tables, and the warehouse holds only run metadata and validation results.
    """
    store = database or warehouse
    stage_runners = {
        "ingest": lambda: _ingest(store, folder, sources),
        "transform": lambda: _transform(store),
        "validate": lambda: _validate(warehouse, store),
        "model": lambda: _model(store),
    }
    stage_by_table, model_counts = {}, {}
    for stage in STAGES[: STAGES.index(last_stage) + 1]:
        marker_path = warehouse.path(f"runs/{quote(run_id, safe='')}/{stage}.json")
        if files.exists(warehouse.spark, marker_path):
            log.info("Stage %s of run %s is already finished", stage, run_id)
            if stage == "model":
                # Recreate the views, since the catalog may not have survived a restart.
                define_staging_views(store)
        else:
            log.info("Starting stage %s of run %s", stage, run_id)
            outputs = stage_runners[stage]()
            finished_at = datetime.now(timezone.utc).isoformat()
            files.create_json(
                warehouse.spark,
                marker_path,
                {"outputs": outputs, "finished_at": finished_at},
            )
            if stage == "model":
                # Reuse the row counts from the tests, since counting a view would rescan its table.
                model_counts = dict(
                    store.read("test_results")
                    .select("model_name", "model_rows")
                    .collect()
                )
        stage_by_table |= dict.fromkeys(
            files.read_json(warehouse.spark, marker_path)["outputs"], stage
        )

    def build_report_row(table: str) -> tuple[str, str, int]:
        table_store = warehouse if stage_by_table[table] == "validate" else store
        return (
            table,
            stage_by_table[table],
            model_counts[table] if table in model_counts else table_store.count(table),
        )

    report_rows = map_concurrently(warehouse.spark, build_report_row, stage_by_table)
    return create_small_df(
        warehouse.spark,
        report_rows,
        "table_name string, stage string, row_count bigint",
    )


def _ingest(
    store: Warehouse | Database, folder: str, sources: Mapping[str, CsvSource]
) -> list[str]:
    statuses = {
        table: result.status
        for table, result in load_folder(store, folder, sources).items()
    }
    if "failed" in statuses.values() or "loaded" not in statuses.values():
        raise RuntimeError(f"Ingest from {folder} is incomplete: {statuses}")
    return [table for table, status in statuses.items() if status == "loaded"]


def _transform(store: Warehouse | Database) -> list[str]:
    if isinstance(store, Database):
        transform_in_database(store)
    else:
        transform(store, store.read("orders"), store.read("order_items"))
    return list(TRANSFORM_TABLES)


def _validate(warehouse: Warehouse, store: Warehouse | Database) -> list[str]:
    validate(warehouse, {table: store.read(table) for table in CHECKED_TABLES})
    return ["validation_results"]


def _model(store: Warehouse | Database) -> list[str]:
    build_and_test(store)
    return list(MODEL_OUTPUTS)
