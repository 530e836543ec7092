"""Command-line interface.

The exit code is 1 if a table fails to load (ingest commands), a check fails (`validate`) or a test fails
(`model`). `nightly` logs and stores failed checks and tests, and fails only if a stage cannot finish.
"""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from ordermill.learning import queries as learning_queries
from ordermill.models import queries as model_queries
from ordermill.plans import ingest, modelling, nightly, reporting, transform, validate
from ordermill.plans import queries as plan_queries
from ordermill.quality import queries as quality_queries
from ordermill.quality.evaluation import table_verdicts
from ordermill.quality.suites import DEFAULT_SUITES, load_suite
from ordermill.reports import queries as report_queries
from ordermill.session import build_session
from ordermill.sources.csv_folder import RAW_SOURCES, CsvSource
from ordermill.sources.database import Database
from ordermill.sources.scratch import removing_intermediates
from ordermill.sources.tables import (
    CSV_FILES_SCHEMA,
    ORDER_UPDATES_SCHEMA,
    RAW_TABLES,
    raw_schema,
    read_raw,
)
from ordermill.sources.warehouse import Warehouse
from ordermill.streaming import feed_health, file_ingest, fulfilment, sales
from ordermill.streaming.runtime import read_parquet_stream

QUERIES = {
    name: query
    for module in (
        model_queries,
        report_queries,
        quality_queries,
        plan_queries,
        learning_queries,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith(("_", "read_"))
}


class Stream(NamedTuple):
    """A streaming job with its input subdirectories and required warehouse tables."""

    job: Callable[..., StreamingQuery]
    feeds: Sequence[str]
    tables: Sequence[str] = ()


STREAMS = {
    "csv_ingest": Stream(file_ingest.ingest_files, ["csv_files"]),
    "order_metrics": Stream(sales.maintain_order_metrics, ["orders", "order_items"]),
    "category_revenue": Stream(
        sales.maintain_category_revenue, ["order_items"], ["products"]
    ),
    "quality_monitor": Stream(feed_health.monitor_quality, ["order_updates"]),
    "feed_freshness": Stream(feed_health.monitor_freshness, ["order_updates"]),
    "upsert_orders": Stream(
        fulfilment.maintain_current_orders, ["order_updates"], ["orders"]
    ),
    "status_board": Stream(fulfilment.maintain_status_board, ["order_updates"]),
    "slow_shipments": Stream(fulfilment.alert_slow_shipments, ["order_updates"]),
}
INBOX_SCHEMAS = {
    "csv_files": CSV_FILES_SCHEMA,
    "orders": raw_schema("orders"),
    "order_items": raw_schema("order_items"),
    "order_updates": ORDER_UPDATES_SCHEMA,
}
MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the process's exit code."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:<30}{inspect.getdoc(query)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ordermill").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(options.master)
    with removing_intermediates(spark):
        return 0 if options.run(spark, options) else 1


def _query(spark: SparkSession, options: Namespace) -> bool:
    """Run a named query on a data folder, and show or write its result."""
    query = QUERIES[options.name]
    query_kwargs = {"target": options.warehouse, "cutoff": options.cutoff}
    params = inspect.signature(query).parameters
    result = query(
        spark,
        options.data,
        **{
            name: value
            for name, value in query_kwargs.items()
            if value and name in params
        },
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        _show_report(result)
    return True


def _ingest(spark: SparkSession, options: Namespace) -> bool:
    """Load a folder of CSV exports into raw tables."""
    load_results = ingest.load_folder(
        _get_store(spark, options), options.folder, _parse_sources(options)
    )
    for table, (status, row_count) in load_results.items():
        print(
            f"{table}: {status}"
            if row_count is None
            else f"{table}: {status} {row_count} rows"
        )
    return all(result.status != "failed" for result in load_results.values())


def _ingest_files(spark: SparkSession, options: Namespace) -> bool:
    """Load a table of delivered CSV files into raw tables."""
    report = ingest.ingest_deliveries(
        _get_warehouse(spark, options),
        spark.read.parquet(options.files),
        options.tables,
    )
    _show_report(report)
    return report.filter(col("status") == "failed").isEmpty()


def _transform(spark: SparkSession, options: Namespace) -> bool:
    """Write order_metrics, customer_stats and monthly_revenue."""
    target = _get_store(spark, options)
    if options.jdbc:
        transform.transform_in_database(target)
    else:
        transform.transform(
            target,
            *read_raw(
                spark, options.data or options.warehouse, "orders", "order_items"
            ),
        )
        _show_report(transform.transform_totals(target))
    return True


def _validate(spark: SparkSession, options: Namespace) -> bool:
    """Run check suites, store their outcomes and report PASSED or FAILED per table."""
    warehouse = _get_warehouse(spark, options)
    source = _get_store(spark, options)
    suites = (
        [load_suite(warehouse, name) for name in options.suites]
        if options.suites
        else DEFAULT_SUITES
    )
    results = validate.validate(
        warehouse, {suite.table: source.read(suite.table) for suite in suites}, suites
    )
    for summary in table_verdicts(results).collect():
        print(
            f"{summary.table_name}: {summary.status} {summary.failed_checks}".rstrip()
        )
    return _all_succeeded(results)


def _model(spark: SparkSession, options: Namespace) -> bool:
    """Build the staging views and marts, then test them."""
    results = modelling.build_and_test(_get_store(spark, options))
    _show_report(results)
    return _all_succeeded(results)


def _views(spark: SparkSession, options: Namespace) -> bool:
    """Define the five business views, and show a control total of each."""
    _show_report(reporting.publish_views(_get_store(spark, options)))
    return True


def _nightly(spark: SparkSession, options: Namespace) -> bool:
    """Ingest, transform, validate and model; a run that was stopped resumes under the same id."""
    database = Database.from_environment(spark) if options.jdbc else None
    run_args = (
        options.folder,
        options.run_id,
        _parse_sources(options),
        options.last_stage,
        database,
    )
    _show_report(nightly.run_nightly(_get_warehouse(spark, options), *run_args))
    return True


def _stream(spark: SparkSession, options: Namespace) -> bool:
    """Start or resume a streaming job on the Parquet files that land in an inbox."""
    warehouse = _get_warehouse(spark, options)
    job, feeds, tables = STREAMS[options.job]
    streams = [
        read_parquet_stream(
            spark, f"{options.inbox}/{feed}", INBOX_SCHEMAS[feed], options.max_files
        )
        for feed in feeds
    ]
    job(
        warehouse, *streams, *map(warehouse.read, tables), every=options.every
    ).awaitTermination()
    return True


def _obsolete(spark: SparkSession, options: Namespace) -> bool:
    """List the folders of a table that only its old versions or failed writes use, for a retention job."""
    for folder in (
        _get_warehouse(spark, options)
        .atomic(options.table)
        .obsolete_folders(options.keep_versions)
    ):
        print(folder)
    return True


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="ordermill",
        description="Marketplace order analytics and data quality on Spark.",
    )
    parser.add_argument(
        "--master", help="Spark master; by default, the one Spark is configured with"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")

    def add_command(
        name: str,
        handler: Callable,
        needs_warehouse: bool = True,
        jdbc: str | None = None,
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--warehouse",
            required=needs_warehouse,
            help="folder that holds the written tables",
        )
        subparser.add_argument(
            "--database", help="catalog database in which to register them"
        )
        if jdbc:
            subparser.add_argument(
                "--jdbc",
                action="store_true",
                help=f"{jdbc} the database at ORDERMILL_JDBC_URL",
            )
        return subparser

    def add_csv_arguments(subparser: ArgumentParser) -> ArgumentParser:
        subparser.add_argument(
            "--folder",
            required=True,
            help="folder of CSV exports, by default TABLE.csv each",
        )
        subparser.add_argument(
            "--sources",
            nargs="+",
            metavar="TABLE=GLOB",
            help="other tables or file names",
        )
        return subparser

    query_parser = add_command("query", _query, needs_warehouse=False)
    query_parser.add_argument("name", choices=QUERIES, metavar="NAME")
    query_parser.add_argument(
        "--data",
        required=True,
        help="folder of source tables, or a warehouse filled by ingest",
    )
    query_parser.add_argument(
        "--cutoff",
        type=date.fromisoformat,
        help="for learned models: learn from before this day",
    )
    query_parser.add_argument(
        "--output", help="new folder to write the result to, as Parquet"
    )

    add_csv_arguments(
        add_command("ingest", _ingest, needs_warehouse=False, jdbc="write to")
    )

    ingest_files_parser = add_command("ingest-files", _ingest_files)
    ingest_files_parser.add_argument(
        "--files", required=True, help="Parquet table of delivered files"
    )
    ingest_files_parser.add_argument("--tables", nargs="+", default=RAW_TABLES)

    transform_parser = add_command(
        "transform", _transform, needs_warehouse=False, jdbc="read from and write to"
    )
    transform_parser.add_argument(
        "--data", help="folder of source tables; by default the warehouse"
    )

    validate_parser = add_command("validate", _validate, jdbc="check the tables of")
    validate_parser.add_argument(
        "--suites", nargs="+", help="stored suites to run instead of the standing ones"
    )

    add_command("model", _model, needs_warehouse=False, jdbc="read from and write to")
    add_command("views", _views, needs_warehouse=False, jdbc="read from and write to")

    nightly_parser = add_csv_arguments(
        add_command("nightly", _nightly, jdbc="keep the tables in")
    )
    nightly_parser.add_argument(
        "--run-id", required=True, help="name of this run, such as the night's date"
    )
    nightly_parser.add_argument(
        "--last-stage", choices=nightly.STAGES, default=nightly.STAGES[-1]
    )

    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument(
        "--inbox", required=True, help="folder with one subfolder per feed"
    )
    stream_parser.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    stream_parser.add_argument(
        "--max-files", type=int, help="most files to take into one batch"
    )

    obsolete_parser = add_command("obsolete", _obsolete)
    obsolete_parser.add_argument("table")
    obsolete_parser.add_argument("--keep-versions", type=int, default=2)
    return parser


def _get_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    if not options.warehouse:
        raise SystemExit(f"{options.command} needs --warehouse or --jdbc")
    return Warehouse(spark, options.warehouse, options.database)


def _get_store(spark: SparkSession, options: Namespace) -> Warehouse | Database:
    return (
        Database.from_environment(spark)
        if options.jdbc
        else _get_warehouse(spark, options)
    )


def _parse_sources(options: Namespace) -> dict[str, CsvSource]:
    table_patterns = (source.split("=", 1) for source in options.sources or ())
    schemas = {table: source.schema for table, source in RAW_SOURCES.items()}
    return {
        table: CsvSource(pattern, schemas.get(table))
        for table, pattern in table_patterns
    } or RAW_SOURCES


def _all_succeeded(results: DataFrame) -> bool:
    return results.filter(~col("success")).isEmpty()


def _show_report(report: DataFrame) -> None:
    report.show(MAX_DISPLAY_ROWS, truncate=120)
