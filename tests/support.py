"""Helpers for building test data and asserting on results."""

import math
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from itertools import takewhile
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordermill.quality.rules import RULES_SCHEMA
from ordermill.sources import files
from ordermill.sources.tables import (
    CSV_FILES_SCHEMA,
    ORDER_UPDATES_SCHEMA,
    RAW_TABLES,
    raw_schema,
)

SCHEMAS = {
    **{f"raw_{table}": raw_schema(table) for table in RAW_TABLES},
    "order_updates": ORDER_UPDATES_SCHEMA,
    "csv_files": CSV_FILES_SCHEMA,
    "check_rules": RULES_SCHEMA,
}
SPARK_TYPE_NAMES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def order(
    order_id,
    customer="c1",
    status="delivered",
    purchased="2024-01-10 10:00:00",
    delivered=None,
):
    return {
        "order_id": order_id,
        "customer_id": customer,
        "order_status": status,
        "order_purchase_timestamp": purchased,
        "order_delivered_customer_date": delivered,
    }


def item(order_id, price="10.00", position=1, product="p1"):
    return {
        "order_id": order_id,
        "order_item_id": position,
        "product_id": product,
        "seller_id": "s1",
        "price": None if price is None else Decimal(price),
        "freight_value": Decimal("1.00"),
    }


def update(
    update_id,
    order_id,
    changed,
    status="delivered",
    deleted=False,
    received=None,
    **order_kwargs,
):
    return {
        **order(order_id, status=status, **order_kwargs),
        "update_id": update_id,
        "is_deleted": deleted,
        "changed_at": datetime.fromisoformat(changed),
        "received_at": datetime.fromisoformat(received or changed),
    }


def make_csv_file_row(file_id, table, text, name=None):
    return {
        "file_id": file_id,
        "table_name": table,
        "file_name": name or f"{table}_{file_id}.csv",
        "received_at": datetime.fromordinal(738_000 + file_id),
        "file_text": text,
    }


def create_arrow_table(name, rows):
    """Build an Arrow table from dicts using the named source schema. Omitted columns are null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def create_source_df(spark, name, *rows):
    return spark.createDataFrame(
        create_arrow_table(name, rows), StructType.fromDDL(SCHEMAS[name])
    )


def write_data_folder(folder, **tables):
    """Write every source table to the folder as Parquet. Omitted tables are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, ())),
            Path(folder) / f"{name}.parquet",
        )
    return str(folder)


def read_rows(folder, name):
    return pq.read_table(Path(folder) / f"{name}.parquet").to_pylist()


def run_sql(folder, sql):
    """Run a DuckDB query on a data folder and return its (column name, Spark type name) pairs and rows."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.sql(sql)
        types = (
            SPARK_TYPE_NAMES.get(str(dtype), str(dtype).lower())
            for dtype in result.types
        )
        return list(zip(result.columns, types)), result.fetchall()


def assert_rows(actual, expected):
    """Assert that a DataFrame has the expected rows, ignoring order and small floating-point differences."""
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual.collect(), expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            _values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual, folder, sql):
    expected_dtypes, expected_rows = run_sql(folder, sql)
    assert actual.dtypes == expected_dtypes, f"{actual.dtypes} != {expected_dtypes}"
    assert_rows(actual, expected_rows)


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def count_input_rows(spark, action):
    """Run an action and return the number of rows its tasks read from files."""
    context = spark._jsc.sc()

    def iter_stages():
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages_newest_first = (
            context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )
        while stages_newest_first.hasNext():
            yield stages_newest_first.next()

    previous_stage_id = next((stage.stageId() for stage in iter_stages()), -1)
    action()
    return sum(
        stage.inputRecords()
        for stage in takewhile(
            lambda stage: stage.stageId() > previous_stage_id, iter_stages()
        )
    )


@contextmanager
def settings(spark, values):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def crash_before_commit(table):
    """Inject a failure between writing and committing the table's files, and assert that the block raises it."""
    original_create_json = files.create_json

    def fail_on_commit(spark, path, document):
        if f"/{table}/commits/" in path:
            raise OSError("power cut")
        original_create_json(spark, path, document)

    with patch.object(files, "create_json", fail_on_commit), pytest.raises(
        Exception, match="power cut"
    ):
        yield


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12, abs_tol=1e-12)
    return actual == expected


def _sort_key(row):
    numeric_types = (int, float, Decimal)
    return [
        (
            value is None,
            (
                f"{float(value) + 0.0:.9g}"
                if isinstance(value, numeric_types)
                else str(value)
            ),
        )
        for value in row
    ]
