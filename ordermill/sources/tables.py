"""Schemas and Parquet readers for the marketplace's source tables."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordermill.session import map_concurrently
from ordermill.sources import files
from ordermill.sources.warehouse import Warehouse

# Columns and types of the seven raw tables. Timestamps stay strings until staging, because many fail to parse.
RAW_COLUMNS = {
    "orders": {
        "order_id": "string",
        "customer_id": "string",
        "order_status": "string",
        "order_purchase_timestamp": "string",
        "order_delivered_customer_date": "string",
        "order_estimated_delivery_date": "string",
    },
    "order_items": {
        "order_id": "string",
        "order_item_id": "int",
        "product_id": "string",
        "seller_id": "string",
        "shipping_limit_date": "string",
        "price": "decimal(18,2)",
        "freight_value": "decimal(18,2)",
    },
    "customers": {
        "customer_id": "string",
        "customer_unique_id": "string",
        "customer_zip_code_prefix": "int",
        "customer_city": "string",
        "customer_state": "string",
    },
    "products": {
        "product_id": "string",
        "product_category_name": "string",
        "product_name": "string",
        "product_weight_g": "int",
        "product_length_cm": "int",
    },
    "sellers": {
        "seller_id": "string",
        "seller_zip_code_prefix": "int",
        "seller_city": "string",
        "seller_state": "string",
    },
    "payments": {
        "order_id": "string",
        "payment_seq": "int",
        "payment_method": "string",
        "installments": "int",
        "payment_value": "decimal(18,2)",
    },
    "reviews": {
        "review_id": "string",
        "order_id": "string",
        "review_score": "int",
        "review_text": "string",
        "review_timestamp": "string",
    },
}
RAW_TABLES = tuple(RAW_COLUMNS)


def raw_schema(table: str) -> str:
    """Return the declared schema of a raw table as a DDL string."""
    return ", ".join(
        f"{name} {data_type}" for name, data_type in RAW_COLUMNS[table].items()
    )


# Each change log record contains the full after-image of the order row.
ORDER_UPDATES_SCHEMA = (
    f"update_id bigint, {raw_schema('orders')}, "
    "is_deleted boolean, changed_at timestamp_ntz, received_at timestamp_ntz"
)
CSV_FILES_SCHEMA = "file_id bigint, table_name string, file_name string, received_at timestamp_ntz, file_text string"


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of a table in a data directory: a Parquet file or directory called NAME.parquet.

    A warehouse populated by the ingest job also works as a data directory, in which case raw_orders maps to `orders`.
    """
    base_dir = str(data_dir).rstrip("/")
    ingested_name = name.removeprefix("raw_")
    export_path = f"{base_dir}/{name}.parquet"
    if not files.exists(spark, export_path) and files.exists(
        spark, f"{base_dir}/{ingested_name}"
    ):
        return Warehouse(spark, base_dir).data_path(ingested_name)
    return export_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table from a data directory."""
    return spark.read.parquet(table_path(spark, data_dir, name))


def read_raw(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read raw tables, named without their raw_ prefix. Their files are listed concurrently."""
    return map_concurrently(
        spark, lambda table: read_table(spark, data_dir, f"raw_{table}"), tables
    )


def read_raw_by_name(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = RAW_TABLES
) -> dict[str, DataFrame]:
    """Read raw tables with `read_raw` and return them keyed by table name."""
    return dict(zip(tables, read_raw(spark, data_dir, *tables)))


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame, such as a job's status report. Using Arrow avoids Python workers in its plan."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
