"""Storage for the jobs' tables and views: a directory and a catalog database that points to it."""

import logging
from collections.abc import Callable, Mapping
from hashlib import sha256
from string import Formatter

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from ordermill.functions.columns import quote_identifier
from ordermill.session import map_concurrently
from ordermill.sources import files
from ordermill.sources.atomic import MAX_FOLDERS_PER_PARTITION, AtomicTable
from ordermill.sources.keyed import KeyedTable
from ordermill.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

# Sidecar file for each published version. Parquet readers skip names that start with an underscore.
_ROW_COUNT_FILE = "_row_count.json"


class Warehouse:
    """Parquet tables under `location`, registered in the catalog database `database` for SQL clients.

    `location` defaults to a new path in the shared checkpoint directory. Tables are persisted there,
    so a later session finds them even if its catalog starts empty; views last only as long as the
    catalog does.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        database: str | None = None,
    ):
        self.spark = spark
        self.location = files.to_absolute_path(
            spark, str(location or new_scratch_path(spark, "warehouse"))
        )
        self.database = (
            database or f"ordermill_{sha256(self.location.encode()).hexdigest()[:12]}"
        )

    def path(self, name: str) -> str:
        """Return the path of the named table or control file."""
        return f"{self.location}/{name}"

    def data_path(self, name: str) -> str:
        """Return the directory containing the current Parquet files of a published table."""
        table = self.atomic(name)
        data_dirs = table.folders() if table.exists() else [self.path(name)]
        if len(data_dirs) != 1:
            raise ValueError(
                f"Table {name} is merged into and has no single folder; use Warehouse.read"
            )
        return data_dirs[0]

    def publish(
        self, name: str, df: DataFrame, audit: Callable[[DataFrame], None] | None = None
    ) -> DataFrame:
        """Atomically overwrite a table and return the published data.

        Uses write-audit-publish: readers see the previous version until the staged write has succeeded and
        `audit` has returned without raising. The row count is recorded during the write for use by `count`.
        """
        table = self.atomic(name)
        qualified_name = self._replaceable(name)
        previous_dtypes = table.read().dtypes if table.exists() else None
        # Spark records final-stage metrics once per partition, so task retries are not double-counted.
        observation = Observation()
        table.overwrite(
            df.observe(observation, F.count("*").alias("rows")), audit=audit
        )
        published_df, (data_dir,) = table.read(), table.folders()
        if published_df.dtypes == previous_dtypes and self.spark.catalog.tableExists(
            qualified_name
        ):
            self.spark.sql(f"ALTER TABLE {qualified_name} SET LOCATION ?", [data_dir])
        else:
            self._register(qualified_name, data_dir, published_df.schema)
        files.create_json(
            self.spark, f"{data_dir}/{_ROW_COUNT_FILE}", observation.get["rows"]
        )
        log.info("Published table %s at %s", name, data_dir)
        return published_df

    def publish_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Publish several independent tables concurrently."""
        published_dfs = map_concurrently(
            self.spark, lambda name: self.publish(name, tables[name]), tables
        )
        return dict(zip(tables, published_dfs))

    def keyed(self, name: str) -> KeyedTable:
        """Return a table that supports streaming upserts and deletes by key."""
        return KeyedTable(self.spark, self.path(f"keyed/{name}"))

    def atomic(self, name: str, partition: Column | None = None) -> AtomicTable:
        """Return a table that supports merges and stays readable during an overwrite."""
        return AtomicTable(self.spark, self.path(name), partition)

    def batch_log(self, name: str) -> AtomicTable:
        """Return a table for appending rows tagged with a `batch_id`. Consecutive batches share a partition."""
        partition = expr(f"batch_id div {MAX_FOLDERS_PER_PARTITION}")
        return AtomicTable(self.spark, self.path(name), partition, rebalance=False)

    def attach(self, name: str, path: str) -> None:
        """Register Parquet files as an external table for views and SQL clients, without copying them."""
        qualified_name = self._replaceable(name)
        path = files.to_absolute_path(self.spark, path)
        if files.exists(self.spark, self.path(name)) and path != self.data_path(name):
            raise ValueError(
                f"The warehouse has its own table {name}; attach {path} to another warehouse"
            )
        self._register(qualified_name, path)
        if files.count_glob_matches(self.spark, f"{path}/*=*"):
            self.spark.catalog.recoverPartitions(qualified_name)

    def define_view(self, name: str, query: str) -> DataFrame:
        """Create or replace a view. Each {name} placeholder in `query` refers to a table or view in this warehouse."""
        sources = {
            source: self._registered(source)
            for _, source, _, _ in Formatter().parse(query)
            if source
        }
        view = self._catalog_name(name)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view} WITH SCHEMA EVOLUTION AS {query.format(**sources)}"
        )
        return self.spark.table(view)

    def read(self, name: str) -> DataFrame:
        """Read the current rows of a table or view."""
        for table in (self.atomic(name), self.keyed(name)):
            if table.exists():
                return table.read()
        return self.spark.table(self._registered(name))

    def count(self, name: str) -> int:
        """Return the row count of a table or view, skipping the scan for a table unchanged since it was published."""
        data_dirs = self.atomic(name).folders()
        if len(data_dirs) == 1 and files.exists(
            self.spark, row_count_path := f"{data_dirs[0]}/{_ROW_COUNT_FILE}"
        ):
            return files.read_json(self.spark, row_count_path)
        return self.read(name).count()

    def _register(
        self, qualified_name: str, path: str, schema: StructType | None = None
    ) -> None:
        if self.spark.catalog.tableExists(qualified_name):
            self.spark.sql(f"DROP TABLE {qualified_name}")
        self.spark.catalog.createTable(qualified_name, path, "parquet", schema)

    def _replaceable(self, name: str) -> str:
        """Return a table's qualified name, raising if an existing catalog entry is not an external table."""
        qualified_name = self._catalog_name(name)
        catalog = self.spark.catalog
        if (
            catalog.tableExists(qualified_name)
            and catalog.getTable(qualified_name).tableType != "EXTERNAL"
        ):
            raise ValueError(
                f"{qualified_name} is a view or a managed table, and is not this warehouse's to replace"
            )
        return qualified_name

    def _registered(self, name: str) -> str:
        qualified_name = self._catalog_name(name)
        if not self.spark.catalog.tableExists(qualified_name):
            self.attach(name, self.data_path(name))
        return qualified_name

    def _catalog_name(self, name: str) -> str:
        database = quote_identifier(self.database)
        if not self.spark.catalog.databaseExists(database):
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {database} LOCATION ?", [self.location]
            )
        return f"{database}.{quote_identifier(name)}"
