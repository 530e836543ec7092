"""Shared streaming helpers for reading a landing directory, starting queries and counting each row exactly once.

No job uses a watermark, because these tables accept arbitrarily late data. State therefore grows with the
number of keys, and is kept on disk in RocksDB instead of on the heap.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ordermill.sources import files
from ordermill.sources.atomic import AtomicTable
from ordermill.sources.warehouse import Warehouse

STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Renames are already atomic on a mounted file system, and the default manager spawns subprocesses for each one.
MOUNTED_FS_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory and its subdirectories."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(path)


def start(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a streaming query, or resume it from the checkpoint stored alongside its tables in the warehouse.

    With a `trigger_interval` such as '1 minute', it runs until stopped. Otherwise it processes all available data
    and stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    checkpoint_path = warehouse.path(f"progress/{name}")
    defaults = STATE_STORE_DEFAULTS | (
        MOUNTED_FS_DEFAULTS
        if files.is_mounted(warehouse.spark, checkpoint_path)
        else {}
    )
    with _temporary_conf_defaults(stream.sparkSession, defaults):
        return writer.option("checkpointLocation", checkpoint_path).start()


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears. Requires 'update' output mode.

    `dropDuplicates` would send all duplicates of a row to one task, whereas an aggregation combines them before
    the shuffle. The state holds each row's earliest and latest batch timestamps, which are equal only in its
    first batch. Spark reuses the original batch timestamp on replay.
    """
    return (
        stream.withColumn("_batch_time", current_timestamp())
        .groupBy(stream.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def merge_running_totals(
    table: AtomicTable,
    deltas: DataFrame,
    keys: Sequence[str],
    agg_funcs: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Return the stored totals merged with a batch's `deltas`, using each column's function in `agg_funcs`."""
    combined = (
        deltas.unionByName(table.read().select(deltas.columns))
        if table.exists()
        else deltas
    )
    return combined.groupBy(*keys).agg(
        *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
    )


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
