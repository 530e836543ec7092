"""Intermediate tables stored in the cluster's shared checkpoint directory, so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ordermill.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Directories created by `materialize` in the current run. Runs in other threads, such as streams, track their own.
_intermediates: ContextVar[list[str]] = ContextVar("intermediates")


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder named by spark.checkpoint.dir. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ordermill-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{get_scratch_dir(spark)}/ordermill/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once by writing it to a scratch table and reading it back.

    Unlike caching, this truncates lineage, allows column pruning and gives the planner the actual size.
    Downstream DataFrames may be evaluated at any later time, so only `removing_intermediates` deletes the table.
    """
    path = new_scratch_path(rows.sparkSession, "step")
    _intermediates.get([]).append(path)
    return _write_and_read(rows, rows.sparkSession, path)


@contextmanager
def materialized(
    rows: DataFrame,
    spark: SparkSession | None = None,
    partition_by: tuple[str, ...] = (),
) -> Iterator[DataFrame]:
    """Materialize a DataFrame for the duration of a `with` block, and delete the scratch table on exit.

    `spark` is the session used to read the table back, and defaults to the session of `rows`.
    """
    spark = spark or rows.sparkSession
    path = new_scratch_path(spark, "step")
    try:
        yield _write_and_read(rows, spark, path, partition_by)
    finally:
        _remove_scratch_dir(spark, path)


@contextmanager
def removing_intermediates(spark: SparkSession) -> Iterator[None]:
    """Wrap an entire run and, on exit, delete the tables that `materialize` wrote during it."""
    created_paths: list[str] = []
    token = _intermediates.set(created_paths)
    try:
        yield
    finally:
        _intermediates.reset(token)
        for path in created_paths:
            _remove_scratch_dir(spark, path)


def _write_and_read(
    rows: DataFrame, spark: SparkSession, path: str, partition_by: tuple[str, ...] = ()
) -> DataFrame:
    rows.write.parquet(path, partitionBy=list(partition_by) or None)
    return spark.read.schema(rows.schema).parquet(path)


def _remove_scratch_dir(spark: SparkSession, path: str) -> None:
    """Recursively delete a scratch directory created by this module."""
    fs, hadoop_path = files.get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)
