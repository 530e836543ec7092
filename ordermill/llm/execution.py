"""Running vectorised code in Spark tasks with bounded memory, and materializing intermediate results."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import ExitStack, closing, contextmanager
from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordermill.llm import arrays
from ordermill.sources import files, scratch

# Bytes of text processed at a time, which keeps working arrays small enough for the CPU cache.
SLICE_BYTES = 1 << 20
SPANS_TYPE = "array<struct<start: long, end: long>>"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Columns = Mapping[str, np.ndarray | pa.Array | list]
Store = Callable[[DataFrame], DataFrame]


def slice_text_batch(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split a batch of texts into slices of about `slice_bytes`. Individual texts are never split."""
    return arrays.slice_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy(), slice_bytes
    )


def make_text_udf(
    spark: SparkSession,
    func: Callable[..., Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Create a struct-valued Arrow UDF that applies `func` to slices of its inputs. The text column must be first."""
    _ship_package(spark)
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    def evaluate(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(column[rows] for column in columns))
            for rows in slice_text_batch(columns[0], slice_bytes)
        )
        return pa.concat_batches(
            [_to_record_batch(result, arrow_schema) for result in results]
        ).to_struct_array()

    # Marked nondeterministic only to stop filter pushdown from evaluating the UDF a second time.
    return arrow_udf(evaluate, return_type).asNondeterministic()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `mapInArrow` with a function from this package that yields mappings of column names to arrays."""
    _ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(result, arrow_schema) for result in func(batches)
        ),
        schema,
    )


def find_key_runs(batch: pa.RecordBatch, *keys: str) -> tuple[np.ndarray, np.ndarray]:
    """Apply `arrays.find_runs` to integer key columns using null-safe equality."""
    values = [batch[key].fill_null(0).to_numpy() for key in keys]
    null_masks = [batch[key].is_null().to_numpy(zero_copy_only=False) for key in keys]
    return arrays.find_runs(*values, *null_masks)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch],
    keys: tuple[str, ...],
    weight: str,
    limit: int,
    group_limit: float = np.inf,
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `keys` at group boundaries, so each batch's `weight` column sums to about `limit`.

    A group may be split across batches only if its total weight exceeds `group_limit`.
    """
    pending_group = None
    for batch in filter(len, batches):
        batch = (
            batch
            if pending_group is None
            else pa.concat_batches([pending_group, batch])
        )
        group_offsets = np.append(find_key_runs(batch, *keys)[0], len(batch))
        group_weights = arrays.segment_sums(batch[weight].to_numpy(), group_offsets)
        for groups in arrays.slice_by_weight(group_weights[:-1], limit):
            yield batch[group_offsets[groups.start] : group_offsets[groups.stop]]
        pending_group = batch[group_offsets[-2] :]
        if group_weights[-1] > group_limit:
            yield pending_group
            pending_group = None
    if pending_group is not None:
        yield pending_group


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that materializes a DataFrame as a shared scratch table, kept until the context exits.

    Steps pass their results through these tables, so each step's shuffle files are cleaned up when it finishes.
    """
    with ExitStack() as stack:
        stack.callback(
            spark.conf.set, _SHUFFLE_CLEANUP_CONF, spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        yield lambda df: stack.enter_context(scratch.materialized(df))


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch({name: columns[name] for name in schema.names}).cast(schema)


@cache
def _ship_package(spark: SparkSession) -> None:
    """Ship the package source to the executors via the shared scratch directory, so they do not need it installed."""
    zip_buffer = io.BytesIO()

    def add_to_archive(entry: Traversable, path: str) -> None:
        if entry.is_dir():
            for child in entry.iterdir():
                add_to_archive(child, f"{path}/{child.name}")
        elif path.endswith(".py"):
            archive.writestr(path, entry.read_bytes())

    with zipfile.ZipFile(zip_buffer, "w") as archive:
        add_to_archive(resources.files("ordermill"), "ordermill")
    zip_path = f"{scratch.new_scratch_path(spark, 'package')}.zip"
    fs, hadoop_path = files.get_fs_and_path(spark, zip_path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(fs.makeQualified(hadoop_path).toString())
