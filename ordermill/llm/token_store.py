"""Random-access storage for a corpus's token ids, sorted by ascending doc_id and grammar-compressed per shard.

A store is a directory of two Parquet tables, so Spark handles file commits and any Hadoop file system is supported:

- `shards` has one row per shard: its document ids and lengths, its partition id (`part`), its token offset within
  that partition, and the fields of its Re-Pair grammar (see `grammar.Grammar`).
- `parts` has one row per partition with its global token offset. It is written last and marks the store as complete.
"""

import json
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from ordermill.llm import arrays, grammar
from ordermill.llm.columns import sanitize_text
from ordermill.llm.execution import Columns, map_batches, slice_text_batch, workspace
from ordermill.llm.grammar import Grammar
from ordermill.llm.tokenizing import (
    ENCODING_SLICE_BYTES,
    TOKEN_ID_DTYPE,
    DocumentTokenizer,
)
from ordermill.session import estimate_size_bytes

_SHARD_SCHEMA = (
    "part int, tokens_before long, tokens long, first_doc_id long, last_doc_id long, "
    f"doc_ids array<long>, doc_tokens array<long>, {grammar.GRAMMAR_SCHEMA}"
)
# Rows are large, so limit each row group to a few rows to bound writer and reader memory.
_PARQUET_OPTIONS = {
    "compression": "uncompressed",
    "parquet.block.size": 8 << 20,
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}


def write_token_store(
    documents: DataFrame,
    path: str,
    tokenizer: DocumentTokenizer,
    shard_text_bytes: int = ENCODING_SLICE_BYTES,
) -> None:
    """Tokenise the `text` column and write a token store to `path`, which must not already contain one.

    Each shard holds whole documents totalling about `shard_text_bytes` of text. Null or empty text is encoded as just
    the end id. Null doc_ids sort first. Rows with the same doc_id are all stored, ordered by text hash within each
    partition; heavily skewed ids span adjacent partitions. Other columns are ignored. Empty input gives an empty store.
    """

    def compress_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partition_id = TaskContext.get().partitionId()
        token_offset = 0
        for shard in (
            batch[rows]
            for batch in batches
            for rows in slice_text_batch(batch["text"], shard_text_bytes)
        ):
            token_ids, token_counts = tokenizer.encode(shard["text"])
            fields = {
                "part": partition_id,
                "tokens_before": token_offset,
                "tokens": len(token_ids),
                "first_doc_id": pc.min(shard["doc_id"]).as_py(),
                "last_doc_id": pc.max(shard["doc_id"]).as_py(),
                "doc_ids": shard["doc_id"].to_pylist(),
                "doc_tokens": token_counts,
            }
            yield {
                name: [value]
                for name, value in chain(
                    fields.items(), Grammar.compress(token_ids).to_fields().items()
                )
            }
            token_offset += len(token_ids)

    spark = documents.sparkSession
    texts = documents.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    max_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_texts = _range_partition_by_doc_id(
        texts,
        min(max_partitions, estimate_size_bytes(documents) // shard_text_bytes + 1),
    )
    with workspace(spark):
        map_batches(sorted_texts, compress_shards, _SHARD_SCHEMA).write.options(
            **_PARQUET_OPTIONS
        ).parquet(f"{path}/shards")
    # The unpartitioned window is safe because it only processes one row per write task.
    partition_totals = (
        _read_shards(spark, path).groupBy("part").agg(F.sum("tokens").alias("tokens"))
    )
    partition_offset = F.sum("tokens").over(Window.orderBy("part")) - col("tokens")
    partition_totals.select("part", partition_offset.alias("part_start")).write.parquet(
        f"{path}/parts"
    )


def read_token_store(
    spark: SparkSession, path: str, doc_id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read a token store as one row per document with doc_id, start (global token offset), n_tokens and ids.

    `ids` holds little-endian unsigned 32-bit integers. If `doc_id_range` (inclusive) is given, only overlapping
    shards are read, and only the matching documents are decompressed.
    """

    def decompress_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard in (
            batch[i : i + 1].to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        ):
            doc_ids, offsets = shard["doc_ids"], arrays.lengths_to_offsets(
                np.array(shard["doc_tokens"])
            )
            matching_indices = [
                i
                for i, doc_id in enumerate(doc_ids)
                if _is_in_range(doc_id, doc_id_range)
            ]
            if matching_indices:
                offsets = offsets[matching_indices[0] : matching_indices[-1] + 2]
                token_ids = Grammar.from_fields(shard).expand(offsets[0], offsets[-1])
                yield {
                    "doc_id": [doc_ids[i] for i in matching_indices],
                    "start": shard["part_start"]
                    + shard["tokens_before"]
                    + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": arrays.binary_array(
                        token_ids, (offsets - offsets[0]) * TOKEN_ID_DTYPE.itemsize
                    ),
                }

    shards = _read_shards(spark, path)
    if doc_id_range:
        min_doc_id, max_doc_id = doc_id_range
        shards = shards.filter(
            (col("first_doc_id") <= max_doc_id) & (col("last_doc_id") >= min_doc_id)
        )
    # Safe to broadcast: there is one row per shuffle partition of the write, regardless of corpus size.
    partition_offsets = broadcast(spark.read.parquet(f"{path}/parts"))
    return map_batches(
        shards.join(partition_offsets, "part"),
        decompress_shards,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _range_partition_by_doc_id(texts: DataFrame, num_partitions: int) -> DataFrame:
    """Sort by doc_id into roughly equal range partitions. Boundaries use only the ids, so the text is scanned once."""
    key = coalesce("doc_id", lit(-(1 << 63)))
    ids = texts.select(key.alias("key"), monotonically_increasing_id().alias("row"))
    min_keys = (
        ids.repartitionByRange(num_partitions, "key", "row")
        .groupBy(spark_partition_id())
        .agg(F.min("key"))
    )
    boundaries = sorted(min_key for _, min_key in min_keys.collect())[1:]
    boundary_array = from_json(lit(json.dumps(boundaries)), "array<long>")
    steps = lit([1 << level for level in range(len(boundaries).bit_length(), -1, -1)])

    def count_boundaries(predicate: Callable[[Column], Column]) -> Column:
        def binary_search_step(acc: Column, step: Column) -> Column:
            return when(
                predicate(get(boundary_array, acc + step - 1)), acc + step
            ).otherwise(acc)

        return aggregate(steps, lit(0), binary_search_step)

    # Salt ids that start multiple partitions. Include the input partition id so that even identical rows are spread.
    left = count_boundaries(lambda boundary: boundary < key)
    right = count_boundaries(lambda boundary: boundary <= key)
    salt = when(
        right > left + 1, pmod(F.hash("text", spark_partition_id()), right - left)
    ).otherwise(0)
    partitioned = texts.withColumn("part", right - salt).repartitionById(
        len(boundaries) + 1, "part"
    )
    return partitioned.drop("part").sortWithinPartitions("doc_id", xxhash64("text"))


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")


def _is_in_range(doc_id: int | None, bounds: tuple[int, int] | None) -> bool:
    return bounds is None or (doc_id is not None and bounds[0] <= doc_id <= bounds[1])
