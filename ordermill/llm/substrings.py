"""Remove passages duplicated from earlier documents using super-k-mer partitioning.

Consecutive windows that share a minimiser are shuffled as a single string to that minimiser's bucket. For 13-word
windows, this shuffles 3x the corpus size instead of 13x. Each bucket is then sorted to group identical windows.

To prevent skew from common passages, identical super-k-mers are deduplicated before the shuffle and again while
reading each bucket, and windows with a hot minimiser are distributed across all buckets by their own hash.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import replace
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, struct, when

from ordermill.llm.columns import temp_column_name, sanitize_text, with_struct_fields
from ordermill.llm.execution import (
    SPANS_TYPE,
    Columns,
    Store,
    map_batches,
    make_text_udf,
    slice_text_batch,
    workspace,
)
from ordermill.llm.super_kmers import (
    SHUFFLE_BLOCK_SCHEMA,
    SPAN_SCHEMA,
    SuperKmerSplitter,
    SuperKmers,
    occurrences_to_spans,
)
from ordermill.llm.words import WordBatch
from ordermill.sources.scratch import materialize

WINDOW_WORDS = 13
MINIMISER_WORDS = 3
BUCKET_BYTES = 8 << 20
# Sampling only determines the bucket count and hot minimisers. It does not affect the results.
SAMPLE_FRACTION = 0.01
MAX_HOT_MINIMISERS = 1_000_000


def remove_repeated_passages(
    documents: DataFrame,
    window_words: int = WINDOW_WORDS,
    minimiser_words: int = MINIMISER_WORDS,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Remove from `text` every window of `window_words` words that also occurs in a document with a smaller doc_id.

    Words are split on ASCII whitespace and compared exactly. All windows are evaluated against the original input.
    Adds or replaces n_words, n_removed and removed_spans (word positions, end exclusive). `minimiser_words` and
    `bucket_bytes` (the amount of text sorted at a time) only affect how the work is partitioned.

    Null text has zero words and stays null. Duplicates within a doc_id, whether in one text or across rows, are not
    removed. Rows with a null doc_id are excluded from matching. Other columns are preserved, and empty input
    produces empty output.
    """
    spark = documents.sparkSession
    text_key = F.hash(sanitize_text())
    buffer_bytes = 3 * bucket_bytes
    texts = documents.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"),
        text_key.alias("text_key"),
        sanitize_text().alias("text"),
    )
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with workspace(spark) as store:
        base_splitter = SuperKmerSplitter(
            window_words, min(minimiser_words, window_words), 1, np.empty(0, np.uint64)
        )
        splitter = spark.sparkContext.broadcast(
            _balance_splitter(base_splitter, texts, num_partitions, bucket_bytes, store)
        )
        blocks = map_batches(
            texts,
            lambda batches: _emit_shuffle_blocks(batches, splitter.value, buffer_bytes),
            SHUFFLE_BLOCK_SCHEMA,
        )
        # Bucket ids are already evenly distributed. Hash partitioning would give some tasks twice as many as others.
        buckets = blocks.repartitionById(
            num_partitions, col("bucket").cast("int")
        ).sortWithinPartitions("bucket")
        spans = map_batches(
            buckets,
            lambda batches: _find_duplicate_spans(batches, window_words, buffer_bytes),
            SPAN_SCHEMA,
        )
        spans_by_text = spans.groupBy("doc_id", "text_key").agg(
            collect_set(struct("start", "end")).alias("spans")
        )
        removals = materialize(spans_by_text)

    doc_id_col, text_key_col, spans_col = (temp_column_name() for _ in removals.columns)
    join_condition = (col("doc_id") == col(doc_id_col)) & (
        text_key == col(text_key_col)
    )
    joined = documents.join(
        removals.toDF(doc_id_col, text_key_col, spans_col).hint("shuffle_hash"),
        join_condition,
        "left",
    )
    remove_spans_udf = make_text_udf(
        spark,
        _remove_spans,
        f"text string, n_words long, n_removed long, removed_spans {SPANS_TYPE}",
    )
    text = when(col("text").isNotNull(), sanitize_text())
    return with_struct_fields(joined, remove_spans_udf(text, col(spans_col))).drop(
        doc_id_col, text_key_col, spans_col
    )


def _balance_splitter(
    splitter: SuperKmerSplitter,
    texts: DataFrame,
    num_partitions: int,
    bucket_bytes: int,
    store: Store,
) -> SuperKmerSplitter:
    """Sample the documents to choose the bucket count and detect hot minimisers that would fill half a bucket."""

    def estimate_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in (
            batch["text"][rows]
            for batch in batches
            for rows in slice_text_batch(batch["text"])
        ):
            minimisers, sizes = splitter.loads(chunk)
            yield {
                "minimiser": minimisers.view(np.int64),
                "bytes": sizes / SAMPLE_FRACTION,
            }

    sample = map_batches(
        texts.select("text").sample(SAMPLE_FRACTION, seed=0),
        estimate_sizes,
        "minimiser long, bytes double",
    )
    minimiser_sizes = store(
        sample.groupBy("minimiser").agg(F.sum("bytes").alias("bytes"))
    )
    total_bytes = minimiser_sizes.agg(F.sum("bytes")).first()[0] or 0
    num_buckets = num_partitions * max(
        math.ceil(total_bytes / bucket_bytes / num_partitions), 2
    )
    # The collected result is bounded: at most n minimisers can each exceed 1/n of the total.
    hot_keys = minimiser_sizes.filter(
        col("bytes") > total_bytes / min(2 * num_buckets, MAX_HOT_MINIMISERS)
    ).toArrow()["minimiser"]
    return replace(
        splitter,
        buckets=num_buckets,
        hot_minimisers=np.sort(hot_keys.to_numpy().view(np.uint64)),
    )


def _emit_shuffle_blocks(
    batches: Iterator[pa.RecordBatch], splitter: SuperKmerSplitter, buffer_bytes: int
) -> Iterator[Columns]:
    """Buffer about `buffer_bytes` of super-k-mers at a time, deduplicate them and yield shuffle blocks."""
    buffer = []
    for chunk in (
        batch[rows] for batch in batches for rows in slice_text_batch(batch["text"])
    ):
        buffer.append(splitter.split(chunk))
        if sum(part.size for part in buffer) >= buffer_bytes:
            yield splitter.condense(SuperKmers.concatenate(buffer)).to_parcels()
    if buffer:
        yield splitter.condense(SuperKmers.concatenate(buffer)).to_parcels()


def _find_duplicate_spans(
    batches: Iterable[pa.RecordBatch], window_words: int, buffer_bytes: int
) -> Iterator[Columns]:
    """Yield the spans to remove for each bucket, flushing known duplicates whenever the buffer fills."""
    for _, blocks in groupby(
        (block for batch in batches for block in batch.to_pylist()),
        itemgetter("bucket"),
    ):
        buffer, remaining_bytes = [], buffer_bytes
        for block in blocks:
            buffer.append(SuperKmers.from_parcel(block))
            remaining_bytes -= buffer[-1].size
            if remaining_bytes < 0:
                unresolved, duplicates = SuperKmers.concatenate(buffer).settle()
                buffer = [unresolved]
                remaining_bytes = max(buffer_bytes, unresolved.size)
                yield occurrences_to_spans(duplicates, 0, duplicates["words"])
        unresolved, duplicates = SuperKmers.concatenate(buffer).settle()
        yield occurrences_to_spans(duplicates, 0, duplicates["words"])
        yield unresolved.repeated_windows(window_words)


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> Columns:
    words = WordBatch(texts)
    cleaned_texts, removed_spans, n_removed = words.cut_out(*words.read_spans(spans))
    text = pc.if_else(texts.is_valid(), cleaned_texts, None)
    return {
        "text": text,
        "n_words": words.counts,
        "n_removed": n_removed,
        "removed_spans": removed_spans,
    }
