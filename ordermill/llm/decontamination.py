"""Detecting benchmark contamination in training documents, and removing the affected spans or documents.

The benchmark's normalised word windows (n-grams) are broadcast as a hash set. Each task scans its own documents and
verifies every hash match against the actual words, so the corpus is never shuffled and there are no false positives.
Words are delimited by ASCII punctuation, whitespace and control characters, and A-Z is lowercased.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    concat,
    concat_ws,
    floor,
    lit,
    octet_length,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ordermill.llm import arrays
from ordermill.llm.columns import temp_column_name, sanitize_text, with_struct_fields
from ordermill.llm.execution import SPANS_TYPE, make_text_udf
from ordermill.llm.words import (
    NON_ALPHANUMERIC,
    WordBatch,
    factorize_windows,
    window_hashes,
    window_starts,
)
from ordermill.operators.ordering import with_cumulative_counts
from ordermill.sources.scratch import materialize

WINDOW_WORDS = 10
# A hash set uses about ten times as much memory as its source text.
BROADCAST_TEXT_BYTES = 16 << 20


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    broadcast_text_bytes: int = BROADCAST_TEXT_BYTES,
) -> DataFrame:
    """Flag the words in each row's `text` that are covered by a matching window from `benchmark` (item_id, text).

    A window is `window_words` consecutive words of an item, or the whole item if it is shorter. Adds or replaces
    n_words, n_hit, hit_spans (word positions, end exclusive), item_ids (distinct, sorted as strings) and clean_text
    (the text with those spans removed). A benchmark larger than `broadcast_text_bytes` is broadcast in chunks of
    that size, and the documents are scanned once per chunk. Chunking does not affect the result.

    Null and empty texts have no words, in either input. Items with a null id are matched but omitted from item_ids.
    Rows are scanned independently, so ids, duplicates and other columns are preserved. An empty benchmark matches
    nothing.
    """
    result_col = temp_column_name()
    scanned_df = _scan(
        documents, result_col, benchmark, window_words, broadcast_text_bytes
    )
    flagged_df = with_struct_fields(scanned_df, col(result_col)).drop(result_col)
    return flagged_df.withColumn(
        "item_ids", sort_array(array_distinct(array_compact("item_ids")))
    )


def remove_contaminated_documents(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    broadcast_text_bytes: int = BROADCAST_TEXT_BYTES,
) -> DataFrame:
    """Drop the rows flagged by `find_contamination`, preserving the input columns."""
    result_col = temp_column_name()
    scanned_df = _scan(
        documents, result_col, benchmark, window_words, broadcast_text_bytes
    )
    return scanned_df.filter(col(result_col)["n_hit"] == 0).drop(result_col)


def remove_contaminated_spans(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    broadcast_text_bytes: int = BROADCAST_TEXT_BYTES,
) -> DataFrame:
    """Remove the spans flagged by `find_contamination` from `text`, preserving all rows, input columns and nulls."""
    result_col = temp_column_name()
    scanned_df = _scan(
        documents, result_col, benchmark, window_words, broadcast_text_bytes
    )
    text = when(col(result_col)["n_hit"] > 0, col(result_col)["clean_text"]).otherwise(
        col("text")
    )
    return scanned_df.withColumn("text", text).drop(result_col)


@dataclass(frozen=True)
class _WindowSet:
    """The distinct benchmark windows of one width, sorted by hash.

    Window i starts at benchmark word `firsts[i]` and occurs in the items `items[item_offsets[i]:item_offsets[i + 1]]`.
    `is_taken` is a bitmap of the hash prefixes present, used to filter out most windows before the binary search.
    """

    width: int
    hashes: np.ndarray
    is_taken: np.ndarray
    shift: np.uint64
    firsts: np.ndarray
    items: np.ndarray
    item_offsets: np.ndarray

    @classmethod
    def build(cls, words: WordBatch, starts: np.ndarray, width: int) -> "_WindowSet":
        window_ids, _ = factorize_windows(
            arrays.factorize(words.strings)[0], starts, width
        )
        hashes = window_hashes(words.hashes, width)[starts]
        order = np.lexsort((window_ids, hashes))
        order = order[
            arrays.find_runs(window_ids[order], words.text_of(starts[order]))[0]
        ]
        run_starts, item_counts = arrays.find_runs(window_ids[order])
        hashes = hashes[order[run_starts]]
        prefix_bits = len(run_starts).bit_length() + 4
        has_prefix = np.zeros(1 << prefix_bits, bool)
        shift = np.uint64(64 - prefix_bits)
        has_prefix[hashes >> shift] = True
        items = words.text_of(starts[order]).astype(np.int32)
        return cls(
            width,
            hashes,
            has_prefix,
            shift,
            starts[order[run_starts]],
            items,
            arrays.lengths_to_offsets(item_counts),
        )

    def occurrences(
        self, words: WordBatch, benchmark_words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and benchmark window index of each match in `words`."""
        hashes = window_hashes(words.hashes, self.width)
        starts = np.flatnonzero(self.is_taken[(hashes >> self.shift).view(np.int64)])
        left, right = (
            np.searchsorted(self.hashes, hashes[starts], side)
            for side in ("left", "right")
        )
        starts, windows = np.repeat(starts, right - left), arrays.concat_ranges(
            left, right - left
        )
        is_match = words.text_of(starts) == words.text_of(starts + self.width - 1)
        for offset in range(self.width if len(starts) else 0):
            is_equal = pc.equal(
                words.strings.take(starts + offset),
                benchmark_words.take(self.firsts[windows] + offset),
            )
            is_match &= is_equal.to_numpy(zero_copy_only=False)
        return starts[is_match], windows[is_match]

    def items_by_text(self, texts: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Expand (text, window) matches into (text, benchmark item) index pairs."""
        texts, windows = np.divmod(
            np.unique(texts * len(self.hashes) + windows), len(self.hashes)
        )
        counts = self.item_offsets[windows + 1] - self.item_offsets[windows]
        items = self.items[arrays.concat_ranges(self.item_offsets[windows], counts)]
        return np.column_stack([np.repeat(texts, counts), items])


class BenchmarkIndex:
    """Broadcast index for one benchmark chunk, holding its words, item ids and a window set per width."""

    def __init__(self, items: pa.Table, window_words: int):
        words = WordBatch(
            items["text"].combine_chunks(), NON_ALPHANUMERIC, fold_case=True
        )
        self._words = words.strings
        self._item_ids = items["item_id"].combine_chunks()
        starts_by_width = {
            width: words.offsets[:-1][words.counts == width]
            for width in range(1, window_words)
        }
        starts_by_width[window_words] = window_starts(words.counts, window_words)
        self._sets = [
            _WindowSet.build(words, starts, width)
            for width, starts in starts_by_width.items()
            if len(starts)
        ]

    def mark(self, texts: pa.Array, previous_spans: pa.ListArray) -> dict:
        """Find contamination in a batch of texts, merging in the spans from previous benchmark chunks."""
        words = WordBatch(texts, NON_ALPHANUMERIC, fold_case=True)
        spans = [words.read_spans(previous_spans)]
        text_item_pairs = [np.empty((0, 2), np.int64)]
        for window_set in self._sets:
            starts, matched_windows = window_set.occurrences(words, self._words)
            spans.append((starts, starts + window_set.width))
            text_item_pairs.append(
                window_set.items_by_text(words.text_of(starts), matched_windows)
            )
        clean_text, hit_spans, n_hit = words.cut_out(*map(np.concatenate, zip(*spans)))
        text_idx, item_idx = np.unique(np.concatenate(text_item_pairs), axis=0).T
        return {
            "n_words": words.counts,
            "n_hit": n_hit,
            "hit_spans": hit_spans,
            "item_ids": arrays.list_array(
                self._item_ids.take(item_idx),
                np.searchsorted(text_idx, np.arange(len(texts) + 1)),
            ),
            "clean_text": clean_text,
        }


def _scan(
    documents: DataFrame,
    name: str,
    benchmark: DataFrame,
    window_words: int,
    chunk_bytes: int,
) -> DataFrame:
    """Scan documents for contamination and add the results as the struct column `name`."""
    spark = documents.sparkSession
    previous_result = col(name)
    schema = f"n_words long, n_hit long, hit_spans {SPANS_TYPE}, item_ids array<string>, clean_text string"
    empty_result = struct(
        array().cast(SPANS_TYPE).alias("hit_spans"),
        array().cast("array<string>").alias("item_ids"),
    )
    scanned_df = documents.withColumn(name, empty_result)
    temp_col = temp_column_name()
    for chunk_id, items in enumerate(_collect_benchmark_chunks(benchmark, chunk_bytes)):
        if chunk_id:
            # Materialize intermediate results so a task does not hold every chunk's index in memory at once.
            scanned_df = materialize(
                scanned_df.withColumn(name, previous_result.dropFields("clean_text"))
            )
        index = spark.sparkContext.broadcast(BenchmarkIndex(items, window_words))
        mark_udf = make_text_udf(
            spark,
            lambda texts, spans, index=index: index.value.mark(texts, spans),
            schema,
        )
        item_ids = concat(previous_result["item_ids"], col(temp_col)["item_ids"])
        scanned_df = scanned_df.withColumn(
            temp_col, mark_udf(sanitize_text(), previous_result["hit_spans"])
        )
        scanned_df = scanned_df.withColumn(
            name, col(temp_col).withField("item_ids", item_ids)
        ).drop(temp_col)
    return scanned_df


def _collect_benchmark_chunks(
    benchmark: DataFrame, chunk_bytes: int
) -> Iterator[pa.Table]:
    """Collect benchmark items to the driver in one or more chunks, each at most `chunk_bytes` plus one item."""
    items = benchmark.select(
        col("item_id").cast("string"), sanitize_text().alias("text")
    )
    items = items.withColumn(
        "bytes", octet_length(concat_ws(" ", "item_id", "text")) + lit(1).cast("long")
    )
    num_chunks = math.ceil((items.agg(F.sum("bytes")).first()[0] or 0) / chunk_bytes)
    if num_chunks <= 1:
        yield items.toArrow()
        return
    items_with_offsets = materialize(
        with_cumulative_counts(items, [], xxhash64("item_id", "text"), "bytes")
    )
    for chunk_id in range(num_chunks):
        yield items_with_offsets.filter(
            floor(col("rows_before") / chunk_bytes) == chunk_id
        ).toArrow()
