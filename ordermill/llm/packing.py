"""Pack documents into fixed-length training sequences with best-fit bin packing, and report optimality bounds.

Only documents longer than a sequence are split. The pieces are distributed across partitions of bounded size, and
each partition is packed with best-fit decreasing. A partition whose sequence count equals its lower bound is provably
optimal. The remaining partitions are paired up, and each pair repacks the pieces from its underfilled sequences.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    count,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
    transform,
    xxhash64,
)

from ordermill.llm import arrays
from ordermill.llm.bin_packing import best_fit_decreasing, lower_bound
from ordermill.llm.columns import temp_column_name, sanitize_text
from ordermill.llm.execution import (
    Columns,
    map_batches,
    slice_text_batch,
    rebatch_by_group,
)
from ordermill.llm.tokenizing import (
    ENCODING_SLICE_BYTES,
    TOKEN_ID_DTYPE,
    DocumentTokenizer,
)
from ordermill.sources.scratch import materialize

SEQUENCE_TOKENS = 2048

_PLACEMENT_SCHEMA = "item long, length long, partition long, bin long, offset long, bins long, bound long"


def tokenize_and_split(
    documents: DataFrame, tokenizer: DocumentTokenizer, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each row's `text` and split it into pieces of at most `capacity` tokens.

    Returns doc_id, piece (0-based), start (token offset in the document), length and ids (little-endian uint32).
    A null or empty text yields one piece containing only the end token. Rows are processed independently, so null
    and duplicate doc_ids are preserved. Other columns are ignored.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row_slice in slice_text_batch(batch["text"], ENCODING_SLICE_BYTES):
                ids, token_counts = tokenizer.encode(batch["text"][row_slice])
                piece_counts = -(-token_counts // capacity)
                row_idx = arrays.segment_ids(piece_counts)
                piece_idx = arrays.concat_ranges(0, piece_counts)
                lengths = np.minimum(
                    token_counts[row_idx] - piece_idx * capacity, capacity
                )
                yield {
                    "doc_id": batch["doc_id"][row_slice].take(row_idx),
                    "piece": piece_idx,
                    "start": piece_idx * capacity,
                    "length": lengths,
                    "ids": arrays.binary_array(
                        ids,
                        arrays.lengths_to_offsets(lengths) * TOKEN_ID_DTYPE.itemsize,
                    ),
                }

    texts = documents.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    return map_batches(
        texts,
        split_batches,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    pieces_per_partition: int = 50_000,
    max_repack_rounds: int = 3,
) -> DataFrame:
    """Pack rows into sequences by `length` (1 to `capacity`), using best fit to keep the sequence count low.

    Adds or replaces sequence_id, offset (contiguous from 0 within each sequence), and the packing statistics of the
    row's partition: partition_id, partition_sequences and partition_bound (a lower bound on its sequence count).
    Only lengths are shuffled during packing. A partition is repacked at most `max_repack_rounds` times.

    Duplicate rows are placed separately, length ties are broken by input order, and empty input gives empty output.
    Rows with a null or out-of-range length get a null placement.
    """
    item_col = temp_column_name()
    indexed = materialize(pieces.withColumn(item_col, monotonically_increasing_id()))
    num_partitions = max(math.ceil(indexed.count() / pieces_per_partition), 1)
    items = indexed.filter(col("length").between(1, capacity)).select(
        col(item_col).alias("item"),
        col("length").cast("long"),
        pmod(xxhash64(item_col), num_partitions).alias("group"),
    )
    places = _repack_suboptimal_partitions(
        _place_items_by_group(items, partial(_pack_partition, capacity=capacity)),
        capacity,
        max_repack_rounds,
    )
    results = places.select(
        col("item").alias(item_col),
        (col("bin") * num_partitions + col("partition")).alias("sequence_id"),
        "offset",
        col("partition").alias("partition_id"),
        col("bins").alias("partition_sequences"),
        col("bound").alias("partition_bound"),
    )
    return (
        indexed.drop(*results.columns[1:])
        .join(results.hint("shuffle_hash"), item_col, "left")
        .drop(item_col)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence: sequence_id, concatenated `ids` and `pieces` metadata."""
    sorted_pieces = array_sort(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    )
    return (
        packed.filter(col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate(
                "pieces", lit(b""), lambda acc, piece: concat(acc, piece["ids"])
            ).alias("ids"),
            transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
        )
    )


def _repack_suboptimal_partitions(
    places: DataFrame, capacity: int, max_rounds: int
) -> DataFrame:
    """Repack partitions that exceed their lower bound in pairs, re-pairing each round until no bins are saved."""
    has_gap = col("bins") > col("bound")
    optimal_dfs, prev_gap = [], math.inf
    for attempt in range(max_rounds):
        gaps = (
            places.filter(has_gap)
            .groupBy("partition")
            .agg(F.max(col("bins") - col("bound")).alias("gap"))
        )
        num_suboptimal, total_gap = gaps.agg(count("*"), F.sum("gap")).first()
        if num_suboptimal < 2 or total_gap >= prev_gap:
            break
        # The global window is cheap because `gaps` has only one row per partition.
        rank = row_number().over(
            Window.orderBy(xxhash64("partition", lit(attempt)), "partition")
        )
        pairs = gaps.select("partition", floor((rank - 1) / 2).alias("group"))
        optimal_dfs.append(places.filter(~has_gap))
        places = _place_items_by_group(
            places.join(pairs, "partition"),
            partial(_repack_partition_pair, capacity=capacity),
        )
        prev_gap = total_gap
    return reduce(DataFrame.unionByName, optimal_dfs, places)


def _place_items_by_group(items: DataFrame, pack_fn: partial) -> DataFrame:
    """Apply `pack_fn` to each `group` (one or two partitions) and materialize the placements."""

    def pack_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return map(
            pack_fn, rebatch_by_group(batches, ("group",), weight="length", limit=1)
        )

    grouped = items.repartition("group").sortWithinPartitions("group", "item")
    return materialize(map_batches(grouped, pack_groups, _PLACEMENT_SCHEMA))


def _pack_partition(items: pa.RecordBatch, capacity: int) -> Columns:
    item, length, partition = (
        items[name].to_numpy() for name in ("item", "length", "group")
    )
    return _finalize_placements(
        item, length, partition, *best_fit_decreasing(length, capacity), capacity
    )


def _repack_partition_pair(places: pa.RecordBatch, capacity: int) -> Columns:
    """Repack two partitions' underfilled bins together and, if that saves a bin, assign the new bins round-robin."""
    columns = ("item", "length", "partition", "bin", "offset")
    item, length, partition, bins, offset = (
        places[name].to_numpy().copy() for name in columns
    )
    pair_ids, pair_idx = np.unique(partition, return_inverse=True)
    bins = bins * len(pair_ids) + pair_idx
    repack_mask = np.bincount(bins, weights=length)[bins] < capacity
    new_bins, new_offsets = best_fit_decreasing(length[repack_mask], capacity)
    if len(np.unique(new_bins)) < len(np.unique(bins[repack_mask])):
        partition[repack_mask] = pair_ids[new_bins % len(pair_ids)]
        bins[repack_mask], offset[repack_mask] = bins.max() + 1 + new_bins, new_offsets
    return _finalize_placements(item, length, partition, bins, offset, capacity)


def _finalize_placements(
    item: np.ndarray,
    length: np.ndarray,
    partition: np.ndarray,
    bins: np.ndarray,
    offset: np.ndarray,
    capacity: int,
) -> Columns:
    """Renumber each partition's bins from 0, and attach its bin count and lower bound."""
    bin_ids, bin_counts, bounds = np.empty((3, len(item)), np.int64)
    for mask in (partition == partition_id for partition_id in np.unique(partition)):
        unique_bins, bin_ids[mask] = np.unique(bins[mask], return_inverse=True)
        bin_counts[mask], bounds[mask] = len(unique_bins), lower_bound(
            length[mask], capacity
        )
    places = {
        "item": item,
        "length": length,
        "partition": partition,
        "bin": bin_ids,
        "offset": offset,
    }
    return {**places, "bins": bin_counts, "bound": bounds}
