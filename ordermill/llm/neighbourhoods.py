"""Partitioning of MinHash candidates into tiles of bounded size, without enumerating pairs.

The pivot of an LSH bucket is its smallest text key. Buckets with the same pivot form a neighbourhood, so any two
texts that share a band also share a neighbourhood. A normal neighbourhood is a single tile. A skewed one, caused by
many near duplicates or a common passage, is processed in three exact steps, of which only the last is superlinear:

1. Prune texts with too many exclusive shingles (in no other text of any skewed neighbourhood) to meet the threshold.
2. Split the rest into blocks, and replicate the hub (the text with the lowest exclusive shingle ratio) to each block.
3. Compare across blocks only for texts that are still outside the neighbourhood's largest component.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from ordermill.llm import arrays
from ordermill.llm.execution import Columns, Store, map_batches, slice_text_batch
from ordermill.llm.minhash import MinHash
from ordermill.operators.lookup import lookup_join

# A tile holds the rows of one block, or of two blocks that are compared with each other.
TILE_KEY = ("pivot", "first_block", "second_block")


def find_neighbourhoods(
    sketches: DataFrame, block_bytes: int, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Return each sketch once per `pivot` it shares a bucket with, and the skewed pivots with their block counts."""
    sketches = sketches.withColumn("text_key", xxhash64("fingerprint"))
    buckets = sketches.select("text_key", explode("bands").alias("bucket"))
    bucket_stats = buckets.groupBy("bucket").agg(
        F.min("text_key").alias("pivot"), count("*").alias("texts")
    )
    pivots = store(bucket_stats.filter(col("texts") > 1).drop("texts"))
    neighbours = (
        lookup_join(buckets, pivots, "bucket", "inner")
        .select("pivot", "text_key")
        .distinct()
    )
    members = store(
        neighbours.join(sketches.drop("bands"), "text_key").withColumn(
            "component", col("doc_id")
        )
    )
    block_counts = members.groupBy("pivot").agg(
        ceil(F.sum("weight") / block_bytes).alias("blocks")
    )
    return members, store(block_counts.filter(col("blocks") > 1))


def prune_skewed_neighbourhoods(
    crowds: DataFrame, texts: DataFrame, minhash: MinHash, store: Store
) -> DataFrame:
    """Keep members that may have a near duplicate in their skewed neighbourhood, adding its hub's text_key as `hub`."""
    size = col("n_shingles")
    n_exclusive = zeroifnull("own_shingles")
    skewed_texts = texts.join(crowds.select("fingerprint"), "fingerprint", "left_semi")
    with_counts = store(
        crowds.join(
            _count_exclusive_shingles(skewed_texts, minhash), "text_key", "left"
        )
    )
    pivot_stats = with_counts.groupBy("pivot").agg(
        min_by("text_key", struct(n_exclusive / size, "text_key")).alias("hub"),
        F.min(n_exclusive).alias("least_own"),
        F.min(size).alias("least_size"),
    )
    # Upper bound on Jaccard similarity: the intersection is at most this text's non-exclusive shingles. The other
    # text adds to the union at least its own exclusive shingles, or its excess over that intersection if larger.
    min_union = size + greatest("least_own", col("least_size") - (size - n_exclusive))
    return lookup_join(with_counts, store(pivot_stats), "pivot").filter(
        minhash.reaches(size - n_exclusive, min_union)
    )


def build_neighbourhood_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per neighbourhood."""
    return members.withColumns(
        dict.fromkeys(("block", *TILE_KEY[1:]), lit(0).cast("long"))
    )


def build_intra_block_tiles(crowds: DataFrame) -> DataFrame:
    """Build one tile per block, replicating the hub to every block."""
    all_blocks = sequence(lit(0), col("blocks") - 1)
    assigned_block = array(pmod("text_key", "blocks"))
    blocks = when(col("text_key") == col("hub"), all_blocks).otherwise(assigned_block)
    return crowds.withColumn("block", explode(blocks)).withColumns(
        dict.fromkeys(TILE_KEY[1:], col("block"))
    )


def tiles_across_blocks(crowds: DataFrame, block_bytes: int, store: Store) -> DataFrame:
    """Build tiles that pair each member outside its neighbourhood's largest component with every other member."""
    weight = col("weight")
    block = col("block")
    other_block = col("other_block")
    layout = (
        crowds.groupBy("pivot", "component")
        .agg(F.sum(weight).alias("weight"))
        .groupBy("pivot")
        .agg(
            F.max(struct(weight, "component"))["component"].alias("largest"),
            ceil((F.sum(weight) - F.max(weight)) / block_bytes).alias("outer_blocks"),
            ceil(F.max(weight) / block_bytes).alias("inner_blocks"),
        )
    )
    n_outer = col("outer_blocks")
    n_inner = col("inner_blocks")
    is_outside = col("component") != col("largest")
    paired_blocks = sequence(
        lit(0), when(is_outside, n_outer + n_inner).otherwise(n_outer) - 1
    )
    return (
        lookup_join(crowds, store(layout.filter(n_outer > 0)), "pivot", "inner")
        .withColumn(
            "block",
            when(is_outside, pmod("text_key", n_outer)).otherwise(
                n_outer + pmod("text_key", n_inner)
            ),
        )
        .withColumn("other_block", explode(paired_blocks))
        .withColumns(
            {
                "first_block": least(block, other_block),
                "second_block": greatest(block, other_block),
            }
        )
    )


def _count_exclusive_shingles(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Count the shingles exclusive to each text_key as `own_shingles`. Hash collisions can only lower a count."""

    def aggregate_key_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_text_batch(batch["text"])
        ):
            hashes, counts = minhash.shingle_hashes(chunk["text"])
            order = np.argsort(hashes)
            run_starts, _ = arrays.find_runs(hashes[order])
            keys = np.repeat(chunk["text_key"].to_numpy(), counts)[order]
            key_ranges = {
                "first": np.minimum.reduceat(keys, run_starts),
                "last": np.maximum.reduceat(keys, run_starts),
            }
            yield {"shingle": hashes[order[run_starts]], **key_ranges}

    keyed_texts = texts.select(xxhash64("fingerprint").alias("text_key"), "text")
    return (
        map_batches(
            keyed_texts, aggregate_key_ranges, "shingle long, first long, last long"
        )
        .groupBy("shingle")
        .agg(F.min("first").alias("text_key"), F.max("last").alias("last"))
        .filter(col("text_key") == col("last"))
        .groupBy("text_key")
        .agg(count("*").alias("own_shingles"))
    )
