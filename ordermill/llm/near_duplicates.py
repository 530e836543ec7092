"""Near-duplicate grouping: MinHash LSH candidate generation, sequential Bayesian pruning and exact verification.

Candidate pairs are never shuffled or capped. Identical texts are deduplicated first, and texts that share a band
are partitioned into tiles (see `neighbourhoods`). Each tile is filtered by signature, the remaining candidates are
verified against their texts, and only the resulting component merges are emitted.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, octet_length, sha2, substring, unhex

from ordermill.llm import arrays, neighbourhoods
from ordermill.llm.columns import temp_column_name, sanitize_text, with_struct_fields
from ordermill.llm.execution import (
    Columns,
    Store,
    find_key_runs,
    map_batches,
    make_text_udf,
    rebatch_by_group,
    workspace,
)
from ordermill.llm.minhash import SKETCH_SCHEMA, MinHash
from ordermill.llm.neighbourhoods import TILE_KEY
from ordermill.operators.combine import union_all
from ordermill.operators.components import connected_components
from ordermill.operators.lookup import lookup_join
from ordermill.operators.ordering import top_n_per_group
from ordermill.sources.scratch import materialize

BLOCK_BYTES = 2 << 20
# Added to each document's text size, so that a block's byte limit also bounds its row count.
DOCUMENT_OVERHEAD_BYTES = 8192

_PAIR_BATCH_SIZE = 1 << 17


def find_near_duplicate_groups(
    documents: DataFrame, minhash: MinHash = MinHash(), block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Group near duplicates, returning doc_id, n_shingles, component_id and kept for each input row.

    `component_id` is the smallest doc_id in a connected component of near duplicates, and `kept` flags that doc_id.
    A null, empty or wordless text has no shingles and matches nothing. Rows that share a doc_id form one node,
    linked through any of their texts, and each gets an output row. A row with a null doc_id matches nothing and is
    kept. Other columns are ignored, and empty input gives empty output.
    `block_bytes` limits how much text a task compares at a time and does not affect the result.
    """
    spark = documents.sparkSession
    texts = documents.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    with workspace(spark) as store:
        sketched = with_struct_fields(
            texts, make_text_udf(spark, minhash.sketch, SKETCH_SCHEMA)("text")
        )
        weight = octet_length("text").cast("long") + DOCUMENT_OVERHEAD_BYTES
        sketches = store(
            sketched.withColumns(
                {"fingerprint": _fingerprint(), "weight": weight}
            ).drop("text")
        )

        eligible = sketches.filter(col("doc_id").isNotNull() & (col("n_shingles") > 0))
        deduped = store(
            top_n_per_group(eligible, ["fingerprint"], ["doc_id"], 1, "rank").drop(
                "rank"
            )
        )
        merges = _merge_near_duplicates(
            deduped,
            _link_exact_duplicates(eligible, deduped),
            texts,
            minhash,
            block_bytes,
            store,
        )
        grouped = reduce(
            _remap_components, merges, sketches.withColumn("component", col("doc_id"))
        )
        is_kept = col("doc_id").eqNullSafe(col("component")).alias("kept")
        return materialize(
            grouped.select(
                "doc_id", "n_shingles", col("component").alias("component_id"), is_kept
            )
        )


def remove_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Keep one row per group from `find_near_duplicate_groups`, preserving the input columns.

    The row with the smallest doc_id is kept, with ties broken by ascending text. All rows with a null doc_id
    are kept.
    """
    drop_ids = (
        find_near_duplicate_groups(documents, minhash)
        .filter(~col("kept"))
        .select("doc_id")
    )
    rank_col = temp_column_name()
    has_id = col("doc_id").isNotNull()
    one_per_id = top_n_per_group(
        documents.filter(has_id),
        ["doc_id"],
        [col("text").asc_nulls_last()],
        1,
        rank_col,
    )
    deduped = one_per_id.drop(rank_col).join(
        drop_ids.hint("shuffle_hash"), one_per_id.doc_id == drop_ids.doc_id, "left_anti"
    )
    return deduped.union(documents.filter(~has_id))


def _fingerprint() -> Column:
    return substring(unhex(sha2("text", 256)), 1, 16)


def _link_exact_duplicates(sketches: DataFrame, deduped: DataFrame) -> DataFrame:
    canonical_ids = deduped.select("fingerprint", col("doc_id").alias("merged_into"))
    links = lookup_join(
        sketches.select("fingerprint", col("doc_id").alias("component")),
        canonical_ids,
        "fingerprint",
    )
    return links.filter(col("component") != col("merged_into")).drop("fingerprint")


def _remap_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Replace `component` with the id it was merged into. Adaptive query execution handles skew from large ones."""
    joined = rows.join(components.toDF("component", "merged_into"), "component", "left")
    return joined.withColumn("component", coalesce("merged_into", "component")).drop(
        "merged_into"
    )


def _merge_near_duplicates(
    sketches: DataFrame,
    exact_links: DataFrame,
    texts: DataFrame,
    minhash: MinHash,
    block_bytes: int,
    store: Store,
) -> list[DataFrame]:
    """Return component mappings that, applied in order, merge documents linked as exact or near duplicates."""
    members, skewed_pivots = neighbourhoods.find_neighbourhoods(
        sketches, block_bytes, store
    )
    texts = _get_candidate_texts(members, texts, store)
    find_links = partial(
        _find_links_in_tiles, texts=texts, minhash=minhash, limit=block_bytes
    )
    if skewed_pivots.isEmpty():
        return [
            connected_components(
                exact_links.union(
                    find_links(neighbourhoods.build_neighbourhood_tiles(members))
                )
            )
        ]

    members = lookup_join(members, skewed_pivots, "pivot")
    is_skewed = col("blocks").isNotNull()
    skewed = neighbourhoods.prune_skewed_neighbourhoods(
        members.filter(is_skewed), texts, minhash, store
    )
    tiles = [
        neighbourhoods.build_neighbourhood_tiles(members.filter(~is_skewed)),
        neighbourhoods.build_intra_block_tiles(skewed),
    ]
    intra_merges = connected_components(exact_links.union(find_links(union_all(tiles))))
    cross_tiles = neighbourhoods.tiles_across_blocks(
        store(_remap_components(skewed, intra_merges)), block_bytes, store
    )
    return [intra_merges, connected_components(find_links(cross_tiles))]


def _get_candidate_texts(
    members: DataFrame, texts: DataFrame, store: Store
) -> DataFrame:
    """Materialize the distinct texts of all neighbourhood members, so that the corpus is joined only once."""
    member_keys = members.select("doc_id", "fingerprint").hint("shuffle_hash")
    candidates = texts.withColumn("fingerprint", _fingerprint()).join(
        member_keys, member_keys.columns, "left_semi"
    )
    return store(candidates.drop("doc_id").dropDuplicates(["fingerprint"]))


def _find_links_in_tiles(
    tiles: DataFrame, texts: DataFrame, minhash: MinHash, limit: int
) -> DataFrame:
    """Return (component, merged_into) edges that connect the near duplicates within each tile."""

    def map_tiles(df: DataFrame, func: partial, schema: str) -> DataFrame:
        sorted_df = df.repartition(*TILE_KEY).sortWithinPartitions(
            *TILE_KEY, "block", "component"
        )
        return map_batches(
            sorted_df,
            lambda batches: map(
                func, rebatch_by_group(batches, TILE_KEY, "weight", limit)
            ),
            schema,
        )

    tiles = tiles.select(
        *TILE_KEY,
        "block",
        "fingerprint",
        "component",
        "weight",
        "n_shingles",
        "signature"
    )
    candidates = map_tiles(
        tiles, partial(_filter_candidate_rows, minhash), tiles.schema.toDDL()
    )
    with_texts = candidates.join(texts, "fingerprint")
    return map_tiles(
        with_texts,
        partial(_verify_candidate_pairs, minhash),
        "component long, merged_into long",
    )


def _generate_candidate_pairs(
    minhash: MinHash, tiles: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of same-tile row pairs from different components that pass pruning, sorted by left row index."""
    tile_starts, tile_sizes = find_key_runs(tiles, *TILE_KEY)
    block_starts, block_sizes = find_key_runs(tiles, *TILE_KEY, "block")
    row_idx = np.arange(len(tiles))
    components = tiles["component"].to_numpy()
    # Pair each row with the rest of its tile: from the next row in a single-block tile, else from the next block.
    is_intra_block = tiles["first_block"].to_numpy() == tiles["second_block"].to_numpy()
    right_start = np.where(
        is_intra_block, row_idx + 1, np.repeat(block_starts + block_sizes, block_sizes)
    )
    n_pairs = np.repeat(tile_starts + tile_sizes, tile_sizes) - right_start
    for batch in arrays.slice_by_weight(n_pairs, _PAIR_BATCH_SIZE):
        left = np.repeat(row_idx[batch], n_pairs[batch])
        right = arrays.concat_ranges(right_start[batch], n_pairs[batch])
        is_unmerged = components[left] != components[right]
        yield minhash.prune(
            tiles["signature"],
            tiles["n_shingles"].to_numpy(),
            left[is_unmerged],
            right[is_unmerged],
        )


def _filter_candidate_rows(minhash: MinHash, tiles: pa.RecordBatch) -> pa.RecordBatch:
    is_candidate = np.zeros(len(tiles), bool)
    for left, right in _generate_candidate_pairs(minhash, tiles):
        is_candidate[left] = is_candidate[right] = True
    return tiles.filter(is_candidate)


def _verify_candidate_pairs(minhash: MinHash, tiles: pa.RecordBatch) -> Columns:
    """Return the merges confirmed by exact Jaccard similarity, skipping pairs that are already connected."""
    shingles, sizes = minhash.shingle_sets(tiles["text"])
    shingle_sets = np.split(shingles, np.cumsum(sizes)[:-1])
    in_left_set = np.zeros(len(shingles), np.uint8)
    old_components = tiles["component"].to_numpy()
    new_components = old_components.copy()
    for left, right in _generate_candidate_pairs(minhash, tiles):
        for start, count in zip(*arrays.find_runs(left)):
            row, candidates = left[start], right[start : start + count]
            candidates = candidates[new_components[candidates] != new_components[row]]
            if not len(candidates):
                continue
            in_left_set[shingle_sets[row]] = 1
            hits = in_left_set.take(
                np.concatenate(
                    [shingle_sets[candidate] for candidate in candidates.tolist()]
                )
            )
            in_left_set[shingle_sets[row]] = 0
            overlap = np.add.reduceat(
                hits, arrays.lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            matches = candidates[
                minhash.reaches(overlap, sizes[row] + sizes[candidates] - overlap)
            ]
            if len(matches):
                ids_to_merge = np.append(new_components[matches], new_components[row])
                new_components[np.isin(new_components, ids_to_merge)] = (
                    ids_to_merge.min()
                )
    is_changed = new_components != old_components
    return {
        "component": old_components[is_changed],
        "merged_into": new_components[is_changed],
    }
