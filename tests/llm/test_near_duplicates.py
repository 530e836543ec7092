"""Tests that near-duplicate groups match a brute-force all-pairs comparison."""

import math

import numpy as np
import pyarrow as pa
import pytest

from ordermill.llm import neighbourhoods, queries
from ordermill.llm.minhash import HASHES_PER_BATCH, MinHash
from ordermill.llm.near_duplicates import (
    find_near_duplicate_groups,
    remove_near_duplicates,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    create_documents_df,
    replace_random_words,
    generate_prose,
    read_documents,
    with_conflicting_columns,
    generate_words,
)
from tests.support import assert_rows


def test_groups_match_brute_force(spark, corpus_dir):
    groups_df = queries.near_duplicates(spark, corpus_dir)
    assert groups_df.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert_rows(
        groups_df, brute_force.near_duplicates(read_documents(corpus_dir), 3, 0.85)
    )


def test_handles_multi_block_cluster_transitive_chain_and_threshold_pairs(
    spark, as_if_large
):
    loose_cluster = [
        replace_random_words(generate_words("flood", 100), i, i % 6) for i in range(240)
    ]
    variants = [
        replace_random_words(text.split(), "twin", 1) for text in loose_cluster[5::12]
    ]
    chain = [
        " ".join(generate_words("chain", 300)[start : start + 100])
        for start in range(0, 200, 5)
    ]
    # Sharing 17 of 20 shingles gives a Jaccard similarity of exactly 0.85; 16 of 19 is just below the threshold.
    threshold_pairs = [
        " ".join(generate_words(seed, count))
        for seed, count in (("on", 22), ("on", 19), ("off", 21), ("off", 18))
    ]
    rows = [
        (i * 37 % 401, text)
        for i, text in enumerate(loose_cluster + variants + chain + threshold_pairs)
    ]
    groups_df = find_near_duplicate_groups(
        create_documents_df(spark, rows), MinHash(3, 0.85), block_bytes=60_000
    )
    assert_rows(groups_df, brute_force.near_duplicates(rows, 3, 0.85))


def test_skips_cross_block_comparison_for_texts_sharing_only_a_passage(
    spark, monkeypatch
):
    rows = [
        (doc_id, " ".join(generate_words("passage", 80) + generate_words(doc_id, 20)))
        for doc_id in range(400)
    ]
    rows += [(400 + doc_id, f"{text} more") for doc_id, text in rows[:5]]
    original_fn = neighbourhoods.tiles_across_blocks
    compared_ids = set()

    def record_compared_ids(candidates_df, *args):
        compared_ids.update(row.doc_id for row in candidates_df.collect())
        return original_fn(candidates_df, *args)

    monkeypatch.setattr(neighbourhoods, "tiles_across_blocks", record_compared_ids)
    groups_df = find_near_duplicate_groups(
        create_documents_df(spark, rows), MinHash(3, 0.85), block_bytes=100_000
    )
    assert_rows(groups_df, brute_force.near_duplicates(rows, 3, 0.85))
    assert compared_ids == {*range(5), *range(400, 405)}


def test_texts_with_same_doc_id_form_one_graph_node(spark):
    originals = [generate_words(seed, 120) for seed in range(60)]
    rows = [(7, " ".join(words)) for words in originals] * 2 + [
        (n, replace_random_words(originals[n], n, 1)) for n in range(0, 60, 3)
    ]
    assert_rows(
        find_near_duplicate_groups(create_documents_df(spark, rows)),
        brute_force.near_duplicates(rows, 5, 0.8),
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    original = generate_words(1, 200)
    rows = [
        (3, replace_random_words(original, 3, 1)),
        (2, replace_random_words(original, 2, 1)),
        *[(5, generate_prose(5, 60)), (None, "same")] * 2,
    ]
    rows += [(6, None), (7, None)]
    deduplicated_df = remove_near_duplicates(
        with_conflicting_columns(
            create_documents_df(spark, rows), "kept", "rank", "component"
        )
    )
    assert deduplicated_df.columns == [
        "doc_id",
        "text",
        "kept",
        "rank",
        "component",
        "odd.name",
    ]
    assert_rows(
        deduplicated_df, [(*row, *["extra"] * 4) for row in (rows[1], *rows[3:])]
    )


@pytest.mark.parametrize("similarity", [0.5, 0.8, 0.85, 0.95])
@pytest.mark.parametrize("miss_probability", [1e-2, 1e-6])
def test_false_negative_rate_at_threshold_is_within_configured_limit(
    similarity, miss_probability
):
    minhash = MinHash(similarity=similarity, miss_probability=miss_probability)
    num_bands, rows_per_band = minhash.banding
    p_match = similarity + (1 - similarity) / 256
    false_negative_rate = (1 - similarity**rows_per_band) ** num_bands
    for batch, min_matches in enumerate(minhash.least_agreements, 1):
        n = batch * HASHES_PER_BATCH
        false_negative_rate += sum(
            math.comb(n, k) * p_match**k * (1 - p_match) ** (n - k)
            for k in range(min_matches)
        )
    assert (
        num_bands * rows_per_band <= minhash.hashes
        and false_negative_rate <= miss_probability
    )


def sketch_pairs(minhash, shift, num_pairs=400):
    """Compute MinHash sketches for text pairs that share 100 - `shift` of their 100 one-word shingles."""
    texts = [
        " ".join(f"w{pair}.{n + offset}" for n in range(100))
        for pair in range(num_pairs)
        for offset in (0, shift)
    ]
    return minhash.sketch(pa.array(texts)), np.arange(0, 2 * num_pairs, 2)


def test_signature_matches_have_binomial_mean_and_variance():
    minhash = MinHash(shingle_words=1)
    sketches, left = sketch_pairs(minhash, shift=10)
    signatures = np.array(
        [list(signature) for signature in sketches["signature"].to_pylist()]
    )
    match_rates = (signatures[left] == signatures[left + 1]).mean(axis=1)
    similarity = 90 / 110
    assert match_rates.mean() == pytest.approx(similarity, abs=0.005)
    assert match_rates.var() == pytest.approx(
        similarity * (1 - similarity) / minhash.hashes, rel=0.25
    )


@pytest.mark.parametrize("shift, survivors", [(10, 400), (35, 0)])
def test_pruning_keeps_near_duplicates_and_drops_dissimilar_pairs(shift, survivors):
    minhash = MinHash(shingle_words=1)
    sketches, left = sketch_pairs(minhash, shift)
    assert (
        len(
            minhash.prune(
                sketches["signature"], sketches["n_shingles"], left, left + 1
            )[0]
        )
        == survivors
    )


def test_rejects_infeasible_minhash_parameters():
    with pytest.raises(ValueError, match="too few"):
        MinHash(similarity=0.1, batches=1)
