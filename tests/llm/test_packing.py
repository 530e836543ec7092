"""Tests for best-fit sequence packing: sequence validity, lower bounds and cross-partition repacking."""

import random
from collections import defaultdict

import numpy as np

from ordermill.llm import queries
from ordermill.llm.bin_packing import best_fit_decreasing, lower_bound
from ordermill.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from ordermill.llm.tokenizing import DocumentTokenizer
from ordermill.sources.tables import create_small_df
from tests.llm import brute_force
from tests.llm.corpora import (
    create_documents_df,
    generate_prose,
    read_documents,
    with_conflicting_columns,
)
from tests.support import assert_rows


def count_valid_sequences(packed_df, capacity):
    """Validate contiguity, capacity and each partition's reported count and lower bound; return the sequence count."""
    sequence_lengths = defaultdict(int)
    partitions = defaultdict(set)
    for row in sorted(packed_df.collect(), key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
        partitions[row.partition_id, row.partition_sequences, row.partition_bound].add(
            row.sequence_id
        )
    assert all(length <= capacity for length in sequence_lengths.values())
    assert all(
        bound <= reported_count == len(sequence_ids)
        for (_, reported_count, bound), sequence_ids in partitions.items()
    )
    return len(sequence_lengths)


def min_bin_count(sizes, capacity, loads=()):
    if not sizes:
        return len(loads)
    candidates = {
        (*loads[:i], load + sizes[0], *loads[i + 1 :])
        for i, load in enumerate((*loads, 0))
    }
    return min(
        min_bin_count(sizes[1:], capacity, candidate)
        for candidate in candidates
        if max(candidate) <= capacity
    )


def create_lengths_df(spark, lengths):
    return create_small_df(spark, enumerate(lengths), "doc_id long, length long")


def test_packs_all_pieces_close_to_lower_bound(spark, corpus_dir):
    packed_df = queries.packed_pieces(spark, corpus_dir)
    expected = brute_force.pieces(read_documents(corpus_dir))
    assert_rows(
        packed_df.select("doc_id", "piece", "start", "length", "ids_crc32"), expected
    )
    assert (
        count_valid_sequences(packed_df, 2048)
        <= 1.01 * sum(row[3] for row in expected) / 2048 + 1
    )
    assert packed_df.dtypes[:7] == [
        (name, "int" if name == "piece" else "bigint")
        for name in (
            "doc_id",
            "piece",
            "start",
            "length",
            "ids_crc32",
            "sequence_id",
            "offset",
        )
    ]


def test_optimal_bin_count_is_between_lower_bound_and_best_fit():
    rng = random.Random(0)
    for _ in range(300):
        capacity = rng.randint(1, 30)
        sizes = [rng.randint(1, capacity) for _ in range(rng.randint(1, 8))]
        num_bins = best_fit_decreasing(np.array(sizes), capacity)[0].max() + 1
        assert (
            sum(sizes) / capacity
            <= lower_bound(np.array(sizes), capacity)
            <= min_bin_count(sizes, capacity)
            <= num_bins
        )


def test_lower_bound_is_tighter_than_total_size_bound():
    assert lower_bound(np.full(10, 51), 100) == 10
    assert lower_bound(np.full(10, 34), 100) == 5


def test_best_fit_selects_fullest_bin_instead_of_first():
    bins, offsets = best_fit_decreasing(np.array([1, 7, 5, 4]), 10)
    assert (bins.tolist(), offsets.tolist()) == ([1, 0, 1, 1], [9, 0, 0, 5])


def test_cross_partition_repacking_reduces_sequence_count(spark):
    rng = random.Random(1)
    pieces_df = create_lengths_df(spark, [rng.randint(20, 50) for _ in range(1200)])
    baseline_count, repacked_count = (
        count_valid_sequences(pack_pieces(pieces_df, 100, 60, rounds), 100)
        for rounds in (0, 3)
    )
    assert repacked_count < baseline_count


def test_duplicate_rows_spread_across_optimally_packed_partitions(spark):
    packed_df = pack_pieces(
        create_small_df(spark, [(1, 60)] * 600, "doc_id long, length long"),
        100,
        pieces_per_partition=100,
    )
    assert count_valid_sequences(packed_df, 100) == 600
    assert all(
        row.partition_bound == row.partition_sequences < 150
        for row in packed_df.collect()
    )


def test_leaves_invalid_lengths_unassigned_and_preserves_extra_columns(spark):
    pieces_df = with_conflicting_columns(
        create_lengths_df(spark, [None, 0, 11, 10]),
        "sequence_id",
        "OFFSET",
        "item",
        "group",
    )
    packed_df = pack_pieces(pieces_df, capacity=10).select(
        "doc_id", "offset", "item", "`odd.name`"
    )
    assert_rows(
        packed_df,
        [
            (doc_id, offset, "extra", "extra")
            for doc_id, offset in enumerate([None, None, None, 0])
        ],
    )


def test_assembled_sequences_contain_all_document_tokens(spark):
    texts = {doc_id: generate_prose(doc_id, 5 + 7 * doc_id) for doc_id in range(8)}
    tokenizer = DocumentTokenizer.named("word_bpe_49k.json", end_id=0)
    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts.items()), "piece", "length", "ids"
    )
    pieces_by_doc = defaultdict(dict)
    for sequence in assemble_sequences(
        pack_pieces(tokenize_and_split(docs_df, tokenizer, 64), 64)
    ).collect():
        for piece in sequence.pieces:
            pieces_by_doc[piece.doc_id][piece.piece] = sequence.ids[
                4 * piece.offset : 4 * (piece.offset + piece.length)
            ]
    reassembled = {
        doc_id: b"".join(pieces[index] for index in sorted(pieces))
        for doc_id, pieces in pieces_by_doc.items()
    }
    assert reassembled == {
        doc_id: brute_force.pack_token_ids([*brute_force.token_ids(text), 0])
        for doc_id, text in texts.items()
    }
