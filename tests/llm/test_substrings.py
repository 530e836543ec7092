"""Tests that substring deduplication is exact regardless of how windows are bucketed."""

import random

import numpy as np
import pyarrow as pa
import pytest

from ordermill.llm import queries, super_kmers
from ordermill.llm.substrings import remove_repeated_passages
from ordermill.llm.super_kmers import SuperKmerSplitter
from tests.llm import brute_force
from tests.llm.corpora import (
    create_documents_df,
    generate_prose,
    read_documents,
    with_conflicting_columns,
    generate_words,
)
from tests.support import assert_rows

NO_HOT_KEYS = np.empty(0, np.uint64)


def make_record_batch(texts):
    return pa.record_batch(
        {"doc_id": range(len(texts)), "text_key": [0] * len(texts), "text": texts}
    )


def test_deduplicated_text_matches_brute_force(spark, corpus_dir):
    expected = brute_force.without_repeated_passages(read_documents(corpus_dir))
    digests = [
        (*counts, brute_force.sha256(" ".join(remaining_words)))
        for *counts, remaining_words in expected
    ]
    assert_rows(queries.repeated_passages(spark, corpus_dir), digests)


@pytest.mark.parametrize("window_words, minimiser_words", [(13, 3), (4, 4), (6, 1)])
def test_handles_frequent_passages_and_tiny_vocabulary_in_small_buckets(
    spark, window_words, minimiser_words
):
    rng = random.Random(0)
    passage = generate_words("common", 40)
    texts = [
        f"{generate_prose(n, n % 20)} {' '.join(passage[n % 7 : 40 - n % 11])} {generate_prose(-n, n % 9)}"
        for n in range(600)
    ]
    texts += [" ".join(rng.choices("ab", k=30)) for _ in range(300)]
    rows = [(rng.randrange(700), text) for text in texts] + [
        (350, texts[3] + generate_prose("copied", 30))
    ] * 300
    deduplicated_df = remove_repeated_passages(
        create_documents_df(spark, rows),
        window_words,
        minimiser_words,
        bucket_bytes=1000,
    )
    actual = [
        (row.doc_id, row.n_words, row.n_removed, row.text.split())
        for row in deduplicated_df.collect()
    ]
    assert sorted(actual) == sorted(
        brute_force.without_repeated_passages(rows, window_words)
    )


def test_preserves_surrounding_text_and_extra_columns(spark):
    rows = [
        (1, "a b c"),
        (2, "Keep\tthis: a\n b  c\nA b c"),
        (3, None),
        (None, "a b c"),
    ]
    deduplicated_df = remove_repeated_passages(
        with_conflicting_columns(
            create_documents_df(spark, rows), "n_removed", "text_key", "at"
        ),
        3,
    )
    assert_rows(
        deduplicated_df.select(
            "doc_id", "text", "removed_spans", "n_removed", "text_key"
        ),
        [
            (2, "Keep\tthis: \nA b c", [(2, 5)], 3, "extra"),
            *((*row, [], 0, "extra") for row in rows if row[0] != 2),
        ],
    )


def test_super_kmer_shuffle_size_is_about_three_times_input():
    word_counts = (
        SuperKmerSplitter(13, 3, 16, NO_HOT_KEYS)
        .split(make_record_batch([generate_prose(1, 20_000)]))
        .places["words"]
    )
    assert (word_counts - 12).sum() == 20_000 - 12
    assert 2.7 < word_counts.sum() / 20_000 < 3.3


def test_salting_hot_minimisers_reduces_bucket_skew():
    batch = make_record_batch(
        [
            " ".join(
                [
                    *generate_words(n, 2),
                    *generate_words("line", 9),
                    *generate_words(-n, 2),
                ]
            )
            for n in range(1, 2000)
        ]
    )
    unsalted = SuperKmerSplitter(13, 3, 16, NO_HOT_KEYS)
    keys, counts = np.unique(unsalted.loads(batch["text"])[0], return_counts=True)
    salted = SuperKmerSplitter(13, 3, 16, keys[counts > 50])
    assert (
        np.bincount(unsalted.split(batch).buckets).max()
        > 800
        > 250
        > np.bincount(salted.split(batch).buckets).max()
    )


def test_repeated_windows_are_exact_when_all_hashes_collide(monkeypatch):
    monkeypatch.setattr(
        super_kmers,
        "window_hashes",
        lambda hashes, width: np.zeros(max(len(hashes) - width + 1, 0), np.uint64),
    )
    spans = (
        SuperKmerSplitter(3, 2, 1, NO_HOT_KEYS)
        .split(make_record_batch(["a b c d", "x b c d y", "d c b a"]))
        .repeated_windows(3)
    )
    assert [spans[name].tolist() for name in ("doc_id", "start", "end")] == [
        [1],
        [1],
        [4],
    ]
