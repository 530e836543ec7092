"""Tests for word splitting, window factorization, tokenization and batching against plain Python references."""

import string
from functools import cache
from itertools import batched

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermill.llm import arrays, tokenizing
from ordermill.llm.execution import rebatch_by_group
from ordermill.llm.tokenizing import DocumentTokenizer
from ordermill.llm.words import WordBatch, factorize_windows
from tests.llm import brute_force
from tests.llm.corpora import make_edge_case_documents, generate_prose

TEXTS = st.lists(
    st.none() | st.text("aAb \n\t\x00é😀~'s.1\u0301\u00a0", max_size=40),
    min_size=1,
    max_size=6,
)
hypothesis_settings = settings(deadline=None, database=None, derandomize=True)


@hypothesis_settings
@given(TEXTS)
def test_words_are_split_per_text_and_hashed_by_content(texts):
    batch = WordBatch(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [brute_force.split(text) for text in texts]
    flat_words = [word.encode() for words in expected for word in words]
    assert batch.counts.tolist() == [len(words) for words in expected]
    assert batch.strings.to_pylist() == flat_words
    assert (
        len(set(zip(flat_words, batch.hashes)))
        == len(set(flat_words))
        == len(set(batch.hashes))
    )


def test_span_removal_merges_overlaps_and_preserves_other_bytes():
    batch = WordBatch(pa.array(["A  b\nc d e", "", "f g"]), fold_case=True)
    remaining_texts, spans, removed_counts = batch.cut_out(
        np.array([2, 1, 5]), np.array([4, 3, 6])
    )
    assert remaining_texts.to_pylist() == [b"A   e", b"", b" g"]
    assert spans.to_pylist() == [[{"start": 1, "end": 4}], [], [{"start": 0, "end": 1}]]
    assert removed_counts.tolist() == [3, 0, 1]


def test_factorizes_wide_windows_without_collisions():
    values = np.tile(np.random.default_rng(0).integers(0, 1 << 30, 40), 3)
    codes, num_distinct = factorize_windows(values, np.arange(100), 13)
    assert num_distinct == 40 and (codes[:60] == codes[40:]).all()


def test_rebatching_splits_on_group_boundaries():
    keys = [None, None, 0, 1, 1, 1, 1, 2, 3]
    batches = pa.table({"key": keys, "weight": [1] * 9}).to_batches(max_chunksize=2)
    keys_by_batch = [
        batch["key"].to_pylist()
        for batch in rebatch_by_group(batches, ("key",), "weight", limit=1)
    ]
    assert keys_by_batch == [[None, None], [0], [1, 1, 1, 1], [2], [3]]


def assert_matches_reference_tokenizer(texts, file_name):
    ids, counts = DocumentTokenizer.named(file_name, end_id=7).encode(
        pa.array(texts, pa.string())
    )
    actual = [
        tuple(token_ids.tolist())
        for token_ids in np.split(ids, arrays.lengths_to_offsets(counts)[1:-1])
    ]
    assert actual == [(*brute_force.token_ids(text, file_name), 7) for text in texts]


@pytest.mark.parametrize("file_name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_edge_case_texts_match_reference_tokenizer(file_name):
    assert_matches_reference_tokenizer(
        [text for _, text in make_edge_case_documents()], file_name
    )


@hypothesis_settings
@given(TEXTS | st.lists(st.text(), min_size=1, max_size=3))
def test_per_word_encoding_matches_reference_tokenizer(texts):
    assert_matches_reference_tokenizer(texts, "word_bpe_49k.json")


def test_punctuation_after_letters_matches_reference_tokenizer():
    suffixes = ("", "s", "re", "9", "\u0338", ".", "<|endoftext|>")
    texts = [
        f"{mark}It{mark}{suffix} x'l{mark}l"
        for mark in string.punctuation
        for suffix in suffixes
    ]
    assert_matches_reference_tokenizer(texts, "word_bpe_49k.json")


def test_unicode_letters_match_reference_tokenizer():
    letters = [
        chr(code)
        for code in range(0x20000)
        if chr(code).isalpha() and not 0x3400 <= code < 0xD800
    ]
    texts = [
        " ".join(f"{letter} a{letter}b" for letter in batch)
        for batch in batched(letters, 7)
    ]
    assert_matches_reference_tokenizer(texts, "word_bpe_49k.json")


def test_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "MEMORY_BYTES", 1000)
    for seed in (1, 2, 1, 3):
        assert_matches_reference_tokenizer(
            [generate_prose(seed, 25), generate_prose(seed + 1, 10)],
            "word_bpe_49k.json",
        )


def test_cache_slot_collisions_preserve_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_SLOT_BITS", 3)
    monkeypatch.setattr(tokenizing, "_encoder", cache(tokenizing._Encoder))
    for seed in (1, 2, 1, 3):
        assert_matches_reference_tokenizer(
            [generate_prose(seed, 25), None, generate_prose(seed + 1, 10)],
            "word_bpe_49k.json",
        )


def test_chunked_tokenization_preserves_text_order():
    assert_matches_reference_tokenizer(
        [generate_prose(seed, 9000 * (seed % 3)) for seed in range(12)],
        "word_bpe_49k.json",
    )
