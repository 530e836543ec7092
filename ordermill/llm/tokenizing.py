"""Encode documents as token ids using a vocabulary file from the `tokenizers` library."""

import os
import string
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from ordermill.llm import arrays
from ordermill.llm.execution import slice_text_batch
from ordermill.llm.words import WordBatch

TOKEN_ID_DTYPE = np.dtype("<u4")
# Larger slices have fewer distinct words per byte.
ENCODING_SLICE_BYTES = 4 << 20
# Size limit for each Python worker's cache of words and their token ids.
MEMORY_BYTES = 48 << 20

# Split texts into words in chunks small enough to fit in the CPU cache.
_SPLITTING_BYTES = 128 << 10
_SLOT_BITS = 22
_WORDS_PER_CALL = 128
_IS_LETTER = np.array([chr(code) in string.ascii_letters for code in range(256)])
_SEPARATOR = "~"
_WHITESPACE_PROBE = " One two,  it's\n\n3\tfour\v\f\r(five) "


@dataclass(frozen=True)
class DocumentTokenizer:
    """Encodes a text without special tokens and appends `end_id`. Executors must be able to open `path`."""

    path: str
    end_id: int

    @classmethod
    def named(cls, file_name: str, end_id: int) -> "DocumentTokenizer":
        """Create a tokenizer for `file_name` in the directory set by the TOKENIZER_DIR environment variable."""
        return cls(os.path.join(os.environ["TOKENIZER_DIR"], file_name), end_id)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text. Nulls are treated as empty."""
        ids, offsets = _encoder(self.path).encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), np.diff(offsets) + 1


class _Encoder:
    """Wraps a loaded tokenizer, encoding each distinct word once if the tokenizer treats whitespace only as a delimiter."""

    def __init__(self, path: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._separator, probe_ids, *ids_by_word = self._ids(
            [_SEPARATOR, _WHITESPACE_PROBE, *_WHITESPACE_PROBE.split()]
        )
        self._drops_white_space = len(self._separator) == 1 and probe_ids == list(
            chain.from_iterable(ids_by_word)
        )
        self._splitting_marks = self._find_splitting_marks()
        self._ends_word = self._find_word_ends()
        # Each slot holds the index of the last cached word that hashed to it. Index 0 marks an empty slot.
        self._known_words = self._known_ids = pa.array([b""], pa.large_binary())
        self._slots = np.zeros(1 << _SLOT_BITS, np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets that delimit each text."""
        if not self._drops_white_space or not len(texts):
            ids, counts = self._encode_each(texts.fill_null("").to_pylist())
            return ids, arrays.lengths_to_offsets(counts)
        word_batches = (
            WordBatch(self._detach_marks(texts[rows]))
            for rows in slice_text_batch(texts, _SPLITTING_BYTES)
        )
        strings, counts = zip(
            *((words.strings, words.counts) for words in word_batches)
        )
        dict_encoded = pc.dictionary_encode(pa.concat_arrays(strings))
        data, offsets = arrays.get_string_buffers(
            self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return (
            data.view(TOKEN_ID_DTYPE),
            offsets[arrays.lengths_to_offsets(np.concatenate(counts))]
            // TOKEN_ID_DTYPE.itemsize,
        )

    def _find_splitting_marks(self) -> bytes:
        """Build a byte lookup table of punctuation that the tokenizer always splits from preceding letters."""
        pre_tokenizer = self._tokenizer.pre_tokenizer
        reserved_chars = "".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )

        def pre_tokenize(*texts: str) -> list[str]:
            return [
                piece
                for text in texts
                for piece, _ in pre_tokenizer.pre_tokenize_str(text)
            ]

        def splits_before(char: str) -> bool:
            return all(
                pre_tokenize(f"Ab{char}{suffix}") == pre_tokenize("Ab", char + suffix)
                for suffix in ("", "s", "1", char)
            )

        split_chars = {
            char
            for char in string.punctuation
            if pre_tokenizer and char not in reserved_chars and splits_before(char)
        }
        return bytes(chr(code) in split_chars for code in range(256))

    def _find_word_ends(self) -> np.ndarray:
        """Return a mask of token ids with the end-of-word suffix; all False unless every byte has a suffixed token."""
        vocabulary = self._tokenizer.get_vocab()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        is_word_end = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix and all(byte + suffix in vocabulary for byte in ByteLevel.alphabet()):
            is_word_end[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True
        return is_word_end

    def _detach_marks(self, texts: pa.Array) -> pa.Array:
        """Insert a space between a letter and splitting punctuation so the word's cache key excludes the punctuation."""
        data, offsets = arrays.get_string_buffers(texts.fill_null(""))
        split_positions = np.flatnonzero(
            np.frombuffer(data.tobytes().translate(self._splitting_marks), bool)
        )
        split_positions = split_positions[_IS_LETTER[data[split_positions - 1]]]
        return arrays.binary_array(
            np.insert(data, split_positions, ord(" ")),
            offsets + np.searchsorted(split_positions, offsets),
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return token ids as bytes for distinct words, caching misses. Hash matches are verified by byte comparison."""
        slots = (WordBatch(words).hashes >> np.uint64(64 - _SLOT_BITS)).view(np.int64)
        cache_indices = self._slots[slots]
        misses = np.flatnonzero(
            pc.not_equal(self._known_words.take(cache_indices), words)
        )
        new_words = words.take(misses)
        new_ids = self._encode_words(new_words)
        cache_indices[misses] = self._slots[slots[misses]] = len(
            self._known_words
        ) + np.arange(len(misses))
        self._known_words = pa.concat_arrays([self._known_words, new_words])
        self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        ids = self._known_ids.take(cache_indices)
        self._forget_surplus()
        return ids

    def _forget_surplus(self) -> None:
        """Evict the newer half of the cache until it fits in MEMORY_BYTES. Common words are cached early, so they stay."""
        while (
            self._known_words.nbytes + self._known_ids.nbytes > MEMORY_BYTES
            and len(self._known_words) > 1
        ):
            half = len(self._known_words) // 2
            self._known_words, self._known_ids = (
                self._known_words[:half],
                self._known_ids[:half],
            )
            self._slots[self._slots >= half] = 0

    def _encode_words(self, words: pa.Array) -> pa.Array:
        if not len(words):
            return words
        strings = words.cast(pa.large_string())
        has_end_marker = (
            pc.utf8_is_alpha(strings).to_numpy(zero_copy_only=False)
            & self._ends_word.any()
        )
        marked_indices = np.flatnonzero(has_end_marker)
        unmarked_indices = np.flatnonzero(~has_end_marker)
        encoded = [
            encode(list(batch))
            for encode, indices in (
                (self._encode_letters, marked_indices),
                (self._encode_together, unmarked_indices),
            )
            for batch in batched(
                strings.take(indices).to_numpy(zero_copy_only=False).tolist(),
                _WORDS_PER_CALL,
            )
        ]
        ids, counts = map(np.concatenate, zip(*encoded))
        order = np.argsort(
            np.concatenate([marked_indices, unmarked_indices]), kind="stable"
        )
        return arrays.binary_array(
            ids, arrays.lengths_to_offsets(counts) * TOKEN_ID_DTYPE.itemsize
        ).take(order)

    def _encode_letters(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode alphabetic words as one string, split on end-of-word markers. Use separators if a word has several."""
        ids = np.array(self._ids([" ".join(words)])[0], TOKEN_ID_DTYPE)
        ends = np.flatnonzero(self._ends_word[ids])
        return (
            (ids, np.diff(ends, prepend=-1))
            if len(ends) == len(words)
            else self._encode_together(words)
        )

    def _encode_together(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words as one delimited string. Fall back to `_encode_each` if a word also yields the separator id."""
        ids = np.array(
            self._ids([f" {_SEPARATOR} ".join([*words, ""])])[0], TOKEN_ID_DTYPE
        )
        is_separator = ids == self._separator[0]
        ends = np.flatnonzero(is_separator)
        if len(ends) != len(words):
            return self._encode_each(words)
        return ids[~is_separator], np.diff(ends, prepend=-1) - 1

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = self._ids(texts)
        return np.fromiter(chain.from_iterable(encoded), TOKEN_ID_DTYPE), np.fromiter(
            map(len, encoded), np.int64
        )

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


@lru_cache(maxsize=1)
def _encoder(path: str) -> _Encoder:
    """Return one encoder per Python worker so that its tasks share the word cache."""
    return _Encoder(path)
