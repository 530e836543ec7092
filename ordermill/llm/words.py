"""Vectorized word tokenization and n-gram windows for batches of texts, without a Python object per word."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ordermill.llm import arrays

WHITE_SPACE = b" \t\n\v\f\r"
# All ASCII characters except letters and digits.
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WordBatch:
    """A batch of texts split into words on separator bytes. Word indices are batch-wide; null texts have no words.

    `separators` must be ASCII and include the newline character. `fold_case` lowercases ASCII letters.
    Text i contains words `offsets[i]` to `offsets[i + 1]`, and word j is `data[starts[j]:ends[j]]`.
    """

    def __init__(
        self, texts: pa.Array, separators: bytes = WHITE_SPACE, fold_case: bool = False
    ):
        self._text_bytes, self._text_offsets = arrays.get_string_buffers(
            texts.cast(pa.large_binary()).fill_null(b"")
        )
        # Surround each text with newlines so that words never span adjacent texts.
        delimited = np.insert(self._text_bytes, self._text_offsets, ord("\n")).tobytes()
        is_word_byte = np.frombuffer(
            delimited.translate(bytes(code not in separators for code in range(256))),
            bool,
        )
        self._edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self._padded = (delimited.lower() if fold_case else delimited)[1:] + bytes(8)
        self.data = np.frombuffer(self._padded, np.uint8)[:-8]
        self.byte_offsets = self._text_offsets + np.arange(len(texts) + 1)
        self.starts, self.ends = self._edges[0::2].copy(), self._edges[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)

    @cached_property
    def strings(self) -> pa.LargeBinaryArray:
        """All words in the batch as a binary array."""
        words_and_separators = arrays.binary_array(
            self.data, np.append(self._edges, len(self.data))
        )
        return words_and_separators.take(np.arange(0, len(self._edges), 2))

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's full contents, deterministic across batches and processes."""
        uint64_view = np.ndarray(len(self.data), "<u8", self._padded, strides=1)

        def load_chunks(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
            return uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

        lengths = self.ends - self.starts
        hashes = arrays.mix64(
            load_chunks(self.starts, lengths)
            + lengths.view(np.uint64) * _HASH_MULTIPLIER
        )
        long_idx = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_idx] - 1) // 8
        word_idx = np.repeat(long_idx, tail_counts)
        offsets = 8 * arrays.concat_ranges(1, tail_counts)
        tails = arrays.mix64(
            load_chunks(self.starts[word_idx] + offsets, lengths[word_idx] - offsets)
            + arrays.mix64(offsets)
        )
        hashes[long_idx] = arrays.mix64(
            hashes[long_idx]
            + np.add.reduceat(tails, arrays.lengths_to_offsets(tail_counts)[:-1])
        )
        return hashes

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def phrases(self, starts: np.ndarray, counts: np.ndarray | int) -> pa.BinaryArray:
        """Return `counts` consecutive words from each start position, joined by single spaces."""
        counts = np.broadcast_to(counts, len(starts))
        phrase_words = self.strings.take(arrays.concat_ranges(starts, counts)).cast(
            pa.binary()
        )
        return pc.binary_join(
            arrays.list_array(phrase_words, arrays.lengths_to_offsets(counts)), b" "
        )

    def read_spans(self, spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Convert per-text (start, end) word spans to batch-wide word positions."""
        flat_spans = spans.flatten()
        base_offsets = np.repeat(
            self.offsets[:-1], spans.value_lengths().fill_null(0).to_numpy()
        )
        return (
            base_offsets + flat_spans.field("start").to_numpy(),
            base_offsets + flat_spans.field("end").to_numpy(),
        )

    def cut_out(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[pa.Array, pa.ListArray, np.ndarray]:
        """Remove possibly overlapping word spans from the texts, preserving all other bytes.

        Returns, per text, the remaining bytes, the merged spans relative to its first word, and the removed word count.
        """
        starts, ends = arrays.merge_spans(starts, ends)
        text_idx = self.text_of(starts)
        span_offsets = np.searchsorted(starts, self.offsets)
        byte_starts = self.starts[starts] - text_idx
        byte_ends = self.ends[ends - 1] - text_idx
        bounds = np.concatenate(
            [
                [0],
                np.column_stack([byte_starts, byte_ends]).ravel(),
                [len(self._text_bytes)],
            ]
        )
        out_bytes, _ = arrays.get_string_buffers(
            arrays.binary_array(self._text_bytes, bounds).take(
                np.arange(0, len(bounds), 2)
            )
        )
        out_offsets = (
            self._text_offsets
            - arrays.lengths_to_offsets(byte_ends - byte_starts)[span_offsets]
        )
        spans = arrays.span_list_array(
            starts - self.offsets[text_idx], ends - self.offsets[text_idx], span_offsets
        )
        return (
            arrays.binary_array(out_bytes, out_offsets),
            spans,
            arrays.segment_sums(ends - starts, span_offsets),
        )


def window_starts(word_counts: np.ndarray, width: int) -> np.ndarray:
    """Return the start positions of all `width`-word windows that do not cross a text boundary."""
    return arrays.concat_ranges(
        arrays.lengths_to_offsets(word_counts)[:-1],
        np.maximum(word_counts - width + 1, 0),
    )


def shingles(
    words: WordBatch, values: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build shingles over per-word values, zero-padding non-empty texts shorter than `width` to one full window.

    Returns the padded values, the window start positions in them, and the window count per text.
    """
    pad_counts = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
    padded_lengths = words.counts + pad_counts
    padded_values = np.insert(values, np.repeat(words.offsets[1:], pad_counts), 0)
    return (
        padded_values,
        window_starts(padded_lengths, width),
        np.maximum(padded_lengths - width + 1, 0),
    )


def window_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of `width` words, including windows that cross text boundaries."""
    num_windows = max(len(word_hashes) - width + 1, 0)
    hashes = word_hashes[:num_windows].copy()
    for offset in range(1, width):
        hashes *= _HASH_MULTIPLIER
        hashes += word_hashes[offset : offset + num_windows]
    return hashes


def factorize_windows(
    word_ids: np.ndarray,
    starts: np.ndarray,
    width: int,
    within: np.ndarray | None = None,
) -> tuple[np.ndarray, int]:
    """Apply `factorize` to windows of word ids, using exact keys to rule out hash collisions.

    `within` optionally gives each window a non-negative group id; windows in different groups are never equal.
    """
    base = int(word_ids.max(initial=0)) + 1
    keys = np.zeros(len(starts), np.int64) if within is None else within
    for offset in range(width):
        if (int(keys.max(initial=0)) + 1) * base >= 1 << 63:
            keys, _ = arrays.factorize(keys)
        keys = keys * base + word_ids[starts + offset]
    return arrays.factorize(keys)
