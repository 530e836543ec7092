"""Word-level super-k-mers, as used in k-mer counters: splitting, serialisation and duplicate window detection.

A window's minimiser is the minimum hash of its short word n-grams, so identical windows have the same minimiser
and adjacent windows usually share one. A super-k-mer is a run of consecutive windows with the same minimiser.
Hashes are only used for partitioning and candidate selection; equality is checked on the words themselves.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from ordermill.llm import arrays
from ordermill.llm.execution import Columns, slice_text_batch
from ordermill.llm.words import WordBatch, window_hashes, window_starts

SHUFFLE_BLOCK_SCHEMA = "bucket long, places binary, strings binary"
SPAN_SCHEMA = "doc_id long, text_key int, start long, end long"

# Source location of a super-k-mer. `text_key` distinguishes different texts with the same doc_id.
_OCCURRENCE_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("text_key", "<i4"),
        ("start", "<i4"),
        ("words", "<i4"),
        ("bytes", "<i4"),
    ]
)


@dataclass(frozen=True)
class SuperKmers:
    """A batch of super-k-mers: their occurrences (`places`), bucket ids and words joined by single spaces.

    An empty string marks a known duplicate: the entire super-k-mer occurs under a smaller doc_id and needs no matching.
    """

    places: np.ndarray
    buckets: np.ndarray
    strings: pa.Array

    @classmethod
    def concatenate(cls, parts: list["SuperKmers"]) -> "SuperKmers":
        """Concatenate `parts`, clearing the input list to avoid keeping two copies in memory."""
        occurrences, buckets, strings = zip(
            *((part.places, part.buckets, part.strings) for part in parts)
        )
        parts.clear()
        return cls(
            np.concatenate(occurrences, dtype=_OCCURRENCE_DTYPE),
            np.concatenate(buckets),
            pa.concat_arrays(strings),
        )

    @classmethod
    def from_parcel(cls, block: dict) -> "SuperKmers":
        """Deserialise one shuffle block produced by `to_parcels`."""
        occurrence_bytes = np.frombuffer(
            zstandard.decompress(block["places"]), np.uint8
        ).reshape(_OCCURRENCE_DTYPE.itemsize, -1)
        occurrences = np.frombuffer(occurrence_bytes.T.tobytes(), _OCCURRENCE_DTYPE)
        strings = arrays.binary_array(
            zstandard.decompress(block["strings"]),
            arrays.lengths_to_offsets(occurrences["bytes"]),
        )
        return cls(occurrences, np.full(len(occurrences), block["bucket"]), strings)

    def to_parcels(self) -> Columns:
        """Serialise to one compressed SHUFFLE_BLOCK_SCHEMA row per bucket."""
        compress = zstandard.ZstdCompressor(level=1).compress
        sorted_kmers = self.take(np.argsort(self.buckets, kind="stable"))
        run_starts, run_lengths = arrays.find_runs(sorted_kmers.buckets)
        data, offsets = arrays.get_string_buffers(sorted_kmers.strings)
        occurrence_bytes = sorted_kmers.places.view(np.uint8).reshape(
            -1, _OCCURRENCE_DTYPE.itemsize
        )
        bucket_ranges = list(
            zip(run_starts.tolist(), (run_starts + run_lengths).tolist())
        )
        return {
            "bucket": sorted_kmers.buckets[run_starts],
            # Occurrence records compress much better when transposed so that bytes at the same offset are contiguous.
            "places": [
                compress(occurrence_bytes[start:end].T.tobytes())
                for start, end in bucket_ranges
            ],
            "strings": [
                compress(data[offsets[start] : offsets[end]])
                for start, end in bucket_ranges
            ],
        }

    @property
    def size(self) -> int:
        """Size of the occurrences and strings in bytes."""
        return self.places.nbytes + self.strings.nbytes

    def take(self, indices: np.ndarray) -> "SuperKmers":
        """Return the super-k-mers at the given indices."""
        return SuperKmers(
            self.places.take(indices), self.buckets[indices], self.strings.take(indices)
        )

    def settle(self) -> tuple["SuperKmers", np.ndarray]:
        """Return the unresolved super-k-mers (one per distinct occurrence) and the occurrences of known duplicates."""
        codes, num_distinct = arrays.factorize(self.strings)
        min_doc_ids = np.full(num_distinct, np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, codes, self.places["doc_id"])
        is_duplicate = (self.places["doc_id"] > min_doc_ids[codes]) | (
            self.places["bytes"] == 0
        )
        is_unresolved = ~is_duplicate
        tied_indices = np.flatnonzero(
            is_unresolved
            & (np.bincount(codes[is_unresolved], minlength=num_distinct)[codes] > 1)
        )
        is_unresolved[tied_indices] = False
        is_unresolved[
            tied_indices[
                np.unique(
                    self.places[tied_indices].view(f"S{_OCCURRENCE_DTYPE.itemsize}"),
                    return_index=True,
                )[1]
            ]
        ] = True
        return self.take(np.flatnonzero(is_unresolved)), self.places[is_duplicate]

    def repeated_windows(self, window_words: int) -> Columns:
        """Return SPAN_SCHEMA rows for windows of unresolved super-k-mers that also occur under a smaller doc_id.

        All windows are sorted by hash, then candidates that share a hash are sorted by their words and doc_id.
        """
        candidates = self._windows_sharing_a_hash(window_words)
        window_offsets = arrays.lengths_to_offsets(
            self.places["words"] - window_words + 1
        )
        kmer_indices = np.searchsorted(window_offsets, candidates, side="right") - 1
        positions = candidates - window_offsets[kmer_indices]
        doc_ids = self.places["doc_id"][kmer_indices]

        run_starts, run_lengths = arrays.find_runs(kmer_indices)
        words = WordBatch(self.strings.take(kmer_indices[run_starts]))
        windows = words.phrases(
            np.repeat(words.offsets[:-1], run_lengths) + positions, window_words
        )
        rank = pc.rank(windows, tiebreaker="dense").to_numpy()
        order = np.lexsort((doc_ids, rank))
        run_starts, run_lengths = arrays.find_runs(rank[order])
        duplicates = np.sort(
            order[doc_ids[order] > np.repeat(doc_ids[order[run_starts]], run_lengths)]
        )

        run_starts, run_lengths = arrays.find_runs(
            kmer_indices[duplicates], positions[duplicates] - np.arange(len(duplicates))
        )
        first_windows = duplicates[run_starts]
        return occurrences_to_spans(
            self.places[kmer_indices[first_windows]],
            positions[first_windows],
            run_lengths + window_words - 1,
        )

    def _windows_sharing_a_hash(self, window_words: int) -> np.ndarray:
        hash_chunks = [np.empty(0, np.uint64)]
        for rows in slice_text_batch(self.strings):
            words = WordBatch(self.strings[rows])
            hash_chunks.append(
                window_hashes(words.hashes, window_words)[
                    window_starts(words.counts, window_words)
                ]
            )
        hashes = np.concatenate(hash_chunks)
        sorted_hashes = np.sort(hashes)
        is_shared = pc.is_in(
            hashes, pa.array(sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]])
        )
        return np.flatnonzero(is_shared.to_numpy(zero_copy_only=False))


@dataclass(frozen=True)
class SuperKmerSplitter:
    """Splits texts into super-k-mers. Windows with a minimiser in `hot_minimisers` (sorted) are keyed by window hash."""

    window_words: int
    minimiser_words: int
    buckets: int
    hot_minimisers: np.ndarray

    def split(self, batch: pa.RecordBatch) -> SuperKmers:
        """Extract super-k-mers from a batch with doc_id, text_key and text columns."""
        words = WordBatch(batch["text"])
        text_indices, starts, word_counts, keys = self._runs_of_windows(words)
        strings = words.phrases(starts, word_counts)
        occurrences = np.empty(len(starts), _OCCURRENCE_DTYPE)
        occurrences["doc_id"], occurrences["text_key"] = (
            batch["doc_id"].to_numpy()[text_indices],
            batch["text_key"].to_numpy()[text_indices],
        )
        occurrences["start"], occurrences["words"] = (
            starts - words.offsets[text_indices],
            word_counts,
        )
        occurrences["bytes"] = pc.binary_length(strings).to_numpy()
        return SuperKmers(
            occurrences, self._bucket_of(keys), strings.cast(pa.large_binary())
        )

    def condense(self, kmers: SuperKmers) -> SuperKmers:
        """Drop the strings of duplicates within the batch and reassign their occurrences to buckets by document."""
        unresolved, duplicates = kmers.settle()
        duplicates["bytes"] = 0
        duplicate_buckets = self._bucket_of(
            duplicates["doc_id"] ^ duplicates["text_key"]
        )
        empty_strings = arrays.binary_array(b"", np.zeros(len(duplicates) + 1))
        return SuperKmers.concatenate(
            [unresolved, SuperKmers(duplicates, duplicate_buckets, empty_strings)]
        )

    def loads(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimiser and size in bytes of each super-k-mer in `texts`."""
        words = WordBatch(texts)
        _, starts, word_counts, keys = self._runs_of_windows(words)
        return keys, words.ends[starts + word_counts - 1] - words.starts[starts]

    def _runs_of_windows(
        self, words: WordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, first word index, word count and partition key of each super-k-mer."""
        min_hashes = arrays.mix64(window_hashes(words.hashes, self.minimiser_words))
        width = 1
        target_width = self.window_words - self.minimiser_words + 1
        while width < target_width:
            step = min(width, target_width - width)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width = width + step
        starts = window_starts(words.counts, self.window_words)
        keys = min_hashes[starts]
        text_indices = arrays.segment_ids(words.counts)[starts]

        run_starts, run_lengths = arrays.find_runs(keys)
        left, right = (
            np.searchsorted(self.hot_minimisers, keys[run_starts], side)
            for side in ("left", "right")
        )
        if (is_hot := np.repeat(left < right, run_lengths)).any():
            keys[is_hot] = window_hashes(words.hashes, self.window_words)[
                starts[is_hot]
            ]

        run_starts, run_lengths = arrays.find_runs(keys, text_indices)
        return (
            text_indices[run_starts],
            starts[run_starts],
            run_lengths + self.window_words - 1,
            keys[run_starts],
        )

    def _bucket_of(self, keys: np.ndarray) -> np.ndarray:
        return (arrays.mix64(keys) % np.uint64(self.buckets)).view(np.int64)


def occurrences_to_spans(
    places: np.ndarray, word_offset: np.ndarray | int, words: np.ndarray
) -> Columns:
    """Return SPAN_SCHEMA rows for spans of length `words`, starting at `word_offset` within each occurrence."""
    key_columns = {name: places[name].copy() for name in ("doc_id", "text_key")}
    return {
        **key_columns,
        "start": places["start"] + word_offset,
        "end": places["start"] + word_offset + words,
    }
