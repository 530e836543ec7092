"""MinHash signatures of shingle sets, LSH banding, and a sequential Bayesian test for pruning candidate pairs.

The test is BayesLSH-Lite (Satuluri and Parthasarathy, 2012): two signatures are compared one batch of hashes at a
time, and the pair is pruned as soon as its posterior probability of meeting the similarity threshold is negligible.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from ordermill.llm import arrays
from ordermill.llm.execution import Columns
from ordermill.llm.words import WordBatch, factorize_windows, shingles, window_hashes

HASHES_PER_BATCH = 32
SKETCH_SCHEMA = "n_shingles long, signature binary, bands array<long>"

# Signatures store one byte of each minimum hash, so different hashes collide with this probability.
_COLLISION_PROBABILITY = 1 / 256
_POSTERIOR_STEPS = 2000


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH for near duplicates: texts whose shingle sets have a Jaccard similarity of at least `similarity`.

    A shingle is `shingle_words` consecutive words, split on ASCII whitespace and with A-Z lowercased; a shorter
    text is a single shingle. `miss_probability` is the false negative rate for a pair exactly at the threshold,
    split between banding and pruning. More similar pairs are far less likely to be dropped before exact verification.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    miss_probability: float = 1e-6
    batches: int = 9
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.similarity < 1 and 0 < self.miss_probability < 1):
            raise ValueError(
                "The similarity and the miss probability must lie between 0 and 1."
            )
        if self._bands_needed(1) > self.hashes:
            raise ValueError(
                f"{self.batches} batches of hashes are too few for this similarity and miss probability."
            )

    @property
    def hashes(self) -> int:
        """The number of hashes in a signature."""
        return self.batches * HASHES_PER_BATCH

    @cached_property
    def banding(self) -> tuple[int, int]:
        """The band count and size, using the longest (most selective) bands within half of `miss_probability`."""
        band_size = 1
        while self._bands_needed(band_size + 1) * (band_size + 1) <= self.hashes:
            band_size += 1
        return self._bands_needed(band_size), band_size

    @cached_property
    def least_agreements(self) -> list[int]:
        """The minimum cumulative hash matches to keep a pair after each batch, given a uniform prior on similarity."""
        similarities = (np.arange(_POSTERIOR_STEPS) + 0.5) / _POSTERIOR_STEPS
        match_prob = similarities + (1 - similarities) * _COLLISION_PROBABILITY
        # Scaling by the prior probability of a near duplicate makes the posterior cutoff bound the false negative rate.
        cutoff = self.miss_probability / 2 / self.batches * (1 - self.similarity)
        min_matches = []
        for n_compared in range(HASHES_PER_BATCH, self.hashes + 1, HASHES_PER_BATCH):
            n_matches = np.arange(n_compared + 1)[:, None]
            log_likelihood = n_matches * np.log(match_prob) + (
                n_compared - n_matches
            ) * np.log1p(-match_prob)
            posterior = np.exp(
                log_likelihood - log_likelihood.max(axis=1, keepdims=True)
            )
            tail_prob = posterior[:, int(self.similarity * _POSTERIOR_STEPS) :].sum(
                axis=1
            ) / posterior.sum(axis=1)
            min_matches.append(int(np.argmax(tail_prob >= cutoff)))
        return min_matches

    def reaches[Counts: (np.ndarray, Column)](
        self, numerator: Counts, denominator: Counts
    ) -> Counts:
        """Check whether numerator / denominator meets the similarity threshold, using exact integer arithmetic."""
        return (
            numerator * self._threshold.denominator
            >= denominator * self._threshold.numerator
        )

    def sketch(self, texts: pa.Array) -> Columns:
        """Compute the SKETCH_SCHEMA columns. A text without words has no bands, so it is never a candidate."""
        words = WordBatch(texts, fold_case=True)
        hashes, counts = self._hash_shingles(words)
        hashes32 = hashes.astype(np.uint32)
        has_words = counts > 0
        starts = arrays.lengths_to_offsets(counts[has_words])[:-1]
        permuted = np.empty_like(hashes32)
        factors = (
            arrays.mix64(np.arange(self.hashes) + 1 + self.seed * self.hashes).astype(
                np.uint32
            )
            | 1
        )
        minima = np.array(
            [
                np.minimum.reduceat(np.multiply(hashes32, factor, permuted), starts)
                for factor in factors
            ]
        )
        mixed_hashes = arrays.mix64(
            minima.T + (np.arange(1, self.hashes + 1, dtype=np.uint64) << np.uint64(32))
        )

        signatures = np.zeros((len(texts), self.hashes), np.uint8)
        signatures[has_words] = mixed_hashes.astype(np.uint8)
        n_bands, band_size = self.banding
        band_keys = (
            mixed_hashes[:, : n_bands * band_size]
            .reshape(-1, band_size)
            .sum(axis=1)
            .view(np.int64)
        )
        return {
            "n_shingles": self._exact_sets(words)[1],
            "signature": arrays.binary_array(
                signatures.ravel(), np.arange(len(texts) + 1) * self.hashes
            ),
            "bands": arrays.list_array(
                band_keys, arrays.lengths_to_offsets(has_words * n_bands)
            ),
        }

    def prune(
        self,
        signatures: pa.Array,
        sizes: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate row pairs that pass both the set-size filter and the sequential test."""
        passes_size_filter = self.reaches(
            np.minimum(sizes[left], sizes[right]), np.maximum(sizes[left], sizes[right])
        )
        left = left[passes_size_filter]
        right = right[passes_size_filter]
        batches = (
            arrays.get_string_buffers(signatures)[0]
            .reshape(-1, self.batches, HASHES_PER_BATCH)
            .swapaxes(0, 1)
            .copy()
        )
        n_matches = np.zeros(len(left), np.int32)
        for batch, min_matches in zip(batches, self.least_agreements):
            is_match = batch.take(left, axis=0) == batch.take(right, axis=0)
            n_matches += sum(np.bitwise_count(is_match.view(np.uint64)).T)
            keep_idx = np.flatnonzero(n_matches >= min_matches)
            left = left[keep_idx]
            right = right[keep_idx]
            n_matches = n_matches[keep_idx]
        return left, right

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return collision-free ids of each text's distinct shingles, flattened in text order, and each set's size."""
        return self._exact_sets(WordBatch(texts, fold_case=True))

    def shingle_hashes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a 64-bit hash of every shingle, including duplicates, and the shingle count per text."""
        return self._hash_shingles(WordBatch(texts, fold_case=True))

    @cached_property
    def _threshold(self) -> Fraction:
        return Fraction(self.similarity).limit_denominator(1_000_000)

    def _bands_needed(self, band_size: int) -> int:
        return math.ceil(
            math.log(self.miss_probability / 2)
            / math.log1p(-(self.similarity**band_size))
        )

    def _hash_shingles(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
        padded, starts, counts = shingles(words, words.hashes, self.shingle_words)
        return (
            arrays.mix64(window_hashes(padded, self.shingle_words)[starts]).view(
                np.int64
            ),
            counts,
        )

    def _exact_sets(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
        padded, starts, counts = shingles(
            words, arrays.factorize(words.strings)[0] + 1, self.shingle_words
        )
        packed_ids = np.sort(
            arrays.segment_ids(counts) << 32
            | factorize_windows(padded, starts, self.shingle_words)[0]
        )
        packed_ids = packed_ids[arrays.find_runs(packed_ids)[0]]
        return packed_ids & 0xFFFFFFFF, np.bincount(
            packed_ids >> 32, minlength=len(counts)
        )
