"""Weighted lexicon matching with Aho-Corasick, after normalizing homoglyphs and leetspeak."""

import unicodedata
from collections.abc import Sequence
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa

from ordermill.llm import arrays

STEM_WILDCARD = "*"
# Digit, Cyrillic and Greek homoglyphs of each Latin letter. 1 can mean i or l, so all three normalize to i.
HOMOGLYPHS = {
    "a": "4аАαΑ",
    "b": "8ВΒ",
    "c": "сСϲ",
    "d": "ԁ",
    "e": "3еЕεΕ",
    "g": "9ɡ",
    "h": "һНΗ",
    "i": "1lıіІӏιΙ",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "мМΜ",
    "n": "Ν",
    "o": "0оОοΟ",
    "p": "рРρΡ",
    "s": "5ѕЅ",
    "t": "7тТτΤ",
    "u": "υ",
    "v": "ν",
    "w": "ԝ",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "Ζ",
}
# Symbols that are replaced with a letter when followed by a letter.
SYMBOL_SUBSTITUTIONS = {"@": "a", "$": "s", "!": "i"}

_SPACE, _INVISIBLE = ord(" "), 0
# Beyond the first two Unicode planes there are only ideographs, tags and private-use characters.
_NORMALIZATION_TABLE_SIZE = 0x20000


def normalize_texts(texts: Sequence[str]) -> list[str]:
    """Normalize texts to lowercase, deobfuscated words, with a single space before and after each word."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 2
    raw = np.frombuffer(
        "".join(f" {text} " for text in texts).encode("utf-32-le"), "<u4"
    )
    code_points = np.where(
        raw < _NORMALIZATION_TABLE_SIZE,
        _build_normalization_table().take(raw, mode="clip"),
        raw,
    )
    for symbol, letter in SYMBOL_SUBSTITUTIONS.items():
        positions = np.flatnonzero(raw == ord(symbol))
        code_points[positions[code_points[positions + 1] > _SPACE]] = ord(letter)

    offsets = arrays.lengths_to_offsets(lengths)
    code_points, offsets = _delete_code_points(
        code_points, offsets, np.flatnonzero(code_points == _INVISIBLE)
    )
    is_space = code_points == _SPACE
    is_repeated_space = is_space & np.roll(is_space, 1)
    is_repeated_space[offsets[:-1]] = False
    code_points, offsets = _delete_code_points(
        code_points, offsets, np.flatnonzero(is_repeated_space)
    )
    joined = code_points.tobytes().decode("utf-32-le")
    return [
        joined[start:end]
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist())
    ]


def fold_term(term: str) -> str:
    """Normalize a lexicon entry (a word, phrase or stem), preserving a trailing STEM_WILDCARD."""
    return normalize_texts([term])[0].strip() + (
        STEM_WILDCARD if term.endswith(STEM_WILDCARD) else ""
    )


class LexiconMatcher:
    """Matches normalized terms and exception phrases with one automaton: terms as whole words, stems as prefixes."""

    def __init__(self, terms: Sequence[str], exceptions: Sequence[str]):
        self._terms = len(terms)
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        patterns = [
            f" {term[:-1]}" if term.endswith(STEM_WILDCARD) else f" {term} "
            for term in (*terms, *exceptions)
        ]
        # The newline sentinel keeps the automaton non-empty. It never occurs in normalized text.
        for pattern_id, pattern in enumerate([*patterns, "\n"]):
            self._automaton.add_word(pattern, pattern_id)
        self._automaton.make_automaton()
        self._lengths = np.array([len(pattern) for pattern in patterns], np.int64)

    def weigh(
        self, texts: pa.Array, weights: np.ndarray, weight_columns: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return n_words, n_matches and total_weight per text, plus the matched term ids flattened in text order.

        Text i is scored with column `weight_columns[i]` of `weights`, which has one row per term. Matches inside an
        exception phrase are ignored. If several matches start at the same word, only the highest-weighted counts.
        """
        normalized = normalize_texts(texts.to_pylist())
        offsets = arrays.lengths_to_offsets(np.fromiter(map(len, normalized), np.int64))
        ends, term_ids = (
            np.fromiter(
                self._automaton.iter("".join(normalized)), np.dtype((np.int64, 2))
            )
            .reshape(-1, 2)
            .T
        )
        starts = ends - self._lengths[term_ids] + 1

        exception_idx = np.flatnonzero(term_ids >= self._terms)
        exception_idx = exception_idx[np.argsort(starts[exception_idx])]
        max_exception_end = np.append(-1, np.maximum.accumulate(ends[exception_idx]))
        is_valid = (
            ends
            > max_exception_end[
                np.searchsorted(starts[exception_idx], starts, side="right")
            ]
        )
        starts = starts[is_valid]
        term_ids = term_ids[is_valid]

        text_idx = np.searchsorted(offsets, starts, side="right") - 1
        match_weights = weights[term_ids, weight_columns[text_idx]]
        order = np.lexsort((-match_weights, starts))
        best_matches = order[arrays.find_runs(starts[order])[0]]
        return {
            "n_words": np.array([text.count(" ") - 1 for text in normalized], np.int64),
            "n_matches": np.bincount(text_idx[best_matches], minlength=len(texts)),
            "total_weight": np.bincount(
                text_idx[best_matches],
                match_weights[best_matches],
                minlength=len(texts),
            ),
            "terms": term_ids[best_matches],
        }


def _delete_code_points(
    code_points: np.ndarray, offsets: np.ndarray, idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.delete(code_points, idx), offsets - np.searchsorted(idx, offsets)


@cache
def _build_normalization_table() -> np.ndarray:
    to_latin = {
        homoglyph: letter
        for letter, homoglyphs in HOMOGLYPHS.items()
        for homoglyph in homoglyphs
    }

    def normalize_char(char: str) -> int:
        if unicodedata.category(char) in ("Mn", "Me", "Cf"):
            return _INVISIBLE
        # NFKC maps full-width, circled and mathematical letters to their plain forms.
        normalized = unicodedata.normalize("NFKC", to_latin.get(char, char))
        normalized = (normalized if len(normalized) == 1 else char).lower()[0]
        return (
            ord(to_latin.get(normalized, normalized))
            if unicodedata.category(normalized)[0] in "LMN"
            else _SPACE
        )

    return np.array(
        [
            normalize_char(chr(code_point))
            for code_point in range(_NORMALIZATION_TABLE_SIZE)
        ],
        "<u4",
    )
