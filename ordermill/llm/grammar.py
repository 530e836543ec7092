"""Re-Pair grammar compression (Larsson and Moffat, 2000) of one shard's token ids, with random access.

Re-Pair repeatedly replaces the most frequent pair of adjacent symbols with a new symbol. This implementation
replaces many frequent pairs per pass and resolves overlaps in favour of the more frequent pair.
"""

from dataclasses import dataclass

import numpy as np

from ordermill.llm import arrays
from ordermill.llm.tokenizing import TOKEN_ID_DTYPE

MAX_PASSES = 6
# Storing a rule costs about four symbols, and each replacement saves one.
MIN_PAIR_FREQUENCY = 5
SYMBOLS_PER_INDEX_ENTRY = 256

GRAMMAR_SCHEMA = "symbol_bytes int, terminals binary, rules binary, expansion_lengths binary, marks binary, symbols binary"

# 2^64 divided by the golden ratio, for multiplicative hashing. Its upper 32 bits also form an odd number.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
# Small enough for a batch of pairs to stay in the CPU cache during lookup.
_PAIR_BATCH_SIZE = 1 << 14


@dataclass(frozen=True)
class Grammar:
    """A compressed sequence of `symbols`, where symbol s < len(terminals) is the token id `terminals[s]`.

    Any other symbol is a nonterminal for the pair in row s - len(terminals) of `rules`. Symbol s expands to
    `expansion_lengths[s]` tokens. `marks` is a sparse index: `marks[i]` is the token offset of the symbol at
    position i * SYMBOLS_PER_INDEX_ENTRY.
    """

    terminals: np.ndarray
    rules: np.ndarray
    expansion_lengths: np.ndarray
    marks: np.ndarray
    symbols: np.ndarray

    @classmethod
    def compress(cls, token_ids: np.ndarray, max_passes: int = MAX_PASSES) -> "Grammar":
        """Compress a non-empty array of token ids. Symbols are 16-bit unless the terminals nearly fill that range."""
        is_used = np.bincount(token_ids) > 0
        terminals = np.flatnonzero(is_used).astype(TOKEN_ID_DTYPE)
        symbol_dtype, max_symbols = (
            ("<u2", 1 << 16)
            if len(terminals) <= 60_000
            else ("<u4", 2 * len(terminals))
        )
        symbols = (np.cumsum(is_used) - 1).astype(symbol_dtype)[token_ids]
        rules = np.empty((0, 2), symbol_dtype)
        lengths = np.ones(len(terminals), TOKEN_ID_DTYPE)
        for passes_left in range(max_passes, 0, -1):
            max_new_rules = (max_symbols - len(lengths)) // min(passes_left, 3)
            symbols, new_rules = _replace_frequent_pairs(
                symbols, len(lengths), max_new_rules
            )
            if not len(new_rules):
                break
            rules = np.concatenate([rules, new_rules])
            lengths = np.concatenate(
                [lengths, lengths[new_rules].sum(axis=1, dtype=TOKEN_ID_DTYPE)]
            )
        index_offsets = arrays.lengths_to_offsets(lengths[symbols])[
            :-1:SYMBOLS_PER_INDEX_ENTRY
        ].astype("<i8")
        return cls(terminals, rules, lengths, index_offsets, symbols)

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions [start, stop), expanding only the symbols that overlap that range."""
        first_entry, last_entry = (
            np.searchsorted(self.marks, [start, stop], side="right") - 1
        )
        symbols = self.symbols[
            first_entry
            * SYMBOLS_PER_INDEX_ENTRY : (last_entry + 1)
            * SYMBOLS_PER_INDEX_ENTRY
        ]
        offsets = self.marks[first_entry] + arrays.lengths_to_offsets(
            self.expansion_lengths[symbols]
        )
        first = np.searchsorted(offsets, start, side="right") - 1
        end = np.searchsorted(offsets, stop)
        symbols = symbols[first:end]
        positions = offsets[first:end] - offsets[first]
        leaves = np.empty(offsets[end] - offsets[first], symbols.dtype)
        while len(symbols):
            leaves[positions] = symbols
            rule_idx = np.flatnonzero(symbols >= len(self.terminals))
            left, right = self.rules.take(
                symbols[rule_idx] - len(self.terminals), axis=0
            ).T
            symbols = np.concatenate([left, right])
            positions = np.concatenate(
                [
                    positions[rule_idx],
                    positions[rule_idx] + self.expansion_lengths[left],
                ]
            )
        return self.terminals[leaves[start - offsets[first] : stop - offsets[first]]]

    def to_fields(self) -> dict[str, int | bytes]:
        """Serialize the grammar to the fields of `GRAMMAR_SCHEMA`. All integers are little-endian."""
        return {
            "symbol_bytes": self.symbols.itemsize,
            **{name: array.tobytes() for name, array in vars(self).items()},
        }

    @classmethod
    def from_fields(cls, fields: dict) -> "Grammar":
        """Deserialize a grammar from the output of `to_fields`."""
        symbol_dtype = f"<u{fields['symbol_bytes']}"
        return cls(
            np.frombuffer(fields["terminals"], TOKEN_ID_DTYPE),
            np.frombuffer(fields["rules"], symbol_dtype).reshape(-1, 2),
            np.frombuffer(fields["expansion_lengths"], TOKEN_ID_DTYPE),
            np.frombuffer(fields["marks"], "<i8"),
            np.frombuffer(fields["symbols"], symbol_dtype),
        )


def _replace_frequent_pairs(
    symbols: np.ndarray, next_symbol: int, max_new_rules: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run one pass and return the shortened sequence and up to `max_new_rules` rules, numbered from `next_symbol`."""
    # Read each pair of adjacent symbols as a single integer of twice the width.
    pairs = np.ndarray(
        len(symbols) - 1, f"<u{2 * symbols.itemsize}", symbols, strides=symbols.itemsize
    ).copy()
    frequent_pairs = _find_frequent_pairs(pairs)[:max_new_rules]
    missing_rank = len(frequent_pairs)
    ranks = _rank_pairs(pairs, frequent_pairs)
    padded_ranks = np.pad(ranks, 1, constant_values=missing_rank)
    positions = np.flatnonzero(
        (ranks < missing_rank)
        & (ranks <= padded_ranks[:-2])
        & (ranks <= padded_ranks[2:])
    )
    # Selected pairs can only overlap in a run of one repeated symbol. Drop every second pair in such runs.
    overlapping = np.flatnonzero(np.diff(positions) == 1)
    _, run_lengths = arrays.find_runs(overlapping - np.arange(len(overlapping)))
    positions = np.delete(
        positions, overlapping[arrays.concat_ranges(0, run_lengths) % 2 == 0] + 1
    )

    selected_ranks = ranks.take(positions)
    keep_rule = (
        np.bincount(selected_ranks, minlength=missing_rank) >= MIN_PAIR_FREQUENCY
    )
    is_replaced = keep_rule.take(selected_ranks)
    positions = positions[is_replaced]
    symbols = symbols.copy()
    symbols[positions] = (
        (next_symbol + np.cumsum(keep_rule) - 1)
        .astype(symbols.dtype)
        .take(selected_ranks[is_replaced])
    )
    keep_symbol = np.ones(len(symbols), bool)
    keep_symbol[positions + 1] = False
    return symbols.compress(keep_symbol), frequent_pairs[keep_rule].view(
        symbols.dtype
    ).reshape(-1, 2)


def _find_frequent_pairs(pairs: np.ndarray) -> np.ndarray:
    """Return the distinct pairs that occur at least MIN_PAIR_FREQUENCY times, most frequent first."""
    sorted_pairs = np.sort(pairs)
    # Each frequent pair produces one run of positions that start MIN_PAIR_FREQUENCY equal values.
    is_long_run = np.pad(
        sorted_pairs[MIN_PAIR_FREQUENCY - 1 :]
        == sorted_pairs[: 1 - MIN_PAIR_FREQUENCY],
        1,
    )
    run_starts, run_ends = np.flatnonzero(np.diff(is_long_run)).reshape(-1, 2).T
    return sorted_pairs[run_starts[np.argsort(run_starts - run_ends, kind="stable")]]


def _rank_pairs(pairs: np.ndarray, frequent_pairs: np.ndarray) -> np.ndarray:
    """Return each pair's index in `frequent_pairs`, or len(frequent_pairs) if it is not found.

    Each lookup is a single probe of a sparse hash table. Collisions are rare and defer the less frequent pair to a
    later pass.
    """
    missing_rank = len(frequent_pairs)
    pair_bits = 8 * pairs.itemsize
    slot_bits = missing_rank.bit_length() + 4

    def hash_to_slots(keys: np.ndarray) -> np.ndarray:
        return keys * (_HASH_MULTIPLIER >> 64 - pair_bits) >> pair_bits - slot_bits

    table = np.full(1 << slot_bits, missing_rank, np.min_scalar_type(missing_rank))
    np.minimum.at(
        table, hash_to_slots(frequent_pairs), np.arange(missing_rank, dtype=table.dtype)
    )
    padded_pairs = np.pad(frequent_pairs, (0, 1))
    ranks = []
    for batch in np.array_split(pairs, len(pairs) // _PAIR_BATCH_SIZE + 1):
        candidates = table.take(hash_to_slots(batch))
        ranks.append(
            np.maximum(
                candidates,
                (padded_pairs.take(candidates) != batch)
                * table.dtype.type(missing_rank),
            )
        )
    return np.concatenate(ranks)
