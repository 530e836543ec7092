"""Brute-force reference implementations of the corpus operators, over lists of (doc_id, text)."""

import hashlib
import os
import re
import struct
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache
from itertools import combinations

from tokenizers import Tokenizer


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return (text or "").encode().lower().decode()


def ngrams(words, n):
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def crc32(ids):
    return zlib.crc32(pack_token_ids(ids))


@cache
def _tokenizer(file_name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], file_name))


@cache
def token_ids(text, file_name="word_bpe_49k.json"):
    return tuple(_tokenizer(file_name).encode(text or "", add_special_tokens=False).ids)


def pieces(documents, capacity=2048):
    """Split tokenized documents into pieces and return (doc_id, piece, start, length, ids_crc32) rows."""
    rows = []
    for doc_id, text in documents:
        ids = (*token_ids(text), 0)
        for index, start in enumerate(range(0, len(ids), capacity)):
            piece = ids[start : start + capacity]
            rows.append((doc_id, index, start, len(piece), crc32(piece)))
    return rows


def compute_quality_stats(text):
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)."""
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    trigram_counts = Counter(ngrams(words, 3))
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams(words, 3))
        if trigram_counts[ngram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def compute_contamination(documents, benchmark):
    """Return (doc_id, n_words, n_hit, n_items, items_sha256, contaminated) for each document."""

    def normalize_words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    items_by_ngram = defaultdict(set)
    for item_id, text in benchmark:
        words = normalize_words(text)
        for ngram in ngrams(words, min(len(words), 10)) if words else ():
            items_by_ngram[ngram].add(item_id)
    ngram_sizes = set(map(len, items_by_ngram))
    rows = []
    for doc_id, text in documents:
        words = normalize_words(text)
        hit_positions = set()
        matched_items = set()
        for ngram_size in ngram_sizes:
            for start, ngram in enumerate(ngrams(words, ngram_size)):
                if ngram in items_by_ngram:
                    hit_positions.update(range(start, start + ngram_size))
                    matched_items.update(
                        str(item_id) for item_id in items_by_ngram[ngram] - {None}
                    )
        rows.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                len(matched_items),
                sha256(",".join(sorted(matched_items))),
                bool(hit_positions),
            )
        )
    return rows


def near_duplicates(documents, shingle_size, min_similarity):
    """Cluster documents by Jaccard similarity and return (doc_id, n_shingles, component_id, kept) rows."""
    threshold = Fraction(str(min_similarity))
    doc_terms = [(doc_id, split(lower(text))) for doc_id, text in documents]
    doc_terms = [
        (doc_id, set(ngrams(words, min(shingle_size, len(words)))) if words else set())
        for doc_id, words in doc_terms
    ]
    component_ids = {doc_id: doc_id for doc_id, _ in documents}
    for (left_id, left_shingles), (right_id, right_shingles) in combinations(
        [row for row in doc_terms if row[0] is not None and row[1]], 2
    ):
        n_shared = len(left_shingles & right_shingles)
        is_similar = (
            n_shared * threshold.denominator
            >= (len(left_shingles) + len(right_shingles) - n_shared)
            * threshold.numerator
        )
        if is_similar and component_ids[left_id] != component_ids[right_id]:
            root_id, merged_id = sorted(
                (component_ids[left_id], component_ids[right_id])
            )
            component_ids = {
                doc_id: root_id if component_id == merged_id else component_id
                for doc_id, component_id in component_ids.items()
            }
    return [
        (doc_id, len(shingles), component_ids[doc_id], doc_id == component_ids[doc_id])
        for doc_id, shingles in doc_terms
    ]


def without_repeated_passages(documents, ngram_size=13):
    """Remove n-grams that occur under a lower doc_id and return (doc_id, n_words, n_removed, remaining words) rows."""
    first_doc_by_ngram, rows = {}, []
    for doc_id, text in documents:
        for ngram in ngrams(split(text), ngram_size) if doc_id is not None else ():
            first_doc_by_ngram[ngram] = min(
                doc_id, first_doc_by_ngram.get(ngram, doc_id)
            )
    for doc_id, text in documents:
        words, removed_positions = split(text), set()
        for start, ngram in enumerate(
            ngrams(words, ngram_size) if doc_id is not None else ()
        ):
            if first_doc_by_ngram[ngram] < doc_id:
                removed_positions.update(range(start, start + ngram_size))
        rows.append(
            (
                doc_id,
                len(words),
                len(removed_positions),
                [
                    word
                    for index, word in enumerate(words)
                    if index not in removed_positions
                ],
            )
        )
    return rows


def find_base_pii(text):
    """Return (kind, start, end) spans of emails, IP addresses, cards and phone numbers, ordered by start then kind."""

    def extract_digits(match):
        return [int(character) for character in match if character.isdigit()]

    def is_luhn_valid(digits):
        return (
            sum(
                sum(divmod(digit * (1 + index % 2), 10))
                for index, digit in enumerate(digits[::-1])
            )
            % 10
            == 0
        )

    detectors = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda match: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: 12 <= len(extract_digits(match)) <= 19
            and is_luhn_valid(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        if kind != "email" or "@" in (text or "")
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def jump_hash(key, n_shards):
    key, shard, next_shard = key % 2**64, -1, 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2.0**31 / ((key >> 33) + 1)))
    return shard


def group_conversations(turns):
    """Group (conv_id, turn, role, text) rows into an ordered list of (role, text) turns per conv_id."""
    normalized_turns = [
        (conv_id, turn, role or "", text or "") for conv_id, turn, role, text in turns
    ]
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(
        normalized_turns, key=lambda row: (row[1] is not None, row[1] or 0, *row[2:])
    ):
        conversations[conv_id].append((role, text))
    return dict(conversations)


def compute_conversation_digests(turns):
    """Return (conv_id, n_turns, turns_sha256, loss_chars, loss_sha256) for each conversation."""
    rows = []
    for conv_id, messages in group_conversations(turns).items():
        loss_text = "".join(text for role, text in messages if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        rows.append(
            (
                conv_id,
                len(messages),
                sha256(transcript),
                len(loss_text),
                sha256(loss_text),
            )
        )
    return rows
