"""Rendering conversations as training text with a loss mask, and parsing that text back into turns.

    <<SYS>>system text<</SYS>>[INST]user text[/INST]<s>assistant text</s>[ROLE]other role[TEXT]its text[/TEXT]

Texts and roles are escaped by doubling backslashes and inserting a backslash after the first character of each
control string, so content cannot close its own turn or inject another. Batches are rendered column by column:
offsets are computed from segment lengths, then markers and contents are scattered into a single Arrow buffer.
"""

import hashlib
import re
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, lit, octet_length

from ordermill.llm import arrays
from ordermill.llm.columns import sanitize_text
from ordermill.llm.execution import (
    SLICE_BYTES,
    SPANS_TYPE,
    Columns,
    find_key_runs,
    map_batches,
    rebatch_by_group,
)
from ordermill.operators.lookup import lookup_join
from ordermill.sources.scratch import materialize

# Opening and closing turn markers, by role.
ROLE_MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
# Markers for any other role: role name prefix, text prefix and text suffix.
FALLBACK_ROLE_MARKERS = ("[ROLE]", "[TEXT]", "[/TEXT]")
CONTROL_STRINGS = (
    *(marker for pair in ROLE_MARKERS.values() for marker in pair),
    *FALLBACK_ROLE_MARKERS,
)
LOSS_ROLE = "assistant"
TURNS_PER_PART = 1024
PART_BYTES = 32 << 20

_CONTROL_PATTERN = re.compile(f"({'|'.join(map(re.escape, CONTROL_STRINGS))})")
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_FORMATTED_SCHEMA = (
    f"conv_id long, part long, chunk long, formatted string, loss_spans {SPANS_TYPE}"
)
_AUDIT_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def format_conversations(
    turns: DataFrame, turns_per_part: int = TURNS_PER_PART, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Render rows of (conv_id, turn, role, text) as conv_id, part, chunk, formatted and loss_spans.

    `loss_spans` holds the code point range (end exclusive) of each assistant text in `formatted`. A typical
    conversation produces one row. To spread long conversations across tasks, a new part starts every
    `turns_per_part` turn numbers, and a part larger than `part_bytes` may be split into chunks. Concatenate the
    rows in (part, chunk) order to get the full conversation.

    A null text or role is treated as empty. Null turn numbers sort first, ties are broken by role and then text,
    and duplicate rows are kept. Rows with a null conv_id form one conversation. Other columns are ignored, and
    empty input produces empty output.
    """

    def render_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        last_key, last_chunk = None, 0
        for batch in rebatch_by_group(
            batches, ("conv_id", "part"), "bytes", SLICE_BYTES, part_bytes
        ):
            part_starts, _ = find_key_runs(batch, "conv_id", "part")
            keys = batch.select(["conv_id", "part"]).take(part_starts)
            chunk_ids = np.zeros(len(part_starts), np.int64)
            chunk_ids[0] = last_chunk + 1 if keys[:1].to_pylist() == last_key else 0
            last_key = keys[-1:].to_pylist()
            last_chunk = chunk_ids[-1]
            rendered = _render_conversations(
                batch["role"], batch["text"], np.append(part_starts, len(batch))
            )
            yield {
                "conv_id": keys["conv_id"],
                "part": keys["part"],
                "chunk": chunk_ids,
                **rendered,
            }

    sanitized_df = turns.select(
        col("conv_id").cast("long"),
        _part_index(turns_per_part).alias("part"),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )
    sorted_df = sanitized_df.repartition("conv_id", "part").sortWithinPartitions(
        *sanitized_df.columns
    )
    sized_df = sorted_df.withColumn(
        "bytes",
        octet_length("role")
        + octet_length("text")
        + len("".join(FALLBACK_ROLE_MARKERS)),
    )
    return map_batches(sized_df, render_parts, _FORMATTED_SCHEMA)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse rendered text into (role, text) turns."""
    role_by_marker = {opening: role for role, (opening, _) in ROLE_MARKERS.items()}
    _, *segments = _CONTROL_PATTERN.split(formatted)
    turns = []
    for marker, content in batched(segments, 2):
        if marker == FALLBACK_ROLE_MARKERS[0]:
            role_by_marker[FALLBACK_ROLE_MARKERS[1]] = unescape(content)
        elif marker in role_by_marker:
            turns.append((role_by_marker[marker], unescape(content)))
    return turns


def unescape(content: str) -> str:
    """Remove the backslash escaping added during rendering."""
    return _ESCAPE_PATTERN.sub(r"\1", content)


def audit_formatting(
    turns: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Render conversations, parse the output and compute checksums for validation against the source.

    Returns, per conv_id: n_turns; turns_sha256, over each turn's role and text, each followed by a line feed;
    loss_chars and loss_sha256, over the unescaped text in the loss mask; and formatted_chars. Only multipart
    conversations are shuffled a second time, and they are hashed incrementally, one part at a time.
    """
    turns = turns.select("conv_id", "turn", "role", "text")
    part = _part_index(turns_per_part)
    has_id = col("conv_id").isNotNull()
    split_flags = turns.groupBy("conv_id").agg(
        (F.min(part) < F.max(part)).alias("is_split")
    )
    split_ids = materialize(split_flags.filter("is_split").select("conv_id"))
    if split_ids.isEmpty():
        return map_batches(
            format_conversations(turns, turns_per_part), _audit_batches, _AUDIT_SCHEMA
        )
    unsplit_df = format_conversations(
        lookup_join(turns.filter(has_id), split_ids, "conv_id", "left_anti"),
        turns_per_part,
    )
    split_turns = lookup_join(turns, split_ids, "conv_id", "left_semi").unionByName(
        turns.filter(~has_id)
    )
    parts = format_conversations(split_turns, turns_per_part).repartition("conv_id")
    sorted_parts = parts.sortWithinPartitions("conv_id", "part", "chunk")
    return map_batches(unsplit_df, _audit_batches, _AUDIT_SCHEMA).union(
        map_batches(sorted_parts, _audit_batches, _AUDIT_SCHEMA)
    )


def _part_index(turns_per_part: int) -> Column:
    return floor(greatest("turn", lit(0)) / turns_per_part)


def _escape(contents: pa.Array) -> pa.Array:
    contents = pc.replace_substring(contents, "\\", "\\\\")
    for control in CONTROL_STRINGS:
        contents = pc.replace_substring(
            contents, control, f"{control[0]}\\{control[1:]}"
        )
    return contents


def _render_conversations(
    roles: pa.Array, texts: pa.Array, turn_offsets: np.ndarray
) -> Columns:
    """Build the `formatted` and `loss_spans` columns for the conversations delimited by `turn_offsets`."""
    markers = [
        *(("", opening, closing) for opening, closing in ROLE_MARKERS.values()),
        FALLBACK_ROLE_MARKERS,
    ]
    role_ids = (
        pc.index_in(roles, pa.array(list(ROLE_MARKERS), roles.type))
        .fill_null(len(ROLE_MARKERS))
        .to_numpy()
    )
    turn_ids = np.arange(len(roles))
    name_prefixes, text_prefixes, text_suffixes = map(pa.array, zip(*markers))
    names = _escape(pc.if_else(role_ids == len(ROLE_MARKERS), roles, ""))
    # Each turn has five segments, each given as (string values, per-turn indices into those values).
    segments = [
        (name_prefixes, role_ids),
        (names, turn_ids),
        (text_prefixes, role_ids),
        (_escape(texts), turn_ids),
        (text_suffixes, role_ids),
    ]
    text_segment = 3

    byte_lengths = np.column_stack(
        [pc.binary_length(strings).to_numpy()[indices] for strings, indices in segments]
    )
    byte_offsets = arrays.lengths_to_offsets(byte_lengths.ravel())
    buffer = pa.allocate_buffer(int(byte_offsets[-1]))
    output = np.frombuffer(buffer, np.uint8)
    for i, (strings, indices) in enumerate(segments):
        data, starts = arrays.get_string_buffers(strings)
        sources = starts[indices]
        targets = byte_offsets[i : -1 : len(segments)]
        sizes = byte_lengths[:, i]
        # Each copied byte needs an 8-byte index, so scatter long conversations in slices to limit memory use.
        for rows in arrays.slice_by_weight(sizes, SLICE_BYTES):
            output[arrays.concat_ranges(targets[rows], sizes[rows])] = data[
                arrays.concat_ranges(sources[rows], sizes[rows])
            ]

    char_lengths = np.column_stack(
        [pc.utf8_length(strings).to_numpy()[indices] for strings, indices in segments]
    )
    char_offsets = arrays.lengths_to_offsets(char_lengths.ravel())
    loss_turns = np.flatnonzero(role_ids == list(ROLE_MARKERS).index(LOSS_ROLE))
    first_turns = turn_offsets[
        np.searchsorted(turn_offsets, loss_turns, side="right") - 1
    ]
    loss_starts = (
        char_offsets[loss_turns * len(segments) + text_segment]
        - char_offsets[first_turns * len(segments)]
    )
    loss_ends = loss_starts + char_lengths[loss_turns, text_segment]
    return {
        "formatted": arrays.binary_array(
            buffer, byte_offsets[turn_offsets * len(segments)]
        ),
        "loss_spans": arrays.span_list_array(
            loss_starts, loss_ends, np.searchsorted(loss_turns, turn_offsets)
        ),
    }


def _audit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    audits = (
        _audit_conversation(conv_id, parts)
        for conv_id, parts in groupby(rows, itemgetter("conv_id"))
    )
    return (
        pa.RecordBatch.from_pylist(list(audit_batch))
        for audit_batch in batched(audits, 4096)
    )


def _audit_conversation(conv_id: int | None, parts: Iterator[dict]) -> dict:
    audit = {"conv_id": conv_id, "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    for part in parts:
        formatted = part["formatted"]
        turns = parse_turns(formatted)
        loss_text = "".join(
            unescape(formatted[span["start"] : span["end"]])
            for span in part["loss_spans"]
        )
        turns_hash.update("".join(f"{role}\n{text}\n" for role, text in turns).encode())
        loss_hash.update(loss_text.encode())
        audit["n_turns"] += len(turns)
        audit["loss_chars"] += len(loss_text)
        audit["formatted_chars"] += len(formatted)
    return {
        **audit,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
