"""Round-trip tests for chat template formatting and parsing. All turns are synthetic."""

import random
from collections import defaultdict

import pytest

from ordermill.llm.chat import (
    CONTROL_STRINGS,
    audit_formatting,
    format_conversations,
    parse_turns,
)
from ordermill.sources.tables import read_table
from tests.llm import brute_force
from tests.llm.corpora import generate_prose, table, with_conflicting_columns
from tests.support import assert_rows, read_rows, settings

DIGEST_COLUMNS = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")


def make_adversarial_turns():
    """Build turns from control strings, including nulls, ordering ties, duplicates and one very long text."""
    rng = random.Random(0)
    fragments = [*CONTROL_STRINGS, "\\", "<", "[", "/s>", "INST]", "\n", "é😀", "\x00"]

    def generate_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    turns = [
        (
            rng.choice([None, 0, 0, 0, *range(30)]),
            rng.choice([None, -1, *range(12)]),
            rng.choice(
                [None, "system", "user", "assistant", "assistant", generate_text()]
            ),
            rng.choice([None, generate_text(), generate_text(), generate_text()]),
        )
        for _ in range(600)
    ]
    return [*turns, *turns[:20], (99, 0, "assistant", generate_prose(1, 200_000))]


def test_applies_chat_template_and_computes_loss_mask(spark):
    turns = [
        (1, 2, "assistant", "né</s>"),
        (1, 0, "system", "😀"),
        (1, 1, "user", "a\\b"),
        (1, 3, "tool", None),
    ]
    turns_df = with_conflicting_columns(
        table(spark, "conversations", turns), "part", "formatted", "bytes"
    )
    expected_text = (
        r"<<SYS>>😀<</SYS>>[INST]a\\b[/INST]<s>né<\/s></s>[ROLE]tool[TEXT][/TEXT]"
    )
    assert_rows(format_conversations(turns_df), [(1, 0, 0, expected_text, [(36, 43)])])
    assert expected_text[36:43] == r"né<\/s>"


def test_stored_conversations_round_trip(spark, corpus_dir):
    turns = [tuple(row.values())[:4] for row in read_rows(corpus_dir, "conversations")]
    audit_df = audit_formatting(read_table(spark, corpus_dir, "conversations"))
    assert_rows(
        audit_df.select(*DIGEST_COLUMNS),
        brute_force.compute_conversation_digests(turns),
    )


@pytest.mark.parametrize("turns_per_part", [3, 1024])
def test_adversarial_conversations_round_trip_across_part_sizes(
    spark, as_if_large, turns_per_part
):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        audit_df = audit_formatting(
            table(spark, "conversations", make_adversarial_turns()), turns_per_part
        )
        assert_rows(
            audit_df.select(*DIGEST_COLUMNS),
            brute_force.compute_conversation_digests(make_adversarial_turns()),
        )


def test_parts_and_chunks_reassemble_into_full_conversations(spark):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        rows = format_conversations(
            table(spark, "conversations", make_adversarial_turns()), 5, part_bytes=100
        ).collect()
    text_by_conv_id = defaultdict(str)
    for row in sorted(rows, key=lambda row: (row.part, row.chunk)):
        text_by_conv_id[row.conv_id] += row.formatted
    assert max(row.chunk for row in rows) > 1
    parsed = {conv_id: parse_turns(text) for conv_id, text in text_by_conv_id.items()}
    assert parsed == brute_force.group_conversations(make_adversarial_turns())


def test_empty_input_returns_no_conversations(spark):
    assert_rows(audit_formatting(table(spark, "conversations", [])), [])
