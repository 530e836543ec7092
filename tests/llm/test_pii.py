"""Tests for PII detection and masking. All addresses, numbers and credentials are synthetic."""

import random
import re

from pyspark.sql.functions import col, lit

from ordermill.llm import queries
from ordermill.llm.pii import find_pii, mask_pii
from tests.llm import brute_force
from tests.llm.corpora import (
    create_documents_df,
    read_documents,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_executed_plan


def collect_pii_spans(spark, texts):
    return [
        row.pii
        for row in find_pii(create_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    ]


def collect_masked_texts(spark, texts):
    return [
        text
        for _, text in sorted(
            mask_pii(create_documents_df(spark, enumerate(texts))).collect()
        )
    ]


def test_base_spans_match_brute_force(spark, corpus_dir):
    pii_df = queries.personal_data(spark, corpus_dir)
    expected = []
    for doc_id, text in read_documents(corpus_dir):
        spans = brute_force.find_base_pii(text)
        counts = [
            sum(span[0] == kind for span in spans) for kind in queries.BASE_PII_KINDS
        ]
        expected.append(
            (
                doc_id,
                *counts,
                brute_force.sha256(
                    ",".join(":".join(map(str, span)) for span in spans)
                ),
            )
        )
    assert_rows(pii_df.drop("spans"), expected)
    assert not re.search("Python|Arrow|Pandas|Exchange", get_executed_plan(pii_df))


def test_linear_time_patterns_match_reference_patterns(spark):
    rng = random.Random(0)
    numbers = ["25", "256", "1.2", "007.", "4111111111111111", "0000 ", "+1 555"]
    fragments = [*"a@._-+ ()0😀\n", "a@b.c", *numbers, "version "]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(3000)]
    actual = [
        [span[:3] for span in spans if span.kind in queries.BASE_PII_KINDS]
        for spans in collect_pii_spans(spark, texts)
    ]
    assert actual == [brute_force.find_base_pii(text) for text in texts]


def test_masking_validates_checksums_and_context(spark):
    cases = {
        "4111 1111 1111 1111, 4111 1111 1111 1112": "[CARD], 4111 1111 1111 1112",
        "GB82 WEST 1234 5698 7654 32 BIC": "[IBAN] BIC",
        "DE89370400440532013000 not DE88370400440532013000": "[IBAN] not DE88370400440532013000",
        "SSN: 123-45-6789": "SSN: [SSN]",
        "part 123-45-6789": "part 123-45-6789",
        "SSN: 000-45-6789": "SSN: 000-45-6789",
        "call 212-555-0100 or (212) 555-0101": "call [NATIONAL_PHONE] or [NATIONAL_PHONE]",
        "size 212-555-0100": "size 212-555-0100",
        'api_key = "a1b2c3d4e5f6a7b8c9d0e1f2"': 'api_key = "[SECRET]"',
        "commit a1b2c3d4e5f6a7b8c9d0e1f2": "commit a1b2c3d4e5f6a7b8c9d0e1f2",
        "192.0.2.17 4111111111111111": "[IP] [ADJACENT_CARD]",
        "\ufeff😀 +1 (212) 555-0100\ufeff é@ x@192.0.2.1!": "\ufeff😀 [PHONE]\ufeff é@ [EMAIL]!",
        "": "",
        None: None,
    }
    assert collect_masked_texts(spark, cases) == list(cases.values())


def test_context_adjusts_score_without_dropping_base_spans(spark):
    spans_by_doc = collect_pii_spans(
        spark,
        ["host 192.0.2.1", "at 192.0.2.1", "version 192.0.2.1", "+1 (212) 555-0100"],
    )
    expected = [[("ip", 1.0)], [("ip", 0.7)], [("ip", 0.5)], [("phone", 0.7)]]
    assert [
        [(span.kind, span.score) for span in spans] for spans in spans_by_doc
    ] == expected


def test_handles_long_character_runs_and_many_spans(spark):
    runs = ["1" * 500_000, "1 " * 250_000, "a" * 500_000 + "@", "+1" + "(" * 500_000]
    texts = [*runs, "a@" + "b." * 250_000 + "c", "é a@b.c " * 30_000]
    assert collect_masked_texts(spark, texts) == [
        *runs,
        "[EMAIL]",
        "é [EMAIL] " * 30_000,
    ]


def test_handles_invalid_utf8_and_extra_columns(spark):
    docs_df = spark.range(1).select(
        col("id").alias("doc_id"), lit(b"\xff a@b.c").cast("string").alias("text")
    )
    docs_df = with_conflicting_columns(docs_df, "pii")
    assert_rows(find_pii(docs_df).select("pii"), [([("email", 2, 7, 0.8)],)])
    assert_rows(mask_pii(docs_df), [(0, "� [EMAIL]", "extra", "extra")])
