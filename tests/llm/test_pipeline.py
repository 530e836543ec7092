"""Tests for each corpus pipeline stage. The injected low-quality text, duplicates and PII are synthetic."""

import pytest

import corpus_pipeline
from ordermill.sources.scratch import materialize
from ordermill.sources.tables import read_table
from tests.llm import brute_force
from tests.llm.corpora import (
    replace_random_words,
    make_edge_case_documents,
    generate_prose,
    with_conflicting_columns,
    generate_words,
    write_corpus,
)
from tests.support import assert_rows


def test_each_stage_removes_or_masks_its_injected_records(spark, tmp_path):
    texts = {doc_id: generate_prose(doc_id, 150) for doc_id in range(60)}
    question = " ".join(generate_words("question", 15))
    texts |= {
        doc_id: " | ".join(generate_words(doc_id, 80)) for doc_id in range(60, 66)
    } | {66: "too short", 67: None}
    texts |= {70: texts[1], 71: replace_random_words(texts[2].split(), 71, 2)}
    texts |= {
        80: f"{generate_prose(80, 90)} {question}",
        90: f"{generate_prose(90, 90)} ada@example.org",
    }
    rows = [
        (doc_id, text, "xx", "test", len(text or "")) for doc_id, text in texts.items()
    ]
    labels = [(doc_id, int(doc_id < 60)) for doc_id in range(20, 64)]
    data_dir = write_corpus(
        tmp_path, documents=rows, labels=labels, benchmark=[(1, question)]
    )

    docs_df = read_table(spark, data_dir, "documents")
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [range(60, 68), (70, 71), (80,)]
    ):
        docs_df, rows = materialize(stage(spark, docs_df, data_dir)), [
            row for row in rows if row[0] not in dropped_ids
        ]
        assert_rows(docs_df, rows)
    masked_text = f"{generate_prose(90, 90)} [EMAIL]"
    rows[-1] = (90, masked_text, "xx", "test", len(masked_text))
    assert_rows(corpus_pipeline.mask_personal_data(spark, docs_df, data_dir), rows)
    packed_df = corpus_pipeline.run(spark, data_dir).select(
        "doc_id", "piece", "start", "length", "ids_crc32"
    )
    assert_rows(packed_df, brute_force.pieces([row[:2] for row in rows]))


@pytest.mark.parametrize(
    "name, doc_ids",
    [
        ("quality_rules", [-5, 8, 11, 12, 13, 13, 14, 14, 15, 1 << 62, None]),
        ("near_dedup", [-5, 1, 2, 3, 4, *range(6, 16), None, None]),
        (
            "decontamination",
            [-5, 1, 2, 3, 6, 7, 9, 13, 13, 14, 15, 1 << 62, None, None],
        ),
        ("pii", [doc_id for doc_id, _ in make_edge_case_documents()]),
    ],
)
def test_stages_handle_edge_case_rows_and_preserve_schema(
    spark, odd_corpus_dir, tmp_path, name, doc_ids
):
    docs_df = with_conflicting_columns(read_table(spark, odd_corpus_dir, "documents"))
    unlabelled_dir = write_corpus(
        tmp_path, benchmark=read_table(spark, odd_corpus_dir, "benchmark").collect()
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, unlabelled_dir)
    assert result_df.dtypes == docs_df.dtypes
    assert_rows(result_df.select("doc_id"), zip(doc_ids))


def test_packing_handles_edge_case_rows(spark, odd_corpus_dir):
    docs_df = with_conflicting_columns(read_table(spark, odd_corpus_dir, "documents"))
    packed_df = corpus_pipeline.pack(spark, docs_df, odd_corpus_dir).select(
        "doc_id", "piece", "start", "length", "ids_crc32"
    )
    assert_rows(packed_df, brute_force.pieces(make_edge_case_documents()))


def test_empty_corpus_returns_no_pieces(spark, empty_corpus_dir):
    assert_rows(corpus_pipeline.run(spark, empty_corpus_dir), [])
