"""Tests that contamination detection is exact regardless of benchmark chunking or hash collisions."""

import numpy as np
import pyarrow as pa

from ordermill.llm import decontamination, queries
from ordermill.llm.decontamination import (
    find_contamination,
    remove_contaminated_documents,
    remove_contaminated_spans,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_benchmark,
    make_edge_case_documents,
    read_documents,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_executed_plan, read_rows

QUESTION = "What is the sum of two and two, in words? Answer briefly."


def test_contamination_matches_brute_force(spark, corpus_dir):
    benchmark = [
        (row["item_id"], row["text"]) for row in read_rows(corpus_dir, "benchmark")
    ]
    expected = brute_force.compute_contamination(read_documents(corpus_dir), benchmark)
    assert_rows(queries.benchmark_contamination(spark, corpus_dir), expected)


def test_corpus_is_not_shuffled(spark, sample_dir):
    assert "Exchange" not in get_executed_plan(
        queries.benchmark_contamination(spark, sample_dir)
    )


def test_chunked_broadcast_matches_single_broadcast(spark):
    docs_df = create_documents_df(spark, make_edge_case_documents())
    benchmark_df = table(spark, "benchmark", make_edge_case_benchmark())
    expected = find_contamination(docs_df, benchmark_df).collect()
    assert_rows(
        find_contamination(docs_df, benchmark_df, broadcast_text_bytes=150), expected
    )


def test_removes_contaminated_spans_or_documents(spark):
    nine_word_prefix = "what is the sum of two and two in"
    rows = [
        (1, f"Intro.\n{QUESTION.upper()}\nOutro"),
        (2, nine_word_prefix),
        (3, "words"),
        (4, None),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows).coalesce(1).sortWithinPartitions("doc_id"),
        "n_hit",
    )
    benchmark_df = table(spark, "benchmark", [(1, QUESTION)])
    extra_values = ("extra", "extra")
    clean_rows = [(*row, *extra_values) for row in rows[1:]]
    assert_rows(remove_contaminated_documents(docs_df, benchmark_df), clean_rows)
    assert_rows(
        remove_contaminated_spans(docs_df, benchmark_df),
        [(1, "Intro.\n.\nOutro", *extra_values), *clean_rows],
    )
    contaminated_df = (
        find_contamination(docs_df, benchmark_df)
        .filter("n_hit > 0")
        .select("n_hit", "hit_spans", "item_ids")
    )
    assert_rows(contaminated_df, [(12, [(1, 13)], ["1"])])


def test_matches_are_exact_when_all_hashes_collide(monkeypatch):
    monkeypatch.setattr(
        decontamination,
        "window_hashes",
        lambda hashes, width: np.zeros(max(len(hashes) - width + 1, 0), np.uint64),
    )
    index = decontamination.BenchmarkIndex(
        pa.table({"item_id": ["7", "8"], "text": ["a b c d", "x y z"]}), 3
    )
    empty_spans = pa.array(
        [[], []], pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    )
    matches = index.mark(pa.array(["q b c d q", "c b a x y"]), empty_spans)
    assert (matches["n_hit"].tolist(), matches["item_ids"].to_pylist()) == (
        [3, 0],
        [["7"], []],
    )
