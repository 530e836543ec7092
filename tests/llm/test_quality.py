"""Tests that rule statistics are exact and isolation forests reject low-quality text but keep unusual prose."""

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from ordermill.llm import queries
from ordermill.llm.isolation_forest import IsolationForest
from ordermill.llm.quality import (
    fit_quality_model,
    classify_quality,
    remove_low_quality,
    add_rule_statistics,
)
from ordermill.sources.tables import read_table
from tests.llm import brute_force
from tests.llm.corpora import (
    create_documents_df,
    generate_prose,
    read_documents,
    table,
    with_conflicting_columns,
    generate_words,
)
from tests.support import assert_rows

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def generate_corrupted_text(seed):
    """Generate pipe-delimited words for odd seeds, or uppercase words separated by "!! " for even seeds."""
    return (
        " | ".join(generate_words(seed, 90))
        if seed % 2
        else "!! ".join(generate_words(seed, 90)).upper()
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            doc_id,
            (
                generate_corrupted_text(doc_id)
                if doc_id < 20
                else generate_prose(doc_id, 60 + doc_id)
            ),
        )
        for doc_id in range(200)
    ]
    labels = [(doc_id, int(doc_id >= 20)) for doc_id in range(200)]
    return fit_quality_model(
        create_documents_df(spark, rows),
        table(spark, "labels", labels),
        max_training_rows=100,
    )


def test_statistics_match_brute_force(spark, corpus_dir):
    classified_df = queries.quality_verdicts(spark, corpus_dir)
    expected = [
        (doc_id, *brute_force.compute_quality_stats(text))
        for doc_id, text in read_documents(corpus_dir)
    ]
    assert_rows(classified_df.select("doc_id", *BASE_COLUMNS), expected)
    assert classified_df.filter("kept IS NULL OR (kept AND base_failed)").isEmpty()


def test_base_rules_fail_just_past_thresholds(spark):
    def make_text(num_repeated, num_unique):
        return " ".join(
            [f"r{n}" for n in range(num_repeated)] * 2
            + [f"u{n}" for n in range(num_unique)]
        )

    texts = [make_text(0, 49), make_text(0, 50), make_text(15, 30), make_text(15, 29)]
    stats_df = add_rule_statistics(create_documents_df(spark, enumerate(texts))).select(
        "doc_id", "n_repeat_words", "base_failed"
    )
    assert_rows(stats_df, [(0, 0, True), (1, 0, False), (2, 30, False), (3, 30, True)])


def test_isolation_forest_detects_outliers_even_in_zero_variance_feature():
    training_data = np.column_stack(
        [np.random.default_rng(0).normal(0.5, 0.02, 500), np.zeros(500)]
    )
    forest = IsolationForest.grow(training_data, seed=0)
    inlier_score, near_inlier_score, *outlier_scores = forest.anomaly_scores(
        np.array([[0.5, 0], [0.5, 0.001], [0.9, 0], [0.5, 0.4]])
    )
    assert min(outlier_scores) > 1.2 * max(inlier_score, near_inlier_score)


def test_rejects_corrupted_text_and_keeps_unusual_prose(spark, model):
    line = " ".join(generate_words(1, 12))
    texts = [
        generate_corrupted_text(1001),
        generate_corrupted_text(1002),
        generate_prose(1003, 300) + " R&D #1",
        f"{line}\n{line}\n{generate_prose(1004, 70)} 20240131",
        None,
    ]
    classified_df = classify_quality(
        create_documents_df(spark, enumerate(texts)), model
    ).select("doc_id", "rejected_for", "kept")
    reasons = ["characters", "characters", None, None, "base_rules"]
    assert_rows(
        classified_df,
        [(doc_id, reason, reason is None) for doc_id, reason in enumerate(reasons)],
    )


def test_classification_overwrites_conflicting_columns_and_filtering_preserves_them(
    spark, model
):
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark, [(1, generate_prose(1, 80)), (2, generate_corrupted_text(2))]
        ),
        "kept",
        "N_WORDS",
        "label",
    )
    classified_df = classify_quality(docs_df, model).select("kept", "n_words", "label")
    assert_rows(classified_df, [(True, 80, "extra"), (False, 90, "extra")])
    assert_rows(
        remove_low_quality(docs_df, model), [(1, generate_prose(1, 80), *["extra"] * 4)]
    )


def test_falls_back_to_base_rules_without_negative_examples(spark):
    docs_df = create_documents_df(
        spark,
        [
            (1, generate_prose(1, 80)),
            (2, generate_prose(2, 80)),
            (3, generate_corrupted_text(3)),
        ],
    )
    assert (
        fit_quality_model(
            docs_df, table(spark, "labels", [(1, 1), (2, 1), (3, None)])
        ).thresholds
        == {}
    )


def test_held_out_predictions_match_labels(spark, sample_dir):
    docs_df, labels_df = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 2 == 0
    classified_df = classify_quality(
        docs_df, fit_quality_model(docs_df, labels_df.filter(~is_held_out))
    ).filter("NOT base_failed")
    is_correct = (col("kept") == (col("quality") == 1)).cast("int")
    assert (
        classified_df.join(labels_df.filter(is_held_out), "doc_id")
        .agg(avg(is_correct))
        .first()[0]
        >= 0.99
    )
