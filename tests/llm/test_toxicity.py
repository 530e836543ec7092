"""Tests for toxicity scoring. The insults and their obfuscated spellings are synthetic test data."""

import zlib
from statistics import mean

import pytest

from ordermill.llm import queries
from ordermill.llm.lexicon import normalize_texts, fold_term
from ordermill.llm.toxicity import (
    SEED_TERMS,
    ToxicityModel,
    fit_toxicity_model,
    score_toxicity,
)
from ordermill.sources.tables import read_table
from tests.llm.corpora import (
    create_documents_df,
    replace_random_words,
    generate_prose,
    read_documents,
    table,
    with_conflicting_columns,
    generate_words,
    write_corpus,
)
from tests.support import assert_rows

MODEL = ToxicityModel(
    {"idiot*": 3.0, "idiots": 4.0, "trash": 2.0, "Shut up": 2.0},
    exceptions=["trash can"],
)


def collect_toxicity_scores(spark, texts, model=MODEL):
    return (
        score_toxicity(create_documents_df(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )


def make_toxic_corpus():
    """Return documents and labels where every fifth document contains a synthetic toxic term."""
    rows = [
        (doc_id, generate_prose(doc_id, 60) + " grrxq" * 2 * (doc_id % 5 == 0))
        for doc_id in range(200)
    ]
    return rows, [(doc_id, None, int(doc_id % 5 == 0)) for doc_id in range(200)]


@pytest.mark.parametrize(
    "disguised",
    [
        "STUPID",
        "5tup1d",
        "$tup!d",
        "ѕtuріԁ",
        "ｓｔｕｐｉｄ",
        "𝐬𝐭𝐮𝐩𝐢𝐝",
        "stu\u200bpi\u0334d",
    ],
)
def test_normalizes_obfuscated_spellings(disguised):
    assert normalize_texts([f"So...  {disguised}!!!", "", "?"]) == [
        " so stupid ",
        " ",
        " ",
    ]


def test_terms_match_whole_words_stems_and_phrases_but_not_inside_exceptions(spark):
    texts = [
        "tr4sh, trash",
        "trashy",
        "idiotic idiots",
        "shut\n\nUP",
        "the Trash can holds trash",
        "shut",
        "up",
    ]
    expected = [
        ["trash", "trash"],
        [],
        ["idiot*", "idiots"],
        ["shut up"],
        ["trash"],
        [],
        [],
    ]
    assert [
        row.toxic_terms for row in collect_toxicity_scores(spark, texts)
    ] == expected


def test_score_increases_with_term_weight_and_decreases_with_text_length(spark):
    texts = ["idiots", "trash", f"trash {generate_prose(1, 900)}", "a", "", None]
    high_weight, low_weight, long_doc, clean, empty, null = collect_toxicity_scores(
        spark, texts
    )
    assert (
        1
        > high_weight.score
        > low_weight.score
        > long_doc.score
        > clean.score
        == empty.score
        == null.score
        > 0
    )


def test_overwrites_output_columns_and_preserves_extra_columns(spark):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [(1, "trash")]),
        "score",
        "toxic_terms",
        "label",
        "fold",
    )
    model = fit_toxicity_model(
        docs_df, table(spark, "labels", [(1, None, 1)]), seed_terms=()
    )
    assert_rows(
        score_toxicity(docs_df, model).select("toxic_terms", "label"), [([], "extra")]
    )


def test_falls_back_to_seed_terms_without_labels(spark):
    model = fit_toxicity_model(
        create_documents_df(spark, []), table(spark, "labels", [])
    )
    assert set(model.weights) == set(map(fold_term, SEED_TERMS))
    toxic, clean = collect_toxicity_scores(
        spark, ["you stup1d m0ron", "soap scum is hard to remove"], model
    )
    assert toxic.score > 0.7 > 0.1 > clean.score


def test_learns_toxic_terms_without_overfitting_to_near_duplicates(spark):
    rows, labels = make_toxic_corpus()
    template_words = [word + "qq" for word in generate_words("copied", 200)] + [
        "grrxq"
    ] * 4
    rows += [
        (doc_id, replace_random_words(template_words, doc_id, 1))
        for doc_id in range(200, 260)
    ]
    labels += [(doc_id, None, 1) for doc_id in range(200, 260)]
    model = fit_toxicity_model(
        create_documents_df(spark, rows), table(spark, "labels", labels), seed_terms=()
    )
    toxic, clean = collect_toxicity_scores(
        spark,
        [f"{generate_prose(999, 60)} GRRXQ grrxq", " ".join(template_words[:200])],
        model,
    )
    assert toxic.score > 0.7 > 0.1 > clean.score


def test_scores_every_document(spark, corpus_dir):
    rows = queries.toxicity_scores(spark, corpus_dir).collect()
    assert sorted(map(str, (row.doc_id for row in rows))) == sorted(
        str(row[0]) for row in read_documents(corpus_dir)
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    assert all(
        row.held_out
        == (row.doc_id is not None and zlib.crc32(b"%d" % row.doc_id) % 3 == 1)
        for row in rows
    )


def test_held_out_labels_do_not_affect_scores(spark, tmp_path_factory):
    rows, labels = make_toxic_corpus()
    flipped_labels = [
        (doc_id, None, toxic ^ (zlib.crc32(b"%d" % doc_id) % 3 == 1))
        for doc_id, _, toxic in labels
    ]
    baseline_df, flipped_df = (
        queries.toxicity_scores(
            spark,
            write_corpus(
                tmp_path_factory.mktemp("labelled"), documents=rows, labels=label_rows
            ),
        )
        for label_rows in (labels, flipped_labels)
    )
    assert_rows(baseline_df, flipped_df.collect())


def test_held_out_precision_and_recall(spark, full_dir):
    scored_df = queries.toxicity_scores(spark, full_dir).filter("held_out")
    rows = scored_df.join(read_table(spark, full_dir, "labels"), "doc_id").collect()
    assert mean(row.toxic for row in rows if row.predicted) >= 0.97
    # Corrupted texts keep their toxic label even when no toxic term remains, so measure recall on intact texts only.
    assert mean(row.predicted for row in rows if row.toxic and row.quality) >= 0.95
