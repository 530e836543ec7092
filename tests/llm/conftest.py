"""Data directory fixtures for the corpus operator tests."""

import pytest

from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    make_edge_case_benchmark,
    make_edge_case_documents,
    write_corpus,
)


@pytest.fixture(scope="session")
def odd_corpus_dir(spark, tmp_path_factory):
    labels = [
        (8, 1, 0),
        (11, 1, 1),
        (11, 1, 1),
        (12, 0, None),
        (13, None, 0),
        (14, 1, 0),
        (14, 0, 1),
        (None, 1, 1),
    ]
    turns = [
        (1, 0, "user", None),
        (1, 0, None, ""),
        *[(None, None, "assistant", "made up")] * 2,
    ]
    tables = {
        "documents": make_edge_case_documents(),
        "benchmark": make_edge_case_benchmark(),
        "labels": labels,
        "conversations": turns,
    }
    return write_corpus(
        tmp_path_factory.mktemp("odd"), CONFLICTING_COLUMN_NAMES, **tables
    )


@pytest.fixture(scope="session")
def empty_corpus_dir(spark, tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("nothing"))


@pytest.fixture(params=["sample", "odd_corpus", "empty_corpus"])
def corpus_dir(request):
    """Parametrize over all corpora. The edge-case one has extra columns in every table and uses large-table plans."""
    if request.param == "odd_corpus":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")
