"""Check that corpus queries with a SQL equivalent match DuckDB's rows and types on sample, edge-case and empty data."""

import pytest

from ordermill.llm import queries, sql
from tests.support import assert_matches_sql


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.benchmark_contamination, sql.BENCHMARK_CONTAMINATION_SQL),
        (queries.near_duplicates, sql.NEAR_DUPLICATES_SQL),
        (queries.repeated_passages, sql.REPEATED_PASSAGES_SQL),
    ],
    ids=["benchmark_contamination", "near_duplicates", "repeated_passages"],
)
def test_query_matches_sql(spark, corpus_dir, query, statement):
    assert_matches_sql(query(spark, corpus_dir), corpus_dir, statement)
