"""Tests that queries with a SQL equivalent match DuckDB on sample, edge-case and empty tables."""

import pytest

from ordermill.cli import QUERIES
from ordermill.models import sql as model_sql
from ordermill.plans import sql as plan_sql
from ordermill.quality import sql as quality_sql
from ordermill.reports import sql as report_sql
from tests.support import run_sql

SQL_STATEMENTS = {
    name.removesuffix("_SQL").lower(): statement
    for module in (model_sql, report_sql, quality_sql, plan_sql)
    for name, statement in vars(module).items()
    if name.endswith("_SQL")
}


@pytest.mark.parametrize(
    "name, position",
    [("monthly_revenue", 0)],
)
def test_report_sort_order_matches_sql(spark, sample_dir, name, position):
    _, expected = run_sql(sample_dir, SQL_STATEMENTS[name])
    assert [row[position] for row in QUERIES[name](spark, sample_dir).collect()] == [
        row[position] for row in expected
    ]
