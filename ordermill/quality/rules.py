"""User-defined checks, stored as rows of a rules table."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import batched

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql.functions import bool_and, col, sha2, struct, to_json, when

from ordermill.operators.combine import union_all
from ordermill.quality.checks import Check, Suite
from ordermill.quality.evaluation import run_suites
from ordermill.sources.scratch import materialize
from ordermill.sources.tables import create_small_df

RULES_SCHEMA = (
    "rule_id bigint, suite_name string, table_name string, check_type string, column_name string, "
    "min_value double, max_value double, value_set array<string>, regex string, severity string"
)
# Each check adds to the query plan, so limit how many run at a time to bound the plan size.
CHECKS_PER_CHUNK = 200

_CHECK_CONFIG_COLUMNS = (
    "table_name",
    "check_type",
    "column_name",
    "min_value",
    "max_value",
    "value_set",
    "regex",
)
_RESULT_COLUMNS = (
    "status",
    "fault",
    "element_count",
    "unexpected_count",
    "observed_value",
)


def run_rules(
    rules: DataFrame,
    tables: Mapping[str, DataFrame],
    checks_per_chunk: int = CHECKS_PER_CHUNK,
) -> DataFrame:
    """Evaluate each rule and return it with its metrics, its `status` and whether its whole suite passed.

    A rule that cannot run gets the status 'error' with the reason in `fault`, and does not block the others. Any number
    of rules is supported: identical checks are deduplicated, then run in chunks whose checks share table scans.
    """
    keyed_rules = rules.withColumn(
        "_check", sha2(to_json(struct(*_CHECK_CONFIG_COLUMNS)), 256)
    )
    configs = (
        keyed_rules.select("_check", *_CHECK_CONFIG_COLUMNS)
        .distinct()
        .orderBy("table_name", "column_name")
        .toLocalIterator()
    )
    results = [
        materialize(_run_chunk(chunk, tables))
        for chunk in batched(configs, checks_per_chunk)
    ]
    return (
        keyed_rules.join(union_all(results or [_run_chunk((), tables)]), "_check")
        .select(*rules.columns, *_RESULT_COLUMNS)
        .withColumn(
            "suite_passed",
            bool_and(col("status") == "passed").over(Window.partitionBy("suite_name")),
        )
    )


def _run_chunk(chunk: Sequence[Row], tables: Mapping[str, DataFrame]) -> DataFrame:
    indices: dict[str, dict[Check, int]] = defaultdict(dict)
    keyed_checks = (
        (key, table or "", Check(*check_args)) for key, table, *check_args in chunk
    )
    lookup_rows = [
        (key, table, indices[table].setdefault(check, len(indices[table])))
        for key, table, check in keyed_checks
    ]
    results = run_suites(
        tables,
        [Suite(table, table, tuple(checks)) for table, checks in indices.items()],
    )
    status = (
        when(col("fault").isNotNull(), "error")
        .when(col("success"), "passed")
        .otherwise("failed")
    )
    lookup = create_small_df(
        results.sparkSession,
        lookup_rows,
        "_check string, table_name string, check_no int",
    )
    return lookup.join(
        results.withColumn("status", status), ["table_name", "check_no"]
    ).select("_check", *_RESULT_COLUMNS)
