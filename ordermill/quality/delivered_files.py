"""Validation of delivered CSV files, run before ingestion can mask their errors."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_join,
    col,
    count_if,
    explode_outer,
    greatest,
    lit,
    min_by,
    size,
    sort_array,
    struct,
    when,
)

from ordermill.functions.columns import explode_rows
from ordermill.functions.text import is_full_match
from ordermill.operators.lookup import lookup_join
from ordermill.quality.checks import Suite
from ordermill.quality.evaluation import run_suites
from ordermill.sources.deliveries import (
    DOUBLE_PATTERN,
    FILE_KEY,
    field,
    explode_records,
    parse_numeric_field,
    parse_latest_files,
)
from ordermill.sources.scratch import materialize
from ordermill.sources.tables import RAW_COLUMNS

ZIP_PREFIX_PATTERN = "[0-9]{5}"


def detect_header_drift(files: DataFrame) -> DataFrame:
    """Return files with missing, extra or reordered columns compared to their table's most common header."""
    headers = materialize(
        parse_latest_files(files).select("table_name", "file_name", "file_id", "header")
    ).dropna()
    expected_headers = (
        headers.groupBy("table_name", "header")
        .agg(struct(-F.count("*"), F.min("file_id")).alias("rank"))
        .groupBy("table_name")
        .agg(min_by("header", "rank").alias("usual"))
    )

    def diff_headers(left: str, right: str) -> Column:
        return array_join(sort_array(array_except(left, right)), ",")

    return (
        lookup_join(headers, expected_headers, "table_name", "inner")
        .filter(col("header") != col("usual"))
        .select(
            "table_name",
            "file_name",
            diff_headers("usual", "header").alias("missing_columns"),
            diff_headers("header", "usual").alias("extra_columns"),
            (
                array_intersect("header", "usual") != array_intersect("usual", "header")
            ).alias("reordered"),
        )
    )


def check_format(
    files: DataFrame, table_name: str, column: str, pattern: str
) -> DataFrame:
    """Count a column's raw values that do not fully match `pattern`, for each readable file of a table."""
    is_record = col("fields").isNotNull()
    value = col("value")
    unexpected_count = count_if(~is_full_match(value, pattern))
    return (
        parse_latest_files(files, table_name)
        .withColumn("fields", explode_outer("records"))
        .withColumn("value", field(column))
        .groupBy("file_name")
        .agg(
            count_if(is_record).alias("element_count"),
            count_if(is_record & value.isNull()).alias("null_count"),
            unexpected_count.alias("unexpected_count"),
            (unexpected_count == 0).alias("success"),
            (F.count("header") > 0).alias("is_readable"),
        )
        .filter("is_readable")
        .drop("is_readable")
    )


def validate_files(files: DataFrame, suites: Sequence[Suite]) -> DataFrame:
    """Return one row per file and failed check. Files absent from the result are safe to load.

    `check_type` is the `fault` of a malformed file, 'numeric' for non-numeric values in a numeric column, or one of
    the suites' row-level checks. Each file is validated as a separate batch, so violations trace back to a delivery.
    Numbers are parsed the same way as during ingestion. Table-level checks, such as row count, are skipped.
    """
    row_level_suites = [replace(suite, checks=suite.checks_on_rows) for suite in suites]
    parsed = materialize(
        parse_latest_files(files).select(*FILE_KEY, "fault", "header", "records")
    )

    def extract_typed_records(table_name: str) -> DataFrame:
        types = RAW_COLUMNS[table_name]
        columns = [
            field(name) if types[name] == "string" else parse_numeric_field(name)
            for name in types
        ]
        records = explode_records(parsed.filter(col("table_name") == table_name))
        return records.select("file_name", *columns).toDF("file_name", *types)

    results = run_suites(
        {suite.table: extract_typed_records(suite.table) for suite in suites},
        row_level_suites,
        by=["file_name"],
    )
    format_errors = _find_format_errors(parsed)
    return format_errors.unionByName(
        results.filter(~col("success")).select(format_errors.columns)
    )


def _find_format_errors(parsed: DataFrame) -> DataFrame:
    """Report each file's `fault` (counted as one error) and the number of non-numeric values per numeric column."""

    def build_error_row(
        check_type: Column, column: str, count: Column
    ) -> dict[str, Column]:
        counts = {
            "element_count": greatest(size("records"), lit(0)),
            "unexpected_count": count,
        }
        return {"check_type": check_type, "column_name": lit(column), **counts}

    def count_non_numeric(table: str, name: str) -> Column:
        invalid_records = F.filter(
            "records",
            lambda fields: ~is_full_match(field(name, fields), DOUBLE_PATTERN),
        )
        return when(col("table_name") == table, size(invalid_records))

    errors = [build_error_row(col("fault"), "*", col("fault").isNotNull().cast("int"))]
    for table, types in RAW_COLUMNS.items():
        errors += [
            build_error_row(lit("numeric"), name, count_non_numeric(table, name))
            for name in types
            if types[name] != "string"
        ]
    return parsed.select(*FILE_KEY, explode_rows(errors)).filter(
        col("unexpected_count") > 0
    )
