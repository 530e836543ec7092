"""CSV files delivered as rows of a table: `file_id`, `table_name`, `file_name` and the full `file_text`.

Each file is parsed using its own header in the task that holds it, so work is parallelized across files and
never shuffled by target table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_position,
    array_remove,
    coalesce,
    col,
    count,
    exists,
    forall,
    get,
    lit,
    nullif,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
)

from ordermill.functions import csv_text
from ordermill.functions.text import is_full_match
from ordermill.operators.lookup import lookup_join
from ordermill.sources.scratch import materialize

FILE_KEY = ["table_name", "file_name"]
# Types that can be inferred for a delivered column, narrowest first, and the patterns for the numeric ones.
INFERRED_TYPES = ("bigint", "double", "string")
BIGINT_PATTERN = r"[+-]?[0-9]{1,18}"
DOUBLE_PATTERN = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
# The accepted format for each numeric type declared in the raw tables.
DECLARED_TYPE_PATTERNS = {
    "int": "-?[0-9]{1,9}",
    "decimal(18,2)": r"-?[0-9]{1,16}(\.[0-9]{1,2})?",
}


def get_latest_files(
    files_df: DataFrame, loaded_df: DataFrame | None = None
) -> DataFrame:
    """Return the latest file per table and file name, unless it or a later version is already in `loaded_df`.

    Only names and IDs are shuffled, not file contents. The superseded IDs are broadcast if there are few enough.
    """
    ids = files_df.select(*FILE_KEY, "file_id")
    # Add 1 so that an already loaded file also supersedes itself.
    candidates = (
        ids
        if loaded_df is None
        else ids.union(loaded_df.select(*FILE_KEY, col("file_id") + 1))
    )
    file_key = struct(*FILE_KEY).alias("name")
    latest_ids = candidates.groupBy(file_key).agg(F.max("file_id").alias("latest_id"))
    superseded = (
        ids.select(file_key, "file_id")
        .join(latest_ids, "name")
        .filter("file_id < latest_id")
        .select("file_id")
    )
    return lookup_join(
        files_df, materialize(superseded), "file_id", "left_anti", sample_from=ids
    )


def parse_files(files_df: DataFrame) -> DataFrame:
    """Add `header`, `records` (arrays of fields) and `fault`, which is null if the entire file is valid.

    `header` and `records` are null if the file has no header or has malformed quoting.
    """
    text = csv_text.strip_byte_order_mark(col("file_text"))
    parse_error = when(~csv_text.has_record(text), "no_header").when(
        ~csv_text.is_well_quoted(text), "bad_quoting"
    )
    is_parsable = col("fault").isNull()
    has_extra_fields = exists("records", lambda fields: size(fields) > size("header"))
    return (
        files_df.withColumn("fault", parse_error)
        .withColumn("header", when(is_parsable, csv_text.header_of(text)))
        .withColumn("records", when(is_parsable, csv_text.records_of(text)))
        .withColumn(
            "fault", coalesce("fault", when(has_extra_fields, "too_many_fields"))
        )
    )


def parse_latest_files(files_df: DataFrame, *tables: str) -> DataFrame:
    """Apply `parse_files` to the latest files of the given tables, or of all tables if none are given."""
    return parse_files(
        get_latest_files(
            files_df.filter(col("table_name").isin(*tables)) if tables else files_df
        )
    )


def explode_records(parsed_df: DataFrame) -> DataFrame:
    """Explode parsed files into one row per record, with a 1-based `record_no`, `fields` and the file's columns."""
    # An inner explode would make Spark add a non-empty filter, which parses every file a second time.
    exploded_df = parsed_df.select(
        "*", posexplode_outer("records").alias("position", "fields")
    )
    return (
        exploded_df.filter(col("position").isNotNull())
        .withColumn("record_no", col("position").cast("bigint") + 1)
        .drop("position", "records", "file_text")
    )


def field(name: Column | str, fields: Column | str = "fields") -> Column:
    """Return a record's value in the first column with exactly this name, or null if it is empty or missing."""
    return nullif(get(fields, array_position("header", name).cast("int") - 1), lit(""))


def parse_numeric_field(name: str) -> Column:
    """Parse a `field` as a double using the ingest rules, returning null if it is not numeric."""
    return when(
        is_full_match(field(name), DOUBLE_PATTERN), field(name).try_cast("double")
    )


def field_matches_type(name: str, data_type: str) -> Column:
    """Check whether a `field` matches the format of its declared numeric type. Return null if it has no value."""
    return is_full_match(field(name), DECLARED_TYPE_PATTERNS[data_type])


def typed_field(name: str, data_type: str) -> Column:
    """Cast a `field` to its declared type and alias it to its name. Invalid values become null."""
    if data_type == "string":
        return field(name).alias(name)
    return when(
        field_matches_type(name, data_type), field(name).try_cast(data_type)
    ).alias(name)


def infer_columns(parsed_df: DataFrame) -> DataFrame:
    """Return the file count, non-null value count and narrowest compatible type per table and column name.

    `position` is the column's lowest index in any header. Columns are summarized within each file, so only
    one small row per file and column reaches the aggregation.
    """
    position = col("position")
    values = array_remove(
        array_compact(transform("records", lambda fields: get(fields, position))), ""
    )

    def all_match(pattern: str) -> Column:
        return forall("values", lambda value: is_full_match(value, pattern))

    type_index = (
        when(all_match(BIGINT_PATTERN), 0)
        .when(all_match(DOUBLE_PATTERN), 1)
        .otherwise(2)
    )
    inferred = when(
        F.sum(size("values")) > 0, lit(list(INFERRED_TYPES))[F.max(type_index)]
    ).otherwise("string")
    return (
        parsed_df.select(
            "table_name",
            "header",
            "records",
            posexplode_outer("header").alias("position", "column_name"),
        )
        .filter(array_position("header", col("column_name")) == position + 1)
        .withColumn("values", values)
        .groupBy("table_name", "column_name")
        .agg(
            count("*").alias("file_count"),
            F.sum(size("values")).alias("value_count"),
            inferred.alias("inferred_type"),
            F.min(position).alias("position"),
        )
    )
