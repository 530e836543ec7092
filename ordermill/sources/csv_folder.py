"""Lossless reading and writing of CSV exports on a file system.

Each file is parsed using its own header, with parallelism that scales with its size. A profiling pass checks for
quoted line breaks. If there are none, every line is a record. Otherwise the quote count of the preceding splits
determines whether a split starts inside a field, and the few records that cross a split boundary are reassembled.

The profiling pass also infers the types of undeclared columns from all their values. These types are used if every
line is a record and all files share a header. Otherwise types are inferred from the parsed records.
"""

import csv
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    from_csv,
    get,
    greatest,
    ifnull,
    isnull,
    left,
    length,
    lit,
    min_by,
    nullif,
    raise_error,
    replace,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import StructType

from ordermill.functions import csv_text
from ordermill.functions.columns import column_named, sanitize_column_names
from ordermill.functions.text import is_full_match
from ordermill.operators.combine import union_all
from ordermill.sources import files
from ordermill.sources.deliveries import BIGINT_PATTERN, DOUBLE_PATTERN, INFERRED_TYPES
from ordermill.sources.scratch import materialize
from ordermill.sources.tables import RAW_TABLES, raw_schema, create_small_df

# RFC 4180: a quote is escaped by doubling it, and whitespace is significant.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_HEADER_BYTES = 65_536


@dataclass(frozen=True)
class CsvSource:
    """The location and schema of one table's CSV files.

    `pattern` is a file, directory or glob within the export directory. `schema` declares the types of the known
    columns. Any other column is inferred as numeric if all its values are numeric.
    """

    pattern: str
    schema: str | None = None


# Default export layout: one file or directory called NAME.csv per raw table.
RAW_SOURCES = {
    table: CsvSource(f"{table}.csv", raw_schema(table)) for table in RAW_TABLES
}


def read_csv(spark: SparkSession, export_dir: str, source: CsvSource) -> DataFrame:
    """Read a CSV source, taking column names and order from its headers.

    Empty and missing fields are null, and empty lines are skipped. The read fails on a value that cannot be cast to its
    declared type, a record with more fields than its header, or an unclosed quote.
    """
    path = f"{export_dir}/{source.pattern}"
    lines = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "_metadata.file_block_length AS split_bytes",
        "monotonically_increasing_id() AS position",
        "value AS line",
        "octet_length(value) - octet_length(replace(value, '\"')) AS quotes",
    )
    declared_schema = StructType.fromDDL(source.schema) if source.schema else ()
    types = {field.name: field.dataType.simpleString() for field in declared_schema}
    sniffed_header = _sniff_header(lines)
    undeclared_indexes = {
        name: index for index, name in enumerate(sniffed_header) if name not in types
    }
    splits = _profile_splits(
        lines, list(undeclared_indexes.values()), len(sniffed_header)
    )
    files_by_header = defaultdict(list)
    for split in splits:
        if split.header:
            files_by_header[tuple(sanitize_column_names(split.header))].append(
                split.file
            )
    if not files_by_header:
        raise ValueError(f"No file at {path} has a header")

    is_single_line = _has_single_line_records(lines, splits)
    group_dfs = []
    for header, file_paths in files_by_header.items():
        in_group = (
            col("file").isin(file_paths) if len(files_by_header) > 1 else lit(True)
        )
        if is_single_line:
            group_df = (
                _read_single_line_csv(spark, path, len(header))
                .filter(in_group)
                .drop("file")
            )
        else:
            group_df = _split_records(
                _assemble_multiline_records(lines.filter(in_group), splits), len(header)
            )
        first_field = _raise_error_if(
            col("is_too_wide"), "A record has more fields than its header", col("_0")
        )
        group_dfs.append(
            group_df.withColumn("_0", first_field).drop("is_too_wide").toDF(*header)
        )
    raw_df = union_all(group_dfs)
    if is_single_line and list(files_by_header) == [sniffed_header]:
        types |= {
            name: _infer_column_type(index, splits)
            for name, index in undeclared_indexes.items()
        }
    elif not is_single_line and any(name not in types for name in raw_df.columns):
        # Type inference and loading both need the records, and assembling them requires a shuffle.
        raw_df = materialize(raw_df)
    return _cast_columns(raw_df, types)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new directory of CSV files with headers, which round-trips through `read_csv`."""
    df.write.csv(path, quoteAll=True, emptyValue="", **CSV_DIALECT)


def _sniff_header(lines: DataFrame) -> tuple[str, ...]:
    """Read column names from the start of the first file. They are only a hint for profiling and may be wrong."""
    first_file = min(lines.inputFiles(), default=None)
    try:
        head = (
            files.read_first_bytes(
                lines.sparkSession, unquote(first_file), _HEADER_BYTES
            )
            if first_file
            else b""
        )
    except Py4JJavaError:
        # Let the Spark configuration decide whether an unreadable file fails the read.
        return ()
    records = csv.reader(head.decode("utf-8-sig", "replace").splitlines())
    return tuple(sanitize_column_names(next(filter(None, records), ())))


def _profile_splits(
    lines: DataFrame, field_indexes: Sequence[int], num_fields: int
) -> list[Row]:
    """Collect one row per Spark input split, with its `task`, `quotes`, `oddities` (anomalies) and any `header`.

    For each of `field_indexes` among `num_fields` fields, type_INDEX is the maximum `_infer_type_index` of data lines.
    """
    line, position = col("line"), col("position")
    is_non_empty = ~line.isin("", "\r")
    header_position = when(is_non_empty & (col("split") == 0), position)

    def max_type_index(name: str) -> Column:
        last_seen = {
            i: F.max(when(col(name) == i, position)) for i in range(len(INFERRED_TYPES))
        }
        header_cutoff = ifnull(F.min(header_position), lit(-1))
        return greatest(
            *(when(last > header_cutoff, i) for i, last in last_seen.items())
        ).alias(name)

    # Spark's CSV reader would also end a line at a lone carriage return, and skip whitespace-only lines.
    is_misparsed = (line.contains("\r") & line.rlike(r"\r(?!\z)")) | (
        is_non_empty & line.rlike(r"\A[\x00-\x20]++\z")
    )
    typed_lines = (
        _with_type_indexes(lines, field_indexes, num_fields) if field_indexes else lines
    )
    # Including collect_set also keeps the string aggregate from forcing a sort of all lines.
    splits = (
        typed_lines.withColumn("task", spark_partition_id())
        .groupBy("file", "split", "split_bytes")
        .agg(
            F.min("task").alias("task"),
            min_by(line, header_position).alias("line"),
            F.sum("quotes").alias("quotes"),
            collect_set(
                when(is_misparsed, "spacing").when(col("quotes") % 2 == 1, "quote")
            ).alias("oddities"),
            *(max_type_index(f"type_{index}") for index in field_indexes),
        )
    )
    header = csv_text.fields_of(
        csv_text.strip_byte_order_mark(_strip_carriage_return(line))
    )
    return sorted(
        splits.withColumn("header", header).collect(),
        key=lambda split: (split.file, split.split),
    )


def _with_type_indexes(
    lines: DataFrame, field_indexes: Sequence[int], num_fields: int
) -> DataFrame:
    """Add type_INDEX, the `_infer_type_index` of each given field, parsing lines as `_read_single_line_csv` would."""
    record = _strip_carriage_return(col("line"))
    has_quotes = col("quotes") > 0
    schema = ", ".join(f"_{i} string" for i in range(num_fields))
    # Unlike the file reader, from_csv would end the record at U+FFFF.
    parsed = from_csv(replace(record, lit("\uffff"), lit("?")), schema, CSV_DIALECT)
    tokens = F.split(record, ",", max(field_indexes) + 2)
    parsed_df = lines.withColumns(
        {"parsed": when(has_quotes, parsed), "cut": when(~has_quotes, tokens)}
    )
    fields = {
        i: coalesce(f"parsed._{i}", nullif(get("cut", i), lit("")))
        for i in field_indexes
    }
    return parsed_df.withColumns(
        {f"type_{i}": _infer_type_index(field) for i, field in fields.items()}
    )


def _infer_type_index(text: Column) -> Column:
    """Return the index of the first type in INFERRED_TYPES that matches a string, or null for null input."""
    numeric = when(is_full_match(text, BIGINT_PATTERN), 0).when(
        is_full_match(text, DOUBLE_PATTERN), 1
    )
    return numeric.when(text.isNotNull(), 2)


def _infer_column_type(field_index: int, splits: list[Row]) -> str:
    """Return the narrowest type that fits a column's values across all splits, or string if it has no values."""
    return INFERRED_TYPES[
        max({split[f"type_{field_index}"] for split in splits} - {None}, default=2)
    ]


def _has_single_line_records(lines: DataFrame, splits: list[Row]) -> bool:
    """Check whether Spark's CSV reader can treat each line as a record. An unpaired quote may be just an inch mark."""
    anomalies = {anomaly for split in splits for anomaly in split.oddities}
    return not anomalies or (
        anomalies == {"quote"}
        and lines.filter(csv_text.ends_in_quotes(col("line"))).isEmpty()
    )


def _read_single_line_csv(spark: SparkSession, path: str, num_fields: int) -> DataFrame:
    """Read single-line records with Spark's CSV reader, returning the `_split_records` columns plus `file`."""
    schema = ", ".join([*(f"_{i} string" for i in range(num_fields)), "misfit string"])
    df = spark.read.csv(path, schema, columnNameOfCorruptRecord="misfit", **CSV_DIALECT)
    is_too_wide = csv_text.field_count(col("misfit")) > num_fields
    return df.withColumns(
        {"file": col("_metadata.file_path"), "is_too_wide": is_too_wide}
    ).drop("misfit")


def _split_records(records: DataFrame, num_fields: int) -> DataFrame:
    """Split each record into its first `num_fields` fields (_0, _1, ...) and flag extra fields in `is_too_wide`."""
    fields = [
        nullif(get("fields", i), lit("")).alias(f"_{i}") for i in range(num_fields)
    ]
    parsed_df = records.withColumn("fields", csv_text.fields_of(col("record")))
    return parsed_df.select(*fields, (size("fields") > num_fields).alias("is_too_wide"))


def _assemble_multiline_records(lines: DataFrame, splits: list[Row]) -> DataFrame:
    """Assemble lines into records split by split, skipping each file's header.

    Each task sorts only the lines of one input partition, without the file path, so memory usage depends on
    spark.sql.files.maxPartitionBytes rather than on the size of a splittable file.
    """
    file_numbers = {}
    quote_counts = defaultdict(int)
    split_rows = []
    for split in splits:
        file_no = file_numbers.setdefault(split.file, len(file_numbers))
        split_rows.append(
            (
                split.file,
                split.split,
                split.split_bytes,
                file_no,
                split.task,
                quote_counts[split.file],
            )
        )
        quote_counts[split.file] += split.quotes
    schema = "file string, split bigint, split_bytes bigint, file_no int, task int, earlier bigint"
    splits_df = create_small_df(lines.sparkSession, split_rows, schema)

    split_keys = ["task", "file_no", "split"]
    running_window = (
        Window.partitionBy(*split_keys)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prior_quotes = _raise_error_if(
        isnull("earlier"),
        "The files or their splits changed during the read",
        col("earlier"),
    )
    running_quotes = col("quotes_to_end")
    starts_record = col("opens")
    numbered_lines = (
        lines.join(broadcast(splits_df), ["file", "split", "split_bytes"], "left")
        .select(*split_keys, "earlier", "position", "line", "quotes")
        .repartitionById(max(split.task for split in splits) + 1, "task")
        .withColumn(
            "quotes_to_end", prior_quotes + F.sum("quotes").over(running_window)
        )
        .withColumns(
            {
                "opens": (running_quotes - col("quotes")) % 2 == 0,
                "closes": running_quotes % 2 == 0,
            }
        )
        .filter(~starts_record | ~col("line").isin("", "\r"))
        .withColumn("record_no", count_if(starts_record).over(running_window))
        .filter("split > 0 OR record_no > 1")
    )
    segments = _concat_lines(numbered_lines, [*split_keys, "record_no"], ["position"])
    # At most two segments per split are incomplete records.
    file_window = Window.partitionBy("file_no").orderBy("split", "record_no")
    fragments = segments.filter("NOT (opens AND closes)").withColumn(
        "whole_no", count_if(starts_record).over(file_window)
    )
    reassembled = _concat_lines(
        fragments, ["file_no", "whole_no"], ["split", "record_no"]
    )

    record = _strip_carriage_return(col("line"))
    is_malformed = ~col("closes") | (
        record.contains("\n") & ~csv_text.is_well_quoted(record)
    )
    records = union_all([segments.filter("opens AND closes"), reassembled])
    return records.select(
        _raise_error_if(is_malformed, "A quote is stray or never closed", record).alias(
            "record"
        )
    )


def _concat_lines(
    lines: DataFrame, group_by: list[str], order_by: list[str]
) -> DataFrame:
    sorted_lines = sort_array(collect_list(struct(*order_by, "line")))["line"]
    boundary_flags = (bool_or(name).alias(name) for name in ("opens", "closes"))
    return lines.groupBy(*group_by).agg(
        array_join(sorted_lines, "\n").alias("line"), *boundary_flags
    )


def _cast_columns(texts: DataFrame, declared_types: Mapping[str, str]) -> DataFrame:
    def infer_type(text: Column) -> Column:
        return lit(list(INFERRED_TYPES))[ifnull(F.max(_infer_type_index(text)), lit(2))]

    def cast_or_raise(name: str) -> Column:
        text = column_named(name)
        value = column_named(name).try_cast(types[name])
        return _raise_error_if(
            text.isNotNull() & value.isNull(),
            f"A value of {name} is no {types[name]}",
            value,
        )

    types = dict(declared_types)
    if undeclared := [name for name in texts.columns if name not in types]:
        types.update(
            zip(
                undeclared,
                texts.agg(
                    *(infer_type(column_named(name)) for name in undeclared)
                ).first(),
            )
        )
    typed_columns = (
        column_named(name) if types[name] == "string" else cast_or_raise(name)
        for name in texts.columns
    )
    return texts.select(*typed_columns).toDF(*texts.columns)


def _strip_carriage_return(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def _raise_error_if(condition: Column, message: str, value: Column) -> Column:
    """Fail the read with `message` where `condition` is true; otherwise return `value`."""
    return when(condition, raise_error(message)).otherwise(value)
