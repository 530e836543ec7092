"""Column profiling: value frequencies, summary statistics and control totals."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, try_divide, when
from pyspark.sql.types import LongType, NumericType, StringType, StructField

from ordermill.functions.amounts import sum_or_zero
from ordermill.functions.columns import explode_rows, column_named, most_frequent_value
from ordermill.operators.combine import union_all
from ordermill.sources.tables import create_small_df

CONTROL_TOTALS_SCHEMA = (
    "column_name string, column_no int, data_type string, "
    "row_count bigint, null_count bigint, total_chars bigint, value_sum decimal(38,2)"
)


def compute_value_frequencies(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the `rows` for each `value` (cast to string, including null) of every column, in one scan per table.

    `number` holds the value as a double for numeric columns. The shuffle key uses the column index instead of its name.
    """
    fields = [(name, field) for name, df in tables.items() for field in df.schema]

    def unpivot_column(index: int, field: StructField) -> dict[str, Column]:
        return {
            "column_no": lit(index),
            "value": column_named(field.name).cast("string"),
        }

    def get_column_metadata(metadata: list) -> Column:
        return lit(metadata)[col("column_no")]

    unpivoted = union_all(
        df.select(
            explode_rows(
                unpivot_column(index, field)
                for index, (table, field) in enumerate(fields)
                if table == name
            )
        )
        for name, df in tables.items()
    )
    is_numeric = get_column_metadata(
        [isinstance(field.dataType, NumericType) for _, field in fields]
    )
    return unpivoted.groupBy("column_no", "value").agg(
        count("*").alias("rows"),
        get_column_metadata([name for name, _ in fields]).alias("table_name"),
        get_column_metadata([field.name for _, field in fields]).alias("column_name"),
        when(is_numeric, col("value").try_cast("double")).alias("number"),
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact counts, numeric range and mean, string lengths and the most frequent value for each column."""
    frequency = col("rows")
    value = col("value")
    numeric_value = col("number")
    length = when(numeric_value.isNull(), F.length(value))
    # Add a zero-count row per column so that columns of empty tables still appear in the profile.
    placeholders = create_small_df(
        next(iter(tables.values())).sparkSession,
        [(name, column, 0) for name, df in tables.items() for column in df.columns],
        "table_name string, column_name string, rows bigint",
    )
    return (
        union_all([compute_value_frequencies(tables), placeholders])
        .groupBy("table_name", "column_name")
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(when(value.isNull(), frequency)).alias("null_count"),
            count(value).alias("distinct_count"),
            F.min(numeric_value).alias("min_value"),
            F.max(numeric_value).alias("max_value"),
            try_divide(
                F.sum(numeric_value * frequency),
                F.sum(when(numeric_value.isNotNull(), frequency)),
            ).alias("mean_value"),
            F.min(length).alias("min_length"),
            F.max(length).alias("max_length"),
            most_frequent_value("value", "rows").alias("top_value"),
            F.max(when(value.isNotNull(), frequency)).alias("top_count"),
        )
    )


def compute_control_totals(df: DataFrame) -> DataFrame:
    """Return each column's type, row and null counts, and total string length or numeric sum, to verify a load cheaply."""

    def build_totals(column_no: int, field: StructField) -> dict[str, Column]:
        value = column_named(field.name)
        is_string = isinstance(field.dataType, StringType)
        is_numeric = isinstance(field.dataType, NumericType)
        widened_value = (
            value.cast("decimal(20,0)")
            if isinstance(field.dataType, LongType)
            else value
        )
        return {
            "column_name": lit(field.name),
            "column_no": lit(column_no),
            "data_type": lit(field.dataType.simpleString()),
            "row_count": count("*"),
            "null_count": count_if(value.isNull()),
            "total_chars": lit(
                sum_or_zero(F.length(value)) if is_string else None
            ).cast("bigint"),
            "value_sum": lit(
                sum_or_zero(widened_value) if is_numeric else None
            ).try_cast("decimal(38,2)"),
        }

    return df.agg(
        explode_rows(
            build_totals(column_no, field)
            for column_no, field in enumerate(df.schema, 1)
        )
    )
