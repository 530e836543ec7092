"""Detect inconsistencies in customer master data and propose corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, when

from ordermill.functions.columns import most_frequent_value
from ordermill.functions.text import normalize_name
from ordermill.models.cleaning import deduplicate_by_key
from ordermill.operators.lookup import lookup_join
from ordermill.sources.scratch import materialize

ZIP_PREFIX_RANGE = (0, 99_999)


def find_zip_state_conflicts(customers: DataFrame) -> DataFrame:
    """Return zip prefixes that map to multiple states, with the most frequent state for each."""
    return _aggregate_states_by_zip(customers).filter(col("state_count") > 1)


def _aggregate_states_by_zip(customers: DataFrame) -> DataFrame:
    location_columns = ["customer_zip_code_prefix", "customer_state"]
    return (
        customers.dropna(subset=location_columns)
        .groupBy(*location_columns)
        .agg(count("*").alias("rows"))
        .groupBy("customer_zip_code_prefix")
        .agg(
            F.sum("rows").alias("row_count"),
            count("*").alias("state_count"),
            most_frequent_value("customer_state", "rows").alias("likely_state"),
            (F.sum("rows") - F.max("rows")).alias("conflicting_rows"),
        )
    )


def find_spelling_variants(df: DataFrame, column: str) -> DataFrame:
    """Find values that differ only in case, accents or whitespace, and map each to the most frequent spelling."""
    spellings = materialize(
        df.groupBy(column)
        .agg(count("*").alias("row_count"))
        .withColumn("folded", normalize_name(column))
    ).filter(col("folded") != "")
    preferred_spellings = (
        spellings.groupBy("folded")
        .agg(
            count("*").alias("spellings"),
            most_frequent_value(column, "row_count").alias("preferred"),
        )
        .filter(col("spellings") > 1)
    )
    return lookup_join(spellings, preferred_spellings, "folded", "inner").select(
        column, "folded", "row_count", "preferred"
    )


def repair_customers(customers: DataFrame) -> DataFrame:
    """Deduplicate by `customer_id` and correct city and state; `repairs` lists the changed columns.

    Keeps the row with the fewest nulls, breaking ties by column values. The city is set to its most frequent spelling.
    If the zip prefix is valid and one state accounts for more than half of its non-null states, that state is used.
    """
    value_columns = [col(name) for name in customers.columns if name != "customer_id"]
    null_count = sum(column.isNull().cast("int") for column in value_columns)
    deduplicated = deduplicate_by_key(
        customers.dropna(subset="customer_id"),
        "customer_id",
        [null_count, *value_columns],
    )

    city_spellings = find_spelling_variants(customers, "customer_city").select(
        "customer_city", "preferred"
    )
    valid_zip_customers = customers.filter(
        col("customer_zip_code_prefix").between(*ZIP_PREFIX_RANGE)
    )
    majority_states = _aggregate_states_by_zip(valid_zip_customers).filter(
        "2 * conflicting_rows < row_count"
    )
    # Materialize the lookup tables so that their actual sizes determine whether they are broadcast.
    enriched = deduplicated
    for lookup in (
        city_spellings,
        majority_states.select("customer_zip_code_prefix", "likely_state"),
    ):
        enriched = lookup_join(
            enriched, materialize(lookup), lookup.columns[0], sample_from=customers
        )

    corrections = {
        "customer_city": coalesce("preferred", "customer_city"),
        "customer_state": coalesce("likely_state", "customer_state"),
    }
    repairs = concat_ws(
        ",",
        *(
            when(~value.eqNullSafe(col(name)), name)
            for name, value in corrections.items()
        ),
    )
    return (
        enriched.withColumn("repairs", repairs)
        .withColumns(corrections)
        .select(*deduplicated.columns, "repairs")
    )
