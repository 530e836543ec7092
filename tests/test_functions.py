"""Tests for timestamp, exact rounding and text column expressions."""

import math
import random
from datetime import datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    element_at,
    explode,
    length,
    size,
    when,
)

from ordermill.functions import csv_text, times
from ordermill.functions.amounts import rounded_ratio
from ordermill.functions.text import contains_match, normalize_name, to_java_pattern
from ordermill.sources.tables import create_small_df
from tests.support import settings


def evaluate(spark, schema, rows, *expressions):
    return [
        tuple(row)
        for row in create_small_df(spark, rows, schema).select(*expressions).collect()
    ]


def test_parse_timestamp_requires_exact_format_and_valid_datetime(spark):
    invalid = [
        None,
        "",
        "2023-02-29 10:00:00",
        "2023-01-01",
        "2023-01-01 24:00:00",
        "0000-01-01 00:00:00",
    ]
    invalid += [
        "2023-01-01T10:00:00",
        "2023-01-01 10:00:00 ",
        "2023-01-01 10:00:00\n",
        "2023-01-01 10:00:00Z",
    ]
    parsed = evaluate(
        spark,
        "t string",
        [[text] for text in ["2024-02-29 23:59:59", *invalid]],
        times.parse_timestamp("t"),
    )
    assert parsed == [(datetime(2024, 2, 29, 23, 59, 59),)] + [(None,)] * len(invalid)


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    # In this time zone, DST moved the clocks from 00:00 to 01:00 on 1 October 2023.
    with settings(spark, {"spark.sql.session.timeZone": "America/Asuncion"}):
        start = times.parse_timestamp("a")
        end = times.parse_timestamp("b")
        rows = [("2023-10-01 00:30:00", "2023-10-02 00:30:00")]
        expressions = [start, times.month_start(end), times.elapsed_days(start, end)]
        actual = evaluate(spark, "a string, b string", rows, *expressions)
    assert actual == [(datetime(2023, 10, 1, 0, 30), datetime(2023, 10, 1), 1)]


@pytest.mark.parametrize(
    "start, end, calendar, elapsed",
    [
        ("2024-01-01 23:00:00", "2024-01-02 01:00:00", 1, 0),
        ("2024-01-02 01:00:00", "2024-01-01 23:00:00", -1, 0),
        ("2024-01-03 01:00:00", "2024-01-01 23:00:00", -2, -1),
        ("0001-01-01 00:00:00", "9999-12-31 23:59:59", 3_652_058, 3_652_058),
        ("2024-01-01 23:00:00", None, None, None),
    ],
)
def test_calendar_and_elapsed_day_counts(spark, start, end, calendar, elapsed):
    start_col = times.parse_timestamp("a")
    end_col = times.parse_timestamp("b")
    expressions = times.calendar_days(start_col, end_col), times.elapsed_days(
        start_col, end_col
    )
    assert evaluate(spark, "a string, b string", [(start, end)], *expressions) == [
        (calendar, elapsed)
    ]


def test_ratios_round_half_away_from_zero_at_any_magnitude(spark):
    rng = random.Random(1)
    cases = [
        ("2.01", 2),
        ("-2.01", 2),
        ("5.35", 2),
        ("0.01", -2),
        ("9" * 24 + ".99", 7),
    ]
    cases += [("5000000000000.00", 10**15 + 1)]
    cases += [
        (f"{rng.randint(-10**6, 10**6)}e-2", rng.randint(1, 40)) for _ in range(500)
    ]

    def compute_expected_ratio(amount, count):
        cents = Fraction(Decimal(amount)) * 100 / count
        return Fraction(
            math.floor(abs(cents) + Fraction(1, 2)) * (1 if cents > 0 else -1), 100
        )

    rows = [(Decimal(amount), count) for amount, count in cases]
    actual = evaluate(
        spark,
        "a decimal(28,2), n bigint",
        [*rows, (Decimal(1), 0)],
        rounded_ratio("a", "n", 2),
    )
    assert actual == [(compute_expected_ratio(*case),) for case in cases] + [(None,)]


@pytest.mark.parametrize(
    "text, header, records",
    [
        ("a,b\n1,2", ["a", "b"], [["1", "2"]]),
        ('\r\n"a",b\r\n\r\n,\r\n', ["a", "b"], [["", ""]]),
        ('a\n"x,""y""\r\n\n"\n""\n \n', ["a"], [['x,"y"\r\n\n'], [""], [" "]]),
        ('a,b\nback\\,"slash\\",', ["a", "b"], [["back\\", "slash\\", ""]]),
        ("a,b", ["a", "b"], []),
    ],
)
def test_csv_text_is_split_into_header_and_records(spark, text, header, records):
    expressions = (
        func(col("t"))
        for func in (csv_text.is_well_quoted, csv_text.header_of, csv_text.records_of)
    )
    assert evaluate(spark, "t string", [[text]], *expressions) == [
        (True, header, records)
    ]


def test_long_files_and_fields_parse_without_stack_overflow(spark):
    text = "a,b\n" + '1,"x"\n' * 100_000 + '2,"' + '""y' * 200_000 + '"'
    records = csv_text.records_of(col("t"))
    expressions = (
        csv_text.is_well_quoted(col("t")),
        size(records),
        length(element_at(records, -1)[1]),
    )
    assert evaluate(spark, "t string", [[text]], *expressions) == [
        (True, 100_001, 400_000)
    ]
    assert evaluate(spark, "t string", [[text[:-1]]], expressions[0]) == [(False,)]


def test_name_normalization_ignores_case_accents_and_extra_ascii_whitespace(spark):
    names = ["SÃO \t Lia ", "são lia", "İzmir", "a b", "Łodź", None]
    normalized = evaluate(
        spark, "name string", [[name] for name in names], normalize_name("name")
    )
    assert normalized == [
        ("sao lia",),
        ("sao lia",),
        ("izmir",),
        ("a b",),
        ("łodz",),
        (None,),
    ]


def test_java_pattern_follows_perl_regex_semantics(spark):
    texts = [["12"], ["12\n"], ["12\r"], ["digit"]]
    matches = evaluate(
        spark, "t string", texts, col("t").rlike(to_java_pattern("^[[:digit:]]+$"))
    )
    assert matches == [(True,), (True,), (False,), (False,)]


def test_contains_match_is_consistent_with_rlike(spark):
    texts = ["", "ab", "AB 12\n", "é٣", "a.b\r\nc", "ß", "[x]-", "\u00a0", "😀😀"]
    atoms = [
        r"\w",
        r"[\d\s]",
        r"[^\W]",
        ".",
        r"\p{L}",
        "[[:punct:]x]",
        r"\Q.b\E|a",
        r"\x{1F600}",
        "(?i:ss|b|a)",
    ]
    patterns = [
        f"^(?:{atom})+{anchor}" for atom in atoms for anchor in ("", "$", r"\z", r"\Z")
    ]
    text_col = col("text")
    mismatches = [
        when(
            contains_match(text_col, pattern)
            != text_col.rlike(to_java_pattern(pattern)),
            pattern,
        )
        for pattern in patterns
    ]
    df = create_small_df(spark, zip(texts), "text string").coalesce(1)
    assert df.select("text", explode(array_compact(array(*mismatches)))).collect() == []
