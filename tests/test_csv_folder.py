"""Tests for loading folders of CSV exports."""

import csv
import gzip
import io
import random
from collections import Counter
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from ordermill.plans.ingest import ingest_folder, load_folder
from ordermill.sources.csv_folder import CsvSource, read_csv, write_csv
from ordermill.sources.files import count_glob_matches
from ordermill.sources.scratch import get_scratch_dir
from ordermill.sources.tables import RAW_TABLES, read_raw_by_name
from tests.support import (
    assert_rows,
    get_executed_plan,
    read_rows,
    count_input_rows,
    settings,
)

NOTES_SOURCES = {"notes": CsvSource("notes*.csv", "id int, text string")}


@pytest.fixture
def exports(tmp_path):
    def write_files(**files):
        for name, text in files.items():
            Path(tmp_path, f"{name}.csv").write_bytes(text.encode())
        return str(tmp_path)

    return write_files


def test_csv_round_trip_preserves_all_characters(
    spark, awkward_dir, warehouse, tmp_path
):
    for name, df in read_raw_by_name(spark, awkward_dir).items():
        write_csv(df, f"{tmp_path}/{name}.csv")
    assert {
        result.status for result in load_folder(warehouse, str(tmp_path)).values()
    } == {"loaded"}
    for name in RAW_TABLES:
        rows = read_rows(awkward_dir, f"raw_{name}")
        assert_rows(
            warehouse.read(name),
            [
                [None if value == "" else value for value in row.values()]
                for row in rows
            ],
        )


def test_loads_bom_crlf_and_header_only_files(warehouse, exports):
    windows_csv = '\ufeffid,text\r\n1,"a\nb"\r\n\r\n2,""\r\n'
    folder = exports(notes_1=windows_csv, notes_2="id,text\n3, c ", notes_3="id,text\n")
    assert load_folder(warehouse, folder, NOTES_SOURCES) == {"notes": ("loaded", 3)}
    assert_rows(warehouse.read("notes"), [(1, "a\nb"), (2, None), (3, " c ")])


@pytest.mark.parametrize("note", ['5" disk', '"two\nlines"'])
def test_uses_per_file_headers_and_declared_types(spark, exports, note):
    folder = exports(
        items_1=f"batch,price,note,id\n7,1.5,{note},1\n7,2\n7\n",
        items_2="id,price\n3,0.10",
    )
    loaded_df = read_csv(
        spark,
        folder,
        CsvSource("items*.csv", "id int, price decimal(18,2), absent string"),
    )
    assert loaded_df.dtypes == [
        ("batch", "bigint"),
        ("price", "decimal(18,2)"),
        ("note", "string"),
        ("id", "int"),
    ]
    padded_rows = [(7, 2, None, None), (7, None, None, None)]
    assert_rows(
        loaded_df,
        [
            (7, Decimal("1.50"), note.strip('"'), 1),
            *padded_rows,
            (None, Decimal("0.10"), None, 3),
        ],
    )


@pytest.mark.parametrize("line_breaks", [(), ("\n", "\r\n", "\n\n", "\r")])
def test_large_file_is_split_across_partitions(
    spark, as_if_large, exports, line_breaks
):
    rng = random.Random(0)
    fragments = ["id,text", '"', '""', ",", " ", "\\", "é😀", *line_breaks]
    lengths = [3000 if i == 500 else rng.randint(0, 12) for i in range(2000)]
    rows = [
        (i, "".join(rng.choices(fragments, k=length)) or None)
        for i, length in enumerate(lengths)
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows([("id", "text"), *rows])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        loaded_df = read_csv(
            spark, exports(notes=buffer.getvalue()), NOTES_SOURCES["notes"]
        )
        actual_rows = loaded_df.withColumn("task", spark_partition_id()).collect()
    assert sorted(row[:2] for row in actual_rows) == rows
    assert len({row.task for row in actual_rows}) >= 8


def test_multiline_partition_size_is_bounded_by_split_size(spark, as_if_large, exports):
    records = [f'{i:04d},"one\ntwo"\r\n' for i in range(5000)]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2048"}):
        loaded_df = read_csv(
            spark,
            exports(notes="id,text\r\n" + "".join(records)),
            NOTES_SOURCES["notes"],
        )
        actual_rows = loaded_df.withColumn("task", spark_partition_id()).collect()
    assert sorted(row[:2] for row in actual_rows) == [
        (i, "one\ntwo") for i in range(5000)
    ]
    assert max(Counter(row.task for row in actual_rows).values()) <= 2048 // len(
        records[0]
    )


@pytest.mark.parametrize("odd", ["  ", "a\rb", "#1", "\\N", "text"])
def test_preserves_records_resembling_blanks_comments_nulls_or_headers(
    spark, exports, odd
):
    loaded_df = read_csv(
        spark, exports(notes=f"\ntext\r\n{odd}\r\n\r\nlast"), NOTES_SOURCES["notes"]
    )
    assert_rows(loaded_df, [(odd,), ("last",)])


def test_loads_compressed_multiline_file(spark, tmp_path):
    (tmp_path / "my notes.csv.gz").write_bytes(gzip.compress(b'id,text\n1,"a\nb"\n'))
    assert_rows(read_csv(spark, str(tmp_path), CsvSource("*.gz")), [(1, "a\nb")])


# Synthetic test data: each file is deliberately corrupted.
@pytest.mark.parametrize(
    "damaged",
    [
        "id,text\nseven,x\n",
        "id,text\n1,a,,surplus\n",
        'id,text\n1,"a\nb",c\n',
        'id,text\n1,"cut\n2,b\n',
        "",
    ],
)
def test_failed_source_preserves_table_without_blocking_other_sources(
    warehouse, exports, caplog, damaged
):
    load_folder(warehouse, exports(notes="id,text\n1,kept\n"), NOTES_SOURCES)
    sources = {
        **NOTES_SOURCES,
        "other": CsvSource("other.csv"),
        "absent": CsvSource("absent.csv"),
    }
    report_df = ingest_folder(
        warehouse, exports(notes=damaged, other="n\n5\n"), sources
    )
    expected = [
        ("notes", "*", "failed", None),
        ("absent", "*", "missing", None),
        ("other", "n", "loaded", 5),
    ]
    assert_rows(
        report_df.select("table_name", "column_name", "status", "value_sum"), expected
    )
    assert_rows(
        report_df.select("row_count", "null_count", "total_chars"),
        [(1, 0, None), *[(None, None, None)] * 2],
    )
    assert_rows(warehouse.read("notes"), [(1, "kept")])
    assert "No files for table absent" in caplog.text


def test_schema_inference_casts_numbers_and_keeps_timestamps_as_strings(
    warehouse, exports
):
    folder = exports(places="zip,share,seen\n01001,0.5,2024-01-01 10:00:00\n,1,\n")
    load_folder(warehouse, folder, {"places": CsvSource("places.csv")})
    assert_rows(
        warehouse.read("places"),
        [(1001, 0.5, "2024-01-01 10:00:00"), (None, 1.0, None)],
    )


@pytest.mark.parametrize(
    "name, pack", [("my notes%20.csv", bytes), ("notes.csv.gz", gzip.compress)]
)
def test_undeclared_columns_require_no_extra_scan(
    spark, warehouse, tmp_path, name, pack
):
    lines = [
        "\ufeffbatch,id,text,share",
        *(f'7,{i},"a,b",0.5' for i in range(50)),
        "7,1",
        "7,1",
        ",,,2",
    ]
    (tmp_path / name).write_bytes(pack("\r\n".join(lines).encode()))
    sources = {"notes": CsvSource("*notes*", NOTES_SOURCES["notes"].schema)}
    assert count_input_rows(
        spark, lambda: load_folder(warehouse, str(tmp_path), sources)
    ) <= 2 * len(lines)
    expected_dtypes = [
        ("batch", "bigint"),
        ("id", "int"),
        ("text", "string"),
        ("share", "double"),
    ]
    assert warehouse.read("notes").dtypes == expected_dtypes


# Synthetic test data: edge cases and records with malformed quoting.
@pytest.mark.parametrize(
    "last, data_type, value",
    [
        ("a", "bigint", None),
        ('a,""', "bigint", None),
        ('"a,""b"",c","2"', "bigint", 2),
        ('5" disk,2.5', "double", 2.5),
        ('a"b,c"d', "string", 'c"d'),
        ('\uffff,"2.5"', "double", 2.5),
        ("a, 2", "string", " 2"),
        ("text,extra", "string", "extra"),
        ('"a\nb,c\nd",2', "bigint", 2),
    ],
)
def test_schema_inference_includes_last_record_of_last_split(
    spark, exports, last, data_type, value
):
    folder = exports(notes="\r\n".join(["", "text,extra", *["a,1"] * 200, last, ""]))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "512"}):
        extra_df = read_csv(spark, folder, NOTES_SOURCES["notes"]).select("extra")
        assert extra_df.dtypes == [("extra", data_type)]
        assert_rows(
            extra_df, [*[("1" if data_type == "string" else 1,)] * 200, (value,)]
        )


@pytest.mark.parametrize("second", ["2024,n,x\n,2,b\n", "x,n,2024\nb,2\n"])
def test_schema_inference_skips_headers_and_matches_columns_by_name(
    spark, exports, second
):
    loaded_df = read_csv(
        spark,
        exports(notes_1="2024,n,x\n,1,1\n", notes_2=second),
        NOTES_SOURCES["notes"],
    )
    assert loaded_df.dtypes == [("2024", "string"), ("n", "bigint"), ("x", "string")]
    assert_rows(loaded_df, [(None, 1, "1"), (None, 2, "b")])


def test_multiline_records_are_reassembled_once_for_inference_and_load(
    spark, warehouse, exports
):
    folder = exports(notes='id,text,batch\n1,"a\nb",7\n1,"a\nb",7\n,,\n')
    assert "Exchange" not in get_executed_plan(
        read_csv(spark, folder, NOTES_SOURCES["notes"])
    )
    scratch_glob = f"{get_scratch_dir(spark)}/ordermill/step-*"
    initial_count = count_glob_matches(spark, scratch_glob)
    load_folder(warehouse, folder, NOTES_SOURCES)
    assert count_glob_matches(spark, scratch_glob) == initial_count
    assert_rows(
        warehouse.read("notes"), [(1, "a\nb", 7), (1, "a\nb", 7), (None, None, None)]
    )
