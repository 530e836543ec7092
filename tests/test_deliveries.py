"""Tests that jobs on delivered CSV files match a plain Python reference implementation."""

import re
from collections import Counter, defaultdict
from contextlib import suppress
from datetime import datetime
from decimal import Decimal

from ordermill.models.domain import ORDER_STATUSES
from ordermill.plans import queries as jobs
from ordermill.plans.ingest import ingest_deliveries, load_items
from ordermill.quality import queries as reports
from ordermill.quality.checks import Suite, between
from ordermill.quality.delivered_files import validate_files
from ordermill.sources.deliveries import parse_latest_files
from ordermill.sources.tables import RAW_COLUMNS, RAW_TABLES, read_table
from tests.by_hand import get_latest_files, get_readable_files
from tests.support import (
    assert_rows,
    make_csv_file_row,
    get_executed_plan,
    create_source_df,
)

INTEGER = r"-?[0-9]{1,9}"
AMOUNT_PATTERN = r"-?[0-9]{1,16}(\.[0-9]{1,2})?"
NUMBER_PATTERN = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"


def all_match_pattern(pattern, *values):
    return all(value is None or re.fullmatch(pattern, value) for value in values)


def try_parse_timestamp(text):
    with suppress(TypeError, ValueError):
        parsed = datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
        return parsed if str(parsed) == text else None
    return None


def test_ingest_results_match_reference(spark, any_dir):
    expected = []
    latest_files = get_latest_files(any_dir)
    for table in RAW_TABLES:
        files = [file for file in latest_files if file.table == table]
        malformed_count = sum(file.is_broken for file in files)
        status = "missing" if not files else "failed" if malformed_count else "loaded"
        row_count = (
            sum(len(file.records) for file in files) if status == "loaded" else None
        )
        expected.append((table, status, len(files), malformed_count, row_count))
    assert_rows(jobs.ingest_csv_files(spark, any_dir), expected)


def test_file_violations_match_reference(spark, any_dir):
    def count_nulls(values):
        return values.count(None)

    def count_duplicates(values):
        return sum(value is not None and values.count(value) > 1 for value in values)

    def count_invalid_statuses(values):
        return sum(value not in (None, *ORDER_STATUSES) for value in values)

    def make_out_of_range_counter(max_value):
        return lambda values: sum(
            not 0 <= Decimal(text) <= max_value
            for text in values
            if text and all_match_pattern(NUMBER_PATTERN, text)
        )

    def count_non_numeric(values):
        return sum(not all_match_pattern(NUMBER_PATTERN, text) for text in values)

    check_specs = [
        *(
            ("orders", "not_null", name, count_nulls)
            for name in ("order_id", "customer_id", "order_purchase_timestamp")
        ),
        ("orders", "unique", "order_id", count_duplicates),
        ("orders", "in_set", "order_status", count_invalid_statuses),
        *(
            ("order_items", "not_null", name, count_nulls)
            for name in ("order_id", "product_id", "seller_id")
        ),
        ("order_items", "between", "price", make_out_of_range_counter(10_000)),
        ("order_items", "between", "freight_value", make_out_of_range_counter(5_000)),
        *(
            ("customers", "not_null", name, count_nulls)
            for name in ("customer_id", "customer_state")
        ),
        (
            "customers",
            "between",
            "customer_zip_code_prefix",
            make_out_of_range_counter(99_999),
        ),
    ]
    for table, types in RAW_COLUMNS.items():
        check_specs += [
            (table, "numeric", name, count_non_numeric)
            for name in types
            if types[name] != "string"
        ]
    expected = [
        (table, file.name, check_type, column, len(file.records), unexpected_count)
        for table, check_type, column, count_violations in check_specs
        for file in get_readable_files(any_dir, table)
        if (
            unexpected_count := count_violations(
                [file.value(record, column) for record in file.records]
            )
        )
    ]
    violations_df = reports.validate_delivered_files(spark, any_dir)
    assert_rows(violations_df.filter("column_name != '*'"), expected)
    malformed_files = [
        (file.table, file.name) for file in get_latest_files(any_dir) if file.is_broken
    ]
    assert_rows(
        violations_df.filter("column_name = '*'").select("table_name", "file_name"),
        malformed_files,
    )


def test_invalid_numbers_and_unterminated_quotes_fail_validation(spark):
    # The invalid files are synthetic test data.
    texts = {
        "odd": "price\n20000.125\n1e5\n-3.505\nfree\n1",
        "cut": 'price\n"1',
        "clean": "price\n2",
    }
    file_rows = (
        make_csv_file_row(file_id, "order_items", text, name)
        for file_id, (name, text) in enumerate(texts.items())
    )
    price_suite = Suite("prices", "order_items", (between("price", 0, 10_000),))
    violations_df = validate_files(
        create_source_df(spark, "csv_files", *file_rows), [price_suite]
    ).drop("table_name", "column_name")
    assert_rows(
        violations_df,
        [
            ("odd", "between", 5, 3),
            ("odd", "numeric", 5, 1),
            ("cut", "bad_quoting", 0, 1),
        ],
    )


def test_loads_file_with_over_1000_columns(spark, warehouse):
    text = "\n".join(
        ",".join(f"{prefix}{i}" for i in range(1001)) for prefix in ("c", "")
    )
    report_df = ingest_deliveries(
        warehouse,
        create_source_df(spark, "csv_files", make_csv_file_row(1, "orders", text)),
        ["orders"],
    )
    assert_rows(report_df, [("orders", "loaded", 1, 0, 1)])
    assert_rows(warehouse.read("orders"), [range(1001)])


def test_parses_file_contents_without_shuffle(spark, sample_dir):
    plan = get_executed_plan(
        parse_latest_files(read_table(spark, sample_dir, "csv_files"))
    )
    assert "Exchange hashpartitioning" not in plan and "LeftAnti, BuildRight" in plan


def test_loaded_reviews_match_reference(spark, any_dir):
    expected = []
    for file in get_readable_files(any_dir, "reviews"):
        for record_number, record in enumerate(file.records, 1):
            columns = (
                "review_id",
                "order_id",
                "review_score",
                "review_text",
                "review_timestamp",
            )
            review_id, order_id, score, text, timestamp = (
                file.value(record, column) for column in columns
            )
            score = int(score) if score and all_match_pattern(INTEGER, score) else None
            expected.append(
                (
                    file.name,
                    record_number,
                    review_id,
                    order_id,
                    score,
                    text,
                    try_parse_timestamp(timestamp),
                )
            )
    assert_rows(jobs.csv_reviews_load(spark, any_dir), expected)


def test_item_quarantine_results_match_reference(spark, any_dir):
    expected = []
    for file in get_readable_files(any_dir, "order_items"):
        for record_number, record in enumerate(file.records, 1):
            columns = ("order_id", "order_item_id", "price", "freight_value")
            order_id, item_id, *amounts = (
                file.value(record, column) for column in columns
            )
            error_flags = {
                "field_count": len(record) != len(file.header),
                "bad_integer": not all_match_pattern(INTEGER, item_id),
                "bad_amount": not all_match_pattern(AMOUNT_PATTERN, *amounts),
            }
            if reject_reason := next(
                (name for name, failed in error_flags.items() if failed), None
            ):
                expected.append(
                    (file.name, record_number, reject_reason, None, None, None, None)
                )
            else:
                parsed_values = [
                    item_id and int(item_id),
                    *(amount and Decimal(amount) for amount in amounts),
                ]
                expected.append(
                    (file.name, record_number, "loaded", order_id, *parsed_values)
                )
    assert_rows(jobs.csv_items_quarantine(spark, any_dir), expected)


def test_inferred_types_match_reference(spark, any_dir):
    file_counts, values = Counter(), defaultdict(list)
    for file in get_readable_files(any_dir):
        for column in set(file.header):
            file_counts[file.table, column] += 1
            values[file.table, column] += filter(
                None, (file.value(record, column) for record in file.records)
            )

    def infer_type(texts):
        patterns = {"bigint": r"[+-]?[0-9]{1,18}", "double": NUMBER_PATTERN}
        return next(
            (
                name
                for name, pattern in patterns.items()
                if texts and all_match_pattern(pattern, *texts)
            ),
            "string",
        )

    expected = [
        (*key, count, len(values[key]), infer_type(values[key]))
        for key, count in file_counts.items()
    ]
    assert_rows(reports.csv_schema_inference(spark, any_dir), expected)


def test_header_drift_matches_reference(spark, any_dir):
    expected = []
    files = sorted(get_readable_files(any_dir), key=lambda file: file.file_id)
    for file in files:
        header_counts = Counter(
            tuple(other.header) for other in files if other.table == file.table
        )
        baseline_header = list(header_counts.most_common(1)[0][0])
        if file.header != baseline_header:
            missing = set(baseline_header) - set(file.header)
            extra = set(file.header) - set(baseline_header)
            common_columns = set(baseline_header) & set(file.header)
            is_reordered = sorted(common_columns, key=baseline_header.index) != sorted(
                common_columns, key=file.header.index
            )
            expected.append(
                (
                    file.table,
                    file.name,
                    ",".join(sorted(missing)),
                    ",".join(sorted(extra)),
                    is_reordered,
                )
            )
    assert_rows(reports.csv_header_drift(spark, any_dir), expected)


def test_zip_format_check_matches_reference(spark, any_dir):
    expected = []
    for file in get_readable_files(any_dir, "customers"):
        zip_codes = [
            file.value(record, "customer_zip_code_prefix") for record in file.records
        ]
        unexpected_count = sum(
            not all_match_pattern("[0-9]{5}", value) for value in zip_codes
        )
        expected.append(
            (
                file.name,
                len(zip_codes),
                zip_codes.count(None),
                unexpected_count,
                unexpected_count == 0,
            )
        )
    assert_rows(reports.zip_format_check(spark, any_dir), expected)


def test_ingest_infers_numeric_types_and_preserves_table_on_failure(
    spark, warehouse, caplog
):
    def ingest(*files):
        report_df = ingest_deliveries(
            warehouse,
            create_source_df(spark, "csv_files", *files),
            ["orders", "sellers", "refunds"],
        )
        return [row.status for row in report_df.collect()]

    order_files = [
        make_csv_file_row(1, "orders", "zip,value,at\n01001,1,2024-01-01 10:00:00"),
        make_csv_file_row(2, "orders", "value,zip\n2.5"),
    ]
    assert ingest(*order_files, make_csv_file_row(3, "sellers", "id\nold")) == [
        "loaded",
        "loaded",
        "missing",
    ]
    assert "No files for table refunds" in caplog.text
    # Synthetic test data: the first file is truncated inside a quoted field.
    statuses = ingest(
        make_csv_file_row(4, "orders", 'zip\n"01'),
        make_csv_file_row(5, "sellers", "id\nnew"),
    )
    assert statuses == ["failed", "loaded", "missing"]
    assert dict(warehouse.read("orders").dtypes) == {
        "zip": "bigint",
        "value": "double",
        "at": "string",
    }
    assert_rows(
        warehouse.read("orders").select("zip", "value"), [(1001, 1.0), (None, 2.5)]
    )
    assert_rows(warehouse.read("sellers"), [("new",)])


def test_quarantine_preserves_raw_fields_and_is_overwritten_on_rerun(spark, warehouse):
    for _ in range(2):
        file_row = make_csv_file_row(
            1, "order_items", "order_id,price\na,1.5\nb,free", "f"
        )
        load_items(warehouse, create_source_df(spark, "csv_files", file_row))
    assert_rows(
        warehouse.read("order_items").select("order_id", "price"),
        [("a", Decimal("1.5"))],
    )
    quarantined_row = ("f", 2, "bad_amount", ["order_id", "price"], ["b", "free"])
    assert_rows(warehouse.read("order_items_quarantine"), [quarantined_row])
