"""Small source tables covering edge cases. All data, including the corrupted text, is synthetic.

Every ID column is skewed, with one hot key on a third of its rows. Any value may be null, rows and keys are
duplicated, and text varies in case, padding and Unicode normalization form.
"""

import csv
import io
import random
from datetime import datetime, timedelta
from decimal import Decimal

from ordermill.sources.tables import RAW_COLUMNS
from tests.support import make_csv_file_row

STATUSES = ["delivered"] * 4 + [
    "shipped",
    "shipped",
    "canceled",
    "created",
    "Delivered",
    "delivered ",
    "",
    "removed",
]
EDGE_CASE_TIMESTAMPS = [
    "",
    "soon",
    "2023-02-30 10:00:00",
    "2023-05-01",
    "2023-05-01T10:00:00",
    " 2023-05-01 10:00:00",
    "2023-05-01 10:00:00\n",
    "2023-05-01 10:00:00.5",
    "2023-5-1 10:00:00",
    "2023-09-03 00:30:00",
    "2024-02-29 23:59:59",
]
CATEGORIES = [
    "Toys",
    "toys ",
    "café",
    "café",
    "",
    "￮",
    "\U0001f600",
    *(f"kind_{n}" for n in range(14)),
]
CITIES = [
    "são lia",
    "são lia",
    "SAO  LIA",
    " sao\tlia ",
    "rio",
    "Rio",
    "alone",
    " ",
    "",
    "a b",
    "a b",
]
STATES = ["QA", "QA", "QB", "QC", "qa", "QA ", ""]
TEXTS = [
    "fine",
    'said "no", twice',
    "two\nlines",
    "three\r\nlines\r\n",
    "lone\rreturn",
    "back\\slash\\",
    '\\"',
    '"',
    '""',
    "  padded  ",
    "\n\n",
    "#hash",
    "",
    "\U0001f600" * 3,
    "long, " * 4000,
]
ROW_COUNTS = {
    "orders": 4500,
    "order_items": 6000,
    "customers": 300,
    "products": 120,
    "sellers": 40,
    "payments": 900,
    "reviews": 600,
}


def generate_edge_case_tables(seed=7):
    """Generate all source tables as lists of dicts."""
    rng = random.Random(seed)
    generators = _build_value_generators(rng)

    def generate_rows(table, count):
        rows = [
            {
                name: None if rng.random() < 0.05 else generators[name]()
                for name in RAW_COLUMNS[table]
            }
            for _ in range(count)
        ]
        return rows + rng.sample(rows, count // 10)

    updates = []
    for update_id, row in enumerate(generate_rows("orders", 4000)):
        changed_at = datetime(2023, 8, 20) + timedelta(hours=6 * rng.randrange(200))
        lag = timedelta(
            seconds=rng.choice([0, 0.5, -1.5, 3600, 3600.9, 3601, 86_400 * 20])
        )
        timestamps = {"changed_at": changed_at, "received_at": changed_at + lag}
        updates.append(
            {
                **row,
                **timestamps,
                "update_id": update_id,
                "is_deleted": rng.random() < 0.15,
            }
        )
    return {
        **{
            f"raw_{table}": generate_rows(table, count)
            for table, count in ROW_COUNTS.items()
        },
        "order_updates": updates + rng.sample(updates, 300),
        "csv_files": _generate_delivered_files(rng, generate_rows),
        "check_rules": _generate_rules(rng),
    }


def _build_value_generators(rng):
    def make_id_generator(prefix, count):
        edge_case_ids = ["", f"{prefix}1 ", f"{prefix.upper()}1"]
        ids = [*edge_case_ids, *(f"{prefix}{number}" for number in range(1, count))]
        return lambda: f"{prefix}0" if rng.random() < 1 / 3 else rng.choice(ids)

    def generate_timestamp():
        if rng.random() < 0.1:
            return rng.choice(EDGE_CASE_TIMESTAMPS)
        start = rng.choice(
            [datetime(2023, 8, 20), datetime(2024, 5, 20), datetime(2024, 8, 20)]
        )
        return str(start + timedelta(minutes=rng.randrange(80 * 24 * 60)))

    def generate_amount():
        boundary_cents = [
            0,
            -100,
            1,
            10_000,
            10_001,
            50_000,
            50_001,
            500_000,
            1_000_000,
            1_000_001,
        ]
        return Decimal(
            rng.choice(boundary_cents) if rng.random() < 0.3 else rng.randrange(20_000)
        ).scaleb(-2)

    def one_of(values):
        return lambda: rng.choice(values)

    generators_by_type = {
        "string": generate_timestamp,
        "int": one_of([-1, 0, 1, 1, 1, 2, 2, 3, 4, 5, 99_999, 100_000]),
        "decimal(18,2)": generate_amount,
    }
    return {
        **{
            name: generators_by_type[data_type]
            for columns in RAW_COLUMNS.values()
            for name, data_type in columns.items()
        },
        "order_id": make_id_generator("o", 2000),
        "customer_id": make_id_generator("c", 250),
        "customer_unique_id": make_id_generator("c", 400),
        "product_id": make_id_generator("p", 70),
        "seller_id": make_id_generator("s", 30),
        "review_id": make_id_generator("r", 500),
        "order_status": one_of(STATUSES),
        "customer_city": one_of(CITIES),
        "seller_city": one_of(CITIES),
        "customer_state": one_of(STATES),
        "seller_state": one_of(STATES),
        "product_category_name": one_of(CATEGORIES),
        "product_name": one_of(TEXTS),
        "payment_method": one_of(["card", "wallet", "barter"]),
        "review_text": one_of(TEXTS),
    }


def _generate_delivered_files(rng, generate_rows):
    edge_case_numbers = [
        "1e3",
        "+7",
        "007",
        "1.",
        ".5",
        "1.234",
        " 1",
        "12\n",
        "1234567890",
        "١٢٣٤٥",
        "01001",
    ]
    files = []
    for file_id in range(120):
        table = rng.choice(
            ["orders", "order_items", "customers", "products", "reviews"]
        )
        header = (
            rng.sample(list(RAW_COLUMNS[table]), 4)
            if rng.random() < 0.3
            else list(RAW_COLUMNS[table])
        )
        header += rng.choice(
            [[], [], [], ["a.note"], [header[0]], [header[0].upper(), ""]]
        )
        records = [
            [
                (
                    rng.choice(edge_case_numbers)
                    if table != "products" and rng.random() < 0.1
                    else row.get(name)
                )
                for name in header
            ]
            for row in generate_rows(table, rng.randrange(12))
        ]
        if records and rng.random() < 0.3:
            records[0] = (
                records[0] + ["surplus"]
                if table in ("order_items", "reviews")
                else records[0][:2]
            )
        line_ending = rng.choice(["\n", "\r\n"])
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            lineterminator=line_ending,
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        writer.writerows([*[[]] * rng.randrange(2), header, [], *records])
        file_text = rng.choice(["", "﻿"]) + buffer.getvalue().removesuffix(
            rng.choice(["", line_ending])
        )
        files.append(
            make_csv_file_row(
                file_id, table, file_text, f"part_{rng.randrange(40)}.csv"
            )
        )
    malformed_texts = [
        "",
        "﻿",
        "\r\n\n",
        'a,b\n1,"cut off',
        'a,b\n"closed"early,2',
        'a,b\nstray"quote,2',
    ]
    files += [
        make_csv_file_row(200 + index, "reviews", text)
        for index, text in enumerate(malformed_texts)
    ]
    return [
        *files,
        make_csv_file_row(300, "Orders", "a\n1\n"),
        make_csv_file_row(301, "../refunds", 'a\n""\n'),
    ]


def _generate_rules(rng):
    check_types = [
        "not_null",
        "unique",
        "in_set",
        "between",
        "match_regex",
        "row_count",
        "unique_proportion",
        "NOT_NULL",
    ]
    rules = []
    for rule_id in range(90):
        table = rng.choice(["orders", "order_items", "reviews"])
        rules.append(
            {
                "rule_id": rule_id,
                "suite_name": f"suite_{rule_id % 60}",
                "table_name": rng.choice([f"raw_{table}"] * 9 + [table]),
                "check_type": rng.choice(check_types),
                "column_name": rng.choice(
                    [*RAW_COLUMNS[table], *RAW_COLUMNS[table], "ORDER_ID", None]
                ),
                "min_value": rng.choice([None, 0.0, 0.01, 1.0]),
                "max_value": rng.choice([None, 0.5, 100.0, 1e6]),
                "value_set": rng.choice([None, [], ["1", "100.00", "delivered", None]]),
                "regex": rng.choice([None, "(", "", r"^\d{4}-", r"00$", "^.+$"]),
                "severity": rng.choice(["critical", "warning"]),
            }
        )
    return rules
