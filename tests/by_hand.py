"""Reference parser for delivered CSV files, built on Python's csv module to cross-check the Spark jobs."""

import csv
import io
from dataclasses import dataclass

from tests.support import read_rows


@dataclass
class ParsedFile:
    file_id: int
    table: str
    name: str
    header: list[str] | None
    records: list[list[str]]

    @property
    def is_broken(self):
        return self.header is None or any(
            len(record) > len(self.header) for record in self.records
        )

    def value(self, record, column):
        index = self.header.index(column) if column in self.header else len(record)
        return record[index] or None if index < len(record) else None


def get_latest_files(data_dir):
    rows = sorted(read_rows(data_dir, "csv_files"), key=lambda row: row["file_id"])
    return [
        _parse_file(row)
        for row in {(row["table_name"], row["file_name"]): row for row in rows}.values()
    ]


def get_readable_files(data_dir, table=None):
    return [
        file
        for file in get_latest_files(data_dir)
        if file.header is not None and table in (None, file.table)
    ]


def load_ledger(data_dir):
    return [
        (
            file.table,
            file.name,
            file.file_id,
            *(("rejected", 0) if file.is_broken else ("loaded", len(file.records))),
        )
        for file in get_latest_files(data_dir)
    ]


def _parse_file(row):
    text = row["file_text"].removeprefix("﻿")
    try:
        lines = [
            line
            for line in csv.reader(io.StringIO(text, newline=""), strict=True)
            if line
        ]
    except csv.Error:
        lines = []
    # The csv module accepts a quote inside an unquoted field; RFC 4180 does not.
    if any(
        unquoted and unquoted[-1] not in ",\n" for unquoted in text.split('"')[:-1:2]
    ):
        lines = []
    return ParsedFile(
        row["file_id"],
        row["table_name"],
        row["file_name"],
        lines[0] if lines else None,
        lines[1:],
    )
