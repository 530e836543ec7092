"""Tests for the CLI, from CSV ingestion to reporting."""

import pyarrow.parquet as pq

from ordermill.cli import main
from tests.support import create_arrow_table, assert_rows, make_csv_file_row, update


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) > 70 and all(len(line.split()) > 3 for line in lines)


def test_ingest_exits_nonzero_when_table_fails(warehouse, tmp_path):
    file_rows = [
        make_csv_file_row(1, "orders", ""),
        make_csv_file_row(2, "sellers", "a\n1"),
    ]
    pq.write_table(create_arrow_table("csv_files", file_rows), tmp_path / "f")
    command = [
        "ingest-files",
        "--files",
        str(tmp_path / "f"),
        "--warehouse",
        warehouse.location,
    ]
    assert (main(command), main([*command, "--tables", "sellers"])) == (1, 0)


def test_stream_processes_available_input_files(warehouse, tmp_path):
    (tmp_path / "order_updates").mkdir()
    pq.write_table(
        create_arrow_table("order_updates", [update(1, "a", "2024-03-01")]),
        tmp_path / "order_updates/1.parquet",
    )
    assert (
        main(
            [
                "stream",
                "status_board",
                "--inbox",
                str(tmp_path),
                "--warehouse",
                warehouse.location,
            ]
        )
        == 0
    )
    assert_rows(
        warehouse.read("status_board").select("order_status", "orders"),
        [("delivered", 1)],
    )
