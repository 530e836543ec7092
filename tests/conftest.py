"""Shared fixtures. TEST_DATA_DIR points to the directory containing sf0.001, sf0.01 and sf0.1."""

import os
from pathlib import Path

import pytest

from ordermill.session import build_session
from ordermill.sources.csv_folder import write_csv
from ordermill.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import (
    LARGE_DATA_CONF,
    create_source_df,
    item,
    order,
    settings,
    write_data_folder,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a shared session in a time zone with DST gaps to expose any zone-dependent arithmetic."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Santiago",
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_if_large(spark):
    """Disable broadcast joins and partition coalescing to simulate query plans for large tables."""
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def full_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def any_dir(request):
    """Parametrize over the sample, edge-case and empty datasets. The edge-case one uses large-table query plans."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="session")
def export_dir(spark, tmp_path_factory):
    """Write CSV exports of two orders, one item and one customer."""
    temp_dir = tmp_path_factory.mktemp("exports")
    customer = {"customer_id": "c1", "customer_unique_id": "u1", "customer_state": "QA"}
    tables = {
        "orders": [order("a"), order("b")],
        "order_items": [item("a")],
        "customers": [customer],
        "products": [],
    }
    for name, rows in tables.items():
        write_csv(
            create_source_df(spark, f"raw_{name}", *rows), f"{temp_dir}/{name}.csv"
        )
    return str(temp_dir)
