"""Tests for warehouse tables and views, atomic writes, and intermediate tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from ordermill.operators.merge import Rollup, merge
from ordermill.sources import atomic, files
from ordermill.sources.scratch import (
    materialize,
    materialized,
    removing_intermediates,
    get_scratch_dir,
)
from ordermill.sources.tables import create_small_df
from ordermill.sources.warehouse import Warehouse
from tests.support import (
    assert_rows,
    crash_before_commit,
    get_executed_plan,
    count_input_rows,
)


@pytest.fixture
def rows(spark):
    return lambda *values: create_small_df(spark, values, "id int, month string")


@pytest.fixture
def table(warehouse, rows):
    atomic_table = warehouse.atomic("facts", col("month"))
    atomic_table.overwrite(
        rows((1, "jan"), (2, "feb"), (3, "feb"), (4, None), (5, "a/b=c"))
    )
    return atomic_table


def test_tables_persist_across_catalogs(spark, tmp_path, rows):
    location = str(tmp_path / "it's a folder")
    Warehouse(spark, location).publish("facts", rows((1, "jan")))
    reopened = Warehouse(spark, location, database="fresh_catalog")
    assert_rows(reopened.read("facts"), [(1, "jan")])
    assert_rows(reopened.publish("facts", rows((2, "feb"))), [(2, "feb")])


def test_views_reflect_table_updates_and_can_be_replaced(warehouse, rows):
    warehouse.publish("facts", rows((1, "jan")))
    assert_rows(warehouse.define_view("ids", "SELECT id FROM {facts}"), [(1,)])
    warehouse.publish("facts", rows((2, "feb")))
    assert_rows(warehouse.read("ids"), [(2,)])
    assert_rows(warehouse.define_view("ids", "SELECT -id AS id FROM {facts}"), [(-2,)])


def test_publish_is_atomic_for_sql_clients(spark, warehouse, rows):
    def read_view():
        return spark.table(f"{warehouse.database}.ids")

    warehouse.publish("facts", rows((1, "jan")))
    warehouse.define_view("ids", "SELECT id FROM {facts}")
    with pytest.raises(PySparkException):
        warehouse.publish(
            "facts", rows((2, "feb")).withColumn("id", raise_error("boom").cast("int"))
        )
    warehouse.publish(
        "facts", rows((3, "mar")), audit=lambda _: assert_rows(read_view(), [(1,)])
    )
    assert_rows(read_view(), [(3,)])
    warehouse.publish("facts", rows().drop("month"))
    assert_rows(read_view(), [])


def test_new_catalog_discovers_published_table(spark, warehouse, rows):
    for row_id in (1, 2):
        warehouse.publish("facts", rows((row_id, "jan")))
    reopened = Warehouse(spark, warehouse.location, database="after_publishing")
    assert_rows(reopened.define_view("ids", "SELECT id FROM {facts}"), [(2,)])


@pytest.mark.parametrize("values", [[], [(1, "jan"), (1, "jan"), (None, None)]])
def test_count_does_not_scan_published_table(spark, warehouse, rows, values):
    warehouse.publish("facts", rows((7, "earlier")))
    warehouse.publish("facts", rows(*values))
    with crash_before_commit("facts"):
        warehouse.publish("facts", rows((8, "lost")))
    reopened = Warehouse(spark, warehouse.location)
    assert reopened.count("facts") == len(values)
    assert count_input_rows(spark, lambda: reopened.count("facts")) == 0


def test_count_is_recomputed_when_stored_count_is_stale(warehouse, rows):
    warehouse.publish("facts", rows((1, "jan")))
    warehouse.atomic("facts").append(rows((2, "feb"), (3, "feb")))
    assert warehouse.count("facts") == 3
    warehouse.atomic("facts").overwrite(rows((2, "feb"), (3, "feb")))
    assert warehouse.count("facts") == 2


def test_attach_supports_partitioned_data_and_never_modifies_source_files(
    spark, warehouse, rows, tmp_path
):
    partitioned_path = str(tmp_path / "first")
    unpartitioned_path = str(tmp_path / "second")
    rows((1, "jan"), (2, "feb")).write.parquet(partitioned_path, partitionBy="month")
    rows((3, "mar")).write.parquet(unpartitioned_path)
    for path in (partitioned_path, unpartitioned_path, partitioned_path):
        warehouse.attach("facts", path)
        assert_rows(warehouse.read("facts"), spark.read.parquet(path).collect())
    warehouse.publish("facts", rows((4, "apr")))
    assert [
        spark.read.parquet(path).count()
        for path in (partitioned_path, unpartitioned_path)
    ] == [2, 1]
    with pytest.raises(ValueError, match="its own table"):
        warehouse.attach("facts", partitioned_path)


def test_existing_managed_table_is_not_overwritten(spark, tmp_path, rows):
    spark.sql("CREATE DATABASE shared LOCATION ?", [str(tmp_path / "shared")])
    rows((1, "jan")).write.saveAsTable("shared.theirs")
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), database="shared")
    warehouse.publish("other", rows())
    with pytest.raises(ValueError, match="managed"):
        warehouse.attach("theirs", warehouse.path("other"))
    with pytest.raises(ValueError, match="managed"):
        warehouse.publish("theirs", rows())
    assert_rows(warehouse.read("theirs"), [(1, "jan")])


def test_reader_sees_commits_from_another_instance(warehouse, table, rows):
    warehouse.atomic("facts", col("month")).overwrite(rows((8, "may")))
    assert_rows(table.read(), [(8, "may")])


def test_rollup_recomputes_only_affected_partitions(warehouse, rows):
    month = col("month")
    rollup = Rollup(
        warehouse.atomic("detail", month),
        warehouse.atomic("least", month),
        lambda df: df.groupBy(month).min("id"),
    )
    rollup.overwrite(rows((1, "jan"), (2, "jan"), (3, "feb"), (4, None), (5, "may")))
    may_folders = rollup.detail.folders(["may"]) + rollup.summary.folders(["may"])
    for _ in range(2):
        rollup.merge(rows((1, "feb")), rows((1, "feb"), (4, "feb")), "id")
        assert_rows(rollup.summary.read(), [("jan", 2), ("feb", 1), ("may", 5)])
    assert (
        rollup.detail.folders(["may"]) + rollup.summary.folders(["may"]) == may_folders
    )


def test_merge_rewrites_only_partitions_with_matching_keys(table, rows):
    january_files = table.read(["jan"]).inputFiles()
    merge(
        table,
        rows((2, "jan"), (6, "mar")),
        rows((2, None), (4, None), (5, None)).select("id"),
    )
    assert_rows(table.read(), [(1, "jan"), (2, "jan"), (3, "feb"), (6, "mar")])
    assert set(january_files) < set(table.read().inputFiles())


def test_failed_write_leaves_table_unchanged(table, rows):
    original_rows = table.read().collect()
    with pytest.raises(PySparkException):
        table.overwrite(
            table.read().withColumn(
                "id", when(col("id") < 3, 0).otherwise(raise_error("boom"))
            )
        )
    assert_rows(table.read(), original_rows)


def test_replayed_batch_is_skipped(table, rows):
    for _ in range(2):
        table.append(rows((9, "jan")), batch_id=0)
    assert_rows(table.read(["jan"]), [(1, "jan"), (9, "jan")])


def test_conflicting_concurrent_write_is_rejected(table, rows):
    with pytest.raises(FileExistsError):
        table.overwrite(
            rows((7, "jan")), audit=lambda _: table.overwrite(rows((8, "jan")))
        )
    assert_rows(table.read(), [(8, "jan")])


def test_partitions_over_folder_limit_are_compacted(table, rows, monkeypatch):
    monkeypatch.setattr(atomic, "MAX_FOLDERS_PER_PARTITION", 3)
    for row_id in range(10, 15):
        table.append(rows((row_id, "jan")))
    assert_rows(
        table.read(["jan"]), [(row_id, "jan") for row_id in (1, 10, 11, 12, 13, 14)]
    )
    assert len(table.read(["jan"]).inputFiles()) <= 3


def test_obsolete_folders_are_listed_but_not_deleted(table, rows):
    table.replace_partitions(rows(), ["feb"])
    assert table.obsolete_folders() == []
    (folder,) = table.obsolete_folders(keep_versions=1)
    assert folder.endswith("part=feb") and Path(folder).is_dir()


def test_uncommitted_folder_becomes_obsolete_after_next_commit(table, rows):
    with crash_before_commit("facts"):
        table.append(rows((6, "jun")))
    assert table.obsolete_folders() == []
    table.append(rows((7, "jul")))
    (folder,) = table.obsolete_folders()
    assert Path(folder, "part=jun").is_dir()


def test_keyed_table_reads_are_consistent_before_and_after_compaction(warehouse, rows):
    keyed_table = warehouse.keyed("facts")
    expected = {n: f"m{n}" for n in range(300)}
    compaction_states = set()
    keyed_table.change(rows(*expected.items(), (1, "second row")).coalesce(1), 0)
    for batch_id in (1, 2, 2, 3, 4):
        keyed_table.change(
            rows((batch_id, "new")),
            batch_id,
            removed_keys=rows((100 + batch_id, None)).select("id"),
        )
        expected[batch_id] = "new"
        expected.pop(100 + batch_id, None)
        assert_rows(warehouse.read("facts"), expected.items())
        compaction_states.add(
            all("part=base" in path for path in keyed_table.read().inputFiles())
        )
    assert compaction_states == {False, True}


@pytest.mark.parametrize("values", [[], [(1, "jan"), (1, "jan"), (2, None)]])
def test_keyed_table_without_pending_changes_is_read_without_shuffle(
    as_if_large, warehouse, rows, values
):
    warehouse.keyed("facts").change(rows(), 0)
    warehouse.keyed("facts").change(
        rows(*values), 1, removed_keys=rows((3, None)).select("id")
    )
    current_df = warehouse.read("facts")
    assert current_df.dtypes == rows().dtypes
    assert_rows(current_df, values)
    assert "Exchange" not in get_executed_plan(current_df)


def test_materialized_writes_to_scratch_dir_and_cleans_up_on_exit(spark, rows):
    with materialized(rows((1, "jan"))) as materialized_df:
        file_path = materialized_df.inputFiles()[0]
        assert get_scratch_dir(spark).removeprefix("file:") in file_path
    assert not files.exists(spark, file_path)


def test_run_removes_only_its_own_intermediate_tables(spark, rows):
    existing_df = materialize(rows((1, "jan")))
    with removing_intermediates(spark):
        file_path = materialize(existing_df).inputFiles()[0]
    assert not files.exists(spark, file_path)
    assert_rows(existing_df, [(1, "jan")])


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
