"""Tests for commits, scratch tables and the database sink."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.support.tables import assert_same_rows, to_tuples
from tillhouse.session import run_concurrently
from tillhouse.storage import scratch
from tillhouse.storage.warehouse import ConcurrentCommitError, Warehouse


def ids(df) -> list[int]:
    return sorted(row[0] for row in to_tuples(df))


def test_multi_table_commit_is_atomic(spark, warehouse):
    with warehouse.commit() as commit:
        commit.append("parents", spark.range(2))
        commit.append("children", spark.range(3))
        assert ids(commit.read("parents")) == [0, 1]
        assert not warehouse.snapshot().tables
    assert set(warehouse.snapshot().tables) == {"parents", "children"}


def test_failed_commit_leaves_warehouse_unchanged(spark, warehouse):
    warehouse.replace("numbers", spark.range(2))
    with pytest.raises(ZeroDivisionError), warehouse.commit() as commit:
        commit.replace("numbers", spark.range(5))
        commit.marks["done"] = 1 / 0
    assert ids(warehouse.read("numbers")) == [0, 1]
    assert warehouse.snapshot().version == 1


def test_reads_have_snapshot_isolation(spark, warehouse):
    warehouse.replace("numbers", spark.range(2))
    snapshot_df = warehouse.read("numbers")
    warehouse.replace("numbers", snapshot_df.selectExpr("id + 10 AS id"))
    assert (ids(snapshot_df), ids(warehouse.read("numbers"))) == ([0, 1], [10, 11])


def test_later_concurrent_commit_is_rejected(spark, warehouse):
    with pytest.raises(ConcurrentCommitError), warehouse.commit() as stale_commit:
        stale_commit.append("numbers", spark.range(5))
        warehouse.replace("numbers", spark.range(1))
    assert ids(warehouse.read("numbers")) == [0]


def test_append_rejects_incompatible_schema(spark, warehouse):
    warehouse.replace("numbers", spark.range(1))
    with pytest.raises(ValueError, match="cannot take"), warehouse.commit() as commit:
        commit.append("numbers", spark.range(1).selectExpr("string(id) AS id"))


def test_added_column_is_null_in_existing_rows(spark, warehouse):
    warehouse.replace("numbers", spark.range(1))
    with warehouse.commit() as commit:
        commit.append("numbers", spark.range(1, 2).selectExpr("'one' AS name", "id"))
    assert_same_rows(warehouse.read("numbers"), [(None, 0), ("one", 1)])


def test_replace_partitions_preserves_other_partitions(spark, warehouse):
    partition_expr = F.expr("string(id div 10)")
    with warehouse.commit() as commit:
        commit.append("numbers", spark.range(0, 30, 5), partition_expr)
    original_locations = warehouse.snapshot().locations("numbers", {"0"})
    with warehouse.commit() as commit:
        commit.replace_partitions(
            "numbers", spark.range(11, 12), partition_expr, labels={"1", "2"}
        )
    assert ids(warehouse.read("numbers")) == [0, 5, 11]
    assert warehouse.snapshot().locations("numbers", {"0"}) == original_locations


def test_writer_removes_only_its_own_expired_files(spark, warehouse):
    (other_writer_file,) = warehouse.replace(
        "numbers", spark.range(0, 1, 1, 1)
    ).inputFiles()
    writer = Warehouse(spark, warehouse.root, retained_versions=2)
    versions = [writer.replace("numbers", spark.range(n, n + 1)) for n in range(1, 6)]
    root = Path(warehouse.root)
    assert [int(path.stem) for path in sorted(root.glob("_commits/*.json"))] == [
        1,
        5,
        6,
    ]
    assert len(list(root.glob("numbers/*"))) == 3
    assert (ids(versions[-2]), ids(warehouse.read("numbers"))) == ([4], [5])
    superseded = {
        Path(file).parent.name
        for file in (other_writer_file, *versions[-2].inputFiles())
    }
    assert {Path(path).name for path in writer.unlisted()} == superseded


def test_follow_reads_each_append_once_and_resets_after_overwrite(spark, warehouse):
    def write_and_sync(operation, df):
        with warehouse.commit() as commit:
            getattr(commit, operation)("source", df)
            commit.append("target", commit.follow("source", "target"))
        return ids(warehouse.read("target"))

    assert write_and_sync("append", spark.range(2)) == [0, 1]
    assert write_and_sync("append", spark.range(2, 3)) == [0, 1, 2]
    assert write_and_sync("replace", spark.range(7, 8)) == [7]


def test_materialized_result_survives_scratch_table_cleanup(spark):
    scratch_files = []

    def build():
        intermediate_df = scratch.materialize(spark.range(3))
        scratch_files.append(Path(urlparse(intermediate_df.inputFiles()[0]).path))
        return intermediate_df

    assert ids(scratch.materialize_result(spark, build)) == [0, 1, 2]
    assert not scratch_files[0].exists()


def test_scratch_tables_use_shared_dir_and_are_deleted_on_context_exit(spark):
    def materialize_to_dir(df) -> Path:
        return Path(urlparse(scratch.materialize(df).inputFiles()[0]).path).parent

    unscoped_dir = materialize_to_dir(spark.range(1))
    with scratch.temporary_tables():
        scoped_dirs = run_concurrently(
            spark, materialize_to_dir, [spark.range(1), spark.range(2)]
        )
        assert all(path.exists() for path in scoped_dirs)
    assert unscoped_dir.exists() and not any(path.exists() for path in scoped_dirs)
    assert Path(urlparse(spark.sparkContext.getCheckpointDir()).path).is_relative_to(
        unscoped_dir.parent
    )
