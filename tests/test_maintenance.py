"""Tests for compacting the invoice history and removing replayed batches."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from tests.support.tables import (
    assert_matches_reference_sql,
    assert_same_rows,
    read_rows,
)
from tillhouse.plans.bronze import maintenance
from tillhouse.plans.bronze.maintenance import (
    compact_online_retail,
    remove_replayed_batches,
)
from tillhouse.schemas import RETAIL_COLUMNS, RETAIL_FIELDS
from tillhouse.storage.warehouse import PublishCheckError


def test_compaction_preserves_rows_and_partitions_by_month(spark, data_dir, warehouse):
    months_df = compact_online_retail(spark, data_dir, warehouse.root)
    assert_matches_reference_sql(
        months_df.drop("file_count"), compact_online_retail, data_dir
    )
    assert months_df.filter("file_count != 1").isEmpty()
    history = map(dict.values, read_rows(data_dir, "bronze_online_retail"))
    assert_same_rows(warehouse.read(maintenance.MONTHLY_TABLE), history)


def test_compaction_writes_more_files_for_larger_partitions(
    spark, awkward_dir, warehouse
):
    months_df = compact_online_retail(
        spark, awkward_dir, warehouse.root, target_file_bytes=500
    )
    smallest, *_, largest = months_df.orderBy("row_count").collect()
    assert smallest.file_count < largest.file_count
    partition_df = warehouse.snapshot().read(
        maintenance.MONTHLY_TABLE, {largest.invoice_month}
    )
    assert (partition_df.count(), len(partition_df.inputFiles())) == (
        largest.row_count,
        largest.file_count,
    )
    assert (
        len({Path(urlparse(file).path).parent for file in partition_df.inputFiles()})
        == 1
    )


def test_compaction_is_not_published_if_rows_are_lost(
    spark, awkward_dir, warehouse, monkeypatch
):
    monkeypatch.setattr(maintenance, "_one_task_per_file", lambda df, _: df.distinct())
    with pytest.raises(PublishCheckError):
        compact_online_retail(spark, awkward_dir, warehouse.root)
    assert not warehouse.snapshot().tables


def test_deduplication_removes_replays_and_preserves_other_rows(
    spark, awkward_dir, warehouse
):
    batches = remove_replayed_batches(spark, awkward_dir, warehouse.root).collect()
    replay_ids = {batch.batch_id for batch in batches if batch.replay_of}
    history = read_rows(awkward_dir, "bronze_online_retail")
    deduplicated_df = warehouse.read(maintenance.DEDUPLICATED_TABLE)
    assert replay_ids
    assert_same_rows(
        deduplicated_df,
        [row.values() for row in history if row["batch_id"] not in replay_ids],
    )
    assert maintenance.find_replays(deduplicated_df, RETAIL_COLUMNS).dropna().isEmpty()


def test_replay_detection_is_exact_when_all_hashes_collide(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(F, "hash", lambda *_: F.lit(0))
    batches_df = remove_replayed_batches(spark, awkward_dir)
    assert_matches_reference_sql(batches_df, remove_replayed_batches, awkward_dir)
