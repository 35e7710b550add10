"""Tests for erasing inactive users from tables and their underlying data files."""

from collections import Counter
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq

from tests.support.tables import assert_same_rows, read_rows
from tillhouse.plans.bronze.retention import erase_inactive_users

USER_ID_COLUMNS = {
    "bronze_users": "id",
    "bronze_user_address": "user_id",
    "bronze_carts": "userid",
}


def test_erases_only_inactive_users_from_tables_and_files(spark, data_dir, warehouse):
    tables = {table: read_rows(data_dir, table) for table in USER_ID_COLUMNS}
    events = [
        (row["loaded_at"], t, row[USER_ID_COLUMNS[t]])
        for t in USER_ID_COLUMNS
        for row in tables[t]
    ]
    user_events = sorted(event for event in events if event[2] is not None)
    last_seen = {user_id: loaded_at for loaded_at, _, user_id in user_events}
    cutoff = (
        sorted(last_seen.values())[len(last_seen) // 2]
        if user_events
        else datetime(2024, 1, 1)
    )
    erased_ids = {
        user_id for user_id, loaded_at in last_seen.items() if loaded_at < cutoff
    }
    counts = Counter(
        (user_id, table == "bronze_carts") for _, table, user_id in user_events
    )
    expected = [
        (
            (user_id, loaded_at, True, counts[user_id, False], counts[user_id, True], 0)
            if user_id in erased_ids
            else (
                user_id,
                loaded_at,
                False,
                0,
                0,
                counts[user_id, False] + counts[user_id, True],
            )
        )
        for user_id, loaded_at in last_seen.items()
    ]
    assert_same_rows(
        erase_inactive_users(spark, data_dir, warehouse.root, str(cutoff)), expected
    )

    for table, id_column in USER_ID_COLUMNS.items():
        remaining = [row for row in tables[table] if row[id_column] not in erased_ids]
        if table == "bronze_carts":
            remaining += [
                {**row, id_column: None}
                for row in tables[table]
                if row[id_column] in erased_ids
            ]
        data_files = Path(warehouse.root, table).rglob("*.parquet")
        actual = [row for file in data_files for row in pq.read_table(file).to_pylist()]
        num_columns = len(tables[table][0]) if tables[table] else 0
        assert_same_rows(
            [list(row.values())[:num_columns] for row in actual],
            map(dict.values, remaining),
        )

    version = warehouse.snapshot().version
    rerun_df = erase_inactive_users(spark, data_dir, warehouse.root, str(cutoff))
    assert (
        rerun_df.filter("erased").isEmpty() and warehouse.snapshot().version == version
    )


def test_superseded_files_of_an_earlier_run_are_reported_not_removed(
    spark, awkward_dir, warehouse, caplog
):
    erase_inactive_users(spark, awkward_dir, warehouse.root, cutoff="1900-01-01")
    erase_inactive_users(spark, awkward_dir, warehouse.root, cutoff="2100-01-01")
    assert warehouse.read("bronze_users").filter("id IS NOT NULL").isEmpty()
    superseded = warehouse.unlisted()
    assert len(superseded) == 3 and all(folder in caplog.text for folder in superseded)
