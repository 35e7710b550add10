"""Tests for merging deliveries into existing tables: upserts, idempotency and partition pruning."""

import pytest

from tests.support import plain
from tests.support.awkward import (
    make_cart,
    make_carts_body,
    make_csv_body,
    make_landing_rows,
    make_user,
    make_users_body,
)
from tests.support.tables import assert_same_rows, read_rows, to_tuples, write_tables
from tillhouse.plans.bronze.load import load_online_retail
from tillhouse.plans.silver import merge
from tillhouse.plans.silver.lines import read_matching_days


def get_latest_records(data_dir, source) -> dict[int, tuple]:
    records = (
        record
        for delivery in plain.get_valid_deliveries(data_dir, source)
        for record in delivery.records
    )
    return {record[0]: record for record in records if record[0] is not None}


def test_user_merge_upserts_latest_profile(spark, data_dir):
    stored_profiles = {
        user_id: row[1:]
        for user_id, row in plain.get_latest_rows(data_dir, "bronze_users").items()
    }
    expected = {
        user_id: (*profile, "kept") for user_id, profile in stored_profiles.items()
    }
    for user_id, (*profile, _) in get_latest_records(data_dir, "users").items():
        action = (
            "unchanged" if tuple(profile) == stored_profiles.get(user_id) else "updated"
        )
        expected[user_id] = (
            *profile,
            action if user_id in stored_profiles else "inserted",
        )
    assert_same_rows(merge.merge_user_documents(spark, data_dir), expected.values())


def test_cart_merge_replaces_header_and_all_lines_with_latest_version(spark, data_dir):
    def summarize_cart(header, lines, action):
        return (
            *header[:3],
            len(set(lines)),
            sum(line[3] or 0 for line in set(lines)),
            action,
        )

    stored_lines = {}
    for row in read_rows(data_dir, "bronze_cart_products"):
        cart_id, *line, batch_id, _ = row.values()
        stored_lines.setdefault((cart_id, batch_id), []).append(tuple(line))
    expected = {
        key: summarize_cart(header, stored_lines.get((key, batch_id), []), "kept")
        for key, (batch_id, *header) in plain.get_latest_rows(
            data_dir, "bronze_carts"
        ).items()
    }
    for key, cart in get_latest_records(data_dir, "carts").items():
        expected[key] = summarize_cart(
            cart, cart[-1], "replaced" if key in expected else "inserted"
        )
    assert_same_rows(merge.merge_cart_responses(spark, data_dir), expected.values())


def test_retail_merge_inserts_only_lines_missing_from_bronze(
    spark, data_dir, warehouse
):
    history = [
        tuple(row.values())[:8] for row in read_rows(data_dir, "bronze_online_retail")
    ]
    first_file_ids = {}
    for delivery in sorted(
        plain.get_valid_deliveries(data_dir, "retail"),
        key=lambda delivery: -delivery.id,
    ):
        first_file_ids |= dict.fromkeys(delivery.records, delivery.id)
    new_lines = first_file_ids.keys() - set(history)
    inserted_df = merge.merge_retail_files(spark, data_dir, warehouse.root)
    assert_same_rows(inserted_df, [(*line, first_file_ids[line]) for line in new_lines])
    stored_df = warehouse.read("bronze_online_retail")
    assert_same_rows(stored_df.select(stored_df.columns[:8]), [*history, *new_lines])


def test_user_merge_is_idempotent(spark, awkward_dir, warehouse):
    first_df, second_df = (
        merge.merge_user_documents(spark, awkward_dir, warehouse.root) for _ in "12"
    )
    assert_same_rows(second_df.drop("action"), first_df.drop("action"))
    assert set(to_tuples(second_df.select("action"))) == {("kept",), ("unchanged",)}


def test_cart_merge_is_idempotent(spark, awkward_dir, warehouse):
    first_df, second_df = (
        merge.merge_cart_responses(spark, awkward_dir, warehouse.root) for _ in "12"
    )
    assert_same_rows(second_df.drop("action"), first_df.drop("action"))
    assert set(to_tuples(second_df.select("action"))) == {("kept",), ("replaced",)}


def test_retail_merge_is_idempotent(spark, awkward_dir, warehouse):
    first_df, second_df = (
        merge.merge_retail_files(spark, awkward_dir, warehouse.root) for _ in "12"
    )
    assert not first_df.isEmpty() and second_df.isEmpty()


@pytest.mark.parametrize(
    "job, table",
    [
        (merge.merge_user_documents, merge.CURRENT_USERS),
        (merge.merge_cart_responses, merge.CURRENT_CART_LINES),
    ],
)
def test_incremental_merge_rewrites_only_affected_partitions(
    spark, tmp_path, warehouse, job, table
):
    def write_deliveries(directory, ids, version):
        users = [make_user(id=n, age=version) for n in ids]
        carts = [make_cart(id=n, userId=version) for n in ids]
        return write_tables(
            tmp_path / directory,
            user_documents=make_landing_rows(
                [make_users_body(*users)], first_id=version
            ),
            cart_responses=make_landing_rows(
                [make_carts_body(*carts)], first_id=version
            ),
            **dict.fromkeys(
                ["bronze_users", "bronze_carts", "bronze_cart_products"], []
            ),
        )

    job(
        spark,
        write_deliveries("first", range(-40, 60), 1),
        warehouse.root,
        ids_per_range=10,
    )
    files_before = set(warehouse.read(table).inputFiles())
    merged_df = job(
        spark,
        write_deliveries("second", [7, 1000], 3),
        warehouse.root,
        ids_per_range=10,
    )
    assert (
        len(files_before) > 5
        and len(files_before - set(warehouse.read(table).inputFiles())) == 2
    )
    assert merged_df.filter("action != 'kept'").count() == 2
    rebuilt_df = job(spark, write_deliveries("first", [7, 1000], 3))
    assert_same_rows(merged_df.drop("action"), rebuilt_df.drop("action"))


def test_read_matching_days_scans_only_matching_month_and_undated_partitions(
    spark, tmp_path, warehouse
):
    timestamps = ["01-10-2024 08:00", "01-11-2024 08:00", "02-11-2024 08:00", "NA"]
    lines = [f"1,A,TRAY,1,{timestamp},1,1,Norland" for timestamp in timestamps]
    landing_dir = write_tables(
        tmp_path / "landing", retail_files=make_landing_rows([make_csv_body(*lines)])
    )
    loaded_df = load_online_retail(spark, landing_dir, warehouse.root)
    incoming_df = loaded_df.filter("day(InvoiceDate) = 2 OR InvoiceDate IS NULL")
    matching_df = read_matching_days(
        warehouse.snapshot(), "bronze_online_retail", incoming_df
    )
    scanned_partitions = {
        file.split("/")[-2].partition("=")[2] for file in matching_df.inputFiles()
    }
    assert (scanned_partitions, matching_df.count()) == ({"2024-11", "undated"}, 2)
