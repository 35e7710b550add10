"""Streams produce the same tables regardless of batching, input order, failures and restarts."""

import os
import random
import shutil
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import plain
from tests.support.awkward import (
    VALID_CSV_LINE,
    make_csv_body,
    make_landing_rows,
    make_user,
    make_users_body,
)
from tests.support.tables import (
    assert_same_rows,
    query_duckdb,
    read_rows,
    read_reference_sql,
    to_tuples,
    write_files,
    write_tables,
)
from tillhouse.plans.bronze.history import shallow_clone_history
from tillhouse.plans.bronze.load import load_online_retail
from tillhouse.plans.bronze.maintenance import MONTHLY_TABLE, compact_online_retail
from tillhouse.sources import feeds
from tillhouse.sources.feeds import RETAIL
from tillhouse.storage import files
from tillhouse.streaming import cart_join, deliveries, sales
from tillhouse.streaming.increments import Pace

ONE_FILE_PER_TRIGGER = Pace(max_bytes=1)


def expected_carts(data_dir):
    for delivery in plain.get_valid_deliveries(data_dir, "carts"):
        for record_no, (*header, lines) in enumerate(delivery.records, 1):
            yield delivery.id, record_no, *header[:4], len(lines), sum(
                p[3] or 0 for p in lines
            )


def expected_lines(data_dir):
    return [
        (d.id, *line)
        for d in plain.get_valid_deliveries(data_dir, "retail")
        for line in d.records
    ]


def expected_users(data_dir):
    latest, version_counts = {}, Counter()
    for d in plain.get_valid_deliveries(data_dir, "users"):
        for user, (user_id, *address) in zip(
            plain.extract_bronze_rows(d, "users"),
            plain.extract_bronze_rows(d, "user_address"),
        ):
            version_counts[user_id] += 1
            latest[user_id] = (
                *user,
                *address,
                d.id,
                d.received_at,
                version_counts[user_id],
            )
    return [row for user_id, row in latest.items() if user_id is not None]


EXPECTED = {
    deliveries.stream_cart_responses: expected_carts,
    deliveries.stream_retail_files: expected_lines,
    deliveries.stream_user_upserts: expected_users,
}
INPUT_TABLES = {
    deliveries.stream_cart_responses: ["cart_responses"],
    deliveries.stream_retail_files: ["retail_files"],
    deliveries.stream_user_upserts: ["user_documents"],
    sales.stream_distinct_retail_lines: ["bronze_online_retail"],
    sales.stream_hourly_revenue: ["bronze_online_retail"],
    sales.stream_customer_visits: ["bronze_online_retail"],
    cart_join.stream_cart_line_join: ["bronze_carts", "bronze_cart_products"],
}


def expected_rows(stream, data_dir):
    if stream in EXPECTED:
        return EXPECTED[stream](data_dir)
    return query_duckdb(data_dir, read_reference_sql(stream))


@pytest.mark.parametrize("stream", EXPECTED)
def test_valid_deliveries_are_loaded(spark, data_dir, stream):
    assert_same_rows(stream(spark, data_dir), expected_rows(stream, data_dir))


@pytest.mark.parametrize("stream", INPUT_TABLES)
def test_micro_batching_and_crashes_do_not_change_the_result(
    spark, awkward_dir, tmp_path, warehouse, monkeypatch, stream
):
    source_dir = str(tmp_path / "arriving")
    original_publish = files.publish_text
    tables = {table: read_rows(awkward_dir, table) for table in INPUT_TABLES[stream]}
    for rows in tables.values():
        random.Random(4).shuffle(rows)

    def crash_before_publishing(*_):
        raise ConnectionError("made-up crash")

    def crash_after_publishing(*args):
        original_publish(*args)
        raise ConnectionError("made-up crash")

    for offset, crash in enumerate([crash_before_publishing, crash_after_publishing]):
        write_tables(
            source_dir, **{table: rows[offset::3] for table, rows in tables.items()}
        )
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="crash"
        ):
            patch.setattr(files, "publish_text", crash)
            stream(spark, source_dir, warehouse.root)
    write_tables(source_dir, **{table: rows[2::3] for table, rows in tables.items()})
    result_df = stream(spark, source_dir, warehouse.root, ONE_FILE_PER_TRIGGER)
    assert_same_rows(result_df, expected_rows(stream, awkward_dir))


def test_late_row_merges_two_visits_across_month_boundary(spark, tmp_path, warehouse):
    def ingest_and_get_visits(*timestamps):
        rows = [
            {"customerid": 1, "invoiceno": "A", "invoicedate": timestamp}
            for timestamp in timestamps
        ]
        source_dir = write_tables(tmp_path / "arriving", bronze_online_retail=rows)
        return to_tuples(
            sales.stream_customer_visits(spark, source_dir, warehouse.root)
        )

    first = datetime(2024, 1, 31, 23, 50)
    last = datetime(2024, 2, 1, 1, 20)
    assert len(ingest_and_get_visits(first, datetime(2024, 2, 1, 0, 20), last)) == 2
    assert ingest_and_get_visits(datetime(2024, 2, 1, 0, 50)) == [
        (1, first, last, 4, 1)
    ]


def test_loads_files_once_regardless_of_age_and_rejects_malformed_files(
    spark, tmp_path, warehouse
):
    inbox = write_files(
        tmp_path / "inbox", {"retail/a.csv": make_csv_body(VALID_CSV_LINE)}
    )
    assert deliveries.stream_retail_files(spark, inbox, warehouse.root).count() == 1

    write_files(
        inbox,
        {
            "retail/old.csv": make_csv_body(VALID_CSV_LINE),
            "retail/bad.csv": make_csv_body(VALID_CSV_LINE, "1,2"),
        },
    )
    os.utime(f"{inbox}/retail/old.csv", (0, datetime(2001, 1, 1).timestamp()))
    assert deliveries.stream_retail_files(spark, inbox, warehouse.root).count() == 2
    (rejected,) = warehouse.read("rejected_retail_files").collect()
    assert (
        Path(rejected.delivery_name).name,
        rejected.record_no,
        rejected.content,
    ) == ("bad.csv", 2, "1,2")


def test_stream_reads_only_committed_warehouse_data(spark, tmp_path, warehouse):
    def load_and_get_countries(country):
        landing_rows = make_landing_rows(
            [make_csv_body(VALID_CSV_LINE, VALID_CSV_LINE.replace("Norland", country))]
        )
        landing_dir = write_tables(tmp_path / country, retail_files=landing_rows)
        load_online_retail(spark, landing_dir, warehouse.root)
        with pytest.raises(KeyboardInterrupt), warehouse.commit() as aborted_commit:
            uncommitted_df = aborted_commit.read("bronze_online_retail").replace(
                "Norland", "Nowhere"
            )
            aborted_commit.append("bronze_online_retail", uncommitted_df)
            raise KeyboardInterrupt
        lines_df = sales.stream_distinct_retail_lines(
            spark, warehouse.root, warehouse.root
        )
        return sorted(row.country for row in lines_df.collect())

    history_dir = write_tables(
        tmp_path / "history", bronze_online_retail=[{"country": "Altland"}]
    )
    shallow_clone_history(warehouse, history_dir, RETAIL.tables)
    assert load_and_get_countries("Estland") == ["Altland", "Estland", "Norland"]
    assert load_and_get_countries("Sudland") == [
        "Altland",
        "Estland",
        "Norland",
        "Sudland",
    ]
    with pytest.raises(ValueError, match="catch up"):
        sales.stream_hourly_revenue(
            spark, warehouse.root, pace=Pace(interval="1 minute")
        )


def test_stream_with_trigger_interval_keeps_polling(spark, tmp_path, warehouse):
    def deliver_file(name):
        write_files(
            tmp_path, {name: make_csv_body(VALID_CSV_LINE), "inbox/retail/.keep": ""}
        )
        (tmp_path / name).rename(tmp_path / "inbox" / "retail" / name)

    def wait_for(version):
        deadline = time.monotonic() + 120
        while warehouse.snapshot().version < version:
            assert time.monotonic() < deadline and not stream_future.done()
            time.sleep(0.2)

    deliver_file("a.csv")
    args = spark, str(tmp_path / "inbox"), warehouse.root, Pace(interval="1 second")
    with ThreadPoolExecutor() as pool:
        stream_future = pool.submit(deliveries.stream_retail_files, *args)
        try:
            wait_for(version=1)
            deliver_file("b.csv")
            wait_for(version=2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert stream_future.result().count() == 2


def test_lost_checkpoint_fails_instead_of_skipping_input(spark, awkward_dir, warehouse):
    with warehouse.commit() as commit:
        commit.marks[f"{sales.LIVE_LINES}.increment"] = 5
    with pytest.raises(StreamingQueryException, match="behind its tables"):
        sales.stream_distinct_retail_lines(spark, awkward_dir, warehouse.root)


def test_checkpoint_lost_after_first_micro_batch_is_detected(
    spark, tmp_path, warehouse
):
    source_dir = write_tables(
        tmp_path / "arriving", bronze_online_retail=[{"country": "A"}]
    )
    sales.stream_distinct_retail_lines(spark, source_dir, warehouse.root)
    restored_root = tmp_path / "restored"
    shutil.copytree(
        warehouse.root, restored_root, ignore=shutil.ignore_patterns("_streams")
    )
    write_tables(source_dir, bronze_online_retail=[{"country": "B"}])
    with pytest.raises(StreamingQueryException, match="lost checkpoint"):
        sales.stream_distinct_retail_lines(spark, source_dir, str(restored_root))


def test_rejects_empty_files_once_and_splits_large_files(
    spark, tmp_path, warehouse, monkeypatch
):
    monkeypatch.setattr(
        feeds, "RETAIL", replace(RETAIL, largest_whole=500, lines_per_part=5)
    )
    batches = [
        {"large.csv": make_csv_body(*[VALID_CSV_LINE] * 30)},
        {"void.csv": b""},
        {"a.csv": make_csv_body(VALID_CSV_LINE)},
    ]
    for batch, line_count, rejected_count in zip(batches, [30, 30, 31], [0, 1, 1]):
        write_files(tmp_path / "inbox" / "retail", batch)
        loaded_df = deliveries.stream_retail_files(
            spark, str(tmp_path / "inbox"), warehouse.root
        )
        assert loaded_df.count() == line_count
        assert warehouse.read("rejected_retail_files").count() == rejected_count


def test_small_user_upsert_does_not_rewrite_files(spark, tmp_path, warehouse):
    def upsert_and_list_files(user_ids, delivery_id):
        body = make_users_body(*(make_user(id=n, age=delivery_id) for n in user_ids))
        source_dir = write_tables(
            tmp_path / "arriving", user_documents=make_landing_rows([body], delivery_id)
        )
        users_df = deliveries.stream_user_upserts(spark, source_dir, warehouse.root)
        plain.deliveries.cache_clear()
        assert_same_rows(users_df, expected_users(source_dir))
        return warehouse.read(deliveries.LIVE_USERS).inputFiles()

    assert (
        upsert_and_list_files(range(20), 1)
        == upsert_and_list_files([3, 99], 2)
        != upsert_and_list_files(range(5), 3)
    )


def test_only_month_partitions_with_updated_visits_are_rewritten(
    spark, tmp_path, warehouse
):
    def ingest_and_list_files(*visits):
        rows = [
            {"customerid": customer_id, "invoicedate": timestamp}
            for customer_id, timestamp in visits
        ]
        source_dir = write_tables(tmp_path / "arriving", bronze_online_retail=rows)
        visits_df = sales.stream_customer_visits(spark, source_dir, warehouse.root)
        assert_same_rows(
            visits_df, expected_rows(sales.stream_customer_visits, source_dir)
        )
        return set(visits_df.inputFiles())

    january = datetime(2024, 1, 15)
    february = datetime(2024, 2, 15)
    before = ingest_and_list_files((1, january), (1, february), (2, february))
    after = ingest_and_list_files(
        (1, january.replace(day=20)), (3, january), (2, february.replace(minute=9))
    )
    (rewritten,) = before - after
    assert "2024-02" in rewritten


def test_compaction_is_visible_to_readers_and_does_not_affect_streams(
    spark, tmp_path, warehouse
):
    def load_and_get_row_count():
        load_online_retail(spark, landing_dir, warehouse.root)
        return (
            sales.stream_hourly_revenue(spark, warehouse.root, warehouse.root)
            .first()
            .row_count
        )

    landing_dir = write_tables(
        tmp_path / "landing",
        retail_files=make_landing_rows([make_csv_body(VALID_CSV_LINE)]),
    )
    assert load_and_get_row_count() == 1
    compact_online_retail(spark, warehouse.root, warehouse.root)
    assert load_and_get_row_count() == 2
    bronze_df = warehouse.read("bronze_online_retail")
    assert sorted(MONTHLY_TABLE in file for file in bronze_df.inputFiles()) == [
        False,
        True,
    ]
    assert bronze_df.filter("record_no = 1").count() == 2
