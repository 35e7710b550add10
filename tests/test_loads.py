"""Tests for loading deliveries: per-run atomicity, run ordering and quarantining invalid records."""

import json
from collections import Counter

import pytest

from tests.support import plain
from tests.support.awkward import (
    VALID_CSV_LINE,
    make_cart,
    make_carts_body,
    make_csv_body,
    make_landing_rows,
)
from tests.support.tables import assert_same_rows, to_tuples, write_tables
from tillhouse.plans.bronze import load, quarantine
from tillhouse.plans.silver.current import silver_carts

LOAD_JOBS = {
    "carts": load.load_carts,
    "cart_products": load.load_cart_products,
    "users": load.load_users,
    "user_address": load.load_user_addresses,
    "online_retail": load.load_online_retail,
}
SOURCES = ["carts", "users", "retail"]


def expected_report(data_dir):
    run_ids = {
        d.run_id for source in SOURCES for d in plain.deliveries(data_dir, source)
    }
    valid_run_ids = [
        {d.run_id for d in plain.get_valid_run_deliveries(data_dir, source)}
        for source in SOURCES
    ]
    for table, (source, _) in plain.ROW_EXTRACTORS.items():
        row_counts, source_index = Counter(), SOURCES.index(source)
        for delivery in plain.get_valid_run_deliveries(data_dir, source):
            row_counts[delivery.run_id] += len(
                plain.extract_bronze_rows(delivery, table)
            )
        for run_id in run_ids:
            if not all(
                run_id in upstream_ids for upstream_ids in valid_run_ids[:source_index]
            ):
                yield run_id, source, table, "skipped", 0
            else:
                status = (
                    "committed" if run_id in valid_run_ids[source_index] else "failed"
                )
                yield run_id, source, table, status, row_counts[run_id]


def expected_row_counts(data_dir):
    report = list(expected_report(data_dir))
    return {
        table: sum(row[4] for row in report if row[2] == table)
        for table in plain.ROW_EXTRACTORS
    }


@pytest.mark.parametrize("table", LOAD_JOBS)
def test_load_is_atomic_per_run(spark, data_dir, table):
    valid_deliveries = plain.get_valid_run_deliveries(
        data_dir, plain.ROW_EXTRACTORS[table][0]
    )
    expected = [
        (d.run_id, *row)
        for d in valid_deliveries
        for row in plain.extract_bronze_rows(d, table)
    ]
    assert_same_rows(LOAD_JOBS[table](spark, data_dir), expected)


def test_silver_uses_cart_from_latest_run_when_runs_load_together(
    spark, tmp_path, warehouse
):
    later_rows = make_landing_rows(
        [make_carts_body(make_cart(userId=9, products=[]))], first_id=1, run_id=2
    )
    earlier_rows = make_landing_rows(
        [make_carts_body(make_cart())], first_id=2, run_id=1
    )
    landing_dir = write_tables(
        tmp_path / "landing", cart_responses=later_rows + earlier_rows
    )
    load.load_carts(spark, landing_dir, warehouse.root)
    assert to_tuples(
        silver_carts(spark, warehouse.root).select("userid", "has_line")
    ) == [(9, False)]


def test_quarantines_only_invalid_carts(spark, data_dir):
    expected = [
        (
            d.id,
            d.rejected,
            len(plain.extract_bronze_rows(d, "carts")),
            len(plain.extract_bronze_rows(d, "cart_products")),
            d.records.count(None),
        )
        for d in plain.deliveries(data_dir, "carts")
    ]
    assert_same_rows(quarantine.load_carts_with_quarantine(spark, data_dir), expected)


def test_quarantines_only_invalid_users(spark, data_dir):
    quarantined_values = ("quarantine", None, None, None)
    expected = []
    for d in plain.deliveries(data_dir, "users"):
        expected += [(d.id, 0, *quarantined_values)] * d.rejected
        for record_no, record in enumerate(d.records, 1):
            values = (
                ("bronze", record[0], record[6], record[-1][1])
                if record
                else quarantined_values
            )
            expected.append((d.id, record_no, *values))
    assert_same_rows(quarantine.load_users_with_quarantine(spark, data_dir), expected)


def test_quarantines_only_invalid_invoice_records(spark, data_dir):
    expected = []
    for d in plain.deliveries(data_dir, "retail"):
        rows = plain.extract_bronze_rows(d, "online_retail")
        total_units = sum(row[3] for row in rows)
        latest_date = max((r[4] for r in rows if r[4]), default=None)
        expected.append(
            (
                d.id,
                d.rejected,
                len(rows),
                d.records.count(None),
                total_units,
                latest_date,
            )
        )
    assert_same_rows(quarantine.load_retail_with_quarantine(spark, data_dir), expected)


def test_quarantine_stores_record_number_reason_and_content(spark, tmp_path, warehouse):
    invalid_cart = json.dumps(make_cart(id=5.0), separators=(",", ":"))
    invalid_line = VALID_CSV_LINE.replace("2.5", "£2")
    landing_dir = write_tables(
        tmp_path / "landing",
        cart_responses=make_landing_rows(
            [make_carts_body(make_cart(), make_cart(id=5.0), None), "<html>"]
        ),
        retail_files=make_landing_rows(
            [
                make_csv_body(VALID_CSV_LINE, invalid_line),
                make_csv_body(VALID_CSV_LINE)[10:],
            ]
        ),
    )
    quarantine.load_carts_with_quarantine(spark, landing_dir, warehouse.root)
    quarantine.load_retail_with_quarantine(spark, landing_dir, warehouse.root)
    columns = ["record_no", "reason", "content"]
    assert_same_rows(
        warehouse.read("quarantine_carts").select(columns),
        [
            (0, "not_json at $", "<html>"),
            (2, "wrong_type at carts[1].id", invalid_cart),
            (3, "null_container at carts[2]", "null"),
        ],
    )
    assert_same_rows(
        warehouse.read("quarantine_retail").select(columns),
        [
            (
                0,
                "missing_column at InvoiceNo",
                make_csv_body(VALID_CSV_LINE)[10:].decode(),
            ),
            (2, "bad_number at UnitPrice", invalid_line),
        ],
    )
