"""Test that drift checks flag source changes that would not fail a load, and ignore stable data."""

import random
from datetime import date, datetime, timedelta

from tests.support import plain
from tests.support.awkward import make_csv_body, make_landing_rows
from tests.support.tables import assert_same_rows, read_rows, write_tables
from tillhouse.plans.quality.drift import check_load_volumes, find_column_drift
from tillhouse.schemas import TABLES

MONDAY = datetime(2024, 1, 1, 9)


def write_with_empty_defaults(directory, **tables) -> str:
    return write_tables(directory, **{**dict.fromkeys(TABLES, ()), **tables})


def test_flags_volume_anomalies_but_not_regular_sunday_closures(spark, tmp_path):
    daily_counts = {day: 0 if day % 7 == 6 else 10 for day in range(80)} | {
        60: 0,
        65: 2,
        71: 40,
    }
    carts = [
        {"loaded_at": MONDAY + timedelta(day)}
        for day in daily_counts
        for _ in range(daily_counts[day])
    ]
    users = [{"loaded_at": MONDAY + timedelta(day)} for day in range(79)]
    anomalies_df = check_load_volumes(
        spark,
        write_with_empty_defaults(tmp_path, bronze_carts=carts, bronze_users=users),
    )
    assert_same_rows(
        anomalies_df,
        [
            ("carts", date(2024, 3, 1), 0, 10, 10, "missing"),
            ("carts", date(2024, 3, 6), 2, 10, 10, "low"),
            ("carts", date(2024, 3, 12), 40, 10, 10, "high"),
            ("users", date(2024, 3, 20), 0, 1, 1, "missing"),
        ],
    )


def test_detects_drift_for_prices_in_cents_and_all_null_column(spark, tmp_path):
    randint = random.Random(8).randint
    history = [
        ("1", "A", "TRAY", randint(1, 50), MONDAY, randint(1, 9), 17, "X")
        for _ in range(500)
    ]
    incoming_lines = [
        f"2,B,BOWL,{randint(1, 50)},2-1-2025 9:30,{randint(1, 9)}00,,Y"
        for _ in range(500)
    ]
    data_dir = write_with_empty_defaults(
        tmp_path,
        bronze_online_retail=history,
        retail_files=make_landing_rows([make_csv_body(*incoming_lines)]),
    )
    drifted_df = (
        find_column_drift(spark, data_dir).filter("drifted").select("column_name")
    )
    assert_same_rows(drifted_df, [("unitprice",), ("customerid",)])


def test_measures_drift_over_all_stored_and_incoming_rows(spark, data_dir):
    expected = []
    for table, (source, _) in plain.ROW_EXTRACTORS.items():
        stored_count = len(read_rows(data_dir, f"bronze_{table}"))
        incoming_count = sum(
            len(plain.extract_bronze_rows(d, table))
            for d in plain.deliveries(data_dir, source)
        )
        if stored_count or incoming_count:
            columns = TABLES[f"bronze_{table}"].names[:-2]
            expected += [
                (table, column, stored_count, incoming_count) for column in columns
            ]
    drift_df = find_column_drift(spark, data_dir).filter("drift >= 0")
    assert_same_rows(drift_df.drop("drift", "drifted"), expected)
