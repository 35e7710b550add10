"""Tests for shuffle volume and per-task data size in jobs that read the bronze history."""

import math
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.support.awkward import VALID_CSV_LINE, make_csv_body, make_landing_rows
from tests.support.tables import (
    assert_matches_reference_sql,
    assert_same_rows,
    create_df,
    to_tuples,
    write_files,
    write_tables,
)
from tests.support.tasks import recorded_tasks
from tillhouse import session
from tillhouse.operators import baskets, keyed
from tillhouse.plans.bronze import load
from tillhouse.plans.bronze.maintenance import compact_online_retail
from tillhouse.plans.gold import layers
from tillhouse.plans.gold.carts import gold_cart_discounts
from tillhouse.plans.gold.products import gold_product_pairs
from tillhouse.plans.gold.revenue import refresh_daily_revenue
from tillhouse.plans.silver.lines import silver_retail_lines
from tillhouse.schemas import RETAIL_COLUMNS
from tillhouse.session import limit_task_size, settings
from tillhouse.sources.large_csv import read_in_parts
from tillhouse.storage.files import size_in_bytes
from tillhouse.storage.scratch import materialize
from tillhouse.streaming.sales import stream_distinct_retail_lines

NUM_LINES = 4_000
RANGE_SIZE = 500


def line(number: int) -> tuple:
    invoice = number // 8
    invoice_date = datetime(2024, 1, 1) + timedelta(hours=4 * invoice)
    return (
        str(invoice),
        str(number % 40),
        "TRAY",
        2,
        invoice_date,
        2.5,
        invoice % 20,
        "Norland",
    )


@pytest.fixture
def history_dir(tmp_path):
    rows = [(*line(number), 1, datetime(2024, 6, 1)) for number in range(NUM_LINES)]
    return write_tables(
        tmp_path / "history", bronze_online_retail=rows, retail_files=[]
    )


@pytest.fixture
def short_ranges(monkeypatch):
    monkeypatch.setattr(keyed, "_ROWS_PER_RANGE", RANGE_SIZE)


def test_files_to_gold_shuffles_lines_once(spark, tmp_path, history_dir):
    with recorded_tasks(spark, tmp_path) as tasks:
        gold_df = layers.run_files_to_gold(spark, history_dir)
    assert sum(task.rows_shuffled for task in tasks) < 1.1 * NUM_LINES
    assert gold_df.agg(F.sum("line_count")).first()[0] == NUM_LINES


def test_duplicate_rows_and_tied_times_do_not_skew_range_partitions(
    spark, tmp_path, short_ranges
):
    unique_rows = [
        (number, None if number % 2 else number, 1.0) for number in range(NUM_LINES)
    ]
    df = create_df(
        spark,
        "number long, time long, price double",
        [
            *unique_rows,
            *[(7, None, 0.0), (7, None, -0.0)] * NUM_LINES,
            (None, 7, 0.0),
            (None, 7, -0.0),
        ],
    )
    with recorded_tasks(spark, tmp_path) as tasks:
        counts_df = keyed.aggregate_by_key(df, df.columns, "time", copies=F.count("*"))
        counts_df.write.parquet(str(tmp_path / "counted"))
    assert (
        max(task.rows_received for task in tasks if task.rows_written) < 2 * RANGE_SIZE
    )
    expected = [
        *((*row, 1) for row in unique_rows),
        (7, None, 0.0, 2 * NUM_LINES),
        (None, 7, 0.0, 2),
    ]
    assert_same_rows(spark.read.parquet(str(tmp_path / "counted")), expected)


def test_limit_task_size_only_lowers_split_size_and_restores_it_on_exit(spark):
    conf_key = "spark.sql.files.maxPartitionBytes"
    for configured_size, expected_bytes in (("1g", 16 << 20), ("1k", 1 << 10)):
        with settings(spark, {conf_key: configured_size}):
            with limit_task_size(spark):
                assert int(spark.conf.get(conf_key)) == expected_bytes
            assert spark.conf.get(conf_key) == configured_size


def test_large_file_is_split_without_shuffling_its_content(spark, tmp_path):
    # Use random synthetic records because they barely compress.
    rng = random.Random(1)
    records = [rng.randbytes(100).hex().encode() for _ in range(NUM_LINES)]
    text = b"\n".join([b"header", *records])
    folder = write_files(tmp_path / "inbox", {"long.csv": text})
    small_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": "300"}
    with settings(spark, small_batch_conf), recorded_tasks(spark, tmp_path) as tasks:
        parts_df = read_in_parts(
            spark, folder, "*.csv", F.lit(True), lines_per_part=1_000
        )
        parts = sorted(to_tuples(parts_df.select("records_before", "content")))
    assert sum(task.bytes_shuffled for task in tasks) < len(text) / 20
    assert [offset for offset, _ in parts] == [0, 999, 1_999, 2_999, 3_999]
    assert [
        record for _, content in parts for record in content.splitlines()[1:]
    ] == records


@pytest.mark.parametrize(("least_rows", "shuffled"), [(100, 0), (NUM_LINES, NUM_LINES)])
def test_bulk_load_shuffles_only_to_avoid_small_files(
    spark, tmp_path, warehouse, monkeypatch, least_rows, shuffled
):
    monkeypatch.setattr(load, "_BULK_BYTES", 0)
    monkeypatch.setattr(load, "_LEAST_ROWS_PER_FILE", least_rows)
    body = make_csv_body(
        *[VALID_CSV_LINE, VALID_CSV_LINE.replace("-2024", "-2023")] * (NUM_LINES // 2)
    )
    landing_dir = write_tables(
        tmp_path / "landing", retail_files=make_landing_rows([body])
    )
    with recorded_tasks(spark, tmp_path) as tasks:
        load.load_online_retail(spark, landing_dir, warehouse.root)
    write_tasks = [task for task in tasks if task.rows_written >= NUM_LINES // 2]
    # Allow one extra row: the file itself is shuffled to the task that decodes it.
    assert sum(task.rows_received for task in write_tasks) == pytest.approx(
        shuffled, abs=1
    )
    for month in ("2023-12", "2024-12"):
        assert (
            warehouse.snapshot().read("bronze_online_retail", {month}).count()
            == NUM_LINES // 2
        )


def test_cleaning_parallelism_scales_with_history_size(
    spark, tmp_path, history_dir, short_ranges
):
    with recorded_tasks(spark, tmp_path) as tasks:
        lines_df = silver_retail_lines(spark, history_dir)
    assert max(task.rows_written for task in tasks) < 2 * RANGE_SIZE
    expected = [(*line(number), 1) for number in range(NUM_LINES)]
    assert_same_rows(lines_df.select(*RETAIL_COLUMNS, "copies"), expected)


def test_mart_shuffle_partitions_scale_with_history_size(
    spark, tmp_path, history_dir, short_ranges, monkeypatch
):
    bytes_per_partition = (
        size_in_bytes(spark, f"{history_dir}/bronze_online_retail.parquet") // 8
    )
    monkeypatch.setattr(session, "_STORED_BYTES_PER_PARTITION", bytes_per_partition)
    single_partition_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "1",
    }
    with settings(spark, single_partition_conf), recorded_tasks(
        spark, tmp_path
    ) as tasks:
        row_counts = dict(to_tuples(layers.rebuild_sales_marts(spark, history_dir)))
    assert max(task.rows_received for task in tasks) < 2 * RANGE_SIZE
    assert (row_counts["fact_invoice_lines"], row_counts["gold_invoices"]) == (
        NUM_LINES,
        NUM_LINES // 8,
    )


def test_compaction_writes_files_without_buffering_rows(spark, tmp_path, history_dir):
    with recorded_tasks(spark, tmp_path) as tasks:
        months_df = compact_online_retail(spark, history_dir)
    assert [task.memory for task in tasks if task.rows_written] == [0, 0, 0]
    assert to_tuples(months_df.agg(F.sum("row_count"), F.sum("file_count"))) == [
        (NUM_LINES, 3)
    ]


def test_deduplication_parallelism_scales_with_micro_batch_size(
    spark, tmp_path, history_dir, short_ranges
):
    with recorded_tasks(spark, tmp_path) as tasks:
        lines_df = stream_distinct_retail_lines(spark, history_dir)
    assert max(task.rows_written for task in tasks) < 2 * RANGE_SIZE
    assert_same_rows(lines_df, map(line, range(NUM_LINES)))


def make_invoice_line(invoice: str | None, code: str | None) -> tuple:
    return invoice, code, *line(0)[2:], 1, datetime(2024, 6, 1)


def generate_invoices(
    num_invoices: int, lines_per_invoice: int, num_products: int
) -> list[tuple]:
    rng = random.Random(1)
    codes = [f"product {number}" for number in range(num_products)]
    return [
        make_invoice_line(str(invoice), code)
        for invoice in range(num_invoices)
        for code in rng.sample(codes, lines_per_invoice)
    ]


def test_pair_counting_parallelism_scales_with_number_of_pairs(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(baskets, "_PAIRS_PER_TASK", NUM_LINES)
    source_dir = write_tables(
        tmp_path / "history", bronze_online_retail=generate_invoices(800, 20, 600)
    )
    single_partition_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "1",
    }
    with settings(spark, single_partition_conf), recorded_tasks(
        spark, tmp_path
    ) as tasks:
        pairs_df = materialize(gold_product_pairs(spark, source_dir))
    assert (
        max(max(task.rows_shuffled, task.rows_received) for task in tasks) <= 800 * 20
    )
    assert_matches_reference_sql(pairs_df, gold_product_pairs, source_dir)


def test_infrequent_pairs_are_filtered_before_product_join(spark, tmp_path):
    bundles = [
        make_invoice_line(f"bundle {number}", code)
        for number in range(5)
        for code in "ab"
    ]
    rows = generate_invoices(500, 60, 4_000) + bundles
    source_dir = write_tables(tmp_path / "history", bronze_online_retail=rows)
    low_broadcast_threshold_conf = {"spark.sql.autoBroadcastJoinThreshold": "8k"}
    with settings(spark, low_broadcast_threshold_conf), recorded_tasks(
        spark, tmp_path
    ) as tasks:
        pairs_df = materialize(gold_product_pairs(spark, source_dir))
    assert sum(task.rows_shuffled for task in tasks) < 1.3 * 500 * math.comb(60, 2)
    assert_matches_reference_sql(pairs_df, gold_product_pairs, source_dir)


def test_pairs_ignore_nulls_and_duplicates_but_keep_empty_codes(
    spark, tmp_path, large_scale_plans
):
    invoices = [None, "", *"1234"]
    codes = [None, "", "a", "a"]
    rows = [make_invoice_line(invoice, code) for invoice in invoices for code in codes]
    rows += [
        make_invoice_line("5", "a"),
        make_invoice_line("6", None),
        *(make_invoice_line(invoice, "b") for invoice in "1234"),
    ]
    source_dir = write_tables(tmp_path, bronze_online_retail=rows)
    assert to_tuples(gold_product_pairs(spark, source_dir)) == [
        ("", "a", 5, 5, 6, 1.0, 1.0)
    ]


def test_duplicate_lines_do_not_skew_daily_revenue_refresh(
    spark, tmp_path, short_ranges
):
    early_batch = (1, datetime(2024, 6, 1))
    late_batch = (2, datetime(2024, 12, 2))
    null_key_line = None, None, None, 1, line(0)[4], 2.5, None, None
    null_date_line = *line(0)[:4], None, *line(0)[5:]
    rows = [
        (*row, *early_batch)
        for row in (*map(line, range(1, NUM_LINES)), *[null_key_line] * NUM_LINES)
    ]
    rows += [
        (*row, *late_batch)
        for row in (line(0), line(1), line(2 * NUM_LINES), null_date_line)
    ]
    source_dir = write_tables(tmp_path / "history", bronze_online_retail=rows)
    with recorded_tasks(spark, tmp_path) as tasks:
        daily_revenue_df = refresh_daily_revenue(spark, source_dir)
    assert max(task.rows_received for task in tasks) < 2 * RANGE_SIZE
    assert_matches_reference_sql(daily_revenue_df, refresh_daily_revenue, source_dir)


def make_cart_line(cart: int | None, product: int | None, **overrides) -> dict:
    defaults = {
        "title": "Tray",
        "price": 2.0,
        "quantity": 1,
        "total": 2.0,
        "discountedtotal": 1.5,
    }
    return {
        "cart_id": cart,
        "product_id": product,
        "batch_id": 2,
        **defaults,
        **overrides,
    }


def write_carts(folder, *extra_lines: dict) -> str:
    carts = [
        {"id": cart, "batch_id": batch}
        for cart in (None, *range(200))
        for batch in (1, 2)
    ]
    lines = [make_cart_line(number // 20, number % 20) for number in range(NUM_LINES)]
    return write_tables(
        folder, bronze_carts=carts, bronze_cart_products=[*lines, *extra_lines]
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_cart_discounts_shuffle_lines_once(spark, tmp_path, broadcast_limit):
    source_dir = write_carts(tmp_path / "history")
    broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    with settings(spark, broadcast_conf), recorded_tasks(spark, tmp_path) as tasks:
        discounts_df = materialize(gold_cart_discounts(spark, source_dir))
    assert sum(task.rows_shuffled for task in tasks) < 1.3 * NUM_LINES
    assert_matches_reference_sql(discounts_df, gold_cart_discounts, source_dir)


def test_cart_is_counted_once_across_line_variants(spark, tmp_path, large_scale_plans):
    variants = [{"price": price} for price in (None, 0.0, -0.0, math.nan)]
    variants += [{}, {"title": None}, {"title": ""}, {"quantity": -1}, {"total": None}]
    variants += [
        {"batch_id": 1, "quantity": 7},
        {"batch_id": None},
        {"product_id": None},
    ]
    lines = [
        make_cart_line(cart, 0, **variant)
        for cart in (None, -1, 0, 1)
        for variant in variants
    ]
    source_dir = write_carts(
        tmp_path, *lines, *lines, *[make_cart_line(1, 0)] * NUM_LINES
    )
    assert_matches_reference_sql(
        gold_cart_discounts(spark, source_dir), gold_cart_discounts, source_dir
    )


def test_skewed_cart_is_distributed_across_tasks(spark, tmp_path, large_scale_plans):
    source_dir = write_carts(tmp_path / "history")
    for part in range(8):
        unique_lines = [
            make_cart_line(0, number % 49, quantity=number)
            for number in range(part, NUM_LINES, 8)
        ]
        write_tables(
            source_dir,
            bronze_cart_products=[*unique_lines, *[make_cart_line(0, 0)] * RANGE_SIZE],
        )
    task_per_file_conf = {"spark.sql.files.maxPartitionBytes": "1m"}
    with settings(spark, task_per_file_conf), recorded_tasks(spark, tmp_path) as tasks:
        discounts_df = materialize(gold_cart_discounts(spark, source_dir))
    assert max(task.rows_received for task in tasks) < NUM_LINES
    assert_matches_reference_sql(discounts_df, gold_cart_discounts, source_dir)
