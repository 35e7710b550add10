"""Streaming sales tables built from bronze invoice rows, with no cutoff for late data.

Each table is partitioned by ``period`` (``year``, ``month`` or ``day``) of invoice time, and each
micro-batch reads and rewrites only the partitions it affects.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import period_label
from tillhouse.functions.money import sum_sales_and_returns, line_amount
from tillhouse.operators.keyed import find_new_keys
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.spans import assign_session_starts
from tillhouse.plans.silver.lines import REVENUE_FILTER, read_matching_days
from tillhouse.schemas import RETAIL_COLUMNS
from tillhouse.session import limit_task_size
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import Commit, Warehouse
from tillhouse.streaming.increments import (
    AVAILABLE_NOW,
    Pace,
    replace_rows,
    collect_partition_values,
    run_micro_batches,
    stream_table,
    upsert,
)

LIVE_LINES = "live_retail_lines"
HOURLY_REVENUE = "live_hourly_revenue"
VISITS = "live_customer_visits"
VISIT_GAP = timedelta(minutes=30)

# Row counts per visit and invoice, used to count distinct invoices after visits are merged.
_VISIT_INVOICES = "live_visit_invoices"
# Visits are partitioned by start time. This metadata key maps each partition to the latest period
# its visits extend into.
_VISIT_EXTENTS_KEY = f"{VISITS}.reach"


def _resolve_partition_period(commit: Commit, table: str, period: str) -> str:
    """Return the period the table was created with, recording ``period`` on first use.

    Existing partitions would not be found under a different period.
    """
    return commit.marks.setdefault(f"{table}.period", period)


def stream_distinct_retail_lines(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    period: str = "month",
) -> DataFrame:
    """Deduplicate and append invoice lines, regardless of how late a duplicate arrives."""

    def process_batch(commit: Commit, batch_df: DataFrame) -> None:
        partition_period = _resolve_partition_period(commit, LIVE_LINES, period)
        existing_df = read_matching_days(commit, LIVE_LINES, batch_df, partition_period)
        new_df = find_new_keys(
            batch_df, existing_df, RETAIL_COLUMNS, ranged_by="invoicedate"
        )
        commit.append(
            LIVE_LINES,
            new_df,
            period_label("invoicedate", partition_period),
            arranged=True,
        )

    stream_df = stream_table(spark, data_dir, "bronze_online_retail", pace).select(
        *RETAIL_COLUMNS
    )
    warehouse = Warehouse(spark, warehouse_dir)
    with limit_task_size(spark):
        return run_micro_batches(
            stream_df, warehouse, LIVE_LINES, process_batch, pace
        ).read(LIVE_LINES)


def stream_hourly_revenue(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    period: str = "year",
) -> DataFrame:
    """Aggregate loaded sales and returns by invoice hour and country; late rows update their hour.

    The running totals are kept in Spark's state store, with one entry per hour and country.
    """
    hourly_df = (
        stream_table(spark, data_dir, "bronze_online_retail", pace)
        .filter(REVENUE_FILTER)
        .withColumn("amount", line_amount())
        .groupBy(F.window("invoicedate", "1 hour").start.alias("hour_start"), "country")
        .agg(F.count("*").alias("row_count"), *sum_sales_and_returns())
    )

    def process_batch(commit: Commit, updates_df: DataFrame) -> None:
        partition_expr = period_label(
            "hour_start", _resolve_partition_period(commit, HOURLY_REVENUE, period)
        )
        upsert(
            commit,
            HOURLY_REVENUE,
            materialize(updates_df),
            ["hour_start", "country"],
            partition_expr,
        )

    warehouse = Warehouse(spark, warehouse_dir)
    snapshot = run_micro_batches(
        hourly_df, warehouse, HOURLY_REVENUE, process_batch, pace, output_mode="update"
    )
    return snapshot.read(HOURLY_REVENUE)


def _find_overlapping_partitions(
    commit: Commit, new_df: DataFrame, period: str
) -> set[str]:
    """Return the partitions whose stored visits could merge with a visit in ``new_df``."""
    start = F.col("visit_start")
    gap = F.lit(VISIT_GAP)
    nearby_periods = F.array(
        period_label(start - gap, period), period_label(start + gap, period)
    )
    partitions = collect_partition_values(new_df, F.explode(nearby_periods))
    extents = commit.marks.get(_VISIT_EXTENTS_KEY, {}).items()
    return partitions | {
        first for first, last in extents if any(first < p <= last for p in partitions)
    }


def _record_visit_extents(commit: Commit, visits_df: DataFrame, period: str) -> None:
    """Record the period of each partition's latest visit end, collecting one row per partition."""
    extents = commit.marks.setdefault(_VISIT_EXTENTS_KEY, {})
    by_partition = visits_df.groupBy(period_label("visit_start", period))
    for first, last in by_partition.agg(
        period_label(F.max("visit_end"), period)
    ).collect():
        extents[first] = max(last, extents.get(first, last))


def _merge_visits(commit: Commit, batch_df: DataFrame, period: str) -> None:
    """Merge new rows, as zero-length visits, with their customers' visits within ``VISIT_GAP``."""
    visit_keys = ["customerid", "visit_start"]
    partition_expr = period_label("visit_start", period)
    agg_exprs = [
        F.max("visit_end").alias("visit_end"),
        F.sum("row_count").alias("row_count"),
    ]
    events_df = batch_df.selectExpr(
        "*", "invoicedate AS visit_start", "invoicedate AS visit_end", "1 AS row_count"
    )
    new_df = materialize(events_df.groupBy(*visit_keys, "invoiceno").agg(*agg_exprs))
    affected_partitions = _find_overlapping_partitions(commit, new_df, period)

    candidates_df = commit.read(
        _VISIT_INVOICES, affected_partitions, if_absent=new_df.schema
    )
    existing_df = lookup_join(
        candidates_df,
        new_df.select("customerid").distinct(),
        ["customerid"],
        "left_semi",
    )
    if _VISIT_INVOICES in commit.tables:
        existing_df = materialize(existing_df)
    intervals_df = existing_df.unionByName(new_df)
    sessions_df = assign_session_starts(
        intervals_df, ["customerid"], "visit_start", "visit_end", VISIT_GAP
    )
    sessionized_df = lookup_join(intervals_df, sessions_df, visit_keys).withColumn(
        "visit_start", F.col("session_start")
    )
    merged_df = materialize(
        sessionized_df.groupBy(*visit_keys, "invoiceno").agg(*agg_exprs)
    )

    def aggregate_visits(invoices_df: DataFrame) -> DataFrame:
        return invoices_df.groupBy(*visit_keys).agg(
            *agg_exprs, F.count("invoiceno").alias("invoice_count")
        )

    replace_rows(commit, _VISIT_INVOICES, existing_df, merged_df, partition_expr)
    replace_rows(
        commit,
        VISITS,
        aggregate_visits(existing_df),
        aggregate_visits(merged_df),
        partition_expr,
    )
    _record_visit_extents(commit, merged_df, period)


def stream_customer_visits(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    period: str = "month",
) -> DataFrame:
    """Sessionize each customer's invoice rows into visits, split by gaps of over 30 minutes.

    A late row may extend a stored visit or merge two visits. Only then is a partition rewritten.
    """
    stream_df = (
        stream_table(spark, data_dir, "bronze_online_retail", pace)
        .filter("customerid IS NOT NULL AND invoicedate IS NOT NULL")
        .select("customerid", "invoicedate", "invoiceno")
    )

    def process_batch(commit: Commit, batch_df: DataFrame) -> None:
        _merge_visits(
            commit, batch_df, _resolve_partition_period(commit, VISITS, period)
        )

    return run_micro_batches(
        stream_df, Warehouse(spark, warehouse_dir), VISITS, process_batch, pace
    ).read(VISITS)
