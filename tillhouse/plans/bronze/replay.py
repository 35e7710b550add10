"""Replay quarantined records from corrections, loading each record at most once.

A correction is a full new version of a delivery, matched to the original by ``record_no``.
Records that are already loaded are never updated; all others are loaded from the earliest
correction in which they are valid. ``record_no`` 0 denotes a delivery-level failure.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.keyed import union_all
from tillhouse.operators.lookup import lookup_join
from tillhouse.plans.bronze.load import append_records, assign_batch_id
from tillhouse.plans.bronze.quarantine import load_valid_records, quarantine_table_name
from tillhouse.session import run_concurrently
from tillhouse.sources.feeds import DELIVERY_COLUMNS, FEEDS, Feed
from tillhouse.sources.tables import read_table
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import Commit, Snapshot, Warehouse

_RECORD_KEY = ["delivery_id", "record_no"]
# Per feed, the ID column and the reconciliation column reported for each stored record.
_REPORT_COLUMNS = {
    "carts": ("id", "totalquantity"),
    "users": ("id", "age"),
    "retail": ("customerid", "quantity"),
}


def replay_quarantine(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load corrected records, resolve their quarantine entries, and return every record's status.

    Feeds with no quarantine table yet get an initial load first. A record's status is ``loaded``
    if it came from the original delivery, ``resolved`` if it came from a correction, and ``open``
    otherwise. Corrections for unknown deliveries are ignored. The replay is idempotent.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    for feed in FEEDS:
        if quarantine_table_name(feed) not in warehouse.snapshot().tables:
            load_valid_records(warehouse, feed, feed.read(spark, data_dir))

    with warehouse.commit() as commit:
        corrections = run_concurrently(
            spark,
            lambda feed: _find_applicable_corrections(commit, data_dir, feed),
            FEEDS,
        )
        for feed, feed_corrections in zip(FEEDS, corrections):
            if not feed_corrections.isEmpty():
                _apply_corrections(commit, feed, feed_corrections)
    return union_all([_get_record_status(commit, feed) for feed in FEEDS])


def _select_corrections(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Select each record's earliest valid correction, falling back to its earliest invalid one."""
    originals = feed.read(spark, data_dir, whole=True)
    known_deliveries = originals.select(feed.id_column, "run_id", feed.name_column)
    corrections = read_table(spark, data_dir, f"corrected_{feed.landing_table}")
    prepared = feed.prepare(
        lookup_join(corrections, known_deliveries, [feed.id_column])
    )
    records = feed.format.records(prepared, [*DELIVERY_COLUMNS, "correction_id"])

    # A usable correction has a first record or is valid but empty. Both also resolve record_no 0.
    record_numbers = F.expr("if(record_no = 1, array(0L, 1L), array(record_no))")
    versions = (
        records.filter("sound OR record_no > 0")
        .withColumn("record_no", F.explode(record_numbers))
        .withColumn("faulty", F.expr("NOT sound AND record_no > 0"))
    )
    order_cols = ["faulty", "received_at", "correction_id"]
    preferred_version = F.min(
        F.struct(*order_cols, *versions.drop(*_RECORD_KEY, *order_cols).columns)
    )
    return (
        versions.groupBy(*_RECORD_KEY)
        .agg(preferred_version.alias("best"))
        .select(*_RECORD_KEY, "best.*")
    )


def _find_applicable_corrections(
    snapshot: Snapshot, data_dir: str, feed: Feed
) -> DataFrame:
    """Return the selected corrections that resolve an open quarantine entry or add a new record."""
    entries = snapshot.read(quarantine_table_name(feed))
    open_keys = (
        entries.filter(F.isnull("correction_id")).select(*_RECORD_KEY).distinct()
    )
    loaded_keys = snapshot.read(feed.tables[0].stored_name).select(*_RECORD_KEY)
    return materialize(
        _select_corrections(snapshot.spark, data_dir, feed)
        .join(loaded_keys, _RECORD_KEY, "left_anti")
        .join(open_keys.withColumn("is_open", F.lit(True)), _RECORD_KEY, "left")
        .filter("if(is_open, NOT faulty, record_no > 0)")
    )


def _apply_corrections(commit: Commit, feed: Feed, corrections: DataFrame) -> None:
    """Append valid corrections, resolve their quarantine entries, and add entries for new keys."""
    valid_records = corrections.filter("NOT faulty AND record_no > 0")
    append_records(commit, feed, assign_batch_id(commit, valid_records))
    entries = commit.read(quarantine_table_name(feed))
    resolutions = corrections.filter("is_open").select(
        *_RECORD_KEY, F.col("correction_id").alias("mended_by")
    )
    updated_entries = entries.join(resolutions, _RECORD_KEY, "left").withColumn(
        "correction_id", F.coalesce("correction_id", "mended_by")
    )
    new_entries = corrections.filter(F.isnull("is_open")).withColumns(
        {
            "correction_id": F.expr("if(faulty, NULL, correction_id)"),
            "reason": F.coalesce("reason", F.lit("not in the original")),
        }
    )
    merged_entries = updated_entries.select(*entries.columns).union(
        new_entries.select(*entries.columns)
    )
    commit.replace(quarantine_table_name(feed), merged_entries)


def _get_record_status(snapshot: Snapshot, feed: Feed) -> DataFrame:
    """Return one status row per record key in the feed's bronze or quarantine tables."""
    id_col, value_col = _REPORT_COLUMNS[feed.name]
    parent, *children = (snapshot.read(table.stored_name) for table in feed.tables)
    rows = parent.selectExpr(
        *_RECORD_KEY, f"{id_col} AS record_id", f"{value_col} AS record_value"
    )
    entries = snapshot.read(quarantine_table_name(feed)).selectExpr(
        *_RECORD_KEY, "correction_id", "1 AS entry"
    )
    for df in (entries, *(child.select(*_RECORD_KEY) for child in children)):
        rows = rows.unionByName(df, allowMissingColumns=True)
    status = (
        F.when(F.count("entry") == 0, "loaded")
        .when(F.count("correction_id") > 0, "resolved")
        .otherwise("open")
    )
    return (
        rows.filter(F.isnotnull("delivery_id"))
        .withColumns({"source": F.lit(feed.name), "document_id": F.col("delivery_id")})
        .groupBy("source", "document_id", "record_no")
        .agg(
            status.alias("status"),
            F.max("correction_id").alias("correction_id"),
            F.count_if(F.isnull("entry")).alias("stored_rows"),
            F.max("record_id").alias("record_id"),
            F.max("record_value").alias("record_value"),
        )
    )
