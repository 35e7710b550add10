"""Load a feed into its bronze tables, atomically per run."""

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse import schemas
from tillhouse.functions.dates import period_label, utc_now
from tillhouse.operators.lookup import estimate_size_bytes, lookup_join
from tillhouse.session import run_concurrently
from tillhouse.sources import feeds
from tillhouse.sources.feeds import BronzeTable, Feed
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import Commit, Snapshot, Warehouse, unsorted_writes

LOAD_LOG = "load_log"
LAST_BATCH_ID = "last_batch_id"

# Source lineage stored on every loaded row, in addition to its batch.
LINEAGE_FIELDS = schemas.struct(
    run_id=schemas.LONG,
    delivery_id=schemas.LONG,
    record_no=schemas.LONG,
    received_at=schemas.TIMESTAMP_NTZ,
)
_AUDIT_COLUMNS = ["batch_id", "loaded_at", *LINEAGE_FIELDS.names]

# Below this size, shuffling the staged records is cheaper than estimating rows per output file.
_BULK_BYTES = 16 << 20
_LEAST_ROWS_PER_FILE = 20_000


def get_bronze_schema(table: BronzeTable) -> StructType:
    """Return the warehouse schema of a bronze table, including its lineage fields."""
    return StructType([*schemas.TABLES[table.stored_name], *LINEAGE_FIELDS])


def append_records(
    commit: Commit, feed: Feed, records: DataFrame, bulk: bool = False
) -> list[DataFrame]:
    """Append records that have a batch ID to all of the feed's tables, and return the new rows.

    Rows are shuffled by month only to avoid small files, so a ``bulk`` load may skip the shuffle.
    """

    def append(table: BronzeTable) -> DataFrame:
        rows = table.extract(records, _AUDIT_COLUMNS)
        month = period_label(table.monthly_by) if table.monthly_by else None
        if bulk and table.monthly_by and _has_enough_rows_per_file(rows, month):
            with unsorted_writes(rows.sparkSession):
                return commit.append(table.stored_name, rows, month, arranged=True)
        return commit.append(table.stored_name, rows, month)

    return run_concurrently(commit.spark, append, feed.tables)


def _has_enough_rows_per_file(rows: DataFrame, month: Column) -> bool:
    """Check whether writing by month without a shuffle gives enough rows per file on average."""
    file_keys = rows.select(F.spark_partition_id().alias("task"), month.alias("month"))
    avg_rows = file_keys.groupBy("task", "month").count().agg(F.avg("count")).first()[0]
    return (avg_rows or 0) >= _LEAST_ROWS_PER_FILE


def assign_batch_id(commit: Commit, records: DataFrame) -> DataFrame:
    """Assign one new ``batch_id`` and a ``loaded_at`` timestamp to all records."""
    batch_id = commit.marks[LAST_BATCH_ID] = _next_batch_id(commit)
    return records.withColumns(
        {"batch_id": F.lit(batch_id).cast("long"), "loaded_at": utc_now()}
    )


@dataclass(frozen=True)
class StagedFeed:
    """A feed's parsed ``records``, and its ``runs`` with their ``status`` and ``first_fault``."""

    feed: Feed
    records: DataFrame
    runs: DataFrame


def stage_deliveries(
    feed: Feed, deliveries: DataFrame, open_runs: DataFrame | None = None
) -> StagedFeed:
    """Parse the deliveries once, so that run statuses and tables derive from the same records.

    A run is marked ``committed`` if it has no errors, and ``failed`` otherwise. If ``open_runs`` is
    given, any run not in it is marked ``skipped`` and its deliveries are not parsed.
    """
    records = materialize(feed.records(deliveries, open_runs).drop("content"))
    error = F.expr(
        "if(sound, NULL, struct(delivery_name, delivery_id, record_no, reason))"
    )
    # Each delivery's first row plus the invalid rows are enough to find every run and its status.
    status_rows = records.filter("record_no <= 1 OR NOT sound")
    runs = status_rows.groupBy("run_id").agg(F.min(error).alias("first_fault"))
    status = F.when(F.isnull("first_fault"), "committed").otherwise("failed")
    if open_runs is not None:
        runs = runs.join(open_runs.withColumn("open", F.lit(True)), "run_id", "left")
        runs = runs.withColumn(
            "first_fault", F.when(F.col("open"), F.col("first_fault"))
        )
        status = F.when(F.col("open"), status).otherwise("skipped")
    return StagedFeed(feed, records, runs.withColumn("status", status))


def load_runs(commit: Commit, staged: StagedFeed, ingestion_id: str) -> None:
    """Log every staged run and append the records of the valid ones, one batch per run."""
    log = _log_runs(commit, staged.feed, ingestion_id, staged.runs)
    batches = log.filter("status = 'committed'").select(
        "run_id", "batch_id", "loaded_at"
    )
    records = lookup_join(staged.records.filter("record_no > 0"), batches, ["run_id"])
    append_records(
        commit,
        staged.feed,
        records,
        bulk=estimate_size_bytes(staged.records) > _BULK_BYTES,
    )


def _next_batch_id(commit: Commit) -> int:
    """Return an increasing batch ID, time-based so it also exceeds IDs in history cloned later."""
    return max(time.time_ns() // 1_000_000, commit.marks.get(LAST_BATCH_ID, 0) + 1)


def _log_runs(
    commit: Commit, feed: Feed, ingestion_id: str, runs: DataFrame
) -> DataFrame:
    """Append to the load log, assigning batch IDs in run order so later runs count as newer."""
    first_batch_id = _next_batch_id(commit)
    entries = runs.orderBy("run_id").select(
        F.lit(ingestion_id).alias("ingestion_id"),
        F.lit(feed.name).alias("source"),
        "run_id",
        "status",
        "first_fault",
        (F.monotonically_increasing_id() + first_batch_id).alias("batch_id"),
        utc_now().alias("loaded_at"),
    )
    log = commit.append(LOAD_LOG, entries)
    commit.marks[LAST_BATCH_ID] = (
        log.agg(F.max("batch_id")).first()[0] or first_batch_id
    )
    return log


def load_feed(warehouse: Warehouse, data_dir: str, feed: Feed) -> Snapshot:
    """Load a single feed, commit its tables atomically, and return the resulting snapshot."""
    with warehouse.commit() as commit:
        staged = stage_deliveries(feed, feed.read(warehouse.spark, data_dir))
        load_runs(commit, staged, ingestion_id=uuid.uuid4().hex)
    return warehouse.snapshot()


def _stored(bronze: Snapshot, table: BronzeTable) -> DataFrame:
    return table.as_delivered(bronze.read(table.stored_name), lead=["run_id"])


def load_carts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load cart responses atomically per run, and return the stored cart headers.

    Totals are copied unchanged from the source, and redelivered carts are not deduplicated.
    """
    bronze = load_feed(Warehouse(spark, warehouse_dir), data_dir, feeds.CARTS)
    return _stored(bronze, feeds.CARTS_TABLE)


def load_cart_products(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load cart responses atomically per run, and return the stored cart line items."""
    bronze = load_feed(Warehouse(spark, warehouse_dir), data_dir, feeds.CARTS)
    return _stored(bronze, feeds.CART_PRODUCTS_TABLE)


def load_users(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load user documents atomically per run, and return the stored profiles."""
    bronze = load_feed(Warehouse(spark, warehouse_dir), data_dir, feeds.USERS)
    return _stored(bronze, feeds.USERS_TABLE)


def load_user_addresses(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load user documents atomically per run, and return each user's stored flattened address."""
    bronze = load_feed(Warehouse(spark, warehouse_dir), data_dir, feeds.USERS)
    return _stored(bronze, feeds.USER_ADDRESS_TABLE)


def load_online_retail(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load Latin-1 invoice files atomically per run, and return the stored typed invoice lines."""
    bronze = load_feed(Warehouse(spark, warehouse_dir), data_dir, feeds.RETAIL)
    return _stored(bronze, feeds.RETAIL_TABLE)
