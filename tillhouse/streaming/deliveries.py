"""Load deliveries as they arrive, validating each independently and quarantining invalid ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.keyed import max_row_per_key
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.nested import flatten
from tillhouse.plans.bronze.quarantine import validate_deliveries, load_valid_deliveries
from tillhouse.schemas import USER_ADDRESS_FIELDS, USER_FIELDS
from tillhouse.sources import feeds
from tillhouse.sources.feeds import ARRIVAL_ORDER, Feed
from tillhouse.storage.warehouse import Commit, Snapshot, Warehouse
from tillhouse.streaming.increments import AVAILABLE_NOW, Pace, run_delivery_stream

LIVE_USERS = "live_users"
# Each micro-batch's latest rows. Compacted into the base table once they exceed 25% of its rows.
_RECENT_USERS = "live_users_recent"
_COMPACTION_THRESHOLD = 0.25


def _stream_into_bronze(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    feed: Feed,
    pace: Pace,
) -> Snapshot:
    return run_delivery_stream(
        data_dir,
        feed,
        Warehouse(spark, warehouse_dir),
        feed.landing_table,
        lambda commit, deliveries: load_valid_deliveries(commit, feed, deliveries),
        pace,
    )


def stream_cart_responses(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Load each cart response exactly once, committing its headers and lines together.

    Returns the carts with their line counts and total line quantities.
    """
    bronze = _stream_into_bronze(spark, data_dir, warehouse_dir, feeds.CARTS, pace)
    cart_key = ["batch_id", "delivery_id", "record_no"]
    line_totals = (
        bronze.read(feeds.CART_PRODUCTS_TABLE.stored_name)
        .groupBy(*cart_key)
        .agg(F.count("*").alias("line_count"), F.sum("quantity").alias("line_quantity"))
    )
    headers = feeds.CARTS_TABLE.as_delivered(
        bronze.read(feeds.CARTS_TABLE.stored_name), lead=cart_key
    )
    return (
        headers.join(line_totals, cart_key, "left")
        .fillna({"line_count": 0, "line_quantity": 0})
        .withColumnRenamed("delivery_id", feeds.CARTS.id_column)
        .drop("batch_id", "totalProducts", "totalQuantity")
    )


def stream_retail_files(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Load each new invoice file exactly once and return the stored lines with ``file_id``."""
    bronze = _stream_into_bronze(spark, data_dir, warehouse_dir, feeds.RETAIL, pace)
    lines = bronze.read(feeds.RETAIL_TABLE.stored_name).withColumnRenamed(
        "delivery_id", "file_id"
    )
    return feeds.RETAIL_TABLE.as_delivered(lines, lead=["file_id"])


def _get_latest_users(user_versions: DataFrame) -> DataFrame:
    value_cols = user_versions.drop("id", "times_seen", *ARRIVAL_ORDER).columns
    return max_row_per_key(
        user_versions,
        ["id"],
        [*ARRIVAL_ORDER, *value_cols],
        times_seen=F.sum("times_seen"),
    )


def read_live_users(snapshot: Snapshot) -> DataFrame:
    """Return the latest record for each user, merging recent updates on read.

    Only users with recent updates are deduplicated; the rest are just scanned from the base table.
    """
    base_users = snapshot.read(LIVE_USERS)
    if _RECENT_USERS not in snapshot.tables:
        return base_users
    recent_users = snapshot.read(_RECENT_USERS)
    changed_users, unchanged_users = (
        lookup_join(base_users, recent_users.select("id").distinct(), ["id"], join_type)
        for join_type in ("left_semi", "left_anti")
    )
    return unchanged_users.unionByName(
        _get_latest_users(changed_users.unionByName(recent_users))
    )


def _upsert_users(commit: Commit, documents: DataFrame) -> None:
    """Append each user's latest record from ``documents``, and compact if over the threshold."""
    address_paths = {
        name: feeds.USER_ADDRESS_TABLE.paths[name]
        for name in USER_ADDRESS_FIELDS.names[1:]
    }
    field_paths = {**{name: name for name in USER_FIELDS.names}, **address_paths}
    users = flatten(
        validate_deliveries(commit, feeds.USERS, documents), field_paths, ARRIVAL_ORDER
    )
    incoming_users = users.filter(F.isnotnull("id")).withColumn(
        "times_seen", F.lit(1).cast("long")
    )

    row_counts = commit.marks.setdefault(
        f"{LIVE_USERS}.rows", {LIVE_USERS: 0, _RECENT_USERS: 0}
    )
    table = _RECENT_USERS if LIVE_USERS in commit.tables else LIVE_USERS
    row_counts[table] += commit.append(table, _get_latest_users(incoming_users)).count()
    if row_counts[_RECENT_USERS] > _COMPACTION_THRESHOLD * row_counts[LIVE_USERS]:
        compacted_users = commit.replace(
            LIVE_USERS, read_live_users(commit).hint("rebalance")
        )
        row_counts.update({LIVE_USERS: compacted_users.count(), _RECENT_USERS: 0})
        del commit.tables[_RECENT_USERS]


def stream_user_upserts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each user's latest profile and address from documents that may arrive out of order.

    Micro-batches only append, so read the table through ``read_live_users``. The base table is
    rewritten only once the appended rows exceed 25% of its row count.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    snapshot = run_delivery_stream(
        data_dir, feeds.USERS, warehouse, LIVE_USERS, _upsert_users, pace
    )
    return read_live_users(snapshot).select(
        *USER_FIELDS.names,
        *USER_ADDRESS_FIELDS.names[1:],
        F.col("delivery_id").alias(feeds.USERS.id_column),
        "received_at",
        "times_seen",
    )
