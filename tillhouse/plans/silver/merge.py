"""Idempotent merges of new deliveries into warehouse tables.

Each delivery is validated independently and quarantined if it has any error. A missing target table
is first bootstrapped from the bronze history. Users and carts are partitioned by id range and
invoice lines by month, and a merge reads only the partitions that its deliveries affect.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.keyed import max_row_per_key, find_new_keys
from tillhouse.operators.lookup import lookup_join
from tillhouse.plans.bronze.history import shallow_clone_history
from tillhouse.plans.bronze.load import LINEAGE_FIELDS, append_records, assign_batch_id
from tillhouse.plans.bronze.quarantine import validate_deliveries
from tillhouse.plans.silver.current import get_latest_records, get_cart_lines
from tillhouse.plans.silver.lines import read_matching_days
from tillhouse.schemas import CART_COLUMNS, RETAIL_COLUMNS, USER_COLUMNS
from tillhouse.sources import feeds
from tillhouse.sources.feeds import ARRIVAL_ORDER
from tillhouse.sources.tables import read_table
from tillhouse.storage.id_ranges import IDS_PER_RANGE, AffectedRanges
from tillhouse.storage.warehouse import Commit, Warehouse

CURRENT_USERS = "current_users"
CURRENT_CARTS = "current_carts"
CURRENT_CART_LINES = "current_cart_lines"


def _get_latest_by_arrival(records: DataFrame, value_cols: list[str]) -> DataFrame:
    """Return ``value_cols`` from the most recently received record for each non-null id."""
    records_with_id = records.filter(F.isnotnull("id"))
    return max_row_per_key(records_with_id, ["id"], [*ARRIVAL_ORDER, *value_cols]).drop(
        *ARRIVAL_ORDER
    )


def _merge_action_column(commit: Commit, action: Column) -> Column:
    """Build the ``last_merge`` audit column from the commit version and the row's merge action."""
    version = F.lit(commit.version).cast("long")
    return F.struct(version.alias("version"), action.alias("action")).alias(
        "last_merge"
    )


def _read_with_merge_action(commit: Commit, table: str) -> DataFrame:
    """Read the full table with each row's merge ``action`` for this commit."""
    in_this_commit = F.col("last_merge.version") == commit.version
    action = F.when(in_this_commit, F.col("last_merge.action")).otherwise("kept")
    return commit.read(table).withColumn("action", action).drop("last_merge")


def merge_user_documents(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    ids_per_range: int = IDS_PER_RANGE,
) -> DataFrame:
    """Upsert the latest delivered profile of each user into the current user table.

    Returns the merged table. Its ``action`` is ``inserted``, ``updated``, ``unchanged`` or, for a
    user with no incoming record, ``kept``.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    profile_cols = USER_COLUMNS[1:]
    with warehouse.commit() as commit:
        if CURRENT_USERS not in commit.tables:
            history = read_table(spark, data_dir, "bronze_users")
            ranges = AffectedRanges(commit, CURRENT_USERS, history, "id", ids_per_range)
            users = get_latest_records(history, USER_COLUMNS).drop("batch_id")
            users = users.select("*", _merge_action_column(commit, F.lit("kept")))
            ranges.replace(CURRENT_USERS, users, "id")

    old, new = F.col("old"), F.col("new")
    action = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    with warehouse.commit() as commit:
        records = validate_deliveries(
            commit, feeds.USERS, feeds.USERS.read(spark, data_dir)
        )
        ranges = AffectedRanges(commit, CURRENT_USERS, records, "id", ids_per_range)
        existing = ranges.read(CURRENT_USERS).select(
            "id", F.struct(*profile_cols).alias("old")
        )
        incoming = _get_latest_by_arrival(records, profile_cols).select(
            "id", F.struct(*profile_cols).alias("new")
        )
        merged = existing.join(incoming, "id", "full").withColumn(
            "user", F.coalesce(new, old)
        )
        users = merged.select("id", "user.*", _merge_action_column(commit, action))
        ranges.replace(CURRENT_USERS, users, "id")
    return _read_with_merge_action(commit, CURRENT_USERS)


def merge_cart_responses(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    ids_per_range: int = IDS_PER_RANGE,
) -> DataFrame:
    """Upsert the latest fetched version of each cart, replacing its header and all of its lines.

    Returns each stored cart with its line totals and its ``action``: ``inserted``, ``replaced``
    or ``kept``.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.commit() as commit:
        if CURRENT_CARTS not in commit.tables:
            history = read_table(spark, data_dir, "bronze_carts")
            ranges = AffectedRanges(commit, CURRENT_CARTS, history, "id", ids_per_range)
            carts = get_latest_records(history, CART_COLUMNS)
            carts = carts.select("*", _merge_action_column(commit, F.lit("kept")))
            headers = ranges.replace(CURRENT_CARTS, carts, "id")
            lines = get_cart_lines(
                headers, read_table(spark, data_dir, "bronze_cart_products")
            )
            ranges.replace(CURRENT_CART_LINES, lines, "cart_id")

    header = F.struct("batch_id", *CART_COLUMNS[1:])
    action = (
        F.when(F.isnull("old"), "inserted")
        .when(F.isnull("new"), "kept")
        .otherwise("replaced")
    )
    with warehouse.commit() as commit:
        records = validate_deliveries(
            commit, feeds.CARTS, feeds.CARTS.read(spark, data_dir)
        )
        ranges = AffectedRanges(commit, CURRENT_CARTS, records, "id", ids_per_range)
        incoming = assign_batch_id(
            commit, _get_latest_by_arrival(records, [*CART_COLUMNS[1:], "products"])
        )
        existing = ranges.read(CURRENT_CARTS).select("id", header.alias("old"))
        merged = existing.join(incoming.select("id", header.alias("new")), "id", "full")
        merged = merged.withColumn("header", F.coalesce("new", "old"))
        carts = merged.select("id", "header.*", _merge_action_column(commit, action))
        written = ranges.replace(CURRENT_CARTS, carts, "id")

        replaced_ids = written.filter("last_merge.action = 'replaced'").selectExpr(
            "id AS cart_id"
        )
        retained_lines = lookup_join(
            ranges.read(CURRENT_CART_LINES), replaced_ids, ["cart_id"], "left_anti"
        )
        incoming_lines = feeds.CART_PRODUCTS_TABLE.extract(
            incoming, ["batch_id"]
        ).distinct()
        ranges.replace(
            CURRENT_CART_LINES, retained_lines.unionByName(incoming_lines), "cart_id"
        )

    headers = _read_with_merge_action(commit, CURRENT_CARTS)
    lines = commit.read(CURRENT_CART_LINES)
    line_totals = lines.groupBy("cart_id").agg(
        F.count("*").alias("line_count"), F.sum("quantity").alias("line_quantity")
    )
    return (
        headers.withColumnRenamed("id", "cart_id")
        .join(line_totals, "cart_id", "left")
        .fillna({"line_count": 0, "line_quantity": 0})
        .select("cart_id", "userid", "total", "line_count", "line_quantity", "action")
    )


def merge_retail_files(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append only invoice lines not already in bronze, so overlapping exports add no duplicates.

    Returns the inserted lines, each with the first file that contained it. Only history for the
    invoice dates in the incoming files is compared.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    shallow_clone_history(warehouse, data_dir, feeds.RETAIL.tables)
    lineage_aggs = {
        name: F.min_by(name, "delivery_id") for name in LINEAGE_FIELDS.names
    }
    with warehouse.commit() as commit:
        records = validate_deliveries(
            commit, feeds.RETAIL, feeds.RETAIL.read(spark, data_dir)
        )
        incoming = feeds.RETAIL_TABLE.extract(records, LINEAGE_FIELDS.names)
        existing = read_matching_days(commit, feeds.RETAIL_TABLE.stored_name, incoming)
        new_lines = find_new_keys(
            incoming, existing, RETAIL_COLUMNS, ranged_by="invoicedate", **lineage_aggs
        )
        (inserted,) = append_records(
            commit, feeds.RETAIL, assign_batch_id(commit, new_lines)
        )
    return inserted.select(*RETAIL_COLUMNS, F.col("delivery_id").alias("file_id"))
