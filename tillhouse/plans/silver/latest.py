"""Incremental upserts from bronze of the latest delivered version of each cart, user and address.

Rows loaded by the warehouse carry their delivery time, and the latest delivery takes precedence.
Rows adopted from an existing history have no delivery time, so they are treated as older and are
ordered among themselves by batch. Each update reads only the bronze rows appended since the
previous one and rewrites only the affected id ranges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.keyed import max_row_per_key
from tillhouse.operators.lookup import lookup_join
from tillhouse.schemas import CART_PRODUCT_COLUMNS, bronze_column_names
from tillhouse.session import run_concurrently
from tillhouse.sources import feeds
from tillhouse.sources.feeds import ARRIVAL_ORDER
from tillhouse.storage.id_ranges import AffectedRanges
from tillhouse.storage.warehouse import Commit

LATEST_CARTS = "silver_latest_carts"
LATEST_CART_LINES = "silver_latest_cart_lines"
LATEST_USERS = "silver_latest_users"
LATEST_ADDRESSES = "silver_latest_addresses"

_SOURCE_TABLES = {
    LATEST_CARTS: feeds.CARTS_TABLE,
    LATEST_USERS: feeds.USERS_TABLE,
    LATEST_ADDRESSES: feeds.USER_ADDRESS_TABLE,
}
_VERSION_ORDER = [*ARRIVAL_ORDER, "batch_id"]


def update_latest(commit: Commit) -> None:
    """Incrementally update all four tables from the bronze tables in the same warehouse."""
    run_concurrently(
        commit.spark, lambda table: _update_table(commit, table), _SOURCE_TABLES
    )


def _update_table(commit: Commit, table: str) -> None:
    key, *value_cols = bronze_column_names(_SOURCE_TABLES[table].fields)
    appended_rows = commit.follow(_SOURCE_TABLES[table].stored_name, table)
    updates = appended_rows.filter(F.isnotnull(key)).select(
        key, *_VERSION_ORDER, *value_cols
    )
    ranges = AffectedRanges(commit, table, updates, key)
    versions = ranges.read(table, if_absent=updates.schema).unionByName(updates)
    latest = ranges.replace(
        table, max_row_per_key(versions, [key], [*_VERSION_ORDER, *value_cols]), key
    )
    if table == LATEST_CARTS:
        _update_lines(commit, ranges, latest)


def _update_lines(commit: Commit, ranges: AffectedRanges, headers: DataFrame) -> None:
    """Rewrite the affected ranges with the distinct lines from each cart's latest version."""
    # Join on a struct for null-safe equality, since adopted rows have null arrival columns.
    version = F.struct(*_VERSION_ORDER).alias("version")
    appended_rows = commit.follow(
        feeds.CART_PRODUCTS_TABLE.stored_name, LATEST_CART_LINES
    )
    updates = appended_rows.select(*CART_PRODUCT_COLUMNS, version)
    lines = ranges.read(LATEST_CART_LINES, if_absent=updates.schema).unionByName(
        updates
    )
    latest_versions = headers.select(F.col("id").alias("cart_id"), version)
    current_lines = lookup_join(
        lines, latest_versions, ["cart_id", "version"], "left_semi", stored=True
    )
    ranges.replace(
        LATEST_CART_LINES, current_lines.select(*updates.columns).distinct(), "cart_id"
    )
