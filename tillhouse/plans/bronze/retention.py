"""Enforce the retention period for personal data in the bronze layer."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import timestamp_literal
from tillhouse.operators.keyed import union_all
from tillhouse.operators.lookup import lookup_join
from tillhouse.plans.bronze.history import shallow_clone_history
from tillhouse.session import run_concurrently
from tillhouse.sources.feeds import CARTS_TABLE, USER_ADDRESS_TABLE, USERS_TABLE
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import Commit, Snapshot, Warehouse

_CARTS = CARTS_TABLE.stored_name
# The user ID column of each table.
_USER_KEYS = {
    USERS_TABLE.stored_name: "id",
    USER_ADDRESS_TABLE.stored_name: "user_id",
    _CARTS: "userid",
}

_log = logging.getLogger(__name__)


def erase_inactive_users(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: str = "2024-01-01",
) -> DataFrame:
    """Erase users last seen before ``cutoff`` from the full history and unlink their carts.

    A single commit deletes their profiles and addresses and nulls the user ID on their carts.
    Returns one audit row per user with counts of deleted, unlinked and remaining rows. Tables
    missing from the warehouse are first copied from ``data_dir``, which is never modified.

    Superseded files are then removed if this run wrote them. Any others are logged for an operator
    to delete. Tables derived from bronze must be rebuilt.
    """
    warehouse = Warehouse(spark, warehouse_dir, retained_versions=1)
    shallow_clone_history(
        warehouse, data_dir, [USERS_TABLE, USER_ADDRESS_TABLE, CARTS_TABLE], copy=True
    )
    users = materialize(
        _find_user_references(warehouse.snapshot())
        .groupBy("user_id")
        .agg(
            F.max("loaded_at").alias("last_seen"),
            F.count_if(~F.col("is_cart")).alias("rows_deleted"),
            F.count_if("is_cart").alias("carts_unlinked"),
        )
        .withColumn("erased", F.col("last_seen") < timestamp_literal(cutoff))
    )
    inactive_users = users.filter("erased").select("user_id", "erased")
    if not inactive_users.isEmpty():
        with warehouse.commit() as commit:
            run_concurrently(
                spark,
                lambda table: _delete_user_rows(commit, table, inactive_users),
                _USER_KEYS,
            )
    for directory in warehouse.unlisted(_USER_KEYS):
        _log.warning(
            "%s may hold erased data and was not written by this run; delete it.",
            directory,
        )

    remaining_counts = (
        _find_user_references(warehouse.snapshot()).groupBy("user_id").count()
    )
    audit_cols = ["rows_deleted", "carts_unlinked"]
    return users.join(remaining_counts, "user_id", "left").select(
        "user_id",
        "last_seen",
        "erased",
        *(
            F.when(F.col("erased"), F.col(name)).otherwise(0).alias(name)
            for name in audit_cols
        ),
        F.coalesce("count", F.lit(0)).alias("rows_left"),
    )


def _find_user_references(snapshot: Snapshot) -> DataFrame:
    """Return one row for each profile, address or cart row that references a user."""
    references = [
        snapshot.read(table).select(
            F.col(user_key).alias("user_id"),
            "loaded_at",
            F.lit(table == _CARTS).alias("is_cart"),
        )
        for table, user_key in _USER_KEYS.items()
    ]
    return union_all(references).filter(F.isnotnull("user_id"))


def _delete_user_rows(commit: Commit, table: str, inactive_users: DataFrame) -> None:
    rows = commit.read(table)
    user_key = _USER_KEYS[table]
    flagged_rows = lookup_join(
        rows, inactive_users.withColumnRenamed("user_id", user_key), [user_key], "left"
    )
    if table == _CARTS:
        retained_rows = flagged_rows.withColumn(
            user_key, F.when(F.isnull("erased"), F.col(user_key))
        )
    else:
        retained_rows = flagged_rows.filter(F.isnull("erased"))
    commit.replace(table, retained_rows.select(*rows.columns))
