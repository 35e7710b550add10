"""Change history of addresses and carts across loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.asof import asof_join
from tillhouse.operators.keyed import max_row_per_key
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.running import (
    row_number_from_count,
    row_count,
    add_running_aggregates,
)
from tillhouse.plans.silver.current import CART_BATCH_KEY
from tillhouse.schemas import CART_PRODUCT_COLUMNS, USER_ADDRESS_COLUMNS
from tillhouse.sources.tables import read_table
from tillhouse.storage.warehouse import Warehouse


def build_scd2_history(df: DataFrame, key: str, tracked_cols: list[str]) -> DataFrame:
    """Build an SCD Type 2 history of numbered versions and validity periods from repeated loads.

    A version starts whenever a tracked column differs from the previous load, and is valid until
    the next version starts. ``valid_to`` is null for the current version.
    """
    snapshots = max_row_per_key(
        df.filter(F.isnotnull(key)), [key, "loaded_at"], tracked_cols
    ).select(key, "loaded_at", F.struct(*tracked_cols).alias("content"))
    previous_agg = (F.max, F.struct("loaded_at", "content"))
    changes = (
        add_running_aggregates(
            snapshots, [key], ["loaded_at"], before={"previous": previous_agg}
        )
        .filter(~F.col("content").eqNullSafe(F.col("previous.content")))
        .select(*snapshots.columns)
    )
    versions = add_running_aggregates(
        changes, [key], ["loaded_at"], before={"earlier": row_count()}
    ).select(
        key,
        row_number_from_count("earlier").cast("int").alias("version_no"),
        "content.*",
        F.col("loaded_at").alias("valid_from"),
    )
    next_versions = versions.selectExpr(
        key, "version_no - 1 AS version_no", "valid_from AS valid_to"
    )
    return versions.join(next_versions, [key, "version_no"], "left")


def user_address_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild each user's address history. Reverting to an old address creates a new version."""
    addresses = read_table(spark, data_dir, "bronze_user_address")
    history = build_scd2_history(addresses, "user_id", USER_ADDRESS_COLUMNS[1:])
    return Warehouse(spark, warehouse_dir).replace("silver_address_history", history)


def carts_with_address_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each loaded cart to its user's latest address as of the cart's load time."""
    carts = read_table(spark, data_dir, "bronze_carts")
    addresses = read_table(spark, data_dir, "bronze_user_address").select(
        F.col("user_id").alias("userid"), "loaded_at", *USER_ADDRESS_COLUMNS[1:]
    )
    return asof_join(carts, addresses, ["userid"], "loaded_at", "home").select(
        F.col("id").alias("cart_id"),
        "batch_id",
        "userid",
        "loaded_at",
        "home.city",
        "home.statecode",
        "home.postalcode",
        "home.country",
        F.col("home.loaded_at").alias("address_loaded_at"),
    )


def cart_line_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List products added, removed or changed in quantity between consecutive loads of a cart."""
    snapshots = (
        read_table(spark, data_dir, "bronze_carts")
        .filter(F.isnotnull("id"))
        .select(F.col("id").alias("cart_id"), "batch_id")
        .distinct()
    )
    previous_batch_agg = {"previous_batch_id": (F.max, F.col("batch_id"))}
    snapshots_to_compare = (
        add_running_aggregates(
            snapshots, ["cart_id"], ["batch_id"], before=previous_batch_agg
        )
        .filter(F.isnotnull("previous_batch_id"))
        .withColumn("snapshot", F.explode(F.array("previous_batch_id", "batch_id")))
    )
    lines = (
        read_table(spark, data_dir, "bronze_cart_products")
        .filter(F.isnotnull("product_id"))
        .select(*CART_PRODUCT_COLUMNS, F.col("batch_id").alias("snapshot"))
    )

    quantity = F.coalesce("quantity", F.lit(0))
    is_new = F.col("snapshot") == F.col("batch_id")
    old_qty = F.sum(F.when(~is_new, quantity))
    new_qty = F.sum(F.when(is_new, quantity))
    change_type = (
        F.when(old_qty.isNull(), "added")
        .when(new_qty.isNull(), "removed")
        .when(old_qty != new_qty, "changed")
    )
    return (
        lookup_join(lines, snapshots_to_compare, ["cart_id", "snapshot"])
        .distinct()
        .groupBy(*CART_BATCH_KEY, "product_id", "previous_batch_id")
        .agg(
            change_type.alias("change_type"),
            old_qty.alias("old_quantity"),
            new_qty.alias("new_quantity"),
        )
        .filter(F.isnotnull("change_type"))
    )
