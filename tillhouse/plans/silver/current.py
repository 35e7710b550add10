"""Current versions of users and carts, deduplicated from their repeated loads in bronze."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.convert import to_year_first_date
from tillhouse.functions.text import trim_to_null
from tillhouse.operators.keyed import max_row_per_key
from tillhouse.operators.lookup import lookup_join
from tillhouse.schemas import (
    CART_COLUMNS,
    CART_PRODUCT_COLUMNS,
    USER_ADDRESS_COLUMNS,
    USER_COLUMNS,
)
from tillhouse.sources.tables import read_table
from tillhouse.storage.warehouse import Commit, Warehouse

CART_BATCH_KEY = ["cart_id", "batch_id"]


def get_latest_records(history: DataFrame, columns: list[str]) -> DataFrame:
    """Return the row from the latest batch for each non-null key (the first of ``columns``).

    Ties within a batch are broken by the remaining columns, descending, for deterministic reruns.
    """
    key, *value_cols = columns
    return max_row_per_key(
        history.filter(F.isnotnull(key)), [key], ["batch_id", *value_cols]
    )


def get_cart_lines(
    headers: DataFrame, lines: DataFrame, numbered: bool = False
) -> DataFrame:
    """Return the distinct lines that were loaded in the same batch as each header.

    If ``numbered``, add a 1-based ``line_no`` within each cart and product.
    """
    versions = headers.select(F.col("id").alias("cart_id"), "batch_id")
    if numbered:
        return lookup_join(
            lines,
            versions,
            CART_BATCH_KEY,
            "left_semi",
            per_key=_deduplicate_and_number_lines,
        )
    current_lines = lookup_join(lines, versions, CART_BATCH_KEY, "left_semi")
    return current_lines.select(*CART_PRODUCT_COLUMNS, "batch_id").distinct()


def _deduplicate_and_number_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate cart lines and assign each a ``line_no``.

    The two windows share one sort, which uses less memory than two hash aggregations.
    If a shuffle is needed, Spark first drops duplicates within each task.
    """
    product_keys = [*CART_BATCH_KEY, "product_id"]
    detail_cols = [name for name in CART_PRODUCT_COLUMNS if name not in product_keys]
    duplicate_rank = F.row_number().over(
        Window.partitionBy(*product_keys, *detail_cols).orderBy("product_id")
    )
    line_no = F.row_number().over(
        Window.partitionBy(*product_keys).orderBy(detail_cols[0])
    )
    distinct_lines = lines.withColumn("copy_no", duplicate_rank).filter("copy_no = 1")
    return distinct_lines.select(
        *CART_PRODUCT_COLUMNS, "batch_id", line_no.alias("line_no")
    )


def clean_users(profiles: DataFrame, addresses: DataFrame) -> DataFrame:
    """Join each user's latest profile to that batch's address, trim text and parse birth dates."""
    join_keys = ["id", "batch_id"]
    address_cols = USER_ADDRESS_COLUMNS[1:]
    batch_addresses = max_row_per_key(
        addresses.withColumnRenamed("user_id", "id"), join_keys, address_cols
    )
    users = get_latest_records(profiles, USER_COLUMNS).join(
        batch_addresses, join_keys, "left"
    )
    return (
        users.withColumns(
            {
                name: trim_to_null(name)
                for name, dtype in users.dtypes
                if dtype == "string"
            }
        )
        .withColumn("birthdate", to_year_first_date(F.col("birthdate")))
        .select(*USER_COLUMNS, *address_cols, "batch_id")
    )


def silver_users(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the clean table of current users and their addresses."""
    users = clean_users(
        read_table(spark, data_dir, "bronze_users"),
        read_table(spark, data_dir, "bronze_user_address"),
    )
    return Warehouse(spark, warehouse_dir).replace("silver_users", users)


def write_current_carts(
    commit: Commit, data_dir: str, header_table: str, line_table: str
) -> tuple[DataFrame, DataFrame]:
    """Overwrite the header and line tables with each cart's latest header and same-batch lines."""
    carts = read_table(commit.spark, data_dir, "bronze_carts")
    lines = read_table(commit.spark, data_dir, "bronze_cart_products")
    headers = commit.replace(header_table, get_latest_records(carts, CART_COLUMNS))
    return headers, commit.replace(line_table, get_cart_lines(headers, lines))


def silver_carts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the current cart headers and lines in one commit, and return them joined.

    Lines from older versions are excluded. An empty cart produces one row with ``has_line`` false.
    """
    with Warehouse(spark, warehouse_dir).commit() as commit:
        carts, lines = write_current_carts(
            commit, data_dir, "silver_carts", "silver_cart_lines"
        )
    headers = carts.selectExpr(
        "id AS cart_id", "userid", "total AS cart_total", "batch_id"
    )
    # Avoid skew: a single left join would send all lines of a very large cart to one task.
    carts_with_lines = lookup_join(lines, headers, CART_BATCH_KEY).withColumn(
        "has_line", F.lit(True)
    )
    empty_carts = headers.join(
        lines.select("cart_id").distinct(), "cart_id", "left_anti"
    )
    return empty_carts.withColumn("has_line", F.lit(False)).unionByName(
        carts_with_lines, allowMissingColumns=True
    )
