"""Checks not enforced at load time: referential integrity, cart totals and price outliers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import CENTS_TYPE, sum_or_zero
from tillhouse.operators.keyed import union_all
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.quantiles import exact_quantiles
from tillhouse.sources.tables import read_table


def check_foreign_key(
    name: str, child_df: DataFrame, parent_df: DataFrame
) -> DataFrame:
    """Return one summary row counting the ``child_df`` rows with no match in ``parent_df``.

    Both DataFrames must contain only the join keys, in the same order and with the id first.
    """
    join_keys = child_df.columns
    parent_keys = parent_df.toDF(*join_keys).distinct().withColumn("found", F.lit(True))
    id_col = F.col(join_keys[0])
    count_col = F.col("count")
    is_orphan = id_col.isNotNull() & F.isnull("found")
    return (
        child_df.groupBy(*join_keys)
        .count()
        .join(parent_keys, join_keys, "left")
        .select(
            F.lit(name).alias("link"),
            sum_or_zero(count_col).alias("checked_rows"),
            sum_or_zero(F.when(id_col.isNull(), count_col)).alias("null_rows"),
            sum_or_zero(F.when(is_orphan, count_col)).alias("orphan_rows"),
            F.count_distinct(F.when(is_orphan, id_col)).alias("orphan_ids"),
        )
    )


def check_bronze_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned lines and addresses, users with no address, and carts with an unknown user."""
    carts = read_table(spark, data_dir, "bronze_carts")
    lines = read_table(spark, data_dir, "bronze_cart_products").select(
        "cart_id", "batch_id"
    )
    users = read_table(spark, data_dir, "bronze_users").select("id", "batch_id")
    addresses = read_table(spark, data_dir, "bronze_user_address").select(
        "user_id", "batch_id"
    )
    return union_all(
        [
            check_foreign_key("line_to_cart", lines, carts.select("id", "batch_id")),
            check_foreign_key("address_to_user", addresses, users),
            check_foreign_key("user_to_address", users, addresses),
            check_foreign_key(
                "cart_to_user", carts.select("userid"), users.select("id")
            ),
        ]
    )


def _strict_sum_cents(value: Column) -> Column:
    """Sum at cent precision, returning null if any value is null."""
    return F.when(F.bool_and(value.isNotNull()), F.sum(value.cast(CENTS_TYPE)))


def reconcile_cart_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List mismatches between each loaded cart's header totals and its aggregated lines.

    A measure is skipped if any of its inputs is null.
    """
    line_measures = {
        "total": F.col("total"),
        "discountedtotal": F.col("discountedtotal"),
        "totalquantity": F.col("quantity"),
        "totalproducts": F.lit(1),
    }
    header_totals = (
        read_table(spark, data_dir, "bronze_carts")
        .filter(F.isnotnull("id"))
        .groupBy(F.col("id").alias("cart_id"), "batch_id")
        .agg(
            F.array(*(_strict_sum_cents(F.col(name)) for name in line_measures)).alias(
                "header_value"
            )
        )
    )
    line_totals = (
        read_table(spark, data_dir, "bronze_cart_products")
        .groupBy("cart_id", "batch_id")
        .agg(
            F.array(*map(_strict_sum_cents, line_measures.values())).alias("line_value")
        )
    )
    zero_totals = F.array_repeat(F.lit(0).cast(CENTS_TYPE), len(line_measures))
    measures = F.arrays_zip(
        F.lit(list(line_measures)).alias("measure"),
        "header_value",
        F.coalesce("line_value", zero_totals).alias("line_value"),
    )
    return (
        header_totals.join(line_totals, ["cart_id", "batch_id"], "left")
        .select("cart_id", "batch_id", F.inline(measures))
        .filter("header_value != line_value")
    )


def find_price_outliers(
    spark: SparkSession, data_dir: str, factor: float = 8.0
) -> DataFrame:
    """List invoice rows priced more than ``factor`` times above or below their product's median."""
    priced_lines = read_table(spark, data_dir, "bronze_online_retail").filter(
        "stockcode IS NOT NULL AND unitprice > 0"
    )
    histogram = priced_lines.groupBy("stockcode", "unitprice").count()
    medians = exact_quantiles(
        histogram, ["stockcode"], "unitprice", {"usual_price": 50}
    )
    price = F.col("unitprice")
    median_price = F.col("usual_price")
    direction = F.when(price > median_price * factor, "high").when(
        price < median_price / factor, "low"
    )
    return (
        lookup_join(priced_lines, medians, ["stockcode"])
        .select(
            "invoiceno", "stockcode", "invoicedate", "batch_id", price, median_price
        )
        .withColumn("direction", direction)
        .filter(F.isnotnull("direction"))
    )
