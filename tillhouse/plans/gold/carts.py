"""Metrics for current carts by product and user segment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import round_to_cents, sum_or_zero
from tillhouse.operators.lookup import estimate_size_bytes
from tillhouse.plans.silver.current import get_latest_records, get_cart_lines
from tillhouse.schemas import CART_COLUMNS, USER_ADDRESS_COLUMNS, USER_COLUMNS
from tillhouse.session import limit_task_size, settings
from tillhouse.sources.tables import read_table
from tillhouse.storage.scratch import materialize

# AQE uses a shuffled hash join, avoiding a sort, if no partition of the carts exceeds this size.
_HASH_JOIN_CONF = {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "16m"}


def gold_cart_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate demand and discounts per product across current carts."""
    carts = read_table(spark, data_dir, "bronze_carts")
    lines = read_table(spark, data_dir, "bronze_cart_products").dropna(
        subset=["product_id", "quantity", "total", "discountedtotal"]
    )
    latest_batches = carts.groupBy("id").agg(F.max("batch_id").alias("batch_id"))
    list_amount = F.sum(round_to_cents("total"))
    discounted_amount = F.sum(round_to_cents("discountedtotal"))
    discount_rate = F.try_divide(
        (list_amount - discounted_amount).cast("double"), list_amount.cast("double")
    )
    input_bytes = estimate_size_bytes(carts) + estimate_size_bytes(lines)
    with limit_task_size(spark, input_bytes), settings(spark, _HASH_JOIN_CONF):
        return materialize(
            get_cart_lines(latest_batches, lines, numbered=True)
            .groupBy("product_id")
            .agg(
                # line_no is 1 once per cart and product. A distinct count would add a shuffle.
                F.count_if(F.col("line_no") == 1).alias("cart_count"),
                F.sum("quantity").alias("units"),
                list_amount.alias("list_amount"),
                discounted_amount.alias("discounted_amount"),
                discount_rate.alias("discount_rate"),
            )
        )


def gold_cart_value_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate users, current carts and cart value by country, gender and ten-year age band.

    Carts with no matching user fall into the segment where all three dimensions are null.
    """

    def read_latest(table: str, columns: list[str], last_col: str) -> DataFrame:
        # Prune later columns: as lower-priority tiebreakers, they cannot affect the result.
        required_cols = columns[: columns.index(last_col) + 1]
        return get_latest_records(read_table(spark, data_dir, table), required_cols)

    carts = read_latest("bronze_carts", CART_COLUMNS, last_col="discountedtotal")
    users = read_latest("bronze_users", USER_COLUMNS, last_col="gender")
    addresses = read_latest(
        "bronze_user_address", USER_ADDRESS_COLUMNS, last_col="country"
    )

    # Pre-aggregate per user so that accounts with many carts do not skew the join.
    cart_totals = carts.groupBy("userid").agg(
        F.count("*").alias("carts"),
        F.sum(round_to_cents("discountedtotal")).alias("value"),
    )
    age = F.col("age")
    return (
        users.join(addresses, F.col("id") == F.col("user_id"), "left")
        .join(cart_totals, F.col("id") == F.col("userid"), "full")
        .groupBy(
            "country", "gender", F.when(age >= 0, age - age % 10).alias("age_band")
        )
        .agg(
            F.count("id").alias("user_count"),
            F.count_if(F.col("id") == F.col("userid")).alias("users_with_carts"),
            sum_or_zero("carts").alias("cart_count"),
            sum_or_zero("value").alias("cart_value"),
        )
    )
