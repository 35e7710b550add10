"""Dashboard metrics from mergeable sketches: each task shuffles a fixed-size summary per group."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import truncate_to_month
from tillhouse.plans.silver.lines import PURCHASE_FILTER
from tillhouse.sources.tables import read_table

# 2**14 HyperLogLog registers give a standard error of 0.8%; low cardinalities are nearly exact.
_REGISTER_BITS = 14
PERCENTILES = [25, 50, 75, 90, 99]


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and rolling 30-day distinct customers per country and trading day."""
    daily_sketches = (
        read_table(spark, data_dir, "bronze_online_retail")
        .filter(
            "customerid IS NOT NULL AND country IS NOT NULL AND invoicedate IS NOT NULL"
        )
        .groupBy("country", F.to_date("invoicedate").alias("traded_on"))
        .agg(F.hll_sketch_agg("customerid", _REGISTER_BITS).alias("sketch"))
    )
    window_end_dates = F.sequence("traded_on", F.date_add("traded_on", 29))
    daily_estimate = F.when(
        F.col("traded_on") == F.col("invoice_day"), F.hll_sketch_estimate("sketch")
    )
    return (
        daily_sketches.withColumn("invoice_day", F.explode(window_end_dates))
        .groupBy("country", "invoice_day")
        .agg(
            F.max(daily_estimate).alias("customers_1d"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers_30d"),
        )
        .filter(F.isnotnull("customers_1d"))
    )


def approx_line_amount_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = 5_000
) -> DataFrame:
    """Estimate percentiles of purchase line amounts per country.

    Each estimate is an observed amount with a relative rank error of at most about 1/``accuracy``.
    """
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    quantiles = F.percentile_approx(
        F.col("quantity") * F.col("unitprice"), probabilities, accuracy
    )
    amount_by_percentile = F.map_from_arrays(F.lit(PERCENTILES), "amounts")
    return (
        read_table(spark, data_dir, "bronze_online_retail")
        .filter(PURCHASE_FILTER)
        .groupBy("country")
        .agg(F.count("*").alias("row_count"), quantiles.alias("amounts"))
        .select("*", F.explode(amount_by_percentile).alias("percentile", "amount"))
        .select("country", "percentile", "row_count", "amount")
    )


def approx_frequent_products(
    spark: SparkSession,
    data_dir: str,
    min_share: float = 0.005,
    tolerance: float = 0.001,
) -> DataFrame:
    """Find products that appear in at least ``min_share`` of each month's invoice rows.

    The count error is less than ``tolerance / 2`` times the monthly row count, so there are no
    false negatives and no product with a share below ``min_share - tolerance`` is returned.
    """
    share_threshold = min_share - tolerance / 2
    # A frequent-items sketch with n counters has an error of at most 3.5 / n times the row count.
    num_counters = int(7 / tolerance)
    max_products = int(1 / (min_share - tolerance)) + 1
    top_products = F.expr(f"approx_top_k(stockcode, {max_products}, {num_counters})")
    return (
        read_table(spark, data_dir, "bronze_online_retail")
        .filter("stockcode IS NOT NULL AND invoicedate IS NOT NULL")
        .groupBy(truncate_to_month("invoicedate").alias("invoice_month"))
        .agg(F.count("*").alias("month_rows"), top_products.alias("heaviest"))
        .select("invoice_month", "month_rows", F.inline("heaviest"))
        .filter(F.col("count") >= F.col("month_rows") * share_threshold)
        .selectExpr(
            "invoice_month",
            "item AS stockcode",
            "month_rows",
            "count AS estimated_rows",
        )
    )
