"""Product rankings, ABC classification and market basket analysis."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import truncate_to_month
from tillhouse.functions.money import sum_or_zero
from tillhouse.operators.baskets import frequent_pairs, frequent_itemsets
from tillhouse.operators.lookup import estimate_size_bytes
from tillhouse.operators.running import (
    row_number_from_count,
    row_count,
    add_running_aggregates,
)
from tillhouse.plans.silver.lines import PURCHASE_FILTER, REVENUE_FILTER, read_lines
from tillhouse.session import limit_task_size
from tillhouse.sources.tables import read_table
from tillhouse.storage.scratch import materialize


def top_products(lines: DataFrame, places: int = 10) -> DataFrame:
    """Return the top ``places`` products by net amount for each month and country."""
    sales = (
        lines.filter(REVENUE_FILTER)
        .dropna(subset=["stockcode", "country"])
        .groupBy(
            truncate_to_month("invoicedate").alias("invoice_month"),
            "country",
            "stockcode",
        )
        .agg(F.sum("amount").alias("net_amount"), F.sum("quantity").alias("units"))
        .filter("net_amount > 0")
    )
    # Spark applies the rank limit in each task before the shuffle, so full groups are not shuffled.
    window = Window.partitionBy("invoice_month", "country")
    rank = (
        F.row_number()
        .over(window.orderBy(F.desc("net_amount"), "stockcode"))
        .alias("place")
    )
    ranked = sales.select(
        "invoice_month", "country", rank, "stockcode", "net_amount", "units"
    )
    return ranked.filter(F.col("place") <= places)


def gold_top_products(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return the best-selling products for each month and country, net of returns."""
    return top_products(read_lines(spark, data_dir), places)


def product_classes(lines: DataFrame) -> DataFrame:
    """Rank and classify products: A covers the first 80% of sales, B the next 15%, C the rest."""
    quantity = F.col("quantity")
    sales = (
        lines.filter("stockcode IS NOT NULL AND unitprice > 0")
        .groupBy("stockcode")
        .agg(
            F.sum(F.when(quantity > 0, F.col("amount"))).alias("gross_amount"),
            F.sum(F.when(quantity > 0, quantity)).alias("sold"),
            sum_or_zero(F.when(quantity < 0, -quantity)).alias("returned"),
        )
        .filter("gross_amount > 0")
    )
    gross = F.col("gross_amount")
    ranked = add_running_aggregates(
        sales,
        keys=[],
        order=[gross.desc(), "stockcode"],
        before={"better": row_count(), "ahead": (F.sum, gross)},
        overall={"whole": (F.sum, gross)},
    )
    prior_sum = F.coalesce("ahead", F.lit(0))
    total = F.col("whole")
    abc = (
        F.when(prior_sum * 100 < total * 80, "A")
        .when(prior_sum * 100 < total * 95, "B")
        .otherwise("C")
    )
    return ranked.select(
        "stockcode",
        row_number_from_count("better").alias("place"),
        gross,
        ((prior_sum + gross).cast("double") / total.cast("double")).alias(
            "cumulative_share"
        ),
        abc.alias("abc_class"),
        (F.col("returned") / F.col("sold")).alias("return_rate"),
    )


def gold_product_abc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's sales rank, ABC class and return rate."""
    return product_classes(read_lines(spark, data_dir))


def _load_baskets(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    """Return the distinct products purchased on each invoice (basket) and the basket count."""
    purchases = read_table(spark, data_dir, "bronze_online_retail").filter(
        PURCHASE_FILTER
    )
    items = purchases.selectExpr("invoiceno AS basket", "stockcode AS item").dropna()
    basket_items = materialize(items.distinct())
    return basket_items, basket_items.select("basket").distinct().count()


def gold_product_pairs(
    spark: SparkSession, data_dir: str, min_baskets: int = 5
) -> DataFrame:
    """Return product pairs found on at least ``min_baskets`` invoices, with confidence and lift."""
    history_bytes = estimate_size_bytes(
        read_table(spark, data_dir, "bronze_online_retail")
    )
    with limit_task_size(spark, history_bytes):
        basket_items, basket_count = _load_baskets(spark, data_dir)
        pairs = frequent_pairs(basket_items, min_baskets)
    pair_count = F.col("baskets_both").cast("double")
    return pairs.withColumnsRenamed(
        {"item_a": "stockcode_a", "item_b": "stockcode_b"}
    ).select(
        "*",
        (pair_count / F.col("baskets_a")).alias("confidence"),
        (
            pair_count
            * basket_count
            / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
        ).alias("lift"),
    )


def frequent_product_sets(
    spark: SparkSession,
    data_dir: str,
    min_support: float = 0.005,
    min_baskets: int = 10,
) -> DataFrame:
    """Return frequent itemsets of any size that meet both ``min_support`` and ``min_baskets``."""
    basket_items, basket_count = _load_baskets(spark, data_dir)
    min_count = max(min_baskets, math.ceil(Fraction(str(min_support)) * basket_count))
    return frequent_itemsets(basket_items, min_count).select(
        F.col("items").alias("stockcodes"),
        F.size("items").alias("set_size"),
        F.col("baskets").alias("basket_count"),
        F.try_divide("baskets", F.lit(basket_count)).alias("support"),
    )
