"""Build invoice headers and match returns to purchases from denormalized line items."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import sum_or_zero
from tillhouse.operators.asof import asof_join
from tillhouse.plans.silver.lines import (
    PURCHASE_FILTER,
    RETURN_FILTER,
    deduplicate_lines,
    read_lines,
)
from tillhouse.sources.tables import read_table
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import Warehouse


def invoice_headers(lines: DataFrame) -> DataFrame:
    """Build one header per invoice, flagging multiple customers or countries as ``conflicting``."""
    # Group by country because min() on a string would force a sort-based aggregation of all lines.
    partial_aggregates = (
        lines.filter(F.isnotnull("invoiceno"))
        .groupBy("invoiceno", "customerid", "country")
        .agg(
            F.min("invoicedate").alias("invoiced_at"),
            F.count("*").alias("line_count"),
            F.sum("quantity").alias("units"),
            F.sum(F.when(F.col("unitprice") > 0, F.col("amount"))).alias("net_amount"),
        )
    )
    # Compute the distinct count separately so that it shuffles only two columns.
    product_counts = (
        lines.filter(F.isnotnull("invoiceno"))
        .groupBy("invoiceno")
        .agg(F.count_distinct("stockcode").alias("product_count"))
    )
    has_conflict = (F.min("customerid") != F.max("customerid")) | (
        F.min("country") != F.max("country")
    )
    return (
        partial_aggregates.unionByName(product_counts, allowMissingColumns=True)
        .groupBy("invoiceno")
        .agg(
            *(
                F.min(name).alias(name)
                for name in ("invoiced_at", "customerid", "country")
            ),
            *(
                F.sum(name).alias(name)
                for name in ("line_count", "product_count", "units")
            ),
            sum_or_zero("net_amount").alias("net_amount"),
            F.coalesce(has_conflict, F.lit(False)).alias("conflicting"),
        )
    )


def gold_invoices(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the invoice header table and flag invoices with conflicting lines."""
    headers = invoice_headers(read_lines(spark, data_dir))
    return Warehouse(spark, warehouse_dir).replace("gold_invoices", headers)


def match_returns_to_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return to the customer's latest purchase of that product as of the return time."""
    rows = read_table(spark, data_dir, "bronze_online_retail")
    columns = ["invoiceno", "stockcode", "customerid", "invoicedate", "quantity"]
    returns = materialize(
        deduplicate_lines(rows).filter(RETURN_FILTER).select(*columns)
    )
    # Duplicate purchases cannot affect the as-of join result, so skip deduplication.
    purchases = rows.filter(PURCHASE_FILTER).select(*columns)
    matched = asof_join(
        returns, purchases, ["customerid", "stockcode"], "invoicedate", "purchase"
    )
    return matched.select(
        *columns,
        F.col("purchase.invoiceno").alias("purchase_invoiceno"),
        F.col("purchase.invoicedate").alias("purchased_at"),
        F.col("purchase.quantity").alias("purchased_quantity"),
        F.datediff("invoicedate", "purchase.invoicedate").alias("days_to_return"),
    )
