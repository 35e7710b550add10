"""Multi-layer jobs in which each layer reads the persisted tables of the previous one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import round_to_cents, sum_or_zero
from tillhouse.operators.keyed import union_all
from tillhouse.operators.lookup import estimate_size_bytes, lookup_join
from tillhouse.plans.bronze.history import shallow_clone_history
from tillhouse.plans.bronze.ingestion import deliveries_in, ingest
from tillhouse.plans.bronze.load import load_feed
from tillhouse.plans.gold import customers, invoices, products, revenue
from tillhouse.plans.gold.star import STAR_TABLES, write_star
from tillhouse.plans.silver import latest
from tillhouse.plans.silver.lines import (
    DISTINCT_LINES,
    SILVER_LINES,
    append_new_lines,
    write_lines,
)
from tillhouse.session import limit_task_size, run_concurrently
from tillhouse.sources.feeds import CARTS, RETAIL, RETAIL_TABLE, USERS
from tillhouse.sources.tables import read_table
from tillhouse.storage.warehouse import Snapshot, Warehouse

MONTHLY_REVENUE = "gold_monthly_revenue"
# The same metrics, updated incrementally from each delivery's new lines.
RUNNING_REVENUE = "gold_running_monthly_revenue"
PRODUCT_DEMAND = "gold_product_demand"

# Gold tables that depend only on the silver invoice lines.
SALES_MARTS = {
    MONTHLY_REVENUE: revenue.monthly_revenue,
    "gold_revenue_rollup": revenue.revenue_rollup,
    "gold_revenue_trend": revenue.revenue_trend,
    "gold_invoices": invoices.invoice_headers,
    "gold_top_products": products.top_products,
    "gold_product_abc": products.product_classes,
    "gold_customer_rfm": customers.customer_scores,
    "gold_cohort_retention": customers.cohort_retention,
}


def run_files_to_gold(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Process invoice files through bronze and silver into monthly revenue by country.

    Each layer commits separately, so a failed layer leaves its previous table readable and
    catches up on the next run. Each layer reads only new upstream rows. Silver deduplicates
    them, so reruns are idempotent for both silver and gold.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    shallow_clone_history(warehouse, data_dir, RETAIL.tables)
    load_feed(warehouse, data_dir, RETAIL)
    with warehouse.commit() as commit:
        append_new_lines(commit)
    with warehouse.commit() as commit:
        increment = revenue.monthly_revenue(
            commit.follow(DISTINCT_LINES, RUNNING_REVENUE)
        )
        combined = commit.read(RUNNING_REVENUE, if_absent=increment.schema).unionByName(
            increment
        )
        keys = ["invoice_month", "country"]
        sums = [F.sum(name).alias(name) for name in increment.drop(*keys).columns]
        return commit.replace(RUNNING_REVENUE, combined.groupBy(*keys).agg(*sums))


def _compute_product_demand(silver: Snapshot) -> DataFrame:
    """Aggregate carts, users, units and discounted amount by product and user country."""
    carts = silver.read(latest.LATEST_CARTS).selectExpr("id AS cart_id", "userid")
    user_countries = silver.read(latest.LATEST_ADDRESSES).selectExpr(
        "user_id AS userid", "country"
    )
    cart_owners = lookup_join(carts, user_countries, ["userid"], "left")
    per_cart = (
        lookup_join(silver.read(latest.LATEST_CART_LINES), cart_owners, ["cart_id"])
        .groupBy("country", "product_id", "userid", "cart_id")
        .agg(
            F.sum("quantity").alias("units"),
            F.sum(round_to_cents("discountedtotal")).alias("amount"),
        )
    )
    return per_cart.groupBy("country", "product_id").agg(
        F.count("*").alias("cart_count"),
        F.count_distinct("userid").alias("user_count"),
        sum_or_zero("units").alias("units"),
        sum_or_zero("amount").alias("discounted_amount"),
    )


def run_documents_to_gold(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Process carts and users through bronze and silver into product demand by user country.

    Each layer commits separately, so a failed layer leaves its previous tables readable. Silver
    keeps the last delivered version of each record, so reruns produce the same results.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    shallow_clone_history(warehouse, data_dir, (*CARTS.tables, *USERS.tables))
    ingest(warehouse, deliveries_in(spark, data_dir), order=(CARTS, USERS))
    with warehouse.commit() as commit:
        latest.update_latest(commit)
    with warehouse.commit() as commit:
        return commit.replace(PRODUCT_DEMAND, _compute_product_demand(commit))


def rebuild_sales_marts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the silver lines, star schema and sales marts in one commit; return row counts.

    Deduplication is the only shuffle of the full history, and it runs once for all tables. The
    single commit ensures that dashboards never see tables from different loads.
    """
    history_bytes = estimate_size_bytes(
        read_table(spark, data_dir, RETAIL_TABLE.stored_name)
    )
    with limit_task_size(spark, history_bytes), Warehouse(
        spark, warehouse_dir
    ).commit() as commit:
        lines = write_lines(commit, data_dir)

        def write_mart(mart: str) -> None:
            commit.replace(mart, SALES_MARTS[mart](lines))

        run_concurrently(spark, write_mart, SALES_MARTS)
        write_star(commit, lines)
    return union_all(
        [
            commit.read(table).selectExpr(
                f"'{table}' AS table_name", "count(*) AS row_count"
            )
            for table in (SILVER_LINES, *SALES_MARTS, *STAR_TABLES)
        ]
    )
