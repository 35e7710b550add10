"""Revenue by month, day and country."""

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import timestamp_literal, truncate_to_month
from tillhouse.functions.money import sum_sales_and_returns
from tillhouse.operators.keyed import KeyStats, skewed_group_hashes, max_row_per_key
from tillhouse.operators.lookup import estimate_size_bytes
from tillhouse.operators.pruning import collect_distinct_dates, build_date_filter
from tillhouse.plans.silver.lines import REVENUE_FILTER, deduplicate_lines, read_lines
from tillhouse.session import limit_task_size
from tillhouse.sources.tables import read_table
from tillhouse.storage.warehouse import Warehouse

DAILY_REVENUE = "gold_daily_revenue"
_WATERMARK_KEY = "gold_daily_revenue.seen_through"
_INVOICE_KEY = ["invoicedate", "invoiceno"]


def monthly_revenue(lines: DataFrame) -> DataFrame:
    """Aggregate line count, units and net amount by month and country; returns are negative."""
    return (
        lines.filter(REVENUE_FILTER)
        .groupBy(truncate_to_month("invoicedate").alias("invoice_month"), "country")
        .agg(
            F.count("*").alias("line_count"),
            F.sum("quantity").alias("units"),
            F.sum("amount").alias("net_amount"),
        )
    )


def revenue_rollup(lines: DataFrame) -> DataFrame:
    """Aggregate sales, returns, invoices and customers by month and country, with all subtotals."""
    # Pre-aggregate by invoice: the cube and its distinct counts expand each input row twelvefold.
    invoices = (
        lines.filter(REVENUE_FILTER)
        .withColumn("invoice_month", truncate_to_month("invoicedate"))
        .groupBy("invoice_month", "country", "invoiceno", "customerid")
        .agg(*sum_sales_and_returns())
    )
    grains = F.lit(["month_country", "month", "country", "all"])
    gross = F.sum("gross_amount")
    returned = F.sum("returned_amount")
    cube = invoices.cube("invoice_month", "country").agg(
        gross.alias("gross_amount"),
        returned.alias("returned_amount"),
        (gross - returned).alias("net_amount"),
        F.count_distinct("invoiceno").alias("invoice_count"),
        F.count_distinct("customerid").alias("customer_count"),
        F.get(grains, F.grouping_id().cast("int")).alias("grain"),
    )
    return cube.select("grain", *cube.columns[:-1])


def gold_revenue_rollup(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the revenue table by month and country; ``grain`` identifies the subtotal level."""
    rollup = revenue_rollup(read_lines(spark, data_dir))
    return Warehouse(spark, warehouse_dir).replace("gold_revenue_rollup", rollup)


def _collect_daily_stats(bronze: DataFrame, **group_cols: Column) -> list[Row]:
    """Collect the row count, skewed invoice hashes, latest batch and latest load time per day.

    There is one row per day and ``group_cols`` value, so the date range bounds the result size.
    """
    watermark_aggs = [F.max(name).alias(name) for name in ("batch_id", "loaded_at")]
    invoices = bronze.withColumns(group_cols).groupBy(*_INVOICE_KEY, *group_cols)
    skewed_hashes = skewed_group_hashes(_INVOICE_KEY, F.col("rows"))
    return (
        invoices.agg(F.count("*").alias("rows"), *watermark_aggs)
        .groupBy(F.to_date("invoicedate").alias("day"), *group_cols)
        .agg(
            F.sum("rows").alias("rows"), skewed_hashes.alias("crowded"), *watermark_aggs
        )
        .collect()
    )


def _find_changed_days(
    bronze: DataFrame, watermark: list | None, daily_stats: list[Row] | None
) -> list[Row]:
    """Return stats for the days with rows past ``watermark``, reusing ``daily_stats`` if given."""
    if not watermark:
        return _collect_daily_stats(bronze) if daily_stats is None else daily_stats
    batch_id, loaded_at = watermark
    if daily_stats is None:
        is_new = (F.col("batch_id") > batch_id) | (
            F.col("loaded_at") > timestamp_literal(loaded_at)
        )
        changed_days = collect_distinct_dates(bronze.filter(is_new), "invoicedate")
        return _collect_daily_stats(
            bronze.filter(build_date_filter("invoicedate", changed_days))
        )
    changed_days = {
        row.day
        for row in daily_stats
        if row.batch_id is not None and row.batch_id > batch_id
    }
    changed_days |= {
        row.day
        for row in daily_stats
        if row.loaded_at and str(row.loaded_at) > loaded_at
    }
    return [row for row in daily_stats if row.day in changed_days]


def update_daily_revenue(
    warehouse: Warehouse, bronze: DataFrame, daily_stats: list[Row] | None = None
) -> DataFrame:
    """Incrementally update the daily revenue table from ``bronze`` and return it.

    The table is committed with a watermark of the latest batch ID and load time processed. Only
    invoice days with rows past either value are recomputed; if there are none, nothing is written.
    Pass precomputed ``daily_stats`` for all of ``bronze`` to skip the scans that find those days.
    """
    with warehouse.commit() as commit:
        watermark = commit.marks.get(_WATERMARK_KEY)
        changed_stats = _find_changed_days(bronze, watermark, daily_stats)
        dated_stats = [row for row in changed_stats if row.day]
        skewed_hashes = [
            invoice_hash for row in dated_stats for invoice_hash in row.crowded
        ]
        key_stats = KeyStats(
            _INVOICE_KEY, sum(row.rows for row in dated_stats), skewed_hashes
        )
        affected_lines = bronze.filter(
            build_date_filter("invoicedate", {row.day for row in dated_stats})
        )
        recomputed = (
            deduplicate_lines(affected_lines, census=key_stats)
            .filter(REVENUE_FILTER)
            .groupBy(F.to_date("invoicedate").alias("invoice_day"))
            .agg(F.count("*").alias("line_count"), F.sum("amount").alias("net_amount"))
        )
        existing = commit.read(DAILY_REVENUE, if_absent=recomputed.schema)
        if not changed_stats:
            return existing
        new_watermark = [
            max(row.batch_id for row in changed_stats if row.batch_id is not None),
            max(str(row.loaded_at) for row in changed_stats if row.loaded_at),
        ]
        commit.marks[_WATERMARK_KEY] = list(
            map(max, new_watermark, watermark or new_watermark)
        )
        # Upsert via a union: an anti join for the unchanged days would evaluate `recomputed` twice.
        updates = recomputed.withColumn("recomputed", F.lit(True))
        versions = existing.unionByName(updates, allowMissingColumns=True)
        latest = max_row_per_key(
            versions, ["invoice_day"], ["recomputed", "line_count", "net_amount"]
        )
        return commit.replace(DAILY_REVENUE, latest.drop("recomputed"))


def refresh_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    backfill_before: str = "2024-12-01",
) -> DataFrame:
    """Refresh daily revenue from new loads and label each day as new, restated or unchanged.

    If the table does not exist, first backfill it from rows loaded before ``backfill_before``.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    bronze = read_table(spark, data_dir, "bronze_online_retail")
    with limit_task_size(spark, estimate_size_bytes(bronze)):
        if DAILY_REVENUE in warehouse.snapshot().tables:
            daily_stats, before = None, warehouse.read(DAILY_REVENUE)
        else:
            is_backfill = F.col("loaded_at") < timestamp_literal(backfill_before)
            daily_stats = _collect_daily_stats(bronze, early=is_backfill)
            backfill = bronze.filter(is_backfill)
            before = update_daily_revenue(
                warehouse, backfill, [row for row in daily_stats if row.early]
            )
        after = update_daily_revenue(warehouse, bronze, daily_stats)

    change_type = (
        F.when(F.isnull("previous_lines"), "new")
        .when(F.col("line_count") > F.col("previous_lines"), "restated")
        .otherwise("unchanged")
    )
    previous = before.toDF("invoice_day", "previous_lines", "previous_amount")
    compared = after.join(previous, "invoice_day", "left")
    return compared.withColumn("change_type", change_type).drop("previous_lines")


def revenue_trend(lines: DataFrame) -> DataFrame:
    """Build a gap-filled daily series per country with rolling, YTD and prior-year amounts."""
    daily_sales = (
        lines.filter(REVENUE_FILTER)
        .filter(F.isnotnull("country"))
        .groupBy("country", F.to_date("invoicedate").alias("traded_on"))
        .agg(F.sum("amount").alias("amount"))
    )
    # With one row per country and day, window size depends on the date range, not the data volume.
    next_sales_date = F.lead("traded_on").over(
        Window.partitionBy("country").orderBy("traded_on")
    )
    date_spine = daily_sales.withColumn(
        "until", F.coalesce(F.date_sub(next_sales_date, 1), "traded_on")
    ).select("*", F.explode(F.sequence("traded_on", "until")).alias("invoice_day"))
    amount = F.when(
        F.col("invoice_day") == F.col("traded_on"), F.col("amount")
    ).otherwise(0)

    daily_window = Window.partitionBy("country").orderBy("invoice_day")
    ytd_window = Window.partitionBy("country", F.year("invoice_day")).orderBy(
        "invoice_day"
    )
    total = F.sum("net_amount")
    return date_spine.select(
        "country", "invoice_day", amount.alias("net_amount")
    ).select(
        "*",
        total.over(daily_window.rowsBetween(-6, 0)).alias("amount_7d"),
        total.over(daily_window.rowsBetween(-27, 0)).alias("amount_28d"),
        total.over(ytd_window).alias("amount_ytd"),
        F.lag("net_amount", 52 * 7).over(daily_window).alias("amount_prior_year"),
    )


def gold_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily net revenue and trend metrics per country, including days without sales."""
    return revenue_trend(read_lines(spark, data_dir))
