"""Customer RFM (recency, frequency, monetary) scoring and cohort retention."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import truncate_to_month
from tillhouse.functions.money import AMOUNT_TYPE
from tillhouse.operators.quantiles import exact_quantiles
from tillhouse.plans.silver.lines import PURCHASE_FILTER, read_lines
from tillhouse.sources.tables import read_table
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import Warehouse

_QUINTILES = {f"p{percentile}": percentile for percentile in (20, 40, 60, 80)}


def filter_customer_purchases(rows: DataFrame) -> DataFrame:
    """Return purchases with a non-null customer ID and invoice date."""
    return rows.filter(PURCHASE_FILTER).filter(
        "customerid IS NOT NULL AND invoicedate IS NOT NULL"
    )


def compute_customer_rfm(lines: DataFrame) -> DataFrame:
    """Compute RFM metrics per customer, with recency relative to the dataset's latest purchase."""
    metrics = materialize(
        filter_customer_purchases(lines)
        .groupBy("customerid")
        .agg(
            F.max(F.unix_date(F.to_date("invoicedate"))).alias("last_day"),
            F.count_distinct("invoiceno").alias("frequency"),
            F.sum("amount").alias("spend"),
        )
    )
    recency = F.lit(metrics.agg(F.max("last_day")).first()[0] or 0) - F.col("last_day")
    return metrics.select(
        "customerid", recency.alias("recency_days"), "frequency", "spend"
    )


def customer_scores(lines: DataFrame) -> DataFrame:
    """Assign RFM scores from 1 (worst) to 5 (best) by quintile; ties get the same score.

    Each score is 1 plus the number of quintile thresholds exceeded, which avoids a global ranking.
    """
    metrics = compute_customer_rfm(lines)
    score_inputs = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("spend"),
    }
    histogram = (
        metrics.select(
            *(
                metric.cast(AMOUNT_TYPE).alias(score)
                for score, metric in score_inputs.items()
            )
        )
        .unpivot([], None, "score", "merit")
        .groupBy("score", "merit")
        .count()
    )
    quintiles = exact_quantiles(histogram, ["score"], "merit", _QUINTILES)
    # Safe to collect: there is only one row for each of the three scores.
    thresholds = {score: values for score, *values in quintiles.collect()}
    return metrics.withColumns(
        {
            score: sum(
                (
                    (metric > threshold).cast("int")
                    for threshold in thresholds.get(score, [])
                ),
                F.lit(1),
            )
            for score, metric in score_inputs.items()
        }
    )


def gold_customer_rfm(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the table that scores every customer on recency, frequency and spend."""
    scores = customer_scores(read_lines(spark, data_dir))
    return Warehouse(spark, warehouse_dir).replace("gold_customer_rfm", scores)


def cohort_retention(rows: DataFrame) -> DataFrame:
    """Compute monthly retention by first-purchase cohort, including months with no activity."""
    # The number of calendar months bounds each customer's list and the aggregates that follow.
    customers = (
        filter_customer_purchases(rows)
        .select("customerid", truncate_to_month("invoicedate").alias("month"))
        .distinct()
        .groupBy("customerid")
        .agg(
            F.min("month").alias("cohort_month"),
            F.collect_list("month").alias("months"),
        )
    )
    monthly_activity = materialize(
        customers.select("cohort_month", F.explode("months").alias("month"))
        .groupBy("cohort_month", "month")
        .count()
    )
    last_month = monthly_activity.agg(F.max("month")).scalar()
    cohorts = monthly_activity.filter("month = cohort_month").select(
        "cohort_month",
        F.col("count").alias("cohort_size"),
        F.months_between(last_month, "cohort_month").cast("int").alias("age"),
    )
    active_customers = F.coalesce("count", F.lit(0))
    return (
        cohorts.withColumn("months_after", F.explode(F.sequence(F.lit(0), "age")))
        .withColumn("month", F.add_months("cohort_month", "months_after"))
        .join(monthly_activity, ["cohort_month", "month"], "left")
        .select(
            "cohort_month",
            "months_after",
            "cohort_size",
            active_customers.alias("active_customers"),
            (active_customers / F.col("cohort_size")).alias("retention"),
        )
    )


def gold_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly cohort retention rates from the bronze invoice history."""
    return cohort_retention(read_table(spark, data_dir, "bronze_online_retail"))
