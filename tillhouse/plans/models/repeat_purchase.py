"""Predict the probability that a customer buys again in the next quarter."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.plans.gold.customers import filter_customer_purchases
from tillhouse.plans.models.training import (
    repartition_deterministically,
    report_metrics,
)
from tillhouse.sources.tables import read_table
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import Warehouse

REPEAT_PURCHASE = "repeat_purchase"
_TRAINING_PERIODS = 2


def _build_customer_snapshots(
    bronze: DataFrame, cutoffs: list[date], horizon_days: int
) -> DataFrame:
    """Build point-in-time features and the ``bought_again`` label per customer and cutoff."""
    days_ago = F.datediff("cutoff", "day")
    past_purchase_age = F.when(days_ago > 0, days_ago)
    return (
        filter_customer_purchases(bronze)
        .select("customerid", F.to_date("invoicedate").alias("day"))
        .distinct()
        .withColumn("cutoff", F.explode(F.lit(cutoffs)))
        .groupBy("customerid", "cutoff")
        .agg(
            F.min(past_purchase_age).alias("recency_days"),
            F.count(past_purchase_age).alias("purchase_days"),
            F.max(past_purchase_age).alias("tenure_days"),
            F.count_if(past_purchase_age <= horizon_days).alias("days_last_period"),
            F.count_if(past_purchase_age <= 365).alias("days_last_year"),
            F.bool_or(days_ago.between(1 - horizon_days, 0)).alias("bought_again"),
        )
        .filter("purchase_days > 0")
    )


def _add_features(snapshots: DataFrame) -> DataFrame:
    feature_cols = [
        "recency_days",
        "purchase_days",
        "tenure_days",
        "days_last_period",
        "days_last_year",
    ]
    # Express recency as a multiple of the customer's typical interval between purchases.
    active_days = F.col("tenure_days") - F.col("recency_days") + 30
    recency_ratio = F.col("recency_days") * F.col("purchase_days") / active_days
    features = array_to_vector(F.array(*map(F.log1p, [*feature_cols, recency_ratio])))
    label = F.col("bought_again").cast("double")
    return snapshots.withColumns({"features": features, "label": label})


def _quality(scored: DataFrame) -> DataFrame:
    """Compute ROC AUC and the Brier scores of the model and the best constant baseline."""
    label = F.col("bought_again").cast("int")
    # Rounding to four decimals limits the unpartitioned window to at most 10,001 rows.
    score_bins = scored.groupBy(F.round("probability", 4).alias("step")).agg(
        F.sum(label).cast("double").alias("yes"),
        F.sum(1 - label).cast("double").alias("no"),
        F.sum((F.col("probability") - label) ** 2).alias("error"),
    )
    cumulative = score_bins.withColumn(
        "beaten", F.sum("no").over(Window.orderBy("step")) - F.col("no") / 2
    )
    positives, negatives = F.sum("yes"), F.sum("no")
    return cumulative.agg(
        F.try_divide(
            F.sum(F.col("yes") * F.col("beaten")), positives * negatives
        ).alias("area_under_roc"),
        (F.sum("error") / (positives + negatives)).alias("squared_error"),
        (positives * negatives / (positives + negatives) ** 2).alias(
            "baseline_squared_error"
        ),
    )


def predict_repeat_purchase(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: str = "2024-10-01",
    horizon_days: int = 92,
) -> DataFrame:
    """Predict whether each customer known at ``cutoff`` buys again within ``horizon_days``.

    A logistic regression is trained on snapshots from one and two periods earlier, whose labels
    all predate the cutoff. The output's ``bought_again`` is the true outcome, for evaluation only.
    """
    cutoff_date = date.fromisoformat(cutoff)
    cutoffs = [
        cutoff_date - timedelta(horizon_days * lag)
        for lag in range(_TRAINING_PERIODS + 1)
    ]
    bronze = read_table(spark, data_dir, "bronze_online_retail")
    snapshots = _add_features(
        materialize(_build_customer_snapshots(bronze, cutoffs, horizon_days))
    )
    historical = snapshots.filter(F.col("cutoff") < cutoff_date)
    current = snapshots.filter(F.col("cutoff") == cutoff_date)

    sample_count, positive_count = historical.agg(
        F.count("*"), F.count_if("bought_again")
    ).first()
    if 0 < positive_count < sample_count:
        training = repartition_deterministically(
            historical, sample_count, "customerid", "cutoff"
        )
        current = (
            LogisticRegression(regParam=0.01, tol=1e-4).fit(training).transform(current)
        )
        probability = vector_to_array(F.col("probability"))[1]
    else:
        # With fewer than two classes to train on, fall back to the Laplace-smoothed base rate.
        probability = F.lit((positive_count + 1) / (sample_count + 2))

    predictions = current.withColumn("probability", probability).select(
        "customerid", "recency_days", "purchase_days", "bought_again", "probability"
    )
    with Warehouse(spark, warehouse_dir).commit() as commit:
        scored = commit.replace(REPEAT_PURCHASE, predictions)
        report_metrics(commit, REPEAT_PURCHASE, _quality(scored))
    return scored
