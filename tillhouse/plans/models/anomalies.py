"""Invoice anomaly detection."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import sum_or_zero
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.running import (
    row_number_from_count,
    row_count,
    add_running_aggregates,
)
from tillhouse.plans.silver.lines import PURCHASE_FILTER, deduplicate_lines
from tillhouse.sources.tables import read_table
from tillhouse.storage.scratch import materialize

# Lower bound on a signal's log-scale spread. Prices hardly vary, so without this bound any
# discount would count as an outlier.
_MIN_SPREAD = 0.25
# The z-score of the 95th percentile of a normal distribution.
_Z_95 = 1.645


def _compute_invoice_signals(bronze: DataFrame) -> DataFrame:
    """Compute log-scale ``signals`` for each invoice's size and its most extreme lines."""
    log_units = F.log(F.abs(F.col("quantity").cast("double")))
    log_price = F.log(F.abs("unitprice"))
    products = bronze.filter(PURCHASE_FILTER).groupBy("stockcode")
    product_means = products.agg(
        F.round(F.avg(log_units), 6).alias("usual_units"),
        F.round(F.avg(log_price), 6).alias("usual_price"),
    )
    signals = {
        "many_lines": F.log(F.count("*")),
        "large_amount": F.log1p(F.sum(F.abs("amount"))),
        "large_quantity": F.max(log_units - F.col("usual_units")),
        "high_price": F.max(log_price - F.col("usual_price")),
        "low_price": F.max(F.col("usual_price") - log_price),
        "negative_price": F.log1p(
            F.sum(F.when(F.col("unitprice") < 0, F.abs("amount")))
        ),
    }
    signal_structs = [
        F.struct(
            F.lit(name).alias("signal"), F.coalesce(value, F.lit(0.0)).alias("value")
        )
        for name, value in signals.items()
    ]
    lines = deduplicate_lines(bronze).filter(F.isnotnull("invoiceno"))
    return (
        lookup_join(lines, product_means, ["stockcode"], "left", skewed_like=bronze)
        .groupBy("invoiceno")
        .agg(
            F.when(F.max("quantity") > 0, "sale").otherwise("credit").alias("kind"),
            F.min("invoicedate").alias("invoiced_at"),
            F.count("*").alias("line_count"),
            sum_or_zero("amount").alias("net_amount"),
            F.array(*signal_structs).alias("signals"),
        )
    )


def _compute_baselines(invoices: DataFrame) -> DataFrame:
    """Compute each signal's median and 95th percentile per invoice kind, in signal order."""
    values = invoices.select(
        "kind", F.posexplode("signals.value").alias("place", "value")
    )
    # Rounded logarithms have low cardinality, which bounds the state of exact percentiles.
    percentiles = F.percentile(F.round("value", 2), [0.5, 0.95])
    baseline = F.struct(
        "place", percentiles[0].alias("middle"), percentiles[1].alias("high")
    )
    return (
        values.groupBy("kind", "place")
        .agg(baseline.alias("norm"))
        .groupBy("kind")
        .agg(F.sort_array(F.collect_list("norm")).alias("norms"))
    )


def _score_signal(signal: Column, norm: Column) -> Column:
    spread = F.greatest((norm["high"] - norm["middle"]) / _Z_95, F.lit(_MIN_SPREAD))
    score = F.round(
        F.greatest((signal["value"] - norm["middle"]) / spread, F.lit(0.0)), 4
    )
    return F.struct(
        score.alias("score"), F.when(score > 0, signal["signal"]).alias("reason")
    )


def flag_unusual_invoices(
    spark: SparkSession, data_dir: str, threshold: float = 4.0
) -> DataFrame:
    """Rank invoices by anomaly score and flag outliers for review before reports use them.

    Each signal's median and spread are estimated from the invoices, separately for sales and credit
    notes, using percentiles for robustness to outliers. ``score`` is the invoice's highest robust
    z-score (spreads above the median), and ``reason`` names the signal that produced it.
    """
    invoices = materialize(
        _compute_invoice_signals(read_table(spark, data_dir, "bronze_online_retail"))
    )
    # Safe to broadcast: the baselines have one row for each of the two invoice kinds.
    scored = (
        invoices.join(F.broadcast(_compute_baselines(invoices)), "kind")
        .withColumn("worst", F.array_max(F.zip_with("signals", "norms", _score_signal)))
        .select(*invoices.drop("signals").columns, "worst.*")
    )
    ranked = add_running_aggregates(
        scored, [], [F.desc("score"), "invoiceno"], before={"worse": row_count()}
    )
    return ranked.select(
        *scored.columns,
        row_number_from_count("worse").alias("place"),
        (F.col("score") > threshold).alias("flagged"),
    )
