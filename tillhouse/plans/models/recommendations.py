"""Cluster-based product recommendations.

Customers are clustered by purchase history, and each is recommended the most popular products in
their cluster that they have not bought. There is no all-pairs customer-product or product-product
scoring, so the cost scales with the number of purchases.
"""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import timestamp_literal
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.running import (
    row_number_from_count,
    row_count,
    add_running_aggregates,
)
from tillhouse.plans.gold.customers import filter_customer_purchases
from tillhouse.plans.models.training import (
    SEED,
    repartition_deterministically,
    report_metrics,
)
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.tables import read_table
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import Warehouse

RECOMMENDATIONS = "product_recommendations"

# Number of hashed product features, which also bounds the set collected per customer.
_NUM_FEATURES = 1 << 14
# Each customer's candidates are generated in blocks of this size to spread them across tasks.
_BLOCK_SIZE = 1_000
# Smooths cluster popularity toward global popularity, as if adding this many average customers.
_PRIOR_MEMBERS = 10
# Sentinel cluster with no members. It ranks by global popularity and serves as the baseline.
_GLOBAL_GROUP = -1


def _cluster_customers(purchases: DataFrame, groups: int) -> tuple[DataFrame, int]:
    """Return each customer's cluster and purchased product count, and the number of customers."""
    feature = F.pmod(F.xxhash64("stockcode"), F.lit(8 * _NUM_FEATURES))
    purchase_aggs = [F.count("*").alias("owned"), F.collect_set(feature).alias("terms")]
    customers = materialize(purchases.groupBy("customerid").agg(*purchase_aggs))
    count = customers.count()
    if count == 0:
        return customers.select("customerid", "owned", F.lit(0).alias("group")), count
    stages = [
        HashingTF(
            inputCol="terms",
            outputCol="present",
            numFeatures=_NUM_FEATURES,
            binary=True,
        ),
        IDF(inputCol="present", outputCol="weighted"),
        Normalizer(inputCol="weighted", outputCol="features"),
        # Unlike the block solver, the row solver handles fewer than k distinct centroids.
        KMeans(
            k=groups,
            predictionCol="group",
            initMode="random",
            maxIter=10,
            seed=SEED,
            solver="row",
        ),
    ]
    model = Pipeline(stages=stages).fit(
        repartition_deterministically(customers, count, "customerid")
    )
    return (
        materialize(model.transform(customers).select("customerid", "owned", "group")),
        count,
    )


def _rank_products(
    purchases: DataFrame, assignments: DataFrame, customer_count: int, groups: int
) -> DataFrame:
    """Rank products in each cluster by the smoothed share of its customers who bought them."""
    global_popularity = (
        purchases.groupBy("stockcode")
        .agg((F.count("*") / max(customer_count, 1)).alias("share"))
        .withColumn(
            "group", F.explode(F.sequence(F.lit(_GLOBAL_GROUP), F.lit(groups - 1)))
        )
    )
    buyer_counts = (
        lookup_join(purchases, assignments, ["customerid"])
        .groupBy("group", "stockcode")
        .agg(F.count("*").alias("buyers"))
    )
    cluster_sizes = assignments.groupBy("group").agg(F.count("*").alias("members"))
    score = F.expr(
        f"(buyers + {_PRIOR_MEMBERS} * share) / (members + {_PRIOR_MEMBERS})"
    )
    # Safe to broadcast: the sizes have one row per cluster.
    scored = (
        global_popularity.join(buyer_counts, ["group", "stockcode"], "left")
        .join(F.broadcast(cluster_sizes), "group", "left")
        .fillna(0, ["buyers", "members"])
        .select("group", "stockcode", score.alias("score"))
    )
    sort_order = [F.desc("score"), "stockcode"]
    ranked = add_running_aggregates(
        scored, ["group"], sort_order, before={"better": row_count()}
    )
    return ranked.select(*scored.columns, row_number_from_count("better").alias("rank"))


def _recommend_products(
    assignments: DataFrame, rankings: DataFrame, purchases: DataFrame, places: int
) -> DataFrame:
    """Return the top products in each customer's cluster that the customer has not bought."""
    # Among the top owned + places products, at least `places` are new to the customer.
    max_rank = F.col("owned") + places
    block_start = F.col("first")
    blocks = assignments.withColumn(
        "first", F.explode(F.sequence(F.lit(1), max_rank, F.lit(_BLOCK_SIZE)))
    )
    ranks = F.explode(
        F.sequence(block_start, F.least(block_start + _BLOCK_SIZE - 1, max_rank))
    ).alias("rank")
    repartitioned = blocks.repartition(
        get_shuffle_partitions(assignments.sparkSession), "customerid", block_start
    )
    candidates = repartitioned.select("customerid", "group", ranks)
    rank_window = Window.partitionBy("customerid", "group").orderBy("rank")
    return (
        lookup_join(candidates, rankings, ["group", "rank"])
        .join(purchases, ["customerid", "stockcode"], "left_anti")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= places)
        .select("customerid", "place", "stockcode", "score", "group")
    )


def recommend_products(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: str = "2024-10-01",
    places: int = 10,
    groups: int = 32,
) -> DataFrame:
    """Recommend the top products each customer has not bought, training on data before ``cutoff``.

    Later purchases are used only to count hits, which are stored with a popularity baseline's.
    """
    history = read_table(spark, data_dir, "bronze_online_retail")
    lines = filter_customer_purchases(history).filter(F.isnotnull("stockcode"))
    is_training = F.col("invoicedate") < timestamp_literal(cutoff)
    keys = ["customerid", "stockcode"]
    purchases = materialize(lines.filter(is_training).select(*keys).distinct())
    assignments, customer_count = _cluster_customers(purchases, groups)
    rankings = _rank_products(purchases, assignments, customer_count, groups)
    with_baseline = assignments.withColumn(
        "group", F.explode(F.array("group", F.lit(_GLOBAL_GROUP)))
    )
    recommendations = materialize(
        _recommend_products(with_baseline, rankings, purchases, places)
    )

    is_baseline = F.col("group") == _GLOBAL_GROUP
    hits = recommendations.join(
        lines.filter(~is_training).select(*keys).distinct(), keys, "left_semi"
    ).agg(
        F.count_if(~is_baseline).alias("hits"),
        F.count_if(is_baseline).alias("baseline_hits"),
    )
    with Warehouse(spark, warehouse_dir).commit() as commit:
        report_metrics(commit, RECOMMENDATIONS, hits)
        return commit.replace(
            RECOMMENDATIONS, recommendations.filter(~is_baseline).drop("group")
        )
