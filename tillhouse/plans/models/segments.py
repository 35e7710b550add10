"""RFM (recency, frequency, monetary value) customer segmentation."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.plans.gold.customers import compute_customer_rfm
from tillhouse.plans.models.training import SEED, repartition_deterministically
from tillhouse.plans.silver.lines import read_lines

_RFM_COLUMNS = ["recency_days", "frequency", "spend"]


def segment_customers(
    spark: SparkSession, data_dir: str, segments: int = 5
) -> DataFrame:
    """Cluster all customers with k-means on standardised log recency, frequency and spend.

    Segments are numbered from 0 in ascending order of spend, so labels are comparable across runs.
    """
    lines = read_lines(spark, data_dir).withColumn(
        "amount", F.col("quantity") * F.col("unitprice")
    )
    customers = compute_customer_rfm(lines)
    num_customers = customers.count()
    if not num_customers:
        return customers.withColumn("segment", F.lit(0))

    log_rfm = customers.withColumn(
        "logs", array_to_vector(F.array(*map(F.log1p, _RFM_COLUMNS)))
    )
    stages = [
        StandardScaler(inputCol="logs", outputCol="features", withMean=True),
        KMeans(k=segments, seed=SEED, maxIter=100, tol=0.01),
    ]
    model = Pipeline(stages=stages).fit(
        repartition_deterministically(log_rfm, num_customers, "customerid")
    )
    centroid_spends = [
        centroid[_RFM_COLUMNS.index("spend")]
        for centroid in model.stages[-1].clusterCenters()
    ]
    clusters_by_spend = sorted(
        range(len(centroid_spends)), key=centroid_spends.__getitem__
    )
    segment = F.array_position(F.lit(clusters_by_spend), F.col("prediction")) - 1
    return model.transform(log_rfm).select(
        *customers.columns, segment.cast("int").alias("segment")
    )
