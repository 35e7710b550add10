"""Reports on validation errors that would abort a load, with their location in the delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.keyed import union_all
from tillhouse.sources.feeds import CARTS, FEEDS, RETAIL, USERS

_MISSING_DATA_FAULTS = ("missing_key", "null_container", "missing_column")


def check_cart_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List cart response validation errors with their paths, e.g. ``carts[2].products[0].price``.

    A response that failed, is not JSON or has no carts array produces one row with the path ``$``.
    """
    return CARTS.faults(CARTS.read(spark, data_dir))


def check_user_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List user document validation errors. Missing keys count; explicit null leaves do not."""
    return USERS.faults(USERS.read(spark, data_dir))


def check_retail_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List missing columns, ragged records and unparseable values in the invoice files."""
    return RETAIL.faults(RETAIL.read(spark, data_dir))


def check_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing required keys and columns per source, with the number of affected runs."""
    missing_field_dfs = []
    for feed in FEEDS:
        faults = feed.faults(feed.read(spark, data_dir)).filter(
            F.col("fault").isin(*_MISSING_DATA_FAULTS)
        )
        path = (
            F.col("column_name")
            if feed is RETAIL
            else F.regexp_replace("path", r"\d+]", "]")
        )
        source = F.lit(feed.name).alias("source")
        missing_field_dfs.append(
            faults.select(source, path.alias("path"), "fault", "run_id")
        )
    return (
        union_all(missing_field_dfs)
        .groupBy("source", "path", "fault")
        .agg(
            F.count("*").alias("fault_count"),
            F.count_distinct("run_id").alias("run_count"),
        )
    )


def explain_failed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the first error and count valid records lost for each run and source that would fail.

    With all-or-nothing loads, a single error can reject many valid records. This shows where an
    upstream fix, or loading with quarantine, would recover the most records.
    """
    record_dfs = [
        feed.records(feed.read(spark, data_dir)).selectExpr(
            "run_id",
            f"'{feed.name}' AS source",
            "if(sound, NULL, struct(delivery_id, record_no, reason)) AS fault",
            "sound AND record_no > 0 AS is_lost",
        )
        for feed in FEEDS
    ]
    return (
        union_all(record_dfs)
        .groupBy("run_id", "source", "fault")
        .agg(F.count_if("is_lost").alias("lost_records"))
        .groupBy("run_id", "source")
        .agg(
            F.count("fault").alias("faulty_records"),
            F.sum("lost_records").alias("lost_records"),
            F.min("fault").alias("first_fault"),
        )
        .filter("faulty_records > 0")
        .select("run_id", "source", "faulty_records", "lost_records", "first_fault.*")
    )
