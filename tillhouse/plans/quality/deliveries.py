"""Checks for silent ingestion issues: dropped fields, missing pages and duplicate deliveries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.keyed import union_all
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.running import (
    row_number_from_count,
    row_count,
    add_running_aggregates,
)
from tillhouse.sources.feeds import CARTS, FEEDS
from tillhouse.storage.scratch import materialize

_MAX_LONG = 2**63 - 1


def find_unloaded_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: the keys and columns of valid deliveries that the load drops."""
    unloaded_field_dfs = [
        feed.format.unloaded_fields(
            feed.prepare(feed.read(spark, data_dir)), ["delivery_id", "received_at"]
        ).withColumn("source", F.lit(feed.name))
        for feed in FEEDS
    ]
    return (
        union_all(unloaded_field_dfs)
        .groupBy("source", "path")
        .agg(
            F.count("*").alias("document_count"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )


def _get_pagination_value(key: str) -> Column:
    """Return the document's top-level value for ``key`` if it is an integer, otherwise null."""
    value = CARTS.format.member(key)
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("long")).alias(
        key
    )


def check_cart_paging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the cart count reported by the API with the offsets covered by each run's pages.

    The load does not follow pagination, so it cannot detect a missing page. Pages are treated as
    intervals and never exploded into individual offsets, regardless of the reported count.
    """
    documents = CARTS.format.judged(CARTS.prepare(CARTS.read(spark, data_dir)))
    page_cols = [
        _get_pagination_value("total"),
        _get_pagination_value("skip"),
        F.size("elements").alias("carts"),
    ]
    pages = (
        documents.filter("sound")
        .select("run_id", *page_cols)
        .filter("total >= 0 AND skip >= 0")
    )
    intervals = pages.groupBy("run_id", "skip").agg(
        F.count("*").alias("pages"),
        F.sum("carts").alias("carts"),
        F.max("total").alias("total"),
        F.max(F.coalesce(F.try_add("skip", "carts"), F.lit(_MAX_LONG))).alias("end"),
    )
    running_coverage = add_running_aggregates(
        intervals,
        ["run_id"],
        ["skip"],
        before={"covered": (F.max, F.col("end"))},
        overall={"announced": (F.max, F.col("total"))},
    )
    covered_end = F.coalesce("covered", F.lit(0))
    expected_count = F.col("announced")
    gap_before = F.greatest(F.least("skip", "announced") - covered_end, F.lit(0))
    gap_after_last = F.greatest(expected_count - F.max("end"), F.lit(0))
    first_missing = F.coalesce(
        F.min(F.when(gap_before > 0, covered_end)),
        F.when(gap_after_last > 0, F.max("end")),
    )
    return (
        running_coverage.groupBy("run_id", "announced")
        .agg(
            F.sum("pages").alias("page_count"),
            F.sum("carts").alias("delivered"),
            (F.sum(gap_before) + gap_after_last).alias("missing"),
            first_missing.alias("first_missing"),
        )
        .select(
            "run_id", "page_count", "announced", "delivered", "missing", "first_missing"
        )
    )


def find_repeated_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List deliveries that duplicate an earlier body from their source, with the first occurrence.

    Bodies are compared by length and SHA-256, computed at read time so bodies are never shuffled.
    """
    digest_dfs = [
        feed.read(spark, data_dir, whole=True).select(
            F.lit(feed.name).alias("source"),
            F.unhex(F.sha2("body", 256)).alias("digest"),
            F.octet_length("body").cast("long").alias("body_bytes"),
            F.col(feed.id_column).alias("document_id"),
            "received_at",
            "run_id",
        )
        for feed in FEEDS
    ]
    documents = materialize(union_all(digest_dfs).filter("body_bytes > 0"))
    body_keys = ["source", "digest", "body_bytes"]
    order_cols = ["received_at", "document_id"]
    duplicate_keys = documents.groupBy(*body_keys).count().filter("count > 1")
    duplicates = add_running_aggregates(
        lookup_join(documents, duplicate_keys, body_keys, "left_semi"),
        body_keys,
        order_cols,
        before={
            "earlier": row_count(),
            "first": (F.min, F.struct(*order_cols, "run_id")),
        },
    )
    return duplicates.filter(F.isnotnull("earlier")).select(
        "source",
        "document_id",
        F.col("first.document_id").alias("first_id"),
        row_number_from_count("earlier").alias("copy_no"),
        (F.col("run_id") == F.col("first.run_id")).alias("same_run"),
        "body_bytes",
    )
