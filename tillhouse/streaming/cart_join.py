"""Incrementally join cart lines to their headers, regardless of which side arrives first."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.keyed import find_new_keys
from tillhouse.operators.lookup import lookup_join
from tillhouse.plans.silver.current import CART_BATCH_KEY
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import Commit, Warehouse
from tillhouse.streaming.increments import (
    AVAILABLE_NOW,
    Pace,
    run_micro_batches,
    stream_table,
)

OWNED_LINES = "live_owned_cart_lines"
_SEEN_HEADERS = "live_seen_cart_headers"
_SEEN_LINES = "live_seen_cart_lines"

_HEADER_COLUMNS = [*CART_BATCH_KEY, "userid"]
_LINE_VALUE_COLUMNS = ["product_id", "quantity", "discountedtotal"]
_LINE_COLUMNS = [*CART_BATCH_KEY, *_LINE_VALUE_COLUMNS]


def _join_micro_batch(commit: Commit, increment: DataFrame) -> None:
    """Join new lines to all headers and existing lines to new headers, then append the result."""
    batch_df = materialize(increment)
    headers = batch_df.filter("is_header").select(*_HEADER_COLUMNS)
    lines = batch_df.filter("NOT is_header").select(*_LINE_COLUMNS)
    # The join key includes batch_id, so file statistics let this filter skip most existing data.
    in_batch_range = F.col("batch_id").between(
        *batch_df.agg(F.min("batch_id"), F.max("batch_id")).first()
    )
    existing_headers = commit.read(_SEEN_HEADERS, if_absent=headers.schema).filter(
        in_batch_range
    )
    existing_lines = commit.read(_SEEN_LINES, if_absent=lines.schema).filter(
        in_batch_range
    )
    new_headers = commit.append(
        _SEEN_HEADERS, find_new_keys(headers, existing_headers, _HEADER_COLUMNS)
    )
    new_lines = commit.append(_SEEN_LINES, lines)

    joined_df = lookup_join(
        new_lines, existing_headers.union(new_headers), CART_BATCH_KEY
    ).union(lookup_join(existing_lines, new_headers, CART_BATCH_KEY))
    commit.append(OWNED_LINES, joined_df.select(*_HEADER_COLUMNS, *_LINE_VALUE_COLUMNS))


def stream_cart_line_join(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Enrich each cart line with its header's ``userid``, however late either side arrives.

    Headers are deduplicated to avoid join fan-out. Duplicate lines are preserved.
    """
    headers = stream_table(spark, data_dir, "bronze_carts", pace).withColumnRenamed(
        "id", "cart_id"
    )
    lines = stream_table(spark, data_dir, "bronze_cart_products", pace)
    combined_df = headers.select(
        *_HEADER_COLUMNS, F.lit(True).alias("is_header")
    ).unionByName(
        lines.select(*_LINE_COLUMNS, F.lit(False).alias("is_header")),
        allowMissingColumns=True,
    )
    stream = combined_df.filter(F.isnotnull("cart_id"))
    warehouse = Warehouse(spark, warehouse_dir)
    return run_micro_batches(
        stream, warehouse, OWNED_LINES, _join_micro_batch, pace
    ).read(OWNED_LINES)
