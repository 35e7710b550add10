"""Dry runs of each load step. Records are validated individually and nothing is published."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import convert
from tillhouse.plans.quality.csv_inspection import split_retail_files
from tillhouse.sources import feeds
from tillhouse.sources.feeds import BronzeTable, Feed
from tillhouse.storage.scratch import materialize


def _preview_records(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    records = feed.records(feed.read(spark, data_dir)).filter("record_no > 0")
    return records.withColumnRenamed("delivery_id", feed.id_column)


def _preview_table(
    spark: SparkSession, data_dir: str, feed: Feed, table: BronzeTable
) -> DataFrame:
    record_key = [feed.id_column, "record_no"]
    valid_records = _preview_records(spark, data_dir, feed).filter("sound")
    return table.as_delivered(table.extract(valid_records, record_key), record_key)


def unnest_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per cart in each response, with its validity flag and product count."""
    return _preview_records(spark, data_dir, feeds.CARTS).select(
        "response_id",
        "record_no",
        "sound",
        "id",
        F.array_size("products").alias("product_count"),
    )


def project_cart_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the header row for each valid cart."""
    return _preview_table(spark, data_dir, feeds.CARTS, feeds.CARTS_TABLE)


def explode_cart_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the line items for each valid cart."""
    return _preview_table(spark, data_dir, feeds.CARTS, feeds.CART_PRODUCTS_TABLE)


def project_user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the profile row for each valid user."""
    return _preview_table(spark, data_dir, feeds.USERS, feeds.USERS_TABLE)


def flatten_user_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the flattened address row for each valid user."""
    return _preview_table(spark, data_dir, feeds.USERS, feeds.USER_ADDRESS_TABLE)


def extract_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the typed line item for each valid invoice record."""
    return _preview_table(spark, data_dir, feeds.RETAIL, feeds.RETAIL_TABLE)


def split_parent_child(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract cart headers and line items from one source scan and count the lines per header."""
    record_key = ["response_id", "record_no"]
    valid_records = _preview_records(spark, data_dir, feeds.CARTS).filter("sound")
    carts = materialize(valid_records.drop("reason", "content"))
    headers, lines = (table.extract(carts, record_key) for table in feeds.CARTS.tables)
    return headers.join(lines.groupBy(*record_key).count(), record_key, "left").select(
        *record_key,
        "id",
        F.col("totalproducts").alias("announced_lines"),
        F.coalesce("count", F.lit(0)).alias("line_count"),
    )


def _preview_conversion(
    spark: SparkSession,
    data_dir: str,
    column: str,
    converter: Callable[[Column], Column],
) -> DataFrame:
    """Return each distinct raw value of an invoice column with its conversion result and count."""
    raw_value = F.col("raw_value")
    missing_outcome = (
        "missing_value" if column in feeds.RETAIL.format.required else "null"
    )
    outcome = (
        F.when(convert.is_missing(raw_value), missing_outcome)
        .when(F.isnull("value"), "unreadable")
        .otherwise("converted")
    )
    return (
        split_retail_files(spark, data_dir)
        .filter("NOT ragged")
        .groupBy(F.col("raw")[column].alias("raw_value"))
        .agg(F.count("*").alias("field_count"))
        .filter(raw_value.isNotNull())
        .withColumn("value", converter(raw_value))
        .select(raw_value, "value", outcome.alias("outcome"), "field_count")
    )


def normalize_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace missing-value markers with null in raw invoice records, skipping ragged rows."""
    normalized_cols = [
        convert.null_if_missing(F.col("raw")[name]).alias(name)
        for name in feeds.RETAIL_TABLE.fields.names
    ]
    records = split_retail_files(spark, data_dir).filter("record_no > 0 AND NOT ragged")
    return records.select("file_id", "record_no", *normalized_cols)


def parse_day_first_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview parsing invoice dates as day-first, timezone-naive, minute-precision timestamps."""
    return _preview_conversion(
        spark, data_dir, "InvoiceDate", convert.to_day_first_time
    )


def cast_nullable_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview parsing descriptions: text is not trimmed and missing-value markers become null."""
    return _preview_conversion(spark, data_dir, "Description", convert.null_if_missing)


def cast_required_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview casting quantities to long, truncating toward zero. Missing values are invalid."""
    return _preview_conversion(spark, data_dir, "Quantity", convert.to_long)


def cast_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview casting unit prices to the nearest double, with no extra rounding or range check."""
    return _preview_conversion(spark, data_dir, "UnitPrice", convert.to_double)


def cast_nullable_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview casting customer IDs to long: ``123.0`` becomes 123, and missing IDs mean guests."""
    return _preview_conversion(spark, data_dir, "CustomerID", convert.to_long)
