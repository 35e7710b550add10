"""Inspection of raw invoice CSV files, including those that would fail to load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.convert import is_integer, is_missing, is_number
from tillhouse.sources.feeds import RETAIL
from tillhouse.storage.warehouse import Warehouse


def split_retail_files(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> DataFrame:
    """Split each invoice file into untyped records with a ``file_id``; see ``CsvLayout.split``."""
    files = RETAIL.format.files(RETAIL.prepare(RETAIL.read(spark, data_dir)))
    return RETAIL.format.split(files, ["file_id", *extra_cols])


def stage_csv_records(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage all invoice file records as raw text, with their record number and field count.

    A column is null only if it is missing from the header or the record has too few fields.
    """
    records = split_retail_files(spark, data_dir).filter("record_no > 0")
    staged = records.select(
        "file_id", "record_no", F.size("fields").alias("field_count"), "raw.*"
    )
    return Warehouse(spark, warehouse_dir).replace("staged_retail_records", staged)


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer integer, float or text for each column of each file to expose type drift.

    As in a dataframe reader, a single missing value widens an integer column to float. Ragged
    records are excluded.
    """
    records = split_retail_files(spark, data_dir, "header")
    valid_fields = F.coalesce(F.when(~F.col("ragged"), F.col("fields")), F.array())
    named_fields = F.arrays_zip(
        F.col("header").alias("name"), valid_fields.alias("text")
    )
    cells = records.select("file_id", F.posexplode(named_fields).alias("place", "cell"))

    text = F.col("cell.text")
    integer_rank, float_rank, text_rank = 0, 1, 2
    type_rank = (
        F.when(is_integer(text), integer_rank)
        .when(is_missing(text) | is_number(text), float_rank)
        .when(text.isNotNull(), text_rank)
    )
    widest_rank = F.coalesce(F.max(type_rank), F.lit(text_rank))
    return cells.groupBy(
        "file_id",
        (F.col("place") + 1).alias("column_no"),
        F.col("cell.name").alias("column_name"),
    ).agg(
        F.get(F.lit(["integer", "float", "text"]), widest_rank).alias("inferred_type"),
        F.count_if(~is_missing(text)).alias("value_count"),
        F.count_if(is_missing(text)).alias("missing_count"),
    )


def count_csv_missing_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fields and files per invoice column and missing-value marker (loaded as null)."""
    records = (
        split_retail_files(spark, data_dir)
        .filter("NOT ragged")
        .select("file_id", "raw.*")
    )
    return (
        records.unpivot("file_id", None, "column_name", "marker")
        .filter(is_missing(F.col("marker")))
        .groupBy("column_name", "marker")
        .agg(
            F.count("*").alias("field_count"),
            F.count_distinct("file_id").alias("file_count"),
        )
    )
