"""Bronze table profiling: load volumes, column statistics and arrival delays."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tillhouse.functions.dates import truncate_to_month
from tillhouse.functions.money import sum_or_zero
from tillhouse.operators.keyed import union_all
from tillhouse.schemas import TIMESTAMP_NTZ, DOUBLE, LONG, TEXT, bronze_column_names
from tillhouse.sources.feeds import BRONZE_TABLES
from tillhouse.sources.tables import read_table

# One value column per data type, so unpivoted values keep their original type.
_VALUE_COLUMN_TYPES = {
    "text": TEXT,
    "whole": LONG,
    "real": DOUBLE,
    "time": TIMESTAMP_NTZ,
}


def bronze_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report batches, rows, cumulative rows and days since last load per bronze table and date."""
    load_dfs = [
        read_table(spark, data_dir, table.stored_name).select(
            F.lit(table.name).alias("table_name"),
            F.to_date("loaded_at").alias("load_date"),
            "batch_id",
        )
        for table in BRONZE_TABLES
    ]
    daily_loads = (
        union_all(load_dfs)
        .groupBy("table_name", "load_date", "batch_id")
        .count()
        .groupBy("table_name", "load_date")
        .agg(
            F.count("*").alias("batch_count"),
            F.sum("count").alias("row_count"),
            F.max("count").alias("largest_batch"),
        )
    )
    # One row per day, so window size is bounded by the date range, not the data volume.
    date_window = Window.partitionBy("table_name").orderBy("load_date")
    return daily_loads.select(
        "*",
        F.sum("row_count").over(date_window).alias("rows_to_date"),
        F.datediff("load_date", F.lag("load_date").over(date_window)).alias(
            "days_since_previous"
        ),
    )


def _unpivot_values(df: DataFrame, first_column_no: int) -> DataFrame:
    """Unpivot to one row per cell, with ``column_no`` and the value in the column for its type."""

    def build_cell_struct(column_no: int, field: StructField) -> Column:
        value_exprs = (
            f"{field.name if dtype == field.dataType else 'NULL'}::{dtype.simpleString()} AS {name}"
            for name, dtype in _VALUE_COLUMN_TYPES.items()
        )
        return F.expr(f"struct({column_no} AS column_no, {', '.join(value_exprs)})")

    cells = [
        build_cell_struct(*indexed_field)
        for indexed_field in enumerate(df.schema, first_column_no)
    ]
    return df.select(F.inline(F.array(*cells)))


def _compute_column_stats(unpivoted_df: DataFrame) -> DataFrame:
    count = F.col("count")
    numeric_value = F.coalesce(F.col("whole").cast("double"), "real")
    is_null = F.isnull("text") & numeric_value.isNull() & F.isnull("time")
    value_counts = unpivoted_df.groupBy("column_no", *_VALUE_COLUMN_TYPES).count()
    return value_counts.groupBy("column_no").agg(
        F.sum(count).alias("row_count"),
        F.sum(F.when(is_null, count)).alias("null_count"),
        F.count_if(~is_null).alias("distinct_count"),
        F.sum(F.when(F.trim("text") == "", count)).alias("blank_count"),
        F.max(F.length("text")).cast("long").alias("max_length"),
        F.min(numeric_value).alias("min_number"),
        F.max(numeric_value).alias("max_number"),
    )


def profile_bronze_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every loaded column for nulls, blanks, distinct values, length and range.

    Each table is scanned once. Cells are pre-aggregated into value counts before the only large
    shuffle, and all statistics are then computed exactly from those counts.
    """
    column_metadata, unpivoted_dfs = [], []
    for table in BRONZE_TABLES:
        df = read_table(spark, data_dir, table.stored_name).select(
            bronze_column_names(table.fields)
        )
        unpivoted_dfs.append(_unpivot_values(df, first_column_no=len(column_metadata)))
        column_metadata += [
            {
                "column_no": column_no,
                "table_name": table.name,
                "column_name": name,
                "type": dtype,
            }
            for column_no, (name, dtype) in enumerate(df.dtypes, len(column_metadata))
        ]
    # Left join from the column metadata so that columns of empty tables are still reported.
    return (
        spark.createDataFrame(pa.Table.from_pylist(column_metadata))
        .join(_compute_column_stats(union_all(unpivoted_dfs)), "column_no", "left")
        .fillna(0, ["row_count", "null_count", "distinct_count", "blank_count"])
        .withColumn(
            "blank_count", F.when(F.col("type") == "string", F.col("blank_count"))
        )
        .drop("column_no", "type")
    )


def retail_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise invoice line arrival delay in days per load month, to size report lookbacks."""
    delay, count = F.col("delay"), F.col("count")
    histogram = (
        read_table(spark, data_dir, "bronze_online_retail")
        .groupBy(
            truncate_to_month("loaded_at").alias("load_month"),
            F.datediff("loaded_at", "invoicedate").alias("delay"),
        )
        .count()
    )
    # One row per delay in days, so window size is bounded by the date range, not the data volume.
    month_window = Window.partitionBy("load_month")
    dated_count = F.when(delay.isNotNull(), count)
    cumulative_counts = histogram.withColumns(
        {
            "reached": F.sum(dated_count).over(month_window.orderBy(delay)),
            "dated": F.sum(dated_count).over(month_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(F.when(F.col("reached") * 100 >= F.col("dated") * percent, delay))

    return cumulative_counts.groupBy("load_month").agg(
        F.sum(count).alias("row_count"),
        sum_or_zero(F.when(delay.isNull(), count)).alias("undated_rows"),
        sum_or_zero(F.when(delay > 1, count)).alias("late_rows"),
        percentile(50).alias("median_delay"),
        percentile(99).alias("p99_delay"),
        F.max(delay).alias("max_delay"),
    )
