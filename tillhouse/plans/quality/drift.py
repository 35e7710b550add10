"""Volume anomaly and data drift detection for sources whose deliveries still load successfully."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tillhouse.operators.keyed import union_all
from tillhouse.plans.quality.profile import bronze_load_report
from tillhouse.schemas import TIMESTAMP_NTZ, TEXT
from tillhouse.sources.feeds import FEEDS, BronzeTable
from tillhouse.sources.tables import read_table
from tillhouse.storage.scratch import materialize

# Smoothing term added to every share to avoid an infinite log when a bin is empty on one side.
_MIN_SHARE = 1e-4


def check_load_volumes(
    spark: SparkSession, data_dir: str, weeks: int = 8, factor: float = 3.0
) -> DataFrame:
    """List the days on which a bronze table's load volume was missing or unusually low or high.

    Each day's baseline is the same weekday over the preceding ``weeks``. A day is ``missing`` or
    ``low`` if its row count is below the baseline minimum divided by ``factor``, and ``high`` if it
    exceeds ``factor`` times the maximum. The date range ends at the latest load into any table.
    """
    # One row per table and day from here on, so window size is bounded by the date range.
    daily_loads = materialize(bronze_load_report(spark, data_dir))
    next_load_date = F.lead("load_date").over(
        Window.partitionBy("table_name").orderBy("load_date")
    )
    end_date = F.coalesce(
        F.date_sub(next_load_date, 1), daily_loads.agg(F.max("load_date")).scalar()
    )
    daily_counts = (
        daily_loads.withColumn("until", end_date)
        .withColumn("day", F.explode(F.sequence("load_date", "until")))
        .selectExpr(
            "table_name", "day", "if(day = load_date, row_count, 0) AS row_count"
        )
    )

    row_count = F.col("row_count")
    weekday_window = Window.partitionBy("table_name", F.weekday("day"))
    baseline_window = weekday_window.orderBy("day").rowsBetween(-weeks, -1)
    with_baseline = daily_counts.select(
        "*",
        F.min(row_count).over(baseline_window).alias("quietest"),
        F.max(row_count).over(baseline_window).alias("busiest"),
        F.count(row_count).over(baseline_window).alias("known_weeks"),
    )
    finding = (
        F.when((row_count == 0) & (F.col("quietest") > 0), "missing")
        .when(row_count * factor < F.col("quietest"), "low")
        .when(row_count > F.col("busiest") * factor, "high")
    )
    with_full_baseline = with_baseline.filter(F.col("known_weeks") == weeks).drop(
        "known_weeks"
    )
    return with_full_baseline.withColumn("finding", finding).filter(
        F.isnotnull("finding")
    )


def _bin_value(field: StructField) -> Column:
    """Bin timestamps by hour, and numbers and string lengths on a signed log2 scale."""
    value = F.col(field.name)
    if field.dataType == TIMESTAMP_NTZ:
        return F.hour(value)
    numeric_value = (F.length(value) if field.dataType == TEXT else value).cast(
        "double"
    )
    return (F.signum(numeric_value) * F.ceil(F.log2(1 + F.abs(numeric_value)))).cast(
        "int"
    )


def _bin_columns(table: BronzeTable, df: DataFrame, is_waiting: bool) -> DataFrame:
    binned_df = df.select(
        *(_bin_value(field).alias(field.name.lower()) for field in table.fields)
    )
    return binned_df.unpivot([], None, "column_name", "band").withColumns(
        {"table_name": F.lit(table.name), "is_waiting": F.lit(is_waiting)}
    )


def find_column_drift(
    spark: SparkSession, data_dir: str, threshold: float = 0.25
) -> DataFrame:
    """Compare each column's distribution in the valid pending records with its bronze history.

    Values are assigned to bins that double in width, with a separate bin for nulls. ``drift`` is
    the population stability index (PSI) over the bins, or null if either side has no rows. It
    detects changes such as prices switching to cents, a newly empty field, or a new code length.
    """
    binned_dfs = []
    for feed in FEEDS:
        valid_records = feed.records(feed.read(spark, data_dir)).filter(
            "sound AND record_no > 0"
        )
        pending_records = materialize(valid_records.drop("reason", "content"))
        for table in feed.tables:
            history = read_table(spark, data_dir, table.stored_name)
            binned_dfs.append(_bin_columns(table, history, is_waiting=False))
            binned_dfs.append(
                _bin_columns(table, table.extract(pending_records), is_waiting=True)
            )

    column_keys = ["table_name", "column_name"]
    bin_counts = (
        union_all(binned_dfs)
        .groupBy(*column_keys, "band")
        .agg(
            F.count_if("is_waiting").alias("new"),
            F.count_if(~F.col("is_waiting")).alias("old"),
        )
    )

    def smoothed_share(count_col: str) -> Column:
        # The range of a double bounds the number of bins in this window.
        return (
            F.try_divide(
                count_col, F.sum(count_col).over(Window.partitionBy(*column_keys))
            )
            + _MIN_SHARE
        )

    new_share = smoothed_share("new")
    old_share = smoothed_share("old")
    return (
        bin_counts.withColumn(
            "term", (new_share - old_share) * F.log(new_share / old_share)
        )
        .groupBy(*column_keys)
        .agg(
            F.sum("old").alias("stored_rows"),
            F.sum("new").alias("waiting_rows"),
            F.round(F.sum("term"), 6).alias("drift"),
        )
        .withColumn("drifted", F.col("drift") > threshold)
    )
