"""Load valid input and quarantine invalid input with its content and rejection reason."""

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import sum_or_zero
from tillhouse.plans.bronze.load import append_records, assign_batch_id
from tillhouse.sources import feeds
from tillhouse.sources.feeds import DELIVERY_COLUMNS, Feed, filter_valid_deliveries
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import Commit, Warehouse


def quarantine_table_name(feed: Feed) -> str:
    """Return the name of the feed's record-level quarantine table."""
    return f"quarantine_{feed.name}"


def quarantine_records(commit: Commit, table: str, records: DataFrame) -> DataFrame:
    """Append invalid records to a quarantine table; ``record_no`` 0 denotes a whole delivery.

    An entry stays open until a replay sets the ``correction_id`` that resolved it.
    """
    invalid_records = records.filter("NOT sound").selectExpr(
        *DELIVERY_COLUMNS,
        "record_no",
        "reason",
        "content",
        "bigint(NULL) AS correction_id",
    )
    return commit.append(table, invalid_records.hint("rebalance"))


def validate_deliveries(commit: Commit, feed: Feed, deliveries: DataFrame) -> DataFrame:
    """Quarantine invalid records and return only the records of fully valid deliveries."""
    records = materialize(feed.records(deliveries))
    quarantine_records(commit, f"rejected_{feed.landing_table}", records)
    return filter_valid_deliveries(records)


def load_valid_deliveries(commit: Commit, feed: Feed, deliveries: DataFrame) -> None:
    """Append fully valid deliveries and quarantine the invalid records of rejected deliveries."""
    append_records(
        commit,
        feed,
        assign_batch_id(commit, validate_deliveries(commit, feed, deliveries)),
    )


def load_valid_records(
    warehouse: Warehouse, feed: Feed, deliveries: DataFrame
) -> tuple[DataFrame, ...]:
    """Append valid records and quarantine invalid ones in a single commit.

    Returns the quarantined rows, followed by the rows written to each of the feed's tables.
    """
    with warehouse.commit() as commit:
        records = materialize(feed.records(deliveries))
        quarantined = quarantine_records(commit, quarantine_table_name(feed), records)
        valid_records = assign_batch_id(
            commit, records.filter("sound AND record_no > 0")
        )
        return quarantined, *append_records(commit, feed, valid_records)


def _group_by_delivery(
    feed: Feed, deliveries: DataFrame, *output_dfs: DataFrame
) -> GroupedData:
    """Union the output rows and group them by delivery, including deliveries with no rows."""
    rows = deliveries.select(F.col(feed.id_column).alias("delivery_id"))
    for df in output_dfs:
        rows = rows.unionByName(df, allowMissingColumns=True)
    return rows.groupBy(F.col("delivery_id").alias(feed.id_column))


def load_carts_with_quarantine(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load valid carts, quarantine invalid carts and responses, and return counts per response.

    A cart is validated with its line items: one invalid product quarantines the whole cart.
    """
    responses = feeds.CARTS.read(spark, data_dir)
    quarantined, carts, lines = load_valid_records(
        Warehouse(spark, warehouse_dir), feeds.CARTS, responses
    )
    return _group_by_delivery(
        feeds.CARTS,
        responses,
        quarantined.select("delivery_id", "record_no"),
        carts.select("delivery_id", F.lit(True).alias("cart")),
        lines.select("delivery_id", F.lit(True).alias("line")),
    ).agg(
        (F.count_if(F.col("record_no") == 0) > 0).alias("rejected"),
        F.count("cart").alias("loaded_carts"),
        F.count("line").alias("loaded_lines"),
        F.count_if(F.col("record_no") > 0).alias("quarantined_carts"),
    )


def load_users_with_quarantine(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load valid users and addresses, quarantine the rest, and return each record's destination."""
    quarantined, users, addresses = load_valid_records(
        Warehouse(spark, warehouse_dir), feeds.USERS, feeds.USERS.read(spark, data_dir)
    )
    record_key = ["delivery_id", "record_no"]
    loaded_rows = users.join(addresses, record_key).select(
        *record_key, F.lit("bronze").alias("destination"), "user_id", "email", "city"
    )
    quarantined_rows = quarantined.select(
        *record_key, F.lit("quarantine").alias("destination")
    )
    destinations = loaded_rows.unionByName(quarantined_rows, allowMissingColumns=True)
    return destinations.withColumnRenamed("delivery_id", feeds.USERS.id_column)


def load_retail_with_quarantine(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load valid invoice records, quarantine invalid records and files, and summarize each file."""
    files = feeds.RETAIL.read(spark, data_dir)
    quarantined, lines = load_valid_records(
        Warehouse(spark, warehouse_dir), feeds.RETAIL, files
    )
    return _group_by_delivery(
        feeds.RETAIL,
        files,
        quarantined.select("delivery_id", "record_no"),
        lines.select("delivery_id", "quantity", "invoicedate"),
    ).agg(
        (F.count_if(F.col("record_no") == 0) > 0).alias("rejected"),
        F.count("quantity").alias("loaded_records"),
        F.count_if(F.col("record_no") > 0).alias("quarantined_records"),
        sum_or_zero("quantity").alias("loaded_quantity"),
        F.max("invoicedate").alias("last_invoice_at"),
    )
