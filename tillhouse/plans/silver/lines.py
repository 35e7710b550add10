"""Silver invoice lines. Bronze rows that match on all source columns are duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import format_period_label, period_label
from tillhouse.functions.money import line_amount
from tillhouse.operators.keyed import KeyStats, aggregate_by_key, find_new_keys
from tillhouse.operators.pruning import collect_distinct_dates, build_date_filter
from tillhouse.schemas import RETAIL_COLUMNS
from tillhouse.session import limit_task_size
from tillhouse.sources.tables import get_table_state_token, read_table
from tillhouse.storage.warehouse import Commit, Snapshot, Warehouse

SILVER_LINES = "silver_retail_lines"
# Append-only variant. It omits ``copies``, which would need a full rebuild to stay accurate.
DISTINCT_LINES = "silver_distinct_lines"
_SOURCE_STATE_KEY = "silver_retail_lines.built_from"
_BRONZE_TABLE = "bronze_online_retail"

# Filters for invoice lines or bronze rows. Anything not a purchase or return is an adjustment.
PURCHASE_FILTER = "quantity > 0 AND unitprice > 0"
RETURN_FILTER = "quantity < 0 AND unitprice > 0"
REVENUE_FILTER = "invoicedate IS NOT NULL AND unitprice > 0"


def _add_amount_and_type(lines: DataFrame, *extra_cols: str) -> DataFrame:
    line_type = (
        F.when(F.expr(PURCHASE_FILTER), "purchase")
        .when(F.expr(RETURN_FILTER), "return")
        .otherwise("adjustment")
    )
    return lines.select(
        *RETAIL_COLUMNS,
        line_amount().alias("amount"),
        line_type.alias("line_type"),
        *extra_cols
    )


def deduplicate_lines(
    df: DataFrame, ranged_by: str | None = "invoicedate", census: KeyStats | None = None
) -> DataFrame:
    """Deduplicate lines and add ``amount``, ``line_type``, ``copies`` and ``first_batch_id``.

    Filters on source columns are still pushed down to the scan, and unused aggregates are pruned.
    Without ``ranged_by``, the input is scanned once, but task size depends on the session config.
    With key statistics (``census``), the input is scanned once and task size stays bounded.
    """
    aggregates = {"copies": F.count("*"), "first_batch_id": F.min("batch_id")}
    return _add_amount_and_type(
        aggregate_by_key(df, RETAIL_COLUMNS, ranged_by, census, **aggregates),
        *aggregates
    )


def read_matching_days(
    snapshot: Snapshot, table: str, df: DataFrame, period: str = "month"
) -> DataFrame:
    """Read the lines of ``table`` for the invoice dates in ``df``, pruning other partitions."""
    if table not in snapshot.tables:
        return df.limit(0)
    days = collect_distinct_dates(df, "invoicedate")
    existing = snapshot.read(table, {format_period_label(day, period) for day in days})
    return existing.filter(build_date_filter("invoicedate", days))


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated lines of the bronze invoice table.

    Deduplication shuffles the full history, so a silver table is read instead if the warehouse
    has one that is up to date with bronze.
    """
    snapshot = Warehouse(spark, data_dir).snapshot()
    source_state = snapshot.marks.get(_SOURCE_STATE_KEY)
    if source_state and source_state == get_table_state_token(
        spark, data_dir, _BRONZE_TABLE
    ):
        return snapshot.read(SILVER_LINES)
    if snapshot.is_current(DISTINCT_LINES, _BRONZE_TABLE):
        return snapshot.read(DISTINCT_LINES)
    return deduplicate_lines(read_table(spark, data_dir, _BRONZE_TABLE))


def write_lines(commit: Commit, data_dir: str) -> DataFrame:
    """Overwrite the silver line table, record its bronze source state, and return its rows."""
    commit.marks[_SOURCE_STATE_KEY] = get_table_state_token(
        commit.spark, data_dir, _BRONZE_TABLE
    )
    with limit_task_size(commit.spark):
        lines = deduplicate_lines(read_table(commit.spark, data_dir, _BRONZE_TABLE))
        return commit.replace(SILVER_LINES, lines)


def append_new_lines(commit: Commit) -> None:
    """Append the warehouse's new bronze lines to the distinct line table, partitioned by month."""
    incoming = commit.follow(_BRONZE_TABLE, DISTINCT_LINES)
    existing = read_matching_days(commit, DISTINCT_LINES, incoming)
    first_batch = F.min("batch_id")
    with limit_task_size(commit.spark):
        new_lines = find_new_keys(
            incoming,
            existing,
            RETAIL_COLUMNS,
            "invoicedate",
            first_batch_id=first_batch,
        )
        lines = _add_amount_and_type(new_lines, "first_batch_id")
        commit.append(DISTINCT_LINES, lines, period_label("invoicedate"), arranged=True)


def silver_retail_lines(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the silver invoice line table: deduplicate, then add amounts and line types."""
    with Warehouse(spark, warehouse_dir).commit() as commit:
        return write_lines(commit, data_dir)
