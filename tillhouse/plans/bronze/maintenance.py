"""Maintenance jobs for the invoice history: batch deduplication and monthly compaction."""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import truncate_to_month, period_label
from tillhouse.operators.keyed import union_all
from tillhouse.operators.lookup import lookup_join
from tillhouse.schemas import RETAIL_COLUMNS
from tillhouse.session import limit_task_size
from tillhouse.sources.tables import read_table, get_table_locations
from tillhouse.storage import files
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import PublishCheckError, Warehouse, unsorted_writes

DEDUPLICATED_TABLE = "online_retail_without_replays"
MONTHLY_TABLE = "online_retail_by_month"
_BRONZE_TABLE = "bronze_online_retail"


def _fingerprint_aggregates(columns: list[str]) -> list[Column]:
    """Return the row count and hash sum aggregates that form an order-independent fingerprint."""
    # Spark's hash skips nulls, so add null flags to detect a value swapped with an adjacent null.
    row_hash = F.hash(*columns, *map(F.isnull, columns)).cast("long")
    return [F.count("*").alias("row_count"), F.try_sum(row_hash).alias("hash_sum")]


def find_replays(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Return each batch's ``row_count`` and the earliest batch it duplicates (``replay_of``).

    The first pass fingerprints every batch. The second compares each batch row by row with the
    earliest batch that has the same fingerprint. Batches that differ are then compared with each
    other, so hash collisions cannot affect the result.
    """
    fingerprint_cols = ["row_count", "hash_sum"]
    batches = materialize(
        rows.groupBy("batch_id").agg(*_fingerprint_aggregates(columns))
    )
    replays, pending_batches = [], batches
    while True:
        earliest = pending_batches.groupBy(*fingerprint_cols).agg(
            F.min("batch_id").alias("replay_of")
        )
        candidates = lookup_join(pending_batches, earliest, fingerprint_cols).filter(
            "batch_id != replay_of"
        )
        compared = materialize(
            _compare_batches(
                rows, columns, materialize(candidates), _get_batch_sizes(batches)
            )
        )
        replays.append(compared.filter("same").select("batch_id", "replay_of"))
        pending_batches = compared.filter("NOT same").select(*batches.columns)
        if pending_batches.isEmpty():
            return batches.drop("hash_sum").join(union_all(replays), "batch_id", "left")


def _get_batch_sizes(batches: DataFrame) -> DataFrame:
    return batches.selectExpr("batch_id", "row_count AS count")


def _compare_batches(
    rows: DataFrame, columns: list[str], candidates: DataFrame, sizes: DataFrame
) -> DataFrame:
    """Add a ``same`` flag: whether a candidate's rows match its original's, counting duplicates."""
    batch_id_col = F.explode(F.array("batch_id", "replay_of")).alias("batch_id")
    batches_to_compare = candidates.select(batch_id_col, "replay_of").distinct()
    batch_rows = lookup_join(rows, batches_to_compare, ["batch_id"], key_counts=sizes)
    row_counts = materialize(
        batch_rows.groupBy("batch_id", "replay_of", *columns).count()
    )
    # Use a struct as the join key so that null fields compare as equal.
    join_key = F.struct("replay_of", *columns, "count").alias("entry")
    candidate_rows = row_counts.filter("batch_id != replay_of").select(
        "batch_id", join_key
    )
    original_rows = row_counts.filter("batch_id = replay_of").select(join_key)
    matched_rows = lookup_join(
        candidate_rows, original_rows, ["entry"], "left_semi", stored=True
    )
    match_counts = matched_rows.groupBy("batch_id").agg(
        F.sum("entry.count").alias("matched")
    )
    is_duplicate = F.col("matched").eqNullSafe(F.col("row_count"))
    return (
        candidates.join(match_counts, "batch_id", "left")
        .withColumn("same", is_duplicate)
        .drop("matched")
    )


def remove_replayed_batches(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write a copy of the invoice history without batches that exactly duplicate an earlier one.

    Returns one row per batch with the batch it duplicates, if any, and the number of rows kept.
    """
    history = read_table(spark, data_dir, _BRONZE_TABLE)
    batches = find_replays(history, RETAIL_COLUMNS)
    replays = batches.filter(F.isnotnull("replay_of")).select("batch_id")
    retained_rows = lookup_join(
        history,
        replays,
        ["batch_id"],
        "left_anti",
        key_counts=_get_batch_sizes(batches),
    )
    deduplicated = retained_rows.select(*history.columns)
    stored = Warehouse(spark, warehouse_dir).replace(DEDUPLICATED_TABLE, deduplicated)
    retained_counts = stored.groupBy("batch_id").agg(F.count("*").alias("rows_kept"))
    return batches.join(retained_counts, "batch_id", "left").fillna({"rows_kept": 0})


def _collect_monthly_fingerprints(rows: DataFrame) -> dict[str, tuple[int, int]]:
    """Collect each month's row count and hash sum. Only one row per month reaches the driver."""
    monthly = rows.groupBy(truncate_to_month("invoicedate").alias("month")).agg(
        *_fingerprint_aggregates(rows.columns)
    )
    fingerprints = monthly.withColumn("month", period_label("month")).collect()
    return {row.month: (row.row_count, row.hash_sum) for row in fingerprints}


def _one_task_per_file(rows: DataFrame, file_counts: dict[str, int]) -> DataFrame:
    """Repartition each month's rows round-robin into one partition per output file."""
    if not file_counts:
        return rows
    counts = list(file_counts.values())
    month_index = F.array_position(
        F.lit(list(file_counts)), period_label("invoicedate")
    ).cast("int")
    offset = F.element_at(F.lit([0, *accumulate(counts)]), month_index)
    # Rows are read directly from files, so the generated IDs are stable across task retries.
    partition_id = offset + F.monotonically_increasing_id() % F.element_at(
        F.lit(counts), month_index
    )
    repartitioned = rows.withColumn("task", partition_id.cast("int")).repartitionById(
        sum(counts), "task"
    )
    return repartitioned.drop("task")


def _summarize_months(stored: DataFrame) -> DataFrame:
    file_stats = stored.groupBy(
        F.col("_metadata.file_path").alias("file"), "batch_id"
    ).agg(
        F.count("*").alias("row_count"),
        F.sum("quantity").alias("quantity_sum"),
        F.min("invoicedate").alias("first_at"),
        F.max("invoicedate").alias("last_at"),
    )
    return file_stats.groupBy(period_label("first_at").alias("invoice_month")).agg(
        F.sum("row_count").alias("row_count"),
        F.count_distinct("batch_id").alias("batch_count"),
        F.sum("quantity_sum").alias("quantity_sum"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.count_distinct("file").alias("file_count"),
    )


def compact_online_retail(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    target_file_bytes: int = 128 << 20,
) -> DataFrame:
    """Compact the invoice history into monthly partitions and return per-partition statistics.

    Each month is split into files of about ``target_file_bytes``, with one task per file. The
    compacted table is published only if every month's fingerprint matches the source. If the
    source table is in the same warehouse, subsequent reads are redirected to the compacted table.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    source_is_warehouse = files.qualify_path(spark, data_dir) == files.qualify_path(
        spark, warehouse.root
    )
    with warehouse.commit() as commit:
        history = (
            commit.read(_BRONZE_TABLE)
            if source_is_warehouse
            else read_table(spark, data_dir, _BRONZE_TABLE)
        )
        locations = get_table_locations(spark, data_dir, _BRONZE_TABLE)
        total_bytes = sum(files.size_in_bytes(spark, path) for path in locations)
        source_fingerprints = _collect_monthly_fingerprints(history)
        total_rows = sum(row_count for row_count, _ in source_fingerprints.values())
        file_counts = {
            month: math.ceil(row_count / total_rows * total_bytes / target_file_bytes)
            for month, (row_count, _) in source_fingerprints.items()
        }
        repartitioned = _one_task_per_file(history, file_counts)
        with limit_task_size(spark), unsorted_writes(spark):
            stored = commit.replace(
                MONTHLY_TABLE, repartitioned, period_label("invoicedate"), arranged=True
            )
        if _collect_monthly_fingerprints(stored) != source_fingerprints:
            raise PublishCheckError(
                "the compacted rows differ from the invoice history"
            )
        if source_is_warehouse:
            commit.serve_from(_BRONZE_TABLE, MONTHLY_TABLE)
    return _summarize_months(stored)
