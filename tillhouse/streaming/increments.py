"""Read tables as streams and commit each micro-batch exactly once.

A micro-batch's tables and its batch ID are written in a single commit. After a restart, Spark
replays the last micro-batch; it is skipped if its ID is already in the warehouse. Batch IDs are
only meaningful within one checkpoint, so the checkpoint's query ID is committed with them.

None of the jobs may drop late rows, so no watermark could ever evict their state. State that grows
with the row count is therefore kept in warehouse tables instead of the state store, and each
micro-batch reads only the part it affects.
"""

from collections.abc import Callable, Sequence
from concurrent.futures import Future
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tillhouse.operators.lookup import lookup_join
from tillhouse.schemas import TABLES
from tillhouse.sources import folders
from tillhouse.sources.feeds import Feed
from tillhouse.sources.tables import get_plain_table_path, get_table_locations
from tillhouse.storage import files
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import Commit, Snapshot, Warehouse, read_parquet

# By default Spark ignores a file that is a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Pace:
    """Micro-batch size and trigger settings for a streaming query.

    Each micro-batch reads up to ``max_bytes`` of files, and always at least one file. With an
    ``interval`` such as ``"5 minutes"`` the query keeps running; without one, it stops after
    processing all available data.
    """

    max_bytes: int = 256 << 30
    interval: str | None = None


AVAILABLE_NOW = Pace()


def _build_stream_reader(spark: SparkSession, trigger_config: Pace) -> DataStreamReader:
    return spark.readStream.options(
        maxBytesPerTrigger=trigger_config.max_bytes,
        maxFileAge=_MAX_FILE_AGE,
        recursiveFileLookup=True,
    )


def stream_table(
    spark: SparkSession, data_dir: str, table: str, trigger_config: Pace
) -> DataFrame:
    """Read a table as a stream of the files appended to it.

    For a warehouse table, only files committed before the stream starts are read; later files are
    picked up by the next run.
    """
    locations = get_table_locations(spark, data_dir, table, as_appended=True)
    if trigger_config.interval and locations != [get_plain_table_path(data_dir, table)]:
        raise ValueError(
            f"A stream can only catch up with the warehouse table {table}."
        )
    # Collapse each load's monthly partitions into one path. An empty table has no partitions.
    load_dirs = dict.fromkeys(path.partition("/_partition=")[0] for path in locations)
    paths = [
        files.qualify_path(spark, path)
        for path in load_dirs or [f"{data_dir}/{table}/none"]
    ]
    pattern = files.build_glob_pattern(paths)
    return (
        _build_stream_reader(spark, trigger_config)
        .schema(TABLES[table])
        .parquet(pattern)
    )


def run_delivery_stream(
    data_dir: str,
    feed: Feed,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[Commit, DataFrame], None],
    trigger_config: Pace,
) -> Snapshot:
    """Call ``run_micro_batches`` on a feed's directory, falling back to its landing table."""
    spark = warehouse.spark
    feed_dir = f"{data_dir}/{feed.name}"
    if not files.exists(spark, feed_dir):
        stream_df = stream_table(spark, data_dir, feed.landing_table, trigger_config)
        return run_micro_batches(
            stream_df, warehouse, name, process_batch, trigger_config
        )

    reader = _build_stream_reader(spark, trigger_config).options(
        **folders.file_options(feed.file_pattern)
    )
    incoming_df = reader.schema(folders.FILE_SCHEMA).load(feed_dir, "binaryFile")
    large_files_df = incoming_df.filter(feed.is_large()).drop("content")
    stream_df = incoming_df.filter(~feed.is_large()).unionByName(
        large_files_df, allowMissingColumns=True
    )

    def process_file_batch(commit: Commit, batch_df: DataFrame) -> None:
        listing_df = folders.list_files(spark, feed_dir, feed.file_pattern)
        if not listing_df.filter(feed.is_large()).isEmpty():
            batch_df = _split_large_files(materialize(batch_df), feed, feed_dir)
        empty_files_df = _track_new_empty_files(
            commit, f"{name}_empty_files", listing_df
        )
        files_df = batch_df.unionByName(empty_files_df, allowMissingColumns=True)
        process_batch(
            commit, folders.files_to_deliveries(files_df, feed.landing_schema)
        )

    return run_micro_batches(
        stream_df, warehouse, name, process_file_batch, trigger_config
    )


def _split_large_files(batch_df: DataFrame, feed: Feed, feed_dir: str) -> DataFrame:
    # Safe to collect: the micro-batch size bounds the number of large files.
    large_paths = [
        row.path for row in batch_df.filter(feed.is_large()).select("path").collect()
    ]
    if not large_paths:
        return batch_df
    parts_df = feed.read_parts(
        batch_df.sparkSession, feed_dir, F.col("path").isin(large_paths)
    )
    return batch_df.filter(~feed.is_large()).unionByName(
        parts_df, allowMissingColumns=True
    )


def _track_new_empty_files(
    commit: Commit, table: str, listing_df: DataFrame
) -> DataFrame:
    """Record and return new empty files, which trigger a micro-batch but add no rows to it."""
    empty_files_df = folders.list_empty_files(listing_df)
    new_files_df = empty_files_df.join(
        commit.read(table, if_absent=empty_files_df.schema), "path", "left_anti"
    )
    return (
        empty_files_df.limit(0)
        if new_files_df.isEmpty()
        else commit.append(table, new_files_df)
    )


def run_micro_batches(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[Commit, DataFrame], None],
    trigger_config: Pace,
    output_mode: str = "append",
) -> Snapshot:
    """Commit what ``process_batch`` writes for each micro-batch and return the final snapshot."""
    batch_id_key = f"{name}.increment"
    checkpoint_key = f"{name}.checkpoint"
    query_id_future = Future()

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with warehouse.commit() as commit:
            last_batch_id = commit.marks.get(batch_id_key, -1)
            if (
                commit.marks.setdefault(checkpoint_key, query_id_future.result())
                != query_id_future.result()
            ):
                raise RuntimeError(
                    f"The tables of {name} belong to a lost checkpoint; restore it."
                )
            if batch_id > last_batch_id:
                process_batch(commit, batch_df)
                commit.marks[batch_id_key] = batch_id
            elif batch_id == last_batch_id:
                # Upstream stateful operators only save state if the replayed batch is evaluated.
                batch_df.write.format("noop").mode("overwrite").save()
            else:
                raise RuntimeError(
                    f"The checkpoint of {name} is behind its tables; restore it."
                )

    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .trigger(**trigger)
        .foreachBatch(commit_batch)
    )
    query = writer.option(
        "checkpointLocation", f"{warehouse.root}/_streams/{name}"
    ).start()
    try:
        query_id_future.set_result(query.id)
        query.awaitTermination()
    finally:
        query.stop()

    with warehouse.commit() as commit:
        if batch_id_key not in commit.marks:
            # No data has arrived yet; create empty tables so readers can still query them.
            process_batch(commit, read_parquet(warehouse.spark, stream_df.schema, []))
            commit.marks[batch_id_key] = -1
    return warehouse.snapshot()


def collect_partition_values(df: DataFrame, partition_expr: Column) -> set[str]:
    """Collect the distinct partition values in ``df``, bounded by the table's partition count."""
    return {row[0] for row in df.select(partition_expr).distinct().collect()}


def upsert(
    commit: Commit,
    table: str,
    updates_df: DataFrame,
    keys: Sequence[str],
    partition_expr: Column,
) -> None:
    """Insert or replace rows by ``keys``, rewriting only the affected partitions."""
    affected_partitions = collect_partition_values(updates_df, partition_expr)
    existing_df = commit.read(table, affected_partitions, if_absent=updates_df.schema)
    join_condition = [existing_df[key].eqNullSafe(updates_df[key]) for key in keys]
    merged_df = existing_df.join(updates_df, join_condition, "left_anti").unionByName(
        updates_df
    )
    commit.replace_partitions(table, merged_df, partition_expr, affected_partitions)


def replace_rows(
    commit: Commit,
    table: str,
    old_df: DataFrame,
    new_df: DataFrame,
    partition_expr: Column,
) -> None:
    """Replace the stored rows in ``old_df`` with the distinct rows in ``new_df``.

    Only partitions with deleted rows are rewritten. Others are appended to or left unchanged.
    """
    if table not in commit.tables:
        commit.append(table, new_df, partition_expr)
        return
    deleted_df = materialize(old_df.subtract(new_df))
    partitions_to_rewrite = collect_partition_values(deleted_df, partition_expr)
    # Use a struct as the join key so that null fields compare as equal.
    row_struct = F.struct(*new_df.columns).alias("row")
    existing_df = commit.read(table, partitions_to_rewrite).select(row_struct)
    retained_df = lookup_join(
        existing_df, deleted_df.select(row_struct), ["row"], "left_anti", stored=True
    )
    output_df = retained_df.select("row.*").union(new_df.subtract(old_df))
    commit.replace_partitions(table, output_df, partition_expr, partitions_to_rewrite)
