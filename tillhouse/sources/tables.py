"""Read landing and bronze tables from a data directory using their declared schemas.

A data directory is either a warehouse or a plain directory with one ``<table>.parquet`` per table,
so every job can run on either published ingestion output or an export.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schemas import TABLES
from tillhouse.storage import files
from tillhouse.storage.warehouse import Warehouse, read_parquet


def get_plain_table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in a plain data directory."""
    return f"{data_dir}/{table}.parquet"


def get_table_locations(
    spark: SparkSession, data_dir: str, table: str, as_appended: bool = False
) -> list[str]:
    """Return a table's file or directory paths. ``as_appended`` ignores any compacted copy."""
    plain_path = get_plain_table_path(data_dir, table)
    if files.exists(spark, plain_path):
        return [plain_path]
    snapshot = Warehouse(spark, data_dir).snapshot()
    if table not in snapshot.tables:
        raise FileNotFoundError(f"{data_dir} has no table {table}")
    return snapshot.appended(table) if as_appended else snapshot.locations(table)


def get_table_state_token(spark: SparkSession, data_dir: str, table: str) -> str | None:
    """Return a token that changes whenever a warehouse table does, or None for a plain table."""
    if files.exists(spark, get_plain_table_path(data_dir, table)):
        return None
    locations = get_table_locations(spark, data_dir, table, as_appended=True)
    return hashlib.sha256("\n".join(locations).encode()).hexdigest()


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a landing or bronze table with its declared schema."""
    return read_parquet(
        spark, TABLES[table], get_table_locations(spark, data_dir, table)
    )


def ensure_parallelism(df: DataFrame, *partition_keys: str) -> DataFrame:
    """Repartition so parsing uses every core. Inputs with enough partitions are not shuffled."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism, *partition_keys)
    return df
