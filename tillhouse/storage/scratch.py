"""Materialize intermediate tables in the cluster's shared directory, ``spark.checkpoint.dir``.

A materialized table truncates lineage and survives executor loss. It also gives Spark accurate size
statistics, so the table is only broadcast when it is actually below the broadcast threshold.
"""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import settings
from tillhouse.storage import files

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, with all tasks in the driver JVM."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_CONF_KEY} to a folder that every executor can reach."
            )
        fs, temp_dir = files.resolve_hadoop_path(
            spark, tempfile.mkdtemp(prefix="tillhouse-")
        )
        fs.deleteOnExit(temp_dir)
        sc.setCheckpointDir(temp_dir.toString())
        shared_dir = sc.getCheckpointDir()
    return f"{shared_dir.rstrip('/')}/tillhouse-{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Compute ``df`` once by writing it to a new scratch directory and reading it back.

    ``compression`` overrides the session's codec. The directory is deleted when the enclosing
    ``temporary_tables`` block exits, or on application exit if there is no such block.
    """
    return _write_scratch_table(df, _cleanup.get(), compression)


def materialize_result(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and delete its intermediate tables and shuffle files."""
    outer_cleanup_stack = _cleanup.get()
    with settings(spark, _SHUFFLE_CLEANUP_CONF), temporary_tables():
        return _write_scratch_table(build(), outer_cleanup_stack)


def _write_scratch_table(
    df: DataFrame, cleanup_stack: ExitStack | None, compression: str | None = None
) -> DataFrame:
    spark = df.sparkSession
    output_dir = new_scratch_path(spark, "table")
    fs, hadoop_path = files.resolve_hadoop_path(spark, output_dir)
    try:
        df.write.parquet(output_dir, compression=compression)
    finally:
        if cleanup_stack:
            cleanup_stack.callback(fs.delete, hadoop_path, True)
        else:
            fs.deleteOnExit(hadoop_path)
    return spark.read.schema(df.schema).parquet(output_dir)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Delete the tables materialized inside the block when it exits."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_cleanup.reset, _cleanup.set(cleanup_stack))
        yield
