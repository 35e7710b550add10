"""Spark session configuration and concurrent execution of independent jobs."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # One ingestion overflows the default codegen cache, and regenerated classes need JIT warm-up.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile larger methods, so they run several times slower.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Each landing row holds a whole document, so batches are far larger than row counts suggest.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Invoice lines are about 25 times larger in task memory than in Parquet.
_TASK_BYTES = 16 << 20
_TASK_SIZE_CONF_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_STORED_BYTES_PER_PARTITION = 4 << 20


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for this package's jobs. The tuning does not affect results."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_conf = {name: spark.conf.get(name, None) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def limit_task_size(
    spark: SparkSession, stored_bytes: int = 0
) -> AbstractContextManager[None]:
    """Temporarily cap partition sizes so each task's uncompressed rows fit in memory.

    The shuffle partition count scales with ``stored_bytes``, the input's size on disk. Session
    settings that already produce smaller tasks are preserved.
    """
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    overrides = {
        name: min(parse_bytes(spark.conf.get(name)), _TASK_BYTES)
        for name in _TASK_SIZE_CONF_KEYS
    }
    num_partitions = stored_bytes // _STORED_BYTES_PER_PARTITION
    overrides["spark.sql.shuffle.partitions"] = max(
        get_shuffle_partitions(spark), num_partitions
    )
    return settings(spark, {name: str(value) for name, value in overrides.items()})


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``action`` concurrently on a few items, so one job can use cores another leaves idle.

    Waits for all jobs to finish, then returns their results or raises the first error.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
    return [future.result() for future in futures]
