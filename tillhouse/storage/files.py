"""Lightweight metadata operations on any Spark-supported file system (HDFS, object store, disk)."""

import os.path
import uuid
from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, independent of the working directory or cluster."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def build_glob_pattern(paths: Sequence[str]) -> str:
    """Build a glob that matches exactly these absolute paths, which must share a file system."""
    common_prefix = os.path.commonprefix(paths)
    parent_dir = common_prefix[: common_prefix.rindex("/") + 1]
    return (
        parent_dir
        + "{"
        + ",".join(path.removeprefix(parent_dir) for path in paths)
        + "}"
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the recursive size of a directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's entries."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def matches(spark: SparkSession, pattern: str) -> list[str]:
    """Return the absolute paths that match a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def find_last_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last path matching a glob pattern, or None if none match."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path)
    return statuses[-1].getPath().toString() if statuses else None


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new UTF-8 file using ``write_bytes_atomically``."""
    write_bytes_atomically(spark, path, text.encode())


def write_bytes_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a new file at ``path`` atomically, so readers never see a partial write."""
    fs, target_path = resolve_hadoop_path(spark, path)
    _, temp_path = resolve_hadoop_path(spark, f"{path}.{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(path)
