"""A Parquet warehouse with atomic multi-table commits.

Spark cannot commit two Parquet tables atomically, so each write goes to its own directory. A small
versioned manifest, published last, lists the directories that make up each table::

    <root>/<table>/<write id>/[_partition=<label>/]part-*.parquet
    <root>/_commits/<version>.json

An interrupted job leaves orphaned directories that no manifest references and readers never see.
Published files are immutable. A writer deletes only its own files, and only once no retained
version references them. A warehouse supports one writer at a time.
"""

import hashlib
import json
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, field
from typing import Any, NotRequired, TypedDict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.session import settings
from tillhouse.storage import files
from tillhouse.storage.scratch import new_scratch_path, temporary_tables

_COMMITS_DIR = "_commits"
_PARTITION_COLUMN = "_partition"
# Let each task keep this many partition files open. By default it would sort all its rows first.
_UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


class ConcurrentCommitError(RuntimeError):
    """Another writer committed first, so none of this commit's changes are visible."""


class PublishCheckError(RuntimeError):
    """The written rows failed validation and were not published."""


class _Part(TypedDict):
    """A table's data directory. The path is relative to the warehouse root unless ``external``."""

    path: str
    partition: NotRequired[str]
    external: NotRequired[bool]


class _Table(TypedDict):
    """A table's manifest entry, with ``parts`` in append order.

    ``compacted`` holds a compacted copy of the first ``compacted_count`` parts.
    """

    schema: dict[str, Any]
    parts: list[_Part]
    compacted: NotRequired[list[_Part]]
    compacted_count: NotRequired[int]


def unsorted_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which tasks that write few partitions skip the pre-write sort."""
    return settings(spark, _UNSORTED_WRITE_CONF)


def read_parquet(
    spark: SparkSession, schema: StructType, locations: Sequence[str]
) -> DataFrame:
    """Read the given Parquet files or directories. Return an empty DataFrame if none are given."""
    if not locations:
        null_cols = [
            F.lit(None).cast(column.dataType).alias(column.name) for column in schema
        ]
        return spark.range(0).select(*null_cols).limit(0)
    return (
        spark.read.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(*locations)
    )


@dataclass
class Snapshot:
    """The tables as of one version, with the ``marks`` that jobs use to track their progress."""

    spark: SparkSession
    root: str
    version: int
    tables: dict[str, _Table]
    marks: dict[str, Any]

    def locations(
        self, table: str, partitions: Collection[str] | None = None
    ) -> list[str]:
        """Return a table's data paths, optionally pruning partitions not in ``partitions``."""
        entry = self.tables[table]
        parts = [
            *entry.get("compacted", []),
            *entry["parts"][entry.get("compacted_count", 0) :],
        ]
        if partitions is not None:
            parts = [
                part for part in parts if part.get("partition") in {None, *partitions}
            ]
        return list(map(self._location, parts))

    def appended(self, table: str) -> list[str]:
        """Return a table's data paths in append order. Compaction does not change this list."""
        return list(map(self._location, self.tables[table]["parts"]))

    def is_current(self, target: str, source: str) -> bool:
        """Return whether ``target`` is up to date with ``source``; see ``Commit.follow``."""
        checkpoint = self.marks.get(f"{target}.follows")
        return checkpoint is not None and checkpoint == _fingerprint_parts(
            self.tables[source]["parts"]
        )

    def _location(self, part: _Part) -> str:
        return part["path"] if part.get("external") else f"{self.root}/{part['path']}"

    def read(
        self,
        table: str,
        partitions: Collection[str] | None = None,
        if_absent: StructType | None = None,
    ) -> DataFrame:
        """Read a table. A missing table reads as empty if an ``if_absent`` schema is given."""
        if table in self.tables:
            schema = StructType.fromJson(self.tables[table]["schema"])
            return read_parquet(self.spark, schema, self.locations(table, partitions))
        if if_absent is None:
            raise LookupError(f"{self.root} has no table {table}")
        return read_parquet(self.spark, if_absent, [])


@dataclass
class Commit(Snapshot):
    """An open transaction on a snapshot. Reads include its own uncommitted writes."""

    written: list[str] = field(default_factory=list)

    def append(
        self,
        table: str,
        df: DataFrame,
        partition: Column | None = None,
        arranged: bool = False,
    ) -> DataFrame:
        """Append ``df`` to a table and return the written rows.

        ``partition`` gives each row a partition label made of letters, digits and dashes, with one
        directory per label. Set ``arranged`` if the rows are already clustered by label. Otherwise
        they are rebalanced, so a small partition produces one file and a large one is split across
        many tasks.
        """
        schema = df.schema.toNullable()
        parts = self._parts(table, schema)
        path = f"{table}/{uuid.uuid4().hex}"
        output_dir = f"{self.root}/{path}"
        self.written.append(path)
        if partition is None:
            df.write.parquet(output_dir)
            parts.append({"path": path})
        else:
            output_df = df.withColumn(_PARTITION_COLUMN, partition)
            if not arranged:
                output_df = output_df.hint("rebalance", _PARTITION_COLUMN)
            output_df.write.partitionBy(_PARTITION_COLUMN).parquet(output_dir)
            for name in files.list_names(self.spark, output_dir):
                if name.startswith(_PARTITION_COLUMN):
                    parts.append(
                        {"path": f"{path}/{name}", "partition": name.partition("=")[2]}
                    )
                    self.written.append(f"{path}/{name}")
        return read_parquet(self.spark, schema, [output_dir])

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition: Column | None = None,
        arranged: bool = False,
    ) -> DataFrame:
        """Overwrite a table with ``df`` and return the written rows."""
        self.tables.pop(table, None)
        return self.append(table, df, partition, arranged)

    def replace_partitions(
        self, table: str, df: DataFrame, partition: Column, labels: Collection[str]
    ) -> DataFrame:
        """Overwrite the partitions in ``labels`` with ``df``, keeping all other partitions."""
        parts = self._parts(table, df.schema.toNullable())
        parts[:] = [part for part in parts if part["partition"] not in labels]
        return self.append(table, df, partition)

    def adopt(self, table: str, schema: StructType, locations: Sequence[str]) -> None:
        """Register existing Parquet files with a table in place. Missing columns read as null."""
        self._parts(table, schema).extend(
            {"path": files.qualify_path(self.spark, path), "external": True}
            for path in locations
        )

    def follow(self, source: str, target: str) -> DataFrame:
        """Return the rows appended to ``source`` since ``target``'s checkpoint, and advance it.

        If ``source`` has been rewritten since the checkpoint, drop ``target`` and return all source
        rows for a full refresh.
        """
        parts = self.tables[source]["parts"]
        mark_key = f"{target}.follows"
        processed_count, _ = checkpoint = self.marks.get(
            mark_key, _fingerprint_parts([])
        )
        if not processed_count or checkpoint != _fingerprint_parts(
            parts[:processed_count]
        ):
            processed_count = 0
            self.tables.pop(target, None)
        self.marks[mark_key] = _fingerprint_parts(parts)
        schema = StructType.fromJson(self.tables[source]["schema"])
        return read_parquet(self.spark, schema, self.appended(source)[processed_count:])

    def serve_from(self, table: str, compacted_table: str) -> None:
        """Redirect reads of an append-only table's current rows to a compacted copy."""
        entry = self.tables[table]
        entry["compacted"] = list(self.tables[compacted_table]["parts"])
        entry["compacted_count"] = len(entry["parts"])

    def _parts(self, table: str, schema: StructType) -> list[_Part]:
        """Create a table or evolve its schema, and return its parts. Columns can only be added."""
        entry = self.tables.setdefault(
            table, {"schema": schema.jsonValue(), "parts": []}
        )
        existing_cols = {
            column.simpleString() for column in StructType.fromJson(entry["schema"])
        }
        if missing_cols := existing_cols - {column.simpleString() for column in schema}:
            raise ValueError(
                f"{table} cannot take rows without {', '.join(sorted(missing_cols))}"
            )
        entry["schema"] = schema.jsonValue()
        return entry["parts"]


class Warehouse:
    """Versioned tables under ``root``, which defaults to a new shared scratch directory.

    Files from this writer stay readable while any of the last ``retained_versions`` reference them.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, retained_versions: int = 50
    ):
        self.spark = spark
        self.root = root.rstrip("/") if root else new_scratch_path(spark, "warehouse")
        self.retained_versions = retained_versions
        # Maps each relative path this writer created to the version where it became unreferenced.
        self._own: dict[str, int | None] = {}

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot, which gives a consistent view across tables."""
        return Snapshot(self.spark, self.root, **self._latest_manifest())

    def read(self, table: str) -> DataFrame:
        """Read a table from the latest snapshot. Later commits do not affect the result."""
        return self.snapshot().read(table)

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` in a single commit and return the written rows."""
        with self.commit() as commit:
            return commit.replace(table, df)

    @contextmanager
    def commit(self) -> Iterator[Commit]:
        """Atomically commit the block's writes on exit. Nothing is committed if it raises.

        Scratch tables materialized inside the block are deleted when it exits.
        """
        manifest = self._latest_manifest()
        original_json = json.dumps(manifest)
        commit = Commit(self.spark, self.root, **manifest)
        try:
            with temporary_tables():
                yield commit
        finally:
            self._own.update(dict.fromkeys(commit.written))
        if json.dumps(manifest) != original_json:
            self._publish(manifest)
            self._remove_expired(manifest)

    def unlisted(self, tables: Collection[str] = ("[!_]*",)) -> list[str]:
        """List the directories not referenced by the latest version, for manual cleanup."""
        root = files.qualify_path(self.spark, self.root)
        referenced = _get_referenced_paths(self._latest_manifest())
        patterns = [
            f"{table}/*{suffix}"
            for table in tables
            for suffix in ("", f"/{_PARTITION_COLUMN}=*")
        ]
        existing = {
            path
            for pattern in patterns
            for path in files.matches(self.spark, f"{root}/{pattern}")
        }
        unreferenced = {
            path for path in existing if path.removeprefix(f"{root}/") not in referenced
        }
        return sorted(
            path for path in unreferenced if path.rpartition("/")[0] not in unreferenced
        )

    def _publish(self, manifest: dict[str, Any]) -> None:
        conflict_error = ConcurrentCommitError(
            f"{self.root} changed during this commit"
        )
        if self._latest_manifest()["version"] != manifest["version"]:
            raise conflict_error
        manifest["version"] += 1
        path = _manifest_path(manifest)
        try:
            files.publish_text(self.spark, f"{self.root}/{path}", json.dumps(manifest))
        except FileExistsError as error:
            raise conflict_error from error
        self._own[path] = None

    def _remove_expired(self, manifest: dict[str, Any]) -> None:
        version = manifest["version"]
        for path in self._own.keys() - _get_referenced_paths(manifest):
            unreferenced_since = self._own[path] = self._own[path] or version
            if version - unreferenced_since + 1 >= self.retained_versions:
                fs, hadoop_path = files.resolve_hadoop_path(
                    self.spark, f"{self.root}/{path}"
                )
                fs.delete(hadoop_path, True)
                del self._own[path]

    def _latest_manifest(self) -> dict[str, Any]:
        path = files.find_last_match(self.spark, f"{self.root}/{_COMMITS_DIR}/*.json")
        if path is None:
            return {"version": 0, "tables": {}, "marks": {}}
        return json.loads(files.read_text(self.spark, path))


def _manifest_path(manifest: dict[str, Any]) -> str:
    return f"{_COMMITS_DIR}/{manifest['version']:012d}.json"


def _get_referenced_paths(manifest: dict[str, Any]) -> set[str]:
    """Return the paths a version references: its manifest, parts and their parent directories."""
    tables = manifest["tables"].values()
    part_paths = {
        part["path"]
        for table in tables
        for part in (*table["parts"], *table.get("compacted", []))
    }
    return {
        _manifest_path(manifest),
        *part_paths,
        *(path.rpartition("/")[0] for path in part_paths),
    }


def _fingerprint_parts(parts: Sequence[_Part]) -> list:
    """Return the count and hash of ``parts``, used to check they are a prefix of a later list."""
    return [len(parts), hashlib.sha256(json.dumps(parts).encode()).hexdigest()]
