"""Read WARC records from ZIP packages (WACZ) without extracting them.

``read_index`` parses the packages' central directories and indexes into a filterable DataFrame of
byte ranges. ``read_records`` distributes those ranges across tasks, so a package of any size is
read in parallel and only the selected records are read.
"""

import json
import re
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm import warc_records
from tillhouse.llm.tasks import Batches, resolve_filesystem, map_batches
from tillhouse.llm.warc_writer import MANIFEST_SCHEMA
from tillhouse.llm.zip_directory import (
    STORED,
    ArchiveError,
    ZipEntry,
    inflate,
    read_directory,
)
from tillhouse.operators.lookup import lookup_join
from tillhouse.session import get_shuffle_partitions
from tillhouse.storage import files
from tillhouse.storage.scratch import materialize

_INDEX_SCHEMA = pa.schema(
    {"package": "string", "url": "string", "offset": "int64", "length": "int64"}
)
_RECORDS_SCHEMA = pa.schema(
    {
        "page_id": "int64",
        "url": "string",
        "date": "string",
        "record_type": "string",
        "record_id": "string",
        "refers_to_record": "string",
        "payload": "binary",
    }
)
_ENTRIES_PER_BATCH = 10_000
# Nearby byte ranges are coalesced into a single read request.
_REQUEST_BYTES, _GAP_BYTES = 1 << 20, 1 << 16


def list_packages(spark: SparkSession, folder: str) -> DataFrame:
    """List ``package`` paths from the manifest, falling back to a recursive ``.wacz`` search."""
    if files.exists(spark, f"{folder}/manifest"):
        package_path = F.concat(F.lit(f"{files.qualify_path(spark, folder)}/"), "name")
        manifest_df = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
        return manifest_df.select(package_path.alias("package"))
    files_df = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.wacz", recursiveFileLookup=True
    )
    return files_df.select(F.col("path").alias("package"))


def read_index(packages: DataFrame) -> DataFrame:
    """Return each indexed record's ``package``, ``url``, ``offset`` in the package and ``length``.

    Packages may be ZIP or ZIP64, with any number of archives and CDXJ indexes, plain or gzipped.
    An error naming the package is raised if it is corrupt, or if its archives have no index or
    use ZIP-level compression.
    """
    partitioned_df = packages.select("package").repartition(
        get_shuffle_partitions(packages.sparkSession)
    )
    return map_batches(
        partitioned_df, _read_indexes, from_arrow_schema(_INDEX_SCHEMA).toDDL()
    )


def read_records(index: DataFrame, split_bytes: int = 4 << 20) -> DataFrame:
    """Read the records referenced by rows from ``read_index``.

    The columns are ``page_id`` (null unless the record has a numeric one), ``url``, ``date``,
    ``record_type``, ``record_id``, ``refers_to_record`` and ``payload``, which is empty for a
    revisit. Records that start in the same ``split_bytes`` split of a package go to the same task.
    """
    split_id = F.floor(F.col("offset") / split_bytes)
    # Set the partition count explicitly: index rows are far smaller than the data they reference.
    partitioned_df = index.select("package", "offset", "length").repartition(
        get_shuffle_partitions(index.sparkSession), "package", split_id
    )
    sorted_df = partitioned_df.sortWithinPartitions("package", "offset")
    return map_batches(
        sorted_df, _read_records, from_arrow_schema(_RECORDS_SCHEMA).toDDL()
    )


def describe_payloads(records: DataFrame) -> DataFrame:
    """Return each record's ``page_id``, ``payload_bytes``, ``payload_digest`` and ``record_type``.

    Size and SHA-256 are computed from the bytes actually read. A revisit takes them from the
    response it references, whose page id is returned as ``refers_to``. They are null if that
    response is not in ``records``.
    """
    payload_metadata = F.struct(
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        "page_id",
    )
    metadata_df = materialize(
        records.select(payload_metadata.alias("own"), "*").drop(
            "payload", "url", "date"
        )
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    responses = metadata_df.where(~is_revisit).groupBy(
        F.col("record_id").alias("refers_to_record")
    )
    originals_df = responses.agg(F.min("own").alias("full"))
    revisits_df = lookup_join(
        metadata_df.where(is_revisit), originals_df, ["refers_to_record"], "left"
    )
    return revisits_df.unionByName(
        metadata_df.where(~is_revisit).withColumn("full", F.col("own"))
    ).select(
        "page_id",
        "full.payload_bytes",
        "full.payload_digest",
        "record_type",
        F.when(is_revisit, F.col("full.page_id")).alias("refers_to"),
    )


@contextmanager
def _open_package(package: str) -> Iterator[pa.NativeFile]:
    filesystem, path = resolve_filesystem(package)
    with filesystem.open_input_file(path) as source:
        try:
            yield source
        except (ValueError, LookupError, zlib.error) as error:
            raise ArchiveError(f"{package}: {error!r}") from error


def _read_indexes(batches: Batches) -> Batches:
    for package in chain.from_iterable(
        batch["package"].to_pylist() for batch in batches
    ):
        with _open_package(package) as source:
            entries = (
                {"package": package, **entry} for entry in _iter_index_entries(source)
            )
            while rows := list(islice(entries, _ENTRIES_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(rows, _INDEX_SCHEMA)


def _iter_index_entries(source: pa.NativeFile) -> Iterator[dict]:
    """Yield a package's index entries, with offsets relative to the start of the package."""
    members = read_directory(source)
    archives = [
        member
        for member in members
        if re.fullmatch(r"archive/.+\.warc(\.gz)?", member.name)
    ]
    indexes = [
        member
        for member in members
        if re.fullmatch(r"indexes/.+\.cdxj?(\.gz)?", member.name)
    ]
    if archives and not indexes:
        raise ArchiveError("there is no index")
    if any(archive.method != STORED for archive in archives):
        raise ArchiveError(
            "an archive is compressed as a whole, so it cannot be read in ranges"
        )
    archive_ranges = {
        archive.name.removeprefix("archive/"): (archive.start(source), archive.size)
        for archive in archives
    }
    for line in chain.from_iterable(
        _iter_index_lines(index, source) for index in indexes
    ):
        if not line.strip() or line.startswith(b"!"):
            continue
        entry = json.loads(line.split(b" ", 2)[2])
        start, size = archive_ranges[entry["filename"]]
        offset = int(entry["offset"])
        length = int(entry["length"])
        if not 0 <= offset < offset + length <= size:
            raise ArchiveError("an index entry points outside its archive")
        yield {"url": entry.get("url"), "offset": start + offset, "length": length}


def _iter_index_lines(index: ZipEntry, source: pa.NativeFile) -> Iterator[bytes]:
    blocks, partial_line = index.blocks(source), b""
    for block in (
        inflate(blocks, warc_records.GZIP) if index.name.endswith(".gz") else blocks
    ):
        *lines, partial_line = (partial_line + block).split(b"\n")
        yield from lines
    yield partial_line


def _read_records(batches: Batches) -> Batches:
    rows = chain.from_iterable(zip(*batch.to_pydict().values()) for batch in batches)
    for package, entries in groupby(rows, itemgetter(0)):
        with _open_package(package) as source:
            for ranges in _coalesce_byte_ranges(
                (offset, offset + length) for _, offset, length in entries
            ):
                base_offset = ranges[0][0]
                content = source.read_at(
                    max(end for _, end in ranges) - base_offset, base_offset
                )
                records = [
                    _parse_record(content[start - base_offset : end - base_offset])
                    for start, end in ranges
                ]
                yield pa.RecordBatch.from_pylist(records, _RECORDS_SCHEMA)


def _coalesce_byte_ranges(
    ranges: Iterator[tuple[int, int]],
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted byte ranges so that each group can be fetched in one read request."""
    group = []
    for start, end in ranges:
        exceeds_max_gap = group and start - group[-1][1] > _GAP_BYTES
        if exceeds_max_gap or group and end - group[0][0] > _REQUEST_BYTES:
            yield group
            group = []
        group.append((start, end))
    if group:
        yield group


def _parse_record(content: bytes) -> dict:
    headers, payload = warc_records.parse_record(content)
    page_id = headers.get("warc-page-id", "")
    is_int64 = (
        re.fullmatch(r"-?[0-9]{1,19}", page_id) and -(2**63) <= int(page_id) < 2**63
    )
    return {
        "page_id": int(page_id) if is_int64 else None,
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "refers_to_record": headers.get("warc-refers-to"),
        "payload": payload,
    }
