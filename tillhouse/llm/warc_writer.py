"""Write pages as WARC records in ZIP packages that follow the WACZ layout.

A package contains ``archive/data.warc.gz``, stored without ZIP compression so that each record can
be read by byte range, the index ``indexes/index.cdxj`` and ``datapackage.json``. Each task attempt
writes to unique file names, and the Parquet table ``manifest``, written last, lists the committed
packages. A failed or retried task leaves at most orphan files that are never read.
"""

import hashlib
import json
import string
import uuid
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import warc_records
from tillhouse.llm.columns import null_to_empty
from tillhouse.llm.tasks import Batches, split_batches, resolve_filesystem, map_batches
from tillhouse.operators.lookup import lookup_join
from tillhouse.storage import files
from tillhouse.storage.scratch import temporary_tables

MANIFEST_SCHEMA = "name string, records long"

_ARCHIVE = "data.warc.gz"
_INDEX = "indexes/index.cdxj"


def write_packages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    records_per_package: int = 100_000,
) -> DataFrame:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row and return the manifest.

    The payload is the UTF-8 encoded HTML. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the smallest id becomes a response, and the rest become revisits
    that reference it. ``folder`` must not exist and must be accessible to executors through
    ``pyarrow.fs``.

    Null HTML is treated as empty, and HTML is never truncated. A null URL becomes ``about:blank``,
    and characters not allowed in a header are percent-encoded. Null page ids rank last. Pages with
    the same id and payload get the same record type and record id. Other columns are ignored, and
    empty input produces an empty manifest.
    """
    spark = pages.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    payload = null_to_empty("html").cast("binary")
    records_df = pages.select(
        F.col("page_id").cast("long"),
        F.coalesce(F.col("url").cast("string"), F.lit("about:blank"))
        .cast("binary")
        .alias("url"),
        payload.alias("payload"),
        F.length(payload).alias("size"),
        F.sha2(payload, 256).alias("digest"),
    )
    originals_df = (
        records_df.filter(F.col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    is_revisit = F.col("original").isNotNull() & ~F.col("original").eqNullSafe(
        F.col("page_id")
    )
    writer = _PackageWriter(
        files.qualify_path(spark, folder),
        (captured_at or datetime.now(UTC)).astimezone(UTC),
        records_per_package,
    )
    with temporary_tables():
        deduplicated_df = lookup_join(
            records_df, originals_df, ["digest"], "left"
        ).withColumns(
            {
                "original": F.when(is_revisit, F.col("original")),
                "payload": F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")),
            }
        )
        map_batches(deduplicated_df, writer, MANIFEST_SCHEMA).write.parquet(
            f"{folder}/manifest"
        )
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


@dataclass(frozen=True)
class _PackageWriter:
    folder: str
    captured_at: datetime
    records_per_package: int

    def __call__(self, batches: Batches) -> Batches:
        filesystem, folder = resolve_filesystem(self.folder)
        pages = chain.from_iterable(
            chunk.to_pylist() for chunk in split_batches(batches, "payload")
        )
        for first_page in pages:
            name = f"pages-{uuid.uuid4().hex}.wacz"
            filesystem.create_dir(folder)
            with (
                filesystem.open_output_stream(
                    f"{folder}/{name}", buffer_size=1 << 20
                ) as sink,
                zipfile.ZipFile(sink, "w") as package,
            ):
                record_count = self._fill(package, chain([first_page], pages))
            yield pa.record_batch({"name": [name], "records": [record_count]})

    def _fill(self, package: zipfile.ZipFile, pages: Iterator[dict]) -> int:
        """Write up to ``records_per_package`` pages, buffering only their index in memory."""
        date = f"{self.captured_at:%Y-%m-%dT%H:%M:%SZ}"
        timestamp = f"{self.captured_at:%Y%m%d%H%M%S}"
        index_lines = []
        offset = 0
        checksum = hashlib.sha256()
        with package.open(f"archive/{_ARCHIVE}", "w", force_zip64=True) as archive:
            for _, page in zip(range(self.records_per_package), pages):
                url = quote(page["url"], safe=string.punctuation)
                record = _build_record(page, url, date)
                archive.write(record)
                checksum.update(record)
                entry = {
                    "url": url,
                    "filename": _ARCHIVE,
                    "offset": offset,
                    "length": len(record),
                }
                index_lines.append(
                    f"{_to_surt_key(url)} {timestamp} {json.dumps(entry)}\n"
                )
                offset += len(record)
        index = "".join(sorted(index_lines)).encode()
        package.writestr(_INDEX, index, zipfile.ZIP_DEFLATED)
        resources = [
            _build_resource_entry(f"archive/{_ARCHIVE}", offset, checksum.hexdigest()),
            _build_resource_entry(
                _INDEX, len(index), hashlib.sha256(index).hexdigest()
            ),
        ]
        descriptor = {
            "profile": "data-package",
            "created": date,
            "resources": resources,
        }
        package.writestr("datapackage.json", json.dumps(descriptor))
        return len(index_lines)


def _build_record(page: dict, url: str, date: str) -> bytes:
    def build_record_id(page_id: int | None) -> str:
        name = f"{date}/{page_id}/{page['digest']}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    is_revisit = page["original"] is not None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": build_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Refers-To": build_record_id(page["original"]) if is_revisit else None,
        "WARC-Profile": warc_records.IDENTICAL_PAYLOAD_PROFILE if is_revisit else None,
    }
    return warc_records.serialize_record(headers, page["payload"], page["size"])


def _to_surt_key(url: str) -> str:
    """Convert a URL to the SURT key (host reversed) used to sort web archive indexes."""
    host, _, path = url.lower().partition("#")[0].split("://", 1)[-1].partition("/")
    return f"{','.join(reversed(host.split('.')))})/{path}"


def _build_resource_entry(path: str, size: int, digest: str) -> dict:
    name = path.rpartition("/")[2]
    return {"name": name, "path": path, "bytes": size, "hash": f"sha256:{digest}"}
