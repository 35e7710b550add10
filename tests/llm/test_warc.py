"""Pages round-trip through WACZ packages, and the reader supports third-party packages."""

import gzip
import io
import json
import zipfile

import pyarrow as pa
import pytest

from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    generate_prose,
    records,
    with_conflicting_columns,
)
from tests.support.tables import assert_same_rows, create_df, read_rows
from tillhouse.llm import queries, warc_reader
from tillhouse.llm.warc_writer import write_packages
from tillhouse.llm.zip_directory import ArchiveError, read_directory

PAGES_SCHEMA = "page_id long, url string, html string"


def _expected_rows(pages) -> list[tuple]:
    first_id_by_html = {}
    for page_id, _, html in sorted(pages, key=lambda page: (page[0] is None, page[0])):
        first_id_by_html.setdefault(html or "", page_id)
    expected = []
    for page_id, _, html in pages:
        size = len((html or "").encode())
        first_id = first_id_by_html[html or ""]
        type_and_ref = (
            ("revisit", first_id)
            if size >= 100 and first_id != page_id
            else ("response", None)
        )
        expected.append((page_id, size, plain.sha256(html or ""), *type_and_ref))
    return expected


def _read_index(spark, package_dir):
    return warc_reader.read_index(warc_reader.list_packages(spark, str(package_dir)))


def _build_third_party_package(compression: int = zipfile.ZIP_STORED) -> bytes:
    """Build a synthetic WACZ with an uncompressed WARC, a gzipped WARC and a two-member gzip index."""
    chunked = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"
    chunked += b"2\r\nab\r\n1;x\r\nc\r\n0\r\n\r\n"
    blocks = {
        "a.warc": ("application/http", chunked),
        "b.warc.gz": ("text/plain", b"d\r\n\r\ne"),
    }
    buffer, index = io.BytesIO(), b""
    with zipfile.ZipFile(buffer, "w") as package:
        for name, (content_type, block) in blocks.items():
            header = f"WARC/1.0\r\nwarc-target-uri:\r\n {name}\r\nContent-Type: {content_type}\r\n"
            record = (
                f"{header}Content-Length: {len(block)}\r\n\r\n".encode()
                + block
                + b"\r\n\r\n"
            )
            record = gzip.compress(record) if name.endswith(".gz") else record
            package.writestr(f"archive/{name}", b"unindexed" + record, compression)
            entry = {
                "url": name,
                "filename": name,
                "offset": "9",
                "length": str(len(record)),
            }
            index += gzip.compress(f"key 2020 {json.dumps(entry)}\n".encode())
        package.writestr("indexes/index.cdx.gz", index)
    return buffer.getvalue()


def test_sample_pages_round_trip(spark, sample_dir):
    pages = [tuple(row.values()) for row in read_rows(sample_dir, "pages")]
    assert_same_rows(queries.archived_pages(spark, sample_dir), _expected_rows(pages))


def test_edge_case_rows_round_trip_and_support_range_reads(
    spark, tmp_path, large_scale_plans
):
    forged_headers = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 5
    bodies = [*EDGE_CASE_TEXTS, forged_headers, "é" * 50, "e" * 99] * 2 + [
        generate_prose(1, 50)
    ] * 100
    pages = [(n - 5, f"https://a.example/{n}", html) for n, html in enumerate(bodies)]
    pages += [
        pages[9],
        (None, None, forged_headers),
        (500, "http://é.example/a b\r\nWARC-Type: x", "z"),
    ]
    output_dir = tmp_path / "web archives"
    pages_df = with_conflicting_columns(create_df(spark, PAGES_SCHEMA, pages))
    manifest = records(
        write_packages(pages_df, str(output_dir), records_per_package=10)
    )
    # Simulate an orphaned file from a failed task.
    (output_dir / "pages-lost.wacz").write_bytes(b"PK")

    assert sum(package["records"] for package in manifest) == len(pages)
    for package in manifest:
        with zipfile.ZipFile(output_dir / package["name"]) as zip_file:
            assert zip_file.testzip() is None and package["records"] <= 10
            assert gzip.decompress(zip_file.read("archive/data.warc.gz")).startswith(
                b"WARC/1.1\r\n"
            )
    records_df = warc_reader.read_records(
        _read_index(spark, output_dir), split_bytes=1000
    )
    assert_same_rows(warc_reader.describe_payloads(records_df), _expected_rows(pages))

    filtered_index_df = _read_index(spark, output_dir).filter(
        "url LIKE '%/10' OR url LIKE 'http:%'"
    )
    actual = index_by_id(warc_reader.read_records(filtered_index_df), "page_id")
    assert {page_id: row["payload"].decode() for page_id, row in actual.items()} == {
        5: "é" * 50,
        500: "z",
    }
    assert actual[500]["url"] == "http://%C3%A9.example/a%20b%0D%0AWARC-Type:%20x"


def test_reads_third_party_packages(spark, tmp_path):
    (tmp_path / "a crawl.wacz").write_bytes(_build_third_party_package())
    actual_df = warc_reader.read_records(_read_index(spark, tmp_path)).select(
        "url", "page_id", "payload"
    )
    assert_same_rows(
        actual_df, [("a.warc", None, b"abc"), ("b.warc.gz", None, b"d\r\n\r\ne")]
    )


def test_unreadable_package_error_includes_file_name(spark, tmp_path):
    (tmp_path / "deflated.wacz").write_bytes(
        _build_third_party_package(zipfile.ZIP_DEFLATED)
    )
    with pytest.raises(Exception, match=r"deflated\.wacz.*cannot be read in ranges"):
        _read_index(spark, tmp_path).collect()


@pytest.mark.parametrize("limit", [10, 200, zipfile.ZIP64_LIMIT])
def test_read_directory_matches_stdlib_zipfile(monkeypatch, limit):
    # Sizes and offsets above the limit are stored in ZIP64 records.
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
    members = {"a": b"x" * 300, "é/b": b"", "c": b"small", "packed": b"y" * 3_000_000}
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.comment = b"PK\x05\x06" + b"\0" * 30
        for name, data in members.items():
            package.writestr(
                name, data, zipfile.ZIP_DEFLATED if name == "packed" else None
            )
    assert (b"PK\x06\x06" in buffer.getvalue()) == (limit < 1000)
    source = pa.BufferReader(buffer.getvalue())
    assert {
        entry.name: b"".join(entry.blocks(source)) for entry in read_directory(source)
    } == members


@pytest.mark.parametrize("damage", [slice(0, 0), slice(0, -5), slice(40, None)])
def test_corrupted_zip_directory_raises(damage):
    with pytest.raises(ArchiveError):
        read_directory(pa.BufferReader(_build_third_party_package()[damage]))


def test_empty_input(spark, tmp_path):
    assert write_packages(
        create_df(spark, PAGES_SCHEMA, []), str(tmp_path / "none")
    ).isEmpty()
    empty_df = warc_reader.read_records(_read_index(spark, tmp_path / "none"))
    assert warc_reader.describe_payloads(empty_df).isEmpty()
