"""Tests for file, split CSV and HTTP sources. No test opens a network connection."""

import io
import random
import urllib.error
import urllib.request
from collections import Counter, defaultdict
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import plain
from tests.support.awkward import (
    VALID_CSV_LINE,
    make_cart,
    make_carts_body,
    make_csv_body,
    make_user,
    make_users_body,
)
from tests.support.tables import assert_same_rows, to_tuples, write_files
from tillhouse.plans.bronze import load
from tillhouse.plans.bronze.fetch import build_cart_requests, land_cart_pages
from tillhouse.session import settings
from tillhouse.sources.feeds import RETAIL
from tillhouse.sources.http import http_get
from tillhouse.sources.large_csv import read_in_parts


def test_non_utf8_user_file_fails_its_run(spark, tmp_path):
    body = make_users_body(make_user(firstName="Zoé"))
    files = {
        "users/run_id=1/a.json": body,
        "users/run_id=2/a.json": body.encode("latin-1"),
    }
    loaded_df = load.load_users(spark, write_files(tmp_path, files))
    assert to_tuples(loaded_df.select("run_id", "firstName")) == [(1, "Zoé")]


@pytest.mark.parametrize("lines_per_part", [1, 3])
def test_read_in_parts_preserves_all_records_in_order(spark, tmp_path, lines_per_part):
    rng = random.Random(2)
    tokens = ['"', '""', ",", ',"', "\n", "\n", "\r\n", "a", "é"]
    texts = {f"{n}.csv": "".join(rng.choices(tokens, k=90)) for n in range(30)}
    texts |= {"header.csv": "h\n", "tiny.csv": "h\n1", "blank.csv": "\n\r\n\n"}
    texts |= {
        f"marked {name}": f"ï»¿{texts[name]}"
        for name in ("0.csv", "1.csv", "blank.csv")
    }
    texts["late.csv"] = "\n\n\n\nh\n1\n2\n3\n4"
    folder = write_files(
        tmp_path, {name: text.encode("latin-1") for name, text in texts.items()}
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "64"}):
        parts_df = read_in_parts(spark, folder, "*.csv", F.lit(True), lines_per_part)
        parts = to_tuples(parts_df.select("path", "records_before", "content"))

    records_by_file = defaultdict(list)
    assert len(parts) > 3 * len(texts)
    for path, records_before, content in sorted(parts):
        records, collected = (
            plain.split_csv(content.decode("latin-1")),
            records_by_file[Path(path).name],
        )
        assert records_before == len(collected[1:]) and collected[:1] in (
            [],
            records[:1],
        )
        collected += records[1:] if collected else records
    assert records_by_file.keys() == texts.keys()
    for name, text in texts.items():
        # A record with an unclosed quote is only partly read, so don't compare its fields.
        actual, expected = (
            [unclosed or fields for fields, unclosed in records]
            for records in (records_by_file[name], plain.split_csv(text))
        )
        assert actual == expected


def test_whole_and_split_reads_load_the_same_records(spark, tmp_path, warehouse):
    lines = [
        VALID_CSV_LINE.replace("TRAY", f'"TRAY\n{number}"') for number in range(200)
    ]
    lines_with_errors = [*lines[:29], "1,2", *lines[30:184], "3", *lines[185:]]
    files = {
        "run_id=1/a sound+one.csv": make_csv_body(*lines),
        "run_id=2/faults.csv": make_csv_body(*lines_with_errors),
        "run_id=3/marked.csv": "\ufeff".encode() + make_csv_body(*lines),
        "run_id=4/unclosed.csv": make_csv_body(
            *[VALID_CSV_LINE] * 20, '"stray', *[VALID_CSV_LINE] * 500
        ),
        "run_id=5/empty.csv": b"",
    }
    folder = write_files(tmp_path / "inbox" / "retail", files)
    split_feed = replace(RETAIL, largest_whole=100, lines_per_part=7)
    parts_df = split_feed.read_files(spark, folder)
    assert parts_df.agg(F.max(F.length("body"))).first()[0] < 12 * len(VALID_CSV_LINE)
    expected_df = RETAIL.records(RETAIL.read_files(spark, folder))
    # Empty files get the current time, and the unclosed record's first field stops at the part boundary.
    ignored_columns = ["received_at", "content", "InvoiceNo"]
    assert_same_rows(
        split_feed.records(parts_df).drop(*ignored_columns),
        expected_df.drop(*ignored_columns),
    )

    log_df = load.load_feed(warehouse, str(tmp_path / "inbox"), split_feed).read(
        load.LOAD_LOG
    )
    first_errors_df = log_df.select("run_id", "first_fault.record_no")
    assert_same_rows(first_errors_df, [(1, None), (2, 30), (3, 0), (4, 21), (5, 0)])


def test_each_request_is_sent_once_and_classified_independently(
    spark, tmp_path, warehouse
):
    page = make_carts_body(make_cart(), None, note="é").replace("\\u00e9", "é")
    request_log = tmp_path / "asked"
    responses = {
        "page": (200, page.encode()),
        "moved": (302, b"[1]"),
        "refused": (503, page.encode()),
        "html": (200, b"<html>"),
        "latin": (200, page.encode("latin-1")),
    }

    def fake_transport(url):
        with open(request_log, "a") as log:
            log.write(f"{url}\n")
        if url not in responses:
            raise TimeoutError(url)
        return responses[url]

    urls = [*responses, "page", "silent"]
    landed_df = land_cart_pages(
        warehouse, build_cart_requests(spark, urls), transport=fake_transport
    )
    assert_same_rows(
        landed_df.select("url", "outcome", "body", "body_bytes", "cart_count"),
        [
            *[("page", "ok", page, len(page) + 1, 2)] * 2,
            ("moved", "ok", "[1]", 3, None),
            ("refused", "http_error", None, None, None),
            ("html", "not_json", None, None, None),
            ("latin", "not_json", None, None, None),
            ("silent", "no_answer", None, None, None),
        ],
    )
    assert load.load_carts(spark, warehouse.root).isEmpty()
    assert Counter(request_log.read_text().split()) == Counter(urls)


def test_http_get_returns_error_status_without_raising(monkeypatch):
    def raise_not_found(url, timeout):
        raise urllib.error.HTTPError(url, 404, "Not Found", {}, io.BytesIO(b"gone"))

    monkeypatch.setattr(urllib.request, "urlopen", raise_not_found)
    assert http_get("https://shop.example/carts") == (404, b"gone")


def test_http_get_rejects_file_urls(tmp_path):
    write_files(tmp_path, {"private.json": "{}"})
    with pytest.raises(ValueError, match="Not an HTTP"):
        http_get((tmp_path / "private.json").as_uri())
