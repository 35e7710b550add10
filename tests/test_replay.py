"""Quarantine replay matches a reference that applies each delivery's versions in order."""

from datetime import datetime

import pytest

from tests.support import plain
from tests.support.awkward import (
    VALID_CSV_LINE,
    make_cart,
    make_carts_body,
    make_csv_body,
    make_landing_rows,
    make_user,
    make_users_body,
)
from tests.support.tables import assert_same_rows, read_rows, write_tables
from tillhouse.plans.bronze.replay import replay_quarantine
from tillhouse.sources.feeds import FEEDS

RECORD_SUMMARIZERS = {
    "carts": lambda cart: (1 + len(cart[-1]), cart[0], cart[5]),
    "users": lambda user: (2, user[0], user[4]),
    "retail": lambda line: (1, line[6], line[3]),
}


def read_corrections(data_dir, feed):
    rows = read_rows(data_dir, f"corrected_{feed.landing_table}")
    for row in sorted(rows, key=lambda row: (row["received_at"], row["correction_id"])):
        version = plain.Delivery(
            row[feed.id_column], 0, row["received_at"], row["body"]
        )
        if feed.name == "retail":
            plain.read_csv(version)
        else:
            plain.read_json(
                version, feed.name, feed.format.record, row.get("http_status", 200)
            )
        yield row["correction_id"], version


def expected_rows(data_dir, feed):
    empty_summary = (0, None, None)
    corrections = list(read_corrections(data_dir, feed))
    for original in plain.deliveries(data_dir, feed.name):
        outcomes = {0: None} if original.rejected else {}
        for correction_id, version in [(None, original), *corrections]:
            if version.id != original.id or version.rejected:
                continue
            status = "loaded" if correction_id is None else "resolved"
            if original.rejected and not outcomes[0]:
                outcomes[0] = status, correction_id, *empty_summary
            for record_no, record in enumerate(version.records, 1):
                if not outcomes.get(record_no):
                    outcomes[record_no] = record and (
                        status,
                        correction_id,
                        *RECORD_SUMMARIZERS[feed.name](record),
                    )
        for record_no, outcome in outcomes.items():
            yield feed.name, original.id, record_no, *(
                outcome or ("open", None, *empty_summary)
            )


@pytest.fixture(scope="module")
def mended_dir(tmp_path_factory):
    """Write malformed deliveries and corrections that fix, corrupt or add records, or tie on time."""
    early = datetime(2025, 2, 1)
    late = datetime(2025, 3, 1)
    return write_tables(
        tmp_path_factory.mktemp("mended"),
        cart_responses=make_landing_rows(
            [make_carts_body(make_cart(), None, None), "<html>", make_carts_body()],
            first_id=1,
        ),
        corrected_cart_responses=[
            (9, 1, early, 200, make_carts_body(None, make_cart(id=2), None, None)),
            (
                8,
                1,
                late,
                200,
                make_carts_body(
                    make_cart(id=3), make_cart(id=4), None, None, make_cart(id=5)
                ),
            ),
            (7, 2, early, 500, make_carts_body(make_cart())),
            (6, 2, late, 200, make_carts_body()),
            (5, 3, late, 200, make_carts_body(make_cart(id=6))),
            (4, 3, late, 200, make_carts_body(make_cart(id=7))),
            (3, 99, late, 200, make_carts_body(make_cart())),
        ],
        user_documents=make_landing_rows(["", "{}"], first_id=1),
        corrected_user_documents=[(1, 1, early, make_users_body(None, make_user()))],
        retail_files=make_landing_rows(
            [make_csv_body(VALID_CSV_LINE, "1,2")], first_id=1
        ),
        corrected_retail_files=[
            (1, 1, early, b""),
            (2, 1, late, make_csv_body(VALID_CSV_LINE, VALID_CSV_LINE)),
        ],
    )


@pytest.mark.parametrize("folder", ["sample", "empty"])
def test_each_record_loads_from_its_first_valid_version(spark, request, folder):
    data_dir = request.getfixturevalue(f"{folder}_dir")
    expected = [row for feed in FEEDS for row in expected_rows(data_dir, feed)]
    assert_same_rows(replay_quarantine(spark, data_dir), expected)


def test_replay_is_idempotent_and_keeps_unresolved_entries(
    spark, mended_dir, warehouse
):
    replay_quarantine(spark, mended_dir, warehouse.root)
    version = warehouse.snapshot().version
    expected = [row for feed in FEEDS for row in expected_rows(mended_dir, feed)]
    assert_same_rows(replay_quarantine(spark, mended_dir, warehouse.root), expected)
    assert warehouse.snapshot().version == version
    unresolved_df = warehouse.read("quarantine_carts").filter("correction_id IS NULL")
    assert_same_rows(
        unresolved_df.select("reason", "content"),
        [
            ("null_container at carts[2]", "null"),
            ("null_container at carts[3]", "null"),
        ],
    )
