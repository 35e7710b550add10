"""End-to-end CLI tests, from source files to warehouse tables."""

from itertools import chain

import pytest

from tests.support.awkward import (
    VALID_CSV_LINE,
    make_cart,
    make_carts_body,
    make_csv_body,
    make_user,
    make_users_body,
)
from tests.support.tables import write_files
from tillhouse import cli
from tillhouse.cli import main
from tillhouse.jobs import JOBS


@pytest.fixture(autouse=True)
def cart_api(monkeypatch):
    """Stub the cart API to return a single cart for any URL."""
    response_body = make_carts_body(make_cart()).encode()
    monkeypatch.setattr(cli, "http_get", lambda url: (200, response_body))


def run_ingest(input_dir, warehouse, *options, invoices):
    write_files(
        input_dir, {"users.json": make_users_body(make_user()), "a.csv": invoices}
    )
    sources = {
        "--cart-url": "https://shop.example/carts",
        "--users": str(input_dir / "users.json"),
        "--retail": str(input_dir / "a.csv"),
    }
    return main(
        [
            "ingest",
            *chain(*sources.items()),
            "--warehouse-dir",
            warehouse.root,
            *options,
        ]
    )


def test_ingest_reports_failed_source_and_preserves_earlier_loads(
    spark, tmp_path, warehouse, capsys
):
    assert (
        run_ingest(
            tmp_path,
            warehouse,
            invoices=make_csv_body(VALID_CSV_LINE, VALID_CSV_LINE.replace("2.5", "x")),
        )
        == 1
    )
    assert "a.csv, record 2: bad_number at UnitPrice" in capsys.readouterr().err
    assert warehouse.read("bronze_users").count() == 1
    assert warehouse.read("bronze_online_retail").isEmpty()


def test_run_accepts_job_parameters_as_options(spark, awkward_dir, tmp_path):
    output_dir = str(tmp_path / "top")
    assert (
        main(
            [
                "run",
                "gold_top_products",
                awkward_dir,
                "--places",
                "2",
                "--output",
                output_dir,
            ]
        )
        == 0
    )
    assert {row.place for row in spark.read.parquet(output_dir).collect()} == {1, 2}


def test_jobs_command_lists_all_jobs(capsys):
    assert main(["jobs"]) == 0
    stdout = capsys.readouterr().out
    assert all(job.__name__ in stdout for job in chain(*JOBS.values()))
