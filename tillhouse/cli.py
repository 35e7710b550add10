"""CLI for ingesting directly from the sources or running any job on a data directory."""

import inspect
import json
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import partial
from itertools import chain
from pathlib import Path
from typing import get_args

from pyspark.sql import DataFrame

from tillhouse.jobs import JOBS
from tillhouse.plans.bronze.export import export_new_batches
from tillhouse.plans.bronze.ingestion import (
    ingest_sources,
    ingestion_log,
    ingestion_report,
)
from tillhouse.plans.bronze.load import LOAD_LOG
from tillhouse.session import build_session
from tillhouse.sources.http import http_get
from tillhouse.storage.database import connect
from tillhouse.storage.warehouse import Snapshot, Warehouse
from tillhouse.streaming.increments import Pace

_MAX_DISPLAY_ROWS = 20


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    return options.command(options)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tillhouse", description="A retail warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)

    ingest_parser = subparsers.add_parser(
        "ingest", help="load the cart API, user files and invoice files"
    )
    ingest_parser.add_argument(
        "--cart-url", nargs="+", required=True, help="the pages to fetch"
    )
    ingest_parser.add_argument(
        "--users", required=True, help="a .json file, or a folder of them"
    )
    ingest_parser.add_argument(
        "--retail", required=True, help="a .csv file, or a folder of them"
    )
    ingest_parser.add_argument(
        "--warehouse-dir", required=True, help="where the tables are kept"
    )
    ingest_parser.add_argument(
        "--resume", action="store_true", help="finish an interrupted ingestion"
    )
    ingest_parser.add_argument(
        "--url", help="JDBC url of a database that gets the new batches too"
    )
    _add_jdbc_properties_option(ingest_parser)
    ingest_parser.set_defaults(command=_ingest)

    export_parser = subparsers.add_parser(
        "export", help="send a database the batches that it lacks"
    )
    export_parser.add_argument(
        "--warehouse-dir", required=True, help="where the tables are kept"
    )
    export_parser.add_argument("--url", required=True, help="JDBC url of the database")
    _add_jdbc_properties_option(export_parser)
    export_parser.set_defaults(command=_export)

    unlisted_parser = subparsers.add_parser(
        "unlisted", help="list the folders that no table uses any more"
    )
    unlisted_parser.add_argument(
        "--warehouse-dir", required=True, help="where the tables are kept"
    )
    unlisted_parser.set_defaults(command=_list_unlisted)

    run_parser = subparsers.add_parser("run", help="run one job on a data folder")
    job_subparsers = run_parser.add_subparsers(required=True, metavar="JOB")
    for job in chain(*JOBS.values()):
        _add_job_options(
            job_subparsers.add_parser(job.__name__, description=inspect.getdoc(job)),
            job,
        )
    return parser


def _add_jdbc_properties_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--properties",
        metavar="FILE",
        type=lambda path: json.loads(Path(path).read_text(encoding="utf-8")),
        help="JSON file of JDBC properties, which keeps passwords off the command line",
    )


def _get_job_parameters(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the SparkSession and the data directory."""
    return list(inspect.signature(job).parameters.values())[2:]


def _add_job_options(parser: ArgumentParser, job: Callable[..., DataFrame]) -> None:
    parser.add_argument(
        "data_dir", help="a warehouse, or a folder of tables or delivered files"
    )
    parser.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    for parameter in _get_job_parameters(job):
        flag = f"--{parameter.name.replace('_', '-')}"
        param_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
        if parameter.name == "properties":
            _add_jdbc_properties_option(parser)
        elif param_type is Pace:
            parser.add_argument("--interval", help="keep running, as in '5 minutes'")
            parser.add_argument("--max-bytes", type=int, default=Pace.max_bytes)
        elif param_type is bool:
            parser.add_argument(flag, action="store_true")
        else:
            help_text = None if parameter.default is None else "default: %(default)s"
            parser.add_argument(
                flag, type=param_type, default=parameter.default, help=help_text
            )
    parser.set_defaults(command=_run_job, job=job)


def _list_jobs(_: Namespace) -> int:
    for group, jobs in JOBS.items():
        print(f"{group}:")
        for job in jobs:
            print(f"  {job.__name__:30}{inspect.getdoc(job).splitlines()[0]}")
    return 0


def _run_job(options: Namespace) -> int:
    if "interval" in options:
        options.pace = Pace(options.max_bytes, options.interval)
    job_kwargs = {
        p.name: getattr(options, p.name) for p in _get_job_parameters(options.job)
    }
    result_df = options.job(build_session(), options.data_dir, **job_kwargs)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(_MAX_DISPLAY_ROWS)
    return 0


def _ingest(options: Namespace) -> int:
    """Ingest the sources. Return exit status 0 if every source was committed, otherwise 1."""
    spark = build_session()
    warehouse = Warehouse(spark, options.warehouse_dir)
    sources = options.cart_url, options.users, options.retail
    export_callback = partial(_send, options) if options.url else None
    ingestion_id = ingest_sources(
        warehouse, *sources, options.resume, export_callback, http_get
    )

    bronze = warehouse.snapshot()
    report_df = ingestion_report(bronze, ingestion_id).orderBy(
        "run_id", "source", "table_name"
    )
    statuses = set()
    for run_id, _, table, status, row_count in report_df.toLocalIterator():
        print(f"run {run_id}: {table} {status}, {row_count} rows")
        statuses.add(status)
    failed_df = (
        ingestion_log(bronze, ingestion_id)
        .filter("status = 'failed'")
        .orderBy("run_id")
    )
    for error in failed_df.select("first_fault.*").toLocalIterator():
        print(
            f"{error.delivery_name}, record {error.record_no}: {error.reason}",
            file=sys.stderr,
        )
    if failed_count := failed_df.count():
        print(
            f"Failed runs: {failed_count}. See {LOAD_LOG} in {warehouse.root}.",
            file=sys.stderr,
        )
    return 0 if statuses <= {"committed"} else 1


def _send(options: Namespace, bronze: Snapshot) -> None:
    export_new_batches(bronze, connect(bronze.spark, options.url, options.properties))


def _export(options: Namespace) -> int:
    _send(options, Warehouse(build_session(), options.warehouse_dir).snapshot())
    return 0


def _list_unlisted(options: Namespace) -> int:
    for directory in Warehouse(build_session(), options.warehouse_dir).unlisted():
        print(directory)
    return 0
