"""Check the delivery quality reports against a pure-Python reference implementation."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.types import ArrayType, StructType

from tests.support import plain
from tests.support.tables import assert_same_rows
from tillhouse.plans.quality import csv_inspection, deliveries, faults
from tillhouse.schemas import CART_RECORD, USER_RECORD, struct

CHECKS = {
    "carts": faults.check_cart_responses,
    "users": faults.check_user_documents,
    "retail": faults.check_retail_files,
}


@pytest.mark.parametrize("source", CHECKS)
def test_reports_every_fault_with_its_location(spark, data_dir, source):
    expected = [
        (d.id, d.run_id, *f)
        for d in plain.deliveries(data_dir, source)
        for f in d.faults
    ]
    assert_same_rows(CHECKS[source](spark, data_dir), expected)


def test_counts_missing_fields_by_path(spark, awkward_dir):
    run_ids = defaultdict(list)
    for source in CHECKS:
        for delivery in plain.deliveries(awkward_dir, source):
            for path, fault in (
                f[1:3] if source == "retail" else f for f in delivery.faults
            ):
                if fault in ("missing_key", "null_container", "missing_column"):
                    run_ids[source, re.sub(r"\d+", "", path), fault].append(
                        delivery.run_id
                    )
    expected = [(*key, len(ids), len(set(ids))) for key, ids in run_ids.items()]
    assert_same_rows(faults.check_required_fields(spark, awkward_dir), expected)


def test_reports_failed_runs_with_invalid_and_valid_record_counts(spark, data_dir):
    records_by_run, expected = defaultdict(list), []
    for source in CHECKS:
        for delivery in plain.deliveries(data_dir, source):
            records = (
                [(0, None)] if delivery.rejected else enumerate(delivery.records, 1)
            )
            records_by_run[delivery.run_id, source] += [
                (delivery.id, *entry) for entry in records
            ]
    for run_key, records in records_by_run.items():
        if invalid := [location for *location, record in records if record is None]:
            expected.append(
                (*run_key, len(invalid), len(records) - len(invalid), *min(invalid))
            )
    assert_same_rows(
        faults.explain_failed_runs(spark, data_dir).drop("reason"), expected
    )


def test_staged_records_preserve_raw_text(spark, data_dir):
    expected = []
    for delivery in plain.deliveries(data_dir, "retail"):
        header, records = delivery.parsed
        for record_no, (fields, _) in enumerate(records, 1):
            indices = [
                header.index(name) if name in header else None
                for name in plain.RETAIL_COLUMNS
            ]
            values = map(dict(enumerate(fields)).get, indices)
            expected.append((delivery.id, record_no, len(fields), *values))
    assert_same_rows(csv_inspection.stage_csv_records(spark, data_dir), expected)


def infer_type(values):
    if not values:
        return "text"
    if all(
        re.fullmatch(r" *[+-]?[0-9]+ *", value) and plain.fits_long(int(value))
        for value in values
    ):
        return "integer"
    is_numeric = all(
        value in plain.NULL_MARKERS or plain.is_number(value) for value in values
    )
    return "float" if is_numeric else "text"


def test_infers_types_per_file_and_column(spark, data_dir):
    expected = []
    for delivery in plain.deliveries(data_dir, "retail"):
        header, records = delivery.parsed
        for index, name in enumerate(header):
            values = [fields[index] for fields, is_ragged in records if not is_ragged]
            null_count = sum(value in plain.NULL_MARKERS for value in values)
            counts = len(values) - null_count, null_count
            expected.append((delivery.id, index + 1, name, infer_type(values), *counts))
    assert_same_rows(csv_inspection.infer_csv_types(spark, data_dir), expected)


def test_counts_null_markers_per_column(spark, data_dir):
    file_ids = defaultdict(list)
    for delivery in plain.deliveries(data_dir, "retail"):
        header, records = delivery.parsed
        for name in set(header) & set(plain.RETAIL_COLUMNS):
            for value in (
                fields[header.index(name)]
                for fields, is_ragged in records
                if not is_ragged
            ):
                file_ids[name, value].append(delivery.id)
    marker_file_ids = {
        key: ids for key, ids in file_ids.items() if key[1] in plain.NULL_MARKERS
    }
    expected = [(*key, len(ids), len(set(ids))) for key, ids in marker_file_ids.items()]
    assert_same_rows(
        csv_inspection.count_csv_missing_markers(spark, data_dir), expected
    )


def find_extra_keys(value, data_type, path=""):
    if isinstance(data_type, ArrayType):
        for element in value:
            yield from find_extra_keys(element, data_type.elementType, f"{path}[]")
    elif isinstance(data_type, StructType):
        for key, field_value in value.items():
            field_path = f"{path}.{key}" if path else key
            if key in data_type.names:
                yield from find_extra_keys(
                    field_value, data_type[key].dataType, field_path
                )
            else:
                yield field_path


def test_finds_unloaded_keys_and_columns(spark, data_dir):
    received_times = defaultdict(list)
    for source, schema in (("carts", CART_RECORD), ("users", USER_RECORD)):
        for delivery in plain.get_valid_deliveries(data_dir, source):
            for path in set(
                find_extra_keys(delivery.parsed, struct(**{source: ArrayType(schema)}))
            ):
                received_times[source, path].append(delivery.received_at)
    for delivery in plain.get_valid_deliveries(data_dir, "retail"):
        for name in set(delivery.parsed[0]) - set(plain.RETAIL_COLUMNS):
            received_times["retail", name].append(delivery.received_at)
    expected = [
        (*key, len(times), min(times), max(times))
        for key, times in received_times.items()
    ]
    assert_same_rows(deliveries.find_unloaded_fields(spark, data_dir), expected)


def test_reports_pagination_gaps(spark, data_dir):
    pages_by_run, expected = defaultdict(list), []
    for delivery in plain.get_valid_deliveries(data_dir, "carts"):
        total = delivery.parsed.get("total")
        skip = delivery.parsed.get("skip")
        if plain.fits_long(total) and plain.fits_long(skip) and min(total, skip) >= 0:
            pages_by_run[delivery.run_id].append(
                (total, range(skip, skip + len(delivery.records)))
            )
    for run_id, pages in pages_by_run.items():
        reported_total, offsets = max(p[0] for p in pages), [
            i for _, page_range in pages for i in page_range
        ]
        covered = {offset for offset in offsets if offset < reported_total}
        first_missing = next(
            (offset for offset in range(reported_total) if offset not in covered), None
        )
        missing_count = reported_total - len(covered)
        expected.append(
            (
                run_id,
                len(pages),
                reported_total,
                len(offsets),
                missing_count,
                first_missing,
            )
        )
    assert_same_rows(deliveries.check_cart_paging(spark, data_dir), expected)


def test_numbers_duplicate_deliveries_in_arrival_order(spark, data_dir):
    expected = []
    for source in CHECKS:
        first_by_body, body_counts = {}, Counter()
        for d in (d for d in plain.deliveries(data_dir, source) if d.body):
            first = first_by_body.setdefault(d.body, d)
            body_counts[d.body] += 1
            size_bytes = len(d.body if source == "retail" else d.body.encode())
            if first is not d:
                same_run = d.run_id == first.run_id
                expected.append(
                    (source, d.id, first.id, body_counts[d.body], same_run, size_bytes)
                )
    assert_same_rows(deliveries.find_repeated_deliveries(spark, data_dir), expected)
