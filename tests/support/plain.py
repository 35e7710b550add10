"""The delivery formats read in plain Python, one value at a time, to check the jobs against."""

import json
import math
import re
from dataclasses import dataclass, field
from datetime import datetime
from decimal import Decimal
from functools import cache

from pandas._libs.parsers import STR_NA_VALUES
from pyspark.sql.types import ArrayType, StructType

from tests.support.tables import read_rows
from tillhouse.schemas import CART_RECORD, RETAIL_FIELDS, USER_RECORD

NULL_MARKERS = STR_NA_VALUES
RETAIL_COLUMNS = RETAIL_FIELDS.names
INVALID_JSON = object()


@dataclass
class Delivery:
    """A landed document. ``records`` has an entry for each record, None where it is not sound."""

    id: int
    run_id: int
    received_at: datetime
    body: str | bytes | None
    parsed: object = None
    rejected: bool = False
    records: list = field(default_factory=list)
    faults: list = field(default_factory=list)


def fits_long(value) -> bool:
    return type(value) is int and -(2**63) <= value < 2**63


def parse_json(text):
    def refuse(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=refuse)
    except (TypeError, ValueError):
        return INVALID_JSON


def apply_json_schema(value, kind, path, faults):
    """The value as nested tuples in schema order; what is wrong with it is added to ``faults``."""
    if isinstance(kind, StructType) and isinstance(value, dict):
        faults += [
            (f"{path}.{name}", "missing_key")
            for name in kind.names
            if name not in value
        ]
        present = [member for member in kind if member.name in value]
        return tuple(
            apply_json_schema(value[m.name], m.dataType, f"{path}.{m.name}", faults)
            for m in present
        )
    if isinstance(kind, ArrayType) and isinstance(value, list):
        numbered = enumerate(value)
        return [
            apply_json_schema(item, kind.elementType, f"{path}[{i}]", faults)
            for i, item in numbered
        ]
    if isinstance(kind, (StructType, ArrayType)):
        faults.append((path, "null_container" if value is None else "wrong_type"))
        return None
    name = kind.simpleString()
    if (
        name == "double"
        and type(value) in (int, float)
        and math.isfinite(Decimal(value))
    ):
        return float(value)
    if (name == "bigint" and fits_long(value)) or (
        name == "string" and isinstance(value, str)
    ):
        return value
    if value is not None:
        faults.append((path, "wrong_type"))
    return None


def read_json(delivery: Delivery, key: str, record: StructType, status=200) -> Delivery:
    document = delivery.parsed = parse_json(delivery.body)
    if status is None or 400 <= status <= 599:
        delivery.faults.append(("$", "http_error"))
    elif document is INVALID_JSON:
        delivery.faults.append(("$", "not_json"))
    elif not isinstance(document, dict) or not isinstance(document.get(key), list):
        delivery.faults.append(("$", "no_array"))
    delivery.rejected = bool(delivery.faults)
    for place, element in enumerate([] if delivery.rejected else document[key]):
        faults = []
        value = apply_json_schema(element, record, f"{key}[{place}]", faults)
        delivery.records.append(None if faults else value)
        delivery.faults += faults
    return delivery


def split_csv(text: str) -> list[tuple[list[str], bool]]:
    """Each record's fields, and whether it ends inside quotes."""
    records, at = [], 0

    def at_line_end():
        return at >= len(text) or text.startswith(("\n", "\r\n"), at)

    while at < len(text):
        if at_line_end():
            at += 1
            continue
        fields, quoted, fresh = [""], False, True
        while at < len(text) and (quoted or not at_line_end()):
            char, was_fresh, fresh = text[at], fresh, False
            if quoted and text.startswith('""', at):
                fields[-1] += '"'
                at += 1
            elif char == '"' and (quoted or was_fresh):
                quoted = not quoted
            elif char == "," and not quoted:
                fields.append("")
                fresh = True
            else:
                fields[-1] += char
            at += 1
        records.append((fields, quoted))
    return records


def is_number(text: str) -> bool:
    return bool(
        re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text, re.ASCII)
    )


def to_double(text: str):
    return float(text) if is_number(text) and math.isfinite(float(text)) else None


def to_long(text: str):
    if to_double(text) is None:
        return None
    whole = int(Decimal(text)) if float(text) else 0
    return whole if fits_long(whole) else None


def to_time(text: str):
    parts = re.fullmatch(r"(\d\d?)-(\d\d?)-(\d{4}) (\d\d?):(\d\d?)", text, re.ASCII)
    if not parts:
        return None
    day, month, year, hour, minute = map(int, parts.groups())
    try:
        return datetime(year, month, day, hour, minute)
    except ValueError:
        return None


COLUMN_PARSERS = {
    "Quantity": to_long,
    "InvoiceDate": to_time,
    "UnitPrice": to_double,
    "CustomerID": to_long,
}


def read_csv(delivery: Delivery) -> Delivery:
    (header, _), *records = split_csv(delivery.body.decode("latin-1")) or [([], False)]
    delivery.parsed = header, [
        (f, unclosed or len(f) != len(header)) for f, unclosed in records
    ]
    delivery.faults = [
        (0, name, "missing_column", None)
        for name in RETAIL_COLUMNS
        if name not in header
    ]
    delivery.rejected = bool(delivery.faults)
    for number, (fields, ragged) in enumerate(
        [] if delivery.rejected else delivery.parsed[1], 1
    ):
        faults = [(number, "*", "field_count", None)] if ragged else []
        values = []
        for name in [] if ragged else RETAIL_COLUMNS:
            text = fields[header.index(name)]
            values.append(
                None if text in NULL_MARKERS else COLUMN_PARSERS.get(name, str)(text)
            )
            if text in NULL_MARKERS and name == "Quantity":
                faults.append((number, name, "missing_value", None))
            if text not in NULL_MARKERS and values[-1] is None:
                faults.append(
                    (number, name, "bad_date" if "Date" in name else "bad_number", text)
                )
        delivery.records.append(None if faults else tuple(values))
        delivery.faults += faults
    return delivery


@cache
def deliveries(data_dir: str, source: str) -> list[Delivery]:
    """The deliveries of ``carts``, ``users`` or ``retail``, in order of arrival."""
    table = {
        "carts": "cart_responses",
        "users": "user_documents",
        "retail": "retail_files",
    }[source]
    found = []
    for row in read_rows(data_dir, table):
        delivery_id, run_id, received_at, *_, body = row.values()
        delivery = Delivery(delivery_id, run_id, received_at, body)
        if source == "retail":
            found.append(read_csv(delivery))
        else:
            record = CART_RECORD if source == "carts" else USER_RECORD
            found.append(
                read_json(delivery, source, record, row.get("http_status", 200))
            )
    return sorted(found, key=lambda delivery: (delivery.received_at, delivery.id))


def get_valid_deliveries(data_dir: str, source: str) -> list[Delivery]:
    return [
        delivery for delivery in deliveries(data_dir, source) if not delivery.faults
    ]


def get_valid_run_deliveries(data_dir: str, source: str) -> list[Delivery]:
    failed = {
        delivery.run_id for delivery in deliveries(data_dir, source) if delivery.faults
    }
    return [
        delivery
        for delivery in deliveries(data_dir, source)
        if delivery.run_id not in failed
    ]


# For each bronze table, its source and the rows that one sound record gives it.
ROW_EXTRACTORS = {
    "carts": ("carts", lambda cart: [cart[:-1]]),
    "cart_products": ("carts", lambda cart: [(cart[0], *line) for line in cart[-1]]),
    "users": ("users", lambda user: [user[:-1]]),
    "user_address": (
        "users",
        lambda user: [(user[0], *user[-1][:5], *user[-1][5], user[-1][6])],
    ),
    "online_retail": ("retail", lambda line: [line]),
}


def extract_bronze_rows(delivery: Delivery, table: str) -> list[tuple]:
    """The rows that the sound records of a delivery give a bronze table."""
    return [
        row
        for record in delivery.records
        if record
        for row in ROW_EXTRACTORS[table][1](record)
    ]


def get_latest_rows(data_dir: str, table: str) -> dict[int, tuple]:
    """Per id of a bronze table, the greatest ``(batch_id, id, other loaded values)``."""
    rows = [
        (row["batch_id"], *list(row.values())[:-2])
        for row in read_rows(data_dir, table)
    ]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return {row[1]: row for row in rows if row[1] is not None}
