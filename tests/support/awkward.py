"""A small dataset of edge cases and malformed input.

All data is synthetic, including the people, the addresses and the deliberately corrupted text.
Bronze columns have low cardinality, so ties, duplicates and nulls occur in many combinations.
"""

import json
import random
from datetime import datetime, timedelta

CSV_HEADER = (
    "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
)
VALID_CSV_LINE = "1,00123,TRAY,2,01-12-2024 08:26,2.5,17,Norland"
NOON = datetime(2025, 3, 1, 12)
# The last two values sort differently by code point than by UTF-16 code unit.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a",
    "A",
    " a ",
    "a\t",
    "é",
    "é",
    "NA",
    "x\ny",
    "～",
    "\U0001f6d2",
]


def make_product(**overrides) -> dict:
    amounts = {"price": 2.5, "quantity": 2, "total": 5, "discountPercentage": 0}
    return {
        "id": 7,
        "title": "Tin Tray",
        **amounts,
        "discountedTotal": 5.0,
        **overrides,
    }


def make_cart(**overrides) -> dict:
    totals = {
        "total": 9.99,
        "discountedTotal": 5,
        "totalProducts": 1,
        "totalQuantity": 2,
    }
    return {"id": 1, "userId": 2, **totals, "products": [make_product()], **overrides}


def make_address(**overrides) -> dict:
    location = {
        "address": "1 Test Row",
        "city": "Testby",
        "state": "Testshire",
        "stateCode": "NA",
    }
    coords = {"lat": 91, "lng": -0.5}
    return {
        **location,
        "postalCode": "00501",
        "coordinates": coords,
        "country": "Norland",
        **overrides,
    }


def make_user(**overrides) -> dict:
    profile = {
        "firstName": "Żó",
        "lastName": "Test",
        "maidenName": "",
        "age": 30,
        "gender": "n/a",
    }
    contact = {
        "email": "z@example.test",
        "phone": "1",
        "username": "z",
        "birthDate": "1990-5-3",
    }
    traits = {
        "image": "",
        "bloodGroup": "O-",
        "height": 170,
        "weight": 60.5,
        "eyeColor": "Grey",
    }
    return {
        "id": 1,
        **profile,
        **contact,
        **traits,
        "address": make_address(),
        **overrides,
    }


def omit_key(record: dict, key: str) -> dict:
    return {name: value for name, value in record.items() if name != key}


def make_carts_body(*carts, **extra) -> str:
    return json.dumps({"carts": list(carts), **extra})


def make_users_body(*users, **extra) -> str:
    return json.dumps({**extra, "users": list(users)}, ensure_ascii=False, indent=1)


def make_csv_body(*records: str, header: str = CSV_HEADER, end: str = "\n") -> bytes:
    return end.join([header, *records]).encode("latin-1")


def make_landing_rows(bodies: list, first_id: int = 1, run_id: int = 1) -> list[dict]:
    """Build one row per body for a single run. The rows fit any landing table."""
    return [
        {
            **dict.fromkeys(["response_id", "document_id", "file_id"], delivery_id),
            "run_id": run_id,
            "received_at": NOON - timedelta(days=delivery_id % 3),
            "url": "https://shop.example/carts",
            "file_name": "delivery",
            "http_status": 200,
            "body": body,
        }
        for delivery_id, body in enumerate(bodies, first_id)
    ]


def _make_runs(valid_bodies: list, invalid_bodies: list) -> list[dict]:
    """Build runs of two valid bodies each, plus one run per invalid body paired with a valid one."""
    runs = [valid_bodies[i : i + 2] for i in range(0, len(valid_bodies), 2)]
    runs += [[body, valid_bodies[0]] for body in invalid_bodies]
    return [
        row
        for run_id, bodies in enumerate(runs)
        for row in make_landing_rows(bodies, 10 * run_id, run_id)
    ]


def _make_cart_responses() -> list[dict]:
    body = make_carts_body(make_cart())
    valid_bodies = [
        body,
        make_carts_body(),
        make_carts_body(
            make_cart(id=2, products=[]), make_cart(id=None, total=None), note=None
        ),
        make_carts_body(
            make_cart(
                id=3,
                products=[
                    make_product(),
                    make_product(),
                    make_product(id=None, quantity=None),
                ],
            )
        ),
        make_carts_body(
            make_cart(
                id=2**63 - 1, total=1e300, ID="x", more={"id": "x", "products": None}
            )
        ),
        make_carts_body(
            make_cart(
                id=40,
                products=[make_product(title='É "\\\U0001f6d2', **{"a.b c": [1]})],
            )
        ),
        body.replace('"id": 1,', '"id": "first", "\\u0069d": 41,'),
        '\t{"carts": null, "carts": []}\r\n',
        body.replace("9.99", "12E-1"),
        body.replace("9.99", "123456789012345678901234567890"),
        body.replace("9.99", "0.1000000000000000055511151231257827"),
        make_carts_body(make_cart(id=42, userId=5), make_cart(id=42, userId=6)),
    ]
    invalid_bodies = [
        *(
            None,
            "",
            "<html></html>",
            body[:-1],
            body + " x",
            body + body,
            body + "]",
            body + ",1",
        ),
        *("﻿" + body, body.replace('"', "'"), body.replace("Tin Tray", "Tin\tTray")),
        *(
            "null",
            "[]",
            '"carts"',
            "{}",
            '{"Carts": []}',
            '{"carts": {}}',
            '{"carts": "[]"}',
        ),
        *(
            body.replace("9.99", text)
            for text in ("NaN", "09", "1e999", '"9.99"', "true", "[]")
        ),
        *(
            make_carts_body(make_cart(id=value))
            for value in ("5", 2.5, 5.0, 1e20, 2**63, False, {})
        ),
        make_carts_body(None, 5, [], "text", {}, make_cart(id=43)),
        make_carts_body(
            make_cart(products=None),
            make_cart(products={}),
            omit_key(make_cart(), "products"),
        ),
        make_carts_body(
            make_cart(
                products=[
                    make_product(),
                    None,
                    [],
                    omit_key(make_product(title=5), "price"),
                ]
            )
        ),
    ]
    rows = _make_runs(valid_bodies, invalid_bodies)
    for run_id, status in enumerate([None, 399, 400, 599, 600], 100):
        rows.append(
            {**make_landing_rows([body], 10 * run_id, run_id)[0], "http_status": status}
        )
    pagination_cases = [
        [(6, 0, 2), (6, 2, 2), (6, 4, 2)],
        [(9, 2, 3), (10, 3, 1), (9, 2, 3), (9, 7, 0), (9, 50, 1)],
        [(2**63 - 1, 2**63 - 1, 2), (0, 0, 1)],
        [(-1, 0, 1), (5, "0", 1), (5.0, 0, 1), (None, 0, 1)],
        [(0, 0, 0)],
    ]
    for run_id, pages in enumerate(pagination_cases, 200):
        bodies = [
            make_carts_body(*[make_cart()] * n, total=total, skip=skip)
            for total, skip, n in pages
        ]
        rows += make_landing_rows(bodies, 10 * run_id, run_id)
    return rows


def _make_user_documents() -> list[dict]:
    valid_bodies = [
        make_users_body(make_user()),
        make_users_body(),
        make_users_body(
            make_user(id=2, age=1),
            make_user(id=2, age=None),
            make_user(id=None),
            exported=True,
        ),
        make_users_body(
            make_user(
                id=70, work={"address": None}, address=make_address(city=None, floor=2)
            )
        ),
        make_users_body(
            make_user(
                id=71,
                address=make_address(coordinates={"lat": None, "lng": 1, "alt": 3}),
            )
        ),
        make_users_body(make_user(id=99)),
    ]
    invalid_bodies = [
        "",
        '{"users": null}',
        make_users_body(make_user())[:40],
        make_users_body(omit_key(make_user(), "maidenName"), make_user(id=72), None),
        make_users_body(
            make_user(address=None),
            make_user(address="here"),
            make_user(phone=5, height="tall"),
        ),
        make_users_body(
            make_user(address=make_address(coordinates=None, postalCode=501))
        ),
        make_users_body(make_user(address=make_address(coordinates={"lat": 1}))),
    ]
    return _make_runs(valid_bodies, invalid_bodies) + make_landing_rows(
        [valid_bodies[0]], 9000, 900
    )


def _make_csv_variants(target: str, *replacements: str) -> bytes:
    return make_csv_body(
        *(VALID_CSV_LINE.replace(target, replacement) for replacement in replacements)
    )


def _make_retail_files() -> list[dict]:
    valid_bodies = [
        make_csv_body(VALID_CSV_LINE, VALID_CSV_LINE, ""),
        make_csv_body(),
        make_csv_body(
            '2,A,"7"" TRAY, É\r\n£",-2.9,1-2-2025 8:5,1E-3,17.0, x ',
            "",
            VALID_CSV_LINE,
            end="\r\n",
        ),
        make_csv_body(
            'NA,"",Na,"1",null,#N/A,,None',
            '3,a\\,7" ""X"",.5,30-03-2025 01:30,5.,-1e3,a\rb',
        ),
        b"\n\r\n"
        + make_csv_body(
            f"x,{VALID_CSV_LINE},y", header=f'"Till",{CSV_HEADER},Quantity'
        ),
        make_csv_body(
            ",".join(reversed(VALID_CSV_LINE.split(","))),
            header=",".join(reversed(CSV_HEADER.split(","))),
        ),
        make_csv_body(
            '4,"B"C,\x85\x00, +7 ,29-2-2024 23:59,-0,9223372036854775807.9,"""NA"""'
        ),
    ]
    invalid_bodies = [
        *(
            b"",
            b"\n",
            make_csv_body(VALID_CSV_LINE, header=CSV_HEADER.lower()),
            make_csv_body(header=CSV_HEADER[10:]),
        ),
        make_csv_body(
            VALID_CSV_LINE + ",extra",
            "1,2",
            " ",
            VALID_CSV_LINE,
            VALID_CSV_LINE.replace("Norland", '"cut\noff'),
        ),
        _make_csv_variants(",2,", ",,", ",N/A,", ",1 2,", ",1e19,", ",0x1,", ",\t1,"),
        _make_csv_variants("2.5", "£2", '"2,5"', "inf", "1d", ".", "1e", " "),
        _make_csv_variants("01-12-2024", "30-02-2024", "01-12-24", "01-12-0000"),
        _make_csv_variants("08:26", "08:26:00", "24:26"),
        make_csv_body(
            f"{VALID_CSV_LINE.replace(',17,', ',guest,')},x",
            header=f"{CSV_HEADER},Only Here",
        ),
    ]
    return _make_runs(valid_bodies, invalid_bodies)


def _make_bronze_tables() -> dict[str, list[tuple]]:
    rng = random.Random(1)
    choice = rng.choice

    def random_batch():
        batch_id = rng.randint(1, 6)
        return batch_id, datetime(2024, 11, 29) + timedelta(days=batch_id // 2)

    def choice_or_null(*values):
        return choice([None, *values, *values])

    def random_key():
        return choice_or_null(1, 1, 1, *range(1, 12))

    def random_amount():
        return choice_or_null(0.0, -0.0, 1.005, 2.5, -2.675, 5.0)

    def random_timestamp():
        # 2024-03-31 is a DST transition in London, when clocks skip an hour.
        day = choice(
            [(2023, 3, 5), (2024, 3, 31), (2024, 3, 31), (2024, 5, 1), (2025, 1, 1)]
        )
        return datetime(*day) + timedelta(
            minutes=choice([-45, -20, 10, 40, 71, 90, 600, 4000])
        )

    def make_invoice_row():
        return (
            choice_or_null("1", "1", "1", "C1", *map(str, range(2, 16))),
            choice_or_null("00123", "00123", "a", "A", "a ", "b", "～", "\U0001f6d2"),
            choice_or_null(
                "", " TIN TRAY ", "TIN TRAY", "red tin-tray, TRAY 7", "ÉCRU TIN", "?"
            ),
            choice([1, 1, 2, 5, 0, -1, -3, 2**40]),
            choice_or_null(random_timestamp(), random_timestamp(), random_timestamp()),
            choice_or_null(
                2.5,
                2.5,
                2.5,
                20.0,
                20.5,
                0.3125,
                0.00005,
                0.00004,
                1.00005,
                0.0,
                -0.0,
                -1.0,
            ),
            choice_or_null(17, 17, 17, 1, 2, 3, 4, -5),
            choice_or_null("Norland", "Norland", "norland", "", "～", "\U0001f6d2"),
        )

    def make_user_row():
        names = [choice(EDGE_CASE_TEXTS) for _ in range(3)]
        contact = [
            choice_or_null(
                " Z@example.test", "z@example.test", "É@x", "é@x", "12", " "
            ),
            choice(EDGE_CASE_TEXTS),
        ]
        birth_date = choice_or_null(
            " 1990-5-3 ", "1990-02-30", "90-5-3", "1990-5-3x", "1990-05", "2000-02-29"
        )
        profile = [
            choice(EDGE_CASE_TEXTS),
            birth_date,
            choice(EDGE_CASE_TEXTS),
            "O-",
            random_amount(),
            random_amount(),
            choice(EDGE_CASE_TEXTS),
        ]
        return (
            random_key(),
            *names,
            choice_or_null(-1, 0, 9, 10, 199),
            choice(EDGE_CASE_TEXTS),
            *contact,
            *profile,
            *random_batch(),
        )

    def make_address_row():
        address = (
            random_key(),
            choice_or_null("a", "A "),
            choice_or_null("b"),
            "s",
            "NA",
            " 01",
        )
        return *address, choice_or_null(0.0), 1.0, choice_or_null("X"), *random_batch()

    def make_line_item_row():
        title = choice_or_null("Tin Tray", "tray 7 red", "écru tin", "ecru tin", "!")
        return (
            random_key(),
            choice_or_null(1, 2, 3),
            title,
            2.5,
            choice_or_null(0, 1, -1),
            random_amount(),
            0.0,
            random_amount(),
            *random_batch(),
        )

    invoices = [make_invoice_row() for _ in range(500)]
    invoices.append(
        ("1", "00123", "TRAY", 2, datetime(2024, 12, 1, 8, 26), 2.5, 17, "Norland")
    )
    retail_rows = [(*row, *random_batch()) for row in invoices + invoices[:60]]
    first_batch = [row[:8] for row in retail_rows if row[8] == 1]
    swapped_batches = [
        (("x", None, *first_batch[0][2:]),),
        ((None, "x", *first_batch[0][2:]),),
    ]
    reloads = [
        first_batch,
        first_batch[::-1],
        first_batch[1:],
        first_batch + first_batch[:1],
        *swapped_batches * 2,
    ]
    for entity_id, rows in enumerate(reloads, 7):
        retail_rows += [(*row, entity_id, datetime(2024, 12, 31)) for row in rows]

    users = [make_user_row() for _ in range(60)]
    users.append((*list(make_user(id=99, height=170.0).values())[:-1], *random_batch()))
    audit_fields = dict(zip(["batch_id", "loaded_at"], random_batch()))
    for i, entity_id in enumerate(rng.sample(range(100, 160), 60)):
        chained_contact = {"email": f"{i // 2}@x", "phone": f"+9 {(i + 1) // 2}"}
        users.append({"id": entity_id, **chained_contact, **audit_fields})
    users += [
        {"id": entity_id, "phone": "(12)", **audit_fields}
        for entity_id in range(200, 220)
    ]
    users += [
        {"id": entity_id, "phone": "000", **audit_fields}
        for entity_id in range(300, 321)
    ]

    line_items = [make_line_item_row() for _ in range(120)]
    return {
        "bronze_carts": [
            (
                random_key(),
                choice_or_null(1, 1, 2, 3, 50),
                random_amount(),
                random_amount(),
                choice_or_null(0, 1, 2),
                choice_or_null(0, 1),
                *random_batch(),
            )
            for _ in range(70)
        ],
        "bronze_cart_products": line_items + line_items[:20],
        "bronze_users": users,
        "bronze_user_address": [make_address_row() for _ in range(70)],
        "bronze_online_retail": retail_rows,
    }


def tables() -> dict[str, list]:
    """Return the rows of all landing and bronze tables, keyed by table name."""
    return {
        "cart_responses": _make_cart_responses(),
        "user_documents": _make_user_documents(),
        "retail_files": _make_retail_files(),
        **_make_bronze_tables(),
    }
