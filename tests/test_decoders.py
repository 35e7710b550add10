"""The decoders match the pure-Python reference parsers on generated and corrupted input."""

import json
import random

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import plain
from tests.support.awkward import (
    CSV_HEADER,
    VALID_CSV_LINE,
    make_cart,
    make_carts_body,
    make_csv_body,
    make_landing_rows,
    make_product,
)
from tests.support.tables import assert_same_rows, create_df, to_tuples, write_tables
from tillhouse.functions import convert
from tillhouse.functions.csv_text import has_unclosed_quote, split_fields, split_records
from tillhouse.plans.bronze import load, previews
from tillhouse.plans.quality import faults

# Each Hypothesis example triggers a Spark job, so test a batch of values per example.
batch_settings = settings(
    max_examples=8, deadline=None, derandomize=True, phases=[Phase.generate]
)


def text_batch_strategy(*fragments: str, longest: int):
    text_strategy = st.lists(st.sampled_from(fragments), max_size=longest).map("".join)
    return st.lists(text_strategy, min_size=150, max_size=300)


@batch_settings
@given(
    text_batch_strategy(
        '"', '""', ",", ',"', "\n", "\r", "\r\n", "a", "é", " ", "\\", longest=14
    )
)
def test_csv_splitting_matches_reference(spark, texts):
    records_col = F.transform(
        split_records(F.col("text")),
        lambda record: F.struct(split_fields(record), has_unclosed_quote(record)),
    )
    df = create_df(spark, "text string", [[text] for text in texts])
    for text, actual in df.select("text", records_col).collect():
        assert to_tuples(actual) == plain.split_csv(text), repr(text)


@batch_settings
@given(
    text_batch_strategy(
        *"0159.-+e \td", "9223372036854775807", "0" * 20, "9" * 20, longest=5
    )
)
def test_numeric_parsing_matches_reference(spark, texts):
    text = F.col("text")
    df = create_df(spark, "text string", [[text] for text in texts])
    converted_df = df.select(text, convert.to_long(text), convert.to_double(text))
    assert_same_rows(
        converted_df, [(t, plain.to_long(t), plain.to_double(t)) for t in texts]
    )


def test_to_long_truncates_without_rounding(spark):
    nines = "9" * 20
    texts = [
        f".{nines}",
        f"2.{nines}e0",
        f"-.{nines}9e1 ",
        f"0.{'0' * 60}15e61",
        "1e19",
        "1e-99",
    ]
    texts += [
        f"9.223372036854775807{nines}e18",
        "-92233720368547758089E-1",
        "1e9999999999",
    ]
    df = create_df(spark, "text string", [[text] for text in texts])
    converted_df = df.select("text", convert.to_long(F.col("text")))
    assert_same_rows(
        converted_df, zip(texts, [0, 2, -9, 1, None, 0, 2**63 - 1, -(2**63), None])
    )


def test_timestamp_parsing_matches_reference(spark):
    texts = [
        f"{day}-{month}-{year} {time}"
        for day in ("0", "1", "09", "29", "31", "32", "001")
        for month in ("0", "2", "03", "10", "13")
        for year in ("0001", "1582", "1900", "2024", "9999", "24")
        for time in ("0:0", "01:30", "23:59", "24:00", "8:60", "8", "8:05:00", "8:05 ")
    ]
    df = create_df(spark, "text string", [[text] for text in texts])
    converted_df = df.select("text", convert.to_day_first_time(F.col("text")))
    assert_same_rows(converted_df, [(text, plain.to_time(text)) for text in texts])


def generate_corrupted_texts(text: str, fragments: list[str], count: int) -> list[str]:
    """Return copies of ``text`` with a few characters randomly deleted, replaced or inserted."""
    rng, variants = random.Random(11), []
    for _ in range(count):
        pos = rng.randrange(len(text) + 1)
        variants.append(
            text[:pos] + rng.choice(["", *fragments]) + text[pos + rng.randrange(3) :]
        )
    return variants


@pytest.fixture(scope="module")
def corrupted_dir(tmp_path_factory):
    json_text = make_carts_body(
        make_cart(products=[make_product(), make_product(title=None)]), total=1
    )
    csv_text = make_csv_body(
        VALID_CSV_LINE, VALID_CSV_LINE.replace("TRAY", '"7"" TRAY,\nRED"')
    ).decode("latin-1")
    json_bodies = generate_corrupted_texts(
        json_text, [*'{}[],:"\\.-e0 \n', "null", "true", "\\u0041"], 1_500
    )
    csv_bodies = generate_corrupted_texts(csv_text, [*'",\n\r.-e0: é', "NA"], 1_500)
    return write_tables(
        tmp_path_factory.mktemp("corrupted"),
        cart_responses=make_landing_rows(json_bodies),
        retail_files=make_landing_rows([body.encode("latin-1") for body in csv_bodies]),
    )


@pytest.mark.parametrize(
    "source, check",
    [("carts", faults.check_cart_responses), ("retail", faults.check_retail_files)],
)
def test_faults_in_corrupted_bodies_match_reference(
    spark, corrupted_dir, source, check
):
    deliveries = plain.deliveries(corrupted_dir, source)
    expected = [(d.id, d.run_id, *fault) for d in deliveries for fault in d.faults]
    assert_same_rows(check(spark, corrupted_dir), expected)


@pytest.mark.parametrize(
    "table, preview",
    [
        ("cart_products", previews.explode_cart_products),
        ("online_retail", previews.extract_sales),
    ],
)
def test_valid_records_in_corrupted_bodies_match_reference(
    spark, corrupted_dir, table, preview
):
    deliveries = plain.deliveries(corrupted_dir, plain.ROW_EXTRACTORS[table][0])
    expected = [
        (d.id, *row) for d in deliveries for row in plain.extract_bronze_rows(d, table)
    ]
    assert_same_rows(preview(spark, corrupted_dir).drop("record_no"), expected)


def test_large_fields_and_deliveries_load_without_truncation(spark, tmp_path):
    text = 'a "b",\r\n' * 100_000
    quoted = '"' + text.replace('"', '""') + '"'
    files = [
        make_csv_body(
            VALID_CSV_LINE.replace("TRAY", quoted),
            *[VALID_CSV_LINE] * 30_000,
            header=CSV_HEADER,
        )
    ]
    carts = [make_cart(products=[make_product(title=text)]), *[make_cart()] * 10_000]
    landing_dir = write_tables(
        tmp_path,
        retail_files=make_landing_rows(files),
        cart_responses=make_landing_rows([json.dumps({"carts": carts})]),
    )
    description_counts_df = (
        load.load_online_retail(spark, landing_dir).groupBy("Description").count()
    )
    assert_same_rows(description_counts_df, [(text, 1), ("TRAY", 30_000)])
    title_counts_df = (
        load.load_cart_products(spark, landing_dir).groupBy("title").count()
    )
    assert_same_rows(title_counts_df, [(text, 1), ("Tin Tray", 10_000)])
