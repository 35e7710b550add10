"""JSON exceeding VARIANT limits must load or raise an explicit error, never report ``not_json``."""

import json

import pytest
from pyspark.sql import functions as F

from tests.support import plain
from tests.support.awkward import (
    make_cart,
    make_carts_body,
    make_landing_rows,
    make_user,
    make_users_body,
)
from tests.support.tables import (
    assert_same_rows,
    create_df,
    to_tuples,
    write_files,
    write_tables,
)
from tillhouse.functions import json_text
from tillhouse.plans.bronze import load
from tillhouse.plans.bronze.fetch import build_cart_requests, land_cart_pages
from tillhouse.plans.quality import deliveries, faults


def inject_nested_arrays(body: str, depth: int) -> str:
    return body.replace('"NESTED"', "[" * depth + "]" * depth)


def test_loads_document_larger_than_128_mib(spark, tmp_path):
    body = make_users_body(
        *(make_user(id=user_id, image="x" * 1_000_000) for user_id in range(136))
    )
    users_df = load.load_users(spark, write_files(tmp_path, {"users/large.json": body}))
    assert_same_rows(
        users_df.select("id", F.length("image")), [(n, 1_000_000) for n in range(136)]
    )


def test_long_strings_and_deeply_nested_extra_keys_are_validated_normally(
    spark, tmp_path
):
    nested_body = inject_nested_arrays(
        make_users_body(make_user(id=2, extra="NESTED")), 1_100
    )
    bodies = [
        make_users_body(make_user(id=1, image="x" * 21_000_000)),
        nested_body,
        inject_nested_arrays(make_users_body(make_user(id="3", extra="NESTED")), 1_100),
        nested_body[:-1],
        nested_body.replace('"users"', '"others"'),
    ]
    documents = [
        make_landing_rows([body], first_id=n, run_id=n)[0]
        for n, body in enumerate(bodies)
    ]
    landing_dir = write_tables(tmp_path, user_documents=documents)
    assert_same_rows(load.load_users(spark, landing_dir).select("id"), [(1,), (2,)])
    faults_df = faults.check_user_documents(spark, landing_dir).drop("run_id")
    expected = [
        (2, "users[0].id", "wrong_type"),
        (3, "$", "not_json"),
        (4, "$", "no_array"),
    ]
    assert_same_rows(faults_df, expected)


def test_finds_pagination_metadata_and_extra_keys_despite_oversized_number(
    spark, tmp_path
):
    body = make_carts_body(make_cart(note="LONG"), total=3, skip=0).replace(
        '"LONG"', "1" * 2_000
    )
    landing_dir = write_tables(tmp_path, cart_responses=make_landing_rows([body]))
    write_tables(landing_dir, user_documents=[], retail_files=[])
    paging_df = deliveries.check_cart_paging(spark, landing_dir)
    assert to_tuples(paging_df.select("announced", "missing")) == [(3, 2)]
    unloaded_fields_df = deliveries.find_unloaded_fields(spark, landing_dir).select(
        "path"
    )
    assert_same_rows(unloaded_fields_df, [("carts[].note",), ("skip",), ("total",)])


@pytest.mark.parametrize("limit", ["nesting", "key"])
def test_reports_parser_limit_and_preserves_response_body(spark, warehouse, limit):
    too_deep_body = inject_nested_arrays(
        make_carts_body(make_cart(extra="NESTED")), json_text.MAX_NESTING_DEPTH
    )
    long_key_body = json.dumps({"carts": [], "k" * (json_text.MAX_KEY_LENGTH + 1): 1})
    body = too_deep_body if limit == "nesting" else long_key_body
    requests_df = build_cart_requests(spark, ["https://shop.example/carts"])
    pages_df = land_cart_pages(
        warehouse, requests_df, transport=lambda url: (200, body.encode())
    )
    assert to_tuples(pages_df.select("outcome", "body")) == [("parser_limit", body)]
    with pytest.raises(
        Exception, match="shop.example/carts .* exceeds a limit of the JSON parser"
    ):
        load.load_carts(spark, warehouse.root)


def test_accepts_only_a_single_standard_json_value(spark):
    texts = [
        "{}",
        " [1] ",
        '"a"',
        "",
        "1,2",
        '{},"a":1',
        '1],"a":[2',
        "{}{}",
        "{'a':1}",
        "[NaN]",
    ]
    texts += [
        '["\t"]',
        r'["\x"]',
        "[01]",
        "[1,]",
        '{"a":1',
        '{},"seal":0}',
        "null",
        None,
    ]
    df = create_df(spark, "text string", [[text] for text in texts])
    result_df = df.select("text", json_text.is_single_json_value(F.col("text")))
    assert_same_rows(
        result_df, [(t, plain.parse_json(t) is not plain.INVALID_JSON) for t in texts]
    )
