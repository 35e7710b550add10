"""Tests for line-window deduplication against a sequential, single-pass reference."""

from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    generate_prose,
    records,
)
from tests.support.tables import assert_same_rows, get_query_plan
from tillhouse.llm import queries
from tillhouse.llm.line_dedup import remove_repeated_lines


def test_sample_texts_match_brute_force(spark, sample_dir, sample_texts):
    expected = plain.expected_line_dedup(sample_texts)
    assert any(removed for _, removed in expected.values())
    result_df = queries.deduplicated_lines(spark, sample_dir).select(
        "doc_id", "text", "n_removed"
    )
    assert "ShuffledHashJoin" in get_query_plan(result_df)
    assert_same_rows(
        result_df, [(d, text, len(removed)) for d, (text, removed) in expected.items()]
    )


def test_overlapping_windows_and_edge_case_rows(spark, large_scale_plans):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\nb\nc\nd\ne",
        "x\n a\n\nb\t\nc\r\ny\nc\nd\ne\n",
        "a\nb",
        "a\nb\nz\nd\ne",
        "ab\nc\nd",
        "same\n" * 6,
        *(f"{generate_prose(n, 24)}\nHome\nAbout\nContact" for n in range(200)),
        EDGE_CASE_TEXTS[7],
    ]
    expected = plain.expected_line_dedup(dict(enumerate(texts)))
    actual = index_by_id(remove_repeated_lines(documents(spark, texts).repartition(5)))
    assert actual[10]["text"] == "x\n\ny\n" and actual[10]["n_lines"] == 10
    assert {
        d: (r["text"], plain.expand_spans(r["removed"])) for d, r in actual.items()
    } == expected


def test_identical_rows_count_as_one_document_and_null_ids_sort_last(spark):
    rows = [
        (None, "a\nb\nc\nd"),
        (5, "a\nb\nc"),
        (5, "a\nb\nc"),
        (6, "p\nq\nr"),
        (6, "p\nq\nr\n"),
    ]
    actual = records(remove_repeated_lines(documents(spark, rows)))
    removed_counts = [(row["doc_id"], row["n_removed"]) for row in actual]
    assert_same_rows(removed_counts, [(None, 3), (5, 0), (5, 0), (6, 0), (6, 3)])


def test_empty_input(spark):
    assert remove_repeated_lines(documents(spark, [])).isEmpty()
