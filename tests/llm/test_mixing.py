"""Tests that source mixing meets its targets with full epochs, then quality-weighted sampling."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    records,
    with_conflicting_columns,
    words_of,
)
from tests.support.tables import assert_same_rows, create_df, get_query_plan
from tillhouse.llm import mixing, queries
from tillhouse.llm.columns import word_count

SIZED_DOCUMENTS_SCHEMA = "doc_id long, source string, words long, good double"


def _assert_meets_targets(
    rows: list[dict], weights: dict | None = None, budget: float = 1
) -> None:
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row["source"]].append(row)
    sorted_sources = sorted(rows_by_source, key=lambda name: (name is None, name))
    weights = weights or {
        name: 1 + index % 3 for index, name in enumerate(sorted_sources)
    }
    sizes = {
        name: sum(row["size"] for row in source_rows)
        for name, source_rows in rows_by_source.items()
    }
    for name, target in plain.expected_source_targets(sizes, weights, budget).items():
        source_rows = rows_by_source[name]
        assert all(row["target"] == pytest.approx(target) for row in source_rows)
        assert all(row["source_size"] == sizes[name] for row in source_rows)
        assert all(
            row["taken"] == row["copies"] * row["size"] <= 3 * row["size"]
            for row in source_rows
        )
        assert (
            max(row["copies"] for row in source_rows)
            - min(row["copies"] for row in source_rows)
            <= 1
        )
        size_by_id = Counter()
        for row in source_rows:
            size_by_id[row["doc_id"]] += row["size"]
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(size_by_id.values()) / 2 + 1e-6
        )


def test_sample_mix_meets_targets_without_python_udfs(spark, sample_dir, sample_texts):
    result_df = queries.source_mix(spark, sample_dir)
    assert not re.search("Python|Arrow|Pandas", get_query_plan(result_df))
    rows = records(result_df)
    sizes = {doc_id: len(words_of(text)) for doc_id, text in sample_texts.items()}
    assert {row["doc_id"]: row["size"] for row in rows} == sizes
    _assert_meets_targets(rows)


def test_epoch_caps_cascade_and_mix_is_independent_of_partitioning(
    spark, large_scale_plans
):
    counts = {"hot": 900, "Z": 3, "a": 30, "\uffff": 60, "😀": 90, "": 10, None: 40}
    sources = [name for name, count in counts.items() for _ in range(count)]
    docs = create_df(
        spark,
        SIZED_DOCUMENTS_SCHEMA,
        [(n, name, 1 + n % 50, 1.0) for n, name in enumerate(sources)],
    )

    def build_plan(df):
        return mixing.plan_mix(
            df, queries.SOURCE_WEIGHTS, F.col("words"), F.col("good")
        )

    baseline = build_plan(docs).toArrow()
    rows = baseline.to_pylist()
    assert (
        2
        <= len(
            {row["source"] for row in rows if row["target"] == 3 * row["source_size"]}
        )
        < 7
    )
    _assert_meets_targets(rows)
    assert_same_rows(build_plan(docs.repartition(5)), baseline)


def test_sampling_favors_higher_quality_and_excludes_unweighted_sources(spark):
    rows = [
        (n, "web" if n < 4000 else "spam", 1, 1.0 + 3 * (n % 2)) for n in range(5000)
    ]
    weights = mixing.weights_by_source({"web": 0.5})
    plan_df = mixing.plan_mix(
        create_df(spark, SIZED_DOCUMENTS_SCHEMA, rows),
        weights,
        F.col("words"),
        F.col("good"),
        0.08,
    )
    plan_rows = records(plan_df)
    _assert_meets_targets(plan_rows, {"web": 0.5, "spam": 0}, budget=0.08)
    counts_by_quality = Counter(row["good"] for row in plan_rows if row["copies"])
    assert 2.8 < counts_by_quality[4.0] / counts_by_quality[1.0] < 5


def test_edge_case_rows_are_planned_and_replicated_unchanged(spark):
    rows = [(n, f"s{n}", text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(3, "s3", "one"), (None, None, "no id"), (None, None, "12 34")]
    docs = with_conflicting_columns(
        create_df(spark, "doc_id long, source string, text string", rows)
    )
    quality = F.when(F.col("doc_id") != 4, mixing.prose_ratio("text"))
    mix_args = queries.SOURCE_WEIGHTS, word_count("text"), quality
    plan_rows = records(mixing.plan_mix(docs, *mix_args))
    assert len(plan_rows) == len(rows)
    _assert_meets_targets(plan_rows)

    mixed_df = mixing.mix_sources(docs, *mix_args)
    assert mixed_df.columns == docs.columns
    expected = [
        (r["doc_id"], r["text"], "clash") for r in plan_rows for _ in range(r["copies"])
    ]
    assert_same_rows(mixed_df.select("doc_id", "text", "size"), expected)


def test_source_with_null_ids_meets_target_within_tolerance(spark):
    docs = create_df(
        spark,
        SIZED_DOCUMENTS_SCHEMA,
        [(None, "web", size, 1.0) for size in range(1, 201)],
    )
    plan_df = mixing.plan_mix(
        docs, queries.SOURCE_WEIGHTS, F.col("words"), F.col("good"), 0.5
    )
    rows = records(plan_df)
    assert sum(row["taken"] for row in rows) == pytest.approx(
        rows[0]["target"], abs=100
    )


def test_empty_input(spark):
    empty_df = create_df(spark, SIZED_DOCUMENTS_SCHEMA, [])
    assert mixing.mix_sources(
        empty_df, queries.SOURCE_WEIGHTS, F.col("words"), F.lit(1)
    ).isEmpty()
