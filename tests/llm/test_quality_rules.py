"""Tests for quality ledger metrics and rule bitmasks, and the policies and ablations using them."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    generate_prose,
    records,
    words_of,
)
from tests.support.tables import assert_same_rows, get_query_plan, read_rows
from tillhouse.llm import queries
from tillhouse.llm.quality_rules import (
    BASE_POLICY,
    RULE_BITS,
    RULES,
    STANDARD_POLICY,
    STRICT_POLICY,
    ablate,
    apply_policy,
    build_ledger,
    drop_rejected,
    update_ledger,
)
from tillhouse.storage.scratch import materialize

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
CLEAN_TEXT = generate_prose(0, 120)
FAILING_TEXT_BY_RULE = {
    "too_short": generate_prose(1, 19),
    "repeated_passages": f"{CLEAN_TEXT} {CLEAN_TEXT}",
    "symbols": CLEAN_TEXT.replace(" ", "# "),
    "repeated_line_text": generate_prose(2, 60, per_line=3).replace(
        "\n", "\nSign up for our letter.\n"
    ),
    "few_letters": " ".join(map(str, range(1000, 1100))),
    "odd_word_length": " ".join(word * 5 for word in words_of(CLEAN_TEXT)),
    "shouting": CLEAN_TEXT.upper(),
    "stutter": " ".join(f"{word} {word}" for word in words_of(CLEAN_TEXT)),
    "one_word_dominates": CLEAN_TEXT.replace(" ", " buy "),
    "repeated_lines": CLEAN_TEXT.replace("\n", "\nYes.\n"),
    "few_sentences": CLEAN_TEXT.replace(".", ""),
    "bullets": "• " + CLEAN_TEXT.replace("\n", "\n• "),
    "ellipses": CLEAN_TEXT.replace(".", "..."),
    "too_long": generate_prose(3, 100_001),
}


@pytest.fixture(scope="module")
def ledger(spark):
    return materialize(
        build_ledger(documents(spark, [*FAILING_TEXT_BY_RULE.values(), CLEAN_TEXT]))
    )


def test_sample_metrics_match_brute_force_in_one_pass(spark, sample_dir, sample_texts):
    result_df = queries.quality_ledger(spark, sample_dir)
    expected = [
        (doc_id, *plain.expected_base_metrics(text))
        for doc_id, text in sample_texts.items()
    ]
    assert result_df.columns[:8] == [*BASE_COLUMNS, "base_failed", "kept"]
    assert_same_rows(result_df.select(*BASE_COLUMNS, "base_failed"), expected)
    assert get_query_plan(result_df, "simple").count("MapInArrow") == 1


def test_standard_policy_matches_labels(spark, sample_dir):
    ledger_by_id = index_by_id(queries.quality_ledger(spark, sample_dir))
    assert not any(row["kept"] and row["base_failed"] for row in ledger_by_id.values())
    labels = [
        row for row in read_rows(sample_dir, "labels") if row["quality"] is not None
    ]
    eval_labels = [
        row for row in labels if not ledger_by_id[row["doc_id"]]["base_failed"]
    ]
    num_correct = sum(
        ledger_by_id[row["doc_id"]]["kept"] == row["quality"] for row in eval_labels
    )
    assert num_correct >= 0.98 * len(eval_labels)


def test_edge_case_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        "x\n \nx\n \nx \nx\r\n",
        generate_prose(4, 10),
        generate_prose(4, 10),
    ]
    rows = [*enumerate(texts), (3, "one"), (None, CLEAN_TEXT)]
    result_df = build_ledger(documents(spark, rows)).select(
        *BASE_COLUMNS, BASE_POLICY.rejects()
    )
    assert_same_rows(
        result_df,
        [(doc_id, *plain.expected_base_metrics(text)) for doc_id, text in rows],
    )


def test_each_rule_sets_its_bit_and_policies_apply_the_bitmask(ledger):
    assert list(FAILING_TEXT_BY_RULE) == list(RULES)
    strict = index_by_id(apply_policy(ledger, STRICT_POLICY))
    standard = index_by_id(apply_policy(ledger, STANDARD_POLICY))
    for doc_id, rule in enumerate(FAILING_TEXT_BY_RULE):
        assert rule in strict[doc_id]["failed_rules"] and not strict[doc_id]["kept"]
        assert standard[doc_id]["kept"] == (rule not in STANDARD_POLICY.rules)
    clean_row = strict[len(FAILING_TEXT_BY_RULE)]
    assert (clean_row["failed_bits"], clean_row["kept"], clean_row["policy"]) == (
        0,
        True,
        "strict-1",
    )


def test_ablations_match_applying_the_modified_policy(ledger):
    rows = records(ledger)

    def get_passing_rows(rules):
        return [
            row
            for row in rows
            if not any(row["failed_bits"] & RULE_BITS[rule] for rule in rules)
        ]

    for rule, ablation in index_by_id(ablate(ledger), "rule").items():
        without_rule, with_rule = get_passing_rows(
            {*STANDARD_POLICY.rules} - {rule}
        ), get_passing_rows({*STANDARD_POLICY.rules, rule})
        dropped_by_rule = [row for row in without_rule if row not in with_rule]
        assert ablation["enforced"] == (rule in STANDARD_POLICY.rules)
        assert ablation["n_failed"] == len(rows) - len(get_passing_rows([rule]))
        assert ablation["n_decided"] == len(dropped_by_rule)
        assert ablation["words_decided"] == sum(
            row["n_words"] for row in dropped_by_rule
        )
        assert ablation["always_with"] & RULE_BITS[rule]


def test_ledger_missing_a_required_rule_is_rejected_until_updated(ledger):
    evaluated_mask = sum(RULE_BITS[rule] for rule in STANDARD_POLICY.rules)
    masked_columns = {
        name: F.col(name).bitwiseAND(evaluated_mask)
        for name in ("failed_bits", "evaluated_bits")
    }
    stale_ledger = materialize(ledger.withColumns(masked_columns))
    policy_results = [
        apply_policy(df, STANDARD_POLICY).select("doc_id", "kept")
        for df in (stale_ledger, ledger)
    ]
    assert_same_rows(*policy_results)
    for failing_df in (apply_policy(stale_ledger, STRICT_POLICY), ablate(stale_ledger)):
        with pytest.raises(PySparkException, match="update_ledger"):
            failing_df.collect()
    assert_same_rows(update_ledger(stale_ledger), ledger)
    assert_same_rows(update_ledger(ledger), ledger)


def test_drop_rejected_preserves_all_columns_of_clean_rows(spark):
    docs = documents(
        spark,
        [(1, CLEAN_TEXT), (1, CLEAN_TEXT), (2, None), (None, "short"), (1, "short")],
    )
    docs = docs.selectExpr(
        "*", "NULL AS failed_bits", "map('a', current_date()) AS `odd.name`"
    )
    assert_same_rows(drop_rejected(docs), docs.filter("doc_id = 1 AND text != 'short'"))
    assert "Exchange" not in get_query_plan(drop_rejected(docs))


def test_empty_input(spark):
    ledger = build_ledger(documents(spark, []))
    assert apply_policy(ledger).isEmpty()
    assert [row["n_failed"] for row in records(ablate(ledger))] == [0] * len(RULES)
