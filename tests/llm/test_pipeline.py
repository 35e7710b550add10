"""Tests for the corpus pipeline, where each stage consumes the previous stage's full output."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    mutate_words,
    generate_prose,
    records,
    with_conflicting_columns,
)
from tests.support.tables import assert_same_rows, create_df
from tillhouse.storage.scratch import materialize

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_drops_expected_documents_and_keeps_clean_ones(
    spark, sample_dir, sample_items
):
    clean_texts = {n: generate_prose(n, 80) for n in range(30)}
    leaked_text = max((text for _, text in sample_items if text), key=len)
    drops_by_stage = {
        "quality_rules": {
            100: None,
            101: "",
            102: generate_prose(102, 80).replace(" ", "%% "),
        },
        "near_dedup": {103: clean_texts[0], 104: mutate_words(clean_texts[1], 0, 1)},
        "decontamination": {105: f"{generate_prose(105, 80)} {leaked_text}"},
    }
    texts = {
        **clean_texts,
        **{n: text for cases in drops_by_stage.values() for n, text in cases.items()},
    }
    rows = [(n, text, None, [None, "a", "b"][n % 3], None) for n, text in texts.items()]
    docs = with_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, rows))
    input_dtypes = docs.dtypes
    stages = dict(corpus_pipeline.STAGES)
    assert list(stages) == [*drops_by_stage, "source_mixing", "token_files"]

    for name, cases in drops_by_stage.items():
        docs = materialize(stages[name](spark, docs, sample_dir))
        texts = {n: text for n, text in texts.items() if n not in cases}
        assert docs.dtypes == input_dtypes
        assert_same_rows(docs.select("doc_id", "text"), texts.items())

    docs = materialize(stages["source_mixing"](spark, docs, sample_dir))
    mixed_rows = records(docs)
    assert docs.dtypes == input_dtypes
    assert Counter(row["source"] for row in mixed_rows) == {"a": 5, "b": 10, None: 15}
    expected = plain.expected_token_offsets(
        [(row["doc_id"], row["text"]) for row in mixed_rows]
    )
    assert_same_rows(stages["token_files"](spark, docs, sample_dir), expected)


def test_every_stage_handles_edge_case_rows_and_empty_input(spark, sample_dir):
    rows = [(n, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(20, generate_prose(1, 40), "en", "a", 0)] * 2 + [
        (None, generate_prose(2, 40), None, "a", None)
    ]
    docs = with_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, rows))
    # near_dedup drops "ONE" as a duplicate of "one".
    expected_counts = {
        "quality_rules": 4,
        "near_dedup": 11,
        "decontamination": 12,
        "token_files": 12,
    }
    for name, stage in corpus_pipeline.STAGES:
        id_counts = Counter(
            row["doc_id"] for row in records(stage(spark, docs, sample_dir))
        )
        if name == "source_mixing":
            assert (id_counts[20], id_counts[None]) == (6, 3)
        else:
            assert (id_counts.total(), id_counts[20], id_counts[None]) == (
                expected_counts[name],
                2,
                1,
            )
        assert stage(spark, docs.limit(0), sample_dir).isEmpty()


def test_sample_is_filtered_deduplicated_decontaminated_and_tokenized(
    spark, sample_dir, sample_texts, sample_items
):
    token_index = corpus_pipeline.run(spark, sample_dir).toArrow()
    rows = [
        (doc_id, sample_texts[doc_id]) for doc_id in token_index["doc_id"].to_pylist()
    ]
    assert_same_rows(token_index, plain.expected_token_offsets(rows))
    output_texts = dict(rows)
    assert len(output_texts) > len(sample_texts) / 3
    assert not any(
        plain.expected_base_metrics(text)[-1] for text in output_texts.values()
    )
    assert all(is_kept for *_, is_kept in plain.expected_near_duplicates(output_texts))
    assert not any(
        matches
        for _, matches, _ in plain.expected_contamination(
            output_texts, sample_items
        ).values()
    )


def test_restart_resumes_after_last_committed_stage(
    spark, sample_dir, sample_texts, warehouse, monkeypatch, tmp_path
):
    def fail_stage(*_):
        raise InterruptedError

    def run_pipeline(first_stage, last_stage, input_dir=sample_dir):
        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [("filtered", first_stage), ("packed", last_stage)],
        )
        return corpus_pipeline.run_with_checkpoints(spark, input_dir, warehouse.root)

    with pytest.raises(InterruptedError):
        run_pipeline(corpus_pipeline.quality_rules, fail_stage)
    retained_ids = [row["doc_id"] for row in records(warehouse.read("filtered"))]
    expected = plain.expected_token_offsets(
        [(doc_id, sample_texts[doc_id]) for doc_id in retained_ids]
    )
    assert 0 < len(retained_ids) < len(sample_texts)
    assert_same_rows(run_pipeline(fail_stage, corpus_pipeline.token_files), expected)
    assert_same_rows(run_pipeline(fail_stage, fail_stage), expected)

    create_df(spark, DOCUMENTS_SCHEMA, []).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    with pytest.raises(ValueError, match="holds the stages of"):
        run_pipeline(fail_stage, fail_stage, str(tmp_path))
