"""Tests for near-duplicate grouping against exact, all-pairs Jaccard similarity."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_words,
    generate_prose,
    words_of,
)
from tests.support.tables import assert_same_rows, create_df, to_tuples
from tillhouse.llm import queries
from tillhouse.llm.minhash import MinHash
from tillhouse.llm.near_duplicates import find_near_duplicates


def _make_numbered_words(prefix: str, start: int, end: int) -> str:
    return " ".join(f"{prefix}{number}" for number in range(start, end))


def test_sample_groups_match_brute_force(spark, sample_dir, sample_texts):
    expected = plain.expected_near_duplicates(sample_texts)
    assert not all(is_kept for *_, is_kept in expected)
    assert_same_rows(queries.near_duplicate_groups(spark, sample_dir), expected)


def test_skewed_buckets_transitive_matches_and_threshold_cases_match_brute_force(
    spark, large_scale_plans
):
    base_text = generate_prose(1, 120)
    shared_passage = generate_prose(2, 90)
    chain_words = words_of(generate_prose(3, 500))
    texts = [
        *(mutate_words(base_text, seed, 1 + seed % 4) for seed in range(80)),
        *(
            f"{shared_passage} {generate_prose(100 + seed, 10 + seed % 25)}"
            for seed in range(60)
        ),
        *(
            f"{shared_passage} {mutate_words(generate_prose(200 + seed // 2, 40), seed, 1)}"
            for seed in range(20)
        ),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 400, 12)),
        *[generate_prose(4, 30)] * 100,
        # Pairs at the threshold (75 of 100 shingles shared) and just below it (74 of 100).
        *(_make_numbered_words("at", 0, 104), _make_numbered_words("at", 0, 79)),
        *(_make_numbered_words("below", 0, 104), _make_numbered_words("below", 0, 78)),
    ]
    ids = np.random.default_rng(0).permutation(len(texts)).tolist()
    texts_by_id = dict(zip((doc_id - 50 for doc_id in ids), texts))
    result_df = find_near_duplicates(
        documents(spark, texts_by_id.items()), tile=8, check=4
    )
    assert_same_rows(result_df, plain.expected_near_duplicates(texts_by_id))


def test_matches_pairs_when_neither_document_is_the_bucket_centre(spark):
    # With one single-row band, pairs collide only in the LSH bucket of the shared passage.
    shared_passage = generate_prose(5, 300)
    texts = [
        f"{shared_passage} {mutate_words(generate_prose(300 + n // 2, 70), n, 1)}"
        for n in range(40)
    ]
    minhash = MinHash(bands=1, rows=1)
    batch = pa.record_batch({"doc_id": range(40), "text": texts})
    buckets = next(minhash.sketch([batch]))["buckets"].to_pylist()
    texts_by_id = {
        n: text
        for n, text in enumerate(texts)
        if buckets[n] == max(buckets, key=buckets.count)
    }
    assert len(texts_by_id) > 20
    result_df = find_near_duplicates(
        documents(spark, texts_by_id.items()), minhash, tile=8, check=4
    )
    assert_same_rows(result_df, plain.expected_near_duplicates(texts_by_id))


def test_edge_case_rows(spark):
    texts_by_id = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS[:3],
                mutate_words(EDGE_CASE_TEXTS[7], 0, 500),
                "é",
                "É",
            ]
        )
    )
    expected = plain.expected_near_duplicates(texts_by_id)
    result_df = find_near_duplicates(
        documents(spark, [*texts_by_id.items(), (4, "ONE"), (None, "one")])
    )
    assert_same_rows(result_df, [*expected, (4, 1, 3, False), (None, 1, None, True)])


def test_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_jaccard_estimates_are_unbiased_and_match_between_sql_and_numpy(spark):
    minhash = MinHash()
    overlaps = [0, 100, 200, 300, 400] * 40
    texts = [
        _make_numbered_words(f"p{pair}w", start, start + 404)
        for pair, overlap in enumerate(overlaps)
        for start in (0, 400 - overlap)
    ]
    sketches = minhash.sketch(
        [pa.record_batch({"doc_id": range(len(texts)), "text": texts})]
    )
    signatures = np.concatenate(
        [minhash.signatures(batch["signature"]) for batch in sketches]
    )
    estimates = minhash.estimates(signatures[::2], signatures[1::2]).diagonal()
    errors = estimates - [overlap / (800 - overlap) for overlap in overlaps]
    assert abs(errors.mean()) < 0.01 and errors.std() < 0.04

    int64_signatures = signatures.view(np.int64).tolist()
    pairs_df = create_df(
        spark,
        "a array<long>, b array<long>",
        zip(int64_signatures[::2], int64_signatures[1::2]),
    )
    sql_estimates = [
        value
        for (value,) in to_tuples(
            pairs_df.select(minhash.estimate(F.col("a"), F.col("b")))
        )
    ]
    assert sql_estimates == pytest.approx(estimates)
