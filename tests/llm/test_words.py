"""Vectorized word splitting and shingling match the pure-Python reference implementation."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import plain
from tests.llm.corpus import lower_ascii, words_of
from tillhouse.llm.tasks import split_batches
from tillhouse.llm.words import Words

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("abAé😀 \n\t\x00\u00a0", max_size=30), min_size=1, max_size=6
)


@settings(deadline=None)
@given(TEXTS_STRATEGY, st.booleans())
def test_splits_words_on_ascii_whitespace(texts, fold_case):
    column = pa.array(["skipped", *texts], pa.string())[1:]
    words = Words.of(column, fold_case=fold_case)
    expected = [words_of(lower_ascii(text) if fold_case else text) for text in texts]
    assert words.counts.tolist() == list(map(len, expected))
    assert words.strings(np.arange(len(words.ids))).to_pylist() == sum(expected, [])


@settings(deadline=None)
@given(TEXTS_STRATEGY, st.integers(1, 5), st.booleans())
def test_hashes_match_iff_shingles_are_equal(texts, width, keep_short):
    hashes, counts = Words.of(pa.array(texts, pa.string())).shingles(width, keep_short)
    expected = [
        plain.runs(words, min(width, len(words)) if keep_short else width)
        for words in map(words_of, texts)
    ]
    shingles = sum(expected, [])
    assert counts.tolist() == list(map(len, expected))
    assert len(set(zip(shingles, hashes))) == len(set(shingles)) == len(set(hashes))


def test_split_batches_preserves_rows_and_bounds_batch_size():
    texts = ["a" * 6, None, "b" * 6, "c" * 40, "", "d"]
    batches = list(split_batches([pa.record_batch({"text": texts})], "text", size=10))
    assert [batch["text"].to_pylist() for batch in batches] == [
        texts[:3],
        texts[3:4],
        texts[4:],
    ]
