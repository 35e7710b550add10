"""Token files store exactly the tokenizer's IDs, in order, and can be memory-mapped without Spark."""

import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose, records
from tests.support.tables import assert_same_rows
from tillhouse.llm import queries
from tillhouse.llm.encoding import Encoder
from tillhouse.llm.token_files import read_token_files, write_token_files

TEXT_FRAGMENTS = [*"aZ1.' \n\t\x0b\x1c\u0085\u00a0\u0301\u030cΣİ漢😀", "'s", "'ll"]
TEXT_FRAGMENTS += ["<|endoftext|>", "\u1112", "\u1161"]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    tokenizer_json = Path(plain.get_tokenizer_path(request.param)).read_text(
        encoding="utf-8"
    )
    encoder = Encoder(tokenizer_json, "<u2", remembered=20)
    assert encoder.word_by_word == request.param.startswith("word")
    return encoder, Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_word_cache_does_not_change_token_ids(encoders, texts):
    encoder, tokenizer = encoders
    ids, counts = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert (ids.tolist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_retained_memory_is_bounded_for_text_without_spaces(encoders):
    tracemalloc.start()
    for i in range(10):
        encoders[0].encode(pa.array([f"{i}{'漢字' * 5_000}"]))
    retained_bytes, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert retained_bytes < 30_000


def test_sample_offsets_and_checksums(
    spark, sample_dir, sample_texts, large_scale_plans
):
    expected = plain.expected_token_offsets(list(sample_texts.items()))
    assert_same_rows(queries.token_offsets(spark, sample_dir), expected)


@pytest.mark.parametrize(("end_id", "dtype"), [(1, "<u2"), (70_000, "<u4")])
def test_edge_case_rows_round_trip_as_flat_files(
    spark, tmp_path, large_scale_plans, end_id, dtype
):
    texts = (
        [*EDGE_CASE_TEXTS, *(generate_prose(seed, 30) for seed in range(40))]
        if end_id == 1
        else ["a", "b"]
    )
    rows = [(None, "no id"), (-5, "twice"), (-5, "twice"), *enumerate(texts)]
    output_dir = tmp_path / "token files"
    shuffled_df = documents(spark, rows[::-1]).repartition(3)
    manifest = records(
        write_token_files(
            shuffled_df, str(output_dir), plain.get_tokenizer_path(), end_id
        )
    )
    # Simulate an orphaned file from a failed task.
    (output_dir / "shard-000000-lost.tokens").write_bytes(b"\xff" * 8)

    tokenizer = Tokenizer.from_file(plain.get_tokenizer_path())
    expected = [
        [*tokenizer.encode(t or "", add_special_tokens=False).ids, end_id]
        for _, t in rows
    ]
    actual = sorted(
        records(read_token_files(spark, str(output_dir))), key=lambda row: row["start"]
    )
    assert [row["doc_id"] for row in actual] == [doc_id for doc_id, _ in rows]
    assert [row["ids"] for row in actual] == expected
    assert [row["start"] for row in actual] == np.cumsum([0, *map(len, expected)])[
        :-1
    ].tolist()

    assert len(manifest) > 1
    token_ids, start_offsets = [], []
    for shard in sorted(manifest, key=lambda shard: shard["shard"]):
        assert (shard["base"], shard["dtype"]) == (len(token_ids), dtype)
        token_ids += np.memmap(
            output_dir / f"{shard['name']}.tokens", dtype, "r"
        ).tolist()
        offsets = np.memmap(output_dir / f"{shard['name']}.offsets", "<u8", "r")
        start_offsets += (offsets[:-1] + shard["base"]).tolist()
    assert token_ids == sum(expected, []) and start_offsets == [
        row["start"] for row in actual
    ]


def test_pack_tokens_handles_empty_input_and_rejects_overwrite(spark, tmp_path):
    output_dir = str(tmp_path / "tokens")
    assert queries.pack_tokens(documents(spark, []), output_dir).isEmpty()
    with pytest.raises(FileExistsError):
        queries.pack_tokens(documents(spark, ["again"]), output_dir)
