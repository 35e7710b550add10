"""End-to-end CLI tests, from Parquet input tables to output directories."""

from collections import Counter
from os import environ

import pytest

from tests.llm.corpus import index_by_id, mutate_words, generate_prose, records
from tests.support.tables import create_df, to_tuples
from tillhouse.llm.cli import main
from tillhouse.llm.queries import TOKENIZER_FILE
from tillhouse.llm.token_files import read_token_files

CLEAN_TEXTS = {n: generate_prose(n, 80) for n in range(8)}
LEAKED_PASSAGE = generate_prose(50, 20)
TEXTS = {
    **CLEAN_TEXTS,
    10: "short",
    11: mutate_words(CLEAN_TEXTS[0], 0, 1),
    12: f"{generate_prose(12, 80)} {LEAKED_PASSAGE}",
}


@pytest.fixture
def table(spark, tmp_path):
    def write_table(name, schema, rows):
        create_df(spark, schema, rows).write.parquet(str(tmp_path / name))
        return str(tmp_path / name)

    return write_table


@pytest.fixture
def corpus(table):
    rows = [
        (n, text, "ab"[n % 2], f"https://x.example/{n}") for n, text in TEXTS.items()
    ]
    return table("corpus", "doc_id long, text string, source string, url string", rows)


@pytest.fixture
def run(spark, tmp_path):
    def run_command(command, input_path, *options):
        main([command, input_path, str(tmp_path / command), *options])
        return str(tmp_path / command)

    return run_command


def test_commands_chain_from_documents_to_tokens(spark, run, table, corpus):
    benchmark_path = table(
        "benchmark", "item_id long, text string", [(1, LEAKED_PASSAGE)]
    )
    clean_path = run(
        "decontaminate",
        run("dedup", run("filter", corpus)),
        "--benchmark",
        benchmark_path,
    )
    assert index_by_id(spark.read.parquet(clean_path)).keys() == CLEAN_TEXTS.keys()
    mixed_path = run("mix", clean_path, "--weight", "a=3", "--others", "1")
    tokenizer_path = f"{environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    tokens_path = run(
        "tokenize", mixed_path, "--tokenizer", tokenizer_path, "--end-id", "1"
    )
    packed_rows = records(read_token_files(spark, tokens_path))
    assert Counter("ab"[row["doc_id"] % 2] for row in packed_rows) == {"a": 6, "b": 2}


def test_quality_reports(spark, run, table, corpus):
    ablation_path = run("ablate", run("ledger", corpus), "--policy", "base-1")
    assert (
        index_by_id(spark.read.parquet(ablation_path), "rule")["too_short"]["n_decided"]
        == 1
    )
    labels_path = table(
        "labels", "doc_id long, quality int", [(n, int(n != 10)) for n in TEXTS]
    )
    scores_df = spark.read.parquet(run("score", corpus, "--labels", labels_path))
    assert to_tuples(scores_df.filter("NOT kept").select("doc_id", "host")) == [
        (10, "x.example")
    ]


def test_detects_secrets_after_line_deduplication(spark, run, table):
    # This is a dummy password for testing.
    rows = [(n, f"password=madeup1\nb\nc\n{n}") for n in (1, 2)]
    deduplicated_path = run(
        "dedup-lines", table("texts", "doc_id long, text string", rows)
    )
    assert to_tuples(spark.read.parquet(run("secrets", deduplicated_path))) == [
        (1, "assign", 0, 0, 16)
    ]


def test_splits_conversations_into_examples(spark, run, table):
    # These turns are synthetic test data.
    rows = [(1, turn, "user", "hello") for turn in range(5)]
    turns_path = table(
        "turns", "conv_id long, turn long, role string, text string", rows
    )
    assert (
        spark.read.parquet(run("chat", turns_path, "--turns-per-example", "2")).count()
        == 3
    )


def test_unarchive_filters_pages_by_url_prefix(spark, run, table):
    rows = [
        (1, "https://a.example/", "<p>a</p>"),
        (2, "https://b.example/", "<p>b</p>"),
    ]
    archive_path = run(
        "archive", table("pages", "page_id long, url string, html string", rows)
    )
    result_df = spark.read.parquet(
        run("unarchive", archive_path, "--url-prefix", "https://b.")
    )
    assert to_tuples(result_df.select("page_id", "payload")) == [(2, b"<p>b</p>")]


def test_rejects_existing_output_path(spark, corpus):
    with pytest.raises(SystemExit):
        main(["filter", corpus, corpus])
    assert spark.read.parquet(corpus).count() == len(TEXTS)
