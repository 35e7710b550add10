"""Queries that run the operators with production settings on the full tables of a data directory.

A data directory contains ``documents``, ``benchmark``, ``labels``, ``pages`` and ``conversations``,
each as ``<table>.parquet``. Long values are reported as digests, so that runs are cheap to
compare.
"""

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import chat, mixing, quality_rules, secret_scan, warc_reader
from tillhouse.llm.columns import text_hash, select_text_columns, word_count
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.line_dedup import remove_repeated_lines
from tillhouse.llm.near_duplicates import find_near_duplicates
from tillhouse.llm.quality_classifier import classify
from tillhouse.llm.token_files import read_token_files, write_token_files
from tillhouse.llm.warc_writer import write_packages
from tillhouse.operators.lookup import estimate_size_bytes
from tillhouse.sources.tables import get_plain_table_path
from tillhouse.storage.scratch import materialize, new_scratch_path

SOURCE_WEIGHTS = mixing.round_robin_weights([1, 2, 3])
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1

_MIN_SPLIT_BYTES = 4 << 20
_log = logging.getLogger(__name__)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a full table from the data directory."""
    return spark.read.parquet(get_plain_table_path(data_dir, table))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all documents into enough partitions to use every core."""
    return _repartition_if_small(read_table(spark, data_dir, "documents"), "doc_id")


def _repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` only if the table is too small to give every core an input split."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores, key)
        if estimate_size_bytes(df) < cores * _MIN_SPLIT_BYTES
        else df
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near duplicates at 75% similarity of five-word shingles, and flag which to keep."""
    return find_near_duplicates(read_documents(spark, data_dir))


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, failure bits, and base and standard policy results."""
    ledger = quality_rules.build_ledger(read_documents(spark, data_dir))
    ledger = ledger.withColumn("base_failed", quality_rules.BASE_POLICY.rejects())
    results = quality_rules.apply_policy(ledger)
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    leading_columns = ["doc_id", *metric_columns, "base_failed", "kept"]
    return results.select(*leading_columns, *results.drop(*leading_columns).columns)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest for base kinds.

    Each row gets the spans of its own text, even if its id is null or duplicated.
    """
    documents = read_documents(spark, data_dir)
    # Wrap the join key in a struct so that null ids compare as equal.
    join_key = F.struct("doc_id", "version").alias("document")
    secrets_by_doc = secret_scan.find_secrets(documents, versioned=True).groupBy(
        join_key
    )
    sorted_spans = F.sort_array(
        F.collect_list(F.struct("start", "rule", "kind", "end"))
    )
    document_keys = select_text_columns(documents, version=text_hash()).select(
        "doc_id", join_key
    )
    joined = document_keys.join(
        secrets_by_doc.agg(sorted_spans.alias("found")), "document", "left"
    )
    all_spans = F.coalesce("found", F.array())
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter(all_spans, lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    return joined.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(all_spans).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document match benchmark 10-grams, and from which items."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        F.to_json("spans").alias("spans"),
    )


def token_offsets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as token files, and report each document's offset and checksum."""
    return pack_tokens(read_table(spark, data_dir, "documents"), output_dir)


def pack_tokens(
    documents: DataFrame,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token files, and read back ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    Files are written to ``output_dir``, which defaults to a new path in the shared scratch
    directory. ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    spark = documents.sparkSession
    output_path = output_dir or new_scratch_path(spark, "tokens")
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_token_files(documents, output_path, tokenizer_path, EOS_TOKEN_ID)
    _log.info("The token files are in %s.", output_path)
    tokens = read_token_files(spark, output_path, packed=True)
    return tokens.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format all conversations, and summarize their texts and loss masks."""
    return describe_chats(
        chat.format_conversations(read_table(spark, data_dir, "conversations"))
    )


def describe_chats(examples: DataFrame) -> DataFrame:
    """Parse formatted chats, and return counts and digests of their turns and loss-span text."""
    turns = chat.parse_turns(F.col("formatted"))
    loss_text = F.array_join(
        chat.extract_span_texts(F.col("formatted"), F.col("loss_spans")), ""
    )
    lines = F.transform(
        "turns", lambda turn: F.format_string("%s\n%s\n", turn.role, turn.text)
    )
    return examples.withColumns({"turns": turns, "trained": loss_text}).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        F.size("attachments").cast("long").alias("n_attachments"),
        "attachment_tokens",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how many words to take from each document, with round-robin source weights 1, 2, 3."""
    doc_stats = read_documents(spark, data_dir).select(
        "doc_id",
        "source",
        word_count("text").alias("size"),
        mixing.prose_ratio("text").alias("quality"),
    )
    plan = mixing.plan_mix(
        materialize(doc_stats), SOURCE_WEIGHTS, F.col("size"), F.col("quality")
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove three-line sequences that appeared earlier in the corpus from each document."""
    cleaned = remove_repeated_lines(read_documents(spark, data_dir))
    return cleaned.withColumn("removed", F.to_json("removed"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, learned from ``labels``.

    These documents have no URL, so the source is used as the host and the language as the
    path.
    """
    labels = read_table(spark, data_dir, "labels")
    return classify(
        read_documents(spark, data_dir), labels, F.col("source"), F.col("lang")
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages as packaged WARC records, then read back and summarize each record."""
    output_path = output_dir or new_scratch_path(spark, "archives")
    write_packages(
        _repartition_if_small(read_table(spark, data_dir, "pages"), "page_id"),
        output_path,
    )
    index = warc_reader.read_index(warc_reader.list_packages(spark, output_path))
    return warc_reader.describe_payloads(warc_reader.read_records(index))
