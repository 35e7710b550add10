"""Turn raw documents into training tokens: filter, deduplicate, decontaminate, mix and pack.

Each stage takes a SparkSession, the previous stage's output and the data directory. Every stage
except the last preserves its input columns, and empty input produces empty output. Identical rows
are kept or dropped together, and a row with a null ``doc_id`` is never treated as a duplicate.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm import mixing, queries
from tillhouse.llm.columns import word_count
from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.near_duplicates import drop_near_duplicates
from tillhouse.llm.quality_rules import drop_rejected
from tillhouse.storage import files
from tillhouse.storage.scratch import materialize, materialize_result
from tillhouse.storage.warehouse import Warehouse

# Spark config key for the token output directory, which must be new. Defaults to a scratch path.
TOKENS_DIR_CONF_KEY = "spark.tillhouse.tokens.dir"


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the standard quality policy, including null and empty texts."""
    return drop_rejected(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate group. Null and empty texts never match."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with the benchmark. Null texts are kept."""
    return drop_contaminated(docs, queries.read_table(spark, sf_dir, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times to match source weights. Null counts as a source."""
    size = word_count("text")
    quality = mixing.prose_ratio("text")
    return mixing.mix_sources(docs, queries.SOURCE_WEIGHTS, size, quality)


def token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write every row, including duplicates, as token IDs and return an index of the output.

    A null text is encoded as just the end-of-document token.
    """
    return queries.pack_tokens(docs, spark.conf.get(TOKENS_DIR_CONF_KEY, None))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("source_mixing", source_mixing),
    ("token_files", token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""

    def apply_stages() -> DataFrame:
        docs = queries.read_documents(spark, sf_dir)
        for _, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir))
        return docs

    return materialize_result(spark, apply_stages)


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, warehouse_dir: str
) -> DataFrame:
    """Like ``run``, but commit each result to a persistent table named after its stage.

    After a failure, the same call resumes after the last committed stage. The input must not
    change between runs, and a warehouse initialized from another input directory is rejected. If
    the run failed while writing token files, set ``TOKENS_DIR_CONF_KEY`` to a new directory.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    corpus_path = files.qualify_path(spark, sf_dir)
    docs = queries.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        with warehouse.commit() as commit:
            if commit.marks.setdefault("corpus", corpus_path) != corpus_path:
                raise ValueError(
                    f"{warehouse_dir} holds the stages of {commit.marks['corpus']}"
                )
            if name not in commit.tables:
                commit.replace(name, stage(spark, docs, sf_dir))
        docs = commit.read(name)
    return docs
