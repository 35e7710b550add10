"""CLI that runs each operator as a job, reading a Parquet table and writing to a new directory.

Commands that filter or mix preserve their input columns, so they can be chained.
"""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import mixing, quality_rules, warc_reader
from tillhouse.llm.chat import format_conversations
from tillhouse.llm.columns import word_count
from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.line_dedup import remove_repeated_lines
from tillhouse.llm.near_duplicates import drop_near_duplicates
from tillhouse.llm.quality_classifier import classify, parse_host_and_path
from tillhouse.llm.secret_scan import find_secrets
from tillhouse.llm.token_files import write_token_files
from tillhouse.llm.warc_writer import write_packages
from tillhouse.session import build_session
from tillhouse.storage import files

# A command returns the DataFrame to write, or None if it writes its own output.
Command = Callable[[SparkSession, Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, failing fast if the output directory already exists."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    spark = build_session()
    if files.exists(spark, options.output):
        parser.error(f"{options.output} exists already")
    if (result_df := options.command(spark, options)) is not None:
        result_df.write.parquet(options.output)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tillhouse.llm", description="Prepare text for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, input_help: str = "doc_id and text"
    ) -> ArgumentParser:
        description = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.add_argument("input", help=f"a table or folder with {input_help}")
        subparser.add_argument("output", help="a new folder")
        subparser.set_defaults(command=command)
        return subparser

    add_command("ledger", _run_ledger)
    for policy_parser in (
        add_command("ablate", _run_ablate, "a stored ledger"),
        add_command("filter", _run_filter),
    ):
        default_policy = quality_rules.STANDARD_POLICY.version
        policy_parser.add_argument(
            "--policy", choices=quality_rules.POLICIES, default=default_policy
        )
    score_parser = add_command("score", _run_score, "doc_id, text and url")
    score_parser.add_argument(
        "--labels", required=True, help="a table of doc_id and quality, 0 or 1"
    )
    add_command("dedup", _run_dedup)
    add_command("dedup-lines", _run_dedup_lines)
    decontaminate_parser = add_command("decontaminate", _run_decontaminate)
    decontaminate_parser.add_argument(
        "--benchmark", required=True, help="a table of item_id and text"
    )
    decontaminate_parser.add_argument(
        "--window", type=int, default=10, help="words; default: %(default)s"
    )
    add_command("secrets", _run_secrets)
    mix_parser = add_command("mix", _run_mix, "doc_id, text and source")
    mix_parser.add_argument(
        "--weight",
        type=_parse_source_weight,
        nargs="+",
        required=True,
        metavar="SOURCE=WEIGHT",
    )
    mix_parser.add_argument(
        "--others", type=float, default=0.0, help="the weight of each other source"
    )
    mix_parser.add_argument(
        "--budget", type=float, default=1.0, help="words to take per word of input"
    )
    mix_parser.add_argument(
        "--max-epochs", type=int, default=3, help="default: %(default)s"
    )
    mix_parser.add_argument("--seed", type=int, default=0)
    chat_parser = add_command("chat", _run_chat, "conv_id, turn, role and text")
    chat_parser.add_argument(
        "--parts", help="a column of typed content parts, to use instead of text"
    )
    chat_parser.add_argument(
        "--turns-per-example", type=int, help="cut longer conversations"
    )
    tokenize_parser = add_command("tokenize", _tokenize)
    tokenize_parser.add_argument(
        "--tokenizer", required=True, help="a file of the tokenizers library"
    )
    tokenize_parser.add_argument(
        "--end-id", type=int, required=True, help="the id that ends a document"
    )
    add_command("archive", _run_archive, "page_id, url and html")
    unarchive_parser = add_command("unarchive", _run_unarchive, ".wacz packages")
    unarchive_parser.add_argument(
        "--url-prefix", help="read only the records of these addresses"
    )
    return parser


def _parse_source_weight(argument: str) -> tuple[str, float]:
    source, weight = argument.rsplit("=", 1)
    return source, float(weight)


def _run_ledger(spark: SparkSession, options: Namespace) -> DataFrame:
    """Record each document's quality metrics and failed rules."""
    return quality_rules.build_ledger(spark.read.parquet(options.input))


def _run_ablate(spark: SparkSession, options: Namespace) -> DataFrame:
    """Report the effect of enabling or disabling each rule, using a stored ledger."""
    ledger_df = quality_rules.update_ledger(spark.read.parquet(options.input))
    return quality_rules.ablate(ledger_df, quality_rules.POLICIES[options.policy])


def _run_filter(spark: SparkSession, options: Namespace) -> DataFrame:
    """Keep the documents that pass a quality policy."""
    policy = quality_rules.POLICIES[options.policy]
    return quality_rules.drop_rejected(spark.read.parquet(options.input), policy)


def _run_score(spark: SparkSession, options: Namespace) -> DataFrame:
    """Score each document's quality from its text, URL host and URL path."""
    documents_df = spark.read.parquet(options.input)
    labels_df = spark.read.parquet(options.labels)
    return classify(documents_df, labels_df, *parse_host_and_path(F.col("url")))


def _run_dedup(spark: SparkSession, options: Namespace) -> DataFrame:
    """Keep one document from each cluster of near-duplicates."""
    return drop_near_duplicates(spark.read.parquet(options.input))


def _run_dedup_lines(spark: SparkSession, options: Namespace) -> DataFrame:
    """Deduplicate three-line spans across the corpus, keeping the first occurrence."""
    return remove_repeated_lines(spark.read.parquet(options.input))


def _run_decontaminate(spark: SparkSession, options: Namespace) -> DataFrame:
    """Drop the documents that contain a benchmark passage."""
    benchmark_df = spark.read.parquet(options.benchmark)
    return drop_contaminated(
        spark.read.parquet(options.input), benchmark_df, options.window
    )


def _run_secrets(spark: SparkSession, options: Namespace) -> DataFrame:
    """List the type and location of every detected credential."""
    return find_secrets(spark.read.parquet(options.input))


def _run_mix(spark: SparkSession, options: Namespace) -> DataFrame:
    """Downsample or upsample documents to match the target source weights."""
    return mixing.mix_sources(
        spark.read.parquet(options.input),
        mixing.weights_by_source(dict(options.weight), options.others),
        word_count("text"),
        mixing.prose_ratio("text"),
        options.budget,
        options.max_epochs,
        options.seed,
    )


def _run_chat(spark: SparkSession, options: Namespace) -> DataFrame:
    """Format conversations as training examples with loss masks."""
    turns_df = spark.read.parquet(options.input)
    parts = F.col(options.parts) if options.parts else None
    return format_conversations(
        turns_df, parts, turns_per_example=options.turns_per_example
    )


def _tokenize(spark: SparkSession, options: Namespace) -> None:
    """Write documents as flat files of token IDs."""
    documents_df = spark.read.parquet(options.input)
    write_token_files(documents_df, options.output, options.tokenizer, options.end_id)


def _run_archive(spark: SparkSession, options: Namespace) -> None:
    """Write web pages as WARC records in ZIP packages."""
    write_packages(spark.read.parquet(options.input), options.output)


def _run_unarchive(spark: SparkSession, options: Namespace) -> DataFrame:
    """Read WARC records from ZIP packages."""
    index_df = warc_reader.read_index(warc_reader.list_packages(spark, options.input))
    if options.url_prefix:
        index_df = index_df.filter(F.col("url").startswith(options.url_prefix))
    return warc_reader.read_records(index_df)
