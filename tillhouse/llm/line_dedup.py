"""Corpus-wide deduplication of line sequences, such as boilerplate and copied passages.

Each sliding window of lines (three by default) is hashed, and only the hashes are compared across
the corpus. Each task pre-aggregates to one row per hash, so a window may occur in any number of
documents.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import (
    positions_to_spans,
    evaluate_once,
    null_to_empty,
    hint_shuffle_hash_join,
    select_text_columns,
)
from tillhouse.operators.lookup import lookup_join
from tillhouse.storage.scratch import materialize, materialize_result

_TRIM_CHARS = " \t\v\f\r"


def remove_repeated_lines(documents: DataFrame, window: int = 3) -> DataFrame:
    """Remove duplicate windows of lines, keeping the first occurrence of each.

    Returns ``doc_id``, the remaining ``text``, ``n_lines``, ``n_removed`` and ``removed`` for each
    input row.

    Lines are split on ``\\n`` and trimmed before comparison. Blank lines are skipped and never
    removed. The first occurrence of a window is the one with the lowest ``doc_id``, then the lowest
    line number. A line is removed if any later occurrence covers it, even within the same document.
    ``removed`` lists those lines as zero-based, end-exclusive spans.

    Texts shorter than a window are unchanged, null text stays null, and texts are never truncated.
    Null ids sort last. Ties on id are broken by text hash, and duplicate rows count as one
    document. Other columns are ignored, and empty input produces empty output.
    """
    if window < 1:
        raise ValueError("window must be positive")
    document_key = F.struct(
        F.isnull("doc_id").alias("last"), "doc_id", F.xxhash64("text").alias("tie")
    )
    texts = select_text_columns(documents).withColumn("document", document_key)
    removals = materialize_result(
        documents.sparkSession, lambda: _find_duplicate_line_positions(texts, window)
    )

    def rebuild_text(lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "positions"
        )
        return F.array_join(
            F.transform(retained_indices, lambda index: lines[index]), "\n"
        )

    has_duplicates = F.col("positions").isNotNull()
    return texts.join(hint_shuffle_hash_join(removals), "document", "left").select(
        "doc_id",
        F.when(has_duplicates, evaluate_once(_split_lines(), rebuild_text))
        .otherwise(F.col("text"))
        .alias("text"),
        F.when(F.col("text") != "", F.size(_split_lines()))
        .otherwise(0)
        .cast("long")
        .alias("n_lines"),
        F.coalesce(F.array_size("positions"), F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce(positions_to_spans(F.col("positions")), F.array()).alias("removed"),
    )


def _split_lines() -> Column:
    return F.split(null_to_empty("text"), "\n")


def _find_duplicate_line_positions(texts: DataFrame, window: int) -> DataFrame:
    """Return the line ``positions`` to remove from each ``document`` that has duplicates."""
    windows = materialize(
        texts.select("document", F.inline(_hash_line_windows(window)))
    )
    location = F.struct("document", F.col("lines")[0].alias("line"))
    duplicate_hashes = (
        windows.groupBy("high", "low")
        .agg(F.min(location).alias("first"), F.count("*").alias("occurrences"))
        .filter("occurrences > 1")
    )
    duplicate_windows = lookup_join(windows, duplicate_hashes, ["high", "low"]).filter(
        location != F.col("first")
    )
    lines_by_document = duplicate_windows.select(
        "document", F.explode("lines").alias("line")
    ).groupBy("document")
    return lines_by_document.agg(F.sort_array(F.collect_set("line")).alias("positions"))


def _hash_line_windows(window: int) -> Column:
    """Return each window's 128-bit hash (``high``, ``low``) and its line numbers (``lines``)."""

    def trim_and_index(line: Column, index: Column) -> Column:
        return F.struct(
            F.btrim(line, F.lit(_TRIM_CHARS)).alias("line"), index.alias("number")
        )

    def hash_window(lines: Column) -> Column:
        high, low = (F.xxhash64(F.lit(salt), lines["line"]) for salt in (0, 1))
        return F.struct(
            high.alias("high"), low.alias("low"), lines["number"].alias("lines")
        )

    def build_windows(lines: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(lines) - window + 1)
        hashed_windows = F.transform(
            starts,
            lambda start: evaluate_once(F.slice(lines, start, window), hash_window),
        )
        return F.when(F.size(lines) >= window, hashed_windows)

    return evaluate_once(
        F.filter(
            F.transform(_split_lines(), trim_and_index), lambda x: x["line"] != ""
        ),
        build_windows,
    )
