"""Column expressions shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def select_text_columns(documents: DataFrame, **more: Column) -> DataFrame:
    """Select only ``doc_id``, ``text`` and the columns in ``more``, to avoid name collisions."""
    extra_columns = (column.alias(name) for name, column in more.items())
    return documents.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), *extra_columns
    )


def text_hash() -> Column:
    """Hash ``text`` to distinguish rows with a duplicate or null ``doc_id``."""
    return F.xxhash64(F.col("text").cast("string"))


def null_to_empty(text: Column | str) -> Column:
    """Replace null text with the empty string."""
    return F.coalesce(text, F.lit(""))


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(null_to_empty(text), F.lit(WORD_PATTERN)).cast("long")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it in a lambda."""
    return F.transform(F.array(value), func)[0]


def spans_to_positions(spans: Column) -> Column:
    """Expand non-empty ``[start, end)`` spans into sorted, distinct positions."""
    positions = F.transform(spans, lambda span: F.sequence(span.start, span.end - 1))
    return F.sort_array(F.array_distinct(F.flatten(positions)))


def positions_to_spans(positions: Column) -> Column:
    """Merge sorted positions into the fewest possible ``[start, end)`` spans."""
    next_positions = F.transform(positions, lambda position: position + 1)
    return F.zip_with(
        F.array_except(positions, next_positions),
        F.array_except(next_positions, positions),
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )


def hint_shuffle_hash_join(df: DataFrame) -> DataFrame:
    """Add a shuffle hash join hint to a table that grows with the corpus.

    The table is never broadcast, so the plan is the same at any scale, and the documents it is
    joined to are not sorted.
    """
    return df.hint("shuffle_hash")


def anti_join_documents(
    documents: DataFrame, excluded: DataFrame, **more: Column
) -> DataFrame:
    """Return the rows of ``documents`` with no match in ``excluded``, using null-safe equality.

    The join keys are ``doc_id`` and the expressions in ``more``, each compared with the column of
    the same name in ``excluded``.
    """
    join_keys = {"doc_id": F.col("doc_id"), **more}
    excluded_keys = hint_shuffle_hash_join(
        excluded.select(F.struct(*join_keys).alias("unwanted"))
    )
    conditions = [
        key.eqNullSafe(excluded_keys["unwanted"][name])
        for name, key in join_keys.items()
    ]
    return documents.join(excluded_keys, conditions, "left_anti")
