"""Flatten nested data. None of these operators causes a shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, such as a parsed document, evaluating each once per row.

    With ``withColumn``, Spark would re-evaluate the expression in every filter that uses it, and
    for every element of a later ``explode``. Exploding a single-element array prevents both.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", F.inline(F.array(values)))


def explode_numbered_records(
    deliveries: DataFrame, records: Column, keep_cols: Sequence[str]
) -> DataFrame:
    """Explode an array into ``record`` and ``record_no``, retaining ``keep_cols``.

    Record numbers are 1-based. A delivery without records keeps one row with ``record_no`` 0 and a
    null record, so that it can still be validated.
    """
    exploded = deliveries.select(
        *keep_cols, F.posexplode_outer(records).alias("position", "record")
    )
    return exploded.selectExpr(
        *keep_cols, "coalesce(position + 1L, 0L) AS record_no", "record"
    )


def flatten(
    rows: DataFrame, paths: Mapping[str, str], keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Select the nested fields at dotted ``paths`` under new names, followed by ``keep_cols``."""
    return rows.selectExpr(
        *(f"{path} AS `{name}`" for name, path in paths.items()), *keep_cols
    )


def explode_child(parents: DataFrame, array_col: str) -> DataFrame:
    """Explode an array column in place, dropping parents whose array is empty."""
    return parents.withColumn(array_col, F.explode(array_col))
