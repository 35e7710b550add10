"""Prune historical data to the dates affected by an incremental load."""

from collections.abc import Collection
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import timestamp_literal


def collect_distinct_dates(df: DataFrame, time_col: str) -> set[date | None]:
    """Collect a time column's distinct dates (at most one per calendar day), with None for null."""
    return {row[0] for row in df.select(F.to_date(time_col)).distinct().collect()}


def build_date_filter(time_col: str, days: Collection[date | None]) -> Column:
    """Build a predicate matching the given days. Its min/max bounds are pushed down to the scan."""
    null_filter = F.isnull(time_col) if None in days else F.lit(False)
    dates = sorted(day for day in days if day is not None)
    if not dates:
        return null_filter
    range_filter = F.col(time_col).between(
        timestamp_literal(dates[0]),
        timestamp_literal(datetime.combine(dates[-1], time.max)),
    )
    date_literals = ", ".join(f"DATE '{day}'" for day in dates)
    # Use two predicates, because Parquet pushes down an OR only if it supports every operand.
    return (null_filter | range_filter) & (
        null_filter | F.expr(f"to_date({time_col}) IN ({date_literals})")
    )
