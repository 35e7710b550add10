"""Gap-based sessionization of time spans."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.running import add_running_aggregates


def assign_session_starts(
    spans: DataFrame, keys: Sequence[str], start_col: str, end_col: str, gap: timedelta
) -> DataFrame:
    """Return the ``session_start`` for each distinct key and ``start_col`` value.

    A span begins a new session if it starts more than ``gap`` after every earlier span has ended.
    """
    deduplicated = spans.groupBy(*keys, start_col).agg(F.max(end_col).alias(end_col))
    with_max_end = add_running_aggregates(
        deduplicated, keys, [start_col], before={"_reach": (F.max, F.col(end_col))}
    )
    is_new_session = F.isnull("_reach") | (
        F.col(start_col) > F.col("_reach") + F.lit(gap)
    )
    boundaries = with_max_end.select(
        *keys, start_col, F.when(is_new_session, F.col(start_col)).alias("_opening")
    )
    forward_filled = add_running_aggregates(
        boundaries, keys, [start_col], before={"_opened": (F.max, F.col("_opening"))}
    )
    return forward_filled.select(
        *keys, start_col, F.coalesce("_opening", "_opened").alias("session_start")
    )
