"""Exact quantiles per key, without collecting a key's values in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.running import add_running_aggregates


def exact_quantiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Return one row per key with a column for each named percentile.

    ``histogram`` has one row per key and non-null ``value_col``, with its ``count``. Percentile p
    of n sorted values is the value at position n * p / 100, rounded up (the nearest-rank method).
    """
    count_sum = (F.sum, F.col("count"))
    with_totals = add_running_aggregates(
        histogram,
        keys,
        [value_col],
        before={"_below": count_sum},
        overall={"_all": count_sum},
    )
    scaled_rank = (F.coalesce("_below", F.lit(0)) + F.col("count")) * 100
    return with_totals.groupBy(*keys).agg(
        *(
            F.min(
                F.when(scaled_rank >= F.col("_all") * percentile, F.col(value_col))
            ).alias(name)
            for name, percentile in percentiles.items()
        )
    )
