"""Deduplicate and compare rows by key without shuffling all rows of a hot key to one task."""

import math
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ROWS_PER_RANGE = 500_000
# The number of ranges is estimated from a sample. This affects partitioning only, never results.
_SAMPLES_PER_RANGE = 500
# Maximum number of partitions a range is split into to increase parallelism.
_SLICES_PER_RANGE = 10


class KeyStats(NamedTuple):
    """Statistics precomputed by the caller, grouping ``by`` a few keys that similar rows share.

    ``crowded`` holds the ``skewed_group_hashes``. It affects partitioning only, never results.
    """

    by: Sequence[str]
    rows: int
    crowded: Sequence[int]


def skewed_group_hashes(group_by: Sequence[str], rows: Column) -> Column:
    """Build an aggregate collecting the hashes of groups with enough ``rows`` to skew a range."""
    return F.collect_list(F.when(rows > _ROWS_PER_RANGE / 4, F.xxhash64(*group_by)))


def max_row_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the ``order_by`` columns of each key's greatest row, compared in that column order.

    Nulls sort lowest and strings compare by code point. All values come from the same row, so its
    nulls are never filled from other rows. ``aggregates`` are computed over all rows of the key.
    """
    agg_exprs = [column.alias(name) for name, column in aggregates.items()]
    max_rows = rows.groupBy(*keys).agg(
        F.max(F.struct(*order_by)).alias("_best"), *agg_exprs
    )
    return max_rows.select(*keys, "_best.*", *aggregates)


def aggregate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    ranged_by: str | None = None,
    census: KeyStats | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Return one row per key with one or more ``aggregates``, treating nulls as equal.

    With ``ranged_by``, one of the keys, rows are range-partitioned on it into bounded partitions.
    Computing the ranges costs two extra scans. In return, similar rows are co-located, so they
    compress far better in the shuffle and in files, and can be written by period without another
    shuffle. Statistics passed as ``census`` avoid both scans: rows are then hash-partitioned by
    group into partitions of the same size, but unordered.
    """
    agg_exprs = [column.alias(name) for name, column in aggregates.items()]
    partition_keys = census.by if census else []
    struct_keys = sorted(
        (key for key in keys if key not in partition_keys),
        key=lambda key: key != ranged_by,
    )
    # Spark groups nearly distinct rows faster by a single struct than by separate columns.
    keyed = rows.withColumn("_key", F.struct(*struct_keys))
    splits = _partition_by_range(keyed, census) if ranged_by else [keyed]
    grouped = union_all(
        [split.groupBy(*partition_keys, "_key").agg(*agg_exprs) for split in splits]
    )
    return grouped.select(
        *(key if key in partition_keys else f"_key.{key}" for key in keys), *aggregates
    )


def _partition_by_range(keyed: DataFrame, census: KeyStats | None) -> list[DataFrame]:
    """Repartition the rows, returning those of skewed keys or groups as a separate DataFrame.

    Skewed rows are not repartitioned, so they are partially aggregated before the shuffle. There
    are fewer than four skewed keys or groups per range.
    """
    partition_keys, num_rows, hot_hashes = census or _estimate_key_stats(keyed)
    num_ranges = num_rows / _ROWS_PER_RANGE
    num_cores = keyed.sparkSession.sparkContext.defaultParallelism
    # With a single partition, Spark would plan all downstream steps as a single task too.
    num_partitions = math.ceil(
        max(2, num_ranges, min(num_cores, num_ranges * _SLICES_PER_RANGE))
    )
    repartition = DataFrame.repartition if census else DataFrame.repartitionByRange
    if not hot_hashes:
        return [repartition(keyed, num_partitions, *partition_keys)]
    is_hot = F.xxhash64(*partition_keys).isin(*hot_hashes)
    return [
        repartition(keyed.filter(~is_hot), num_partitions, *partition_keys),
        keyed.filter(is_hot),
    ]


def _estimate_key_stats(keyed: DataFrame) -> KeyStats:
    """Estimate key statistics from a sample, treating each ``_key`` as a group."""
    count = F.col("count")
    sample = keyed.sample(_SAMPLES_PER_RANGE / _ROWS_PER_RANGE, seed=0)
    counts = sample.groupBy(F.xxhash64("_key").alias("hash")).count()
    hash_if_hot = F.when(count > _SAMPLES_PER_RANGE / 4, F.col("hash"))
    sample_size, hot_hashes = counts.agg(
        F.sum(count), F.collect_list(hash_if_hot)
    ).first()
    return KeyStats(
        ["_key"], (sample_size or 1) * _ROWS_PER_RANGE // _SAMPLES_PER_RANGE, hot_hashes
    )


def find_new_keys(
    incoming: DataFrame,
    stored: DataFrame,
    keys: Sequence[str],
    ranged_by: str | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Apply ``aggregate_by_key`` to ``incoming`` keys not in ``stored``, treating nulls as equal.

    Uses a single aggregation over both sides, because an anti join would shuffle every stored
    duplicate of a hot key to one task.
    """
    combined = incoming.unionByName(
        stored.select(*keys, F.lit(True).alias("_stored")), allowMissingColumns=True
    )
    aggregated = aggregate_by_key(
        combined, keys, ranged_by, _stored=F.count("_stored"), **aggregates
    )
    return aggregated.filter("_stored = 0").drop("_stored")


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching by name."""
    return reduce(DataFrame.unionByName, dfs)
