"""Skew-aware joins of a large DataFrame to a lookup table with few rows per key.

A plain join shuffles all rows of a key to one task. Adaptive query execution splits skewed
partitions, but not if either side comes directly from an aggregation or the next step groups by the
same key, which are the common cases in a warehouse.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.session import get_shuffle_partitions
from tillhouse.storage.scratch import materialize

# Hot keys are split into salt buckets, sized so that this many fill an average task.
_SALT_BUCKETS_PER_TASK = 4
# Hot keys are detected from a sample. This affects partitioning only, never results.
_SAMPLE_FRACTION = 0.02


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    skewed_like: DataFrame | None = None,
    stored: bool = False,
    key_counts: DataFrame | None = None,
    per_key: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Compute ``df.join(lookup, keys, how)`` for an inner, left, semi or anti join, handling skew.

    A lookup table within the session's broadcast threshold is broadcast, so ``df`` is not shuffled.
    Otherwise, hot keys are salted. Detecting them costs an extra scan of the keys of ``df``, or of
    ``skewed_like``, a cheaper DataFrame with the same hot keys. Neither is scanned if
    ``key_counts`` provides each key's row ``count``. ``stored`` indicates that ``lookup`` is read
    directly from files, so its size is already known.

    ``per_key`` is a post-join transformation that processes each key independently. Rows of
    non-skewed keys are shuffled once for both the join and the transformation. Rows of hot keys are
    transformed separately, still distributed across many tasks.
    """
    broadcast_threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    if not stored and estimate_size_bytes(lookup) > broadcast_threshold >= 0:
        # A derived table's size is only estimated from its input. Materialize to get the real size.
        lookup = materialize(lookup)
    can_broadcast = estimate_size_bytes(lookup) <= broadcast_threshold
    if can_broadcast and per_key is None:
        return df.join(lookup, list(keys), how)
    if key_counts is None:
        sample = (df if skewed_like is None else skewed_like).sample(
            _SAMPLE_FRACTION, seed=0
        )
        counts = sample.groupBy(F.xxhash64(*keys).alias("_key")).count()
    else:
        counts = key_counts.select(F.xxhash64(*keys).alias("_key"), "count")
    hot_keys = _find_hot_keys(counts)
    if per_key is None:
        return _salted_join(df, lookup, keys, how, hot_keys)

    hot_hashes = [key for key, _ in hot_keys.collect()]
    dtypes = dict(df.dtypes)
    is_hot = F.xxhash64(*(F.col(key).cast(dtypes[key]) for key in keys)).isin(
        hot_hashes
    )
    non_skewed = df.filter(~is_hot).join(lookup, list(keys), how)
    if can_broadcast:
        non_skewed = non_skewed.repartition(*keys)
        skewed = df.filter(is_hot).join(lookup, list(keys), how)
    else:
        skewed = _salted_join(
            df.filter(is_hot), lookup.filter(is_hot), keys, how, hot_keys
        )
    return (
        per_key(non_skewed).unionByName(per_key(skewed))
        if hot_hashes
        else per_key(non_skewed)
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the size estimate Spark uses to decide whether to broadcast the DataFrame."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _find_hot_keys(counts: DataFrame) -> DataFrame:
    """Return the hash (``_key``) and salt bucket count (``_slices``) of each hot key.

    Null can be a hot key. Regardless of data size, there are fewer hot keys than salt buckets
    across all tasks.
    """
    row_fraction = F.col("count") / counts.agg(F.sum("count")).scalar()
    num_buckets = F.ceil(
        row_fraction
        * get_shuffle_partitions(counts.sparkSession)
        * _SALT_BUCKETS_PER_TASK
    ).cast("int")
    return materialize(
        counts.select("_key", num_buckets.alias("_slices")).filter("_slices > 1")
    )


def _salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str, hot_keys: DataFrame
) -> DataFrame:
    """Join with hot keys spread across salt buckets and their lookup rows replicated to each."""

    def with_salt(side: DataFrame, salt: Column) -> DataFrame:
        hashed = side.withColumn("_key", F.xxhash64(*keys))
        with_buckets = hashed.join(F.broadcast(hot_keys), "_key", "left")
        return with_buckets.withColumn("_salt", salt).drop("_key", "_slices")

    # Align the join key types, since equal numbers of different widths hash differently.
    dtypes = dict(df.dtypes)
    lookup = lookup.withColumns({key: F.col(key).cast(dtypes[key]) for key in keys})
    num_buckets = F.coalesce("_slices", F.lit(1))
    # Unlike a random salt, the partition ID is stable across task retries.
    salted = with_salt(df, F.spark_partition_id() % num_buckets)
    replicated = with_salt(lookup, F.explode(F.sequence(F.lit(0), num_buckets - 1)))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")
