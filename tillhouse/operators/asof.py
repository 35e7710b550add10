"""As-of join: match each row to the latest event with the same key at or before its timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.running import add_running_aggregates


def asof_join(
    df: DataFrame, events_df: DataFrame, keys: Sequence[str], time: str, name: str
) -> DataFrame:
    """Add the matching event to each row of ``df`` as a struct column called ``name``.

    Both sides must have the ``keys`` and ``time`` columns. The struct contains the event's time
    and its other non-key columns, which break ties in favour of the largest values. It is null if
    no event matches, and a null key or time never matches. Rows are never duplicated or dropped.

    Both sides are reduced to one timeline of distinct timestamps per key, so the cost stays linear
    even when a key has many rows and many events.
    """
    join_keys = [*keys, time]
    payload_cols = [column for column in events_df.columns if column not in join_keys]
    lookup_times_df = df.select(*join_keys).dropna().distinct()
    lookup_keys_df = lookup_times_df.select(*keys).distinct()
    filtered_events_df = lookup_join(
        events_df.dropna(subset=join_keys), lookup_keys_df, keys, "left_semi"
    )
    candidates_df = filtered_events_df.select(
        *join_keys, F.struct(time, *payload_cols).alias("_event")
    )
    timeline_df = (
        candidates_df.unionByName(
            lookup_times_df.withColumn("_asked", F.lit(True)), allowMissingColumns=True
        )
        .groupBy(*join_keys)
        .agg(F.max("_event").alias("_event"), F.max("_asked").alias("_asked"))
    )
    matches_df = (
        add_running_aggregates(
            timeline_df, keys, [time], before={"_earlier": (F.max, F.col("_event"))}
        )
        .filter("_asked")
        .select(*join_keys, F.coalesce("_event", "_earlier").alias(name))
    )
    return lookup_join(df, matches_df, join_keys, "left")
