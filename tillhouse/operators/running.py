"""Running sums, minima and maxima over ordered rows, without shuffling a whole key to one task.

A window partitioned by key sorts each key in a single task, and an unpartitioned window does the
same for the whole table. Here rows are instead split into equal-sized range partitions, regardless
of key skew. Each range is aggregated, a key's few partial aggregates give every range its starting
values, and the ranges are then scanned in parallel. Ranks, lagged values, cumulative shares and
as-of lookups are all such prefix scans.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.storage.scratch import materialize

# An aggregate that can merge its own partial results (F.sum, F.min or F.max), and its input column.
AggregateSpec = tuple[Callable[[str], Column], Column]

_RANGE_COLUMN = "_range"
_CARRY_COLUMN = "_carried"


def add_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    before: Mapping[str, AggregateSpec],
    overall: Mapping[str, AggregateSpec] | None = None,
) -> DataFrame:
    """Add running and overall aggregates per key.

    ``before`` columns cover the strictly preceding rows in ``order``, and are null for the first
    row. ``overall`` columns cover all rows of the key. ``order`` must be unique within a key.
    """
    overall = overall or {}
    specs = {**before, **overall}
    # Materialize, because range boundaries are sampled and both reads below must see the same ones.
    partitioned = materialize(
        df.repartitionByRange(*keys, *order).withColumn(
            _RANGE_COLUMN, F.spark_partition_id()
        )
    )

    range_totals = partitioned.groupBy(*keys, _RANGE_COLUMN).agg(
        *(aggregate(value).alias(name) for name, (aggregate, value) in specs.items())
    )
    all_ranges = Window.partitionBy(*keys)
    preceding_ranges = all_ranges.orderBy(_RANGE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry_rows = range_totals.withColumns(
        {
            name: aggregate(name).over(
                preceding_ranges if name in before else all_ranges
            )
            for name, (aggregate, _) in specs.items()
        }
    ).withColumn(_CARRY_COLUMN, F.lit(True))
    carry_rows = carry_rows.dropna(how="all", subset=list(specs))

    # Sort each range's carry row first so that the window frame includes it.
    preceding_rows = (
        Window.partitionBy(*keys, _RANGE_COLUMN)
        .orderBy(F.asc_nulls_last(_CARRY_COLUMN), *order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partitioned.withColumns({name: value for name, (_, value) in before.items()})
        .unionByName(carry_rows, allowMissingColumns=True)
        .withColumns(
            {
                name: aggregate(name).over(preceding_rows)
                for name, (aggregate, _) in specs.items()
            }
        )
        .filter(F.isnull(_CARRY_COLUMN))
        .drop(_CARRY_COLUMN, _RANGE_COLUMN)
    )


def row_count() -> AggregateSpec:
    """Return an aggregate spec that counts rows."""
    return F.sum, F.lit(1)


def row_number_from_count(count_col: str) -> Column:
    """Return the 1-based row number, given a ``before`` column that counts the preceding rows."""
    return F.coalesce(F.col(count_col), F.lit(0)) + 1
