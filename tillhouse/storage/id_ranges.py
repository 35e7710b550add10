"""Partition tables by id range so that an upsert rewrites only the affected partitions.

An id starts a range if its hash is a multiple of the target range size. Ranges therefore average
that many ids regardless of the id distribution, and split automatically as a table grows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.storage.warehouse import Commit

IDS_PER_RANGE = 1_000_000
_MIN_ID = -(2**63)


class AffectedRanges:
    """The id ranges affected by ``rows``, for all tables sharing the partition scheme ``name``."""

    def __init__(
        self,
        commit: Commit,
        name: str,
        rows: DataFrame,
        key: str,
        ids_per_range: int = IDS_PER_RANGE,
    ):
        mark_key = f"{name}.range_starts"
        range_starts = commit.marks.get(mark_key, [_MIN_ID])
        boundary_id = F.when(F.xxhash64(key) % ids_per_range == 0, F.col(key))
        ranges_df = rows.filter(F.isnotnull(key)).select(
            _find_range_start(key, range_starts), boundary_id
        )
        # Collects at most two rows per range to the driver.
        ranges = ranges_df.distinct().collect()
        self._commit = commit
        self._labels = {label for label, _ in ranges}
        self._starts = commit.marks[mark_key] = sorted(
            {*range_starts, *(start for _, start in ranges)} - {None}
        )

    def read(self, table: str, if_absent: StructType | None = None) -> DataFrame:
        """Read the existing rows in the affected ranges."""
        return self._commit.read(table, self._labels, if_absent)

    def replace(self, table: str, rows: DataFrame, key: str) -> DataFrame:
        """Overwrite the affected ranges with ``rows`` and return the written rows."""
        return self._commit.replace_partitions(
            table, rows, _find_range_start(key, self._starts), self._labels
        )


def _find_range_start(key: str, range_starts: list[int]) -> Column:
    """Binary search the sorted ``range_starts`` for the largest value not exceeding the key."""
    starts_array = F.from_json(F.lit(str(range_starts)), "array<long>")
    steps = F.lit(
        [1 << power for power in reversed(range(len(range_starts).bit_length()))]
    )

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(starts_array, index + step) <= F.col(key), index + step
        ).otherwise(index)

    return F.get(starts_array, F.aggregate(steps, F.lit(0), advance)).cast("string")
