"""Shared model helpers for reproducible training sets and evaluation metric reporting."""

import logging
import math

from pyspark.sql import DataFrame

from tillhouse.storage.warehouse import Commit

SEED = 7

_log = logging.getLogger(__name__)


def repartition_deterministically(
    df: DataFrame, num_rows: int, *keys: str
) -> DataFrame:
    """Repartition and sort ``df`` by ``keys``, deriving the partition count from ``num_rows``.

    Seeded algorithms sample by row position. A deterministic layout makes a model depend only on
    its training rows, not on file sizes, the number of cores, or rows that were filtered out.
    """
    # Each task sends a full model per iteration, so scale both the task count and the task size.
    num_partitions = 1 + math.isqrt(num_rows) // 20
    return df.repartition(num_partitions, *keys).sortWithinPartitions(*keys)


def report_metrics(commit: Commit, table: str, metrics: DataFrame) -> None:
    """Write a model's single row of holdout metrics to ``<table>_quality`` and log it."""
    stored_metrics = commit.replace(f"{table}_quality", metrics)
    if _log.isEnabledFor(logging.INFO):
        _log.info("%s: %s", table, stored_metrics.first().asDict())
