"""Helpers for vectorised Python on executors: code distribution, batch sizing and file access."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from urllib.parse import quote
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

import tillhouse
from tillhouse.storage import files
from tillhouse.storage.scratch import new_scratch_path

Batches = Iterator[pa.RecordBatch]

# Process text in chunks of about this size, so that the working arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 20

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, shipping this package so executors need no install."""
    _ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = CHUNK_BYTES
) -> Batches:
    """Split batches into chunks with at most ``size`` bytes of ``column``, plus one row."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in split_ranges_by_size(lengths, size):
            yield batch.slice(start, end - start)


def split_ranges_by_size(lengths: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges, each totalling less than ``size`` without its last item."""
    chunk_ids = (np.cumsum(lengths, dtype=np.int64) - lengths) // size
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return zip(starts, [*starts[1:], len(lengths)])


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Build a list array by splitting flat ``values`` into lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a URI produced by ``files.qualify_path``."""
    return fs.FileSystem.from_uri(quote(uri, safe=":/@"))


def _ship_package(spark: SparkSession) -> None:
    """Distribute this package to current and future executors via the shared scratch directory."""
    context = spark.sparkContext
    package_dir = Path(tillhouse.__file__).parent
    # If the package is not a directory, it was submitted as a zip, which Spark already distributes.
    if context in _contexts_with_package or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    archive_uri = files.qualify_path(spark, f"{new_scratch_path(spark, 'code')}.zip")
    files.write_bytes_atomically(spark, archive_uri, buffer.getvalue())
    context.addPyFile(archive_uri)
    _contexts_with_package.add(context)
