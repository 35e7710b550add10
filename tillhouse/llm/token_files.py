"""Token ids stored as flat binary files that a trainer can memory-map.

Each shard stores a range of document ids in three headerless files of little-endian integers:

- ``<shard>.tokens``: the token ids, as uint16 if the vocabulary fits and uint32 otherwise;
- ``<shard>.offsets``: each document's start offset plus the final end offset, as uint64;
- ``<shard>.doc_ids``: each document's id, as int64.

The Parquet table ``manifest`` lists the shards in order. A shard's ``base`` is the total token
count of all earlier shards, so base plus offset is a global position in the corpus. Each task
attempt writes to a unique file name and the manifest is written last, so a failed or retried task
leaves at most orphan files that are never read.
"""

import os
import uuid
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.llm.columns import select_text_columns
from tillhouse.llm.encoding import select_token_dtype, shared_encoder
from tillhouse.llm.tasks import (
    Batches,
    split_batches,
    split_ranges_by_size,
    resolve_filesystem,
    to_list_array,
    map_batches,
)
from tillhouse.session import get_shuffle_partitions
from tillhouse.storage import files

_SHARD_SCHEMA = "shard long, name string, dtype string, documents long, without_id long, tokens long"
_TEXT_BYTES_PER_CHUNK = 2 << 20
_TOKENS_PER_BATCH = 1 << 20


def write_token_files(
    documents: DataFrame, folder: str, tokenizer_path: str, eos_token_id: int
) -> DataFrame:
    """Tokenize documents, write them as shards sorted by ``doc_id`` and return the manifest.

    Texts are not truncated, and ``eos_token_id`` is appended to each. ``folder`` must not exist and
    must be accessible to executors through ``pyarrow.fs``. Only the driver needs the tokenizer file.

    A null or blank text produces only the EOS token. Duplicate rows are kept, ties on id are broken
    by a hash of the text, and null ids sort first. Other columns are ignored, and empty input
    produces an empty manifest.
    """
    spark = documents.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    with open(tokenizer_path, encoding="utf-8") as source:
        tokenizer_json = source.read()
    writer = _ShardWriter(
        files.qualify_path(spark, folder),
        spark.sparkContext.broadcast(tokenizer_json),
        select_token_dtype(tokenizer_json, eos_token_id),
        eos_token_id,
    )
    partitioned_df = select_text_columns(documents).repartitionByRange("doc_id")
    shards = map_batches(
        partitioned_df.sortWithinPartitions("doc_id", F.xxhash64("text")),
        writer,
        _SHARD_SCHEMA,
    )
    # All shards share a dtype, so this is a single window partition with only one row per task.
    cumulative_window = Window.partitionBy("dtype").orderBy("shard")
    manifest = shards.withColumn(
        "base", F.sum("tokens").over(cumulative_window) - F.col("tokens")
    )
    manifest.write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest, which has one row per shard."""
    return spark.read.schema(f"{_SHARD_SCHEMA}, base long").parquet(
        f"{folder}/manifest"
    )


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids``.

    ``ids`` is an array or, if ``packed``, a binary column of little-endian uint32 values.
    """
    shards = read_manifest(spark, folder).repartitionByRange(
        get_shuffle_partitions(spark), "shard"
    )
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<long>'}"
    return map_batches(
        shards, partial(_read_shards, files.qualify_path(spark, folder), packed), schema
    )


@dataclass(frozen=True)
class _ShardWriter:
    folder: str
    definition: Broadcast
    dtype: str
    end_id: int

    def __call__(self, batches: Batches) -> Batches:
        chunks = split_batches(batches, "text", _TEXT_BYTES_PER_CHUNK)
        if (first_chunk := next(chunks, None)) is None:
            return
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = shared_encoder(self.definition.value, self.dtype)
        partition_id = TaskContext.get().partitionId()
        name = f"shard-{partition_id:06d}-{uuid.uuid4().hex}"
        filesystem, folder = resolve_filesystem(self.folder)
        filesystem.create_dir(folder)

        doc_count = null_id_count = token_count = 0
        with ExitStack() as stack:
            tokens_file, offsets_file, doc_ids_file = (
                stack.enter_context(
                    filesystem.open_output_stream(f"{folder}/{name}.{suffix}")
                )
                for suffix in ("tokens", "offsets", "doc_ids")
            )
            offsets_file.write(np.zeros(1, "<u8"))
            for chunk in chain([first_chunk], chunks):
                token_ids, counts = encoder.encode(chunk["text"])
                tokens_file.write(np.insert(token_ids, np.cumsum(counts), self.end_id))
                offsets_file.write((token_count + np.cumsum(counts + 1)).astype("<u8"))
                doc_ids_file.write(
                    chunk["doc_id"].fill_null(0).to_numpy().astype("<i8")
                )
                doc_count += len(chunk)
                null_id_count += chunk["doc_id"].null_count
                token_count += len(token_ids) + len(chunk)
        column_names = [field.split()[0] for field in _SHARD_SCHEMA.split(",")]
        values = partition_id, name, self.dtype, doc_count, null_id_count, token_count
        yield pa.record_batch([[value] for value in values], names=column_names)


def _read_shards(folder: str, packed: bool, batches: Batches) -> Batches:
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        shard_path = f"{folder}/{shard['name']}"
        doc_count = shard["documents"]
        with _open_input_file(f"{shard_path}.offsets") as source:
            offsets = _read_integers(source, "<u8", doc_count + 1).astype(np.int64)
        with _open_input_file(f"{shard_path}.doc_ids") as source:
            null_mask = np.arange(doc_count) < shard["without_id"]
            doc_ids = pa.array(
                _read_integers(source, "<i8", doc_count).copy(), mask=null_mask
            )
        lengths = np.diff(offsets)
        with _open_input_file(f"{shard_path}.tokens") as source:
            for start, end in split_ranges_by_size(lengths, _TOKENS_PER_BATCH):
                token_ids = _read_integers(
                    source, shard["dtype"], offsets[end] - offsets[start]
                )
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[start:end],
                        "start": shard["base"] + offsets[start:end],
                        "n_tokens": lengths[start:end],
                        "ids": _build_token_ids_array(
                            token_ids, lengths[start:end], packed
                        ),
                    }
                )


def _build_token_ids_array(
    token_ids: np.ndarray, lengths: np.ndarray, packed: bool
) -> pa.Array:
    if not packed:
        return to_list_array(token_ids.astype(np.int64), lengths)
    _, offsets, _, data = to_list_array(
        token_ids.astype("<u4").view(np.uint8), 4 * lengths
    ).buffers()
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, offsets, data])


def _open_input_file(uri: str) -> pa.NativeFile:
    """Memory-map a local file, or open a remote file for range reads."""
    filesystem, path = resolve_filesystem(uri)
    if isinstance(filesystem, fs.LocalFileSystem):
        return pa.memory_map(path)
    return filesystem.open_input_file(path)


def _read_integers(source: pa.NativeFile, dtype: str, count: int) -> np.ndarray:
    """Read the next ``count`` integers, zero-copy if memory-mapped. Raise on a truncated file."""
    return np.frombuffer(
        source.read_buffer(count * np.dtype(dtype).itemsize), dtype, count
    )
