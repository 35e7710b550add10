"""Read CSV files of any size in parallel, including those with multiline quoted fields.

Spark can only split a CSV file across tasks if no record spans multiple lines. This module reads
files as plain lines and groups them into chunks. For both possible initial states (inside or
outside quotes), it computes how many records start in a chunk and whether the chunk ends inside
quotes. These small per-chunk summaries determine the record boundaries and record numbers.
"""

import codecs
from collections.abc import Iterator
from itertools import groupby, pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.csv_text import count_records, first_record, has_unclosed_quote
from tillhouse.operators.lookup import lookup_join
from tillhouse.sources.folders import (
    RECORD_OFFSET_COLUMN,
    file_options,
    decode_file_uri,
)
from tillhouse.storage.scratch import materialize

# Maps every byte to one character and back, so any ASCII-based encoding passes through unchanged.
_BYTE_PRESERVING_ENCODING = "ISO-8859-1"
_BYTE_ORDER_MARK = codecs.BOM_UTF8.decode(_BYTE_PRESERVING_ENCODING)


def read_in_parts(
    spark: SparkSession,
    path: str,
    pattern: str,
    file_filter: Column,
    lines_per_part: int,
) -> DataFrame:
    """Read the CSV files at ``path`` and split them into smaller, self-contained parts.

    ``file_filter`` selects files by their ``path`` and ``length`` columns.

    Each part has its source file's ``path`` and ``modificationTime``. Its ``content`` is the header
    followed by complete records, and ``records_before`` counts the preceding data records in the
    file. An unclosed quote turns the rest of the file into one malformed record, of which only the
    beginning is kept.
    """
    lines = spark.read.options(**file_options(pattern)).text(path, lineSep="\n")
    lines_with_metadata = lines.select(
        decode_file_uri(F.col("_metadata.file_path")).alias("path"),
        F.col("_metadata.file_path").alias("address"),
        F.col("_metadata.file_modification_time").alias("modificationTime"),
        F.col("_metadata.file_size").alias("length"),
        F.col("_metadata.file_block_start").alias("block"),
        "value",
    )
    raw_chunks = materialize(
        _chunk_lines(lines_with_metadata.filter(file_filter), lines_per_part),
        compression="zstd",
    )
    chunks = _restore_file_boundaries(raw_chunks)
    return _parts(
        lookup_join(
            chunks,
            materialize(_add_record_offsets(chunks)),
            ["path", "piece"],
            stored=True,
        )
    )


def _concat_in_order(text_col: str, order: str) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(order, text_col)))[text_col], ""
    )


def _chunk_lines(lines: DataFrame, lines_per_chunk: int) -> DataFrame:
    """Concatenate consecutive lines into ``text`` chunks, ordered within a file by ``piece``.

    Each task concatenates lines as it reads them, because a ``groupBy`` would shuffle all the text.
    """
    chunk_keys = ("address", "block", "run")

    def split_batches_by_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            run_ends = {
                end.as_py()
                for key in chunk_keys
                for end in pc.run_end_encode(batch[key]).run_ends
            }
            yield from (
                batch[start:end] for start, end in pairwise([0, *sorted(run_ends)])
            )

    def concat_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in groupby(
            split_batches_by_key(batches),
            lambda batch: [batch[key][0] for key in chunk_keys],
        ):
            chunk = pa.Table.from_batches(list(group))
            text = pa.array(
                [b"\n".join([*chunk["text"].to_numpy(), b""])], chunk["text"].type
            )
            yield from chunk[:1].set_column(0, chunk.field("text"), text).to_batches()

    keyed_lines = lines.selectExpr(
        "binary(value) AS text",
        "address",
        "modificationTime",
        "length",
        "block",
        f"monotonically_increasing_id() div {lines_per_chunk} AS run",
    )
    return keyed_lines.mapInArrow(concat_lines, keyed_lines.schema).select(
        decode_file_uri(F.col("address")).alias("path"),
        "modificationTime",
        "length",
        F.struct("block", "run").alias("piece"),
        F.decode("text", _BYTE_PRESERVING_ENCODING).alias("text"),
    )


def _restore_file_boundaries(chunks: DataFrame) -> DataFrame:
    """Restore a byte order mark dropped by line-based reading, and remove any added final newline.

    The difference between the file size and the total chunk length shows which fixes are needed.
    """
    file_stats = chunks.groupBy("path").agg(
        F.min("piece").alias("first"),
        F.max("piece").alias("last"),
        (F.max("length") - F.sum(F.length("text"))).alias("lacking"),
    )
    bom = F.when(F.expr("piece = first AND lacking > 0"), _BYTE_ORDER_MARK).otherwise(
        ""
    )
    has_extra_newline = F.expr(
        f"piece = last AND lacking IN (-1, {len(_BYTE_ORDER_MARK) - 1})"
    )
    text = F.when(has_extra_newline, F.expr("left(text, length(text) - 1)")).otherwise(
        F.col("text")
    )
    return lookup_join(chunks, materialize(file_stats), ["path"], stored=True).select(
        "path", "modificationTime", "piece", F.concat(bom, text).alias("text")
    )


def _add_record_offsets(chunks: DataFrame) -> DataFrame:
    """Compute each chunk's record offset within its file, counting the header as a record.

    ``starts``, ``earlier`` and ``total`` count the records that start in the chunk, before it and
    in the whole file. If the chunk ``continues`` a record that is eventually terminated, ``owner``
    is the ``earlier`` value of the chunk where that record starts.
    """
    unquoted_text = F.col("text")
    quoted_text = F.concat(F.lit('"'), "text")
    summaries = chunks.select(
        "path",
        "piece",
        has_unclosed_quote(unquoted_text).alias("opens"),
        has_unclosed_quote(quoted_text).alias("stays_open"),
        count_records(unquoted_text).alias("from_outside"),
        (count_records(quoted_text) - 1).alias("from_inside"),
    )
    # These windows sort only the small per-chunk summaries, never the text.
    file_window = Window.partitionBy("path")
    ordered_window = file_window.orderBy("piece")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    # A chunk resets the quote state if both initial states give the same final state.
    # Any other chunk either preserves or toggles it.
    since_reset_window = Window.partitionBy("path", "settled").orderBy("piece")
    is_unterminated = F.max_by("ends_inside", "piece").over(file_window) & F.expr(
        "earlier = total"
    )
    owner_offset = F.max(F.expr("if(starts > 0, earlier, NULL)")).over(preceding_window)
    return (
        summaries.withColumn(
            "settled", F.count_if(F.expr("opens = stays_open")).over(ordered_window)
        )
        .withColumn(
            "ends_inside", F.count_if("opens").over(since_reset_window) % 2 == 1
        )
        .withColumn("continues", F.lag("ends_inside", 1, False).over(ordered_window))
        .withColumn("starts", F.expr("if(continues, from_inside, from_outside)"))
        .withColumn("earlier", F.sum("starts").over(ordered_window) - F.col("starts"))
        .withColumn("total", F.sum("starts").over(file_window))
        .withColumn(
            "owner", F.when(F.col("continues") & ~is_unterminated, owner_offset)
        )
        .withColumn("is_first", F.row_number().over(ordered_window) == 1)
        .select(
            "path",
            "piece",
            "continues",
            "starts",
            "earlier",
            "total",
            "owner",
            "is_first",
        )
    )


def _parts(chunks: DataFrame) -> DataFrame:
    """Reassemble split records in the chunk where they start, and add the header to each part."""
    continuation = F.substr(first_record(F.concat(F.lit('"'), "text")), F.lit(2))
    chunks_with_head = chunks.withColumn(
        "head", F.when(F.col("continues"), continuation).otherwise("")
    )
    record_suffixes = (
        chunks_with_head.filter(F.isnotnull("owner"))
        .groupBy("path", F.col("owner").alias("earlier"))
        .agg(_concat_in_order("head", order="piece").alias("ending"))
    )
    owner_chunks = chunks_with_head.filter("starts > 0 OR total = 0 AND is_first")
    parts = lookup_join(
        owner_chunks,
        materialize(record_suffixes),
        ["path", "earlier"],
        "left",
        stored=True,
    )
    text_after_head = F.substr("text", F.length("head") + 1)
    parts = parts.withColumn("text", F.concat_ws("", text_after_head, "ending"))

    headers = parts.filter("earlier = 0").select(
        "path", first_record(F.col("text")).alias("header")
    )
    output_parts = parts.filter("earlier + starts > 1 OR total <= 1")
    text = F.expr(r"if(earlier = 0, text, concat(header, '\r\n', text))")
    return lookup_join(
        output_parts, materialize(headers), ["path"], stored=True
    ).select(
        "path",
        "modificationTime",
        F.encode(text, _BYTE_PRESERVING_ENCODING).alias("content"),
        F.greatest(F.col("earlier") - 1, F.lit(0)).alias(RECORD_OFFSET_COLUMN),
    )
