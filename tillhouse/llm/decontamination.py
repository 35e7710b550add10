"""Benchmark contamination detection with a prefix-filtered set join (Xiao et al., WWW 2008).

Each window of a benchmark item is a set of short shingles. A document that contains the window also
contains its rarest shingles, so only this prefix is joined to the corpus, which prunes frequent
phrases. Length and position filters then locate each candidate, and its words are verified.

Both inputs may be of any size. Tasks prefilter shingles with a fixed-size Bloom filter, and the
join removes its false positives.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import (
    positions_to_spans,
    spans_to_positions,
    text_hash,
    select_text_columns,
    anti_join_documents,
)
from tillhouse.llm.tasks import Batches, split_batches, to_list_array, map_batches
from tillhouse.llm.words import ALPHANUMERIC, Words, concat_ranges
from tillhouse.operators.lookup import lookup_join
from tillhouse.storage.scratch import materialize, materialize_result

SHINGLE_WORDS = 3
FILTER_SIZE_LONGS = 1 << 20

_WINDOWS_SCHEMA = "item_id string, words array<string>, tokens array<long>"
_PROBE_SCHEMA = (
    "struct<token: long, position: long, context_start: long, context: array<string>>"
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    containment: float = 1.0,
    filter_size_longs: int = FILTER_SIZE_LONGS,
) -> DataFrame:
    """Find occurrences of benchmark text in each document.

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``spans``, ``item_ids`` and ``contaminated`` for
    each input row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window
    is ``window`` consecutive words of an item (``item_id``, ``text``), or the whole item if shorter.
    It matches where at least the fraction ``containment`` of its shingles appear at the expected
    offsets; the default requires an exact match. ``spans`` are zero-based, end-exclusive ranges
    covering the ``n_hit`` matched words. ``item_ids`` are sorted as strings.

    Texts are never truncated, and null text has no words. An item with a null id still matches but
    is not listed, and duplicate items are listed once. Each row is evaluated on its own text, even
    if its id is null or duplicated. Other columns are ignored; an empty benchmark matches nothing.

    ``filter_size_longs`` is the Bloom filter size (8 MB by default). It never affects the result.
    """
    return _scan_for_contamination(
        documents, benchmark, window, containment, filter_size_longs
    ).drop("version")


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop rows whose text contains a benchmark window, preserving all columns."""
    scan_results = _scan_for_contamination(
        documents, benchmark, window, 1.0, FILTER_SIZE_LONGS
    )
    return anti_join_documents(
        documents, scan_results.filter("contaminated"), version=text_hash()
    )


def _scan_for_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int,
    containment: float,
    filter_size_longs: int,
) -> DataFrame:
    """Compute the ``find_contamination`` result, plus each row's text hash as ``version``."""
    if window < 1 or not 0 < containment <= 1:
        raise ValueError(
            "window must be positive, and containment above 0 and at most 1"
        )
    texts = select_text_columns(documents, version=text_hash())
    items = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("string")
    )

    def build_result() -> DataFrame:
        item_windows = materialize(
            map_batches(items, _WindowExtractor(window), _WINDOWS_SCHEMA)
        )
        windows = item_windows.select("words", "tokens").distinct()
        prefixes = materialize(
            _build_prefix_index(
                windows, texts.select("text"), containment, filter_size_longs
            )
        )
        probe_extractor = _ProbeExtractor(
            _Sieve.of(prefixes, filter_size_longs), window
        )
        schema = (
            f"doc_id long, version long, n_words long, probes array<{_PROBE_SCHEMA}>"
        )
        document_probes = materialize(map_batches(texts, probe_extractor, schema))
        occurrences = materialize(
            _find_occurrences(document_probes.select("*", F.inline("probes")), prefixes)
        )
        item_occurrences = lookup_join(
            occurrences, item_windows.select("words", "item_id").distinct(), ["words"]
        )
        return _aggregate_hits_by_document(
            document_probes.drop("probes"), item_occurrences
        )

    return materialize_result(documents.sparkSession, build_result)


def _build_prefix_index(
    windows: DataFrame, texts: DataFrame, containment: float, filter_size_longs: int
) -> DataFrame:
    """Return each window's rarest tokens and their ``offset``.

    The prefix length is one more than the number of tokens a match is allowed to miss.
    """
    width = F.least(F.size("words"), F.lit(SHINGLE_WORDS)).alias("width")
    tokens = windows.select(
        "words", width, F.posexplode("tokens").alias("offset", "token")
    )
    tokens = materialize(tokens)
    partial_counts = map_batches(
        texts, _Sieve.of(tokens, filter_size_longs).count, "token long, frequency long"
    )
    frequencies = partial_counts.groupBy("token").agg(
        F.sum("frequency").alias("frequency")
    )

    # Tokens absent from the corpus have a null frequency, which sorts first.
    tokens_by_frequency = F.sort_array(
        F.collect_list(F.struct("frequency", "token", "offset"))
    )
    window_groups = lookup_join(tokens, frequencies, ["token"], "left").groupBy(
        "words", "width"
    )
    min_overlap = F.greatest(
        F.ceil(F.round(F.size("tokens") * containment, 9)), F.lit(1)
    ).cast("int")
    prefix = F.slice("tokens", 1, F.size("tokens") - min_overlap + 1)
    return (
        window_groups.agg(tokens_by_frequency.alias("tokens"))
        .select("words", "width", min_overlap.alias("needed"), F.inline(prefix))
        .filter("frequency > 0")
    )


def _find_occurrences(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``version``, ``words``, ``start`` and ``end`` for each window match."""
    length = F.size("words")
    start = F.col("position") - F.col("offset")

    def shingle_matches(offset: Column) -> Column:
        context_index = (start - F.col("context_start") + offset + 1).cast("int")
        shingle = F.slice("words", offset + 1, F.col("width"))
        return F.slice("context", context_index, F.col("width")) == shingle

    offsets = F.sequence(F.lit(0), length - F.col("width"))
    in_bounds = (length <= F.col("n_words")) & start.between(
        0, F.col("n_words") - length
    )
    meets_threshold = F.size(F.filter(offsets, shingle_matches)) >= F.col("needed")
    return (
        lookup_join(probes.drop("probes"), prefixes, ["token"], stored=True)
        .filter(F.when(in_bounds, meets_threshold))
        .select(
            "doc_id",
            "version",
            "words",
            start.alias("start"),
            (start + length).alias("end"),
        )
    )


def _aggregate_hits_by_document(
    documents: DataFrame, occurrences: DataFrame
) -> DataFrame:
    # Wrapping the join key in a struct makes null ids compare as equal.
    document_key = F.struct("doc_id", "version")
    hits = occurrences.groupBy(document_key.alias("hit")).agg(
        spans_to_positions(F.collect_set(F.struct("start", "end"))).alias("positions"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    return documents.join(hits, document_key == F.col("hit"), "left").select(
        "doc_id",
        "version",
        "n_words",
        F.coalesce(F.array_size("positions"), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(positions_to_spans(F.col("positions")), F.array()).alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.col("positions").isNotNull().alias("contaminated"),
    )


def _tokenize(batch: pa.RecordBatch) -> Words:
    return Words.of(batch["text"], ALPHANUMERIC, fold_case=True)


@dataclass(frozen=True)
class _WindowExtractor:
    """Splits benchmark items into sliding windows with schema ``_WINDOWS_SCHEMA``.

    A window shorter than a shingle is hashed as a single token.
    """

    window: int

    def __call__(self, batches: Batches) -> Batches:
        for batch in split_batches(batches, "text"):
            words = _tokenize(batch)
            lengths = np.minimum(words.counts, self.window)
            widths = np.minimum(lengths, SHINGLE_WORDS)
            for width in set(widths.tolist()) - {0}:
                tokens, token_counts = words.shingles(width)
                window_counts = (words.counts - lengths + 1) * (widths == width)
                item_indices = np.repeat(np.arange(len(window_counts)), window_counts)
                start = concat_ranges(np.zeros_like(window_counts), window_counts)
                length = lengths[item_indices]
                first_token = (np.cumsum(token_counts) - token_counts)[
                    item_indices
                ] + start
                window_tokens = tokens[
                    concat_ranges(first_token, length - width + 1)
                ].view(np.int64)
                window_words = words.strings(
                    concat_ranges(words.firsts[item_indices] + start, length)
                )
                yield pa.record_batch(
                    {
                        "item_id": batch["item_id"].take(item_indices),
                        "words": to_list_array(window_words, length),
                        "tokens": to_list_array(window_tokens, length - width + 1),
                    }
                )


@dataclass(frozen=True)
class _Sieve:
    """A blocked Bloom filter (two bits per token in one long) and its tokens' shingle widths."""

    table: Broadcast
    widths: tuple[int, ...]

    @classmethod
    def of(cls, tokens: DataFrame, filter_size_longs: int) -> "_Sieve":
        """Build the filter from the ``token`` and ``width`` columns.

        At most ``filter_size_longs`` rows are collected to the driver.
        """
        block_index = F.shiftrightunsigned("token", 12) % filter_size_longs
        bit_mask = F.expr(
            "shiftleft(1L, int(token & 63)) | shiftleft(1L, int(token >> 6 & 63))"
        )
        blocks = tokens.groupBy(block_index.alias("cell")).agg(
            F.bit_or(bit_mask).alias("bits"),
            F.bit_or(F.expr("shiftleft(1, width)")).alias("widths"),
        )
        collected_blocks = blocks.toArrow()
        table = np.zeros(filter_size_longs, np.uint64)
        table[collected_blocks["cell"].to_numpy()] = (
            collected_blocks["bits"].to_numpy().view(np.uint64)
        )
        width_mask = np.bitwise_or.reduce(collected_blocks["widths"].to_numpy())
        widths = tuple(
            width for width in range(1, SHINGLE_WORDS + 1) if width_mask >> width & 1
        )
        return cls(tokens.sparkSession.sparkContext.broadcast(table), widths)

    def sift(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the tokens that pass the filter and their word offsets in the batch, in order."""
        table = self.table.value
        tokens = [np.empty(0, np.int64)]
        offsets = [np.empty(0, np.int64)]
        for width in self.widths:
            hashes, counts = words.shingles(width)
            blocks = table[((hashes >> 12) % len(table)).view(np.int64)]
            hit_indices = np.flatnonzero(
                blocks >> (hashes & 63) & blocks >> (hashes >> 6 & 63) & 1
            )
            tokens.append(hashes[hit_indices].view(np.int64))
            offsets.append(concat_ranges(words.firsts, counts)[hit_indices])
        order = np.argsort(np.concatenate(offsets), kind="stable")
        return np.concatenate(tokens)[order], np.concatenate(offsets)[order]

    def count(self, batches: Batches) -> Batches:
        """Yield per-batch frequencies of the tokens that pass the filter."""
        for batch in split_batches(batches, "text"):
            tokens, counts = np.unique(
                self.sift(_tokenize(batch))[0], return_counts=True
            )
            yield pa.record_batch({"token": tokens, "frequency": counts})


@dataclass(frozen=True)
class _ProbeExtractor:
    """Extracts each document's tokens that pass the Bloom filter, with their context.

    The context covers every word that could be in a window containing the token.
    """

    sieve: _Sieve
    window: int

    def __call__(self, batches: Batches) -> Batches:
        for batch in split_batches(batches, "text"):
            words = _tokenize(batch)
            tokens, offsets = self.sieve.sift(words)
            doc_indices = np.searchsorted(words.firsts, offsets, side="right") - 1
            position = offsets - words.firsts[doc_indices]
            start = np.maximum(position - self.window + 1, 0)
            length = (
                np.minimum(position + self.window, words.counts[doc_indices]) - start
            )
            context = to_list_array(
                words.strings(concat_ranges(words.firsts[doc_indices] + start, length)),
                length,
            )
            probes = pa.StructArray.from_arrays(
                [tokens, position, start, context],
                names=["token", "position", "context_start", "context"],
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "version": batch["version"],
                    "n_words": words.counts,
                    "probes": to_list_array(
                        probes, np.bincount(doc_indices, minlength=len(batch))
                    ),
                }
            )
