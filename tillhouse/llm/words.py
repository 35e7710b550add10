"""Vectorized word tokenization and shingling of text batches, using flat arrays."""

import re
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def build_byte_class_table(pattern: bytes) -> bytes:
    """Build a ``bytes.translate`` table mapping bytes in a character class to 1 and others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


# Byte classes that define word characters. Both include all non-ASCII bytes.
NOT_SPACE = build_byte_class_table(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = build_byte_class_table(rb"[0-9A-Za-z\x80-\xFF]")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function that diffuses each bit into high and low bits."""
    values = values * _GOLDEN_RATIO_64
    values ^= values >> np.uint64(32)
    return values


def sum_segments(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each consecutive segment of ``values``, given the segment lengths."""
    sums = np.zeros(len(lengths), np.int64)
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, (np.cumsum(lengths) - lengths)[non_empty], dtype=np.int64
    )
    return sums


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the indices of all ranges into one array."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts, flattened in text order."""

    vocabulary: pa.LargeBinaryArray
    ids: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, byte_class: bytes = NOT_SPACE, fold_case: bool = False
    ) -> "Words":
        """Tokenize texts into maximal runs of bytes in ``byte_class``.

        ``fold_case`` lowercases A-Z. Null texts have no words.
        """
        texts = (pc.ascii_lower(texts) if fold_case else texts).cast(pa.large_binary())
        texts = texts.fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        data = data[offsets[0] : offsets[-1]].to_pybytes()
        offsets = offsets - offsets[0]

        is_word_byte = np.frombuffer(
            b"\0" + data.translate(byte_class) + b"\0", np.bool_
        )
        is_continuation = is_word_byte[:-1] & is_word_byte[1:]
        is_continuation[offsets] = False
        starts = np.flatnonzero(is_word_byte[1:] ^ is_continuation)
        ends = np.flatnonzero(is_word_byte[:-1] ^ is_continuation)

        delimiters = bytes(value for value in range(256) if not byte_class[value])
        word_offsets = np.concatenate([[0], np.cumsum(ends - starts)])
        buffers = [
            None,
            pa.py_buffer(word_offsets),
            pa.py_buffer(data.translate(None, delimiters)),
        ]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(starts), buffers
        ).dictionary_encode()
        counts = np.diff(np.searchsorted(starts, offsets))
        return cls(words.dictionary, words.indices.to_numpy().astype(np.intp), counts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def firsts(self) -> np.ndarray:
        """The start offset of each text in the flattened word array."""
        return np.cumsum(self.counts) - self.counts

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, stable across batches and processes."""
        vocab_hashes = map(
            xxhash.xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(vocab_hashes, np.uint64, len(self.vocabulary))[self.ids]

    def shingles(
        self, width: int, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles, in order, and the count per text.

        With ``keep_short``, a non-empty text with fewer than ``width`` words yields one shingle.
        """
        counts = np.maximum(self.counts - width + 1, (self.counts > 0) & keep_short)
        # Zero-pad after each text so that shingles never cross text boundaries.
        starts = self.firsts + (width - 1) * np.arange(len(counts))
        padded = np.zeros(len(self.ids) + (width - 1) * (len(counts) + 1), np.uint64)
        padded[concat_ranges(starts, self.counts)] = self.hashes
        hashes = padded[: len(padded) - width + 1]
        for offset in range(1, width):
            hashes = mix64(hashes)
            hashes += padded[offset : offset + len(hashes)]
        return hashes[concat_ranges(starts, counts)], counts

    def strings(self, positions: np.ndarray) -> pa.StringArray:
        """Return the words at ``positions`` as strings."""
        return (
            self.vocabulary.take(self.ids[positions])
            .cast(pa.binary())
            .view(pa.string())
        )
