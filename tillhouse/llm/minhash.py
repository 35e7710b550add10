"""b-bit MinHash (Li and König, WWW 2010) over word shingles, computed inside tasks.

A document's set is its distinct shingles, each held as a 64-bit hash. The full minima of the set
give its band keys. Only their two low bits are kept beyond that, 32 to a long, so that a pair's
similarity is estimated by counting bits.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from math import ceil, sqrt
from operator import add

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.llm.tasks import Batches, split_batches, to_list_array
from tillhouse.llm.words import Words, mix64

BITS_PER_HASH = 2
# Two different minima agree in their low bits this often.
COLLISION_PROBABILITY = 2.0**-BITS_PER_HASH
_HASHES_PER_LONG = 64 // BITS_PER_HASH
_LOW_BITS_MASK = 0x5555555555555555

SKETCH_SCHEMA = "doc_id long, n_shingles long, digest binary, signature array<long>, buckets array<long>"


@dataclass(frozen=True)
class MinHash:
    """What counts as a near duplicate, and how candidates are found.

    Sets of ``width``-word shingles are linked at a Jaccard similarity of ``percent`` or more. At
    exactly 75%, 51 bands of 5 rows miss one pair in a million, and far fewer above it. A candidate
    is dismissed on its estimate only ``margin`` standard deviations below the threshold.
    """

    width: int = 5
    percent: int = 75
    bands: int = 51
    rows: int = 5
    margin: float = 5.0
    seed: int = 0

    @property
    def longs(self) -> int:
        """The length of a packed signature."""
        return ceil(self.bands * self.rows / _HASHES_PER_LONG)

    @property
    def minima(self) -> int:
        """The number of minima in a signature."""
        return self.longs * _HASHES_PER_LONG

    @cached_property
    def least_estimate(self) -> float:
        """The lowest estimate at which a candidate is still checked on its full sets."""
        agreeing = (
            COLLISION_PROBABILITY + (1 - COLLISION_PROBABILITY) * self.percent / 100
        )
        deviation = sqrt(agreeing * (1 - agreeing) / self.minima) / (
            1 - COLLISION_PROBABILITY
        )
        return self.percent / 100 - self.margin * deviation

    def estimate(self, left: Column, right: Column) -> Column:
        """The similarity of two signature columns, corrected for minima that agree by chance."""
        changes = [left[index].bitwiseXOR(right[index]) for index in range(self.longs)]
        flags = [
            change.bitwiseOR(F.shiftrightunsigned(change, 1)) for change in changes
        ]
        counts = [F.bit_count(flag.bitwiseAND(_LOW_BITS_MASK)) for flag in flags]
        return 1 - reduce(add, counts) / (self.minima * (1 - COLLISION_PROBABILITY))

    def estimates(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The same estimate for each row of ``left`` against each row of ``right``."""
        differing = np.zeros((len(left), len(right)), np.uint16)
        for index in range(self.longs):
            changes = left[:, index, None] ^ right[:, index]
            changes |= changes >> np.uint64(1)
            differing += np.bitwise_count(changes & np.uint64(_LOW_BITS_MASK))
        return 1 - differing / (self.minima * (1 - COLLISION_PROBABILITY))

    def signatures(self, column: pa.ListArray) -> np.ndarray:
        """A column of signatures as a matrix."""
        return column.flatten().to_numpy().view(np.uint64).reshape(-1, self.longs)

    def links(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Whether two full sets reach the threshold."""
        shared = len(np.intersect1d(left, right, assume_unique=True))
        return (
            100 * shared >= self.percent * (len(left) + len(right) - shared)
            and shared > 0
        )

    def sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Each text's sorted distinct shingles, with A-Z lowered."""
        shingles, counts = Words.of(texts, fold_case=True).shingles(
            self.width, keep_short=True
        )
        for end, count in zip(np.cumsum(counts).tolist(), counts.tolist()):
            ordered = np.sort(shingles[end - count : end])
            repeated = ordered[1:] == ordered[:-1]
            yield (
                np.delete(ordered, np.flatnonzero(repeated))
                if repeated.any()
                else ordered
            )

    def sketch(self, batches: Batches) -> Batches:
        """Turn ``doc_id`` and ``text`` into ``SKETCH``. ``digest`` identifies the whole set."""
        for chunk in split_batches(batches, "text"):
            sets = list(self.sets(chunk["text"]))
            sizes = np.array([len(shingles) for shingles in sets])
            minima = self._minima(np.concatenate(sets), sizes[sizes > 0])
            columns = {
                "doc_id": chunk["doc_id"],
                "n_shingles": sizes,
                "digest": pa.array(
                    [xxhash.xxh3_128_digest(shingles) for shingles in sets]
                ),
                "signature": to_list_array(
                    self._pack(minima).view(np.int64), (sizes > 0) * self.longs
                ),
                "buckets": to_list_array(
                    self._band_keys(minima).view(np.int64), (sizes > 0) * self.bands
                ),
            }
            yield pa.record_batch(columns)

    @cached_property
    def _permutations(self) -> np.ndarray:
        """Odd factors. Multiplying by one permutes the 32-bit numbers."""
        seeds = (
            xxhash.xxh32_intdigest(b"%d" % number, self.seed)
            for number in range(self.minima)
        )
        return np.fromiter(seeds, np.uint32) | np.uint32(1)

    def _minima(self, shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """One row of minima per set, scrambled so that their low bits are independent."""
        values = (mix64(shingles) >> np.uint64(32)).astype(np.uint32)
        permuted = np.empty_like(values)
        starts = np.cumsum(sizes) - sizes
        minima = np.empty((self.minima, len(sizes)), np.uint32)
        for factor, least in zip(self._permutations, minima):
            np.minimum.reduceat(
                np.multiply(values, factor, out=permuted), starts, out=least
            )
        return mix64(np.ascontiguousarray(minima.T, np.uint64))

    def _pack(self, minima: np.ndarray) -> np.ndarray:
        low_bits = minima.reshape(-1, _HASHES_PER_LONG) & np.uint64(
            2**BITS_PER_HASH - 1
        )
        return np.bitwise_or.reduce(
            low_bits << np.arange(0, 64, BITS_PER_HASH, dtype=np.uint64), axis=1
        )

    def _band_keys(self, minima: np.ndarray) -> np.ndarray:
        keys = np.arange(self.bands, dtype=np.uint64)
        for row in range(self.rows):
            keys = mix64(keys) + minima[:, row : self.bands * self.rows : self.rows]
        return keys.ravel()
