"""An exact Jaccard similarity join by prefix filtering (Xiao, Wang, Lin and Yu, WWW 2008).

With each set's words sorted by ascending frequency, two similar sets must share k words within a
prefix extended by k (Wang, Li and Feng, SIGMOD 2012). Short sets are joined on both set sizes and
on several prefix words at once, usually the whole required overlap, so nearly every candidate is a
match even when no word is rare. Long sets have too many combinations and are joined on one word.
"""

import json
from collections.abc import Iterator
from fractions import Fraction
from itertools import combinations
from math import ceil, comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.nested import evaluate_once
from tillhouse.storage.scratch import materialize

_MAX_SHORT_SET_SIZE = 12
# Maximum number of word combinations a short set is joined on, per size of the other set.
_MAX_COMBINATIONS = 32


def set_similarity_join(
    left: DataFrame, right: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return all pairs of left and right ``words`` arrays whose similarity meets the threshold.

    Each array must be sorted and deduplicated. Returns ``left_words``, ``right_words`` and
    ``similarity``, with one row per distinct pair of arrays.
    """
    overlap = F.size(F.array_intersect("left_words", "right_words")).cast("long")
    union_size = F.size("left_words") + F.size("right_words") - overlap
    return (
        generate_candidate_pairs(left, right, threshold)
        .filter(overlap * threshold.denominator >= union_size * threshold.numerator)
        .select(
            F.sort_array("left_words").alias("left_words"),
            F.sort_array("right_words").alias("right_words"),
            (overlap / union_size).alias("similarity"),
        )
        .distinct()
    )


def generate_candidate_pairs(
    left: DataFrame, right: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return candidate ``left_words`` and ``right_words`` pairs, possibly with duplicates."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    sets = (
        left.select("words", F.lit(True).alias("is_left"))
        .union(right.select("words", F.lit(False)))
        .distinct()
    )
    sets_with_id = evaluate_once(sets, set_id=F.sha2(F.to_json("words"), 256))
    set_words = sets_with_id.select(
        "is_left", "set_id", F.explode("words").alias("word")
    )
    by_frequency = F.sort_array(F.collect_list(F.struct("count", "word")))
    sorted_sets = materialize(
        lookup_join(set_words, set_words.groupBy("word").count(), ["word"])
        .groupBy("is_left", "set_id")
        .agg(by_frequency["word"].alias("words"))
    )

    def build_signatures(name: str, is_left: bool) -> DataFrame:
        keys = F.concat(
            _short_set_join_keys(is_left, threshold),
            _long_set_join_keys(is_left, threshold),
        )
        side = sorted_sets.filter(F.col("is_left") == is_left)
        return side.select(
            F.col("words").alias(name), F.explode(keys).alias("signature")
        )

    sides = build_signatures("left_words", True), build_signatures("right_words", False)
    return lookup_join(*sides, ["signature"]).drop("signature")


def _iter_key_combinations(size: int, threshold: Fraction) -> Iterator[dict]:
    """For a short set, yield each short ``partner`` size and word indexes (``places``) to join on."""
    for partner_size in range(1, _MAX_SHORT_SET_SIZE + 1):
        min_overlap = ceil(threshold / (1 + threshold) * (size + partner_size))
        if min_overlap <= min(size, partner_size):
            max_unmatched = max(size, partner_size) - min_overlap
            k = max(
                k
                for k in range(1, min_overlap + 1)
                if comb(max_unmatched + k, k) <= _MAX_COMBINATIONS
            )
            for indexes in combinations(range(size - min_overlap + k), k):
                yield {"partner": partner_size, "places": indexes}


def _short_set_join_keys(is_left: bool, threshold: Fraction) -> Column:
    """Build a set's join keys for pairs in which both sets are short."""
    combos_by_size = [
        list(_iter_key_combinations(size, threshold))
        for size in range(1, _MAX_SHORT_SET_SIZE + 1)
    ]
    schema = "array<array<struct<partner: int, places: array<int>>>>"
    size = F.size("words")

    def build_join_key(combo: Column) -> Column:
        sizes = (size, combo.partner) if is_left else (combo.partner, size)
        return F.xxhash64(
            *sizes, F.transform(combo.places, lambda index: F.col("words")[index])
        )

    combos = F.get(F.from_json(F.lit(json.dumps(combos_by_size)), schema), size - 1)
    return F.coalesce(F.transform(combos, build_join_key), F.array())


def _long_set_join_keys(is_left: bool, threshold: Fraction) -> Column:
    """Build a set's join keys for pairs involving a long set, as both the shorter and longer side.

    The shorter set must share a larger fraction of its words, so a shorter prefix is sufficient.
    """

    def build_prefix_keys(
        overlap_ratio: Fraction, min_size: int, left_is_shorter: bool
    ) -> Column:
        unmatched_ratio = 1 - overlap_ratio
        length = F.expr(
            f"size(words) * {unmatched_ratio.numerator}L div {unmatched_ratio.denominator} + 1"
        ).cast("int")
        prefix = F.slice(
            "words", 1, F.when(F.size("words") >= min_size, length).otherwise(0)
        )
        return F.transform(
            prefix, lambda word: F.xxhash64(F.lit(left_is_shorter), word)
        )

    min_long_size = _MAX_SHORT_SET_SIZE + 1
    shorter_side_keys = build_prefix_keys(
        2 * threshold / (1 + threshold), ceil(threshold * min_long_size), is_left
    )
    return F.concat(
        shorter_side_keys, build_prefix_keys(threshold, min_long_size, not is_left)
    )
