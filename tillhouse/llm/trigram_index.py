"""A trigram inverted index, searched with Boolean queries derived from regular expressions.

This follows Cox, "Regular Expression Matching with a Trigram Index" (2012). A trigram is three
bytes of UTF-8 with A-Z lowercased. Each posting is a bitmap over a block of 64 consecutive document
ids, so posting list intersections and unions are per-block bitwise operations. No task ever holds
the full posting list of a frequent trigram.
"""

import re
import string
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import product
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import select_text_columns

_BLOCK_BITS = 6
# Texts are split into chunks of this size to bound the array of positions to explode.
_PIECE_BYTES = 1 << 16
# A subpattern is expanded into literals only while it matches at most this many strings.
_MAX_EXPANSIONS = 16


@dataclass(frozen=True)
class Query:
    """A Boolean query over trigrams and subqueries: AND if ``needs_all``, otherwise OR."""

    needs_all: bool
    terms: frozenset["Query | str"]

    @property
    def trigrams(self) -> set[str]:
        """All trigrams referenced by the query and its subqueries."""
        nested = (
            term.trigrams if isinstance(term, Query) else {term} for term in self.terms
        )
        return set().union(*nested)

    def combine(self, postings: Mapping[str, Column]) -> Column:
        """Combine per-trigram bitmaps into a bitmap of the documents that satisfy the query."""
        terms = sorted(self.terms, key=repr)
        bitmaps = [
            t.combine(postings) if isinstance(t, Query) else postings[t] for t in terms
        ]
        return reduce(
            lambda a, b: a.bitwiseAND(b) if self.needs_all else a.bitwiseOR(b), bitmaps
        )


MATCH_ALL = Query(True, frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Build a query that all matching texts satisfy, or ``MATCH_ALL`` if no trigram is required."""
    return _to_query(_analyse_sequence(syntax.parse(pattern, re.ASCII)))


def min_match_length(pattern: str) -> int:
    """Return the minimum number of characters that the pattern can match."""
    return syntax.parse(pattern, re.ASCII).getwidth()[0]


def build_index(
    documents: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Build postings (``trigram``, ``block``, ``bits``) from full texts, skipping null ids.

    The full index can be persisted and reused for any pattern. For a single scan it is far cheaper
    to index only the ``trigrams`` that its queries reference.
    """
    content = F.col("text").cast("binary")
    chunk_starts = F.sequence(F.lit(1), F.length("content"), F.lit(_PIECE_BYTES))
    chunks_df = (
        select_text_columns(documents)
        .select("doc_id", content.alias("content"))
        .filter("doc_id IS NOT NULL AND length(content) >= 3")
        .select("doc_id", "content", F.explode(chunk_starts).alias("start"))
        .select(
            "doc_id",
            F.substring("content", F.col("start"), _PIECE_BYTES + 2).alias("piece"),
        )
    )
    positions = F.sequence(F.lit(1), F.greatest(F.length("piece") - 2, F.lit(1)))
    raw_trigram = F.substring("piece", F.col("place"), 3).cast("string")
    should_index = (
        F.octet_length(raw_trigram) == 3
        if trigrams is None
        else raw_trigram.isin(_expand_case_variants(trigrams))
    )
    occurrences_df = chunks_df.select(
        "doc_id", "piece", F.explode(positions).alias("place")
    ).filter(should_index)

    # Fold case once per posting rather than per character. Latin-1 preserves all other bytes.
    grouped = occurrences_df.groupBy(
        raw_trigram.alias("spelled"), get_block_id("doc_id").alias("block")
    )
    decoded = F.decode(F.col("spelled").cast("binary"), "ISO-8859-1")
    lowercased = F.translate(decoded, string.ascii_uppercase, string.ascii_lowercase)
    return (
        grouped.agg(F.bit_or(get_block_bit("doc_id")).alias("bits"))
        .groupBy(lowercased.alias("trigram"), "block")
        .agg(F.bit_or("bits").alias("bits"))
    )


def search(index: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return each ``block`` that has candidates, with a candidate bitmap column per named query."""
    trigrams = sorted(set().union(*(query.trigrams for query in queries.values())))
    postings = {
        trigram: F.bit_or(
            F.when(F.col("trigram") == trigram, F.col("bits")).otherwise(0)
        )
        for trigram in trigrams
    }
    blocks = index.filter(F.col("trigram").isin(trigrams)).groupBy("block")
    bitmaps_df = blocks.agg(
        *(query.combine(postings).alias(name) for name, query in queries.items())
    )
    return bitmaps_df.filter(F.exists(F.array(*queries), lambda bitmap: bitmap != 0))


def get_block_id(doc_id_col: str) -> Column:
    """Return the id of the block that contains the document."""
    return F.shiftright(doc_id_col, _BLOCK_BITS)


def get_block_bit(doc_id_col: str) -> Column:
    """Return the document's bitmask within its block."""
    bit_position = F.col(doc_id_col).bitwiseAND(2**_BLOCK_BITS - 1).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_position)


def _expand_case_variants(trigrams: Iterable[str]) -> list[str]:
    variant_groups = (
        product(*({char, char.upper()} for char in trigram)) for trigram in trigrams
    )
    return sorted("".join(chars) for variants in variant_groups for chars in variants)


# Analysis result for a subpattern: the exact set of strings it matches, or else a trigram query.
_PatternInfo = set[str] | Query


def _analyse_sequence(sequence: Iterable[tuple]) -> _PatternInfo:
    """Expand adjacent subpatterns together so that trigrams can span their boundaries."""
    required, literals = [], {""}
    for opcode, argument in sequence:
        for part in _parts(opcode, argument):
            if isinstance(part, Query):
                required += [_to_query(literals), part]
                literals = {""}
            elif len(literals) * len(part) > _MAX_EXPANSIONS:
                required.append(_to_query(literals))
                literals = part
            else:
                literals = {prefix + suffix for prefix in literals for suffix in part}
    return (
        _combine_queries(True, [*required, _to_query(literals)])
        if required
        else literals
    )


def _parts(opcode: object, argument) -> list[_PatternInfo]:
    if opcode is syntax.LITERAL:
        return [_analyse_char_class([(opcode, argument)])]
    if opcode is syntax.IN:
        return [_analyse_char_class(argument)]
    if opcode is syntax.SUBPATTERN:
        return [_analyse_sequence(argument[-1])]
    if opcode is syntax.BRANCH:
        return [
            _merge_alternatives([_analyse_sequence(branch) for branch in argument[1]])
        ]
    if opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
        min_count = argument[0]
        max_count = argument[1]
        body = _analyse_sequence(argument[2])
        if (min_count, max_count) == (0, 1):
            return [_merge_alternatives([body, {""}])]
        return (
            [body] * min_count
            if min_count == max_count <= 3
            else [*[body] * min(min_count, 3), MATCH_ALL]
        )
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return []
    return [MATCH_ALL]


def _analyse_char_class(members: Iterable[tuple]) -> _PatternInfo:
    code_points = []
    for opcode, argument in members:
        if opcode is syntax.LITERAL:
            code_points.append(argument)
        elif opcode is syntax.RANGE:
            code_points.extend(range(argument[0], argument[1] + 1))
        else:
            return MATCH_ALL
    is_expandable = len(code_points) <= _MAX_EXPANSIONS and max(code_points) < 128
    return (
        {chr(code_point).lower() for code_point in code_points}
        if is_expandable
        else MATCH_ALL
    )


def _merge_alternatives(branches: list[_PatternInfo]) -> _PatternInfo:
    if all(isinstance(branch, set) for branch in branches):
        return set().union(*branches)
    return _combine_queries(False, map(_to_query, branches))


def _to_query(known: _PatternInfo) -> Query:
    if isinstance(known, Query):
        return known
    trigram_sets = (
        frozenset(text[i : i + 3] for i in range(len(text) - 2)) for text in known
    )
    return _combine_queries(False, (Query(True, trigrams) for trigrams in trigram_sets))


def _combine_queries(needs_all: bool, queries: Iterable[Query]) -> Query:
    terms = set(queries)
    if MATCH_ALL in terms and not needs_all:
        return MATCH_ALL
    terms.discard(MATCH_ALL)
    return terms.pop() if len(terms) == 1 else Query(needs_all, frozenset(terms))
