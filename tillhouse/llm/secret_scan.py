"""Finding credentials in texts, with built-in functions only.

A rule's pattern runs only on the documents that the trigram index names as its candidates. A rule
without a mandatory trigram, such as a bare run of hex digits, runs on all of them.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm import trigram_index
from tillhouse.llm.columns import text_hash, select_text_columns
from tillhouse.storage.scratch import materialize


@dataclass(frozen=True)
class Rule:
    """A kind of secret. The pattern must mean the same to Java and to Python with ``re.ASCII``.

    Matches are leftmost and do not overlap. One whose ``group`` is shorter than ``min_length`` is
    dropped, and the search goes on behind it. A span is the whole match.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0

    def __post_init__(self) -> None:
        if trigram_index.min_match_length(self.pattern) == 0:
            raise ValueError(f"The pattern of {self.kind} matches the empty string.")


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Rule("access", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
)
RULES = (
    *BASE_RULES,
    Rule("private_key", "-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("github", "gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("bearer", "(?i)bearer [A-Za-z0-9._~+/-]{20,}"),
    Rule("url_login", r"://[^\s:/@]+:[^\s:/@]{3,}@"),
)


def find_secrets(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    index: DataFrame | None = None,
    versioned: bool = False,
) -> DataFrame:
    """One row per secret: ``doc_id``, ``kind``, its ``rule`` number, ``start`` and ``end``.

    Positions count code points from 0, and the end is exclusive. ``index`` is a stored
    ``build_index`` of these documents; without it, just the needed postings are built.
    ``versioned`` adds the ``version`` of the text that a span lies in; see ``text_version``.

    Texts of any length are scanned whole; a null or empty one has no secrets. A row without an id
    is not indexed and so is scanned by every rule. Repeated rows give their spans once. Other
    columns are ignored, and no rows give no rows.
    """
    texts = select_text_columns(documents)
    queries = {
        f"rule_{n}": trigram_index.build_trigram_query(rule.pattern)
        for n, rule in enumerate(rules)
    }
    queries = {
        name: query
        for name, query in queries.items()
        if query != trigram_index.MATCH_ALL
    }
    if queries:
        if index is None:
            needed = set().union(*(query.trigrams for query in queries.values()))
            index = trigram_index.build_index(texts, needed)
        candidates = materialize(trigram_index.search(index, queries))
        texts = texts.join(
            candidates, trigram_index.get_block_id("doc_id") == F.col("block"), "left"
        )

    def verify(number: int, rule: Rule) -> Column:
        matches = F.col("text").rlike(rule.pattern)
        if f"rule_{number}" in queries:
            listed = (
                F.col(f"rule_{number}").bitwiseAND(
                    trigram_index.get_block_bit("doc_id")
                )
                != 0
            )
            matches = F.when(listed | F.isnull("doc_id"), matches)
        return F.when(matches, _find_matches(rule, number)).otherwise(F.array())

    found = F.concat(*(verify(number, rule) for number, rule in enumerate(rules)))
    pieces = texts.select("doc_id", text_hash().alias("version"), found.alias("found"))
    pieces = pieces.select("doc_id", "version", F.inline("found")).distinct()
    in_text = Window.partitionBy("doc_id", "version", "rule").orderBy("place")
    end = F.sum(F.col("gap") + F.col("length")).over(in_text)
    kind = F.lit([rule.kind for rule in rules])[F.col("rule")]
    document = ["doc_id", "version"] if versioned else ["doc_id"]
    return (
        pieces.withColumn("end", end)
        .filter("counts")
        .select(
            *document,
            kind.alias("kind"),
            "rule",
            F.expr("end - length AS start"),
            "end",
        )
    )


def _find_matches(rule: Rule, number: int) -> Column:
    """Each match's ``length`` and the ``gap`` before it, from whose sums the positions follow."""
    pattern = F.lit(rule.pattern)
    pieces = F.arrays_zip(
        F.split("text", pattern).alias("gap"),
        F.regexp_extract_all("text", pattern, 0).alias("match"),
        F.regexp_extract_all("text", pattern, rule.group).alias("group"),
    )
    return F.transform(
        F.filter(pieces, lambda piece: piece["match"].isNotNull()),
        lambda piece, place: F.struct(
            F.lit(number).alias("rule"),
            place.alias("place"),
            F.length(piece["gap"]).alias("gap"),
            F.length(piece["match"]).alias("length"),
            (F.length(piece["group"]) >= rule.min_length).alias("counts"),
        ),
    )
