"""Heuristic quality rules, with results stored in a ledger of failure bitmasks.

The texts are scanned once to build the ledger. A policy is a mask over the failure bits, so
applying another policy or measuring a rule's impact needs only the ledger. The ledger also records
which rules were evaluated, so a rule added later is never assumed to have passed.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.measurements import compute_metrics

# Failure conditions. A rule's position is its bit in stored ledgers, so only append new rules.
RULES = {
    "too_short": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "repeated_line_text": "100 * dup_line_chars > 30 * line_chars",
    "few_letters": "100 * n_letter_words < 60 * n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "shouting": "100 * n_capital_words > 60 * n_words",
    "stutter": "100 * n_stutter_words > 30 * n_words",
    "one_word_dominates": "100 * n_top_word > 35 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "few_sentences": "100 * n_ended_lines < 12 * n_lines",
    "bullets": "100 * n_bullet_lines > 90 * n_lines",
    "ellipses": "100 * n_ellipsis_lines > 30 * n_lines",
    "too_long": "n_words > 100000",
}
RULE_BITS = {name: 1 << position for position, name in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules that reject documents. Published versions must not change."""

    version: str
    rules: Sequence[str]

    def extended(self, version: str, *rules: str) -> "Policy":
        """Return a new policy version that also enforces ``rules``."""
        return Policy(version, (*self.rules, *rules))

    def failures(self) -> Column:
        """Return a ledger row's failure bits, masked to this policy's rules."""
        return _get_failed_bits(self.rules)

    def rejects(self) -> Column:
        """Return whether this policy rejects a ledger row."""
        return self.failures() != 0


BASE_POLICY = Policy("base-1", ("too_short", "repeated_passages"))
STANDARD_POLICY = BASE_POLICY.extended(
    "standard-1",
    "symbols",
    "repeated_line_text",
    "few_letters",
    "odd_word_length",
    "shouting",
    "stutter",
    "one_word_dominates",
)
STRICT_POLICY = STANDARD_POLICY.extended(
    "strict-1", "repeated_lines", "few_sentences", "bullets", "ellipses", "too_long"
)
POLICIES = {
    policy.version: policy for policy in (BASE_POLICY, STANDARD_POLICY, STRICT_POLICY)
}


def build_ledger(documents: DataFrame, **extra_columns: Column) -> DataFrame:
    """Return ``doc_id``, ``extra_columns``, metrics, ``failed_bits`` and ``evaluated_bits``.

    A null or blank text has 0 for every metric and fails only ``too_short``. Each row is evaluated
    independently and without truncation, even if its id is null or duplicated. Other columns are
    ignored, and empty input gives empty output.
    """
    initial_bits = dict.fromkeys(["failed_bits", "evaluated_bits"], F.lit(0))
    return update_ledger(
        compute_metrics(documents, **extra_columns).withColumns(initial_bits)
    )


def update_ledger(ledger: DataFrame) -> DataFrame:
    """Backfill each row's unevaluated rules from its stored metrics, preserving existing bits."""
    new_failure_bits = [
        F.when(
            ~_has_rule_bit(F.col("evaluated_bits"), name) & F.expr(condition),
            RULE_BITS[name],
        ).otherwise(0)
        for name, condition in RULES.items()
    ]
    return ledger.withColumns(
        {
            "failed_bits": reduce(
                add, new_failure_bits, F.col("failed_bits").cast("long")
            ),
            "evaluated_bits": F.lit(sum(RULE_BITS.values())).cast("long"),
        }
    )


def apply_policy(ledger: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Add ``kept``, the ``failed_rules`` that caused a rejection, and the ``policy`` version.

    Raises an error if any policy rule has not been evaluated for a row; see ``update_ledger``.
    """
    failed_rules = [
        F.when(_has_rule_bit(F.col("failed_bits"), name), name) for name in policy.rules
    ]
    return ledger.withColumns(
        {
            "kept": ~policy.rejects(),
            "failed_rules": F.array_compact(
                F.array(*failed_rules).cast("array<string>")
            ),
            "policy": F.lit(policy.version),
        }
    )


def ablate(ledger: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Report the effect of toggling each rule on its own: off if ``enforced``, otherwise on.

    ``n_failed`` counts the documents that fail the rule. ``n_decided`` counts those that fail no
    other policy rule, and ``words_decided`` is their total word count. ``always_with`` holds the
    failure bits shared by all documents that fail the rule.
    Raises an error if any rule has not been evaluated for a row; see ``update_ledger``.
    """
    bitmask_counts = ledger.groupBy(
        _get_failed_bits(RULES).alias("failed_bits"), "evaluated_bits"
    ).agg(F.count("*").alias("documents"), F.sum("n_words").alias("words"))

    def summarize_rule(name: str) -> Column:
        fails_rule = _has_rule_bit(F.col("failed_bits"), name)
        is_sole_failure = fails_rule & (
            policy.failures().bitwiseAND(~RULE_BITS[name]) == 0
        )
        return F.struct(
            F.lit(name).alias("rule"),
            F.lit(name in policy.rules).alias("enforced"),
            F.sum(F.when(fails_rule, F.col("documents"))).alias("n_failed"),
            F.sum(F.when(is_sole_failure, F.col("documents"))).alias("n_decided"),
            F.sum(F.when(is_sole_failure, F.col("words"))).alias("words_decided"),
            F.bit_and(F.when(fails_rule, F.col("failed_bits"))).alias("always_with"),
        )

    summaries = bitmask_counts.agg(F.array(*map(summarize_rule, RULES)).alias("rules"))
    return summaries.select(F.inline("rules")).fillna(0)


def drop_rejected(documents: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Filter out rejected documents in one pass without a shuffle, keeping all columns."""
    return (
        build_ledger(documents, row=F.struct("*"))
        .filter(~policy.rejects())
        .select("row.*")
    )


def _get_failed_bits(rules: Iterable[str]) -> Column:
    mask = sum({RULE_BITS[name] for name in rules})
    all_evaluated = F.col("evaluated_bits").bitwiseAND(mask) == mask
    stale_error = F.raise_error(
        "The ledger is older than these rules; apply update_ledger first."
    )
    return F.when(all_evaluated, F.col("failed_bits").bitwiseAND(mask)).otherwise(
        stale_error
    )


def _has_rule_bit(bits: Column, rule: str) -> Column:
    return bits.bitwiseAND(RULE_BITS[rule]) != 0
