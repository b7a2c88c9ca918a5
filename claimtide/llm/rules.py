"""Text quality rules, with results recorded in a ledger of failure bitmasks.

Texts are scanned once: every rule is evaluated, and the metrics are stored with one bit set per failed
rule. Policies and ablations then use bitwise operations on that narrow ledger table, so applying a
different policy never rescans the texts.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_and,
    bit_count,
    bitwise_not,
    col,
    count,
    expr,
    getbit,
    inline,
    lit,
    shiftleft,
    struct,
    when,
)

from claimtide.llm.measures import MEASURES, compute_measures
from claimtide.sources.storage import SnapshotTable


@dataclass(frozen=True)
class Rule:
    """A quality check on the text metrics. Stored ledgers depend on its ``bit``, so never reuse a bit."""

    bit: int
    name: str
    fails_if: str


RULES = (
    Rule(0, "too_short", "n_words < 50"),
    Rule(1, "repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    Rule(2, "odd_word_length", "word_chars < 2 * n_words OR word_chars > 15 * n_words"),
    Rule(3, "many_symbols", "100 * n_symbols > 25 * n_words"),
    Rule(4, "few_letters", "100 * n_letter_words < 70 * n_words"),
    Rule(5, "shouting", "100 * n_upper_words > 50 * n_words"),
    Rule(6, "dominant_word", "100 * n_top_word > 30 * n_words"),
    Rule(7, "doubled_words", "100 * n_doubled_words > 25 * n_words"),
    Rule(8, "repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
    Rule(9, "bullet_list", "100 * n_bullet_lines > 90 * n_lines"),
    Rule(10, "cut_off_lines", "100 * n_ellipsis_lines > 30 * n_lines"),
    Rule(11, "many_digits", "100 * n_digits > 20 * word_chars"),
    Rule(12, "very_long", "n_words > 100000"),
)


def build_rule_mask(names: Iterable[str]) -> int:
    """Return the bitmask for the named rules."""
    bits_by_name = {rule.name: rule.bit for rule in RULES}
    return sum(1 << bits_by_name[name] for name in set(names))


@dataclass(frozen=True)
class Policy:
    """Rejects a document that fails a rule in ``fatal``, or more than ``tolerated`` rules in ``minor``."""

    version: str
    fatal: int
    minor: int = 0
    tolerated: int = 0

    def keeps(self, failure_bits: Column) -> Column:
        """Return whether a document with these failures passes the policy."""
        passes_fatal_rules = failure_bits.bitwiseAND(self.fatal) == 0
        return passes_fatal_rules & (
            bit_count(failure_bits.bitwiseAND(self.minor)) <= self.tolerated
        )


_FATAL_RULES_MASK = build_rule_mask(
    [
        "odd_word_length",
        "many_symbols",
        "few_letters",
        "shouting",
        "dominant_word",
        "doubled_words",
    ]
)
_MINOR_RULES_MASK = build_rule_mask(
    ["repeated_lines", "bullet_list", "cut_off_lines", "many_digits"]
)

BASE = Policy("base-1", build_rule_mask(["too_short", "repeated_phrases"]))
STANDARD = Policy(
    "standard-1", BASE.fatal | _FATAL_RULES_MASK, minor=_MINOR_RULES_MASK, tolerated=1
)
STRICT = Policy("strict-1", build_rule_mask(rule.name for rule in RULES))
POLICIES = (BASE, STANDARD, STRICT)


def get_policy(version: str) -> Policy:
    """Look up a policy in ``POLICIES`` by version."""
    policies_by_version = {policy.version: policy for policy in POLICIES}
    if version not in policies_by_version:
        raise ValueError(
            f"Unknown policy {version!r}; choose among {', '.join(policies_by_version)}"
        )
    return policies_by_version[version]


def evaluate(
    documents: DataFrame, keys: Sequence[str] = ("doc_id",), text: str = "text"
) -> DataFrame:
    """Evaluate all rules and return a ledger of each row's ``keys``, full-text metrics and ``failure_bits``.

    A null or empty text has no words, so it fails only ``too_short``. There is one output row per input
    row, including duplicates and rows with null keys; empty input gives no rows. Other columns are ignored.
    """
    failure_bits = sum(
        shiftleft(expr(rule.fails_if).cast("bigint"), rule.bit) for rule in RULES
    )
    metrics = documents.select(*keys, compute_measures(text).alias("_measures")).select(
        *keys, "_measures.*"
    )
    return metrics.select(*keys, *MEASURES, failure_bits.alias("failure_bits"))


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with a ledger or report, and return it as read back from storage."""
    table = SnapshotTable(df.sparkSession, path, df.schema)
    table.replace(df)
    return table.read()


def load(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest snapshot of the ledger or report at ``path``."""
    return SnapshotTable(spark, path).read()


def apply_policy(ledger: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Add the ``kept`` flag, the ``policy`` version and the names of all ``failed_rules``."""
    failure_bits = col("failure_bits")
    failed_rules = array_compact(
        array(
            *(
                when(getbit(failure_bits, lit(rule.bit)) == 1, rule.name)
                for rule in RULES
            )
        )
    )
    return ledger.withColumns(
        {
            "kept": policy.keeps(failure_bits),
            "policy": lit(policy.version),
            "failed_rules": failed_rules,
        }
    )


def filter_by_policy(
    documents: DataFrame, policy: Policy = STANDARD, text: str = "text"
) -> DataFrame:
    """Return the rows that pass ``policy``. All columns are carried through in a struct to avoid a join."""
    ledger = evaluate(
        documents.select(struct("*").alias("row"), col(text).alias("text")), ["row"]
    )
    return apply_policy(ledger, policy).filter("kept").select("row.*")


def compute_ablations(
    ledger: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """Compute the effect of disabling each rule under each policy, aggregating the ledger by bitmask in one pass.

    ``n_failed`` counts the documents that fail the rule. Disabling it would keep ``n_regained`` of them,
    totalling ``words_regained`` words, in addition to the ``n_kept`` that already pass. ``implied_bits``
    is the bitmask of rules that fail whenever this one does, or null if it never fails. An empty ledger
    gives no rows.
    """
    bitmask_totals = ledger.groupBy("failure_bits").agg(
        count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    failure_bits = col("failure_bits")
    mask = col("mask")
    rules = (
        struct(lit(rule.name).alias("rule"), lit(1 << rule.bit).alias("mask"))
        for rule in RULES
    )
    policy_results = (
        struct(
            lit(policy.version).alias("policy"),
            policy.keeps(failure_bits).alias("kept"),
            policy.keeps(failure_bits.bitwiseAND(bitwise_not(mask))).alias(
                "kept_without"
            ),
        )
        for policy in policies
    )
    fails_rule = failure_bits.bitwiseAND(mask) != 0
    is_regained = col("kept_without") & ~col("kept")

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(when(condition, col(column)).otherwise(0))

    return (
        bitmask_totals.select("*", inline(array(*rules)))
        .select("*", inline(array(*policy_results)))
        .groupBy("policy", "rule")
        .agg(
            sum_if("documents", col("kept")).alias("n_kept"),
            sum_if("documents", fails_rule).alias("n_failed"),
            sum_if("documents", is_regained).alias("n_regained"),
            sum_if("words", is_regained).alias("words_regained"),
            bit_and(when(fails_rule, failure_bits)).alias("implied_bits"),
        )
    )
