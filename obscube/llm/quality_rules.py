"""Rule-based quality filtering that records failures in a bitmask, using only built-in Spark functions.

The texts are scanned once to compute metrics and evaluate every rule. A policy is a mask over the stored
bits, so switching policies or running a rule ablation does not require another scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
)

from obscube.llm.measurements import compute_text_metrics
from obscube.llm.texts import pack_row

# Rule name -> failure condition. Append only: a rule's position determines its bit in persisted results.
RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "100 * n_symbols > 25 * n_words",
    "repeated_lines": "100 * n_dup_lines > 60 * n_lines",
    "odd_word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "mostly_capitals": "100 * n_capitals > 40 * word_chars",
    "mostly_digits": "100 * n_digits > 40 * word_chars",
    "many_exclamations": "100 * n_exclamations > 30 * n_words",
    "bullet_list": "n_lines >= 3 and 100 * n_bullet_lines > 90 * n_lines",
    "teaser_list": "n_lines >= 3 and 100 * n_ellipsis_lines > 50 * n_lines",
}

# Rules enforced by each policy version. Published versions are immutable.
POLICIES = {
    "v1": ("too_short", "repeated_phrases"),
    "v2": (
        "too_short",
        "repeated_phrases",
        "many_symbols",
        "repeated_lines",
        "odd_word_length",
        "mostly_capitals",
        "mostly_digits",
        "many_exclamations",
        "bullet_list",
        "teaser_list",
    ),
}
BASE_POLICY = "v1"
CURRENT_POLICY = "v2"


def rule_bit(rule: str) -> int:
    """Return the rule's bit flag in ``failed_rules``."""
    return 1 << list(RULES).index(rule)


def policy_mask(policy: str) -> int:
    """Return the bitmask of the rules that a policy enforces."""
    if policy not in POLICIES:
        raise ValueError(f"unknown policy {policy!r}; there are {list(POLICIES)}")
    return sum(map(rule_bit, POLICIES[policy]))


def evaluate_quality_rules(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the ``compute_text_metrics`` counts and the ``failed_rules`` bitmask for each row.

    Persist the result for reuse. Null or empty texts have all-zero counts and fail only ``too_short``.
    A value equal to a threshold passes.
    """
    return _with_failed_rules(compute_text_metrics(docs, "doc_id"))


def passes_policy(policy: str = CURRENT_POLICY) -> Column:
    """Return a predicate that is true when ``failed_rules`` contains none of the policy's rules."""
    return col("failed_rules").bitwiseAND(policy_mask(policy)) == 0


def filter_by_policy(docs: DataFrame, policy: str = CURRENT_POLICY) -> DataFrame:
    """Return the rows that pass the policy, unchanged.

    Rows are evaluated independently. Null and empty texts fail ``too_short``.
    """
    return (
        _with_failed_rules(compute_text_metrics(docs, pack_row(docs)))
        .where(passes_policy(policy))
        .select("row.*")
    )


def compute_rule_ablations(
    rule_results: DataFrame, policy: str = CURRENT_POLICY
) -> DataFrame:
    """Compute the impact of toggling each rule: ``rule, enforced, failing_docs, decided_docs, decided_words``.

    The ``decided_*`` columns cover documents that fail the rule but pass the rest of the policy. Disabling an
    enforced rule would retain them, and enabling an unenforced rule would drop them. Empty input yields zeros.
    """
    enforced_mask = policy_mask(policy)
    failed_rules = col("failed_rules")

    def sum_if(condition: Column, col_name: str) -> Column:
        return coalesce(F.sum(when(condition, col(col_name))), lit(0))

    def build_ablation(rule: str) -> Column:
        bit = rule_bit(rule)
        is_only_failure = failed_rules.bitwiseAND(enforced_mask | bit) == bit
        return struct(
            lit(rule).alias("rule"),
            lit(bool(enforced_mask & bit)).alias("enforced"),
            sum_if(failed_rules.bitwiseAND(bit) != 0, "docs").alias("failing_docs"),
            sum_if(is_only_failure, "docs").alias("decided_docs"),
            sum_if(is_only_failure, "words").alias("decided_words"),
        )

    mask_counts = rule_results.groupBy(failed_rules).agg(
        count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    return mask_counts.agg(array(*map(build_ablation, RULES)).alias("effects")).select(
        inline("effects")
    )


def _with_failed_rules(metrics_df: DataFrame) -> DataFrame:
    bits = (
        expr(f"if({condition}, {rule_bit(rule)}L, 0L)")
        for rule, condition in RULES.items()
    )
    return metrics_df.withColumn(
        "failed_rules", reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
    )
