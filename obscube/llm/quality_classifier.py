"""Quality scoring with a sparse ensemble of interpretable rules (Friedman and Popescu, "RuleFit", 2008).

Shallow boosted trees generate candidate rules over text statistics, and a lasso selects a small subset. The
selected rules are compiled into a single Spark expression, so scoring needs no Python UDF and no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, expr

from obscube.functions.columns import sql_double
from obscube.llm.boosting import Split, fit_forest
from obscube.llm.lasso import fit_lasso
from obscube.llm.measurements import compute_text_metrics
from obscube.llm.sampling import bounded_sample

# Each statistic is a (numerator, denominator) pair of ``compute_text_metrics`` counts, derived only from the text.
STATISTICS = {
    "words": ("n_words", "1"),
    "word_length": ("word_chars", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "stops_per_word": ("n_stops", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "words_per_line": ("n_words", "n_lines"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}

Rule = tuple[Split, ...]


@dataclass(frozen=True)
class EnsembleSpec:
    """Training settings. Up to ``max_rows`` labelled rows are hash-sampled, and only their statistics are collected.

    Training uses the strongest of the lasso ``penalties`` that performs close to the best on a 20% validation split.
    """

    max_rows: int = 50_000
    trees: int = 40
    depth: int = 3
    penalties: tuple[float, ...] = (1e-2, 3e-3, 1e-3, 3e-4, 1e-4)
    seed: int = 0


@dataclass(frozen=True)
class RuleEnsemble:
    """An intercept and per-rule weights. Each rule is a SQL predicate over ``compute_text_statistics`` columns."""

    intercept: float
    weights: dict[str, float]

    def score(self) -> Column:
        """Return the predicted probability of label 1 for each ``compute_text_statistics`` row."""
        terms = [
            f"if({rule}, {sql_double(weight)}, 0d)"
            for rule, weight in self.weights.items()
        ]
        return expr(
            f"1 / (1 + exp(-({' + '.join([sql_double(self.intercept), *terms])})))"
        )


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``STATISTICS`` per row. Null or empty texts get all zeros, so they can still be scored."""
    ratios = (
        f"{count} / greatest({total}, 1) as {name}"
        for name, (count, total) in STATISTICS.items()
    )
    return compute_text_metrics(docs, "doc_id").selectExpr("doc_id", *ratios)


def fit_rule_ensemble(
    stats_df: DataFrame, labels_df: DataFrame, spec: EnsembleSpec = EnsembleSpec()
) -> RuleEnsemble:
    """Fit an ensemble that predicts the binary ``quality`` label from text statistics, joined on ``doc_id``.

    Null ids, null labels and ids with conflicting labels are ignored, and repeated labels are deduplicated.
    With a single class or no labels, the model has no rules and always predicts the smoothed positive rate.
    """
    mean_labels_df = (
        labels_df.where("quality in (0, 1)")
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    sample = bounded_sample(
        stats_df.join(mean_labels_df.where("label in (0, 1)"), "doc_id"),
        spec.max_rows,
        spec.seed,
    )
    features = np.column_stack([sample[name].to_numpy() for name in STATISTICS])
    labels = sample["label"].to_numpy()

    rules = _generate_candidate_rules(features, labels, spec)
    intercept, weights = fit_lasso(
        _evaluate_rules(rules, features),
        labels,
        _choose_penalty(features, labels, spec),
    )
    rule_weights = {
        _rule_to_sql(rule): float(weight)
        for rule, weight in zip(rules, weights, strict=True)
        if weight
    }
    return RuleEnsemble(intercept, rule_weights)


def _choose_penalty(
    features: np.ndarray, labels: np.ndarray, spec: EnsembleSpec
) -> float:
    """Return the strongest penalty whose validation loss is within one standard error of the minimum."""
    val_mask = np.arange(len(features)) % 5 == 4
    if not val_mask.any():
        return max(spec.penalties)
    rules = _generate_candidate_rules(features[~val_mask], labels[~val_mask], spec)
    x_train = _evaluate_rules(rules, features[~val_mask])
    x_val = _evaluate_rules(rules, features[val_mask])
    losses = {}
    for penalty in spec.penalties:
        intercept, weights = fit_lasso(x_train, labels[~val_mask], penalty)
        margins = intercept + x_val[:, weights != 0] @ weights[weights != 0]
        losses[penalty] = np.logaddexp(0, margins) - labels[val_mask] * margins
    loss_deltas = {
        penalty: loss - min(losses.values(), key=np.mean)
        for penalty, loss in losses.items()
    }
    return max(
        penalty
        for penalty, delta in loss_deltas.items()
        if delta.mean() <= delta.std() / len(delta) ** 0.5
    )


def _generate_candidate_rules(
    features: np.ndarray, labels: np.ndarray, spec: EnsembleSpec
) -> list[Rule]:
    """Extract rules from boosted tree paths. Deduplicate rules that match the same rows, keeping the shortest."""
    forest = fit_forest(
        features,
        labels,
        spec.trees,
        spec.depth,
        rate=0.2,
        feature_share=0.6,
        seed=spec.seed,
    )
    rules_by_mask: dict[bytes, Rule] = {}
    for rule in sorted(
        {_drop_redundant_splits(path) for path in forest.paths()},
        key=lambda rule: (len(rule), rule),
    ):
        rules_by_mask.setdefault(
            np.packbits(_evaluate_rules([rule], features)).tobytes(), rule
        )
    return list(rules_by_mask.values())


def _evaluate_rules(rules: list[Rule], features: np.ndarray) -> np.ndarray:
    """Return a boolean matrix of shape ``(n_rows, n_rules)`` indicating which rules match each row."""
    matches = np.ones((len(rules), len(features)), bool)
    for rule_mask, rule in zip(matches, rules, strict=True):
        for split in rule:
            rule_mask &= (features[:, split.feature] > split.threshold) == split.above
    return matches.T


def _drop_redundant_splits(path: Rule) -> Rule:
    """Drop splits implied by a later split with the same feature and direction."""
    return tuple(
        sorted({(split.feature, split.above): split for split in path}.values())
    )


def _rule_to_sql(rule: Rule) -> str:
    names = list(STATISTICS)
    return " and ".join(
        f"{names[i]} {'>' if above else '<='} {sql_double(threshold)}"
        for i, above, threshold in rule
    )
