"""Tests for the rule ensemble on held-out documents, and for its boosted trees and lasso solver."""

import math
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import expr

from obscube.llm import queries
from obscube.llm.boosting import fit_forest, sigmoid
from obscube.llm.lasso import fit_lasso
from obscube.llm.quality_classifier import (
    STATISTICS,
    EnsembleSpec,
    fit_rule_ensemble,
    compute_text_statistics,
)
from tests.builders import make_df, collect_column
from tests.comparison import assert_same_rows

LABELS_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def corner(spark):
    """Return random statistics and noisy labels that are 0 where digit_share and capital_share are both high."""
    columns = (f"rand({seed}) as {name}" for seed, name in enumerate(STATISTICS))
    stats_df = spark.range(6000, numPartitions=1).selectExpr("id as doc_id", *columns)
    label_expr = "int(digit_share < 0.6 or capital_share < 0.5)"
    return stats_df, stats_df.selectExpr(
        "doc_id",
        f"{label_expr} as truth",
        f"{label_expr} ^ int(doc_id % 31 = 0) as quality",
    )


def test_forest_learns_xor_feature_interaction():
    features = np.random.default_rng(0).normal(size=(4000, 3))
    labels = (features[:, 0] > 0.2) ^ (features[:, 1] > -0.1)
    forest = fit_forest(
        features[:3000], labels[:3000], trees=20, depth=3, rate=0.5, feature_share=1
    )
    assert ((forest.margins(features[3000:]) > 0) == labels[3000:]).mean() > 0.96


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(1)
    features = rng.random((3000, 12)) < 0.4
    labels = (rng.random(3000) < sigmoid(features[:, :3] @ [2.0, -2.0, 1.0])).astype(
        float
    )
    intercept, weights = fit_lasso(features, labels, penalty=0.01)
    residuals = sigmoid(intercept + features @ weights) - labels
    gradient = residuals @ features / len(labels)
    assert (
        np.sign(weights[:3]).tolist() == [1, -1, 1] and np.count_nonzero(weights) <= 4
    )
    np.testing.assert_allclose(
        [residuals.mean(), *gradient[:3]], [0, -0.01, 0.01, -0.01], atol=1e-4
    )
    assert np.abs(gradient).max() <= 0.01 + 1e-4


def test_ensemble_is_sparse_and_generalizes_to_held_out_rows(corner):
    stats_df, labels_df = corner
    model = fit_rule_ensemble(stats_df, labels_df.where("doc_id < 5000"))
    held_out_df = stats_df.withColumn("score", model.score()).join(
        labels_df.where("doc_id >= 5000"), "doc_id"
    )
    assert (
        held_out_df.selectExpr("avg(int(int(score > 0.5) = truth))").first()[0] > 0.98
    )
    assert len(model.weights) < 20 and any(
        "digit_share" in rule and "capital_share" in rule for rule in model.weights
    )


def test_compiled_score_matches_rule_by_rule_evaluation(corner):
    def evaluate_condition(condition, row):
        name, operator, threshold = condition.split()
        return (row[name] > float(threshold.removesuffix("d"))) == (operator == ">")

    model = fit_rule_ensemble(*corner, EnsembleSpec(penalties=(1e-3,)))
    assert len(model.weights) > 3
    for row in corner[0].withColumn("score", model.score()).take(500):
        matched_weights = (
            weight
            for rule, weight in model.weights.items()
            if all(evaluate_condition(c, row) for c in rule.split(" and "))
        )
        assert row.score == pytest.approx(
            1 / (1 + math.exp(-model.intercept - sum(matched_weights)))
        )


def test_capped_training_sample_is_independent_of_partitioning(corner):
    stats_df, labels_df = corner
    spec = EnsembleSpec(max_rows=700)
    assert fit_rule_ensemble(stats_df, labels_df, spec) == fit_rule_ensemble(
        stats_df.repartition(7), labels_df, spec
    )


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, corpus_dir, tmp_path
):
    scores_df = queries.quality_scores(spark, corpus_dir)
    labels_df = queries.read_table(spark, corpus_dir, "labels")
    rows = scores_df.join(labels_df, "doc_id", "left").toPandas()
    assert list(rows.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in rows.doc_id
    ]
    assert (
        rows.score.between(0, 1).all()
        and (rows.predicted == (rows.score >= 0.3)).all()
        and len(rows) == 1000
    )
    eval_rows = rows[rows.held_out].dropna()
    assert (eval_rows.predicted == eval_rows.quality).groupby(
        eval_rows.quality
    ).mean().min() >= 0.9

    flipped_df = labels_df.join(scores_df, "doc_id").withColumn(
        "quality", expr("quality ^ int(held_out)")
    )
    flipped_df.select(labels_df.columns).write.parquet(str(tmp_path / "labels.parquet"))
    texts_df = queries.read_table(spark, corpus_dir, "documents").select(
        "doc_id", "text"
    )
    texts_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(queries.quality_scores(spark, str(tmp_path)), scores_df)


@pytest.mark.parametrize(
    ("labels", "score"),
    [
        ([], 1 / 2),
        ([(1, 1), (1, 1), (2, 1)], 3 / 4),
        ([(1, 0), (1, 1), (None, 1), (2, None), (3, 0), (99, 1)], 1 / 3),
    ],
    ids=["none", "one kind", "contradictory and null"],
)
def test_scores_edge_case_rows_with_uninformative_labels(
    spark, odd_docs, labels, score
):
    stats_df = compute_text_statistics(odd_docs)
    model = fit_rule_ensemble(stats_df, make_df(spark, LABELS_SCHEMA, labels))
    assert collect_column(
        stats_df.withColumn("score", model.score()), "score"
    ) == pytest.approx([score] * odd_docs.count())


def test_empty_input_returns_neutral_model_and_no_scores(spark, odd_docs):
    stats_df = compute_text_statistics(odd_docs.limit(0))
    model = fit_rule_ensemble(stats_df, make_df(spark, LABELS_SCHEMA, [(1, 1)]))
    assert model.intercept == 0 and stats_df.select(model.score()).collect() == []
