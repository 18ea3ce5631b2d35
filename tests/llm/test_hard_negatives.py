"""Tests for hard negative mining against a brute-force reference that ranks all rows for each anchor."""

import math
import random
from collections import Counter
from itertools import chain, count, islice

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, lit

from obscube.llm import hard_negatives
from obscube.llm.hard_negatives import (
    MiningSpec,
    mine_hard_negatives,
    encode_sort_key,
    iter_triplets,
)
from tests.builders import make_df, collect_tuples
from tests.llm.corpus import with_conflicting_columns

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label string"
LONGS = st.integers(-(2**63), 2**63 - 1)


def mine_negatives_brute_force(rows, is_anchor, spec):
    valid_rows = [
        (vec_id, [math.floor(spec.scale * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    triplet_counts = Counter()
    for index, (anchor_id, anchor_vector, anchor_label) in enumerate(valid_rows):
        if is_anchor(anchor_id):
            candidates = valid_rows[:index] + valid_rows[index + 1 :]
            ranked = sorted(
                (-sum(map(int.__mul__, anchor_vector, vector)), vec_id, label)
                for vec_id, vector, label in candidates
            )
            positives = [
                (vec_id, -score)
                for score, vec_id, label in ranked
                if label == anchor_label
            ]
            negatives = [
                (vec_id, -score)
                for score, vec_id, label in ranked
                if label != anchor_label
            ]
            for positive_id, positive_score in positives[: spec.positives]:
                negatives_in_range = [
                    row
                    for row in negatives
                    if spec.least_percent * positive_score
                    <= 100 * row[1]
                    <= 100 * positive_score
                ]
                for rank, (negative_id, score) in enumerate(
                    negatives_in_range[: spec.negatives], 1
                ):
                    triplet_counts[
                        anchor_id, positive_id, rank, negative_id, positive_score, score
                    ] += 1
    return triplet_counts


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(0, 300), LONGS | st.integers(-2, 2), st.booleans(), LONGS)
    )
)
def test_keys_sort_by_anchor_descending_score_kind_and_id(scored_rows):
    expected = sorted(
        scored_rows, key=lambda fields: (fields[0], -fields[1], *fields[2:])
    )
    assert sorted(scored_rows, key=lambda fields: encode_sort_key(*fields)) == expected


def test_triplets_are_yielded_lazily_within_an_anchor():
    positives = [(encode_sort_key(0, 100, False, 9), 7)]
    unbounded_negatives = (
        (encode_sort_key(0, 100, True, vec_id), 7) for vec_id in count()
    )
    triplets = iter_triplets(chain(positives, unbounded_negatives), MiningSpec())
    assert list(islice(triplets, 2)) == [(7, 9, 1, 0, 100, 100), (7, 9, 2, 1, 100, 100)]


@pytest.mark.parametrize(
    ("spec", "block"),
    [
        (MiningSpec(scale=2), 1 << 22),
        (MiningSpec(3, 2, 50, 16), 300),
        (MiningSpec(2, 4, 0, 2**28), 1000),
    ],
    ids=["many ties", "many tiles", "scores beyond doubles"],
)
def test_triplets_match_brute_force_reference(spark, monkeypatch, spec, block):
    monkeypatch.setattr(hard_negatives, "NUMBERS_PER_BLOCK", block)
    rng = random.Random(2)
    vectors = [[rng.uniform(-1, 1) for _ in range(4)] for _ in range(200)] + [
        [0.5, 0.5, -0.25, 0.0]
    ] * 100
    ids = rng.sample(range(-500, 500), len(vectors))
    rows = [
        (vec_id, vector, rng.choice("aaabc")) for vec_id, vector in zip(ids, vectors)
    ]
    expected = mine_negatives_brute_force(rows, lambda vec_id: vec_id % 5 == 0, spec)
    assert len(expected) > 200
    triplets_df = mine_hard_negatives(
        make_df(spark, EMBEDDING_SCHEMA, rows), expr("vec_id % 5 = 0"), spec
    )
    assert Counter(collect_tuples(triplets_df)) == expected


def test_score_range_is_inclusive_and_empty_for_positives_scoring_below_zero(spark):
    scores_by_label = {
        "a": {0: 1, 50: 100, 51: 0, 52: -10},
        "b": {1: 101, 2: 100, 3: 80, 4: 79, 5: 0, 6: -9, 7: -10},
    }
    rows = [
        (vec_id, [score], label)
        for label, scores in scores_by_label.items()
        for vec_id, score in scores.items()
    ]
    triplets_df = mine_hard_negatives(
        make_df(spark, EMBEDDING_SCHEMA, rows), expr("vec_id = 0"), MiningSpec(scale=1)
    )
    assert collect_tuples(triplets_df) == [
        (0, 50, 1, 2, 100, 100),
        (0, 50, 2, 3, 100, 80),
        (0, 51, 1, 5, 0, 0),
    ]


def test_edge_case_rows_match_brute_force_reference(spark):
    rows = [
        (1, [1.0, 1.0], "a"),
        (1, [1.0, 1.0], "a"),
        (2, [1.0], "a"),
        (3, [], "a"),
        (4, [], "b"),
        (5, [0.9], "b"),
    ]
    rows += [
        (-(2**63), [0.9] * 5000, "b"),
        (2**63 - 1, [0.9, 0.9], ""),
        (6, [1.0, 0.9], None),
        (None, [1.0, 0.9], "b"),
    ]
    rows += [
        (7, None, "b"),
        (8, [1.0, None], "b"),
        (9, [1.0, math.nan], "a"),
        (10, [1.0, -math.inf], "b"),
    ]
    embeddings_df = make_df(spark, EMBEDDING_SCHEMA, rows).selectExpr(
        "*", "label as own", "0 as key", "0 as vector", "0 as is_anchor"
    )
    triplets_df = mine_hard_negatives(
        with_conflicting_columns(embeddings_df).withColumn("label", col("own")),
        lit(True),
    )
    assert (
        Counter(collect_tuples(triplets_df))
        == mine_negatives_brute_force(rows, lambda vec_id: True, MiningSpec())
        != Counter()
    )


def test_returns_empty_without_rows_or_anchors_and_raises_on_score_overflow(spark):
    embeddings_df = make_df(
        spark, EMBEDDING_SCHEMA, [(1, [1e30], "a"), (2, [1e30], "a")]
    )
    assert mine_hard_negatives(embeddings_df.limit(0), lit(True)).collect() == []
    assert mine_hard_negatives(embeddings_df, lit(None).cast("boolean")).collect() == []
    with pytest.raises(Exception, match="too long for 64-bit scores"):
        mine_hard_negatives(embeddings_df, lit(True))
