"""Tests that source mixing meets per-source targets regardless of partitioning."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from obscube.llm import queries
from obscube.llm.arrays import splitmix64, uniform
from obscube.llm.mixing import (
    MixSpec,
    assign_cyclic_weights,
    mix_sources,
    plan_mix,
    round_fractions,
)
from obscube.llm.texts import WORD_PATTERN
from tests.builders import make_df, collect_column, collect_tuples

SOURCE_DOCUMENT_SCHEMA = "doc_id long, source string, text string"
WEIGHTS_SCHEMA = "source string, weight double"


def compute_reference_targets(sizes, weights):
    capped = set()
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(
            2 * sizes[source] for source in capped
        )
        uncapped = [source for source in sizes if source not in capped]
        allocations = {
            source: remaining_budget * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        over_cap = {
            source for source in uncapped if allocations[source] > 2 * sizes[source]
        }
        if not over_cap:
            return allocations | {source: 2 * sizes[source] for source in capped}
        capped |= over_cap


def round_amounts_recursively(positions, sizes, amounts):
    """Round amounts by recursive pivotal sampling, as a reference for ``round_fractions``.

    Each tree node pairs the unresolved fractions from its two subtrees, rounds one and passes the other to its parent.
    """
    allocations = [amount % 1 * size for amount, size in zip(amounts, sizes)]

    def round_subtree(indices, height):
        if len(indices) < 2:
            return indices
        subtrees = (
            [i for i in indices if positions[i] >> height - 1 & 1 == bit]
            for bit in (0, 1)
        )
        unresolved = [
            i for subtree in subtrees for i in round_subtree(subtree, height - 1)
        ]
        if len(unresolved) == 2:
            (a, b), node = unresolved, np.array(
                [positions[unresolved[0]] >> height], np.uint64
            )
            pair_total = allocations[a] + allocations[b]
            upper = min(pair_total, sizes[a])
            lower = max(pair_total - sizes[b], 0)
            random_draw = uniform(splitmix64(splitmix64(node + 1) ^ positions[b]))[0]
            allocations[a] = (
                upper
                if random_draw < (allocations[a] - lower) / (upper - lower)
                else lower
            )
            allocations[b] = pair_total - allocations[a]
        return [i for i in unresolved if 1e-9 < allocations[i] < sizes[i] - 1e-9]

    round_subtree([i for i, allocation in enumerate(allocations) if allocation], 63)
    return [
        amount // 1 + allocation / size
        for amount, allocation, size in zip(amounts, allocations, sizes)
    ]


def test_rounding_matches_recursive_reference():
    rng = np.random.default_rng(3)
    for count in (1, 2, 5, 300):
        inputs = (
            np.sort(rng.integers(0, 2**63, count)),
            rng.integers(1, 500, count),
            rng.uniform(0, 2, count),
        )
        expected = round_amounts_recursively(*(values.tolist() for values in inputs))
        np.testing.assert_allclose(round_fractions(*inputs), expected, atol=1e-9)


def test_rounding_preserves_total_and_is_unbiased():
    rng = np.random.default_rng(0)
    sizes = np.array([1, 7, 7, 40, 300, 2])
    amounts = np.array([0.5, 1.25, 0.9, 0.1, 1.6, 1.0])
    outcomes = []
    for _ in range(1500):
        order, outcome = rng.permutation(6), np.zeros(6)
        outcome[order] = round_fractions(
            np.sort(rng.integers(0, 2**12, 6)), sizes[order], amounts[order]
        )
        outcomes.append(outcome)
    outcomes = np.array(outcomes)
    np.testing.assert_allclose(outcomes @ sizes, amounts @ sizes)
    assert ((outcomes % 1 > 0).sum(axis=1) <= 1).all() and (
        np.abs(outcomes - amounts) < 1
    ).all()
    np.testing.assert_allclose(outcomes.mean(axis=0), amounts, atol=0.04)


def test_assigns_cyclic_weights_in_code_point_order_with_nulls_last(spark):
    sources = ["b", None, "B", "😀", "\uffee", "", "b"]
    weights_df = assign_cyclic_weights(
        make_df(spark, "source string", zip(sources)), [5, 2, 1]
    )
    assert dict(weights_df.collect()) == {
        "": 5,
        "B": 2,
        "b": 1,
        "\uffee": 5,
        "😀": 2,
        None: 1,
    }


def test_sample_corpus_sources_are_within_half_a_document_of_target(spark, corpus_dir):
    mix_pdf = queries.source_mix(spark, corpus_dir).toPandas()
    texts = collect_column(
        queries.read_table(spark, corpus_dir, "documents"), "text", "doc_id"
    )
    assert list(mix_pdf.sort_values("doc_id")["size"]) == [
        len(re.findall(WORD_PATTERN, text)) for text in texts
    ]
    by_source = mix_pdf.groupby("source")
    sizes = by_source["size"].sum().to_dict()
    expected = compute_reference_targets(
        sizes, {name: (5, 2, 1)[rank % 3] for rank, name in enumerate(sorted(sizes))}
    )
    assert by_source.target.first().to_dict() == pytest.approx(expected)
    assert by_source.source_size.first().to_dict() == sizes and sorted(
        mix_pdf.doc_id
    ) == list(range(1000))
    assert (
        (by_source.taken.sum() - by_source.target.first()).abs()
        <= by_source["size"].max() / 2
    ).all()
    assert (
        (mix_pdf.copies - mix_pdf.target / mix_pdf.source_size).abs() < 1
    ).all() and (mix_pdf.taken <= 2 * mix_pdf["size"]).all()


def test_mix_depends_on_seed_but_not_on_partitioning_or_tree_depth(spark):
    docs_df = make_df(
        spark,
        SOURCE_DOCUMENT_SCHEMA,
        [(n, "hot" if n % 3 else "cold", "w " * (1 + n % 17)) for n in range(900)],
    )
    weights_df = make_df(spark, WEIGHTS_SCHEMA, [("hot", 3), ("cold", 1)])
    baseline = collect_tuples(plan_mix(docs_df, weights_df))
    assert (
        collect_tuples(
            plan_mix(docs_df.repartition(5), weights_df, MixSpec(subtree_bits=3))
        )
        == baseline
    )
    assert collect_tuples(plan_mix(docs_df, weights_df, MixSpec(seed=1))) != baseline


def test_rounds_duplicate_rows_individually_and_excludes_unweighted_sources(spark):
    docs_df = make_df(
        spark,
        SOURCE_DOCUMENT_SCHEMA,
        [(1, "a", "two words")] * 100 + [(2, "b", "w " * 50), (3, "c", "w " * 50)],
    )
    plan_df = plan_mix(
        docs_df,
        make_df(spark, WEIGHTS_SCHEMA, [("a", 1), ("b", math.nan)]),
        MixSpec(budget=0.9),
    )
    assert Counter(collect_tuples(plan_df, "source", "target", "copies")) == {
        ("a", 270, 1): 65,
        ("a", 270, 2): 35,
        ("b", 0, 0): 1,
        ("c", 0, 0): 1,
    }


def test_copies_are_capped_when_budget_exceeds_limit(spark):
    docs_df = make_df(
        spark,
        SOURCE_DOCUMENT_SCHEMA,
        [(1, "a", "w"), (2, None, "w w"), (3, "blank", " ")],
    )
    assert collect_column(
        plan_mix(docs_df, assign_cyclic_weights(docs_df, [1]), MixSpec(budget=9)),
        "copies",
        "doc_id",
    ) == [2, 2, 0]


def test_edge_case_rows_are_unchanged_and_match_planned_copy_counts(odd_docs):
    weights_df = assign_cyclic_weights(odd_docs, [5, 2, 1])
    input_rows = odd_docs.collect()
    plan_rows = plan_mix(odd_docs, weights_df).collect()
    mixed_df = mix_sources(odd_docs, weights_df)
    assert len(plan_rows) == len(input_rows) and all(
        row.copies == 0 for row in plan_rows if row.size == 0
    )
    output_rows = mixed_df.collect()
    assert Counter(row.doc_id for row in output_rows) == Counter(
        row.doc_id for row in plan_rows for _ in range(row.copies)
    )
    assert mixed_df.columns == odd_docs.columns and all(
        row in input_rows for row in output_rows
    )


def test_empty_input_returns_empty_plan(odd_docs):
    assert (
        plan_mix(
            odd_docs.limit(0), assign_cyclic_weights(odd_docs.limit(0), [1])
        ).collect()
        == []
    )
