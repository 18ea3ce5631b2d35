"""Tests for near-duplicate clustering against a brute-force reference, and for its building blocks."""

import itertools
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from obscube import cluster
from obscube.llm import near_duplicates, queries
from obscube.llm.components import connected_components
from obscube.llm.grouping import with_group_aggregates
from obscube.llm.near_duplicates import (
    NearDuplicateSpec,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from obscube.llm.probminhash import (
    probability_jaccard,
    compute_signatures,
    similarity_bounds,
    weighted_shingles,
)
from obscube.llm.texts import WORD_PATTERN
from tests.builders import configured, make_df, collect_column, collect_tuples
from tests.llm.corpus import documents, generate_prose, replace_words

SMALL_VOCAB_TEXTS = st.lists(st.sampled_from(["a", "B", "b", "é"]), max_size=30).map(
    " ".join
)


def weights_of(text, width=5):
    words = re.findall(WORD_PATTERN, (text or "").lower())
    counts = Counter(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    )
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def compute_reference_similarity(x, y):
    union = list(x.keys() | y.keys())
    xs, ys = (
        np.array([weights.get(shingle, 0) for shingle in union]) for weights in (x, y)
    )
    return sum(
        1 / np.maximum(xs / x[shingle], ys / y[shingle]).sum()
        for shingle in x.keys() & y.keys()
    )


def label_connected_components(num_nodes, edges):
    labels = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return labels


def cluster_brute_force(texts):
    weights = list(map(weights_of, texts))

    def is_near_duplicate(x, y):
        is_candidate = 2 * sum(x[shingle] for shingle in x.keys() & y.keys()) > len(x)
        return is_candidate and (
            x == y or compute_reference_similarity(x, y) >= 0.8 - 1e-9
        )

    pairs = itertools.combinations(range(len(texts)), 2)
    return label_connected_components(
        len(texts),
        [(a, b) for a, b in pairs if is_near_duplicate(weights[a], weights[b])],
    )


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(SMALL_VOCAB_TEXTS, SMALL_VOCAB_TEXTS)
def test_similarity_matches_reference_and_respects_upper_bound(first, second):
    shingles = weighted_shingles(pa.array([first, second]), width=2)
    similarity = probability_jaccard(shingles, 0, 1)
    assert similarity == pytest.approx(
        compute_reference_similarity(weights_of(first, 2), weights_of(second, 2))
    )
    assert similarity <= next(similarity_bounds(shingles, np.array([0])))[1]


@pytest.mark.parametrize(
    "pair",
    [
        ("a " * 400 + "b c", "a b c"),
        ("a " * 50 + "b", "a " + "b " * 50),
        (generate_prose(1, 9000), generate_prose(1, 7000)),
    ],
    ids=["same set", "opposite weights", "more shingles than slots"],
)
def test_signature_match_rate_approximates_weighted_similarity(pair):
    shingles = weighted_shingles(pa.array(pair), width=1)
    first, second = compute_signatures(shingles, slots=4096)
    assert (first == second).mean() == pytest.approx(
        probability_jaccard(shingles, 0, 1), abs=0.03
    )
    assert (first == second).mean() < 0.85


def test_similarity_bounds_are_tight_without_repeated_shingles():
    texts = [
        f"{generate_prose(1, 60)} {generate_prose(10 + n % 3, 30)} {generate_prose(20 + n // 2, 20)}"
        for n in range(40)
    ]
    shingles = weighted_shingles(pa.array(texts), 5)
    exact = [
        [probability_jaccard(shingles, i, j) for j in range(40)] for i in range(40)
    ]
    slack = np.array(list(similarity_bounds(shingles, np.arange(40)))) - exact
    assert 0 < slack.min() and slack.max() < 0.003


def test_signature_is_independent_of_other_texts_in_batch():
    texts = ["", generate_prose(1), "a b", generate_prose(2, 3000)]
    unbatched = [
        compute_signatures(weighted_shingles(pa.array([text]), 5), 192)[0]
        for text in texts
    ]
    assert (
        compute_signatures(weighted_shingles(pa.array(texts), 5), 192) == unbatched
    ).all()


def test_connected_components_handles_chain_and_star_split_across_tasks(spark):
    edges = [
        *itertools.pairwise(range(40)),
        *((99, leaf) for leaf in range(40, 99)),
        (100, 101),
        (101, 100),
        (7, 7),
    ]
    roots = dict(
        connected_components(
            make_df(spark, "a long, b long", edges), links_per_task=25
        ).collect()
    )
    assert [
        min(other for other in roots if roots[other] == roots[node])
        for node in range(102)
    ] == label_connected_components(102, edges)


@pytest.mark.parametrize("strategy", ["merge", "broadcast"])
def test_skewed_key_is_aggregated_and_spread_across_partitions(spark, strategy):
    skewed_df = (
        spark.range(4000)
        .selectExpr("id", "if(id < 3000, -1, id) as key")
        .hint(strategy)
    )
    with configured(
        spark,
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    ):
        result_df = with_group_aggregates(
            skewed_df, "key", {"size": F.count("*")}, "id"
        ).withColumn("task", spark_partition_id())
        assert max(collect_column(result_df.groupBy("task").count(), "count")) < 2000
        assert collect_tuples(result_df.groupBy("size").count()) == [
            (1, 1000),
            (3000, 3000),
        ]


@pytest.mark.parametrize(
    ("block_bytes", "broadcast_keys"),
    [(1 << 20, 10**6), (9000, 0)],
    ids=["usual", "tiny tiles"],
)
def test_clusters_match_brute_force(spark, monkeypatch, block_bytes, broadcast_keys):
    monkeypatch.setattr(cluster, "MAX_BROADCAST_KEYS", broadcast_keys)
    rng = random.Random(0)
    base = generate_prose(1, 200)
    passage = generate_prose(2, 150)
    texts = [
        replace_words(base, rng.sample(range(200), rng.randint(1, 8)), n % 3)
        for n in range(120)
    ]
    texts += [
        f"{passage} {generate_prose(100 + n, rng.randint(10, 60))}" for n in range(80)
    ]
    texts += [
        replace_words(generate_prose(3, 300), range(0, 30 * step, 6))
        for step in range(10)
    ]
    texts += [generate_prose(4)] * 30 + [
        generate_prose(4).upper().replace(" ", " \n "),
        generate_prose(5),
        generate_prose(5) + " again and again" * 200,
    ]
    rng.shuffle(texts)
    expected = cluster_brute_force(texts)
    clusters_df = cluster_near_duplicates(
        documents(spark, texts), NearDuplicateSpec(block_bytes=block_bytes)
    )
    assert collect_tuples(clusters_df) == [
        (doc_id, label, expected.count(label)) for doc_id, label in enumerate(expected)
    ]


def test_threshold_is_inclusive_and_shared_passage_does_not_trigger_tiling(
    spark, monkeypatch
):
    monkeypatch.setattr(
        near_duplicates, "_tiles", lambda *_: pytest.fail("nothing should be contested")
    )
    texts = [
        generate_prose(1, 104),
        generate_prose(1, 84),
        generate_prose(2, 104),
        generate_prose(2, 83),
    ]
    texts += [
        f"{generate_prose(3, 150)} {generate_prose(100 + n, 50)}" for n in range(300)
    ]
    assert collect_column(
        cluster_near_duplicates(documents(spark, texts)), "class_id", "doc_id"
    ) == [0, 0, *range(2, 304)]


def test_template_variants_are_pruned_by_rarest_shingles(spark, monkeypatch):
    monkeypatch.setattr(
        near_duplicates, "_tiles", lambda *_: pytest.fail("nothing should be contested")
    )
    texts = [
        replace_words(generate_prose(1, 204), range(10 + n % 25, 190, 30), n)
        for n in range(300)
    ]
    assert collect_column(
        cluster_near_duplicates(documents(spark, texts)), "class_id"
    ) == list(range(300))


def test_tile_rows_scale_linearly_for_variants_just_below_threshold(spark, monkeypatch):
    tile_dfs = []
    original_fn = near_duplicates._links_in_tiles
    monkeypatch.setattr(
        near_duplicates,
        "_links_in_tiles",
        lambda *args: tile_dfs.append(args[0]) or original_fn(*args),
    )
    base = generate_prose(1, 204)
    edits = random.Random(5).sample(
        list(itertools.combinations(range(4, 200, 5), 4)), 3000
    )
    for size in (1500, 3000):
        texts = [
            replace_words(base, positions, f"{n}_")
            for n, positions in enumerate(edits[:size])
        ]
        assert (
            cluster_near_duplicates(documents(spark, texts))
            .where("class_size > 1")
            .isEmpty()
        )
    small_count, large_count = (df.count() for df in tile_dfs)
    assert (
        1500 < small_count
        and large_count < 2.1 * small_count
        and "text" not in tile_dfs[0].columns
    )
    assert (
        max(collect_column(tile_dfs[1].groupBy("area", "low", "high").count(), "count"))
        < large_count / 5
    )


def test_recall_with_one_to_five_percent_of_words_changed(spark):
    rng = random.Random(4)
    originals = [generate_prose(n, 400) for n in range(200)]
    copies = [
        replace_words(text, rng.sample(range(400), 4 * (1 + n % 5)))
        for n, text in enumerate(originals)
    ]

    def compute_recall_by_percent(spec):
        clusters_df = cluster_near_duplicates(
            documents(spark, originals + copies), spec
        )
        class_ids = np.array(collect_column(clusters_df, "class_id", "doc_id"))
        assert list(class_ids[:200]) == list(range(200))
        return (class_ids[200:] == class_ids[:200]).reshape(-1, 5).mean(axis=0)

    assert list(compute_recall_by_percent(NearDuplicateSpec()) > 0.95) == [
        True,
        True,
        False,
        False,
        False,
    ]
    assert (
        compute_recall_by_percent(NearDuplicateSpec.for_changed_words(0.05)).min()
        > 0.95
    )


def test_sample_corpus_clusters_match_brute_force(spark, corpus_dir):
    texts = collect_column(
        queries.read_table(spark, corpus_dir, "documents"), "text", "doc_id"
    )
    assert collect_column(
        queries.duplicate_clusters(spark, corpus_dir), "class_id", "doc_id"
    ) == cluster_brute_force(texts)


def test_every_edge_case_row_is_assigned_a_cluster(odd_docs):
    members = defaultdict(list)
    for doc_id, class_id, size in collect_tuples(cluster_near_duplicates(odd_docs)):
        members[class_id, size].append(doc_id)
    assert members == {
        (0, 4): [None, 0, 1, 2],
        **{(doc_id, 1): [doc_id] for doc_id in (None, 3, 4, 5, 6, 20)},
        (20, 3): [20, 20, 20],
        (-(2**63), 2): [-(2**63), 2**63 - 1],
    }


def test_deduplication_keeps_one_unmodified_row_per_cluster(odd_docs):
    deduped_rows = drop_near_duplicates(odd_docs).collect()
    input_rows = odd_docs.collect()
    assert Counter(row.doc_id for row in deduped_rows) == Counter(
        [None, -(2**63), 0, 3, 4, 5, 6, 20, 20]
    )
    assert all(
        row in input_rows and list(row.asDict()) == odd_docs.columns
        for row in deduped_rows
    )


def test_empty_input_returns_no_clusters_and_invalid_threshold_raises(odd_docs):
    assert cluster_near_duplicates(odd_docs.limit(0)).collect() == []
    with pytest.raises(ValueError, match="threshold"):
        NearDuplicateSpec(threshold=0)
