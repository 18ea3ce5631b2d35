"""Tests for quality rule metrics, filter policies and rule ablations."""

import random
import re
from collections import Counter

import pytest

from obscube.llm import queries, queries_sql
from obscube.llm.quality_rules import (
    POLICIES,
    RULES,
    filter_by_policy,
    passes_policy,
    compute_rule_ablations,
    rule_bit,
    evaluate_quality_rules,
)
from obscube.llm.texts import WORD_PATTERN
from tests.builders import make_df, collect_column, collect_tuples
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose

LINES = [generate_prose(seed, 20) for seed in range(5)]
SINGLE_RULE_FAILURES = {
    "too_short": generate_prose(1, 49),
    "repeated_phrases": f"{generate_prose(1, 26)} {generate_prose(2, 49)} {generate_prose(1, 26)}",
    "many_symbols": generate_prose(1).replace(" ", "# "),
    "repeated_lines": generate_prose(1)
    + "".join(f"\nhome\n{word}" for word in ["a", "b"])
    + "\nhome" * 9,
    "odd_word_length": " ".join(word * 4 for word in generate_prose(1).split()),
    "mostly_capitals": generate_prose(1).upper(),
    "mostly_digits": " ".join(map(str, range(1000, 1100))),
    "many_exclamations": generate_prose(1).replace(" ", "! "),
    "bullet_list": "\n".join(f" • {line}" for line in LINES),
    "teaser_list": "\n".join(f"{line}… \r" for line in LINES),
}


def compute_reference_counts(text):
    words = re.findall(WORD_PATTERN, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "b",
        "a ",
        "b ",
        "a b ",
        "😀",
        "|",
        "\n",
        "\r\n",
        "\u00a0",
        "\x0b",
        "\x85",
    ]
    texts = (
        ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(400)]
        + EDGE_CASE_TEXTS
        + ["a a a a"]
    )
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    expected = [
        (doc_id, *compute_reference_counts(text)) for doc_id, text in enumerate(texts)
    ]
    assert (
        collect_tuples(evaluate_quality_rules(documents(spark, texts)), *columns)
        == expected
    )


def test_each_rule_sets_its_own_bit_and_boundary_values_pass(spark):
    boundary_texts = [
        generate_prose(1, 50),
        f"{generate_prose(1, 25)} {generate_prose(2, 50)} {generate_prose(1, 25)}",
    ]
    results_df = evaluate_quality_rules(
        documents(spark, [*SINGLE_RULE_FAILURES.values(), *boundary_texts])
    )
    assert list(SINGLE_RULE_FAILURES) == list(RULES)
    assert collect_column(results_df, "failed_rules", "doc_id") == [
        *map(rule_bit, RULES),
        0,
        0,
    ]
    assert collect_column(results_df.where(~passes_policy("v1")), "doc_id") == [0, 1]
    assert collect_column(results_df.where(passes_policy("v2")), "doc_id") == [10, 11]
    with pytest.raises(ValueError, match="unknown policy"):
        passes_policy("v0")


@pytest.mark.parametrize("policy", POLICIES)
def test_ablation_counts_verdicts_changed_by_toggling_each_rule(spark, policy):
    rng = random.Random(1)
    failures = [{rule for rule in RULES if rng.random() < 0.15} for _ in range(300)]
    results_df = make_df(
        spark,
        "failed_rules long, n_words long",
        [(sum(map(rule_bit, failed)), 3) for failed in failures],
    )
    enforced, expected = set(POLICIES[policy]), []
    for rule in sorted(RULES):
        changed_count = sum(
            failed.isdisjoint(enforced) != failed.isdisjoint(enforced ^ {rule})
            for failed in failures
        )
        expected.append(
            (
                rule,
                rule in enforced,
                sum(rule in failed for failed in failures),
                changed_count,
                3 * changed_count,
            )
        )
    assert collect_tuples(compute_rule_ablations(results_df, policy)) == expected
    assert collect_column(
        compute_rule_ablations(results_df.limit(0), policy), "decided_docs"
    ) == [0] * len(RULES)


def test_sample_corpus_verdicts_match_reference_sql(spark, corpus_dir):
    assert_same_rows(
        queries.quality_verdicts(spark, corpus_dir),
        run_sql(queries_sql.QUALITY_VERDICTS, corpus_dir),
    )


def test_sample_corpus_ablations_match_reference_sql(spark, corpus_dir):
    expected = run_sql(queries_sql.QUALITY_RULE_ABLATIONS, corpus_dir)
    assert_same_rows(queries.quality_rule_ablations(spark, corpus_dir), expected)


def test_filter_computes_metrics_once_in_jvm_without_shuffle(spark, corpus_dir):
    filtered_df = filter_by_policy(queries.read_table(spark, corpus_dir, "documents"))
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("sort_array") == 1 and not [
        keyword for keyword in ("Exchange", "Python", "Arrow") if keyword in plan
    ]


def test_filter_evaluates_edge_case_rows_independently_without_modifying_them(odd_docs):
    expected_rows = [
        row for row in odd_docs.collect() if len((row.text or "").split()) >= 50
    ]
    assert filter_by_policy(odd_docs).collect() == expected_rows
    assert (
        collect_column(
            evaluate_quality_rules(odd_docs).where("doc_id between 0 and 2"),
            "failed_rules",
        )
        == [rule_bit("too_short")] * 3
    )
    assert filter_by_policy(odd_docs.limit(0)).collect() == []
