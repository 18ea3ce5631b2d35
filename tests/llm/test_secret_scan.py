"""Tests for the trigram-indexed secret scan against a full scan that runs every rule on every text."""

import hashlib
import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from obscube.llm import queries
from obscube.llm.secret_scan import (
    DEFAULT_RULES,
    PLACEHOLDER,
    redact_secrets,
    scan_secrets,
)
from obscube.llm.trigram_index import MATCH_ALL, TrigramIndex, build_trigram_query
from tests.builders import make_df, collect_column, collect_tuples
from tests.llm.corpus import DOCUMENT_SCHEMA, documents, generate_prose

# All credentials here are dummy test values and grant no access.
EXAMPLES = {
    "assign": 'API_Key" : "made-up.value',
    "access": "AKIA" + "X" * 16,
    "hex": "0f" * 12,
    "temporary_access": "ASIA" + "X" * 16,
    "github": "ghp_" + "x" * 36,
    "gitlab": "glpat-" + "x" * 20,
    "google": "AIza" + "x" * 35,
    "slack": "xoxb-" + "x" * 10,
    "stripe": "sk_live_" + "x" * 20,
    "jwt": ".".join(["eyJ" + "x" * 8] * 3),
    "bearer": "Authorization: Bearer " + "x" * 16,
    "url_password": "://user:made-up",
    "private_key": "-----BEGIN PRIVATE KEY-----\nmade up\n-----END PRIVATE KEY-----",
}
NEAR_MISSES = ["token=short", "token:token:abcdefg", "AKIA" + "X" * 15, "0f" * 11]
NEAR_MISSES += [
    "to\N{KELVIN SIGN}en=abcdefg",
    "\N{LATIN SMALL LETTER LONG S}ecret=abcdefg",
]

ATOMS = st.sampled_from(
    [
        "a",
        "b",
        "ab",
        "abc",
        "B",
        "é",
        "[ab]",
        "[^a]",
        "[a-c]",
        ".",
        r"\b",
        "(?=a)",
        "(?i:ab)",
    ]
)
PATTERNS = st.recursive(
    ATOMS,
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=4).map("".join),
        st.lists(inner, min_size=2, max_size=3).map(
            lambda parts: f"({'|'.join(parts)})"
        ),
        st.tuples(inner, st.sampled_from(["?", "*", "+", "{2}", "{1,3}?"])).map(
            "(?:{0[0]}){0[1]}".format
        ),
    ),
    max_leaves=6,
)
RNG = random.Random(0)
SHORT_TEXTS = [
    "".join(RNG.choices(["a", "b", "c", "ab", "B", "é", " "], k=RNG.randrange(9)))
    for _ in range(400)
]


def candidates(pattern, texts):
    query = build_trigram_query(pattern)
    index = TrigramIndex([query])
    return list(index.candidates(query, index.postings(pa.array(texts))))


def findings_without_an_index(text):
    matches = (
        (rule, match)
        for rule in DEFAULT_RULES
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
    )
    spans = [
        (rule.kind, *match.span())
        for rule, match in matches
        if len(match[rule.group]) >= rule.min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(PATTERNS)
def test_index_has_no_false_negatives(pattern):
    pruned_texts = [
        text
        for text, is_candidate in zip(SHORT_TEXTS, candidates(pattern, SHORT_TEXTS))
        if not is_candidate
    ]
    assert not [text for text in pruned_texts if re.search(pattern, text, re.ASCII)]


def test_postings_are_intersected_per_text():
    texts = ["ak", "ia", "aki", "kia", "kia aki", "AKIA", ""]
    assert candidates("AKIA[A-Z0-9]+", texts) == [
        False,
        False,
        False,
        False,
        True,
        True,
        False,
    ]


@pytest.mark.parametrize("rule", DEFAULT_RULES, ids=lambda rule: rule.kind)
def test_only_rules_without_required_trigrams_scan_plain_prose(rule):
    is_full_scan = build_trigram_query(rule.pattern) == MATCH_ALL
    assert is_full_scan == (rule.kind == "hex")
    assert candidates(
        rule.pattern, ["Plain words about the weather.", EXAMPLES[rule.kind]]
    ) == [is_full_scan, True]


def test_detects_each_kind_at_code_point_offsets_and_ignores_near_misses(spark):
    texts = [f"😀é {example}@host" for example in EXAMPLES.values()] + NEAR_MISSES
    expected = [[(kind, 3, 3 + len(example))] for kind, example in EXAMPLES.items()] + [
        []
    ] * len(NEAR_MISSES)
    assert [
        list(map(tuple, findings))
        for _, findings in collect_tuples(scan_secrets(documents(spark, texts)))
    ] == expected


def test_adjacent_and_overlapping_secrets_match_full_scan(spark):
    rng = random.Random(1)
    fragments = [
        *EXAMPLES.values(),
        *NEAR_MISSES,
        "secret=",
        " ",
        " ",
        "\n",
        generate_prose(1, 4000),
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(300)]
    rows = collect_tuples(scan_secrets(documents(spark, texts).coalesce(1)))
    assert [list(map(tuple, findings)) for _, findings in rows] == list(
        map(findings_without_an_index, texts)
    )


def test_sample_corpus_report_counts_and_hashes_base_rule_spans(spark, corpus_dir):
    expected, kinds = [], ("assign", "access", "hex")
    for doc_id, text in collect_tuples(
        queries.read_table(spark, corpus_dir, "documents"), "doc_id", "text"
    ):
        spans = ["{}:{}:{}".format(*span) for span in findings_without_an_index(text)]
        digest = hashlib.sha256(
            ",".join(span for span in spans if span.startswith(kinds)).encode()
        ).hexdigest()
        counts = [sum(span.startswith(kind) for span in spans) for kind in kinds]
        expected.append((doc_id, *counts, digest, ",".join(spans)))
    assert collect_tuples(queries.secret_report(spark, corpus_dir)) == expected and any(
        row[-1] for row in expected
    )


def test_redaction_removes_secrets_preserves_key_names_and_updates_length(spark):
    texts = [
        f"😀 token = '{EXAMPLES['hex']}' then {EXAMPLES['access']}.",
        "@ ".join(EXAMPLES.values()),
    ]
    redacted_df = redact_secrets(
        make_df(
            spark,
            DOCUMENT_SCHEMA,
            [(n, text, "en", "s", 0) for n, text in enumerate(texts)],
        )
    )
    first, second = collect_tuples(redacted_df, "doc_id", "text", "n_chars")
    assert first[1] == f"😀 token = '{PLACEHOLDER}' then {PLACEHOLDER}." and first[
        2
    ] == len(first[1])
    assert second[1].count(PLACEHOLDER) == len(EXAMPLES)
    assert collect_column(scan_secrets(redacted_df), "findings", "doc_id") == [[], []]


def test_edge_case_rows_without_secrets_are_unchanged(odd_docs):
    redacted_df = redact_secrets(odd_docs)
    assert (
        redacted_df.dtypes == odd_docs.dtypes
        and redacted_df.collect() == odd_docs.collect()
    )
    assert collect_column(scan_secrets(odd_docs), "findings") == [[]] * odd_docs.count()
    assert (
        scan_secrets(odd_docs.limit(0)).collect()
        == redact_secrets(odd_docs.limit(0)).collect()
        == []
    )
