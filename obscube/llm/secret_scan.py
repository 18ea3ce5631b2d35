"""Find and redact credentials, using a trigram index to prefilter the texts for each rule.

The index is partitioned by document: each task indexes one segment of its texts at a time, intersects the
postings for every rule, and verifies the candidates while they are still in memory. Neither postings nor
texts are shuffled, so common trigrams do not become hot keys.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, length

from obscube.llm.arrays import iter_chunks
from obscube.llm.texts import pack_row, text_or_empty
from obscube.llm.trigram_index import TrigramIndex, build_trigram_query

PLACEHOLDER = "[REDACTED]"


class SecretRule(NamedTuple):
    """A detection rule for one kind of secret. The pattern is matched under ``re.ASCII``, leftmost first, without overlap.

    ``group`` is the capture group containing the secret. Secrets shorter than ``min_length`` are ignored.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Published formats of common tokens and keys.
PROVIDER_RULES = (
    SecretRule("temporary_access", r"\bASIA[A-Z0-9]{16}\b"),
    SecretRule("github", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{60,})"),
    SecretRule("gitlab", r"\bglpat-[\w-]{20,}"),
    SecretRule("google", r"\bAIza[\w-]{35}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{20,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)authorization: ?bearer ([\w.~+/=-]{16,})", group=1),
    SecretRule("url_password", r"://[^\s:/@]++:([^\s/@\[]{4,}+)(?=@)", group=1),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:(?:[^-]++|-(?!----))*+-----END [A-Z ]{0,20}PRIVATE KEY-----|(?:\s++[A-Za-z0-9+/=]{16,}+)*+)",
    ),
)
DEFAULT_RULES = BASE_RULES + PROVIDER_RULES


class _Scanner:
    """Compiled secret rules with their trigram queries and a shared prefilter index."""

    def __init__(self, rules: Sequence[SecretRule]) -> None:
        self.searches = [
            (
                rule,
                re.compile(rule.pattern, re.ASCII),
                build_trigram_query(rule.pattern),
            )
            for rule in rules
        ]
        self.index = TrigramIndex(query for _, _, query in self.searches)

    def scan(
        self, texts: pa.Array
    ) -> Iterator[tuple[str, list[tuple[SecretRule, re.Match]]]]:
        """Yield each text with its matches, sorted by start offset and then by rule order."""
        for segment in iter_chunks(texts):
            postings, segment_texts = self.index.postings(segment), segment.to_pylist()
            findings = [[] for _ in segment_texts]
            for rule, pattern, query in self.searches:
                for text_idx in np.flatnonzero(self.index.candidates(query, postings)):
                    matches = pattern.finditer(segment_texts[text_idx])
                    findings[text_idx] += [
                        (rule, match)
                        for match in matches
                        if len(match[rule.group]) >= rule.min_length
                    ]
            for text, text_findings in zip(segment_texts, findings, strict=True):
                yield text, sorted(
                    text_findings, key=lambda finding: finding[1].start()
                )


def scan_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES
) -> DataFrame:
    """Scan each row for secrets and return ``doc_id, findings``.

    ``findings`` is an array of ``kind, start, end``, sorted by start offset and then by rule order. Offsets are
    zero-based code point positions, and the end is exclusive. Findings of different kinds may overlap. A rule with
    no required trigrams, such as ``hex``, scans every text. Null and empty texts produce an empty array.
    """
    scanner = _Scanner(rules)

    @arrow_udf("array<struct<kind string, start int, end int>>")
    def find_secrets(texts: pa.Array) -> pa.Array:
        spans = [
            [(rule.kind, *match.span()) for rule, match in findings]
            for _, findings in scanner.scan(texts)
        ]
        return pa.array(
            spans,
            pa.list_(
                pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
            ),
        )

    return docs.select("doc_id", find_secrets(text_or_empty()).alias("findings"))


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES
) -> DataFrame:
    """Return all rows with each secret replaced by a placeholder. Overlapping secrets share one placeholder.

    The name that a secret is assigned to is preserved. If present, ``n_chars`` is recomputed for redacted texts.
    Rows without secrets, including those with null text, are unchanged.
    """
    scanner = _Scanner(rules)

    @arrow_udf("string")
    def redact_or_null(texts: pa.Array) -> pa.Array:
        secrets = (
            (text, [match.span(rule.group) for rule, match in findings])
            for text, findings in scanner.scan(texts)
        )
        return pa.array(
            [_redact_spans(text, spans) if spans else None for text, spans in secrets],
            pa.string(),
        )

    def build_output_column(name: str) -> Column:
        updated = {"text": col("changed"), "n_chars": length("changed")}.get(name)
        original = col("row")[name]
        return (
            original
            if updated is None
            else coalesce(updated.cast(docs.schema[name].dataType), original)
        ).alias(name)

    return docs.select(
        pack_row(docs), redact_or_null(text_or_empty()).alias("changed")
    ).select(*map(build_output_column, docs.columns))


def _redact_spans(text: str, spans: list[tuple[int, int]]) -> str:
    parts, cursor = [], 0
    for start, end in sorted(spans):
        if start >= cursor:
            parts += [text[cursor:start], PLACEHOLDER]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
