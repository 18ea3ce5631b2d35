"""An inverted index of byte trigrams, with Boolean queries derived from regular expressions.

See Cox, "Regular Expression Matching with a Trigram Index" (2012). The index and queries are ASCII case-insensitive.
A query may produce false positives but never false negatives.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from re import _constants as regex_codes
from re import _parser as regex_parser
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa

from obscube.llm.arrays import utf8_bytes

MAX_EXACT_STRINGS = 16


class TrigramQuery(NamedTuple):
    """A Boolean query over trigrams and subqueries: AND if ``needs_all`` is true, otherwise OR."""

    needs_all: bool
    parts: frozenset

    def trigrams(self) -> Iterator[bytes]:
        """Yield every trigram in the query and its subqueries."""
        for part in self.parts:
            yield from [part] if isinstance(part, bytes) else part.trigrams()


MATCH_ALL = TrigramQuery(True, frozenset())


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a prefilter query for the pattern under ``re.ASCII``. Return ``MATCH_ALL`` if none can be derived."""
    return _sequence_query(regex_parser.parse(pattern, re.ASCII))


class TrigramIndex:
    """Builds and evaluates per-segment posting bitmaps for the trigrams in a fixed set of queries."""

    def __init__(self, queries: Iterable[TrigramQuery]) -> None:
        trigrams = sorted(
            {trigram for query in queries for trigram in query.trigrams()}
        )
        self._rows = {trigram: row for row, trigram in enumerate(trigrams)}
        self._codes = np.array(
            [int.from_bytes(trigram) for trigram in trigrams], np.int64
        )
        self._is_opening = np.zeros(1 << 16, bool)
        self._is_opening[self._codes >> 8] = True

    def postings(self, texts: pa.Array) -> np.ndarray:
        """Return one bitmap per trigram, marking the texts that contain it."""
        data, offsets = utf8_bytes(texts)
        data = np.frombuffer(data.tobytes().lower(), np.uint8)
        prefixes = data[:-2].astype(np.uint16) << 8 | data[1:-1]
        starts = np.flatnonzero(self._is_opening.take(prefixes))
        codes = prefixes[starts].astype(np.int64) << 8 | data[starts + 2]
        rows = np.searchsorted(self._codes, codes)
        text_indices = np.searchsorted(offsets, starts, side="right") - 1
        is_match = (self._codes.take(rows, mode="clip") == codes) & (
            starts + 3 <= offsets[text_indices + 1]
        )
        postings = np.zeros((len(self._codes), len(texts)), bool)
        postings[rows[is_match], text_indices[is_match]] = True
        return postings

    def candidates(
        self, query: TrigramQuery | bytes, postings: np.ndarray
    ) -> np.ndarray:
        """Return a bitmap of the texts that satisfy the query, using intersections and unions of postings."""
        if isinstance(query, bytes):
            return postings[self._rows[query]]
        bitmaps = np.array(
            [self.candidates(part, postings) for part in query.parts], bool
        ).reshape(-1, postings.shape[1])
        return bitmaps.all(axis=0) if query.needs_all else bitmaps.any(axis=0)


def _sequence_query(items: Iterable[tuple[Any, Any]]) -> TrigramQuery:
    """Expand runs of regex items into small sets of exact strings, and require one string from each set."""
    clauses, run_strings = [], {b""}
    for opcode, operand in items:
        item_strings = _exact_strings(opcode, operand)
        if extended := _concat_exact_strings(run_strings, item_strings):
            run_strings = extended
            continue
        clauses.append(_exact_strings_query(run_strings))
        run_strings = item_strings or {b""}
        if not item_strings:
            clauses.append(_inexact_item_query(opcode, operand))
    return _all_of([*clauses, _exact_strings_query(run_strings)])


def _inexact_item_query(opcode: Any, operand: Any) -> TrigramQuery:
    """Build the query for a regex item that matches too many strings to enumerate."""
    if opcode is regex_codes.SUBPATTERN:
        return _sequence_query(operand[-1])
    if opcode is regex_codes.BRANCH:
        return _any_of([_sequence_query(branch) for branch in operand[1]])
    if (
        opcode
        in (
            regex_codes.MAX_REPEAT,
            regex_codes.MIN_REPEAT,
            regex_codes.POSSESSIVE_REPEAT,
        )
        and operand[0] > 0
    ):
        return _sequence_query(operand[2])
    return MATCH_ALL


def _exact_strings(opcode: Any, operand: Any) -> set[bytes] | None:
    """Return all strings that a regex item can match, lowercased, or None if there are too many."""
    if opcode is regex_codes.LITERAL:
        return {chr(operand).encode().lower()}
    if opcode is regex_codes.RANGE and operand[1] - operand[0] < MAX_EXACT_STRINGS:
        return {
            chr(code_point).encode().lower()
            for code_point in range(operand[0], operand[1] + 1)
        }
    if opcode in (regex_codes.AT, regex_codes.ASSERT, regex_codes.ASSERT_NOT):
        return {b""}
    if opcode is regex_codes.IN:
        return _union_exact_strings([item] for item in operand)
    if opcode is regex_codes.SUBPATTERN:
        return _union_exact_strings([operand[-1]])
    if opcode is regex_codes.BRANCH:
        return _union_exact_strings(operand[1])
    if (
        opcode in (regex_codes.MAX_REPEAT, regex_codes.MIN_REPEAT)
        and operand[1] <= MAX_EXACT_STRINGS
    ):
        return _union_exact_strings(
            list(operand[2]) * repeats for repeats in range(operand[0], operand[1] + 1)
        )
    return None


def _union_exact_strings(
    sequences: Iterable[Iterable[tuple[Any, Any]]],
) -> set[bytes] | None:
    union: set[bytes] = set()
    for sequence in sequences:
        strings = {b""}
        for item in sequence:
            if not (strings := _concat_exact_strings(strings, _exact_strings(*item))):
                return None
        union |= strings
    return union if len(union) <= MAX_EXACT_STRINGS else None


def _concat_exact_strings(
    prefixes: set[bytes], suffixes: set[bytes] | None
) -> set[bytes] | None:
    if suffixes is None or len(prefixes) * len(suffixes) > MAX_EXACT_STRINGS:
        return None
    return {prefix + suffix for prefix in prefixes for suffix in suffixes}


def _exact_strings_query(strings: set[bytes]) -> TrigramQuery:
    return _any_of(
        [
            TrigramQuery(True, frozenset(text[i : i + 3] for i in range(len(text) - 2)))
            for text in strings
        ]
    )


def _all_of(queries: list[TrigramQuery]) -> TrigramQuery:
    parts = frozenset(queries) - {MATCH_ALL}
    return next(iter(parts)) if len(parts) == 1 else TrigramQuery(True, parts)


def _any_of(queries: list[TrigramQuery]) -> TrigramQuery:
    if MATCH_ALL in queries:
        return MATCH_ALL
    return queries[0] if len(queries) == 1 else TrigramQuery(False, frozenset(queries))
