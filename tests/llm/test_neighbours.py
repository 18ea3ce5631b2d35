"""Tests for pairing each document with the next, using block sizes independent of the ID distribution."""

import hashlib
from collections import Counter

import pytest
from pyspark.sql.functions import col

from obscube.llm import neighbours
from obscube.llm.neighbours import with_next_row
from tests.builders import make_df, collect_column, collect_tuples
from tests.llm.corpus import EDGE_CASE_ROWS

ID_DISTRIBUTIONS = {
    "one": [5],
    "one far from the rest": [*range(-1000, 1000), 2**62],
    "a few dense runs": [
        partition << 33 | row for partition in range(4) for row in range(500)
    ],
    "mostly one id or none": [*[7, None] * 900, *range(200)],
}


def compute_expected_pairs(rows):
    def sort_key(row):
        return (
            row[0] is not None,
            row[0] or 0,
            hashlib.md5((row[1] or "").encode()).hexdigest(),
        )

    sorted_rows = sorted(rows, key=sort_key, reverse=True)
    return Counter(
        (*row, next_row[1])
        for row, next_row in zip(sorted_rows, sorted_rows[1:] + sorted_rows[:1])
    )


def collect_pairs(paired_df):
    return Counter(
        collect_tuples(paired_df.selectExpr("doc_id", "text", "next.text as next_text"))
    )


@pytest.mark.parametrize("ids", ID_DISTRIBUTIONS)
def test_pairs_match_global_sort_and_blocks_are_balanced(spark, monkeypatch, ids):
    monkeypatch.setattr(neighbours, "MAX_BLOCKS", 10)
    rows = [(doc_id, f"text {n}") for n, doc_id in enumerate(ID_DISTRIBUTIONS[ids])]
    paired_df = with_next_row(
        make_df(spark, "doc_id long, text string", rows), {"text": col("text")}
    )
    assert collect_pairs(paired_df) == compute_expected_pairs(rows)
    assert (
        max(collect_column(paired_df.groupBy("block").count(), "count"))
        <= len(rows) // 10 + 1
    )


def test_handles_edge_case_rows_and_empty_input(odd_docs, monkeypatch):
    monkeypatch.setattr(neighbours, "MIN_ROWS_PER_BLOCK", 1)
    assert collect_pairs(
        with_next_row(odd_docs, {"text": col("text")})
    ) == compute_expected_pairs([row[:2] for row in EDGE_CASE_ROWS])
    assert with_next_row(odd_docs.limit(0), {"text": col("text")}).collect() == []
