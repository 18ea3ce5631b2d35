"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tests.builders import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "row row_key digest tie unit size rows amount target copies turn pool weight rank changed findings score label "
    "node n_words failed_rules host path rule verdict found lines place license category audited _text _salt a.b"
).split()


def generate_prose(seed: int, num_words: int = 120) -> str:
    """Generate text that passes every quality rule and shares no shingles with text from other seeds."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices("ghiklmnoprstu", k=rng.randint(3, 8)))
        for _ in range(num_words)
    )
    return " ".join(
        word + "." * (position % 12 == 11) for position, word in enumerate(words)
    )


def replace_words(text: str, positions: Iterable[int], marker: object = "x") -> str:
    """Replace the words at the given positions with unique placeholder words."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"new{marker}{position}"
    return " ".join(words)


WHITESPACE_TEXT = " \t\r\n\x0b\x0c"
EDGE_CASE_TEXTS = [
    None,
    "",
    WHITESPACE_TEXT,
    "one",
    "İ ß K ſ 😀\u00a0\u2028 \x00 ▁",
    "x" * 200_000,
    generate_prose(0, 60_000),
]
EDGE_CASE_ROWS = [
    *(
        (doc_id, text, "en", "odd", len(text or ""))
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ),
    *[(20, generate_prose(20), None, None, None)] * 3,
    (20, generate_prose(21), "de", "", 0),
    (None, generate_prose(22), "en", "odd", 1),
    (None, None, None, None, None),
    (-(2**63), generate_prose(23), "en", "odd", 1),
    (2**63 - 1, generate_prose(23), "en", "odd", 1),
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a ``doc_id, text`` DataFrame with sequential IDs starting at 0."""
    return make_df(spark, "doc_id long, text string", enumerate(texts))


def with_conflicting_columns(table: DataFrame) -> DataFrame:
    """Add columns whose names collide with those the operators use, plus a non-comparable map column."""
    return table.withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMN_NAMES}
        | {"tags": expr("map('k', 1)")}
    )
