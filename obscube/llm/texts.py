"""Column expressions shared by all operators for accessing a document's text, words and full row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract_all,
    struct,
    xxhash64,
)

from obscube.functions.columns import column

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column_name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return coalesce(col(column_name), lit(""))


def extract_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def pack_row(docs: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns. Unpack with ``row.*``."""
    return struct(*map(column, docs.columns)).alias("row")


def tie_breaker(docs: DataFrame) -> Column:
    """Hash all columns except ``text`` to deterministically order rows with the same id and text."""
    return xxhash64(
        struct(*(column(name) for name in docs.columns if name.lower() != "text")).cast(
            "string"
        )
    )
