"""Text metrics computed with built-in Spark functions, without a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    expr,
    greatest,
    inline,
    length,
    lit,
    octet_length,
    regexp_count,
    replace,
    rtrim,
    size,
    split,
    struct,
)

from obscube.llm.texts import WORD_PATTERN, text_or_empty, extract_words

# Sorting the word trigrams makes duplicates adjacent. Each duplicate pair contributes six word positions.
_SORTED_WINDOWS = """
    sort_array(cast(arrays_zip(
        slice(_words, 1, _n_windows), slice(_words, 2, _n_windows), slice(_words, 3, _n_windows),
        slice(sequence(0, _n_windows), 1, _n_windows)
    ) as array<struct<u string, v string, w string, at int>>))
"""
_WORDS_IN_REPEATED_WINDOWS = """
    size(array_distinct(flatten(zip_with(_windows, slice(_windows, 2, _n_windows), (a, b) ->
        if(a.w = b.w and a.v = b.v and a.u = b.u, array(a.at, a.at + 1, a.at + 2, b.at, b.at + 1, b.at + 2), array())
    ))))
"""


def compute_text_metrics(docs: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Return ``passthrough_cols`` and the following counts for every row. All are 0 for null or empty text.

    ``n_words``, ``n_distinct_words``
        Total and distinct words, delimited by ASCII whitespace.
    ``word_chars``
        Code points in the words.
    ``n_symbols``, ``n_capitals``, ``n_digits``, ``n_exclamations``, ``n_stops``
        Characters in ``#*$%&|<>``, uppercase letters, digits, ``!`` and ``.``.
    ``n_lines``, ``n_dup_lines``
        Lines containing a word, and how many of those duplicate an earlier line.
    ``n_bullet_lines``, ``n_ellipsis_lines``
        Lines that start with a bullet, and lines that end with an ellipsis.
    ``n_repeat_words``
        Words in any repeated word trigram, including its first occurrence.
    """
    text = col("_text")
    df = docs.select(
        struct(*passthrough_cols).alias("_kept"), text_or_empty().alias("_text")
    )
    df = df.withColumns(
        {
            "_words": extract_words(text),
            "_lines": _filter_matching_lines(split(text, "\n"), WORD_PATTERN),
        }
    )
    df = df.withColumn("_n_windows", greatest(size("_words") - 2, lit(0)))
    df = df.withColumn("_windows", expr(_SORTED_WINDOWS))
    counts = {
        "n_words": size("_words"),
        "word_chars": length(concat_ws("", "_words")),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": size("_lines") - size(array_distinct("_lines")),
        "n_repeat_words": expr(_WORDS_IN_REPEATED_WINDOWS),
        "n_distinct_words": size(array_distinct("_words")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_digits": regexp_count(text, lit("[0-9]")),
        "n_exclamations": _count_occurrences(text, "!"),
        "n_stops": _count_occurrences(text, "."),
        "n_lines": size("_lines"),
        "n_bullet_lines": size(
            _filter_matching_lines(col("_lines"), r"^\s*+[-*•‣◦]\s")
        ),
        "n_ellipsis_lines": size(F.filter("_lines", _ends_with_ellipsis)),
    }
    # The generator blocks predicate pushdown, so a downstream filter on the counts does not recompute them.
    inlined_counts = inline(
        array(
            struct(*(count.cast("long").alias(name) for name, count in counts.items()))
        )
    )
    return df.select("_kept", inlined_counts).select("_kept.*", *counts)


def _filter_matching_lines(lines: Column, pattern: str) -> Column:
    return F.filter(lines, lambda line: line.rlike(pattern))


def _count_occurrences(text: Column, ascii_character: str) -> Column:
    return octet_length(text) - octet_length(replace(text, lit(ascii_character)))


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = rtrim(replace(line, lit("\r")))
    return trimmed.endswith("...") | trimmed.endswith("…")
