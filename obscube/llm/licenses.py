"""Detect licenses by hashing canonicalized text, using only built-in Spark functions.

Each text is canonicalized, loosely following the SPDX matching guidelines, and its digest is joined to the
digests of known license texts. A license file matches on its full text. To detect embedded notices and
headers, each paragraph and line is also looked up, as is each substring with the same prefix and length as
a long known text. There is no fuzzy matching: a single changed or added word, such as "not", prevents
a match.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    format_string,
    from_json,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from obscube.cluster import broadcast_if_small, materialized
from obscube.llm.full_licenses import FULL_TEXT_DIGESTS
from obscube.llm.known_licenses import (
    COPYLEFT,
    NO_GRANT,
    PERMISSIVE,
    PUBLIC_DOMAIN,
    RESTRICTED,
    iter_known_texts,
)
from obscube.llm.texts import text_or_empty

# Ordered from least to most restrictive.
CATEGORIES = [PUBLIC_DOMAIN, PERMISSIVE, COPYLEFT, RESTRICTED]

# Maps spellings that are equivalent in license text to their canonical form.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "centre": "center",
    "favour": "favor",
    "https": "http",
    "licenc": "licens",
    "organis": "organiz",
    "owner": "holder",
    "programme": "program",
    "whilst": "while",
}

# Matches a copyright statement or a list item's number or letter at the start of a line, after any comment markers.
# A copyright statement extends to the end of the line or to a sentence that grants or reserves rights.
_IGNORED_TEXT_PATTERN = (
    r"(?md)^[^\p{L}\p{N}\n©(]*+(?:"
    r"(?:copyright[ \t:]*+(?:\(c\)|©|[0-9]{4}|[<\[{]y)|©|\(c\)[ \t]*+[0-9]{4})"
    r".*?(?=all rights reserved|licen[sc]ed under|released under|$)"
    r"|\(?(?:[0-9]{1,2}|[a-z])[.)][ \t])"
)

# Canonical phrases that precede and follow a copyright holder's name in texts with a liability disclaimer.
_DISCLAIMER_MARKER = "beliable"
_HOLDER_NAME_DELIMITERS = [
    ("neitherthenameof", "maybeusedto"),
    ("softwareisprovidedby", "asisandany"),
    ("softwareisprovidedasisand", "disclaims?allwarranties"),
    ("innoeventshall", "beliablefor"),
]
# The FSF postal addresses that have appeared in GNU licenses over the years.
_FSF_ADDRESS_PATTERN = "(?:51franklin|59temple|675mass).{1,60}?[0-9]usa"

# Known texts of at least LONG_TEXT canonical characters are also searched for by their first OPENING characters.
LONG_TEXT, OPENING = 200, 32


def canonicalize_lines(text: Column) -> Column:
    """Reduce license wording to lowercase letters and digits with normalized spelling, preserving line breaks."""
    stripped = regexp_replace(lower(text), _IGNORED_TEXT_PATTERN, "")
    alphanumeric = regexp_replace(
        replace(stripped, lit("&"), lit("and")), r"[^\p{L}\p{N}\n]++", ""
    )
    return reduce(
        lambda acc, pair: replace(acc, *map(lit, pair)),
        EQUIVALENT_SPELLINGS.items(),
        alphanumeric,
    )


def built_in_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in ``license, category, text`` rows. Extend them by union, e.g. with the full SPDX list."""
    return _create_literal_df(spark, iter_known_texts(), "license", "category", "text")


def license_digests(licenses: DataFrame) -> DataFrame:
    """Canonicalize each ``license, category, text`` row and return ``license, category, opening, length, digest``."""
    canonical = licenses.select(
        "license", "category", canonicalize_lines(text_or_empty()).alias("lines")
    )
    exprs = (
        f"left(wording, {OPENING}) as opening",
        "len(wording) as length",
        "sha2(wording, 256) as digest",
    )
    return canonical.withColumn(
        "wording", _normalize_license_text(col("lines"))
    ).selectExpr("license", "category", *exprs)


def scan_licenses(docs: DataFrame, licenses: DataFrame | None = None) -> DataFrame:
    """Return ``doc_id, licenses, category, is_license_text, canonical_sha256`` for each distinct id and text.

    The ``licenses`` column holds the sorted identifiers of all detected licenses, and ``category`` is the most
    restrictive of their categories. ``is_license_text`` is true if the full text matches a known license, in which
    case matches on its fragments are ignored. "All rights reserved" is reported only if no other license matches.
    Texts with no license, including null and empty ones, get an empty list and a null category.

    The ``licenses`` argument defaults to ``built_in_licenses`` and must have the same columns. The digests in
    ``FULL_TEXT_DIGESTS`` are always included. Only one narrow row per document is shuffled.
    """
    spark = docs.sparkSession
    digests = license_digests(
        built_in_licenses(spark) if licenses is None else licenses
    )
    full_texts = _create_literal_df(
        spark, FULL_TEXT_DIGESTS, *digests.columns
    ).withColumn("length", col("length").cast("int"))
    digests = materialized(digests.union(full_texts)).where("length > 0")
    licenses = digests.select("license", "category", "digest").distinct()

    texts = docs.select(
        "doc_id",
        xxhash64("text").alias("text_hash"),
        canonicalize_lines(text_or_empty()).alias("lines"),
    )
    paragraphs = F.filter(
        split("lines", "\n\n"), lambda paragraph: paragraph.contains("\n")
    )
    candidates = concat(
        array("lines"),
        paragraphs,
        split("lines", "\n"),
        _candidate_substrings(col("lines"), digests),
    )
    digests = texts.select(
        "doc_id", "text_hash", posexplode(candidates).alias("place", "unit")
    )
    digests = digests.withColumn(
        "digest", sha2(_normalize_license_text(col("unit")), 256)
    )

    is_full_text = col("place") == 0
    is_match = col("license").isNotNull()
    matches = digests.join(broadcast_if_small(licenses), "digest", "left").where(
        is_full_text | is_match
    )
    category_rank = array_position(lit(CATEGORIES), col("category"))
    match = when(is_match, struct(category_rank, "category", "license"))
    texts = matches.groupBy("doc_id", "text_hash").agg(
        collect_set(when(is_full_text, match)).alias("as_whole"),
        collect_set(match).alias("anywhere"),
        F.max(when(is_full_text, col("digest"))).alias("canonical_sha256"),
    )
    reported = when(size("as_whole") > 0, col("as_whole")).otherwise(col("anywhere"))
    reported = F.filter(
        reported, lambda match: (match["license"] != NO_GRANT) | (size(reported) == 1)
    )
    return texts.select(
        "doc_id",
        sort_array(array_distinct(reported["license"])).alias("licenses"),
        array_max(reported)["category"].alias("category"),
        (size("as_whole") > 0).alias("is_license_text"),
        "canonical_sha256",
    )


def _normalize_license_text(lines: Column) -> Column:
    """Join canonical lines and, if they contain a liability disclaimer, strip holder names and FSF addresses."""
    joined = replace(lines, lit("\n"))
    patterns = [
        _FSF_ADDRESS_PATTERN,
        *(
            f"(?<={before}).{{1,200}}?(?={after})"
            for before, after in _HOLDER_NAME_DELIMITERS
        ),
    ]
    return when(
        joined.contains(_DISCLAIMER_MARKER),
        regexp_replace(joined, "|".join(patterns), ""),
    ).otherwise(joined)


def _candidate_substrings(lines: Column, digests: DataFrame) -> Column:
    """Extract substrings that could match a long license. Each long license adds about 60 bytes to the query plan."""
    long_licenses = digests.where(col("length") >= LONG_TEXT)
    (signatures_json,) = long_licenses.agg(
        to_json(collect_set(struct("opening", "length")))
    ).first()
    signatures = from_json(
        lit(signatures_json), "array<struct<opening string, length int>>"
    )
    line_prefixes = regexp_extract_all(
        lines, lit(f"(?md)^(?=((?:.\n*+){{{OPENING}}}))")
    )
    prefixes = array_intersect(
        transform(line_prefixes, lambda x: replace(x, lit("\n"))), signatures["opening"]
    )

    def extract_substrings(signature: Column) -> Column:
        pattern = format_string(
            "(?=(%s.{%d}))", signature["opening"], signature["length"] - OPENING
        )
        return regexp_extract_all(_normalize_license_text(lines), pattern)

    def extract_by_prefix(prefix: Column) -> Column:
        return flatten(
            transform(
                F.filter(signatures, lambda sig: sig["opening"] == prefix),
                extract_substrings,
            )
        )

    return flatten(transform(prefixes, extract_by_prefix))


def _create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], *columns: str
) -> DataFrame:
    rows_array = from_json(lit(json.dumps(list(rows))), "array<array<string>>")
    exploded = spark.range(1, numPartitions=1).select(explode(rows_array).alias("row"))
    return exploded.selectExpr(
        *(f"row[{i}] as {name}" for i, name in enumerate(columns))
    )
