"""Locality-sensitive text fingerprints based on quartile-encoded bucket counts.

The design follows Oliver, Cheng and Chen, "TLSH: A Locality Sensitive Hash" (2013), but uses 256 buckets
and a multiplicative hash, so the digests are not compatible with TLSH. A digest is 67 hex-encoded
bytes: the log-scaled text length, two quartile ratios, and two bits per bucket.
"""

from __future__ import annotations

from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    bit_count,
    bitwise_not,
    col,
    concat,
    conv,
    greatest,
    least,
    length,
    lit,
    raise_error,
    regexp_extract_all,
    shiftright,
    substring,
    transform,
    when,
    zip_with,
)

from obscube.llm.arrays import iter_chunks, splitmix64, utf8_bytes

BUCKETS = 256
WINDOW = 5
HEADER_BYTES = 3
DIGEST_BYTES = HEADER_BYTES + BUCKETS // 4

# Unrelated texts of equal length have a distance of about 420. Distances above this cap add no information.
MAX_DISTANCE = 600

_SLICE_BYTES = 1 << 14
# A triplet is the last byte of the sliding window plus two of the four before it. Each of the six has its own hash.
_EARLIER_PAIRS = np.array(list(combinations(range(WINDOW - 1), 2)))
_MULTIPLIERS = (
    splitmix64(np.arange(1, len(_EARLIER_PAIRS) + 1, dtype=np.uint64)) | 1
).astype(np.uint32)[:, None]


def fingerprint(text: Column) -> Column:
    """Compute the digest of the full text. There is no minimum length, and null is treated as an empty string."""
    return arrow_udf(_compute_digests, "string")(text)


def difference(left: Column, right: Column) -> Column:
    """Return the distance between two digests, from 0 to ``MAX_DISTANCE``, or null if either is null.

    This is a native Spark expression, so it can be used in a filter or join condition.
    """
    header_distances = zip_with(
        *(_hex_to_longs(substring(d, 1, 2 * HEADER_BYTES), 2) for d in (left, right)),
        _header_distance,
    )
    body_distances = zip_with(
        *(_hex_to_longs(F.right(d, lit(BUCKETS // 2)), 8) for d in (left, right)),
        _body_distance,
    )
    distance = aggregate(
        concat(header_distances, body_distances),
        lit(0).cast("long"),
        lambda acc, x: acc + x,
    )
    length_mismatch = F.abs(length(left) - 2 * DIGEST_BYTES) + F.abs(
        length(right) - 2 * DIGEST_BYTES
    )
    length_error = raise_error(f"a fingerprint has {2 * DIGEST_BYTES} hex digits")
    return when(length_mismatch == 0, least(distance, lit(MAX_DISTANCE))).when(
        length_mismatch > 0, length_error
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the similarity of two digests, from 0 (maximum distance) to 1 (identical)."""
    return 1 - difference(left, right) / MAX_DISTANCE


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, fingerprint`` for every row, without a shuffle. Identical texts get the same fingerprint."""
    return docs.select("doc_id", fingerprint(col("text")).alias("fingerprint"))


def bucket_counts(text_bytes: np.ndarray) -> np.ndarray:
    """Count a text's byte triplets per hash bucket. The sliding window is initially filled with zero bytes."""
    padded = np.concatenate([np.zeros(WINDOW - 1, np.uint8), text_bytes])
    counts = np.zeros(BUCKETS, np.int64)
    for start in range(0, len(text_bytes), _SLICE_BYTES):
        chunk = padded[start : start + _SLICE_BYTES + WINDOW - 1].astype(np.uint32)
        shifted = np.ndarray(
            (WINDOW, len(chunk) - WINDOW + 1), np.uint32, chunk, strides=(4, 4)
        )
        triplets = (
            shifted[_EARLIER_PAIRS[:, 0]] << 16
            | shifted[_EARLIER_PAIRS[:, 1]] << 8
            | shifted[-1]
        )
        counts += np.bincount(
            (triplets * _MULTIPLIERS >> 24).ravel(), minlength=BUCKETS
        )
    return counts


def _compute_digests(texts: pa.Array) -> pa.Array:
    digests = []
    for chunk in iter_chunks(texts.fill_null("")):
        data, offsets = utf8_bytes(chunk)
        counts = np.stack(
            [bucket_counts(data[start:stop]) for start, stop in pairwise(offsets)]
        )
        digests += [
            digest.tobytes().hex()
            for digest in _encode_digests(counts, np.diff(offsets))
        ]
    return pa.array(digests, pa.string())


def _encode_digests(counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Encode each digest as a header followed by the number of quartiles that each bucket's count exceeds."""
    quartiles = np.sort(counts, axis=1)[:, BUCKETS // 4 - 1 : -1 : BUCKETS // 4]
    codes = (counts[:, :, None] > quartiles[:, None, :]).sum(axis=2)
    body = codes.reshape(len(counts), -1, 4) @ [64, 16, 4, 1]
    ratios = 16 * quartiles[:, :2] // np.maximum(quartiles[:, 2:], 1)
    return np.column_stack(
        [np.ceil(np.log1p(lengths) / np.log(1.5)), ratios, body]
    ).astype(np.uint8)


def _hex_to_longs(hex_digits: Column, width: int) -> Column:
    groups = regexp_extract_all(hex_digits, lit("." * width), 0)
    return transform(groups, lambda digits: conv(digits, 16, 10).cast("long"))


def _header_distance(a: Column, b: Column) -> Column:
    """Return the distance between header bytes: 1 for the first step, which may be rounding, then 12 per step."""
    steps = F.abs(a - b)
    return greatest(steps, 12 * (steps - 1))


def _body_distance(a: Column, b: Column) -> Column:
    """Sum the absolute differences of 16 packed bucket codes, counting opposite quartiles as 6 instead of 3."""
    diff_bits = a.bitwiseXOR(b)
    low, high = (shiftright(diff_bits, bit).bitwiseAND(0x55555555) for bit in (0, 1))
    is_outer = bitwise_not(a.bitwiseXOR(shiftright(a, 1)))
    two_apart = high.bitwiseAND(bitwise_not(low))
    opposite = high.bitwiseAND(low).bitwiseAND(is_outer)
    return (bit_count(low) + 2 * bit_count(two_apart) + 5 * bit_count(opposite)).cast(
        "long"
    )
