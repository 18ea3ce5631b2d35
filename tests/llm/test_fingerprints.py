"""Tests for fingerprint digests, distance and similarity, including checks against reference implementations."""

import math
import random
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit

from obscube.llm import fingerprints
from obscube.llm.fingerprints import (
    MAX_DISTANCE,
    difference,
    fingerprint,
    fingerprint_documents,
    fingerprint_similarity,
)
from tests.builders import make_df, collect_column
from tests.llm.corpus import documents, generate_prose, replace_words

PAIR_SCHEMA = "id long, a string, b string"


def digest_byte_by_byte(text):
    data, counts = bytes(4) + text.encode(), [0] * 256
    for start in range(len(data) - 4):
        for (first, second), multiplier in zip(
            combinations(range(4), 2), fingerprints._MULTIPLIERS.ravel().tolist()
        ):
            triplet = (
                data[start + first] << 16 | data[start + second] << 8 | data[start + 4]
            )
            counts[triplet * multiplier % 2**32 >> 24] += 1
    quartiles = [sorted(counts)[rank] for rank in (63, 127, 191)]
    codes = "".join(
        f"{sum(count > quartile for quartile in quartiles):02b}" for count in counts
    )
    ratios = [16 * quartile // max(quartiles[2], 1) for quartile in quartiles[:2]]
    return (
        bytes([math.ceil(math.log(len(data) - 3, 1.5)), *ratios]).hex()
        + f"{int(codes, 2):0128x}"
    )


def test_digests_match_reference_implementation(spark):
    texts = [
        "",
        "a",
        "ab",
        "größer 😀",
        generate_prose(1),
        generate_prose(2, 6000),
        "a" * 999,
    ]
    assert collect_column(
        fingerprint_documents(documents(spark, texts)), "fingerprint", "doc_id"
    ) == [digest_byte_by_byte(text) for text in texts]


def test_similarity_decreases_as_more_trailing_words_change(spark):
    text = generate_prose(1, 3000)
    variants = [
        text,
        *(replace_words(text, range(3000 - count, 3000)) for count in (10, 100, 1000)),
    ]
    pairs_df = make_df(
        spark,
        PAIR_SCHEMA,
        [(pair_id, text, variant) for pair_id, variant in enumerate(variants)],
    )
    scores = collect_column(
        pairs_df.withColumn(
            "alike",
            fingerprint_similarity(fingerprint(col("a")), fingerprint(col("b"))),
        ),
        "alike",
        "id",
    )
    assert (
        scores[0] == 1
        and scores[1] > 0.9
        and scores[-1] < 0.8
        and scores == sorted(set(scores), reverse=True)
    )


def test_distance_is_symmetric_and_bounded(spark):
    zero_digest = "00" * 67
    distance_by_digest = {
        zero_digest: 0,
        "010100" + zero_digest[6:]: 2,
        "040000" + zero_digest[6:]: 36,
        zero_digest[:-2] + "1b": 9,
        "ff" * 67: MAX_DISTANCE,
    }
    pairs_df = make_df(
        spark,
        PAIR_SCHEMA,
        [
            (pair_id, zero_digest, digest)
            for pair_id, digest in enumerate([*distance_by_digest, None])
        ],
    )
    for operands in ((col("a"), col("b")), (col("b"), col("a"))):
        assert collect_column(
            pairs_df.withColumn("apart", difference(*operands)), "apart", "id"
        ) == [*distance_by_digest.values(), None]
    with pytest.raises(Exception, match="134 hex digits"):
        pairs_df.select(difference(col("a"), lit("ab"))).collect()


def test_distance_matches_reference_implementation(spark):
    def compute_reference_distance(*digests):
        first, second = map(bytes.fromhex, digests)
        header_diffs = [abs(a - b) for a, b in zip(first[:3], second[:3])]
        bucket_diffs = [
            abs((a >> bit & 3) - (b >> bit & 3))
            for a, b in zip(first[3:], second[3:])
            for bit in (0, 2, 4, 6)
        ]
        return min(
            sum(n if n < 2 else 12 * (n - 1) for n in header_diffs)
            + sum(6 if n == 3 else n for n in bucket_diffs),
            600,
        )

    rng = random.Random(7)
    text_pairs = [
        (
            generate_prose(n, rng.randint(1, 300)),
            generate_prose(n + n % 2, rng.randint(1, 300)),
        )
        for n in range(60)
    ]
    digest_pairs = [tuple(map(digest_byte_by_byte, pair)) for pair in text_pairs]
    pairs_df = make_df(
        spark,
        PAIR_SCHEMA,
        [(pair_id, *pair) for pair_id, pair in enumerate(digest_pairs)],
    )
    actual = collect_column(
        pairs_df.withColumn("apart", difference(col("a"), col("b"))), "apart", "id"
    )
    assert (
        actual == [compute_reference_distance(*pair) for pair in digest_pairs]
        and len(set(actual)) > 40
    )


def test_edge_case_texts_map_one_to_one_to_fingerprints(odd_docs):
    rows = odd_docs.select("text", fingerprint(col("text"))).collect()
    distinct_pairs = {(text or "", digest) for text, digest in rows}
    assert (
        len(distinct_pairs)
        == len({text for text, _ in distinct_pairs})
        == len({digest for _, digest in distinct_pairs})
    )
    assert fingerprint_documents(odd_docs).count() == len(rows)
    assert fingerprint_documents(odd_docs.limit(0)).collect() == []
