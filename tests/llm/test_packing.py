"""Tests for sequence packing against a sequential reference, and for document-to-sequence round trips."""

import json
import math
import zlib
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from obscube.llm import queries
from obscube.llm.packing import (
    DOT_PRODUCT,
    RESIDUAL_NORM,
    PackingSpec,
    best_fit_decreasing,
    chunk_documents,
    pack_documents,
    assign_chunks_to_sequences,
)
from tests.builders import make_df, collect_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_conflicting_columns

FRAGMENTS = [
    *"ab Z1.,'\n\t\x00\x85  é漢😀",
    "  ",
    "'s",
    "'ll",
    " the",
    "...",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
    min_size=1,
    max_size=8,
)
SPECS = st.builds(
    PackingSpec,
    max_tokens=st.just(32),
    max_documents=st.sampled_from([1, 2, 4, 32]),
    max_attention=st.sampled_from([None, 512]),
    weights=st.sampled_from([(1, 0, 0), (1, 1, 1), (1, 0.25, 4)]),
    rule=st.sampled_from([RESIDUAL_NORM, DOT_PRODUCT]),
)


@pytest.fixture(scope="module")
def codec(spark):
    return queries.load_byte_codec(spark)


@pytest.fixture(scope="module")
def encoder(codec):
    return codec.open()


@pytest.fixture(scope="module")
def ids_of(codec):
    tokenizer = Tokenizer.from_str(codec.definition)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def encode_texts(encoder, texts):
    batches = encoder.encode(pa.array(texts))
    return [
        [*doc_tokens, 2]
        for _, ids, offsets in batches
        for doc_tokens in np.split(ids, offsets[1:-1])
    ]


def split_into_chunks(ids, max_length):
    bounds = [0, *range(len(ids) % max_length or max_length, len(ids) + 1, max_length)]
    return [(start, ids[start:stop]) for start, stop in pairwise(bounds)]


def pack_sequentially(lengths, spec):
    remaining_by_bin, placements = {}, []
    for chunk_index, length in enumerate(lengths):
        demand = (length, 1, length**2)

        def compute_fit_cost(bin_id):
            terms = [
                (w, r / c, d / c)
                for w, r, d, c in zip(
                    spec.weights, remaining_by_bin[bin_id], demand, spec.capacity
                )
            ]
            return sum(
                w * ((r - d) ** 2 if spec.rule == RESIDUAL_NORM else r * d)
                for w, r, d in terms
            )

        feasible_bins = [
            bin_id
            for bin_id, remaining in remaining_by_bin.items()
            if all(r >= d for r, d in zip(remaining, demand))
        ]
        bin_id = min(feasible_bins, key=compute_fit_cost, default=chunk_index)
        remaining = remaining_by_bin.get(bin_id, spec.capacity)
        placements.append((bin_id, spec.max_tokens - remaining[0]))
        remaining_by_bin[bin_id] = [r - d for r, d in zip(remaining, demand)]
    return placements


def collect_and_validate_sequences(layout_df, spec):
    sequences = defaultdict(list)
    for sequence_id, offset, length in collect_tuples(
        layout_df, "sequence_id", "offset", "length"
    ):
        assert offset == sum(sequences[sequence_id])
        sequences[sequence_id].append(length)
    for lengths in sequences.values():
        assert all(
            used <= limit
            for used, limit in zip(
                (sum(lengths), len(lengths), np.dot(lengths, lengths)), spec.capacity
            )
        )
    return list(sequences.values())


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(texts=TEXTS)
def test_word_level_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    assert encoder.rules is not None
    assert encode_texts(encoder, texts) == list(map(ids_of, texts))


def test_model_with_normalizer_falls_back_to_full_text_encoding(codec, ids_of):
    lowercase_definition = json.dumps(
        json.loads(codec.definition) | {"normalizer": {"type": "Lowercase"}}
    )
    encoder = replace(codec, definition=lowercase_definition).open()
    assert encoder.rules is None
    assert encode_texts(encoder, ["İ And SO", "", "x"]) == [
        ids_of("İ And SO".lower()),
        [2],
        ids_of("x"),
    ]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 22), max_size=60), SPECS)
def test_batched_packing_matches_sequential_packing(lengths, spec):
    lengths.sort(reverse=True)
    assert list(
        zip(*best_fit_decreasing(np.array(lengths, np.int64), spec))
    ) == pack_sequentially(lengths, spec)


@pytest.mark.parametrize(
    ("limits", "sequences"),
    [({}, 3), ({"max_documents": 2}, 6), ({"max_attention": 200}, 4)],
    ids=["tokens", "documents", "attention"],
)
def test_each_capacity_limit_is_enforced(limits, sequences):
    assert (
        len(
            set(
                best_fit_decreasing(
                    np.full(12, 8), PackingSpec(max_tokens=32, **limits)
                )[0]
            )
        )
        == sequences
    )


def test_sample_corpus_chunks_match_reference_and_pack_near_optimally(
    spark, corpus_dir, ids_of
):
    layout_df = queries.packing_layout(spark, corpus_dir)
    assert collect_tuples(
        layout_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == [
        (
            doc_id,
            chunk_index,
            start,
            len(ids),
            zlib.crc32(np.array(ids, "<u4").tobytes()),
        )
        for doc_id, text in collect_tuples(
            queries.read_table(spark, corpus_dir, "documents"), "doc_id", "text"
        )
        for chunk_index, (start, ids) in enumerate(
            split_into_chunks(ids_of(text), 1024)
        )
    ]
    sequences = collect_and_validate_sequences(layout_df, queries.TRAINING_PACKING_SPEC)
    assert len(sequences) <= 1.005 * math.ceil(sum(map(sum, sequences)) / 1024)


def test_splits_only_documents_over_token_limit(spark, codec):
    chunks_df = chunk_documents(
        documents(spark, [" a" * n for n in (3, 4, 7)]),
        codec,
        PackingSpec(max_tokens=4),
    )
    expected = [(0, 0, 0, 4), (1, 0, 0, 1), (1, 1, 1, 4), (2, 0, 0, 4), (2, 1, 4, 4)]
    assert collect_tuples(chunks_df.drop("token_ids")) == expected


def test_edge_case_rows_round_trip_through_packing(odd_docs, codec, ids_of):
    spec = PackingSpec(
        max_tokens=2048, max_documents=4, max_attention=2 * 700**2, pool_pieces=100
    )
    actual_chunks = Counter()
    for sequence in pack_documents(odd_docs, codec, spec).collect():
        ids, lengths = (
            np.frombuffer(sequence.token_ids, "<u4").tolist(),
            sequence.lengths,
        )
        assert (
            len(ids) == sum(lengths) <= 2048
            and len(lengths) <= 4
            and np.dot(lengths, lengths) <= 2 * 700**2
        )
        spans = zip(sequence.doc_ids, pairwise(accumulate(lengths, initial=0)))
        actual_chunks.update(
            (doc_id, *ids[start:stop]) for doc_id, (start, stop) in spans
        )
    expected_chunks = (
        (doc_id, *ids)
        for doc_id, text, *_ in EDGE_CASE_ROWS
        for _, ids in split_into_chunks(ids_of(text), spec.piece_tokens)
    )
    assert actual_chunks == Counter(expected_chunks)


def test_duplicate_rows_are_spread_across_pools_with_columns_preserved(spark):
    chunks_df = with_conflicting_columns(
        spark.range(3000).selectExpr("7 as doc_id", "1 as length", "'k' as key")
    )
    spec = PackingSpec(max_tokens=4096, max_documents=4096, pool_pieces=300)
    layout_df = assign_chunks_to_sequences(
        chunks_df.selectExpr("*", "'old' as offset"), spec
    )
    assert layout_df.columns == [*chunks_df.columns, "sequence_id", "offset"]
    assert layout_df.drop("sequence_id", "offset").collect() == chunks_df.collect()
    assert max(map(len, collect_and_validate_sequences(layout_df, spec))) < 400


def test_empty_input_returns_no_sequences_and_invalid_input_raises(
    spark, odd_docs, codec
):
    assert pack_documents(odd_docs.limit(0), codec).collect() == []
    with pytest.raises(ValueError, match="3 pieces"):
        assign_chunks_to_sequences(
            make_df(spark, "length long", [(None,), (0,), (1025,), (1024,)])
        )
    with pytest.raises(ValueError, match="rule"):
        PackingSpec(rule="first_fit")
