"""Tests for the converted tokenizer's parity with SentencePiece, and for lossless round trips."""

import json
import random
import struct
from dataclasses import replace
from importlib.resources import files

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from obscube.llm import queries
from obscube.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    UNIGRAM,
    UNKNOWN,
    USER_DEFINED,
    PieceModel,
)
from obscube.llm.tokenization import PieceCodec, decode_documents, encode_documents
from obscube.llm.word_encoder import WordEncoder
from tests.builders import make_df, collect_column, collect_tuples
from tests.llm.corpus import documents, generate_prose

FRAGMENTS = [
    " ",
    "  ",
    " " * 15,
    "\n",
    "the",
    "ing",
    "<s>",
    "<0x41>",
    "<unk>",
    "▁",
    "é",
    "漢",
    "🦀",
    "12",
]
EDGE_CASE_TEXT = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=25
).map("".join)


@pytest.fixture(scope="module")
def codec(spark):
    return queries.load_piece_codec(spark)


@pytest.fixture(scope="module")
def both_libraries(codec):
    return codec.open(), SentencePieceProcessor(model_proto=codec.proto)


def encode_varint(value):
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + encode_varint(value >> 7)
    )


def field(field_number, value):
    if isinstance(value, bytes):
        return encode_varint(8 * field_number + 2) + encode_varint(len(value)) + value
    if isinstance(value, float):
        return encode_varint(8 * field_number + 5) + struct.pack("<f", value)
    return encode_varint(8 * field_number) + encode_varint(value)


def build_unigram_proto(byte_fallback=True, extra=()):
    """Build a minimal serialized unigram model that applies NFKC normalization and collapses whitespace."""
    rng = random.Random(0)
    vocab = ["▁", *"abfi<>s0x41", "▁a", "ab", "▁ab", "ba", "fi", "abab"]
    pieces = [
        ("<unk>", 0.0, UNKNOWN),
        ("<s>", 0.0, CONTROL),
        ("</s>", 0.0, CONTROL),
        *extra,
    ]
    pieces += [(f"<0x{byte:02X}>", 0.0, BYTE) for byte in range(256 * byte_fallback)]
    pieces += [(text, -1 - 5 * rng.random(), NORMAL) for text in vocab]
    entries = (
        field(1, field(1, text.encode()) + field(2, score) + field(3, kind))
        for text, score, kind in pieces
    )
    character_map = (
        files("sentencepiece") / "package_data" / "nmt_nfkc.bin"
    ).read_bytes()
    trainer_spec = field(3, UNIGRAM) + field(35, byte_fallback)
    normalizer_spec = field(2, character_map)
    return b"".join(entries) + field(2, trainer_spec) + field(3, normalizer_spec)


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(EDGE_CASE_TEXT)
def test_encode_and_decode_match_sentencepiece(both_libraries, text):
    converted, reference = both_libraries
    ids = reference.encode(text)
    assert converted.encode(text).ids == ids and converted.decode(
        ids
    ) == reference.decode(ids)


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.lists(EDGE_CASE_TEXT, min_size=1, max_size=6))
def test_word_level_encoding_matches_full_text_encoding(codec, both_libraries, texts):
    converted, reference = both_libraries
    ((_, ids, offsets),) = WordEncoder(converted, codec.word_rules).encode(
        pa.array(texts)
    )
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])
    ] == reference.encode(texts)


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_unigram_model_with_normalizer_matches_sentencepiece(spark, byte_fallback):
    rng = random.Random(1)
    fragments = [
        "a",
        "b",
        "ab",
        " ",
        "  ",
        "\t",
        "ﬁ",
        "Ａ",
        "漢字",
        "<s>",
        "<0x41>",
        "<unk>",
    ]
    texts = [
        "".join(rng.choices(fragments, k=length))
        for length in [*range(40)] * 5 + [3000]
    ]
    encoded_df = encode_documents(
        documents(spark, texts),
        PieceCodec.from_proto(build_unigram_proto(byte_fallback)),
    )
    assert collect_column(encoded_df, "parity") == [True] * len(texts)


@pytest.mark.parametrize(
    "proto",
    [
        b"",
        b"plain text",
        build_unigram_proto()[:50],
        build_unigram_proto(extra=[("<sep>", 0.0, USER_DEFINED)]),
    ],
    ids=["empty", "no model", "cut short", "user-defined symbol"],
)
def test_parse_rejects_invalid_or_unsupported_model(proto):
    with pytest.raises(ValueError, match="model"):
        PieceModel.parse(proto)


def test_sample_corpus_matches_sentencepiece_and_round_trips(
    spark, corpus_dir, codec, both_libraries
):
    texts = collect_column(
        queries.read_table(spark, corpus_dir, "documents"), "text", "doc_id"
    )
    encoded_df = queries.piece_tokens(spark, corpus_dir)
    expected = [
        (doc_id, ids, len(ids), True, True)
        for doc_id, ids in enumerate(both_libraries[1].encode(texts))
    ]
    assert sorted(map(tuple, encoded_df.collect())) == expected
    assert (
        collect_column(decode_documents(encoded_df, codec), "text", "doc_id") == texts
    )


def test_edge_case_rows_have_parity_and_only_space_marker_fails_round_trip(
    odd_docs, codec
):
    rows = encode_documents(odd_docs, codec).collect()
    assert len(rows) == odd_docs.count() and all(row.parity for row in rows)
    assert [row.doc_id for row in rows if not row.round_trip] == [4]
    assert [row.doc_id for row in rows if row.token_ids == []] == [0, 1, None]
    assert encode_documents(odd_docs.limit(0), codec).collect() == []


def test_parity_mismatch_is_flagged_and_corrected_or_raises_in_strict_mode(
    spark, codec, both_libraries
):
    # Force a mismatch by removing the converted model's merges that produce one word.
    definition = json.loads(codec.definition)
    definition["model"]["merges"] = [
        pair for pair in definition["model"]["merges"] if "".join(pair) != "▁water"
    ]
    broken_codec = replace(codec, definition=json.dumps(definition))
    texts = ["dry land", "open water"]
    encoded_df = encode_documents(documents(spark, texts), broken_codec)
    unaffected_ids, corrected_ids = both_libraries[1].encode(texts)
    assert collect_tuples(encoded_df, "doc_id", "token_ids", "parity") == [
        (0, unaffected_ids, True),
        (1, corrected_ids, False),
    ]
    with pytest.raises(
        Exception, match="document 1 is not encoded as SentencePiece does"
    ):
        encode_documents(documents(spark, texts), broken_codec, strict=True).collect()


def test_decode_skips_control_tokens_nulls_and_out_of_range_ids(
    spark, codec, both_libraries
):
    ids = both_libraries[1].encode(generate_prose(1))
    encoded_df = make_df(
        spark,
        "doc_id long, token_ids array<int>",
        enumerate([[1, *ids, None, -5, 10**6, 2], None, []]),
    )
    assert collect_tuples(decode_documents(encoded_df.coalesce(1), codec)) == [
        (0, generate_prose(1)),
        (1, ""),
        (2, ""),
    ]
