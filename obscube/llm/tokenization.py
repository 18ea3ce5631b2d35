"""SentencePiece encoding and decoding with the ``tokenizers`` library, validated against SentencePiece itself."""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, coalesce, col
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from obscube.llm.arrays import iter_chunks, lengths_to_offsets, utf8_bytes
from obscube.llm.piece_model import CONTROL, SPACE_MARKER, PieceModel
from obscube.llm.texts import text_or_empty
from obscube.llm.word_encoder import BATCH_BYTES, IS_GRAPHIC, SPACE, WordEncoder

MAX_MODEL_BYTES = 64 << 20
DECODE_ROWS = 256

_PROBE_TEXTS = [
    "",
    "Plain words, 1234 and marks!",
    "  spaces   at the ends,\tand\r\nother gaps" + " " * 37,
    "<s> control and <0x41> byte names </s> <unk>",
    "Größe, ﬁn, naïve, 漢字, हिन्दी, 🦀",
]


@dataclass(frozen=True)
class PieceCodec:
    """A converted SentencePiece model, serialized for executors. ``threads`` sets the tokenizer threads per task."""

    proto: bytes
    definition: str
    word_rules: _SentencePieceWordSplitter | None
    control_ids: tuple[int, ...]
    threads: int

    @classmethod
    def load(cls, spark: SparkSession, path: str, threads: int = 2) -> PieceCodec:
        """Load a model file from any file system supported by Spark."""
        files = (
            spark.read.format("binaryFile")
            .load(path)
            .where(col("length") <= MAX_MODEL_BYTES)
            .take(2)
        )
        if len(files) != 1:
            raise ValueError(
                f"{path} is not one file of at most {MAX_MODEL_BYTES} bytes"
            )
        return cls.from_proto(bytes(files[0]["content"]), threads)

    @classmethod
    def from_proto(cls, proto: bytes, threads: int = 2) -> PieceCodec:
        """Convert a serialized model. Raise ``ValueError`` if it disagrees with SentencePiece on the edge-case probes."""
        model = PieceModel.parse(proto)
        tokenizer = model.tokenizer()
        for probe, expected_ids in zip(
            _PROBE_TEXTS,
            SentencePieceProcessor(model_proto=proto).encode(_PROBE_TEXTS),
            strict=True,
        ):
            if tokenizer.encode(probe).ids != expected_ids:
                raise ValueError(
                    f"the rebuilt model does not encode {probe!r} as SentencePiece does"
                )
        control_ids = tuple(
            token_id
            for token_id, piece in enumerate(model.pieces)
            if piece.kind == CONTROL
        )
        return cls(
            proto,
            tokenizer.to_str(),
            _SentencePieceWordSplitter.of(model),
            control_ids,
            threads,
        )

    def open(self) -> Tokenizer:
        """Create a task's tokenizer and limit its threads. By default, each worker would start one thread per core."""
        os.environ.setdefault("RAYON_NUM_THREADS", str(self.threads))
        return Tokenizer.from_str(self.definition)


def encode_documents(
    docs: DataFrame, codec: PieceCodec, strict: bool = False
) -> DataFrame:
    """Tokenize each row without a shuffle and return ``doc_id, token_ids, n_tokens, round_trip, parity``.

    No BOS or EOS token is added, so null and empty texts have no tokens. Each text is also encoded by SentencePiece,
    and ``parity`` indicates whether the ids match. On a mismatch, the row falls back to the SentencePiece ids, or the
    job fails if ``strict`` is set. ``round_trip`` indicates whether decoding the ids reproduces the original text;
    it is false for texts containing the space marker ``▁``.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(codec.open(), codec.word_rules)
        reference = SentencePieceProcessor(model_proto=codec.proto)
        for rows in (
            chunk
            for batch in batches
            for chunk in iter_chunks(batch, "text", BATCH_BYTES)
        ):
            for row_slice, ids, offsets in encoder.encode(rows["text"]):
                yield _verify_encoding(
                    rows[row_slice],
                    pa.ListArray.from_arrays(offsets, ids.view(np.int32)),
                    reference,
                    strict,
                )

    rows = docs.select("doc_id", text_or_empty().alias("text"))
    encoding_schema = (
        "token_ids array<int>, n_tokens long, round_trip boolean, parity boolean"
    )
    return rows.mapInArrow(
        encode_partition, f"{rows.select('doc_id').schema.toDDL()}, {encoding_schema}"
    )


def decode_documents(encoded_docs: DataFrame, codec: PieceCodec) -> DataFrame:
    """Decode ``doc_id, token_ids`` rows into ``doc_id, text``.

    Control tokens, nulls and out-of-vocabulary ids are skipped. A null list decodes to an empty string.
    """

    @arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = codec.open()
        for id_lists in batches:
            chunks = (
                id_lists[start : start + DECODE_ROWS]
                for start in range(0, len(id_lists), DECODE_ROWS)
            )
            decoded_chunks = (
                tokenizer.decode_batch(_filter_decodable_ids(chunk, codec.control_ids))
                for chunk in chunks
            )
            yield pa.concat_arrays(
                [pa.array(texts, pa.string()) for texts in decoded_chunks]
            )

    return encoded_docs.select(
        "doc_id", decode_batches(coalesce("token_ids", array())).alias("text")
    )


@dataclass(frozen=True)
class _SentencePieceWordSplitter:
    """Splits words at single spaces, for models whose pieces contain the space marker only as a prefix.

    ``solid`` is a mask of the byte values that cannot be part of a character that normalizes to a space or marker.
    """

    solid: np.ndarray
    starts_word: np.ndarray

    @classmethod
    def of(cls, model: PieceModel) -> _SentencePieceWordSplitter | None:
        if not model.splits_at_words:
            return None
        byte_values = np.arange(256)
        is_non_space = (
            IS_GRAPHIC
            if model.character_map
            else (byte_values != SPACE) & (byte_values != SPACE_MARKER.encode()[-1])
        )
        return cls(
            is_non_space,
            np.array([piece.text.startswith(SPACE_MARKER) for piece in model.pieces]),
        )

    def marked(self, texts: pa.Array) -> pa.Array:
        return pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )

    def unmarked(self, words: pa.Array) -> pa.Array:
        return pc.binary_replace_slice(words, 0, 1, "")

    def cuts(self, data: np.ndarray) -> np.ndarray:
        is_non_space = np.append(self.solid[data], False)
        return is_non_space[:-2] & (data[1:] == SPACE) & is_non_space[2:]

    def joinable(self, words: pa.Array) -> np.ndarray:
        data, offsets = utf8_bytes(words)
        return (
            np.diff(np.searchsorted(np.flatnonzero(~self.solid[data]), offsets)) == 1
        ) & (np.diff(offsets) > 1)

    def first_ids(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.append(self.starts_word[ids], True))


def _verify_encoding(
    rows: pa.RecordBatch, ids: pa.Array, reference: SentencePieceProcessor, strict: bool
) -> pa.RecordBatch:
    """Build the output batch, checking parity and round-tripping each full text with SentencePiece."""
    expected_ids = reference.encode(rows["text"].to_pylist(), num_threads=1)
    expected_array = pa.array(expected_ids, ids.type)
    parity = pa.array(
        [
            actual.equals(expected)
            for actual, expected in zip(ids, expected_array, strict=True)
        ]
    )
    if parity.false_count:
        if strict:
            raise ValueError(
                f"document {rows['doc_id'][parity.index(False)]} is not encoded as SentencePiece does"
            )
        ids = pc.if_else(parity, ids, expected_array)
    return pa.record_batch(
        {
            "doc_id": rows["doc_id"],
            "token_ids": ids,
            "n_tokens": pc.list_value_length(ids).cast(pa.int64()),
            "round_trip": pc.equal(
                pa.array(reference.decode(expected_ids, num_threads=1), pa.string()),
                rows["text"],
            ),
            "parity": parity,
        }
    )


def _filter_decodable_ids(
    id_lists: pa.Array, control_ids: tuple[int, ...]
) -> list[list[int]]:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    is_decodable = (ids >= 0) & ~np.isin(ids, control_ids)
    offsets = lengths_to_offsets(is_decodable)[
        lengths_to_offsets(pc.list_value_length(id_lists).to_numpy())
    ]
    return [
        doc_tokens.tolist() for doc_tokens in np.split(ids[is_decodable], offsets[1:-1])
    ]
