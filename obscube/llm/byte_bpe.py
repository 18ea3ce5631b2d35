"""Serializable ``tokenizers`` definition for Spark tasks, and word splitting for byte-level BPE models."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from obscube.llm.arrays import lengths_to_offsets, utf8_bytes
from obscube.llm.word_encoder import IS_GRAPHIC, SPACE, WordEncoder, split_words
from obscube.sources.files import read_text

_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
_IS_LETTER = np.array([bytes([code]).isalpha() for code in range(256)])
_IS_COMMA_OR_PERIOD = np.array([code in b",." for code in range(256)])
# UTF-8 lead bytes of the two-byte characters from U+00C0 onward, none of which is whitespace.
_IS_NON_SPACE_LEAD_BYTE = np.array([0xC3 <= code <= 0xDF for code in range(256)])


@dataclass(frozen=True)
class TokenCodec:
    """A tokenizer's JSON definition and its end-of-document token ID."""

    definition: str
    end_id: int

    @classmethod
    def load(cls, spark: SparkSession, path: str, end_id: int) -> TokenCodec:
        """Load a tokenizer file from any file system that Spark supports."""
        return cls(read_text(spark, path), end_id)

    def open(self) -> WordEncoder:
        """Create a single-threaded encoder for one task, with truncation and padding disabled."""
        os.environ.setdefault("RAYON_NUM_THREADS", "1")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return WordEncoder(
            tokenizer, _ByteLevelWordSplitter.of(json.loads(self.definition))
        )


@dataclass(frozen=True)
class _ByteLevelWordSplitter:
    """Splits where the byte-level regex always does: between a visible character and a space, or a letter and "," or "."."""

    token_bytes: np.ndarray

    @classmethod
    def of(cls, definition: dict) -> _ByteLevelWordSplitter | None:
        """Return a splitter if the model is a plain byte-level BPE that covers all 256 bytes, otherwise None."""
        model = definition["model"]
        added_tokens = definition["added_tokens"]
        is_plain_bpe = (
            model["type"] == "BPE"
            and definition["normalizer"] is None
            and _BYTE_LEVEL.items() <= (definition["pre_tokenizer"] or {}).items()
            and not any(
                map(
                    model.get,
                    (
                        "dropout",
                        "unk_token",
                        "continuing_subword_prefix",
                        "end_of_word_suffix",
                    ),
                )
            )
            and sum(len(token) == 1 for token in model["vocab"]) == 256
            and not any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in added_tokens
            )
        )
        if not is_plain_bpe:
            return None
        byte_lengths = {
            token_id: len(token) for token, token_id in model["vocab"].items()
        }
        byte_lengths |= {
            token["id"]: len(token["content"].encode()) for token in added_tokens
        }
        splitter = cls(
            np.array(
                [
                    byte_lengths.get(token_id, 0)
                    for token_id in range(max(byte_lengths) + 1)
                ]
            )
        )
        added_words, _ = split_words(
            pa.array([token["content"] for token in added_tokens], pa.string()),
            splitter,
        )
        return splitter if len(added_words) == len(added_tokens) else None

    def marked(self, texts: pa.Array) -> pa.Array:
        return texts

    unmarked = marked

    def cuts(self, data: np.ndarray) -> np.ndarray:
        return (
            _non_space_end_mask(data)[:-1] & (data[1:] == SPACE)
            | _IS_LETTER[data[:-1]] & _IS_COMMA_OR_PERIOD[data[1:]]
        )

    def joinable(self, words: pa.Array) -> np.ndarray:
        data, offsets = utf8_bytes(words)
        return (data[offsets[:-1]] == SPACE) & _non_space_end_mask(data)[
            offsets[1:] - 1
        ]

    def first_ids(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return np.searchsorted(lengths_to_offsets(self.token_bytes[ids]), offsets)


def _non_space_end_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that end a one- or two-byte character known not to be whitespace."""
    mask = IS_GRAPHIC[data]
    mask[1:] |= _IS_NON_SPACE_LEAD_BYTE[data[:-1]]
    return mask
