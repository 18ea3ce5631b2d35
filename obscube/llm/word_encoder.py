"""Encode large batches of text into flat arrays with the ``tokenizers`` library.

Many models never merge tokens across word boundaries, and most words in a few megabytes of text are duplicates. For
these models, only the distinct words in a batch are tokenized, and NumPy reassembles each text's ids from them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from typing import Protocol

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from obscube.llm.arrays import (
    iter_chunks,
    bytes_to_arrow_array,
    lengths_to_offsets,
    concat_ranges,
    utf8_bytes,
)

TOKEN_ID = np.dtype("<u4")
# Larger batches deduplicate better, but need about ten times their size in memory.
BATCH_BYTES = 32 << 20
WORDS_PER_CALL = 128

SPACE = 0x20
IS_GRAPHIC = np.array([SPACE < code < 0x7F for code in range(256)])


class WordSplitRules(Protocol):
    """Model-specific rules for splitting text into words and concatenating them again."""

    def marked(self, texts: pa.Array) -> pa.Array:
        """Normalize the texts so that the first word has the same form as any other."""

    def unmarked(self, words: pa.Array) -> pa.Array:
        """Invert ``marked`` to produce the tokenizer's input."""

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of word starts, covering every byte except the first."""

    def joinable(self, words: pa.Array) -> np.ndarray:
        """Return a mask of the words whose token ids are unchanged when concatenated in any order."""

    def first_ids(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Convert the byte offsets of concatenated words to token offsets, including the end offset."""


class WordEncoder:
    """Per-task tokenizer that adds no special tokens. Without ``rules``, texts are encoded without splitting."""

    def __init__(self, tokenizer: Tokenizer, rules: WordSplitRules | None) -> None:
        self.tokenizer, self.rules = tokenizer, rules

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield the slice, flattened token ids and per-text offsets for each small chunk of texts."""
        if self.rules is None:
            (ids, lengths), word_indices = self._encode_each(texts), np.arange(
                len(texts)
            )
            text_offsets = np.arange(len(texts) + 1)
        else:
            words, text_offsets = split_words(self.rules.marked(texts), self.rules)
            ids, lengths, word_indices = self._encode_distinct(
                words.dictionary_encode()
            )
        starts, row = lengths_to_offsets(lengths), 0
        for count in map(len, iter_chunks(texts)):
            bounds = text_offsets[row : row + count + 1]
            chunk_words = word_indices[bounds[0] : bounds[-1]]
            offsets = lengths_to_offsets(lengths[chunk_words])[bounds - bounds[0]]
            yield slice(row, row + count), ids[
                concat_ranges(starts[chunk_words], lengths[chunk_words])
            ], offsets
            row += count

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [np.zeros(0, TOKEN_ID)], []
        for chunk in iter_chunks(
            texts if self.rules is None else self.rules.unmarked(texts)
        ):
            id_lists = [
                enc.ids
                for enc in self.tokenizer.encode_batch_fast(
                    chunk.to_pylist(), add_special_tokens=False
                )
            ]
            ids.append(np.fromiter(chain.from_iterable(id_lists), TOKEN_ID))
            lengths.extend(map(len, id_lists))
        return np.concatenate(ids), np.array(lengths, np.int64)

    def _encode_distinct(
        self, words: pa.DictionaryArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Batch-encode the distinct words. Return their ids, their token counts and each input word's index in them."""
        joinable = self.rules.joinable(words.dictionary)
        data, offsets = utf8_bytes(words.dictionary.filter(joinable))
        joined_ids, _ = self._encode_each(
            bytes_to_arrow_array(
                data, np.append(offsets[:-1:WORDS_PER_CALL], offsets[-1])
            )
        )
        joined_lengths = np.diff(self.rules.first_ids(joined_ids, offsets))
        other_ids, other_lengths = self._encode_each(words.dictionary.filter(~joinable))
        index_map = (
            np.where(
                joinable,
                np.cumsum(joinable),
                len(joined_lengths) + np.cumsum(~joinable),
            )
            - 1
        )
        return (
            np.append(joined_ids, other_ids),
            np.append(joined_lengths, other_lengths),
            index_map[words.indices.to_numpy()],
        )


def split_words(texts: pa.Array, rules: WordSplitRules) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words without dropping any bytes. Return the words and each text's offset into them."""
    data, offsets = utf8_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = rules.cuts(data)
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    return bytes_to_arrow_array(data, bounds), np.searchsorted(bounds, offsets)
