"""Pack documents into training sequences using best-fit vector bin packing.

A sequence has three capacity limits: tokens, documents and attention cost, which is the sum of squared chunk
lengths when cross-document attention is masked. Documents are split only if they do not fit in an empty sequence.
Chunks are then assigned, longest first, to the best-fitting open sequence with enough remaining capacity
in all three dimensions (Panigrahy et al., "Heuristics for Vector Bin Packing", 2011).

Chunks are hash-partitioned into pools of bounded size and packed per pool. Each pool follows the corpus's length
distribution, so this costs about one partly filled sequence per pool, and no source or duplicate group is a hot key.
Only lengths are sent to the pools, and chunks that fill a whole sequence skip this shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from obscube.cluster import materialized
from obscube.llm.arrays import (
    iter_chunks,
    bytes_to_arrow_array,
    lengths_to_offsets,
    concat_ranges,
)
from obscube.llm.byte_bpe import TokenCodec
from obscube.llm.texts import pack_row, text_or_empty
from obscube.llm.word_encoder import BATCH_BYTES, TOKEN_ID

RESIDUAL_NORM = "residual_norm"
DOT_PRODUCT = "dot_product"


@dataclass(frozen=True)
class PackingSpec:
    """Sequence capacity limits and the heuristic used to choose a sequence for each chunk.

    Attributes:
        max_attention: Maximum sum of squared chunk lengths. Defaults to ``max_tokens`` squared.
        weights: Weights for tokens, documents and attention, each measured as a fraction of its capacity.
        rule: Whether to minimize the weighted norm of the capacity left after adding the chunk, or the
            weighted dot product of the remaining capacity and the chunk's demand.
        pool_pieces: Approximate number of chunks that one task packs together.
    """

    max_tokens: int = 1024
    max_documents: int = 128
    max_attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)
    rule: str = RESIDUAL_NORM
    pool_pieces: int = 50_000

    def __post_init__(self) -> None:
        if min(*self.capacity, self.pool_pieces) < 1:
            raise ValueError("the capacities and pool_pieces must be positive")
        if len(self.weights) != 3 or min(self.weights) < 0 or max(self.weights) == 0:
            raise ValueError(
                f"three weights are needed, none negative and not all 0; these are {self.weights}"
            )
        if self.rule not in (RESIDUAL_NORM, DOT_PRODUCT):
            raise ValueError(
                f"the rule is {RESIDUAL_NORM} or {DOT_PRODUCT}, not {self.rule!r}"
            )

    @property
    def capacity(self) -> tuple[int, int, int]:
        """The capacity of an empty sequence: tokens, documents and attention."""
        attention = (
            self.max_tokens**2 if self.max_attention is None else self.max_attention
        )
        return self.max_tokens, self.max_documents, attention

    @property
    def piece_tokens(self) -> int:
        """The maximum chunk length that fits in a sequence."""
        return min(self.max_tokens, math.isqrt(self.capacity[2]))

    def misfit(self, remaining: np.ndarray, demand: np.ndarray) -> np.ndarray:
        """Score a chunk against each sequence's remaining capacity. Lower is better; fuller sequences score lower."""
        terms = (
            (remaining - demand).astype(float) ** 2
            if self.rule == RESIDUAL_NORM
            else remaining * demand.astype(float)
        )
        return (
            terms * (np.array(self.weights) / np.array(self.capacity, float) ** 2)
        ).sum(axis=1)


def pack_documents(
    docs: DataFrame, codec: TokenCodec, spec: PackingSpec = PackingSpec()
) -> DataFrame:
    """Tokenize, chunk and pack ``doc_id, text`` rows into training sequences. See ``assemble_sequences``."""
    return assemble_sequences(
        assign_chunks_to_sequences(chunk_documents(docs, codec, spec), spec)
    )


def chunk_documents(
    docs: DataFrame, codec: TokenCodec, spec: PackingSpec = PackingSpec()
) -> DataFrame:
    """Tokenize and split documents into ``doc_id, piece, start, length, token_ids`` rows, without a shuffle.

    The end token is appended to each document, so a null or empty text yields one token. When a document is split,
    all chunks after the first have the maximum length. ``token_ids`` holds little-endian unsigned 32-bit ids.
    """

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = codec.open()
        for rows in (
            sub_batch
            for batch in batches
            for sub_batch in iter_chunks(batch, "text", BATCH_BYTES)
        ):
            for row_slice, ids, offsets in encoder.encode(rows["text"]):
                ids_with_eos = np.insert(ids, offsets[1:], codec.end_id)
                yield _build_chunk_batch(
                    rows["doc_id"][row_slice],
                    ids_with_eos,
                    np.diff(offsets) + 1,
                    spec.piece_tokens,
                )

    texts = docs.select("doc_id", text_or_empty().alias("text"))
    return texts.mapInArrow(
        tokenize_and_chunk,
        f"doc_id {texts.dtypes[0][1]}, piece int, start long, length long, token_ids binary",
    )


def assign_chunks_to_sequences(
    chunks: DataFrame, spec: PackingSpec = PackingSpec()
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and ``offset`` based on its ``length``. Other columns pass through.

    Chunks in a sequence are contiguous from offset 0, longest first. Duplicate rows each get their own
    position. Raises ``ValueError`` if a length is null, non-positive or too large for a sequence.
    """
    chunks = chunks.drop("sequence_id", "offset")
    length = col("length").cast("long")
    keyed = materialized(
        chunks.select(
            monotonically_increasing_id().alias("key"), length, pack_row(chunks)
        )
    )
    is_full = length == spec.max_tokens
    is_valid = coalesce(length.between(1, spec.piece_tokens), lit(False))
    num_short, num_invalid = keyed.agg(count_if(~is_full), count_if(~is_valid)).first()
    if num_invalid:
        raise ValueError(
            f"{num_invalid} pieces do not have a length from 1 to {spec.piece_tokens}"
        )

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("length", "descending"), ("key", "ascending")])
        first_chunk_indices, offsets = best_fit_decreasing(
            pool["length"].to_numpy(), spec
        )
        return pa.table(
            {
                "key": pool["key"],
                "sequence_id": pool["key"].take(first_chunk_indices),
                "offset": offsets,
            }
        )

    short_chunks = keyed.where(~is_full)
    num_pools = max(math.ceil(num_short / spec.pool_pieces), 1)
    pooled = short_chunks.select(
        "key", "length", pmod(xxhash64("key"), lit(num_pools)).alias("pool")
    )
    assignments = pooled.groupBy("pool").applyInArrow(
        pack_pool, "key long, sequence_id long, offset long"
    )
    full_chunks = keyed.where(is_full).selectExpr(
        "row.*", "key as sequence_id", "0L as offset"
    )
    return (
        short_chunks.join(assignments, "key")
        .select("row.*", "sequence_id", "offset")
        .union(full_chunks)
    )


def assemble_sequences(assigned_chunks: DataFrame) -> DataFrame:
    """Return each ``sequence_id`` with its unpadded ``token_ids`` and its chunks' ``doc_ids`` and ``lengths``."""
    sorted_chunks = expr(
        "sort_array(collect_list(struct(offset, doc_id, length, token_ids))) as pieces"
    )
    token_ids = "aggregate(pieces.token_ids, x'', (before, own) -> concat(before, own)) as token_ids"
    sequences = assigned_chunks.groupBy("sequence_id").agg(sorted_chunks)
    return sequences.selectExpr(
        "sequence_id", token_ids, "pieces.doc_id as doc_ids", "pieces.length as lengths"
    )


def best_fit_decreasing(
    lengths: np.ndarray, spec: PackingSpec
) -> tuple[np.ndarray, np.ndarray]:
    """For each chunk, return the index of the first chunk in its sequence and its own offset in that sequence.

    ``lengths`` must be in descending order. Adding a chunk makes a sequence an even better fit for the next chunk of
    that length, so equal-length chunks are assigned in bulk: open sequences in best-fit order, then new ones as needed.
    """
    remaining = np.tile(np.array(spec.capacity, np.int64), (len(lengths), 1))
    sequences = np.zeros(len(lengths), np.int64)
    offsets = np.zeros(len(lengths), np.int64)
    num_open = 0
    for neg_length, start, count in zip(
        *np.unique(-lengths, return_index=True, return_counts=True), strict=True
    ):
        demand = np.array([-neg_length, 1, neg_length**2])
        feasible = np.flatnonzero((remaining[:num_open] >= demand).all(axis=1))
        ranked = feasible[
            np.argsort(spec.misfit(remaining[feasible], demand), kind="stable")
        ]
        selected = np.append(ranked, np.arange(num_open, num_open + count))[:count]
        chunk_counts = np.diff(
            np.minimum(
                lengths_to_offsets((remaining[selected] // demand).min(axis=1)), count
            )
        )
        targets = np.repeat(selected, chunk_counts)
        positions = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
        sequences[start : start + count] = targets
        offsets[start : start + count] = (
            spec.max_tokens - remaining[targets, 0] + positions * demand[0]
        )
        remaining[selected] -= chunk_counts[:, None] * demand
        num_open = max(num_open, targets.max() + 1)
    return np.unique(sequences, return_index=True)[1][sequences], offsets


def _build_chunk_batch(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    chunk_counts = -(-doc_lengths // max_length)
    chunk_indices = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    ends = (
        np.repeat(doc_lengths - (chunk_counts - 1) * max_length, chunk_counts)
        + chunk_indices * max_length
    )
    starts = np.maximum(ends - max_length, 0)
    token_ids = bytes_to_arrow_array(
        ids, lengths_to_offsets(ends - starts) * TOKEN_ID.itemsize, pa.large_binary()
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(
                np.repeat(np.arange(len(doc_lengths)), chunk_counts)
            ),
            "piece": chunk_indices.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "token_ids": token_ids.cast(pa.binary()),
        }
    )
