"""Hard negative mining for contrastive training: find rows of another label scoring just below an anchor's positives.

Anchors and rows are hash-partitioned into blocks, and each pair of blocks is a tile that one task scores exactly. A tile
emits only its top candidates for each score window. Each is packed into a sort key of anchor, descending score and ID,
and a single shuffle partitions the keys by anchor and sorts them. Each anchor's scores are then streamed in order: every
positive opens a window, and each negative is assigned to the open windows, so an anchor's rows are never buffered.
"""

from __future__ import annotations

import math
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    desc,
    floor,
    forall,
    isnull,
    monotonically_increasing_id,
    transform,
)

from obscube.cluster import materialized, get_parallelism
from obscube.llm.arrays import top_k_indices
from obscube.llm.grouping import top_n_per_group
from obscube.operators.joins import cogroup_join

SCORES_PER_BATCH = 1 << 21
# Target number of values per block. A row's key, ID and label count as a fixed overhead.
NUMBERS_PER_BLOCK = 1 << 22
ROW_OVERHEAD_VALUES = 8

# Unsigned and big-endian, so keys sort bytewise by anchor, descending score, positives first, then ID.
_SORT_KEY_FORMAT = ">QQ?Q"
_ANCHOR_BYTES = 8
_BIAS = 1 << 63
_SCORES_SCHEMA = "anchor long, anchor_id long, tile int, vec_id long, score long"
_TRIPLETS_SCHEMA = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


@dataclass(frozen=True)
class MiningSpec:
    """Mining settings, including the number of ``positives`` per anchor and ``negatives`` per positive.

    A negative must score from ``least_percent`` to 100 percent of its positive's score. Each vector component x is
    quantized to ``floor(scale * x)``, so scores are integers and ties do not depend on floating-point rounding.
    """

    positives: int = 5
    negatives: int = 5
    least_percent: int = 80
    scale: int = 256

    def __post_init__(self) -> None:
        if (
            min(self.positives, self.negatives, self.scale) < 1
            or not 0 <= self.least_percent <= 100
        ):
            raise ValueError(
                "positives, negatives and scale must be positive, and least_percent from 0 to 100"
            )

    def least_score(self, positive_score: int) -> int:
        """Return the inclusive lower bound of a positive's score window."""
        return -(-self.least_percent * positive_score // 100)


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, spec: MiningSpec = MiningSpec()
) -> DataFrame:
    """Mine ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` from ``vec_id, embedding, label``.

    A row's score is its inner product with the anchor. Rows are ranked by descending score, then ascending ID.
    An anchor's positives are the top rows with the same label, excluding itself. A positive's negatives are the top
    rows with a different label within its score window, so a positive with a score below 0 has none.

    Rows are dropped if their ID, label or vector is null, or a component is null or not finite. Shorter vectors
    are zero-padded. Duplicate rows are kept. Vectors whose scores could overflow 64 bits raise an error.
    """
    rows = _quantize_embeddings(embeddings, is_anchor, spec.scale)
    anchors = rows.where("is_anchor")
    tiling = _Tiling.of(rows)

    def select_positives(anchor: _AnchorScores) -> np.ndarray:
        candidates = np.flatnonzero(anchor.alike & ~anchor.itself)
        return candidates[top_k_indices(anchor.scores[candidates], spec.positives)]

    def select_negatives(anchor: _AnchorScores) -> np.ndarray:
        upper_bounds = set(anchor.row["tops"])
        scores = anchor.scores
        indices = np.flatnonzero(
            ~anchor.alike
            & (scores >= min(map(spec.least_score, upper_bounds)))
            & (scores <= max(upper_bounds))
        )
        windows = (
            indices[
                (scores[indices] >= spec.least_score(upper))
                & (scores[indices] <= upper)
            ]
            for upper in upper_bounds
        )
        return np.unique(
            np.concatenate(
                [
                    window[top_k_indices(scores[window], spec.negatives)]
                    for window in windows
                ]
            )
        )

    positive_candidates = tiling.scores(anchors, rows, select_positives)
    order_by = [desc("score"), asc("vec_id")]
    positives = materialized(
        top_n_per_group(
            positive_candidates, "anchor", order_by, spec.positives, spread_by="tile"
        )
    )
    windows = positives.groupBy(col("anchor").alias("key")).agg(
        collect_list("score").alias("tops")
    )
    negatives = tiling.scores(anchors.join(windows, "key"), rows, select_negatives)

    scored = positives.unionByName(negatives, allowMissingColumns=True)
    keyed_rdd = scored.select(
        "anchor", "score", isnull("rank"), "vec_id", "anchor_id"
    ).rdd.map(_to_key_value)
    sorted_rdd = keyed_rdd.repartitionAndSortWithinPartitions(
        get_parallelism(rows.sparkSession), _anchor_hash
    )
    return rows.sparkSession.createDataFrame(
        sorted_rdd.mapPartitions(lambda pairs: iter_triplets(pairs, spec)),
        _TRIPLETS_SCHEMA,
    )


def encode_sort_key(anchor: int, score: int, is_negative: bool, vec_id: int) -> bytes:
    """Encode a binary sort key. A positive sorts before negatives of equal score because its window includes them."""
    return struct.pack(
        _SORT_KEY_FORMAT, anchor, _BIAS - 1 - score, is_negative, vec_id + _BIAS
    )


def iter_triplets(
    sorted_pairs: Iterable[tuple[bytes, int]], spec: MiningSpec
) -> Iterator[tuple[int, ...]]:
    """Yield triplet rows from ascending ``(key, anchor_id)`` pairs, keeping only the open windows in memory."""
    current_anchor, windows = None, []
    for key, anchor_id in sorted_pairs:
        anchor, inverted_score, is_negative, biased_id = struct.unpack(
            _SORT_KEY_FORMAT, key
        )
        score, vec_id = _BIAS - 1 - inverted_score, biased_id - _BIAS
        if anchor != current_anchor:
            current_anchor, windows = anchor, []
        if not is_negative:
            windows.append((vec_id, score, 0))
            continue
        windows = [
            (positive_id, positive_score, rank + 1)
            for positive_id, positive_score, rank in windows
            if rank < spec.negatives and score >= spec.least_score(positive_score)
        ]
        yield from (
            (anchor_id, positive_id, rank, vec_id, positive_score, score)
            for positive_id, positive_score, rank in windows
        )


def _to_key_value(row: Row) -> tuple[bytes, int]:
    return encode_sort_key(*row[:-1]), row[-1]


def _anchor_hash(key: bytes) -> int:
    return zlib.crc32(key[:_ANCHOR_BYTES])


def _quantize_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    """Return the valid rows with a unique ``key`` and a quantized integer ``vector``."""
    all_finite = forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    valid_rows = embeddings.where(
        col("vec_id").isNotNull() & col("label").isNotNull() & all_finite
    )
    return materialized(
        valid_rows.select(
            monotonically_increasing_id().alias("key"),
            col("vec_id").cast("long"),
            "label",
            transform("embedding", lambda x: floor(x.cast("double") * scale)).alias(
                "vector"
            ),
            is_anchor.alias("is_anchor"),
        )
    )


class _AnchorScores(NamedTuple):
    """An anchor's ``row``, its ``scores`` in one tile, and masks for same-label rows (``alike``) and the anchor ``itself``."""

    row: dict
    scores: np.ndarray
    alike: np.ndarray
    itself: np.ndarray


@dataclass(frozen=True)
class _Tiling:
    """Block counts for partitioning anchors and rows. Block assignment ignores labels and vectors to avoid skew."""

    anchor_blocks: int
    row_blocks: int
    width: int

    @classmethod
    def of(cls, rows: DataFrame) -> _Tiling:
        """Choose the fewest blocks that each fit in memory while producing enough tiles to use all cores."""
        num_rows, num_anchors, width = rows.selectExpr(
            "count(*)", "count_if(is_anchor)", "nvl(max(size(vector)), 0)"
        ).first()
        rows_per_block = max(NUMBERS_PER_BLOCK // (width + ROW_OVERHEAD_VALUES), 1)
        anchor_blocks = max(math.ceil(num_anchors / rows_per_block), 1)
        num_cores = rows.sparkSession.sparkContext.defaultParallelism
        return cls(
            anchor_blocks,
            max(
                math.ceil(num_rows / rows_per_block),
                math.ceil(num_cores / anchor_blocks),
            ),
            width,
        )

    def scores(
        self,
        anchors: DataFrame,
        rows: DataFrame,
        selector: Callable[[_AnchorScores], np.ndarray],
    ) -> DataFrame:
        """Score all anchors against all rows, keeping the rows that ``selector`` picks for each anchor and tile."""

        def score_tile(anchor_block: pa.Table, row_block: pa.Table) -> pa.Table:
            row_block = row_block.sort_by("vec_id")
            results = [np.zeros((5, 0), np.int64)]
            ids = row_block["vec_id"].to_numpy()
            for anchor in _scored(anchor_block, row_block, self.width):
                indices = selector(anchor)
                anchor_fields = (
                    anchor.row[name] for name in ("key", "vec_id", "row_block")
                )
                results.append(
                    np.stack(
                        np.broadcast_arrays(
                            *anchor_fields, ids[indices], anchor.scores[indices]
                        )
                    )
                )
            key, anchor_id, tile, vec_id, score = np.concatenate(results, axis=1)
            names = ["anchor", "anchor_id", "tile", "vec_id", "score"]
            return pa.table(
                [key, anchor_id, tile.astype(np.int32), vec_id, score], names
            )

        def assign_tiles(
            df: DataFrame,
            block_col: str,
            num_blocks: int,
            other_col: str,
            num_other_blocks: int,
        ) -> DataFrame:
            exprs = (
                f"pmod(hash(key), {num_blocks}) as {block_col}",
                f"explode(sequence(0, {num_other_blocks - 1})) as {other_col}",
            )
            return df.drop("is_anchor").selectExpr("*", *exprs)

        left = assign_tiles(
            anchors, "anchor_block", self.anchor_blocks, "row_block", self.row_blocks
        )
        right = assign_tiles(
            rows, "row_block", self.row_blocks, "anchor_block", self.anchor_blocks
        )
        return cogroup_join(
            left, right, ["anchor_block", "row_block"], score_tile, _SCORES_SCHEMA
        )


def _scored(anchors: pa.Table, rows: pa.Table, width: int) -> Iterator[_AnchorScores]:
    """Yield each anchor's inner products with all rows, computed in batches and using doubles for speed when exact."""
    if not len(anchors) or not len(rows):
        return
    left, right = _to_matrix(anchors["vector"], width), _to_matrix(
        rows["vector"], width
    )
    score_bound = math.prod(
        np.linalg.norm(matrix, axis=1).max() for matrix in (left, right)
    )
    if score_bound >= 2**62:
        raise ValueError(
            "the vectors are too long for 64-bit scores; normalise them or lower the scale"
        )
    if score_bound < 2**52:
        left, right = left.astype(float), right.astype(float)
    labels = pc.unique(rows["label"])
    keys = rows["key"].to_numpy()
    anchor_labels, row_labels = (
        pc.index_in(table["label"], labels).fill_null(-1).to_numpy()
        for table in (anchors, rows)
    )
    batch_size = max(SCORES_PER_BATCH // len(rows), 1)
    for start in range(0, len(anchors), batch_size):
        batch = slice(start, start + batch_size)
        products = (left[batch] @ right.T).astype(np.int64)
        for row, label, scores in zip(
            anchors[batch].drop_columns("vector").to_pylist(),
            anchor_labels[batch],
            products,
        ):
            yield _AnchorScores(row, scores, row_labels == label, keys == row["key"])


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix
