"""Mix sources to target weights by pivotal dependent rounding.

A source's target implies a fractional copy count for each of its documents. Documents with fractional counts
are paired, and part of the word allocation is transferred between them, in a random direction, until one count
is an integer. This preserves both expected values and the total (Deville and Tillé, "Unequal
probability sampling without replacement through a splitting method", 1998). A source therefore misses its target
by at most half a document, whereas the error of independent sampling grows with the square root of the row count.

Pairing follows a binary tree over the bits of the document hashes. Tasks round entire subtrees and pass one
remaining fraction per subtree to the next level, so a very large source does not cause skew, and the result
is independent of both the partitioning and where the tree is split.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    explode,
    expr,
    floor,
    isnull,
    least,
    lit,
    row_number,
    shiftrightunsigned,
    size,
    struct,
    when,
    xxhash64,
)

from obscube.cluster import materialized
from obscube.llm.arrays import splitmix64, uniform
from obscube.llm.texts import pack_row, tie_breaker, text_or_empty, extract_words
from obscube.operators.joins import lookup_join
from obscube.operators.numbering import add_row_numbers

_HASH_BITS = 63


@dataclass(frozen=True)
class MixSpec:
    """Mix settings: sample ``budget`` times the corpus word count, using each source at most ``max_repeats`` times.

    Each task rounds about ``2 ** subtree_bits`` documents at a time. This setting does not affect the result.
    """

    budget: float = 1.5
    max_repeats: float = 2.0
    seed: int = 0
    subtree_bits: int = 12

    def __post_init__(self) -> None:
        if not (
            0 <= self.budget < math.inf
            and 0 < self.max_repeats < math.inf
            and self.subtree_bits > 0
        ):
            raise ValueError(
                "the budget must not be negative, and max_repeats and subtree_bits must be positive"
            )


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``source, weight``, assigning ``weights`` round-robin to sources sorted by code point, nulls last."""
    sources = docs.select("source").distinct().withColumn("unnamed", isnull("source"))
    ranked = add_row_numbers(sources, ["unnamed", "source"], "rank")
    return ranked.select(
        "source",
        lit(list(map(float, weights)))[col("rank") % len(weights)].alias("weight"),
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, spec: MixSpec = MixSpec()
) -> DataFrame:
    """Return ``doc_id, source, size, source_size, target, copies`` for every row, including rows with zero copies.

    Sizes and targets are in words. ``weights`` has ``source`` and ``weight`` columns. Null is treated as a regular
    source. Sources without a positive weight and texts without words are excluded from the mix. Every other row
    gets ``target / source_size`` copies, rounded down or up; duplicate rows are counted and rounded individually.
    """
    return _with_copy_counts(docs, weights, spec).select(
        "doc_id", "source", "size", "source_size", "target", "copies"
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, spec: MixSpec = MixSpec()
) -> DataFrame:
    """Return the mixed corpus, replicating each row by its ``plan_mix`` copy count. Rows and ids are unchanged."""
    planned = _with_copy_counts(docs, weights, spec, pack_row(docs))
    return planned.select(
        "row", explode(array_repeat(lit(0), col("copies").cast("int")))
    ).select("row.*")


def compute_source_targets(sources: DataFrame, spec: MixSpec) -> DataFrame:
    """Add a ``target`` column to a materialized DataFrame with one ``source_size`` and ``weight`` per source.

    The budget is allocated by weight. Any excess over a source's limit is redistributed among the others until no
    source exceeds its limit. Each iteration is a single aggregation, so this scales to any number of sources.
    """
    limit = col("source_size") * float(spec.max_repeats)
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= limit
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, limit)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_rate = (
            (spec.budget * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_rate <= words_per_weight:
            return sources.withColumn("target", least(limit, weight * words_per_weight))
        words_per_weight = next_rate


def _with_copy_counts(
    docs: DataFrame, weights: DataFrame, spec: MixSpec, *passthrough_cols: Column
) -> DataFrame:
    """Compute copy counts on narrow sampling units, one per id, source and text, and join them back to the rows."""
    doc_hash = shiftrightunsigned(
        xxhash64(lit(spec.seed), "doc_id", "source", text_or_empty()), 64 - _HASH_BITS
    )
    unit_key = struct("source", "doc_id", doc_hash.alias("position")).alias("unit")
    doc_sizes = docs.select(
        unit_key, size(extract_words(text_or_empty())).cast("long").alias("size")
    )
    units = materialized(
        doc_sizes.groupBy("unit").agg(
            F.max("size").alias("size"), count("*").alias("rows")
        )
    )
    units = units.withColumn("pool", struct("unit.source"))

    height = expr("int(log2(count(*))) + 1 as height")
    source_sizes = units.groupBy("pool").agg(
        expr("sum(size * rows) as source_size"), height
    )
    source_weights = weights.where("weight > 0 and not isnan(weight)").groupBy(
        struct("source").alias("pool")
    )
    source_weights = source_weights.agg(F.sum("weight").cast("double").alias("weight"))
    sources = materialized(
        source_sizes.join(source_weights, "pool", "left").fillna(0.0, ["weight"])
    )
    units = lookup_join(
        units, compute_source_targets(sources, spec), ["pool"], spread_by="unit"
    )

    expected_copies = expr("if(size > 0, rows * (target / source_size), 0d) as amount")
    units = units.select(
        "unit", "size", "rows", "source_size", "target", "height", expected_copies
    )
    units = _round_amounts(
        units, sources.agg(F.max("height")).first()[0] or 0, spec.subtree_bits
    )

    rows = docs.select(unit_key, tie_breaker(docs).alias("tie"), *passthrough_cols)
    rows = rows.withColumn(
        "turn", row_number().over(Window.partitionBy("unit").orderBy("tie"))
    ).join(units, "unit")
    copies = expr("(cast(amount as long) + rows - turn) div rows")
    return rows.withColumns(
        {"doc_id": col("unit.doc_id"), "source": col("unit.source"), "copies": copies}
    )


def _round_amounts(units: DataFrame, max_height: int, subtree_bits: int) -> DataFrame:
    """Round every ``amount``, level by level. Each source's last fractional amount is rounded to the nearest integer.

    Each source's tree is split according to its own ``height`` to avoid fragmenting small sources into tiny subtrees.
    """
    is_integer = col("amount") == floor("amount")
    rounded_dfs = []
    for level in range(subtree_bits, max_height + subtree_bits, subtree_bits):
        subtree = expr(
            f"shiftright(unit.position, {_HASH_BITS} - greatest(height - {level}, 0))"
        )
        units = materialized(
            units.groupBy("unit.source", subtree).applyInArrow(
                _round_subtree, units.schema
            )
        )
        rounded_dfs.append(units.where(is_integer))
        units = units.where(~is_integer)
    return reduce(
        DataFrame.union, rounded_dfs, units.withColumn("amount", F.round("amount"))
    )


def _round_subtree(units: pa.Table) -> pa.Table:
    hashes = units["unit"].combine_chunks().field("position").to_numpy()
    order = np.lexsort((units["size"].to_numpy(), hashes))
    units = units.take(order)
    amounts = round_fractions(
        hashes[order], units["size"].to_numpy(), units["amount"].to_numpy()
    )
    return units.set_column(
        units.column_names.index("amount"), "amount", pa.array(amounts)
    )


def round_fractions(
    hashes: np.ndarray, sizes: np.ndarray, amounts: np.ndarray
) -> np.ndarray:
    """Round all but at most one amount, preserving the sum of ``size * amount`` and each amount's expected value.

    ``hashes`` must be sorted ascending. Two fractional amounts are paired at the tree node for their longest
    common hash prefix, and their random draw is derived from that node.
    """
    integer_parts, fractions = np.divmod(amounts, 1.0)
    pending = np.flatnonzero(fractions > 0)
    height = 0
    while len(pending) > 1:
        nodes = hashes[pending] >> height
        same_node = nodes[:-1] == nodes[1:]
        pair_starts = np.flatnonzero(same_node & ~np.append(False, same_node[:-1]))
        if len(pair_starts) == 0:
            height += 1
            continue
        a = pending[pair_starts]
        b = pending[pair_starts + 1]
        draws = uniform(
            splitmix64(
                splitmix64(nodes[pair_starts].view(np.uint64) + 1)
                ^ hashes[b].view(np.uint64)
            )
        )
        fractions[a], fractions[b] = _round_pair(
            fractions[a], sizes[a], fractions[b], sizes[b], draws
        )
        pending = pending[(fractions[pending] > 0) & (fractions[pending] < 1)]
    return integer_parts + fractions


def _round_pair(
    a: np.ndarray,
    a_size: np.ndarray,
    b: np.ndarray,
    b_size: np.ndarray,
    draws: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Transfer as many words as possible to ``a`` or ``b``, with probabilities that preserve both expected values."""
    total_words = a * a_size + b * b_size
    a_max = np.minimum(total_words, a_size)
    a_min = np.maximum(total_words - b_size, 0)
    a_increases = draws * (a_max - a_min) < a * a_size - a_min
    a_words = np.where(a_increases, a_max, a_min)
    b_words = np.where(
        a_increases,
        np.maximum(total_words - a_size, 0),
        np.minimum(total_words, b_size),
    )
    return np.minimum(a_words / a_size, 1), np.minimum(b_words / b_size, 1)
