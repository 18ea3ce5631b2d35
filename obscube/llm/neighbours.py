"""Pair every document with the next one, without a global window.

Documents are partitioned by rank into equal-sized blocks, so a skewed id distribution has no effect. Each block
also gets a copy of the next block's first row, so the payload columns go through only one shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    desc,
    lead,
    lit,
    lpad,
    md5,
    struct,
)

from obscube.cluster import materialized
from obscube.llm.arrays import lengths_to_offsets, concat_ranges, utf8_bytes
from obscube.llm.texts import text_or_empty
from obscube.operators.numbering import add_row_numbers

MIN_ROWS_PER_BLOCK = 128
MAX_BLOCKS = 100_000

# Lexicographic sort key: a non-null id flag, the id as 16 hex digits, and the text's MD5 as 32 hex digits.
_SORT_KEY_DTYPE = np.dtype("S49")


def with_next_row(docs: DataFrame, payload_cols: Mapping[str, Column]) -> DataFrame:
    """Return each row's ``doc_id``, ``block`` and ``payload_cols``, plus the ``next`` row's payload as a struct.

    Rows are ordered by integer id descending, nulls last, and the last row wraps around to the first. Ties are broken
    by the MD5 of the text, descending. Only rows with the same id and text are guaranteed to share a block.
    """
    hex_id = lpad(F.hex(col("doc_id").cast("long").bitwiseXOR(lit(-(2**63)))), 16, "0")
    sort_key = concat(
        coalesce(concat(lit("1"), hex_id), lit("0" * 17)), md5(text_or_empty())
    ).alias("place")
    boundaries = _compute_block_boundaries(materialized(docs.select(sort_key)))

    @arrow_udf("array<long>")
    def assign_blocks(sort_keys: pa.Array) -> pa.Array:
        keys = _to_sort_keys(sort_keys)
        block_ids = np.searchsorted(boundaries, keys)
        copies = 1 + (boundaries[block_ids] == keys)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(copies),
            concat_ranges(block_ids, copies) % len(boundaries),
        )

    payload = struct(
        *(column.alias(name) for name, column in payload_cols.items())
    ).alias("values")
    rows = docs.select(
        "doc_id", sort_key, payload, assign_blocks(sort_key).alias("blocks")
    )
    rows = rows.selectExpr(
        "doc_id", "place", "values", "posexplode_outer(blocks) as (copy, block)"
    )
    next_payload = lead("values").over(
        Window.partitionBy("block").orderBy("copy", desc("place"))
    )
    return (
        rows.withColumn("next", next_payload)
        .where("copy = 0")
        .select("doc_id", "block", "values.*", "next")
    )


def _compute_block_boundaries(sort_keys: DataFrame) -> np.ndarray:
    """Return the maximum sort key of each block in ascending order, for at most ``MAX_BLOCKS`` blocks."""
    num_rows = sort_keys.count()
    block_size = max(math.ceil(num_rows / MAX_BLOCKS), MIN_ROWS_PER_BLOCK)
    boundaries = add_row_numbers(sort_keys, ["place"], "rank").where(
        f"({num_rows - 1} - rank) % {block_size} = 0"
    )
    return np.unique(_to_sort_keys(boundaries.toArrow()["place"].combine_chunks()))


def _to_sort_keys(key_strings: pa.Array) -> np.ndarray:
    return utf8_bytes(key_strings)[0].view(_SORT_KEY_DTYPE)
