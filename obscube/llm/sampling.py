"""Deterministic, size-bounded sampling for model training."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from obscube.cluster import materialized


def bounded_sample(df: DataFrame, max_rows: int, seed: int = 0) -> pa.Table:
    """Collect up to ``max_rows`` rows with the smallest hashes, in an order independent of partitioning.

    A hash threshold pre-filters the input to slightly more than ``max_rows`` rows, limiting how many any task merges.
    """
    df = materialized(df)
    row_hash = xxhash64(lit(seed), *df.columns)
    fraction = (max_rows + 6 * math.sqrt(max_rows)) / max(df.count(), 1)
    return (
        df.where(row_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(row_hash)
        .limit(max_rows)
        .toArrow()
    )
