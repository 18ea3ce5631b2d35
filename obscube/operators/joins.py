"""Join strategies not built into Spark: skew-tolerant lookups and cogrouped joins on bounded groups."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from obscube.cluster import is_few, get_parallelism


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], spread_by: str = "id"
) -> DataFrame:
    """Left join a narrow, materialized lookup table: broadcast it if its row count is small, else salt the join."""
    if is_few(lookup_df):
        return df.join(broadcast(lookup_df), list(keys), "left")
    return salted_join(df, lookup_df, keys, spread_by)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], spread_by: str = "id"
) -> DataFrame:
    """Left join with a salt hashed from the ``spread_by`` column, distributing each key's rows across all tasks.

    Lookup rows are only replicated for the salts that occur with their key, so rare keys avoid needless replication.
    """
    salted_df = df.withColumn(
        "_salt", pmod(xxhash64(spread_by), lit(get_parallelism(df.sparkSession)))
    )
    salted_lookup_df = (
        salted_df.select(*keys, "_salt").distinct().join(lookup_df, list(keys))
    )
    return salted_df.join(salted_lookup_df, [*keys, "_salt"], "left").drop("_salt")


def cogroup_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    join_func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Cogroup by key and apply ``join_func`` to each pair of groups. One may be empty; both must fit in memory."""
    # toDF assigns new attribute IDs. Otherwise Spark would prune columns that both sides derive from the same source.
    grouped = [df.toDF(*df.columns).groupBy(*keys) for df in (left, right)]
    return grouped[0].cogroup(grouped[1]).applyInArrow(join_func, schema)
