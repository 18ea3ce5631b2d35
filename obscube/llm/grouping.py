"""Group aggregates and top-N per group, salted to handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from obscube.cluster import get_parallelism


def with_group_aggregates(
    df: DataFrame,
    key: str,
    aggregates: dict[str, Column],
    spread_by: str,
    having: Column | None = None,
) -> DataFrame:
    """Add each ``key`` group's aggregates to its rows, keeping only the groups that satisfy ``having``.

    A window function would process a whole group in one task. Instead, rows are partially aggregated before
    the shuffle, and the results are joined back on the key and a salt hashed from ``spread_by``. Aggregates are
    replicated only for the salts in their group, so small groups cost nothing extra and a hot key is spread
    across all tasks. The input is scanned twice, and rows with a null key are dropped.
    """
    salted = df.withColumn(
        "_salt", pmod(xxhash64(spread_by), lit(get_parallelism(df.sparkSession)))
    )
    aggregated = salted.groupBy(key).agg(
        collect_set("_salt").alias("_salts"),
        (lit(True) if having is None else having).alias("_wanted"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    replicated = aggregated.where("_wanted").select(
        key, explode("_salts").alias("_salt"), *aggregates
    )
    # A shuffle join needs this exchange anyway. If Spark broadcasts the input instead, nothing else splits a hot key.
    return salted.join(replicated.repartition(key, "_salt"), [key, "_salt"]).drop(
        "_salt"
    )


def top_n_per_group(
    df: DataFrame, key: str, order_by: Sequence[Column], n: int, spread_by: str
) -> DataFrame:
    """Return the top ``n`` rows of each ``key`` group, with a 1-based ``rank`` column.

    Groups are first salted with a hash of ``spread_by``, so only each salt's top rows are shuffled to a single task.
    """
    salt = pmod(xxhash64(spread_by), lit(get_parallelism(df.sparkSession)))
    for partition_cols in ([key, salt], [key]):
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by))
        df = df.withColumn("rank", rank).where(col("rank") <= n)
    return df
