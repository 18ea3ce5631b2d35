"""Assign consecutive row numbers without moving all data to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from obscube.cluster import checkpoint_dataframe


def add_row_numbers(
    table: DataFrame, order_by: Sequence[str], col_name: str
) -> DataFrame:
    """Add a zero-based row number column ``col_name``, ordered by ``order_by``. The ordering should have no ties.

    The table is range-partitioned on all sort columns, so rows that share a leading value are still
    distributed across tasks. Checkpointing freezes the sampled range boundaries, which keeps the numbers
    stable across task retries. Only one row per partition is collected and broadcast.
    """
    sorted_df = checkpoint_dataframe(
        table.orderBy(*order_by).withColumns(
            {"_part": spark_partition_id(), col_name: monotonically_increasing_id()}
        )
    )
    stats = sorted_df.groupBy("_part").agg(
        count("*").alias("rows"), (F.max(col_name) + 1).alias("end")
    )
    stats = stats.toArrow().sort_by("_part")
    offsets = pa.table(
        {
            "_part": stats["_part"],
            "_shift": pc.subtract(pc.cumulative_sum(stats["rows"]), stats["end"]),
        }
    )
    joined_df = sorted_df.join(
        broadcast(table.sparkSession.createDataFrame(offsets)), "_part"
    )
    return joined_df.withColumn(col_name, col(col_name) + col("_shift")).drop(
        "_part", "_shift"
    )
