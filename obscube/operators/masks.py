"""Derive cloud masks, land masks and coverage from a product's missing values.

Masks must be computed before gap filling, which would remove the missing values they depend on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    expr,
    lit,
    try_divide,
    when,
)

from obscube.functions.columns import CLOUD_MASK, KEPT, LAND_MASK, all_missing

# In a cloud-affected product, a cell is land if it is empty in more than this percentage of a window's time steps.
LAND_PERCENT = 95


def add_masks(
    windows: DataFrame, channels: Sequence[str], mask_names: Sequence[str]
) -> DataFrame:
    """Add the requested mask columns. Their definitions depend on which combination is requested."""
    if CLOUD_MASK in mask_names and LAND_MASK in mask_names:
        return add_cloud_and_land_masks(windows, channels)
    if CLOUD_MASK in mask_names:
        return add_cloud_mask(windows, channels)
    return add_land_mask(windows, channels) if LAND_MASK in mask_names else windows


def add_cloud_mask(windows: DataFrame, channels: Sequence[str]) -> DataFrame:
    """Add a cloud mask for a satellite product: 1 where all channels are missing, including over land."""
    return windows.withColumn(CLOUD_MASK, all_missing(channels).cast("double"))


def add_land_mask(windows: DataFrame, channels: Sequence[str]) -> DataFrame:
    """Add a land mask for a gap-free model product: 1 where a cell is empty at every time step of its window."""
    is_land = bool_and(all_missing(channels)).over(
        Window.partitionBy("id", "lat", "lon")
    )
    return windows.withColumn(LAND_MASK, is_land.cast("double"))


def add_cloud_and_land_masks(
    windows: DataFrame, channels: Sequence[str], land_percent: float = LAND_PERCENT
) -> DataFrame:
    """Add both masks: cells empty in more than ``land_percent`` of time steps are land, and other gaps are cloud."""
    is_empty = all_missing(channels)
    cell_window = Window.partitionBy("id", "lat", "lon")
    is_land = _is_land(
        count_if(is_empty).over(cell_window), count("*").over(cell_window), land_percent
    )
    flagged = windows.withColumn("_land", is_land)
    masks = {CLOUD_MASK: is_empty & ~col("_land"), LAND_MASK: col("_land")}
    return flagged.withColumns(
        {name: mask.cast("double") for name, mask in masks.items()}
    ).drop("_land")


def water_coverage(
    windows: DataFrame, channels: Sequence[str], land_percent: float = LAND_PERCENT
) -> DataFrame:
    """Compute ``water_cells``, the cloud-free ``clear_cells`` among them, and their ``ratio`` for each window.

    Land and cloud are classified as in ``add_cloud_and_land_masks``. The ratio is null for all-land windows.
    """
    is_water = ~_is_land(col("empty"), col("steps"), land_percent)
    counts = (
        count_empty_steps(windows, channels)
        .groupBy("id")
        .agg(
            F.sum(when(is_water, col("steps")).otherwise(0)).alias("water_cells"),
            F.sum(when(is_water, expr("steps - empty")).otherwise(0)).alias(
                "clear_cells"
            ),
        )
    )
    return counts.withColumn("ratio", try_divide("clear_cells", "water_cells"))


def count_empty_steps(
    windows: DataFrame, channels: Sequence[str], by: Sequence[str] = ("id",)
) -> DataFrame:
    """Count the total (``steps``) and all-missing (``empty``) time steps for each location in each window."""
    grouped = windows.groupBy(*by, "lat", "lon")
    return grouped.agg(
        count("*").alias("steps"), count_if(all_missing(channels)).alias("empty")
    )


def filter_by_coverage(windows: DataFrame, min_ratio: float) -> DataFrame:
    """Keep the masked windows whose cloud-free fraction of water cells is at least ``min_ratio``.

    Without a land mask, every cell counts as water. Without a cloud mask, nothing is dropped;
    otherwise all-land windows are always dropped.
    """
    return (
        flag_by_coverage(windows.withColumn(KEPT, lit(True)), min_ratio)
        .where(KEPT)
        .drop(KEPT)
    )


def flag_by_coverage(windows: DataFrame, min_ratio: float) -> DataFrame:
    """Apply the ``filter_by_coverage`` check to rows flagged ``KEPT``, clearing the flag instead of dropping rows."""
    if CLOUD_MASK not in windows.columns:
        return windows
    water_sql = f"{KEPT} and {LAND_MASK} = 0" if LAND_MASK in windows.columns else KEPT
    id_window = Window.partitionBy("id")
    is_clear = expr(f"{water_sql} and {CLOUD_MASK} = 0")
    ratio = try_divide(
        count_if(is_clear).over(id_window), count_if(expr(water_sql)).over(id_window)
    )
    return windows.withColumn(
        KEPT, when(ratio >= min_ratio, col(KEPT)).otherwise(False)
    )


def _is_land(empty_steps: Column, total_steps: Column, land_percent: float) -> Column:
    return 100 * empty_steps > land_percent * total_steps
