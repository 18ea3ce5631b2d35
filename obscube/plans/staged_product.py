"""Storage for the normalised copy of a gridded product, with upserts for later deliveries."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by

from obscube.cluster import checkpoint_dataframe, run_concurrently
from obscube.functions.columns import (
    AXES,
    DELIVERY_ID,
    MAP_TILE,
    STEP_DATE,
    get_channel_columns,
    quoted,
    require_columns,
)
from obscube.functions.tiles import TILE_ORDER, with_map_tile
from obscube.operators.axes import build_axis_table
from obscube.sources.tables import BY_DAY, Table


class StagedProduct:
    """A product's cell table, partitioned by day and sorted along a space-filling curve, and its axis table.

    Both tables record a revision in their metadata. If an interrupted write leaves them out of sync, the
    axes are recomputed from the cells.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.cells = Table(
            spark, f"{path}/cells", BY_DAY, sort_by=(MAP_TILE, "lat", "lon")
        )
        self._axes = Table(spark, f"{path}/axes")

    def exists(self) -> bool:
        """Return whether staging has finished."""
        return self.cells.exists()

    def read(self) -> DataFrame:
        """Read the cells. If the stored tile order differs, drop the tile column so coordinates are used instead."""
        cells = self.cells.read()
        return (
            cells
            if self.cells.notes().get("tile_order") == TILE_ORDER
            else cells.drop(MAP_TILE)
        )

    def axes(self) -> DataFrame:
        """Return the product's axis table, recomputing it with ``build_axis_table`` if it is out of sync."""
        in_sync = self._axes.notes() == self.cells.notes()
        return (
            self._axes.read()
            if in_sync
            else checkpoint_dataframe(build_axis_table(self.cells.read()))
        )

    def write(self, product_df: DataFrame) -> None:
        """Write a normalised product, overwriting any existing copy."""
        metadata = {"revision": uuid.uuid4().hex, "tile_order": TILE_ORDER}
        run_concurrently(
            self.spark,
            lambda: self.cells.write(with_map_tile(product_df), **metadata),
            lambda: self._axes.write(build_axis_table(product_df), **metadata),
        )

    def upsert(self, deliveries: DataFrame) -> DataFrame:
        """Upsert normalised rows that have a ``delivery_id``, and return their distinct cell keys.

        Each cell takes all its values, including nulls, from the row with the highest ``delivery_id``. That id
        is stored with the cell, so the upsert is idempotent, independent of ordering and batching, and safe
        to retry after an interruption. Only the affected day partitions are rewritten.
        """
        require_columns([DELIVERY_ID], deliveries.columns, "the delivery")
        cell_keys = [name for name in (*AXES, "depth") if name in deliveries.columns]
        latest_values = (
            max_by(quoted(name), DELIVERY_ID).alias(name)
            for name in get_channel_columns(deliveries)
        )
        latest = checkpoint_dataframe(
            deliveries.groupBy(*cell_keys).agg(
                *latest_values, F.max(DELIVERY_ID).alias(DELIVERY_ID)
            )
        )

        existing = self.cells.read_around(latest)
        require_columns(
            existing.drop(STEP_DATE, MAP_TILE).columns, latest.columns, "the delivery"
        )
        updates = latest.select(
            *cell_keys, *map(quoted, get_channel_columns(existing)), DELIVERY_ID
        )
        if DELIVERY_ID in existing.columns:
            applied = existing.where(col(DELIVERY_ID).isNotNull()).select(
                *cell_keys, col(DELIVERY_ID).alias("applied")
            )
            newer = updates.join(applied, cell_keys, "left").where(
                f"applied is null or applied < {DELIVERY_ID}"
            )
            updates = checkpoint_dataframe(newer.drop("applied"))

        metadata = self.cells.notes() | {"revision": uuid.uuid4().hex}
        axes = self.axes().unionByName(build_axis_table(updates)).distinct()
        rows = with_map_tile(updates) if MAP_TILE in existing.columns else updates
        run_concurrently(
            self.spark,
            lambda: self.cells.replace_rows(
                updates.select(*cell_keys), rows, **metadata
            ),
            lambda: self._axes.write(axes, **metadata),
        )
        return latest.select(*cell_keys)
