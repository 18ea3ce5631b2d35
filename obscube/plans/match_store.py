"""Storage and incremental refresh of a single product's matches."""

from __future__ import annotations

import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, lit, struct

from obscube.cluster import checkpoint_dataframe, run_concurrently
from obscube.functions.columns import AXES, get_channel_columns
from obscube.operators.anchors import (
    CELL_COLUMNS,
    FOOTPRINT_COLUMNS,
    build_anchors,
    distinct_windows,
    filter_matched,
    unmatched,
)
from obscube.operators.cutting import cut_packed_windows, cut_windows
from obscube.operators.grids import Grid
from obscube.operators.joins import lookup_join
from obscube.operators.windows import PACKED_PARQUET, is_packed, unpack_windows
from obscube.sources.tables import BY_WEEK, Partitioning, Table
from obscube.specs import WindowSpec


class MatchStore:
    """Stores a product's ``windows``, the ``anchors`` of all observations, and the ``unmatched`` ids (as CSV).

    Each window is stored as one packed row, so cubes can be built without shuffling its cells.
    Each of the three tables records its revision, and the store is complete only when all three match.
    """

    def __init__(
        self, spark: SparkSession, path: str, partitioning: Partitioning | None = None
    ) -> None:
        self.spark = spark
        self.windows = Table(
            spark, f"{path}/windows", partitioning, write_options=PACKED_PARQUET
        )
        self.anchors = Table(spark, f"{path}/anchors")
        self.unmatched = Table(spark, f"{path}/unmatched", format="csv")

    def finished(self) -> bool:
        """Return whether the last match or refresh was fully written."""
        metadata = self.windows.notes()
        return (
            bool(metadata)
            and metadata == self.anchors.notes() == self.unmatched.notes()
        )

    def read(self) -> DataFrame:
        """Read the windows as one row per cell."""
        return unpack_windows(self.read_as_stored())

    def read_as_stored(self) -> DataFrame:
        """Read the windows in their stored layout, which is packed unless an older library version wrote them."""
        return self.windows.read().drop(BY_WEEK.name, BY_WEEK.source)

    def window_axes(self) -> DataFrame:
        """Return the windows' ``spatial_axes``, using the anchors to avoid scanning the windows."""
        shape_sql = "array(n_lat, n_lon) as shape"
        return filter_matched(self.anchors.read()).selectExpr(
            "id", "window_lat as lats", "window_lon as lons", shape_sql
        )

    def shape(self) -> tuple[int, int] | None:
        """Return the ``(n_lat, n_lon)`` shape shared by all stored windows, or None if there are none."""
        shape = filter_matched(self.anchors.read()).select("n_lat", "n_lon").first()
        return shape and tuple(shape)

    def match(self, observations: DataFrame, grid: Grid, spec: WindowSpec) -> None:
        """Match all observations and overwrite the store, even if nothing matches."""
        anchors = build_anchors(observations, grid.axes, spec)
        revision = uuid.uuid4().hex
        run_concurrently(
            self.spark,
            lambda: self.windows.write(
                _build_window_rows(anchors, grid), revision=revision
            ),
            lambda: self._write_lists(anchors, revision),
        )

    def append_windows(
        self, anchors: DataFrame, grid: Grid, part_name: str, **metadata: Any
    ) -> None:
        """Append the windows for additional anchors as a named part, using the existing table's layout."""
        is_unpacked = self.windows.exists() and not is_packed(self.windows.read())
        self.windows.append(
            (cut_windows if is_unpacked else _build_window_rows)(anchors, grid),
            part_name,
            **metadata,
        )

    def refresh(
        self,
        observations: DataFrame,
        grid: Grid,
        spec: WindowSpec,
        revised_cells: DataFrame | None = None,
    ) -> DataFrame:
        """Incrementally apply observation or grid changes, with the same result as a full match.

        All anchors are recomputed, because a new time step or a different dominant shape can move any of
        them, and computing them reads no grid values. Only windows that moved, or that contain one of the
        ``revised_cells``, are re-extracted. Returns the ids of those windows. Falls back to a full match if
        the store is incomplete, has different variables or is not packed.
        """
        stored_df = self.read_as_stored() if self.finished() else None
        if (
            stored_df is None
            or not is_packed(stored_df)
            or get_channel_columns(stored_df) != get_channel_columns(grid.cells)
        ):
            self.match(observations, grid, spec)
            return observations.select("id")
        anchors = build_anchors(observations, grid.axes, spec)
        revision = uuid.uuid4().hex
        diff_df = _diff_anchors(self.anchors.read(), anchors, revised_cells)
        stale_df = checkpoint_dataframe(diff_df.where("revised or not (old <=> new)"))
        # The first time steps of the old and new windows determine which partitions to rewrite.
        start_times_sql = "array_distinct(array_compact(array(old.window_time[0], new.window_time[0])))"
        stale_keys_df = stale_df.selectExpr(
            "id", f"explode({start_times_sql}) as {BY_WEEK.source}"
        )
        run_concurrently(
            self.spark,
            lambda: self.windows.replace_rows(
                stale_keys_df, _build_window_rows(stale_df, grid), revision=revision
            ),
            lambda: self._write_lists(anchors, revision),
        )
        return stale_df.select("id")

    def _write_lists(self, anchors: DataFrame, revision: str) -> None:
        self.anchors.write(anchors, revision=revision)
        self.unmatched.write(unmatched(anchors).select("id"), revision=revision)


def _build_window_rows(anchors: DataFrame, grid: Grid) -> DataFrame:
    return cut_packed_windows(anchors, grid).selectExpr(
        "*", f"time[0] as {BY_WEEK.source}"
    )


def _diff_anchors(
    old_anchors: DataFrame, new_anchors: DataFrame, revised_cells: DataFrame | None
) -> DataFrame:
    """Full outer join the old and new matched anchors on id.

    Each row has the new anchor, both footprints, and whether any cell in the window was ``revised``.
    """
    new_anchors = filter_matched(new_anchors)
    if revised_cells is None:
        new_anchors = new_anchors.withColumn("revised", lit(False))
    else:
        # Observations in the same cell share a window. Deduplicate first so high-volume stations add no extra work.
        locations_df = distinct_windows(new_anchors).selectExpr(
            "*", "explode(window_lat) as lat"
        )
        locations_df = locations_df.selectExpr(
            *CELL_COLUMNS, "window_time", "lat", "explode(window_lon) as lon"
        )
        revised_steps_df = revised_cells.groupBy("lat", "lon").agg(
            collect_set("time").alias("revised_steps")
        )
        affected_df = locations_df.join(revised_steps_df, ["lat", "lon"]).where(
            "arrays_overlap(window_time, revised_steps)"
        )
        new_anchors = lookup_join(
            new_anchors,
            checkpoint_dataframe(
                affected_df.select(*CELL_COLUMNS, lit(True).alias("revised")).distinct()
            ),
            CELL_COLUMNS,
        )
    old_footprints_df = filter_matched(old_anchors).select(
        "id", struct(*FOOTPRINT_COLUMNS).alias("old")
    )
    return old_footprints_df.join(
        new_anchors.withColumn("new", struct(*FOOTPRINT_COLUMNS)), "id", "full"
    )
