"""Connected-component labelling of gaps (cloud and land) in each time step of a grid.

A time step can be far too large for one task, and one cloud can cover most of it, so each step is split
into square tiles that are labelled independently. A partial region that reaches its tile's border records
its *seams*: the cell edges shared with the adjacent tile. Partial regions that share a seam are connected.
They are merged hierarchically, in blocks of 8 by 8 tiles and then in blocks of those blocks, until one block
spans the grid. A task processes one tile's cells or one block's seams, regardless of a region's area.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr, struct

from obscube.cluster import checkpoint_dataframe
from obscube.functions.columns import AXES, all_missing, get_channel_columns
from obscube.operators.grids import Grid

TILE_SIDE = 512
BLOCK_SIDE = 8

# Partial region statistics and the ufuncs that merge them. `first` is the row-major index of the first cell.
_AGGREGATORS = {
    "cells": np.add,
    "first": np.minimum,
    "north": np.maximum,
    "west": np.minimum,
    "east": np.maximum,
}
_PARTIAL_REGION_SCHEMA = f"time_i long, {', '.join(f'{name} long' for name in _AGGREGATORS)}, seams array<long>"


def find_gap_regions(grid: Grid, tile_side: int = TILE_SIDE) -> DataFrame:
    """Return one row per 4-connected region (no diagonals) of cells that have no row or no value.

    ``time, lat, lon`` identify the westernmost cell of the region's southernmost row. ``cells`` is its
    size, ``n_lat`` and ``n_lon`` are its extent, and ``at_edge`` is true if it touches the grid's border.
    """
    tiling = _Tiling(grid.axes["lat"].size, grid.axes["lon"].size, tile_side)
    partials_df = _tiles(grid, tiling).mapInArrow(
        tiling.label_tiles, _PARTIAL_REGION_SCHEMA
    )
    completed_dfs = []
    while tiling.side < max(tiling.rows, tiling.columns):
        tiling = _Tiling(tiling.rows, tiling.columns, tiling.side * BLOCK_SIDE)
        partials_df = checkpoint_dataframe(partials_df)
        completed_dfs.append(partials_df.where("size(seams) = 0"))
        block_keys = {
            "block_row": expr(f"north div {tiling.side}"),
            "block_column": expr(f"east div {tiling.side}"),
        }
        pending_df = partials_df.where("size(seams) > 0").withColumns(block_keys)
        partials_df = pending_df.groupBy("time_i", *block_keys).applyInArrow(
            _make_block_merger(tiling), _PARTIAL_REGION_SCHEMA
        )
    for completed_df in completed_dfs:
        partials_df = partials_df.unionByName(completed_df)

    width = max(tiling.columns, 1)
    regions_df = partials_df.selectExpr(
        "*", f"first div {width} as lat_i", f"first % {width} as lon_i"
    )
    for axis in AXES:
        regions_df = regions_df.join(grid.axes[axis].positions, f"{axis}_i")
    return regions_df.selectExpr(
        "time",
        "lat",
        "lon",
        "cells",
        "int(north - lat_i + 1) as n_lat",
        "int(east - west + 1) as n_lon",
        f"lat_i = 0 or west = 0 or north = {tiling.rows - 1} or east = {tiling.columns - 1} as at_edge",
    )


def _tiles(grid: Grid, tiling: _Tiling) -> DataFrame:
    """Return one row per tile and time step, with a sparse bitmap of the cells that have a value."""
    valid_df = grid.with_positions(
        grid.cells.where(~all_missing(get_channel_columns(grid.cells)))
    )
    side = tiling.side
    tiled_df = valid_df.selectExpr(
        f"(time_i * {tiling.down} + lat_i div {side}) * {tiling.across} + lon_i div {side} as tile",
        f"lat_i % {side} * {side} + lon_i % {side} as cell",
    )
    words_df = tiled_df.groupBy("tile", expr("cell div 64 as word")).agg(
        expr("bit_or(shiftleft(1L, int(cell % 64))) as bits")
    )
    bitmaps_df = words_df.groupBy("tile").agg(
        collect_list(struct("word", "bits")).alias("bitmap")
    )
    all_tiles_df = grid.cells.sparkSession.range(
        grid.axes["time"].size * tiling.down * tiling.across
    ).toDF("tile")
    return all_tiles_df.join(bitmaps_df, "tile", "left")


@dataclass(frozen=True)
class _Tiling:
    """A time step of ``rows`` by ``columns`` cells, split into square tiles.

    For the cell with index ``c``, the north seam has id ``2c`` and the east seam has id ``2c + 1``.
    """

    rows: int
    columns: int
    side: int

    @property
    def down(self) -> int:
        """The number of tiles from south to north."""
        return math.ceil(self.rows / self.side)

    @property
    def across(self) -> int:
        """The number of tiles from west to east."""
        return math.ceil(self.columns / self.side)

    def is_border(self, seams: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the seams that lie between two tiles."""
        row, column = np.divmod(seams // 2, self.columns)
        return (np.where(seams % 2 == 0, row, column) + 1) % self.side == 0

    def label_tiles(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Label the gaps in each tile and yield the resulting partial regions."""
        for batch in batches:
            for tile_id, bitmap in zip(batch["tile"].to_pylist(), batch["bitmap"]):
                time_index, tile_row, tile_col = np.unravel_index(
                    tile_id, (tile_id + 1, self.down, self.across)
                )
                south = tile_row * self.side
                west = tile_col * self.side
                is_gap = ~self._unpack(bitmap)[
                    : self.rows - south, : self.columns - west
                ]
                if is_gap.any():
                    yield from self._label(is_gap, time_index, south, west).to_batches()

    def _unpack(self, bitmap: pa.ListScalar) -> np.ndarray:
        words = np.zeros(math.ceil(self.side**2 / 64), "<i8")
        if bitmap.is_valid:
            words[bitmap.values.field("word").to_numpy()] = bitmap.values.field(
                "bits"
            ).to_numpy()
        bits = np.unpackbits(
            words.view(np.uint8), count=self.side**2, bitorder="little"
        )
        return bits.view(bool).reshape(self.side, self.side)

    def _label(
        self, is_gap: np.ndarray, time_index: int, south: int, west: int
    ) -> pa.Table:
        """Run-length encode the gaps from west to east, then merge runs that overlap in adjacent rows."""
        transitions = np.diff(is_gap.view(np.int8), prepend=0, append=0)
        (row, start), (_, stop) = np.nonzero(transitions == 1), np.nonzero(
            transitions == -1
        )
        run_ids = np.cumsum(transitions[:, :-1] == 1).reshape(is_gap.shape) - 1
        overlaps = is_gap[:-1] & is_gap[1:]
        labels = _connected_components(
            len(row), run_ids[:-1][overlaps], run_ids[1:][overlaps]
        )

        height, width = is_gap.shape
        cell_ids = (
            (south + np.arange(height))[:, None] * self.columns
            + west
            + np.arange(width)
        )
        borders = [
            (np.s_[0], south > 0, -2 * self.columns),
            (np.s_[-1], south + height < self.rows, 0),
            (np.s_[:, 0], west > 0, -1),
            (np.s_[:, -1], west + width < self.columns, 1),
        ]
        seams = np.concatenate(
            [
                2 * cell_ids[edge][is_gap[edge] & is_interior] + offset
                for edge, is_interior, offset in borders
            ]
        )
        seam_owners = np.concatenate(
            [
                run_ids[edge][is_gap[edge] & is_interior]
                for edge, is_interior, _ in borders
            ]
        )
        run_stats = {
            "cells": stop - start,
            "first": cell_ids[row, start],
            "north": south + row,
            "west": west + start,
            "east": west + stop - 1,
        }
        return _merge_partial_regions(time_index, run_stats, labels, seams, seam_owners)


def _make_block_merger(block_tiling: _Tiling) -> Callable[[pa.Table], pa.Table]:
    """Return a function that merges a block's partial regions and keeps only the seams on the block's border."""

    def merge_block(partials: pa.Table) -> pa.Table:
        seam_lists = partials["seams"].combine_chunks()
        seams = seam_lists.flatten().to_numpy()
        seam_owners = pc.list_parent_indices(seam_lists).to_numpy()
        order = np.argsort(seams)
        seams = seams[order]
        seam_owners = seam_owners[order]
        shared_indices = np.flatnonzero(seams[1:] == seams[:-1])
        labels = _connected_components(
            len(partials), seam_owners[shared_indices], seam_owners[shared_indices + 1]
        )
        on_border = block_tiling.is_border(seams)
        stats = {name: partials[name].to_numpy() for name in _AGGREGATORS}
        return _merge_partial_regions(
            partials["time_i"][0].as_py(),
            stats,
            labels,
            seams[on_border],
            seam_owners[on_border],
        )

    return merge_block


def _connected_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return each node's zero-based component label, using union-find with path compression."""
    root = np.arange(num_nodes)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, root[root]):
            root = root[root]
        roots_differ = root[left] != root[right]
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
    return np.unique(root, return_inverse=True)[1]


def _merge_partial_regions(
    time_index: int,
    stats: dict[str, np.ndarray],
    labels: np.ndarray,
    seams: np.ndarray,
    seam_owners: np.ndarray,
) -> pa.Table:
    """Aggregate the statistics and seams of partial regions into one row per component label."""
    order = np.argsort(labels)
    _, starts = np.unique(labels[order], return_index=True)
    merged_stats = {
        name: ufunc.reduceat(stats[name][order], starts)
        for name, ufunc in _AGGREGATORS.items()
    }
    offsets = np.r_[
        0, np.cumsum(np.bincount(labels[seam_owners], minlength=len(starts)))
    ].astype(np.int32)
    seam_lists = pa.ListArray.from_arrays(
        offsets, seams[np.argsort(labels[seam_owners])]
    )
    return pa.table(
        {
            "time_i": np.full(len(starts), time_index),
            **merged_stats,
            "seams": seam_lists,
        }
    )
