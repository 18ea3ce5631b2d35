"""Quarter-degree map tiles indexed along a Z-order (Morton) curve.

A tile id interleaves the bits of its row and column indices. An aligned square of tiles maps to one contiguous id
range and any bounding box is covered by a few, whereas row-major order would need one range per row. Ids increase
with both coordinates, so the ids of a box's minimum and maximum corners bound all tiles inside it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from obscube.functions.columns import MAP_TILE

TILES_PER_DEGREE = 4
TILE_INDEX_BITS = 12
# Saved in a staged product's metadata. Stored tile ids are only used if the tiling scheme matches.
TILE_ORDER = f"z-order, {TILES_PER_DEGREE} per degree, {TILE_INDEX_BITS} bits"

_TILES_PER_AXIS = 1 << TILE_INDEX_BITS


def tile_index_sql(degrees: str) -> str:
    """Return SQL for the tile row index of a latitude or column index of a longitude, clamped to the valid range."""
    return f"least(greatest(floor({degrees} * {TILES_PER_DEGREE}), {-_TILES_PER_AXIS // 2}), {_TILES_PER_AXIS // 2 - 1}) + {_TILES_PER_AXIS // 2}"


def with_map_tile(cells: DataFrame) -> DataFrame:
    """Add a tile id column computed from ``lat`` and ``lon``."""
    bits = (
        f"shiftleft(2 * (_row & {1 << bit}) + (_column & {1 << bit}), {bit})"
        for bit in range(TILE_INDEX_BITS)
    )
    indexed_df = cells.drop(MAP_TILE).selectExpr(
        "*", f"{tile_index_sql('lat')} as _row", f"{tile_index_sql('lon')} as _column"
    )
    return indexed_df.selectExpr("*", f"{' | '.join(bits)} as {MAP_TILE}").drop(
        "_row", "_column"
    )


def compute_tile_indices(degrees: np.ndarray) -> np.ndarray:
    """Compute tile indices for an array of coordinates. NumPy equivalent of ``tile_index_sql``."""
    return (
        (np.floor(degrees * TILES_PER_DEGREE) + _TILES_PER_AXIS // 2)
        .clip(0, _TILES_PER_AXIS - 1)
        .astype(np.int64)
    )


def encode_tile_ids(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Encode row and column indices as Z-order tile ids."""
    return sum(
        (2 * (rows & 1 << bit) + (columns & 1 << bit)) << bit
        for bit in range(TILE_INDEX_BITS)
    )


def compute_tile_ranges(lats: np.ndarray, lons: np.ndarray) -> list[np.ndarray]:
    """Return four tile id ranges covering each bounding box. All arrays have one ``[min, max]`` row per box.

    The Z-order curve is discontinuous where a high index bit flips, so each axis is split at its largest discontinuity.
    """

    def split_axis(degrees: np.ndarray) -> list[np.ndarray]:
        low, high = compute_tile_indices(degrees).T
        lower_bits = np.maximum(np.frexp(low ^ high)[1] - 1, 0)
        split_index = high >> lower_bits << lower_bits
        return [np.c_[low, np.maximum(split_index - 1, low)], np.c_[split_index, high]]

    return [
        encode_tile_ids(rows, columns)
        for rows in split_axis(lats)
        for columns in split_axis(lons)
    ]
