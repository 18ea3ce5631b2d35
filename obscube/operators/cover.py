"""Data skipping: read only the parts of a product that windows need, regardless of their number or spread.

The windows are covered by a limited number of bounding boxes, pushed down to the scan as simple comparisons. Spark then
prunes partitions and skips Parquet files, row groups and pages using their statistics. For a staged product, a box is
a range of days and a range of map tiles, the sort key of its files. Other products use ranges of their own coordinates.
Spark does not push ``timestamp_ntz`` predicates down to Parquet, and text files have no statistics, so the files of
those products are also pruned by their extents. Pruned files are never opened.

There is no input size limit; the cover just gets coarser, in two stages. Spark first aggregates the windows into blocks
of one tile and one day, doubling the block size until there are few enough to collect. Neighbouring blocks are then
merged where that adds the least empty space, until there are few enough boxes for a filter.

Box arrays have shape ``(boxes, 2, dimensions)`` and hold the lower and upper corners, both inclusive.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from obscube.cluster import checkpoint_dataframe
from obscube.functions.calendar import MICROS_PER_DAY
from obscube.functions.columns import (
    AXES,
    MAP_TILE,
    STEP_DATE,
    sql_double,
    drop_all_null_rows,
)
from obscube.functions.tiles import (
    TILE_INDEX_BITS,
    TILES_PER_DEGREE,
    tile_index_sql,
    compute_tile_indices,
    encode_tile_ids,
    compute_tile_ranges,
)

MAX_BLOCKS = 50_000
MAX_BOXES = 128

# Each box lengthens the filter, so it must save either this fraction of the minimum scan volume or this many tile-days.
MIN_SAVINGS_RATIO = 1 / 8
WORTHWHILE_TILES = 10_000

# Branching factor of the filter's bounding box tree, which keeps the number of comparisons per row low.
_BRANCHES = 4
# A longer filter would generate a method too large for the JVM to compile. A lambda opts it out of whole-stage codegen.
_MAX_INLINE_COMPARISONS = 40
_BOUND_AGGREGATES = {"low": "min", "high": "max"}
_FILE_PATH = "_metadata.file_path"


class _Dimension(NamedTuple):
    """A filter column, with the width of a single-value box, a small step to widen bounds, and a literal formatter."""

    name: str
    unit: float
    step: float
    literal: Callable[[float], str]


_LAT = _Dimension("lat", 0.01, 1e-4, sql_double)
_LON = _Dimension("lon", 0.01, 1e-4, sql_double)
_TIME = _Dimension(
    "time",
    MICROS_PER_DAY,
    1,
    lambda micros: f"timestamp_ntz '{np.datetime64(int(micros), 'us')}'",
)
_DAY = _Dimension(
    STEP_DATE, 1, 0, lambda days: f"date '{np.datetime64(int(days), 'D')}'"
)
_TILE = _Dimension(MAP_TILE, 1, 1, lambda tile_id: f"{int(tile_id)}L")
_BY_TILE = (_TILE, _TIME)
_BY_COORDINATES = (_LAT, _LON, _TIME)


@dataclass(frozen=True)
class FileExtents:
    """A product's sorted file paths and their bounding boxes. Held on the driver, which lists all files anyway."""

    paths: list[str]
    boxes: np.ndarray

    @classmethod
    def of(cls, product_df: DataFrame) -> FileExtents:
        """Compute the extents from the coordinates of a product read directly from files."""
        aggs = (
            expr(f"{agg}({axis}) as {bound}_{axis}")
            for bound, agg in _BOUND_AGGREGATES.items()
            for axis in AXES
        )
        extents = (
            product_df.groupBy(col(_FILE_PATH).alias("path"))
            .agg(*aggs)
            .dropna()
            .toArrow()
            .sort_by("path")
        )
        return cls(extents["path"].to_pylist(), _table_to_boxes(extents))

    def meeting(self, boxes: np.ndarray) -> str:
        """Return a SQL predicate on path ranges that includes every file overlapping any of the boxes."""
        overlaps = (
            ((self.boxes[:, 0] <= high) & (low <= self.boxes[:, 1])).all(axis=1)
            for low, high in boxes
        )
        indices = np.flatnonzero(reduce(np.logical_or, overlaps))
        if not len(indices):
            return "false"
        path_dim = _Dimension(
            _FILE_PATH,
            1,
            0,
            lambda index: f"string(x'{self.paths[int(index)].encode().hex()}')",
        )
        return _box_filter_sql(
            merge_boxes(np.c_[indices, indices][:, :, None], indices, [1], MAX_BOXES),
            [path_dim],
        )


@dataclass(frozen=True)
class Footprint:
    """The extent of a set of windows, as at most ``MAX_BLOCKS`` boxes in latitude, longitude and microseconds.

    ``windows`` is the window count, and ``shape`` is the maximum window length along each axis.
    """

    blocks: np.ndarray
    windows: int
    shape: tuple[int, int, int]

    @classmethod
    def of(cls, anchors: DataFrame) -> Footprint:
        """Compute the footprint of matched anchors."""
        low_cols, high_cols, size_cols = (
            [f"{prefix}_{axis}" for axis in AXES] for prefix in ("low", "high", "n")
        )
        blocks = anchors.selectExpr(
            f"{tile_index_sql('window_lat[0]')} as tile_row",
            f"{tile_index_sql('window_lon[0]')} as tile_column",
            "datediff(date(window_time[0]), date '0001-01-01') as day",
            *(f"window_{axis}[0] as low_{axis}" for axis in AXES),
            *(f"window_{axis}[n_{axis} - 1] as high_{axis}" for axis in AXES),
            *size_cols,
            "1L as windows",
        )
        keys = blocks.columns[:3]
        agg_funcs = dict.fromkeys(low_cols, "min") | dict.fromkeys(
            high_cols + size_cols, "max"
        )
        aggs = [
            expr(f"{agg}({name}) as {name}")
            for name, agg in (agg_funcs | {"windows": "sum"}).items()
        ]
        blocks = blocks.groupBy(keys).agg(*aggs)
        while len(collected := blocks.limit(MAX_BLOCKS + 1).toArrow()) > MAX_BLOCKS:
            blocks = checkpoint_dataframe(
                blocks.groupBy(*(expr(f"{key} div 2 as {key}") for key in keys)).agg(
                    *aggs
                )
            )
        shape = tuple(
            int(collected[name].to_numpy().max(initial=1)) for name in size_cols
        )
        return cls(
            _table_to_boxes(collected),
            int(collected["windows"].to_numpy().sum()),
            shape,
        )

    def needed(self, cells: DataFrame, files: FileExtents | None = None) -> DataFrame:
        """Filter a product to rows in the cover with a non-null value: a superset of such rows in the windows."""
        if not self.windows:
            return cells.limit(0)
        lats, lons, times = self.blocks.transpose(2, 0, 1)
        if MAP_TILE in cells.columns:
            ranges = np.concatenate(
                [
                    np.stack([tiles, times], axis=2)
                    for tiles in compute_tile_ranges(lats, lons)
                ]
            )
            boxes = _choose_cover(
                ranges, ranges[:, 0, 0].astype(np.int64), _BY_TILE, tile_area=1
            )
            predicates = [_box_filter_sql(boxes, _BY_TILE)]
        else:
            corner_tile_ids = encode_tile_ids(
                compute_tile_indices(lats[:, 0]), compute_tile_indices(lons[:, 0])
            )
            boxes = _choose_cover(
                self.blocks,
                corner_tile_ids,
                _BY_COORDINATES,
                tile_area=TILES_PER_DEGREE**-2,
            )
            predicates = [
                _box_filter_sql(boxes, _BY_COORDINATES),
                "true" if files is None else files.meeting(boxes),
            ]
        if STEP_DATE in cells.columns:
            day_ranges = merge_boxes(
                (times // MICROS_PER_DAY)[:, :, None],
                _day_numbers(times[:, 0]),
                [_DAY.unit],
                MAX_BOXES,
            )
            predicates.append(_box_filter_sql(day_ranges, [_DAY]))
        if "".join(predicates).count("=") > _MAX_INLINE_COMPARISONS:
            predicates.append("exists(array(time), step -> step is not null)")
        return drop_all_null_rows(cells.where(" and ".join(predicates)))


def merge_boxes(
    boxes: np.ndarray,
    keys: np.ndarray,
    units: Sequence[float],
    limit: int,
    base_penalty: float = 0.5,
) -> np.ndarray:
    """Merge boxes into at most ``limit`` bounding boxes that contain them all.

    Grouping boxes by the shared bit prefixes of their ``keys`` forms a binary tree. The cover is the cut through
    that tree that minimizes total volume plus a per-box penalty. The penalty starts at the volume ``base_penalty``,
    or lower if there is little to cover, and increases until the cut fits within the limit.
    """
    order = np.argsort(keys, kind="stable")
    boxes = boxes[order]
    keys = keys[order]
    levels = []
    while not levels or len(keys) > 1:
        starts = np.flatnonzero(np.diff(keys, prepend=-1))
        if not levels or len(starts) < len(keys):
            child_counts = np.diff(starts, append=len(keys))
            boxes = np.stack(
                [
                    np.minimum.reduceat(boxes[:, 0], starts),
                    np.maximum.reduceat(boxes[:, 1], starts),
                ],
                1,
            )
            levels.append(
                _TreeLevel(boxes, _volumes(boxes, units), starts, child_counts)
            )
        keys = keys[starts] >> 1
    penalty = min(
        base_penalty,
        MIN_SAVINGS_RATIO * _volumes(_min_cost_cut(levels, 0), units).sum(),
    )
    while len(cover := _min_cost_cut(levels, penalty)) > limit:
        penalty *= max(1.5, (len(cover) / limit) ** 0.5)
    return cover


class _TreeLevel(NamedTuple):
    """The nodes at one tree level: their bounding boxes, volumes, first child indices and child counts."""

    boxes: np.ndarray
    volumes: np.ndarray
    starts: np.ndarray
    children: np.ndarray


def _min_cost_cut(levels: Sequence[_TreeLevel], penalty: float) -> np.ndarray:
    """Merge nodes bottom-up if they cost no more than their children, and return the topmost merged boxes."""
    costs = levels[0].volumes + penalty
    merge_masks = [np.ones(len(levels[0].boxes), bool)]
    first_leaves = [np.arange(len(costs))]
    for level in levels[1:]:
        merge_cost = level.volumes + penalty
        split_cost = np.add.reduceat(costs, level.starts)
        costs = np.minimum(merge_cost, split_cost)
        merge_masks.append(merge_cost <= split_cost)
        first_leaves.append(first_leaves[-1][level.starts])
    is_active = np.array([True])
    boxes = []
    sort_keys = []
    for level, is_merged, first_leaf in zip(
        levels[::-1], merge_masks[::-1], first_leaves[::-1]
    ):
        boxes.append(level.boxes[is_active & is_merged])
        sort_keys.append(first_leaf[is_active & is_merged])
        is_active = np.repeat(is_active & ~is_merged, level.children)
    return np.concatenate(boxes)[np.argsort(np.concatenate(sort_keys))]


def _table_to_boxes(table: pa.Table) -> np.ndarray:
    corners = [
        [table[f"{bound}_{axis}"].to_numpy().astype(float) for axis in AXES]
        for bound in _BOUND_AGGREGATES
    ]
    return np.array(corners).transpose(2, 0, 1)


def _volumes(boxes: np.ndarray, units: Sequence[float]) -> np.ndarray:
    return (boxes[:, 1] - boxes[:, 0] + units).prod(axis=1)


def _day_numbers(micros: np.ndarray) -> np.ndarray:
    return ((micros - micros.min()) // MICROS_PER_DAY).astype(np.int64)


def _choose_cover(
    boxes: np.ndarray,
    tile_ids: np.ndarray,
    dimensions: Sequence[_Dimension],
    tile_area: float,
) -> np.ndarray:
    """Return the smaller of two covers: tile-major, which suits stations, or time-major, which suits campaigns."""
    days = _day_numbers(boxes[:, 0, -1])
    units = [dimension.unit for dimension in dimensions]
    sort_keys = (
        tile_ids << int(days.max()).bit_length() | days,
        days << 2 * TILE_INDEX_BITS | tile_ids,
    )
    base_penalty = WORTHWHILE_TILES * tile_area * MICROS_PER_DAY
    covers = (
        merge_boxes(boxes, keys, units, MAX_BOXES, base_penalty) for keys in sort_keys
    )
    return min(covers, key=lambda cover: (_volumes(cover, units).sum(), len(cover)))


def _box_filter_sql(boxes: np.ndarray, dimensions: Sequence[_Dimension]) -> str:
    """Return a SQL predicate matching rows inside any of the boxes. It may also match rows a few steps outside.

    Spark eagerly evaluates a repeated comparison for every row, so duplicate bounds are widened to make them distinct.
    """
    bound_counts: Counter[tuple[str, int, float]] = Counter()

    def build_comparison(dimension: _Dimension, bound: int, value: float) -> str:
        operator, outward_step = (
            (">=", -dimension.step) if bound == 0 else ("<=", dimension.step)
        )
        widened = value + outward_step * bound_counts[dimension.name, bound, value]
        bound_counts[dimension.name, bound, value] += 1
        return f"{dimension.name} {operator} {dimension.literal(widened)}"

    def build_predicate(node_boxes: np.ndarray, parent_bbox: np.ndarray) -> str:
        bbox = np.stack([node_boxes[:, 0].min(axis=0), node_boxes[:, 1].max(axis=0)])
        predicates = [
            build_comparison(dimensions[i], bound, bbox[bound, i])
            for bound, i in np.argwhere(bbox != parent_bbox)
        ]
        if len(node_boxes) > 1:
            branches = np.array_split(node_boxes, min(len(node_boxes), _BRANCHES))
            predicates.append(
                f"({' or '.join(build_predicate(branch, bbox) for branch in branches)})"
            )
        return " and ".join(predicates) or "true"

    return build_predicate(boxes, np.full(boxes.shape[1:], np.nan))
