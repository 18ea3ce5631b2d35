"""Extract space-time windows from a grid using a 3D range join implemented as an equi-join.

A cell-level join would shuffle and sort every output row, and the output can be many times larger than the grid.
Instead, the grid is split into 3D chunks (*bricks*), and each window is assigned to the brick containing its first
cell. Each brick receives the cells in the bounding box of its windows, which may overlap neighbouring bricks. A window
is therefore shuffled as one small row, co-located with all its cells, and extracted after the join: as rows by Spark,
or as arrays by NumPy.

Arrays are exploded with the ``_outer`` functions even though they are never empty. This prevents the optimizer
from inferring non-empty filters, which would evaluate each array twice.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import replace

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from obscube import cluster
from obscube.functions.columns import AXES, POSITIONS, get_channel_columns, quoted
from obscube.operators.anchors import build_anchors, filter_matched
from obscube.operators.axes import Axis
from obscube.operators.cover import Footprint
from obscube.operators.grids import Grid
from obscube.operators.joins import cogroup_join, salted_join
from obscube.operators.packed import ndarray_to_lists, batch_by_shape
from obscube.specs import WindowSpec

# Brick size in cells per axis. Larger bricks duplicate fewer cells; smaller ones bound sparse windows more tightly.
BRICK = {"lat": 24, "lon": 24, "time": 64}

# To mitigate skew, a hot brick is replicated across several salts and its windows are split among them. Each salt
# targets a fraction of the average output per task, clamped to avoid tiny groups and to fit in task memory.
SALTS_PER_TASK = 4
MIN_VALUES_PER_SALT = 1 << 20
MAX_VALUES_PER_SALT = 1 << 24
_WINDOW_OVERHEAD_VALUES = 32

# When there are too many boxes to broadcast, they are first merged into this many buckets by brick hash.
BOX_HASHES = 1 << 20

_JOIN_KEYS = ["_brick", "_salt"]
_CONFLICT_MESSAGE = "the product has different values for one cell"

# Each box index entry packs a slot into the high 32 bits and the 1-based index of its cell into the low 32 bits.
# Spark only sorts the entries as primitives if it can infer that they are non-nullable.
_LOW_32_BITS_MASK = (1 << 32) - 1
_INDEX_ENTRIES_SQL = """
    sort_array(concat(
        transform(_cells, (cell, at) -> shiftleft(bigint(nvl(cell[0], 0)), 32) + at + 1),
        array_except(
            sequence(0L, shiftleft(_volume - 1L, 32), shiftleft(1L, 32)),
            transform(_cells, cell -> shiftleft(bigint(nvl(cell[0], 0)), 32)))))"""
_DEDUPLICATE_SLOTS_SQL = f"""
    if(size(_index) = _volume, _index, filter(_index, (entry, at) -> case
        when at = 0 or shiftright(entry, 32) != shiftright(_index[at - 1], 32) then true
        when _cells[(entry & {_LOW_32_BITS_MASK}) - 1] <=> _cells[(_index[at - 1] & {_LOW_32_BITS_MASK}) - 1] then false
        else raise_error('{_CONFLICT_MESSAGE}') end))"""


def match_observations(
    observations: DataFrame, grid: Grid, spec: WindowSpec = WindowSpec()
) -> DataFrame:
    """Return the window for each observation that matches the grid."""
    return cut_windows(build_anchors(observations, grid.axes, spec), grid)


def nearest_values(
    observations: DataFrame, grid: Grid, spec: WindowSpec = WindowSpec()
) -> DataFrame:
    """Return ``id`` and the grid variables at the nearest cell and time step, for observations within tolerance."""
    single_cell_spec = replace(spec.resized(degrees=0, days=0), shape=(1, 1))
    return match_observations(observations, grid, single_cell_spec).drop(
        *POSITIONS, *AXES
    )


def cut_windows(anchors: DataFrame, grid: Grid) -> DataFrame:
    """Extract the window for each matched anchor. Anchors must lie on this grid and should be checkpointed.

    Windows are dense: cells missing from the grid produce rows with null values. Duplicate grid rows are deduplicated,
    and populated rows take precedence over all-null rows. Conflicting values for a required cell raise an error.
    """
    channels = get_channel_columns(grid.cells)
    windows, cells = _key_by_brick(filter_matched(anchors), grid)
    slot_sql = "_slot + (lat_i * _size_lon + lon_i) * _size_time + time_i"
    rows = _repartition_for_join(windows).withColumnsRenamed(
        {axis: f"_{axis}s" for axis in AXES}
    )
    rows = rows.join(
        _build_box_index(_repartition_for_join(cells), len(channels)).hint("merge"),
        _JOIN_KEYS,
        "left",
    )
    for axis in AXES:
        rows = rows.selectExpr("*", f"posexplode_outer(_{axis}s) as ({axis}_i, {axis})")
    keys = ["id", *POSITIONS, *AXES]
    values = (f"_cell[{i}] as {quoted(name)}" for i, name in enumerate(channels, 1))
    cell_sql = (
        f"get(_cells, int(_index[{slot_sql}] & {_LOW_32_BITS_MASK}) - 1) as _cell"
    )
    return rows.selectExpr(*keys, cell_sql).selectExpr(*keys, *values)


def cut_packed_windows(anchors: DataFrame, grid: Grid) -> DataFrame:
    """Extract windows like ``cut_windows``, but with one row per window. See ``obscube.operators.windows``."""
    channels = get_channel_columns(grid.cells)
    windows, cells = _key_by_brick(filter_matched(anchors), grid)
    value_cols = [f"_{i}" for i in range(len(channels))]

    def extract(window_rows: pa.Table, cell_rows: pa.Table) -> pa.Table:
        if not len(window_rows):
            return pa.table({})
        box = to_dense_box(
            cell_rows.select(["_slot", *value_cols]),
            [window_rows[f"_size_{axis}"][0].as_py() for axis in AXES],
        )
        return pa.Table.from_batches(_cut_windows_from_box(window_rows, box))

    schema = windows.selectExpr(
        "id", *AXES, *(f"cast(null as array<double>) as {name}" for name in value_cols)
    ).schema
    packed = cogroup_join(
        _repartition_for_join(windows),
        cells.drop("_volume"),
        _JOIN_KEYS,
        extract,
        schema.toNullable(),
    )
    return packed.toDF("id", *AXES, *channels)


def _key_by_brick(anchors: DataFrame, grid: Grid) -> tuple[DataFrame, DataFrame]:
    """Return windows and cells with the join keys ``_brick`` and ``_salt``, and their ``_slot``.

    A slot is a flat index into the brick's bounding box; a window uses the slot of its first cell.
    Grid rows outside all boxes are filtered out before the shuffle.
    """
    channels = get_channel_columns(grid.cells)
    brick_counts = [grid.axes[axis].size // BRICK[axis] + 1 for axis in AXES]
    strides = {axis: math.prod(brick_counts[:i]) for i, axis in enumerate(AXES)}
    brick_sql = " + ".join(
        f"first_{axis} div {BRICK[axis]} * {strides[axis]}" for axis in AXES
    )
    offset_exprs = (f"int(first_{axis} % {BRICK[axis]}) as {axis}_i" for axis in AXES)
    anchors = anchors.selectExpr("*", f"{brick_sql} as _brick", *offset_exprs)

    footprint, boxes = cluster.run_concurrently(
        anchors.sparkSession,
        lambda: Footprint.of(anchors),
        lambda: cluster.checkpoint_dataframe(
            _bounding_boxes(anchors, "_brick", "count(*) as _windows")
        ),
    )
    windows_per_salt = _windows_per_salt(
        footprint, len(channels), cluster.get_parallelism(anchors.sparkSession)
    )
    boxes = boxes.selectExpr(
        "*", f"(_windows - 1) div {windows_per_salt} + 1 as _salts"
    )

    value_exprs = {
        f"_{i}": f"double({quoted(name)}) as _{i}" for i, name in enumerate(channels)
    }
    cells = footprint.needed(grid.cells, grid.files).selectExpr(
        *AXES, *value_exprs.values()
    )
    for axis, length in zip(AXES, footprint.shape):
        cells = cells.join(
            _map_axis_to_bricks(grid.axes[axis], length, strides[axis]), axis
        )
    cells = cells.selectExpr("*", "_brick_lat + _brick_lon + _brick_time as _brick")
    anchors, cells = _attach_boxes(
        anchors,
        cells,
        boxes,
        most_boxes=min(footprint.windows, math.prod(brick_counts)),
    )

    lat, lon, time = (f"({axis}_i - _low_{axis})" for axis in AXES)
    slot_sql = f"({lat} * _size_lon + {lon}) * _size_time + {time} as _slot"
    sizes = [f"_size_{axis}" for axis in AXES]
    axis_exprs = (f"window_{axis} as {axis}" for axis in AXES)
    windows = anchors.selectExpr(
        "_brick",
        "pmod(xxhash64(id), _salts) as _salt",
        slot_sql,
        *sizes,
        "id",
        *axis_exprs,
    )
    salt_sql = "explode_outer(sequence(0, _salts - 1)) as _salt"
    return windows, cells.selectExpr(
        "_brick", salt_sql, slot_sql, f"{' * '.join(sizes)} as _volume", *value_exprs
    )


def _windows_per_salt(footprint: Footprint, channels: int, tasks: int) -> int:
    values_per_window = math.prod(footprint.shape) * channels + _WINDOW_OVERHEAD_VALUES
    values_per_salt = footprint.windows * values_per_window / (SALTS_PER_TASK * tasks)
    return math.ceil(
        min(max(values_per_salt, MIN_VALUES_PER_SALT), MAX_VALUES_PER_SALT)
        / values_per_window
    )


def _map_axis_to_bricks(axis: Axis, length: int, stride: int) -> DataFrame:
    """Map each axis value to every brick whose windows of the given length could include it.

    ``<axis>_i`` is the offset from the start of the brick, and ``_brick_<axis>`` is this axis's term of the brick ID.
    """
    index_col = f"{axis.name}_i"
    size = BRICK[axis.name]
    bricks_sql = f"explode_outer(sequence(greatest({index_col} - {length - 1}, 0) div {size}, {index_col} div {size}))"
    brick_exprs = (
        f"int({index_col} - _along * {size}) as {index_col}",
        f"_along * {stride} as _brick_{axis.name}",
    )
    return axis.positions.selectExpr("*", f"{bricks_sql} as _along").selectExpr(
        axis.name, *brick_exprs
    )


def _repartition_for_join(rows: DataFrame) -> DataFrame:
    """Repartition by join key across all tasks. Spark would size partitions by input bytes, a poor proxy for output."""
    return rows.repartition(cluster.get_parallelism(rows.sparkSession), *_JOIN_KEYS)


def _bounding_boxes(anchors: DataFrame, key: str, *extra_aggs: str) -> DataFrame:
    """Compute the bounding box of each key's windows, as offsets ``_low_<axis>`` and lengths ``_size_<axis>``.

    ``_steps`` is a bitmask of the covered time steps, modulo 64, since samples at one location may be weeks apart.
    """
    mask_sql = "shiftrightunsigned(-1L, 64 - least(n_time, 64))"
    steps_sql = f"bit_or(shiftleft({mask_sql}, time_i) | shiftrightunsigned({mask_sql}, -time_i)) as _steps"
    low_exprs = (f"min({axis}_i) as _low_{axis}" for axis in AXES)
    size_exprs = (
        f"max({axis}_i + n_{axis}) - min({axis}_i) as _size_{axis}" for axis in AXES
    )
    return anchors.groupBy(key).agg(
        *map(expr, (*low_exprs, *size_exprs, steps_sql, *extra_aggs))
    )


def _attach_boxes(
    anchors: DataFrame, cells: DataFrame, boxes: DataFrame, most_boxes: int
) -> tuple[DataFrame, DataFrame]:
    """Join anchors and cells to their brick's bounding box, dropping cells outside it.

    The boxes are only counted if the upper bound ``most_boxes`` exceeds the broadcast limit.
    """
    if most_boxes <= cluster.MAX_BROADCAST_KEYS or cluster.is_few(boxes):
        return anchors.join(broadcast(boxes), "_brick"), _filter_cells_in_boxes(
            cells, broadcast(boxes), "_brick"
        )
    hash_sql = f"pmod(hash(_brick), {BOX_HASHES}) as _hash"
    coarse_boxes = broadcast(
        _bounding_boxes(anchors.selectExpr("*", hash_sql), "_hash")
    )
    candidates = _filter_cells_in_boxes(
        cells.selectExpr("*", hash_sql), coarse_boxes, "_hash"
    ).select(cells.columns)
    return salted_join(anchors, boxes, ["_brick"]), _filter_cells_in_boxes(
        candidates, boxes, "_brick"
    )


def _filter_cells_in_boxes(cells: DataFrame, boxes: DataFrame, key: str) -> DataFrame:
    predicates = (
        f"{axis}_i >= _low_{axis} and {axis}_i < _low_{axis} + _size_{axis}"
        for axis in AXES
    )
    return cells.join(boxes, key).where(
        " and ".join([*predicates, "(shiftright(_steps, time_i) & 1) = 1"])
    )


def _build_box_index(cells: DataFrame, channels: int) -> DataFrame:
    """Aggregate to one row per non-empty box and salt, with ``_cells`` (slot and values) and their ``_index``."""
    fields_sql = ", ".join(["double(_slot)", *(f"_{i}" for i in range(channels))])
    return (
        cells.groupBy(*_JOIN_KEYS)
        .agg(
            expr("max(_volume) as _volume"),
            expr(f"collect_list(array({fields_sql})) as _cells"),
        )
        .selectExpr("*", f"{_INDEX_ENTRIES_SQL} as _index")
        .selectExpr(*_JOIN_KEYS, "_cells", f"{_DEDUPLICATE_SLOTS_SQL} as _index")
    )


def to_dense_box(cells: pa.Table, shape: list[int]) -> dict[str, np.ndarray]:
    """Convert a box's cells to a dense (lat, lon, time) array per channel, with NaN for missing values."""
    slots, box = cells["_slot"].to_numpy(), {}
    for name in cells.column_names[1:]:
        values, box[name] = cells[name].to_numpy(), np.full(shape, np.nan)
        box[name].put(slots, values)
        if not np.array_equal(box[name].take(slots), values, equal_nan=True):
            raise ValueError(_CONFLICT_MESSAGE)
    return box


def _cut_windows_from_box(
    windows: pa.Table, box: Mapping[str, np.ndarray]
) -> Iterator[pa.RecordBatch]:
    for shape, batch in batch_by_shape(windows):
        packed = batch.select(["id", *AXES])
        for name, values in box.items():
            origins = np.unravel_index(batch["_slot"].to_numpy(), values.shape)
            packed = packed.append_column(
                name, ndarray_to_lists(sliding_window_view(values, shape)[origins])
            )
        yield packed
