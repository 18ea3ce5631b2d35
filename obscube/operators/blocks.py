"""Partition a grid into *blocks*: non-overlapping packed windows that together cover every cell.

Anything that depends on a single coordinate, such as the nearest value on another grid's axis, can then be computed
per block axis instead of per cell, and the values do not need to carry their coordinates.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from obscube.cluster import checkpoint_dataframe
from obscube.functions.columns import (
    AXES,
    get_channel_columns,
    quoted,
    drop_all_null_rows,
)
from obscube.operators.anchors import exceeds_tolerance_sql
from obscube.operators.axes import Axis
from obscube.operators.cutting import to_dense_box
from obscube.operators.grids import Grid
from obscube.operators.joins import cogroup_join
from obscube.operators.packed import ndarray_to_lists
from obscube.operators.windows import estimate_task_count
from obscube.specs import WindowSpec

# Block size in cells along each axis.
BLOCK = {"lat": 32, "lon": 32, "time": 64}

# A block id is the sum of one term per axis.
BLOCK_ID_SQL = " + ".join(f"_block_{axis}" for axis in AXES)


def block_id_term_sql(grid: Grid, axis: str) -> str:
    """Return SQL for ``_block_<axis>``, the block id term derived from the position ``<axis>_i``."""
    return f"{axis}_i div {BLOCK[axis]} * {_block_stride(grid, axis)} as _block_{axis}"


def generate_blocks(
    grid: Grid, axis_dfs: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Return ``id`` and axis arrays for blocks covering all combinations of axis values, even those without a row.

    ``axis_dfs`` optionally supplies each axis's ``positions`` with extra columns, which become arrays along that axis.
    """
    blocks = grid.cells.sparkSession.range(
        math.prod(_block_count(grid, axis) for axis in AXES)
    )
    for axis in AXES:
        positions = axis_dfs[axis] if axis_dfs else grid.axes[axis].positions
        columns = [name for name in positions.columns if name != f"{axis}_i"]
        arrays = (
            expr(f"sort_array(collect_list(struct({axis}_i, {name}))).{name} as {name}")
            for name in columns
        )
        arrays_df = positions.groupBy(expr(block_id_term_sql(grid, axis))).agg(*arrays)
        stride = _block_stride(grid, axis)
        blocks = blocks.selectExpr(
            "*",
            f"id div {stride} % {_block_count(grid, axis) or 1} * {stride} as _block_{axis}",
        )
        blocks = blocks.join(arrays_df, f"_block_{axis}").drop(f"_block_{axis}")
    return checkpoint_dataframe(blocks)


def nearest_in_blocks(
    blocks: DataFrame, grid: Grid, spec: WindowSpec = WindowSpec()
) -> DataFrame:
    """Compute ``nearest_values`` for every cell of packed windows, returning ``id`` and the packed grid variables.

    The windows' axes are read more than once, so they should be materialized or checkpointed.
    """
    channels = get_channel_columns(grid.cells)
    value_exprs = {
        f"_{i}": f"double({quoted(name)}) as _{i}" for i, name in enumerate(channels)
    }
    axis_dfs = (_nearest_along(blocks, grid.axes[axis], spec) for axis in AXES)
    probes = boxes = checkpoint_dataframe(
        reduce(lambda acc, axis_df: acc.join(axis_df, "id"), axis_dfs)
    )
    for axis in AXES:
        probes = probes.selectExpr("*", f"posexplode(_{axis}s) as ({axis}_i, {axis})")
    probes = probes.selectExpr(
        "id", "(lat_i * _size_lon + lon_i) * _size_time + time_i as _slot", *AXES
    )
    matched = probes.join(
        drop_all_null_rows(grid.cells).selectExpr(*AXES, *value_exprs.values()),
        list(AXES),
    ).drop(*AXES)

    def gather_values(box: pa.Table, cells: pa.Table) -> pa.Table:
        dense = to_dense_box(
            cells.select(["_slot", *value_exprs]),
            [box[f"_size_{axis}"][0].as_py() for axis in AXES],
        )
        indices = np.ix_(*(box[f"_picks_{axis}"][0].as_py() for axis in AXES))
        return pa.table(
            {"id": box["id"]}
            | {
                name: ndarray_to_lists(arr[indices][None])
                for name, arr in dense.items()
            }
        )

    tasks = estimate_task_count(blocks)
    schema = boxes.selectExpr(
        "id", *(f"cast(null as array<double>) as {name}" for name in value_exprs)
    ).schema.toNullable()
    packed = cogroup_join(
        boxes.repartition(tasks, "id"),
        matched.repartition(tasks, "id"),
        ["id"],
        gather_values,
        schema,
    )
    return packed.toDF("id", *channels).repartition(tasks, "id")


def _nearest_along(blocks: DataFrame, axis: Axis, spec: WindowSpec) -> DataFrame:
    """Return each block's distinct nearest values ``_<axis>s`` and per-coordinate indices into them, ``_picks_<axis>``.

    ``_size_<axis>`` includes one extra, empty slot. Coordinates with no value within tolerance point to that slot.
    """
    name = axis.name
    snapped = axis.snap(blocks.selectExpr("id", f"explode({name}) as {name}"), 0, 0)
    nearest_sql = f"struct({name}, if({exceeds_tolerance_sql(name, spec)}, null, cell_{name}) as cell)"
    nearest_df = snapped.groupBy("id").agg(
        expr(f"sort_array(collect_list({nearest_sql})).cell as _nearest")
    )
    return nearest_df.selectExpr(
        "*", f"array_distinct(array_compact(_nearest)) as _{name}s"
    ).selectExpr(
        "id",
        f"_{name}s",
        f"size(_{name}s) + 1 as _size_{name}",
        f"transform(_nearest, cell -> nvl(array_position(_{name}s, cell) - 1, size(_{name}s))) as _picks_{name}",
    )


def _block_count(grid: Grid, axis: str) -> int:
    return math.ceil(grid.axes[axis].size / BLOCK[axis])


def _block_stride(grid: Grid, axis: str) -> int:
    return (
        math.prod(
            _block_count(grid, prev_axis) for prev_axis in AXES[: AXES.index(axis)]
        )
        or 1
    )
