"""Compute moving means around every grid cell without materializing the windows.

Extracting a window per cell would multiply the grid size by the window volume. Instead, a single shuffle co-locates
each grid block with its halo (the neighbouring cells its windows overlap), and NumPy sums along each axis in turn.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from obscube.cluster import (
    broadcast_if_small,
    checkpoint_dataframe,
    map_concurrently,
    estimate_num_partitions,
)
from obscube.functions.calendar import MICROS_PER_DAY
from obscube.functions.columns import (
    AXES,
    get_channel_columns,
    quoted,
    drop_all_null_rows,
)
from obscube.operators.blocks import BLOCK_ID_SQL, block_id_term_sql, generate_blocks
from obscube.operators.cutting import to_dense_box
from obscube.operators.grids import Grid
from obscube.operators.joins import cogroup_join
from obscube.operators.packed import ndarray_to_lists
from obscube.specs import WindowSpec


def moving_means(grid: Grid, spec: WindowSpec = WindowSpec()) -> DataFrame:
    """Return the ``generate_blocks`` blocks with each cell's window sizes ``n_<axis>`` and means ``mean_<channel>``.

    These columns are packed channels; use ``unpack_windows`` to get one row per cell.
    """
    spark = grid.cells.sparkSession
    channels = get_channel_columns(grid.cells)
    value_exprs = {
        f"_{i}": f"double({quoted(name)}) as _{i}" for i, name in enumerate(channels)
    }
    extents = {
        "lat": (spec.lat_reach, spec.lat_reach),
        "lon": (spec.lon_reach, spec.lon_reach),
        "time": (spec.days_before * MICROS_PER_DAY, spec.days_after * MICROS_PER_DAY),
    }
    ranges, lookups = zip(
        *map_concurrently(
            spark, lambda axis: _windows_along(grid, axis, *extents[axis]), AXES
        )
    )
    blocks = generate_blocks(grid, dict(zip(AXES, ranges)))
    cells = drop_all_null_rows(grid.cells).selectExpr(*AXES, *value_exprs.values())
    for axis, lookup in zip(AXES, lookups):
        cells = cells.join(lookup, axis)
    cells = cells.selectExpr(
        f"{BLOCK_ID_SQL} as id",
        "(lat_i * _size_lon + lon_i) * _size_time + time_i as _slot",
        *value_exprs,
    )

    sizes = [f"n_{axis}" for axis in AXES]
    schema = blocks.selectExpr(
        "id", *AXES, *sizes, *(f"array(0d) as {name}" for name in value_exprs)
    ).schema.toNullable()
    tasks = estimate_num_partitions(
        spark, math.prod(grid.axes[axis].size for axis in AXES)
    )
    means = cogroup_join(
        blocks.repartition(tasks, "id"),
        cells.repartition(tasks, "id"),
        ["id"],
        _block_means,
        schema,
    )
    return means.toDF(
        "id", *AXES, *sizes, *(f"mean_{name}" for name in channels)
    ).repartition(tasks, "id")


def _windows_along(
    grid: Grid, axis: str, before: float, after: float
) -> tuple[DataFrame, DataFrame]:
    """Return each axis value's window start and length, and a lookup of its offset in each box that contains it."""
    index_col = f"{axis}_i"
    block_col = f"_block_{axis}"
    start_col = f"first_{axis}"
    snapped = grid.axes[axis].snap(
        grid.axes[axis].positions.selectExpr("*", f"{index_col} as id"), before, after
    )
    exploded = snapped.selectExpr(
        block_id_term_sql(grid, axis),
        start_col,
        f"posexplode(window_{axis}) as (_step, {axis})",
    )
    coords = exploded.selectExpr(
        block_col, axis, f"{start_col} + _step as _at"
    ).distinct()
    over_sql = f"over (partition by {block_col})"
    lookup = coords.selectExpr(
        block_col,
        axis,
        f"_at - min(_at) {over_sql} as {index_col}",
        f"count(*) {over_sql} as _size_{axis}",
    )
    ranges = snapped.selectExpr(
        axis, index_col, start_col, f"size(window_{axis}) as n_{axis}"
    )
    return ranges, broadcast_if_small(checkpoint_dataframe(lookup))


def _block_means(block: pa.Table, cells: pa.Table) -> pa.Table:
    grid_starts, lengths = (
        [np.array(block[f"{prefix}_{axis}"][0].as_py()) for axis in AXES]
        for prefix in ("first", "n")
    )
    starts = [indices - indices[0] for indices in grid_starts]
    box = to_dense_box(
        cells.drop_columns("id"),
        [start[-1] + length[-1] for start, length in zip(starts, lengths)],
    )
    means = block.select(["id", *AXES])
    for axis, sizes in zip(AXES, np.meshgrid(*lengths, indexing="ij")):
        means = means.append_column(
            f"n_{axis}", ndarray_to_lists(sizes.astype(np.int32)[None])
        )
    for name, values in box.items():
        is_valid = ~np.isnan(values)
        sums, counts = (
            _window_sums(array, starts, lengths)
            for array in (np.where(is_valid, values, 0), is_valid)
        )
        mean = np.divide(
            sums, counts, out=np.full(sums.shape, np.nan), where=counts > 0
        )
        means = means.append_column(name, ndarray_to_lists(mean[None]))
    return means


def _window_sums(
    values: np.ndarray, starts: list[np.ndarray], lengths: list[np.ndarray]
) -> np.ndarray:
    """Sum each window independently. Differencing cumulative sums would lose precision after a large value."""
    for axis, (start, length) in enumerate(zip(starts, lengths)):
        transposed = np.moveaxis(values, axis, 0)
        sums = np.zeros((len(start), *transposed.shape[1:]))
        for offset in range(length.max()):
            in_window = offset < length
            sums[in_window] += transposed[start[in_window] + offset]
        values = np.moveaxis(sums, 0, axis)
    return values
