"""The window table: its two layouts, its columns, and positions in place of coordinates.

Windows have one row for each cell, or they are *packed* into one row each.
A packed table has the columns of a window table without the positions. ``lat``, ``lon`` and ``time`` are the
window's ascending axes. Each channel is an array of all its cells by latitude, longitude and time, the last varying
fastest, so ``reshape(len(lat), len(lon), len(time))`` gives the window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrays_zip, call_function, col, expr, size, transform
from pyspark.sql.types import ArrayType

from obscube.cluster import estimate_num_partitions
from obscube.functions.columns import (
    AXES,
    POSITIONS,
    get_channel_columns,
    column,
    quoted,
)
from obscube.operators.grids import resolve_variable_columns, normalize_product
from obscube.specs import ProductSpec

# Readers take thousands of rows at a time, but never more than a row group. Packed windows are large rows.
PACKED_PARQUET = {"parquet.block.row.count.limit": 512}

# Gives a cell's value of a channel or coordinate by its name.
CellAccessor = Callable[[str], Column]


def is_packed(windows: DataFrame) -> bool:
    """Whether a window table has one row for each window, and not for each cell."""
    return any(
        isinstance(field.dataType, ArrayType)
        for field in windows.schema
        if field.name in AXES
    )


def estimate_task_count(*tables: DataFrame) -> int:
    """How many tasks should share the cells of some window tables, packed or not. This counts them."""

    def cells_of(windows: DataFrame) -> int:
        if not is_packed(windows):
            return windows.count()
        return windows.selectExpr(
            "nvl(sum(bigint(size(lat)) * size(lon) * size(time)), 0)"
        ).first()[0]

    return estimate_num_partitions(tables[0].sparkSession, sum(map(cells_of, tables)))


def repartition_by_id(windows: DataFrame, tasks: int | None = None) -> DataFrame:
    """Bring each window's rows together, by default in so many ``tasks`` that each can sort its share in memory."""
    return windows.repartition(tasks or estimate_task_count(windows), "id")


def unpack_windows(windows: DataFrame) -> DataFrame:
    """One row for each cell, with its positions and coordinates. A table that has such rows already stays as it is."""
    if not is_packed(windows):
        return windows
    channels = get_channel_columns(windows)
    numbered = [f"_{at}" for at in range(len(channels))]
    cells = f"posexplode_outer(arrays_zip({', '.join(numbered)})) as (_at, _cell)"
    return (
        windows.selectExpr(
            "id",
            *AXES,
            *(f"{quoted(name)} as {alias}" for name, alias in zip(channels, numbered)),
        )
        .selectExpr("id", *AXES, cells)
        .withColumns({f"{axis}_i": _axis_index(axis, col("_at")) for axis in AXES})
        .selectExpr(
            "id",
            *POSITIONS,
            *(f"{axis}[{axis}_i] as {axis}" for axis in AXES),
            *(
                f"_cell.{alias} as {quoted(name)}"
                for name, alias in zip(channels, numbered)
            ),
        )
    )


def map_cells(
    windows: DataFrame, channels: Sequence[str], value: Callable[[CellAccessor], Column]
) -> Column:
    """A channel in the table's own layout, whose ``value`` follows from each cell's coordinates and some channels."""
    if not is_packed(windows):
        return value(column)

    def of_cell(cell: Column, at: Column) -> Column:
        own = {
            name: cell[f"_{index}"] if len(channels) > 1 else cell
            for index, name in enumerate(channels)
        }
        return value(
            lambda name: col(name)[_axis_index(name, at)] if name in AXES else own[name]
        )

    zipped = arrays_zip(
        *(column(name).alias(f"_{index}") for index, name in enumerate(channels))
    )
    return transform(zipped if len(channels) > 1 else column(channels[0]), of_cell)


def normalize_windows(windows: DataFrame, spec: ProductSpec) -> DataFrame:
    """Windows that were stored or fetched elsewhere, reduced to their keys and the declared variables."""
    if is_packed(windows):
        variables = resolve_variable_columns(windows, spec, keep=["id"])
        return windows.selectExpr(
            "id",
            *AXES,
            *(f"{quoted(old)} as {quoted(new)}" for new, old in variables.items()),
        )
    positions = [name for name in POSITIONS if name in windows.columns]
    return normalize_product(windows, replace(spec, bounds={}), keep=["id", *positions])


def with_positions(
    windows: DataFrame, axes: Sequence[str] = AXES, within: Sequence[str] = ("id",)
) -> DataFrame:
    """Add ``<axis>_i``, the rank from 0 of each row's coordinate in its window, where it is not there yet."""
    ranks = [
        f"dense_rank() over (partition by {', '.join(within)} order by {axis}) - 1 as {axis}_i"
        for axis in axes
        if f"{axis}_i" not in windows.columns
    ]
    return windows.selectExpr("*", *ranks) if ranks else windows


def to_relative_cube(windows: DataFrame) -> DataFrame:
    """One row for each cell, with positions in place of its real coordinates."""
    return with_positions(unpack_windows(windows)).selectExpr(
        "id", *POSITIONS, *map(quoted, get_channel_columns(windows))
    )


def _axis_index(axis: str, at: Column) -> Column:
    """Where on an axis the cell lies that has this place in a packed channel."""
    faster = " * ".join(
        ["1", *(f"size({later})" for later in AXES[AXES.index(axis) + 1 :])]
    )
    return (call_function("div", at, expr(faster)) % size(axis)).cast("int")
