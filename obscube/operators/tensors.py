"""Reshape a window table into one dense tensor per window, or into long format with one row per value."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, flatten, lit, stack

from obscube.functions.columns import (
    AXES,
    POSITIONS,
    get_channel_columns,
    column,
    quoted,
)
from obscube.operators.runs import union_by_id
from obscube.operators.windows import is_packed, map_cells

# Flat index of each collected cell in the tensor. Only needed for windows with missing rows.
_SLOTS_SQL = """
    if(size(_cells) = _volume, null, transform(_cells, cell ->
        ((array_position(lats, cell.lat) - 1) * size(lons) + array_position(lons, cell.lon) - 1) * size(times)
        + array_position(times, cell.time) - 1))
"""
_TENSOR_SQL = """
    flatten(if(_slots is null, _cells.values, sort_array(concat(
        zip_with(_slots, _cells.values, (slot, values) -> named_struct('slot', slot, 'values', values)),
        transform(array_except(sequence(0L, _volume - 1), _slots),
            slot -> named_struct('slot', slot, 'values', array_repeat(double(null), {channels})))
    )).values))
"""


def pack_with_axes(windows: DataFrame, coordinates: Sequence[str] = AXES) -> DataFrame:
    """Return one row per window with ``id``, ascending ``lats``, ``lons`` and ``times``, and a flat ``tensor``.

    The tensor is in row-major order by latitude, longitude, time and channel. Cells without a row
    are filled with nulls.
    """
    channels = get_channel_columns(windows)
    if is_packed(windows):
        tensor = flatten(
            map_cells(
                windows, channels, lambda get_value: array(*map(get_value, channels))
            )
        )
        return windows.select(
            "id",
            *(col(axis).alias(f"{axis}s") for axis in AXES),
            tensor.alias("tensor"),
        )
    coordinates_sql = ", ".join(
        f"{source} as {axis}" for source, axis in zip(coordinates, AXES)
    )
    cell_sql = f"struct({coordinates_sql}, array({', '.join(map(quoted, channels))}) as values)"
    cells_df = windows.groupBy("id").agg(
        expr(f"sort_array(collect_list({cell_sql})) as _cells")
    )
    return (
        cells_df.selectExpr(
            "*",
            *(f"sort_array(array_distinct(_cells.{axis})) as {axis}s" for axis in AXES),
        )
        .selectExpr("*", "bigint(size(lats)) * size(lons) * size(times) as _volume")
        .selectExpr("*", f"{_SLOTS_SQL} as _slots")
        .selectExpr(
            "id",
            "lats",
            "lons",
            "times",
            f"{_TENSOR_SQL.format(channels=len(channels))} as tensor",
        )
    )


def pack_cube(cube: DataFrame, partitioned: bool = False) -> DataFrame:
    """Return one row per window or cube with ``id``, ``shape``, ``channels`` and a flat ``tensor`` ready to reshape.

    Set ``partitioned`` if the cells are already partitioned by id, to skip the count and the shuffle.
    """
    channels = get_channel_columns(cube)
    coordinates = AXES if set(AXES) <= set(cube.columns) else POSITIONS
    if not partitioned and not is_packed(cube):
        # Aggregating cells before the shuffle would sort each task's entire input, however large.
        cube = union_by_id(cube.selectExpr("id", *coordinates, *map(quoted, channels)))
    packed_df = pack_with_axes(cube, coordinates)
    shape = expr(
        f"array(size(lats), size(lons), size(times), {len(channels)}) as shape"
    )
    return packed_df.select("id", shape, lit(channels).alias("channels"), "tensor")


def stack_channels(windows: DataFrame) -> DataFrame:
    """Unpivot to one row per cell and channel: the key columns, then ``variable_i``, ``variable`` and ``value``."""
    channels = get_channel_columns(windows)
    keys = [name for name in windows.columns if name not in channels]
    stack_args = [
        arg
        for index, name in enumerate(channels)
        for arg in (lit(index), lit(name), column(name))
    ]
    return windows.select(
        *keys,
        stack(lit(len(channels)), *stack_args).alias("variable_i", "variable", "value"),
    )


def labelled_union(dfs: Mapping[str | int, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames with the same columns, prepending ``label_col`` to identify each row's source."""
    union_df, *other_dfs = (
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )
    for df in other_dfs:
        union_df = union_df.unionByName(df)
    return union_df


def training_rows(
    cube: DataFrame,
    metadata: DataFrame,
    target: DataFrame | None = None,
    partitioned: bool = False,
) -> DataFrame:
    """Inner join the inputs on id, returning ``shape``, the cube's ``features``, the ``meta`` values and any outputs."""
    features_df = pack_cube(cube, partitioned).select(
        "id", "shape", col("tensor").alias("features")
    )
    meta_cols = [
        column(name).cast("double") for name in metadata.columns if name != "id"
    ]
    meta_df = metadata.select(
        "id", array(*meta_cols).cast("array<double>").alias("meta")
    )
    samples_df = features_df.join(meta_df, "id")
    return samples_df if target is None else samples_df.join(target, "id")
