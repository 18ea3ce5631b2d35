"""Schema normalization, bounds filtering, surface selection and axis indexing for gridded products."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from obscube.functions.calendar import time_literal
from obscube.functions.columns import (
    AXES,
    DELIVERY_ID,
    MAP_TILE,
    STEP_DATE,
    get_channel_columns,
    has_column,
    clean_measurement,
    require_columns,
)
from obscube.operators.axes import MAX_LOCAL_VALUES, Axis, build_axis_table, load_axes
from obscube.operators.cover import FileExtents
from obscube.specs import ProductSpec

_KEY_TYPES = {
    "time": "timestamp_ntz",
    "depth": "double",
    "lat": "double",
    "lon": "double",
    STEP_DATE: "date",
    MAP_TILE: "long",
    DELIVERY_ID: "long",
}


def normalize_product(
    raw_df: DataFrame, spec: ProductSpec, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns, the standard dimensions, then the declared variables, renamed and cast to double.

    Rows outside the spec's bounds are dropped. Variables are resolved by either their source or target name,
    so normalization is idempotent.
    """
    product = raw_df.withColumnsRenamed(dict(spec.dimension_names))
    variables = resolve_variable_columns(product, spec, keep)
    keys = [
        expr(f"cast({key} as {dtype}) as {key}")
        for key, dtype in _KEY_TYPES.items()
        if has_column(product, key)
    ]
    values = [
        clean_measurement(source).alias(target) for target, source in variables.items()
    ]
    return filter_to_bounds(product.select(*keep, *keys, *values), spec.bounds)


def resolve_variable_columns(
    product: DataFrame, spec: ProductSpec, keep: Sequence[str] = ()
) -> dict[str, str]:
    """Map each variable's target name to its source column. Raise if a variable, axis or ``keep`` column is missing."""
    variables = {}
    for name in spec.variables or get_channel_columns(product):
        new_name = spec.variable_names.get(name, name)
        already_renamed = has_column(product, new_name) and not has_column(
            product, name
        )
        variables[new_name] = new_name if already_renamed else name
    require_columns(
        [*keep, *AXES, *variables.values()], product.columns, f"product {spec.name!r}"
    )
    return variables


def filter_to_bounds(
    product: DataFrame, bounds: Mapping[str, tuple[Any, Any]]
) -> DataFrame:
    """Filter rows to the inclusive bounds, using simple comparisons that allow predicate pushdown.

    Depth bounds are ignored if the product has no depth column.
    """
    return (
        product.where(_bounds_predicate(bounds, product.columns)) if bounds else product
    )


def axes_exceed_bounds(axes: DataFrame, bounds: Mapping[str, tuple[Any, Any]]) -> bool:
    """Return whether any value in a ``build_axis_table`` result is out of bounds."""
    return (
        bool(bounds)
        and not axes.where(~_bounds_predicate(bounds, axes.columns)).isEmpty()
    )


def _bounds_predicate(
    bounds: Mapping[str, tuple[Any, Any]], dimensions: Sequence[str]
) -> Column:
    predicate = lit(True)
    for dimension, (low, high) in bounds.items():
        to_literal = time_literal if dimension == "time" else lit
        if low is not None and dimension in dimensions:
            predicate &= col(dimension) >= to_literal(low)
        if high is not None and dimension in dimensions:
            predicate &= col(dimension) <= to_literal(high)
    return predicate


def select_surface_level(product: DataFrame, depth: float | None = None) -> DataFrame:
    """Select the rows at the minimum depth, if there is a depth column. Gaps are never filled from deeper levels.

    Pass the minimum ``depth``, if known, to avoid the scan that computes it.
    """
    if "depth" not in product.columns:
        return product
    if depth is None:
        depth = product.agg(F.min("depth")).first()[0]
    return product.where(col("depth") == lit(depth)).drop("depth")


@dataclass(frozen=True)
class Grid:
    """The surface cells and axes of a product, ready for matching.

    Axes are derived from all rows, so a cell without a row is treated as missing data and does not change the grid.
    If the extents of its ``files`` are known, window extraction skips the files it does not need.
    """

    cells: DataFrame
    axes: Mapping[str, Axis]
    files: FileExtents | None = None

    @classmethod
    def of(
        cls,
        product: DataFrame,
        axes: DataFrame | None = None,
        local_limit: int = MAX_LOCAL_VALUES,
    ) -> Grid:
        """Index a normalized product. Pass a stored ``build_axis_table`` result to avoid scanning its coordinates."""
        loaded_axes = load_axes(
            build_axis_table(product) if axes is None else axes, local_limit
        )
        depth_axis = loaded_axes.pop("depth", None)
        return cls(
            select_surface_level(product, depth_axis and depth_axis.low), loaded_axes
        )

    def with_positions(self, cells: DataFrame) -> DataFrame:
        """Add the axis positions ``lat_i``, ``lon_i`` and ``time_i`` to a subset of this grid's cells."""
        for axis in AXES:
            cells = cells.join(self.axes[axis].positions, axis)
        return cells
