"""Snap observations to a grid and determine which of them get a window.

An anchor is an observation's nearest cell together with the axis values of its window. Anchors depend
only on the axes, so observations are rejected before any grid value is read or any window is exploded.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr

from obscube.cluster import checkpoint_dataframe
from obscube.functions.calendar import MICROS_PER_DAY
from obscube.functions.columns import AXES, sql_double
from obscube.operators.axes import Axis
from obscube.specs import WindowSpec

logger = logging.getLogger(__name__)

MATCHED = "matched"
TOO_FAR = "too_far"
INCOMPLETE_TIME = "incomplete_time"
CLIPPED = "clipped"
CELL_COLUMNS = tuple(f"cell_{axis}" for axis in AXES)
ORIGIN_COLUMNS = tuple(f"first_{axis}" for axis in AXES)
FOOTPRINT_COLUMNS = tuple(f"window_{axis}" for axis in AXES)


def snap_to_grid(
    points: DataFrame, axes: Mapping[str, Axis], spec: WindowSpec
) -> DataFrame:
    """Return an anchor for each point, with status ``too_far``, ``incomplete_time``, ``clipped`` or ``matched``.

    Each axis is snapped separately, by absolute difference. A window is ``clipped`` only if the spec
    sets a shape, and all points are ``too_far`` if the grid is empty. Rows are processed independently.
    """
    anchors = points.select("id", *AXES)
    anchors = axes["lat"].snap(anchors, spec.lat_reach, spec.lat_reach)
    anchors = axes["lon"].snap(anchors, spec.lon_reach, spec.lon_reach)
    anchors = axes["time"].snap(
        anchors, spec.days_before * MICROS_PER_DAY, spec.days_after * MICROS_PER_DAY
    )
    size_exprs = (f"size(window_{axis}) as n_{axis}" for axis in AXES)
    anchors = anchors.selectExpr(
        "id",
        f"{match_status_sql(spec)} as status",
        *CELL_COLUMNS,
        *size_exprs,
        *ORIGIN_COLUMNS,
        *FOOTPRINT_COLUMNS,
    )
    return (
        anchors if spec.shape is None else _flag_shape_mismatches(anchors, spec.shape)
    )


def match_status_sql(spec: WindowSpec) -> str:
    """Build SQL for ``too_far``, ``incomplete_time`` or ``matched`` from a point, its nearest cell and ``window_time``."""
    too_far = " or ".join(exceeds_tolerance_sql(axis, spec) for axis in AXES)
    incomplete = (
        f"size(window_time) != {spec.days_before + spec.days_after + 1}"
        if spec.require_full
        else "false"
    )
    return (
        f"case when ({too_far}) is not false then '{TOO_FAR}' "
        f"when {incomplete} then '{INCOMPLETE_TIME}' else '{MATCHED}' end"
    )


def exceeds_tolerance_sql(axis: str, spec: WindowSpec) -> str:
    """Build a SQL predicate for whether a point's distance to its nearest cell on one axis is at least the tolerance."""
    tolerance = sql_double(
        {
            "lat": spec.lat_tolerance,
            "lon": spec.lon_tolerance,
            "time": spec.day_tolerance,
        }[axis]
    )
    return f"abs(cell_{axis} - {axis}) >= {'interval 1 day * ' if axis == 'time' else ''}{tolerance}"


def build_anchors(
    points: DataFrame, axes: Mapping[str, Axis], spec: WindowSpec
) -> DataFrame:
    """Build checkpointed anchors whose matched windows share one spatial shape, so that they can be stacked.

    Uses the most common shape unless the spec sets one.
    """
    anchors = checkpoint_dataframe(snap_to_grid(points, axes, spec))
    shape = None if spec.shape else most_common_shape(count_window_shapes(anchors))
    return anchors if shape is None else _flag_shape_mismatches(anchors, shape)


def filter_matched(anchors: DataFrame) -> DataFrame:
    """Return the anchors with status ``matched``."""
    return anchors.where(col("status") == MATCHED)


def unmatched(anchors: DataFrame) -> DataFrame:
    """Return the anchors with a status other than ``matched``."""
    return anchors.where(col("status") != MATCHED)


def unmatched_observations(observations: DataFrame, anchors: DataFrame) -> DataFrame:
    """Return the full rows of the unmatched observations, with the rejection ``reason``."""
    return (
        unmatched(anchors)
        .select("id", col("status").alias("reason"))
        .join(observations, "id")
    )


def distinct_windows(anchors: DataFrame) -> DataFrame:
    """Deduplicate the matched windows and count the ``ids`` that share each one by snapping to the same cell."""
    return (
        filter_matched(anchors)
        .groupBy(*CELL_COLUMNS, *FOOTPRINT_COLUMNS)
        .agg(count("*").alias("ids"))
    )


def window_cells(anchors: DataFrame) -> DataFrame:
    """Explode each anchor's window into one row per cell, with the cell's indices and coordinates."""
    for axis in AXES:
        anchors = anchors.selectExpr(
            "*", f"posexplode(window_{axis}) as ({axis}_i, {axis})"
        )
    return anchors


def count_window_shapes(anchors: DataFrame) -> DataFrame:
    """Count the matched ``windows`` for each shape ``n_lat, n_lon``."""
    return (
        filter_matched(anchors)
        .groupBy("n_lat", "n_lon")
        .agg(count("*").alias("windows"))
    )


def shape_sort_key() -> Column:
    """Return the sort key for ``count_window_shapes`` rows: window count, then area, then number of latitudes."""
    return expr("struct(windows, bigint(n_lat) * n_lon as area, n_lat, n_lon)")


def most_common_shape(shape_counts: DataFrame) -> tuple[int, int] | None:
    """Return the most common shape, or None if there are no windows. Logs a warning about any other shapes.

    The number of shapes collected is bounded by the cell count of one time step of the largest window.
    """
    ranked = sorted(
        (row[0] for row in shape_counts.select(shape_sort_key()).collect()),
        reverse=True,
    )
    if not ranked:
        return None
    top_shape, *other_shapes = ranked
    if other_shapes:
        logger.warning(
            "%d windows are unmatched because their shape is not %dx%d: %s",
            sum(shape.windows for shape in other_shapes),
            top_shape.n_lat,
            top_shape.n_lon,
            ", ".join(
                f"{shape.n_lat}x{shape.n_lon} ({shape.windows})"
                for shape in other_shapes
            ),
        )
    return top_shape.n_lat, top_shape.n_lon


def _flag_shape_mismatches(anchors: DataFrame, shape: tuple[int, int]) -> DataFrame:
    is_mismatch = (
        f"status = '{MATCHED}' and (n_lat != {shape[0]} or n_lon != {shape[1]})"
    )
    return anchors.withColumn("status", expr(f"if({is_mismatch}, '{CLIPPED}', status)"))
