"""Reports on the window size a coarse product needs to avoid edge gaps after linear regridding.

Linear regridding does not extrapolate, so a coarse window must include a cell centre at or beyond each edge of the
fine window. This depends only on the axes, so it can be computed before reading values or extracting windows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from obscube.cluster import checkpoint_dataframe
from obscube.functions.columns import AXES, sql_double
from obscube.operators.anchors import TOO_FAR, filter_matched, match_status_sql
from obscube.operators.axes import Axis
from obscube.specs import WindowSpec

BEYOND_EDGE = "beyond_edge"
COVERABLE = "coverable"

_SPATIAL_AXES = ("lat", "lon")


def get_window_extents(observations: DataFrame, anchors: DataFrame) -> DataFrame:
    """Return each matched observation's location, time and window bounds (``low_<axis>`` and ``high_<axis>``)."""
    bound_funcs = {"low": "array_min", "high": "array_max"}
    bounds = (
        f"{func}(window_{axis}) as {bound}_{axis}"
        for axis in _SPATIAL_AXES
        for bound, func in bound_funcs.items()
    )
    return checkpoint_dataframe(
        filter_matched(anchors)
        .selectExpr("id", *bounds)
        .join(observations.select("id", *AXES), "id")
    )


def compute_required_reach(
    extents: DataFrame, axes: Mapping[str, Axis], spec: WindowSpec
) -> DataFrame:
    """Compute the half-widths needed on another grid's axes to cover each extent from ``get_window_extents``.

    Returns ``id, status, lat_reach, lon_reach``. The status is ``too_far`` if the observation is outside the spec's
    tolerances for those axes, ``beyond_edge`` if its window extends past them, and ``coverable`` otherwise.
    Half-widths are null unless the status is ``coverable``.
    """
    points = extents
    for axis in AXES:
        points = axes[axis].snap(points, 0, 0)
    centres = (f"cell_{axis} as centre_{axis}" for axis in _SPATIAL_AXES)
    points = points.selectExpr(
        *extents.columns, f"{match_status_sql(spec)} = '{TOO_FAR}' as is_far", *centres
    )
    for axis in _SPATIAL_AXES:
        for bound_col, side in ((f"low_{axis}", "below"), (f"high_{axis}", "above")):
            bracketed = axes[axis].enclose(points.withColumn(axis, points[bound_col]))
            points = bracketed.withColumn(
                bound_col, bracketed[f"{side}_{axis}"]
            ).select(points.columns)
    status = f"""case when is_far then '{TOO_FAR}'
                      when low_lat + high_lat + low_lon + high_lon is null then '{BEYOND_EDGE}'
                      else '{COVERABLE}' end as status"""
    max_distance = "greatest(abs(low_{0} - centre_{0}), abs(high_{0} - centre_{0}))"
    half_widths = (
        f"if(status = '{COVERABLE}', {max_distance.format(axis)}, null) as {axis}_reach"
        for axis in _SPATIAL_AXES
    )
    return points.selectExpr("*", status).selectExpr("id", "status", *half_widths)


def summarise_reach(required_reach: DataFrame, spec: WindowSpec) -> DataFrame:
    """Return one row with counts by status, the maximum required half-widths, and the count exceeding the spec."""
    exceeds_spec = f"lat_reach > {sql_double(spec.lat_reach)} or lon_reach > {sql_double(spec.lon_reach)}"
    return required_reach.selectExpr(
        *(
            f"count_if(status = '{status}') as {status}"
            for status in (TOO_FAR, BEYOND_EDGE, COVERABLE)
        ),
        *(f"max({axis}_reach) as {axis}_window" for axis in _SPATIAL_AXES),
        f"count_if({exceeds_spec}) as need_wider",
    )
