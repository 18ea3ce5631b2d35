"""Validate externally fetched windows against the current observations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, count, lit

from obscube.cluster import checkpoint_dataframe
from obscube.functions.columns import AXES
from obscube.operators.anchors import (
    CLIPPED,
    MATCHED,
    match_status_sql,
    count_window_shapes,
    most_common_shape,
)
from obscube.specs import WindowSpec

USABLE = "usable"
UNFETCHED = "unfetched"
ORPHAN = "orphan"


def audit_windows(
    windows: DataFrame, observations: DataFrame, spec: WindowSpec
) -> DataFrame:
    """Return ``id, status, n_lat, n_lon, n_time, absent_cells`` for each id that has a window or an observation.

    An observation without a window is ``unfetched``, and a window without an observation is an ``orphan``.
    The rest are revalidated with the usual matching rules, since a correction may have moved the sample after
    the fetch: ``too_far``, ``incomplete_time``, ``clipped``, or otherwise ``usable``. Only coordinates are read.
    """
    axis_exprs = (collect_set(axis).alias(f"window_{axis}") for axis in AXES)
    joined_df = windows.groupBy("id").agg(*axis_exprs, count("*").alias("rows"))
    joined_df = joined_df.join(
        observations.select("id", *AXES, lit(True).alias("observed")), "id", "full"
    )
    nearest_exprs = (
        f"array_min(transform(window_{a}, at -> struct(abs(at - {a}), at))).at as cell_{a}"
        for a in AXES
    )
    size_exprs = (
        f"coalesce(array_size(window_{axis}), 0) as n_{axis}" for axis in AXES
    )
    status_expr = f"if(rows is null, '{UNFETCHED}', if(observed is null, '{ORPHAN}', {match_status_sql(spec)})) as status"
    status_df = checkpoint_dataframe(
        joined_df.selectExpr("*", *nearest_exprs).selectExpr(
            "id", status_expr, *size_exprs, "rows"
        )
    )

    n_lat, n_lon = (
        spec.shape or most_common_shape(count_window_shapes(status_df)) or (0, 0)
    )
    return status_df.selectExpr(
        "id",
        f"if(status = '{MATCHED}', if(n_lat = {n_lat} and n_lon = {n_lon}, '{USABLE}', '{CLIPPED}'), status) as status",
        *(f"n_{axis}" for axis in AXES),
        "bigint(n_lat) * n_lon * n_time - coalesce(rows, 0) as absent_cells",
    )
