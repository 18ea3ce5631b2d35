"""Clip channels to a floor, a low quantile of their positive values, so that zeros can be log-transformed.

Floors are fitted on the windows rather than the grid, so a cell is counted once per window that contains it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    get,
    inline,
    lit,
    percentile,
    percentile_approx,
    posexplode,
    struct,
    when,
)

from obscube.cluster import materialized
from obscube.functions.arithmetic import clip_lower
from obscube.functions.columns import POSITIONS, column, quoted
from obscube.operators.joins import lookup_join
from obscube.operators.quantiles import grouped_quantile, positive_quantiles
from obscube.operators.windows import with_positions

# Floor used for channels with no positive values.
FALLBACK_FLOOR = 1e-12


def fit_floors(
    windows: DataFrame, channels: Sequence[str], q: float
) -> dict[str, float]:
    """Compute the exact floor of each channel across all windows."""
    return {
        name: floor or FALLBACK_FLOOR
        for name, floor in positive_quantiles(windows, channels, q).items()
    }


def apply_floors(windows: DataFrame, floors: Mapping[str, float]) -> DataFrame:
    """Clip each channel to its floor, preserving missing values."""
    return windows.withColumns(
        {name: clip_lower(column(name), floor) for name, floor in floors.items()}
    )


def floor_by_group(
    windows: DataFrame, channels: Sequence[str], q: float, by: Sequence[str]
) -> DataFrame:
    """Fit and apply separate floors for each ``id``, each position on the named axes, or both."""
    if "id" not in by:
        return floor_by_position(windows, channels, q, by)[0]
    windows = with_positions(windows, [name for name in by if name != "id"])
    keys = [name if name == "id" else f"{name}_i" for name in by]
    return _clip_to_floors(
        _with_floors_in_window(windows, channels, q, keys), channels, windows.columns
    )


def floor_by_position(
    windows: DataFrame,
    channels: Sequence[str],
    q: float,
    axes: Sequence[str],
    fitted_floors: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Apply a floor per axis position. Return the clipped windows and the floors (position columns, then channels).

    If given, ``fitted_floors`` are applied without refitting, so a window's result does not depend on its batch.
    Positions missing from them use ``FALLBACK_FLOOR``, as do positions with no positive values.
    """
    keys = [f"{axis}_i" for axis in axes]
    needs_ranking = not set(keys) <= set(windows.columns)
    windows = with_positions(windows, axes)
    if fitted_floors is None:
        # The quantile search scans the windows several times; materialize to avoid re-ranking coordinates each time.
        windows = materialized(windows) if needs_ranking else windows
        fitted_floors = _fit_floors_across_windows(windows, channels, q, keys)
    elif set(keys) != set(POSITIONS) & set(fitted_floors.columns) or not set(
        channels
    ) <= set(fitted_floors.columns):
        raise ValueError(
            f"floors of {list(channels)} by {keys} are needed, but those fitted are {fitted_floors.columns}"
        )
    floors = fitted_floors.selectExpr(
        *keys, *(f"{quoted(name)} as _floor_{i}" for i, name in enumerate(channels))
    )
    return (
        _clip_to_floors(lookup_join(windows, floors, keys), channels, windows.columns),
        fitted_floors,
    )


def estimate_floors(
    windows: DataFrame,
    channels: Sequence[str],
    quantiles: Sequence[float],
    rank_error: float,
) -> DataFrame:
    """Estimate candidate floors in a single scan, returning one row per ``variable`` and ``q``.

    ``rank_error`` is the maximum relative error in the rank of each ``floor_value`` among the ``positive_values``.
    """
    summaries = []
    for name in channels:
        positive = when(column(name) > 0, column(name))
        floors = percentile_approx(
            positive, list(quantiles), round(1 / rank_error)
        ).alias("floors")
        summaries.append(
            struct(
                lit(name).alias("variable"),
                count(positive).alias("positive_values"),
                floors,
            )
        )
    per_channel = windows.agg(array(*summaries).alias("summaries")).select(
        inline("summaries")
    )
    per_quantile = per_channel.select(
        "*", posexplode(lit(list(quantiles))).alias("index", "q")
    )
    floor = coalesce(get("floors", col("index")), lit(FALLBACK_FLOOR))
    return per_quantile.select(
        "variable", "q", "positive_values", floor.alias("floor_value")
    )


def _clip_to_floors(
    windows: DataFrame, channels: Sequence[str], output_cols: Sequence[str]
) -> DataFrame:
    floors = (
        coalesce(f"_floor_{i}", lit(FALLBACK_FLOOR)) for i in range(len(channels))
    )
    clipped = windows.withColumns(
        {name: clip_lower(column(name), floor) for name, floor in zip(channels, floors)}
    )
    return clipped.select(*map(quoted, output_cols))


def _with_floors_in_window(
    windows: DataFrame, channels: Sequence[str], q: float, keys: Sequence[str]
) -> DataFrame:
    """Add per-group floor columns. Each group is at most one window, so Spark's exact percentile is safe to use."""
    group_window = Window.partitionBy(*keys)
    positives = (when(column(name) > 0, column(name)) for name in channels)
    return windows.withColumns(
        {
            f"_floor_{i}": percentile(positive, q).over(group_window)
            for i, positive in enumerate(positives)
        }
    )


def _fit_floors_across_windows(
    windows: DataFrame, channels: Sequence[str], q: float, keys: Sequence[str]
) -> DataFrame:
    """Fit per-group floors using histograms, since each group contains a slice of every window."""
    values = windows.select(
        "id", *keys, posexplode(array(*map(column, channels))).alias("channel", "value")
    )
    floors = grouped_quantile(values.where("value > 0"), [*keys, "channel"], "value", q)
    pivot_exprs = (
        expr(f"max(if(channel = {i}, quantile, null))").alias(name)
        for i, name in enumerate(channels)
    )
    return floors.groupBy(*keys).agg(*pivot_exprs)
