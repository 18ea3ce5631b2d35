"""Matching reports: outcomes, attrition, data requirements and diffs between runs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    max_by,
    posexplode,
    struct,
)

from obscube.functions.columns import (
    AXES,
    all_missing,
    get_channel_columns,
    column,
    quoted,
    sql_double,
    drop_all_null_rows,
)
from obscube.operators.anchors import (
    CLIPPED,
    INCOMPLETE_TIME,
    MATCHED,
    TOO_FAR,
    distinct_windows,
    snap_to_grid,
    filter_matched,
    shape_sort_key,
    window_cells,
)
from obscube.operators.cover import Footprint
from obscube.operators.grids import Grid
from obscube.operators.observations import latest_lines, rejected_lines
from obscube.operators.tensors import labelled_union
from obscube.operators.windows import is_packed, unpack_windows
from obscube.specs import WindowSpec

MATCH_OUTCOMES = (MATCHED, TOO_FAR, INCOMPLETE_TIME, CLIPPED)
LINE_OUTCOMES = (
    "kept",
    "missing_id",
    "superseded",
    "unreadable_position",
    "unreadable_time",
    "missing_position",
    "missing_time",
    "missing_target",
)


def count_window_cells(windows: DataFrame) -> DataFrame:
    """Count each window's total ``cells`` and its ``present_cells``, which have at least one non-null channel."""
    present_count = count_if(~all_missing(get_channel_columns(windows)))
    return windows.groupBy("id").agg(
        count("*").alias("cells"), present_count.alias("present_cells")
    )


def get_match_outcomes(anchors: DataFrame, windows: DataFrame) -> DataFrame:
    """Return each observation's ``status`` and window cell counts, which are 0 if it has no window."""
    outcomes = anchors.select("id", "status").join(
        count_window_cells(windows), "id", "left"
    )
    return outcomes.fillna(0, ["cells", "present_cells"])


def compute_match_totals(windows: DataFrame, unmatched_ids: DataFrame) -> DataFrame:
    """Return one row with ``matched`` and ``unmatched`` id counts and total ``cells`` and ``present_cells``."""
    return (
        count_window_cells(windows)
        .unionByName(unmatched_ids, allowMissingColumns=True)
        .selectExpr(
            "count(cells) as matched",
            "count_if(cells is null) as unmatched",
            "coalesce(sum(cells), 0) as cells",
            "coalesce(sum(present_cells), 0) as present_cells",
        )
    )


def summarise_outcomes(
    lines: DataFrame, observations: DataFrame, anchors: Mapping[str, DataFrame]
) -> DataFrame:
    """Count sheet lines and each product's observations by outcome, as ``source, outcome, items, share``.

    Every standard outcome gets a row, even with a count of 0. ``share`` is null if a source has no items.
    """
    rejected = rejected_lines(lines).selectExpr("reason as outcome")
    sources = {
        "observations": (
            rejected.union(observations.selectExpr("'kept'")),
            LINE_OUTCOMES,
        )
    }
    sources |= {
        name: (df.selectExpr("status as outcome"), MATCH_OUTCOMES)
        for name, df in anchors.items()
    }

    def build_count_rows(df: DataFrame, outcomes: Sequence[str]) -> DataFrame:
        zero_counts = lines.sparkSession.range(1).select(
            explode(lit(list(outcomes))), lit(0)
        )
        return df.withColumn("items", lit(1)).union(zero_counts)

    combined = labelled_union(
        {source: build_count_rows(*args) for source, args in sources.items()}, "source"
    )
    counts = combined.groupBy("source", "outcome").agg(F.sum("items").alias("items"))
    return counts.withColumn(
        "share", expr("try_divide(items, sum(items) over (partition by source))")
    )


def sweep_window_sizes(
    observations: DataFrame,
    grid: Grid,
    spec: WindowSpec,
    half_widths: Sequence[float],
    half_days: Sequence[int],
) -> DataFrame:
    """Count observations by status, and the cells to extract, for every combination of half-widths.

    Observations are snapped to the grid once, using the widest window, and grouped by their window sizes under
    all settings. Only these aggregated counts are expanded per setting, and no grid values are read.
    """
    widest_spec = replace(
        spec.resized(max(half_widths), max(half_days)), require_full=False, shape=None
    )
    sizes = _compute_sizes_per_setting(
        snap_to_grid(observations, grid.axes, widest_spec), half_widths, half_days
    )
    size_counts = _expand_by_settings(
        sizes.groupBy(sizes.columns).count(), half_widths, half_days
    ).selectExpr(
        "*",
        "lat_sizes[w] as n_lat",
        "lon_sizes[w] as n_lon",
        f"{spec.require_full} and time_sizes[d] != 2 * half_days + 1 as short",
    )
    setting_keys = ["half_width", "half_days"]
    shape_counts = size_counts.groupBy(*setting_keys, "n_lat", "n_lon").agg(
        expr("sum(if(far, count, 0)) as too_far"),
        expr("sum(if(short and not far, count, 0)) as incomplete_time"),
        expr("sum(if(far or short, 0, count)) as windows"),
        expr("sum(if(far or short, 0, count * time_sizes[d])) as steps"),
    )
    setting_totals = shape_counts.groupBy(setting_keys).agg(
        *(
            F.sum(name).alias(name)
            for name in ("too_far", "incomplete_time", "windows")
        ),
        max_by(
            expr("if(windows > 0, struct(windows, steps, n_lat, n_lon), null)"),
            shape_sort_key(),
        ).alias("winner"),
    )
    all_settings = _expand_by_settings(
        observations.sparkSession.range(1), half_widths, half_days
    )
    report = all_settings.join(setting_totals, setting_keys, "left").selectExpr(
        *setting_keys,
        "winner.windows as matched",
        "too_far",
        "incomplete_time",
        "windows - winner.windows as clipped",
        "winner.n_lat",
        "winner.n_lon",
        "winner.steps * winner.n_lat * winner.n_lon as window_cells",
    )
    return report.fillna(
        0, ["matched", "too_far", "incomplete_time", "clipped", "window_cells"]
    )


def _compute_sizes_per_setting(
    anchors: DataFrame, half_widths: Sequence[float], half_days: Sequence[int]
) -> DataFrame:
    """Flag anchors that are too ``far`` and compute the window size along each axis for every setting."""

    def build_sizes_sql(array_col: str, predicates: Iterable[str]) -> str:
        return f"array({', '.join(f'size(filter({array_col}, value -> {predicate}))' for predicate in predicates)})"

    def build_spatial_sizes_sql(axis: str) -> str:
        radii = map(sql_double, half_widths)
        return build_sizes_sql(
            f"window_{axis}",
            (f"value between cell_{axis} - {r} and cell_{axis} + {r}" for r in radii),
        )

    time_sizes_sql = build_sizes_sql(
        "lags", (f"value <= interval {days} days" for days in half_days)
    )
    return anchors.selectExpr(
        "*", "transform(window_time, step -> abs(step - cell_time)) as lags"
    ).selectExpr(
        f"status = '{TOO_FAR}' as far",
        f"{build_spatial_sizes_sql('lat')} as lat_sizes",
        f"{build_spatial_sizes_sql('lon')} as lon_sizes",
        f"{time_sizes_sql} as time_sizes",
    )


def _expand_by_settings(
    df: DataFrame, half_widths: Sequence[float], half_days: Sequence[int]
) -> DataFrame:
    """Explode each row into one row per setting. ``w`` and ``d`` are the setting's indices in the two lists."""
    df = df.select(
        "*",
        posexplode(lit([float(width) for width in half_widths])).alias(
            "w", "half_width"
        ),
    )
    return df.select("*", posexplode(lit(list(half_days))).alias("d", "half_days"))


def compute_attrition(
    lines: DataFrame,
    anchors: DataFrame,
    windows: DataFrame,
    by: str,
    min_present: float,
) -> DataFrame:
    """Count the samples remaining after each stage from sheet to usable window, grouped by a sheet column.

    A sample is ``covered`` if the fraction of its window's cells that have a value is at least ``min_present``.
    """
    samples = (
        latest_lines(lines)
        .select("id", by, "reason")
        .join(get_match_outcomes(anchors, windows), "id", "left")
    )
    status = col("status")
    return samples.groupBy(by).agg(
        count("*").alias("samples"),
        count_if(col("reason").isNull()).alias("prepared"),
        count_if(status != TOO_FAR).alias("in_range"),
        count_if(status.isin(CLIPPED, MATCHED)).alias("full_time"),
        count_if(status == MATCHED).alias("matched"),
        count_if(
            (status == MATCHED) & (col("present_cells") >= min_present * col("cells"))
        ).alias("covered"),
    )


def compute_tile_footprint(anchors: DataFrame, tile_degrees: float = 1.0) -> DataFrame:
    """Summarise the cells the windows need per time step and square tile, so only that subset is fetched.

    Observations in the same cell share a window, which is deduplicated and weighted by its observation count.
    Each window is counted only at its first cell in a tile, so a plain sum gives the distinct window count.
    """

    def build_tile_sql(coordinate: str) -> str:
        return f"int(floor({coordinate} / {sql_double(tile_degrees)}))"

    first_in_tile = [
        f"not ({build_tile_sql(f'get(window_{axis}, {axis}_i - 1)')} <=> {build_tile_sql(axis)})"
        for axis in ("lat", "lon")
    ]
    cells = (
        window_cells(distinct_windows(anchors))
        .groupBy(*AXES)
        .agg(
            F.sum("ids").alias("window_rows"),
            expr(f"sum(if({' and '.join(first_in_tile)}, ids, 0)) as windows"),
        )
    )
    return cells.groupBy(
        "time",
        expr(f"{build_tile_sql('lat')} as tile_lat"),
        expr(f"{build_tile_sql('lon')} as tile_lon"),
    ).agg(
        F.sum("window_rows").alias("window_rows"),
        count("*").alias("cells"),
        F.sum("windows").alias("windows"),
        *(
            expr(f"{func}({axis}) as {axis}_{func}")
            for axis in ("lat", "lon")
            for func in ("min", "max")
        ),
    )


def diff_windows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the ids whose window was ``added``, ``removed`` or ``changed``, comparing both cells and values.

    If both tables are packed, the join uses one row per window rather than one per cell.
    """
    if is_packed(before) and is_packed(after):
        counts = _compare_arrays(before, after)
    else:
        counts = _compare_cells(unpack_windows(before), unpack_windows(after))
    return counts.where("not same").selectExpr(
        "id",
        "case when cells_before = 0 then 'added' when cells_after = 0 then 'removed' else 'changed' end as change",
        "cells_before",
        "cells_after",
        "cells_revised",
    )


def diff_observations(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the ``change`` type and the ``after`` columns for each id in either standardised table."""
    joined = before.selectExpr("id", "line_id as line_before").join(after, "id", "full")
    change_sql = (
        "case when line_before is null then 'inserted' when line_id is null then 'deleted' "
        "when line_id != line_before then 'updated' else 'unchanged' end"
    )
    return joined.withColumn("line_before", expr(change_sql)).withColumnRenamed(
        "line_before", "change"
    )


def compute_scan_savings(anchors: DataFrame, grid: Grid) -> DataFrame:
    """Return one row counting non-empty cells in the product, in the footprint scanned, and in any window."""
    anchors = filter_matched(anchors)
    non_empty_cells = drop_all_null_rows(grid.cells)
    cell_sets = {
        "product_cells": non_empty_cells,
        "covered_cells": Footprint.of(anchors).needed(grid.cells, grid.files),
        "window_cells": non_empty_cells.join(
            window_cells(distinct_windows(anchors)), list(AXES), "left_semi"
        ),
    }
    combined = labelled_union(
        {name: cells.select() for name, cells in cell_sets.items()}, "part"
    )
    return combined.selectExpr(
        *(f"count_if(part = '{name}') as {name}" for name in cell_sets)
    )


def _compare_cells(before: DataFrame, after: DataFrame) -> DataFrame:
    values = struct(*map(column, get_channel_columns(after)))
    keys = ["id", *AXES]
    joined = before.select(*keys, values.alias("old")).join(
        after.select(*keys, values.alias("new")), keys, "full"
    )
    return joined.groupBy("id").agg(
        count("old").alias("cells_before"),
        count("new").alias("cells_after"),
        expr("count_if(old != new) as cells_revised"),
        expr("bool_and(old <=> new) as same"),
    )


def _compare_arrays(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare packed windows by mapping each new cell to its flat index in the old window (null if absent)."""
    channels = [quoted(name) for name in get_channel_columns(after)]
    window = f"struct({', '.join([*AXES, *channels])})"
    joined = before.selectExpr("id", f"{window} as old").join(
        after.selectExpr("id", f"{window} as new"), "id", "full"
    )
    axis_indices = (
        f"transform(new.{axis}, x -> nullif(array_position(old.{axis}, x), 0) - 1) as {axis}"
        for axis in AXES
    )
    series_indices = (
        "transform(time, k -> int((i * size(old.lon) + j) * size(old.time) + k))"
    )
    flat_indices = (
        f"flatten(transform(lat, i -> flatten(transform(lon, j -> {series_indices}))))"
    )
    old, new = (
        ", ".join(f"{side}.{name}[{idx}]" for name in channels)
        for side, idx in (("old", "slot"), ("new", "at"))
    )
    revised = f"filter({flat_indices}, (slot, at) -> slot is not null and array({old}) != array({new}))"
    cell_arrays = {
        "cells_before": f"old.{channels[0]}",
        "cells_after": f"new.{channels[0]}",
        "cells_revised": revised,
    }
    count_exprs = (
        f"bigint(nvl(array_size({cells}), 0)) as {name}"
        for name, cells in cell_arrays.items()
    )
    return joined.selectExpr("*", *axis_indices).selectExpr(
        "id", *count_exprs, "old <=> new as same"
    )
