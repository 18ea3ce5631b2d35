"""Reports on window contents: tabular features, value provenance and overlap."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_repeat,
    avg,
    ceil,
    coalesce,
    count,
    count_if,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    median,
    size,
    sort_array,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    xxhash64,
    zip_with,
)

from obscube.functions.columns import AXES, all_missing, get_channel_columns, column
from obscube.operators.gaps import trace_filling
from obscube.operators.tensors import stack_channels
from obscube.operators.windows import (
    repartition_by_id,
    is_packed,
    map_cells,
    with_positions,
)

# A HyperLogLog sketch of 2 ** 14 registers has a standard error of 0.8%.
SKETCH_BITS = 14


def compute_window_features(
    windows: DataFrame, spread_of: Sequence[str] = ()
) -> DataFrame:
    """Compute ``cells``, ``clear_share`` and channel means for each window.

    Channels in ``spread_of`` also get a median and standard deviation. Packed windows require no shuffle.
    """
    channels = get_channel_columns(windows)
    if is_packed(windows):
        return _compute_packed_features(windows, channels, spread_of)
    features = [
        count("*").alias("cells"),
        avg((~all_missing(channels)).cast("double")).alias("clear_share"),
    ]
    features += [avg(column(name)).alias(f"mean_{name}") for name in channels]
    for name in spread_of:
        features += [
            median(column(name)).alias(f"median_{name}"),
            stddev_pop(column(name)).alias(f"sd_{name}"),
        ]
    return windows.groupBy("id").agg(*features)


def count_value_origins(
    windows: DataFrame, floors: Mapping[str, float], axes: Sequence[str] = AXES
) -> DataFrame:
    """Count observed, floored, gap-filled (by axis) and unfilled values per window and ``variable``."""
    channel_aggs = []
    for name, floor in floors.items():
        fill_pass = column(f"{name}_pass")
        origins = {
            "observed": (fill_pass == 0) & (column(name) >= floor),
            "floored": (fill_pass == 0) & (column(name) < floor),
            **{
                f"from_{axis}": fill_pass == pass_number
                for pass_number, axis in enumerate(axes, 1)
            },
            "unfilled": fill_pass.isNull(),
        }
        counts = (
            count_if(condition).alias(origin) for origin, condition in origins.items()
        )
        channel_aggs.append(struct(lit(name).alias("variable"), *counts))
    per_window = (
        trace_filling(windows, list(floors), axes)
        .groupBy("id")
        .agg(array(*channel_aggs).alias("tallies"))
    )
    return per_window.select("id", inline("tallies"))


def compute_gap_filling_errors(
    windows: DataFrame, axes: Sequence[str] = AXES
) -> DataFrame:
    """Compute leave-one-out errors for a single pass of gap filling.

    Returns one row per ``variable``, ``axis`` and ``gap_length``, with the ``tested`` count, ``mean_abs_error`` and
    ``rmse``. Each held-out value is interpolated from its two non-null neighbours, so all values are evaluated with
    a single shuffle on ``id``.
    """
    values = stack_channels(with_positions(repartition_by_id(windows))).where(
        "value is not null"
    )
    error_structs = []
    for axis in axes:
        other_indices = ", ".join(f"{other}_i" for other in AXES if other != axis)
        over_clause = (
            f"over (partition by id, variable_i, {other_indices} order by {axis}_i)"
        )
        i0, i1, v0, v1 = (
            f"{func}({name}) {over_clause}"
            for name in (f"{axis}_i", "value")
            for func in ("lag", "lead")
        )
        error_sql = f"{v0} + ({v1} - {v0}) * ({axis}_i - {i0}) / ({i1} - {i0}) - value"
        error_structs.append(
            f"struct('{axis}' as axis, {i1} - {i0} - 1 as gap_length, {error_sql} as error)"
        )
    errors = values.selectExpr(
        "variable", f"array({', '.join(error_structs)}) as trials"
    )
    errors = errors.select("variable", inline("trials")).where("error is not null")
    return errors.groupBy("variable", "axis", "gap_length").agg(
        count("*").alias("tested"),
        expr("avg(abs(error)) as mean_abs_error"),
        expr("sqrt(avg(error * error)) as rmse"),
    )


def estimate_overlap(windows: DataFrame) -> DataFrame:
    """Return the exact ``window_rows`` count and approximate distinct cell and window counts per month."""
    hash_keys = {"distinct_cells": xxhash64(*AXES), "distinct_windows": xxhash64("id")}
    sketches = {
        name: hll_sketch_agg(key, SKETCH_BITS) for name, key in hash_keys.items()
    }
    estimates = (
        hll_sketch_estimate(sketch).alias(name) for name, sketch in sketches.items()
    )
    by_month = windows.groupBy(expr("trunc(date(time), 'month') as month_start"))
    return by_month.agg(count("*").alias("window_rows"), *estimates)


def describe_dataset(dataset: DataFrame) -> DataFrame:
    """Summarise a cube, target or metadata table as one row of ``ids``, ``variables`` and ``value_count``."""
    variables = [
        name
        for name in dataset.columns
        if name not in ("id", "lat_i", "lon_i", "time_i")
    ]
    per_id = dataset.groupBy("id").count()
    value_count = coalesce(F.sum("count"), lit(0)) * len(variables)
    return per_id.agg(
        count("*").alias("ids"),
        lit(variables).alias("variables"),
        value_count.alias("value_count"),
    )


def _compute_packed_features(
    windows: DataFrame, channels: Sequence[str], spread_of: Sequence[str]
) -> DataFrame:
    def array_mean(values: Column) -> Column:
        return try_divide(
            aggregate(values, lit(0.0), lambda acc, x: acc + x), size(values)
        )

    def array_stddev(name: str) -> Column:
        repeated_mean = array_repeat(column(f"mean_{name}"), size(column(name)))
        return sqrt(
            array_mean(
                zip_with(
                    column(name), repeated_mean, lambda value, mean: (value - mean) ** 2
                )
            )
        )

    def array_median(name: str) -> Column:
        sorted_values = sort_array(column(name))
        last_index = size(column(name)) - 1
        return (
            sum(
                get(sorted_values, round_func(last_index / 2).cast("int"))
                for round_func in (F.floor, ceil)
            )
            / 2
        )

    coalesced = map_cells(
        windows, channels, lambda get_value: coalesce(*map(get_value, channels))
    )
    counts = {
        "cells": size(column(channels[0])).cast("long"),
        "clear": size(array_compact(coalesced)),
    }
    compacted = windows.withColumns(
        counts | {name: array_compact(column(name)) for name in channels}
    )
    means = {f"mean_{name}": array_mean(column(name)) for name in channels}
    stat_funcs = {"median": array_median, "sd": array_stddev}
    stat_cols = (
        func(name).alias(f"{stat}_{name}")
        for name in spread_of
        for stat, func in stat_funcs.items()
    )
    clear_share = expr("clear / cells as clear_share")
    return compacted.withColumns(means).select(
        "id", "cells", clear_share, *map(column, means), *stat_cols
    )
