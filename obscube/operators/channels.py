"""Channel preprocessing steps that transform one product's windows into model input, applied in a fixed order."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    count,
    count_if,
    element_at,
    inline,
    lit,
    ln,
    log1p,
    month,
    struct,
)

from obscube.cluster import materialized
from obscube.functions.arithmetic import DEFAULT_EPSILON, finite_or_null, formula
from obscube.functions.calendar import daylight_hours
from obscube.functions.columns import (
    AXES,
    KEPT,
    LAND_MASK,
    PHOTOPERIOD,
    POSITIONS,
    get_channel_columns,
    column,
    quoted,
    require_columns,
)
from obscube.operators.floors import (
    apply_floors,
    fit_floors,
    floor_by_position,
    floor_by_group,
)
from obscube.operators.gaps import interpolate_gaps
from obscube.operators.masks import add_masks, flag_by_coverage
from obscube.operators.packed import prepare_packed
from obscube.operators.steps import flag_selected_steps
from obscube.operators.windows import (
    repartition_by_id,
    is_packed,
    map_cells,
    unpack_windows,
    with_positions,
)
from obscube.specs import ChannelSpec, require_derivable

MonthlyMeans = Mapping[str, Sequence[float | None]]


@dataclass(frozen=True)
class ChannelStatistics:
    """Statistics fitted on a product's windows. Per-position floors are a DataFrame; the rest are Python values."""

    floors: Mapping[str, float] = field(default_factory=dict)
    monthly_means: MonthlyMeans = field(default_factory=dict)
    position_floors: DataFrame | None = None


@dataclass(frozen=True)
class PreparedProduct:
    """Processed windows and the statistics applied to them."""

    windows: DataFrame
    statistics: ChannelStatistics


def prepare_product(
    windows: DataFrame,
    spec: ChannelSpec = ChannelSpec(),
    name: str = "product",
    fitted: ChannelStatistics = ChannelStatistics(),
    cell_keys: Sequence[str] = (*POSITIONS, *AXES),
    keep_packed: bool = False,
    tasks: int | None = None,
) -> PreparedProduct:
    """Apply a spec's preprocessing steps to packed or unpacked windows. The order is fixed as they do not commute.

    Masks are computed from the raw values, and floors from measured values only. Floors and monthly means include
    time steps and windows that are dropped later. Statistics passed as ``fitted`` are reused instead of
    refitted, which keeps prediction cubes on the same scale as training cubes.

    The result has one row per cell, with the ``cell_keys`` and the channels in this order: data, derived, anomalies,
    cloud mask, land mask, photoperiod. Per-window steps need no shuffle on packed windows, and otherwise share a single
    shuffle on ``id``; requesting only positions or only coordinates excludes the others from it. With ``keep_packed``,
    packed windows stay packed for a downstream join, unless a step needs rows: a derived channel given as a Spark
    column, or floors by id or position. ``tasks`` forces that many partitions by ``id``, even for packed windows.
    """
    measured = get_channel_columns(windows)
    require_columns(
        spec.anomalies,
        [*measured, *(derived for derived, _ in spec.derived)],
        f"product {name!r}",
    )
    # Floors preserve nulls, so applying them first does not change the masks.
    floors, position_floors = {}, None
    if spec.floor_quantile is not None and spec.floor_by:
        windows, position_floors = _apply_grouped_floors(
            unpack_windows(windows), spec, fitted.position_floors, tasks
        )
    elif spec.floor_quantile is not None:
        floors = fitted.floors or fit_floors(
            unpack_windows(windows), measured, spec.floor_quantile
        )

    fit_means = bool(spec.anomalies) and not fitted.monthly_means
    if is_packed(windows):
        cube = prepare_packed(
            repartition_by_id(windows, tasks) if tasks else windows, spec, floors
        )
        filled_df = _fill_for_climatology(windows, spec, floors) if fit_means else None
        if not keep_packed or any(
            isinstance(expression, Column) for _, expression in spec.derived
        ):
            cube = unpack_windows(cube)
    else:
        cube, filled_df = _prepare_rows(
            apply_floors(windows, floors), spec, cell_keys, fit_means, tasks
        )
    means = (
        (fitted.monthly_means or monthly_means(filled_df, spec.anomalies))
        if spec.anomalies
        else {}
    )

    cube = add_anomalies(add_derived(cube, measured, spec.derived, spec.epsilon), means)
    data_channels = [
        channel for channel in get_channel_columns(cube) if channel not in spec.masks
    ]
    cube = take_logarithms(cube, data_channels, spec)
    if spec.fill_value is not None:
        cube = fill_missing(cube, data_channels, spec.fill_value)
    key_columns = (
        AXES
        if is_packed(cube)
        else [key for key in (*POSITIONS, *AXES) if key in cell_keys]
    )
    columns = [
        "id",
        *key_columns,
        *map(quoted, data_channels),
        *sorted(set(spec.masks)),
    ]
    cube = (
        add_photoperiod(cube).selectExpr(*columns, PHOTOPERIOD)
        if spec.photoperiod
        else cube.selectExpr(*columns)
    )
    statistics = ChannelStatistics(floors, means, position_floors)
    return PreparedProduct(
        prefix_channels(cube, data_channels, name) if spec.prefix else cube, statistics
    )


def _apply_grouped_floors(
    windows: DataFrame, spec: ChannelSpec, fitted: DataFrame | None, tasks: int | None
) -> tuple[DataFrame, DataFrame | None]:
    """Apply floors by id or position. Also return the floors if they can be reused for other windows."""
    windows = repartition_by_id(windows, tasks) if "id" in spec.floor_by else windows
    args = (windows, get_channel_columns(windows), spec.floor_quantile, spec.floor_by)
    floored_df, floors = (
        (floor_by_group(*args), None)
        if "id" in spec.floor_by
        else floor_by_position(*args, fitted)
    )
    return floored_df.selectExpr(*map(quoted, windows.columns)), floors


def _prepare_rows(
    windows: DataFrame,
    spec: ChannelSpec,
    cell_keys: Sequence[str],
    fit_means: bool,
    tasks: int | None,
) -> tuple[DataFrame, DataFrame | None]:
    """Return the cells retained by the per-window steps, plus all gap-filled cells when fitting monthly means.

    Gap filling on rows requires a shuffle, so both results are then read from one materialized DataFrame.
    """
    measured = get_channel_columns(windows)
    unused_keys = {*POSITIONS, *AXES}.difference(
        _required_key_columns(windows, spec, cell_keys)
    )
    flagged_df = _add_masks_and_flags(
        _repartition_if_needed(windows, spec, tasks), measured, spec
    ).drop(*unused_keys)
    if fit_means and spec.fill_along:
        windows = materialized(
            interpolate_gaps(flagged_df, measured, spec.fill_along, partitioned=True)
        )
        retained_df = windows.where(KEPT).drop(KEPT)
    else:
        retained_df = interpolate_gaps(
            flagged_df, measured, spec.fill_along, keep=KEPT, partitioned=True
        )
    return retained_df, (
        add_derived(windows, measured, spec.derived, spec.epsilon)
        if fit_means
        else None
    )


def _repartition_if_needed(
    windows: DataFrame, spec: ChannelSpec, tasks: int | None
) -> DataFrame:
    """Repartition by id if requested or if a step spans multiple rows, unless flooring by id already did so."""
    floored_by_id = spec.floor_quantile is not None and "id" in spec.floor_by
    has_filter = spec.step_limit is not None or spec.min_coverage is not None
    required = (
        LAND_MASK in spec.masks
        or spec.fill_along
        or has_filter
        or not set(POSITIONS) <= set(windows.columns)
    )
    return (
        repartition_by_id(windows, tasks)
        if (required or tasks) and not floored_by_id
        else windows
    )


def _add_masks_and_flags(
    windows: DataFrame, channels: Sequence[str], spec: ChannelSpec
) -> DataFrame:
    """Add the masks, flag the rows to retain, and assign their final positions.

    None of this depends on values computed later, so it runs while each window's rows are already co-located.
    """
    windows = add_masks(windows, channels, spec.masks)
    if spec.step_limit is None:
        windows = with_positions(windows).withColumn(KEPT, lit(True))
    else:
        windows = with_positions(
            flag_selected_steps(windows, spec.step_limit, spec.step_selection),
            within=("id", KEPT),
        )
    return (
        windows
        if spec.min_coverage is None
        else flag_by_coverage(windows, spec.min_coverage)
    )


def _required_key_columns(
    windows: DataFrame, spec: ChannelSpec, requested: Sequence[str]
) -> list[str]:
    """Return the position and coordinate columns that were requested or that a step after masking requires.

    Gap filling needs a position or a coordinate for each axis. Only positions already in the input qualify,
    because generated positions are numbered over the retained rows only.
    """
    required = {
        *requested,
        *(["lat", "time"] if spec.photoperiod else []),
        *(["time"] if spec.anomalies else []),
    }
    available = required & set(windows.columns)
    required |= {
        axis for axis, position in zip(AXES, POSITIONS) if position not in available
    }
    return [key for key in (*POSITIONS, *AXES) if key in required]


def _fill_for_climatology(
    packed_df: DataFrame, spec: ChannelSpec, floors: Mapping[str, float]
) -> DataFrame:
    """Gap-fill the anomaly channels for monthly means, and the others only if a derived channel may need them.

    Recomputing the gap fill on packed windows is faster than materializing it.
    """
    channels = get_channel_columns(packed_df)
    derived = spec.derived
    if set(spec.anomalies) <= set(channels):
        channels, derived = list(spec.anomalies), ()
    input_df = packed_df.selectExpr("id", *AXES, *map(quoted, channels))
    filled_df = prepare_packed(
        input_df, ChannelSpec(masks=(), fill_along=spec.fill_along), floors
    )
    return add_derived(unpack_windows(filled_df), channels, derived, spec.epsilon)


def add_photoperiod(windows: DataFrame) -> DataFrame:
    """Append the hours of daylight for each cell's latitude and date."""
    hours = map_cells(
        windows,
        get_channel_columns(windows)[:1],
        lambda cell: daylight_hours(cell("lat"), cell("time")),
    )
    return windows.withColumn(PHOTOPERIOD, hours)


def add_derived(
    windows: DataFrame,
    channels: Sequence[str],
    derived: Sequence[tuple[str, str | Column]],
    epsilon: float = DEFAULT_EPSILON,
) -> DataFrame:
    """Append channels computed from ``channels`` and from previously derived channels.

    Each expression is either an arithmetic formula string, evaluated with safe division, or any Spark column.
    """
    available = list(channels)
    for name, expression in derived:
        require_derivable(name, expression, taken=windows.columns)
        if isinstance(expression, str):
            value = map_cells(
                windows, available, partial(formula, expression, available, epsilon)
            )
        else:
            value = finite_or_null(expression.cast("double"))
        windows = windows.withColumn(name, value)
        available.append(name)
    return windows


def monthly_climatology(windows: DataFrame, channels: Sequence[str]) -> DataFrame:
    """Compute counts and ``mean_value`` per ``variable`` and calendar ``month``, across all years and cells.

    This is a plain aggregation with twelve groups, so it also supports streaming DataFrames.
    """
    require_columns(channels, get_channel_columns(windows), "the window table")
    summaries = [
        struct(
            lit(name).alias("variable"),
            count(column(name)).alias("present"),
            count_if(column(name).isNull()).alias("missing"),
            avg(column(name)).alias("mean_value"),
        )
        for name in channels
    ]
    months = windows.groupBy(month("time").alias("month")).agg(
        array(*summaries).alias("summaries")
    )
    return months.select("month", inline("summaries")).select(
        "variable", "month", "present", "missing", "mean_value"
    )


def monthly_means(windows: DataFrame, channels: Sequence[str]) -> MonthlyMeans:
    """Return each channel's means for January to December, with None for months without data."""
    means: dict[str, list[float | None]] = {name: [None] * 12 for name in channels}
    if channels:
        for row in monthly_climatology(windows, channels).collect():
            means[row.variable][row.month - 1] = row.mean_value
    return means


def add_anomalies(windows: DataFrame, means: MonthlyMeans) -> DataFrame:
    """Append ``<channel>_anom``: each value minus the mean for its calendar month."""

    def compute_anomaly(name: str) -> Column:
        by_month = lit(list(means[name])).cast("array<double>")
        return map_cells(
            windows,
            [name],
            lambda cell: cell(name) - element_at(by_month, month(cell("time"))),
        )

    return windows.withColumns(
        {f"{name}_anom": compute_anomaly(name) for name in means}
    )


def take_logarithms(
    windows: DataFrame, channels: Sequence[str], spec: ChannelSpec
) -> DataFrame:
    """Apply ``log`` and then ``log1p``, each if enabled in the spec. Out-of-domain values become null."""

    def apply_transform(
        df: DataFrame, transform: Callable[[Column], Column], excluded: Sequence[str]
    ) -> DataFrame:
        return _map_channels(
            df, [name for name in channels if name not in excluded], transform
        )

    if spec.log:
        windows = apply_transform(windows, ln, spec.log_except)
    return apply_transform(windows, log1p, spec.log1p_except) if spec.log1p else windows


def prefix_channels(
    windows: DataFrame, channels: Sequence[str], product_name: str
) -> DataFrame:
    """Rename channels to ``<product_name>:<channel>``."""
    return windows.withColumnsRenamed(
        {name: f"{product_name}:{name}" for name in channels}
    )


def fill_missing(
    windows: DataFrame, channels: Sequence[str], fill_value: float
) -> DataFrame:
    """Replace the remaining nulls with a constant."""
    return _map_channels(
        windows, channels, lambda col: coalesce(col, lit(float(fill_value)))
    )


def _map_channels(
    windows: DataFrame, channels: Sequence[str], transform: Callable[[Column], Column]
) -> DataFrame:
    def map_channel(name: str) -> Column:
        return map_cells(windows, [name], lambda cell: transform(cell(name)))

    return windows.withColumns({name: map_channel(name) for name in channels})
