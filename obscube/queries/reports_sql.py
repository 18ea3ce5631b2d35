"""DuckDB SQL queries for the reports."""

from collections.abc import Sequence

from obscube.queries import sql_parts as sql
from obscube.queries.alignment_sql import NEAREST_MODEL_WINDOWS
from obscube.queries.channels_sql import WATER_COVERAGE
from obscube.queries.matching_sql import (
    DEFAULT_WINDOWS,
    FORTNIGHT_ANCHORS,
    LOOKBACK_WINDOWS,
)
from obscube.queries.observations_sql import PARSED_LINES
from obscube.queries.observations_sql import STANDARD_OBSERVATIONS as SAMPLES
from obscube.queries.products_sql import SURFACE_NUTRIENTS
from obscube.queries.sql_parts import (
    BANDS,
    COLOUR,
    COLOUR_NAMES,
    NUTRIENTS,
    PHYSICS,
    REFLECTANCE,
    WINDS,
    expand_template,
    all_null,
)
from obscube.queries.targets_sql import LOG_TARGET


def _land_patterns_sql(table: str, variables: Sequence[str]) -> str:
    return f"""
    SELECT station_id, sum(windows)::BIGINT AS windows, count(*) AS patterns, max(windows) AS top_pattern_windows
    FROM (
        SELECT station_id, count(*) AS windows FROM (
            SELECT station_id, max(y) AS n_lat, max(x) AS n_lon, list([y, x] ORDER BY y, x) FILTER (land) AS pattern
            FROM (
                SELECT station_id, id, bool_and({all_null(variables)}) AS land,
                       dense_rank() OVER (PARTITION BY station_id, id ORDER BY lat) AS y,
                       dense_rank() OVER (PARTITION BY station_id, id ORDER BY lon) AS x
                FROM (SELECT station_id, id, lat, lon, {sql.nan_to_null(*variables)} FROM {table} WHERE station_id IS NOT NULL)
                GROUP BY station_id, id, lat, lon)
            GROUP BY station_id, id)
        GROUP BY station_id, n_lat, n_lon, pattern)
    GROUP BY station_id"""


def _holdout_errors_sql(axis: str) -> str:
    other_axes = ", ".join(dim for dim in ("lat", "lon", "time") if dim != axis)
    return f"""
    WITH present AS MATERIALIZED (
        FROM ({sql.with_axis_indices(COLOUR)}) UNPIVOT (value FOR variable IN ({", ".join(COLOUR_NAMES)})))
    SELECT variable, i1 - i0 - 1 AS gap_length, v0 + (v1 - v0) * (i - i0) / (i1 - i0) - v AS error
    FROM (
        SELECT id, variable, {other_axes}, own.{axis}_i AS i, own.value AS v,
               max(other.{axis}_i) FILTER (other.{axis} < own.{axis}) AS i0,
               min(other.{axis}_i) FILTER (other.{axis} > own.{axis}) AS i1,
               arg_max(other.value, other.{axis}_i) FILTER (other.{axis} < own.{axis}) AS v0,
               arg_min(other.value, other.{axis}_i) FILTER (other.{axis} > own.{axis}) AS v1
        FROM present AS own JOIN present AS other USING (id, variable, {other_axes}) GROUP BY ALL)
    WHERE i0 IS NOT NULL AND i1 IS NOT NULL"""


def _window_size_stats_sql(half_width: float, half_days: int) -> str:
    status_counts = expand_template(
        "count(*) FILTER (status = '@') AS @",
        ("matched", "too_far", "incomplete_time", "clipped"),
    )
    return f"""
    SELECT {half_width}::DOUBLE AS half_width, {half_days} AS half_days, {status_counts},
           {expand_template("max(@) FILTER (status = 'matched') AS @", ("n_lat", "n_lon"))},
           coalesce(sum(n_lat * n_lon * n_time) FILTER (status = 'matched'), 0)::BIGINT AS window_cells
    FROM ({sql.anchor_points("FROM prepared", REFLECTANCE, half_width, half_days, half_days, full=True)})"""


def _value_origins_sql(name: str) -> str:
    def count_after_interpolation_sql(*axes: str) -> str:
        interpolated_sql = sql.interpolate_gaps(COLOUR, [name], axes)
        return f"(SELECT id, count({name}) AS after_{axes[-1]} FROM ({interpolated_sql}) GROUP BY id)"

    return f"""
    SELECT id, '{name}' AS variable, observed, floored, after_lat - observed - floored AS from_lat,
           after_lon - after_lat AS from_lon, after_time - after_lon AS from_time, cells - after_time AS unfilled
    FROM (SELECT id, count(*) AS cells, count(*) FILTER ({name} >= {name}_floor) AS observed,
                 count(*) FILTER ({name} < {name}_floor) AS floored
          FROM ({sql.with_floors(COLOUR, [name], 0.01)}) GROUP BY id)
    JOIN {count_after_interpolation_sql("lat")} USING (id)
    JOIN {count_after_interpolation_sql("lat", "lon")} USING (id)
    JOIN {count_after_interpolation_sql("lat", "lon", "time")} USING (id)"""


WINDOW_FEATURES = f"""
SELECT id, count(*) AS cells, count(*) FILTER (NOT {all_null(BANDS)}) / count(*) AS clear_share,
       {expand_template("avg(@) AS mean_@", BANDS)}, median(rrs443) AS median_rrs443, stddev_pop(rrs443) AS sd_rrs443
FROM ({DEFAULT_WINDOWS}) GROUP BY id"""

_TEMPERATURE = sql.at_nearest_cell(SAMPLES, PHYSICS, PHYSICS, "sst")
COLLOCATED_VALUES = f"""
SELECT id, target, rrs443, no3, sst, wind_speed FROM ({SAMPLES})
LEFT JOIN ({sql.at_nearest_cell(SAMPLES, REFLECTANCE, REFLECTANCE, "rrs443")}) USING (id)
LEFT JOIN ({sql.at_nearest_cell(SAMPLES, NUTRIENTS, SURFACE_NUTRIENTS, "no3")}) USING (id)
LEFT JOIN ({_TEMPERATURE}) USING (id)
LEFT JOIN ({sql.at_nearest_cell(SAMPLES, WINDS, WINDS, "sqrt(u10 * u10 + v10 * v10) AS wind_speed")}) USING (id)"""

TEMPERATURE_ERRORS = f"""
SELECT station_id, count(*) AS pairs, avg(sst - tem) AS bias, sqrt(avg((sst - tem) * (sst - tem))) AS rmse,
       median(abs(sst - tem)) AS median_abs_error
FROM ({SAMPLES}) JOIN ({_TEMPERATURE}) USING (id) WHERE sst - tem IS NOT NULL GROUP BY station_id"""

LAND_PATTERNS = sql.union_with_label(
    "product",
    colour=_land_patterns_sql("colour_windows", COLOUR_NAMES),
    model=_land_patterns_sql("model_windows", sql.MODEL_NAMES),
)

COVERAGE_WITH_MODEL_LAND = f"""
SELECT id, count(*) FILTER (land_mask = 1) AS land_cells,
       count(*) FILTER (land_mask = 0 AND {all_null(COLOUR_NAMES)}) AS cloud_cells,
       count(*) FILTER (land_mask = 0 AND NOT {all_null(COLOUR_NAMES)}) AS clear_cells,
       clear_cells / nullif(clear_cells + cloud_cells, 0) AS ratio
FROM ({COLOUR}) JOIN (SELECT DISTINCT id, lat, lon, land_mask FROM ({NEAREST_MODEL_WINDOWS})) USING (id, lat, lon)
GROUP BY id"""

COVERAGE_BIAS = f"""
SELECT threshold_pct::INTEGER AS threshold_pct, count(*) FILTER (stays) AS kept, count(*) FILTER (NOT stays) AS dropped,
       avg(target) FILTER (stays) AS mean_log_target, avg((raw = 0)::INTEGER) FILTER (stays) AS zero_share
FROM (
    SELECT *, water_cells > 0 AND 100 * clear_cells >= threshold_pct * water_cells AS stays
    FROM range(0, 101, 10) thresholds(threshold_pct)
    LEFT JOIN (
        FROM ({WATER_COVERAGE}) JOIN ({LOG_TARGET}) USING (id)
        JOIN (SELECT id, target AS raw FROM ({SAMPLES})) USING (id)
    ) ON true)
GROUP BY threshold_pct"""

WINDOW_SIZE_SWEEP = f"WITH prepared AS MATERIALIZED ({SAMPLES})" + " UNION ALL ".join(
    _window_size_stats_sql(degrees, days)
    for degrees in (0.03, 0.06, 0.12)
    for days in (1, 7, 14)
)

ATTRITION = f"""
WITH anchor AS MATERIALIZED ({FORTNIGHT_ANCHORS})
SELECT station_id, count(*) AS samples, count(status) AS prepared, count(*) FILTER (status != 'too_far') AS in_range,
       count(*) FILTER (status NOT IN ('too_far', 'incomplete_time')) AS full_time,
       count(*) FILTER (status = 'matched') AS matched, count(*) FILTER (half_filled) AS covered
FROM (SELECT sample_id AS id, station_id FROM ({PARSED_LINES}) WHERE counts AND sample_id IS NOT NULL)
LEFT JOIN anchor USING (id)
LEFT JOIN (SELECT id, 2 * count(*) FILTER (NOT {all_null(BANDS)}) >= count(*) AS half_filled
           FROM ({sql.extract_windows("FROM anchor", REFLECTANCE, BANDS)}) GROUP BY id) USING (id)
GROUP BY station_id"""

VALUE_ORIGINS = " UNION ALL ".join(map(_value_origins_sql, COLOUR_NAMES))

_STEP_MEANS = expand_template(
    "SELECT id, '@' AS variable, 30 - time_i AS lag_steps, avg(@) AS mean FROM lookback GROUP BY ALL",
    sql.NUTRIENT_NAMES,
    " UNION ALL ",
)
LAGGED_CORRELATIONS = f"""
WITH lookback AS MATERIALIZED ({LOOKBACK_WINDOWS})
SELECT variable, lag_steps::INTEGER AS lag_steps, count(mean) AS pairs,
       if(count(DISTINCT mean) > 1 AND count(DISTINCT target) > 1, corr(mean, target), NULL) AS correlation
FROM (SELECT unnest(['nh4', 'no3', 'po4']) AS variable, range AS lag_steps FROM range(31))
LEFT JOIN (FROM ({_STEP_MEANS}) JOIN ({LOG_TARGET}) USING (id) WHERE mean IS NOT NULL) USING (variable, lag_steps)
GROUP BY variable, lag_steps"""

TILE_FOOTPRINT = f"""
SELECT time, floor(lat)::INTEGER AS tile_lat, floor(lon)::INTEGER AS tile_lon, count(*) AS window_rows,
       count(DISTINCT (lat, lon)) AS cells, count(DISTINCT id) AS windows,
       min(lat) AS lat_min, max(lat) AS lat_max, min(lon) AS lon_min, max(lon) AS lon_max
FROM ({DEFAULT_WINDOWS}) GROUP BY ALL"""

GAP_FILLING_ERRORS = f"""
SELECT variable, axis, gap_length, count(*) AS tested,
       avg(abs(error)) AS mean_abs_error, sqrt(avg(error * error)) AS rmse
FROM ({sql.union_with_label("axis", lat=_holdout_errors_sql("lat"), lon=_holdout_errors_sql("lon"), time=_holdout_errors_sql("time"))}) GROUP BY ALL"""


def _cells_in_windows_sql(grid_sql: str, variables: Sequence[str]) -> str:
    windows_sql = sql.extract_windows(
        sql.anchor_points(SAMPLES, grid_sql), grid_sql, variables
    )
    has_value = f"NOT {sql.all_null(variables)}"
    return f"""
    SELECT unnest([false, true]) AS staged, (SELECT count(*) FROM ({grid_sql}) WHERE {has_value}) AS product_cells,
           (SELECT count(DISTINCT (time, lat, lon)) FROM ({windows_sql}) WHERE {has_value}) AS window_cells"""


# Lower (window_cells) and upper (product_cells) bounds on the cell count of a grid subset covering the windows.
CELLS_IN_WINDOWS = sql.union_with_label(
    "product",
    reflectance=_cells_in_windows_sql(sql.REFLECTANCE, sql.BANDS),
    physics=_cells_in_windows_sql(sql.PHYSICS, ("sst", "sss")),
)
