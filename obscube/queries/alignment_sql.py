"""DuckDB reference queries for merging and regridding."""

from obscube.queries import sql_parts as sql
from obscube.queries.channels_sql import COVERED_WINDOWS
from obscube.queries.matching_sql import DEFAULT_ANCHORS, DEFAULT_WINDOWS
from obscube.queries.observations_sql import STANDARD_OBSERVATIONS as SAMPLES
from obscube.queries.products_sql import SURFACE_NUTRIENTS
from obscube.queries.sql_parts import (
    COLOUR,
    MODEL,
    MODEL_NAMES,
    NUTRIENT_NAMES,
    NUTRIENTS,
    PHYSICS,
    REFLECTANCE,
    WINDS,
)

_OPTICS = sql.extract_windows(
    sql.anchor_points(SAMPLES, REFLECTANCE, full=True), REFLECTANCE, ["rrs443"]
)
_NUTRIENTS = sql.extract_windows(
    sql.anchor_points(SAMPLES, NUTRIENTS, 0.12, full=True),
    SURFACE_NUTRIENTS,
    NUTRIENT_NAMES,
)
_PHYSICS = sql.extract_windows(
    sql.anchor_points(SAMPLES, PHYSICS, 0.12, full=True), PHYSICS, ["sst", "sss"]
)
_WINDS = sql.extract_windows(sql.anchor_points(SAMPLES, WINDS), WINDS, ["u10", "v10"])


def _required_extent_sql(grid: str) -> str:
    axis = f"(SELECT DISTINCT @ AS v FROM ({grid}))"
    enclosing_distances = f"""
        abs(coarse.cell_@ - (SELECT max(v) FROM {axis} WHERE v <= fine.@s[1])) AS @_below,
        abs(coarse.cell_@ - (SELECT min(v) FROM {axis} WHERE v >= fine.@s[-1])) AS @_above"""
    return f"""
    SELECT {sql.expand_template("count(*) FILTER (outcome = '@') AS @", ("too_far", "beyond_edge", "coverable"))},
           {sql.expand_template("max(greatest(@_below, @_above)) FILTER (outcome = 'coverable') AS @_window", ("lat", "lon"))},
           count(*) FILTER (outcome = 'coverable' AND list_max(distances) > 0.12) AS need_wider
    FROM (
        SELECT *, [lat_below, lat_above, lon_below, lon_above] AS distances,
               if(status = 'too_far', status, if(list_count(distances) < 4, 'beyond_edge', 'coverable')) AS outcome
        FROM (SELECT coarse.status, {sql.expand_template(enclosing_distances, ("lat", "lon"))}
              FROM ({DEFAULT_ANCHORS}) fine JOIN ({sql.anchor_points(SAMPLES, grid)}) coarse USING (id)
              WHERE fine.status = 'matched'))"""


COMMON_IDS = (
    f"SELECT id FROM ({COVERED_WINDOWS}) INTERSECT SELECT id FROM model_windows"
)

MERGED_GROUP = f"""
SELECT n.* EXCLUDE (land_mask), n.land_mask AS nutrients_land_mask, sst, sss, p.land_mask AS physics_land_mask
FROM ({sql.with_land_mask(_NUTRIENTS, NUTRIENT_NAMES)}) n
JOIN ({sql.with_land_mask(_PHYSICS, ["sst", "sss"])}) p USING (id, lat_i, lon_i, time_i)"""

BILINEAR_MODEL = sql.select_cube(
    sql.resample_windows(MODEL, COLOUR, MODEL_NAMES), MODEL_NAMES
)

_AXIS_WEIGHTS = """
SELECT id, '@' AS axis, (row_number() OVER (PARTITION BY id ORDER BY x) - 1)::INTEGER AS position, x,
       greatest(count(*) FILTER (v <= x) - 1, 0)::INTEGER AS below,
       least(count(*) FILTER (v < x), count(*) - 1)::INTEGER AS above,
       if(count(*) = 1 OR bool_or(v = x), 0,
          (x - max(v) FILTER (v < x)) / (min(v) FILTER (v > x) - max(v) FILTER (v < x))) AS share
FROM (SELECT DISTINCT id, @ AS x FROM colour_windows) JOIN (SELECT DISTINCT id, @ AS v FROM model_windows) USING (id)
GROUP BY id, x"""
BILINEAR_WEIGHTS = sql.expand_template(_AXIS_WEIGHTS, ("lat", "lon"), " UNION ALL ")

# Densify the model windows so each existing location has a row at every time step, and flag water locations.
_MODEL_WATER = f"""
SELECT * FROM (SELECT id, lat, lon, max(if({sql.all_null(MODEL_NAMES)}, NULL, 1)) AS water FROM ({MODEL}) GROUP BY ALL)
JOIN (SELECT DISTINCT id, time FROM model_windows) USING (id) LEFT JOIN ({MODEL}) USING (id, lat, lon, time)"""
NEAREST_MODEL_WINDOWS = f"""
SELECT *, (water IS NULL)::DOUBLE AS land_mask
FROM ({sql.resample_windows(_MODEL_WATER, COLOUR, (*MODEL_NAMES, "water"), "nearest")})"""
NEAREST_MODEL = sql.select_cube(NEAREST_MODEL_WINDOWS, (*MODEL_NAMES, "land_mask"))

BROADCAST_WINDS = sql.select_cube(
    sql.resample_windows(_WINDS, DEFAULT_WINDOWS, ["u10", "v10"]),
    ["time", "u10", "v10"],
)

GROUPS_ON_OPTICS = sql.union_with_label(
    "feature_group",
    optics=sql.select_cube(_OPTICS, ["rrs443 AS value"]),
    nut=sql.select_cube(sql.resample_windows(_NUTRIENTS, _OPTICS, ["no3"]), ["no3"]),
    ocean=sql.select_cube(sql.resample_windows(_PHYSICS, _OPTICS, ["sst"]), ["sst"]),
)

REQUIRED_EXTENT = sql.union_with_label(
    "product",
    nutrients=_required_extent_sql(NUTRIENTS),
    physics=_required_extent_sql(PHYSICS),
    winds=_required_extent_sql(WINDS),
)
