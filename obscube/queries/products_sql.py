"""DuckDB reference queries for the gridded product jobs."""

from obscube.queries.sql_parts import (
    ALL_BANDS,
    BANDS,
    NUTRIENT_NAMES,
    NUTRIENTS,
    PHYSICS,
    REFLECTANCE,
    WINDS,
    expand_template,
    union_with_label,
    select_surface,
)


def _daily_ranges_sql(grid: str, *variables: str) -> str:
    variable_template = f"""
    SELECT '@' AS variable, time::DATE AS step_date, count(*) AS cells, count(@) AS present,
           min(@) AS min_value, max(@) AS max_value
    FROM ({grid}) GROUP BY step_date"""
    return expand_template(variable_template, variables, " UNION ALL ")


def _axes(grid: str) -> str:
    return f"""
    SELECT axis, (row_number() OVER (PARTITION BY axis ORDER BY coordinate, time) - 1)::INTEGER AS idx, coordinate, time
    FROM (SELECT 'lat' AS axis, lat AS coordinate, NULL::TIMESTAMP AS time FROM ({grid})
          UNION SELECT 'lon', lon, NULL FROM ({grid})
          UNION SELECT 'time', NULL, time FROM ({grid}))"""


def _step_quality_sql(grid: str, *variables: str) -> str:
    return f"""
    SELECT time, (SELECT count(DISTINCT lat) * count(DISTINCT lon) FROM ({grid})) AS expected_cells,
           count(*) FILTER (missing = 0) AS full_cells,
           count(*) FILTER (missing > 0 AND missing < {len(variables)}) AS partial_cells,
           count(*) FILTER (missing = {len(variables)}) AS empty_cells,
           (SELECT count(DISTINCT lat) * count(DISTINCT lon) FROM ({grid})) - count(*) AS absent_cells,
           (epoch_us(time) - epoch_us(lag(time) OVER (ORDER BY time))) / 3600000000 AS hours_since_previous
    FROM (SELECT time, {expand_template("(@ IS NULL)::INTEGER", variables, " + ")} AS missing FROM ({grid})) GROUP BY time"""


STAGED_RANGES = union_with_label(
    "product",
    reflectance=_daily_ranges_sql(REFLECTANCE, *BANDS),
    nutrients=_daily_ranges_sql(NUTRIENTS, *NUTRIENT_NAMES),
    physics=_daily_ranges_sql(PHYSICS, "sst", "sss"),
    winds=_daily_ranges_sql(WINDS, "u10", "v10"),
)

OPENED_PHYSICS = f"SELECT time, lat, lon, sss, sst, uo FROM ({PHYSICS})"

NUTRIENT_SUBSET = f"""
SELECT * FROM ({NUTRIENTS})
WHERE lat BETWEEN 37.1 AND 55 AND lon BETWEEN -0.1 AND 60 AND depth BETWEEN 0 AND 2
  AND time BETWEEN TIMESTAMP '2025-01-01' AND TIMESTAMP '2025-01-31'"""

SURFACE_NUTRIENTS = select_surface(NUTRIENTS)

PRODUCT_AXES = union_with_label(
    "product",
    reflectance=_axes(REFLECTANCE),
    nutrients=_axes(NUTRIENTS),
    physics=_axes(PHYSICS),
    winds=_axes(WINDS),
)

STEP_QUALITY = union_with_label(
    "product",
    reflectance=_step_quality_sql(REFLECTANCE, *ALL_BANDS),
    nutrients=_step_quality_sql(SURFACE_NUTRIENTS, *NUTRIENT_NAMES),
    physics=_step_quality_sql(PHYSICS, "sst", "sss", "uo", "vo"),
    winds=_step_quality_sql(WINDS, "u10", "v10"),
)
