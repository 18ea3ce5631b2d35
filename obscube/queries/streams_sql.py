"""DuckDB reference queries for the expected output of each streaming job after all input is processed."""

from obscube.queries.matching_sql import DEFAULT_ANCHORS
from obscube.queries.observations_sql import PARSED_LINES, standard_observations_sql
from obscube.queries.sql_parts import (
    ALL_BANDS,
    BANDS,
    COLOUR,
    COLOUR_NAMES,
    REFLECTANCE,
    extract_windows,
    expand_template,
    all_null,
    anchor_points,
)
from obscube.queries.updates_sql import MERGED_REFLECTANCE

CURRENT_SAMPLES = f"SELECT id, line_id, lat, lon, time, target FROM ({standard_observations_sql(PARSED_LINES)})"

_POINTS = f"""
SELECT line_id AS id, lat, lon, time FROM ({PARSED_LINES})
WHERE lat IS NOT NULL AND lon IS NOT NULL AND time IS NOT NULL"""
LINE_MATCHES = f"""
WITH anchor AS MATERIALIZED ({anchor_points(_POINTS, REFLECTANCE, full=True, shape="[5, 5]")})
SELECT id AS line_id, status, clear_cells, mean_rrs443
FROM anchor LEFT JOIN (
    SELECT id, count(*) FILTER (NOT {all_null(BANDS)}) AS clear_cells, avg(rrs443) AS mean_rrs443
    FROM ({extract_windows("FROM anchor", REFLECTANCE, BANDS)}) GROUP BY id) USING (id)"""

DAILY_COVERAGE = f"""
SELECT time, count(*) AS cells, count(delivery_id) AS updated_cells,
       count(*) FILTER (NOT {all_null(ALL_BANDS)}) AS clear_cells, avg(rrs443) AS mean_rrs443
FROM ({MERGED_REFLECTANCE}) GROUP BY time"""

WINDOW_COMPLETENESS = f"""
SELECT id, count(*) AS expected_cells, count(arrived) AS arrived_cells,
       count(*) FILTER (NOT {all_null(BANDS)}) AS clear_cells, arrived_cells = expected_cells AS complete
FROM ({extract_windows(DEFAULT_ANCHORS, f"SELECT *, true AS arrived FROM ({REFLECTANCE})", (*BANDS, "arrived"))}) GROUP BY id"""

MONTHLY_MEANS = expand_template(
    f"""
    SELECT '@' AS variable, month(time)::INTEGER AS month, count(@) AS present, count(*) - count(@) AS missing,
           avg(@) AS mean_value
    FROM ({COLOUR}) GROUP BY month(time)""",
    COLOUR_NAMES,
    " UNION ALL ",
)
