"""DuckDB queries for the regression features. The tests fit the model on these features with NumPy."""

from obscube.queries.observations_sql import NUMBERED_POINTS, STANDARD_OBSERVATIONS
from obscube.queries.products_sql import SURFACE_NUTRIENTS
from obscube.queries.sql_parts import (
    BANDS,
    NUTRIENTS,
    PHYSICS,
    REFLECTANCE,
    at_nearest_cell,
    extract_windows,
    expand_template,
    anchor_points,
)


def _features_sql(points_sql: str, shape_sql: str = "") -> str:
    windows_sql = extract_windows(
        anchor_points(points_sql, REFLECTANCE, shape=shape_sql), REFLECTANCE, BANDS
    )
    return f"""
    SELECT * FROM (SELECT id FROM ({points_sql}))
    LEFT JOIN (SELECT id, {expand_template("avg(@) AS mean_@", BANDS)} FROM ({windows_sql}) GROUP BY id) USING (id)
    LEFT JOIN ({at_nearest_cell(points_sql, NUTRIENTS, SURFACE_NUTRIENTS, "no3")}) USING (id)
    LEFT JOIN ({at_nearest_cell(points_sql, PHYSICS, PHYSICS, "sst")}) USING (id)"""


SAMPLE_FEATURES = _features_sql(STANDARD_OBSERVATIONS)

POINT_FEATURES = _features_sql(NUMBERED_POINTS)

GRID_CELLS = f"""
SELECT row_number() OVER (ORDER BY time, lat, lon) AS id, *
FROM {expand_template(f"(SELECT DISTINCT @ FROM ({REFLECTANCE}))", ("time", "lat", "lon"))}"""

_TRAINING_SHAPE = f"""
(SELECT first([n_lat, n_lon]) FROM ({anchor_points(STANDARD_OBSERVATIONS, REFLECTANCE)}) WHERE status = 'matched')"""

CELL_FEATURES = _features_sql(GRID_CELLS, _TRAINING_SHAPE)
