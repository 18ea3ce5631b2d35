"""DuckDB reference queries for the incremental merges. Pre- and post-merge states are recomputed from scratch."""

from obscube.queries.matching_sql import DEFAULT_WINDOWS
from obscube.queries.observations_sql import PARSED_LINES, standard_observations_sql
from obscube.queries.observations_sql import STANDARD_OBSERVATIONS as SAMPLES
from obscube.queries.sql_parts import (
    ALL_BANDS,
    BANDS,
    REFLECTANCE,
    nan_to_null,
    extract_windows,
    expand_template,
    anchor_points,
)


def _sample_state_sql(lines: str) -> str:
    samples = standard_observations_sql(lines)
    return f"""
    SELECT id, line_id, target, if(status = 'matched', n_lat * n_lon * n_time, 0)::BIGINT AS cells
    FROM ({samples}) JOIN ({anchor_points(samples, REFLECTANCE)}) USING (id)"""


MERGED_REFLECTANCE = f"""
SELECT time, latitude AS lat, longitude AS lon, {nan_to_null(*ALL_BANDS)}, delivery_id
FROM (FROM reflectance UNION ALL BY NAME FROM reflectance_updates)
QUALIFY row_number() OVER (PARTITION BY time, latitude, longitude ORDER BY delivery_id DESC NULLS LAST) = 1"""

WINDOW_CHANGES = f"""
SELECT id, CASE WHEN cells_before = 0 THEN 'added' WHEN cells_after = 0 THEN 'removed' ELSE 'changed' END AS change,
       cells_before, cells_after, cells_revised
FROM (
    SELECT id, count(*) AS cells, count(b.lat_i) AS cells_before, count(a.lat_i) AS cells_after,
           count(a.lat_i + b.lat_i) FILTER ({expand_template("a.@ IS DISTINCT FROM b.@", BANDS, " OR ")}) AS cells_revised
    FROM ({DEFAULT_WINDOWS}) b
    FULL JOIN ({extract_windows(anchor_points(SAMPLES, MERGED_REFLECTANCE), MERGED_REFLECTANCE, BANDS)}) a USING (id, time, lat, lon)
    GROUP BY id)
WHERE cells_revised > 0 OR cells > least(cells_before, cells_after)"""

SAMPLE_CHANGES = f"""
SELECT id, CASE WHEN b.line_id IS NULL THEN 'inserted' WHEN a.line_id IS NULL THEN 'deleted'
                WHEN a.line_id != b.line_id THEN 'updated' ELSE 'unchanged' END AS change,
       a.target, coalesce(b.cells, 0) AS cells_before, coalesce(a.cells, 0) AS cells_after
FROM ({_sample_state_sql(f"FROM ({PARSED_LINES}) WHERE received_at < TIMESTAMP '2025-01-20'")}) b
FULL JOIN ({_sample_state_sql(PARSED_LINES)}) a USING (id)"""
