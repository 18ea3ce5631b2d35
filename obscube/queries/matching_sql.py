"""DuckDB queries for the matching jobs."""

from collections.abc import Sequence

from obscube.queries.observations_sql import REJECTED_LINES
from obscube.queries.observations_sql import STANDARD_OBSERVATIONS as SAMPLES
from obscube.queries.products_sql import SURFACE_NUTRIENTS
from obscube.queries.sql_parts import (
    BANDS,
    NUTRIENT_NAMES,
    NUTRIENTS,
    PHYSICS,
    REFLECTANCE,
    WINDS,
    extract_windows,
    expand_template,
    all_null,
    union_with_label,
    anchor_points,
    select_surface,
)

# Aggregate expressions over the match outcomes of all observations for one product.
MATCH_TOTALS_COLUMNS = """
count(*) FILTER (status = 'matched') AS matched, count(*) FILTER (status != 'matched') AS unmatched,
coalesce(sum(cells), 0)::BIGINT AS cells, coalesce(sum(present_cells), 0)::BIGINT AS present_cells"""


def _match_outcomes_sql(
    anchors_sql: str, cells_sql: str, channels: Sequence[str]
) -> str:
    return f"""
    WITH anchor AS MATERIALIZED ({anchors_sql})
    SELECT id, status, count(time) AS cells, count(*) FILTER (NOT {all_null(channels)}) AS present_cells
    FROM anchor LEFT JOIN ({extract_windows("FROM anchor", cells_sql, channels)}) USING (id) GROUP BY id, status"""


def _channels_to_array_sql(windows_sql: str, channels: Sequence[str]) -> str:
    column_list = ", ".join(channels)
    return f"SELECT * EXCLUDE ({column_list}), [{column_list}] AS channel_values FROM ({windows_sql})"


def _nearest(grid_sql: str) -> str:
    return f"SELECT id, cell_lat, cell_lon, cell_time, status != 'too_far' AS \"within\" FROM ({anchor_points(SAMPLES, grid_sql)})"


def _window_audit_sql(table: str) -> str:
    return f"""
    WITH tested AS MATERIALIZED (
        SELECT id, count(DISTINCT w.lat)::INTEGER AS n_lat, count(DISTINCT w.lon)::INTEGER AS n_lon,
               count(DISTINCT w.time)::INTEGER AS n_time, n_lat * n_lon * n_time - count(w.id) AS absent_cells,
               CASE WHEN count(w.id) = 0 THEN 'unfetched'
                    WHEN count(s.id) = 0 THEN 'orphan'
                    WHEN min(abs(w.lat - s.lat)) >= 0.1 OR min(abs(w.lon - s.lon)) >= 0.1
                         OR min(abs(epoch_us(w.time) - epoch_us(s.time))) >= 86400000000 THEN 'too_far'
                    WHEN n_time != 21 THEN 'incomplete_time' END AS fault
        FROM {table} AS w FULL JOIN ({SAMPLES}) AS s USING (id) GROUP BY id)
    SELECT id, coalesce(fault, if([n_lat, n_lon] = (
               SELECT [n_lat, n_lon] FROM tested WHERE fault IS NULL GROUP BY n_lat, n_lon
               ORDER BY count(*) DESC, n_lat * n_lon DESC, n_lat DESC LIMIT 1), 'usable', 'clipped')) AS status,
           n_lat, n_lon, n_time, absent_cells
    FROM tested"""


DEFAULT_ANCHORS = anchor_points(SAMPLES, REFLECTANCE)
FORTNIGHT_ANCHORS = anchor_points(SAMPLES, REFLECTANCE, 0.06, 14, 14, full=True)

DEFAULT_WINDOWS = extract_windows(DEFAULT_ANCHORS, REFLECTANCE, BANDS)

LOOKBACK_WINDOWS = extract_windows(
    anchor_points(SAMPLES, NUTRIENTS, 0.12, 30, 0, full=True),
    SURFACE_NUTRIENTS,
    NUTRIENT_NAMES,
)

PACKED_LOOKBACK_WINDOWS = f"""
SELECT id, {expand_template("list_sort(list(DISTINCT @)) AS @", ("lat", "lon", "time"))},
       {expand_template("list(@ ORDER BY lat_i, lon_i, time_i) AS @", NUTRIENT_NAMES)}
FROM ({LOOKBACK_WINDOWS}) GROUP BY id"""

PRODUCT_MATCH_OUTCOMES = union_with_label(
    "product",
    reflectance=_match_outcomes_sql(
        anchor_points(SAMPLES, REFLECTANCE, 0.06, 3, 0, full=True), REFLECTANCE, BANDS
    ),
    nutrients=_match_outcomes_sql(
        anchor_points(SAMPLES, NUTRIENTS, 0.12, 3, 0, full=True),
        SURFACE_NUTRIENTS,
        NUTRIENT_NAMES,
    ),
    physics=_match_outcomes_sql(
        anchor_points(SAMPLES, PHYSICS, 0.12, 1, 1, full=True), PHYSICS, ("sst", "sss")
    ),
    winds=_match_outcomes_sql(
        anchor_points(SAMPLES, WINDS, 0.06, 3, 0), WINDS, ("u10", "v10")
    ),
)

_SHALLOW_NUTRIENTS = f"FROM ({NUTRIENTS}) WHERE depth BETWEEN 0 AND 2"

REMOTE_WINDOWS = union_with_label(
    "product",
    reflectance=_channels_to_array_sql(DEFAULT_WINDOWS, BANDS),
    nutrients=_channels_to_array_sql(
        extract_windows(
            anchor_points(SAMPLES, _SHALLOW_NUTRIENTS, 0.12),
            select_surface(_SHALLOW_NUTRIENTS),
            NUTRIENT_NAMES,
        ),
        NUTRIENT_NAMES,
    ),
)

RUN_OUTCOME_SUMMARY = f"""
SELECT source, outcome, sum(items)::BIGINT AS items,
       sum(items) / nullif(sum(sum(items)) OVER (PARTITION BY source), 0) AS share
FROM (
    SELECT product AS source, status AS outcome, 1 AS items FROM ({PRODUCT_MATCH_OUTCOMES})
    UNION ALL SELECT 'observations', reason, 1 FROM ({REJECTED_LINES})
    UNION ALL SELECT 'observations', 'kept', 1 FROM ({SAMPLES})
    UNION ALL SELECT 'observations', unnest([
        'kept', 'missing_id', 'superseded', 'unreadable_position', 'unreadable_time', 'missing_position',
        'missing_time', 'missing_target']), 0
    UNION ALL SELECT product, unnest(['matched', 'too_far', 'incomplete_time', 'clipped']), 0
              FROM (SELECT unnest(['reflectance', 'nutrients', 'physics', 'winds']) AS product))
GROUP BY source, outcome"""

FETCHED_WINDOW_AUDIT = union_with_label(
    "product",
    colour=_window_audit_sql("colour_windows"),
    model=_window_audit_sql("model_windows"),
)

TOTALS_BY_RUN = f"""
SELECT unnest([1, 2]) AS run_no, *
FROM (SELECT {MATCH_TOTALS_COLUMNS} FROM ({_match_outcomes_sql(DEFAULT_ANCHORS, REFLECTANCE, BANDS)}))
UNION ALL
SELECT 3, {MATCH_TOTALS_COLUMNS} FROM ({_match_outcomes_sql(anchor_points(SAMPLES, REFLECTANCE, 0.03, 0, 0), REFLECTANCE, BANDS)})"""

NEAREST_CELLS = union_with_label(
    "product", reflectance=_nearest(REFLECTANCE), physics=_nearest(PHYSICS)
)

MATCH_STATUS = f"SELECT id, status, cell_lat, cell_lon, cell_time, n_lat, n_lon, n_time FROM ({FORTNIGHT_ANCHORS})"

WINDOW_SHAPE_COUNTS = f"""
SELECT n_lat, n_lon, count(*) AS windows,
       row_number() OVER (ORDER BY count(*) DESC, n_lat * n_lon DESC, n_lat DESC) = 1 AS wins
FROM ({anchor_points(SAMPLES, PHYSICS, 0.12, full=True)}) WHERE status IN ('matched', 'clipped') GROUP BY n_lat, n_lon"""

UNMATCHED_OBSERVATIONS = f"""
SELECT * FROM (SELECT id, status AS reason FROM ({DEFAULT_ANCHORS}) WHERE status != 'matched')
JOIN ({SAMPLES}) USING (id)"""
