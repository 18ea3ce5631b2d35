"""DuckDB queries for the channel transformations."""

from collections.abc import Sequence

from obscube.queries import sql_parts as sql
from obscube.queries.observations_sql import STANDARD_OBSERVATIONS
from obscube.queries.sql_parts import COLOUR, COLOUR_NAMES, MODEL, MODEL_NAMES

_KEYS = "id, time, lat, lon"
_MASKS = ("cloud_mask", "land_mask")
_BBP_RATIO = "if(abs(chl) > 1e-12, bbp / chl, NULL) AS bbp_ratio"


def default_cube_sql(windows_sql: str, channels: Sequence[str]) -> str:
    """Return SQL that builds a cube with the default transformations."""
    transformed_sql = sql.apply_log(
        sql.clip_to_floors(
            sql.with_cloud_and_land_masks(windows_sql, channels), channels
        ),
        channels,
    )
    return sql.select_cube(
        sql.fill_with_zero(transformed_sql, channels), (*channels, *_MASKS)
    )


def packed_tensor_sql(cube_sql: str, channels: Sequence[str]) -> str:
    """Return SQL that computes the shape and flattened tensor for each id."""
    return f"""
    WITH cell AS MATERIALIZED ({cube_sql}),
    extent AS (
        SELECT id, [max(lat_i) + 1, max(lon_i) + 1, max(time_i) + 1, {len(channels)}] AS shape FROM cell GROUP BY id),
    slot AS (
        SELECT *, unnest(range(shape[3])) AS time_i FROM (
            SELECT *, unnest(range(shape[2])) AS lon_i FROM (SELECT *, unnest(range(shape[1])) AS lat_i FROM extent)))
    SELECT id, shape, flatten(list([{", ".join(channels)}] ORDER BY lat_i, lon_i, time_i)) AS tensor
    FROM slot LEFT JOIN cell USING (id, lat_i, lon_i, time_i) GROUP BY id, shape"""


def _selections_sql(step_limit: int, *selections: str) -> str:
    queries = {
        name: sql.with_axis_indices(sql.select_time_steps(COLOUR, name, step_limit))
        for name in selections
    }
    return f"SELECT selection, {_KEYS}, time_i, chl, kd490, bbp FROM ({sql.union_with_label('selection', **queries)})"


def _unpivot_sql(windows_sql: str, channels: Sequence[str]) -> str:
    return sql.expand_template(
        f"SELECT {_KEYS}, '@' AS variable, @ AS value FROM ({windows_sql})",
        channels,
        " UNION ALL ",
    )


def _full_pipeline_sql() -> str:
    cube_sql = sql.with_photoperiod(sql.with_cloud_and_land_masks(COLOUR, COLOUR_NAMES))
    cube_sql = sql.interpolate_gaps(
        sql.clip_to_floors(cube_sql, COLOUR_NAMES), COLOUR_NAMES
    )
    cube_sql = sql.with_anomalies(f"SELECT *, {_BBP_RATIO} FROM ({cube_sql})", ["chl"])
    data_channels = (*COLOUR_NAMES, "bbp_ratio", "chl_anom")
    cube_sql = sql.filter_by_coverage(
        sql.select_time_steps(
            sql.apply_log(cube_sql, data_channels[:-1]), "past_to_center", 8
        ),
        50,
    )
    return sql.select_cube(
        sql.fill_with_zero(cube_sql, data_channels),
        (*data_channels, *_MASKS, "photoperiod"),
    )


DEFAULT_CUBE = default_cube_sql(COLOUR, COLOUR_NAMES)

FULL_PIPELINE_CUBE = _full_pipeline_sql()

RELATIVE_CUBE = sql.select_cube(COLOUR, COLOUR_NAMES)

CLOUD_MASK = (
    f"SELECT {_KEYS}, cloud_mask FROM ({sql.with_cloud_mask(COLOUR, COLOUR_NAMES)})"
)

STATIC_LAND_MASK = (
    f"SELECT {_KEYS}, land_mask FROM ({sql.with_land_mask(MODEL, MODEL_NAMES)})"
)

_MASKED = sql.with_cloud_and_land_masks(COLOUR, COLOUR_NAMES)
CLOUD_AND_LAND_MASKS = f"SELECT {_KEYS}, cloud_mask, land_mask FROM ({_MASKED})"

WATER_COVERAGE = f"""
SELECT id, count(*) FILTER (land_mask = 0) AS water_cells, count(*) FILTER (land_mask + cloud_mask = 0) AS clear_cells,
       clear_cells / nullif(water_cells, 0) AS ratio
FROM ({_MASKED}) GROUP BY id"""

COVERED_WINDOWS = sql.fill_with_zero(
    sql.filter_by_coverage(sql.select_time_steps(_MASKED, "first", 8), 60), COLOUR_NAMES
)

END_STEPS = _selections_sql(6, "first", "last")

MIDDLE_STEPS = _selections_sql(8, "past_to_center", "centered")

STACKED_CHANNELS = f"""
SELECT {_KEYS}, unnest([0, 1, 2]) AS variable_i, unnest(['model:co2_flux', 'model:si', 'land_mask']) AS variable,
       unnest([co2_flux, si, land_mask]) AS value
FROM ({sql.with_land_mask(MODEL, MODEL_NAMES)})"""

TENSORS = f"SELECT id, shape, ['chl', 'kd490', 'bbp'] AS channels, tensor FROM ({packed_tensor_sql(RELATIVE_CUBE, COLOUR_NAMES)})"

FLOORED_CHANNELS = sql.clip_to_floors(COLOUR, COLOUR_NAMES)

FLOORED_PER_WINDOW = sql.clip_to_floors(COLOUR, COLOUR_NAMES, 0.1, by="id")

FLOORED_PER_STEP = f"SELECT {_KEYS}, time_i, si FROM ({sql.clip_to_floors(sql.with_axis_indices(MODEL), ['si'], 0.05, by='time_i')})"

INTERPOLATED_CHANNELS = f"SELECT {_KEYS}, chl, kd490, bbp FROM ({sql.interpolate_gaps(COLOUR, COLOUR_NAMES)})"

DERIVED_CHANNELS = f"""
SELECT {_KEYS}, {_BBP_RATIO}, if(abs(kd490) > 1e-12, 4.6 / kd490, NULL) AS light_depth, chl * light_depth AS column_chl,
       if(abs(bbp + kd490) > 1e-12, -(bbp - kd490) / (bbp + kd490), NULL) AS contrast,
       if(bbp >= 0, sqrt(bbp), NULL) AS root_bbp, 1::DOUBLE AS bias
FROM ({COLOUR})"""

MONTHLY_ANOMALIES = f"SELECT {_KEYS}, chl_anom, kd490_anom FROM ({sql.with_anomalies(COLOUR, ['chl', 'kd490'])})"

LOGGED_CHANNELS = sql.union_with_label(
    "product",
    colour=_unpivot_sql(sql.apply_log(COLOUR, ["chl", "bbp"]), COLOUR_NAMES),
    model=_unpivot_sql(
        sql.apply_log1p(sql.apply_log(MODEL, ["si"]), MODEL_NAMES), MODEL_NAMES
    ),
)

PHOTOPERIOD = f"SELECT {_KEYS}, photoperiod FROM ({sql.with_photoperiod(COLOUR)})"

_WEEK_ANCHORS = sql.anchor_points(
    STANDARD_OBSERVATIONS, sql.REFLECTANCE, before=3, after=3
)
_WEEK_WINDOWS = sql.extract_windows(_WEEK_ANCHORS, sql.REFLECTANCE, sql.BANDS)
FILLED_ANOMALIES = sql.with_anomalies(
    sql.interpolate_gaps(_WEEK_WINDOWS, sql.BANDS), ["rrs443"]
)
