"""DuckDB reference queries for the end-to-end builds."""

from obscube.queries import sql_parts as sql
from obscube.queries.channels_sql import (
    DEFAULT_CUBE,
    default_cube_sql,
    packed_tensor_sql,
)
from obscube.queries.matching_sql import FORTNIGHT_ANCHORS
from obscube.queries.observations_sql import SIZE_FRACTION_FILTER, NUMBERED_POINTS
from obscube.queries.observations_sql import STANDARD_OBSERVATIONS as SAMPLES
from obscube.queries.products_sql import SURFACE_NUTRIENTS
from obscube.queries.sql_parts import (
    BANDS,
    COLOUR_NAMES,
    MODEL_NAMES,
    NUTRIENT_NAMES,
    NUTRIENTS,
    PHYSICS,
    REFLECTANCE,
)
from obscube.queries.targets_sql import LOG_TARGET, METADATA

Names = tuple[str, ...]


def _aligned_cubes_sql(
    satellite: str, bands: Names, model: str, fields: Names, log1p_fields: Names
) -> str:
    """Build SQL that joins a satellite cube with a masked model resampled onto its grid and with the log target."""
    satellite = sql.apply_log(
        sql.interpolate_gaps(
            sql.clip_to_floors(sql.with_cloud_mask(satellite, bands), bands), bands
        ),
        bands,
    )
    model = sql.apply_log1p(sql.interpolate_gaps(model, fields), log1p_fields)
    model = sql.fill_with_zero(sql.select_time_steps(model, "centered", 15), fields)
    resampled = sql.resample_windows(model, "FROM optics", (*fields, "land_mask"))
    return f"""
    WITH optics AS MATERIALIZED ({sql.fill_with_zero(sql.select_time_steps(satellite, "centered", 15), bands)})
    SELECT * FROM ({sql.select_cube("FROM optics", (*bands, "cloud_mask"))})
    LEFT JOIN ({sql.select_cube(resampled, (*fields, "land_mask"))}) USING (id, lat_i, lon_i, time_i)
    LEFT JOIN ({LOG_TARGET}) USING (id)"""


def _lookback_cube_sql() -> str:
    samples = (
        f"FROM ({SAMPLES}) WHERE {SIZE_FRACTION_FILTER} AND rel_abundance IS NOT NULL"
    )
    channels = ("no3", "po4")
    nutrients = sql.extract_windows(
        sql.anchor_points(samples, NUTRIENTS, 0.12, 30, 0, full=True),
        SURFACE_NUTRIENTS,
        channels,
    )
    nutrients = sql.fill_with_zero(
        sql.apply_log1p(sql.with_land_mask(nutrients, channels), channels), channels
    )
    physics = sql.extract_windows(
        sql.anchor_points(samples, PHYSICS, 0.12, 30, 0, full=True), PHYSICS, ["sst"]
    )
    physics = sql.fill_with_zero(
        sql.with_photoperiod(sql.with_anomalies(physics, ["sst"])), ["sst", "sst_anom"]
    )
    return f"""
    SELECT * FROM ({sql.select_cube(sql.select_time_steps(nutrients, "last", 10), (*channels, "land_mask"))})
    JOIN ({sql.select_cube(sql.select_time_steps(physics, "last", 10), ["sst", "sst_anom", "photoperiod"])})
    USING (id, lat_i, lon_i, time_i)
    JOIN (SELECT id, target AS cell_count, rel_abundance {samples}) USING (id)"""


def _scoring_cube_sql(by: str = "true") -> str:
    shape = "(SELECT any_value([n_lat, n_lon]) FROM trained WHERE status = 'matched')"
    windows = sql.extract_windows(
        sql.anchor_points(NUMBERED_POINTS, REFLECTANCE, full=True, shape=shape),
        REFLECTANCE,
        BANDS,
    )
    fitted_floors = sql.with_floors(
        sql.extract_windows("FROM trained", REFLECTANCE, BANDS), BANDS, 0.01, by
    )
    windows_with_floors = f"FROM ({sql.with_cloud_and_land_masks(windows, BANDS)}) LEFT JOIN floors ON pool = {by}"
    cells = sql.transform_channels(
        windows_with_floors, "if(@ IS NULL, 0, ln(greatest(@, @_floor)))", BANDS
    )
    return f"""
    WITH trained AS MATERIALIZED ({sql.anchor_points(SAMPLES, REFLECTANCE, full=True)}),
    floors AS MATERIALIZED (SELECT DISTINCT {by} AS pool, {sql.expand_template("@_floor", BANDS)} FROM ({fitted_floors}))
    {sql.select_cube(cells, (*BANDS, "cloud_mask", "land_mask"))}"""


_MASKED_MODEL = sql.with_land_mask(sql.MODEL, MODEL_NAMES)
CUBES_FROM_FETCHED_WINDOWS = _aligned_cubes_sql(
    sql.COLOUR, COLOUR_NAMES, _MASKED_MODEL, MODEL_NAMES, ("si",)
)

_SHALLOW = f"SELECT * FROM ({NUTRIENTS}) WHERE depth BETWEEN 0 AND 2"
_SHALLOW_ANCHORS = sql.anchor_points(SAMPLES, _SHALLOW, 0.12, 14, 14, full=True)
_SHALLOW_WINDOWS = sql.extract_windows(
    _SHALLOW_ANCHORS, sql.select_surface(_SHALLOW), NUTRIENT_NAMES
)
CUBES_FROM_PRODUCTS = _aligned_cubes_sql(
    sql.extract_windows(FORTNIGHT_ANCHORS, REFLECTANCE, BANDS),
    BANDS,
    sql.clip_to_floors(
        sql.with_land_mask(_SHALLOW_WINDOWS, NUTRIENT_NAMES), NUTRIENT_NAMES
    ),
    NUTRIENT_NAMES,
    NUTRIENT_NAMES,
)

PREDICTION_CUBE = default_cube_sql(
    sql.extract_windows(
        sql.anchor_points(NUMBERED_POINTS, REFLECTANCE, full=True), REFLECTANCE, BANDS
    ),
    BANDS,
)

SCORING_CUBE = _scoring_cube_sql()

SCORING_CUBE_WITH_STEP_FLOORS = _scoring_cube_sql(by="time_i")

LOOKBACK_CUBE = _lookback_cube_sql()

TARGET_BY_LAYOUT = sql.union_with_label("layout", per_run=LOG_TARGET, shared=LOG_TARGET)

TRAINING_ROWS = f"""
SELECT id, shape, tensor AS features, [lat, lon, x_day, y_day, day, tem, sal] AS meta, target
FROM ({packed_tensor_sql(DEFAULT_CUBE, (*COLOUR_NAMES, "cloud_mask", "land_mask"))})
JOIN ({METADATA}) USING (id) JOIN ({LOG_TARGET}) USING (id)"""
