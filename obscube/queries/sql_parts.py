"""Composable SQL builders for the DuckDB reference queries.

They deliberately use naive algorithms, such as comparing a point with every axis value, to stay
independent of the Spark plans they validate.
"""

from __future__ import annotations

from collections.abc import Sequence

BANDS = ("rrs412", "rrs443", "rrs490")
ALL_BANDS = (*BANDS, "rrs555")
NUTRIENT_NAMES = ("nh4", "no3", "po4")
COLOUR_NAMES = ("chl", "kd490", "bbp")
MODEL_NAMES = ("si", "co2_flux")
_AXES = ("lat", "lon", "time")


def expand_template(template: str, names: Sequence[str], separator: str = ", ") -> str:
    """Substitute each name for ``@`` in the template and join the results with ``separator``."""
    return separator.join(template.replace("@", name) for name in names)


def nan_to_null(*columns: str) -> str:
    """Cast columns to double, replacing non-finite values with null.

    Uses ``isfinite`` because DuckDB optimises ``isnan`` away based on Parquet statistics.
    """
    return expand_template("CASE WHEN isfinite(@) THEN @::DOUBLE END AS @", columns)


def all_null(columns: Sequence[str]) -> str:
    """Build a predicate that is true when all the given columns are null."""
    return f"({expand_template('@ IS NULL', columns, ' AND ')})"


def union_with_label(label: str, **queries: str) -> str:
    """Union the queries, prepending a label column that identifies each row's source query."""
    return " UNION ALL ".join(
        f"SELECT '{name}' AS {label}, * FROM ({query})"
        for name, query in queries.items()
    )


REFLECTANCE = f"SELECT time, latitude AS lat, longitude AS lon, {nan_to_null(*ALL_BANDS)} FROM reflectance"
NUTRIENTS = f"SELECT time, depth, latitude AS lat, longitude AS lon, {nan_to_null(*NUTRIENT_NAMES)} FROM nutrients"
WINDS = f"SELECT time, latitude AS lat, longitude AS lon, {nan_to_null('u10', 'v10')} FROM winds"
PHYSICS = f"""
SELECT time_counter AS time, nav_lat AS lat, nav_lon AS lon, {nan_to_null("sst", "sss", "uo", "vo")}
FROM (SELECT *, thetao AS sst, so AS sss FROM physics)"""
COLOUR = f"SELECT id, time, lat, lon, {nan_to_null(*COLOUR_NAMES)} FROM colour_windows"
MODEL = f"SELECT id, time, lat, lon, {nan_to_null(*MODEL_NAMES)} FROM model_windows"


def select_surface(grid: str) -> str:
    """Select the rows at the minimum depth and drop the depth column."""
    return f"SELECT * EXCLUDE (depth) FROM ({grid}) QUALIFY depth = min(depth) OVER ()"


def anchor_points(
    points: str,
    grid: str,
    half_width: float = 0.06,
    before: int = 1,
    after: int = 1,
    full: bool = False,
    shape: str = "",
) -> str:
    """Compute each point's nearest grid cell, window axes and match status.

    ``half_width`` is in degrees; ``before`` and ``after`` are in days.
    """
    window_extents = {
        "lat": (f"{half_width}::DOUBLE",) * 2,
        "lon": (f"{half_width}::DOUBLE",) * 2,
        "time": (f"INTERVAL {before} DAY", f"INTERVAL {after} DAY"),
    }
    distance = {
        "lat": "abs(v - x)",
        "lon": "abs(v - x)",
        "time": "abs(epoch_us(v) - epoch_us(x))",
    }
    axis_ctes = ", ".join(f"""
        {axis}_axis AS MATERIALIZED (SELECT DISTINCT {axis} AS v FROM ({grid})),
        {axis}_nearest AS (
            SELECT x, first(v ORDER BY {distance[axis]}, v DESC) AS cell, min({distance[axis]}) AS distance
            FROM (SELECT DISTINCT {axis} AS x FROM point), {axis}_axis GROUP BY x),
        {axis}_window AS (
            SELECT x AS {axis}, cell AS cell_{axis}, distance AS {axis}_distance,
                   list(v ORDER BY v) AS {axis}s, count(*)::INTEGER AS n_{axis}
            FROM {axis}_nearest JOIN {axis}_axis ON v BETWEEN cell - {window_extents[axis][0]} AND cell + {window_extents[axis][1]}
            GROUP BY ALL)""" for axis in _AXES)
    most_common_shape = """(SELECT [n_lat, n_lon] FROM tested WHERE fault IS NULL GROUP BY n_lat, n_lon
                  ORDER BY count(*) DESC, n_lat * n_lon DESC, n_lat DESC LIMIT 1)"""
    return f"""
    WITH point AS MATERIALIZED ({points}), {axis_ctes},
    tested AS MATERIALIZED (
        SELECT id, cell_lat, cell_lon, cell_time, {expand_template("coalesce(n_@, 0) AS n_@", _AXES)}, lats, lons, times,
               CASE WHEN cell_time IS NULL THEN 'too_far'
                    WHEN lat_distance >= 0.1 OR lon_distance >= 0.1 OR time_distance >= 86400000000 THEN 'too_far'
                    WHEN {full} AND n_time != {before + after + 1} THEN 'incomplete_time' END AS fault
        FROM point {expand_template("LEFT JOIN @_window USING (@)", _AXES, " ")})
    SELECT * EXCLUDE (fault), coalesce(fault, if([n_lat, n_lon] = {shape or most_common_shape}, 'matched', 'clipped')) AS status
    FROM tested"""


def extract_windows(anchors: str, cells: str, channels: Sequence[str]) -> str:
    """Extract a dense window for each matched point."""
    return f"""
    SELECT id, {expand_template("(list_position(@s, @) - 1)::INTEGER AS @_i", _AXES)}, lat, lon, time, {", ".join(channels)}
    FROM (SELECT *, unnest(times) AS time FROM (SELECT *, unnest(lons) AS lon FROM (
        SELECT *, unnest(lats) AS lat FROM ({anchors}) WHERE status = 'matched')))
    LEFT JOIN ({cells}) USING (time, lat, lon)"""


def at_nearest_cell(points: str, grid: str, cells: str, value_expr: str) -> str:
    """Evaluate an expression at the nearest grid cell of each point within the match tolerances."""
    return f"""
    SELECT id, {value_expr} FROM ({anchor_points(points, grid)})
    JOIN ({cells}) ON (time, lat, lon) = (cell_time, cell_lat, cell_lon) WHERE status != 'too_far'"""


def with_axis_indices(windows: str) -> str:
    """Derive zero-based axis indices from each window's coordinates, replacing any existing indices."""
    index_exprs = expand_template(
        "(dense_rank() OVER (PARTITION BY id ORDER BY @) - 1)::INTEGER AS @_i", _AXES
    )
    other_columns = (
        "COLUMNS(lambda name: name NOT IN ('id', 'lat_i', 'lon_i', 'time_i'))"
    )
    return f"SELECT id, {index_exprs}, {other_columns} FROM ({windows})"


def select_cube(windows: str, channels: Sequence[str]) -> str:
    """Select only the id, axis indices and given channels."""
    return f"SELECT id, lat_i, lon_i, time_i, {', '.join(channels)} FROM ({with_axis_indices(windows)})"


def transform_channels(windows: str, template: str, channels: Sequence[str]) -> str:
    """Replace each given channel with the result of applying the expression template to it."""
    return f"SELECT * REPLACE ({expand_template(f'{template} AS @', channels)}) FROM ({windows})"


def apply_log(windows: str, channels: Sequence[str]) -> str:
    """Apply the natural logarithm to each channel, returning null for values <= 0."""
    return transform_channels(windows, "CASE WHEN @ > 0 THEN ln(@) END", channels)


def apply_log1p(windows: str, channels: Sequence[str]) -> str:
    """Apply ``log1p`` to each channel, returning null for values <= -1."""
    return transform_channels(windows, "CASE WHEN @ > -1 THEN ln(1 + @) END", channels)


def fill_with_zero(windows: str, channels: Sequence[str]) -> str:
    """Fill nulls in the given channels with 0."""
    return transform_channels(windows, "coalesce(@, 0)", channels)


def with_cloud_mask(windows: str, channels: Sequence[str]) -> str:
    """Add a cloud mask that flags cells where all channels are null."""
    return f"SELECT *, {all_null(channels)}::DOUBLE AS cloud_mask FROM ({windows})"


def with_land_mask(windows: str, channels: Sequence[str]) -> str:
    """Add a static land mask that flags locations where all channels are null at every time step."""
    is_land = f"bool_and({all_null(channels)}) OVER (PARTITION BY id, lat, lon)"
    return f"SELECT *, ({is_land})::DOUBLE AS land_mask FROM ({windows})"


def with_cloud_and_land_masks(windows: str, channels: Sequence[str]) -> str:
    """Add cloud and land masks, classifying locations missing in over 95% of time steps as land."""
    return f"""
    SELECT * EXCLUDE (land), ({all_null(channels)} AND NOT land)::DOUBLE AS cloud_mask, land::DOUBLE AS land_mask
    FROM (SELECT *, avg({all_null(channels)}::INTEGER) OVER (PARTITION BY id, lat, lon) > 0.95 AS land FROM ({windows}))"""


def with_photoperiod(windows: str) -> str:
    """Add a ``photoperiod`` column with the hours of daylight."""
    declination = "radians(23.45 * sin(2 * pi() * (284 + dayofyear(time)) / 365))"
    cos_hour_angle = f"greatest(-1, least(1, -tan(radians(lat)) * tan({declination})))"
    return f"SELECT *, 2 * degrees(acos({cos_hour_angle})) / 15 AS photoperiod FROM ({windows})"


def with_anomalies(windows: str, channels: Sequence[str]) -> str:
    """Add a ``<channel>_anom`` column with each channel's deviation from its monthly mean."""
    return f"SELECT *, {expand_template('@ - avg(@) OVER (PARTITION BY month(time)) AS @_anom', channels)} FROM ({windows})"


def quantile(sorted_values: str, q: float) -> str:
    """Compute a linearly interpolated quantile of a sorted list. The result is exact when both neighbours are equal."""
    rank = f"({q}::DOUBLE * (len({sorted_values}) - 1))"
    lower, upper = (
        f"{sorted_values}[{rounding}({rank})::BIGINT + 1]"
        for rounding in ("floor", "ceil")
    )
    return f"({lower} + ({upper} - {lower}) * ({rank} - floor({rank})))"


def with_floors(table: str, columns: Sequence[str], q: float, by: str = "true") -> str:
    """Add ``<column>_floor`` for each column, set to the ``q`` quantile of its positive values per group."""
    return f"""
    WITH fitted AS MATERIALIZED (SELECT *, {by} AS pool FROM ({table})),
    positive AS (SELECT pool, {expand_template("list(@ ORDER BY @) FILTER (@ > 0) AS @", columns)} FROM fitted GROUP BY pool)
    SELECT * EXCLUDE (pool) FROM fitted
    JOIN (SELECT pool, {expand_template(f"coalesce({quantile('@', q)}, 1e-12) AS @_floor", columns)} FROM positive) USING (pool)"""


def clip_to_floors(
    table: str, columns: Sequence[str], q: float = 0.01, by: str = "true"
) -> str:
    """Clip each column to its fitted lower bound, preserving nulls."""
    clipped = transform_channels(
        with_floors(table, columns, q, by), "if(@ < @_floor, @_floor, @)", columns
    )
    return f"SELECT * EXCLUDE ({expand_template('@_floor', columns)}) FROM ({clipped})"


def interpolate_gaps(
    windows: str, channels: Sequence[str], axes: Sequence[str] = _AXES
) -> str:
    """Fill gaps with one pass of linear interpolation along each axis, in order."""
    windows = with_axis_indices(windows)
    for axis in axes:
        window_spec = f"PARTITION BY id, {', '.join(other for other in _AXES if other != axis)} ORDER BY {axis}"
        non_null_index = f"if(@ IS NULL, NULL, {axis}_i)"
        v0, i0 = (
            f"last_value({expr} IGNORE NULLS) OVER upward"
            for expr in ("@", non_null_index)
        )
        v1, i1 = (
            f"last_value({expr} IGNORE NULLS) OVER downward"
            for expr in ("@", non_null_index)
        )
        fill_expr = (
            f"coalesce(@, {v0} + ({v1} - {v0}) * ({axis}_i - {i0}) / ({i1} - {i0}))"
        )
        windows = f"{transform_channels(windows, fill_expr, channels)} WINDOW upward AS ({window_spec}), downward AS ({window_spec} DESC)"
    return windows


def select_time_steps(windows: str, strategy: str, limit: int) -> str:
    """Select up to ``limit`` time steps per window using the given strategy."""
    condition = {
        "first": "step < k",
        "last": "step >= n - k",
        "past_to_center": "step BETWEEN n // 2 - k + 1 AND n // 2",
        "centered": "step BETWEEN n // 2 - k // 2 AND n // 2 - k // 2 + k - 1",
    }[strategy]
    return f"""
    SELECT * EXCLUDE (step, n, k) FROM (
        SELECT *, least(n, {limit}) AS k FROM (
            SELECT *, dense_rank() OVER (PARTITION BY id ORDER BY time) - 1 AS step,
                   count(DISTINCT time) OVER (PARTITION BY id) AS n
            FROM ({windows})))
    WHERE {condition}"""


def filter_by_coverage(windows: str, min_clear_pct: int) -> str:
    """Keep windows in which at least ``min_clear_pct`` percent of the water cells are cloud-free."""
    water_count, clear_count = (
        f"sum(({condition})::INTEGER) OVER (PARTITION BY id)"
        for condition in ("land_mask = 0", "land_mask = 0 AND cloud_mask = 0")
    )
    return f"SELECT * FROM ({windows}) QUALIFY {water_count} > 0 AND 100 * {clear_count} >= {min_clear_pct} * {water_count}"


def resample_windows(
    source: str, reference: str, channels: Sequence[str], method: str = "linear"
) -> str:
    """Resample the source windows onto the latitudes and longitudes of the reference windows."""
    weights = {
        "nearest": """
            SELECT id, x, first(v ORDER BY abs(v - x), v DESC) AS v, 1 AS weight FROM @_pair GROUP BY id, x""",
        "linear": """
            SELECT id, x, unnest(CASE
                WHEN centres = 1 THEN [{v: only_centre, weight: 1}]
                WHEN low = high THEN [{v: low, weight: 1}]
                ELSE [{v: low, weight: (high - x) / (high - low)}, {v: high, weight: (x - low) / (high - low)}]
                END, recursive := true)
            FROM (SELECT id, x, count(*) AS centres, min(v) AS only_centre,
                         max(v) FILTER (v <= x) AS low, min(v) FILTER (v >= x) AS high
                  FROM @_pair GROUP BY id, x)""",
    }[method]
    axis_cte_template = f"""
        @_pair AS (
            FROM (SELECT DISTINCT id, @ AS x FROM fine) JOIN (SELECT DISTINCT id, @ AS v FROM coarse) USING (id)),
        @_weight AS ({weights})"""
    weighted_sum = "if(count(c.@ * y.weight * x.weight) = count(*), sum(c.@ * y.weight * x.weight), NULL) AS @"
    return f"""
    WITH coarse AS MATERIALIZED ({source}), fine AS MATERIALIZED ({reference}), {expand_template(axis_cte_template, ("lat", "lon"))}
    SELECT y.id, y.x AS lat, x.x AS lon, step.time, {expand_template(weighted_sum, channels)}
    FROM lat_weight y JOIN lon_weight x ON x.id = y.id
    JOIN (SELECT DISTINCT id, time FROM coarse) step ON step.id = y.id
    LEFT JOIN coarse c ON c.id = y.id AND c.lat = y.v AND c.lon = x.v AND c.time = step.time
    GROUP BY y.id, y.x, x.x, step.time"""
