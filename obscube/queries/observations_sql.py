"""DuckDB queries for the sample sheet jobs."""

from obscube.queries.sql_parts import nan_to_null, expand_template

# Patterns for Unicode whitespace and for degree-minute-second coordinates after symbol normalisation.
_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
_NUMBER_PATTERN = r"([0-9]+(?:\.[0-9]+)?)"
_SEXAGESIMAL_PATTERN = f"""^{_NUMBER_PATTERN}°{_WHITESPACE_PATTERN}*{_NUMBER_PATTERN}''?{_WHITESPACE_PATTERN}*{_NUMBER_PATTERN}?"?{_WHITESPACE_PATTERN}*([NSEW])?"""

_TRIM_TEMPLATE = f"nullif(regexp_replace(@, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g'), '')"
_NORMALISE_SYMBOLS_TEMPLATE = f"regexp_replace(regexp_replace({_TRIM_TEMPLATE}, 'Â?[º°]', '°', 'g'), '[’‘′]', chr(39), 'g')"
_NORMALISE_COORDINATE_TEMPLATE = f"regexp_replace({_NORMALISE_SYMBOLS_TEMPLATE}, '[″“”]|' || chr(39) || chr(39), chr(34), 'g')"
_DECIMAL_DEGREES_TEMPLATE = rf"""
    CASE WHEN regexp_matches(@_text, '{_SEXAGESIMAL_PATTERN}')
         THEN if(@_part.side IN ('S', 'W'), -1, 1)
              * (@_part.d::DOUBLE + @_part.m::DOUBLE / 60 + coalesce(nullif(@_part.s, ''), '0')::DOUBLE / 3600)
         WHEN regexp_full_match(@_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(try_cast(@_text AS DOUBLE))
         THEN try_cast(@_text AS DOUBLE) END AS @"""
_ISO_TIMESTAMP_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,6})?)?)?"

PARSED_LINES = f"""
SELECT *, (lat IS NULL AND lat_text IS NOT NULL) OR (lon IS NULL AND lon_text IS NOT NULL) AS bad_position,
       time IS NULL AND time_text IS NOT NULL AS bad_time,
       line_id = max(line_id) OVER (PARTITION BY sample_id) AS counts
FROM (
    SELECT * REPLACE ({nan_to_null("cell_count", "rel_abundance", "tem", "sal")}), {expand_template(_DECIMAL_DEGREES_TEMPLATE, ("lat", "lon"))},
           CASE WHEN regexp_full_match(time_text, '{_ISO_TIMESTAMP_PATTERN}') THEN try_cast(time_text AS TIMESTAMP) END AS time
    FROM (
        SELECT *, {expand_template(f"regexp_extract(@_text, '{_SEXAGESIMAL_PATTERN}', ['d', 'm', 's', 'side']) AS @_part", ("lat", "lon"))}
        FROM (
            SELECT DISTINCT ON (line_id) *, {expand_template(_NORMALISE_COORDINATE_TEMPLATE, ["latitude"])} AS lat_text,
                   {expand_template(_NORMALISE_COORDINATE_TEMPLATE, ["longitude"])} AS lon_text, {expand_template(_TRIM_TEMPLATE, ["sampled_at"])} AS time_text
            FROM observations)))"""


def standard_observations_sql(parsed_lines_sql: str) -> str:
    """Return SQL that keeps the latest parsed line for each sample, then drops rows missing a required field."""
    return f"""
    SELECT sample_id AS id, line_id, lat, lon, time, cell_count AS target,
           station_id, size_fraction, rel_abundance, tem, sal, remarks
    FROM (SELECT * FROM ({parsed_lines_sql}) QUALIFY line_id = max(line_id) OVER (PARTITION BY sample_id))
    WHERE {expand_template("@ IS NOT NULL", ("sample_id", "lat", "lon", "time", "cell_count"), " AND ")}"""


STANDARD_OBSERVATIONS = (
    f"SELECT * EXCLUDE (line_id) FROM ({standard_observations_sql(PARSED_LINES)})"
)

SHEET_FROM_CSV = f"""
SELECT * REPLACE ({nan_to_null("cell_count", "rel_abundance", "tem", "sal")},
                  {expand_template("nullif(@, '') AS @", ("latitude", "longitude", "sampled_at", "size_fraction", "remarks"))})
FROM observations"""

LINE_POSITIONS = (
    f"SELECT line_id, lat, lon, bad_position AS unreadable FROM ({PARSED_LINES})"
)

LINE_TIMES = f"SELECT line_id, time, bad_time AS unreadable FROM ({PARSED_LINES})"

REJECTED_LINES = f"""
SELECT line_id, sample_id,
       CASE WHEN sample_id IS NULL THEN 'missing_id'
            WHEN NOT counts THEN 'superseded'
            WHEN bad_position THEN 'unreadable_position'
            WHEN bad_time THEN 'unreadable_time'
            WHEN lat IS NULL OR lon IS NULL THEN 'missing_position'
            WHEN time IS NULL THEN 'missing_time'
            WHEN cell_count IS NULL THEN 'missing_target' END AS reason,
       latitude, longitude, sampled_at
FROM ({PARSED_LINES}) WHERE reason IS NOT NULL"""

NUMBERED_POINTS = f"""
SELECT id, request_file, line_no, lat, lon, time, cell_count AS target
FROM (SELECT * REPLACE ({nan_to_null("lat", "lon", "cell_count")}),
             row_number() OVER (ORDER BY request_file, line_no) - 1 AS id
      FROM prediction_points)
WHERE lat IS NOT NULL AND lon IS NOT NULL AND time IS NOT NULL"""

SIZE_FRACTION_FILTER = "size_fraction IN ('0.8-5 µm', '25-180 µm')"

SIZE_FRACTION_OBSERVATIONS = f"""
SELECT id, lat, lon, time, target, size_fraction FROM ({STANDARD_OBSERVATIONS}) WHERE {SIZE_FRACTION_FILTER}"""
