"""DuckDB reference queries for the target and metadata tables."""

from obscube.queries.observations_sql import STANDARD_OBSERVATIONS
from obscube.queries.sql_parts import expand_template, clip_to_floors, with_floors

_OUTPUTS = ("rel_abundance", "cell_count")

METADATA = f"""
SELECT id, lat, lon, cos(2 * pi() * dayofyear(time) / 365) AS x_day, sin(2 * pi() * dayofyear(time) / 365) AS y_day,
       dayofyear(time)::INTEGER AS day, tem, sal
FROM ({STANDARD_OBSERVATIONS})"""

TWO_OUTPUTS = f"""
SELECT id, rel_abundance, target AS cell_count FROM ({STANDARD_OBSERVATIONS}) WHERE rel_abundance IS NOT NULL"""

LOG_TARGET = f"SELECT id, ln(target) AS target FROM ({clip_to_floors(STANDARD_OBSERVATIONS, ['target'])})"

_SHIFTED_TARGET = f"SELECT id, target + 100 AS target FROM ({STANDARD_OBSERVATIONS})"
LOG1P_TARGET = f"SELECT id, ln(1 + target) AS target FROM ({clip_to_floors(_SHIFTED_TARGET, ['target'], 0.05)})"

_OUTPUTS_WITH_FLOORS = with_floors(TWO_OUTPUTS, _OUTPUTS, 0.01)
LOG_OUTPUTS = f"SELECT id, {expand_template('ln(greatest(@, @_floor, 0.001)) AS @', _OUTPUTS)} FROM ({_OUTPUTS_WITH_FLOORS})"

OUTPUT_FLOORS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS output, {index} AS output_i, 'positive_quantile' AS method, 0.01::DOUBLE AS q,
           greatest({name}_floor, 0.001) AS floor_value, count(*) FILTER ({name} > 0) AS positive_values,
           count(*) FILTER ({name} < greatest({name}_floor, 0.001)) AS raised
    FROM ({_OUTPUTS_WITH_FLOORS}) GROUP BY {name}_floor"""
    for index, name in enumerate(_OUTPUTS)
)

DOMAIN_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{transform}' AS transform, '{name}' AS output, count({name}) AS checked,
           count(*) FILTER ({name} <= {lower_bound}) AS invalid, min({name}) AS min_value, invalid = 0 AS passes
    FROM ({TWO_OUTPUTS})"""
    for transform, lower_bound in (("log", 0), ("log1p", -1))
    for name in _OUTPUTS
)
