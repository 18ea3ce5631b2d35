"""Parse manually entered coordinates and timestamps from a sample sheet.

Both parsers return null for malformed input, whether or not Spark runs in ANSI mode.
Use ``is_blank`` to distinguish missing values from malformed ones.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    to_timestamp_ntz,
    trim,
    try_to_timestamp,
    when,
)

from obscube.functions.arithmetic import finite_or_null

# Degree, minute and second symbols, including typographic and mojibake variants.
_DEGREE_MARK = "Â?[°º]"
_MINUTE_MARK = "['’‘′]"
_SECOND_MARK = f'(?:["″“”]|{_MINUTE_MARK}{{2}})'

# (?U) makes \s match all Unicode whitespace; [0-9] is used instead of \d to match only ASCII digits.
_UNSIGNED = r"([0-9]+(?:\.[0-9]+)?)"
# Each pattern extends the previous one, so matching stops right after the component being extracted.
_DMS_THROUGH_DEGREES = rf"(?U)\A\s*{_UNSIGNED}"
_DMS_THROUGH_MINUTES = rf"{_DMS_THROUGH_DEGREES}{_DEGREE_MARK}\s*{_UNSIGNED}"
_DMS_THROUGH_SECONDS = (
    rf"{_DMS_THROUGH_MINUTES}(?:{_MINUTE_MARK}(?!{_MINUTE_MARK}))?\s*{_UNSIGNED}?"
)
_DMS_THROUGH_HEMISPHERE = rf"{_DMS_THROUGH_SECONDS}{_SECOND_MARK}?\s*([NSEW])?"
_DECIMAL = r"(?U)\A\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*\z"
_ISO_TIMESTAMP = (
    r"(?U)\A\s*([0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"(?:[ T](?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:\.[0-9]{1,6})?)?)?)\s*\z"
)


def is_blank(text: Column) -> Column:
    """Return a predicate that is true for null, empty or whitespace-only strings."""
    return text.isNull() | text.rlike(r"(?U)\A\s*\z")


def parse_decimal_degrees(text: Column) -> Column:
    """Parse ``41.38`` or ``41°22'48"N`` into decimal degrees; south and west are negative.

    Degrees-minutes-seconds (DMS) input must include degrees and minutes. Any trailing text is ignored.
    """
    patterns = enumerate(
        (
            _DMS_THROUGH_DEGREES,
            _DMS_THROUGH_MINUTES,
            _DMS_THROUGH_SECONDS,
            _DMS_THROUGH_HEMISPHERE,
        ),
        1,
    )
    degrees, minutes, seconds, hemisphere = (
        regexp_extract(text, pattern, group) for group, pattern in patterns
    )
    seconds_or_zero = concat(lit("0"), seconds)
    magnitude = (
        degrees.cast("double")
        + minutes.cast("double") / 60
        + seconds_or_zero.cast("double") / 3600
    )
    sign = when(hemisphere.isin("S", "W"), -1.0).otherwise(1.0)
    decimal = regexp_extract(text, _DECIMAL, 1).cast("double")
    return finite_or_null(
        when(text.rlike(_DECIMAL), decimal).when(
            text.rlike(_DMS_THROUGH_MINUTES), sign * magnitude
        )
    )


def parse_timestamp(text: Column, pattern: str | None = None) -> Column:
    """Parse a ``timestamp_ntz`` using a Spark datetime pattern, defaulting to an ISO date with an optional time."""
    if pattern is not None:
        is_parseable = try_to_timestamp(trim(text), lit(pattern)).isNotNull()
        return when(is_parseable, to_timestamp_ntz(trim(text), lit(pattern)))
    return regexp_extract(text, _ISO_TIMESTAMP, 1).try_cast("timestamp_ntz")
