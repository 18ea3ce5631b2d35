"""Numeric time features: epoch offsets, seasonal angles and day length.

Timestamps are timezone-naive, and results do not depend on the session time zone.
"""

from __future__ import annotations

import math
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    acos,
    dayofyear,
    degrees,
    greatest,
    least,
    lit,
    radians,
    sin,
    tan,
)

MICROS_PER_DAY = 86_400_000_000

# Length of the seasonal cycle in days, also used for leap years.
DAYS_PER_YEAR = 365

# Solar declination parameters from Cooper (1969): Earth's axial tilt in degrees and the phase in days.
AXIAL_TILT = 23.45
DECLINATION_PHASE = 284
DEGREES_PER_HOUR = 15


def time_literal(value: datetime | date | str) -> Column:
    """Create a ``timestamp_ntz`` literal. ``F.lit`` alone would interpret the value in the system time zone."""
    return lit(str(value)).cast("timestamp_ntz")


def epoch_micros(timestamp_sql: str) -> str:
    """Return SQL for microseconds since the Unix epoch as a double, which is exact for the years 1685 to 2254."""
    return f"double(cast({timestamp_sql} - timestamp_ntz '1970-01-01' as decimal(18, 6)) * 1000000)"


def day_of_year_angle(day_of_year: Column) -> Column:
    """Convert the day of year to radians for cyclical encoding, so December and January are adjacent."""
    return day_of_year * (2 * math.pi) / DAYS_PER_YEAR


def daylight_hours(lat: Column, timestamp: Column) -> Column:
    """Compute the hours from sunrise to sunset: 0 during polar night and 24 during polar day."""
    declination = radians(
        AXIAL_TILT * sin(day_of_year_angle(dayofyear(timestamp) + DECLINATION_PHASE))
    )
    sunset_cosine = -tan(radians(lat)) * tan(declination)
    sunset_angle = acos(least(greatest(sunset_cosine, lit(-1.0)), lit(1.0)))
    return 2 * degrees(sunset_angle) / DEGREES_PER_HOUR
