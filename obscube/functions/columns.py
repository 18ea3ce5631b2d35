"""Shared column names and helpers. Missing values are represented as null."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, lit, when

AXES = ("lat", "lon", "time")
POSITIONS = ("lat_i", "lon_i", "time_i")
CLOUD_MASK = "cloud_mask"
LAND_MASK = "land_mask"
PHOTOPERIOD = "photoperiod"

# Metadata columns of stored tables: the date partition, the map tile, and the delivery that last updated a cell.
STEP_DATE = "step_date"
MAP_TILE = "map_tile"
DELIVERY_ID = "delivery_id"

# Flags the window rows to retain in the output while intermediate steps still need the other rows.
KEPT = "_kept"

_NON_CHANNEL_COLUMNS = frozenset(
    {"id", "depth", STEP_DATE, MAP_TILE, DELIVERY_ID, KEPT, *AXES, *POSITIONS}
)


def quoted(name: str) -> str:
    """Quote a SQL identifier. Channel names may contain colons or dots, or be numeric."""
    return "`" + name.replace("`", "``") + "`"


def sql_double(value: float) -> str:
    """Format a finite number as a SQL literal that round-trips exactly as a double rather than a decimal."""
    return f"{float(value)!r}d"


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping special characters."""
    return col(quoted(name))


def clean_measurement(name: str) -> Column:
    """Cast a measurement column to double and replace NaN with null."""
    return expr(f"nanvl(cast({quoted(name)} as double), null)")


def all_missing(channels: Sequence[str]) -> Column:
    """Return a predicate that is true when all the given channels are null."""
    return expr(f"coalesce({', '.join(map(quoted, channels))}) is null")


def get_channel_columns(table: DataFrame) -> list[str]:
    """Return the channel column names of a grid, window or cube table. Column order defines channel order."""
    return [name for name in table.columns if name not in _NON_CHANNEL_COLUMNS]


def drop_all_null_rows(cells: DataFrame) -> DataFrame:
    """Drop rows in which every channel is null.

    Uses ``explode`` instead of a filter. Below a join, a filter on all channels doubles the optimizer's constraint
    set for each aliased channel, so planning never finishes for a product with a few dozen channels.
    """
    has_value_marker = explode(when(~all_missing(get_channel_columns(cells)), lit([0])))
    return cells.withColumn("_has_value", has_value_marker).drop("_has_value")


def has_column(table: DataFrame, name: str) -> bool:
    """Check whether a column exists, matching Spark's case-insensitive name resolution."""
    return name.lower() in (col_name.lower() for col_name in table.columns)


def require_columns(
    required: Iterable[str], available: Sequence[str], source_name: str
) -> None:
    """Raise ``ValueError`` if any required columns are missing, listing all of them."""
    available_lower = {name.lower() for name in available}
    missing = [name for name in required if name.lower() not in available_lower]
    if missing:
        raise ValueError(f"{source_name} lacks {missing}; it has {list(available)}")
