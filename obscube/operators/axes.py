"""Rectilinear grid axes and the nearest-neighbour join that snaps points to axis values.

An axis is small relative to its grid: 100 TB of daily cells have on the order of 100,000 latitudes.
Axes are therefore normally collected to the driver and their lookup tables broadcast. Both steps have
a size limit, above which the same tables are built block by block and used in a shuffle join.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    floor,
    grouping_id,
    inline,
    struct,
)

from obscube.cluster import checkpoint_dataframe
from obscube.functions.calendar import epoch_micros
from obscube.functions.columns import AXES, quoted, sql_double
from obscube.operators.numbering import add_row_numbers

MAX_LOCAL_VALUES = 1_000_000
MAX_BROADCAST_BYTES = 256 << 20

_BLOCK_VALUES = 50_000
_LOOKUP_ROW_BYTES = 100
_LARGEST_BIN_NUMBER = 2.0**40
_LOOKUP_COPIES = 16


def build_axis_table(product_df: DataFrame) -> DataFrame:
    """Return the distinct values of every dimension in a single scan. Each row populates only one column."""
    dimensions = [name for name in (*AXES, "depth") if name in product_df.columns]
    values_df = product_df.groupingSets(
        [[name] for name in dimensions], *dimensions
    ).agg(grouping_id())
    return values_df.select(*dimensions)


def numeric_coordinate_sql(axis: str) -> str:
    """Return SQL for a coordinate in the units used for distances: degrees, or microseconds for time."""
    return epoch_micros(axis) if axis == "time" else axis


@dataclass(frozen=True)
class Axis:
    """The distinct values of one dimension.

    Attributes:
        low: The minimum in ``numeric_coordinate_sql`` units; ``high`` is the maximum. Both are 0 on an empty axis.
        local: The sorted values, or None if there were too many to collect to the driver.
        block_size: The number of values per task when a lookup table is too large to broadcast.
    """

    name: str
    values: DataFrame
    size: int
    low: float
    high: float
    local: pa.Array | None
    block_size: int

    @cached_property
    def positions(self) -> DataFrame:
        """The axis values with their zero-based rank in column ``<axis>_i``."""
        position_col = f"{self.name}_i"
        if self.local is None:
            return add_row_numbers(self.values, [self.name], position_col)
        ranked = pa.table({self.name: self.local, position_col: np.arange(self.size)})
        schema = f"{self.name} {self._kind}, {position_col} long"
        return broadcast(self.values.sparkSession.createDataFrame(ranked, schema))

    def snap(self, points: DataFrame, before: float, after: float) -> DataFrame:
        """Add each point's nearest axis value as ``cell_<axis>`` and the surrounding values as ``window_<axis>``.

        Ties resolve to the larger value, and out-of-range points are clamped to the axis bounds. The window
        contains the values from ``before`` below to ``after`` above the snapped value, in ascending order.
        ``first_<axis>`` is the position of the window's first value.

        A range join would run as a nested loop join. Instead, the interval between a value's neighbours is
        assigned to the one or two bins it overlaps, using a bin width just above the interval's length, and
        each point probes one bin per distinct width. A bin holds fewer than twenty values regardless of
        axis spacing, so this is an equi-join with constant work per point.
        """
        if self.size == 0:
            name, sql_type = self.name, self._kind
            defaults = (
                f"cast(null as {sql_type}) as cell_{name}",
                f"0L as first_{name}",
            )
            return points.selectExpr(
                "*", *defaults, f"cast(array() as array<{sql_type}>) as window_{name}"
            )
        return self._nearest(points, before, after).drop("_previous", "_at", "_next")

    def enclose(self, points: DataFrame) -> DataFrame:
        """Add ``below_<axis>`` and ``above_<axis>``: the nearest values at or below and at or above each point.

        Both are in ``numeric_coordinate_sql`` units, and are null if the axis has no value on that side.
        """
        name = self.name
        coord_sql = numeric_coordinate_sql(self.name)
        if self.size == 0:
            return points.selectExpr(
                "*", f"double(null) as below_{name}", f"double(null) as above_{name}"
            )
        below_sql = f"nullif(if(_at <= {coord_sql}, _at, _previous), double('-inf')) as below_{name}"
        above_sql = (
            f"nullif(if(_at >= {coord_sql}, _at, _next), double('inf')) as above_{name}"
        )
        return self._nearest(points, 0, 0).selectExpr(
            *map(quoted, points.columns), below_sql, above_sql
        )

    def _nearest(self, points: DataFrame, before: float, after: float) -> DataFrame:
        """Run the ``snap`` join, keeping the numeric match ``_at`` and its neighbours ``_previous`` and ``_next``."""
        lookup, widths, num_salts = self._lookup(before, after)
        clamped = f"least(greatest({numeric_coordinate_sql(self.name)}, {sql_double(self.low)}), {sql_double(self.high)})"
        bins = (
            f"struct({width} as _width, floor(_place / {width}) as _bin)"
            for width in map(sql_double, widths)
        )
        probes = points.selectExpr("*", f"{clamped} as _place").selectExpr(
            "*", f"inline_outer(array({', '.join(bins)}))"
        )
        join_keys = ["_width", "_bin"]
        if num_salts > 1:
            # Salt the shuffle join to avoid skew: all points of a high-volume station would land in one task.
            lookup = lookup.selectExpr(
                "*", f"explode(sequence(0, {num_salts - 1})) as _copy"
            )
            probes = probes.selectExpr("*", f"pmod(hash(id), {num_salts}) as _copy")
            join_keys.append("_copy")
        is_nearest = (
            "_at - _place <= _place - _previous and _place - _at < _next - _place"
        )
        return (
            probes.join(lookup, join_keys).where(is_nearest).drop("_place", *join_keys)
        )

    @property
    def _kind(self) -> str:
        return "timestamp_ntz" if self.name == "time" else "double"

    def _lookup(
        self, before: float, after: float
    ) -> tuple[DataFrame, list[float], int]:
        """Return the binned lookup table, its distinct bin widths, and the number of salts for the join."""
        schema = (
            "_width double, _bin long, _previous double, _at double, _next double, "
            f"cell_{self.name} {self._kind}, first_{self.name} long, window_{self.name} array<{self._kind}>"
        )
        if (
            self.local is not None
            and _estimate_lookup_bytes(self.local, before, after) <= MAX_BROADCAST_BYTES
        ):
            table = _bin_axis_values(self.name, self.local, before, after)
            lookup = broadcast(self.values.sparkSession.createDataFrame(table, schema))
            return lookup, pc.unique(table["_width"]).to_pylist(), 1
        lookup = checkpoint_dataframe(self._lookup_in_blocks(before, after, schema))
        return (
            lookup,
            [row[0] for row in lookup.select("_width").distinct().collect()],
            _LOOKUP_COPIES,
        )

    def _lookup_in_blocks(self, before: float, after: float, schema: str) -> DataFrame:
        """Bin blocks of ``block_size`` values in separate tasks, padding each with its neighbours and window values."""
        name, block_size = self.name, self.block_size
        position = col(f"{name}_i")
        coord = expr(numeric_coordinate_sql(name))
        blocks = self.positions.groupBy(
            floor(position / block_size).alias("number")
        ).agg(F.min(coord).alias("low"), F.max(coord).alias("high"))
        all_blocks = blocks.agg(collect_list(struct("number", "low", "high"))).scalar()

        def needs_value(block: Column) -> Column:
            in_or_adjacent = position.between(
                block.number * block_size - 1, (block.number + 1) * block_size
            )
            return in_or_adjacent | coord.between(
                block.low - before, block.high + after
            )

        def bin_block(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
            table = _bin_axis_values(
                name,
                rows[name].combine_chunks().sort(),
                before,
                after,
                pc.min(rows[1]).as_py(),
            )
            return table.filter(
                (pc.field("_at") >= key[0]) & (pc.field("_at") <= key[1])
            )

        block_values = self.positions.withColumn("blocks", all_blocks)
        block_values = block_values.select(
            name, position, inline(F.filter("blocks", needs_value))
        )
        return block_values.groupBy("low", "high").applyInArrow(bin_block, schema)


def load_axes(table: DataFrame, local_limit: int = MAX_LOCAL_VALUES) -> dict[str, Axis]:
    """Load the axes from ``build_axis_table`` output, collecting those with at most ``local_limit`` values."""
    head = table.limit(local_limit + 1).toArrow()
    is_complete = head.num_rows <= local_limit
    if not is_complete:
        table = checkpoint_dataframe(table)
    axes = {}
    for name in table.columns:
        values_df = table.selectExpr(name).dropna()
        collected = (
            head if is_complete else values_df.limit(local_limit + 1).toArrow()
        )[name].drop_null()
        if len(collected) <= local_limit:
            local_values = collected.combine_chunks().sort()
            size = len(collected)
            low, high = (
                _to_float_array(local_values)[[0, -1]].tolist() if size else (0.0, 0.0)
            )
        else:
            local_values = None
            coord_sql = numeric_coordinate_sql(name)
            size, low, high = values_df.selectExpr(
                "count(*)", f"min({coord_sql})", f"max({coord_sql})"
            ).first()
        axes[name] = Axis(
            name,
            values_df,
            size,
            low,
            high,
            local_values,
            min(local_limit, _BLOCK_VALUES),
        )
    return axes


def _to_float_array(values: pa.Array) -> np.ndarray:
    numeric = values.cast(pa.int64()) if pa.types.is_timestamp(values.type) else values
    return numeric.to_numpy().astype(np.float64)


def _window_ranges(
    coords: np.ndarray, before: float, after: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of the window around each sorted coordinate."""
    starts = np.searchsorted(coords, coords - before, side="left")
    return starts, np.searchsorted(coords, coords + after, side="right") - starts


def _estimate_lookup_bytes(values: pa.Array, before: float, after: float) -> int:
    _, lengths = _window_ranges(_to_float_array(values), before, after)
    return 2 * (len(values) * _LOOKUP_ROW_BYTES + 8 * int(lengths.sum()))


def _bin_axis_values(
    name: str, values: pa.Array, before: float, after: float, position: int = 0
) -> pa.Table:
    """Build one row per value and bin, with neighbours and window, from sorted values starting at ``position``."""
    coords = _to_float_array(values)
    padded = np.r_[-np.inf, coords, np.inf]
    previous, following = padded[:-2], padded[2:]
    start = np.where(np.isinf(previous), coords, previous)
    end = np.where(np.isinf(following), coords, following)
    # Use powers of eight so that division by a width is exact and an axis needs only a few distinct widths.
    min_width = np.abs(coords).max(initial=1) / _LARGEST_BIN_NUMBER
    width = np.exp2(3 * np.ceil(np.log2(np.maximum(end - start, min_width)) / 3))
    first_bin = np.floor(start / width)
    last_bin = np.floor(end / width)

    window_starts, lengths = _window_ranges(coords, before, after)
    offsets = np.r_[0, np.cumsum(lengths)]
    value_indices = np.arange(offsets[-1]) + np.repeat(
        window_starts - offsets[:-1], lengths
    )
    windows = pa.ListArray.from_arrays(
        offsets.astype(np.int32), values.take(value_indices)
    )

    two_bin_indices = np.flatnonzero(last_bin != first_bin)
    row_indices = np.r_[np.arange(len(coords)), two_bin_indices]
    return pa.table(
        {
            "_width": width[row_indices],
            "_bin": np.r_[first_bin, last_bin[two_bin_indices]].astype(np.int64),
            "_previous": previous[row_indices],
            "_at": coords[row_indices],
            "_next": following[row_indices],
            f"cell_{name}": values.take(row_indices),
            f"first_{name}": position + window_starts[row_indices],
            f"window_{name}": windows.take(row_indices),
        }
    )
