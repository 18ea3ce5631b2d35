"""Profiling and data quality reports for gridded products."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
)

from obscube.functions.calendar import epoch_micros
from obscube.functions.columns import (
    AXES,
    DELIVERY_ID,
    STEP_DATE,
    all_missing,
    get_channel_columns,
    column,
    quoted,
)
from obscube.operators.axes import build_axis_table
from obscube.operators.grids import Grid
from obscube.operators.numbering import add_row_numbers
from obscube.operators.tensors import labelled_union

_MICROS_PER_HOUR = 3_600_000_000


def list_axes(products: Mapping[str, DataFrame]) -> DataFrame:
    """List the values of each ``product`` and ``axis``, with a zero-based ``idx`` in ascending order.

    Latitudes and longitudes are in ``coordinate``; time steps are in ``time``.
    """
    values = labelled_union(
        {
            name: build_axis_table(product.select(*AXES))
            for name, product in products.items()
        },
        "product",
    )
    values = values.selectExpr(
        "product",
        "case when lat is not null then 'lat' when lon is not null then 'lon' else 'time' end as axis",
        "coalesce(lat, lon) as coordinate",
        "time",
    )
    numbered = add_row_numbers(values, values.columns, "row")
    offsets = numbered.groupBy("product", "axis").agg(F.min("row").alias("start"))
    joined = numbered.join(offsets, ["product", "axis"])
    return joined.selectExpr(
        "product", "axis", "int(row - start) as idx", "coordinate", "time"
    )


def compute_daily_ranges(product: DataFrame) -> DataFrame:
    """Compute the cell count, non-null count, minimum and maximum per ``variable`` and ``step_date``."""
    channel_aggs = [
        struct(
            lit(name).alias("variable"),
            count(column(name)).alias("present"),
            F.min(column(name)).alias("min_value"),
            F.max(column(name)).alias("max_value"),
        )
        for name in get_channel_columns(product)
    ]
    by_day = product.groupBy(col("time").cast("date").alias(STEP_DATE))
    ranges = by_day.agg(
        count("*").alias("cells"), array(*channel_aggs).alias("summaries")
    )
    return ranges.select("*", inline("summaries")).select(
        "variable", STEP_DATE, "cells", "present", "min_value", "max_value"
    )


def compute_step_quality(grid: Grid) -> DataFrame:
    """Count full, partial, empty and absent cells per time step, and report the hours since the previous step."""
    channels = get_channel_columns(grid.cells)
    non_null_count = expr(
        " + ".join(f"int({quoted(name)} is not null)" for name in channels)
    )
    expected_cells = lit(grid.axes["lat"].size * grid.axes["lon"].size).cast("long")
    counts = grid.cells.groupBy("time").agg(
        expected_cells.alias("expected_cells"),
        count_if(non_null_count == len(channels)).alias("full_cells"),
        count_if(non_null_count.between(1, len(channels) - 1)).alias("partial_cells"),
        count_if(non_null_count == 0).alias("empty_cells"),
        (expected_cells - count("*")).alias("absent_cells"),
    )
    steps = grid.axes["time"].positions
    previous_steps = steps.selectExpr("time_i + 1 as time_i", "time as previous")
    joined = counts.join(steps, "time").join(previous_steps, "time_i", "left")
    elapsed_hours = expr(
        f"({epoch_micros('time')} - {epoch_micros('previous')}) / {_MICROS_PER_HOUR}"
    )
    return joined.select(*counts.columns, elapsed_hours.alias("hours_since_previous"))


def compute_step_coverage(product: DataFrame, band: str) -> DataFrame:
    """Compute total, delivery-updated and clear cell counts and the band mean per time step of a staged product."""
    delivery_id = col(DELIVERY_ID) if DELIVERY_ID in product.columns else lit(None)
    return product.groupBy("time").agg(
        count("*").alias("cells"),
        count(delivery_id).alias("updated_cells"),
        count_if(~all_missing(get_channel_columns(product))).alias("clear_cells"),
        avg(column(band)).alias(f"mean_{band}"),
    )
