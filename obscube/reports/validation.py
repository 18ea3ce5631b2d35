"""Validation of gridded products against in situ measurements."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    explode,
    expr,
    lit,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from obscube.cluster import checkpoint_dataframe, map_concurrently
from obscube.functions.columns import get_channel_columns, column
from obscube.operators.blocks import nearest_in_blocks
from obscube.operators.cutting import nearest_values
from obscube.operators.grids import Grid
from obscube.operators.quantiles import grouped_quantile
from obscube.operators.tensors import stack_channels
from obscube.operators.windows import is_packed
from obscube.specs import WindowSpec


def collocate(
    observations: DataFrame, grids: Sequence[Grid], spec: WindowSpec = WindowSpec()
) -> DataFrame:
    """Join observations to each grid's variables at the nearest cell and time step (null if out of tolerance).

    For packed windows, such as the output of ``generate_blocks`` for another grid, values are looked up per cell.
    """

    def lookup_nearest(grid: Grid) -> DataFrame:
        if is_packed(observations):
            # Use a sort-merge join: repeated values compress well, so Spark may underestimate and broadcast the blocks.
            return nearest_in_blocks(observations, grid, spec).hint("merge")
        return nearest_values(observations, grid, spec)

    spark = observations.sparkSession
    collocated = observations
    for grid_values in map_concurrently(spark, lookup_nearest, grids):
        collocated = collocated.join(grid_values, "id", "left")
    return collocated


def compute_error_statistics(
    pairs: DataFrame, modelled: str, measured: str, by: str
) -> DataFrame:
    """Compute ``pairs``, ``bias``, ``rmse`` and ``median_abs_error`` per group, over ids that have both values.

    The median is exact and is computed from histograms to handle skew, as one station may have most samples.
    """
    errors = pairs.select(
        "id",
        struct(by).alias("group"),
        (column(modelled) - column(measured)).alias("error"),
    )
    errors = checkpoint_dataframe(
        errors.where("error is not null").withColumn("size", F.abs("error"))
    )
    moments = errors.groupBy("group").agg(
        count("*").alias("pairs"),
        avg("error").alias("bias"),
        expr("sqrt(avg(error * error)) as rmse"),
    )
    medians = grouped_quantile(errors, ["group"], "size", 0.5)
    statistics = moments.join(medians, "group")
    return statistics.selectExpr(
        "group.*", "pairs", "bias", "rmse", "quantile as median_abs_error"
    )


def compute_lagged_correlation(
    windows: DataFrame, target: DataFrame, last_step: int
) -> DataFrame:
    """Correlate the spatial mean with the target for each ``variable`` and ``lag_steps`` before ``last_step``."""
    channels = get_channel_columns(windows)
    means = windows.groupBy("id", "time_i").agg(
        *(avg(column(name)).alias(name) for name in channels)
    )
    pairs = stack_channels(means).where("value is not null").join(target.dropna(), "id")
    correlations = pairs.groupBy(
        "variable", (last_step - col("time_i")).alias("lag_steps")
    ).agg(
        count("*").alias("pairs"),
        _safe_pearson_corr("value", "target").alias("correlation"),
    )
    all_lags = windows.sparkSession.range(last_step + 1).select(
        explode(lit(channels)).alias("variable"),
        col("id").cast("int").alias("lag_steps"),
    )
    return all_lags.join(correlations, ["variable", "lag_steps"], "left").fillna(
        0, ["pairs"]
    )


def _safe_pearson_corr(x: str, y: str) -> Column:
    """Return the Pearson correlation, or null if either column is constant (where ``corr`` fails in ANSI mode)."""
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(
        has_variance, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    )
