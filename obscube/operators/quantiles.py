"""Exact quantiles at any scale, using linear interpolation between order statistics.

Spark's ``percentile`` is also exact, but it collects every distinct value of a group in one buffer.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from obscube.cluster import checkpoint_dataframe
from obscube.functions.columns import quoted, sql_double
from obscube.operators.joins import lookup_join

# Both histograms have a bounded number of bins: all positive doubles lie within 1,455 powers of e.
BINS_PER_POWER_OF_E = 64
BINS_PER_REFINEMENT = 32_768
# Offset that makes the natural logarithm of any positive double positive.
_LOG_SHIFT = 746


def positive_quantiles(
    table: DataFrame, columns: Sequence[str], q: float
) -> dict[str, float | None]:
    """Return the quantile of each column's positive finite values, or None if it has none.

    A logarithmic histogram locates the bin containing the target rank, and further scans refine that
    bin until the order statistics on both sides of the rank are known. Each scan covers all columns
    and shuffles only histograms. Millions of values take two scans, and trillions take three or four.
    """
    quantiles: dict[str, float | None] = dict.fromkeys(columns)
    bin_exprs = {name: _log_bin_sql(quoted(name)) for name in columns}
    ranks: dict[str, float] = {}
    while bin_exprs:
        histograms = _compute_histograms(table, bin_exprs)
        bin_exprs = {}
        for name, histogram in histograms.items():
            result = _locate_rank(
                histogram, ranks.get(name, q * (histogram["values"].sum() - 1))
            )
            if isinstance(result, _Bin):
                ranks[name], bin_exprs[name] = result.rank, result.zoomed(quoted(name))
            else:
                quantiles[name] = result
    return quantiles


def grouped_quantile(
    table: DataFrame,
    keys: Sequence[str],
    value_col: str,
    q: float,
    salt_col: str = "id",
) -> DataFrame:
    """Compute and checkpoint the ``quantile`` of each group's finite values, for any group count or size.

    Uses the same search as ``positive_quantiles``, but tracks unresolved ranges in a DataFrame with one
    row per group. Values are aggregated into bins before the shuffle and are never sorted. If there are
    too many ranges to broadcast, ``salt_col`` distributes large groups across tasks.
    """
    values_df = table.select(
        struct(*keys).alias("group"),
        col(value_col).alias("x"),
        col(salt_col).alias("spread"),
    )
    values_df = values_df.where("abs(x) < double('inf')")
    signed_bin_sql = f"coalesce(bigint(sign(x)) * floor((ln(abs(x)) + {_LOG_SHIFT}) * {BINS_PER_POWER_OF_E}), 0)"
    binned_df = values_df.selectExpr(
        "group", "x", f"{signed_bin_sql} as bin", "double(null) as rank"
    )
    pass_results = []
    while True:
        pass_results.append(checkpoint_dataframe(_locate_rank_by_group(binned_df, q)))
        unresolved_df = pass_results[-1].where("quantile is null").drop("quantile")
        if unresolved_df.isEmpty():
            return (
                reduce(DataFrame.union, pass_results)
                .where("quantile is not null")
                .select("group.*", "quantile")
            )
        in_range_df = lookup_join(values_df, unresolved_df, ["group"], "spread").where(
            "x between low and high"
        )
        binned_df = in_range_df.selectExpr(
            "group",
            "x",
            f"floor((x - low) / (high - low) * {BINS_PER_REFINEMENT}) as bin",
            "rank",
        )


def _locate_rank_by_group(binned_df: DataFrame, q: float) -> DataFrame:
    """Find the bin containing each group's target rank.

    Returns the bin's ``low`` and ``high``, the ``rank`` within it, and the ``quantile`` if resolved.
    A group's histogram is bounded in size, so a single task can safely process it.
    """
    histogram_df = binned_df.groupBy("group", "bin").agg(
        count("*").alias("n"),
        F.min("x").alias("low"),
        F.max("x").alias("high"),
        F.max("rank").alias("rank"),
    )
    over_clause = "over (partition by group order by bin)"
    target_rank_sql = (
        f"coalesce(rank, {sql_double(q)} * (sum(n) over (partition by group) - 1))"
    )
    rank_sql = f"{target_rank_sql} - (sum(n) {over_clause} - n) as rank"
    next_low_sql = f"lead(low) {over_clause} as next_low"
    target_bins_df = histogram_df.selectExpr(
        "group", "n", "low", "high", rank_sql, next_low_sql
    ).where("rank >= 0 and rank < n")
    quantile_sql = "case when rank > n - 1 then high + (next_low - high) * (rank - (n - 1)) when low = high then low end"
    return target_bins_df.selectExpr(
        "group", "low", "high", "rank", f"{quantile_sql} as quantile"
    )


@dataclass(frozen=True)
class _Bin:
    """A value range containing the quantile, and the quantile's rank within that range."""

    low: float
    high: float
    rank: float

    def zoomed(self, value_sql: str) -> str:
        """Return SQL that assigns a value to an equal-width sub-bin of this range, or null if out of range."""
        low = sql_double(self.low)
        high = sql_double(self.high)
        fraction_sql = f"({value_sql} - {low}) / ({high} - {low})"
        return f"if({value_sql} between {low} and {high}, floor({fraction_sql} * {BINS_PER_REFINEMENT}), null)"


def _log_bin_sql(value_sql: str) -> str:
    return f"if({value_sql} > 0 and {value_sql} < double('inf'), floor(ln({value_sql}) * {BINS_PER_POWER_OF_E}), null)"


def _compute_histograms(
    table: DataFrame, bin_exprs: Mapping[str, str]
) -> dict[str, pd.DataFrame]:
    """Return each column's non-empty bins in order, with their count (``values``), ``low`` and ``high``."""
    names = list(bin_exprs)
    stack_args = ", ".join(
        f"{index}, {bin_exprs[name]}, double({quoted(name)})"
        for index, name in enumerate(names)
    )
    binned_df = table.selectExpr(
        f"stack({len(names)}, {stack_args}) as (source, bin, value)"
    ).where("bin is not null")
    histogram_df = binned_df.groupBy("source", "bin").agg(
        count("*").alias("values"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    bins = histogram_df.toArrow().to_pandas().sort_values("bin")
    return {names[index]: histogram for index, histogram in bins.groupby("source")}


def _locate_rank(histogram: pd.DataFrame, rank: float) -> float | _Bin:
    """Return the value at a fractional rank if the histogram determines it, otherwise the bin to refine."""
    counts, lows, highs = (
        histogram[name].tolist() for name in ("values", "low", "high")
    )
    cumulative_counts = np.cumsum(counts)
    lower_bin, upper_bin = np.searchsorted(
        cumulative_counts, [math.floor(rank), math.ceil(rank)], side="right"
    )
    if lower_bin != upper_bin:
        return highs[lower_bin] + (lows[upper_bin] - highs[lower_bin]) * float(rank % 1)
    if lows[lower_bin] == highs[lower_bin]:
        return lows[lower_bin]
    return _Bin(
        lows[lower_bin],
        highs[lower_bin],
        float(rank - (cumulative_counts[lower_bin] - counts[lower_bin])),
    )
