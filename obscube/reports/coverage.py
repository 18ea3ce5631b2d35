"""Reports on how cloud and land cover affect data availability."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline, size

from obscube.functions.columns import get_channel_columns
from obscube.operators.masks import count_empty_steps
from obscube.operators.regrid import resample


def compute_coverage_with_model_land(
    satellite: DataFrame, model: DataFrame
) -> DataFrame:
    """Count land, cloud and clear cells per satellite window, using the land mask of a gap-free model.

    Using the model's mask avoids misclassifying persistent cloud as land. Both products are aggregated
    over time first, so the mask is resampled once per location rather than once per time step.
    """
    locations = count_empty_steps(satellite, get_channel_columns(satellite))
    water_mask = count_empty_steps(model, get_channel_columns(model)).selectExpr(
        "id", "lat", "lon", "0 as time", "if(empty < steps, 1d, null) as water"
    )
    joined = locations.join(
        resample(water_mask, locations, "nearest"), ["id", "lat", "lon"]
    )
    counts = joined.groupBy("id").agg(
        expr("sum(if(water is null, steps, 0)) as land_cells"),
        expr("sum(if(water is null, 0, empty)) as cloud_cells"),
        expr("sum(if(water is null, 0, steps - empty)) as clear_cells"),
    )
    return counts.withColumn(
        "ratio", expr("try_divide(clear_cells, clear_cells + cloud_cells)")
    )


def count_land_patterns(
    windows: DataFrame, channels: Sequence[str], by: str
) -> DataFrame:
    """Count the distinct land masks across each station's windows. A stable mask has one pattern.

    Each window is aggregated to its pattern before counting, so a station with many windows never has
    all of its data collected into one group.
    """
    locations = count_empty_steps(
        windows.where(col(by).isNotNull()), channels, (by, "id")
    )
    per_window = locations.groupBy(by, "id").agg(
        expr("sort_array(collect_set(lat)) as lats"),
        expr("sort_array(collect_set(lon)) as lons"),
        expr(
            "sort_array(collect_list(if(empty = steps, struct(lat, lon), null))) as land"
        ),
    )
    ranks = expr(
        "transform(land, c -> array(array_position(lats, c.lat), array_position(lons, c.lon)))"
    )
    patterns = per_window.select(
        by,
        size("lats").alias("n_lat"),
        size("lons").alias("n_lon"),
        ranks.alias("land"),
    )
    pattern_counts = patterns.groupBy(*patterns.columns).count()
    return pattern_counts.groupBy(by).agg(
        F.sum("count").alias("windows"),
        count("*").alias("patterns"),
        F.max("count").alias("top_pattern_windows"),
    )


def compute_coverage_bias(
    coverage: DataFrame,
    raw: DataFrame,
    transformed: DataFrame,
    threshold_pcts: Sequence[int],
) -> DataFrame:
    """Compute the effect of each coverage threshold on sample size and target distribution.

    ``coverage`` comes from ``water_coverage``; ``raw`` and ``transformed`` have ``id`` and ``target`` columns.
    All thresholds are evaluated in one aggregation, so each gets a row even if there are no candidates.
    """
    candidates = coverage.join(
        raw.selectExpr("id", "target = 0 as is_zero"), "id"
    ).join(transformed, "id")
    threshold_aggs = []
    for pct in threshold_pcts:
        is_kept = f"(water_cells > 0 and 100 * clear_cells >= {pct} * water_cells)"
        threshold_aggs.append(
            f"struct({pct} as threshold_pct, count_if({is_kept}) as kept, count_if(not {is_kept}) as dropped, "
            f"avg(if({is_kept}, target, null)) as mean_log_target, avg(if({is_kept}, int(is_zero), null)) as zero_share)"
        )
    return candidates.selectExpr(
        f"array({', '.join(threshold_aggs)}) as outcomes"
    ).select(inline("outcomes"))
