"""Optical water types: k-means on the mean spectrum of each window."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, percentile_approx

from obscube.cluster import checkpoint_dataframe
from obscube.functions.columns import quoted, sql_double

# Maps each cluster id to its centre. Coordinates correspond to the columns x0, x1 and so on.
Centres = dict[int, list[float]]


def water_types(
    spectra: DataFrame,
    bands: Sequence[str],
    order_by: str,
    n_clusters: int = 4,
    tolerance: float = 0.01,
    max_iterations: int = 1000,
) -> DataFrame:
    """Return the ``water_type`` and the ``distance`` to its cluster centre for each id that has all bands.

    Types are numbered by their mean in the ``order_by`` band. Lloyd's algorithm is initialised from that
    band's quantile bins, so the result needs no seed and is never worse than that binning; Spark ML's
    k-means does not accept initial centres. Each iteration is one aggregation, and the fit converges once the
    fraction of points that would be reassigned is at most ``tolerance``. Raises ``RuntimeError`` if that takes
    more than ``max_iterations``. Returns fewer than ``n_clusters`` types only if there are fewer distinct points.
    """
    coordinates = [f"x{index}" for index in range(len(bands))]
    band_index = list(bands).index(order_by)
    points = checkpoint_dataframe(
        spectra.select("id", *map(quoted, bands)).toDF("id", *coordinates).dropna()
    )
    probabilities = [index / n_clusters for index in range(1, n_clusters + 1)]
    n_points, quantiles = points.agg(
        count("*"), percentile_approx(coordinates[band_index], probabilities)
    ).first()
    if n_points == 0:
        return points.selectExpr("id", "0 as water_type", "0d as distance")

    assignment = " + ".join(
        f"int({coordinates[band_index]} > {sql_double(quantile)})"
        for quantile in quantiles
    )
    means, _ = _cluster_means(points, assignment, assignment)
    for iteration in range(max_iterations):
        centres = _reseed_empty_clusters(points, means, n_clusters)
        new_assignment = f"{_nearest(centres)}.cluster"
        new_means, n_reassigned = _cluster_means(points, new_assignment, assignment)
        if (
            iteration > 0
            and len(centres) == len(means)
            and n_reassigned <= tolerance * n_points
        ):
            break
        assignment, means = new_assignment, new_means
    else:
        raise RuntimeError(
            f"the water types did not settle in {max_iterations} iterations"
        )

    ranked = sorted(
        means, key=lambda cluster: (means[cluster][band_index], means[cluster])
    )
    type_cases = " ".join(
        f"when {cluster} then {rank}" for rank, cluster in enumerate(ranked)
    )
    distance_cases = " ".join(
        f"when {cluster} then {_distance_sql(mean)}" for cluster, mean in means.items()
    )
    assigned_df = points.selectExpr("*", f"{assignment} as cluster")
    return assigned_df.selectExpr(
        "id",
        f"case cluster {type_cases} end as water_type",
        f"case cluster {distance_cases} end as distance",
    )


def _distance_sql(centre: Sequence[float]) -> str:
    return f"sqrt({' + '.join(f'pow(x{index} - {sql_double(value)}, 2)' for index, value in enumerate(centre))})"


def _nearest(centres: Centres) -> str:
    """Build SQL for a struct of the ``distance`` to the nearest centre and that centre's ``cluster``."""
    candidates = (
        f"struct({_distance_sql(centre)} as distance, {cluster} as cluster)"
        for cluster, centre in centres.items()
    )
    return f"array_min(array({', '.join(candidates)}))"


def _cluster_means(
    points: DataFrame, assignment: str, previous_assignment: str
) -> tuple[Centres, int]:
    """Return the mean of each non-empty cluster and the number of reassigned points."""
    assigned_df = points.selectExpr(
        "*", f"{assignment} as cluster", f"{previous_assignment} as previous"
    )
    mean_expr = expr(
        f"array({', '.join(f'avg({name})' for name in points.columns[1:])}) as mean"
    )
    rows = (
        assigned_df.groupBy("cluster")
        .agg(mean_expr, expr("count_if(cluster != previous) as moved"))
        .collect()
    )
    return {row.cluster: row.mean for row in rows}, sum(row.moved for row in rows)


def _reseed_empty_clusters(
    points: DataFrame, means: Centres, n_clusters: int
) -> Centres:
    """Reseed each empty cluster with the point farthest from its nearest centre, unless all points lie on a centre."""
    centres = dict(means)
    for cluster in sorted(set(range(n_clusters)) - set(means)):
        farthest_expr = f"max(struct({_nearest(centres)}.distance, {', '.join(points.columns[1:])}))"
        distance, *point = points.selectExpr(farthest_expr).first()[0]
        # The mean of identical points can differ from them due to floating-point rounding.
        if distance <= 1e-12 * math.hypot(*point):
            break
        centres[cluster] = point
    return centres
