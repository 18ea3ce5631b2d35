"""Leave-one-group-out cross-validation of ridge regression, using one aggregation for any number of groups.

Sums of products are sufficient statistics for a ridge model and its errors. Spark computes them per group, regardless
of group size. Each fold is fitted from the sums of all other groups and evaluated from the sums of the held-out group,
so no model is fitted on raw rows and the data is not rescanned for each fold.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, lit, pmod

from obscube.cluster import checkpoint_dataframe
from obscube.functions.columns import quoted, sql_double

GROUPS_PER_TASK = 50_000

# Maps each summary statistic to its merge function and identity value.
_AGGREGATORS = {
    "sums": (np.add, 0.0),
    "lows": (np.minimum, np.inf),
    "highs": (np.maximum, -np.inf),
}
_METRICS_SCHEMA = (
    "samples long, fitted_rows long, bias double, rmse double, constant_rmse double"
)


def leave_groups_out(
    rows: DataFrame, group: str, features: Sequence[str], label: str, penalty: float
) -> DataFrame:
    """Hold out each ``group`` value, including null, and evaluate the ``fit_ridge`` model trained on all other rows.

    ``samples`` counts the held-out rows and ``fitted_rows`` the training rows; both exclude rows with missing values.
    ``bias`` is the mean of prediction minus label and ``rmse`` its root mean square. ``constant_rmse`` is the RMSE of
    predicting the mean training label. These three metrics are null if there is no other group.
    """
    group_stats = checkpoint_dataframe(
        _summarize_groups(rows, group, [*features, label])
    )
    n_buckets = max(math.ceil(group_stats.count() / GROUPS_PER_TASK), 1)
    by_bucket = group_stats.withColumn(
        "bucket", pmod(F.hash("key"), lit(n_buckets))
    ).groupBy("bucket")
    totals = by_bucket.applyInArrow(
        _merge_summaries,
        ", ".join(["bucket int", *(f"{n} array<double>" for n in _AGGREGATORS)]),
    )
    totals = totals.toArrow()

    def evaluate_bucket(bucket_stats: pa.Table) -> pa.Table:
        is_other_bucket = (
            totals["bucket"].to_numpy() != bucket_stats["bucket"][0].as_py()
        )
        train_stats = {}
        for name, (merge, identity) in _AGGREGATORS.items():
            other_total = merge.reduce(
                _to_matrix(totals[name])[is_other_bucket], initial=identity
            )
            train_stats[name] = merge(
                _aggregate_leave_one_out(
                    _to_matrix(bucket_stats[name]), merge, identity
                ),
                other_total,
            )
        return _compute_fold_metrics(
            bucket_stats,
            train_stats["sums"],
            (train_stats["lows"] < train_stats["highs"])[:, :-1],
            penalty,
        )

    return by_bucket.applyInArrow(
        evaluate_bucket, f"key {group_stats.dtypes[0][1]}, {_METRICS_SCHEMA}"
    ).withColumnRenamed("key", group)


def _summarize_groups(rows: DataFrame, group: str, names: Sequence[str]) -> DataFrame:
    """Compute, per ``key``, each column's min and max and the ``sums`` of pairwise products of 1 and the centred columns."""
    columns = [f"_{index}" for index in range(len(names))]
    cast_exprs = (
        f"double({quoted(name)}) as {alias}" for name, alias in zip(names, columns)
    )
    complete_df = checkpoint_dataframe(
        rows.selectExpr(f"{quoted(group)} as key", *cast_exprs).dropna(subset=columns)
    )
    # Centre the columns to avoid losing precision when computing variances.
    means = complete_df.selectExpr(
        *(f"coalesce(avg({name}), 0)" for name in columns)
    ).first()
    terms = [
        "1d",
        *(f"({name} - {sql_double(mean)})" for name, mean in zip(columns, means)),
    ]
    agg_exprs = {
        "sums": (
            f"sum({terms[i]} * {terms[j]})"
            for i, j in zip(*np.triu_indices(len(terms)))
        ),
        "lows": (f"min({name})" for name in columns),
        "highs": (f"max({name})" for name in columns),
    }
    return complete_df.groupBy("key").agg(
        *(array(*map(expr, exprs)).alias(name) for name, exprs in agg_exprs.items())
    )


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def _merge_summaries(group_stats: pa.Table) -> pa.Table:
    merged = {
        name: [merge.reduce(_to_matrix(group_stats[name]))]
        for name, (merge, _) in _AGGREGATORS.items()
    }
    return pa.table({"bucket": group_stats["bucket"][:1]} | merged)


def _aggregate_leave_one_out(
    rows: np.ndarray, merge: np.ufunc, nothing: float
) -> np.ndarray:
    """For each row, merge all other rows using prefix and suffix scans. Subtracting from a total would lose precision."""
    padded = np.pad(rows, [(1, 1), (0, 0)], constant_values=nothing)
    return merge(
        merge.accumulate(padded)[:-2], merge.accumulate(padded[::-1])[::-1][2:]
    )


def _counts_and_moments(
    sums: np.ndarray, n_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Convert upper-triangular sums of products to row counts and full second-moment matrices."""
    row_indices, col_indices = np.triu_indices(n_terms)
    moments = np.zeros((len(sums), n_terms, n_terms))
    moments[:, row_indices, col_indices] = moments[:, col_indices, row_indices] = (
        sums / np.maximum(sums[:, :1], 1)
    )
    return sums[:, 0].astype(np.int64), moments


def _compute_fold_metrics(
    group_stats: pa.Table,
    train_sums: np.ndarray,
    has_variance: np.ndarray,
    penalty: float,
) -> pa.Table:
    """Fit and evaluate all folds at once. A row's error is a linear combination of 1, its features and its label."""
    n_features = has_variance.shape[1]
    test_counts, test_moments = _counts_and_moments(
        _to_matrix(group_stats["sums"]), n_features + 2
    )
    train_counts, train_moments = _counts_and_moments(train_sums, n_features + 2)
    means = train_moments[:, 0, 1:]
    covariance = train_moments[:, 1:, 1:] - means[:, :, None] * means[:, None]
    stddevs = (
        np.sqrt(np.diagonal(covariance, axis1=1, axis2=2)[:, :-1].clip(0))
        * has_variance
    )
    scale = np.divide(1, stddevs, out=np.zeros_like(stddevs), where=stddevs > 0)
    normal_matrix = covariance[:, :-1, :-1] * scale[:, :, None] * scale[
        :, None
    ] + penalty * np.eye(n_features)
    slopes = scale * np.einsum(
        "gij,gj->gi",
        np.linalg.pinv(normal_matrix, hermitian=True),
        covariance[:, :-1, -1] * scale,
    )

    def compute_bias_and_rmse(weights: np.ndarray) -> list[pa.Array]:
        coefs = np.c_[
            means[:, -1] - (weights * means[:, :-1]).sum(axis=1),
            weights,
            -np.ones(len(weights)),
        ]
        mean_error = np.einsum("gi,gi->g", coefs, test_moments[:, 0])
        mse = np.einsum("gi,gij,gj->g", coefs, test_moments, coefs)
        return [
            pa.array(values, mask=train_counts == 0)
            for values in (mean_error, np.sqrt(mse.clip(0)))
        ]

    (bias, rmse), (_, constant_rmse) = compute_bias_and_rmse(
        slopes
    ), compute_bias_and_rmse(0 * slopes)
    counts = {
        "key": group_stats["key"],
        "samples": test_counts,
        "fitted_rows": train_counts,
    }
    return pa.table(
        counts | {"bias": bias, "rmse": rmse, "constant_rmse": constant_rmse}
    )
