"""Ridge regression on standardised features, solved in closed form from a single aggregation."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from obscube.functions.columns import column, quoted

INTERCEPT = "intercept"

_MODEL_SCHEMA = pa.schema(
    {
        "term": pa.string(),
        "weight": pa.float64(),
        "feature_mean": pa.float64(),
        "feature_sd": pa.float64(),
        "training_rows": pa.int64(),
    }
)


def fit_ridge(
    df: DataFrame, features: Sequence[str], label: str, penalty: float
) -> DataFrame:
    """Fit a ridge model and return one row per ``term``, or an empty DataFrame if there are no complete rows.

    Minimises the mean squared error plus ``penalty`` times the sum of the squared weights. The
    intercept is not penalised, and constant features get zero weight. Spark computes the means and
    covariances, and only that small matrix is collected to the driver.
    """
    names = [quoted(name) for name in (*features, label)]
    upper_indices = np.triu_indices(len(names))
    stats = (
        df.dropna(subset=names)
        .selectExpr(
            "count(*) as rows",
            f"array({', '.join(f'avg({name})' for name in names)}) as means",
            f"array({', '.join(f'min({name}) < max({name})' for name in names[:-1])}) as varies",
            f"array({', '.join(f'covar_pop({names[i]}, {names[j]})' for i, j in zip(*upper_indices))}) as covariances",
        )
        .first()
    )

    terms = []
    if stats.rows > 0:
        covariance = np.zeros((len(names), len(names)))
        covariance[upper_indices] = covariance.T[upper_indices] = stats.covariances
        stddevs = np.sqrt(np.diag(covariance)[:-1]) * stats.varies
        scale = np.divide(1, stddevs, out=np.zeros_like(stddevs), where=stddevs > 0)
        normal_matrix = covariance[:-1, :-1] * np.outer(
            scale, scale
        ) + penalty * np.eye(len(features))
        weights = np.linalg.lstsq(normal_matrix, covariance[:-1, -1] * scale)[0]
        terms = [
            *zip(features, weights, stats.means, stddevs),
            (INTERCEPT, stats.means[-1], None, None),
        ]
    table = pa.Table.from_pylist(
        [dict(zip(_MODEL_SCHEMA.names, (*term, stats.rows))) for term in terms],
        _MODEL_SCHEMA,
    )
    return df.sparkSession.createDataFrame(table)


def ridge_prediction(model: DataFrame) -> Column:
    """Build the prediction expression over the model's feature columns. The result is null if any feature is null."""
    terms = {row.term: row for row in model.collect()}
    if not terms:
        return lit(None).cast("double")
    prediction = lit(terms.pop(INTERCEPT).weight)
    for name, term in sorted(terms.items()):
        prediction += (column(name) - term.feature_mean) * (
            term.weight / term.feature_sd if term.feature_sd else 0.0
        )
    return prediction
