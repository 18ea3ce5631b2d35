"""Binary classification of blooms from window features."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, expr, lit

from obscube.functions.columns import get_channel_columns, quoted

# Window phases, defined by the lag in days from the midpoint, when the sample was taken.
_PHASES = {"before": "lag < -2", "around": "lag between -2 and 2", "after": "lag > 2"}


def phase_means(windows: DataFrame) -> DataFrame:
    """Compute each channel's mean ``before``, ``around`` and ``after`` the midpoint of each window.

    Blooms are short, so the whole-window mean dilutes the signal. A fully clouded phase falls back to that mean.
    """
    channels = get_channel_columns(windows)
    daily_df = windows.groupBy("id", "time").agg(
        *(expr(f"avg({name}) as {name}") for name in map(quoted, channels))
    )
    day = expr("unix_date(date(time))")
    id_window = Window.partitionBy("id")
    daily_df = daily_df.withColumn(
        "lag", day - (F.min(day).over(id_window) + F.max(day).over(id_window)) / 2
    )
    mean_exprs = [
        expr(
            f"coalesce(avg(if({condition}, {quoted(name)}, null)), avg({quoted(name)}))"
        ).alias(f"{name}_{phase}")
        for name in channels
        for phase, condition in _PHASES.items()
    ]
    return daily_df.groupBy("id").agg(*mean_exprs)


def score_blooms(
    train_df: DataFrame,
    test_df: DataFrame,
    features: list[str],
    penalty: float = 0.02,
    max_iterations: int = 1000,
) -> DataFrame:
    """Train on the ``is_bloom`` column of ``train_df`` and add a bloom ``probability`` column to ``test_df``.

    The model is a logistic regression with an elastic-net penalty. Missing features are imputed with the training
    mean, so every sample gets a score. If the training data has only one class, all get the smoothed bloom rate.
    Raises ``RuntimeError`` if the fit has not converged before ``max_iterations``.
    """
    names = list(map(quoted, features))
    n_samples, n_blooms, *means = train_df.selectExpr(
        "count(*)", "count_if(is_bloom)", *(f"avg({n})" for n in names)
    ).first()
    if n_blooms in (0, n_samples):
        return test_df.withColumn("probability", lit((n_blooms + 1) / (n_samples + 2)))
    vector = array_to_vector(
        array(*(coalesce(name, lit(mean or 0.0)) for name, mean in zip(names, means)))
    )
    examples = train_df.select(
        vector.alias("features"), col("is_bloom").cast("double").alias("label")
    )
    model = LogisticRegression(
        regParam=penalty, elasticNetParam=0.5, maxIter=max_iterations, tol=1e-4
    ).fit(examples)
    if model.summary.totalIterations >= max_iterations:
        raise RuntimeError(
            f"the bloom model did not converge in {max_iterations} iterations"
        )
    scored_df = model.transform(test_df.withColumn("features", vector))
    return scored_df.select(
        *map(quoted, test_df.columns),
        vector_to_array(col("probability"))[1].alias("probability"),
    )
