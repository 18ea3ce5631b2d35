"""Tests for the baseline models against reference implementations and held-out samples."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from obscube.models import cross_validation, cube_network
from obscube.models.blooms import score_blooms
from obscube.models.ridge import fit_ridge, ridge_prediction
from obscube.models.water_types import water_types
from obscube.queries import (
    models,
    models_sql,
    observations_sql,
    reports_sql,
    targets_sql,
)
from tests.builders import configured, make_df, collect_column, collect_tuples
from tests.comparison import run_sql


def to_pandas_by_id(table):
    return (
        (table if isinstance(table, pa.Table) else table.toArrow())
        .to_pandas()
        .set_index("id")
        .sort_index()
    )


def fit_reference_ridge(data_dir):
    """Fit ridge by augmented least squares; return intercept, weights, means, standard deviations and row count."""
    features = to_pandas_by_id(run_sql(models_sql.SAMPLE_FEATURES, data_dir)).dropna()
    label = to_pandas_by_id(run_sql(targets_sql.LOG_TARGET, data_dir)).target[
        features.index
    ]
    means = features.mean()
    stddevs = features.std(ddof=0)
    num_rows = len(features)
    penalties = [np.zeros((5, 1)), np.sqrt(0.01 * num_rows) * np.eye(5)]
    design_matrix = np.block(
        [[np.ones((num_rows, 1)), (features - means) / stddevs], penalties]
    )
    intercept, *weights = np.linalg.lstsq(design_matrix, np.r_[label, np.zeros(5)])[0]
    return intercept, weights, means, stddevs, num_rows


def test_ridge_model_and_predictions_match_reference(spark, awkward_dir):
    intercept, weights, means, stddevs, num_rows = fit_reference_ridge(awkward_dir)
    model = (
        models.fit_target_regression(spark, awkward_dir).toPandas().set_index("term")
    )
    model = model.loc[[*means.index, "intercept"]]
    np.testing.assert_allclose(
        model,
        np.c_[
            [*weights, intercept], [*means, np.nan], [*stddevs, np.nan], [num_rows] * 6
        ],
    )

    points = to_pandas_by_id(run_sql(models_sql.POINT_FEATURES, awkward_dir))
    expected = intercept + ((points - means) / stddevs) @ weights
    predictions = to_pandas_by_id(models.predict_unmeasured_points(spark, awkward_dir))
    assert list(predictions.index) == list(
        points.index
    ) and 0 < expected.isna().sum() < len(expected)
    np.testing.assert_allclose(predictions, np.c_[expected, np.exp(expected)])


def test_grid_cell_predictions_match_reference(spark, awkward_dir):
    intercept, weights, means, stddevs, _ = fit_reference_ridge(awkward_dir)
    cells, features = (
        to_pandas_by_id(run_sql(sql, awkward_dir))
        for sql in (models_sql.GRID_CELLS, models_sql.CELL_FEATURES)
    )
    expected = cells.assign(
        log_prediction=intercept + ((features - means) / stddevs) @ weights
    )
    assert 0 < expected.log_prediction.count() < len(expected)
    actual = (
        models.map_target_over_grid(spark, awkward_dir)
        .toArrow()
        .to_pandas()
        .sort_values(list(cells))
    )
    pd.testing.assert_frame_equal(
        actual.reset_index(drop=True), expected.reset_index(drop=True)
    )


def compute_reference_cv_errors(samples, penalty):
    """Compute the expected ``leave_groups_out`` rows from a pandas DataFrame of ``group``, features and ``label``."""
    errors = []
    for group, test in samples.groupby("group"):
        train = samples[samples.group != group]
        train_features, test_features = (
            split.drop(columns=["group", "label"]) for split in (train, test)
        )
        train_features = train_features.loc[:, train_features.nunique() > 1]
        x_train, x_test = (
            (split[train_features.columns] - train_features.mean())
            / train_features.std(ddof=0)
            for split in (train_features, test_features)
        )
        weights = np.linalg.solve(
            x_train.T @ x_train / len(x_train) + penalty * np.eye(x_train.shape[1]),
            x_train.T @ train.label / len(x_train),
        )
        baseline_error = train.label.mean() - test.label
        error = baseline_error + x_test @ weights
        rmses = np.sqrt(np.square([error, baseline_error]).mean(axis=1))
        errors.append([group, len(test), len(train), error.mean(), *rmses])
    return errors


def test_leave_one_station_out_errors_match_reference(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    samples = to_pandas_by_id(run_sql(models_sql.SAMPLE_FEATURES, data_dir)).dropna()
    samples["label"] = to_pandas_by_id(run_sql(targets_sql.LOG_TARGET, data_dir)).target
    samples["group"] = to_pandas_by_id(
        run_sql(observations_sql.STANDARD_OBSERVATIONS, data_dir)
    ).station_id.fillna(-1)
    actual = models.cross_validate_by_station(spark, data_dir).fillna(
        -1, ["station_id"]
    )
    np.testing.assert_allclose(
        collect_tuples(actual), compute_reference_cv_errors(samples, 0.01), atol=1e-8
    )


def test_cross_validation_across_tasks_with_feature_varying_in_one_group(
    spark, monkeypatch
):
    monkeypatch.setattr(cross_validation, "GROUPS_PER_TASK", 4)
    rng = np.random.default_rng(5)
    groups = np.r_[np.zeros(60, int), np.arange(120) % 30 + 1]
    features = {
        "x": 1e6 + rng.normal(size=180),
        "local": np.where(groups == 7, rng.normal(size=180) * 1e3, 0.1),
    }
    samples = pd.DataFrame(
        {
            "group": groups,
            **features,
            "label": features["x"] - 1e6 + rng.normal(size=180),
        }
    )
    incomplete_row = (99, 1, None, 1)
    table = make_df(
        spark,
        "group long, x double, local double, label double",
        [*samples.itertuples(False), incomplete_row],
    )
    actual = cross_validation.leave_groups_out(
        table, "group", list(features), "label", 0.01
    )
    np.testing.assert_allclose(
        collect_tuples(actual), compute_reference_cv_errors(samples, 0.01), atol=1e-6
    )
    for predicate, expected in [
        ("group = 7", [(7, 4, 0, None, None, None)]),
        ("group = 99", []),
    ]:
        assert (
            collect_tuples(
                cross_validation.leave_groups_out(
                    table.where(predicate), "group", ["local"], "label", 1
                )
            )
            == expected
        )


def test_ridge_handles_constant_feature_and_empty_training_set(spark):
    samples = make_df(
        spark,
        "x double, c double, y double",
        [(x, 0.1, 2 * x + 1) for x in range(7)] + [(None, 0.1, 99)],
    )
    model = fit_ridge(samples, ["x", "c"], "y", penalty=0)
    assert collect_column(model, "weight", "term") == pytest.approx([0, 7, 4])
    predictions = samples.withColumn("p", ridge_prediction(model))
    assert collect_column(predictions, "p", "y") == pytest.approx(
        [1, 3, 5, 7, 9, 11, 13, None]
    )
    assert (
        samples.select(
            ridge_prediction(fit_ridge(samples.limit(0), ["x"], "y", 0.01))
        ).first()[0]
        is None
    )


@pytest.mark.parametrize(("scale", "least"), [("sf0.01", 0.7), ("sf0.1", 0.8)])
def test_bloom_classifier_meets_minimum_held_out_auc(spark, data_root, scale, least):
    scored = to_pandas_by_id(models.classify_blooms(spark, f"{data_root}/{scale}"))
    positives = scored.is_bloom.sum()
    negatives = (~scored.is_bloom).sum()
    area_under_roc = (
        scored.probability.rank()[scored.is_bloom].sum()
        - positives * (positives + 1) / 2
    ) / (positives * negatives)
    assert scored.probability.between(0, 1).all() and area_under_roc >= least


def test_bloom_classifier_scores_every_held_out_sample_with_a_window(
    spark, awkward_dir
):
    samples = to_pandas_by_id(
        run_sql(observations_sql.STANDARD_OBSERVATIONS, awkward_dir)
    )
    window_ids = run_sql("SELECT DISTINCT id FROM colour_windows", awkward_dir)[
        "id"
    ].to_pylist()
    held_out = samples[
        (samples.time >= pd.Timestamp(models.TRAINING_CUTOFF))
        & samples.index.isin(window_ids)
    ]
    scored = to_pandas_by_id(models.classify_blooms(spark, awkward_dir))
    assert (
        scored.is_bloom.to_dict() == (held_out.target >= 10_000).to_dict()
        and scored.probability.between(0, 1).all()
    )


def test_single_class_or_empty_training_set_produces_constant_score(spark):
    samples = make_df(
        spark, "is_bloom boolean, x double", [(False, 1.0), (False, None)]
    )
    assert collect_column(score_blooms(samples, samples, ["x"]), "probability") == [
        0.25,
        0.25,
    ]
    assert collect_column(
        score_blooms(samples.limit(0), samples, ["x"]), "probability"
    ) == [0.5, 0.5]


def test_raises_when_fit_does_not_converge(spark):
    points = [(n, n % 3 == 0 or n > 40, n**3, n % 3) for n in range(60)]
    samples = make_df(spark, "id long, is_bloom boolean, a double, b double", points)
    with pytest.raises(RuntimeError, match="did not converge"):
        score_blooms(samples, samples, ["a", "b"], max_iterations=1)
    with pytest.raises(RuntimeError, match="did not settle"):
        water_types(samples, ["a", "b"], order_by="a", max_iterations=2)


def test_water_type_clustering_converges_and_outperforms_quartile_binning(
    spark, data_root
):
    points = to_pandas_by_id(
        run_sql(reports_sql.WINDOW_FEATURES, f"{data_root}/sf0.01")
    )[models.BAND_MEANS].dropna()
    assignments = to_pandas_by_id(
        models.cluster_water_types(spark, f"{data_root}/sf0.01")
    )
    centroids = points.groupby(assignments.water_type).mean()
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(assignments.index) == list(points.index)
    assert (
        list(centroids.index) == [0, 1, 2, 3]
        and centroids.mean_rrs443.is_monotonic_increasing
    )
    np.testing.assert_allclose(
        assignments.distance, distances[range(len(points)), assignments.water_type]
    )
    assert (distances.argmin(axis=1) == assignments.water_type).mean() >= 0.99
    quartile_centroids = points.groupby(
        pd.qcut(points.mean_rrs443, 4, labels=False)
    ).transform("mean")
    assert (assignments.distance**2).sum() < (
        (points - quartile_centroids) ** 2
    ).to_numpy().sum()


@pytest.mark.parametrize(
    ("points", "expected"),
    [
        ([], []),
        ([(0.1, 0.7)] * 3, [0, 0, 0]),
        ([(0.1, 0.7)] * 9 + [(0.3, 0.7), (0.3, None)], [0] * 9 + [1]),
        ([(1, b) for b in (0, 0, 10, 20, 30, 30)], [0, 0, 1, 2, 3, 3]),
    ],
    ids=["none", "all equal", "two distinct", "equal in the ordering band"],
)
def test_cluster_count_is_limited_by_distinct_points(spark, points, expected):
    spectra = make_df(
        spark,
        "id long, a double, b double",
        [(n, *point) for n, point in enumerate(points)],
    )
    assert (
        collect_column(
            water_types(spectra, ["a", "b"], order_by="a"), "water_type", "id"
        )
        == expected
    )


def test_network_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    architecture = cube_network.Architecture((4, 2, 3, 2), meta_size=2)
    inputs = {
        "features": list(rng.normal(size=(5, 48))),
        "meta": list(rng.normal(size=(5, 2))),
    }
    batch = pa.record_batch(inputs | {"target": rng.normal(size=5)})
    weights = architecture.initial_weights(seed=1)

    def loss(params):
        return (
            np.sum(
                (architecture.evaluate(params, batch) - batch["target"].to_numpy()) ** 2
            )
            / 2
        )

    numerical_gradient = [
        (loss(weights + step) - loss(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(len(weights))
    ]
    np.testing.assert_allclose(
        architecture.evaluate(weights, batch, learn=True), numerical_gradient, atol=1e-7
    )


def make_gradient_cubes(spark, num_samples):
    """Build cubes, metadata and a target that depends on each cube's south-to-north gradient."""
    cells = spark.range(num_samples * 32).selectExpr(
        "id div 32 as id",
        "int(id div 8 % 4) as lat_i",
        "int(id div 2 % 4) as lon_i",
        "int(id % 2) as time_i",
    )
    cube = cells.selectExpr(
        "*", "sin(id) * (lat_i - 1.5) + cos(7 * id) + randn(1) / 5 as v"
    )
    metadata = spark.range(num_samples).selectExpr("id", "sin(3.3 * id) as season")
    return (
        cube,
        metadata,
        metadata.selectExpr("id", "10 + 3 * sin(id) + season as target"),
    )


def test_network_is_independent_of_partition_count_and_rejects_shape_mismatch(spark):
    cube, metadata, target = make_gradient_cubes(spark, 400)
    predictions = []
    for num_partitions in (1, 8):
        spark_conf = {
            "spark.sql.files.minPartitionNum": num_partitions,
            "spark.sql.adaptive.enabled": num_partitions == 1,
        }
        with configured(spark, spark_conf):
            network = cube_network.train_cube_network(
                cube.repartition(num_partitions, "id"), metadata, target, epochs=2
            )
        predictions.append(
            collect_column(network.predict(cube, metadata), "prediction", "id")
        )
    np.testing.assert_allclose(*predictions, rtol=1e-8)
    with pytest.raises(Exception, match=r"id 7 has shape \[3, 4, 2, 1\]"):
        network.predict(cube.where("id != 7 or lat_i < 3"), metadata).collect()


def test_network_learns_spatial_pattern_not_captured_by_means(spark, run):
    cube, metadata, target = make_gradient_cubes(spark, 3600)
    cube_network.train_cube_network(cube, metadata, target.where("id < 3000")).save(
        run.dataset("network")
    )

    scores = cube_network.CubeNetwork.load(run.dataset("network")).predict(
        cube.where("id >= 3000"), metadata
    )
    held_out = to_pandas_by_id(scores.join(target, "id"))
    assert len(held_out) == 600
    assert (
        (held_out.prediction - held_out.target) ** 2
    ).mean() < 0.05 * held_out.target.var()


def test_network_outperforms_mean_baseline_and_scores_requested_points_with_cubes(
    spark, data_root
):
    scores = to_pandas_by_id(models.train_cube_network(spark, f"{data_root}/sf0.01"))
    assert list(scores.index) == list(
        to_pandas_by_id(
            run_sql(observations_sql.NUMBERED_POINTS, f"{data_root}/sf0.01")
        ).index
    )
    assert 0 < scores.log_prediction.count() < len(scores) and np.isfinite(
        scores.dropna()
    ).all(axis=None)
    assert (scores.held_out_rmse < 0.8 * scores.baseline_rmse).all()


def test_network_handles_edge_case_data(spark, awkward_dir):
    scores = to_pandas_by_id(models.train_cube_network(spark, awkward_dir))
    assert 0 < scores.log_prediction.count() < len(scores) and np.isfinite(
        scores.dropna()
    ).all(axis=None)
