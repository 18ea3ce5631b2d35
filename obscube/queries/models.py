"""Jobs that train baseline models and generate predictions."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import array, col, exp, lit, when, xxhash64

from obscube.cluster import checkpoint_dataframe, run_concurrently, materialized
from obscube.functions.calendar import time_literal
from obscube.functions.columns import AXES, CLOUD_MASK, LAND_MASK
from obscube.models import blooms, cube_network, ridge
from obscube.models.cross_validation import leave_groups_out
from obscube.models.water_types import water_types
from obscube.operators.anchors import (
    snap_to_grid,
    count_window_shapes,
    most_common_shape,
)
from obscube.operators.blocks import generate_blocks
from obscube.operators.channels import take_logarithms
from obscube.operators.cutting import match_observations
from obscube.operators.grids import Grid
from obscube.operators.groups import pair_cubes
from obscube.operators.moving_means import moving_means
from obscube.operators.windows import unpack_windows
from obscube.plans import stages
from obscube.plans.run_folder import RunFolder
from obscube.queries.catalog import (
    COARSE_WINDOW,
    COLOUR,
    FINE_WINDOW,
    LOG_TARGET,
    MODEL,
    NUTRIENTS,
    PHYSICS,
    REFLECTANCE,
    Catalog,
    build_log_target,
    create_run,
)
from obscube.reports.validation import collocate
from obscube.reports.windows import compute_window_features
from obscube.specs import META, TARGET, ChannelSpec, DatasetSpec, RegridSpec

BAND_MEANS = [f"mean_{band}" for band in REFLECTANCE.variables]
REGRESSION_FEATURES = [*BAND_MEANS, "no3", "sst"]
RIDGE_PENALTY = 0.01
HOLDOUT_FRACTION = 0.2

# Samples with at least this many cells per litre are blooms. The classifier trains on samples before the cutoff.
BLOOM_COUNT_THRESHOLD = 10_000
TRAINING_CUTOFF = "2025-01-15 00:00:00"


def fit_target_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a ridge regression of the log target on mean reflectance, nitrate and temperature."""
    samples, *grids = Catalog(spark, data_dir).samples_and_grids(
        REFLECTANCE, NUTRIENTS, PHYSICS
    )
    return _fit_and_save_regression(create_run(spark), samples, grids)


def cross_validate_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ridge model's leave-one-station-out cross-validation errors. Ship samples form one group."""
    catalog = Catalog(spark, data_dir)
    samples, *grids = catalog.samples_and_grids(
        REFLECTANCE, NUTRIENTS, PHYSICS, extras=("station_id",)
    )
    training_df = _build_training_data(samples, grids).join(
        samples.select("id", "station_id"), "id"
    )
    return leave_groups_out(
        training_df, "station_id", REGRESSION_FEATURES, TARGET, RIDGE_PENALTY
    )


def predict_unmeasured_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each requested point with the saved ridge model. The prediction is null if a feature is missing."""
    catalog = Catalog(spark, data_dir)
    run = create_run(spark)
    (samples, *grids), points = run_concurrently(
        spark,
        lambda: catalog.samples_and_grids(REFLECTANCE, NUTRIENTS, PHYSICS),
        catalog.requests,
    )
    model, features = run_concurrently(
        spark,
        lambda: _fit_and_save_regression(run, samples, grids),
        lambda: _build_regression_features(points, grids),
    )
    predictions = features.select(
        "id", ridge.ridge_prediction(model).alias("log_prediction")
    )
    return _save_predictions(run, predictions)


def map_target_over_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the ridge model's log-scale predictions for each satellite grid cell and day as a gridded product.

    Each cell uses the same features as a sample at that location. The prediction is null if a feature is missing
    or the cell's window shape differs from that of the training windows.
    """
    catalog = Catalog(spark, data_dir)
    run = create_run(spark)
    samples, reflectance, *model_grids = catalog.samples_and_grids(
        REFLECTANCE, NUTRIENTS, PHYSICS
    )
    model, training_shape, band_means, collocated_df = run_concurrently(
        spark,
        lambda: _fit_and_save_regression(run, samples, [reflectance, *model_grids]),
        lambda: most_common_shape(
            count_window_shapes(
                snap_to_grid(samples, reflectance.axes, REFLECTANCE.window)
            )
        ),
        lambda: moving_means(reflectance, REFLECTANCE.window),
        lambda: collocate(generate_blocks(reflectance), model_grids),
    )
    features = unpack_windows(
        band_means.join(collocated_df.drop(*AXES).hint("merge"), "id")
    )
    prediction = when(
        array("n_lat", "n_lon") == lit(list(training_shape or (0, 0))),
        ridge.ridge_prediction(model),
    )
    target_map = run.staged("target_map")
    target_map.write(
        materialized(
            features.select("time", "lat", "lon", prediction.alias("log_prediction"))
        )
    )
    return target_map.cells.read().select("time", "lat", "lon", "log_prediction")


def classify_blooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on the fetched windows of samples before the cutoff, and predict bloom probability for the rest."""
    catalog = Catalog(spark, data_dir)
    log_colour = take_logarithms(
        catalog.windows(COLOUR), COLOUR.variables, ChannelSpec(log=True)
    )
    features = blooms.phase_means(log_colour).join(
        blooms.phase_means(catalog.windows(MODEL)), "id", "left"
    )
    labels = catalog.observations().select(
        "id",
        (col(TARGET) >= BLOOM_COUNT_THRESHOLD).alias("is_bloom"),
        (col("time") < time_literal(TRAINING_CUTOFF)).alias("known"),
    )
    samples = checkpoint_dataframe(labels.join(features, "id"))
    predictions = blooms.score_blooms(
        samples.where("known"), samples.where("not known"), features.columns[1:]
    )
    return predictions.select("id", "is_bloom", "probability")


def cluster_water_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the matched observations into four optical water types by mean reflectance spectrum."""
    samples, grid = Catalog(spark, data_dir).samples_and_grids(REFLECTANCE)
    return water_types(
        compute_window_features(match_observations(samples, grid)),
        BAND_MEANS,
        order_by="mean_rrs443",
    )


def train_cube_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a convolutional network on aligned reflectance and nutrient cubes, and score the requested points.

    The scoring cubes reuse the training run's window shapes and floors to keep the network inputs consistent.
    Every point with an id gets a row, with a null prediction if it has no cube. The network is trained on all
    samples. ``held_out_rmse`` is the log-scale error of a second network evaluated on a holdout set,
    and ``baseline_rmse`` is the corresponding error of always predicting the mean.
    """
    catalog = Catalog(spark, data_dir)
    training_run = create_run(spark)
    scoring_run = create_run(spark)
    reflectance_channels = ChannelSpec(masks=[CLOUD_MASK], fill_value=None)
    nutrient_channels = ChannelSpec(
        masks=[LAND_MASK], log=False, log1p=True, fill_value=None
    )
    products = [
        catalog.located(
            REFLECTANCE, stage=False, window=FINE_WINDOW, channels=reflectance_channels
        ),
        catalog.located(
            NUTRIENTS, stage=False, window=COARSE_WINDOW, channels=nutrient_channels
        ),
    ]
    scoring_spec = DatasetSpec(
        catalog.request_sheet(),
        products,
        regrid=RegridSpec(REFLECTANCE.name, "nearest"),
    )
    stages.build_dataset(
        training_run, replace(scoring_spec, sheet=catalog.sheet(), transform=LOG_TARGET)
    )
    metrics, _ = run_concurrently(
        spark,
        lambda: _train_network(training_run),
        lambda: stages.build_dataset(scoring_run, scoring_spec, fitted_on=training_run),
    )

    cube, metadata = _load_network_inputs(scoring_run)
    scores = cube_network.CubeNetwork.load(training_run.dataset("network")).predict(
        cube, metadata, partitioned=True
    )
    predictions = metadata.select("id").join(
        scores.toDF("id", "log_prediction"), "id", "left"
    )
    rmse_values = {
        "held_out_rmse": metrics.rmse,
        "baseline_rmse": metrics.baseline_rmse,
    }
    return _save_predictions(scoring_run, predictions).withColumns(
        {k: lit(v).cast("double") for k, v in rmse_values.items()}
    )


def _train_network(run: RunFolder) -> Row:
    """Save a network trained on all of a run's samples, and return a second network's metrics on a 20% holdout set."""
    samples = cube_network.Samples.of(
        *_load_network_inputs(run), run.dataset(TARGET).read(), partitioned=True
    )
    is_holdout = xxhash64("id") / 2.0**64 + 0.5 < HOLDOUT_FRACTION
    metrics, _ = run_concurrently(
        run.spark,
        lambda: cube_network.train_cube_network(samples.where(~is_holdout))
        .skill(samples.where(is_holdout))
        .first(),
        lambda: cube_network.train_cube_network(samples).save(run.dataset("network")),
    )
    return metrics


def _build_regression_features(points: DataFrame, grids: list[Grid]) -> DataFrame:
    reflectance, *model_grids = grids
    band_means, collocated_df = run_concurrently(
        points.sparkSession,
        lambda: compute_window_features(match_observations(points, reflectance)),
        lambda: collocate(points, model_grids),
    )
    return collocated_df.join(band_means, "id", "left").select(
        "id", *REGRESSION_FEATURES
    )


def _build_training_data(samples: DataFrame, grids: list[Grid]) -> DataFrame:
    features, target = run_concurrently(
        samples.sparkSession,
        lambda: _build_regression_features(samples, grids),
        lambda: build_log_target(samples),
    )
    return features.join(target, "id")


def _fit_and_save_regression(
    run: RunFolder, samples: DataFrame, grids: list[Grid]
) -> DataFrame:
    model = ridge.fit_ridge(
        _build_training_data(samples, grids), REGRESSION_FEATURES, TARGET, RIDGE_PENALTY
    )
    return run.dataset("regression").write(model).read()


def _save_predictions(run: RunFolder, predictions: DataFrame) -> DataFrame:
    return (
        run.dataset("predictions")
        .write(predictions.withColumn("predicted_count", exp("log_prediction")))
        .read()
    )


def _load_network_inputs(run: RunFolder) -> tuple[DataFrame, DataFrame]:
    """Return the two aligned cubes combined and partitioned by id, along with the metadata."""
    cube = pair_cubes(
        run.dataset(REFLECTANCE.name).read(), run.dataset(NUTRIENTS.name).read()
    )
    return cube, run.dataset(META).read()
