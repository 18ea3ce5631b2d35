"""A small 3D convolutional network, trained on cubes with data parallelism.

Spark standardises and packs the samples, then assigns them to batches by a seeded hash of the id. At each
step, tasks compute partial gradients for one batch, a Spark aggregation sums them, and Adam updates the
weights. The sum does not depend on how the batch is split, so the model is independent of cluster size and
partitioning. Only the summed gradient, whose size is fixed by the architecture, is collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    format_string,
    lit,
    pmod,
    raise_error,
    when,
    xxhash64,
)

from obscube.cluster import map_concurrently, new_scratch_path
from obscube.functions.columns import POSITIONS, quoted, sql_double
from obscube.operators.tensors import training_rows
from obscube.operators.windows import PACKED_PARQUET
from obscube.sources.tables import Table

KERNEL = 3
FILTERS = 16
HIDDEN_UNITS = 16
# Maximum number of samples a task holds in NumPy arrays at a time.
MICRO_BATCH_SIZE = 128

# Maps each column name to its mean and standard deviation.
Scales = Mapping[str, Sequence[float]]


@dataclass(frozen=True)
class Architecture:
    """Convolution over latitude, longitude and time; ReLU; average pooling; one dense layer with the metadata."""

    cube_shape: Sequence[int]
    meta_size: int

    @property
    def kernel(self) -> tuple[int, ...]:
        """The kernel size on each axis, capped at the cube size."""
        return tuple(min(KERNEL, size) for size in self.cube_shape[:3])

    @property
    def layer_shapes(self) -> list[tuple[int, int]]:
        """The (inputs, outputs) shape of each layer's weight matrix. The last row holds the bias."""
        patch_size = math.prod(self.kernel) * self.cube_shape[3]
        return [
            (patch_size + 1, FILTERS),
            (FILTERS + self.meta_size + 1, HIDDEN_UNITS),
            (HIDDEN_UNITS + 1, 1),
        ]

    def initial_weights(self, seed: int) -> np.ndarray:
        """Return random weights for all layers as one flat vector."""
        rng = np.random.default_rng(seed)
        layers = [
            rng.normal(0, fan_in**-0.5, fan_in * fan_out)
            for fan_in, fan_out in self.layer_shapes
        ]
        return np.concatenate(layers)

    def evaluate(
        self, weights: np.ndarray, batch: pa.RecordBatch, learn: bool = False
    ) -> np.ndarray:
        """Return the outputs for a batch or, if ``learn`` is set, the gradient of half the sum of squared errors."""
        ends = np.cumsum([math.prod(shape) for shape in self.layer_shapes])
        conv, dense, head = (
            part.reshape(shape)
            for part, shape in zip(np.split(weights, ends), self.layer_shapes)
        )
        cubes = (
            batch["features"]
            .flatten()
            .fill_null(0.0)
            .to_numpy()
            .reshape(len(batch), *self.cube_shape)
        )
        meta = batch["meta"].flatten().to_numpy().reshape(len(batch), self.meta_size)

        patches = sliding_window_view(cubes, self.kernel, axis=(1, 2, 3)).reshape(
            len(batch), -1, len(conv) - 1
        )
        feature_maps = np.maximum(patches @ conv[:-1] + conv[-1], 0)
        dense_input = np.hstack([feature_maps.mean(axis=1), meta])
        hidden = np.maximum(dense_input @ dense[:-1] + dense[-1], 0)
        output = hidden @ head[:-1] + head[-1]
        if not learn:
            return output[:, 0]

        d_output = output - batch["target"].to_numpy()[:, None]
        d_hidden = d_output @ head[:-1].T * (hidden > 0)
        d_feature_maps = (
            (d_hidden @ dense[:FILTERS].T)[:, None, :]
            * (feature_maps > 0)
            / feature_maps.shape[1]
        )
        gradients = [
            (patches.transpose(0, 2, 1) @ d_feature_maps).sum(axis=0),
            d_feature_maps.sum(axis=(0, 1)),
            dense_input.T @ d_hidden,
            d_hidden.sum(axis=0),
            hidden.T @ d_output,
            d_output.sum(axis=0),
        ]
        return np.concatenate([gradient.ravel() for gradient in gradients])


@dataclass(frozen=True)
class Samples:
    """Materialised ``rows`` of standardised inputs and their target, reusable for training and testing networks."""

    rows: DataFrame
    target: DataFrame
    cube_scales: Scales
    meta_scales: Scales

    @classmethod
    def of(
        cls,
        cube: DataFrame,
        metadata: DataFrame,
        target: DataFrame,
        batches: int = 4,
        seed: int = 0,
        partitioned: bool = False,
    ) -> Samples:
        """Standardise the inputs, convert them to ``training_rows``, and write them partitioned by batch."""
        spark = cube.sparkSession
        inputs = (cube, metadata)
        target = target.select("id", "target").dropna()
        scales = map_concurrently(spark, _fit_scales, inputs)
        path = new_scratch_path(spark, "samples")
        batch_id = pmod(xxhash64("id", lit(seed)), lit(batches))
        batched_df = training_rows(
            *map(_apply_scales, inputs, scales), target, partitioned
        ).withColumn("batch", batch_id)
        batched_df.write.options(compression="zstd", **PACKED_PARQUET).partitionBy(
            "batch"
        ).parquet(path)
        return cls(spark.read.schema(batched_df.schema).parquet(path), target, *scales)

    def where(self, condition: Column) -> Samples:
        """Filter the samples by a condition on ``id`` or ``target``."""
        return replace(
            self, rows=self.rows.where(condition), target=self.target.where(condition)
        )


@dataclass(frozen=True)
class CubeNetwork:
    """A trained network with the scaling parameters for its inputs and target."""

    architecture: Architecture
    weights: np.ndarray
    cube_scales: Scales
    meta_scales: Scales
    target_scales: Scales

    def predict(
        self, cube: DataFrame, metadata: DataFrame, partitioned: bool = False
    ) -> DataFrame:
        """Return ``id`` and ``prediction`` for every id with a cube and metadata. Fails on a cube shape mismatch."""
        inputs = _apply_scales(cube, self.cube_scales), _apply_scales(
            metadata, self.meta_scales
        )
        return self._scored(training_rows(*inputs, partitioned=partitioned))

    def _scored(self, samples: DataFrame) -> DataFrame:
        architecture = self.architecture
        weights = self.weights
        mean, stddev = self.target_scales["target"]

        def score_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _iter_micro_batches(batches):
                predictions = mean + stddev * architecture.evaluate(weights, batch)
                yield pa.record_batch({"id": batch["id"], "prediction": predictions})

        trained_shape = list(architecture.cube_shape)
        error_message = format_string(
            f"id %s has shape %s, not the trained {trained_shape}",
            "id",
            expr("string(shape)"),
        )
        features = when(col("shape") == lit(trained_shape), col("features")).otherwise(
            raise_error(error_message)
        )
        validated_df = samples.select("id", "meta", features.alias("features"))
        return validated_df.mapInArrow(
            score_batches, f"id {dict(samples.dtypes)['id']}, prediction double"
        )

    def skill(
        self,
        cube: DataFrame | Samples,
        metadata: DataFrame | None = None,
        target: DataFrame | None = None,
    ) -> DataFrame:
        """Return one row with the ``samples`` count, ``rmse``, and ``baseline_rmse`` of predicting the training mean.

        A ``Samples`` object with the same scales as the network can be passed instead of the three DataFrames.
        """
        mean, _ = self.target_scales["target"]
        if not isinstance(cube, Samples):
            scored_df = self.predict(
                cube, metadata.join(target, "id", "left_semi")
            ).join(target, "id")
        elif _scales_equal(cube.cube_scales, self.cube_scales) and _scales_equal(
            cube.meta_scales, self.meta_scales
        ):
            scored_df = self._scored(cube.rows).join(cube.target, "id")
        else:
            raise ValueError(
                "the samples were standardised with other scales than the network's"
            )
        return scored_df.selectExpr(
            "count(target) as samples",
            "sqrt(avg(pow(prediction - target, 2))) as rmse",
            f"sqrt(avg(pow({sql_double(mean)} - target, 2))) as baseline_rmse",
        )

    def save(self, table: Table) -> None:
        """Store the weights as rows and all other fields in the table's notes."""
        rows = pa.table(
            {"position": np.arange(len(self.weights)), "weight": self.weights}
        )
        table.write(
            table.spark.createDataFrame(rows), **asdict(replace(self, weights=None))
        )

    @classmethod
    def load(cls, table: Table) -> CubeNetwork:
        """Load a network written by ``save``."""
        notes = table.notes()
        weights = table.read().toArrow().sort_by("position")["weight"].to_numpy()
        return cls(
            **notes
            | {
                "architecture": Architecture(**notes["architecture"]),
                "weights": weights,
            }
        )


def train_cube_network(
    cube: DataFrame | Samples,
    metadata: DataFrame | None = None,
    target: DataFrame | None = None,
    epochs: int = 12,
    batches: int = 4,
    learning_rate: float = 0.03,
    seed: int = 0,
) -> CubeNetwork:
    """Train a network to predict ``target`` from equally shaped cubes and their metadata.

    Missing values are imputed with the channel mean. Each epoch reads every sample once, in ``batches`` steps,
    so more batches give more updates for the same I/O. A ``Samples`` object can be passed instead of the three
    DataFrames, in which case its existing batch assignment is used.
    """
    dataset = (
        cube
        if isinstance(cube, Samples)
        else Samples.of(cube, metadata, target, batches, seed)
    )
    scales = (dataset.cube_scales, dataset.meta_scales, _fit_scales(dataset.target))
    samples = dataset.rows.withColumn(
        "target", expr(_standardise_sql("target", *scales[2]["target"]))
    )
    batch_stats = (
        samples.groupBy("batch")
        .agg(count("*"), F.min("shape"), F.max("shape"))
        .collect()
    )
    shapes = sorted(
        {tuple(shape) for _, _, *shape_bounds in batch_stats for shape in shape_bounds}
    )
    if len(shapes) != 1:
        raise ValueError(f"training needs cubes of one shape, but there are {shapes}")

    architecture = Architecture(shapes[0], len(scales[1]))
    weights = architecture.initial_weights(seed)
    first_moment = 0.0
    second_moment = 0.0
    steps = sorted(row[:2] for row in batch_stats) * epochs
    for step, (batch_id, batch_size) in enumerate(steps, 1):
        gradient = (
            _sum_gradients(
                samples.where(col("batch") == batch_id), architecture, weights
            )
            / batch_size
        )
        first_moment = 0.8 * first_moment + 0.2 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        step_size = learning_rate * (1 - (step - 1) / len(steps))
        weights = weights - step_size * first_moment / (1 - 0.8**step) / (
            np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8
        )
    return CubeNetwork(architecture, weights, *scales)


def _sum_gradients(
    samples: DataFrame, architecture: Architecture, weights: np.ndarray
) -> np.ndarray:
    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gradients = (
            architecture.evaluate(weights, batch, learn=True)
            for batch in _iter_micro_batches(batches)
        )
        yield pa.record_batch(
            {
                "position": np.arange(len(weights)),
                "slope": sum(gradients, np.zeros(len(weights))),
            }
        )

    partial_sums = samples.select("features", "meta", "target").mapInArrow(
        sum_partition, "position long, slope double"
    )
    return (
        partial_sums.groupBy("position")
        .sum("slope")
        .toArrow()
        .sort_by("position")[1]
        .to_numpy()
    )


def _iter_micro_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, len(batch), MICRO_BATCH_SIZE):
            yield batch.slice(offset, MICRO_BATCH_SIZE)


def _fit_scales(table: DataFrame) -> Scales:
    names = [name for name in table.columns if name not in ("id", *POSITIONS)]
    stat_exprs = (
        f"array(coalesce(avg({name}), 0), coalesce(stddev_pop({name}), 0))"
        for name in map(quoted, names)
    )
    _, *stats = table.selectExpr("count(*)", *stat_exprs).first()
    return {
        name: (mean, stddev if stddev > 1e-12 else 1.0)
        for name, (mean, stddev) in zip(names, stats)
    }


def _apply_scales(table: DataFrame, scales: Scales) -> DataFrame:
    """Select the key columns, followed by the standardised columns in training order."""
    scaled_exprs = (
        f"{_standardise_sql(name, *scale)} as {quoted(name)}"
        for name, scale in scales.items()
    )
    return table.selectExpr(
        *(key for key in ("id", *POSITIONS) if key in table.columns), *scaled_exprs
    )


def _standardise_sql(name: str, mean: float, stddev: float) -> str:
    return f"coalesce(({quoted(name)} - {sql_double(mean)}) / {sql_double(stddev)}, 0)"


def _scales_equal(left: Scales, right: Scales) -> bool:
    return [(name, *scale) for name, scale in left.items()] == [
        (name, *scale) for name, scale in right.items()
    ]
