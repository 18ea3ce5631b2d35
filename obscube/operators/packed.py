"""Per-window channel transformations for packed windows (one row per window).

A row never spans file splits or partitions, so whole-window transformations need no shuffle or sort.
Arrow passes the arrays directly to NumPy, and windows of the same shape are processed as one batch.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from obscube.functions.columns import (
    AXES,
    CLOUD_MASK,
    LAND_MASK,
    get_channel_columns,
    quoted,
)
from obscube.operators.gaps import interpolate_array
from obscube.operators.masks import LAND_PERCENT
from obscube.operators.steps import selection_slice
from obscube.specs import ChannelSpec

# Target number of cells per batch, chosen so that each transformation's arrays fit in the CPU cache.
CELLS_PER_STACK = 1 << 16


def prepare_packed(
    windows: DataFrame, spec: ChannelSpec, floors: Mapping[str, float]
) -> DataFrame:
    """Apply masks, the given floors, gap filling, time step selection and the coverage filter."""
    channels = get_channel_columns(windows)
    masks = sorted(set(spec.masks))
    # Derived channels are computed later and may contain Spark Columns, which cannot be serialized to executors.
    spec = replace(spec, derived=())
    # mapInArrow does not support dots in column names, so channels are aliased by position.
    floor_by_alias = {
        f"_{i}": floors.get(name, -math.inf) for i, name in enumerate(channels)
    }

    def prepare_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shape, sub_batch in batch_by_shape(pa.table(batch)):
                yield _prepare_batch(sub_batch, shape, spec, floor_by_alias)

    aliased = windows.selectExpr("id", *AXES, *map(quoted, channels)).toDF(
        "id", *AXES, *floor_by_alias
    )
    schema = aliased.selectExpr("*", *(f"array(0d) as {mask}" for mask in masks)).schema
    return aliased.mapInArrow(prepare_partition, schema.toNullable()).toDF(
        "id", *AXES, *channels, *masks
    )


def batch_by_shape(
    windows: pa.Table,
) -> Iterator[tuple[tuple[int, ...], pa.RecordBatch]]:
    """Yield ``(shape, batch)`` pairs of same-shaped windows, with about ``CELLS_PER_STACK`` cells per batch.

    The three axes must be list columns. Spark passes thousands of windows at a time, so only the current
    batch is copied.
    """
    windows = windows.combine_chunks()
    shapes = np.stack(
        [pc.list_value_length(windows[axis]).to_numpy() for axis in AXES], axis=1
    )
    for shape in np.unique(shapes, axis=0).tolist():
        indices = np.flatnonzero((shapes == shape).all(axis=1))
        batch_size = max(CELLS_PER_STACK // math.prod(shape), 1)
        for start in range(0, len(indices), batch_size):
            for batch in windows.take(indices[start : start + batch_size]).to_batches():
                yield tuple(shape), batch


def lists_to_ndarray(lists: pa.Array, shape: Sequence[int]) -> np.ndarray:
    """Convert equal-length Arrow lists to an ndarray of shape ``(n, *shape)``, mapping nulls to NaN."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False).reshape(-1, *shape)


def ndarray_to_lists(array: np.ndarray) -> pa.Array:
    """Convert an ndarray to an Arrow list array. Inverse of ``lists_to_ndarray``."""
    offsets = np.arange(len(array) + 1, dtype=np.int32) * math.prod(array.shape[1:])
    return pa.ListArray.from_arrays(offsets, pa.array(array.ravel(), from_pandas=True))


def _prepare_batch(
    windows: pa.RecordBatch,
    shape: tuple[int, ...],
    spec: ChannelSpec,
    floors: Mapping[str, float],
) -> pa.RecordBatch:
    channels = {
        name: np.maximum(lists_to_ndarray(windows[name], shape), floor)
        for name, floor in floors.items()
    }
    masks = _compute_masks(
        np.logical_and.reduce([np.isnan(values) for values in channels.values()]),
        spec.masks,
    )
    for axis in spec.fill_along:
        channels = {
            name: interpolate_array(values, 1 + AXES.index(axis))
            for name, values in channels.items()
        }

    steps = (
        slice(None)
        if spec.step_limit is None
        else selection_slice(shape[-1], spec.step_limit, spec.step_selection)
    )
    masks = {name: mask[..., steps] for name, mask in masks.items()}
    arrays = {"time": lists_to_ndarray(windows["time"], shape[-1:])[:, steps]}
    arrays |= {name: values[..., steps] for name, values in channels.items()}
    arrays |= {name: mask.astype(float) for name, mask in masks.items()}
    passthrough_cols = {name: windows[name] for name in ("id", "lat", "lon")}
    prepared = pa.record_batch(
        passthrough_cols
        | {name: ndarray_to_lists(array) for name, array in arrays.items()}
    )
    if spec.min_coverage is None or CLOUD_MASK not in masks:
        return prepared
    return prepared.filter(_cloud_free_ratio(masks) >= spec.min_coverage)


def _compute_masks(
    is_empty: np.ndarray, mask_names: Sequence[str]
) -> dict[str, np.ndarray]:
    """Compute the same masks as ``obscube.operators.masks.add_masks`` from the cells where all channels are missing."""
    if LAND_MASK not in mask_names:
        return dict.fromkeys(mask_names, is_empty)
    total_steps = is_empty.shape[-1]
    empty_steps = is_empty.sum(axis=-1, keepdims=True)
    if CLOUD_MASK not in mask_names:
        return {LAND_MASK: np.broadcast_to(empty_steps == total_steps, is_empty.shape)}
    is_land = np.broadcast_to(
        100 * empty_steps > LAND_PERCENT * total_steps, is_empty.shape
    )
    return {CLOUD_MASK: is_empty & ~is_land, LAND_MASK: is_land}


def _cloud_free_ratio(masks: Mapping[str, np.ndarray]) -> np.ndarray:
    """Return the cloud-free fraction of each window's water cells, or NaN if it has none."""
    is_water = ~masks.get(LAND_MASK, np.zeros_like(masks[CLOUD_MASK]))
    water_counts, clear_counts = (
        mask.sum(axis=(1, 2, 3)) for mask in (is_water, is_water & ~masks[CLOUD_MASK])
    )
    return np.divide(
        clear_counts,
        water_counts,
        out=np.full(len(water_counts), np.nan),
        where=water_counts > 0,
    )
