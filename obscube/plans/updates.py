"""Incremental updates of a matched run with late-arriving data.

After an update, the run's observations and windows equal those of a full rebuild. Both merges are
idempotent, so an interrupted merge can be completed by rerunning it. Cubes depend on statistics over all
windows, so rebuild them when they are needed.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from obscube.cluster import run_concurrently
from obscube.operators.grids import normalize_product
from obscube.operators.observations import validate_lines
from obscube.plans.run_folder import RunFolder
from obscube.plans.stages import load_observations
from obscube.specs import DatasetSpec, require_choices


def merge_late_lines(
    run: RunFolder, spec: DatasetSpec, late_lines: DataFrame
) -> DataFrame:
    """Merge late-arriving sample sheet rows, refresh every product's windows, and return the observations."""
    merge = partial(
        run.observations(spec.shared_observations).merge,
        validate_lines(late_lines, spec.sheet),
    )
    observations, *grids = run_concurrently(
        run.spark, merge, *(partial(run.open_grid, p) for p in spec.products)
    )
    refresh_jobs = [
        partial(run.matches(product.name).refresh, observations, grid, product.window)
        for product, grid in zip(spec.products, grids)
    ]
    run_concurrently(run.spark, *refresh_jobs)
    return observations


def merge_deliveries(
    run: RunFolder, spec: DatasetSpec, product_name: str, deliveries: DataFrame
) -> DataFrame:
    """Upsert rows with a ``delivery_id`` into a staged product, and return the ids whose windows were re-extracted."""
    products = {product.name: product for product in spec.products}
    require_choices([product_name], products, "product")
    product = products[product_name]
    revised_cells = run.staged(product_name).upsert(
        normalize_product(deliveries, product)
    )
    observations = load_observations(run, spec)
    return run.matches(product_name).refresh(
        observations, run.open_grid(product), product.window, revised_cells
    )
