"""Jobs that incrementally merge late-arriving data into stored results."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from obscube.cluster import (
    broadcast_if_small,
    checkpoint_dataframe,
    run_concurrently,
    materialized,
)
from obscube.functions.calendar import time_literal
from obscube.functions.columns import DELIVERY_ID
from obscube.operators.grids import normalize_product
from obscube.operators.observations import validate_lines
from obscube.operators.windows import PACKED_PARQUET
from obscube.plans.run_folder import RunFolder
from obscube.plans.staged_product import StagedProduct
from obscube.plans.stages import match_products, stage_products
from obscube.plans.updates import merge_deliveries, merge_late_lines
from obscube.queries.catalog import ALL_BANDS, REFLECTANCE, Catalog, create_run
from obscube.reports.matching import diff_observations, diff_windows
from obscube.specs import DatasetSpec

FULL_REFLECTANCE = replace(REFLECTANCE, variables=ALL_BANDS)

# Time of the initial dataset build. Lines received at or after this time are late-arriving.
FIRST_BUILD_CUTOFF = "2025-01-20 00:00:00"


def stage_reflectance(catalog: Catalog, run: RunFolder) -> StagedProduct:
    """Stage the reflectance as first published, with all four bands."""
    staged = run.staged(REFLECTANCE.name)
    staged.write(catalog.product(FULL_REFLECTANCE))
    return staged


def upsert_reflectance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all subsequent deliveries into the staged reflectance and return the merged cells."""
    catalog = Catalog(spark, data_dir)
    staged = stage_reflectance(catalog, create_run(spark))
    staged.upsert(
        normalize_product(catalog.raw("reflectance_updates"), FULL_REFLECTANCE)
    )
    return staged.cells.read().select("time", "lat", "lon", *ALL_BANDS, DELIVERY_ID)


def refresh_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh stored reflectance windows with new deliveries and report the ids whose windows changed."""
    catalog = Catalog(spark, data_dir)
    run = create_run(spark, incremental=True)
    spec = DatasetSpec(catalog.sheet(), [catalog.located(REFLECTANCE)])
    store = run.matches(REFLECTANCE.name)
    # Matching falls back to the source until a staged copy exists, so it can run concurrently with staging.
    run_concurrently(
        spark,
        lambda: stage_products(run, spec.products),
        lambda: match_products(run, spec),
    )
    windows_before = materialized(store.read_as_stored(), **PACKED_PARQUET)
    refreshed_ids = broadcast_if_small(
        merge_deliveries(
            run, spec, REFLECTANCE.name, catalog.raw("reflectance_updates")
        )
    )
    return diff_windows(
        windows_before.join(refreshed_ids, "id", "left_semi"),
        store.read_as_stored().join(refreshed_ids, "id", "left_semi"),
    )


def merge_late_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late-arriving lines into the initial build's stores and report how each sample changed."""
    catalog = Catalog(spark, data_dir)
    run = create_run(spark, incremental=True)
    spec = DatasetSpec(catalog.sheet(), [catalog.located(REFLECTANCE)])
    store = run.matches(REFLECTANCE.name)
    raw_lines = catalog.raw("observations")
    is_on_time = col("received_at") < time_literal(FIRST_BUILD_CUTOFF)

    initial_lines = validate_lines(raw_lines.where(is_on_time), spec.sheet)
    samples_before, grid = run_concurrently(
        spark,
        lambda: materialized(run.observations().write(initial_lines)),
        lambda: catalog.grid(REFLECTANCE),
    )
    store.match(samples_before, grid, REFLECTANCE.window)
    cells_before = checkpoint_dataframe(
        store.read().groupBy("id").agg(count("*").alias("cells_before"))
    )

    samples_after = merge_late_lines(run, spec, raw_lines.where(~is_on_time))
    cells_after = store.read().groupBy("id").agg(count("*").alias("cells_after"))

    changes = diff_observations(samples_before, samples_after).select(
        "id", "change", "target"
    )
    changes_with_counts = changes.join(cells_before, "id", "left").join(
        cells_after, "id", "left"
    )
    return changes_with_counts.fillna(0, ["cells_before", "cells_after"])
