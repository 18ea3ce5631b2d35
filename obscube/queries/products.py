"""Jobs that open, stage and inspect the gridded products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from obscube.cluster import map_concurrently
from obscube.operators import grids, regions
from obscube.operators.tensors import labelled_union
from obscube.plans import stages
from obscube.queries.catalog import (
    ALL_BANDS,
    GRIDDED_PRODUCTS,
    NUTRIENTS,
    PHYSICS,
    REFLECTANCE,
    Catalog,
    create_run,
)
from obscube.reports.products import (
    compute_daily_ranges,
    list_axes,
    compute_step_quality,
)


def stage_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all four products, and summarise the staged data by variable and day."""
    catalog = Catalog(spark, data_dir)
    run = create_run(spark)
    product_names = stages.stage_products(
        run, [catalog.located(product) for product in GRIDDED_PRODUCTS]
    )
    summaries = map_concurrently(
        spark,
        lambda name: compute_daily_ranges(run.staged(name).cells.read()),
        product_names,
    )
    return labelled_union(dict(zip(product_names, summaries)), "product")


def open_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the physics reanalysis with standard column names, falling back to the original model run if unavailable."""
    catalog = Catalog(spark, data_dir)
    sources = (catalog.path("physics_reanalysis"), catalog.path("physics"))
    return create_run(spark).open_product(
        catalog.located(PHYSICS, sources=sources, variables=("so", "thetao", "uo"))
    )


def subset_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subset the nutrient grid to a bounding box, January 2025 and the top two metres."""
    bounds = {
        "lat": (37.1, 55.0),
        "lon": (-0.1, 60.0),
        "time": ("2025-01-01", "2025-01-31"),
        "depth": (0.0, 2.0),
    }
    return Catalog(spark, data_dir).product(NUTRIENTS, bounds=bounds)


def surface_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the shallowest depth level of the nutrient grid."""
    return grids.select_surface_level(Catalog(spark, data_dir).product(NUTRIENTS))


def grid_axes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sorted axes of each product. Index 0 is the south-west cell and the first time step."""
    catalog = Catalog(spark, data_dir)
    product_dfs = map_concurrently(spark, catalog.product, GRIDDED_PRODUCTS)
    return list_axes({spec.name: df for spec, df in zip(GRIDDED_PRODUCTS, product_dfs)})


def grid_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing time steps, cells and values for each product, across all its variables."""
    catalog = Catalog(spark, data_dir)
    reports = map_concurrently(
        spark,
        lambda spec: compute_step_quality(
            grids.Grid.of(
                grids.select_surface_level(catalog.product(spec, variables=()))
            )
        ),
        GRIDDED_PRODUCTS,
    )
    return labelled_union(
        {spec.name: report for spec, report in zip(GRIDDED_PRODUCTS, reports)},
        "product",
    )


def gap_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected cloud and land regions in each day's reflectance to identify gaps that are too wide to fill."""
    return regions.find_gap_regions(
        grids.Grid.of(
            Catalog(spark, data_dir).product(REFLECTANCE, variables=ALL_BANDS)
        )
    )
