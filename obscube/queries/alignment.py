"""Jobs that align multiple products to common ids and a common grid."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from obscube.cluster import map_concurrently, materialized
from obscube.functions.columns import POSITIONS, get_channel_columns
from obscube.operators import groups, regrid
from obscube.operators.anchors import build_anchors
from obscube.operators.cutting import match_observations
from obscube.operators.grids import Grid
from obscube.operators.masks import add_land_mask
from obscube.operators.tensors import labelled_union
from obscube.operators.windows import to_relative_cube
from obscube.queries.catalog import (
    COARSE_WINDOW,
    COLOUR,
    FINE_WINDOW,
    MODEL,
    NUTRIENTS,
    PHYSICS,
    REFLECTANCE,
    WINDS,
    Catalog,
)
from obscube.queries.channels import coverage_filter
from obscube.reports.reach import (
    compute_required_reach,
    summarise_reach,
    get_window_extents,
)
from obscube.specs import ProductSpec, RegridSpec


def common_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observation ids that have both a model window and a colour window passing the coverage filter."""
    return groups.common_ids(
        [coverage_filter(spark, data_dir), Catalog(spark, data_dir).windows(MODEL)],
        "surface",
    )


def merge_feature_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join nutrients and physics by cell position into one cube, with a separate land mask for each."""
    products = [
        replace(product, window=COARSE_WINDOW) for product in (NUTRIENTS, PHYSICS)
    ]
    matches = _match_feature_groups(Catalog(spark, data_dir), products)
    masked = {
        name: add_land_mask(windows, get_channel_columns(windows))
        for name, windows in matches.items()
    }
    return groups.merge_group(masked, "ocean")


def regrid_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regrid the model windows onto the finer colour windows with bilinear interpolation."""
    catalog = Catalog(spark, data_dir)
    return to_relative_cube(_regrid_model_to_colour(catalog, "linear"))


def regrid_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model positions and weights for each row and column of ``regrid_linear``, to diagnose its gaps."""
    catalog = Catalog(spark, data_dir)
    return regrid.weight_table(catalog.windows(MODEL), catalog.windows(COLOUR))


def regrid_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regrid the model windows onto the colour windows by nearest neighbour, and add a binary land mask.

    The mask is computed after resampling, so that a source cell with no rows is treated as all-null.
    """
    return to_relative_cube(
        add_land_mask(
            _regrid_model_to_colour(Catalog(spark, data_dir), "nearest"),
            MODEL.variables,
        )
    )


def regrid_single_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the winds, whose cells are wider than a window, onto each reflectance window."""
    matches = _match_feature_groups(Catalog(spark, data_dir), [REFLECTANCE, WINDS])
    return regrid.resample(matches[WINDS.name], matches[REFLECTANCE.name]).drop(
        "lat", "lon"
    )


def regrid_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align three single-channel feature groups to the grid of the optics group."""
    products = [
        replace(REFLECTANCE, variables=("rrs443",), group="optics", window=FINE_WINDOW),
        replace(NUTRIENTS, variables=("no3",), group="nut", window=COARSE_WINDOW),
        replace(PHYSICS, variables=("thetao",), group="ocean", window=COARSE_WINDOW),
    ]
    aligned = regrid.regrid_groups(
        _match_feature_groups(Catalog(spark, data_dir), products), RegridSpec("optics")
    )
    single_channel_cubes = [
        to_relative_cube(windows).toDF("id", *POSITIONS, "value")
        for windows in aligned.values()
    ]
    cubes = dict(
        zip(aligned, map_concurrently(spark, materialized, single_channel_cubes))
    )
    regrid.require_common_grid(cubes, "optics")
    return labelled_union(cubes, "feature_group")


def plan_regrid_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the window extent each coarser product needs for linear regridding to cover the reflectance windows."""
    coarse_products = (NUTRIENTS, PHYSICS, WINDS)
    samples, fine_grid, *coarse_grids = Catalog(spark, data_dir).samples_and_grids(
        REFLECTANCE, *coarse_products
    )
    extents = get_window_extents(
        samples, build_anchors(samples, fine_grid.axes, REFLECTANCE.window)
    )

    def plan_window(product: ProductSpec, grid: Grid) -> tuple[str, DataFrame]:
        return product.name, summarise_reach(
            compute_required_reach(extents, grid.axes, COARSE_WINDOW), COARSE_WINDOW
        )

    return labelled_union(
        dict(
            map_concurrently(
                spark,
                lambda pair: plan_window(*pair),
                zip(coarse_products, coarse_grids),
            )
        ),
        "product",
    )


def _regrid_model_to_colour(catalog: Catalog, method: str) -> DataFrame:
    fetched_windows = {
        product.name: catalog.windows(product) for product in (COLOUR, MODEL)
    }
    return regrid.regrid_groups(fetched_windows, RegridSpec(COLOUR.name, method))[
        MODEL.name
    ]


def _match_feature_groups(
    catalog: Catalog, products: list[ProductSpec]
) -> dict[str, DataFrame]:
    """Match the samples against each product and return the windows keyed by feature group."""
    samples, *grids = catalog.samples_and_grids(*products)
    pairs = zip(grids, (product.window for product in products))
    windows = map_concurrently(
        catalog.spark, lambda pair: match_observations(samples, *pair), pairs
    )
    return {
        product.feature_group: matched for product, matched in zip(products, windows)
    }
