"""Reporting jobs that analyse match results and fetched windows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from obscube.cluster import checkpoint_dataframe, run_concurrently, map_concurrently
from obscube.functions.columns import AXES
from obscube.operators.anchors import build_anchors
from obscube.operators.cutting import (
    cut_packed_windows,
    cut_windows,
    match_observations,
)
from obscube.operators.floors import fit_floors
from obscube.operators.masks import water_coverage
from obscube.operators.observations import LINE_ID, build_standard_table
from obscube.operators.tensors import labelled_union
from obscube.plans.stages import stage_products
from obscube.queries.catalog import (
    COLOUR,
    FINE_WINDOW,
    FORTNIGHT_WINDOW,
    GRIDDED_PRODUCTS,
    LOOKBACK_WINDOW,
    MODEL,
    NUTRIENTS,
    PHYSICS,
    REFLECTANCE,
    Catalog,
    build_log_target,
    create_run,
)
from obscube.reports import coverage, matching, validation, windows
from obscube.specs import ProductSpec


def window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute band means, spread and cloud-free fraction for each observation's reflectance window."""
    samples, grid = Catalog(spark, data_dir).samples_and_grids(REFLECTANCE)
    packed_windows = cut_packed_windows(
        build_anchors(samples, grid.axes, REFLECTANCE.window), grid
    )
    return windows.compute_window_features(packed_windows, spread_of=["rrs443"])


def collocate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each observation's target to one value per product at the nearest grid cell and time step."""
    samples, *grids = Catalog(spark, data_dir).samples_and_grids(*GRIDDED_PRODUCTS)
    collocated = validation.collocate(samples, grids)
    return collocated.selectExpr(
        "id",
        "target",
        "rrs443",
        "no3",
        "sst",
        "sqrt(u10 * u10 + v10 * v10) as wind_speed",
    )


def validate_model_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the physics model's temperature error against in situ measurements for each station."""
    samples, grid = Catalog(spark, data_dir).samples_and_grids(
        PHYSICS, extras=("station_id", "tem")
    )
    pairs = validation.collocate(samples.where("tem is not null"), [grid])
    return validation.compute_error_statistics(
        pairs, modelled="sst", measured="tem", by="station_id"
    )


def land_patterns_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct satellite and model land masks per station to assess their stability."""
    catalog = Catalog(spark, data_dir)
    patterns = {
        spec.name: coverage.count_land_patterns(
            catalog.windows(spec, "station_id"), spec.variables, "station_id"
        )
        for spec in (COLOUR, MODEL)
    }
    return labelled_union(patterns, "product")


def two_product_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cloud-free fraction of water cells in each colour window, using the model's land mask."""
    catalog = Catalog(spark, data_dir)
    return coverage.compute_coverage_with_model_land(
        catalog.windows(COLOUR), catalog.windows(MODEL)
    )


def coverage_bias_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sample loss and target bias for cloud-free coverage thresholds from 0 to 100%."""
    catalog = Catalog(spark, data_dir)
    samples = catalog.samples()
    window_coverage = water_coverage(catalog.windows(COLOUR), COLOUR.variables)
    return coverage.compute_coverage_bias(
        window_coverage, samples, build_log_target(samples), range(0, 101, 10)
    )


def match_settings_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched observations and cells to extract for nine reflectance window sizes."""
    samples, grid = Catalog(spark, data_dir).samples_and_grids(REFLECTANCE)
    return matching.sweep_window_sizes(
        samples, grid, FINE_WINDOW, half_widths=[0.03, 0.06, 0.12], half_days=[1, 7, 14]
    )


def sample_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count samples per station after each filter, from the raw sheet to four-week windows with at least 50% coverage."""
    catalog = Catalog(spark, data_dir)
    lines, grid = run_concurrently(
        spark,
        lambda: checkpoint_dataframe(
            catalog.lines().select("id", LINE_ID, *AXES, "station_id", "reason")
        ),
        lambda: catalog.grid(REFLECTANCE),
    )
    anchors = build_anchors(build_standard_table(lines), grid.axes, FORTNIGHT_WINDOW)
    return matching.compute_attrition(
        lines, anchors, cut_windows(anchors, grid), "station_id", min_present=0.5
    )


def value_origin_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observed, floored, interpolated and unfilled values per colour window and channel."""
    colour_windows = Catalog(spark, data_dir).windows(COLOUR)
    return windows.count_value_origins(
        colour_windows, fit_floors(colour_windows, COLOUR.variables, 0.01)
    )


def validate_gap_filling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute colour channel interpolation errors by axis and gap length, to help choose the interpolation axes."""
    return windows.compute_gap_filling_errors(Catalog(spark, data_dir).windows(COLOUR))


def lagged_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each nutrient with the log target at daily lags of up to 30 days before sampling."""
    samples, grid = Catalog(spark, data_dir).samples_and_grids(NUTRIENTS)
    lookback_windows, target = run_concurrently(
        spark,
        lambda: match_observations(samples, grid, LOOKBACK_WINDOW),
        lambda: build_log_target(samples),
    )
    return validation.compute_lagged_correlation(
        lookback_windows, target, last_step=LOOKBACK_WINDOW.days_before
    )


def approx_window_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare fetched row counts with approximate distinct cell and window counts per remote product and month."""
    catalog = Catalog(spark, data_dir)
    overlaps = {
        spec.name: windows.estimate_overlap(catalog.windows(spec))
        for spec in (COLOUR, MODEL)
    }
    return labelled_union(overlaps, "product")


def window_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the days and one-degree reflectance tiles required by the default windows."""
    samples, grid = Catalog(spark, data_dir).samples_and_grids(REFLECTANCE)
    return matching.compute_tile_footprint(
        build_anchors(samples, grid.axes, REFLECTANCE.window)
    )


def scan_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the data scanned to extract two products' default windows, with and without staging."""
    catalog = Catalog(spark, data_dir)
    samples = catalog.samples()

    def measure_savings(product: ProductSpec) -> DataFrame:
        run = create_run(spark)
        stage_products(run, [product])
        grid = run.open_grid(product)
        savings = matching.compute_scan_savings(
            build_anchors(samples, grid.axes, product.window), grid
        )
        return savings.selectExpr(
            f"'{product.name}' as product", f"{product.stage} as staged", "*"
        )

    product_specs = [
        catalog.located(product, stage=stage)
        for product in (REFLECTANCE, PHYSICS)
        for stage in (False, True)
    ]
    return reduce(
        DataFrame.union, map_concurrently(spark, measure_savings, product_specs)
    )
