"""Jobs that match the observations to the gridded products."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col

from obscube.cluster import checkpoint_dataframe, map_concurrently
from obscube.operators import anchors, cutting
from obscube.operators.tensors import labelled_union
from obscube.plans import stages
from obscube.plans.match_store import MatchStore
from obscube.queries.catalog import (
    COARSE_WINDOW,
    COLOUR,
    FETCHED_WINDOW,
    FORTNIGHT_WINDOW,
    LOOKBACK_WINDOW,
    MODEL,
    NUTRIENTS,
    PHYSICS,
    REFLECTANCE,
    SAMPLE_DETAILS,
    WINDS,
    Catalog,
    create_run,
)
from obscube.reports.matching import (
    summarise_outcomes,
    get_match_outcomes,
    compute_match_totals,
)
from obscube.specs import DatasetSpec, ProductSpec, WindowSpec


def all_products_spec(catalog: Catalog) -> DatasetSpec:
    """Build a dataset spec for all four products, using a three-day lookback window with per-product overrides."""
    default_window = WindowSpec(days_before=3, days_after=0, require_full=True)
    products = [
        catalog.located(REFLECTANCE, window=default_window),
        catalog.located(NUTRIENTS, window=default_window.resized(degrees=0.12)),
        catalog.located(PHYSICS, window=default_window.resized(degrees=0.12, days=1)),
        catalog.located(WINDS, window=replace(default_window, require_full=False)),
    ]
    return DatasetSpec(catalog.sheet(), products)


def count_ids_and_cells(store: MatchStore) -> DataFrame:
    """Return a single row with the store's current id and cell counts."""
    return compute_match_totals(store.read(), store.unmatched.read())


def match_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each observation's default reflectance window, and save the windows and unmatched ids."""
    store = create_run(spark).matches(REFLECTANCE.name)
    store.match(*Catalog(spark, data_dir).samples_and_grids(REFLECTANCE), WindowSpec())
    return store.read()


def packed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the surface nutrient windows for the month before each sample, and return one row of arrays per window."""
    store = create_run(spark).matches(NUTRIENTS.name)
    store.match(*Catalog(spark, data_dir).samples_and_grids(NUTRIENTS), LOOKBACK_WINDOW)
    return store.read_as_stored()


def match_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the matching stage on all four products, and report each observation's status and window size."""
    run = create_run(spark)
    product_names = stages.match_products(
        run, all_products_spec(Catalog(spark, data_dir))
    )
    stores = {name: run.matches(name) for name in product_names}
    outcomes = {
        name: get_match_outcomes(store.anchors.read(), store.read())
        for name, store in stores.items()
    }
    return labelled_union(outcomes, "product")


def match_remote_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match two products that are too large to stage, and return their windows with one array of variables per cell.

    A marker is written to the run for each product. Only cells inside a window are read and stored.
    """
    catalog = Catalog(spark, data_dir)
    run = create_run(spark)
    nutrients = replace(
        NUTRIENTS,
        bounds={"depth": (0.0, 2.0)},
        window=WindowSpec().resized(degrees=0.12),
    )
    products = [
        catalog.located(product, stage=False) for product in (REFLECTANCE, nutrients)
    ]
    stages.stage_products(run, products)
    stages.match_products(run, DatasetSpec(catalog.sheet(), products))

    def read_windows(product: ProductSpec) -> DataFrame:
        windows = run.matches(product.name).read()
        return windows.withColumn("channel_values", array(*product.variables)).drop(
            *product.variables
        )

    return labelled_union(
        {product.name: read_windows(product) for product in products}, "product"
    )


def run_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the matching stage, and count rejected sheet lines by reason and unmatched observations by product and reason."""
    catalog = Catalog(spark, data_dir)
    run = create_run(spark)
    anchors_by_product = {
        name: run.matches(name).anchors.read()
        for name in stages.match_products(run, all_products_spec(catalog))
    }
    return summarise_outcomes(
        catalog.lines(), run.observations().read(), anchors_by_product
    )


def audit_fetched_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine fetched windows that no longer match their sample, and list samples that still have no window."""
    catalog = Catalog(spark, data_dir)
    run = create_run(spark)
    samples = catalog.samples()
    full_window = replace(FETCHED_WINDOW, require_full=True)

    def ingest_windows(product: ProductSpec) -> tuple[str, DataFrame]:
        windows = catalog.windows(product)
        return product.name, stages.ingest_fetched_windows(
            run, replace(product, window=full_window), windows, samples
        )

    return labelled_union(
        dict(map_concurrently(spark, ingest_windows, (COLOUR, MODEL))), "product"
    )


def overwrite_existing_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored match totals after an initial run, then after narrower-window reruns without and with overwrite."""
    catalog = Catalog(spark, data_dir)
    run = create_run(spark)
    narrow_window = WindowSpec().resized(degrees=0.03, days=0)
    totals = {}
    for run_no, (window, overwrite) in enumerate(
        [(WindowSpec(), False), (narrow_window, False), (narrow_window, True)], 1
    ):
        spec = DatasetSpec(
            catalog.sheet(), [catalog.located(REFLECTANCE, window=window)]
        )
        stages.match_products(run, spec, overwrite)
        totals[run_no] = checkpoint_dataframe(
            count_ids_and_cells(run.matches(REFLECTANCE.name))
        )
    return labelled_union(totals, "run_no")


def nearest_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each observation's nearest cell and time step in two products, and flag whether it is ``within`` tolerance."""
    products = (REFLECTANCE, PHYSICS)
    samples, *grids = Catalog(spark, data_dir).samples_and_grids(*products)
    anchors_by_product = {
        spec.name: anchors.snap_to_grid(samples, grid.axes, WindowSpec())
        for spec, grid in zip(products, grids)
    }
    within_tolerance = (col("status") != anchors.TOO_FAR).alias("within")
    return labelled_union(anchors_by_product, "product").select(
        "product", "id", *anchors.CELL_COLUMNS, within_tolerance
    )


def match_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each observation has a full reflectance window of two weeks either side, with the reason if not."""
    samples, grid = Catalog(spark, data_dir).samples_and_grids(REFLECTANCE)
    return anchors.build_anchors(samples, grid.axes, FORTNIGHT_WINDOW).drop(
        *anchors.ORIGIN_COLUMNS, *anchors.FOOTPRINT_COLUMNS
    )


def window_shape_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count windows by shape on the irregular physics grid, and flag the most common shape in ``wins``."""
    samples, grid = Catalog(spark, data_dir).samples_and_grids(PHYSICS)
    shape_counts = checkpoint_dataframe(
        anchors.count_window_shapes(
            anchors.snap_to_grid(samples, grid.axes, COARSE_WINDOW)
        )
    )
    n_lat, n_lon = anchors.most_common_shape(shape_counts) or (0, 0)
    return shape_counts.withColumn(
        "wins", (col("n_lat") == n_lat) & (col("n_lon") == n_lon)
    )


def unmatched_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full rows of observations with no default reflectance window, and write their ids to CSV."""
    samples, grid = Catalog(spark, data_dir).samples_and_grids(
        REFLECTANCE, extras=SAMPLE_DETAILS
    )
    anchors_df = anchors.build_anchors(samples, grid.axes, WindowSpec())
    create_run(spark).matches(REFLECTANCE.name).unmatched.write(
        anchors.unmatched(anchors_df).select("id")
    )
    return anchors.unmatched_observations(samples, anchors_df)


def lookback_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract surface nutrient windows covering each observation's time step and the preceding 30 days."""
    return cutting.match_observations(
        *Catalog(spark, data_dir).samples_and_grids(NUTRIENTS), LOOKBACK_WINDOW
    )
