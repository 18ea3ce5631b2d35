"""Catalog of the programme's tables and the settings shared by its jobs."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from obscube.cluster import checkpoint_dataframe, run_concurrently, new_scratch_path
from obscube.functions.columns import AXES
from obscube.operators.grids import Grid, normalize_product
from obscube.operators.observations import validate_lines, build_standard_table
from obscube.operators.targets import build_target
from obscube.plans.run_folder import RunFolder
from obscube.sources.products import open_source
from obscube.sources.sheets import read_sheet
from obscube.specs import (
    MetadataSpec,
    ProductSpec,
    SheetSpec,
    TargetTransform,
    WindowSpec,
)

SAMPLE_SHEET = SheetSpec(
    target="cell_count",
    schema=(
        "line_id bigint, sample_id bigint, station_id bigint, latitude string, longitude string, "
        "sampled_at string, size_fraction string, cell_count double, rel_abundance double, tem double, "
        "sal double, remarks string, received_at timestamp_ntz"
    ),
    id_column="sample_id",
    lat_column="latitude",
    lon_column="longitude",
    time_column="sampled_at",
    line_column="line_id",
)
REQUEST_SHEET = SheetSpec(
    target="cell_count", order_by=("request_file", "line_no"), keep_missing_targets=True
)
SAMPLE_DETAILS = (
    "station_id",
    "size_fraction",
    "rel_abundance",
    "tem",
    "sal",
    "remarks",
)

# Size fractions included in the forecasting dataset. The µ is the micro sign, U+00B5.
SIZE_FRACTIONS = {
    "filter_column": "size_fraction",
    "filter_values": ("0.8-5 µm", "25-180 µm"),
}
LOG_TARGET = TargetTransform("log", floor_quantile=0.01)
SITE_METADATA = MetadataSpec(extras=("tem", "sal"))

ALL_BANDS = ("rrs412", "rrs443", "rrs490", "rrs555")
REFLECTANCE = ProductSpec("reflectance", variables=("rrs412", "rrs443", "rrs490"))
NUTRIENTS = ProductSpec("nutrients", variables=("nh4", "no3", "po4"))
PHYSICS = ProductSpec(
    "physics",
    variables=("thetao", "so"),
    dimension_names={"time_counter": "time", "nav_lat": "lat", "nav_lon": "lon"},
    variable_names={"thetao": "sst", "so": "sss"},
)
WINDS = ProductSpec("winds", variables=("u10", "v10"))
GRIDDED_PRODUCTS = (REFLECTANCE, NUTRIENTS, PHYSICS, WINDS)

# Remote products, fetched only for a three-week window around each sample.
FETCHED_WINDOW = WindowSpec().resized(days=10)
COLOUR = ProductSpec(
    "colour", variables=("chl", "kd490", "bbp"), stage=False, window=FETCHED_WINDOW
)
MODEL = ProductSpec(
    "model", variables=("si", "co2_flux"), stage=False, window=FETCHED_WINDOW
)

# Model cells are three times as wide as satellite cells, so model windows need a larger extent.
FINE_WINDOW = WindowSpec(require_full=True)
COARSE_WINDOW = FINE_WINDOW.resized(degrees=0.12)
FORTNIGHT_WINDOW = FINE_WINDOW.resized(days=14)
LOOKBACK_WINDOW = replace(COARSE_WINDOW, days_before=30, days_after=0)


def create_run(
    spark: SparkSession, incremental: bool = False, bucketed: bool = False
) -> RunFolder:
    """Return an empty run folder in the cluster's shared scratch storage."""
    return RunFolder(
        spark, new_scratch_path(spark, "run"), incremental, bucketed=bucketed
    )


def build_log_target(observations: DataFrame) -> DataFrame:
    """Return ``id`` and the log-transformed cell count, clipped to a quantile floor."""
    return build_target(observations, ["target"], LOG_TARGET).values


@dataclass(frozen=True)
class Catalog:
    """Access to the programme's tables in one directory. Keyword arguments override fields of the relevant spec."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return a table's Parquet path."""
        return f"{str(self.folder).rstrip('/')}/{table}.parquet"

    def raw(self, table: str) -> DataFrame:
        """Read a raw table."""
        return self.spark.read.parquet(self.path(table))

    def sheet(self, **overrides: Any) -> SheetSpec:
        """Return the sample sheet's spec."""
        return replace(SAMPLE_SHEET, path=self.path("observations"), **overrides)

    def request_sheet(self) -> SheetSpec:
        """Return the sheet spec for the requested prediction locations and dates."""
        return replace(REQUEST_SHEET, path=self.path("prediction_points"))

    def lines(self, sheet_spec: SheetSpec | None = None) -> DataFrame:
        """Read and validate the lines of a sheet, defaulting to the sample sheet."""
        sheet_spec = sheet_spec or self.sheet()
        return validate_lines(read_sheet(self.spark, sheet_spec), sheet_spec)

    def observations(self, **overrides: Any) -> DataFrame:
        """Build the standard observation table."""
        return build_standard_table(self.lines(self.sheet(**overrides)))

    def samples(self, *extras: str) -> DataFrame:
        """Return the observations' id, location, time, target and ``extras`` columns, checkpointed for reuse."""
        return checkpoint_dataframe(
            self.observations().select("id", *AXES, "target", *extras)
        )

    def requests(self) -> DataFrame:
        """Return the prediction points with generated ids."""
        return build_standard_table(self.lines(self.request_sheet()))

    def located(self, product: ProductSpec, **overrides: Any) -> ProductSpec:
        """Return a gridded product's spec with its catalog table as the source."""
        return replace(product, **{"sources": (self.path(product.name),), **overrides})

    def product(self, product: ProductSpec, **overrides: Any) -> DataFrame:
        """Read a gridded product with normalised column names."""
        return open_source(self.spark, self.located(product, **overrides))

    def grid(self, product: ProductSpec) -> Grid:
        """Open a product as a grid for matching."""
        return Grid.of(self.product(product))

    def samples_and_grids(
        self, *products: ProductSpec, extras: tuple[str, ...] = ()
    ) -> list[Any]:
        """Return the ``samples`` followed by each product's ``grid``, all computed concurrently."""
        return run_concurrently(
            self.spark,
            partial(self.samples, *extras),
            *(partial(self.grid, p) for p in products),
        )

    def windows(
        self, product: ProductSpec, *extras: str, **overrides: Any
    ) -> DataFrame:
        """Read and normalise the fetched windows of a remote product."""
        raw_windows = self.raw(f"{product.name}_windows")
        return normalize_product(
            raw_windows, replace(product, **overrides), keep=["id", *extras]
        )
