"""Directory layout of a single dataset build."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from obscube.cluster import run_concurrently
from obscube.operators.cover import FileExtents
from obscube.operators.grids import Grid, axes_exceed_bounds, normalize_product
from obscube.plans.match_store import MatchStore
from obscube.plans.observation_store import ObservationStore
from obscube.plans.remote_product import RemoteMarker
from obscube.plans.staged_product import StagedProduct
from obscube.sources.files import count_input_files
from obscube.sources.products import open_source
from obscube.sources.tables import BY_WEEK, Table, by_id_bucket
from obscube.specs import ProductSpec


@dataclass(frozen=True)
class RunFolder:
    """Output directory of the pipeline stages, containing ``raw/``, ``processed/`` and ``datasets/``.

    Attributes:
        incremental: Partition windows by week and observations into ``id_buckets`` buckets, so that later
            merges rewrite only the affected partitions. Leaving it off saves a shuffle for one-off builds.
        ids_in_a_row: Number of consecutive ids that share a bucket, which co-locates a batch of new samples.
        bucketed: Bucket regridded cubes by ``id`` in the same way as the reference product's cube, so that
            they can be joined without a shuffle. The session must be allowed to create tables.
    """

    spark: SparkSession
    root: str
    incremental: bool = False
    id_buckets: int = 256
    ids_in_a_row: int = 4096
    bucketed: bool = False

    def staged(self, product_name: str) -> StagedProduct:
        """Return a product's staged copy."""
        return StagedProduct(self.spark, f"{self.root}/raw/{product_name}")

    def marker(self, product_name: str) -> RemoteMarker:
        """Return the marker for a product that is read directly from its source instead of being staged."""
        return RemoteMarker(self.spark, f"{self.root}/raw/{product_name}/marker")

    def observations(self, shared_path: str | None = None) -> ObservationStore:
        """Return the run's observation store, or the shared store at ``shared_path`` if given."""
        path = shared_path or f"{self.root}/processed/observations"
        partitioning = (
            by_id_bucket(self.id_buckets, self.ids_in_a_row)
            if self.incremental
            else None
        )
        return ObservationStore(self.spark, path, partitioning)

    def matches(self, product_name: str) -> MatchStore:
        """Return the store for a product's windows and unmatched ids."""
        path = f"{self.root}/processed/matches/{product_name}"
        return MatchStore(self.spark, path, BY_WEEK if self.incremental else None)

    def fetched_windows(self, product_name: str, usable: bool = True) -> Table:
        """Return the table of externally fetched windows that the audit found usable, or the quarantine table."""
        return Table(
            self.spark,
            f"{self.root}/processed/fetched/{product_name}/{'usable' if usable else 'quarantine'}",
        )

    def position_floors(self, product_name: str) -> Table:
        """Return the table of a product's per-position floors, which is written only if its cube uses them."""
        return Table(self.spark, f"{self.root}/processed/floors/{product_name}")

    def dataset(self, name: str) -> Table:
        """Return an output table: a feature group's cube, the target or the metadata."""
        return Table(self.spark, f"{self.root}/datasets/{name}")

    def open_product(self, spec: ProductSpec) -> DataFrame:
        """Read a product from its staged copy, falling back to its sources, or to its marker if it has none."""
        staged = self.staged(spec.name)
        marker = self.marker(spec.name)
        if staged.exists():
            return normalize_product(staged.read(), spec)
        if not spec.sources and marker.exists():
            return normalize_product(open_source(self.spark, marker.read()), spec)
        return open_source(self.spark, spec)

    def open_grid(self, spec: ProductSpec) -> Grid:
        """Open a product as a grid for matching.

        Stored axes are reused to avoid a scan, unless the bounds have narrowed since staging.
        For an unstaged product, only the coordinates are read.
        """
        staged = self.staged(spec.name)
        product_df = self.open_product(spec)
        if staged.exists():
            axes = staged.axes()
            return Grid.of(
                product_df, None if axes_exceed_bounds(axes, spec.bounds) else axes
            )
        if count_input_files(product_df) < 2:
            return Grid.of(product_df)
        grid, file_extents = run_concurrently(
            self.spark,
            partial(Grid.of, product_df),
            partial(FileExtents.of, product_df),
        )
        return replace(grid, files=file_extents)
