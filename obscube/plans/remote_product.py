"""Marker files for products that are too large to stage and are read directly from their source."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from obscube.sources import files
from obscube.specs import ProductSpec

# The ProductSpec fields needed to open a product.
_MARKER_FIELDS = (
    "name",
    "sources",
    "format",
    "variables",
    "dimension_names",
    "variable_names",
    "bounds",
)


class RemoteMarker:
    """A small JSON file that records a product's sources, variables and bounds as lineage for its windows.

    Each write creates a new sequentially numbered file, so earlier markers remain as the run's history.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path

    def exists(self) -> bool:
        """Return whether a marker has been written."""
        return self._latest() > 0

    def read(self) -> ProductSpec:
        """Load the product spec from the latest marker."""
        return ProductSpec(
            **json.loads(
                files.read_text(self.spark, f"{self.path}/{self._latest()}.json")
            ),
            stage=False,
        )

    def write(self, product: ProductSpec) -> None:
        """Write a new marker with the fields needed to open the product."""
        content = json.dumps(
            {name: getattr(product, name) for name in _MARKER_FIELDS},
            indent=2,
            default=str,
        )
        files.create_text(self.spark, f"{self.path}/{self._latest() + 1}.json", content)

    def _latest(self) -> int:
        return files.get_max_file_number(self.spark, self.path, ".json")
