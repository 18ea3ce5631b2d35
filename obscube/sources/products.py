"""Readers for gridded products."""

from __future__ import annotations

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from obscube.operators.grids import normalize_product
from obscube.sources import files
from obscube.specs import ProductSpec

logger = logging.getLogger(__name__)


def open_source(spark: SparkSession, spec: ProductSpec) -> DataFrame:
    """Load a product from its first readable source, standardise its column names and filter it to its bounds."""
    failures = []
    for source in spec.sources:
        try:
            raw = _load(spark, source, spec.format)
        except (FileNotFoundError, PySparkException, Py4JJavaError) as error:
            failures.append(f"{source}: {str(error).splitlines()[0]}")
            logger.info("product %s did not open from %s", spec.name, failures[-1])
        else:
            return normalize_product(raw, spec)
    raise FileNotFoundError(
        f"no source of product {spec.name!r} opens; tried {failures}"
    )


def _load(spark: SparkSession, source: str, file_format: str) -> DataFrame:
    if not files.exists(spark, source):
        raise FileNotFoundError("no such path")
    # Read CSV columns as strings and cast later, to avoid an inference scan and parsing in the session time zone.
    return spark.read.load(source, format=file_format, header=True)
