"""Test data builders and helpers for inspecting results."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from typing import Any
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from obscube.functions.columns import column
from obscube.sources import files

POINT_SCHEMA = "id long, lat double, lon double, time timestamp_ntz"


def day(number: float) -> datetime:
    """Return the timestamp ``number`` days after 2024-01-01."""
    return datetime(2024, 1, 1) + timedelta(days=number)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence[Any]]
) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )
    return spark.createDataFrame(table, struct)


def product(
    spark: SparkSession,
    lats: Iterable[float],
    lons: Iterable[float],
    days: Iterable[float],
    value_fn: Callable[
        [float, float, float], float | None
    ] = lambda lat, lon, number: 1.0,
) -> DataFrame:
    """Build a dense lat/lon/time grid with a single variable, ``v``."""
    coordinates = itertools.product(lats, lons, days)
    cells = (
        (day(number), lat, lon, value_fn(lat, lon, number))
        for lat, lon, number in coordinates
    )
    return make_df(spark, "time timestamp_ntz, lat double, lon double, v double", cells)


def window(spark: SparkSession, sample_id: int, *product_args: Any) -> DataFrame:
    """Build the window for one sample by adding an ``id`` column to a ``product`` grid."""
    return product(spark, *product_args).selectExpr(f"{sample_id}L as id", "*")


def make_time_series(
    spark: SparkSession, **channels: Sequence[float | None]
) -> DataFrame:
    """Build a single-location window with one daily time step per value."""
    schema = ", ".join([POINT_SCHEMA, *(f"`{name}` double" for name in channels)])
    steps = enumerate(zip(*channels.values()))
    return make_df(
        spark, schema, ((1, 0.0, 0.0, day(step), *values) for step, values in steps)
    )


@contextmanager
def configured(spark: SparkSession, settings: dict[str, Any]) -> Iterator[None]:
    """Temporarily set Spark config options. They are unset on exit, so only use keys left at their defaults."""
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


@contextmanager
def stop_before_publishing(table: str) -> Iterator[None]:
    """Inject and expect a failure after the table's data files are written but before its commit record is."""
    create_text = files.create_text

    def create_text_or_fail(spark: SparkSession, path: str, text: str) -> None:
        if f"/{table}/_records/" in path:
            raise RuntimeError("stopped on purpose")
        create_text(spark, path, text)

    with patch.object(files, "create_text", create_text_or_fail), pytest.raises(
        Exception, match="on purpose"
    ):
        yield


def collect_column(table: DataFrame, col_name: str, *order_by: str) -> list[Any]:
    """Collect one column as a list, sorted by ``order_by`` or, by default, by the column itself."""
    return (
        table.orderBy(*map(column, order_by or [col_name]))
        .select(column(col_name))
        .toArrow()[0]
        .to_pylist()
    )


def collect_tuples(table: DataFrame, *col_names: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    table = table.select(*map(column, col_names or table.columns))
    return [tuple(row) for row in table.orderBy(*map(column, table.columns)).collect()]


def collect_plan_metrics(table: DataFrame, node_class: str) -> list[dict[str, int]]:
    """Execute the physical plan and return the metrics of each ``node_class`` node, e.g. ``FileSourceScanExec``."""

    def iter_metrics(node: Any) -> Iterator[dict[str, int]]:
        class_name = node.getClass().getSimpleName()
        if class_name == node_class:
            metric_names = node.metrics().keys().mkString(" ").split()
            yield {
                metric: node.metrics().apply(metric).value() for metric in metric_names
            }
        if class_name == "AdaptiveSparkPlanExec":
            yield from iter_metrics(node.executedPlan())
        elif class_name.endswith("QueryStageExec"):
            yield from iter_metrics(node.plan())
        for child_index in range(node.children().size()):
            yield from iter_metrics(node.children().apply(child_index))

    execution = table.select("*")._jdf.queryExecution()
    execution.toRdd().count()
    return list(iter_metrics(execution.executedPlan()))
