"""Jobs that replay a table through a streaming query, stopping after each batch, and read the stored results."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count_if
from pyspark.sql.streaming import DataStreamWriter

from obscube.functions.columns import AXES, DELIVERY_ID, all_missing
from obscube.operators.anchors import build_anchors
from obscube.operators.observations import LINE_ID, validate_lines
from obscube.plans.stages import stage_products
from obscube.queries.catalog import (
    COLOUR,
    FINE_WINDOW,
    REFLECTANCE,
    SAMPLE_SHEET,
    Catalog,
    create_run,
)
from obscube.queries.updates import FULL_REFLECTANCE, stage_reflectance
from obscube.reports.products import compute_step_coverage
from obscube.specs import WindowSpec
from obscube.streaming.matching import CoverageTracker, match_point_stream
from obscube.streaming.replay import replay, create_streaming_session
from obscube.streaming.stores import (
    maintain_climatology,
    maintain_observations,
    maintain_product,
)

REFLECTANCE_SCHEMA = "time timestamp_ntz, latitude double, longitude double, rrs412 float, rrs443 float, rrs490 float, rrs555 float"
DELIVERY_SCHEMA = f"delivery_id bigint, {REFLECTANCE_SCHEMA}"
COLOUR_SCHEMA = "id bigint, time timestamp_ntz, lat double, lon double, chl float, kd490 float, bbp float"


def stream_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the standard observation table from an out-of-order stream that includes duplicates and corrections."""
    store = create_run(spark, incremental=True).observations()
    job = partial(maintain_observations, spec=SAMPLE_SHEET, store=store)
    replay(
        Catalog(spark, data_dir).raw("observations"),
        SAMPLE_SHEET.schema,
        job,
        together=[LINE_ID],
    )
    return store.read().select("id", LINE_ID, *AXES, "target")


def stream_match_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a 5x5 window of staged reflectance for each streamed line and summarise the stored results."""
    catalog = Catalog(spark, data_dir)
    run = create_run(spark)
    stage_products(run, [catalog.located(REFLECTANCE)])
    store = run.matches(REFLECTANCE.name)
    grid = run.open_grid(REFLECTANCE)
    window = replace(FINE_WINDOW, shape=(5, 5))

    def match_lines(stream: DataFrame) -> DataStreamWriter:
        points = validate_lines(stream, SAMPLE_SHEET).select(
            col(LINE_ID).alias("id"), *AXES
        )
        return match_point_stream(points, grid, window, store)

    replay(
        catalog.raw("observations"),
        SAMPLE_SHEET.schema,
        match_lines,
        together=[LINE_ID],
    )
    window_stats = (
        store.read()
        .groupBy("id")
        .agg(
            count_if(~all_missing(REFLECTANCE.variables)).alias("clear_cells"),
            avg("rrs443").alias("mean_rrs443"),
        )
    )
    return (
        store.anchors.read()
        .select("id", "status")
        .join(window_stats, "id", "left")
        .withColumnRenamed("id", LINE_ID)
    )


def stream_reflectance_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream out-of-order deliveries into the staged reflectance and return its daily coverage."""
    catalog = Catalog(spark, data_dir)
    staged = stage_reflectance(catalog, create_run(spark))
    job = partial(maintain_product, spec=FULL_REFLECTANCE, staged=staged)
    replay(
        catalog.raw("reflectance_updates"), DELIVERY_SCHEMA, job, together=[DELIVERY_ID]
    )
    return compute_step_coverage(staged.cells.read(), "rrs443")


def stream_window_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream daily reflectance out of order and return the completeness of each observation's window."""
    catalog = Catalog(spark, data_dir)
    samples, grid = catalog.samples_and_grids(REFLECTANCE)
    tracker = CoverageTracker(
        build_anchors(samples, grid.axes, WindowSpec()),
        create_run(spark).dataset("window_coverage"),
    )
    replay(
        catalog.raw("reflectance"),
        REFLECTANCE_SCHEMA,
        partial(tracker.track, spec=REFLECTANCE),
        together=["time"],
    )
    return tracker.read()


def stream_monthly_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly colour channel means from a stream of windows split across batches."""
    table = create_run(spark).dataset("climatology")
    job = partial(maintain_climatology, spec=COLOUR, table=table)
    colour_windows = Catalog(
        create_streaming_session(spark, partitions=2), data_dir
    ).raw("colour_windows")
    replay(colour_windows, COLOUR_SCHEMA, job, together=["id", "time"])
    return table.read()
