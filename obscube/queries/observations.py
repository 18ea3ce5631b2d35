"""Jobs that read, parse and validate the sample sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from obscube.cluster import new_scratch_path
from obscube.functions.columns import AXES
from obscube.operators.observations import LINE_ID, is_unreadable, rejected_lines
from obscube.queries.catalog import (
    SAMPLE_DETAILS,
    SAMPLE_SHEET,
    SIZE_FRACTIONS,
    Catalog,
    create_run,
)
from obscube.sources.sheets import read_sheet_csv, write_sheet_csv


def prepare_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the standardised observation table used by all downstream stages, along with its quarantine table."""
    observations = (
        create_run(spark).observations().write(Catalog(spark, data_dir).lines())
    )
    return observations.select("id", *AXES, "target", *SAMPLE_DETAILS)


def read_observation_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the sample sheet to CSV and read it back with its declared schema."""
    csv_dir = new_scratch_path(spark, "sheet")
    write_sheet_csv(Catalog(spark, data_dir).raw("observations"), csv_dir)
    return read_sheet_csv(spark, csv_dir, SAMPLE_SHEET.schema)


def parse_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line's coordinates into decimal degrees, flagging parse failures as ``unreadable``."""
    lines = Catalog(spark, data_dir).lines()
    return lines.select(
        LINE_ID, "lat", "lon", is_unreadable("lat", "lon").alias("unreadable")
    ).distinct()


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line's sampling timestamp, flagging parse failures as ``unreadable``."""
    lines = Catalog(spark, data_dir).lines()
    return lines.select(
        LINE_ID, "time", is_unreadable("time").alias("unreadable")
    ).distinct()


def rejected_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the lines excluded from the standardised table, and return them with their rejection reasons."""
    quarantine = (
        create_run(spark)
        .observations()
        .quarantine.write(rejected_lines(Catalog(spark, data_dir).lines()))
    )
    return quarantine.read().selectExpr(
        LINE_ID,
        "id as sample_id",
        "reason",
        "lat_text as latitude",
        "lon_text as longitude",
        "time_text as sampled_at",
    )


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ids to the prediction points in file and line order, then drop those missing coordinates or a timestamp."""
    return (
        Catalog(spark, data_dir)
        .requests()
        .select("id", "request_file", "line_no", *AXES, "target")
    )


def filter_size_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observations whose latest line exactly matches one of two size fraction labels."""
    return (
        Catalog(spark, data_dir)
        .observations(**SIZE_FRACTIONS)
        .select("id", *AXES, "target", "size_fraction")
    )
