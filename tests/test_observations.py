"""Tests for reading the sample sheet and preparing the observations table. Invalid rows are synthetic test data."""

from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from obscube.operators.numbering import add_row_numbers
from obscube.operators.observations import (
    prepare_observations,
    rejected_lines,
    validate_lines,
)
from obscube.sources.sheets import read_sheet, read_sheet_csv
from obscube.specs import SheetSpec
from tests.builders import configured, make_df, collect_column, collect_tuples

SHEET_SCHEMA = (
    "line long, ID string, lat string, lon double, time string, y double, depth int"
)
SPEC = SheetSpec("y", id_column="Id", line_column="line")


@pytest.fixture(scope="module")
def sheet(spark):
    rows = [
        (1, "a", "41.5", 2.0, "2024-01-01", 1.0, 0),
        (2, "b", "41.5", 2.0, "2024-01-01", 2.0, 5),
        (3, "c", "41.5", 2.0, "2024-01-01", 3.0, 5),
        (4, "a", "42.5", 2.0, "2024-01-02", 4.0, 5),
        (4, "a", "42.5", 2.0, "2024-01-02", 4.0, 5),
        (5, "b", "41°N", 2.0, "2024-01-01", 5.0, 5),
        (6, None, "41.5", 2.0, "2024-01-01", 6.0, 5),
        (7, "d", "41.5", float("nan"), "2024-01-01", 7.0, 5),
        (8, "e", "41.5", 2.0, "2024-01-01", float("nan"), 5),
        (9, "f", "41.5", 2.0, "2024-01-01", 9.0, None),
    ]
    return make_df(spark, SHEET_SCHEMA, rows)


def test_latest_line_supersedes_earlier_lines_even_if_invalid(sheet):
    prepared_df = prepare_observations(sheet, SPEC)
    assert prepared_df.columns == [
        "id",
        "lat",
        "lon",
        "time",
        "target",
        "line_id",
        "depth",
    ]
    assert collect_tuples(prepared_df, "id", "lat", "target") == [
        ("a", 42.5, 4.0),
        ("c", 41.5, 3.0),
        ("f", 41.5, 9.0),
    ]


def test_rejected_lines_report_first_failure_reason(sheet):
    assert collect_tuples(
        rejected_lines(validate_lines(sheet, SPEC)), "line_id", "reason"
    ) == [
        (1, "superseded"),
        (2, "superseded"),
        (5, "unreadable_position"),
        (6, "missing_id"),
        (7, "missing_position"),
        (8, "missing_target"),
    ]


def test_missing_targets_can_be_kept(sheet):
    assert collect_column(
        prepare_observations(sheet, replace(SPEC, keep_missing_targets=True)), "id"
    ) == list("acef")


@pytest.mark.parametrize(("values", "kept"), [(["5"], "ac"), ([0], ""), ([], "acf")])
def test_filter_uses_column_type_and_runs_after_deduplication(sheet, values, kept):
    spec = replace(SPEC, filter_column="depth", filter_values=values)
    assert collect_column(prepare_observations(sheet, spec), "id") == list(kept)


def test_target_list_preserves_column_names_and_order(sheet):
    assert prepare_observations(sheet, replace(SPEC, target=["depth", "y"])).columns[
        4:6
    ] == ["depth", "y"]
    assert prepare_observations(sheet, replace(SPEC, target=["y"])).columns[4] == "y"


def test_column_with_reserved_name_is_renamed(sheet):
    assert (
        "sheet_target"
        in prepare_observations(
            sheet.withColumn("target", lit("diatoms")), SPEC
        ).columns
    )


@pytest.mark.parametrize(
    ("changes", "message"),
    [
        ({"lat_column": "north", "target": "z"}, r"lacks \['north', 'z'\]"),
        ({"filter_column": "fraction"}, "fraction"),
        ({"strict": True}, "41°N"),
        ({"line_column": None}, "repeat"),
        ({"id_column": "absent"}, "number it by"),
        ({"target": []}, "at least one"),
        ({"target": ["y", "y"]}, "repeated"),
    ],
)
def test_invalid_input_raises_descriptive_error(sheet, changes, message):
    with pytest.raises(ValueError, match=message):
        prepare_observations(sheet, replace(SPEC, **changes))


def test_row_numbers_are_contiguous_across_partitions(spark):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        lines_df = spark.range(0, 3000, numPartitions=5).selectExpr(
            "if(id < 100, 'b', 'a') as file", "-id as line"
        )
        numbered_df = add_row_numbers(lines_df, ["file", "line"], "n")
        assert (
            numbered_df.where("file = 'a'")
            .select(spark_partition_id())
            .distinct()
            .count()
            > 4
        )
        assert collect_column(numbered_df, "n", "file", "line") == list(range(3000))
        assert add_row_numbers(lines_df.limit(0), ["line"], "n").count() == 0


def test_row_numbers_are_stable_after_shuffle_output_loss(spark):
    numbered_df = add_row_numbers(
        spark.range(0, 500, numPartitions=4).selectExpr("-id as line"), ["line"], "n"
    )
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert collect_column(numbered_df, "n", "line") == list(range(500))


def test_csv_without_ids_is_numbered_in_file_order_before_filtering(spark, tmp_path):
    header = "lat,lon,time,y\n"
    (tmp_path / "1.csv").write_text(
        header + "9,2,2024-03-10 02:30:00,1\n,2,2024-01-01,2\n7,2,2024-01-01,3\n"
    )
    (tmp_path / "2.csv").write_text(
        header + '"41°22\'48""N",2,2024-01-01,4\n' + "1,2,2024-01-01,5\n" * 9
    )
    spec = SheetSpec("y", path=str(tmp_path))
    prepared_df = prepare_observations(read_sheet(spark, spec), spec)
    assert collect_tuples(prepared_df, "id", "target")[:4] == [
        (0, 1.0),
        (2, 3.0),
        (3, 4.0),
        (4, 5.0),
    ]
    assert collect_column(prepared_df, "time", "id")[0] == datetime(2024, 3, 10, 2, 30)


def test_csv_schema_columns_are_resolved_by_name(spark, tmp_path):
    (tmp_path / "sheet.csv").write_text('note,y,id\n"",NaN,1\n x ,2.5,2\n')
    sheet_df = read_sheet_csv(spark, str(tmp_path), "id long, y double")
    assert collect_tuples(sheet_df, "id", "y", "note") == [
        (1, None, None),
        (2, 2.5, " x "),
    ]
    with pytest.raises(ValueError, match="lat"):
        read_sheet_csv(spark, str(tmp_path), "id long, lat double")
    with pytest.raises(FileNotFoundError):
        read_sheet_csv(spark, str(tmp_path / "absent.csv"), "id long")
