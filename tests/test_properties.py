"""Tests for invariants that must hold for any input."""

import itertools
import random

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from obscube.operators import cutting
from obscube.operators.anchors import build_anchors, unmatched
from obscube.operators.channels import prepare_product
from obscube.operators.grids import Grid
from obscube.queries.catalog import COLOUR, Catalog
from obscube.queries.observations import parse_coordinates
from obscube.queries.observations_sql import LINE_POSITIONS
from obscube.specs import ChannelSpec, WindowSpec
from tests.builders import (
    POINT_SCHEMA,
    configured,
    day,
    make_df,
    collect_column,
    collect_tuples,
)
from tests.comparison import assert_same_rows, run_sql

CELL = st.tuples(st.integers(0, 19), st.integers(0, 19), st.integers(0, 4))
SMALL_CELL = st.tuples(st.integers(0, 3), st.integers(0, 2), st.integers(0, 2))
VALUE = st.none() | st.integers(-9, 9)
FAST_SETTINGS = settings(
    max_examples=10, deadline=None, database=None, derandomize=True
)


def table(spark, values):
    return make_df(
        spark,
        f"{POINT_SCHEMA}, v double",
        [(1, i, j, day(k), value) for (i, j, k), value in values.items()],
    )


@FAST_SETTINGS
@given(st.dictionaries(CELL, VALUE, min_size=20), st.lists(CELL, min_size=3))
def test_each_observation_is_unmatched_or_has_dense_window_of_grid_values(
    spark, values, coords
):
    grid = Grid.of(table(spark, values).drop("id"))
    points_df = make_df(
        spark, POINT_SCHEMA, [(n, i, j, day(k)) for n, (i, j, k) in enumerate(coords)]
    )
    anchors_df = build_anchors(
        points_df,
        grid.axes,
        WindowSpec(lat_reach=6, lon_reach=9, lat_tolerance=2, lon_tolerance=2),
    )
    rows = collect_tuples(cutting.cut_windows(anchors_df, grid))

    windows = {
        sample_id: list(cells)
        for sample_id, cells in itertools.groupby(rows, key=lambda row: row[0])
    }
    assert sorted([*windows, *collect_column(unmatched(anchors_df), "id")]) == list(
        range(len(coords))
    )
    for cells in windows.values():
        expected_positions = itertools.product(
            *(range(max_index + 1) for max_index in cells[-1][1:4])
        )
        assert [cell[1:4] for cell in cells] == list(expected_positions)
        assert all(
            value == values.get((lat, lon, time.day - 1))
            for *_, lat, lon, time, value in cells
        )


def test_coordinate_parsing_matches_reference_sql_for_mixed_symbols(
    spark, awkward_dir, tmp_path
):
    # Token choices for synthetic coordinate strings, including deliberately malformed ones.
    token_choices = [
        ["", "", " ", " ", "-", "."],
        ["41", "0.5", "7.", "1e2"],
        ["°", "º", "Â°", "Âº", "", " °"],
        ["", " ", "\n"],
        ["22", "3.25", "4.5.6", ""],
        ["'", "’", "′", "", "''", "‘’'", " '"],
        ["", " "],
        ["48", "1.5", "", "9."],
        ['"', "″", "“", "’’", "'", ""],
        ["", " "],
        ["N", "S", "W", "s", "", "South, by hand"],
    ]
    rng = random.Random(4)
    latitudes = [
        "".join(
            rng.choice(tokens) for tokens in token_choices[: rng.choice([2, 5, 11, 11])]
        )
        for _ in range(20_000)
    ]
    other_fields = (
        Catalog(spark, awkward_dir)
        .raw("observations")
        .drop("line_id", "latitude")
        .schema
    )
    sheet_df = make_df(spark, "line_id long, latitude string", enumerate(latitudes))
    sheet_df = sheet_df.withColumns(
        {field.name: lit(None).cast(field.dataType) for field in other_fields}
    )
    pq.write_table(sheet_df.toArrow(), tmp_path / "observations.parquet")
    assert_same_rows(
        parse_coordinates(spark, str(tmp_path)), run_sql(LINE_POSITIONS, str(tmp_path))
    )


def test_cube_is_independent_of_input_partitioning(spark, awkward_dir):
    windows_df = Catalog(spark, awkward_dir).windows(COLOUR)
    spec = ChannelSpec(
        fill_along=["time", "lat"],
        anomalies=["chl"],
        log=False,
        step_limit=5,
        min_coverage=0.3,
    )
    expected = prepare_product(windows_df, spec).windows.toArrow()
    with configured(
        spark,
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 50,
        },
    ):
        assert_same_rows(
            prepare_product(windows_df.repartition(13), spec).windows, expected
        )
