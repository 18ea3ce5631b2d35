"""Tests that packed windows produce the same cubes as the row-per-cell layout without shuffling individual cells."""

import random
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, sqrt

from obscube import cluster
from obscube.cluster import materialized
from obscube.functions.columns import AXES, CLOUD_MASK, LAND_MASK, POSITIONS
from obscube.operators import cutting, packed
from obscube.operators.anchors import build_anchors, snap_to_grid, window_cells
from obscube.operators.channels import prepare_product
from obscube.operators.cutting import cut_packed_windows, cut_windows
from obscube.operators.grids import Grid
from obscube.operators.windows import is_packed, unpack_windows
from obscube.specs import ChannelSpec, WindowSpec
from tests.builders import (
    POINT_SCHEMA,
    day,
    make_df,
    collect_plan_metrics,
    product,
    collect_tuples,
)
from tests.comparison import assert_same_rows

WINDOW = WindowSpec(
    lat_reach=2,
    lon_reach=1,
    days_before=11,
    days_after=11,
    lat_tolerance=1,
    lon_tolerance=1,
)
GAP_FILL_SPEC = ChannelSpec(fill_along=AXES, fill_value=None)
CHANNEL_SPECS = {
    "defaults": ChannelSpec(),
    "nothing": ChannelSpec(masks=[], floor_quantile=None, log=False, fill_value=None),
    "cloud and first steps": replace(
        GAP_FILL_SPEC, masks=[CLOUD_MASK], step_limit=3, min_coverage=0.55
    ),
    "land and last steps": replace(
        GAP_FILL_SPEC,
        masks=[LAND_MASK],
        step_limit=15,
        step_selection="last",
        min_coverage=1,
    ),
    "past steps": replace(
        GAP_FILL_SPEC,
        fill_along=["time", "lon"],
        step_limit=9,
        step_selection="past_to_center",
    ),
    "middle steps": replace(
        GAP_FILL_SPEC,
        step_limit=14,
        step_selection="centered",
        min_coverage=0.7,
        photoperiod=True,
    ),
    "anomaly of a filled channel": replace(
        GAP_FILL_SPEC, anomalies=["a.b"], log=False, prefix=True, step_limit=2
    ),
    "anomaly of a derived channel": ChannelSpec(
        derived=[("d", "1 / v")], anomalies=["d"], log=False, log1p=True
    ),
    "floors by position": replace(GAP_FILL_SPEC, floor_quantile=0.3, floor_by=["lon"]),
}


@pytest.fixture(scope="module")
def grid(spark):
    """Build a grid with cloud gaps, mostly null land cells, missing rows and a second channel with extra nulls."""
    rng = random.Random(8)

    def generate_value(lat, lon, day_offset):
        return rng.uniform(-1, 9) if rng.random() < (0.02 if lon < 4 else 0.7) else None

    cells_df = product(
        spark, range(30), range(12), range(20, 50), generate_value
    ).where("hash(lat, lon, time) % 19 != 0")
    return Grid.of(
        materialized(cells_df.selectExpr("*", "if(v > 3, v * v, null) as `a.b`"))
    )


@pytest.fixture(scope="module")
def anchors(spark, grid):
    """Build anchors with varied window shapes by keeping edge-clipped windows. A third share the same cell."""
    rng = random.Random(9)
    coords = [
        (rng.uniform(0, 29), rng.uniform(0, 11), day(rng.uniform(20, 49)))
        for _ in range(80)
    ]
    points_df = make_df(
        spark,
        POINT_SCHEMA,
        [(n, *coord) for n, coord in enumerate(coords + [(9, 6, day(33))] * 40)],
    )
    return materialized(snap_to_grid(points_df, grid.axes, WINDOW))


@pytest.fixture(scope="module")
def cell_rows(anchors, grid):
    joined_df = window_cells(anchors).join(grid.cells, list(AXES), "left")
    return materialized(joined_df.select("id", *POSITIONS, *AXES, "v", "`a.b`"))


@pytest.fixture(scope="module")
def packed_rows(anchors, grid):
    return materialized(cut_packed_windows(anchors, grid))


def sum_shuffle_metric(table, metric="shuffleRecordsWritten"):
    return sum(
        node[metric] for node in collect_plan_metrics(table, "ShuffleExchangeExec")
    )


def test_packed_window_stores_axes_and_values_with_time_varying_fastest(spark):
    cells_df = product(
        spark, [0, 1], [5], [0, 1], lambda lat, lon, day_offset: 10 * lat + day_offset
    )
    grid = Grid.of(cells_df.where("v != 10"))
    windows_df = cut_packed_windows(
        build_anchors(
            make_df(spark, POINT_SCHEMA, [(7, 0, 5, day(0))]), grid.axes, WINDOW
        ),
        grid,
    )
    assert collect_tuples(windows_df) == [
        (7, [0, 1], [5], [day(0), day(1)], [0, 1, None, 11])
    ]


@pytest.mark.parametrize(
    ("settings", "broadcast_keys"),
    [
        ({}, 10**6),
        (
            {
                "BRICK": dict.fromkeys(AXES, 3),
                "MAX_VALUES_PER_SALT": 3000,
                "BOX_HASHES": 5,
            },
            0,
        ),
    ],
    ids=["usual", "small salted bricks that are not broadcast"],
)
def test_packed_and_unpacked_windows_match_cell_join(
    monkeypatch, anchors, grid, cell_rows, settings, broadcast_keys
):
    monkeypatch.setattr(cluster, "MAX_BROADCAST_KEYS", broadcast_keys)
    for name, value in settings.items():
        monkeypatch.setattr(cutting, name, value)
    assert_same_rows(cut_windows(anchors, grid), cell_rows)
    assert_same_rows(unpack_windows(cut_packed_windows(anchors, grid)), cell_rows)


@pytest.mark.parametrize("days", [2, 40])
def test_sparse_samples_shuffle_only_required_time_steps_across_chunks(spark, days):
    grid = Grid.of(product(spark, [0], [0], range(400), lambda *cell: cell[-1]))
    sample_days = [41, 63, 70, 126, 300]
    points_df = make_df(
        spark, POINT_SCHEMA, [(offset, 0, 0, day(offset)) for offset in sample_days]
    )
    anchors_df = build_anchors(points_df, grid.axes, WindowSpec().resized(days=days))
    expected = [
        (offset, step)
        for offset in sample_days
        for step in range(offset - days, offset + days + 1)
    ]
    for cut_fn in (cut_windows, cut_packed_windows):
        assert (
            collect_tuples(unpack_windows(cut_fn(anchors_df, grid)), "id", "v")
            == expected
        )
        assert sum_shuffle_metric(cut_fn(anchors_df, grid)) <= len(expected) + len(
            sample_days
        )


def test_supports_channel_count_above_codegen_limit(anchors, grid, cell_rows):
    band_exprs = [f"v + {band} as band_{band}" for band in range(120)]
    wide_grid = replace(grid, cells=grid.cells.selectExpr(*AXES, *band_exprs))
    anchors_df = anchors.where("id < 10")
    expected = (
        cell_rows.where("id < 10")
        .selectExpr("id", *POSITIONS, *AXES, *band_exprs)
        .toArrow()
    )
    for cut_fn in (cut_windows, cut_packed_windows):
        assert_same_rows(unpack_windows(cut_fn(anchors_df, wide_grid)), expected)


def test_deduplicates_identical_grid_rows_and_raises_on_conflicts(
    anchors, grid, cell_rows
):
    grid_with_duplicates = replace(
        grid, cells=grid.cells.union(grid.cells.where("lat = 9"))
    )
    assert_same_rows(
        unpack_windows(cut_packed_windows(anchors, grid_with_duplicates)), cell_rows
    )
    grid_with_conflicts = replace(
        grid, cells=grid.cells.union(grid.cells.where("lat = 9").fillna(-5))
    )
    with pytest.raises(Exception, match="different values for one cell"):
        cut_packed_windows(anchors, grid_with_conflicts).collect()


@pytest.mark.parametrize("steps", CHANNEL_SPECS)
def test_channel_steps_produce_same_cube_in_both_layouts(
    monkeypatch, cell_rows, packed_rows, steps
):
    monkeypatch.setattr(packed, "CELLS_PER_STACK", 2000)
    expected = prepare_product(cell_rows, CHANNEL_SPECS[steps]).windows.toArrow()
    assert len(expected) > 0
    for keep_packed in (False, True):
        prepared_df = prepare_product(
            packed_rows, CHANNEL_SPECS[steps], keep_packed=keep_packed
        ).windows
        assert is_packed(prepared_df) == (
            keep_packed and not CHANNEL_SPECS[steps].floor_by
        )
        assert_same_rows(unpack_windows(prepared_df), expected)


def test_derived_channel_from_spark_column_is_evaluated_per_cell(
    cell_rows, packed_rows
):
    spec = replace(CHANNEL_SPECS["nothing"], derived=[("d", sqrt("v") + col("lat"))])
    assert_same_rows(
        *(
            prepare_product(df, spec, keep_packed=True).windows
            for df in (packed_rows, cell_rows)
        )
    )
