"""Tests that scan pruning skips unneeded data without dropping required cells, for any number of windows."""

import itertools
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from obscube.cluster import checkpoint_dataframe
from obscube.functions.columns import AXES
from obscube.functions.tiles import (
    compute_tile_indices,
    encode_tile_ids,
    compute_tile_ranges,
    with_map_tile,
)
from obscube.operators import cover
from obscube.operators.anchors import build_anchors, filter_matched, window_cells
from obscube.operators.cover import Footprint, merge_boxes
from obscube.operators.cutting import cut_windows
from obscube.operators.grids import Grid
from obscube.queries import reports, reports_sql
from obscube.specs import ProductSpec, WindowSpec
from tests.builders import (
    POINT_SCHEMA,
    configured,
    day,
    make_df,
    collect_column,
    collect_plan_metrics,
    product,
)
from tests.comparison import assert_same_rows, run_sql

DEGREES = st.floats(-600, 600) | st.integers(-12, 12).map(lambda quarters: quarters / 4)
SINGLE_CELL_WINDOW = WindowSpec().resized(degrees=0, days=0)


def get_scan_metrics(df):
    (metrics,) = collect_plan_metrics(df, "FileSourceScanExec")
    return metrics


def make_point_grid(spark, size, step, first=0):
    """Build a ``size`` by ``size`` grid of tile-centred points on a single day, spaced ``step`` tiles apart."""
    coord_exprs = (
        f"({first} + id {op} {size} * {step} + 0.5d) / 4 as {axis}"
        for op, axis in zip(("div", "%"), AXES)
    )
    return spark.range(size * size).selectExpr(
        "id", "timestamp_ntz '2024-01-01' as time", *coord_exprs
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(DEGREES, min_size=3, max_size=3).map(sorted),
    st.lists(DEGREES, min_size=3, max_size=3).map(sorted),
)
def test_tile_ranges_include_every_tile_in_bounding_box(lats, lons):
    (tile_id,) = encode_tile_ids(
        compute_tile_indices(np.array(lats[1:2])),
        compute_tile_indices(np.array(lons[1:2])),
    )
    assert any(
        low <= tile_id <= high
        for ((low, high),) in compute_tile_ranges(
            np.array([lats[::2]]), np.array([lons[::2]])
        )
    )


def test_spark_tile_ids_match_numpy_and_are_contiguous_in_aligned_square(spark):
    coords = np.array(
        [*itertools.product([-900, -90, -0.01, 0, 0.25, 37.6, 359.9, 1e30], repeat=2)]
    )
    tiled_df = with_map_tile(
        make_df(
            spark,
            "id long, lat double, lon double",
            [(n, *coord) for n, coord in enumerate(coords)],
        )
    )
    assert (
        collect_column(tiled_df, "map_tile", "id")
        == encode_tile_ids(*compute_tile_indices(coords).T).tolist()
    )
    tile_ids = collect_column(
        with_map_tile(make_point_grid(spark, 16, 1, first=-32)), "map_tile"
    )
    assert tile_ids == list(range(tile_ids[0], tile_ids[0] + 256))


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(*[st.integers(0, 500)] * 2, *[st.integers(0, 9)] * 2), min_size=1
    ),
    st.integers(1, 12),
)
def test_merged_boxes_respect_limit_and_contain_all_inputs(spans, limit):
    corners = np.array(spans)[:, :2]
    sizes = np.array(spans)[:, 2:]
    merged = merge_boxes(
        np.stack([corners, corners + sizes], axis=1),
        encode_tile_ids(*corners.T),
        [1, 1],
        limit,
    )
    assert len(merged) <= limit
    for low, high in zip(corners, corners + sizes):
        assert ((merged[:, 0] <= low) & (high <= merged[:, 1])).all(axis=1).any()


def test_merge_boxes_merges_smallest_gaps_first():
    starts = np.array(
        [
            coarse + medium + fine
            for coarse in (0, 1 << 20)
            for medium in (0, 1 << 12)
            for fine in (0, 1 << 4)
        ]
    )
    boxes = np.stack([starts, starts + 1], axis=1)[:, :, None]
    lengths = [
        (np.diff(merge_boxes(boxes, starts, [1], limit), axis=1) + 1).sum()
        for limit in (8, 4, 2, 1)
    ]
    assert lengths == [8 * 2, 4 * 18, 2 * (4096 + 18), (1 << 20) + 4096 + 18]


def test_staged_scan_prunes_partitions_and_tiles_between_distant_observations(
    spark, run
):
    degrees = [step / 8 - 2 for step in range(32)]
    cells = product(
        spark,
        degrees,
        degrees,
        range(20),
        lambda lat, lon, day_offset: lat + 10 * lon + 100 * day_offset,
    )
    run.staged("p").write(cells)
    grid = run.open_grid(ProductSpec("p"))
    window = WindowSpec(lat_reach=0.125, lon_reach=0.125)
    anchors = build_anchors(
        make_df(
            spark, POINT_SCHEMA, [(1, -1.75, -1.75, day(1)), (2, 1.5, 1.5, day(18))]
        ),
        grid.axes,
        window,
    )

    pruned_df = Footprint.of(anchors).needed(grid.cells)
    num_days = 6
    num_tiles = 8
    cells_per_window_step = 9
    assert [
        pruned_df.select(name).distinct().count() for name in ("step_date", "map_tile")
    ] == [num_days, num_tiles]
    assert pruned_df.count() < num_days * 2 * cells_per_window_step
    assert get_scan_metrics(pruned_df)["numPartitions"] == num_days
    scan = pruned_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert (
        "LessThanOrEqual(map_tile"
        in scan.metadata().apply("PushedFilters").partition("Or(")[2]
    )
    assert_same_rows(cut_windows(anchors, grid), cut_windows(anchors, Grid.of(cells)))


def test_skips_row_groups_when_windows_span_over_20k_tiles(spark, run, monkeypatch):
    with configured(spark, {"parquet.block.row.count.limit": 1000}):
        run.staged("p").write(
            make_point_grid(spark, 700, 1, first=-350).selectExpr(
                "time", "lat", "lon", "lat + lon as v"
            )
        )
    grid = run.open_grid(ProductSpec("p"))
    corner_points = make_point_grid(spark, 110, 1, first=-347).union(
        make_point_grid(spark, 110, 1, first=233)
    )
    anchors = build_anchors(corner_points, grid.axes, SINGLE_CELL_WINDOW)
    for max_blocks, max_boxes, max_scan_ratio in [
        (50_000, 256, 0.10),
        (300, 16, 0.16),
        (8, 2, 0.35),
    ]:
        monkeypatch.setattr(cover, "MAX_BLOCKS", max_blocks)
        monkeypatch.setattr(cover, "MAX_BOXES", max_boxes)
        footprint = Footprint.of(anchors)
        pruned_df = footprint.needed(grid.cells)
        assert (
            len(footprint.blocks) <= max_blocks
            and get_scan_metrics(pruned_df)["numOutputRows"] < max_scan_ratio * 700**2
        )
        assert (
            pruned_df.join(corner_points, ["lat", "lon"])
            .select("map_tile")
            .distinct()
            .count()
            == 24_200
        )


@pytest.mark.parametrize(
    ("file_format", "rows_per_file", "files_read", "rows_read"),
    [("parquet", 80, 2, 2 * 80), ("csv", 80, 2, 2 * 80), ("parquet", 1600, 1, 8 * 80)],
    ids=["twenty files", "twenty text files", "twenty row groups"],
)
def test_unstaged_scan_skips_files_and_row_groups_between_distant_observations(
    spark, run, tmp_path, file_format, rows_per_file, files_read, rows_read
):
    cells = product(
        spark,
        range(20),
        range(20),
        range(4),
        lambda lat, lon, day_offset: lat + 100 * lon + 10_000 * day_offset,
    )
    source_df = cells.selectExpr(
        "time", "float(lat) as latitude", "float(lon) as longitude", "v"
    ).coalesce(1)
    path = str(tmp_path / "it's 100% é")
    write_options = {
        "maxRecordsPerFile": rows_per_file,
        "parquet.block.row.count.limit": 80,
    }
    source_df.sortWithinPartitions("time", "latitude").write.save(
        path, file_format, header=True, **write_options
    )
    grid = run.open_grid(ProductSpec("p", [path], file_format, stage=False))
    points = make_df(spark, POINT_SCHEMA, [(1, 1, 1, day(0)), (2, 18, 18, day(3))])
    anchors = build_anchors(points, grid.axes, WindowSpec().resized(degrees=1, days=0))

    pruned_df = Footprint.of(anchors).needed(grid.cells, grid.files)
    metrics = get_scan_metrics(pruned_df)
    assert (metrics["numFiles"], metrics["numOutputRows"], pruned_df.count()) == (
        files_read,
        rows_read,
        2 * 9,
    )
    assert_same_rows(cut_windows(anchors, grid), cut_windows(anchors, Grid.of(cells)))


@pytest.mark.parametrize("staged", [True, False], ids=["staged", "read in place"])
def test_pruning_preserves_scattered_window_cells_at_any_granularity(
    spark, run, monkeypatch, staged
):
    rng = random.Random(6)
    degrees = [step * 0.37 - 11 for step in range(60)]
    cells = product(spark, degrees, degrees, [step / 2 - 3 for step in range(24)])
    if staged:
        run.staged("p").write(cells)
    grid = run.open_grid(ProductSpec("p")) if staged else Grid.of(cells)
    points = [
        (n, rng.choice(degrees), rng.choice(degrees), day(rng.uniform(-3, 8)))
        for n in range(400)
    ]
    anchors = filter_matched(
        build_anchors(
            make_df(spark, POINT_SCHEMA, points),
            grid.axes,
            WindowSpec(0.4, 0.4, days_after=0),
        )
    )
    # Lower the threshold; otherwise no box on this small grid would qualify for the scan filter.
    monkeypatch.setattr(cover, "WORTHWHILE_TILES", 1)
    required_cells = window_cells(anchors).select(*AXES)
    row_counts = []
    for max_blocks, max_boxes in [(50_000, 256), (40, 9), (1, 1)]:
        monkeypatch.setattr(cover, "MAX_BLOCKS", max_blocks)
        monkeypatch.setattr(cover, "MAX_BOXES", max_boxes)
        pruned_df = Footprint.of(anchors).needed(grid.cells)
        assert required_cells.join(pruned_df, list(AXES), "left_anti").isEmpty()
        row_counts.append(pruned_df.count())
    assert row_counts == sorted(row_counts) and row_counts[0] < row_counts[-1] * 0.6


def test_falls_back_to_coordinate_pruning_when_staged_tile_encoding_differs(spark, run):
    cells = product(
        spark, range(9), range(9), [0], lambda lat, lon, day_offset: lat + 10 * lon
    )
    run.staged("p").cells.write(
        cells.selectExpr("*", "bigint(9 * lat + lon) as map_tile"),
        revision="row by row",
    )
    grid = run.open_grid(ProductSpec("p"))
    anchors = build_anchors(
        make_df(spark, POINT_SCHEMA, [(1, 2, 3, day(0))]), grid.axes, SINGLE_CELL_WINDOW
    )
    assert collect_column(Footprint.of(anchors).needed(grid.cells), "v") == [32]


def test_covered_cell_count_is_between_window_and_product_cell_counts(spark, data_root):
    savings = checkpoint_dataframe(reports.scan_savings(spark, f"{data_root}/sf0.001"))
    assert_same_rows(
        savings.drop("covered_cells"),
        run_sql(reports_sql.CELLS_IN_WINDOWS, f"{data_root}/sf0.001"),
    )
    assert all(
        row.window_cells <= row.covered_cells <= row.product_cells
        for row in savings.collect()
    )
