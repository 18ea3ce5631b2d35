"""Tests for grid snapping, window shape selection and window extraction."""

import random
from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from obscube.functions.columns import AXES, POSITIONS
from obscube.operators import axes, cutting
from obscube.operators.anchors import build_anchors, snap_to_grid, window_cells
from obscube.operators.cutting import cut_windows, match_observations, nearest_values
from obscube.operators.grids import Grid
from obscube.specs import WindowSpec
from tests.builders import (
    POINT_SCHEMA,
    configured,
    day,
    make_df,
    collect_column,
    product,
    collect_tuples,
)
from tests.comparison import assert_same_rows

UNIT_WINDOW = WindowSpec(lat_reach=1, lon_reach=1, lat_tolerance=1, lon_tolerance=1)
COORDINATES = st.integers(-40, 40).map(lambda n: n / 8) | st.integers(
    -(10**9), 10**9
).map(lambda n: n / 10**6)


def snap_points(spark, values, points, radius, local_limit=1000):
    axis = axes.load_axes(make_df(spark, "lat double", zip(values)), local_limit)["lat"]
    result = axis.snap(
        make_df(spark, "id long, lat double", enumerate(points)), radius, radius
    )
    return [
        row[1:]
        for row in collect_tuples(result, "id", "cell_lat", "first_lat", "window_lat")
    ]


def snap_points_brute_force(values, points, radius):
    values = sorted(values)
    cells = [
        min(values, key=lambda value: (abs(value - point), -value)) for point in points
    ]
    windows = [
        [value for value in values if cell - radius <= value <= cell + radius]
        for cell in cells
    ]
    return [
        (cell, values.index(window[0]), window) for cell, window in zip(cells, windows)
    ]


@settings(max_examples=20, deadline=None, database=None, derandomize=True)
@given(
    st.sets(COORDINATES, min_size=1),
    st.lists(COORDINATES, min_size=1),
    st.sampled_from([0, 0.25, 3.3]),
)
def test_snapping_matches_brute_force_search(spark, values, points, radius):
    assert snap_points(spark, values, points, radius) == snap_points_brute_force(
        values, points, radius
    )


@pytest.mark.parametrize(("local_limit", "broadcast_bytes"), [(7, 1 << 20), (1000, 0)])
def test_snapping_handles_axis_too_large_to_collect_or_broadcast(
    spark, monkeypatch, local_limit, broadcast_bytes
):
    monkeypatch.setattr(axes, "MAX_BROADCAST_BYTES", broadcast_bytes)
    values = [n / 4 for n in range(30)] + [50 + n / 1000 for n in range(20)] + [-900.0]
    points = [n / 8 for n in range(-8, 420)] + [-1e6, -450.0, 50.0105]
    assert snap_points(
        spark, values, points, 2.5, local_limit
    ) == snap_points_brute_force(values, points, 2.5)


def test_snapping_rounds_ties_up_and_tolerance_is_exclusive(spark):
    grid = Grid.of(product(spark, [4, 1, 0], [0, 1], [68, 69, 70]))
    points = [
        (1, 0.5, 0.5, day(69.5)),
        (2, 2.0, 0.0, day(69)),
        (3, 0.0, 0.0, day(71)),
        (4, 0.0, -0.99, day(67.01)),
    ]
    anchors = snap_to_grid(make_df(spark, POINT_SCHEMA, points), grid.axes, UNIT_WINDOW)
    assert collect_tuples(anchors, "id", "status", "cell_lat", "cell_time") == [
        (1, "matched", 1.0, day(70)),
        (2, "too_far", 1.0, day(69)),
        (3, "too_far", 0.0, day(70)),
        (4, "matched", 0.0, day(68)),
    ]


@pytest.mark.parametrize(
    ("places", "statuses"),
    [
        ([(2, 2), (0, 2)], ["matched", "clipped"]),
        ([(2, 2), (0, 2), (4, 2)], ["clipped", "matched", "matched"]),
        ([(0, 2), (2, 0)], ["clipped", "matched"]),
        ([(2, 2), (9, 2), (9, 2)], ["matched", "too_far", "too_far"]),
    ],
    ids=["larger area", "majority", "more latitudes", "rejected do not vote"],
)
def test_selects_most_common_window_shape(spark, caplog, places, statuses):
    grid = Grid.of(product(spark, range(5), range(5), range(3)))
    points = make_df(
        spark,
        POINT_SCHEMA,
        [(n, *location, day(1)) for n, location in enumerate(places)],
    )
    assert (
        collect_column(build_anchors(points, grid.axes, UNIT_WINDOW), "status", "id")
        == statuses
    )
    assert ("1 windows are unmatched" in caplog.text) == ("clipped" in statuses)


def test_require_full_drops_incomplete_lookback_windows(spark):
    grid = Grid.of(
        product(spark, [40], [10], range(60), lambda lat, lon, day_offset: day_offset)
    )
    points = make_df(
        spark,
        POINT_SCHEMA,
        [(n, 40.0, 10.0, day(day_offset)) for n, day_offset in enumerate([40, 59, 10])],
    )
    windows = match_observations(
        points, grid, WindowSpec(days_before=30, days_after=0, require_full=True)
    )
    assert collect_column(windows, "v", "id", "time_i") == [
        *range(10, 41),
        *range(29, 60),
    ]
    with pytest.raises(ValueError, match="days_after"):
        WindowSpec(days_after=-1)


def test_windows_wider_than_a_patch_are_dense_on_a_sparse_grid(spark):
    cells = product(
        spark, range(30), range(30), [0], lambda lat, lon, day_offset: 100 * lat + lon
    )
    grid = Grid.of(cells.where("v % 7 != 0"))
    points = make_df(
        spark, POINT_SCHEMA, [(n, n, 29 - n, day(0)) for n in range(9, 21)]
    )
    windows = match_observations(points, grid, UNIT_WINDOW.resized(degrees=9))
    expected = [
        (n, i, j, value if (value := 100 * (n - 9 + i) + 20 - n + j) % 7 else None)
        for n in range(9, 21)
        for i in range(19)
        for j in range(19)
    ]
    assert collect_tuples(windows, "id", "lat_i", "lon_i", "v") == expected


def test_distributed_and_collected_axes_produce_same_windows(spark):
    cells = product(
        spark,
        range(12),
        range(3),
        range(9),
        lambda lat, lon, day_offset: 100 * lat + 10 * lon + day_offset,
    )
    points = make_df(
        spark, POINT_SCHEMA, [(n, n / 2, 1.0, day(n / 3)) for n in range(24)]
    )
    distributed_grid = Grid.of(cells, local_limit=4)
    assert [
        distributed_grid.axes[axis].local is None for axis in ("lat", "lon", "time")
    ] == [True, False, True]
    assert_same_rows(
        *(
            match_observations(points, grid, UNIT_WINDOW)
            for grid in (distributed_grid, Grid.of(cells))
        )
    )


def test_salting_distributes_skewed_key_across_tasks_and_preserves_rows(
    spark, monkeypatch
):
    rng = random.Random(1)
    grid = Grid.of(
        product(spark, range(20), range(20), [0], lambda *cell: rng.random())
    )
    locations = [(3, 3)] * 900 + [
        (rng.randrange(1, 19), rng.randrange(1, 19)) for _ in range(300)
    ]
    points = make_df(
        spark,
        POINT_SCHEMA,
        [(n, *location, day(0)) for n, location in enumerate(locations)],
    )
    anchors = build_anchors(points, grid.axes, UNIT_WINDOW)
    expected_df = (
        window_cells(anchors)
        .join(grid.cells, list(AXES), "left")
        .select("id", *POSITIONS, *AXES, "v")
    )

    monkeypatch.setattr(cutting, "MIN_VALUES_PER_SALT", 10)
    with configured(
        spark,
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    ):
        salted_df = cut_windows(anchors, grid)
        rows_per_task = collect_column(
            salted_df.withColumn("task", spark_partition_id()).groupBy("task").count(),
            "count",
        )
        assert sum(rows_per_task) == 9 * len(locations)
        assert max(rows_per_task) < 0.4 * sum(rows_per_task)
        assert_same_rows(salted_df, expected_df)


def test_empty_or_unmatched_inputs_produce_no_windows(spark):
    cells = product(spark, [0], [0], [0])
    points = make_df(spark, POINT_SCHEMA, [(1, 0.0, 0.0, day(0))])
    assert match_observations(points.limit(0), Grid.of(cells)).count() == 0
    assert (
        match_observations(
            points, Grid.of(cells), replace(UNIT_WINDOW, shape=(3, 3))
        ).count()
        == 0
    )
    assert match_observations(points, Grid.of(cells.limit(0))).count() == 0
    assert collect_column(
        build_anchors(points, Grid.of(cells.limit(0)).axes, UNIT_WINDOW), "status"
    ) == ["too_far"]
    assert collect_tuples(nearest_values(points, Grid.of(cells))) == [(1, 1.0)]


def test_ignores_duplicate_grid_rows_and_rejects_conflicting_values(spark):
    cells = product(
        spark, range(3), range(3), [0], lambda lat, lon, day_offset: 10 * lat + lon
    )
    point = make_df(spark, POINT_SCHEMA, [(1, 1, 1, day(0))])
    corner = cells.where("v = 0")
    windows = match_observations(
        point, Grid.of(cells.union(corner).union(corner)), UNIT_WINDOW
    )
    assert collect_column(windows, "v", "lat_i", "lon_i") == [
        0,
        1,
        2,
        10,
        11,
        12,
        20,
        21,
        22,
    ]
    with pytest.raises(Exception, match="different values for one cell"):
        match_observations(
            point, Grid.of(cells.union(corner.replace(0, 7, "v"))), UNIT_WINDOW
        ).collect()
