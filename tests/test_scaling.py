"""Tests that shuffle volume stays low and per-task data size stays bounded as the input grows."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from obscube import cluster
from obscube.functions.columns import AXES
from obscube.models.cube_network import Samples, train_cube_network
from obscube.operators import blocks
from obscube.operators.channels import prepare_product
from obscube.operators.grids import Grid
from obscube.operators.moving_means import moving_means
from obscube.operators.packed import CELLS_PER_STACK, ndarray_to_lists, batch_by_shape
from obscube.operators.tensors import training_rows
from obscube.operators.windows import unpack_windows
from obscube.reports.matching import diff_windows
from obscube.reports.validation import collocate
from obscube.reports.windows import compute_gap_filling_errors
from obscube.sources.tables import Table
from obscube.specs import ChannelSpec, WindowSpec
from tests.builders import (
    configured,
    day,
    make_df,
    collect_plan_metrics,
    product,
    collect_tuples,
)


def count_shuffled_rows(table):
    return sum(
        node["shuffleRecordsWritten"]
        for node in collect_plan_metrics(table, "ShuffleExchangeExec")
    )


def patchy(lat, lon, number):
    return None if (lat + 2 * lon + number) % 5 == 0 else 100.0 * lat + lon + number / 8


def test_moving_means_shuffle_each_cell_about_once(spark):
    grid = Grid.of(product(spark, range(20), range(20), range(5)))
    assert (
        count_shuffled_rows(moving_means(grid, WindowSpec().resized(degrees=1)))
        < 1.1 * 20 * 20 * 5
    )


def test_moving_means_span_block_boundaries_on_irregular_grid(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK", dict.fromkeys(AXES, 2))
    lats = [0, 1, 2, 3, 9]
    lons = [0, 2, 3]
    days = [0, 1, 2, 4]
    coords = [(lat, lon, number) for lat in lats for lon in lons for number in days]
    grid = Grid.of(product(spark, lats, lons, days, patchy).dropna())
    means_df = unpack_windows(
        moving_means(
            grid, WindowSpec(lat_reach=3, lon_reach=1, days_before=1, days_after=0)
        )
    )
    expected = []
    for lat, lon, number in coords:
        neighbours = [
            (y, x, t)
            for y, x, t in coords
            if abs(y - lat) <= 3 and abs(x - lon) <= 1 and 0 <= number - t <= 1
        ]
        values = [
            value for coord in neighbours if (value := patchy(*coord)) is not None
        ]
        sizes = (len(set(axis_coords)) for axis_coords in zip(*neighbours))
        expected.append(
            (
                lat,
                lon,
                day(number),
                *sizes,
                sum(values) / len(values) if values else None,
            )
        )
    assert (
        collect_tuples(means_df, *AXES, "n_lat", "n_lon", "n_time", "mean_v")
        == expected
    )


@pytest.mark.parametrize("kept", ["v is not null", "false"], ids=["patchy", "empty"])
def test_block_collocation_matches_point_collocation(spark, monkeypatch, kept):
    monkeypatch.setattr(blocks, "BLOCK", dict.fromkeys(AXES, 3))
    fine_blocks_df = blocks.generate_blocks(
        Grid.of(product(spark, range(8), range(4), range(4)))
    )
    coarse_grid = Grid.of(
        product(spark, [0, 2, 4], [1, 3], [0.5, 2], patchy).where(kept)
    )
    spec = WindowSpec(lat_tolerance=2, lon_tolerance=2)
    points_df = unpack_windows(
        fine_blocks_df.selectExpr(
            "*", "array_repeat(0, size(lat) * size(lon) * size(time)) as zero"
        )
    )
    expected = collect_tuples(
        collocate(
            points_df.selectExpr("xxhash64(*) as id", *AXES), [coarse_grid], spec
        ),
        *AXES,
        "v",
    )
    assert len(expected) == 8 * 4 * 4
    assert (
        collect_tuples(
            unpack_windows(collocate(fine_blocks_df, [coarse_grid], spec)), *AXES, "v"
        )
        == expected
    )


def make_cube(spark, num_samples, channel):
    """Build a 4 x 5 x 6 cube for each id, with a single channel holding the global cell index."""
    position_exprs = (
        "int(id div 30 % 4) as lat_i",
        "int(id div 6 % 5) as lon_i",
        "int(id % 6) as time_i",
    )
    return spark.range(0, 120 * num_samples, 1, 1).selectExpr(
        "id div 120 as id", *position_exprs, f"double(id) as {channel}"
    )


@pytest.fixture
def small_tasks(monkeypatch):
    """Lower the per-task row limit so that 1,200 cells require at least twelve tasks."""
    monkeypatch.setattr(cluster, "MAX_ROWS_PER_TASK", 100)


def make_windows(spark, num_samples):
    time_expr = "timestamp_ntz '2024-01-01' + interval 1 day * time_i as time"
    return make_cube(spark, num_samples, "v").selectExpr(
        "id", "double(lat_i) as lat", "double(lon_i) as lon", time_expr, "v"
    )


def get_shuffle_partition_counts(table):
    return [
        node["numPartitions"]
        for node in collect_plan_metrics(table, "ShuffleExchangeExec")
    ]


def test_gap_filling_validation_scales_partitions_with_window_count(spark, small_tasks):
    partition_counts = [
        max(
            get_shuffle_partition_counts(
                compute_gap_filling_errors(make_windows(spark, n))
            )
        )
        for n in (10, 20)
    ]
    assert partition_counts == [12, 24]


def test_prepacked_samples_match_dataframe_inputs_in_training_and_evaluation(spark):
    inputs = make_cube(spark, 12, "v"), spark.range(14).selectExpr(
        "id", "sin(id) as season"
    )
    target_df = spark.range(14).selectExpr("id", "cos(id) as target")
    is_holdout = expr("id % 3 = 0")
    samples = Samples.of(*inputs, target_df, batches=2)
    prepacked_model = train_cube_network(samples.where(~is_holdout), epochs=1)
    reference_model = train_cube_network(
        *inputs, target_df.where(~is_holdout), epochs=1, batches=2
    )
    assert prepacked_model.weights == pytest.approx(reference_model.weights)

    skill_df = prepacked_model.skill(samples.where(is_holdout))
    assert tuple(skill_df.first()) == pytest.approx(
        tuple(reference_model.skill(*inputs, target_df.where(is_holdout)).first())
    )
    assert collect_plan_metrics(skill_df, "ObjectHashAggregateExec") == []
    with pytest.raises(ValueError, match="other scales"):
        prepacked_model.skill(replace(samples, cube_scales={"v": (0.0, 1.0)}))


def test_batch_by_shape_copies_one_batch_at_a_time():
    count = 4000
    lengths = {"lat": 3, "lon": 3, "time": 31, "v": 3 * 3 * 31}
    windows = pa.table(
        {"id": np.arange(count)}
        | {name: ndarray_to_lists(np.ones((count, n))) for name, n in lengths.items()}
    )
    baseline_bytes = pa.total_allocated_bytes()
    ids = []
    for _, batch in batch_by_shape(windows):
        assert pa.total_allocated_bytes() - baseline_bytes < 3 * 8 * CELLS_PER_STACK
        ids += batch["id"].to_pylist()
    assert ids == list(range(count))


def test_packed_diff_matches_unpacked_diff_and_shuffles_one_row_per_window(spark):
    def make_packed_windows(*windows):
        schema = "id long, lat array<double>, lon array<double>, time array<timestamp_ntz>, v array<double>"
        return make_df(
            spark,
            schema,
            [(n, lats, [0.0], list(map(day, days)), v) for n, lats, days, v in windows],
        )

    unchanged_window = (1, [0], [0, 1], [1, None])
    before_df = make_packed_windows(
        unchanged_window,
        (2, [0], [0], [1]),
        (3, [0, 1], [0, 2], [1, 2, None, 4]),
        (5, [0], [0, 1], [None, 2]),
    )
    shifted_window = (3, [1, 2], [0, 1, 2], [None, 9, None, 7, 7, 7])
    after_df = make_packed_windows(
        unchanged_window,
        shifted_window,
        (4, [0], [0], [None]),
        (5, [0], [0, 1], [1, 3]),
    )
    expected = [
        (2, "removed", 1, 0, 0),
        (3, "changed", 4, 6, 1),
        (4, "added", 0, 1, 0),
        (5, "changed", 2, 2, 2),
    ]
    assert (
        collect_tuples(diff_windows(before_df, after_df))
        == collect_tuples(diff_windows(unpack_windows(before_df), after_df))
        == expected
    )
    assert count_shuffled_rows(diff_windows(before_df, after_df)) == 8


@pytest.mark.parametrize("floor_by", [(), ("id",), ("id", "time")])
def test_all_channel_steps_share_one_shuffle_with_bounded_partition_size(
    spark, small_tasks, floor_by
):
    spec = ChannelSpec(
        floor_by=floor_by, fill_along=AXES, step_limit=4, min_coverage=0.5
    )
    assert get_shuffle_partition_counts(
        prepare_product(make_windows(spark, 10), spec).windows
    ) == [12]


def test_default_channel_steps_scale_partitions_with_window_count(spark, small_tasks):
    partition_counts = [
        get_shuffle_partition_counts(prepare_product(make_windows(spark, n)).windows)
        for n in (10, 20)
    ]
    assert partition_counts == [[12], [24]]


def test_tensor_packing_uses_one_shuffle_with_bounded_partition_size(
    spark, small_tasks
):
    samples_df = training_rows(
        make_cube(spark, 10, "v"), spark.range(10).selectExpr("id", "1d as season")
    )
    assert collect_tuples(samples_df, "id", "features") == [
        (n, list(range(120 * n, 120 * n + 120))) for n in range(10)
    ]
    assert get_shuffle_partition_counts(samples_df) == [12]


def test_bucketing_preserves_nulls_and_duplicates_and_cleans_up_catalog(
    spark, tmp_path
):
    df = make_df(
        spark,
        "id string, `a.b` double",
        [("x", 1.0), (None, 2.0), (None, None), ("x", 1.0), ("y", None)],
    )
    table = Table(spark, f"{tmp_path}/it's 100% odd").write_bucketed(df, 3)
    assert (
        collect_tuples(table.read_bucketed())
        == collect_tuples(table.read())
        == collect_tuples(df)
    )
    assert not [
        entry.name
        for entry in spark.catalog.listTables()
        if entry.name.startswith("obscube")
    ]
    assert table.write_bucketed(df.limit(0), 3).read_bucketed().isEmpty()
    assert table.append(df, "later").buckets() is None
    assert collect_tuples(table.read_bucketed()) == collect_tuples(df)


def test_upsert_above_broadcast_limit_merges_and_partitions_in_one_shuffle(
    spark, run, monkeypatch
):
    staged = run.staged("product")
    original_write_files = Table.write_files
    shuffle_counts = []
    staged.write(product(spark, [0, 1], [0], [0, 1, 2]))
    updates_df = product(
        spark,
        [1],
        [0],
        [1, 2, 3],
        lambda lat, lon, number: None if number == 2 else 5.0,
    )

    def spy_write_files(table, rows, **options):
        if table is staged.cells:
            shuffle_counts.append(
                len(get_shuffle_partition_counts(rows)) + (not options.get("balanced"))
            )
        return original_write_files(table, rows, **options)

    monkeypatch.setattr(Table, "write_files", spy_write_files)
    monkeypatch.setattr(cluster, "MAX_BROADCAST_KEYS", 0)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        staged.upsert(updates_df.selectExpr("*", "7L as delivery_id"))
    unchanged_rows = [
        (lat, day(number), 1.0, None)
        for lat, number in [(0, 0), (0, 1), (0, 2), (1, 0)]
    ]
    upserted_rows = [(1, day(1), 5.0, 7), (1, day(2), None, 7), (1, day(3), 5.0, 7)]
    assert (
        collect_tuples(staged.read(), "lat", "time", "v", "delivery_id")
        == unchanged_rows + upserted_rows
    )
    assert shuffle_counts == [1]
