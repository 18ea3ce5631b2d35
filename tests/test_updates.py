"""Tests that merging late-arriving data matches a full rebuild, even after an interrupted write."""

from dataclasses import replace

import pytest

from obscube.operators.axes import build_axis_table
from obscube.operators.grids import Grid
from obscube.operators.observations import validate_lines
from obscube.plans.run_folder import RunFolder
from obscube.plans.stages import match_products, stage_products
from obscube.plans.updates import merge_deliveries, merge_late_lines
from obscube.queries.catalog import REFLECTANCE, Catalog
from obscube.queries.observations_sql import STANDARD_OBSERVATIONS
from obscube.queries.sql_parts import BANDS, extract_windows, anchor_points
from obscube.queries.updates_sql import MERGED_REFLECTANCE
from obscube.specs import DatasetSpec, SheetSpec, WindowSpec
from tests.builders import (
    POINT_SCHEMA,
    day,
    make_df,
    collect_column,
    product,
    stop_before_publishing,
    collect_tuples,
)
from tests.comparison import assert_same_rows, run_sql

DELIVERY_SCHEMA = (
    "delivery_id long, time timestamp_ntz, lat double, lon double, v double"
)
WINDOW = WindowSpec(lat_reach=1, lon_reach=1)


@pytest.fixture
def run(spark, tmp_path):
    return RunFolder(
        spark, str(tmp_path / "run"), incremental=True, id_buckets=2, ids_in_a_row=2
    )


def lines(spark, *rows):
    sheet_df = make_df(
        spark,
        f"line long, y double, {POINT_SCHEMA}",
        [(line_id, y, sample_id, 0, 0, day(0)) for line_id, sample_id, y in rows],
    )
    return validate_lines(sheet_df, SheetSpec("y", line_column="line"))


def test_out_of_order_upserts_keep_latest_delivery_and_skip_unaffected_partitions(
    spark, run
):
    staged = run.staged("p")
    staged.write(product(spark, [0, 1], [0], [0, 1]))
    first_day_partition = staged.cells.folders()[0]
    newer_df = make_df(
        spark,
        DELIVERY_SCHEMA,
        [(5, day(1), 0, 0, None), (4, day(1), 0, 0, 4.0), (5, day(2), 7, 0, 5.0)] * 2,
    )
    older_df = make_df(
        spark, DELIVERY_SCHEMA, [(3, day(1), 0, 0, 3.0), (3, day(1), 1, 0, 3.0)]
    )
    for delivery_df in (newer_df, older_df, newer_df):
        staged.upsert(delivery_df)
    assert collect_tuples(staged.cells.read(), "time", "lat", "v", "delivery_id") == [
        (day(0), 0, 1, None),
        (day(0), 1, 1, None),
        (day(1), 0, None, 5),
        (day(1), 1, 3, 3),
        (day(2), 7, 5, 5),
    ]
    assert first_day_partition in staged.cells.folders()
    assert_same_rows(staged.axes(), build_axis_table(staged.cells.read()))


def test_upsert_requires_all_dimension_and_variable_columns(spark, run):
    staged = run.staged("p")
    staged.write(product(spark, [0], [0], [0]).selectExpr("*", "5d as depth", "v as w"))
    with pytest.raises(ValueError, match=r"lacks \['depth', 'w'\]"):
        staged.upsert(make_df(spark, DELIVERY_SCHEMA, [(1, day(0), 0, 0, 9.0)]))


@pytest.mark.parametrize("table", ["cells", "axes"])
def test_interrupted_upsert_leaves_product_consistent_and_can_be_retried(
    spark, run, table
):
    staged = run.staged("p")
    delivery_df = make_df(spark, DELIVERY_SCHEMA, [(1, day(3), 2, 0, 9.0)])
    staged.write(product(spark, [0], [0], [0]))
    with stop_before_publishing(table):
        staged.upsert(delivery_df)
    assert_same_rows(staged.axes(), build_axis_table(staged.cells.read()))
    staged.upsert(delivery_df)
    assert collect_column(staged.cells.read(), "v") == [1, 9]
    assert_same_rows(staged.axes(), build_axis_table(staged.cells.read()))


def test_older_line_does_not_restore_quarantined_sample(spark, run):
    store = run.observations()
    store.write(lines(spark, (1, 1, 1.0), (5, 2, 5.0), (9, 3, None), (4, 4, 4.0)))
    late_lines = lines(
        spark,
        (6, 1, None),
        (2, 2, 2.0),
        (3, 3, 3.0),
        (7, 4, 7.0),
        (8, 5, 8.0),
        (10, None, 1.0),
    )
    with stop_before_publishing("standard"):
        store.merge(late_lines)
    for _ in range(2):
        assert collect_tuples(store.merge(late_lines), "id", "target") == [
            (2, 5.0),
            (4, 7.0),
            (5, 8.0),
        ]
        assert collect_column(store.quarantine.read(), "line_id") == [6, 9, 10]
    assert collect_column(store.merge(lines(spark, (11, 3, 11.0))), "id") == [
        2,
        3,
        4,
        5,
    ]


def test_merging_late_lines_and_deliveries_matches_full_rebuild(
    spark, run, awkward_dir, tmp_path
):
    catalog = Catalog(spark, awkward_dir)
    sheet_df = catalog.raw("observations")
    sheet_df.where("year(received_at) = 2024").write.parquet(
        str(tmp_path / "first.parquet")
    )
    spec = DatasetSpec(
        replace(catalog.sheet(), path=str(tmp_path / "first.parquet")),
        [catalog.located(REFLECTANCE)],
    )
    stage_products(run, spec.products)
    match_products(replace(run, incremental=False), spec)

    merge_late_lines(run, spec, sheet_df.where("year(received_at) = 2025"))
    merge_deliveries(run, spec, REFLECTANCE.name, catalog.raw("reflectance_updates"))
    anchors_sql = anchor_points(STANDARD_OBSERVATIONS, MERGED_REFLECTANCE)
    store = run.matches(REFLECTANCE.name)
    assert_same_rows(
        store.read(),
        run_sql(extract_windows(anchors_sql, MERGED_REFLECTANCE, BANDS), awkward_dir),
    )
    unmatched_ids = run_sql(
        f"SELECT id FROM ({anchors_sql}) WHERE status != 'matched'", awkward_dir
    )
    assert_same_rows(store.unmatched.read(), unmatched_ids)


def test_refresh_recomputes_only_changed_windows_and_matches_full_rebuild(spark, run):
    def make_points(*rows):
        return make_df(
            spark,
            POINT_SCHEMA,
            [
                (sample_id, lat, lon, day(day_index))
                for sample_id, lat, lon, day_index in rows
            ],
        )

    store = run.matches("p")
    rebuilt_store = run.matches("fresh")
    unchanged_points = [(1, 2, 2, 1), (2, 6, 6, 12), (3, 2, 6, 14)]
    initial_cells_df = product(spark, range(9), range(9), range(15))
    store.match(
        make_points(*unchanged_points, (4, 4, 4, 12), (5, 6, 2, 12)),
        Grid.of(initial_cells_df),
        WINDOW,
    )
    first_week_partition = store.windows.folders()[0]

    revised_cells_df = product(
        spark,
        range(9),
        range(9),
        range(16),
        lambda *cell: 2 if cell == (7, 7, 11) else 1,
    )
    observations_df = make_points(*unchanged_points, (4, 0, 4, 12), (6, 4, 4, 12))
    grid = Grid.of(revised_cells_df)
    refreshed_df = store.refresh(
        observations_df, grid, WINDOW, revised_cells_df.where("v = 2 or day(time) = 16")
    )
    rebuilt_store.match(observations_df, grid, WINDOW)
    assert collect_column(refreshed_df, "id") == [2, 3, 4, 5, 6]
    assert_same_rows(store.read(), rebuilt_store.read())
    assert collect_column(store.unmatched.read(), "id") == [4]
    assert store.finished() and first_week_partition in store.windows.folders()

    store.refresh(
        observations_df, Grid.of(revised_cells_df.selectExpr("*", "2 * v as w")), WINDOW
    )
    assert store.read().where("w is null").count() == 0
