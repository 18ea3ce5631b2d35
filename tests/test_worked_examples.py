"""Small examples at realistic resolutions, with results that can be verified by hand."""

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, lit

from obscube import (
    ChannelSpec,
    DatasetSpec,
    Grid,
    ProductSpec,
    RegridSpec,
    SheetSpec,
    WindowSpec,
    build_cubes,
    build_dataset,
    match_observations,
    pack_cube,
    training_rows,
)
from obscube.operators.masks import add_masks
from tests.builders import (
    POINT_SCHEMA,
    day,
    make_df,
    collect_column,
    product,
    collect_tuples,
    window,
)


def make_axis(start, step, count):
    return [start + step * index for index in range(count)]


def make_sheet_spec(tmp_path, coordinates):
    lines = [
        f"{n},{lat},{lon},2024-01-03,{n}" for n, (lat, lon) in enumerate(coordinates, 1)
    ]
    (tmp_path / "sheet.csv").write_text("\n".join(["Id,lat,lon,time,y", *lines]))
    return SheetSpec("y", path=str(tmp_path / "sheet.csv"))


def test_sample_at_edge_of_4km_grid_is_unmatched(spark):
    grid = Grid.of(
        product(spark, make_axis(40, 0.0417, 12), make_axis(10, 0.0417, 12), range(3))
    )
    points_df = make_df(
        spark,
        POINT_SCHEMA,
        [(n, lat, 10.2, day(1)) for n, lat in enumerate([40.2, 40.25, 40.4787], 1)],
    )
    windows_df = match_observations(
        points_df, grid, WindowSpec(lat_tolerance=10, lon_tolerance=10)
    )
    assert collect_tuples(pack_cube(windows_df), "id", "shape") == [
        (1, [3, 3, 3, 1]),
        (2, [3, 3, 3, 1]),
    ]


def test_unmatched_sample_keeps_target_but_is_excluded_from_training(
    spark, run, tmp_path
):
    cells_df = product(spark, make_axis(40, 0.05, 8), make_axis(10, 0.05, 9), range(5))
    cells_df.toDF("time", "latitude", "longitude", "RRS412").write.parquet(
        str(tmp_path / "colour")
    )
    channel_spec = ChannelSpec(masks=[], step_limit=2)
    colour_product = ProductSpec(
        "colour", [str(tmp_path / "colour")], group="optics", channels=channel_spec
    )
    sheet_spec = make_sheet_spec(
        tmp_path, [(40.1, 10.1), (40.15, 10.15), (40.2, 10.2), (0, 0)]
    )
    datasets = build_dataset(run, DatasetSpec(sheet_spec, [colour_product]))
    assert collect_column(datasets["target"].read(), "id") == [1, 2, 3, 4]
    training_df = training_rows(
        *(datasets[name].read() for name in ("optics", "meta", "target"))
    )
    assert collect_tuples(training_df, "id", "shape", "target") == [
        (n, [3, 3, 2, 1], n) for n in (1, 2, 3)
    ]


def test_prefetched_window_groups_are_regridded_to_common_grid(spark, run, tmp_path):
    def make_windows(grid_size, *channels):
        cells_df = product(
            spark, np.linspace(0, 1, grid_size), np.linspace(0, 1, grid_size), range(3)
        )
        return cells_df.withColumns(
            {"id": explode(lit([1, 2])), **dict.fromkeys(channels, col("v"))}
        ).drop("v")

    products = [
        ProductSpec("nut", channels=ChannelSpec(masks=[], step_limit=2)),
        ProductSpec("optics", channels=ChannelSpec(step_limit=2)),
    ]
    spec = DatasetSpec(
        make_sheet_spec(tmp_path, [(0, 0)] * 2), products, regrid=RegridSpec("optics")
    )
    datasets = build_cubes(
        run,
        spec,
        {"nut": make_windows(2, "nh4", "no3"), "optics": make_windows(3, "refl")},
    )
    assert [
        collect_tuples(pack_cube(datasets[name].read()), "shape", "channels")[0]
        for name in ("nut", "optics")
    ] == [
        ([3, 3, 2, 2], ["nh4", "no3"]),
        ([3, 3, 2, 3], ["refl", "cloud_mask", "land_mask"]),
    ]


@pytest.mark.parametrize(
    ("empty_cells", "kinds", "mask", "expected"),
    [
        ({0, 2}, ["cloud_mask", "land_mask"], "land_mask", [1, 0, 1]),
        ({0, 2}, ["cloud_mask"], "cloud_mask", [1, 0, 1]),
        ({0}, ["land_mask"], "land_mask", [1, 0, 0]),
    ],
    ids=["satellite alone", "satellite for cloud", "model for land"],
)
def test_persistent_cloud_is_classified_as_land_unless_model_provides_land_mask(
    spark, empty_cells, kinds, mask, expected
):
    windows_df = window(
        spark,
        1,
        [0],
        range(3),
        range(2),
        lambda lat, lon, day_index: None if lon in empty_cells else 1,
    )
    assert (
        collect_column(add_masks(windows_df, ["v"], kinds), mask, "time", "lon")
        == expected * 2
    )
