"""End-to-end dataset builds in a run folder, through the Python API and the CLI."""

import json
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from obscube import cli
from obscube.plans import stages
from obscube.plans.run_folder import RunFolder
from obscube.specs import (
    ChannelSpec,
    DatasetSpec,
    ProductSpec,
    RegridSpec,
    SheetSpec,
    TargetTransform,
    WindowSpec,
)
from tests.builders import day, collect_column, product, collect_tuples

SHEET_CSV = "Id,lat,lon,time,y\na,2,2,2024-01-03,0\nb,3,4,2024-01-03,10\nc,4,3,2024-01-02,100\nfar,50,50,2024-01-03,1000\n"
WINDOW = WindowSpec(lat_reach=1, lon_reach=1, lat_tolerance=2, lon_tolerance=2)


@pytest.fixture(scope="module")
def spec(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("inputs")
    (input_dir / "sheet.csv").write_text(SHEET_CSV)
    product(
        spark, range(7), range(7), range(5), lambda lat, lon, day_index: 1 + lat
    ).write.parquet(str(input_dir / "fine"))
    coarse_df = product(
        spark, range(0, 7, 2), range(0, 7, 2), range(5), lambda lat, lon, day_index: lon
    )
    coarse_df.write.parquet(str(input_dir / "coarse"))
    wide_window = WINDOW.resized(degrees=2)
    raw_channels = ChannelSpec(masks=[], floor_quantile=None, log=False)
    return DatasetSpec(
        SheetSpec("y", path=str(input_dir / "sheet.csv")),
        [
            ProductSpec(
                "fine", [str(input_dir / "fine")], group="optics", window=WINDOW
            ),
            ProductSpec(
                "coarse",
                [str(input_dir / "coarse")],
                stage=False,
                window=wide_window,
                channels=raw_channels,
            ),
        ],
        transform=TargetTransform("log", floor_quantile=0),
        regrid=RegridSpec("optics"),
    )


@pytest.fixture(scope="module")
def fine_only(spec):
    return replace(spec, products=spec.products[:1], regrid=None)


def get_file_mtimes(folder):
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*")}


def test_build_writes_aligned_cubes_and_skips_completed_stages(run, spec):
    datasets = stages.build_dataset(run, spec)
    assert list(datasets) == ["optics", "coarse", "target", "target_floor", "meta"]
    assert datasets["optics"].read().columns == [
        "id",
        "lat_i",
        "lon_i",
        "time_i",
        "v",
        "cloud_mask",
        "land_mask",
    ]
    assert collect_column(
        datasets["coarse"].read().where("id = 'a' and lat_i = 0 and time_i = 0"),
        "v",
        "lon_i",
    ) == [1, 2, 3]
    assert collect_column(
        stages.load_target(run, spec), "target", "id"
    ) == pytest.approx(np.log([10, 10, 100, 1000]))
    assert collect_column(run.matches("fine").unmatched.read(), "id") == ["far"]
    assert [run.staged(name).exists() for name in ("fine", "coarse")] == [True, False]

    mtimes_before = get_file_mtimes(f"{run.root}/raw") | get_file_mtimes(
        f"{run.root}/processed/matches"
    )
    assert stages.stage_products(run, spec.products) == {
        "fine": "kept",
        "coarse": "kept",
    }
    assert stages.match_products(run, spec) == {"fine": "kept", "coarse": "kept"}
    assert (
        get_file_mtimes(f"{run.root}/raw")
        | get_file_mtimes(f"{run.root}/processed/matches")
        == mtimes_before
    )
    assert run.observations().standard.version() == 2


def test_overwrite_without_matches_clears_windows_and_skips_product(
    run, fine_only, caplog
):
    stages.match_products(run, fine_only)
    no_match_spec = replace(
        fine_only,
        products=[replace(fine_only.products[0], window=replace(WINDOW, shape=(9, 9)))],
    )
    assert stages.match_products(run, no_match_spec, overwrite=True) == {
        "fine": "built"
    }
    assert (
        run.matches("fine").read().count(),
        run.matches("fine").unmatched.read().count(),
    ) == (0, 4)
    assert "optics" not in stages.build_cubes(run, no_match_spec)
    assert "product fine has no windows" in caplog.text
    with pytest.raises(ValueError, match="cannot regrid onto 'optics'"):
        stages.build_cubes(run, replace(no_match_spec, regrid=RegridSpec("optics")))


def test_overwrite_leaves_no_stale_rows_for_direct_file_reads(spark, run, fine_only):
    stages.match_products(run, fine_only)
    narrow_window = replace(
        WINDOW.resized(degrees=0, days=0), lat_tolerance=99, lon_tolerance=99
    )
    stages.match_products(
        run,
        replace(
            fine_only, products=[replace(fine_only.products[0], window=narrow_window)]
        ),
        True,
    )
    store = run.matches("fine")
    assert collect_column(spark.read.parquet(store.windows.path), "id") == [
        "a",
        "b",
        "c",
        "far",
    ]
    assert spark.read.csv(store.unmatched.path, header=True).count() == 0


def test_rebuild_without_floor_clears_floor_table(spark, run, fine_only):
    assert stages.build_dataset(run, fine_only)["target_floor"].read().count() == 1
    stages.build_cubes(run, replace(fine_only, transform=TargetTransform()))
    floor_table = run.dataset("target_floor")
    assert (
        floor_table.read().count() == spark.read.parquet(floor_table.path).count() == 0
    )


@pytest.mark.parametrize(
    ("onto", "steps", "message"),
    [
        ("typo", {}, "regrid onto"),
        ("optics", {"derived": [("x", "nope +")]}, "not an arithmetic expression"),
        ("optics", {"derived": [("x", "sqrt(w)")]}, "not plain arithmetic"),
        ("optics", {"derived": [("x", "v + 1")]}, "unknown channel 'v'"),
        ("optics", {"derived": [("x", "y"), ("y", "w")]}, "unknown channel 'y'"),
        ("optics", {"derived": [("W", "1")]}, "would replace"),
        (
            "optics",
            {"derived": [("x", "w")], "anomalies": ["x", "nope"]},
            r"lacks \['nope'\]",
        ),
    ],
)
def test_invalid_config_fails_before_creating_run_folder(
    run, spec, onto, steps, message
):
    with pytest.raises(ValueError, match=message):
        fine_product = replace(
            spec.products[0],
            variables=["v"],
            variable_names={"v": "w"},
            channels=ChannelSpec(**steps),
        )
        stages.build_dataset(
            run, replace(spec, products=[fine_product], regrid=RegridSpec(onto))
        )
    assert not Path(run.root).exists()


def test_group_shape_mismatch_fails_before_writing_datasets(spark, run, spec):
    windows_df = product(spark, [1, 2], [1], [0]).selectExpr("'a' as id", "*")
    index_gap_df = windows_df.selectExpr("*", "int(2 * lat - 2) as lat_i")
    with pytest.raises(
        ValueError, match=r"shape \[2, 1\] in 'coarse' but \[3, 1\] in 'optics'"
    ):
        stages.build_cubes(run, spec, {"fine": index_gap_df, "coarse": windows_df})
    assert not Path(run.root, "datasets").exists()


def test_regrids_other_groups_only_for_ids_passing_coverage_filter(spark, run, spec):
    windows_df = product(spark, [1], [1], [0]).selectExpr(
        "explode(array('a', 'b')) as id", "*"
    )
    cloudy_df = windows_df.selectExpr(
        "id", "time", "lat", "lon", "if(id = 'a', v, null) as v"
    )
    fine_product = replace(spec.products[0], channels=ChannelSpec(min_coverage=0.5))
    min_coverage_spec = replace(spec, products=[fine_product, spec.products[1]])
    datasets = stages.build_cubes(
        run, min_coverage_spec, {"fine": cloudy_df, "coarse": windows_df}
    )
    assert collect_column(datasets["coarse"].read(), "id") == ["a"]


def test_reuses_stored_axes_unless_bounds_narrow_after_staging(run, fine_only):
    bounded_product = replace(
        fine_only.products[0],
        bounds={"lat": (1, 5), "time": ("2024-01-02", None), "depth": (0, 2)},
    )
    stages.stage_products(run, [bounded_product])
    staged_grid = run.open_grid(bounded_product)
    narrower_grid = run.open_grid(replace(bounded_product, bounds={"lat": (2, 5)}))
    assert (staged_grid.axes["lat"].size, narrower_grid.axes["lat"].size) == (5, 4)
    assert all("/axes/" in file for file in staged_grid.axes["lat"].values.inputFiles())
    assert all(
        "/cells/" in file for file in narrower_grid.axes["lat"].values.inputFiles()
    )


def test_logs_rejected_lines_and_unmatched_observations(run, spec, tmp_path, caplog):
    invalid_lines = "d,2,2,2024/01/03,1\ne,2,2,2024-01-03T00:00:00Z,1\nf,north,2,2024-01-03,1\ng,2,2,2024-01-03,\n"
    (tmp_path / "sheet.csv").write_text(SHEET_CSV + invalid_lines)
    match_all_window = replace(
        WINDOW.resized(degrees=0), lat_tolerance=99, lon_tolerance=99
    )
    products = [spec.products[0], replace(spec.products[1], window=match_all_window)]
    with caplog.at_level("INFO", "obscube"):
        stages.match_products(
            run, DatasetSpec(SheetSpec("y", path=str(tmp_path / "sheet.csv")), products)
        )
    (warning,) = (
        record.message for record in caplog.records if record.levelname == "WARNING"
    )
    assert warning.endswith(
        "{'missing_target': 1, 'unreadable_position': 1, 'unreadable_time': 2}"
    )
    assert (
        "product fine leaves 1 of 4 observations unmatched: {'too_far': 1}"
        in caplog.text
    )
    assert "product coarse leaves 0 of 4 observations unmatched" in caplog.text


def test_rebuilds_matches_after_partial_overwrite(run, fine_only):
    stages.match_products(run, fine_only)
    store = run.matches("fine")
    store.windows.write(store.read().limit(1), revision="stopped")
    assert stages.match_products(run, fine_only) == {"fine": "built"}
    assert store.read().count() == 3 * 27


@pytest.mark.parametrize("shared", [False, True])
def test_out_of_domain_target_fails_before_writing_datasets(
    run, fine_only, tmp_path, shared
):
    shared_path = str(tmp_path / "observations") if shared else None
    spec = replace(
        fine_only, transform=TargetTransform("log"), shared_observations=shared_path
    )
    with pytest.raises(ValueError, match="target has 1"):
        stages.build_cubes(run, spec)
    assert not Path(run.root, "datasets").exists()


def test_run_with_shared_observations_does_not_store_observations_or_target(
    run, fine_only, tmp_path
):
    spec = replace(fine_only, shared_observations=str(tmp_path / "observations"))
    assert list(stages.build_dataset(run, spec)) == ["optics", "meta"]
    assert [path.name for path in Path(run.root, "processed").iterdir()] == ["matches"]
    missing_sheet_spec = replace(spec, sheet=replace(spec.sheet, path="absent.csv"))
    assert collect_column(stages.load_target(run, missing_sheet_spec), "target")[
        -1
    ] == pytest.approx(np.log(1000))


def test_prediction_cubes_reuse_shape_and_floors_from_training_run(
    spark, run, fine_only, tmp_path
):
    stages.build_dataset(run, fine_only)
    (tmp_path / "points.csv").write_text(
        "lat,lon,time,y\n0,3,2024-01-03,\n0,4,2024-01-03,\n1,1,2024-01-03,\n"
    )
    sheet_spec = SheetSpec(
        "y", path=str(tmp_path / "points.csv"), keep_missing_targets=True
    )
    prediction_run = RunFolder(spark, str(tmp_path / "scoring"))
    datasets = stages.build_dataset(
        prediction_run, DatasetSpec(sheet_spec, fine_only.products), fitted_on=run
    )
    cube_df = datasets["optics"].read().where("lon_i = 0 and time_i = 0")
    assert collect_tuples(cube_df, "id", "lat_i") == [(2, 0), (2, 1), (2, 2)]
    assert collect_column(cube_df, "v", "lat_i") == pytest.approx(np.log([2, 2, 3]))
    assert collect_column(datasets["target"].read(), "target") == [None] * 3


def test_prediction_cube_with_position_floors_is_independent_of_other_points(
    spark, run, fine_only, tmp_path
):
    products = [
        replace(
            fine_only.products[0],
            channels=ChannelSpec(floor_quantile=0.5, floor_by=["lat"], log=False),
        )
    ]
    stages.build_dataset(run, replace(fine_only, products=products))
    assert collect_tuples(run.position_floors("fine").read()) == [
        (0, 3),
        (1, 4),
        (2, 5),
    ]
    for name, extra_lines in {
        "alone": "",
        "in_company": "5,1,2024-01-03,\n5,2,2024-01-03,\n",
    }.items():
        (tmp_path / f"{name}.csv").write_text(
            f"lat,lon,time,y\n1,1,2024-01-03,\n{extra_lines}"
        )
        sheet_spec = SheetSpec(
            "y", path=str(tmp_path / f"{name}.csv"), keep_missing_targets=True
        )
        prediction_run = RunFolder(spark, str(tmp_path / name))
        cube_df = stages.build_dataset(
            prediction_run, DatasetSpec(sheet_spec, products), fitted_on=run
        )["optics"].read()
        assert collect_column(
            cube_df.where("id = 0 and lon_i = 0 and time_i = 0"), "v", "lat_i"
        ) == [3, 4, 5]


def test_remote_product_can_be_matched_from_marker_file_alone(run, spec):
    bounds = {"lon": (2, None), "time": (day(1), "2024-01-04")}
    remote_product = replace(
        spec.products[1],
        sources=["absent", *spec.products[1].sources],
        variables=["v"],
        bounds=bounds,
    )
    assert stages.stage_products(run, [remote_product]) == {"coarse": "built"}
    assert [path.name for path in Path(run.root).rglob("[!.]*") if path.is_file()] == [
        "1.json"
    ]

    moved_product = replace(remote_product, sources=["elsewhere"])
    assert stages.stage_products(run, [moved_product]) == {"coarse": "kept"}
    name_only_spec = DatasetSpec(
        spec.sheet,
        [ProductSpec("coarse", stage=False, window=WINDOW.resized(degrees=9))],
    )
    stages.match_products(run, name_only_spec)
    windows_df = run.matches("coarse").read()
    assert collect_tuples(
        windows_df.selectExpr("min(lon)", "min(time)", "max(time)")
    ) == [(2, day(1), day(3))]

    assert stages.stage_products(run, [moved_product], overwrite=True) == {
        "coarse": "built"
    }
    with pytest.raises(FileNotFoundError, match="no source of product 'coarse' opens"):
        stages.match_products(run, name_only_spec, overwrite=True)


def test_cli_runs_stages_in_pipeline_order(spark, spec, tmp_path, capsys):
    config = {
        "target": {"path": spec.sheet.path, "target_column": "y"},
        "products": [{"name": "fine", "dataset_ids": spec.products[0].sources}],
    }
    (tmp_path / "data.json").write_text(json.dumps(config))
    common_args = [
        "--config",
        str(tmp_path / "data.json"),
        "--run-root",
        str(tmp_path / "run"),
        "--quiet",
    ]
    cli.main(
        [
            *common_args,
            "--stage",
            "cubes",
            "--stage",
            "matchup",
            "--target-transform",
            "log",
            "--target-offset",
            "1",
        ]
    )
    summary = json.loads(capsys.readouterr().out)
    assert (summary["stages"], list(summary["datasets"])) == (
        ["matching", "cubes"],
        ["fine", "target", "meta"],
    )
    assert (
        collect_column(spark.read.parquet(summary["datasets"]["target"]), "target")[0]
        == 0
    )
