"""Tests for masks, time step selection and the order of channel transformations."""

import math
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql.functions import sqrt

from obscube.functions.columns import AXES, POSITIONS, get_channel_columns
from obscube.operators.channels import (
    add_anomalies,
    add_derived,
    monthly_means,
    prepare_product,
)
from obscube.operators.masks import add_masks, filter_by_coverage
from obscube.operators.steps import select_steps
from obscube.operators.tensors import pack_cube
from obscube.operators.windows import with_positions
from obscube.specs import ChannelSpec, ProductSpec, WindowSpec
from tests.builders import (
    POINT_SCHEMA,
    make_df,
    collect_column,
    make_time_series,
    collect_tuples,
    window,
)

BOTH_MASKS = ["cloud_mask", "land_mask"]
PASSTHROUGH_SPEC = ChannelSpec(
    masks=[], floor_quantile=None, log=False, fill_value=None
)


@pytest.mark.parametrize(("steps", "land"), [(20, 0.0), (21, 1.0)])
def test_land_mask_requires_more_than_95_percent_null_steps(spark, steps, land):
    masked = add_masks(
        make_time_series(spark, v=[1] + [None] * (steps - 1)), ["v"], BOTH_MASKS
    )
    assert collect_column(masked, "land_mask") == [land] * steps
    assert collect_column(masked, "cloud_mask", "time") == [0] + [1 - land] * (
        steps - 1
    )


def test_each_mask_can_be_computed_independently(spark):
    windows = make_time_series(spark, a=[0] + [None] * 29, b=[None, -1] + [None] * 28)
    assert (
        collect_column(add_masks(windows, "ab", ["cloud_mask"]), "cloud_mask", "time")
        == [0, 0] + [1] * 28
    )
    assert (
        collect_column(add_masks(windows, "a", ["land_mask"]), "land_mask") == [0] * 30
    )


@pytest.mark.parametrize(
    ("kinds", "min_ratio", "kept"),
    [
        (BOTH_MASKS, 0.5, [1]),
        (BOTH_MASKS, 0.51, []),
        (BOTH_MASKS, 0, [1]),
        (["cloud_mask"], 0.25, [1]),
        (["cloud_mask"], 0.3, []),
        ([], 1, [1, 2]),
    ],
)
def test_coverage_filter_identifies_water_from_available_masks(
    spark, kinds, min_ratio, kept
):
    coast = window(
        spark,
        1,
        [0, 1],
        [0],
        [0, 1],
        lambda lat, lon, day_offset: 1 if lat == day_offset == 0 else None,
    )
    inland = window(spark, 2, [0], [0], [0, 1], lambda *cell: None)
    filtered = filter_by_coverage(
        add_masks(coast.union(inland), ["v"], kinds), min_ratio
    )
    assert collect_column(filtered.select("id").distinct(), "id") == kept


@pytest.mark.parametrize(
    ("steps", "selection", "limit", "kept"),
    [
        (29, "past_to_center", 8, range(7, 15)),
        (29, "centered", 29, range(29)),
        (5, "Symmetric", 2, [1, 2]),
        (4, "center", 9, range(4)),
        (5, "Up-To-Center", 5, [0, 1, 2]),
        (5, "START", 2, [0, 1]),
        (5, "End", 2, [3, 4]),
        (2, "last", 6, [0, 1]),
    ],
)
def test_step_selections(spark, steps, selection, limit, kept):
    selected = select_steps(make_time_series(spark, v=range(steps)), limit, selection)
    assert collect_tuples(selected, "time_i", "v") == list(enumerate(kept))


def test_rejects_unknown_or_incompatible_step_selections(spark):
    past_only = WindowSpec(days_before=30, days_after=0)
    with pytest.raises(ValueError, match="unknown time selection"):
        ChannelSpec(step_selection="middle")
    with pytest.raises(ValueError, match="uneven window"):
        ProductSpec(
            "p",
            window=past_only,
            channels=ChannelSpec(step_limit=3, step_selection="Past-To-Center"),
        )
    with pytest.raises(ValueError, match="uneven window"):
        select_steps(make_time_series(spark, v=[1]), 3, "centered", cut_as=past_only)
    ProductSpec("p", window=past_only, channels=ChannelSpec(step_selection="centered"))


def test_monthly_means_aggregate_across_years(spark):
    times = [
        datetime(2020, 1, 31, 23),
        datetime(2021, 1, 1),
        datetime(2021, 2, 1),
        datetime(2021, 3, 1),
    ]
    values = dict(zip(times, [1, 3, 10, None]))
    windows = make_df(
        spark,
        f"{POINT_SCHEMA}, v double",
        [(1, 0, 0, time, value) for time, value in values.items()],
    )
    assert collect_column(
        add_anomalies(windows, monthly_means(windows, ["v"])), "v_anom", "time"
    ) == [-1, 1, 0, None]


@pytest.mark.parametrize(
    "derived", [("", "v"), ("w", " "), ("w", "u + 1"), ("w", "cloud_mask"), ("V", "1")]
)
def test_rejects_invalid_derived_channels(spark, derived):
    with pytest.raises(ValueError):
        prepare_product(
            make_time_series(spark, v=[1]),
            ChannelSpec(floor_quantile=None, derived=[derived]),
        )


def test_rejects_anomaly_of_unknown_channel(spark):
    with pytest.raises(ValueError, match="sst"):
        prepare_product(
            make_time_series(spark, v=[1]), replace(PASSTHROUGH_SPEC, anomalies=["sst"])
        )


def test_derived_channel_accepts_column_expression(spark):
    assert collect_column(
        add_derived(make_time_series(spark, v=[4, -4]), ["v"], [("root", sqrt("v"))]),
        "root",
        "time",
    ) == [2, None]


def test_applies_log_then_log1p(spark):
    cube = prepare_product(
        make_time_series(spark, v=[math.e, 0.1, 0]),
        replace(PASSTHROUGH_SPEC, log=True, log1p=True),
    ).windows
    assert collect_column(cube, "v", "time") == pytest.approx([math.log(2), None, None])


def test_channels_have_fixed_order_and_allow_arbitrary_names(spark):
    spec = ChannelSpec(
        masks=BOTH_MASKS[::-1],
        photoperiod=True,
        fill_along=["time"],
        derived=[("twice", "2 * v")],
        anomalies=["twice"],
        prefix=True,
    )
    cube = prepare_product(
        make_time_series(spark, **{"412.5": [1, 2], "v": [3, 4]}), spec, "p"
    ).windows
    assert get_channel_columns(cube) == [
        "p:412.5",
        "p:v",
        "p:twice",
        "p:twice_anom",
        *BOTH_MASKS,
        "photoperiod",
    ]
    assert pack_cube(cube).first().shape == [1, 1, 2, 7]


def test_dropped_steps_contribute_to_masks_floors_and_gap_filling(spark):
    spec = replace(
        PASSTHROUGH_SPEC,
        masks=BOTH_MASKS,
        floor_quantile=0,
        fill_along=["time"],
        step_limit=2,
    )
    cube = prepare_product(make_time_series(spark, v=[0, None, 4, 2]), spec).windows
    assert collect_tuples(cube, "time_i", "v", *BOTH_MASKS) == [
        (0, 2, 0, 0),
        (1, 3, 1, 0),
    ]


def test_applies_fitted_statistics_to_new_batch(spark):
    spec = replace(PASSTHROUGH_SPEC, floor_quantile=0, anomalies=["v"])
    train_batch = prepare_product(make_time_series(spark, v=[2, 4]), spec)
    new_batch = prepare_product(
        make_time_series(spark, v=[1, 9]), spec, fitted=train_batch.statistics
    )
    assert collect_tuples(new_batch.windows, "v", "v_anom") == [(2, -1), (9, 6)]


@pytest.mark.parametrize("has_positions", [False, True])
def test_selecting_subset_of_cell_keys_preserves_values(spark, has_positions):
    def cell_value(lat, lon, day_offset):
        return None if day_offset == 1 else 1.0 + lat * lat + lon + day_offset

    # The first latitude has none of the selected steps, so selected and dropped rows are indexed from different cells.
    windows = window(spark, 1, range(3), range(2), range(3), cell_value).where(
        "lat > 0 or day(time) = 1"
    )
    windows = with_positions(windows) if has_positions else windows
    fill_spec = replace(
        PASSTHROUGH_SPEC, fill_along=AXES, step_limit=2, step_selection="last"
    )
    for spec in (fill_spec, replace(fill_spec, photoperiod=True, anomalies=["v"])):
        full_df = prepare_product(windows, spec).windows
        for keys in (POSITIONS, AXES):
            projected_df = prepare_product(windows, spec, cell_keys=keys).windows
            assert collect_tuples(projected_df) == collect_tuples(
                full_df, "id", *keys, *get_channel_columns(full_df)
            )
