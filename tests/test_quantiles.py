"""Tests for exact and approximate quantiles and the floors derived from them."""

import math

import numpy as np
import pytest

from obscube.operators.floors import (
    apply_floors,
    estimate_floors,
    fit_floors,
    floor_by_group,
)
from obscube.operators.quantiles import grouped_quantile, positive_quantiles
from obscube.queries.catalog import COLOUR, Catalog
from obscube.queries.channels import approx_channel_floors
from tests.builders import make_df, collect_column, make_time_series, window

RNG = np.random.default_rng(3)
SAMPLES = {
    "heavy_tail": RNG.lognormal(0, 30, 4000),
    "one_value_dominates": np.r_[np.full(3000, 0.25), RNG.random(1000)],
    "neighbouring_doubles": np.r_[1 + np.arange(3999) * 2.0**-52, 1.01],
    "extremes": np.r_[RNG.normal(size=3995), 5e-324, 1.7e308, math.inf, math.nan, 0.0],
}


@pytest.mark.parametrize("q", [0, 0.01, 0.5, 0.777, 1])
def test_quantiles_of_positive_values_are_exact(spark, q):
    df = make_df(
        spark, ", ".join(f"{name} double" for name in SAMPLES), zip(*SAMPLES.values())
    )
    for name, actual in positive_quantiles(df, list(SAMPLES), q).items():
        values = SAMPLES[name]
        assert actual == pytest.approx(
            np.quantile(values[np.isfinite(values) & (values > 0)], q), rel=4e-16, abs=0
        )


def test_grouped_quantiles_are_exact_for_skewed_groups(spark):
    groups = RNG.choice([None, 1, 1, 1, 1, 1, 2], 3000)
    values = RNG.integers(0, 400, 3000) / 7
    df = make_df(
        spark,
        "id long, g long, x double",
        [*zip(range(3000), groups, values), (-1, 3, 8.0), (-2, 4, None)],
    )
    actual = dict(grouped_quantile(df, ["g"], "x", 0.37).collect())
    assert actual == pytest.approx(
        {g: np.quantile(values[groups == g], 0.37) for g in (None, 1, 2)} | {3: 8.0}
    )


@pytest.mark.parametrize("q", [0, 0.5, 0.777, 1])
def test_grouped_quantiles_are_exact_for_any_sign_and_range(spark, q):
    df = make_df(
        spark,
        "id long, g string, x double",
        ((n, g, x) for g in SAMPLES for n, x in enumerate(SAMPLES[g])),
    )
    expected = {
        name: np.quantile(values[np.isfinite(values)], q)
        for name, values in SAMPLES.items()
    }
    assert dict(grouped_quantile(df, ["g"], "x", q).collect()) == pytest.approx(
        expected, rel=1e-12, abs=0
    )


def test_floors_clip_low_values_and_preserve_nulls(spark):
    windows_df = make_time_series(
        spark, a=[-1, 0, None, 1, 3], b=[-1, 0, None, None, 0]
    )
    for floored_df in (
        apply_floors(windows_df, fit_floors(windows_df, "ab", 0.5)),
        floor_by_group(windows_df, "ab", 0.5, ["id"]),
    ):
        assert collect_column(floored_df, "a", "time") == [2, 2, None, 2, 3]
        assert collect_column(floored_df, "b", "time") == [
            1e-12,
            1e-12,
            None,
            None,
            1e-12,
        ]


@pytest.mark.parametrize(
    ("by", "expected"),
    [(["lat"], [1, 1, 5, 5, 1, 3, 5, 7]), (["id", "lat"], [1, 1, 5, 5, 3, 3, 7, 7])],
)
def test_floors_by_position_aggregate_over_other_dimensions(spark, by, expected):
    first_df = window(
        spark, 1, [1, 5], [0], [0, 1], lambda lat, lon, day_offset: lat * day_offset
    )
    second_df = window(
        spark, 2, [3, 7], [0], [0, 1], lambda lat, lon, day_offset: lat * day_offset
    )
    assert (
        collect_column(
            floor_by_group(first_df.union(second_df), ["v"], 0, by),
            "v",
            "id",
            "lat",
            "time",
        )
        == expected
    )


def test_approx_floors_are_within_rank_error_tolerance(spark, data_root):
    windows = Catalog(spark, f"{data_root}/sf0.01").windows(COLOUR).toArrow()
    estimates = approx_channel_floors(spark, f"{data_root}/sf0.01").collect()
    assert len(estimates) == 9
    for row in estimates:
        values = windows[row.variable].to_numpy()
        values = values[values > 0]
        assert row.positive_values == len(values)
        assert (values < row.floor_value).mean() <= row.q + 0.001
        assert (values <= row.floor_value).mean() >= row.q - 0.001


def test_estimated_floor_uses_default_without_positive_values(spark):
    assert estimate_floors(
        make_time_series(spark, a=[0, None]), ["a"], [0.1], 0.001
    ).first() == ("a", 0.1, 0, 1e-12)
