"""Tests for target transforms and metadata features."""

import math

import pytest

from obscube.operators.targets import audit_domain, build_target, build_metadata
from obscube.specs import MetadataSpec, TargetTransform
from tests.builders import POINT_SCHEMA, day, make_df, collect_column, collect_tuples


def make_targets(spark, **outputs):
    schema = ", ".join(["id long", *(f"{name} double" for name in outputs)])
    return make_df(
        spark,
        schema,
        (
            (sample_id, *values)
            for sample_id, values in enumerate(zip(*outputs.values()))
        ),
    )


@pytest.mark.parametrize(
    ("values", "transform", "expected"),
    [
        ([0, 900], TargetTransform("log", offset=100), [math.log(100), math.log(1000)]),
        (
            [0, 1, 9, None],
            TargetTransform("log", floor_quantile=0),
            [0, 0, math.log(9), None],
        ),
        ([-0.5, 1], TargetTransform("log1p"), [math.log(0.5), math.log(2)]),
        (
            [0, 1],
            TargetTransform("log", floor_quantile=0, min_positive=2),
            [math.log(2)] * 2,
        ),
        ([0, -3], TargetTransform("none", offset=5, floor_quantile=0.5), [0, -3]),
    ],
)
def test_applies_offset_then_floor_then_log(spark, values, transform, expected):
    assert collect_column(
        build_target(make_targets(spark, y=values), ["y"], transform).values, "y", "id"
    ) == pytest.approx(expected)


def test_computes_floor_per_output(spark):
    targets_df = make_targets(
        spark, counts=[1e4, 2e4, 3e4, 0], share=[1e-3, 2e-3, 3e-3, 0]
    )
    target = build_target(
        targets_df, ["share", "counts"], TargetTransform("log", floor_quantile=0.01)
    )
    assert target.values.columns == ["id", "share", "counts"]
    assert collect_column(target.floors, "floor_value", "output_i") == pytest.approx(
        [1.02e-3, 1.02e4]
    )
    assert collect_tuples(target.floors, "positive_values", "raised") == [
        (3, 2),
        (3, 2),
    ]


@pytest.mark.parametrize(
    ("transform", "message"),
    [
        ({"kind": "log"}, r"a has 1 \(minimum 0.0\), b has 2 \(minimum -1.0\)"),
        ({"kind": "log1p"}, r": b has 1 "),
        ({"kind": "log", "floor_quantile": 0.1}, r"\['b'\]: no value is positive"),
        ({"kind": "log", "floor_quantile": 1.1}, "from 0 to 1"),
        ({"kind": "sqrt"}, "unknown target transform"),
    ],
)
def test_invalid_transform_raises(spark, transform, message):
    with pytest.raises(ValueError, match=message):
        build_target(
            make_targets(spark, a=[0, 1], b=[-1, 0]),
            ["a", "b"],
            TargetTransform(**transform),
        )


def test_domain_audit_returns_rows_for_empty_input(spark):
    audit_df = audit_domain(make_targets(spark, y=[]), ["y"])
    assert collect_tuples(audit_df) == [
        ("log", "y", 0, 0, None, True),
        ("log1p", "y", 0, 0, None, True),
    ]


def test_metadata_feature_groups_can_be_disabled(spark):
    observations_df = make_df(
        spark, f"{POINT_SCHEMA}, tem double", [(1, 41.0, 2.0, day(365), None)]
    )
    row = (
        build_metadata(observations_df, MetadataSpec(extras=["time", "tem"]))
        .first()
        .asDict()
    )
    angle = 2 * math.pi * 366 / 365
    expected = dict(
        id=1,
        lat=41,
        lon=2,
        x_day=math.cos(angle),
        y_day=math.sin(angle),
        day=366,
        tem=None,
    )
    assert list(row) == list(expected) and row == pytest.approx(expected)
    assert build_metadata(
        observations_df, MetadataSpec(position=False, day=False)
    ).columns == ["id", "x_day", "y_day"]
    assert collect_tuples(
        build_metadata(observations_df, MetadataSpec(False, False, False))
    ) == [(1,)]
    with pytest.raises(ValueError, match="sal"):
        build_metadata(observations_df, MetadataSpec(extras=["sal"]))
