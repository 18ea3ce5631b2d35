"""Tests for configuration loading and validation."""

import json

import pytest

from obscube.config import load_config, parse_config
from obscube.specs import ChannelSpec, MetadataSpec, RegridSpec, WindowSpec

TARGET_CONFIG = {"path": "sheet.csv", "target_column": "y"}


def config(product=None, **sections):
    return {
        "target": TARGET_CONFIG,
        "products": [{"name": "p", **(product or {})}],
        **sections,
    }


def test_defaults():
    spec = parse_config(config({"dataset_id": "archive/p"}))
    (product,) = spec.products
    assert (spec.sheet.outputs, spec.metadata, spec.regrid) == (
        ["target"],
        MetadataSpec(),
        None,
    )
    assert (product.sources, product.stage, product.feature_group) == (
        ("archive/p",),
        False,
        "p",
    )
    assert (product.window, product.channels) == (WindowSpec(), ChannelSpec())


@pytest.mark.parametrize(
    ("own", "sides"),
    [
        ({}, (30, 0)),
        ({"time_window_days": 2}, (2, 2)),
        ({"time_window_days": 2, "time_window_days_after": 5}, (2, 5)),
        ({"time_window_days_before": 7}, (7, 0)),
        ({"time_window_days_before": None}, (4, 0)),
    ],
)
def test_product_time_window_overrides_inherited_bounds(own, sides):
    defaults = {
        "time_window_days": 4,
        "time_window_days_before": 30,
        "time_window_days_after": 0,
        "lat_window": 1,
    }
    window = parse_config(config({"matchup": own}, matchup=defaults)).products[0].window
    assert (window.days_before, window.days_after, window.lat_reach) == (*sides, 1)


def test_product_setting_overrides_default_even_when_null():
    overrides = {
        "positive_quantile": None,
        "fillna": None,
        "log": True,
        "mask_kinds": "land_mask",
        "positive_quantile_dims": ["Id", "lat", "lon"],
        "derived_variables": [{"name": "one", "expression": 1}],
        "feature_group": "g",
    }
    defaults = {"positive_quantile": 0.2, "log_products": False, "time_limit": 3}
    (product,) = parse_config(
        config({"preprocess": overrides}, preprocess=defaults)
    ).products
    assert product.feature_group == "g"
    assert product.channels == ChannelSpec(
        masks=("land_mask",),
        floor_quantile=None,
        floor_by=("time",),
        derived=(("one", "1"),),
        step_limit=3,
        fill_value=None,
    )


def test_accepts_numeric_band_names():
    overrides = {
        "exclude_from_log": 412,
        "derived_variables": {"name": "half", "expr": "a / 2"},
    }
    (product,) = parse_config(
        config({"rename_variables": {"RRS412": 412}, "preprocess": overrides})
    ).products
    assert product.variable_names == {"RRS412": "412"}
    assert (product.channels.log_except, product.channels.derived) == (
        ("412",),
        (("half", "a / 2"),),
    )


def test_yaml_nested_under_data_key_matches_flat_json(spark, tmp_path):
    (tmp_path / "a.yaml").write_text("""
        model: {layers: 3}
        data:
          target: {path: sheet.csv, target_column: y}
          products:
            - name: p
              source: local
              source_path: p.parquet
              open_dataset_kwargs: {maximum_depth: 2}
              preprocess: {derived_variables_epsilon: 1e-9, add_cloud_land_masks: false}
          regrid: {enabled: true, reference_group: p, method: Nearest}
        """)
    product = {
        "source": "local",
        "source_path": "p.parquet",
        "open_dataset_kwargs": {"maximum_depth": 2},
        "preprocess": {"derived_variables_epsilon": 1e-9, "mask_kinds": []},
    }
    regrid = {"enabled": True, "reference_group": "p", "method": "nearest"}
    (tmp_path / "b.json").write_text(json.dumps(config(product, regrid=regrid)))
    spec = load_config(spark, str(tmp_path / "a.yaml"))
    assert spec == load_config(spark, str(tmp_path / "b.json"))
    assert (spec.regrid, spec.products[0].bounds) == (
        RegridSpec("p", "nearest"),
        {"depth": (None, 2)},
    )


@pytest.mark.parametrize(
    ("faulty", "message"),
    [
        ({"products": [{"name": "p"}]}, "target section"),
        ({"target": TARGET_CONFIG}, "at least one product"),
        (
            config(target=TARGET_CONFIG | {"target_column": []}),
            "at least one target column",
        ),
        (
            config(target=TARGET_CONFIG | {"target_column": ["y", "y"]}),
            "repeated target column",
        ),
        (config(products=[{"name": "p"}, {"name": "p"}]), "repeated product"),
        (config({"name": "../p"}), "folder name"),
        (config({"feature_group": "meta"}), "would replace"),
        (config({"name": "target"}), "would replace"),
        (config({"rename_variables": {"a": "b", "b": "a"}}), "reuses an old name"),
        (
            config(preprocess={"derived_variables": ["a / b"]}),
            "a name and an expression",
        ),
        (
            config(
                preprocess={"derived_variables": [{"name": "c", "expression": " "}]}
            ),
            "a name and an expression",
        ),
        (config(regrid={"order": 3}), "unknown regrid key"),
        (config(regrid={"method": "cubic"}), "unknown regrid method"),
        (config(matchup={"time_window_days_before": -1}), "must not be negative"),
        (
            config(
                matchup={"time_window_days_after": 0},
                preprocess={"time_limit": 1, "time_selection": "center"},
            ),
            "uneven window",
        ),
    ],
)
def test_rejects_invalid_config(faulty, message):
    with pytest.raises(ValueError, match=message):
        parse_config(faulty)


def test_logs_unknown_key(caplog):
    parse_config(config(matchup={"lat_widow": 1}))
    assert "lat_widow" in caplog.text
