"""Tests for reading and normalizing gridded products."""

from dataclasses import replace
from datetime import datetime

import pytest

from obscube.operators.grids import normalize_product, select_surface_level
from obscube.sources.products import open_source
from obscube.specs import ProductSpec
from tests.builders import day, make_df, collect_column, collect_tuples

SPEC = ProductSpec("model", variables=["b", "a"], variable_names={"a": "alpha"})


@pytest.fixture(scope="module")
def raw(spark):
    rows = [
        (day(0), 0.5, 1.0, 2.0, float("nan"), 0.5, 0.0),
        (day(0), 5.0, 1.0, 2.0, 3.0, 4.0, 0.0),
    ]
    schema = "time timestamp_ntz, depth float, latitude float, longitude float, a float, b float, c float"
    return make_df(spark, schema, rows)


def test_normalization_orders_renames_and_cleans_variables_idempotently(raw):
    product_df = normalize_product(raw, SPEC)
    assert product_df.columns == ["time", "depth", "lat", "lon", "b", "alpha"]
    assert collect_column(product_df, "alpha", "depth") == [None, 3.0]
    assert collect_tuples(normalize_product(product_df, SPEC)) == collect_tuples(
        product_df
    )


def test_error_lists_all_missing_variables(raw):
    with pytest.raises(ValueError, match=r"'model' lacks \['x', 'y'\]"):
        normalize_product(raw, replace(SPEC, variables=["x", "a", "y"]))


def test_surface_nulls_are_not_filled_from_deeper_levels(raw):
    assert collect_tuples(
        select_surface_level(normalize_product(raw, SPEC)), "b", "alpha"
    ) == [(0.5, None)]


def test_reads_csv_product(spark, tmp_path):
    (tmp_path / "cells.csv").write_text(
        "time,latitude,longitude,a,b\n2024-03-10 02:30:00,1,2,NaN,\n"
    )
    product_df = open_source(
        spark, replace(SPEC, sources=[str(tmp_path / "*.csv")], format="csv")
    )
    assert collect_tuples(product_df) == [
        (datetime(2024, 3, 10, 2, 30), 1.0, 2.0, None, None)
    ]


def test_prefers_staged_copy_then_falls_back_to_sources_in_order(
    spark, raw, run, tmp_path
):
    # A file that is deliberately not Parquet.
    (tmp_path / "broken").write_text("made up for the test")
    raw.write.parquet(str(tmp_path / "good"))
    spec = replace(
        SPEC, sources=[str(tmp_path / name) for name in ("absent", "broken", "good")]
    )
    assert run.open_product(spec).count() == 2
    with pytest.raises(FileNotFoundError, match="absent.*broken"):
        open_source(spark, replace(spec, sources=spec.sources[:2]))

    run.staged(spec.name).write(
        open_source(spark, replace(spec, bounds={"depth": (None, 0.5)}))
    )
    assert run.open_product(spec).count() == 1
