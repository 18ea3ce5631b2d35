"""Tests for approximate reports and for reports on empty or insufficient input."""

import pytest

from obscube.operators.grids import Grid
from obscube.operators.masks import water_coverage
from obscube.queries import reports
from obscube.queries.sql_parts import union_with_label
from obscube.reports.coverage import compute_coverage_bias
from obscube.reports.matching import sweep_window_sizes
from obscube.reports.validation import compute_lagged_correlation
from obscube.specs import WindowSpec
from tests.builders import (
    POINT_SCHEMA,
    make_df,
    collect_column,
    product,
    make_time_series,
    collect_tuples,
)
from tests.comparison import run_sql

EXACT_OVERLAP_SQL = """
SELECT date_trunc('month', time)::DATE, count(*), count(DISTINCT (time, lat, lon)), count(DISTINCT id)
FROM {}_windows GROUP BY ALL"""


def test_overlap_estimates_are_within_five_percent(spark, data_root):
    query = union_with_label(
        "product",
        **{name: EXACT_OVERLAP_SQL.format(name) for name in ("colour", "model")},
    )
    exact = sorted(
        tuple(row.values()) for row in run_sql(query, f"{data_root}/sf0.1").to_pylist()
    )
    estimated = collect_tuples(
        reports.approx_window_overlap(spark, f"{data_root}/sf0.1")
    )
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert [row[3:] for row in estimated] == [
        pytest.approx(row[3:], rel=0.05) for row in exact
    ]


def test_sweeps_return_one_row_per_setting_for_empty_input(spark):
    grid = Grid.of(product(spark, [0], [0], [0]))
    empty_df = make_df(spark, f"{POINT_SCHEMA}, target double", [])
    sweep_df = sweep_window_sizes(empty_df, grid, WindowSpec(), [0.5], [1, 2])
    assert collect_tuples(sweep_df) == [
        (0.5, days, 0, 0, 0, 0, None, None, 0) for days in (1, 2)
    ]
    bias_df = compute_coverage_bias(
        water_coverage(make_time_series(spark, v=[1]), ["v"]),
        empty_df,
        empty_df,
        [0, 50],
    )
    assert collect_tuples(bias_df) == [
        (percent, 0, 0, None, None) for percent in (0, 50)
    ]


def test_correlation_requires_two_pairs_with_nonzero_variance(spark):
    means = [
        (1, 0, 1.0),
        (2, 0, 3.0),
        (1, 1, 0.1),
        (2, 1, 0.1),
        (1, 2, 1.0),
        (2, 2, None),
    ]
    target_df = make_df(spark, "id long, target double", [(1, 5.0), (2, 4.0)])
    report_df = compute_lagged_correlation(
        make_df(spark, "id long, time_i int, v double", means), target_df, last_step=3
    )
    assert collect_column(report_df, "pairs", "lag_steps") == [0, 1, 2, 2]
    assert collect_column(report_df, "correlation", "lag_steps") == pytest.approx(
        [None, None, None, -1]
    )
