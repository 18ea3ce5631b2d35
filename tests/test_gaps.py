"""Tests for gap filling against a pure-Python reference implementation."""

import random
from collections import defaultdict

import pytest
from obscube.queries.catalog import COLOUR, Catalog
from obscube.queries.channels import fill_gaps_until_stable
from tests.builders import configured, window


def fill_gaps_reference(values):
    """Interpolate one window in place, keyed by (lat, lon, time), and return the iteration that filled each cell."""
    positions = [
        {value: rank for rank, value in enumerate(sorted(set(axis)))}
        for axis in zip(*values)
    ]
    iteration_by_cell = {cell: 0 for cell, value in values.items() if value is not None}
    iteration = 0
    while iteration in iteration_by_cell.values():
        iteration += 1
        for axis in range(3):
            lines = defaultdict(dict)
            for cell in values:
                lines[cell[:axis] + cell[axis + 1 :]][
                    positions[axis][cell[axis]]
                ] = cell
            for line in lines.values():
                known = {
                    i: values[cell]
                    for i, cell in line.items()
                    if cell in iteration_by_cell
                }
                for i in line.keys() - known.keys():
                    if known and min(known) < i < max(known):
                        low = max(k for k in known if k < i)
                        high = min(k for k in known if k > i)
                        values[line[i]] = known[low] + (known[high] - known[low]) * (
                            i - low
                        ) / (high - low)
                        iteration_by_cell[line[i]] = iteration
    return iteration_by_cell


def assert_fixed_point(input_df, filled_df):
    """Assert that ``chl`` and ``filled_round`` match the reference, and return the number of iterations needed."""
    windows = defaultdict(dict)
    for row in input_df.collect():
        windows[row.id][row.lat, row.lon, row.time] = row.chl
    iterations = {
        sample_id: fill_gaps_reference(values) for sample_id, values in windows.items()
    }
    rows = filled_df.collect()
    assert len(rows) == sum(map(len, windows.values()))
    for row in rows:
        cell = (row.lat, row.lon, row.time)
        assert (row.chl, row.filled_round) == (
            windows[row.id][cell],
            iterations[row.id].get(cell),
        )
    return max(row.filled_round or 0 for row in rows)


@pytest.mark.parametrize("rows_per_batch", [21, 10_000])
def test_iterative_gap_filling_is_independent_of_arrow_batch_size(
    spark, awkward_dir, rows_per_batch
):
    with configured(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": rows_per_batch}
    ):
        assert_fixed_point(
            Catalog(spark, awkward_dir).windows(COLOUR),
            fill_gaps_until_stable(spark, awkward_dir),
        )
