"""Tests that compare connected gap regions with a flood-fill reference implementation."""

import itertools
import random

import pytest

from obscube.functions.columns import get_channel_columns
from obscube.operators.grids import Grid
from obscube.operators.regions import find_gap_regions
from obscube.queries import products
from obscube.queries.catalog import ALL_BANDS, REFLECTANCE, Catalog
from tests.builders import product, collect_tuples


def flood_fill(cells_df):
    rows = cells_df.collect()
    times, lats, lons = (
        sorted({row[axis] for row in rows}) for axis in ("time", "lat", "lon")
    )
    channels = get_channel_columns(cells_df)
    valid_cells = {
        (row.time, row.lat, row.lon)
        for row in rows
        if any(row[name] is not None for name in channels)
    }
    regions = []
    for time in times:
        indices = itertools.product(range(len(lats)), range(len(lons)))
        gaps = {
            (i, j) for i, j in indices if (time, lats[i], lons[j]) not in valid_cells
        }
        while gaps:
            region = [gaps.pop()]
            for i, j in region:
                neighbours = gaps & {(i - 1, j), (i + 1, j), (i, j - 1), (i, j + 1)}
                gaps -= neighbours
                region += neighbours
            (first_i, first_j), (lat_indices, lon_indices) = min(region), map(
                set, zip(*region)
            )
            at_edge = bool(
                lat_indices & {0, len(lats) - 1} or lon_indices & {0, len(lons) - 1}
            )
            regions.append(
                (
                    time,
                    lats[first_i],
                    lons[first_j],
                    len(region),
                    len(lat_indices),
                    len(lon_indices),
                    at_edge,
                )
            )
    return sorted(regions)


@pytest.mark.parametrize("tile_side", [1, 3, 16, 512])
def test_regions_are_independent_of_tile_size(spark, tile_side):
    rng = random.Random(5)
    patterns = [
        lambda i, j: rng.random() < 0.59,
        lambda i, j: (i + j) % 2 == 0,
        lambda i, j: i % 2 == 0 or j == (0 if i % 4 == 1 else 34),
        lambda i, j: True,
        lambda i, j: False,
    ]
    cells_df = product(
        spark,
        range(29),
        range(35),
        range(5),
        lambda i, j, step: None if patterns[step](i, j) else 1.0,
    )
    assert collect_tuples(find_gap_regions(Grid.of(cells_df), tile_side)) == flood_fill(
        cells_df
    )


def test_missing_rows_are_treated_as_gaps(spark, awkward_dir):
    cells_df = Catalog(spark, awkward_dir).product(REFLECTANCE, variables=ALL_BANDS)
    assert collect_tuples(products.gap_regions(spark, awkward_dir)) == flood_fill(
        cells_df
    )
    assert find_gap_regions(Grid.of(cells_df.limit(0))).count() == 0
