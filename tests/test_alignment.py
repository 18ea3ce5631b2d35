"""Tests for merging products within a group and resampling groups onto a common grid."""

import pyarrow as pa
import pytest
from obscube.operators.anchors import build_anchors
from obscube.operators.cutting import cut_windows, match_observations
from obscube.operators.grids import Grid
from obscube.operators.tensors import pack_cube
from tests.builders import day, product, collect_tuples, window


def plane(lat, lon, number):
    return 100 * lat + lon + 1000 * number


def test_pack_cube_fills_missing_cells_with_null(spark):
    sparse_df = window(spark, 1, [1, 0], [0, 1], [0, 1], plane).where(
        "v not in (0, 1001, 1101)"
    )
    assert pack_cube(sparse_df).first() == (
        1,
        [2, 2, 2, 1],
        ["v"],
        [None, 1000, 1, None, 100, 1100, 101, None],
    )
