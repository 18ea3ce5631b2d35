"""Helpers for comparing Spark results with DuckDB reference results over the same tables."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(connection.sql(statement))


def assert_same_rows(
    actual_data: DataFrame | pa.Table, expected_data: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Floating-point values are compared with a tolerance. NaN is never treated as null.
    """
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual_data, expected_data)
    )
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} instead of {_get_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for col_name in actual.column_names:
        _assert_same_values(
            actual[col_name].combine_chunks(),
            expected[col_name].combine_chunks(),
            col_name,
        )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            f.name,
            f"list of {f.type.value_type}" if pa.types.is_list(f.type) else str(f.type),
        )
        for f in table.schema
    ]


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by exact-valued columns first, then by computed floats, which are subject to rounding error."""
    sort_fields = [field for field in table.schema if not pa.types.is_list(field.type)]
    sort_fields.sort(
        key=lambda field: pa.types.is_floating(field.type)
        and field.name not in ("lat", "lon", "depth")
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _assert_same_values(actual: pa.Array, expected: pa.Array, col_name: str) -> None:
    assert actual.is_null().equals(
        expected.is_null()
    ), f"{col_name} is null in other rows"
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(
            pc.list_value_length(expected)
        ), f"{col_name} has other lengths"
        _assert_same_values(actual.flatten(), expected.flatten(), col_name)
    elif pa.types.is_floating(actual.type):
        left = actual.drop_null().to_numpy()
        right = expected.drop_null().to_numpy()
        np.testing.assert_allclose(
            left, right, rtol=1e-9, atol=1e-12, equal_nan=False, err_msg=col_name
        )
    elif not actual.equals(expected):
        row_index = pc.index(pc.equal(actual, expected), False).as_py()
        raise AssertionError(
            f"{col_name} is {actual[row_index]} instead of {expected[row_index]} in row {row_index}"
        )
