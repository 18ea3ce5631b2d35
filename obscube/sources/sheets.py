"""Readers and writers for sample sheets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id, nullif, struct
from pyspark.sql.types import StructType

from obscube.functions.columns import (
    column,
    has_column,
    clean_measurement,
    require_columns,
)
from obscube.operators.numbering import add_row_numbers
from obscube.sources import files
from obscube.specs import SheetSpec

# RFC 4180: quotes are escaped by doubling, backslashes are literal, and quoted fields may span lines.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_OTHER_FORMATS = ("parquet", "orc", "json")
_WORKBOOK_FORMATS = ("xls", "xlsx")


def write_sheet_csv(sheet: DataFrame, path: str) -> None:
    """Write CSV files whose text round-trips losslessly through ``read_sheet_csv``."""
    sheet.write.options(
        **_CSV_DIALECT, quoteAll=True, timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
    ).csv(path)


def read_sheet_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    required: Sequence[str] = (),
) -> DataFrame:
    """Read CSV files with a header, converting empty strings and NaN to null.

    Columns declared in ``schema`` are matched by name, in any order; the rest are read as strings.
    Reading fails if a declared or required column is missing, a file's header differs from the first,
    or a value cannot be parsed as its type. Fields may contain line breaks, so files are not
    splittable: deliver a large sheet as multiple files.
    """
    _require_path(spark, path)
    options = {
        **_CSV_DIALECT,
        "multiLine": True,
        "mode": "FAILFAST",
        "enforceSchema": False,
    }
    sheet = spark.read.options(**options).csv(path, inferSchema=schema is None)
    require_columns(required, sheet.columns, f"the header of {path}")
    if schema is not None:
        declared_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        require_columns(declared_schema.names, sheet.columns, f"the header of {path}")
        fields_by_name = {field.name.lower(): field for field in declared_schema}
        read_schema = StructType(
            [fields_by_name.get(field.name.lower(), field) for field in sheet.schema]
        )
        sheet = spark.read.options(**options).csv(path, schema=read_schema)
    double_cols = {
        name: clean_measurement(name)
        for name, dtype in sheet.dtypes
        if dtype == "double"
    }
    string_cols = {
        name: nullif(column(name), lit(""))
        for name, dtype in sheet.dtypes
        if dtype == "string"
    }
    return sheet.withColumns(double_cols | string_cols)


def read_sheet(spark: SparkSession, spec: SheetSpec) -> DataFrame:
    """Read the sheet at ``spec.path``, generating ids in file order if it has no id or ordering columns."""
    if spec.path is None:
        raise ValueError("the sample sheet has no path")
    suffix = spec.path.rstrip("/").rpartition(".")[2].lower()
    if suffix in _WORKBOOK_FORMATS:
        raise ValueError(
            f"Spark cannot read the workbook {spec.path}; export the sheet as CSV"
        )
    file_format = spec.format or (suffix if suffix in _OTHER_FORMATS else "csv")
    if file_format == "csv":
        sheet = read_sheet_csv(
            spark, spec.path, spec.schema or _infer_csv_schema(spark, spec)
        )
    else:
        _require_path(spark, spec.path)
        # With an explicit schema, Parquet and ORC would read a missing column as nulls instead of failing.
        sheet = spark.read.load(
            spec.path,
            format=file_format,
            schema=spec.schema if file_format == "json" else None,
        )
    if has_column(sheet, spec.id_column) or spec.order_by:
        return sheet
    sort_key = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    )
    return add_row_numbers(
        sheet.withColumn("_place", sort_key), ["_place"], spec.id_column
    ).drop("_place")


def _infer_csv_schema(spark: SparkSession, spec: SheetSpec) -> StructType:
    """Infer the schema, keeping the time column as a string so it is not parsed in the session time zone."""
    inferred = read_sheet_csv(spark, spec.path, required=[spec.time_column])
    return inferred.withColumn(spec.time_column, lit(None).cast("string")).schema


def _require_path(spark: SparkSession, path: str) -> None:
    if not files.exists(spark, path):
        raise FileNotFoundError(f"there is no sample sheet at {path}")
