"""From the raw sample sheet to the standard observation table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from obscube.functions.columns import (
    AXES,
    column,
    has_column,
    clean_measurement,
    quoted,
    require_columns,
)
from obscube.functions.text import parse_decimal_degrees, is_blank, parse_timestamp
from obscube.operators.numbering import add_row_numbers
from obscube.specs import SheetSpec

LINE_ID = "line_id"
RAW_TEXT_COLUMNS = ("lat_text", "lon_text", "time_text")


def prepare_observations(sheet: DataFrame, spec: SheetSpec) -> DataFrame:
    """One row per usable sample: ``id, lat, lon, time``, the outputs, then the sheet's other columns."""
    return build_standard_table(validate_lines(sheet, spec))


def validate_lines(sheet: DataFrame, spec: SheetSpec) -> DataFrame:
    """Every line under standard names and types, with the ``reason`` why it is unusable, if it is.

    The text of position and time is kept as ``lat_text``, ``lon_text`` and ``time_text``. Another
    column whose name is needed for a standard one gets the prefix ``sheet_``.
    """
    named = [
        spec.lat_column,
        spec.lon_column,
        spec.time_column,
        *spec.target_columns,
        spec.line_column,
    ]
    require_columns(filter(None, named), sheet.columns, "the sample sheet")
    lines = _standardize(_with_ids(sheet, spec), spec)
    lines = lines.withColumn("reason", _rejection_reason(lines, spec))
    if spec.strict:
        _require_readable(lines)
    return lines


def latest_lines(lines: DataFrame) -> DataFrame:
    """For each sample the line that counts: its greatest, whether or not that one is usable.

    This is an aggregate, so the lines of a much-corrected sample shrink before the shuffle.
    """
    lines = lines.where(col("id").isNotNull())
    if LINE_ID not in lines.columns:
        return lines
    others = [quoted(name) for name in lines.columns if name != "id"]
    return lines.groupBy("id").agg(
        *(expr(f"max_by({name}, {LINE_ID}) as {name}") for name in others)
    )


def build_standard_table(lines: DataFrame) -> DataFrame:
    """The samples whose latest line is usable. An earlier line never stands in for a spoiled one."""
    flagged = lines.withColumn("_usable", col("reason").isNull()).drop(
        "reason", *RAW_TEXT_COLUMNS
    )
    return latest_lines(flagged).where("_usable").drop("_usable")


def unusable_lines(lines: DataFrame) -> DataFrame:
    """Every line that has a defect of its own, once."""
    # A filter would be pushed below the parsing and repeat it for every test; exploding drops rows in place.
    unusable = lines.withColumn(
        "reason", expr("explode(if(reason is null, null, array(reason)))")
    )
    return unusable.dropDuplicates([LINE_ID]) if LINE_ID in lines.columns else unusable


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Every line that does not reach the standard table, those ``superseded`` by a later line included."""
    if LINE_ID not in lines.columns:
        return unusable_lines(lines)
    # Joining on the line number, which is unique, keeps a much-corrected sample from skewing the join.
    counting = latest_lines(lines).select(LINE_ID, lit(True).alias("_counts"))
    superseded = col("id").isNotNull() & col("_counts").isNull()
    return (
        lines.dropDuplicates([LINE_ID])
        .join(counting, LINE_ID, "left")
        .withColumn("reason", when(superseded, "superseded").otherwise(col("reason")))
        .where(col("reason").isNotNull())
        .drop("_counts")
    )


def is_unreadable(*axes: str) -> Column:
    """True for a reviewed line that has text, but no value, on any of these axes."""
    unreadable = lit(False)
    for axis in axes:
        unreadable |= col(axis).isNull() & ~is_blank(col(f"{axis}_text"))
    return unreadable


def _with_ids(sheet: DataFrame, spec: SheetSpec) -> DataFrame:
    if not has_column(sheet, spec.id_column):
        if not spec.order_by:
            raise ValueError(
                f"the sample sheet has no column {spec.id_column!r}; name columns to number it by"
            )
        require_columns(spec.order_by, sheet.columns, "the sample sheet")
        return add_row_numbers(
            sheet, [quoted(name) for name in spec.order_by], spec.id_column
        )
    if spec.line_column is None:
        ids = sheet.select(column(spec.id_column).alias("id")).dropna()
        repeated = ids.groupBy("id").count().where("count > 1").take(5)
        if repeated:
            raise ValueError(
                f"ids such as {[row.id for row in repeated]} repeat, and no line column ranks them"
            )
    return sheet


def _standardize(sheet: DataFrame, spec: SheetSpec) -> DataFrame:
    kinds = {name.lower(): kind for name, kind in sheet.dtypes}

    def cleaned(name: str) -> Column:
        return (
            clean_measurement(name)
            if kinds[name.lower()] in ("float", "double")
            else column(name)
        )

    def parsed(axis: str, name: str) -> Column:
        if kinds[name.lower()] == "string":
            return (
                parse_timestamp(column(name), spec.time_format)
                if axis == "time"
                else parse_decimal_degrees(column(name))
            )
        return (
            column(name).cast("timestamp_ntz")
            if axis == "time"
            else clean_measurement(name)
        )

    sources = dict(zip(AXES, (spec.lat_column, spec.lon_column, spec.time_column)))
    standard = {"id": cleaned(spec.id_column)}
    standard |= {axis: parsed(axis, name) for axis, name in sources.items()}
    standard |= {
        output: clean_measurement(name)
        for output, name in zip(spec.outputs, spec.target_columns)
    }
    if spec.line_column:
        standard[LINE_ID] = column(spec.line_column)

    used = {
        name.lower()
        for name in (
            spec.id_column,
            spec.line_column or "",
            *sources.values(),
            *spec.target_columns,
        )
    }
    taken = {name.lower() for name in (*standard, LINE_ID, "reason", *RAW_TEXT_COLUMNS)}
    for name in sheet.columns:
        if name.lower() not in used:
            standard[f"sheet_{name}" if name.lower() in taken else name] = cleaned(name)
    standard |= {
        f"{axis}_text": cleaned(name).cast("string") for axis, name in sources.items()
    }
    return sheet.select(*(value.alias(name) for name, value in standard.items()))


def _rejection_reason(lines: DataFrame, spec: SheetSpec) -> Column:
    reason = (
        when(col("id").isNull(), "missing_id")
        .when(is_unreadable("lat", "lon"), "unreadable_position")
        .when(is_unreadable("time"), "unreadable_time")
        .when(expr("lat is null or lon is null"), "missing_position")
        .when(col("time").isNull(), "missing_time")
    )
    if not spec.keep_missing_targets:
        for output in spec.outputs:
            reason = reason.when(column(output).isNull(), "missing_target")
    if spec.filter_column:
        require_columns([spec.filter_column], lines.columns, "the sample sheet")
        if spec.filter_values:
            kind = lines.select(column(spec.filter_column)).schema[0].dataType
            listed = column(spec.filter_column).isin(
                [lit(value).try_cast(kind) for value in spec.filter_values]
            )
            reason = reason.when(~listed.eqNullSafe(True), "filtered_out")
    return reason


def _require_readable(lines: DataFrame) -> None:
    examples = lines.where(is_unreadable(*AXES)).select("id", *RAW_TEXT_COLUMNS).take(5)
    if examples:
        raise ValueError(
            f"the sample sheet has unreadable lines, such as {[tuple(row) for row in examples]}"
        )
