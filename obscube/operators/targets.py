"""Build the target and metadata tables, with one row per observation whether or not any product matches it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    cos,
    count,
    count_if,
    dayofyear,
    expr,
    inline,
    lit,
    ln,
    log1p,
    sin,
    struct,
)

from obscube.functions.calendar import day_of_year_angle
from obscube.functions.columns import column, quoted, require_columns
from obscube.operators.floors import apply_floors
from obscube.operators.quantiles import positive_quantiles
from obscube.specs import MetadataSpec, TargetTransform

FLOOR_METHOD = "positive_quantile"

# Maps each transform to its function and the exclusive lower bound of its domain.
_LOGARITHMS = {"log": (ln, 0.0), "log1p": (log1p, -1.0)}


@dataclass(frozen=True)
class Target:
    """The transformed ``values`` keyed by id, and a report of the ``floors`` if any were fitted."""

    values: DataFrame
    floors: DataFrame | None = None


def build_metadata(
    observations: DataFrame, spec: MetadataSpec = MetadataSpec()
) -> DataFrame:
    """Select ``id`` and the features enabled in the spec: ``lat, lon``, ``x_day, y_day``, ``day`` and extra columns.

    The ``time`` column is never included; the day of year and its cyclic encoding replace it.
    """
    require_columns(spec.extras, observations.columns, "the observation table")
    day = dayofyear("time")
    features: dict[str, Column] = {}
    if spec.position:
        features |= {"lat": col("lat"), "lon": col("lon")}
    if spec.cyclic_day:
        features |= {
            "x_day": cos(day_of_year_angle(day)),
            "y_day": sin(day_of_year_angle(day)),
        }
    if spec.day:
        features["day"] = day
    features |= {name: column(name) for name in spec.extras if name != "time"}
    return observations.select(
        "id", *(value.alias(name) for name, value in features.items())
    )


def build_target(
    observations: DataFrame,
    outputs: Sequence[str],
    transform: TargetTransform = TargetTransform(),
) -> Target:
    """Select the output columns in the given order, then offset, floor, validate and transform them.

    Each output has its own floor, since outputs can differ by many orders of magnitude. Unlike a channel
    value, a target outside the transform's domain raises an error here, before anything can be written.
    Missing targets stay missing.
    """
    require_columns(outputs, observations.columns, "the observation table")
    raw_df = observations.select("id", *map(quoted, outputs))
    if transform.kind == "none":
        return Target(raw_df)
    shifted_df = raw_df.withColumns(
        {name: column(name) + transform.offset for name in outputs}
    )
    if transform.floor_quantile is None:
        _require_domain(raw_df, outputs, transform)
        floored_df, report_df = shifted_df, None
    else:
        # Floors are positive, so floored values are always in the domain of both transforms.
        floors = _fit_floors(shifted_df, outputs, transform)
        floored_df = apply_floors(shifted_df, floors)
        report_df = _build_floor_report(shifted_df, floors, transform.floor_quantile)
    log_fn, _ = _LOGARITHMS[transform.kind]
    return Target(
        floored_df.withColumns({name: log_fn(column(name)) for name in outputs}),
        report_df,
    )


def audit_domain(
    observations: DataFrame,
    outputs: Sequence[str],
    kinds: Sequence[str] = tuple(_LOGARITHMS),
    offset: float = 0.0,
) -> DataFrame:
    """Count the values outside the transform's domain after adding ``offset``, per ``transform`` and ``output``."""
    audit_structs = [
        struct(
            lit(kind).alias("transform"),
            lit(name).alias("output"),
            count(column(name)).alias("checked"),
            count_if(column(name) + offset <= _LOGARITHMS[kind][1]).alias("invalid"),
            F.min(column(name)).alias("min_value"),
        )
        for kind in kinds
        for name in outputs
    ]
    audit_df = observations.agg(array(*audit_structs).alias("findings")).select(
        inline("findings")
    )
    return audit_df.withColumn("passes", col("invalid") == 0)


def _require_domain(
    raw_df: DataFrame, outputs: Sequence[str], transform: TargetTransform
) -> None:
    failures = (
        audit_domain(raw_df, outputs, [transform.kind], transform.offset)
        .where("not passes")
        .collect()
    )
    if failures:
        details = ", ".join(
            f"{row.output} has {row.invalid} (minimum {row.min_value})"
            for row in failures
        )
        raise ValueError(
            f"values outside the domain of {transform.kind} with offset {transform.offset}: {details}; "
            "set a floor quantile or a larger offset"
        )


def _fit_floors(
    shifted_df: DataFrame, outputs: Sequence[str], transform: TargetTransform
) -> dict[str, float]:
    quantiles = positive_quantiles(shifted_df, outputs, transform.floor_quantile)
    invalid_outputs = [name for name, value in quantiles.items() if value is None]
    if invalid_outputs:
        raise ValueError(
            f"cannot fit a floor to {invalid_outputs}: no value is positive and finite"
        )
    return {
        name: max(value, float(transform.min_positive))
        for name, value in quantiles.items()
    }


def _build_floor_report(
    shifted_df: DataFrame, floors: Mapping[str, float], q: float
) -> DataFrame:
    entries = [
        struct(
            lit(name).alias("output"),
            lit(index).alias("output_i"),
            lit(FLOOR_METHOD).alias("method"),
            lit(float(q)).alias("q"),
            lit(floor).alias("floor_value"),
            expr(
                f"count_if({quoted(name)} > 0 and {quoted(name)} < double('inf')) as positive_values"
            ),
            count_if(column(name) < floor).alias("raised"),
        )
        for index, (name, floor) in enumerate(floors.items())
    ]
    return shifted_df.agg(array(*entries).alias("entries")).select(inline("entries"))
