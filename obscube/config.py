"""Load a dataset configuration from a JSON or YAML file. See the README for supported keys."""

from __future__ import annotations

import json
import logging
from collections.abc import Iterable, Mapping
from dataclasses import replace
from typing import Any

from pyspark.sql import SparkSession

from obscube.functions.columns import AXES
from obscube.sources import files
from obscube.specs import (
    ChannelSpec,
    DatasetSpec,
    MetadataSpec,
    ProductSpec,
    RegridSpec,
    SheetSpec,
    WindowSpec,
    require_choices,
)

logger = logging.getLogger(__name__)

Section = Mapping[str, Any]

# Config keys that map directly to spec fields, by section.
_SHEET_FIELDS = {
    "path": "path",
    "format": "format",
    "schema": "schema",
    "target_column": "target",
    "id_column": "id_column",
    "lat_column": "lat_column",
    "lon_column": "lon_column",
    "time_column": "time_column",
    "time_format": "time_format",
    "line_column": "line_column",
    "order_by": "order_by",
    "filter_column": "filter_column",
    "filter_values": "filter_values",
    "keep_missing_targets": "keep_missing_targets",
    "strict": "strict",
}
_METADATA_FIELDS = {
    "include_spatial_metadata": "position",
    "include_cyclic_day_metadata": "cyclic_day",
    "include_day_metadata": "day",
    "metadata_columns": "extras",
}
_PRODUCT_FIELDS = {
    "name": "name",
    "format": "format",
    "variables": "variables",
    "rename_dimensions": "dimension_names",
    "rename_variables": "variable_names",
}
_WINDOW_FIELDS = {
    "lat_window": "lat_reach",
    "lon_window": "lon_reach",
    "time_window_days_before": "days_before",
    "time_window_days_after": "days_after",
    "lat_threshold": "lat_tolerance",
    "lon_threshold": "lon_tolerance",
    "time_threshold_days": "day_tolerance",
    "require_full_time_window": "require_full",
}
_CHANNEL_FIELDS = {
    "mask_kinds": "masks",
    "add_photoperiod": "photoperiod",
    "positive_quantile": "floor_quantile",
    "interpolate_dims": "fill_along",
    "derived_variables_epsilon": "epsilon",
    "anomaly_variables": "anomalies",
    "log_products": "log",
    "log": "log",
    "exclude_from_log": "log_except",
    "log1p": "log1p",
    "exclude_from_log1p": "log1p_except",
    "prefix_variables": "prefix",
    "time_limit": "step_limit",
    "time_selection": "step_selection",
    "min_valid_ratio": "min_coverage",
    "fillna": "fill_value",
}
# Config keys for each dimension's lower and upper bounds, applied when a product is read.
_BOUND_KEYS = {
    "lat": ("minimum_latitude", "maximum_latitude"),
    "lon": ("minimum_longitude", "maximum_longitude"),
    "time": ("start_datetime", "end_datetime"),
    "depth": ("minimum_depth", "maximum_depth"),
}
# Fields that hold a list of names. A single name or null is also accepted, and band names may be numeric.
_NAME_FIELDS = frozenset(
    "order_by extras variables masks fill_along anomalies log_except log1p_except".split()
)
# Fields cast to float, because YAML parses values such as 1e-12 as strings.
_NUMBER_FIELDS = frozenset(
    "lat_reach lon_reach lat_tolerance lon_tolerance floor_quantile epsilon min_coverage fill_value".split()
)


def load_config(spark: SparkSession, path: str) -> DatasetSpec:
    """Load a ``.json``, ``.yaml`` or ``.yml`` config from any file system accessible to Spark."""
    if path.lower().endswith(".json"):
        return parse_config(json.loads(files.read_text(spark, path)))
    if path.lower().endswith((".yaml", ".yml")):
        import yaml

        return parse_config(yaml.safe_load(files.read_text(spark, path)) or {})
    raise ValueError(f"{path} is neither a JSON nor a YAML file")


def parse_config(config: Section) -> DatasetSpec:
    """Build a ``DatasetSpec`` from config sections at the top level or nested under a ``data`` key."""
    sections = {**config, **(config.get("data") or {})}
    target = sections.get("target") or {}
    if "path" not in target or "target_column" not in target:
        raise ValueError(
            "the configuration needs a target section with a path and a target_column"
        )
    _warn_unknown_keys(
        target, "target", _SHEET_FIELDS, _METADATA_FIELDS, ["processed_path"]
    )
    return DatasetSpec(
        sheet=SheetSpec(**_parse_fields(target, _SHEET_FIELDS)),
        products=[
            _parse_product(entry, sections) for entry in sections.get("products") or ()
        ],
        metadata=MetadataSpec(**_parse_fields(target, _METADATA_FIELDS)),
        regrid=_parse_regrid(sections.get("regrid") or {}),
        shared_observations=target.get("processed_path"),
    )


def _parse_product(entry: Section, defaults: Section) -> ProductSpec:
    if "name" not in entry:
        raise ValueError("every product needs a name")
    extra_keys = [
        "source",
        "source_path",
        "dataset_id",
        "dataset_ids",
        "open_dataset_kwargs",
        "feature_group",
    ]
    _warn_unknown_keys(
        entry,
        f"product {entry['name']}",
        _PRODUCT_FIELDS,
        extra_keys,
        ["matchup", "preprocess"],
    )
    local = str(entry.get("source")).lower() == "local"
    open_kwargs = entry.get("open_dataset_kwargs") or {}
    channel_overrides = entry.get("preprocess") or {}
    _warn_unknown_keys(open_kwargs, "open_dataset_kwargs", *_BOUND_KEYS.values())
    bounds = {
        dimension: tuple(map(open_kwargs.get, keys))
        for dimension, keys in _BOUND_KEYS.items()
    }
    return ProductSpec(
        **_parse_fields(entry, _PRODUCT_FIELDS),
        sources=_as_tuple(
            entry.get("source_path")
            if local
            else entry.get("dataset_ids") or entry.get("dataset_id")
        ),
        stage=local,
        bounds={
            dimension: limits
            for dimension, limits in bounds.items()
            if limits != (None, None)
        },
        group=entry.get("feature_group") or channel_overrides.get("feature_group"),
        window=_window(defaults.get("matchup") or {}, entry.get("matchup") or {}),
        channels=_parse_channels(
            {**(defaults.get("preprocess") or {}), **channel_overrides}
        ),
    )


def _window(*sections: Section) -> WindowSpec:
    """Merge ``matchup`` sections into a ``WindowSpec``, with later sections taking precedence.

    ``time_window_days`` resets inherited ``days_before`` and ``days_after`` values and is the default for both.
    """
    half_width, fields = None, {}
    for section in sections:
        _warn_unknown_keys(section, "matchup", _WINDOW_FIELDS, ["time_window_days"])
        if "time_window_days" in section:
            half_width, fields = section["time_window_days"], fields | {
                "days_before": None,
                "days_after": None,
            }
        fields |= _parse_fields(section, _WINDOW_FIELDS)
    overrides = {name: value for name, value in fields.items() if value is not None}
    return replace(WindowSpec().resized(days=half_width), **overrides)


def _parse_channels(section: Section) -> ChannelSpec:
    """Parse a ``preprocess`` section. A null value disables its step, letting a product opt out of a default."""
    extra_keys = [
        "add_cloud_land_masks",
        "positive_quantile_dims",
        "derived_variables",
        "feature_group",
    ]
    _warn_unknown_keys(section, "preprocess", _CHANNEL_FIELDS, extra_keys)
    fields = _parse_fields(section, _CHANNEL_FIELDS)
    if not section.get("add_cloud_land_masks", True):
        fields["masks"] = ()
    if "positive_quantile_dims" in section:
        quantile_dims = [
            name.lower() for name in _as_tuple(section["positive_quantile_dims"])
        ]
        require_choices(quantile_dims, ("id", *AXES), "floor dimension")
        fields["floor_by"] = tuple(
            name for name in ("id", *AXES) if name not in quantile_dims
        )
    return ChannelSpec(
        **fields,
        derived=tuple(
            map(_parse_derived_channel, _as_tuple(section.get("derived_variables")))
        ),
    )


def _parse_derived_channel(entry: Any) -> tuple[str, str]:
    parts = (
        [entry.get("name"), entry.get("expression", entry.get("expr"))]
        if isinstance(entry, Mapping)
        else [None]
    )
    if any(part is None or not str(part).strip() for part in parts):
        raise ValueError(
            f"a derived variable needs a name and an expression, unlike {entry!r}"
        )
    name, expression = (str(part).strip() for part in parts)
    return name, expression


def _parse_regrid(section: Section) -> RegridSpec | None:
    require_choices(section, ("enabled", "reference_group", "method"), "regrid key")
    spec = RegridSpec(
        section.get("reference_group", ""), section.get("method", "linear").lower()
    )
    return spec if section.get("enabled") else None


def _parse_fields(section: Section, key_to_field: Mapping[str, str]) -> dict[str, Any]:
    fields = {
        name: section[key] for key, name in key_to_field.items() if key in section
    }
    for name, value in fields.items():
        if name in _NAME_FIELDS:
            fields[name] = tuple(map(str, _as_tuple(value)))
        elif name == "filter_values":
            fields[name] = _as_tuple(value)
        elif name in ("dimension_names", "variable_names"):
            fields[name] = {str(old): str(new) for old, new in (value or {}).items()}
        elif name in _NUMBER_FIELDS and value is not None:
            fields[name] = float(value)
    return fields


def _as_tuple(value: Any) -> tuple[Any, ...]:
    if isinstance(value, (list, tuple)):
        return tuple(value)
    return () if value is None else (value,)


def _warn_unknown_keys(
    section: Section, section_name: str, *known_keys: Iterable[str]
) -> None:
    unknown_keys = set(section).difference(*known_keys)
    if unknown_keys:
        logger.warning(
            "ignoring unknown keys in %s: %s", section_name, sorted(unknown_keys)
        )
