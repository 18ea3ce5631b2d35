"""Dataset build configuration. Specs are validated on construction, so errors surface before any data is read."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import Column

from obscube.functions.arithmetic import DEFAULT_EPSILON, parse_formula
from obscube.functions.columns import (
    AXES,
    CLOUD_MASK,
    LAND_MASK,
    POSITIONS,
    require_columns,
)

TRANSFORMS = ("none", "log", "log1p")
REGRID_METHODS = ("linear", "nearest")

# Datasets written by every build. These names are reserved and cannot be used for feature groups.
TARGET = "target"
TARGET_FLOOR = "target_floor"
META = "meta"

# Strategies for selecting a window's time steps, mapped to their aliases.
STEP_SELECTIONS = {
    "first": ("start",),
    "last": ("end",),
    "past_to_center": ("center_past", "up_to_center"),
    "centered": ("center", "symmetric"),
}


def step_selection(name: str, window: WindowSpec | None = None) -> str:
    """Return the canonical name of a step selection, ignoring case and treating hyphens as underscores.

    If ``window`` is given, center-based selections are rejected unless the window is symmetric in time
    around the observation.
    """
    normalized = name.lower().replace("-", "_")
    selection = next(
        (
            key
            for key, aliases in STEP_SELECTIONS.items()
            if normalized in (key, *aliases)
        ),
        None,
    )
    if selection is None:
        raise ValueError(
            f"unknown time selection {name!r}; choose from {list(STEP_SELECTIONS)}"
        )
    if (
        window
        and window.days_before != window.days_after
        and selection not in ("first", "last")
    ):
        raise ValueError(
            f"time selection {name!r} would miss the observation in an uneven window of {window.days_before} days "
            f"before and {window.days_after} after; select 'first' or 'last' steps, or drop the limit"
        )
    return selection


def require_choices(values: Iterable[str], choices: Iterable[str], label: str) -> None:
    """Raise ValueError if any value is not in ``choices``."""
    choices = list(choices)
    unknown = [value for value in values if value not in choices]
    if unknown:
        raise ValueError(f"unknown {label} {unknown}; choose from {choices}")


def require_derivable(
    name: str, expression: str | Column, taken: Sequence[str]
) -> None:
    """Validate that a derived channel has an expression and a name not already in ``taken`` or ``POSITIONS``."""
    if not name.strip() or (isinstance(expression, str) and not expression.strip()):
        raise ValueError(
            f"a derived channel needs a name and an expression, not {name!r} = {expression!r}"
        )
    if name.lower() in map(str.lower, [*taken, *POSITIONS]):
        raise ValueError(
            f"the derived channel {name!r} would replace a column of that name"
        )


def require_fraction(value: float | None, label: str) -> None:
    """Raise ValueError unless the value is None or in the range [0, 1]."""
    if value is not None and not 0 <= value <= 1:
        raise ValueError(f"{label} must lie from 0 to 1, not {value}")


def _require_distinct(names: Sequence[str], label: str) -> None:
    if not names:
        raise ValueError(f"at least one {label} is needed")
    duplicates = [
        name for name, count in Counter(map(str.lower, names)).items() if count > 1
    ]
    if duplicates:
        raise ValueError(f"repeated {label} {duplicates}")


def _require_folder_name(name: str, label: str) -> None:
    if not name or name[0] in "._" or any(char in name for char in "/\\:=*?[]{}"):
        raise ValueError(f"{label} {name!r} cannot be used as a folder name")


@dataclass(frozen=True)
class SheetSpec:
    """Location and column mapping of the sample sheet.

    Attributes:
        target: A single column, which is renamed to ``target``, or a list of columns that keep their names.
        path: A file, folder or glob. ``format`` defaults to its extension, falling back to CSV.
        schema: The schema of a CSV or JSON sheet as a DDL string. Inferred if omitted.
        id_column: If missing from the sheet, rows are numbered by ``order_by``, falling back to file order.
        time_format: A Spark datetime pattern for non-ISO timestamps.
        line_column: Sequence number of the delivered lines, used to keep only the latest line per sample.
            If omitted, ids must be unique.
        filter_column: Keep only rows where this column is in ``filter_values``. An empty list keeps all rows.
        keep_missing_targets: Keep rows without a measured target, to build cubes for prediction.
        strict: Fail on unparseable coordinates and timestamps instead of quarantining their lines.
    """

    target: str | Sequence[str]
    path: str | None = None
    format: str | None = None
    schema: str | None = None
    id_column: str = "id"
    lat_column: str = "lat"
    lon_column: str = "lon"
    time_column: str = "time"
    time_format: str | None = None
    line_column: str | None = None
    order_by: Sequence[str] = ()
    filter_column: str | None = None
    filter_values: Sequence[Any] = ()
    keep_missing_targets: bool = False
    strict: bool = False

    def __post_init__(self) -> None:
        _require_distinct(self.target_columns, "target column")

    @property
    def target_columns(self) -> list[str]:
        """The target column names in the source sheet."""
        return [self.target] if isinstance(self.target, str) else list(self.target)

    @property
    def outputs(self) -> list[str]:
        """The target column names in the standardized table."""
        return [TARGET] if isinstance(self.target, str) else list(self.target)


@dataclass(frozen=True)
class MetadataSpec:
    """Per-observation metadata features to build, and extra sheet columns to append after them."""

    position: bool = True
    cyclic_day: bool = True
    day: bool = True
    extras: Sequence[str] = ()


@dataclass(frozen=True)
class TargetTransform:
    """Shift each output by ``offset``, clip it to a floor, then apply ``kind``. ``none`` skips all steps.

    The floor is the ``floor_quantile`` of the output's positive values, and at least ``min_positive``.
    """

    kind: str = "none"
    offset: float = 0.0
    floor_quantile: float | None = None
    min_positive: float = 0.0

    def __post_init__(self) -> None:
        require_choices([self.kind], TRANSFORMS, "target transform")
        require_fraction(self.floor_quantile, "the target's floor quantile")


@dataclass(frozen=True)
class WindowSpec:
    """The window extracted around the grid cell nearest to an observation.

    Attributes:
        lat_reach: Half-width of the window in degrees, measured from the snapped cell; likewise ``lon_reach``.
        lat_tolerance: An observation at least this far from its cell is unmatched; likewise
            ``lon_tolerance`` and ``day_tolerance``.
        require_full: Reject windows that do not have one time step for every day.
        shape: The required number of latitudes and longitudes per window. Defaults to the most
            frequent shape.
    """

    lat_reach: float = 0.06
    lon_reach: float = 0.06
    days_before: int = 1
    days_after: int = 1
    lat_tolerance: float = 0.1
    lon_tolerance: float = 0.1
    day_tolerance: float = 1
    require_full: bool = False
    shape: tuple[int, int] | None = None

    def __post_init__(self) -> None:
        for name in ("lat_reach", "lon_reach", "days_before", "days_after"):
            if getattr(self, name) < 0:
                raise ValueError(
                    f"{name} must not be negative, but is {getattr(self, name)}"
                )

    def resized(
        self, degrees: float | None = None, days: int | None = None
    ) -> WindowSpec:
        """Return a copy with a new spatial half-width (``degrees``), temporal half-width (``days``), or both."""
        spec = (
            self
            if degrees is None
            else replace(self, lat_reach=degrees, lon_reach=degrees)
        )
        return (
            spec if days is None else replace(spec, days_before=days, days_after=days)
        )


@dataclass(frozen=True)
class ChannelSpec:
    """Transformations that turn a product's windows into its cube, listed in the order they are applied.

    Attributes:
        masks: The masks to append; see ``obscube.operators.masks.add_masks``.
        floor_quantile: Clip channels from below at this quantile of their positive values. None disables it.
        floor_by: Fit a floor per ``id`` or per position on these axes, instead of one per channel.
        fill_along: Axes along which interior gaps are interpolated, in order.
        derived: Names and expressions of derived channels; ``epsilon`` guards against division by zero.
        anomalies: Channels for which a ``<name>_anom`` channel is added.
        prefix: Name the channels ``<product>:<channel>``. Masks and photoperiod keep their names.
        step_limit: The number of time steps to keep, chosen by ``step_selection``.
        min_coverage: Drop windows whose fraction of cloud-free water is below this threshold.
        fill_value: Replaces any remaining missing values. None leaves them unfilled.
    """

    masks: Sequence[str] = (CLOUD_MASK, LAND_MASK)
    photoperiod: bool = False
    floor_quantile: float | None = 0.01
    floor_by: Sequence[str] = ()
    fill_along: Sequence[str] = ()
    derived: Sequence[tuple[str, str | Column]] = ()
    epsilon: float = DEFAULT_EPSILON
    anomalies: Sequence[str] = ()
    log: bool = True
    log_except: Sequence[str] = ()
    log1p: bool = False
    log1p_except: Sequence[str] = ()
    prefix: bool = False
    step_limit: int | None = None
    step_selection: str = "first"
    min_coverage: float | None = None
    fill_value: float | None = 0.0

    def __post_init__(self) -> None:
        require_choices(self.masks, (CLOUD_MASK, LAND_MASK), "mask")
        require_choices(self.floor_by, ("id", *AXES), "floor dimension")
        require_choices(self.fill_along, AXES, "axis")
        require_fraction(self.floor_quantile, "the floor quantile")
        require_fraction(self.min_coverage, "the minimum coverage")
        step_selection(self.step_selection)
        if self.step_limit is not None and self.step_limit < 1:
            raise ValueError(f"at least one step must be kept, not {self.step_limit}")
        self.require_channels(None)

    def require_channels(self, variables: Sequence[str] | None) -> None:
        """Validate the derived channels and anomalies, including their references if ``variables`` is given."""
        available = list(variables or ())
        for name, expression in self.derived:
            require_derivable(
                name, expression, taken=["id", *AXES, *self.masks, *available]
            )
            if isinstance(expression, str):
                parse_formula(expression, available if variables else None)
            available.append(name)
        if variables:
            require_columns(self.anomalies, available, "the product of the anomalies")


@dataclass(frozen=True)
class ProductSpec:
    """A gridded product: a table with one row per cell and time step, and one column per variable.

    Attributes:
        sources: Paths tried in order until one can be opened.
        variables: The variables to keep, in channel order. Defaults to all.
        dimension_names: Maps the product's coordinate columns to ``time``, ``lat``, ``lon``, ``depth``.
        variable_names: Maps source variable names to new names.
        bounds: Inclusive ``(low, high)`` limits by dimension; either end may be None.
        stage: Whether the first stage stores a copy. Very large products are better read in place.
        group: Products in the same feature group share a cube. By default each product is its own group.
    """

    name: str
    sources: Sequence[str] = ()
    format: str = "parquet"
    variables: Sequence[str] = ()
    dimension_names: Mapping[str, str] = field(
        default_factory=lambda: {"latitude": "lat", "longitude": "lon"}
    )
    variable_names: Mapping[str, str] = field(default_factory=dict)
    bounds: Mapping[str, tuple[Any, Any]] = field(default_factory=dict)
    stage: bool = True
    group: str | None = None
    window: WindowSpec = WindowSpec()
    channels: ChannelSpec = ChannelSpec()

    def __post_init__(self) -> None:
        _require_folder_name(self.name, "product")
        _require_folder_name(self.feature_group, "feature group")
        require_choices(self.bounds, (*AXES, "depth"), "bounded dimension")
        if self.feature_group.lower() in (TARGET, TARGET_FLOOR, META):
            raise ValueError(
                f"feature group {self.feature_group!r} would replace the dataset of that name"
            )
        renames = {old: new for old, new in self.variable_names.items() if old != new}
        if renames.keys() & renames.values():
            raise ValueError(
                f"product {self.name!r} reuses an old name, so a stored copy would be renamed again"
            )
        if self.channels.step_limit is not None:
            step_selection(self.channels.step_selection, self.window)
        self.channels.require_channels(
            [self.variable_names.get(name, name) for name in self.variables]
        )

    @property
    def feature_group(self) -> str:
        """The name of the cube this product belongs to."""
        return self.group or self.name


@dataclass(frozen=True)
class RegridSpec:
    """Resample all other feature groups onto the windows of the group named ``onto``."""

    onto: str
    method: str = "linear"

    def __post_init__(self) -> None:
        require_choices([self.method], REGRID_METHODS, "regrid method")


@dataclass(frozen=True)
class DatasetSpec:
    """The complete configuration of a dataset."""

    sheet: SheetSpec
    products: Sequence[ProductSpec]
    metadata: MetadataSpec = MetadataSpec()
    transform: TargetTransform = TargetTransform()
    regrid: RegridSpec | None = None
    shared_observations: str | None = None
    """A folder of observations shared across runs. If set, run folders contain no target values."""

    def __post_init__(self) -> None:
        _require_distinct([product.name for product in self.products], "product")
        if self.regrid is not None:
            groups = dict.fromkeys(product.feature_group for product in self.products)
            require_choices([self.regrid.onto], groups, "feature group to regrid onto")
