"""Match point observations to gridded space-time products and build aligned feature cubes on Spark."""

import sys

from pyspark import cloudpickle

from obscube.config import load_config, parse_config
from obscube.operators.channels import prepare_product
from obscube.operators.cutting import match_observations
from obscube.operators.grids import Grid, normalize_product
from obscube.operators.observations import prepare_observations
from obscube.operators.tensors import pack_cube, training_rows
from obscube.plans.run_folder import RunFolder
from obscube.plans.stages import (
    build_cubes,
    build_dataset,
    load_target,
    match_products,
    stage_products,
)
from obscube.plans.updates import merge_deliveries, merge_late_lines
from obscube.specs import (
    ChannelSpec,
    DatasetSpec,
    MetadataSpec,
    ProductSpec,
    RegridSpec,
    SheetSpec,
    TargetTransform,
    WindowSpec,
)

__all__ = [
    "ChannelSpec",
    "DatasetSpec",
    "Grid",
    "MetadataSpec",
    "ProductSpec",
    "RegridSpec",
    "RunFolder",
    "SheetSpec",
    "TargetTransform",
    "WindowSpec",
    "load_config",
    "load_target",
    "match_observations",
    "match_products",
    "merge_deliveries",
    "merge_late_lines",
    "normalize_product",
    "pack_cube",
    "parse_config",
    "prepare_observations",
    "prepare_product",
    "stage_products",
    "training_rows",
]

# Pickle the few executor-side functions by value so the package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
