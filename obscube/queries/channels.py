"""Jobs that apply individual channel transformations, or the full pipeline, to fetched or stored windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from obscube.functions.columns import (
    AXES,
    CLOUD_MASK,
    LAND_MASK,
    PHOTOPERIOD,
    POSITIONS,
)
from obscube.operators import channels, floors, gaps, masks, tensors
from obscube.operators.steps import compare_selections, select_steps
from obscube.operators.windows import repartition_by_id, to_relative_cube
from obscube.queries.catalog import COLOUR, MODEL, REFLECTANCE, Catalog, create_run
from obscube.specs import ChannelSpec

KEYS = ("id", "time", "lat", "lon")
BBP_RATIO = ("bbp_ratio", "bbp / chl")


def prepare_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ocean colour cube with the defaults: both masks, floor clipping, log transform and zero fill."""
    return channels.prepare_product(
        _load_colour_windows(spark, data_dir), cell_keys=POSITIONS
    ).windows


def prepare_product_all_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ocean colour cube for the week up to each sample, with all transformations enabled."""
    spec = ChannelSpec(
        photoperiod=True,
        fill_along=AXES,
        derived=[BBP_RATIO],
        anomalies=["chl"],
        log_except=["chl_anom"],
        step_limit=8,
        step_selection="past_to_center",
        min_coverage=0.5,
    )
    return channels.prepare_product(
        _load_colour_windows(spark, data_dir), spec, COLOUR.name, cell_keys=POSITIONS
    ).windows


def relative_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the coordinates of the colour windows with zero-based indices."""
    return to_relative_cube(_load_colour_windows(spark, data_dir))


def cloud_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag cells with no satellite retrieval as cloud."""
    return masks.add_cloud_mask(
        _load_colour_windows(spark, data_dir), COLOUR.variables
    ).select(*KEYS, CLOUD_MASK)


def static_land_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag cells as land where the gap-free model has no value at any time step of a window."""
    return masks.add_land_mask(
        Catalog(spark, data_dir).windows(MODEL), MODEL.variables
    ).select(*KEYS, LAND_MASK)


def cloud_land_masks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive both masks from satellite data alone, distinguishing land from cloud by how long a cell has no data."""
    return masks.add_cloud_and_land_masks(
        _load_colour_windows(spark, data_dir), COLOUR.variables
    ).drop(*COLOUR.variables)


def valid_water_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of water cells that are cloud-free in each colour window."""
    return masks.water_coverage(_load_colour_windows(spark, data_dir), COLOUR.variables)


def coverage_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim colour windows to the first eight time steps, keep those with at least 60% cloud-free water, and zero-fill gaps."""
    masked_df = masks.add_cloud_and_land_masks(
        repartition_by_id(_load_colour_windows(spark, data_dir)), COLOUR.variables
    )
    filtered_df = masks.filter_by_coverage(select_steps(masked_df, 8, "first"), 0.6)
    return channels.fill_missing(filtered_df, COLOUR.variables, 0.0).drop("time_i")


def select_time_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the first six and the last six time steps of each colour window."""
    return _compare_step_selections(
        _load_colour_windows(spark, data_dir), 6, "first", "last"
    )


def select_time_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the eight time steps ending at each colour window's midpoint, and the eight centred on it."""
    return _compare_step_selections(
        _load_colour_windows(spark, data_dir), 8, "past_to_center", "centered"
    )


def stack_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the model windows to one row per channel, with prefixed channel names and the land mask last."""
    windows = Catalog(spark, data_dir).windows(MODEL, variables=("co2_flux", "si"))
    masked_df = masks.add_land_mask(windows, MODEL.variables)
    return tensors.stack_channels(
        channels.prefix_channels(masked_df, MODEL.variables, MODEL.name)
    )


def pack_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack each colour window into a dense tensor."""
    return tensors.pack_cube(_load_colour_windows(spark, data_dir))


def positive_quantile_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip each colour channel from below at the exact 1% quantile of its positive values."""
    windows = _load_colour_windows(spark, data_dir)
    return floors.apply_floors(
        windows, floors.fit_floors(windows, COLOUR.variables, 0.01)
    )


def floor_per_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip each colour channel from below at the 10% quantile of its positive values within each window."""
    return floors.floor_by_group(
        _load_colour_windows(spark, data_dir), COLOUR.variables, 0.1, by=["id"]
    )


def floor_per_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip silicate from below at the 5% quantile of its positive values per time index, across all windows."""
    windows = Catalog(spark, data_dir).windows(MODEL, variables=("si",))
    return floors.floor_by_group(windows, ["si"], 0.05, by=["time"]).select(
        *KEYS, "time_i", "si"
    )


def approx_channel_floors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate three candidate floors for each colour channel in a single scan."""
    return floors.estimate_floors(
        _load_colour_windows(spark, data_dir),
        COLOUR.variables,
        [0.01, 0.05, 0.1],
        rank_error=0.0002,
    )


def interpolate_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate interior gaps in the colour windows along latitude, then longitude, then time."""
    return gaps.interpolate_gaps(
        _load_colour_windows(spark, data_dir), COLOUR.variables
    )


def fill_gaps_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill chlorophyll gaps iteratively until no more values can be filled."""
    return gaps.fill_until_stable(
        _load_colour_windows(spark, data_dir).select(*KEYS, "chl"), "chl"
    )


def derived_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive six optical indices from the colour channels, one of which depends on another index."""
    expressions = [
        BBP_RATIO,
        ("light_depth", "4.6 / kd490"),
        ("column_chl", "chl * light_depth"),
        ("contrast", "-(bbp - kd490) / (bbp + kd490)"),
        ("root_bbp", "bbp ** 0.5"),
        ("bias", "1"),
    ]
    return channels.add_derived(
        _load_colour_windows(spark, data_dir), COLOUR.variables, expressions
    ).drop(*COLOUR.variables)


def monthly_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute chlorophyll and attenuation anomalies by subtracting their calendar-month means."""
    windows = _load_colour_windows(spark, data_dir)
    return channels.add_anomalies(
        windows, channels.monthly_means(windows, ["chl", "kd490"])
    ).drop(*COLOUR.variables)


def filled_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps in stored one-week reflectance windows, then add the monthly anomaly of the blue band.

    The windows are stored in packed format, so no shuffle is needed after extraction.
    """
    store = create_run(spark).matches(REFLECTANCE.name)
    store.match(
        *Catalog(spark, data_dir).samples_and_grids(REFLECTANCE),
        REFLECTANCE.window.resized(days=3),
    )
    spec = ChannelSpec(
        masks=[],
        floor_quantile=None,
        fill_along=AXES,
        anomalies=["rrs443"],
        log=False,
        fill_value=None,
    )
    return channels.prepare_product(store.read_as_stored(), spec).windows


def log_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``log`` and ``log1p`` to both remote products with per-product exclusions, and unpivot the result."""
    product_specs = [
        (
            COLOUR,
            ChannelSpec(
                log_except=["kd490"], log1p=True, log1p_except=COLOUR.variables
            ),
        ),
        (MODEL, ChannelSpec(log_except=["co2_flux"], log1p=True)),
    ]
    catalog = Catalog(spark, data_dir)
    stacked_by_product = {}
    for product, spec in product_specs:
        transformed_df = channels.take_logarithms(
            catalog.windows(product), product.variables, spec
        )
        stacked_by_product[product.name] = tensors.stack_channels(transformed_df)
    return tensors.labelled_union(stacked_by_product, "product").drop("variable_i")


def photoperiod_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hours of daylight for each cell and time step of the colour windows."""
    return channels.add_photoperiod(_load_colour_windows(spark, data_dir)).select(
        *KEYS, PHOTOPERIOD
    )


def _load_colour_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return Catalog(spark, data_dir).windows(COLOUR)


def _compare_step_selections(
    windows: DataFrame, step_limit: int, *selections: str
) -> DataFrame:
    selected_df = compare_selections(
        windows, step_limit, selections, cut_as=COLOUR.window
    )
    return selected_df.select("selection", *KEYS, "time_i", *COLOUR.variables)
