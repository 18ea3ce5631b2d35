"""The three stages of a build: stage the products, match the observations, build the cubes.

Stages exchange results only through the run folder, so each can run as a separate Spark application.

Window shapes, floors and monthly means depend on the batch. When ``fitted_on`` is given, a stage loads
them from that completed run instead, which keeps prediction cubes consistent with the training cubes.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial, reduce
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from obscube.cluster import (
    MAX_CONCURRENT_JOBS,
    broadcast_if_small,
    checkpoint_dataframe,
    run_concurrently,
    map_concurrently,
    materialized,
)
from obscube.functions.columns import AXES, POSITIONS
from obscube.operators.anchors import MATCHED
from obscube.operators.audit import USABLE, audit_windows
from obscube.operators.channels import ChannelStatistics, prepare_product
from obscube.operators.grids import Grid
from obscube.operators.groups import merge_group
from obscube.operators.observations import validate_lines
from obscube.operators.regrid import regrid_groups, spatial_axes
from obscube.operators.targets import Target, build_target, build_metadata
from obscube.operators.windows import (
    PACKED_PARQUET,
    is_packed,
    normalize_windows,
    to_relative_cube,
    estimate_task_count,
)
from obscube.plans.run_folder import RunFolder
from obscube.sources.products import open_source
from obscube.sources.sheets import read_sheet
from obscube.sources.tables import Table
from obscube.specs import META, TARGET, TARGET_FLOOR, DatasetSpec, ProductSpec

logger = logging.getLogger(__name__)

KEPT, BUILT = "kept", "built"


def build_dataset(
    run: RunFolder,
    spec: DatasetSpec,
    overwrite: bool = False,
    fitted_on: RunFolder | None = None,
) -> dict[str, Table]:
    """Run all three stages and return the datasets by name. The sheet is read while the products are staged."""

    def stage_and_open_grids() -> dict[str, Grid]:
        stage_products(run, spec.products, overwrite)
        return _pending_grids(run, spec, overwrite)

    grids, observations = run_concurrently(
        run.spark, stage_and_open_grids, partial(store_observations, run, spec)
    )
    _match_grids(run, spec, observations, grids, fitted_on, MAX_CONCURRENT_JOBS)
    return build_cubes(run, spec, fitted_on=fitted_on)


def stage_products(
    run: RunFolder, products: Sequence[ProductSpec], overwrite: bool = False
) -> dict[str, str]:
    """Write a normalised copy of each product that has staging enabled, and a marker for each of the others.

    Returns ``kept`` or ``built`` for each product. Writing a marker does not open the product's source.
    """

    def stage_product(product: ProductSpec) -> tuple[str, str]:
        store = run.staged(product.name) if product.stage else run.marker(product.name)
        if store.exists() and not overwrite:
            return product.name, KEPT
        store.write(open_source(run.spark, product) if product.stage else product)
        return product.name, BUILT

    actions = dict(map_concurrently(run.spark, stage_product, products))
    logger.info("staged products: %s", actions)
    return actions


def match_products(
    run: RunFolder,
    spec: DatasetSpec,
    overwrite: bool = False,
    fitted_on: RunFolder | None = None,
    max_concurrency: int = MAX_CONCURRENT_JOBS,
) -> dict[str, str]:
    """Rewrite the observations, write each product's windows, and return ``kept`` or ``built`` per product.

    Completed windows are kept unless ``overwrite`` is set, even if settings have changed. Partially written
    ones are rebuilt, so rerunning resumes an interrupted run. Up to ``max_concurrency`` products are
    matched concurrently. Each product's unmatched observation counts are logged by reason.
    """
    observations, grids = run_concurrently(
        run.spark,
        partial(store_observations, run, spec),
        partial(_pending_grids, run, spec, overwrite),
    )
    return _match_grids(run, spec, observations, grids, fitted_on, max_concurrency)


def ingest_fetched_windows(
    run: RunFolder, product: ProductSpec, windows: DataFrame, observations: DataFrame
) -> DataFrame:
    """Audit and store externally fetched windows, and return the audit. This replaces the matching stage.

    Usable windows are ready for ``build_cubes``. The rest are quarantined with their ``status``.
    """
    audit = audit_windows(windows, observations, product.window)
    statuses = broadcast_if_small(audit.select("id", "status"))
    is_usable = col("status") == USABLE
    run_concurrently(
        run.spark,
        lambda: run.fetched_windows(product.name).write(
            windows.join(statuses.where(is_usable), "id", "left_semi")
        ),
        lambda: run.fetched_windows(product.name, usable=False).write(
            windows.join(statuses.where(~is_usable), "id")
        ),
    )
    return audit


def build_cubes(
    run: RunFolder,
    spec: DatasetSpec,
    fetched_windows: Mapping[str, DataFrame] | None = None,
    fitted_on: RunFolder | None = None,
) -> dict[str, Table]:
    """Write one cube per feature group, the target and the metadata, and return them by name.

    ``fetched_windows`` maps product names to externally fetched windows. Other products use the windows
    stored in the run, and a product with none is skipped with a warning. The target transform is validated
    first, and no output is written until all groups are known to be compatible.
    """
    observations = load_observations(run, spec)
    label_tables = target_tables_for_run(observations, spec) | {
        META: build_metadata(observations, spec.metadata)
    }

    def prepare_member(product: ProductSpec) -> _GroupMember | None:
        return _prepare_group_member(
            run, spec, product, (fetched_windows or {}).get(product.name), fitted_on
        )

    members_by_group: dict[str, dict[str, _GroupMember]] = defaultdict(dict)
    for product, member in zip(
        spec.products, map_concurrently(run.spark, prepare_member, spec.products)
    ):
        if member is not None:
            members_by_group[product.feature_group][product.name] = member
    groups = {
        group: merge_group({n: m.windows for n, m in members.items()}, group)
        for group, members in members_by_group.items()
    }
    num_buckets = next(
        (
            member.buckets
            for members in members_by_group.values()
            for member in members.values()
            if member.buckets
        ),
        None,
    )
    if spec.regrid:
        axes = {
            group: _shared_axes(members) for group, members in members_by_group.items()
        }
        groups = regrid_groups(groups, spec.regrid, axes, tasks=num_buckets)

    cubes = {group: to_relative_cube(merged) for group, merged in groups.items()}
    fitted_stats = {
        name: member.statistics
        for members in members_by_group.values()
        for name, member in members.items()
    }
    statistics = {
        name: _store_statistics(run, name, stats)
        for name, stats in fitted_stats.items()
    }
    return write_datasets(
        run,
        cubes | label_tables,
        dict.fromkeys(cubes, num_buckets),
        statistics=statistics,
    )


def store_observations(run: RunFolder, spec: DatasetSpec) -> DataFrame:
    """Read the sample sheet, write the standard and quarantine tables, and return the standard table.

    Quarantined line counts are logged by reason, at warning level if any line could not be parsed.
    """
    store = run.observations(spec.shared_observations)
    observations = store.write(
        validate_lines(read_sheet(run.spark, spec.sheet), spec.sheet)
    )
    quarantine_counts = dict(
        sorted(store.quarantine.read().groupBy("reason").count().collect())
    )
    level = (
        logging.WARNING
        if any(reason.startswith("unreadable") for reason in quarantine_counts)
        else logging.INFO
    )
    logger.log(
        level,
        "%d lines of the sample sheet are quarantined: %s",
        sum(quarantine_counts.values()),
        quarantine_counts,
    )
    return observations


def load_observations(run: RunFolder, spec: DatasetSpec) -> DataFrame:
    """Read the standard observation table, building it first if it does not exist."""
    store = run.observations(spec.shared_observations)
    return store.read() if store.exists() else store_observations(run, spec)


def load_target(run: RunFolder, spec: DatasetSpec) -> DataFrame:
    """Read a run's transformed target, or recompute the same values if the observations are shared."""
    if spec.shared_observations:
        return build_target(
            load_observations(run, spec), spec.sheet.outputs, spec.transform
        ).values
    return run.dataset(TARGET).read()


def target_tables_for_run(
    observations: DataFrame, spec: DatasetSpec
) -> dict[str, DataFrame]:
    """Return the target tables to write, or none if observations are shared. The transform is always validated."""
    target = build_target(observations, spec.sheet.outputs, spec.transform)
    return {} if spec.shared_observations else target_tables(target)


def target_tables(target: Target) -> dict[str, DataFrame]:
    """Return the target values and the floor report, if any, keyed by dataset name."""
    return {TARGET: target.values} | (
        {} if target.floors is None else {TARGET_FLOOR: target.floors}
    )


def write_datasets(
    run: RunFolder,
    tables: Mapping[str, DataFrame],
    bucket_counts: Mapping[str, int | None] | None = None,
    **metadata: Any,
) -> dict[str, Table]:
    """Write each table as a named dataset of the run. A target without floors truncates any existing floor report.

    ``bucket_counts`` maps the names of the datasets to bucket by ``id`` to their number of buckets.
    """

    def write_dataset(name: str) -> Table:
        return run.dataset(name).write_bucketed(
            tables[name], (bucket_counts or {}).get(name), **metadata
        )

    floors = run.dataset(TARGET_FLOOR)
    if TARGET in tables and TARGET_FLOOR not in tables and floors.exists():
        floors.write(floors.read().limit(0))
    written = map_concurrently(run.spark, write_dataset, tables)
    logger.info("wrote datasets: %s", list(tables))
    return dict(zip(tables, written))


class _GroupMember(NamedTuple):
    """A prepared product in a feature group, with the ``spatial_axes`` of its windows and their id bucket count."""

    windows: DataFrame
    axes: DataFrame
    statistics: ChannelStatistics
    buckets: int | None = None


def _pending_grids(
    run: RunFolder, spec: DatasetSpec, overwrite: bool
) -> dict[str, Grid]:
    """Open the grids of the products that still need to be matched."""
    pending = {
        p.name: p
        for p in spec.products
        if overwrite or not run.matches(p.name).finished()
    }
    return dict(
        zip(pending, map_concurrently(run.spark, run.open_grid, pending.values()))
    )


def _match_grids(
    run: RunFolder,
    spec: DatasetSpec,
    observations: DataFrame,
    grids: Mapping[str, Grid],
    fitted_on: RunFolder | None,
    max_concurrency: int,
) -> dict[str, str]:
    def match_product(product: ProductSpec) -> None:
        window = product.window
        if fitted_on is not None:
            window = replace(window, shape=fitted_on.matches(product.name).shape())
        run.matches(product.name).match(observations, grids[product.name], window)

    map_concurrently(
        run.spark,
        match_product,
        [product for product in spec.products if product.name in grids],
        max_concurrency,
    )
    actions = {
        product.name: BUILT if product.name in grids else KEPT
        for product in spec.products
    }
    logger.info("matched products: %s", actions)
    if logger.isEnabledFor(logging.INFO):
        map_concurrently(run.spark, partial(_log_unmatched, run), actions)
    return actions


def _log_unmatched(run: RunFolder, product: str) -> None:
    status_counts = dict(
        sorted(run.matches(product).anchors.read().groupBy("status").count().collect())
    )
    total = sum(status_counts.values())
    unmatched_count = total - status_counts.pop(MATCHED, 0)
    logger.info(
        "product %s leaves %d of %d observations unmatched: %s",
        product,
        unmatched_count,
        total,
        status_counts,
    )


def _prepare_group_member(
    run: RunFolder,
    spec: DatasetSpec,
    product: ProductSpec,
    fetched_windows: DataFrame | None,
    fitted_on: RunFolder | None,
) -> _GroupMember | None:
    """Prepare a product's windows for its feature group, or return None if it has no windows.

    Channel transforms stay lazy when the axes do not depend on them, so that each cube is computed once.
    """
    store = run.matches(product.name)
    windows = (
        store.read_as_stored()
        if fetched_windows is None and store.finished()
        else fetched_windows
    )
    if windows is None or windows.isEmpty():
        logger.warning(
            "product %s has no windows; group %s goes without it",
            product.name,
            product.feature_group,
        )
        return None
    windows = normalize_windows(windows, product)
    prepare = partial(
        prepare_product,
        windows,
        product.channels,
        product.name,
        _load_fitted_statistics(product, fitted_on),
    )

    shares_group = (
        sum(other.feature_group == product.feature_group for other in spec.products) > 1
    )
    if shares_group or spec.regrid and product.channels.min_coverage is not None:
        prepared = prepare(keep_packed=True)
        materialized_windows = materialized(
            prepared.windows, **(PACKED_PARQUET if is_packed(prepared.windows) else {})
        )
        return _GroupMember(
            materialized_windows,
            spatial_axes(materialized_windows),
            prepared.statistics,
        )
    needs_regrid = spec.regrid is not None and spec.regrid.onto != product.feature_group
    num_buckets = (
        _choose_bucket_count(windows)
        if run.bucketed and spec.regrid and not needs_regrid
        else None
    )
    prepared = prepare(
        cell_keys=AXES if needs_regrid else POSITIONS,
        keep_packed=needs_regrid,
        tasks=num_buckets,
    )
    axes = store.window_axes() if fetched_windows is None else spatial_axes(windows)
    return _GroupMember(prepared.windows, axes, prepared.statistics, num_buckets)


def _choose_bucket_count(windows: DataFrame) -> int | None:
    """Return a bucket count that fits each bucket in one task, or None if it exceeds Spark's bucket limit."""
    num_buckets = estimate_task_count(windows)
    return (
        num_buckets
        if num_buckets
        <= int(windows.sparkSession.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        else None
    )


def _store_statistics(
    run: RunFolder, product: str, statistics: ChannelStatistics
) -> dict[str, Any]:
    """Write any per-position floors, and return the statistics to record in the cube's table metadata."""
    has_position_floors = statistics.position_floors is not None
    if has_position_floors:
        run.position_floors(product).write(statistics.position_floors)
    return {
        "floors": statistics.floors,
        "monthly_means": statistics.monthly_means,
        "by_position": has_position_floors,
    }


def _load_fitted_statistics(
    product: ProductSpec, fitted_on: RunFolder | None
) -> ChannelStatistics:
    if fitted_on is None:
        return ChannelStatistics()
    statistics = fitted_on.dataset(product.feature_group).notes().get("statistics", {})
    if product.name not in statistics:
        raise ValueError(
            f"the run at {fitted_on.root} has no cube of product {product.name!r}"
        )
    product_stats = statistics[product.name]
    position_floors = (
        checkpoint_dataframe(fitted_on.position_floors(product.name).read())
        if product_stats.get("by_position")
        else None
    )
    return ChannelStatistics(
        product_stats["floors"], product_stats["monthly_means"], position_floors
    )


def _shared_axes(members: Mapping[str, _GroupMember]) -> DataFrame:
    """Return a merged group's axes: the first product's axes, filtered to the ids present in every product."""
    first_axes, *other_axes = (member.axes for member in members.values())
    return reduce(
        lambda acc, axes: acc.join(axes, "id", "left_semi"), other_axes, first_axes
    )
