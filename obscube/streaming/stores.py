"""Streaming jobs that incrementally update the observation table, a staged product or the climatology."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from obscube.functions.columns import get_channel_columns
from obscube.operators.channels import monthly_climatology
from obscube.operators.grids import normalize_product
from obscube.operators.observations import validate_lines
from obscube.operators.windows import normalize_windows
from obscube.plans.observation_store import ObservationStore
from obscube.plans.staged_product import StagedProduct
from obscube.sources.tables import Table
from obscube.specs import ProductSpec, SheetSpec


def maintain_observations(
    sheet: DataFrame, spec: SheetSpec, store: ObservationStore
) -> DataStreamWriter:
    """Merge incoming lines, including duplicates and corrections, into the standardized and quarantine tables."""

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        store.merge(validate_lines(batch_df, spec))

    return sheet.writeStream.foreachBatch(merge_batch)


def maintain_product(
    deliveries_df: DataFrame, spec: ProductSpec, staged: StagedProduct
) -> DataStreamWriter:
    """Upsert incoming deliveries into a staged product. An older delivery never overwrites a newer one."""

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        staged.upsert(batch_df)

    return normalize_product(deliveries_df, spec).writeStream.foreachBatch(upsert_batch)


def maintain_climatology(
    windows: DataFrame, spec: ProductSpec, table: Table
) -> DataStreamWriter:
    """Maintain a table of monthly means over incoming window rows. The streaming state is at most twelve rows."""

    def write_batch(means_df: DataFrame, _batch_id: int) -> None:
        table.write(means_df)

    windows = normalize_windows(windows, spec)
    return (
        monthly_climatology(windows, get_channel_columns(windows))
        .writeStream.outputMode("complete")
        .foreachBatch(write_batch)
    )
