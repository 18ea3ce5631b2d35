"""Stream-static matching: streaming observations against a static grid, or a streaming grid against static windows."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import DataStreamWriter

from obscube.cluster import checkpoint_dataframe, run_concurrently
from obscube.functions.columns import AXES, all_missing, get_channel_columns
from obscube.operators.anchors import (
    CELL_COLUMNS,
    build_anchors,
    distinct_windows,
    filter_matched,
    unmatched,
)
from obscube.operators.grids import Grid, normalize_product
from obscube.operators.joins import lookup_join
from obscube.plans.match_store import MatchStore
from obscube.sources.tables import Partitioning, Table
from obscube.specs import ProductSpec, WindowSpec

_BY_CELL_DAY = Partitioning("cell_date", "cell_time", "date(cell_time)")
_COUNT_COLUMNS = ["arrived_cells", "clear_cells"]


def match_point_stream(
    points_df: DataFrame, grid: Grid, spec: WindowSpec, store: MatchStore
) -> DataStreamWriter:
    """Append each incoming point's window to the store, or record its id as unmatched.

    Points with missing coordinates or time, or a previously seen ``id``, are skipped. The spec must set the
    window shape, because inferring it would make a point's result depend on the other points in its batch.
    """
    if spec.shape is None:
        raise ValueError("matching a stream needs a fixed window shape")

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_key = _get_batch_key(batch_df, batch_id)
        if store.anchors.notes().get("batch") == batch_key:
            return
        new_df = batch_df.dropDuplicates(["id"]).dropna()
        if store.anchors.exists():
            new_df = new_df.join(
                _find_existing_ids(batch_df.select("id"), store.anchors.read()),
                "id",
                "left_anti",
            )
        anchors_df = build_anchors(new_df, grid.axes, spec)
        run_concurrently(
            store.spark,
            lambda: store.append_windows(anchors_df, grid, batch_key, batch=batch_key),
            lambda: store.unmatched.append(
                unmatched(anchors_df).select("id"), batch_key, batch=batch_key
            ),
        )
        # Write the anchors last, because this commit marks the points and the batch as processed.
        store.anchors.append(anchors_df, batch_key, batch=batch_key)

    return points_df.select("id", *AXES).writeStream.foreachBatch(append_batch)


class CoverageTracker:
    """Tracks how many cells of each known window have arrived. Product rows may arrive in any order.

    Observations in the same cell share a window, so counts are keyed by cell. This limits a row's join
    fan-out to the number of cells in a window, however many observations a station has. Counts are
    partitioned by day, and a batch rewrites only the partitions of the windows it affects.
    """

    def __init__(self, anchors_df: DataFrame, counts: Table) -> None:
        self._anchors = filter_matched(anchors_df)
        self._counts = replace(counts, partitioning=_BY_CELL_DAY)
        self._window_steps = checkpoint_dataframe(
            distinct_windows(anchors_df)
        ).selectExpr("*", "explode(window_time) as time")

    def track(self, cells_df: DataFrame, spec: ProductSpec) -> DataStreamWriter:
        """Add each batch of product rows to the counts. A cell must not arrive twice or at multiple depths."""
        product_df = normalize_product(cells_df, spec)
        flags_df = product_df.select(
            *AXES, (~all_missing(get_channel_columns(product_df))).alias("clear")
        )
        return flags_df.writeStream.foreachBatch(self._add)

    def read(self) -> DataFrame:
        """Return ``expected_cells``, ``arrived_cells``, ``clear_cells`` and a ``complete`` flag per matched id."""
        windows_df = self._anchors.selectExpr(
            "id", *CELL_COLUMNS, "bigint(n_lat) * n_lon * n_time as expected_cells"
        )
        if self._counts.exists():
            coverage_df = lookup_join(
                windows_df,
                self._counts.read().select(*CELL_COLUMNS, *_COUNT_COLUMNS),
                CELL_COLUMNS,
            ).fillna(0, _COUNT_COLUMNS)
        else:
            coverage_df = windows_df.selectExpr(
                "*", "0L as arrived_cells", "0L as clear_cells"
            )
        return coverage_df.drop(*CELL_COLUMNS).withColumn(
            "complete", expr("arrived_cells = expected_cells")
        )

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_key = _get_batch_key(batch_df, batch_id)
        if self._counts.notes().get("batch") == batch_key:
            return
        expected_df = (
            self._window_steps.join(
                batch_df.select("time").distinct(), "time", "left_semi"
            )
            .selectExpr("*", "explode(window_lat) as lat")
            .selectExpr("*", "explode(window_lon) as lon")
        )
        matched_df = expected_df.join(batch_df, list(AXES)).selectExpr(
            *CELL_COLUMNS, "1L as arrived_cells", "bigint(clear) as clear_cells"
        )
        totals_df = increments_df = checkpoint_dataframe(
            _sum_counts_by_cell(matched_df)
        )
        if self._counts.exists():
            existing_df = self._counts.read_around(increments_df).join(
                increments_df, list(CELL_COLUMNS), "left_semi"
            )
            totals_df = _sum_counts_by_cell(
                increments_df.unionByName(
                    existing_df.select(*CELL_COLUMNS, *_COUNT_COLUMNS)
                )
            )
        self._counts.replace_rows(
            increments_df.select(*CELL_COLUMNS), totals_df, batch=batch_key
        )


def _sum_counts_by_cell(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*CELL_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )


def _find_existing_ids(ids_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return the rows of ``history_df`` whose id is in ``ids_df``.

    The id range filter lets the scan skip older files, and this join order lets Spark broadcast a small batch.
    """
    min_id, max_id = ids_df.agg(F.min("id"), F.max("id")).first()
    return history_df.where(col("id").between(min_id, max_id)).join(
        ids_df, "id", "left_semi"
    )


def _get_batch_key(batch_df: DataFrame, batch_id: int) -> str:
    """Return the batch's idempotency key, which is stable across restarts but changes with a new checkpoint."""
    return f"{batch_df.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"
