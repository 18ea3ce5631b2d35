"""Storage for the standard observation table, with support for merging late-arriving records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obscube.cluster import checkpoint_dataframe, run_concurrently
from obscube.functions.columns import require_columns
from obscube.operators.observations import (
    LINE_ID,
    RAW_TEXT_COLUMNS,
    latest_lines,
    build_standard_table,
    unusable_lines,
)
from obscube.sources.tables import Partitioning, Table


class ObservationStore:
    """Stores valid samples in a standard table and invalid records in a quarantine table."""

    def __init__(
        self, spark: SparkSession, path: str, partitioning: Partitioning | None = None
    ) -> None:
        self.spark = spark
        self.standard = Table(spark, f"{path}/standard", partitioning)
        self.quarantine = Table(spark, f"{path}/quarantine", partitioning)

    def exists(self) -> bool:
        """Return whether both tables exist."""
        return self.standard.exists() and self.quarantine.exists()

    def read(self) -> DataFrame:
        """Read the standard table."""
        return self.standard.read().drop("id_bucket")

    def write(self, records: DataFrame) -> DataFrame:
        """Overwrite both tables from a full sheet's validated records and return the standard table."""
        run_concurrently(
            self.spark,
            lambda: self.standard.write(build_standard_table(records)),
            lambda: self.quarantine.write(unusable_lines(records)),
        )
        return self.read()

    def merge(self, records: DataFrame) -> DataFrame:
        """Upsert and delete samples based on a batch of validated records, and return the standard table.

        The result is the same as writing all records at once, regardless of arrival order or batching.
        Quarantined records also act as tombstones: an older record cannot restore a sample that a
        correction invalidated. An interrupted merge must be rerun before the next one starts.
        """
        require_columns([LINE_ID], records.columns, "a sheet that is merged")
        records = checkpoint_dataframe(records)
        changes_df = latest_lines(records)
        for table, comparison_op in ((self.standard, ">"), (self.quarantine, ">=")):
            if table.exists():
                stored_versions_df = (
                    table.read_around(records)
                    .groupBy("id")
                    .agg(F.max(LINE_ID).alias("_known"))
                )
                changes_df = changes_df.join(stored_versions_df, "id", "left").where(
                    f"_known is null or {LINE_ID} {comparison_op} _known"
                )
                changes_df = changes_df.drop("_known")
        changes_df, invalid_df = checkpoint_dataframe(changes_df), unusable_lines(
            records
        )
        valid_df = changes_df.where("reason is null").drop("reason", *RAW_TEXT_COLUMNS)
        run_concurrently(
            self.spark,
            lambda: self.standard.replace_rows(changes_df.select("id"), valid_df),
            lambda: self.quarantine.replace_rows(
                invalid_df.select("id", LINE_ID), invalid_df
            ),
        )
        return self.read()
