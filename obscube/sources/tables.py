"""Versioned tables with atomic overwrites.

Spark's overwrite mode deletes the old files before the new ones are complete, so a job that fails
midway loses the table, and a job cannot read the table it overwrites. Here every write goes to a new
``table_version=...`` folder using Spark's standard writer, and then commits a small snapshot file that
lists the table's folders. Until that snapshot exists, readers see the previous version. Concurrent
writers are not supported.

After each write, a plain Spark read of the table's folder returns only the current rows. Superseded
and uncommitted versions are deleted if this process wrote them. Versions from earlier processes are
never deleted: they are moved to ``_superseded``, which Spark ignores.
"""

from __future__ import annotations

import itertools
import json
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import bool_or, col, expr, floor, lit
from pyspark.sql.types import ArrayType, StructType

from obscube.cluster import run_concurrently, is_few, estimate_num_partitions
from obscube.functions.columns import STEP_DATE
from obscube.sources import files

_VERSION_COLUMN = "table_version"
_SNAPSHOTS_DIR = "_records"
_SUPERSEDED = "_superseded"

# Compact this many appended parts of the same level into one, so the part count grows logarithmically.
PARTS_PER_MERGE = 16

# Overlapping windows repeat values too far apart for Spark's default codec to compress them.
_FORMAT_OPTIONS = {"parquet": {"compression": "zstd"}}

# Version folders and snapshot files created by this process. Nothing else is ever deleted.
_made_here: set[str] = set()


@dataclass(frozen=True)
class Partitioning:
    """A date or integer partition column ``name``, derived from the column ``source`` by ``sql``.

    Rows are shuffled by that column before writing, or by ``finer_sql`` for layouts with few partitions.
    """

    name: str
    source: str
    sql: str
    finer_sql: str | None = None

    def values_in(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition values of ``rows`` as strings."""
        values_df = (
            rows.selectExpr(f"{self.sql} as value")
            .distinct()
            .selectExpr("string(value)")
        )
        return {row[0] for row in values_df.collect()}


BY_DAY = Partitioning(STEP_DATE, "time", "date(time)")
BY_WEEK = Partitioning(
    "step_week",
    "first_step",
    "trunc(date(first_step), 'week')",
    finer_sql="date(first_step)",
)


def by_id_bucket(buckets: int, ids_in_a_row: int) -> Partitioning:
    """Assign blocks of consecutive ids to buckets round-robin. Non-numeric ids are assigned by hash."""
    block_sql = f"coalesce(try_cast(id as long) div {ids_in_a_row}, xxhash64(id))"
    return Partitioning("id_bucket", "id", f"pmod({block_sql}, {buckets})")


@dataclass(frozen=True)
class _Snapshot:
    """Metadata of one committed table version. ``folders`` is keyed by partition value or part name."""

    schema: dict[str, Any] = field(default_factory=dict)
    partition_sql: str | None = None
    folders: dict[str, str] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)
    buckets: int | None = None


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop it on exit. Spark bucketing requires a catalog table."""
    name = f"obscube_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"drop table if exists {name}")


@dataclass(frozen=True)
class Table:
    """A versioned Parquet or CSV table stored in a folder.

    Attributes:
        partitioning: If set, an update rewrites only the affected partitions.
        sort_by: Sort order within each partition's files, so that readers can skip row groups.
    """

    spark: SparkSession
    path: str
    partitioning: Partitioning | None = None
    sort_by: Sequence[str] = ()
    format: str = "parquet"
    write_options: Mapping[str, Any] = field(default_factory=lambda: {"header": True})

    def version(self) -> int:
        """Return the current version, which is the number of committed writes."""
        return files.get_max_file_number(
            self.spark, f"{self.path}/{_SNAPSHOTS_DIR}", ".json"
        )

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.version() > 0

    def notes(self) -> dict[str, Any]:
        """Return the custom metadata of the latest commit, or an empty dict if the table does not exist."""
        return self._record(required=False).notes

    def folders(self) -> list[str]:
        """Return the data folders of the current version, for external readers."""
        return [f"{self.path}/{folder}" for folder in self._record().folders.values()]

    def buckets(self) -> int | None:
        """Return the number of ``id`` buckets, or None if the table is not bucketed."""
        return self._record(required=False).buckets

    def read(self) -> DataFrame:
        """Read the current version. Save or checkpoint the result if it is needed after the next write."""
        snapshot = self._record()
        return self._scan(snapshot, snapshot.folders)

    def read_around(self, rows: DataFrame) -> DataFrame:
        """Like ``read``, but prune to the partitions that ``rows`` fall into."""
        snapshot = self._record()
        return self._scan(snapshot, self._touched(snapshot, rows))

    def read_bucketed(self) -> DataFrame:
        """Like ``read``, but preserve any bucketing so that joins and aggregations on ``id`` avoid a shuffle."""
        snapshot = self._record()
        if snapshot.buckets is None:
            return self._scan(snapshot, snapshot.folders)
        columns_ddl = StructType.fromJson(snapshot.schema).toNullable().toDDL()
        storage_ddl = f"using {self.format} options (header true) clustered by (id) into {snapshot.buckets} buckets"
        with _temporary_table_name(self.spark) as name:
            folder = f"{self.path}/{snapshot.folders['']}"
            self.spark.sql(
                f"create table {name} ({columns_ddl}) {storage_ddl} location :folder",
                {"folder": folder},
            )
            df = self.spark.table(name)
        # Renaming strips the table qualifier from the columns. Otherwise Spark would lose the bucketing in a union.
        return df.toDF(*df.columns)

    def write(self, rows: DataFrame, **notes: Any) -> Table:
        """Overwrite the whole table."""
        return self._publish(rows, self.write_files(rows), notes)

    def write_bucketed(
        self, rows: DataFrame, buckets: int | None, **notes: Any
    ) -> Table:
        """Overwrite an unpartitioned table, bucketing it by ``id`` if ``buckets`` is set.

        Each task writes one file per bucket it holds, so repartition the rows by ``id`` into ``buckets`` partitions.
        """
        if buckets is not None and self.partitioning is not None:
            raise ValueError(
                f"the table at {self.path} is partitioned, and so cannot have buckets"
            )
        return self._publish(
            rows, self.write_files(rows, buckets=buckets), notes, buckets
        )

    def append(self, rows: DataFrame, part: str, **notes: Any) -> Table:
        """Append rows to an unpartitioned table as a named part. Retrying the latest part overwrites it."""
        snapshot = self._record(required=False)
        key = f"0:{part}"
        folders = {
            name: folder for name, folder in snapshot.folders.items() if name != key
        }
        for level in itertools.count():
            level_parts = [name for name in folders if name.startswith(f"{level}:")]
            if len(level_parts) < PARTS_PER_MERGE:
                break
            compacted = self.write_files(
                self._scan(replace(snapshot, folders=folders), level_parts)
            )[""]
            folders = {
                name: folders[name] for name in folders if name not in level_parts
            } | {f"{level + 1}:{part}": compacted}
        return self._publish(rows, folders | {key: self.write_files(rows)[""]}, notes)

    def replace_rows(self, keys: DataFrame, rows: DataFrame, **notes: Any) -> Table:
        """Delete the existing rows that match ``keys`` on all its columns, and insert ``rows``.

        Every inserted row must match a key, and matching is null-safe. If the keys include the partitioning's
        source column, unaffected partitions are neither read nor written. The keys are evaluated more
        than once, so they should be saved or checkpointed.
        """
        if not self.exists():
            return self.write(rows, **notes)
        snapshot = self._record()
        affected, can_broadcast = run_concurrently(
            self.spark, partial(self._touched, snapshot, keys), partial(is_few, keys)
        )
        existing_df = self._scan(snapshot, affected)
        unaffected = {
            key: folder
            for key, folder in snapshot.folders.items()
            if key not in affected
        }
        has_no_arrays = not any(
            isinstance(column.dataType, ArrayType) for column in existing_df.schema
        )
        if (
            not can_broadcast
            and has_no_arrays
            and self.partitioning is not None
            and self.partitioning.source in keys.columns
        ):
            merged_df = self._merged_in_ranges(existing_df, keys, rows)
            return self._publish(
                merged_df,
                unaffected | self.write_files(merged_df, balanced=True),
                notes,
            )
        join_condition = expr(
            " and ".join(f"stored.{name} <=> replaced.{name}" for name in keys.columns)
        )
        delete_keys_df = keys.hint("broadcast") if can_broadcast else keys
        retained_df = existing_df.alias("stored").join(
            delete_keys_df.alias("replaced"), join_condition, "left_anti"
        )
        merged_df = rows.unionByName(retained_df, allowMissingColumns=True)
        return self._publish(merged_df, unaffected | self.write_files(merged_df), notes)

    def write_files(
        self, rows: DataFrame, balanced: bool = False, buckets: int | None = None
    ) -> dict[str, str]:
        """Write the data files of a new version without committing it, and return its folders.

        Set ``balanced`` to skip the shuffle if tasks are already evenly sized and each holds few table partitions.
        """
        version_dir = f"{_VERSION_COLUMN}=v{self.version() + 1}-{uuid.uuid4().hex[:8]}"
        output_path = f"{self.path}/{version_dir}"
        _made_here.add(output_path)
        options = {**_FORMAT_OPTIONS.get(self.format, {}), **self.write_options}
        if buckets is not None:
            with _temporary_table_name(self.spark) as name:
                rows.write.bucketBy(buckets, "id").saveAsTable(
                    name, format=self.format, path=output_path, **options
                )
            return {"": version_dir}
        if self.partitioning is None:
            rows.write.save(output_path, format=self.format, **options)
            return {"": version_dir}
        # Rebalancing coalesces small partitions into few files and splits skewed ones across tasks.
        name, shuffle_key = (
            self.partitioning.name,
            self.partitioning.finer_sql or self.partitioning.sql,
        )
        if not balanced:
            rows = (
                rows.withColumn("_key", expr(shuffle_key))
                .hint("rebalance", "_key")
                .drop("_key")
            )
        sorted_df = self._as_stored(rows).sortWithinPartitions(name, *self.sort_by)
        sorted_df.write.save(
            output_path, format=self.format, partitionBy=name, **options
        )
        folders = (
            folder
            for folder in files.list_names(self.spark, output_path)
            if folder.startswith(name)
        )
        return {
            folder.partition("=")[2]: f"{version_dir}/{folder}" for folder in folders
        }

    def _merged_in_ranges(
        self, existing_df: DataFrame, keys: DataFrame, rows: DataFrame
    ) -> DataFrame:
        """Merge the new rows with existing rows that match no key, in one shuffle that also balances the write.

        With too many keys to broadcast, a join would need one shuffle by key and the write another by partition.
        """
        tagged_df = rows.withColumn("_role", lit("new"))
        for role, df in (("stored", existing_df), ("key", keys)):
            tagged_df = tagged_df.unionByName(
                df.withColumn("_role", lit(role)), allowMissingColumns=True
            )
        partition_column = self.partitioning.name
        num_partitions = estimate_num_partitions(
            self.spark, existing_df.count() + keys.count()
        )
        # Range partitioning on floating-point keys would make Spark shuffle again for the window function.
        range_keys = [
            floor(col(key) * 1024) if dtype in ("float", "double") else key
            for key, dtype in keys.dtypes
        ]
        partitioned_df = self._as_stored(tagged_df).repartitionByRange(
            num_partitions, partition_column, *range_keys
        )
        is_replaced = bool_or(col("_role") == "key").over(
            Window.partitionBy(*keys.columns, partition_column, *range_keys)
        )
        merged_df = partitioned_df.withColumn("_replaced", is_replaced).where(
            "_role = 'new' or not _replaced"
        )
        return merged_df.drop("_role", "_replaced")

    def _as_stored(self, rows: DataFrame) -> DataFrame:
        return (
            rows.withColumn(self.partitioning.name, expr(self.partitioning.sql))
            if self.partitioning
            else rows
        )

    def _touched(self, snapshot: _Snapshot, rows: DataFrame) -> Collection[str]:
        """Return the partitions affected by ``rows``, or all partitions if pruning is not possible."""
        layout = self.partitioning
        can_prune = (
            layout is not None
            and layout.sql == snapshot.partition_sql
            and layout.source in rows.columns
        )
        return layout.values_in(rows) if can_prune else snapshot.folders

    def _scan(self, snapshot: _Snapshot, folder_keys: Collection[str]) -> DataFrame:
        schema = StructType.fromJson(snapshot.schema)
        paths = [
            f"{self.path}/{folder}"
            for key, folder in snapshot.folders.items()
            if key in folder_keys
        ]
        if not paths:
            return self.spark.range(0).select(
                *(lit(None).cast(f.dataType).alias(f.name) for f in schema)
            )
        reader = self.spark.read.schema(schema).options(basePath=self.path, header=True)
        return reader.load(paths, format=self.format).drop(_VERSION_COLUMN)

    def _record(self, required: bool = True) -> _Snapshot:
        version = self.version()
        if version > 0:
            return _Snapshot(
                **json.loads(files.read_text(self.spark, self._record_file(version)))
            )
        if required:
            raise FileNotFoundError(f"no finished table at {self.path}")
        return _Snapshot()

    def _publish(
        self,
        rows: DataFrame,
        folders: dict[str, str],
        notes: dict[str, Any],
        buckets: int | None = None,
    ) -> Table:
        partition_sql = self.partitioning.sql if self.partitioning else None
        snapshot = _Snapshot(
            self._as_stored(rows).schema.jsonValue(),
            partition_sql,
            folders,
            notes,
            buckets,
        )
        version = self.version() + 1
        files.create_text(
            self.spark, self._record_file(version), json.dumps(asdict(snapshot))
        )
        _made_here.add(self._record_file(version))
        for folder in self._unused_folders(set(folders.values())):
            self._retire(folder)
        # Keep the previous snapshot file, because a concurrent reader may have just listed it.
        if (expired_path := self._record_file(version - 2)) in _made_here:
            files.delete(self.spark, expired_path)
            _made_here.discard(expired_path)
        return self

    def _record_file(self, version: int) -> str:
        return f"{self.path}/{_SNAPSHOTS_DIR}/{version}.json"

    def _unused_folders(self, referenced: set[str]) -> set[str]:
        """Return uncommitted or superseded version folders, plus superseded partitions of the other versions."""
        partly_referenced = {
            folder.partition("/")[0] for folder in referenced
        } - referenced
        candidates = {
            name
            for name in files.list_names(self.spark, self.path)
            if name.startswith(f"{_VERSION_COLUMN}=")
        }
        for version_dir in partly_referenced:
            names = files.list_names(self.spark, f"{self.path}/{version_dir}")
            candidates.update(f"{version_dir}/{name}" for name in names if "=" in name)
        return candidates - partly_referenced - referenced

    def _retire(self, folder: str) -> None:
        path = f"{self.path}/{folder}"
        if f"{self.path}/{folder.partition('/')[0]}" in _made_here:
            files.delete(self.spark, path)
            _made_here.discard(path)
        else:
            files.move(
                self.spark,
                path,
                f"{self.path}/{_SUPERSEDED}/{folder.replace('/', '+')}",
            )
