"""Cluster utilities: shared scratch storage, reliable checkpointing and concurrent job execution."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from obscube.functions.columns import quoted
from obscube.sources import files

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8
MAX_BROADCAST_KEYS = 2_000_000
MAX_BROADCAST_TEXT_BYTES = 128 << 20

# Limits for narrow rows. The maximum allows several sorts without spilling; the minimum avoids small-task overhead.
MAX_ROWS_PER_TASK = 600_000
MIN_ROWS_PER_TASK = 20_000

# Paths written by ``materialized`` within this thread's innermost ``materialize_and_cleanup`` call.
_intermediate_checkpoints: ContextVar[list[str]] = ContextVar("made_on_the_way")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    If no directory is configured, local mode falls back to a temporary one and other modes raise an error.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="obscube-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_dataframe(table: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so it survives executor loss."""
    get_checkpoint_dir(table.sparkSession)
    return table.checkpoint()


def materialized(table: DataFrame, **write_options: Any) -> DataFrame:
    """Write a DataFrame to scratch storage as Parquet and read it back.

    Prefer this to ``checkpoint_dataframe`` for large tables: Parquet is much smaller and supports column pruning.
    """
    path = new_scratch_path(table.sparkSession, "table")
    table.write.options(**write_options).parquet(path)
    _intermediate_checkpoints.get([]).append(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def materialize_and_cleanup(job: Callable[[], DataFrame]) -> DataFrame:
    """Materialize a job's result, then delete the intermediate tables it materialized in this thread."""
    scratch_paths: list[str] = []
    token = _intermediate_checkpoints.set(scratch_paths)
    try:
        result = materialized(job())
    finally:
        _intermediate_checkpoints.reset(token)
    _intermediate_checkpoints.get([]).append(scratch_paths.pop())
    for path in scratch_paths:
        files.delete(result.sparkSession, path)
    return result


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of the default parallelism and the number of shuffle partitions."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def estimate_num_partitions(spark: SparkSession, rows: int) -> int:
    """Estimate a partition count that keeps partition size bounded for the given number of narrow rows.

    Spark sizes partitions by compressed bytes and never splits one before a sort, so they would grow and spill.
    """
    parallelism = min(spark.sparkContext.defaultParallelism, rows // MIN_ROWS_PER_TASK)
    return max(math.ceil(rows / MAX_ROWS_PER_TASK), parallelism, 2)


def is_few(keys: DataFrame) -> bool:
    """Check whether a stored or checkpointed key table is within the broadcast limits for rows and text bytes."""
    text_cols = (
        quoted(name) for name, dtype in keys.dtypes if dtype in ("string", "binary")
    )
    rows, *sizes = keys.selectExpr(
        "count(*)", *(f"nvl(sum(octet_length({name})), 0)" for name in text_cols)
    ).first()
    return rows <= MAX_BROADCAST_KEYS and sum(sizes) <= MAX_BROADCAST_TEXT_BYTES


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint to a key table if it passes the ``is_few`` size check."""
    return keys.hint("broadcast") if is_few(keys) else keys


def map_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Run independent Spark jobs concurrently so that short stages do not leave cores idle.

    Results are returned in input order. If a job fails, its exception is raised after the other jobs finish.
    """
    if max_workers == 1:
        return [job(item) for item in items]
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run zero-argument jobs with ``map_concurrently``."""
    return map_concurrently(spark, lambda job: job(), jobs)
