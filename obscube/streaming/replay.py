"""Replay an archived table through a streaming job, for a backfill or a test run."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from obscube.cluster import new_scratch_path
from obscube.functions.columns import require_columns
from obscube.sources import files

StreamJob = Callable[[DataFrame], DataStreamWriter]


def create_streaming_session(spark: SparkSession, partitions: int) -> SparkSession:
    """Create a separate session with the caller's config, whose new streams use ``partitions`` state partitions.

    Spark takes the state partition count from ``spark.sql.shuffle.partitions`` and commits every partition
    in every batch, which is slow when the state has only a few rows. The caller's session is not modified.
    """
    session = spark.newSession()
    for key, value in (
        spark.conf.getAll | {"spark.sql.shuffle.partitions": partitions}
    ).items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def process_available_files(
    spark: SparkSession,
    input_dir: str,
    schema: StructType | str,
    job: StreamJob,
    checkpoint_dir: str,
) -> None:
    """Run a job on the Parquet files added to ``input_dir`` since its last run, and wait for it to finish."""
    stream_df = (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(input_dir)
    )
    job(stream_df).option("checkpointLocation", checkpoint_dir).trigger(
        availableNow=True
    ).start().awaitTermination()


def replay(
    table: DataFrame,
    schema: str,
    job: StreamJob,
    together: Sequence[str],
    num_batches: int = 3,
) -> None:
    """Replay all rows of a table through a job in several batches, restarting from the checkpoint for each.

    The job reads the columns declared in ``schema``. Rows with equal values in the ``together`` columns
    arrive in the same batch. The order is otherwise arbitrary.
    """
    require_columns(
        StructType.fromDDL(schema).names, table.columns, "the table to replay"
    )
    spark = table.sparkSession
    scratch_dir = new_scratch_path(spark, "replay")
    batched_df = table.withColumn(
        "delivery", pmod(xxhash64(*together), lit(num_batches))
    )
    batched_df.write.partitionBy("delivery").parquet(f"{scratch_dir}/waiting")
    batch_dirs = [
        name
        for name in files.list_names(spark, f"{scratch_dir}/waiting")
        if name.startswith("delivery=")
    ]
    if not batch_dirs:
        # Send an empty batch so that the job still creates its stores.
        batch_dirs = ["empty"]
        table.write.parquet(f"{scratch_dir}/waiting/empty")
    for index, name in enumerate(batch_dirs):
        files.move(
            spark, f"{scratch_dir}/waiting/{name}", f"{scratch_dir}/inbox/{index}"
        )
        process_available_files(
            spark, f"{scratch_dir}/inbox", schema, job, f"{scratch_dir}/checkpoint"
        )
