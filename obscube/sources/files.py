"""Small-file operations on any file system that Spark can read: local, HDFS or an object store."""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path exists or a glob pattern has any matches."""
    fs, path = _resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(path))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    fs, path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(path):
        return []
    entries = fs.listStatus(path)
    return sorted(entries[index].getPath().getName() for index in range(len(entries)))


def count_input_files(table: DataFrame) -> int:
    """Count a table's input files without transferring their paths from the JVM to Python."""
    return len(table._jdf.inputFiles())


def get_max_file_number(spark: SparkSession, folder: str, suffix: str) -> int:
    """Return the highest number among a directory's ``<number><suffix>`` files, or 0 if there are none."""
    names = list_names(spark, folder)
    return max(
        (int(name.removesuffix(suffix)) for name in names if name.endswith(suffix)),
        default=0,
    )


def read_text(spark: SparkSession, file: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, path = _resolve_hadoop_path(spark, file)
    if not fs.exists(path):
        raise FileNotFoundError(file)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def create_text(spark: SparkSession, file: str, text: str) -> None:
    """Write UTF-8 text to a new file using ``create_file_atomically``."""
    create_file_atomically(spark, file, text.encode("utf-8"))


def create_file_atomically(spark: SparkSession, file: str, content: bytes) -> None:
    """Create a small file atomically by writing and renaming a temporary file. Never overwrites an existing file."""
    folder, _, name = file.rpartition("/")
    temp_file = f"{folder}/.{name}.{uuid.uuid4().hex}"
    fs, path = _resolve_hadoop_path(spark, temp_file)
    stream = fs.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    move(spark, temp_file, file)


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Move a file or directory. The destination must not already exist."""
    fs, source_path = _resolve_hadoop_path(spark, source)
    _, destination_path = _resolve_hadoop_path(spark, destination)
    if fs.exists(destination_path):
        raise FileExistsError(destination)
    fs.mkdirs(destination_path.getParent())
    if not fs.rename(source_path, destination_path):
        raise OSError(f"could not move {source} to {destination}")


def delete(spark: SparkSession, owned_path: str) -> None:
    """Recursively delete a file or directory. Only pass a path that this process both named and created."""
    fs, path = _resolve_hadoop_path(spark, owned_path)
    fs.delete(path, True)
