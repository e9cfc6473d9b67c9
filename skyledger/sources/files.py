"""Directory operations on the Hadoop file system that Spark is configured to use."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named directory under ``parent`` that is deleted when the JVM exits."""
    path = f"{parent}/skyledger-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a uniquely named directory under ``parent`` and delete it when the block exits."""
    path = make_temporary_folder(spark, parent)
    try:
        yield path
    finally:
        file_system, hadoop_path = _resolve_path(spark, path)
        file_system.delete(hadoop_path, True)
        file_system.cancelDeleteOnExit(hadoop_path)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def glob_newest_first(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, most recently modified first."""
    file_system, hadoop_path = _resolve_path(spark, pattern)
    entries = list(file_system.globStatus(hadoop_path) or [])
    entries.sort(key=lambda entry: entry.getModificationTime(), reverse=True)
    return [entry.getPath().toString() for entry in entries]


def move_if_absent(spark: SparkSession, source: str, target: str) -> None:
    """Move the ``source`` directory to ``target`` unless ``target`` already exists."""
    file_system, target_path = _resolve_path(spark, target)
    if not file_system.exists(target_path):
        file_system.mkdirs(target_path.getParent())
        if not file_system.rename(_resolve_path(spark, source)[1], target_path):
            raise OSError(f"could not move {source} to {target}")
