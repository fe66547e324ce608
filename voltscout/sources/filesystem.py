"""File system utilities for any storage the Spark session can access, using the Hadoop FileSystem API."""

from __future__ import annotations

from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a regular file."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def get_modification_time(spark: SparkSession, path: str) -> int:
    """Return a file's modification time in milliseconds since the Unix epoch."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def get_total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def get_file_count_and_bytes(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Return the number of files under a directory and their total size in bytes."""
    fs, hadoop_path = _resolve_path(spark, folder)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file, failing if it already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """List the names of a directory's direct children, or return an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    return (
        [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory, failing if the target already exists."""
    fs, source_path = _resolve_path(spark, source)
    _, target_path = _resolve_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(f"Another writer has already published {target}")
    if not fs.rename(source_path, target_path):
        raise OSError(f"Could not rename {source} to {target}")
