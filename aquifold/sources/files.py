"""Directory listing and small text file utilities for any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import SparkSession

_FINISHED = "_FINISHED"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualified(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, with the scheme Spark resolves for it."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def iter_names_descending(
    spark: SparkSession, folder: str, pattern: str = "*"
) -> Iterator[str]:
    """Yield the names in `folder` that match a glob pattern in descending order, or nothing if it does not exist.

    Names are fetched lazily from the JVM, so reading the last few of many thousands stays cheap.
    """
    fs, glob_path = _resolve_hadoop_path(spark, f"{folder}/{pattern}")
    for status in reversed(fs.globStatus(glob_path) or ()):
        yield status.getPath().getName()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def move_directory(spark: SparkSession, path: str, target: str) -> None:
    """Move a directory to `target`, which must not already exist."""
    (fs, source), (_, destination) = _resolve_hadoop_path(
        spark, path
    ), _resolve_hadoop_path(spark, target)
    fs.mkdirs(destination.getParent())
    if fs.exists(destination) or not fs.rename(source, destination):
        raise OSError(f"could not move {path} to {target}")


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Write a completion marker to `folder`. Readers ignore directories without this marker."""
    write_text(spark, f"{folder}/{_FINISHED}", "")


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` has the marker written by `mark_complete`."""
    return exists(spark, f"{folder}/{_FINISHED}")
