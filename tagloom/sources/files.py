"""Hadoop FileSystem helpers that work on any file system Spark is configured for."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def default_scratch(spark: SparkSession) -> str:
    """Return the full URI of Hadoop's temporary folder on the session's default file system."""
    return qualify_path(spark, spark._jsc.hadoopConfiguration().get("hadoop.tmp.dir"))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark reports it for input files."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List a folder's entry names in sorted order. A missing path has no entries; a file lists its own name."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def walk(spark: SparkSession, folder: str) -> Iterator[tuple[str, str, int]]:
    """Recursively yield (full path, relative path, size) for every file under `folder`, including hidden files."""
    fs, hadoop_path = _resolve(spark, folder)
    root = fs.makeQualified(hadoop_path).toString()
    stack = [hadoop_path]
    while stack:
        for status in fs.listStatus(stack.pop()):
            if status.isDirectory():
                stack.append(status.getPath())
            else:
                path = status.getPath().toString()
                yield path, path.removeprefix(root), status.getLen()


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _resolve(spark, folder)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    fs, hadoop_path = _resolve(spark, source)
    if not fs.rename(hadoop_path, _resolve(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


@contextmanager
def scratch_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a randomly named temporary folder under `parent` and delete it on exit."""
    folder = f"{parent}/scratch-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    return read_bytes(spark, path, size(spark, path)).decode()


def read_bytes(spark: SparkSession, path: str, limit: int) -> bytes:
    """Read up to `limit` bytes from the start of a file."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readNBytes(limit))
    finally:
        stream.close()
