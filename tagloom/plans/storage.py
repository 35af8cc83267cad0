"""Storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import re
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tagloom.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_setup_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Without the setting, it lies on the session's default file system, which on a cluster must be a shared one.
    """
    sc = spark.sparkContext
    with _setup_lock:
        folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
        if not folder:
            folder = f"{files.default_scratch(spark)}/tagloom"
            if folder.startswith("file:") and not re.fullmatch(
                r"local(\[.*])?", sc.master
            ):
                raise RuntimeError(
                    f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
                )
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint `frame` to the shared folder, truncating its lineage."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def stored(frame: DataFrame) -> DataFrame:
    """Materialise `frame` like `checkpoint`, but as Parquet for compression, footer row counts and column pruning."""
    path = new_temp_path(frame.sparkSession, "table")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def stored_briefly(frame: DataFrame, *partition_by: str) -> Iterator[DataFrame]:
    """Materialise `frame` like `stored`, but in a temporary folder that is deleted on exit."""
    spark = frame.sparkSession
    with files.scratch_folder(spark, get_shared_folder(spark)) as folder:
        frame.write.partitionBy(*partition_by).parquet(f"{folder}/table")
        yield spark.read.schema(frame.schema).parquet(f"{folder}/table")


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache `frame` and unpersist it on exit. Lost partitions are recomputed from its lineage."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
