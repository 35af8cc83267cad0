"""Distributed recursive file listing.

Spark's built-in listing skips hidden and empty files and is held in driver memory. This listing is a DataFrame.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from functools import reduce
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.plans.bounded import arrow_to_dataframe
from tagloom.plans.storage import stored_briefly
from tagloom.sources import files

logger = logging.getLogger(__name__)

# `length` is null for folders.
_ENTRY_SCHEMA = pa.schema({"name": pa.string(), "length": pa.int64()})
_FOLDERS_PER_TASK = 1_000


@contextmanager
def listed_files(spark: SparkSession, folder: str) -> Iterator[DataFrame]:
    """Yield the `path`, relative `name` and `length` of all files under `folder` as a DataFrame valid until exit.

    Tasks list the tree breadth-first until there are enough subfolders to distribute, then list whole subtrees
    recursively. If Arrow cannot open the file system, the driver walks the tree through Hadoop instead.
    """
    root = files.qualify_path(spark, folder)
    with ExitStack() as stack:
        if location := _arrow_location(root):
            levels, folders_df, n_folders = (
                [],
                spark.range(1).select(F.lit("").alias("name")),
                1,
            )
            while n_folders:
                levels.append(
                    stack.enter_context(
                        stored_briefly(_list_folders(folders_df, n_folders, *location))
                    )
                )
                folders_df = levels[-1].filter(F.col("length").isNull())
                n_folders = folders_df.count()
            entries_df = reduce(DataFrame.union, levels).dropna()
        else:
            logger.info("Arrow cannot list %s as a folder, so the driver does", root)
            rows = [
                {"name": name, "length": length}
                for _, name, length in files.walk(spark, folder)
            ]
            entries_df = arrow_to_dataframe(
                spark, pa.Table.from_pylist(rows, _ENTRY_SCHEMA)
            )
        yield entries_df.select(
            F.concat(F.lit(root), "name").alias("path"), "name", "length"
        )


def _arrow_location(root: str) -> tuple[fs.FileSystem, str] | None:
    try:
        filesystem, path = fs.FileSystem.from_uri(
            quote(re.sub("^s3[an]:", "s3:", root), safe="/:@")
        )
        return (
            (filesystem, path)
            if filesystem.get_file_info(path).type == fs.FileType.Directory
            else None
        )
    except (ImportError, OSError, ValueError, pa.ArrowException):
        return None


def _list_folders(
    folders_df: DataFrame, n_folders: int, filesystem: fs.FileSystem, root: str
) -> DataFrame:
    """List the files in the given folders, plus any subfolders still to be listed at the next level."""
    cores = folders_df.sparkSession.sparkContext.defaultParallelism
    recursive = n_folders >= cores

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (name for batch in batches for name in batch["name"].to_pylist()):
            infos = filesystem.get_file_info(
                fs.FileSelector(root + name, allow_not_found=True, recursive=recursive)
            )
            entries = [
                info
                for info in infos
                if info.is_file
                or (info.type == fs.FileType.Directory and not recursive)
            ]
            yield pa.record_batch(
                [
                    [info.path.removeprefix(root) for info in entries],
                    [info.size for info in entries],
                ],
                _ENTRY_SCHEMA,
            )

    n_tasks = min(n_folders, max(cores, n_folders // _FOLDERS_PER_TASK))
    return folders_df.repartition(n_tasks).mapInArrow(
        list_entries, "name string, length bigint"
    )
