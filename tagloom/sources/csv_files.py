"""Read folders of CSV files and export stored file contents as CSV files."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.session import clone_session
from tagloom.sources.outputs import write_output

INPUT_FILE_SCHEMA = "path string, length bigint, reason string"
FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
EMPTY_FILE = "empty file"
HIDDEN_FILE = "name begins with _ or ."

# Spark adds this open cost to each file's size when packing files into partitions. The 4 MB default takes far longer
# to parse than a file takes to open, and leaves partitions of small files nearly empty.
FILE_OPEN_BYTES = 64 * 2**10

_OPEN_COST_SETTING = "spark.sql.files.openCostInBytes"
# Temporary, marker and checksum files that Spark and this library write alongside their output.
_IGNORED_FILES_PATTERN = (
    r"/_temporary/|/_SUCCESS$|/_[^/]*\.tagloom$|/\.[^/]*\.crc$|\._COPYING_$"
)


def read_csv_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read a folder tree or list of paths as one binary row per file. CSVs are identified later by header, not name."""
    return spark.read.load(paths, "binaryFile", FILE_SCHEMA, recursiveFileLookup=True)


def small_files_session(spark: SparkSession) -> SparkSession:
    """Return a session that packs many small files into each partition, unless the open cost is already set."""
    if spark.conf.get(_OPEN_COST_SETTING, None) is not None:
        return spark
    return clone_session(spark, {_OPEN_COST_SETTING: FILE_OPEN_BYTES})


def filter_input_files(listing_df: DataFrame) -> DataFrame:
    """Filter a `listed_files` result to input files, setting `reason` for those that Spark's readers silently skip."""
    reason = F.when(F.col("name").rlike("/[_.]"), HIDDEN_FILE).when(
        F.col("length") == 0, EMPTY_FILE
    )
    return listing_df.filter(~F.col("name").rlike(_IGNORED_FILES_PATTERN)).select(
        "path", "length", reason.alias("reason")
    )


def escape_glob_paths(paths: Sequence[str]) -> list[str]:
    """Escape glob metacharacters so that Spark treats the paths literally."""
    return [re.sub(r"([*?\[\]{}\\])", r"\\\1", path) for path in paths]


def file_id(path: Column) -> Column:
    """Extract the id from a file or folder name such as file_id=17, falling back to a hash of the path."""
    explicit_id = F.regexp_extract(path, r"/file_id=(-?\d+)(\.csv|/part-[^/]+)$", 1)
    return F.coalesce(explicit_id.try_cast("bigint"), F.xxhash64(path))


def write_csv_files(
    exports_df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> None:
    """Write each (file_id, content) row as a file, partitioned by `partition_by` and file_id.

    Spark appends an extra line break to each file, which does not affect the parsed records.
    """
    partition_cols = [*partition_by, "file_id"]
    writer = (
        exports_df.select(*partition_cols, F.col("content").cast("string"))
        .write.format("text")
        .option("lineSep", "\r\n")
    )
    write_output(exports_df.sparkSession, writer.partitionBy(*partition_cols), folder)
