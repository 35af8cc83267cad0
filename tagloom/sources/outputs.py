"""Job output paths and table writers with overwrite protection."""

from __future__ import annotations

import logging
import posixpath

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tagloom.plans.parallel import map_concurrently
from tagloom.plans.storage import new_temp_path
from tagloom.sources import files

logger = logging.getLogger(__name__)


def claim_output_path(spark: SparkSession, path: str) -> None:
    """Mark `path` as a tagloom output, or raise FileExistsError if it already holds other data."""
    folder, name = posixpath.split(path)
    marker_path = posixpath.join(folder, f"_{name}.tagloom")
    if not files.exists(spark, marker_path):
        if files.list_names(spark, path):
            raise FileExistsError(
                f"{path} was not written by tagloom and will not be replaced"
            )
        files.write_text(spark, marker_path, "")


def write_output(spark: SparkSession, writer: DataFrameWriter, path: str) -> None:
    """Write to `path`, overwriting previous tagloom output but refusing to overwrite any other data."""
    claim_output_path(spark, path)
    writer.mode("overwrite").save(path)


class OutputFolder:
    """A job's output folder, which defaults to a new path under the shared folder.

    Each output has its own subfolder. A rerun overwrites only those subfolders.
    """

    def __init__(self, spark: SparkSession, out_dir: str | None, job: str):
        self.spark = spark
        self.root = str(out_dir or new_temp_path(spark, job)).rstrip("/")
        logger.info("%s writes to %s", job, self.root)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table_path(self, name: str) -> str:
        """Return a table's path, named like an input so that one job's output folder can be the next job's input."""
        return self.path(f"{name}.parquet")

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write `df` as a Parquet table and return a DataFrame that reads it back."""
        write_output(self.spark, df.write.format("parquet"), self.table_path(name))
        return self.spark.read.schema(df.schema).parquet(self.table_path(name))

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write several tables concurrently and return the written tables, keyed by name."""
        written_dfs = map_concurrently(
            self.spark, lambda name: self.write(name, tables[name]), tables
        )
        return dict(zip(tables, written_dfs))
