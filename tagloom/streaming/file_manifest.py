"""A persistent manifest of the files discovered in an input folder."""

from __future__ import annotations

import math
import threading

from pyspark.sql import DataFrame, SparkSession

from tagloom.plans.storage import cached
from tagloom.sources import files
from tagloom.sources.csv_files import INPUT_FILE_SCHEMA, filter_input_files
from tagloom.sources.listing import listed_files
from tagloom.sources.outputs import claim_output_path

# Concurrent refreshes would append duplicate entries.
_refresh_lock = threading.Lock()


class FileManifest:
    """A Parquet table at `path` with one row per file ever seen in `folder`, written as part files of bounded size.

    Executors list the folder and anti-join it with the manifest. The stream reads one part file at a time, so the
    driver only handles that part's input files and never earlier ones. Input files must be complete when they appear.
    """

    def __init__(
        self, spark: SparkSession, folder: str, path: str, files_per_part: int
    ):
        self._spark = spark
        self._folder = folder
        self._path = path
        self._files_per_part = files_per_part
        claim_output_path(spark, path)
        files.make_folder(spark, path)

    def refresh(self) -> None:
        """Append newly discovered files to the manifest. If interrupted, the next call appends the remaining files."""
        reader = self._spark.read.schema(INPUT_FILE_SCHEMA)
        with (
            _refresh_lock,
            listed_files(self._spark, self._folder) as listing_df,
            cached(
                filter_input_files(listing_df).join(
                    reader.parquet(self._path), "path", "left_anti"
                )
            ) as new_files_df,
        ):
            if n_parts := math.ceil(new_files_df.count() / self._files_per_part):
                writer = new_files_df.repartition(n_parts).write.option(
                    "maxRecordsPerFile", self._files_per_part
                )
                writer.parquet(self._path, "append")

    def stream(self) -> DataFrame:
        """Stream the manifest's `filter_input_files` rows, one part file per micro-batch."""
        return (
            self._spark.readStream.schema(INPUT_FILE_SCHEMA)
            .option("maxFilesPerTrigger", 1)
            .parquet(self._path)
        )
