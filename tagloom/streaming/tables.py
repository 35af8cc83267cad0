"""Parquet sink tables with exactly-once micro-batch writes.

Each batch is written to its own partition directory. Spark replays an interrupted batch with the same
batch id and rows, so writes are idempotent. Readers see only complete batches.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagloom.sources import files
from tagloom.sources.outputs import claim_output_path

SNAPSHOT_EVERY = 20


class AppendTable:
    """An append-only table holding the union of all batches."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        claim_output_path(self.spark, self.path)
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.mode("overwrite").parquet(self._folder(batch_id))

    def read(self) -> DataFrame:
        """Read all complete batches. They are written in order, so binary search finds the last without a listing."""
        upper_bound = 1
        while self._is_complete(upper_bound):
            upper_bound *= 2
        n_complete = bisect_left(
            range(upper_bound),
            True,
            key=lambda batch_id: not self._is_complete(batch_id),
        )
        return (
            self._read_folders([self.path] if n_complete else [])
            .filter(F.col("batch") < n_complete)
            .drop("batch")
        )

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"

    def _is_complete(self, batch_id: int) -> bool:
        return files.exists(self.spark, f"{self._folder(batch_id)}/_SUCCESS")

    def _read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        return self._read_folders(list(map(self._folder, batch_ids)))

    def _read_folders(self, folders: Sequence[str]) -> DataFrame:
        schema = StructType(list(self.schema.toNullable())).add("batch", "long")
        if not folders:
            return self.spark.range(0).to(schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*folders)
        )


class UpsertTable(AppendTable):
    """A merge-on-read table that returns the latest row per key.

    Each batch writes only changed rows, so its cost does not grow with the table. Every
    `snapshot_every`-th batch writes a full snapshot, so readers merge at most that many batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        snapshot_every: int = SNAPSHOT_EVERY,
    ):
        super().__init__(spark, path, schema)
        self.keys = keys
        self.snapshot_every = snapshot_every

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        is_snapshot = batch_id > 0 and batch_id % self.snapshot_every == 0
        if is_snapshot:
            previous_df = self._read_batches(
                range(batch_id - self.snapshot_every, batch_id)
            )
            rows = self._merge(
                previous_df.unionByName(rows.withColumn("batch", F.lit(batch_id)))
            )
        super().write_batch(rows, batch_id)
        if is_snapshot:
            files.write_text(self.spark, self._snapshot_note, str(batch_id))

    def read(self) -> DataFrame:
        # The snapshot pointer avoids listing every batch. If it is missing, the scan just starts from batch 0.
        snapshot_pointer = files.exists(
            self.spark, self._snapshot_note
        ) and files.read_text(self.spark, self._snapshot_note)
        end_id = int(snapshot_pointer or 0)
        while self._is_complete(end_id):
            end_id += 1
        snapshot_id = max(0, end_id - 1) // self.snapshot_every * self.snapshot_every
        return self._merge(self._read_batches(range(snapshot_id, end_id)))

    @property
    def _snapshot_note(self) -> str:
        return f"{self.path}/_LAST_SNAPSHOT"

    def _merge(self, batches_df: DataFrame) -> DataFrame:
        latest_row = F.max_by(F.struct(*self.schema.names), "batch").alias("newest")
        return batches_df.groupBy(*self.keys).agg(latest_row).select("newest.*")


class TotalsTable(UpsertTable):
    """Running totals of all non-key columns per key, plus derived `ratios`. Batches write only their increments."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        ratios: dict[str, Column],
    ):
        super().__init__(spark, path, schema, keys, SNAPSHOT_EVERY)
        self.ratios = ratios

    def read(self) -> DataFrame:
        return super().read().withColumns(self.ratios)

    def _merge(self, batches_df: DataFrame) -> DataFrame:
        sums = [
            F.sum(name).alias(name)
            for name in self.schema.names
            if name not in self.keys
        ]
        return batches_df.groupBy(*self.keys).agg(*sums)
