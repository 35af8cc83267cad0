"""A landing directory for incoming files, with support for backfilling from an existing table."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.session import clone_session
from tagloom.sources import files
from tagloom.sources.csv_files import write_csv_files
from tagloom.sources.outputs import OutputFolder
from tagloom.streaming.flows import MAX_FILES_PER_BATCH, Flow

N_BACKFILL_BATCHES = 3
INPUT_BYTES_PER_STATE_STORE = 2**30

_STAGED = "_STAGED"
_ROCKSDB_STATE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
    # Keep both sides of a stream-stream join in one state store instead of four.
    "spark.sql.streaming.join.stateFormatVersion": 3,
}


class Inbox:
    """The `inbox` landing directory inside an output folder.

    A backfill feeds an existing table to a flow in several batches, restarting the flow for each one.
    Rerunning it completes any interrupted work and then loads the rows added to the table since.
    Updates and deletes of rows that were already delivered are not propagated.
    """

    def __init__(self, out: OutputFolder):
        self.spark = out.spark
        self.path = out.path("inbox")
        self._staging = out.path("staging")
        files.make_folder(self.spark, self.path)

    def table_stream(self, schema: str, expected_bytes: int = 0) -> DataFrame:
        """Read incoming Parquet files as a stream. Flows on this stream keep their state off-heap in RocksDB.

        The number of state partitions cannot change once a query has started, so it is sized from `expected_bytes`.
        """
        n_cores = self.spark.sparkContext.defaultParallelism
        n_stores = max(n_cores, math.ceil(expected_bytes / INPUT_BYTES_PER_STATE_STORE))
        session = clone_session(
            self.spark, _ROCKSDB_STATE | {"spark.sql.shuffle.partitions": n_stores}
        )
        reader = session.readStream.options(
            recursiveFileLookup=True, maxFilesPerTrigger=MAX_FILES_PER_BATCH
        )
        return reader.schema(schema).parquet(self.path)

    def backfill_table(
        self, flow: Flow, source_df: DataFrame, *key_cols: str
    ) -> DataFrame:
        """Backfill the rows whose key is not yet in the inbox, and return the flow's table."""

        def read_ingested() -> DataFrame:
            return self.spark.read.schema(source_df.schema).parquet(
                self.path, recursiveFileLookup=True
            )

        def write_staging(batched_df: DataFrame, path: str) -> None:
            batched_df.write.parquet(path, partitionBy="delivery")

        return self._backfill(
            flow, source_df, list(key_cols), read_ingested, write_staging
        )

    def backfill_csv(self, flow: Flow, exports_df: DataFrame) -> DataFrame:
        """Backfill the (file_id, content) rows missing from the flow's ledger as CSV files, and return the ledger."""

        def write_staging(batched_df: DataFrame, path: str) -> None:
            write_csv_files(batched_df, path, ["delivery"])

        return self._backfill(
            flow, exports_df, ["file_id"], flow.table.read, write_staging
        )

    def _backfill(
        self,
        flow: Flow,
        source_df: DataFrame,
        key_cols: list[str],
        read_ingested: Callable[[], DataFrame],
        write_staging: Callable[[DataFrame, str], None],
    ) -> DataFrame:
        for load_id in files.list_names(self.spark, self._staging):
            self._deliver(flow, load_id)
        if files.list_names(self.spark, self.path):
            flow.start().awaitTermination()
            source_df = source_df.join(read_ingested(), key_cols, "left_anti")

        load_id = uuid.uuid4().hex
        write_staging(
            source_df.withColumn(
                "delivery", F.pmod(F.xxhash64(*key_cols), N_BACKFILL_BATCHES)
            ),
            f"{self._staging}/{load_id}",
        )
        files.write_text(self.spark, f"{self._staging}/{load_id}/{_STAGED}", "")
        self._deliver(flow, load_id)
        return flow.table.read()

    def _deliver(self, flow: Flow, load_id: str) -> None:
        """Move each pending batch of a load to the inbox and run the flow on it. Skip partially staged loads."""
        names = files.list_names(self.spark, f"{self._staging}/{load_id}")
        for name in names if _STAGED in names else ():
            if name.startswith("delivery="):
                # Renaming the directory publishes the whole batch atomically.
                files.move(
                    self.spark,
                    f"{self._staging}/{load_id}/{name}",
                    f"{self.path}/{load_id}-{name.replace('=', '-')}",
                )
                flow.start().awaitTermination()
