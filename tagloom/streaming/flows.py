"""Streaming flows. Each function takes a stream and an output folder and returns an unstarted `Flow`.

No flow uses a watermark: late rows are always processed, so results do not depend on arrival order,
batching or restarts. Use Spark's RocksDB state store where state grows with the data. Static tables are
loaded into state once, on the first start, so later batches read only their own rows and look up only their own keys.
Tagging runs per micro-batch, so it supports models of any size.
"""

from __future__ import annotations

import logging
import threading
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import PurePosixPath

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tagloom.functions.arrays import with_total_marker
from tagloom.functions.numbers import safe_divide, total
from tagloom.learning.model import TextModel
from tagloom.operators.scores import predicted_label
from tagloom.plans.parallel import map_concurrently
from tagloom.plans.storage import cached
from tagloom.session import clone_session
from tagloom.sources import files
from tagloom.sources.corpus_csv import build_landing_tables, read_delivered_records
from tagloom.sources.outputs import OutputFolder, write_output
from tagloom.streaming.file_manifest import FileManifest
from tagloom.streaming.tables import AppendTable, TotalsTable, UpsertTable

logger = logging.getLogger(__name__)

# Limits how much work has to be redone after a failure.
MAX_FILES_PER_BATCH = 10_000


@dataclass(frozen=True)
class Flow:
    """A stream and its sink table. Progress is checkpointed, so each start resumes from the previous run.

    The optional `look_for_input` callback discovers new input. It runs before each start, and every `poll_seconds`
    under a processing-time trigger.
    """

    stream: DataFrame
    write_batch: Callable[[DataFrame, int], None]
    progress_dir: str
    table: AppendTable
    output_mode: str = "append"
    look_for_input: Callable[[], None] | None = None
    poll_seconds: float = 60

    def start(self, **trigger: object) -> StreamingQuery:
        """Start the query with a trigger such as processingTime='1 minute'. Defaults to availableNow."""
        if self.look_for_input:
            self.look_for_input()
        writer = self.stream.writeStream.outputMode(self.output_mode).option(
            "checkpointLocation", self.progress_dir
        )
        query = (
            writer.foreachBatch(self.write_batch)
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )
        if self.look_for_input and "processingTime" in trigger:
            threading.Thread(target=self._poll, args=[query], daemon=True).start()
        return query

    def _poll(self, query: StreamingQuery) -> None:
        while True:
            time.sleep(self.poll_seconds)
            if not query.isActive:
                return
            try:
                self.look_for_input()
            except Exception:
                logger.exception(
                    "stopping %s, which can no longer see new input", query.id
                )
                query.stop()


def _build_flow(
    stream: DataFrame,
    out: OutputFolder,
    table: AppendTable,
    transform_batch: Callable[[DataFrame], DataFrame],
    mode: str = "append",
) -> Flow:
    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            table.write_batch(transform_batch(batch_df), batch_id)

    return Flow(
        stream,
        write_batch,
        out.path(f"progress/{PurePosixPath(table.path).stem}"),
        table,
        mode,
    )


def _static_to_stream(
    static_df: DataFrame, stream_df: DataFrame, out: OutputFolder, name: str
) -> DataFrame:
    """Stream a static table in the session of `stream_df`. It is materialised once, so restarts do not reread it."""
    path = out.table_path(f"seeds/{name}")
    if not files.exists(out.spark, f"{path}/_SEEDED"):
        write_output(out.spark, static_df.write.format("parquet"), path)
        files.write_text(out.spark, f"{path}/_SEEDED", "")
    reader = stream_df.sparkSession.readStream.option(
        "maxFilesPerTrigger", MAX_FILES_PER_BATCH
    )
    return reader.schema(static_df.schema).parquet(path)


def _deduplicate_within_batches(rows: DataFrame) -> DataFrame:
    """Deduplicate each Arrow batch. Streaming dropDuplicates alone would shuffle all copies of a row to one task."""

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return rows.mapInArrow(deduplicate, rows.schema)


def ingest_csv(input_dir: str, out: OutputFolder) -> Flow:
    """Ingest files arriving in `input_dir` into labelled_docs, unlabelled_docs and quarantine.

    Only file_manifest rows are streamed, so large files are split as in a batch job, and files that Spark
    skips are still recorded. The flow's table is the file ledger.
    """
    # By default, Spark lists the files of a batch with one task per file.
    n_tasks = out.spark.sparkContext.defaultParallelism
    spark = clone_session(
        out.spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": n_tasks}
    )
    manifest = FileManifest(
        spark, input_dir, out.table_path("file_manifest"), MAX_FILES_PER_BATCH
    )
    manifest_stream = manifest.stream()
    empty_dfs = build_landing_tables(
        read_delivered_records(
            spark, to_arrow_schema(manifest_stream.schema).empty_table()
        )
    )
    tables = {
        name: AppendTable(out.spark, out.table_path(name), df.schema)
        for name, df in empty_dfs.items()
    }

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(read_delivered_records(spark, batch_df.toArrow())) as records:
            landing_dfs = build_landing_tables(records)
            map_concurrently(
                spark,
                lambda name: tables[name].write_batch(landing_dfs[name], batch_id),
                landing_dfs,
            )

    return Flow(
        manifest_stream,
        ingest_batch,
        out.path("progress/ingest"),
        tables["file_ledger"],
        look_for_input=manifest.refresh,
    )


def audit_ids(docs: DataFrame, labelled: DataFrame, out: OutputFolder) -> Flow:
    """Maintain id_audit: row counts per incoming id, in the stream and in the labelled corpus as of the first start."""
    labelled_counts = _static_to_stream(
        labelled.groupBy("unique_id").agg(F.count("*").alias("n_labelled")),
        docs,
        out,
        "labelled_ids",
    )
    id_stats = (
        docs.select("unique_id", "row_id", "published_at")
        .unionByName(labelled_counts, allowMissingColumns=True)
        .where(F.col("unique_id").isNotNull())
        .groupBy("unique_id")
        .agg(
            F.count_if(F.col("n_labelled").isNull()).alias("n_rows"),
            F.min("row_id").alias("first_row_id"),
            F.max("published_at").alias("last_published_at"),
            total(F.col("n_labelled")).alias("n_labelled"),
        )
    )
    table = UpsertTable(
        out.spark, out.table_path("id_audit"), id_stats.schema, ["unique_id"]
    )
    return _build_flow(
        id_stats, out, table, lambda df: df.where(F.col("n_rows") > 0), "update"
    )


def tag_documents(docs: DataFrame, model: TextModel, out: OutputFolder) -> Flow:
    """Predict at least one label for each incoming document and append the results to the tags table."""
    schema = StructType.fromDDL(
        "row_id bigint, unique_id string, labels array<string>, used_fallback boolean"
    )
    table = AppendTable(out.spark, out.table_path("tags"), schema)
    return _build_flow(
        docs,
        out,
        table,
        lambda df: model.tag(df).withColumn("labels", F.col("predicted")).to(schema),
    )


def summarise_days(docs: DataFrame, model: TextModel, out: OutputFolder) -> Flow:
    """Maintain daily_tags: document, label and fallback counts per publication date."""

    def aggregate_by_day(batch_df: DataFrame) -> DataFrame:
        by_day = model.tag(batch_df).groupBy(
            F.col("published_at").cast("date").alias("published_on")
        )
        return by_day.agg(
            F.count("*").alias("n_docs"),
            F.sum(F.size("predicted")).alias("n_tags"),
            F.count_if("used_fallback").alias("n_fallback"),
        )

    schema = StructType.fromDDL(
        "published_on date, n_docs bigint, n_tags bigint, n_fallback bigint"
    )
    ratios = {"mean_labels": F.col("n_tags") / F.col("n_docs")}
    table = TotalsTable(
        out.spark, out.table_path("daily_tags"), schema, ["published_on"], ratios
    )
    return _build_flow(
        docs.where(F.col("published_at").isNotNull()), out, table, aggregate_by_day
    )


def monitor_type_errors(
    cells: DataFrame, docs: DataFrame, labels: Sequence[str], out: OutputFolder
) -> Flow:
    """Maintain type_errors: validation errors against the labelled `docs`, aggregated by run and document type.

    State holds the ground truth as of the first start, plus one entry per scored document and per predicted label
    rather than one per score. A true label counts as a false negative until a positive score for it arrives.
    """
    ground_truth = _static_to_stream(
        docs.select("row_id", "doc_type", "label_set").dropna(subset="doc_type"),
        cells,
        out,
        "truth",
    )
    doc_marker_and_label = F.array_distinct(
        with_total_marker(F.array(predicted_label(labels)))
    )
    predictions = (
        cells.where(F.col("stage") == "val")
        .select("row_id", "run_name", F.explode(doc_marker_and_label).alias("label"))
        .transform(_deduplicate_within_batches)
        .dropDuplicates()
    )

    def aggregate_errors(batch_df: DataFrame) -> DataFrame:
        is_doc_marker = F.col("label").isNull()
        is_true_label = F.array_contains("label_set", F.col("label"))
        return batch_df.groupBy("run_name", "doc_type").agg(
            F.count_if(is_doc_marker).alias("n_docs"),
            F.count_if(is_true_label).alias("tp"),
            F.count_if(~is_true_label).alias("fp"),
            (
                total(F.when(is_doc_marker, F.size("label_set")))
                - F.count_if(is_true_label)
            ).alias("fn"),
        )

    schema = StructType.fromDDL(
        "run_name string, doc_type string, n_docs bigint, tp bigint, fp bigint, fn bigint"
    )
    ratios = {
        "hamming_loss": safe_divide(
            F.col("fp") + F.col("fn"), F.col("n_docs") * len(labels)
        )
    }
    table = TotalsTable(
        out.spark,
        out.table_path("type_errors"),
        schema,
        ["run_name", "doc_type"],
        ratios,
    )
    return _build_flow(
        predictions.join(ground_truth, "row_id"), out, table, aggregate_errors
    )
