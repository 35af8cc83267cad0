"""Jobs that backfill a streaming flow from a stored table and return the flow's output table.

When rerun with the same `out_dir`, a job resumes its flow and processes any data added to
<out_dir>/inbox or the source table since the last run. For continuous operation, start the flows in
`tagloom.streaming.flows` directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagloom.jobs.inputs import Inputs
from tagloom.plans.parallel import repartition_small_scan
from tagloom.sources import files
from tagloom.sources.outputs import OutputFolder
from tagloom.sources.tables import SCHEMAS
from tagloom.streaming import flows
from tagloom.streaming.inbox import Inbox


def _init_stream_job(
    spark: SparkSession, data_dir: str, out_dir: str | None, job: str
) -> tuple[Inputs, OutputFolder, Inbox]:
    out = OutputFolder(spark, out_dir, job)
    return Inputs(spark, data_dir), out, Inbox(out)


def _read_stream(inputs: Inputs, inbox: Inbox, table_name: str) -> DataFrame:
    return inbox.table_stream(
        SCHEMAS[table_name], files.size(inputs.spark, inputs.path(table_name))
    )


def stream_ingest_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest each incoming corpus CSV file exactly once and maintain a per-file ingestion log."""
    inputs, out, inbox = _init_stream_job(spark, data_dir, out_dir, "ingest-stream")
    return inbox.backfill_csv(
        flows.ingest_csv(inbox.path, out),
        repartition_small_scan(inputs.read("csv_exports"), "file_id"),
    )


def stream_id_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track duplicate ids and id overlap with the labelled corpus as documents arrive."""
    inputs, out, inbox = _init_stream_job(spark, data_dir, out_dir, "id-audit-stream")
    flow = flows.audit_ids(
        _read_stream(inputs, inbox, "unlabelled_docs"), inputs.labelled, out
    )
    return inbox.backfill_table(
        flow, inputs.read("unlabelled_docs").drop("doc_type", "text"), "row_id"
    )


def stream_tag_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Tag each incoming document exactly once using the saved model."""
    inputs, out, inbox = _init_stream_job(spark, data_dir, out_dir, "tag-stream")
    flow = flows.tag_documents(
        _read_stream(inputs, inbox, "unlabelled_docs"),
        inputs.saved_model(model_dir),
        out,
    )
    return inbox.backfill_table(
        flow, repartition_small_scan(inputs.read("unlabelled_docs")), "row_id"
    )


def stream_daily_tag_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Aggregate the saved model's predictions by day: labels per document and fallback count."""
    inputs, out, inbox = _init_stream_job(spark, data_dir, out_dir, "daily-tags-stream")
    flow = flows.summarise_days(
        _read_stream(inputs, inbox, "unlabelled_docs"),
        inputs.saved_model(model_dir),
        out,
    )
    return inbox.backfill_table(
        flow, repartition_small_scan(inputs.read("unlabelled_docs")), "row_id"
    )


def stream_type_errors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Monitor each run's validation errors per document type as its scores arrive."""
    inputs, out, inbox = _init_stream_job(
        spark, data_dir, out_dir, "type-errors-stream"
    )
    flow = flows.monitor_type_errors(
        _read_stream(inputs, inbox, "run_scores"), inputs.docs, inputs.labels, out
    )
    return inbox.backfill_table(
        flow, inputs.read("run_scores"), "row_id", "run_name", "stage", "label"
    )
