"""Streaming tests: crash recovery, batch replay, duplicates and late-arriving data."""

from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from tagloom.jobs import streams, streams_sql
from tagloom.plans import lookup
from tagloom.sources.outputs import OutputFolder
from tagloom.sources.tables import SCHEMAS
from tagloom.streaming import flows, tables
from tagloom.streaming.inbox import Inbox
from tagloom.streaming.tables import AppendTable, UpsertTable
from tests.awkward_tables import write_edge_case_tables
from tests.helpers import assert_same_rows, rows_of, run_sql

NOW = datetime(2025, 3, 9)
LONG_AGO = datetime(2020, 1, 1)


@pytest.fixture
def out(spark, tmp_path):
    return OutputFolder(spark, tmp_path, "stream")


def append_to_inbox(inbox, table_name, rows):
    inbox.spark.createDataFrame(rows, SCHEMAS[table_name]).coalesce(1).write.mode(
        "append"
    ).parquet(inbox.path)


def test_batch_replayed_after_crash_is_not_double_counted(spark, out):
    inbox = Inbox(out)
    labelled_df = spark.createDataFrame([("a",), ("a",), (None,)], "unique_id string")
    flow = flows.audit_ids(
        inbox.table_stream(SCHEMAS["unlabelled_docs"]), labelled_df, out
    )

    def write_then_crash(batch_df, batch_id):
        flow.write_batch(batch_df, batch_id)
        raise OSError("made-up crash before the batch is committed")

    initial_rows = [
        (5, "a", None, None, NOW),
        (6, "b", None, None, None),
        (7, None, None, None, NOW),
    ]
    append_to_inbox(inbox, "unlabelled_docs", initial_rows)
    with pytest.raises(StreamingQueryException):
        replace(flow, write_batch=write_then_crash).start().awaitTermination()
    append_to_inbox(inbox, "unlabelled_docs", [(1, "a", None, None, LONG_AGO)])
    flow.start().awaitTermination()
    assert rows_of(flow.table.read()) == [("a", 2, 1, NOW, 2), ("b", 1, 6, None, 0)]


@pytest.mark.parametrize(
    "job, sql",
    [
        (
            streams.stream_ingest_csv,
            "SELECT file_id, 'unlabelled' corpus, 1 n_landed, 0 n_rejected FROM csv_exports",
        ),
        (streams.stream_id_audit, streams_sql.STREAM_ID_AUDIT),
        (streams.stream_tag_documents, streams_sql.STREAM_TAG_DOCUMENTS),
        (streams.stream_daily_tag_summary, streams_sql.STREAM_DAILY_TAG_SUMMARY),
        (streams.stream_type_errors, streams_sql.STREAM_TYPE_ERRORS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_backfill_is_exactly_once_when_source_grows_after_crash(
    spark, tmp_path, monkeypatch, job, sql
):
    exports = [
        (file_id, "a.csv", b"Unique ID,Type,Text\n1,Award,water")
        for file_id in range(4)
    ]
    data_dir = write_edge_case_tables(tmp_path, csv_exports=exports)
    for name in ("csv_exports", "unlabelled_docs", "run_scores"):
        full_table = pq.read_table(tmp_path / f"{name}.parquet")
        pq.write_table(full_table[: len(full_table) // 2], tmp_path / f"{name}.parquet")
    original_write_batch = AppendTable.write_batch

    def write_then_crash(table, batch_df, batch_id):
        original_write_batch(table, batch_df, batch_id)
        raise OSError("made-up crash before the batch is committed")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(AppendTable, "write_batch", write_then_crash)
        job(spark, data_dir, tmp_path / "out")

    # On restart, treat word lookup tables as too large to broadcast and take frequent snapshots.
    monkeypatch.setattr(lookup, "collect_if_small", lambda *_: None)
    monkeypatch.setattr(tables, "SNAPSHOT_EVERY", 2)
    write_edge_case_tables(tmp_path, csv_exports=exports)
    assert_same_rows(
        job(spark, data_dir, tmp_path / "out").toArrow(), run_sql(sql, data_dir)
    )


def test_error_counts_handle_late_and_duplicate_scores(spark, out):
    inbox = Inbox(out)
    docs_df = spark.createDataFrame(
        [(1, "Award", ["A", "B"])],
        "row_id long, doc_type string, label_set array<string>",
    )
    flow = flows.monitor_type_errors(
        inbox.table_stream(SCHEMAS["run_scores"]), docs_df, ["A", "B", "C", "D"], out
    )

    def process_scores(*scores):
        append_to_inbox(
            inbox, "run_scores", [(1, "run", "val", *score) for score in scores]
        )
        flow.start().awaitTermination()
        return rows_of(flow.table.read().drop("run_name", "doc_type"))

    assert process_scores(("C", 0.5, NOW), ("B", float("nan"), NOW)) == [
        (1, 0, 1, 2, 0.75)
    ]
    assert process_scores(
        ("C", 0.5, NOW), ("A", 0.1, LONG_AGO), ("gone", 1.0, NOW)
    ) == [(1, 1, 1, 1, 0.5)]


@pytest.mark.parametrize(
    "table, open_flow, arrivals, expected",
    [
        (
            "unlabelled_docs",
            flows.audit_ids,
            [(1, "new", None, None, None), (2, "7", None, None, NOW)],
            [("7", 1, 2, NOW, 2), ("new", 1, 1, None, 0)],
        ),
        (
            "run_scores",
            lambda scores_df, docs_df, out: flows.monitor_type_errors(
                scores_df, docs_df, ["A", "B"], out
            ),
            [(1, "run", "val", "B", 0.5, NOW), (7_777, "run", "val", "A", 0.5, NOW)],
            [("run", "Award", 2, 1, 1, 1, 0.5)],
        ),
    ],
)
def test_only_first_batch_reads_labelled_corpus(
    spark, out, table, open_flow, arrivals, expected
):
    inbox, input_row_counts = Inbox(out), []
    columns = [
        "id AS row_id",
        "string(id % 5000) AS unique_id",
        "'Award' AS doc_type",
        "array('A') AS label_set",
    ]
    labelled_df = spark.range(10_000).selectExpr(*columns)
    for row, static_df in zip(
        arrivals, [labelled_df, labelled_df.filter("raise_error('read again') IS NULL")]
    ):
        append_to_inbox(inbox, table, [row])
        flow = open_flow(inbox.table_stream(SCHEMAS[table]), static_df, out)
        query = flow.start()
        query.awaitTermination()
        input_row_counts.append(
            sum(progress.numInputRows for progress in query.recentProgress)
        )
        for part_file in Path(out.path("seeds")).rglob("part-*"):
            part_file.write_text("made unreadable by the test")
    assert (
        input_row_counts[0] > 5_000
        and input_row_counts[1] == 1
        and rows_of(flow.table.read()) == expected
    )


def test_upserts_are_preserved_across_snapshots_and_batch_replays(spark, tmp_path):
    schema = StructType.fromDDL("key string, value int")
    table = UpsertTable(
        spark, str(tmp_path / "table"), schema, ["key"], snapshot_every=2
    )
    expected = {}
    assert rows_of(table.read()) == []
    batches = [
        (0, {"a": 1, "b": 1}),
        (1, {"a": None}),
        (2, {"c": 3}),
        (2, {"c": 3}),
        (3, {}),
        (4, {"a": 5}),
    ]
    for batch_id, changes in batches:
        table.write_batch(
            spark.createDataFrame(list(changes.items()), schema), batch_id
        )
        expected |= changes
        assert rows_of(table.read()) == sorted(expected.items())
    assert all("batch=4" in path for path in table.read().inputFiles())


def test_read_skips_batch_without_success_marker(spark, tmp_path):
    df = spark.range(3)
    table = AppendTable(spark, str(tmp_path), df.schema)
    for batch_id in range(2):
        table.write_batch(df, batch_id)
    (tmp_path / "batch=1/_SUCCESS").unlink()
    assert rows_of(table.read()) == rows_of(df)
