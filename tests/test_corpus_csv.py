"""Test CSV ingestion against Python's csv module, using synthetic files that include deliberately malformed ones."""

import csv
import io
import random
import time
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from tagloom.jobs.audit import audit_corpus, ingest_corpus_csv, ingest_csv_folder
from tagloom.jobs.streams import stream_ingest_csv
from tagloom.jobs.text import preprocess_corpus
from tagloom.plans.parallel import n_partitions
from tagloom.session import clone_session
from tagloom.sources import corpus_csv, files, listing
from tagloom.sources.corpus_csv import read_records
from tagloom.sources.outputs import OutputFolder
from tagloom.streaming import flows
from tests.awkward_tables import write_edge_case_tables
from tests.helpers import rows_of

UNLABELLED_HEADER = ["Unique ID", "Type", "Text"]
LABELLED_HEADER = UNLABELLED_HEADER + [f"Label {n}" for n in range(1, 13)]
NULLS = {"", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan", "None"}
EDGE_CASE_FILES = [
    b"",
    b"\r\n\n",
    b"Unique ID,Type,Text",
    b"Unique ID,Type,Summary\n1,Award,wrong header\n",
    b"unique id,type,text\n1,Award,wrong case\n",
    b'\n"Unique ID",Type,"Text"\r\n\r\n1,a,"x\r\n\r\ny"\n \n""\n,,\n2,b,c,\n'
    b'2,"\\",caf\xe9 \x85\x00\n#3,5" disk,"NA"\n4,na, None',
]


def expected_records(data_dir):
    """Return the expected accepted records and file ledger rows for the stored CSV exports."""
    records, ledger = [], []
    for file in pq.read_table(f"{data_dir}/csv_exports.parquet").to_pylist():
        reader = csv.reader(io.StringIO(file["content"].decode("latin-1"), newline=""))
        header, *rows = [row for row in reader if row] or [[]]
        corpus = {
            tuple(UNLABELLED_HEADER): "unlabelled",
            tuple(LABELLED_HEADER): "labelled",
        }.get(tuple(header), "rejected")
        rows = [] if corpus == "rejected" else rows
        accepted = [
            (record_no, row)
            for record_no, row in enumerate(rows, 1)
            if len(row) <= len(header)
        ]
        for record_no, row in accepted:
            fields = [None if field in NULLS else field for field in row] + [None] * 3
            records.append(
                (
                    file["file_id"],
                    record_no,
                    corpus,
                    *fields[:3],
                    [label for label in fields[3:] if label],
                )
            )
        ledger.append(
            (file["file_id"], corpus, len(accepted), len(rows) - len(accepted))
        )
    return sorted(records), sorted(ledger)


@pytest.fixture(scope="module")
def dirty_dir(tmp_path_factory):
    rng = random.Random(3)
    fragments = [
        "a",
        "é",
        " ",
        ",",
        '"',
        '""',
        "\\",
        "\n",
        "\r\n",
        "\r",
        "\t",
        "NA",
        "null",
        "#",
    ]
    contents = list(EDGE_CASE_FILES)
    for _ in range(20):
        header, buffer = rng.choice([UNLABELLED_HEADER, LABELLED_HEADER]), io.StringIO()
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        lengths = [len(header) + rng.choice([-2, 0, 0, 0, 1]) for _ in range(15)]
        rows = [
            [
                "".join(rng.choices(fragments, k=rng.randint(0, 4)))
                for _ in range(length)
            ]
            for length in lengths
        ]
        writer = csv.writer(
            buffer, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n"])
        )
        writer.writerows([header, *rows, rows[0]])
        contents.append(buffer.getvalue().encode("latin-1"))
    exports = [
        (file_id, "same name.csv", content) for file_id, content in enumerate(contents)
    ]
    exports += [(file_id, "../copy.csv", contents[-1]) for file_id in (-1, 2**62)]
    return write_edge_case_tables(tmp_path_factory.mktemp("dirty"), csv_exports=exports)


@pytest.mark.parametrize("folder", ["dirty_dir", "small_dir"])
def test_ingested_records_match_csv_module(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    assert rows_of(ingest_corpus_csv(spark, data_dir)) == expected_records(data_dir)[0]


def test_split_read_matches_whole_file_read(spark, dirty_dir, tmp_path, monkeypatch):
    rng = random.Random(4)
    header = b"Unique ID,Type,Text\n"
    fragments = [b"a", b"\xe9", b",", b'"', b'""', b',"', b"\n", b"\r\n", b"\r"]
    contents = pq.read_table(f"{dirty_dir}/csv_exports.parquet")["content"].to_pylist()[
        :12
    ]
    contents += [
        header + b"".join(rng.choices(fragments, k=rng.randint(1, 400)))
        for _ in range(25)
    ]
    contents += [
        header + first_row + b'2,b,""\n' * 99
        for first_row in (b'1,a,5" disk\n', b'1,a,"never closed\n')
    ]
    contents += [b"\xef\xbb\xbf" + header, header + b'1,a,"' + b"long\n" * 200 + b'"']
    for index, content in enumerate(contents):
        (tmp_path / f"a+b [{index}].csv").write_bytes(content)

    unsplit_rows = rows_of(read_records(spark, str(tmp_path)))
    assert (
        sum(fields == ["2", "b", ""] for _, _, _, _, fields, _, _ in unsplit_rows)
        == 2 * 99
    )
    monkeypatch.setattr(corpus_csv, "MAX_UNSPLIT_BYTES", 0)
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": 200,
        "spark.sql.files.openCostInBytes": 0,
    }
    # At this batch size, some splits fit in one Arrow batch and others span several.
    small_split_conf["spark.sql.execution.arrow.maxRecordsPerBatch"] = 12
    assert (
        rows_of(read_records(clone_session(spark, small_split_conf), str(tmp_path)))
        == unsplit_rows
    )


def test_small_files_are_coalesced_without_losing_edge_case_rows(spark, tmp_path):
    (inbox := tmp_path / "inbox").mkdir()
    n_cores = spark.sparkContext.defaultParallelism
    contents = [
        "",
        "Other,Header\n1,2\n",
        *["Unique ID,Type,Text\n,NA,\n7,a\n7,a\n1,2,3,4\n"] * (20 * n_cores),
    ]
    for file_id, content in enumerate(contents):
        (inbox / f"file_id={file_id}.csv").write_text(content)
    session = clone_session(spark, {"spark.sql.files.maxPartitionBytes": "8m"})

    accepted_df = ingest_csv_folder(session, str(inbox), tmp_path / "out")
    assert len(list(tmp_path.glob("out/unlabelled_docs.parquet/part-*"))) <= 2 * n_cores
    file_ids = range(2, len(contents))
    records = [(1, None, None, None), (2, "7", "a", None), (3, "7", "a", None)]
    assert rows_of(accepted_df.drop("corpus", "labels")) == [
        (file_id, *row) for file_id in file_ids for row in records
    ]
    ledger = [
        (0, "rejected", 0, 0),
        (1, "rejected", 0, 0),
        *((file_id, "unlabelled", 3, 1) for file_id in file_ids),
    ]
    assert rows_of(spark.read.parquet(f"{tmp_path}/out/file_ledger.parquet")) == ledger

    assert session.conf.get("spark.sql.files.openCostInBytes", None) is None
    session.conf.set("spark.sql.files.openCostInBytes", "8m")
    assert n_partitions(read_records(session, str(inbox))) >= len(file_ids)


def test_batch_and_streaming_write_one_ledger_row_per_file(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_csv, "MAX_UNSPLIT_BYTES", 50)
    (inbox := tmp_path / "inbox").mkdir()
    for name, n_records in {
        "ok.csv": 1,
        "UP [1].CSV": 20,
        "no suffix": 3,
        "_lead.csv": 4,
    }.items():
        (inbox / name).write_text(
            "Unique ID,Type,Text\n" + "1,Award,water\n" * n_records
        )
    (inbox / "empty.csv").touch()
    expected = [
        ("rejected", 0),
        ("rejected", 0),
        ("unlabelled", 1),
        ("unlabelled", 3),
        ("unlabelled", 20),
    ]

    ingest_csv_folder(spark, str(inbox), tmp_path / "batch")
    assert (
        rows_of(
            spark.read.parquet(f"{tmp_path}/batch/file_ledger.parquet").select(
                "corpus", "n_landed"
            )
        )
        == expected
    )
    flow = flows.ingest_csv(
        str(inbox), OutputFolder(spark, tmp_path / "stream", "stream")
    )
    flow.start().awaitTermination()
    (inbox / "late and empty.csv").touch()
    flow.start().awaitTermination()
    assert rows_of(flow.table.read().select("corpus", "n_landed")) == [
        ("rejected", 0),
        *expected,
    ]


def test_distributed_file_listing_matches_hadoop(spark, tmp_path, monkeypatch):
    root = tmp_path / "in box %41 #é"
    names = [
        "top.csv",
        "_hidden/.also",
        "a/b/c/d e.csv",
        *(f"wide/{n}/deep/er/{n}.csv" for n in range(70)),
    ]
    for size, name in enumerate(names):
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(b"x" * size)
    expected = sorted(files.walk(spark, str(root)))
    for module, function_name in ((files, "walk"), (listing, "_arrow_location")):
        with monkeypatch.context() as patch:
            patch.setattr(module, function_name, lambda *_: None)
            with listing.listed_files(spark, str(root)) as files_df:
                assert rows_of(files_df) == expected and len(expected) == len(names)


def test_micro_batches_read_only_new_files_and_record_single_hidden_file(
    spark, tmp_path, monkeypatch
):
    (inbox := tmp_path / "inbox").mkdir()
    batch_sizes = []
    read = flows.read_delivered_records
    monkeypatch.setattr(flows, "MAX_FILES_PER_BATCH", 2)
    monkeypatch.setattr(
        flows,
        "read_delivered_records",
        lambda *args: batch_sizes.append(len(args[1])) or read(*args),
    )
    monkeypatch.delattr(files, "walk")
    for index in range(4):
        (inbox / f"{index}.csv").write_text("Unique ID,Type,Text\n1,Award,water\n")
    flow = flows.ingest_csv(str(inbox), OutputFolder(spark, tmp_path / "out", "stream"))

    query = replace(flow, poll_seconds=2).start(processingTime="100 milliseconds")
    try:
        (inbox / "_b.csv").write_text("Unique ID,Type,Text\n")
        deadline = time.monotonic() + 120
        while sum(batch_sizes) < 5 and query.isActive and time.monotonic() < deadline:
            time.sleep(0.1)
        query.processAllAvailable()
    finally:
        query.stop()
    assert sum(batch_sizes) == 5 and max(batch_sizes) <= 2 and batch_sizes[-1] == 1
    assert (
        rows_of(flow.table.read().select("corpus", "n_landed"))
        == [("rejected", 0)] + [("unlabelled", 1)] * 4
    )


def test_ingestion_is_idempotent_and_quarantines_rejects_with_reason(
    spark, dirty_dir, tmp_path
):
    def read_table(name):
        return spark.read.parquet(f"{tmp_path}/{name}.parquet")

    def collect_row_ids():
        return rows_of(
            read_table("labelled_docs")
            .select("row_id")
            .union(read_table("unlabelled_docs").select("row_id"))
        )

    ingest_corpus_csv(spark, dirty_dir, tmp_path)
    first_run_ids = collect_row_ids()
    assert ingest_corpus_csv(spark, dirty_dir, tmp_path).count() == len(
        set(first_run_ids)
    )
    assert collect_row_ids() == first_run_ids
    assert rows_of(
        read_table("quarantine").filter("file_id between 0 and 5").drop("path")
    ) == [
        (0, 0, "empty file", None),
        (1, 0, "empty file", None),
        (3, 0, "unknown header", "Unique ID,Type,Summary"),
        (4, 0, "unknown header", "unique id,type,text"),
        (5, 5, "too many fields", "2,b,c,"),
    ]


def test_folder_ingestion_preserves_row_order_and_feeds_downstream_jobs(
    spark, tmp_path
):
    (tmp_path / "train set.csv").write_text(
        ",".join(LABELLED_HEADER) + "\nb,Award,one,1.1 - x\na,Award,the two\n"
    )
    (tmp_path / "test.csv").write_text(
        ",".join(UNLABELLED_HEADER) + "\nz,Bid,three\na,Bid,four\n"
    )
    ingest_csv_folder(spark, str(tmp_path), tmp_path / "landed")
    ingested_df = spark.read.parquet(f"{tmp_path}/landed/unlabelled_docs.parquet")
    assert [
        unique_id for _, unique_id in rows_of(ingested_df.select("row_id", "unique_id"))
    ] == ["z", "a"]
    audit_df = audit_corpus(spark, f"{tmp_path}/landed").select(
        "corpus", "n_rows", "n_shared_ids"
    )
    assert rows_of(audit_df) == [("labelled", 2, 1), ("unlabelled", 2, 1)]
    cleaned_df = (
        preprocess_corpus(spark, f"{tmp_path}/landed")
        .filter("corpus = 'labelled'")
        .select("clean_text")
    )
    assert rows_of(cleaned_df) == [("doctype_award one",), ("doctype_award two",)]


def test_streaming_ingestion_matches_batch_and_resumes_with_new_files(
    spark, dirty_dir, tmp_path
):
    ledger = expected_records(dirty_dir)[1]
    assert rows_of(stream_ingest_csv(spark, dirty_dir, tmp_path / "stream")) == ledger
    ingest_corpus_csv(spark, dirty_dir, tmp_path / "batch")
    for name in ("labelled_docs", "unlabelled_docs", "quarantine"):
        stream_df, batch_df = (
            spark.read.parquet(f"{tmp_path}/{mode}/{name}.parquet")
            for mode in ("stream", "batch")
        )
        assert rows_of(stream_df.drop("batch", "path")) == rows_of(
            batch_df.drop("path")
        )

    (tmp_path / "stream/inbox/file_id=500.csv").write_text(
        "Unique ID,Type,Text\n1,Award,late\n"
    )
    resumed_df = stream_ingest_csv(spark, dirty_dir, tmp_path / "stream")
    assert rows_of(resumed_df) == sorted([*ledger, (500, "unlabelled", 1, 0)])
