"""Per-stage tests of the corpus pipeline on documents with injected defects. The email address is fictitious."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tagloom.llm.jobs import read_table
from tagloom.llm.settings import (
    BATCH_BYTES_SETTING,
    CORPUS_SETTINGS,
    with_corpus_settings,
)
from tagloom.plans.storage import stored
from tagloom.session import clone_session
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    sort_rows,
    read_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory, tiny_dir):
    rows = read_rows(tiny_dir, "documents")
    clean = [
        row
        for row in rows
        if row[1].count(" ") > 150 and not any(map(str.isdigit, row[1]))
    ]
    # Sample each text's words with a different seed so that no two texts are duplicates.
    texts = [
        " ".join(random.Random(doc_id).sample(text.split(), 150))
        for doc_id, text, *_ in clean
    ]
    documents = [
        (doc_id, text, clean[doc_id][2], f"src{doc_id % 3}")
        for doc_id, text in enumerate(texts[:30])
    ]
    documents[3] = (3, texts[3] + " mail ann@example.org", *documents[3][2:])
    documents += [
        (100, *documents[0][1:]),
        (101, texts[1] + " the end", *documents[1][2:]),
        *EDGE_CASE_DOCUMENTS[:6],
    ]
    return write_tables(
        tmp_path_factory.mktemp("planted"),
        documents=documents,
        benchmark=[(1, texts[2][200:400])],
    )


def test_each_stage_removes_only_its_injected_defects(spark, planted_dir):
    docs = read_table(spark, planted_dir, "documents")
    columns = docs.columns
    ids = sorted(row.doc_id for row in docs.collect())
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, ([9001, 9002, 9003, 9004], [100, 101, 9005], [2], [])
    ):
        previous_docs, docs = docs, stored(stage(spark, docs, planted_dir))
        for doc_id in removed_ids:
            ids.remove(doc_id)
        assert (
            docs.columns == columns
            and sorted(row.doc_id for row in docs.collect()) == ids
        )
    changed = set(docs.collect()) - set(previous_docs.collect())
    assert [(row.doc_id, row.text[-12:]) for row in changed] == [(3, "mail <EMAIL>")]

    mixed = corpus_pipeline.mix_to_weights(spark, docs, planted_dir).collect()
    assert {row[:-1] for row in mixed} <= set(docs.collect())
    assert [row["copy_"] for row in mixed if row.doc_id == 9005] == [0, 1, 2]
    assert {row[name] for row in mixed for name in CONFLICTING_COLUMNS} == {"extra"}


def test_pii_masking_updates_length_column(spark):
    rows = [("to ann@example.org", 18), ("plain", None), (None, 4)]
    masked = corpus_pipeline.hide_personal_data(
        spark, spark.createDataFrame(rows, "text string, n_chars bigint"), ""
    )
    assert set(masked.collect()) == {("to <EMAIL>", 10), *rows[1:]}


def test_arrow_batch_size_is_capped_unless_session_overrides_it(spark):
    def batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.repeat(texts.nbytes, len(texts))

    def largest_batch_bytes(session):
        texts = session.range(0, 1_000, 1, 1).select(
            F.rpad(F.col("id").cast("string"), 10_000, "x").alias("text")
        )
        return (
            with_corpus_settings(texts)
            .select(F.max(F.arrow_udf(batch_bytes, "bigint")("text")))
            .first()[0]
        )

    assert 8_000_000 < largest_batch_bytes(spark) < 9_000_000
    assert (
        largest_batch_bytes(clone_session(spark, {BATCH_BYTES_SETTING: 50_000}))
        < 60_000
    )


@pytest.mark.parametrize(
    "stage, ids",
    [
        (corpus_pipeline.keep_known_languages, [9005, 9005, 9007, None]),
        (
            corpus_pipeline.drop_near_duplicates,
            [9001, 9002, 9003, 9004, 9005, 9006, 9007, None],
        ),
        (
            corpus_pipeline.drop_benchmark_leaks,
            [9001, 9002, 9003, 9004, 9005, 9005, None],
        ),
        (
            corpus_pipeline.hide_personal_data,
            [doc_id for doc_id, *_ in EDGE_CASE_DOCUMENTS],
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_each_stage_handles_edge_cases_without_changing_session_config(
    spark, tmp_path, stage, ids
):
    # Balance the very long edge-case text so that its two words do not dominate the English training data.
    english = [(1, "Same Row twice a text without an id " * 50_000, "en", "web")]
    benchmark = [(1, "and again and"), (2, "漢字 😀"), (None, None)]
    data_dir = write_tables(
        tmp_path, documents=EDGE_CASE_DOCUMENTS + english, benchmark=benchmark
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    rows_by_id = {row.doc_id: row for row in docs.collect()}
    assert sort_rows(stage(spark, docs, data_dir).collect()) == sort_rows(
        rows_by_id[doc_id] for doc_id in [1, *ids]
    )
    assert not any(spark.conf.get(key, None) for key in CORPUS_SETTINGS)


def test_mixing_edge_cases_preserves_existing_copy_column(spark, tmp_path):
    docs = read_table(
        spark, write_tables(tmp_path, documents=EDGE_CASE_DOCUMENTS), "documents"
    )
    mixed = corpus_pipeline.mix_to_weights(spark, docs, "").collect()
    # Compared with the very long text, every other source is small enough to hit the upsampling cap.
    expected = [
        (*row, copy)
        for row in docs.collect()
        for copy in range(1 if row.doc_id == 9007 else 3)
    ]
    assert sort_rows(mixed) == sort_rows(expected)


def test_resumed_run_skips_completed_stages_and_rejects_changed_inputs(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(tmp_path, documents=[(n,) for n in range(9)])
    run_dir = tmp_path / "run"
    calls = []

    def make_drop_stage(doc_id):
        def stage(spark, docs, sf_dir):
            calls.append(doc_id)
            # The injected failure is raised while the second stage's output is being written.
            return docs.filter(
                F.raise_error("made-up fault").isNull()
                if calls == [0, 1]
                else F.col("doc_id") != doc_id
            )

        return f"without_{doc_id}", stage

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_drop_stage(doc_id) for doc_id in range(3)]
    )
    with pytest.raises(Exception, match="made-up fault"):
        corpus_pipeline.run(spark, data_dir, run_dir)
    for _ in range(2):
        assert sorted(
            row.doc_id
            for row in corpus_pipeline.run(spark, data_dir, run_dir).collect()
        ) == [*range(3, 9)]
    assert calls == [0, 1, 1, 2]
    manifest = sorted(
        (row.stages[-1], row.n_rows)
        for row in spark.read.json(f"{run_dir}/manifest").collect()
    )
    assert manifest == [("1_without_0", 8), ("2_without_1", 7), ("3_without_2", 6)]
    with pytest.raises(ValueError, match="other inputs"):
        corpus_pipeline.run(spark, write_tables(tmp_path, documents=[(1,)]), run_dir)


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path)).collect() == []
