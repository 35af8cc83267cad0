"""Tests for the CLI, job options and input validation."""

import pyarrow.parquet as pq
import pytest

from tagloom.cli import all_jobs, build_parser, main
from tagloom.jobs import audit, text
from tests.awkward_tables import write_edge_case_tables
from tests.helpers import assert_same_rows, rows_of


def test_help_lists_all_jobs():
    assert set(all_jobs()) <= set(build_parser().format_help().split())


def test_save_option_writes_result(spark, tiny_dir, tmp_path):
    main(
        [
            "train_val_split",
            tiny_dir,
            "--val-share",
            "0.5",
            "--save",
            str(tmp_path / "split"),
        ]
    )
    sizes = dict(
        rows_of(spark.read.parquet(str(tmp_path / "split")).groupBy("split").count())
    )
    assert sizes["val"] - sizes["train"] in (0, 1)


def test_custom_column_names_must_be_specified(spark, jobs, awkward_dir, tmp_path):
    renamed_dir = write_edge_case_tables(tmp_path)
    for path in tmp_path.glob("*labelled_docs.parquet"):
        pq.write_table(
            pq.read_table(path).rename_columns({"text": "Body", "doc_type": "Kind"}),
            path,
        )
    with pytest.raises(
        ValueError, match="labelled_docs lacks the columns doc_type, text"
    ):
        audit.audit_corpus(spark, renamed_dir)
    cleaned_df = text.preprocess_corpus(
        spark, renamed_dir, text_col="Body", type_col="Kind"
    )
    assert_same_rows(
        cleaned_df.toArrow(), jobs.result(text.preprocess_corpus, awkward_dir)
    )


def test_externally_written_table_is_not_overwritten(spark, tmp_path):
    data_dir = write_edge_case_tables(tmp_path)
    original = (tmp_path / "labelled_docs.parquet").read_bytes()
    with pytest.raises(FileExistsError, match="labelled_docs"):
        audit.ingest_corpus_csv(spark, data_dir, out_dir=data_dir)
    assert (tmp_path / "labelled_docs.parquet").read_bytes() == original
