"""Tests for the tables and models that jobs write as side outputs."""

import pyarrow.parquet as pq
import pytest

from tagloom.jobs import (
    audit,
    features,
    labels,
    labels_sql,
    profile,
    profile_sql,
    text,
    training,
)
from tagloom.learning.store import load_model
from tests.awkward_tables import LABELS
from tests.helpers import assert_same_rows, rows_of, run_sql


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name: spark.read.parquet(f"{tmp_path}/{name}.parquet")


def test_exploration_tables_match_reference_sql(spark, awkward_dir, tmp_path, stored):
    profile.explore_corpus(spark, awkward_dir, tmp_path)
    sql_by_table = {
        "label_frequency": labels_sql.LABEL_FREQUENCY,
        "label_cardinality": labels_sql.LABEL_CARDINALITY,
        "label_cooccurrence": labels_sql.LABEL_COOCCURRENCE,
        "type_distribution": labels_sql.TYPE_DISTRIBUTION,
        "text_lengths": profile_sql.TEXT_LENGTH_STATS,
        "top_terms_per_label": profile_sql.TOP_TERMS_PER_LABEL,
    }
    for name, sql in sql_by_table.items():
        assert_same_rows(
            stored(name).drop("html_pct").toArrow(), run_sql(sql, awkward_dir)
        )


def test_jobs_write_preview_label_dictionary_and_empty_doc_counts(
    spark, awkward_dir, tmp_path, stored
):
    audit.audit_corpus(spark, awkward_dir, tmp_path)
    corpus = pq.read_table(f"{awkward_dir}/labelled_docs.parquet")
    assert_same_rows(stored("preview").toArrow(), corpus.sort_by("row_id")[:3])

    labels.build_label_targets(spark, awkward_dir, tmp_path)
    dictionary = [
        (label_idx, label, label.split(" - ")[0])
        for label_idx, label in enumerate(sorted(LABELS))
    ]
    assert rows_of(stored("label_dictionary")) == dictionary

    by_corpus = (
        text.preprocess_corpus(spark, awkward_dir, tmp_path)
        .toPandas()
        .groupby("corpus")
        .n_words
    )
    assert rows_of(stored("empty_docs")) == [
        (name, len(counts), (counts == 0).sum()) for name, counts in by_corpus
    ]


def test_saved_svd_components_are_orthonormal(spark, awkward_dir, tmp_path, stored):
    features.svd_reduce(spark, awkward_dir, tmp_path, svd_rank=2)
    loadings = [row.loadings for row in stored("directions").collect()]
    dot_products = [
        sum(row[i] * row[j] for row in loadings) for i, j in ((0, 0), (0, 1), (1, 1))
    ]
    assert dot_products == pytest.approx([1, 0, 1], abs=1e-4)


def test_out_of_fold_thresholds_are_saved_with_the_model(spark, awkward_dir, tmp_path):
    result_df = training.oof_thresholds(spark, awkward_dir, tmp_path)
    assert load_model(spark, f"{tmp_path}/model").thresholds == dict(
        rows_of(result_df.select("label", "threshold"))
    )
