"""Tests for TF-IDF, embeddings and SVD dimensionality reduction."""

import os
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tagloom.features.embedding import (
    DocumentVectorEncoder,
    SentenceModelEncoder,
    WordVectorEncoder,
)
from tagloom.features.featurizer import FeatureSpec, Featurizer, Preparer
from tagloom.features.tfidf import Vocabulary
from tagloom.functions.text import minimal_text
from tagloom.functions.tokens import TokenSource, terms
from tagloom.jobs import features, features_sql
from tagloom.jobs.inputs import Inputs
from tagloom.plans import matrices
from tests.awkward_tables import write_edge_case_tables
from tests.brute_force import tfidf_matrices
from tests.helpers import assert_same_rows, physical_plan, rows_of, run_sql


def texts(spark, *values):
    return spark.createDataFrame(list(enumerate(values)), "row_id long, text string")


def text_terms():
    return TokenSource(F.col("text"), terms)


def test_tfidf_matches_hand_computed_values(spark):
    vocabulary = Vocabulary.fit(
        texts(spark, "aa aa bb", "aa bb", "bb cc"), text_terms()
    )
    assert rows_of(vocabulary.to_frame()) == [
        ("aa", 0, 2, 3, pytest.approx(1.287682)),
        ("bb", 1, 3, 3, 1.0),
    ]
    docs = texts(spark, "aa aa bb", "bb aa", "bb cc", "cc zz", "")
    assert rows_of(
        docs.select("row_id", vocabulary.tfidf(text_terms()).alias("v")).select(
            "row_id", "v.*"
        )
    ) == [
        (0, [0, 1], pytest.approx([0.908950, 0.416905], abs=1e-6)),
        (1, [0, 1], pytest.approx([0.789807, 0.613356], abs=1e-6)),
        (2, [1], [1.0]),
        (3, [], []),
        (4, [], []),
    ]


def test_max_terms_ranks_by_total_count_then_term(spark):
    docs = texts(spark, "zz zz zz cc bb aa", "zz cc bb aa", "", None)
    vocabulary = Vocabulary.fit(docs, text_terms(), max_terms=2)
    assert rows_of(vocabulary.to_frame().select("term", "idf")) == [
        (term, np.log(5 / 3) + 1) for term in ("aa", "zz")
    ]


@pytest.mark.parametrize("n_rows, density", [(0, 0.5), (5, 0.0), (60, 0.3), (700, 0.9)])
def test_sparse_matrix_products_match_dense(n_rows, density):
    rng = np.random.default_rng(0)
    dense = rng.normal(size=(n_rows, 300)) * (
        rng.random((n_rows, 300)) < density * rng.random((n_rows, 1))
    )
    coo_arrays = (*np.nonzero(dense), dense[np.nonzero(dense)])
    right = rng.normal(size=(300, 40))
    left = rng.normal(size=(n_rows, 40))
    assert np.allclose(
        matrices.multiply(matrices.sparse_matrix(*coo_arrays, n_rows), right, float),
        dense @ right,
    )
    assert np.allclose(
        matrices.multiply(matrices.transposed_matrix(*coo_arrays, 300), left, float),
        dense.T @ left,
    )


def test_word_vector_join_fallback_matches_broadcast(spark, awkward_dir):
    docs = spark.read.parquet(f"{awkward_dir}/unlabelled_docs.parquet")
    vectors = spark.read.parquet(f"{awkward_dir}/word_vectors.parquet")
    broadcast_df, joined_df = (
        encoder.embed(docs, minimal_text(F.col("text")))
        for encoder in (
            WordVectorEncoder(vectors),
            WordVectorEncoder(vectors, max_broadcast_numbers=1_000),
        )
    )
    assert "Join" in physical_plan(joined_df)
    assert rows_of(joined_df) == rows_of(broadcast_df)


def test_precomputed_embeddings_are_joined_on_row_id(spark):
    rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [3.0, 4.0]),
        (3, [5.0]),
        (4, [0.0, 1.0]),
        (4, [1.0, 0.0]),
    ]
    encoder = DocumentVectorEncoder(
        spark.createDataFrame(rows, "row_id bigint, embedding array<double>"), width=2
    )
    docs = spark.range(1, 6).select(
        F.col("id").alias("row_id"), F.lit("some words").alias("text")
    )
    prepared_df = Preparer(encoder=encoder).prepare(
        docs.where("row_id < 3"), FeatureSpec(text=None, embedding=True)
    )
    assert sorted(prepared_df.collect()) == [(1, [1.0, 2.0]), (2, [3.0, 4.0])]
    for row_id in (3, 4, 5):
        with pytest.raises(
            Exception, match=f"row {row_id} needs exactly one vector of 2 numbers"
        ):
            encoder.embed(
                docs.where(F.col("row_id") == row_id), F.col("text")
            ).collect()


def test_sentence_model_loads_once_per_worker_and_batches_truncated_texts(
    spark, tmp_path
):
    load_log_path = str(tmp_path / "loads")

    class SpyModel:
        def __init__(self):
            with open(load_log_path, "a") as log:
                log.write(f"{os.getpid()}\n")

        def encode(self, batch, batch_size):
            return np.array([[len(text), len(batch), batch_size] for text in batch])

    docs = spark.range(0, 3_000, 1, 20).select(
        F.col("id").alias("row_id"), F.repeat(F.lit("é"), "id").alias("text")
    )
    rows = rows_of(
        SentenceModelEncoder(SpyModel, width=3).embed(docs, F.col("text")).drop("text")
    )
    assert [vector[0] for _, vector in rows] == [
        min(row_id, 1_000) for row_id in range(3_000)
    ]
    assert max(vector[1] for _, vector in rows) == rows[0][1][2] == 64
    assert set(Counter((tmp_path / "loads").read_text().split()).values()) == {1}


def test_sentence_model_job_encodes_all_documents_and_requires_model(
    spark, awkward_dir
):
    def load_model():
        return SimpleNamespace(
            encode=lambda batch, batch_size: [[len(text), 1] for text in batch]
        )

    inputs = Inputs(spark, awkward_dir)
    lengths_df = inputs.corpora.select(
        "corpus", "row_id", F.length(minimal_text(F.col("text"))).alias("length")
    )
    expected = [
        (corpus, row_id, [min(length, 1_000), 1])
        for corpus, row_id, length in rows_of(lengths_df)
    ]
    assert (
        rows_of(features.embed_with_sentence_model(spark, awkward_dir, load_model))
        == expected
    )
    with pytest.raises(ValueError, match="name a sentence model"):
        features.embed_with_sentence_model(spark, awkward_dir)


def test_doc_types_over_broadcast_limit_are_indexed_by_join(spark):
    docs = spark.range(210_000).withColumn(
        "doc_type", F.format_string("type %06d", "id")
    )
    featurizer = Featurizer.fit(
        docs.where("id > 0"), FeatureSpec(text=None, doc_type=True), Preparer()
    )
    mismatched_df = featurizer.transform(docs).where(
        "indices != array(cast(id - 1 AS int))"
    )
    assert featurizer.shape.n_features == 209_999 and rows_of(
        mismatched_df.select("id", "indices")
    ) == [(0, [])]


def test_saved_vocabulary_with_custom_settings_vectorizes_new_documents(
    spark, awkward_dir, tmp_path
):
    assert (
        features.fit_vocabulary(spark, awkward_dir, tmp_path, max_terms=5).count() == 5
    )
    actual_df = features.tfidf_saved_vocabulary(
        spark, awkward_dir, tmp_path / "vocabulary.parquet"
    )
    expected_df = (
        features.tfidf_features(spark, awkward_dir, max_terms=5)
        .where("split = 'test'")
        .fillna({"term": ""})
    )
    assert_same_rows(
        actual_df.toArrow(), expected_df.select(actual_df.columns).toArrow()
    )


def test_feature_store_reuses_fitted_vectors_and_encodes_new_documents(
    spark, awkward_dir, tmp_path
):
    vectors = features.vectorize_from_store(
        spark, awkward_dir, tmp_path / "store"
    ).toArrow()
    expected = run_sql(
        f"SELECT * EXCLUDE split FROM ({features_sql.FUSE_FEATURES}) WHERE split = 'test'",
        awkward_dir,
    )
    assert_same_rows(vectors.drop_columns("coordinates"), expected, 2e-7)
    loadings = np.array(
        [
            row[2]
            for row in rows_of(
                spark.read.parquet(f"{tmp_path}/store/directions.parquet")
            )
        ]
    )
    for row in vectors.to_pylist():
        assert row["coordinates"] == pytest.approx(
            row["weights"][:-384] @ loadings[row["indices"][:-384]], abs=1e-9
        )

    # Row 15 is already in the store with its original text; row 999 is a new document with the same text.
    _, *doc_fields = (
        pq.read_table(f"{awkward_dir}/unlabelled_docs.parquet").to_pylist()[15].values()
    )
    updated_dir = write_edge_case_tables(
        tmp_path, labelled_docs=[], unlabelled_docs=[(15,), (999, *doc_fields)]
    )
    updated_df = features.vectorize_documents(spark, updated_dir, f"{tmp_path}/store")
    cleared_row, new_row = rows_of(updated_df.select("row_id", "weights"))
    original_weights = next(
        row["weights"] for row in vectors.to_pylist() if row["row_id"] == 15
    )
    assert cleared_row[1] == original_weights[-384:] and new_row[1] == pytest.approx(
        original_weights, abs=1e-6
    )


def test_saved_feature_table_matches_returned_weights(spark, awkward_dir, tmp_path):
    returned_df = (
        features.tfidf_features(spark, awkward_dir, tmp_path)
        .where("term_idx >= 0")
        .drop("term")
    )
    stored = spark.read.parquet(f"{tmp_path}/features.parquet").collect()
    entries = [
        (split, row_id, *entry)
        for split, row_id, vector in stored
        for entry in zip(vector.indices, vector.values)
    ]
    assert sorted(entries) == rows_of(returned_df)
    assert {row.features.size for row in stored} == {
        spark.read.parquet(f"{tmp_path}/vocabulary.parquet").count()
    }


@pytest.mark.parametrize("folder", ["awkward_dir", "tiny_dir", "small_dir"])
def test_svd_reduction_approximates_exact_svd(request, jobs, folder):
    data_dir = request.getfixturevalue(folder)
    jobs.start(features.svd_explained_variance, data_dir)
    reduced = (
        jobs.result(features.svd_reduce, data_dir).to_pandas().sort_values("row_id")
    )
    vectors = tfidf_matrices(features_sql.TFIDF_FEATURES, data_dir)
    train = vectors["train"].to_numpy()
    left_vectors, singular_values, _ = np.linalg.svd(train, full_matrices=False)
    left_vectors, singular_values = left_vectors[:, :300], singular_values[:300]

    coordinates = {
        split: np.stack(rows.coordinates) for split, rows in reduced.groupby("split")
    }
    assert {split: values.shape for split, values in coordinates.items()} == {
        split: (len(rows), len(singular_values)) for split, rows in vectors.items()
    }
    for split, values in coordinates.items():
        assert np.all(
            np.linalg.norm(values, axis=1)
            <= np.linalg.norm(vectors[split], axis=1) * (1 + 1e-9)
        )
    squared_norms = (coordinates["train"] ** 2).sum(axis=0)
    assert (
        np.all(np.diff(squared_norms) <= 1e-6)
        and squared_norms.sum() >= 0.98 * (singular_values**2).sum()
    )

    report = (
        jobs.result(features.svd_explained_variance, data_dir)
        .to_pandas()
        .sort_values("component")
    )
    assert report.component.tolist() == list(range(1, len(singular_values) + 1))
    assert np.allclose(report.singular_value, singular_values, rtol=0.05, atol=1e-4)
    expected_variance_ratio = (left_vectors * singular_values).var(
        axis=0
    ).sum() / train.var(axis=0).sum()
    assert report.cumulative_ratio.iloc[-1] == pytest.approx(
        expected_variance_ratio, rel=0.02
    )
