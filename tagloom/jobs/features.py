"""Jobs that build feature tables. All fitting uses the training split only."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.features.embedding import SentenceModelEncoder
from tagloom.features.featurizer import (
    FUSED,
    TFIDF_SVD,
    TFIDF,
    TFIDF_WITH_BIGRAMS,
    TFIDF_WITH_DOC_TYPE,
    FeatureSpec,
    Featurizer,
)
from tagloom.features.sentence_models import ModelLoader, onnx_model
from tagloom.features.svd import explained_variance, project
from tagloom.features.tfidf import Vocabulary
from tagloom.features.vectors import concat_features, to_ml_vector
from tagloom.functions.text import minimal_text
from tagloom.jobs.inputs import Inputs
from tagloom.plans.bounded import broadcast_weights, collect_bounded, arrow_to_dataframe
from tagloom.plans.matrices import to_lists, to_matrix
from tagloom.plans.parallel import run_concurrently, repartition_small_scan
from tagloom.plans.storage import checkpoint
from tagloom.sources.outputs import OutputFolder
from tagloom.sources.tables import UNLABELLED


def _prepare_and_fit(
    inputs: Inputs, docs: DataFrame, spec: FeatureSpec
) -> tuple[DataFrame, Featurizer]:
    """Return the preprocessed documents and a featurizer fitted on the training split.

    The documents are checkpointed because both fit and transform read them.
    """
    prepared = checkpoint(
        inputs.preparer.prepare(
            repartition_small_scan(docs.select("split", "row_id", "doc_type", "text")),
            spec,
        )
    )
    return prepared, Featurizer.fit(
        prepared.filter(F.col("split") == "train"), spec, inputs.preparer
    )


def _term_weights(
    prepared: DataFrame, vocabulary: Vocabulary, spec: FeatureSpec, *key_cols: str
) -> DataFrame:
    """Explode TF-IDF vectors into one row per document and in-vocabulary term.

    A document with no such terms gets a single row with term_idx -1 and weight 0.
    """
    vectors = prepared.select(
        *key_cols, vocabulary.tfidf(spec.terms, with_terms=True).alias("vector")
    )
    entries = F.inline_outer(
        F.arrays_zip("vector.indices", "vector.terms", "vector.weights")
    )
    return vectors.select(
        *key_cols, entries.alias("term_idx", "term", "weight")
    ).fillna({"term_idx": -1, "weight": 0.0})


def _components_to_df(featurizer: Featurizer) -> DataFrame:
    terms = featurizer.vocabulary.table
    components = pa.table(
        {
            "term": terms["term"],
            "idf": terms["idf"],
            "loadings": to_lists(featurizer.directions),
        }
    )
    return arrow_to_dataframe(featurizer.vocabulary.spark, components)


def _load_components(directions: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    table = collect_bounded(
        directions, len(vocabulary), "the table of directions"
    ).sort_by("term")
    if table["term"].to_pylist() != vocabulary.table["term"].to_pylist():
        raise ValueError("the stored directions were fitted with another vocabulary")
    loadings = table["loadings"].combine_chunks()
    return to_matrix(loadings, len(loadings[0]) if len(loadings) else 0)


def fit_vocabulary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_terms: int = TFIDF.max_terms,
    min_df: int = TFIDF.min_df,
) -> DataFrame:
    """Fit and write the term vocabulary with its inverse document frequencies."""
    inputs = Inputs(spark, data_dir)
    vocabulary = Vocabulary.fit(
        inputs.cleaner.clean(repartition_small_scan(inputs.train_docs)),
        TFIDF.terms,
        max_terms,
        min_df,
    )
    return OutputFolder(spark, out_dir, "vocabulary").write(
        "vocabulary", vocabulary.to_frame()
    )


def tfidf_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_terms: int = TFIDF.max_terms,
    min_df: int = TFIDF.min_df,
) -> DataFrame:
    """Compute L2-normalised TF-IDF weights for all documents. Writes the Spark ML vectors and the vocabulary."""
    inputs = Inputs(spark, data_dir)
    output_folder = OutputFolder(spark, out_dir, "tfidf")
    prepared, featurizer = _prepare_and_fit(
        inputs, inputs.all_splits, replace(TFIDF, max_terms=max_terms, min_df=min_df)
    )
    vectors = featurizer.transform(prepared).select(
        "split", "row_id", to_ml_vector(featurizer.shape).alias("features")
    )
    output_tables = output_folder.write_all(
        features=vectors, vocabulary=featurizer.vocabulary.to_frame()
    )

    vector = F.unwrap_udt("features")
    entries = F.inline_outer(F.arrays_zip(vector["indices"], vector["values"])).alias(
        "term_idx", "weight"
    )
    # Safe to broadcast: the vocabulary size is checked at fit time.
    terms = F.broadcast(output_tables["vocabulary"].select("term_idx", "term"))
    term_weights = (
        output_tables["features"]
        .select("split", "row_id", entries)
        .join(terms, "term_idx", "left")
    )
    return term_weights.select("split", "row_id", "term_idx", "term", "weight").fillna(
        {"term_idx": -1, "weight": 0.0}
    )


def tfidf_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for unigrams and bigrams, with a vocabulary of up to 30,000 terms."""
    inputs = Inputs(spark, data_dir)
    prepared, featurizer = _prepare_and_fit(
        inputs, inputs.all_splits, TFIDF_WITH_BIGRAMS
    )
    return _term_weights(
        prepared, featurizer.vocabulary, TFIDF_WITH_BIGRAMS, "split", "row_id"
    )


def tfidf_saved_vocabulary(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Compute TF-IDF weights for the unlabelled documents using a saved vocabulary.

    Reads the vocabulary from `vocabulary_path` (in the format `fit_vocabulary` writes), or from model_terms by default.
    """
    inputs = Inputs(spark, data_dir)
    terms = (
        spark.read.parquet(str(vocabulary_path))
        if vocabulary_path
        else inputs.read("model_terms")
    )
    vocabulary = Vocabulary.from_frame(terms.select("term", "idf"))
    cleaned = inputs.cleaner.clean(repartition_small_scan(inputs.unlabelled))
    return (
        _term_weights(cleaned, vocabulary, TFIDF, "row_id")
        .drop("term_idx")
        .fillna({"term": ""})
    )


def tfidf_with_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the one-hot encoded document type to each TF-IDF vector. Unseen types are encoded as all zeros."""
    inputs = Inputs(spark, data_dir)
    prepared, featurizer = _prepare_and_fit(
        inputs, inputs.all_splits, TFIDF_WITH_DOC_TYPE
    )
    n_features = F.lit(featurizer.shape.n_features).alias("n_features")
    return featurizer.transform(prepared).select(
        "split", "row_id", "type_idx", n_features, "indices", "weights"
    )


def embed_text(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Embed each document's truncated text using the word vector table, and write the embeddings."""
    inputs = Inputs(spark, data_dir)
    embeddings = inputs.encoder.embed(
        repartition_small_scan(inputs.corpora), minimal_text(F.col("text"))
    )
    return OutputFolder(spark, out_dir, "embeddings").write(
        "embeddings", embeddings.select("corpus", "row_id", "n_known", "embedding")
    )


def embed_with_sentence_model(
    spark: SparkSession,
    data_dir: str,
    load_model: ModelLoader | None = None,
    onnx_dir: str | None = None,
) -> DataFrame:
    """Embed each document's truncated text in batches of 64, using a sentence model loaded once per worker.

    The model comes from `load_model`, such as `sentence_transformer()`, or from an ONNX export in `onnx_dir`.
    """
    if not load_model and not onnx_dir:
        raise ValueError(
            "name a sentence model by load_model or onnx_dir; embed_text works without one"
        )
    inputs = Inputs(spark, data_dir)
    encoder = SentenceModelEncoder(load_model or onnx_model(onnx_dir))
    return encoder.embed(
        repartition_small_scan(inputs.corpora), minimal_text(F.col("text"))
    ).select("corpus", "row_id", "embedding")


def fuse_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each document's TF-IDF vector and L2-normalised embedding."""
    inputs = Inputs(spark, data_dir)
    prepared, featurizer = _prepare_and_fit(inputs, inputs.all_splits, FUSED)
    n_features = F.lit(featurizer.shape.n_features).alias("n_features")
    return featurizer.transform(prepared).select(
        "split", "row_id", n_features, *concat_features(featurizer.shape)
    )


def svd_reduce(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    svd_rank: int = TFIDF_SVD.svd_rank,
) -> DataFrame:
    """Project the TF-IDF vectors onto `svd_rank` SVD components. Writes each term's component loadings."""
    inputs = Inputs(spark, data_dir)
    prepared, featurizer = _prepare_and_fit(
        inputs, inputs.all_splits, replace(TFIDF_SVD, svd_rank=svd_rank)
    )
    OutputFolder(spark, out_dir, "svd").write(
        "directions", _components_to_df(featurizer)
    )
    return featurizer.transform(prepared).select(
        "split", "row_id", F.col("dense").alias("coordinates")
    )


def svd_explained_variance(
    spark: SparkSession, data_dir: str, svd_rank: int = TFIDF_SVD.svd_rank
) -> DataFrame:
    """Report the TF-IDF variance explained by each SVD component on the training split."""
    inputs = Inputs(spark, data_dir)
    train, featurizer = _prepare_and_fit(
        inputs, inputs.train_docs, replace(TFIDF_SVD, svd_rank=svd_rank)
    )
    return explained_variance(
        featurizer.tfidf_only.transform(train), featurizer.transform(train)
    )


def vectorize_documents(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Vectorise the unlabelled documents using the feature store, and write the document_features table.

    `store_dir` (default: `data_dir`) holds the outputs of `fit_vocabulary`, `svd_reduce` and `embed_text`.
    Nothing is refitted, and only documents without a stored embedding are encoded.
    """
    inputs = Inputs(spark, data_dir)
    store = Inputs(spark, store_dir or data_dir)
    vocabulary = Vocabulary.from_frame(spark.read.parquet(store.path("vocabulary")))
    components = broadcast_weights(
        spark,
        _load_components(spark.read.parquet(store.path("directions")), vocabulary),
    )

    docs = inputs.unlabelled.select("row_id", "doc_type", "text")
    stored_embeddings = spark.read.parquet(store.path("embeddings")).filter(
        F.col("corpus") == UNLABELLED
    )
    new_embeddings = inputs.encoder.embed(
        docs.join(stored_embeddings, "row_id", "left_anti"), minimal_text(F.col("text"))
    )
    embeddings = stored_embeddings.select("row_id", "embedding").union(
        new_embeddings.select("row_id", "embedding")
    )
    prepared = inputs.preparer.prepare(repartition_small_scan(docs), TFIDF).join(
        embeddings, "row_id"
    )

    featurizer = Featurizer(FUSED, vocabulary, embedding_width=inputs.encoder.width)
    vectors = featurizer.transform(prepared).select(
        "row_id",
        F.lit(featurizer.shape.n_features).alias("n_features"),
        *concat_features(featurizer.shape),
        project(F.struct("indices", "weights"), components).alias("coordinates"),
    )
    return OutputFolder(spark, out_dir, "vectors").write("document_features", vectors)


def vectorize_from_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the vocabulary, SVD components and embeddings to a feature store, then run `vectorize_documents` on it."""
    inputs = Inputs(spark, data_dir)
    store = OutputFolder(spark, out_dir, "feature-store")
    (_, featurizer), _ = run_concurrently(
        spark,
        lambda: _prepare_and_fit(inputs, inputs.train_docs, TFIDF_SVD),
        lambda: embed_text(spark, data_dir, store.root),
    )
    store.write_all(
        vocabulary=featurizer.vocabulary.to_frame(),
        directions=_components_to_df(featurizer),
    )
    return vectorize_documents(spark, data_dir, store.root, store.root)
