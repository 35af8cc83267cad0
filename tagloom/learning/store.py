"""Saving, loading and importing text models.

A model directory contains Parquet tables and a manifest. The manifest is cleared before a save and written
last, with each table's row count, so an interrupted or corrupt save is never loaded as a valid model.
"""

from __future__ import annotations

import json
from dataclasses import asdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tagloom.features.embedding import Encoder, WordVectorEncoder
from tagloom.features.featurizer import FUSED, FeatureSpec, Featurizer, Preparer
from tagloom.features.tfidf import VOCABULARY_LIMIT, Vocabulary
from tagloom.learning.boosting import TreeEnsemble
from tagloom.learning.linear import LinearModel
from tagloom.learning.model import TextModel
from tagloom.learning.per_label import PerLabelModels
from tagloom.operators.cleaning import TextCleaner
from tagloom.operators.labels import MAX_LABELS
from tagloom.plans.bounded import collect_bounded, arrow_to_dataframe
from tagloom.plans.matrices import to_lists, to_matrix
from tagloom.plans.parallel import map_concurrently
from tagloom.sources import files
from tagloom.sources.outputs import claim_output_path, write_output

FORMAT_VERSION = 2
# Maximum number of term weights in an imported model: 1 GB in double precision.
MAX_COEFFICIENTS = 2**27

_MANIFEST = "manifest.json"
_ARRAY_CLASSIFIERS = {cls.__name__: cls for cls in (LinearModel, TreeEnsemble)}


class IncompleteModelError(ValueError):
    """Raised when a stored model is missing, incomplete or corrupt."""


def save_model(spark: SparkSession, model: TextModel, path: str) -> None:
    """Save the lexicon, word vectors, vocabulary, classifier, labels and thresholds, overwriting any existing model."""
    claim_output_path(spark, f"{path}/{_MANIFEST}")
    files.write_text(spark, f"{path}/{_MANIFEST}", "{}")
    featurizer = model.featurizer
    classifier = model.classifier
    encoder = model.preparer.encoder
    arrays = {"directions": featurizer.directions}
    if isinstance(classifier, PerLabelModels):
        claim_output_path(spark, f"{path}/stages")
        classifier.stages.write().overwrite().save(f"{path}/stages")
    else:
        arrays |= vars(classifier)
    arrays = {name: array for name, array in arrays.items() if array is not None}

    tables = {name: _array_to_df(spark, array) for name, array in arrays.items()}
    if featurizer.spec.text:
        tables["vocabulary"] = featurizer.vocabulary.to_frame()
    if featurizer.spec.doc_type:
        tables["doc_types"] = featurizer.doc_types
    if featurizer.spec.text == "full":
        tables["lexicon"] = model.preparer.cleaner.lexicon.frame
    if featurizer.spec.embedding and isinstance(encoder, WordVectorEncoder):
        tables["word_vectors"] = encoder.vectors

    def write_table(name: str) -> dict:
        df = tables[name]
        write_output(spark, df.write.format("parquet"), f"{path}/{name}")
        return {"schema": df.schema.toDDL(), "n_rows": df.count()}

    manifest = {
        "format": FORMAT_VERSION,
        "features": asdict(featurizer.spec),
        "embedding_width": featurizer.embedding_width,
        "encoder_chars": encoder.max_chars if "word_vectors" in tables else None,
        "classifier": type(classifier).__name__,
        "boundary": classifier.boundary,
        "labels": list(model.labels),
        "thresholds": model.thresholds,
        "shapes": {name: array.shape for name, array in arrays.items()},
        "tables": dict(zip(tables, map_concurrently(spark, write_table, tables))),
    }
    files.write_text(spark, f"{path}/{_MANIFEST}", json.dumps(manifest, indent=2))


def load_model(
    spark: SparkSession, path: str, encoder: Encoder | None = None
) -> TextModel:
    """Load a model from `path`. It is self-contained except for a sentence model, which must be passed as `encoder`."""
    manifest = _read_manifest(spark, path)
    metadata = manifest["tables"]
    dfs = map_concurrently(
        spark,
        lambda name: _read_table(spark, f"{path}/{name}", **metadata[name]),
        metadata,
    )
    tables = dict(zip(metadata, dfs))
    arrays = {
        name: _collect_array(tables[name], shape)
        for name, shape in manifest["shapes"].items()
    }

    spec = FeatureSpec(**manifest["features"])
    if "word_vectors" in tables:
        encoder = WordVectorEncoder(tables["word_vectors"], manifest["encoder_chars"])
    if spec.embedding and encoder is None:
        raise ValueError(
            f"the model in {path} was trained with a sentence model; pass it as `encoder`"
        )
    preprocessor = Preparer(
        TextCleaner(tables["lexicon"]) if "lexicon" in tables else None, encoder
    )
    featurizer = Featurizer(
        spec,
        Vocabulary.from_frame(tables["vocabulary"]) if spec.text else None,
        arrays.pop("directions", None),
        tables.get("doc_types"),
        manifest["embedding_width"],
    )
    if manifest["classifier"] == PerLabelModels.__name__:
        classifier = PerLabelModels(
            PipelineModel.load(f"{path}/stages"), featurizer.shape, manifest["boundary"]
        )
    else:
        classifier = _ARRAY_CLASSIFIERS[manifest["classifier"]](**arrays)
    return TextModel(
        preprocessor, featurizer, classifier, manifest["labels"], manifest["thresholds"]
    )


def import_linear_model(
    model_terms: DataFrame,
    model_labels: DataFrame,
    preprocessor: Preparer,
    calibrated: bool = False,
) -> TextModel:
    """Import an externally trained linear model with fused features from its term and label tables.

    The model compares margins to the stored thresholds or, if `calibrated`, probabilities to 0.5.
    Term weights for labels missing from `model_labels` are ignored.
    """
    labels = (
        collect_bounded(model_labels, MAX_LABELS, "model_labels")
        .sort_by("label")
        .combine_chunks()
    )
    if labels.num_rows == 0:
        raise IncompleteModelError("model_labels is empty")
    max_terms = min(VOCABULARY_LIMIT, MAX_COEFFICIENTS // labels.num_rows)
    terms = collect_bounded(model_terms, max_terms, "model_terms").sort_by("term")

    embedding_dim = len(labels["dense_weights"][0])
    dense_weights = to_matrix(labels["dense_weights"].combine_chunks(), embedding_dim).T
    coefficients = np.vstack(
        [
            _term_weight_matrix(terms, labels["label"]),
            dense_weights,
            labels["intercept"].to_numpy(),
        ]
    )
    vocabulary = Vocabulary(model_terms.sparkSession, terms.select(["term", "idf"]))
    featurizer = Featurizer(FUSED, vocabulary, embedding_width=embedding_dim)
    names = labels["label"].to_pylist()
    if calibrated:
        sigmoids = labels["sigmoids"].combine_chunks().flatten()
        slopes, shifts = (
            sigmoids.field(name).to_numpy().reshape(len(names), -1).T
            for name in ("slope", "shift")
        )
        return TextModel(
            preprocessor, featurizer, LinearModel(coefficients, slopes, shifts), names
        )
    thresholds = dict(zip(names, labels["threshold"].to_pylist()))
    return TextModel(
        preprocessor, featurizer, LinearModel(coefficients), names, thresholds
    )


def _term_weight_matrix(terms: pa.Table, labels: pa.ChunkedArray) -> np.ndarray:
    """Pivot per-term (label, weight) lists into a matrix with one row per term and one column per label."""
    weight_lists = terms["weights"].combine_chunks()
    entries = weight_lists.flatten()
    rows = pc.list_parent_indices(weight_lists).to_numpy()
    weights = entries.field("weight").to_numpy()
    columns = (
        pc.index_in(entries.field("label"), value_set=labels).fill_null(-1).to_numpy()
    )
    is_known = columns >= 0
    matrix = np.zeros((terms.num_rows, len(labels)))
    matrix[rows[is_known], columns[is_known]] = weights[is_known]
    return matrix


def _array_to_df(spark: SparkSession, array: np.ndarray) -> DataFrame:
    rows = array.astype(np.float64).reshape(len(array), int(np.prod(array.shape[1:])))
    return arrow_to_dataframe(
        spark, pa.table({"row_no": np.arange(len(rows)), "values": to_lists(rows)})
    )


def _collect_array(df: DataFrame, shape: list[int]) -> np.ndarray:
    rows = collect_bounded(df, shape[0], "a model array").sort_by("row_no")
    return rows["values"].combine_chunks().flatten().to_numpy().reshape(shape)


def _read_manifest(spark: SparkSession, path: str) -> dict:
    manifest_path = f"{path}/{_MANIFEST}"
    try:
        manifest = (
            json.loads(files.read_text(spark, manifest_path))
            if files.exists(spark, manifest_path)
            else {}
        )
    except json.JSONDecodeError as error:
        raise IncompleteModelError(f"{manifest_path} is damaged") from error
    if manifest.get("format") != FORMAT_VERSION:
        raise IncompleteModelError(
            f"{path} holds no finished model of format {FORMAT_VERSION}"
        )
    return manifest


def _read_table(spark: SparkSession, path: str, schema: str, n_rows: int) -> DataFrame:
    if not files.exists(spark, path):
        raise IncompleteModelError(f"{path} is missing")
    df = spark.read.schema(schema).parquet(path)
    if df.count() != n_rows:
        raise IncompleteModelError(
            f"{path} does not have the {n_rows} rows that were saved"
        )
    return df
