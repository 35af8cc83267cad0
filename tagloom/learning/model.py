"""End-to-end multi-label text classification model."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.features.featurizer import Featurizer, Preparer
from tagloom.functions.arrays import constant, string_array
from tagloom.functions.decisions import exclusive_threshold
from tagloom.functions.tokens import group_by_document
from tagloom.learning.base import Classifier, sigmoid
from tagloom.learning.linear import LinearModel
from tagloom.operators.scores import predict_labels
from tagloom.operators.thresholds import build_threshold_grid
from tagloom.plans.bounded import broadcast_weights
from tagloom.plans.matrices import to_coo


def labelled_scores(labels: Sequence[str]) -> Column:
    """Convert a classifier's `score_vector` to an array of (label, score) structs."""
    return F.arrays_zip(
        string_array(labels).alias("label"), F.col("score_vector").alias("score")
    )


@dataclass(frozen=True)
class TextModel:
    """A fitted tagging pipeline that applies the same feature transformations at inference as in training.

    Documents are processed independently, so scoring requires no shuffle. Without tuned `thresholds`,
    a label is predicted when its score exceeds the classifier's decision boundary.
    """

    preparer: Preparer
    featurizer: Featurizer
    classifier: Classifier
    labels: Sequence[str]
    thresholds: dict[str, float] | None = None

    @property
    def threshold_map(self) -> Column:
        """A map column from each label to its inclusive decision threshold."""
        defaults = dict.fromkeys(
            self.labels, exclusive_threshold(self.classifier.boundary)
        )
        return constant(defaults | (self.thresholds or {}), "map<string,double>")

    def threshold_grid(self, n_steps: int) -> list[float]:
        """Return candidate thresholds: margins from -1 to 1 mapped to the score scale, or uniform steps in (0, 1)."""
        margins = build_threshold_grid(n_steps)
        classifier = self.classifier
        if classifier.boundary == 0:
            return margins
        if isinstance(classifier, LinearModel) and len(classifier.slopes) == 1:
            return sigmoid(np.array(margins)).tolist()
        return [step / (n_steps + 1) for step in range(1, n_steps + 1)]

    def score_prepared(self, preprocessed: DataFrame) -> DataFrame:
        """Add the feature columns and `score_vector` to preprocessed documents."""
        return self.classifier.score(self.featurizer.transform(preprocessed))

    def score(self, docs: DataFrame) -> DataFrame:
        """Score raw documents with row_id, text and doc_type columns, replacing `text` with `scores`."""
        return self._scored(docs).select(*docs.drop("text").columns, "scores")

    def tag(self, docs: DataFrame, fallback: bool = True) -> DataFrame:
        """Score raw documents and add their `predicted` labels, the `chosen` scores and `used_fallback`."""
        return predict_labels(self.score(docs), self.threshold_map, fallback)

    def explain(self, docs: DataFrame, k: int = 5) -> DataFrame:
        """Return the top `k` terms by positive margin contribution for each label a linear model predicts."""
        spec = self.featurizer.spec
        classifier = self.classifier
        if not isinstance(classifier, LinearModel) or not spec.text or spec.svd_rank:
            raise ValueError(
                "only linear models on term features can be explained by their terms"
            )
        # A calibrated model has one margin per fold, so average the coefficients across folds.
        per_fold = classifier.coefficients.reshape(
            len(classifier.coefficients), -1, len(self.labels)
        )
        vocabulary = self.featurizer.vocabulary.table["term"]
        weights_broadcast = broadcast_weights(
            docs.sparkSession, per_fold.mean(axis=1), vocabulary
        )

        def explain_batch(
            label_idx: pa.Array, indices: pa.Array, weights: pa.Array
        ) -> pa.Array:
            coefficients, terms = weights_broadcast.value
            rows, columns, values = to_coo(indices, weights)
            contributions = values * coefficients[columns, label_idx.to_numpy()[rows]]
            is_positive = contributions > 0
            fields = [
                pa.array(-contributions[is_positive]),
                terms.combine_chunks().take(columns[is_positive]),
            ]
            entries = pa.StructArray.from_arrays(fields, ["negated", "term"])
            return group_by_document(entries, rows[is_positive], len(indices))

        label_idx = F.array_position(string_array(self.labels), F.col("label")) - 1
        ranked = F.sort_array(
            F.arrow_udf(explain_batch, "array<struct<negated: double, term: string>>")(
                label_idx, "indices", "weights"
            )
        )
        return (
            predict_labels(self._scored(docs), self.threshold_map, fallback=True)
            .select(
                "row_id",
                "indices",
                "weights",
                F.explode_outer("predicted").alias("label"),
            )
            .select(
                "row_id",
                "label",
                F.posexplode(F.slice(ranked, 1, k)).alias("position", "entry"),
            )
            .withColumns(
                {
                    "place": F.col("position") + 1,
                    "contribution": -F.col("entry.negated"),
                }
            )
            .select("row_id", "label", "place", "entry.term", "contribution")
        )

    def _scored(self, docs: DataFrame) -> DataFrame:
        preprocessed = self.preparer.prepare(docs, self.featurizer.spec)
        return self.score_prepared(preprocessed).withColumn(
            "scores", labelled_scores(self.labels)
        )
