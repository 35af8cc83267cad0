"""Convert raw documents to feature vectors in two steps.

A `Preprocessor` runs the expensive steps that do not depend on training data: cleaning and embedding. Its output
can be cached and shared across folds and experiments. A `Featurizer` holds the fitted state.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property, partial
from typing import Literal

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.features.embedding import Encoder
from tagloom.features.svd import SVD_RANK, fit_svd_components, project
from tagloom.features.tfidf import (
    MAX_TERMS,
    MAX_TERMS_WITH_BIGRAMS,
    MIN_DOCUMENT_FREQUENCY,
    Vocabulary,
)
from tagloom.features.vectors import FeatureShape, l2_normalize
from tagloom.functions.text import minimal_text
from tagloom.functions.tokens import TokenSource, terms
from tagloom.operators.cleaning import TextCleaner
from tagloom.plans.bounded import broadcast_weights
from tagloom.plans.joins import look_up
from tagloom.plans.running import running_totals
from tagloom.plans.storage import stored
from tagloom.session import with_small_arrow_batches

_TEXT_COLUMNS = {"full": "clean_text", "minimal": "minimal_text"}


@dataclass(frozen=True)
class FeatureSpec:
    """Configuration of the features to build.

    `text` selects the cleaning level of the TF-IDF input; None disables TF-IDF. `svd_rank` replaces
    TF-IDF with its projection onto that many SVD components. `doc_type` appends the one-hot encoded
    document type, and `embedding` appends the L2-normalized embedding of the minimally cleaned text.
    """

    text: Literal["full", "minimal"] | None = "full"
    ngrams: int = 1
    max_terms: int = MAX_TERMS
    min_df: int = MIN_DOCUMENT_FREQUENCY
    svd_rank: int | None = None
    doc_type: bool = False
    embedding: bool = False

    def __post_init__(self) -> None:
        if self.text not in (*_TEXT_COLUMNS, None):
            raise ValueError(
                f"text must be 'full', 'minimal' or None, not {self.text!r}"
            )
        if self.svd_rank and not self.text:
            raise ValueError("latent coordinates need a text to compute TF-IDF on")

    @property
    def terms(self) -> TokenSource:
        """The token source that extracts terms from a preprocessed document."""
        return TokenSource(
            F.col(_TEXT_COLUMNS[self.text]), partial(terms, ngrams=self.ngrams)
        )


TFIDF = FeatureSpec()
TFIDF_MINIMAL = FeatureSpec(text="minimal")
TFIDF_WITH_BIGRAMS = FeatureSpec(ngrams=2, max_terms=MAX_TERMS_WITH_BIGRAMS)
TFIDF_WITH_DOC_TYPE = FeatureSpec(doc_type=True)
EMBEDDING = FeatureSpec(text=None, embedding=True)
FUSED = FeatureSpec(embedding=True)
TFIDF_SVD = FeatureSpec(svd_rank=SVD_RANK)
NO_FEATURES = FeatureSpec(text=None)


@dataclass(frozen=True)
class Preparer:
    """Applies a text cleaner and an encoder to raw text."""

    cleaner: TextCleaner | None = None
    encoder: Encoder | None = None

    def prepare(self, docs: DataFrame, *specs: FeatureSpec) -> DataFrame:
        """Replace `text` with whichever of clean_text, minimal_text and embedding the specs require.

        These steps and all downstream operations on the result use small Arrow batches.
        """
        docs = with_small_arrow_batches(docs)
        output_cols = sorted({_TEXT_COLUMNS[spec.text] for spec in specs if spec.text})
        if "clean_text" in output_cols:
            if self.cleaner is None:
                raise ValueError("features on the fully cleaned text need a cleaner")
            prepared_df = self.cleaner.clean(docs)
        else:
            prepared_df = docs.withColumn("minimal_text", minimal_text(F.col("text")))
        if any(spec.embedding for spec in specs):
            if self.encoder is None:
                raise ValueError("embedding features need an encoder")
            prepared_df = self.encoder.embed(prepared_df, F.col("minimal_text"))
            output_cols.append("embedding")
        return prepared_df.select(
            *[name for name in docs.columns if name not in ("text", *output_cols)],
            *output_cols,
        )


@dataclass(frozen=True, eq=False)
class Featurizer:
    """A `FeatureSpec` with the vocabulary, SVD components and document type index fitted on the training data."""

    spec: FeatureSpec
    vocabulary: Vocabulary | None = None
    directions: np.ndarray | None = None
    doc_types: DataFrame | None = None
    embedding_width: int = 0

    @classmethod
    def fit(
        cls, train_df: DataFrame, spec: FeatureSpec, preprocessor: Preparer
    ) -> Featurizer:
        """Fit on preprocessed training rows only, so no other data leaks into the features."""
        vocabulary = (
            Vocabulary.fit(train_df, spec.terms, spec.max_terms, spec.min_df)
            if spec.text
            else None
        )
        fitted = cls(
            spec,
            vocabulary,
            embedding_width=preprocessor.encoder.width if spec.embedding else 0,
        )
        if spec.svd_rank:
            tfidf_df = fitted.tfidf_only.transform(train_df)
            fitted = replace(
                fitted,
                directions=fit_svd_components(tfidf_df, len(vocabulary), spec.svd_rank),
            )
        if spec.doc_type:
            fitted = replace(fitted, doc_types=_index_doc_types(train_df))
        return fitted

    @property
    def tfidf_only(self) -> Featurizer:
        """A featurizer that produces only TF-IDF features, using the same vocabulary."""
        return Featurizer(
            replace(self.spec, svd_rank=None, doc_type=False, embedding=False),
            self.vocabulary,
        )

    @property
    def n_terms(self) -> int:
        return len(self.vocabulary) if self.spec.text else 0

    @property
    def shape(self) -> FeatureShape:
        if self.spec.svd_rank:
            return FeatureShape(
                self.n_types, self.directions.shape[1] + self.embedding_width
            )
        return FeatureShape(self.n_terms + self.n_types, self.embedding_width)

    @cached_property
    def n_types(self) -> int:
        return self.doc_types.count() if self.spec.doc_type else 0

    @cached_property
    def _shared_directions(self) -> Broadcast:
        return broadcast_weights(
            self.vocabulary.spark, np.ascontiguousarray(self.directions)
        )

    def transform(self, prepared_df: DataFrame) -> DataFrame:
        """Add the `indices`, `weights` and `dense` feature columns.

        If document types are enabled, also add `type_idx`, which is null for null or unseen types.
        """
        indices, weights, dense = (
            F.array().cast(f"array<{dtype}>") for dtype in ("int", "double", "double")
        )
        if self.spec.svd_rank:
            dense = project(
                self.vocabulary.tfidf(self.spec.terms), self._shared_directions
            )
        elif self.spec.text:
            prepared_df = prepared_df.withColumn(
                "_tfidf", self.vocabulary.tfidf(self.spec.terms)
            )
            indices = F.col("_tfidf.indices")
            weights = F.col("_tfidf.weights")
        if self.spec.doc_type:
            prepared_df = look_up(
                prepared_df, "doc_type", self.doc_types.select("doc_type", "type_idx")
            )
            onehot = F.array_compact(
                F.array(F.col("type_idx") + self.shape.n_sparse - self.n_types)
            )
            indices = F.concat(indices, onehot)
            weights = F.concat(weights, F.array_repeat(F.lit(1.0), F.size(onehot)))
        if self.spec.embedding:
            dense = F.concat(dense, l2_normalize(F.col("embedding")))
        return prepared_df.withColumns(
            {"indices": indices, "weights": weights, "dense": dense}
        ).drop("_tfidf")


def _index_doc_types(train_df: DataFrame) -> DataFrame:
    """Return (doc_type, type_idx), indexed in code point order. Types are free text, so cardinality is unbounded."""
    types_df = train_df.select("doc_type", F.lit(0).alias("corpus")).dropna().distinct()
    ranked_df = running_totals(
        types_df, ["corpus"], [F.col("doc_type")], {"rank": F.lit(1)}
    )
    return stored(
        ranked_df.select("doc_type", (F.col("rank") - 1).cast("int").alias("type_idx"))
    )
