"""Dense text embeddings, from a table of word or document vectors or from a pretrained sentence model."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from tagloom.features.sentence_models import ModelLoader
from tagloom.functions.text import ENCODER_CHARS, encoder_text
from tagloom.functions.tokens import Tokens, TokenSource, match_tokens, terms
from tagloom.plans.lookup import WordTable
from tagloom.plans.matrices import multiply, sparse_matrix, to_lists

DEFAULT_WIDTH = 384
ENCODER_BATCH_SIZE = 64
# 256 MB of float32 values.
MAX_BROADCAST_ELEMENTS = 2**26


class Encoder(Protocol):
    """Interface for encoders that add an `embedding` column of dimension `width`."""

    width: int

    def embed(self, docs: DataFrame, text: Column) -> DataFrame: ...


class WordVectorEncoder:
    """Encodes text, truncated to `max_chars`, by averaging the vectors of its in-vocabulary words."""

    def __init__(
        self,
        vectors: DataFrame,
        max_chars: int = ENCODER_CHARS,
        max_broadcast_numbers: int = MAX_BROADCAST_ELEMENTS,
    ):
        self.vectors = vectors.select("word", "embedding")
        self.max_chars = max_chars
        self._max_broadcast_numbers = max_broadcast_numbers

    @cached_property
    def width(self) -> int:
        first_row = self.vectors.select(F.size("embedding")).first()
        return DEFAULT_WIDTH if first_row is None else first_row[0]

    @cached_property
    def _table(self) -> WordTable:
        return WordTable(self.vectors, self._max_broadcast_numbers // self.width)

    def embed(self, docs: DataFrame, text: Column) -> DataFrame:
        """Add `embedding` and `n_known`, the in-vocabulary word count. Texts with no known words get a zero vector."""
        width = self.width

        def mean_pool(tokens: Tokens, table: pa.Table) -> pa.StructArray:
            n_known, means = _mean_vectors(tokens, table, width)
            return pa.StructArray.from_arrays(
                [pa.array(n_known), to_lists(means)], ["n_known", "embedding"]
            )

        source = TokenSource(encoder_text(text, self.max_chars), terms)
        encoded_df = self._table.look_up(
            docs, "_encoded", source, mean_pool, "n_known int, embedding array<float>"
        )
        return encoded_df.select(*docs.columns, "_encoded.*")


def _mean_vectors(
    tokens: Tokens, table: pa.Table, width: int
) -> tuple[np.ndarray, np.ndarray]:
    doc_indices, word_indices = match_tokens(tokens, table["word"])
    n_known = np.bincount(doc_indices, minlength=tokens.n_documents).astype(np.int32)
    weights = sparse_matrix(
        doc_indices, word_indices, 1 / n_known[doc_indices], tokens.n_documents
    )
    return n_known, multiply(
        weights, pc.list_flatten(table["embedding"]).to_numpy().reshape(-1, width)
    )


class DocumentVectorEncoder:
    """Joins documents to a (row_id, embedding) table of vectors precomputed by an external model."""

    def __init__(self, vectors: DataFrame, width: int = DEFAULT_WIDTH):
        self.vectors = vectors.select("row_id", F.col("embedding").cast("array<float>"))
        self.width = width

    def embed(self, docs: DataFrame, text: Column) -> DataFrame:
        """Add `embedding`. The query fails if a document's vector is missing, conflicting or of the wrong dimension."""
        candidates_df = self.vectors.groupBy("row_id").agg(
            F.collect_set("embedding").alias("_offered")
        )
        vector = F.get("_offered", 0)
        is_valid = (F.size("_offered") == 1) & (F.size(vector) == self.width)
        error = F.raise_error(
            F.format_string(
                f"row %s needs exactly one vector of {self.width} numbers", "row_id"
            )
        )
        joined_df = docs.join(candidates_df, "row_id", "left")
        return joined_df.select(
            *docs.columns, F.when(is_valid, vector).otherwise(error).alias("embedding")
        )


class SentenceModelEncoder:
    """Encodes text, truncated to `max_chars`, with a sentence model loaded once per Python worker."""

    def __init__(
        self,
        load_model: ModelLoader,
        width: int = DEFAULT_WIDTH,
        max_chars: int = ENCODER_CHARS,
        batch_size: int = ENCODER_BATCH_SIZE,
    ):
        self.width = width
        self.max_chars = max_chars

        def make_predict_fn() -> Callable[[np.ndarray], np.ndarray]:
            model = load_model()
            return lambda texts: np.asarray(
                model.encode(texts.tolist(), batch_size=batch_size), np.float32
            )

        self._encode = predict_batch_udf(
            make_predict_fn, return_type=ArrayType(FloatType()), batch_size=batch_size
        )

    def embed(self, docs: DataFrame, text: Column) -> DataFrame:
        """Add `embedding`. Texts are truncated in the JVM before being sent to Python workers."""
        return docs.withColumn(
            "embedding", self._encode(encoder_text(text, self.max_chars))
        )
