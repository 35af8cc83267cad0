"""TF-IDF with sublinear term frequency, smoothed IDF and L2-normalized rows.

Spark ML is not used because its IDF assigns weight 0 to terms that occur in every document and has no
sublinear term frequency, and its CountVectorizer breaks ties at the vocabulary size limit arbitrarily.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions.tokens import (
    Tokens,
    TokenSource,
    count_pairs,
    match_tokens,
    group_by_document,
)
from tagloom.operators.terms import term_statistics
from tagloom.plans.bounded import collect_bounded, arrow_to_dataframe
from tagloom.plans.lookup import broadcast_lookup

MAX_TERMS = 20_000
MAX_TERMS_WITH_BIGRAMS = 30_000
MIN_DOCUMENT_FREQUENCY = 2

# Maximum vocabulary size, for both fitted and loaded models.
VOCABULARY_LIMIT = 2_000_000


class Vocabulary:
    """A fixed list of terms and their IDF weights, indexed from 0 in code point order."""

    def __init__(self, spark: SparkSession, table: pa.Table):
        self.spark = spark
        self.table = table.sort_by("term").combine_chunks()
        self._broadcast = spark.sparkContext.broadcast(
            self.table.select(["term", "idf"])
        )

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        terms: TokenSource,
        max_terms: int = MAX_TERMS,
        min_df: int = MIN_DOCUMENT_FREQUENCY,
    ) -> Vocabulary:
        """Keep the `max_terms` most frequent terms that occur in at least `min_df` documents, breaking ties by term."""
        # The null-term row holds the document count. Sort it first so that the limit includes it.
        top_terms_df = (
            term_statistics(docs, terms)
            .filter(F.col("df") >= min_df)
            .select("term", "df", F.col("n").alias("total_count"))
            .orderBy(F.isnotnull("term"), F.desc("total_count"), "term")
            .limit(max_terms + 1)
        )
        table = collect_bounded(top_terms_df, VOCABULARY_LIMIT + 1, "the vocabulary")
        n_docs = sum(table.filter(table["term"].is_null())["df"].to_pylist())
        table = table.drop_null()
        idf = np.log((1 + n_docs) / (1 + table["df"].to_numpy())) + 1
        return cls(docs.sparkSession, table.append_column("idf", pa.array(idf)))

    @classmethod
    def from_frame(cls, df: DataFrame) -> Vocabulary:
        """Load a vocabulary from a DataFrame of unique `term` values and their `idf`."""
        return cls(
            df.sparkSession,
            collect_bounded(df.drop("term_idx"), VOCABULARY_LIMIT, "the vocabulary"),
        )

    def __len__(self) -> int:
        return self.table.num_rows

    def to_frame(self) -> DataFrame:
        """Return the vocabulary as a DataFrame with term, term_idx, the fitted counts and idf."""
        return arrow_to_dataframe(
            self.spark,
            self.table.add_column(
                1, "term_idx", pa.array(range(len(self)), pa.int32())
            ),
        )

    def tfidf(self, terms: TokenSource, with_terms: bool = False) -> Column:
        """Compute a document's sparse TF-IDF vector: ascending `indices`, their `weights` and optionally `terms`.

        Out-of-vocabulary terms are ignored, so a document with no known terms gets empty arrays.
        """

        def vectorize(tokens: Tokens, table: pa.Table) -> pa.StructArray:
            doc_indices, term_indices, counts = count_pairs(
                *match_tokens(tokens, table["term"])
            )
            weights = (1 + np.log(counts)) * table["idf"].to_numpy()[term_indices]
            weights /= np.sqrt(np.bincount(doc_indices, weights * weights))[doc_indices]
            fields = {"indices": term_indices, "weights": weights}
            if with_terms:
                fields["terms"] = table["term"].combine_chunks().take(term_indices)
            arrays = [
                group_by_document(values, doc_indices, tokens.n_documents)
                for values in fields.values()
            ]
            return pa.StructArray.from_arrays(arrays, list(fields))

        result_type = "indices array<int>, weights array<double>" + (
            ", terms array<string>" if with_terms else ""
        )
        return broadcast_lookup(self._broadcast, terms, vectorize, result_type)
