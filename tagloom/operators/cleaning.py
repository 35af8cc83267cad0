"""Text cleaning pipeline that converts raw HTML to lemmatized text prefixed with a document type token."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions.html import strip_html
from tagloom.functions.text import lower_and_trim, type_token
from tagloom.functions.tokens import (
    Tokens,
    TokenSource,
    candidate_words,
    lookup_indices,
    group_by_document,
)
from tagloom.plans.lookup import WordTable

MAX_BROADCAST_WORDS = 2_000_000


def english_stop_words(spark: SparkSession) -> DataFrame:
    """Return Spark's default English stop words as a DataFrame with a `word` column."""
    return spark.createDataFrame(
        pa.table({"word": StopWordsRemover.loadDefaultStopWords("english")})
    )


class TextCleaner:
    """Cleans documents with a lexicon of (word, lemma) rows, in which a null lemma marks a stop word."""

    def __init__(
        self, lexicon: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_WORDS
    ):
        self.lexicon = WordTable(
            lexicon.select("word", "lemma"), max_broadcast_rows, _stop_words_first
        )

    @classmethod
    def from_word_lists(
        cls, stop_words: DataFrame, lemma_forms: DataFrame | None = None
    ) -> TextCleaner:
        """Build a cleaner from a stop word table (`word`) and an optional (form, lemma) lookup table.

        Words are not lemmatized if `lemma_forms` is omitted.
        """
        lexicon = stop_words.select("word", F.lit(None).cast("string").alias("lemma"))
        if lemma_forms is not None:
            lexicon = lexicon.unionByName(
                lemma_forms.select(F.col("form").alias("word"), "lemma")
            )
        return cls(lexicon)

    @classmethod
    def english(
        cls, spark: SparkSession, lemma_forms: DataFrame | None = None
    ) -> TextCleaner:
        """Build a cleaner that uses `english_stop_words`."""
        return cls.from_word_lists(english_stop_words(spark), lemma_forms)

    def clean(
        self, docs: DataFrame, text_col: str = "text", type_col: str | None = "doc_type"
    ) -> DataFrame:
        """Add `minimal_text`, `clean_text` and `n_words` columns. `n_words` excludes the type token.

        Minimal cleaning strips markup and lowercases the text. Full cleaning also removes URLs, non-letters,
        short words and stop words, lemmatizes the remaining words, and prepends the type token.
        """
        plain_text = F.col("_plain_text")
        stripped = docs.withColumn("_plain_text", strip_html(F.col(text_col)))
        prefix = [type_token(F.col(type_col))] if type_col else []
        output_columns = {
            "minimal_text": lower_and_trim(plain_text),
            "clean_text": F.concat_ws(" ", *prefix, "_lemmas.text"),
            "n_words": F.col("_lemmas.n_words"),
        }
        token_source = TokenSource(plain_text, candidate_words)
        lemmatized = self.lexicon.look_up(
            stripped, "_lemmas", token_source, _lemmatize, "text string, n_words int"
        )
        return lemmatized.withColumns(output_columns).drop("_plain_text", "_lemmas")


def _stop_words_first(lexicon: pa.Table) -> pa.Table:
    """Sort stop words first. Lookups use the first match, so a stop word is dropped even if it also has a lemma."""
    return lexicon.take(pc.sort_indices(lexicon["lemma"].is_valid()))


def _lemmatize(tokens: Tokens, lexicon: pa.Table) -> pa.StructArray:
    """Return each document's space-separated lemmas (null if there are none) and lemma count."""
    indices = lookup_indices(tokens.words, lexicon["word"])
    lemmas = pc.if_else(
        indices.is_valid(),
        lexicon["lemma"].combine_chunks().take(indices),
        tokens.words,
    )
    doc_indices = tokens.documents[lemmas.is_valid().to_numpy(zero_copy_only=False)]
    lemmas_by_doc = group_by_document(
        lemmas.drop_null(), doc_indices, tokens.n_documents
    )
    n_words = pc.list_value_length(lemmas_by_doc)
    text = pc.if_else(
        pc.greater(n_words, 0),
        pc.binary_join(lemmas_by_doc, pa.scalar(" ", lemmas.type)),
        None,
    )
    return pa.StructArray.from_arrays([text, n_words], ["text", "n_words"])
