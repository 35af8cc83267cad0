"""Term frequency aggregations and reports."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagloom.functions.arrays import with_total_marker
from tagloom.functions.text import report_text
from tagloom.functions.tokens import (
    Tokens,
    TokenSource,
    count_pairs,
    match_tokens,
    group_by_document,
    unaccented_terms,
)
from tagloom.plans.lookup import WordTable
from tagloom.plans.storage import checkpoint

REPORT_VOCABULARY_SIZE = 8_000
MAX_BROADCAST_TERMS = 2_000_000


def _order_by_frequency_desc() -> list[Column]:
    return [F.desc("n"), F.asc("term")]


def report_terms(text_col: str = "text") -> TokenSource:
    """Return the lightly normalised token source for term reports: tags stripped, lowercased, accents folded."""
    return TokenSource(report_text(F.col(text_col)), unaccented_terms)


def term_statistics(docs_df: DataFrame, source: TokenSource) -> DataFrame:
    """Return each term's document frequency and total count as (term, df, n). The null term counts all documents.

    Each batch is pre-aggregated before the shuffle to avoid skew from frequent terms.
    """
    text, tokenize = source

    def count_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, doc_indices, n_docs = tokenize(batch["text"])
        encoded = words.dictionary_encode()
        _, term_codes, _ = count_pairs(doc_indices, encoded.indices.to_numpy())
        doc_freqs, counts = (
            np.append(np.bincount(codes), n_docs)
            for codes in (term_codes, encoded.indices.to_numpy())
        )
        terms = pa.concat_arrays([encoded.dictionary, pa.nulls(1, words.type)])
        return pa.record_batch({"term": terms, "df": doc_freqs, "n": counts})

    batch_counts_df = docs_df.select(text.alias("text")).mapInArrow(
        partial(map, count_terms), "term string, df bigint, n bigint"
    )
    return batch_counts_df.groupBy("term").agg(
        F.sum("df").alias("df"), F.sum("n").alias("n")
    )


def label_term_counts(docs_df: DataFrame, source: TokenSource) -> DataFrame:
    """Count term occurrences per label as (label, term, n). Rows with a null label hold the corpus totals."""
    text, tokenize = source

    def count_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, doc_indices, n_docs = tokenize(batch["text"])
        terms = words.dictionary_encode()
        labels = batch["labels"].flatten().dictionary_encode("encode")
        label_terms = group_by_document(terms.indices, doc_indices, n_docs).take(
            pc.list_parent_indices(batch["labels"])
        )
        label_codes = labels.indices.take(
            pc.list_parent_indices(label_terms)
        ).to_numpy()
        label_codes, term_codes, counts = count_pairs(
            label_codes, label_terms.flatten().to_numpy()
        )
        label = labels.dictionary.take(label_codes)
        term = terms.dictionary.take(term_codes)
        return pa.record_batch({"label": label, "term": term, "n": counts})

    return (
        docs_df.select(
            text.alias("text"), with_total_marker(F.col("label_set")).alias("labels")
        )
        .mapInArrow(partial(map, count_terms), "label string, term string, n bigint")
        .groupBy("label", "term")
        .agg(F.sum("n").alias("n"))
    )


def build_report_vocabulary(
    counts_df: DataFrame, stop_words_df: DataFrame, size: int = REPORT_VOCABULARY_SIZE
) -> DataFrame:
    """Return the `size` most frequent terms in a (term, n) table, excluding stop words."""
    filtered_df = counts_df.filter(F.isnotnull("term")).join(
        stop_words_df.select(F.col("word").alias("term")), "term", "left_anti"
    )
    return filtered_df.orderBy(*_order_by_frequency_desc()).limit(size).select("term")


def document_term_counts(
    docs_df: DataFrame,
    source: TokenSource,
    stop_words_df: DataFrame,
    vocabulary_size: int = REPORT_VOCABULARY_SIZE,
) -> DataFrame:
    """Return (row_id, term, n) for report vocabulary terms, counted within each row to avoid a shuffle."""

    def count_terms(tokens: Tokens, table: pa.Table) -> pa.ListArray:
        doc_indices, term_indices, counts = count_pairs(
            *match_tokens(tokens, table["word"])
        )
        entries = pa.StructArray.from_arrays(
            [table["word"].combine_chunks().take(term_indices), counts], ["term", "n"]
        )
        return group_by_document(entries, doc_indices, tokens.n_documents)

    texts_df = checkpoint(docs_df.select("row_id", source.text.alias("text")))
    checkpointed_source = source._replace(text=F.col("text"))
    vocabulary_df = build_report_vocabulary(
        term_statistics(texts_df, checkpointed_source), stop_words_df, vocabulary_size
    )
    word_table = WordTable(
        vocabulary_df.withColumnRenamed("term", "word"), MAX_BROADCAST_TERMS
    )
    counts_df = word_table.look_up(
        texts_df,
        "counts",
        checkpointed_source,
        count_terms,
        "array<struct<term: string, n: bigint>>",
    )
    # An inner explode would make Spark add a filter on the lookup result and evaluate the lookup twice.
    return counts_df.select("row_id", F.inline_outer("counts")).filter(
        F.isnotnull("term")
    )


def top_terms_per_label(
    docs_df: DataFrame,
    source: TokenSource,
    stop_words_df: DataFrame,
    k: int = 10,
    vocabulary_size: int = REPORT_VOCABULARY_SIZE,
) -> DataFrame:
    """Return the `k` most frequent report vocabulary terms in each label's documents."""
    counts_df = checkpoint(label_term_counts(docs_df, source))
    rank = F.row_number().over(
        Window.partitionBy("label").orderBy(*_order_by_frequency_desc())
    )
    return (
        counts_df.filter(F.isnotnull("label"))
        .join(
            build_report_vocabulary(
                counts_df.filter(F.isnull("label")), stop_words_df, vocabulary_size
            ),
            "term",
            "left_semi",
        )
        .select("label", rank.alias("place"), "term", "n")
        .filter(F.col("place") <= k)
    )


def top_terms_weighted(docs_df: DataFrame, terms: Column, k: int = 200) -> DataFrame:
    """Return the `k` most frequent values in the array column `terms`, weighted by count / maximum count."""
    rank_window = Window.orderBy(*_order_by_frequency_desc())
    counts_df = (
        docs_df.select(F.explode(terms).alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("n"))
    )
    top_terms_df = counts_df.orderBy(*_order_by_frequency_desc()).limit(k)
    return top_terms_df.select(
        F.row_number().over(rank_window).alias("place"),
        "term",
        "n",
        (F.col("n") / F.first("n").over(rank_window)).alias("weight"),
    )
