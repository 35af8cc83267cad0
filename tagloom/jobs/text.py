"""Jobs that clean raw documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions import html
from tagloom.functions.numbers import percent
from tagloom.functions.text import (
    ENCODER_CHARS,
    encoder_text,
    minimal_text,
    split_on_space,
)
from tagloom.jobs.inputs import Inputs
from tagloom.plans.parallel import repartition_small_scan
from tagloom.sources.outputs import OutputFolder


def strip_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of the labelled documents."""
    return repartition_small_scan(Inputs(spark, data_dir).labelled).select(
        "row_id", html.strip_html(F.col("text")).alias("plain_text")
    )


def clean_text_minimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimally cleaned text and the truncated encoder input for both corpora."""
    docs_df = repartition_small_scan(Inputs(spark, data_dir).corpora)
    text = F.col("minimal_text")
    return docs_df.select(
        "corpus", "row_id", minimal_text(F.col("text")).alias("minimal_text")
    ).withColumns(
        {"encoder_text": encoder_text(text), "is_cut": F.length(text) > ENCODER_CHARS}
    )


def preprocess_corpus(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    text_col: str = "text",
    type_col: str = "doc_type",
) -> DataFrame:
    """Convert both corpora from raw HTML to cleaned, lemmatised text with a document type token.

    Writes clean_docs (the fully and minimally cleaned text of every row) and empty_docs (the number of
    rows per corpus with no words after cleaning).
    """
    inputs = Inputs(spark, data_dir, text_col, type_col)
    out = OutputFolder(spark, out_dir, "preprocess")
    cleaned_df = inputs.cleaner.clean(repartition_small_scan(inputs.corpora))
    output_df = out.write(
        "clean_docs",
        cleaned_df.select("corpus", "row_id", "clean_text", "n_words", "minimal_text"),
    )
    n_empty = F.count_if(F.col("n_words") == 0).alias("n_empty")
    out.write(
        "empty_docs",
        output_df.groupBy("corpus").agg(F.count("*").alias("n_rows"), n_empty),
    )
    return output_df.drop("minimal_text")


def token_reduction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare token counts before and after full cleaning for each labelled document."""
    inputs = Inputs(spark, data_dir)
    raw_count = F.col("raw_tokens")
    clean_count = F.col("clean_tokens")
    raw_counts_df = repartition_small_scan(inputs.labelled).withColumn(
        "raw_tokens", F.size(split_on_space(F.col("text")))
    )
    return (
        inputs.cleaner.clean(raw_counts_df)
        .select(
            "row_id",
            raw_count,
            F.size(split_on_space(F.col("clean_text"))).alias("clean_tokens"),
        )
        .withColumn("reduced_pct", percent(raw_count - clean_count, raw_count))
    )
