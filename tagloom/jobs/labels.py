"""Jobs that build label targets and compute label statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions.arrays import string_array
from tagloom.functions.labels import label_code
from tagloom.jobs.inputs import Inputs
from tagloom.operators import labels
from tagloom.operators.audit import drop_empty_label_columns
from tagloom.sources.outputs import OutputFolder


def build_label_targets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert sparse label columns to label lists and multi-hot targets. Writes the dictionary and the targets."""
    inputs = Inputs(spark, data_dir)
    dictionary_df = spark.range(1).select(
        F.posexplode(string_array(inputs.labels)).alias("label_idx", "label")
    )
    outputs = OutputFolder(spark, out_dir, "label-targets").write_all(
        label_dictionary=dictionary_df.withColumn("code", label_code(F.col("label"))),
        label_targets=labels.label_targets(
            drop_empty_label_columns(inputs.labelled), inputs.labels
        ),
    )
    return outputs["label_targets"]


def label_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents per label, bucket labels by frequency and flag those too rare for a reliable F1."""
    return labels.label_frequency(Inputs(spark, data_dir).docs)


def label_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the histogram and cumulative distribution of labels per document."""
    return labels.label_cardinality(Inputs(spark, data_dir).docs)


def label_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents in which each pair of labels co-occurs."""
    inputs = Inputs(spark, data_dir)
    return labels.label_cooccurrence(inputs.docs, inputs.labels)


def top_label_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequently co-occurring label pairs."""
    return labels.top_label_pairs(Inputs(spark, data_dir).docs)


def type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the document count and mean number of labels for each document type."""
    return labels.type_distribution(Inputs(spark, data_dir).docs)


def extreme_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent and three least frequent training labels for inspection."""
    return labels.extreme_labels(Inputs(spark, data_dir).split_docs)


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-label class weights that offset label imbalance in training."""
    return labels.balanced_weights(Inputs(spark, data_dir).split_docs)
