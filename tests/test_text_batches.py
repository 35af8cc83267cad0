"""Tests that documents reach Python workers in size-limited Arrow batches, regardless of partition size."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tagloom.features.featurizer import TFIDF, Preparer
from tagloom.jobs.inputs import Inputs
from tagloom.operators.cleaning import TextCleaner
from tagloom.session import clone_session

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
N_DOCS, MB = 1_000, 2**20


def make_long_docs(spark):
    # Generate 11 MB of synthetic text in a single partition.
    text = F.concat(F.repeat(F.lit("water pump "), 1_000), F.col("row_id"))
    return (
        spark.range(0, N_DOCS, 1, 1)
        .toDF("row_id")
        .withColumns({"doc_type": F.lit("Award"), "text": text})
    )


def largest_batch_bytes(df):
    def measure_batches(batches):
        return (
            pa.record_batch({"n_rows": [len(batch)], "n_bytes": [batch.nbytes]})
            for batch in batches
        )

    n_rows, n_bytes = zip(
        *df.mapInArrow(measure_batches, "n_rows long, n_bytes long").collect()
    )
    assert sum(n_rows) == N_DOCS
    return max(n_bytes)


def clean_texts(spark):
    return (
        Preparer(TextCleaner.english(spark))
        .prepare(make_long_docs(spark), TFIDF)
        .select("clean_text")
    )


def test_preprocessor_limits_batch_size_without_changing_session_config(spark):
    assert largest_batch_bytes(clean_texts(spark)) < 3 * MB
    assert spark.conf.get(BATCH_BYTES_SETTING, None) is None


def test_preprocessor_respects_configured_batch_size(spark):
    assert (
        5 * MB
        < largest_batch_bytes(
            clean_texts(clone_session(spark, {BATCH_BYTES_SETTING: 6 * MB}))
        )
        < 7 * MB
    )


def test_saved_model_limits_batch_size_when_scoring(spark, awkward_dir):
    scored_df = (
        Inputs(spark, awkward_dir)
        .saved_model()
        .score(make_long_docs(spark).withColumn("raw", F.col("text")))
    )
    assert largest_batch_bytes(scored_df.select("raw", "scores")) < 3 * MB


@pytest.mark.parametrize("step", ["clean", "embed"])
def test_cleaning_and_embedding_limit_batch_size_without_preprocessor(
    spark, awkward_dir, step
):
    inputs = Inputs(spark, awkward_dir)
    docs_df = make_long_docs(spark)
    result_df = (
        inputs.cleaner.clean(docs_df)
        if step == "clean"
        else inputs.encoder.embed(docs_df, docs_df["text"])
    )
    assert largest_batch_bytes(result_df) < 3 * MB
    assert spark.conf.get(BATCH_BYTES_SETTING, None) is None
