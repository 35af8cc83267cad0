"""Spark session settings that minimize the memory and disk usage of the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagloom.session import bind_to_session, clone_session

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
CORPUS_SETTINGS = {
    # Each task holds several off-heap copies of its batch, in the JVM and in Python. Spark's default is 64 MB.
    BATCH_BYTES_SETTING: 8 * 2**20,
    # The operators materialize anything they reuse, so shuffle files can be deleted as soon as a query finishes.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True,
}


def corpus_session(spark: SparkSession) -> SparkSession:
    """Return a session that uses `CORPUS_SETTINGS` for any keys not set in `spark`, without modifying `spark`."""
    missing = {
        key: value
        for key, value in CORPUS_SETTINGS.items()
        if spark.conf.get(key, None) is None
    }
    return clone_session(spark, missing) if missing else spark


def with_corpus_settings(df: DataFrame) -> DataFrame:
    """Return `df` bound to a `corpus_session`."""
    return bind_to_session(df, corpus_session(df.sparkSession))
