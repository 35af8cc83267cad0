"""Spark session helpers and the settings that the jobs are tuned for."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Lets Spark drop a checkpoint once no DataFrame refers to it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression slows plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Tokenising a batch uses many times its size in memory, in each of a task's chained Python workers.
TEXT_BATCH_BYTES = 2 * 2**20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If `master` is omitted, it is taken from spark-submit."""
    builder = SparkSession.builder.appName("tagloom").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, overrides: Mapping[str, object]) -> SparkSession:
    """Clone `spark` with SQL config overrides, leaving the original session unchanged."""
    new_session = spark.newSession()
    inherited = {
        key: value
        for key, value in spark.conf.getAll.items()
        if spark.conf.isModifiable(key)
    }
    for key, value in (inherited | dict(overrides)).items():
        new_session.conf.set(key, value)
    return new_session


def bind_to_session(df: DataFrame, target_session: SparkSession) -> DataFrame:
    """Bind `df` to another session of the same application, so that it runs with that session's settings."""
    view_name = f"handover_{uuid.uuid4().hex}"
    # Add a no-op filter, because dropping a view of `df` itself would also evict the caller's cache of it.
    df.filter("true").createGlobalTempView(view_name)
    try:
        return target_session.table(
            f"{target_session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        target_session.catalog.dropGlobalTempView(view_name)


def with_small_arrow_batches(df: DataFrame) -> DataFrame:
    """Bind `df` to a session that limits Arrow batches to `TEXT_BATCH_BYTES`.

    Returns `df` unchanged if a batch size is already set or if it is a stream, whose session manages its queries.
    """
    spark = df.sparkSession
    if df.isStreaming or spark.conf.get(_BATCH_BYTES_SETTING, None) is not None:
        return df
    return bind_to_session(
        df, clone_session(spark, {_BATCH_BYTES_SETTING: TEXT_BATCH_BYTES})
    )
