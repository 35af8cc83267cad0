"""Jobs for train/validation splitting, k-fold assignment, sampling and oversampling of the labelled corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.jobs.inputs import Inputs
from tagloom.operators import sampling
from tagloom.plans.parallel import run_concurrently
from tagloom.sources.outputs import OutputFolder


def train_val_split(
    spark: SparkSession,
    data_dir: str,
    val_share: float = sampling.VAL_SHARE,
    seed: int = sampling.SEED,
) -> DataFrame:
    """Create the deterministic, exact-size train/validation split used by all experiments."""
    return sampling.with_split(
        Inputs(spark, data_dir).labelled.select("row_id"), val_share, seed
    )


def kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all rows to five folds for cross-validation, and the training rows to three for tuning."""
    inputs = Inputs(spark, data_dir)

    def assign_folds(scheme: str, df: DataFrame, k: int) -> DataFrame:
        return sampling.with_fold(df.select(F.lit(scheme).alias("scheme"), "row_id"), k)

    labelled_df = inputs.labelled
    outer_df, inner_df = run_concurrently(
        spark,
        lambda: assign_folds("outer5", labelled_df, 5),
        lambda: assign_folds("inner3", inputs.train_docs, 3),
    )
    return outer_df.unionByName(inner_df)


def sample_exact_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw seven exact-size training samples without replacement for the learning curve."""
    sampled_df = sampling.with_draws(Inputs(spark, data_dir).train_docs)
    return sampled_df.select(F.explode("draws").alias("pct"), "row_id")


def oversample_rare_labels(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rare_share: float = sampling.RARE_SHARE,
    factor: int = sampling.OVERSAMPLING_FACTOR,
) -> DataFrame:
    """Oversample training rows that have a rare label. Writes per-label counts before and after oversampling."""
    train_df = sampling.with_oversampling_counts(
        Inputs(spark, data_dir).train_docs, rare_share, factor
    )
    OutputFolder(spark, out_dir, "oversampling").write(
        "oversampling_report", sampling.oversampling_report(train_df)
    )
    return train_df.select(
        "row_id",
        F.explode(F.sequence(F.lit(1), "n_copies")).alias("copy_no"),
        "label_set",
    )
