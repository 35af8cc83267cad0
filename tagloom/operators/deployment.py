"""Estimate production loss from validation errors when the document type distribution shifts."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.functions.numbers import safe_divide, total
from tagloom.operators.evaluation import MIN_GROUP_DOCS
from tagloom.plans.storage import checkpoint


def deployment_mix(
    labelled: DataFrame, val_predictions: DataFrame, new_docs: DataFrame, n_labels: int
) -> DataFrame:
    """Return each doc_type's share of `val_predictions` and of `new_docs`, along with its validation loss.

    `expected_loss` is the mean of those losses weighted by new document count. Types with too few validation rows
    get a null loss, and a null type is treated as the empty string.
    """
    n_wrong = F.size(F.array_union("label_set", "predicted")) - F.size(
        F.array_intersect("label_set", "predicted")
    )
    count_dfs = [
        labelled.select("doc_type", F.lit(1).alias("n_labelled")),
        val_predictions.select(
            "doc_type", F.lit(1).alias("n_val"), n_wrong.alias("n_wrong")
        ),
        new_docs.select("doc_type", F.lit(1).alias("n_new")),
    ]
    n_val = F.col("n_val")
    n_new = F.col("n_new")
    loss = F.col("hamming_loss")
    by_type = checkpoint(
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), count_dfs)
        .groupBy(F.coalesce("doc_type", F.lit("")).alias("doc_type"))
        .agg(
            *[
                total(name).alias(name)
                for name in ("n_labelled", "n_val", "n_new", "n_wrong")
            ]
        )
        .withColumn(
            "hamming_loss",
            F.when(n_val >= MIN_GROUP_DOCS, F.try_divide("n_wrong", n_val * n_labels)),
        )
    )
    expected_loss = F.try_divide(
        F.sum(loss * n_new), F.sum(F.when(loss.isNotNull(), n_new))
    )
    totals = F.struct(
        F.sum(n_val).alias("n_val"),
        F.sum(n_new).alias("n_new"),
        expected_loss.alias("expected_loss"),
    )
    return by_type.withColumn("overall", by_type.agg(totals).scalar()).select(
        "doc_type",
        "n_labelled",
        n_val,
        n_new,
        safe_divide(n_val, F.col("overall.n_val")).alias("val_share"),
        safe_divide(n_new, F.col("overall.n_new")).alias("new_share"),
        (F.col("n_labelled") == 0).alias("is_unseen"),
        "n_wrong",
        loss,
        "overall.expected_loss",
    )
