"""Aggregate stored scores by document and convert them to predicted labels.

A scored DataFrame has one row per document (and per run, if there are several). It contains
`scores`, an array of (label, score), and, for labelled documents, the true labels in `label_set`.
Tuning and evaluation use this schema for both stored scores and scores from a newly trained model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.functions.decisions import (
    with_top_score_fallback,
    needs_fallback,
    filter_by_threshold,
    sorted_labels,
)
from tagloom.functions.numbers import is_number
from tagloom.plans.bounded import MAX_BROADCAST_ROWS, broadcast_if_small
from tagloom.plans.joins import salted_look_up


def _is_valid_score(labels: Sequence[str]) -> Column:
    return is_number(F.col("score")) & F.col("label").isin(list(labels))


def gather_scores(
    scores_df: DataFrame, labels: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Aggregate (row_id, label, score) rows into one row per document and key.

    Duplicates are removed. Null and NaN scores and unknown labels are dropped, but their
    document is retained. Each row therefore has at most one score per dictionary label.
    """
    entry = F.when(
        _is_valid_score(labels),
        F.struct("label", (F.col("score") + 0.0).alias("score")),
    )
    return scores_df.groupBy("row_id", *keys).agg(F.collect_set(entry).alias("scores"))


def predicted_label(labels: Sequence[str]) -> Column:
    """Return the row's label if it is in the dictionary and its margin exceeds 0, otherwise null."""
    return F.when((F.col("score") > 0) & _is_valid_score(labels), F.col("label"))


def collect_predictions(
    scores_df: DataFrame, labels: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Aggregate like `gather_scores`, but shuffle only `predicted`: the labels with a positive margin."""
    return scores_df.groupBy("row_id", *keys).agg(
        F.collect_set(predicted_label(labels)).alias("predicted")
    )


def predict_labels(
    scored_df: DataFrame, thresholds: Column, fallback: bool = False
) -> DataFrame:
    """Apply a label-to-threshold map, adding `chosen` scores, `predicted` labels and `used_fallback`.

    With `fallback`, a document where no score meets its threshold is assigned its highest-scoring label.
    """
    scores = F.col("scores")
    passing_scores = F.col("_reached")
    predictions_df = scored_df.withColumn(
        "_reached", filter_by_threshold(scores, thresholds)
    ).withColumns(
        {
            "chosen": (
                with_top_score_fallback(scores, passing_scores)
                if fallback
                else passing_scores
            ),
            "used_fallback": (
                needs_fallback(scores, passing_scores) if fallback else F.lit(False)
            ),
        }
    )
    return predictions_df.withColumn("predicted", sorted_labels(F.col("chosen"))).drop(
        "_reached"
    )


def apply_thresholds(
    scored_df: DataFrame,
    thresholds_df: DataFrame,
    keys: Sequence[str],
    fallback: bool = False,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Run `predict_labels` with a (keys, label, threshold) table. Documents with unmatched keys are dropped.

    A table too large to broadcast uses a salted join, so the documents of one run still span many tasks.
    """
    lookup_df = thresholds_df.select(*keys, "label", "threshold").dropna(
        subset=list(keys)
    )
    hinted_df = broadcast_if_small(lookup_df, max_broadcast_rows)
    threshold_map = F.map_from_entries(
        F.collect_list(F.struct("label", "threshold"))
    ).alias("_thresholds")
    maps_df = hinted_df.groupBy(*keys).agg(threshold_map)
    if hinted_df is lookup_df:
        join_key = F.struct(*keys)
        joined_df = salted_look_up(
            scored_df,
            join_key,
            maps_df.select(join_key.alias("key"), "_thresholds"),
            "inner",
        )
    else:
        joined_df = scored_df.join(maps_df, list(keys)).select(
            *scored_df.columns, "_thresholds"
        )
    return predict_labels(joined_df, F.col("_thresholds"), fallback).drop("_thresholds")


def prediction_summary(
    predictions_df: DataFrame, keys: Sequence[str] = (), max_labels: int = 10
) -> DataFrame:
    """Summarise labels per document, empty predictions before and after fallback, and rows over `max_labels`."""
    n_labels = F.size("predicted")
    return predictions_df.groupBy(*keys).agg(
        F.count("*").alias("n_docs"),
        F.count_if(F.col("used_fallback") | (n_labels == 0)).alias("n_empty_before"),
        F.count_if(F.col("used_fallback")).alias("n_fallback"),
        F.count_if(n_labels == 0).alias("n_empty_after"),
        F.count_if(n_labels > max_labels).alias("n_too_many"),
        F.avg(n_labels).alias("mean_labels"),
    )
