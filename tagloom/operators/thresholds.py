"""Per-label threshold tuning.

A single pass buckets scores between adjacent candidate thresholds. Cumulative sums of the bucket counts
give every candidate's metrics, so additional candidates or objectives need no extra pass over the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagloom.functions.arrays import constant, with_total_marker
from tagloom.functions.decisions import exclusive_threshold
from tagloom.functions.numbers import bucketize, f1_score, safe_divide
from tagloom.operators.evaluation import explode_null_label
from tagloom.plans.storage import checkpoint

Objective = Literal["hamming", "f1"]

N_CANDIDATES = 50
# A threshold further than this from 0 favours precision or recall.
BIAS_MARGIN = 0.1
MIN_THRESHOLD_SHIFT = 0.15
# Fallback for Hamming tuning when every candidate misclassifies every document.
DEFAULT_THRESHOLD = 0.0


def build_threshold_grid(n_candidates: int = N_CANDIDATES) -> list[float]:
    """Return evenly spaced thresholds from -1 to 1."""
    return [-1 + 2 * i / (n_candidates - 1) for i in range(n_candidates)]


MARGIN_GRID = tuple(build_threshold_grid())


def flatten_scores(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Flatten scored documents to (keys, label, score, held), where `held` marks a true label.

    Each document also emits one null-score row per true label, used to count support,
    and one null-label row, used to count documents.
    """
    null_score = F.lit(None).cast("double").alias("score")
    count_markers = F.transform(
        with_total_marker(F.col("label_set")),
        lambda label: F.struct(label.alias("label"), null_score),
    )
    exploded_df = scored_df.select(
        *keys, "label_set", F.inline(F.concat("scores", count_markers))
    )
    return exploded_df.select(
        *keys,
        "label",
        "score",
        F.array_contains("label_set", F.col("label")).alias("held"),
    )


def evaluate_thresholds(
    scored_df: DataFrame,
    labels: Sequence[str],
    keys: Sequence[str] = (),
    grid: Sequence[float] = MARGIN_GRID,
    off_grid: Sequence[float] = (),
) -> DataFrame:
    """Return grid_idx, n_docs, tp, fp, fn, n_errors and f1 per key, dictionary label and threshold.

    Thresholds come from `grid`, which must be ascending, and `off_grid`. Off-grid thresholds have a null grid_idx.
    """
    grid_indices = {threshold: grid_idx for grid_idx, threshold in enumerate(grid)}
    cutoffs = sorted({*grid, *off_grid})
    candidates = constant(
        [
            {"threshold": cutoff, "grid_idx": grid_indices.get(cutoff)}
            for cutoff in cutoffs
        ],
        "array<struct<threshold: double, grid_idx: int>>",
    )
    has_score = F.col("n_reached").isNotNull()
    is_true_label = F.col("held")
    is_total = F.isnull("label")
    buckets_df = (
        flatten_scores(scored_df, keys)
        .withColumn(
            "n_reached", F.when(F.col("score").isNotNull(), bucketize("score", cutoffs))
        )
        .groupBy(*keys, "label", "n_reached")
        .agg(
            F.count_if(has_score & is_true_label).alias("tp"),
            F.count_if(has_score & ~is_true_label).alias("fp"),
            F.count_if(~has_score & is_true_label).alias("support"),
            F.count_if(is_total).alias("n_docs"),
        )
    )
    # Explode the document count row into one row per label and threshold to read the cumulative sums there.
    cumulative_window = Window.partitionBy(*keys, "label").orderBy(
        F.desc_nulls_first("n_reached")
    )
    tp = F.col("tp")
    fp = F.col("fp")
    fn = F.col("support") - F.col("tp")
    return (
        buckets_df.select(
            "*",
            F.posexplode_outer(F.when(is_total, candidates)).alias(
                "position", "candidate"
            ),
        )
        .withColumn("label", explode_null_label(labels))
        .withColumn("n_reached", F.coalesce(F.col("position") + 1, "n_reached"))
        .withColumns(
            {
                name: F.sum(name).over(cumulative_window)
                for name in ("tp", "fp", "support")
            }
        )
        .filter(F.col("candidate").isNotNull())
        .select(*keys, "label", "candidate.*", "n_docs", tp, fp, fn.alias("fn"))
        .withColumns(
            {"n_errors": fp + F.col("fn"), "f1": f1_score(tp, fp, F.col("fn"))}
        )
    )


def _best_candidate_agg(objective: Objective) -> Column:
    """Build an aggregate that selects the best grid candidate and its metrics. Ties go to the lowest threshold."""
    costs = {"hamming": F.col("n_errors"), "f1": -F.col("f1")}
    if objective not in costs:
        raise ValueError(
            f"unknown tuning objective {objective!r}; choose from {', '.join(costs)}"
        )
    use_default = F.lit(objective == "hamming") & (F.col("n_errors") == F.col("n_docs"))
    metrics = F.struct(
        F.when(~use_default, F.col("grid_idx")).alias("grid_idx"),
        F.when(~use_default, F.col("threshold"))
        .otherwise(DEFAULT_THRESHOLD)
        .alias("threshold"),
        *("n_docs", "tp", "fp", "fn", "n_errors", "f1"),
    )
    return F.min_by(
        metrics,
        F.when(F.col("grid_idx").isNotNull(), F.struct(costs[objective], "grid_idx")),
    )


def select_best_thresholds(
    metrics_df: DataFrame, objective: Objective, keys: Sequence[str] = ()
) -> DataFrame:
    """Select the `evaluate_thresholds` row with the fewest errors or the highest F1 per key and label."""
    return (
        metrics_df.groupBy(*keys, "label")
        .agg(_best_candidate_agg(objective).alias("best"))
        .select(*keys, "label", "best.*")
    )


def tune_thresholds(
    scored_df: DataFrame,
    labels: Sequence[str],
    objective: Objective = "hamming",
    keys: Sequence[str] = (),
    grid: Sequence[float] = MARGIN_GRID,
) -> DataFrame:
    """Return the best threshold and its metrics per key and label. A label is predicted if score >= threshold."""
    return select_best_thresholds(
        evaluate_thresholds(scored_df, labels, keys, grid), objective, keys
    )


def threshold_bias(threshold: Column) -> Column:
    """Classify a threshold as favouring 'precision' or 'recall', or as 'near-default'."""
    bias = F.when(threshold > BIAS_MARGIN, "precision").when(
        threshold < -BIAS_MARGIN, "recall"
    )
    return bias.otherwise("near-default")


def tuned_loss(thresholds_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the Hamming loss of tuned thresholds on the documents used to tune them."""
    return thresholds_df.groupBy(*keys).agg(
        safe_divide(F.sum("n_errors"), F.sum("n_docs")).alias("hamming_loss")
    )


def threshold_shift(
    metrics_df: DataFrame,
    keys: Sequence[str] = (),
    min_shift: float = MIN_THRESHOLD_SHIFT,
) -> DataFrame:
    """Return labels whose threshold changes by more than `min_shift` when tuned for F1 instead of Hamming loss."""
    before, after = F.col("before"), F.col("after")
    delta = after["threshold"] - before["threshold"]
    return (
        metrics_df.groupBy(*keys, "label")
        .agg(
            _best_candidate_agg("hamming").alias("before"),
            _best_candidate_agg("f1").alias("after"),
        )
        .filter(F.abs(delta) > min_shift)
        .select(
            *keys,
            "label",
            before["threshold"].alias("hamming_threshold"),
            after["threshold"].alias("f1_threshold"),
            delta.alias("delta"),
            F.when(delta < 0, "recall").otherwise("precision").alias("direction"),
            *[
                F.col(side)[metric].alias(f"{metric}_{side}")
                for side in ("before", "after")
                for metric in ("fp", "fn")
            ],
            before["f1"].alias("f1_before"),
            after["f1"].alias("f1_after"),
        )
    )


def threshold_leakage(
    scored_df: DataFrame, labels: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Separate the true tuning gain from the leakage caused by tuning on the validation set.

    `scored_df` has a `stage` column: 'val' for the reported validation documents, 'oof' for out-of-fold ones.
    """
    untuned_threshold = exclusive_threshold(0.0)
    metrics_df = checkpoint(
        evaluate_thresholds(
            scored_df,
            labels,
            [*keys, "stage"],
            off_grid=[DEFAULT_THRESHOLD, untuned_threshold],
        )
    )
    tuned_df = (
        select_best_thresholds(metrics_df, "hamming", [*keys, "stage"])
        .groupBy(*keys, "label")
        .agg(
            *[
                F.max(F.when(F.col("stage") == stage, F.col("threshold"))).alias(stage)
                for stage in ("val", "oof")
            ]
        )
        .filter(F.col("oof").isNotNull())
    )

    def compute_loss(threshold: Column) -> Column:
        matches_threshold = F.col("threshold") == threshold
        return F.sum(F.when(matches_threshold, F.col("n_errors"))) / F.sum(
            F.when(matches_threshold, F.col("n_docs"))
        )

    untuned_loss = compute_loss(F.lit(untuned_threshold))
    val_tuned_loss = compute_loss(F.col("val"))
    oof_tuned_loss = compute_loss(F.col("oof"))
    return (
        metrics_df.filter(F.col("stage") == "val")
        .join(tuned_df, [*keys, "label"])
        .groupBy(*keys)
        .agg(
            untuned_loss.alias("loss_default"),
            val_tuned_loss.alias("loss_val_tuned"),
            oof_tuned_loss.alias("loss_oof_tuned"),
            (untuned_loss - val_tuned_loss).alias("apparent_gain"),
            (untuned_loss - oof_tuned_loss).alias("true_gain"),
            (val_tuned_loss - oof_tuned_loss).alias("gap"),
        )
    )
