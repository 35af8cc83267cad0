"""Jobs that fit one classifier per label on the training set and evaluate it on held-out rows.

The train_* jobs return one row per validation document and dictionary label.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.features.featurizer import (
    EMBEDDING,
    FUSED,
    TFIDF_SVD,
    TFIDF_MINIMAL,
    TFIDF,
    TFIDF_WITH_BIGRAMS,
    TFIDF_WITH_DOC_TYPE,
)
from tagloom.functions.arrays import string_array
from tagloom.jobs.inputs import Inputs
from tagloom.learning import validation
from tagloom.learning.baseline import commonest_labels
from tagloom.learning.boosting import BoostedTrees
from tagloom.learning.calibration import CalibratedSVM
from tagloom.learning.linear import C_GRID, LinearSVM, Logistic
from tagloom.learning.store import save_model
from tagloom.learning.study import (
    OVERSAMPLED_RECIPE,
    HIGH_MAX_ITER_SVM,
    RECOMMENDED_RECIPE,
)
from tagloom.learning.workbench import Recipe, Trial, union_all
from tagloom.operators.evaluation import METRICS, compare_runs, evaluate
from tagloom.operators.labels import count_labels, extreme_labels
from tagloom.operators.ranking import average_precision, pr_curve
from tagloom.operators.sampling import oversampling_report, with_oversampling_counts
from tagloom.plans.parallel import map_concurrently, run_concurrently
from tagloom.sources.outputs import OutputFolder

_POOLED_METRICS = ("n_cells", "n_actual", "tp", "fp", "fn", "hamming_loss")


def _validation_predictions(inputs: Inputs, recipe: Recipe) -> DataFrame:
    """Return validation predictions with any tuned thresholds, renaming probabilistic scores to `probability`."""
    with inputs.workbench(recipe.features) as workbench:
        trial = workbench.run(recipe)
    predictions_df = (
        trial.cells().drop("threshold")
        if recipe.thresholds == "default"
        else trial.cells()
    )
    return (
        predictions_df
        if trial.model.classifier.boundary == 0
        else predictions_df.withColumnRenamed("score", "probability")
    )


def _run_sweep(
    inputs: Inputs, recipe: Recipe, out_dir: str | None, c_values: Sequence[float]
) -> DataFrame:
    with inputs.workbench(recipe.features) as workbench:
        sweep = workbench.sweep(recipe, sorted(set(c_values)))
    save_model(
        inputs.spark,
        sweep.best.model,
        OutputFolder(inputs.spark, out_dir, "sweep").path("model"),
    )
    return sweep.results


def topk_baseline(
    spark: SparkSession, data_dir: str, k: int | None = None
) -> DataFrame:
    """Evaluate a baseline that predicts the `k` most frequent training labels for every document."""
    inputs = Inputs(spark, data_dir)
    counts = count_labels(inputs.train_docs)
    k, top_indices = commonest_labels(
        [counts.by_label.get(label, 0) for label in inputs.labels], counts.n_rows, k
    )
    top_labels = string_array(inputs.labels[idx] for idx in top_indices)
    predictions_df = inputs.val_docs.withColumn("predicted", top_labels)
    metrics_df = evaluate(predictions_df, len(inputs.labels))
    return metrics_df.select(
        F.lit(k).alias("k"),
        top_labels.alias("labels"),
        F.col("n_docs").alias("n_val"),
        *METRICS,
    )


def train_logreg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train logistic regression models on TF-IDF."""
    return _validation_predictions(Inputs(spark, data_dir), Recipe(TFIDF, Logistic()))


def train_logreg_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train logistic regression models on unigram and bigram TF-IDF, to measure the effect of bigrams."""
    return _validation_predictions(
        Inputs(spark, data_dir), Recipe(TFIDF_WITH_BIGRAMS, Logistic())
    )


def train_linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train linear SVMs on TF-IDF."""
    return _validation_predictions(Inputs(spark, data_dir), Recipe(TFIDF, LinearSVM()))


def train_balanced_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train SVMs with balanced class weights, to improve recall on rare labels."""
    return _validation_predictions(
        Inputs(spark, data_dir), Recipe(TFIDF, LinearSVM(balanced=True))
    )


def train_svm_with_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train threshold-tuned SVMs with the document type as an explicit feature."""
    return _validation_predictions(
        Inputs(spark, data_dir), Recipe(TFIDF_WITH_DOC_TYPE, LinearSVM(), "hamming")
    )


def train_embedding_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train threshold-tuned SVMs on embeddings only."""
    return _validation_predictions(
        Inputs(spark, data_dir), Recipe(EMBEDDING, HIGH_MAX_ITER_SVM, "hamming")
    )


def train_fused_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train threshold-tuned SVMs on combined TF-IDF and embedding features."""
    return _validation_predictions(
        Inputs(spark, data_dir), Recipe(FUSED, HIGH_MAX_ITER_SVM, "hamming")
    )


def train_oversampled_svm(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train the fused model with 5x oversampling of rare-label rows. Writes counts before and after oversampling."""
    inputs = Inputs(spark, data_dir)
    report_df = oversampling_report(with_oversampling_counts(inputs.train_docs))
    OutputFolder(spark, out_dir, "oversampling").write("oversampling_report", report_df)
    return _validation_predictions(inputs, OVERSAMPLED_RECIPE)


def train_boosted_trees(
    spark: SparkSession,
    data_dir: str,
    svd_rank: int = TFIDF_SVD.svd_rank,
    n_trees: int = BoostedTrees.n_trees,
    learning_rate: float = BoostedTrees.learning_rate,
) -> DataFrame:
    """Train gradient-boosted trees on SVD-reduced TF-IDF features."""
    recipe = Recipe(
        replace(TFIDF_SVD, svd_rank=svd_rank), BoostedTrees(n_trees, learning_rate)
    )
    return _validation_predictions(Inputs(spark, data_dir), recipe)


def train_calibrated_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train SVMs on TF-IDF and convert their margins to probabilities with five-fold sigmoid calibration."""
    return _validation_predictions(
        Inputs(spark, data_dir), Recipe(TFIDF, CalibratedSVM())
    ).drop("predicted")


def sweep_c(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    c_values: Sequence[float] = C_GRID,
) -> DataFrame:
    """Run a grid search over C for the TF-IDF SVMs. Saves the best model."""
    results_df = _run_sweep(
        Inputs(spark, data_dir), Recipe(TFIDF, LinearSVM()), out_dir, c_values
    )
    return results_df.select("c", *_POOLED_METRICS, "f1_micro", "f1_macro", "is_best")


def sweep_c_fused(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    c_values: Sequence[float] = C_GRID,
) -> DataFrame:
    """Grid-search C for the fused model, tuning thresholds for each value. Saves the best model and its thresholds."""
    results_df = _run_sweep(
        Inputs(spark, data_dir),
        Recipe(FUSED, HIGH_MAX_ITER_SVM, "hamming"),
        out_dir,
        c_values,
    )
    return results_df.select("c", *_POOLED_METRICS, "is_best")


def oof_thresholds(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Tune thresholds on out-of-fold scores, so that the validation result is free of tuning bias.

    Returns predictions for all labelled rows, and saves the model fitted on the full training set
    with these thresholds.
    """
    recipe = Recipe(TFIDF, LinearSVM())
    with Inputs(spark, data_dir).workbench(TFIDF) as workbench:
        trial, oof_scores_df = run_concurrently(
            spark,
            lambda: workbench.run(recipe),
            lambda: workbench.out_of_fold_scores(recipe),
        )
    model = trial.tuned("hamming", oof_scores_df).model
    save_model(spark, model, OutputFolder(spark, out_dir, "out-of-fold").path("model"))
    train_df = oof_scores_df.withColumn("split", F.lit("train"))
    val_df = trial.scored.withColumn("split", F.lit("val"))
    return Trial(model, train_df.unionByName(val_df, allowMissingColumns=True)).cells(
        "split", "fold"
    )


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Hamming loss mean and std over five folds, refitting the vocabulary and classifiers in each."""
    with Inputs(spark, data_dir).workbench(TFIDF) as workbench:
        fold_metrics_df = validation.cross_validate(
            workbench, Recipe(TFIDF, HIGH_MAX_ITER_SVM)
        ).withColumnRenamed("n_docs", "n_rows")
    return fold_metrics_df.select(
        "fold",
        "n_rows",
        "n_actual",
        "n_terms",
        "fp",
        "fn",
        "hamming_loss",
        "mean_loss",
        "std_loss",
    )


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit on seven training samples of increasing size, to assess whether more labelled data would help."""
    with Inputs(spark, data_dir).workbench(TFIDF) as workbench:
        return validation.learning_curve(workbench, Recipe(TFIDF, HIGH_MAX_ITER_SVM))


def preprocessing_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare metrics for full and minimal cleaning, with the split and the learner held fixed."""
    with Inputs(spark, data_dir).workbench(TFIDF, TFIDF_MINIMAL) as workbench:
        results_df = validation.cleaning_ablation(workbench, Recipe(TFIDF, LinearSVM()))
    delta_cols = ("delta_hamming_loss", "delta_f1_micro", "delta_f1_macro")
    return results_df.select(
        "variant", "n_terms", *_POOLED_METRICS, "f1_micro", "f1_macro", *delta_cols
    )


def calibrated_pr_curves(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare the calibrated model's average precision on the three most and three least frequent labels.

    Writes the precision-recall curves of all labels.
    """
    inputs = Inputs(spark, data_dir)
    with inputs.workbench(TFIDF) as workbench:
        scored_df = workbench.run(Recipe(TFIDF, CalibratedSVM())).scored
    OutputFolder(spark, out_dir, "calibrated-curves").write(
        "pr_curves", pr_curve(scored_df, workbench.labels)
    )
    avg_precision_df = extreme_labels(inputs.split_docs).join(
        average_precision(scored_df, workbench.labels), "label"
    )
    return avg_precision_df.select(
        "side", "place", "label", "n_train", "n_val", "average_precision"
    )


def oversampling_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fused model's per-label errors and F1 without oversampling (run a) and with it (run b)."""
    with Inputs(spark, data_dir).workbench(FUSED) as workbench:
        trials = map_concurrently(
            spark, workbench.run, [RECOMMENDED_RECIPE, OVERSAMPLED_RECIPE]
        )
    predictions_df = union_all(
        [
            trial.decided.withColumn("run_name", F.lit(run_name))
            for run_name, trial in zip("ab", trials)
        ]
    )
    return compare_runs(predictions_df, workbench.labels).drop("run_a", "run_b")
