"""Fitting, tuning and validating models on one labelled corpus."""

from __future__ import annotations

import threading
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Literal, get_args

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.features.featurizer import TFIDF, FeatureSpec, Featurizer, Preparer
from tagloom.features.vectors import FEATURE_COLUMNS
from tagloom.functions.arrays import double_array
from tagloom.functions.labels import encode_target
from tagloom.learning.base import Learner, TrainingSet
from tagloom.learning.linear import C_GRID, LinearModel, LinearSVM
from tagloom.learning.model import TextModel, labelled_scores
from tagloom.operators.evaluation import evaluate, mark_best
from tagloom.operators.labels import count_labels
from tagloom.operators.sampling import (
    SEED,
    VAL_SHARE,
    split_column,
    with_oversampling_counts,
    with_fold,
)
from tagloom.operators.scores import apply_thresholds, predict_labels
from tagloom.operators.thresholds import N_CANDIDATES, Objective, tune_thresholds
from tagloom.plans.bounded import collect_bounded
from tagloom.plans.parallel import (
    map_concurrently,
    run_concurrently,
    repartition_small_scan,
)
from tagloom.plans.storage import checkpoint
from tagloom.sources.experiment_log import now_utc

ThresholdRule = Literal["default", "hamming", "f1", "out_of_fold"]

TUNING_FOLDS = 3

_MIN_PROBABILITY = 1e-300


@dataclass(frozen=True)
class Recipe:
    """A reusable training configuration that can be fitted on any labelled text dataset.

    `thresholds` is 'default' for no tuning, 'hamming' or 'f1' for tuning on the validation set, which makes
    validation metrics optimistic, or 'out_of_fold' for Hamming tuning that does not use the validation set.
    `oversample` upweights rows with rare labels as if duplicated. `n_steps` is the number of candidate thresholds.
    """

    features: FeatureSpec = TFIDF
    learner: Learner = LinearSVM()
    thresholds: ThresholdRule = "default"
    oversample: bool = False
    n_steps: int = N_CANDIDATES

    def __post_init__(self) -> None:
        if self.thresholds not in get_args(ThresholdRule):
            raise ValueError(
                f"thresholds must be one of {', '.join(get_args(ThresholdRule))}, not {self.thresholds!r}"
            )

    def with_c(self, c: float) -> Recipe:
        return replace(self, learner=replace(self.learner, c=c))


@dataclass(frozen=True)
class Trial:
    """A model, its checkpointed scores on labelled data (usually the validation set) and any out-of-fold scores."""

    model: TextModel
    scored: DataFrame
    out_of_fold: DataFrame | None = None

    @property
    def decided(self) -> DataFrame:
        """The documents with their predicted labels. Evaluation never uses the fallback."""
        return predict_labels(self.scored, self.model.threshold_map)

    def metrics(self, keys: Sequence[str] = ()) -> DataFrame:
        return evaluate(self.decided, len(self.model.labels), keys)

    def cells(self, *columns: str) -> DataFrame:
        """Return one row per (document, label) pair with `columns`, actual, score, threshold and predicted."""
        label = F.col("label")
        threshold = self.model.threshold_map[F.col("label")]
        return self.scored.select(
            "row_id", *columns, "label_set", F.inline("scores")
        ).select(
            "row_id",
            label,
            *columns,
            F.array_contains("label_set", label).alias("actual"),
            "score",
            threshold.alias("threshold"),
            (F.col("score") >= threshold).alias("predicted"),
        )

    def score_cells(self, unlabelled: DataFrame | None = None) -> DataFrame:
        """Return the trial's scores, plus scores for any `unlabelled` documents, as one run in the run_scores schema.

        That table stores margins, so probabilities are converted to log odds.
        """
        test_scores = (
            None
            if unlabelled is None
            else self.model.score(repartition_small_scan(unlabelled))
        )
        scores_by_stage = {
            "val": self.scored,
            "oof": self.out_of_fold,
            "test": test_scores,
        }
        score_dfs = [
            scored.select("row_id", F.lit(stage).alias("stage"), F.inline("scores"))
            for stage, scored in scores_by_stage.items()
            if scored is not None
        ]
        score = F.col("score")
        if self.model.classifier.boundary:
            score = F.log(score + _MIN_PROBABILITY) - F.log(
                1 - score + _MIN_PROBABILITY
            )
        return union_all(score_dfs).withColumns(
            {"score": score, "scored_at": now_utc()}
        )

    def tuned(
        self,
        objective: Objective,
        out_of_fold: DataFrame | None = None,
        n_steps: int = N_CANDIDATES,
    ) -> Trial:
        """Return a copy with thresholds tuned on `out_of_fold` scores if given, otherwise on this trial's scores."""
        scored = self.scored if out_of_fold is None else out_of_fold
        thresholds = tune_thresholds(
            scored,
            self.model.labels,
            objective,
            grid=self.model.threshold_grid(n_steps),
        )
        return replace(self, out_of_fold=out_of_fold).with_thresholds(thresholds)

    def with_thresholds(self, thresholds: DataFrame) -> Trial:
        table = collect_bounded(
            thresholds.select("label", "threshold"),
            len(self.model.labels),
            "the threshold table",
        )
        return replace(
            self,
            model=replace(
                self.model, thresholds=dict(zip(*table.to_pydict().values()))
            ),
        )


@dataclass(frozen=True)
class Sweep:
    """Grid search results: validation metrics per `c` with an `is_best` flag, plus the best C and its trial."""

    results: DataFrame
    best_c: float
    best: Trial


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


class TrainingSession:
    """Trains models on a labelled corpus that is cleaned and embedded once, and cached within a `with` block.

    `preprocessed` comes from `Preprocessor.prepare` and has row_id, doc_type, label_set and split columns.
    Trials and sweeps are checkpointed, so they remain usable after the block exits.
    """

    def __init__(
        self, preprocessed: DataFrame, labels: Sequence[str], preprocessor: Preparer
    ):
        self.spark = preprocessed.sparkSession
        self.docs = preprocessed
        self.labels = labels
        self.preparer = preprocessor
        self._featurizers: dict[FeatureSpec, Featurizer] = {}
        self._locks: dict[FeatureSpec, threading.Lock] = {}

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        preprocessor: Preparer,
        specs: Sequence[FeatureSpec],
        val_fraction: float = VAL_SHARE,
        seed: int = SEED,
    ) -> TrainingSession:
        """Create a session from raw documents (row_id, doc_type, text, label_set), split and prepared for `specs`."""
        preprocessed, split, label_counts = run_concurrently(
            docs.sparkSession,
            lambda: preprocessor.prepare(
                repartition_small_scan(
                    docs.select("row_id", "doc_type", "text", "label_set")
                ),
                *specs,
            ),
            lambda: split_column(docs, val_fraction, seed),
            lambda: count_labels(docs),
        )
        return cls(
            preprocessed.withColumn("split", split), label_counts.labels, preprocessor
        )

    def __enter__(self) -> TrainingSession:
        self.docs.persist()
        return self

    def __exit__(self, *_: object) -> None:
        self.docs.unpersist()

    @property
    def train(self) -> DataFrame:
        return self.docs.filter(F.col("split") == "train")

    @property
    def val(self) -> DataFrame:
        return self.docs.filter(F.col("split") == "val")

    def featurizer(self, spec: FeatureSpec) -> Featurizer:
        """Return a featurizer fitted on the training set, cached for reuse by recipes with the same spec."""
        with self._locks.setdefault(spec, threading.Lock()):
            if spec not in self._featurizers:
                self._featurizers[spec] = Featurizer.fit(
                    self.train, spec, self.preparer
                )
            return self._featurizers[spec]

    def fit(self, recipe: Recipe, df: DataFrame | None = None) -> TextModel:
        """Fit the featurizer and classifier on `df` (default: the training set) without tuning thresholds."""
        if df is None:
            df = self.train
            featurizer = self.featurizer(recipe.features)
        else:
            featurizer = Featurizer.fit(df, recipe.features, self.preparer)
        classifier = recipe.learner.fit(self._training_set(recipe, featurizer, df))
        return TextModel(self.preparer, featurizer, classifier, self.labels)

    def trial(
        self,
        model: TextModel,
        df: DataFrame | None = None,
        extra_columns: Sequence[str] = (),
    ) -> Trial:
        """Score `df` (default: the validation set), passing `extra_columns` through to the result."""
        scored = model.score_prepared(self.val if df is None else df)
        checkpointed = checkpoint(
            scored.select("row_id", "label_set", *extra_columns, "score_vector")
        )
        return Trial(
            model, checkpointed.withColumn("scores", labelled_scores(self.labels))
        )

    def run(self, recipe: Recipe, fitted_model: TextModel | None = None) -> Trial:
        """Fit the recipe or reuse `fitted_model`, then score the validation set and set the thresholds."""

        def validate() -> Trial:
            return self.trial(
                replace(fitted_model, thresholds=None)
                if fitted_model
                else self.fit(recipe)
            )

        if recipe.thresholds == "out_of_fold":
            trial, out_of_fold = run_concurrently(
                self.spark, validate, lambda: self.out_of_fold_scores(recipe)
            )
            return trial.tuned("hamming", out_of_fold, recipe.n_steps)
        trial = validate()
        return (
            trial
            if recipe.thresholds == "default"
            else trial.tuned(recipe.thresholds, n_steps=recipe.n_steps)
        )

    def fold_trials(self, recipe: Recipe, df: DataFrame, k: int) -> list[Trial]:
        """Run `k`-fold cross-validation on `df`, refitting the vocabulary each time. Return one trial per fold."""
        folds_df = with_fold(df, k)

        def run_fold(fold: int) -> Trial:
            model = self.fit(recipe, folds_df.filter(F.col("fold") != fold))
            return self.trial(model, folds_df.filter(F.col("fold") == fold), ["fold"])

        return map_concurrently(self.spark, run_fold, range(1, k + 1))

    def out_of_fold_scores(self, recipe: Recipe, k: int = TUNING_FOLDS) -> DataFrame:
        """Return each training row with its `fold` and its scores from a model fitted on the other folds."""
        return union_all(
            [trial.scored for trial in self.fold_trials(recipe, self.train, k)]
        )

    def sweep(self, recipe: Recipe, c_values: Sequence[float] = C_GRID) -> Sweep:
        """Grid-search C for an SVM recipe, running any threshold tuning separately for each value.

        Selects the lowest rounded Hamming loss, breaking ties by the smallest C.
        """
        if (
            not isinstance(recipe.learner, LinearSVM)
            or recipe.thresholds == "out_of_fold"
        ):
            raise ValueError(
                "a sweep needs a LinearSVM whose thresholds are untuned or tuned on the validation rows"
            )
        featurizer = self.featurizer(recipe.features)
        n_labels = len(self.labels)
        classifiers = recipe.learner.fit_each(
            self._training_set(recipe, featurizer, self.train), c_values
        )
        stacked_classifier = LinearModel(
            np.hstack([classifier.coefficients for classifier in classifiers])
        )
        stacked_trial = self.trial(
            TextModel(self.preparer, featurizer, stacked_classifier, self.labels)
        )
        scored = (
            stacked_trial.scored.select(
                "*", F.posexplode(double_array(c_values)).alias("part", "c")
            )
            .withColumn(
                "score_vector",
                F.slice("score_vector", F.col("part") * n_labels + 1, n_labels),
            )
            .withColumn("scores", labelled_scores(self.labels))
        )
        if recipe.thresholds == "default" or not self.labels:
            thresholds = None
            predictions = predict_labels(scored, stacked_trial.model.threshold_map)
        else:
            grid = stacked_trial.model.threshold_grid(recipe.n_steps)
            thresholds = checkpoint(
                tune_thresholds(scored, self.labels, recipe.thresholds, ["c"], grid)
            )
            predictions = apply_thresholds(scored, thresholds, ["c"])

        results = checkpoint(mark_best(evaluate(predictions, n_labels, ["c"]), "c"))
        best_c = results.filter("is_best").first().c
        is_best = F.col("c") == best_c
        best = Trial(
            replace(
                stacked_trial.model, classifier=classifiers[c_values.index(best_c)]
            ),
            scored.filter(is_best),
        )
        return Sweep(
            results,
            best_c,
            (
                best
                if thresholds is None
                else best.with_thresholds(thresholds.filter(is_best))
            ),
        )

    def _training_set(
        self, recipe: Recipe, featurizer: Featurizer, df: DataFrame
    ) -> TrainingSet:
        weighted_df = (
            with_oversampling_counts(df)
            if recipe.oversample
            else df.withColumn("n_copies", F.lit(1))
        )
        train_df = featurizer.transform(weighted_df).select(
            "row_id",
            *FEATURE_COLUMNS,
            encode_target(F.col("label_set"), self.labels).alias("target"),
            F.col("n_copies").cast("double").alias("row_weight"),
        )
        return TrainingSet(train_df, featurizer.shape, len(self.labels))
