"""Shared interfaces and helpers for learners and classifiers."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

import numpy as np
from pyspark.sql import DataFrame

from tagloom.features.vectors import FeatureShape


@dataclass(frozen=True)
class TrainingSet:
    """A feature table with `row_id`, `row_weight` and a multi-hot `target` array of length `n_labels`."""

    rows: DataFrame
    shape: FeatureShape
    n_labels: int


class Classifier(Protocol):
    """Scores each label independently. Without threshold tuning, labels scoring above `boundary` are predicted."""

    boundary: float

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add a `score_vector` column with one score per label."""


class Learner(Protocol):
    """An estimator that holds hyperparameters and fits a `Classifier`."""

    def fit(self, training_set: TrainingSet) -> Classifier: ...


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow, returning exactly 0 at -inf and 1 at +inf."""
    return np.exp(-np.logaddexp(0, -values))


def log_odds(positive: np.ndarray, negative: np.ndarray) -> np.ndarray:
    """Compute the log-odds (logit) of the positive class; infinite where one class is empty."""
    with np.errstate(divide="ignore"):
        return np.log(positive) - np.log(negative)
