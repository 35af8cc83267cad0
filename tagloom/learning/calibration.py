"""Convert SVM margins to probabilities using cross-validated sigmoid calibration (Platt, 1999)."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

from tagloom.features.vectors import forward
from tagloom.learning.base import TrainingSet, log_odds, sigmoid
from tagloom.learning.linear import (
    SQUARED_HINGE,
    LinearModel,
    BinaryProblem,
    solve,
    build_training_blocks,
)
from tagloom.operators.sampling import SEED, with_stratified_folds
from tagloom.plans.blocks import Block, Blocks, Sums

_SIGMOID_TOLERANCE = 1e-9
_MAX_SIGMOID_PASSES = 100
# Newton steps ignore directions with relative curvature below this, e.g. when all margins in a fold are equal.
_CURVATURE_EPSILON = 1e-10


@dataclass(frozen=True)
class CalibratedSVM:
    """Fits an SVM per label and stratified fold on the other folds, then a sigmoid on the held-out margins.

    The score is the mean probability across folds. A label with fewer positives or negatives than folds
    falls back to its positive rate in the training set. All folds and labels are fitted in the same passes.
    """

    c: float = 1.0
    n_folds: int = 5
    max_iter: int = 2_000
    seed: int = SEED

    def fit(self, training: TrainingSet) -> LinearModel:
        n_folds = self.n_folds
        n_labels = training.n_labels
        problems = [
            BinaryProblem(label, float(self.c), fold + 1)
            for fold in range(n_folds)
            for label in range(n_labels)
        ]
        cv_training = replace(
            training,
            rows=with_stratified_folds(training.rows, n_labels, n_folds, self.seed),
        )
        with build_training_blocks(cv_training) as blocks:
            coefficients = solve(
                blocks,
                training.shape.n_features,
                problems,
                SQUARED_HINGE,
                self.max_iter,
            )

            def compute_held_out_margins(block: Block) -> Block:
                curve_ids = (block.folds.astype(np.int32) - 1) * n_labels + np.arange(
                    n_labels, dtype=np.int32
                )
                margins = np.take_along_axis(
                    forward(block, coefficients), curve_ids, axis=1
                )
                return Block(
                    curves=curve_ids.ravel(),
                    margins=margins.ravel(),
                    target=block.target.ravel(),
                )

            blocks.update(compute_held_out_margins)
            n_positive, n_negative = blocks.total(_class_counts, len(problems))
            slopes, shifts = _fit_sigmoids(blocks, n_positive, n_negative).T.reshape(
                2, n_folds, n_labels
            )

        positive, negative = (
            counts.reshape(n_folds, n_labels).sum(axis=0)
            for counts in (n_positive, n_negative)
        )
        use_prior = np.minimum(positive, negative) < n_folds
        slopes[:, use_prior], shifts[:, use_prior] = (
            0,
            log_odds(positive, negative)[use_prior],
        )
        return LinearModel(coefficients, slopes, shifts)


def _class_counts(block: Block, n_curves: int) -> Sums:
    return tuple(
        np.bincount(block.curves[mask], minlength=n_curves)
        for mask in (block.target, ~block.target)
    )


def _fit_sigmoids(
    blocks: Blocks, n_positive: np.ndarray, n_negative: np.ndarray
) -> np.ndarray:
    """Fit sigmoids to smoothed targets with Newton's method, returning one (slope, shift) row per curve."""
    smoothed_targets = ((n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2))
    curves = np.column_stack(
        [np.zeros(len(n_positive)), log_odds(n_positive + 1, n_negative + 1)]
    )
    steps = np.zeros_like(curves)
    best_losses = np.full(len(curves), np.inf)
    expected_decrease = np.zeros(len(curves))
    for _ in range(_MAX_SIGMOID_PASSES):
        losses, gradients, hessians = blocks.total(
            _cross_entropy, (curves + steps, smoothed_targets)
        )
        newton_steps = -(
            np.linalg.pinv(hessians, rtol=_CURVATURE_EPSILON) @ gradients[..., None]
        )[..., 0]
        # Backtrack: if a curve's loss did not improve, keep its parameters and retry with half the step.
        improved = losses < best_losses
        curves[improved] += steps[improved]
        best_losses = np.minimum(best_losses, losses)
        steps = np.where(improved[:, None], newton_steps, steps / 2)
        expected_decrease = np.where(
            improved, -(gradients * newton_steps).sum(axis=1), expected_decrease / 2
        )
        if np.all(expected_decrease <= _SIGMOID_TOLERANCE * best_losses):
            break
    return curves


def _cross_entropy(block: Block, parameters: tuple) -> Sums:
    """Return the cross-entropy loss, gradient and Hessian for each calibration curve."""
    curves, (pos_target, neg_target) = parameters
    slopes, shifts = curves[block.curves].T
    logits = slopes * block.margins + shifts
    targets = np.where(block.target, pos_target[block.curves], neg_target[block.curves])
    probabilities = sigmoid(logits)

    def sum_by_curve(*terms: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [np.bincount(block.curves, term, len(curves)) for term in terms]
        )

    errors = probabilities - targets
    curvatures = probabilities * (1 - probabilities)
    cross_terms = curvatures * block.margins
    return (
        sum_by_curve(np.logaddexp(0, logits) - targets * logits)[:, 0],
        sum_by_curve(errors * block.margins, errors),
        sum_by_curve(
            cross_terms * block.margins, cross_terms, cross_terms, curvatures
        ).reshape(-1, 2, 2),
    )
