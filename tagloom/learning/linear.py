"""Linear classifiers trained for all labels at once.

Spark ML fits one label at a time, so 27 labels and six values of C would take 162 separate training runs
over the corpus. Here each pass computes the gradients for all of those problems in a single scan.
Each problem minimizes half the squared L2 norm of its weights plus C times its total loss; the intercept
is not regularized.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.features.vectors import (
    FEATURE_COLUMNS,
    backward,
    to_feature_block,
    forward,
    to_single_precision,
    square_features,
)
from tagloom.learning.base import TrainingSet, log_odds, sigmoid
from tagloom.learning.descent import LBFGSState, minimize
from tagloom.learning.distributed_descent import minimize_on_executors
from tagloom.plans.blocks import Block, Blocks, Sums
from tagloom.plans.bounded import broadcast_weights
from tagloom.plans.matrices import multiply, sparse_matrix, to_coo, to_lists, to_matrix
from tagloom.plans.parallel import driver_memory

C_GRID = (0.01, 0.1, 0.5, 1.0, 5.0, 10.0)
# Maximum number of weights broadcast per pass (64 MB); remaining problems are solved in later batches.
MAX_WEIGHTS_PER_PASS = 2**24
# Small datasets need few passes, and small models have small gradients. Within either threshold the optimizers
# run on the driver, saving one shuffle per pass; above both, they run on the executors.
FEW_ROWS = 20_000
FEW_WEIGHTS = 2**14

# The preconditioner assumes that about this many negatives per positive end up near the decision boundary,
# and damps the resulting Hessian diagonal (Hsia, Chiang and Lin, 2018).
_CLOSE_NEGATIVES = 3.0
_DAMPING = 3.0
# The driver stores about 25 float32 values per weight, mostly L-BFGS history.
_DRIVER_BYTES_PER_WEIGHT = 100


@dataclass(frozen=True, eq=False)
class LinearModel:
    """A fitted linear model. `coefficients` has a row per feature, a final row of intercepts, and a column per label.

    If `slopes` and `shifts` are set, each of shape (curves, labels), the score is sigmoid(slope * margin + shift)
    averaged over the calibration curves. The curves either share one margin or have their own coefficient columns.
    """

    coefficients: np.ndarray
    slopes: np.ndarray | None = None
    shifts: np.ndarray | None = None

    @property
    def boundary(self) -> float:
        return 0.0 if self.slopes is None else 0.5

    def score(self, features: DataFrame) -> DataFrame:
        matrix = np.ascontiguousarray(self.coefficients, np.float64)
        broadcast_model = broadcast_weights(
            features.sparkSession, matrix, self.slopes, self.shifts
        )

        def score_batch(
            indices: pa.Array, weights: pa.Array, dense: pa.Array
        ) -> pa.Array:
            coefficients, slopes, shifts = broadcast_model.value
            n_rows, n_dense = len(dense), len(dense[0])
            sparse = sparse_matrix(*to_coo(indices, weights), n_rows)
            # Multiply each row separately so a document's score does not depend on its position in the batch.
            dense_part = np.matmul(
                to_matrix(dense, n_dense)[:, None], coefficients[-1 - n_dense : -1]
            )[:, 0]
            margins = (
                multiply(sparse, coefficients, np.float64)
                + dense_part
                + coefficients[-1]
            )
            if slopes is None or not margins.size:
                return to_lists(margins)
            return to_lists(
                sigmoid(
                    margins.reshape(n_rows, -1, slopes.shape[1]) * slopes + shifts
                ).mean(axis=1)
            )

        return features.withColumn(
            "score_vector", F.arrow_udf(score_batch, "array<double>")(*FEATURE_COLUMNS)
        )


class Loss(NamedTuple):
    """A loss function and its solver settings.

    `of` maps signed margins to losses and derivatives; `intercept` maps class weights to the optimal constant margin.
    """

    of: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]
    intercept: Callable[[np.ndarray, np.ndarray], np.ndarray]
    curvature: float
    tolerance: float


def _squared_hinge(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    slack = np.maximum(1 - margins, 0)
    return slack * slack, -2 * slack


def _log_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    losses = np.maximum(-margins, 0) + np.log1p(np.exp(-np.abs(margins)))
    return losses, np.expm1(-losses)


def _mean_sign(positive: np.ndarray, negative: np.ndarray) -> np.ndarray:
    return (
        2
        * np.divide(
            positive,
            positive + negative,
            out=np.zeros_like(positive),
            where=positive > 0,
        )
        - 1
    )


SQUARED_HINGE = Loss(_squared_hinge, _mean_sign, curvature=2.0, tolerance=1e-4)
LOG_LOSS = Loss(_log_loss, log_odds, curvature=0.2, tolerance=1e-7)


class BinaryProblem(NamedTuple):
    """A binary classification problem: a label, its C value, and the fold held out from training (0 for none)."""

    label: int
    c: float
    held_out_fold: int = 0


def build_training_blocks(training: TrainingSet) -> Blocks:
    """Convert a training set to blocks for `solve`. An optional `folds` array column gives each row a fold per label."""
    (n_sparse, n_dense), n_labels = training.shape, training.n_labels
    has_folds = "folds" in training.rows.columns

    def build_block(batch: pa.RecordBatch) -> Block:
        block = to_feature_block(batch, n_sparse, n_dense)
        block.target = to_matrix(batch["target"], n_labels).astype(bool)
        block.weight = batch["row_weight"].to_numpy().astype(np.float32)[:, None]
        block.folds = (
            to_matrix(batch["folds"], n_labels).astype(np.int8) if has_folds else None
        )
        return block

    return Blocks(to_single_precision(training.rows.drop("row_id")), build_block)


def solve(
    blocks: Blocks,
    n_features: int,
    problems: Sequence[BinaryProblem],
    loss: Loss,
    max_iter: int,
    balanced: bool = False,
) -> np.ndarray:
    """Fit all problems and return their coefficients, one column each. A single-class label gets a constant score.

    If `balanced` is set, each class is reweighted to half of the total row weight.
    """
    batch_size = max(1, MAX_WEIGHTS_PER_PASS // (n_features + 1))
    batches = [
        problems[start : start + batch_size]
        for start in range(0, max(1, len(problems)), batch_size)
    ]
    with driver_memory(_DRIVER_BYTES_PER_WEIGHT * (n_features + 1) * len(batches[0])):
        return np.hstack(
            [
                _solve_together(blocks, batch, loss, max_iter, balanced)
                for batch in batches
            ]
        )


def _solve_together(
    blocks: Blocks,
    problems: Sequence[BinaryProblem],
    loss: Loss,
    max_iter: int,
    balanced: bool,
) -> np.ndarray:
    labels = np.array([problem.label for problem in problems], int)
    label_indices = np.unique(labels, return_inverse=True)[1]
    folds = np.array([problem.held_out_fold for problem in problems], np.int8)
    class_weights, first_moments, second_moments = blocks.total(
        _compute_statistics, (labels, folds)
    )
    costs = np.tile([problem.c for problem in problems], (2, 1))
    trainable_columns = np.flatnonzero(class_weights.min(axis=0) > 0)
    if balanced:
        costs[:, trainable_columns] *= (
            class_weights[:, trainable_columns].mean(axis=0)
            / class_weights[:, trainable_columns]
        )

    coefficients = np.zeros((len(first_moments), len(problems)), np.float32)
    coefficients[-1] = loss.intercept(*(costs * class_weights))
    optimizers = [
        LBFGSState(
            coefficients[:, column].copy(),
            _build_preconditioner(
                first_moments,
                second_moments,
                label_indices[column],
                problems[column].c * loss.curvature,
            ),
            loss.tolerance,
        )
        for column in trainable_columns
    ]
    loss_fn = loss.of

    def evaluate_block(block: Block, parameters: tuple) -> Sums:
        active_indices, points = parameters
        columns = trainable_columns[active_indices]
        active_labels = labels[columns]
        active_folds = folds[columns]
        active_costs = costs[:, columns].astype(np.float32)
        is_positive = block.target[:, active_labels]
        signs = np.where(is_positive, np.float32(1), np.float32(-1))
        weights = _row_weights(block, active_labels, active_folds) * np.where(
            is_positive, *active_costs
        )
        losses, derivatives = loss_fn(signs * forward(block, points))
        return (weights * losses).sum(axis=0, dtype=np.float64), backward(
            block, weights * signs * derivatives
        )

    def evaluate_objective(
        active_indices: list[int], points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return _add_l2_penalty(
            points, *blocks.total(evaluate_block, (active_indices, points))
        )

    if blocks.n_rows > FEW_ROWS and len(optimizers) * len(coefficients) > FEW_WEIGHTS:
        solutions = minimize_on_executors(
            optimizers, blocks, evaluate_block, _add_l2_penalty, max_iter
        )
    else:
        minimize(optimizers, evaluate_objective, max_iter)
        solutions = [optimizer.best for optimizer in optimizers]
    for column, solution in zip(trainable_columns, solutions):
        coefficients[:, column] = solution
    return coefficients


def _add_l2_penalty(
    points: np.ndarray, values: np.ndarray, gradients: np.ndarray
) -> Sums:
    """Add the L2 penalty (half the squared weight norm) to the total losses, and its derivative to the gradients."""
    gradients[:-1] += points[:-1]
    return values + np.square(points[:-1]).sum(axis=0, dtype=np.float64) / 2, gradients


def _row_weights(
    block: Block, labels: np.ndarray, held_out_folds: np.ndarray
) -> np.ndarray:
    return (
        block.weight
        if block.folds is None
        else block.weight * (block.folds[:, labels] != held_out_folds)
    )


def _compute_statistics(block: Block, parameters: tuple) -> Sums:
    """Return each problem's total positive and negative weight, and the first and second feature moments.

    The moments have one column per label, computed over its positive rows, and a final column over all rows.
    """
    labels, held_out_folds = parameters
    weights = _row_weights(block, labels, held_out_folds)
    is_positive = block.target[:, labels]
    class_weights = np.stack(
        [
            (weights * mask).sum(axis=0, dtype=np.float64)
            for mask in (is_positive, ~is_positive)
        ]
    )
    moment_weights = np.hstack(
        [block.target[:, np.unique(labels)] * block.weight, block.weight]
    )
    return (
        class_weights,
        backward(block, moment_weights),
        backward(square_features(block), moment_weights),
    )


def _build_preconditioner(
    first_moments: np.ndarray, second_moments: np.ndarray, label: int, curvature: float
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that applies an approximate inverse Hessian.

    The Hessian is treated as diagonal after centering the features, which decouples the intercept.
    """
    n_positive, n_total = first_moments[-1, [label, -1]]
    negative_fraction = min(
        1, _CLOSE_NEGATIVES * n_positive / max(n_total - n_positive, 1)
    )
    mix_weights = curvature * np.array(
        [1 - negative_fraction, negative_fraction], np.float32
    )
    sums = first_moments[:, [label, -1]] @ mix_weights
    square_sums = second_moments[:, [label, -1]] @ mix_weights
    means = sums / sums[-1]
    diagonal = _DAMPING + np.maximum(square_sums - sums * means, 0)
    means[-1], diagonal[-1] = 0, sums[-1]

    def precondition(gradient: np.ndarray) -> np.ndarray:
        step = (gradient - means * gradient[-1]) / diagonal
        step[-1] -= means @ step
        return step

    return precondition


@dataclass(frozen=True)
class LinearSVM:
    """Support vector classifiers with the squared hinge loss. Scores are margins."""

    c: float = 1.0
    balanced: bool = False
    max_iter: int = 2_000

    def fit(self, training: TrainingSet) -> LinearModel:
        return self.fit_each(training, [self.c])[0]

    def fit_each(
        self, training: TrainingSet, c_values: Sequence[float]
    ) -> list[LinearModel]:
        """Fit one model per value of C, sharing each pass over the data."""
        n_features = training.shape.n_features
        problems = [
            BinaryProblem(label, float(c))
            for c in c_values
            for label in range(training.n_labels)
        ]
        with build_training_blocks(training) as blocks:
            coefficients = solve(
                blocks,
                n_features,
                problems,
                SQUARED_HINGE,
                self.max_iter,
                self.balanced,
            )
        return [
            LinearModel(model_coefficients)
            for model_coefficients in np.hsplit(coefficients, len(c_values))
        ]


@dataclass(frozen=True)
class Logistic:
    """One logistic regression per label. Scores are independent probabilities."""

    c: float = 1.0
    balanced: bool = False
    max_iter: int = 1_000

    def fit(self, training: TrainingSet) -> LinearModel:
        problems = [
            BinaryProblem(label, float(self.c)) for label in range(training.n_labels)
        ]
        with build_training_blocks(training) as blocks:
            coefficients = solve(
                blocks,
                training.shape.n_features,
                problems,
                LOG_LOSS,
                self.max_iter,
                self.balanced,
            )
        return LinearModel(
            coefficients,
            np.ones((1, training.n_labels)),
            np.zeros((1, training.n_labels)),
        )
