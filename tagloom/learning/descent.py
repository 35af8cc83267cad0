"""Batched L-BFGS: minimize many independent convex functions, sharing each pass over the data."""

from __future__ import annotations

import logging
from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

logger = logging.getLogger(__name__)

_HISTORY_SIZE = 8
_SUFFICIENT_DECREASE = 1e-4
# Smallest relative change detectable in a sum of single-precision losses.
_RESOLUTION = 1e-8


class LBFGSState:
    """The state of one L-BFGS run (Liu and Nocedal, 1989).

    `precondition` applies an approximate inverse Hessian. The run stops when the expected decrease is below
    `tolerance` times the objective value for a full step, or below numerical precision for a backtracked step.
    """

    def __init__(
        self,
        start: np.ndarray,
        precondition: Callable[[np.ndarray], np.ndarray],
        tolerance: float,
    ):
        self.best = self.trial = start
        self.is_done = False
        self._precondition = precondition
        self._tolerance = tolerance
        self._value = self._gradient = None
        self._history = deque(maxlen=_HISTORY_SIZE)

    def advance(self, value: float, gradient: np.ndarray) -> None:
        """Choose the next trial point given the objective value and gradient at `trial`."""
        if self._gradient is not None:
            step = self.trial - self.best
            slope = float(self._gradient @ step)
            if not value <= self._value + _SUFFICIENT_DECREASE * slope:
                self._try(
                    step
                    * _backtracking_factor(
                        value - self._value, slope, float(gradient @ step)
                    ),
                    _RESOLUTION,
                )
                return
            grad_delta = gradient - self._gradient
            if (curvature := float(step @ grad_delta)) > 0:
                self._history.append((step, grad_delta, curvature))
        self.best, self._value, self._gradient = self.trial, value, gradient
        self._try(self._direction(), self._tolerance)

    def _try(self, step: np.ndarray, tolerance: float) -> None:
        self.trial = self.best + step
        self.is_done = not -float(self._gradient @ step) > tolerance * self._value
        if self.is_done:
            self._history.clear()

    def _direction(self) -> np.ndarray:
        direction, alphas = -self._gradient, []
        for step, grad_delta, curvature in reversed(self._history):
            alphas.append(float(step @ direction) / curvature)
            direction -= alphas[-1] * grad_delta
        direction = self._precondition(direction)
        if self._history:
            _, grad_delta, curvature = self._history[-1]
            direction *= curvature / float(grad_delta @ self._precondition(grad_delta))
        for (step, grad_delta, curvature), alpha in zip(
            self._history, reversed(alphas)
        ):
            direction += (alpha - float(grad_delta @ direction) / curvature) * step
        return direction


def _backtracking_factor(
    value_delta: float, start_slope: float, end_slope: float
) -> float:
    """Estimate the fraction of a rejected step that minimizes the objective.

    Hinge losses are linear up to the hinge point and only then curve upwards. Modeling this, rather than
    fitting a single quadratic, avoids approaching the hinge point in many small steps.
    """
    residual = value_delta - start_slope
    slope_delta = end_slope - start_slope
    quadratic_fraction = 2 * residual / slope_delta if slope_delta > 0 else 1.0
    factor = (
        1 - quadratic_fraction * end_slope / slope_delta
        if quadratic_fraction < 1
        else -start_slope / (2 * residual)
    )
    return min(0.9, max(0.001, factor))


def minimize(
    optimizers: Sequence[LBFGSState],
    evaluate: Callable[[list[int], np.ndarray], tuple[np.ndarray, np.ndarray]],
    max_passes: int,
) -> None:
    """Run all optimizers for up to `max_passes` passes, excluding converged ones from later passes.

    `evaluate(indices, points)` takes one column per active optimizer and returns their objective values and gradients.
    """
    for n_passes in range(max_passes + 1):
        active_indices = [
            index for index, optimizer in enumerate(optimizers) if not optimizer.is_done
        ]
        if not active_indices or n_passes == max_passes:
            break
        points = np.array([optimizers[index].trial for index in active_indices])
        values, gradients = evaluate(active_indices, np.ascontiguousarray(points.T))
        for index, value, gradient in zip(
            active_indices, values.tolist(), np.ascontiguousarray(gradients.T)
        ):
            # Copy, since a view would keep the whole gradient matrix in memory while any optimizer references it.
            optimizers[index].advance(value, gradient.copy())
    log_convergence(len(optimizers), len(active_indices), n_passes)


def log_convergence(n_optimizers: int, n_active: int, n_passes: int) -> None:
    """Log how many optimizers converged, at warning level if any ran out of passes."""
    level = logging.WARNING if n_active else logging.INFO
    logger.log(
        level,
        "%d of %d fits converged in %d passes",
        n_optimizers - n_active,
        n_optimizers,
        n_passes,
    )
