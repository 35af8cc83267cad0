"""Tests for driver memory usage during concurrent fits."""

import time
import tracemalloc

import numpy as np
import pytest

from tagloom.learning import linear
from tagloom.learning.descent import LBFGSState, minimize
from tagloom.plans.parallel import map_concurrently


@pytest.mark.parametrize("n_problems, n_at_once", [(27, 3), (162, 1), (800, 1)])
def test_large_fits_run_sequentially_and_small_fits_concurrently(
    spark, monkeypatch, n_problems, n_at_once
):
    active_fits, concurrency_samples = [], []

    def fake_solve_together(*_):
        active_fits.append(None)
        time.sleep(0.5)
        concurrency_samples.append(len(active_fits))
        active_fits.pop()
        return np.zeros((1, 1))

    monkeypatch.setattr(linear, "_solve_together", fake_solve_together)
    problems = [linear.BinaryProblem(0, 1.0)] * n_problems
    map_concurrently(
        spark,
        lambda _: linear.solve(None, 20_000, problems, linear.SQUARED_HINGE, 1),
        range(3),
    )
    assert max(concurrency_samples) == n_at_once


def test_converged_optimizer_releases_history_and_shared_gradients():
    n_weights, n_problems = 5_000, 20
    scales = np.linspace(1, 2 * np.arange(1, n_problems + 1) ** 2, n_weights)

    def evaluate(indices, points):
        return (
            1 + (scales[:, indices] * points**2).sum(axis=0),
            2 * scales[:, indices] * points,
        )

    tracemalloc.start()
    try:
        states = [
            LBFGSState(np.ones(n_weights), np.copy, tolerance=1e-9)
            for _ in range(n_problems)
        ]
        minimize(states, evaluate, max_passes=1_000)
        retained_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert all(state.is_done and np.abs(state.best).max() < 0.01 for state in states)
    assert retained_bytes < 4 * scales.nbytes
