"""Single-machine reference implementations of the numerical algorithms, written for clarity."""

import numpy as np
import pandas as pd

from tests.helpers import run_sql


def tfidf_matrices(sql: str, data_dir: str) -> dict[str, pd.DataFrame]:
    """Run a DuckDB query and return a dense TF-IDF matrix per split, indexed by row_id."""
    weights = run_sql(sql, data_dir).to_pandas()
    matrix = weights.pivot(
        index=["split", "row_id"], columns="term_idx", values="weight"
    ).fillna(0)
    return {
        split: matrix.loc[split].drop(columns=-1, errors="ignore")
        for split in weights.split.unique()
    }


def exact_scores(
    x_train: np.ndarray,
    y_train: np.ndarray,
    sample_weights: np.ndarray,
    x_test: np.ndarray,
    loss: str,
) -> np.ndarray:
    """Find the exact minimiser with damped Newton steps and return test margins ('hinge') or probabilities ('log').

    The coefficients are a linear combination of the training rows, so the optimisation runs in their span.
    """
    basis = (
        np.linalg.qr(x_train.T).Q
        if x_train.shape[1] > len(x_train)
        else np.eye(x_train.shape[1])
    )
    train_design, test_design = (
        np.column_stack([matrix @ basis, np.ones(len(matrix))])
        for matrix in (x_train, x_test)
    )
    signs = np.where(y_train, 1.0, -1.0)
    penalty = np.append(np.ones(basis.shape[1]), 1e-12)

    def evaluate_objective(coef):
        margins = signs * (train_design @ coef)
        if loss == "hinge":
            slack = np.maximum(1 - margins, 0)
            losses = slack**2
            slopes = -2 * slack
            curvatures = 2.0 * (slack > 0)
        else:
            error_prob = 1 / (1 + np.exp(margins))
            losses = np.logaddexp(0, -margins)
            slopes = -error_prob
            curvatures = error_prob * (1 - error_prob)
        gradient = penalty * coef + train_design.T @ (sample_weights * signs * slopes)
        return (
            penalty @ coef**2 / 2 + sample_weights @ losses,
            gradient,
            sample_weights * curvatures,
        )

    coef = np.zeros(train_design.shape[1])
    for _ in range(100):
        objective, gradient, curvatures = evaluate_objective(coef)
        if np.abs(gradient).max() < 1e-6:
            break
        step = np.linalg.solve(
            np.diag(penalty + 1e-9) + (train_design.T * curvatures) @ train_design,
            gradient,
        )
        while evaluate_objective(coef - step)[0] > objective:
            step /= 2
        coef -= step
    return (
        test_design @ coef if loss == "hinge" else 1 / (1 + np.exp(-test_design @ coef))
    )


def min_error_threshold(scores: np.ndarray, y_true: np.ndarray) -> float:
    candidates = [-1 + 2 * step / 49 for step in range(50)]
    errors = [np.sum((scores >= candidate) != y_true) for candidate in candidates]
    return 0.0 if min(errors) == len(y_true) else candidates[int(np.argmin(errors))]
