"""Weighted L2-regularised logistic regression, solved by Newton's method.

Small dense problems only: one row per observed month of one payer. Runs
inside a grouped pandas task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd


def solve_logistic(
    x: np.ndarray, y: np.ndarray, weight: np.ndarray, tol: float = 1e-10, max_iter: int = 100
) -> tuple[float, np.ndarray]:
    """Minimise sum(weight * logloss) + 0.5 * |w|^2 with a free intercept.

    Damped Newton steps with backtracking; the objective is strictly convex,
    so the optimum is unique. Returns (intercept, coefficients).
    """
    n, k = x.shape
    design = np.hstack([np.ones((n, 1)), x])
    penalty = np.ones(k + 1)
    penalty[0] = 0.0
    beta = np.zeros(k + 1)

    def objective(b: np.ndarray) -> float:
        z = design @ b
        # log(1 + exp(-s z)) with s = +1 for label 1 and -1 for label 0
        margin = np.where(y > 0.5, z, -z)
        return float(np.sum(weight * np.logaddexp(0.0, -margin)) + 0.5 * np.sum(penalty * b * b))

    current = objective(beta)
    for _ in range(max_iter):
        p = 1.0 / (1.0 + np.exp(-(design @ beta)))
        grad = design.T @ (weight * (p - y)) + penalty * beta
        if np.max(np.abs(grad)) < tol:
            break
        curvature = weight * p * (1.0 - p)
        hess = design.T @ (design * curvature[:, None]) + np.diag(penalty)
        step = np.linalg.solve(hess + 1e-12 * np.eye(k + 1), grad)
        t = 1.0
        while t > 1e-10:
            candidate = beta - t * step
            value = objective(candidate)
            if value <= current - 1e-4 * t * float(grad @ step):
                break
            t *= 0.5
        beta, current = candidate, value
    return float(beta[0]), beta[1:]


def fit_group(rows: pd.DataFrame, keep: list[str], features: tuple[str, ...]) -> pd.DataFrame:
    """Fit one model and score its latest row, whose ``keep`` columns go along.

    ``rows`` holds the ``features``, label and weight of the training rows
    (``trains``) and of the scored one (``scores``). A left-out (null) feature
    is 0 and so gets coefficient 0. Only rows with status ``ok`` make a model.
    """
    scored = rows[rows["scores"]].head(1)
    out = scored[keep].reset_index(drop=True).assign(intercept=None, coefficients=None, prob=None)
    if scored["status"].iloc[0] != "ok":
        return out
    x = rows[list(features)].astype("float64").fillna(0.0).to_numpy()
    trains = rows["trains"].to_numpy(dtype=bool)
    y = rows["label"].to_numpy(dtype="float64")[trains]
    weight = rows["weight"].to_numpy(dtype="float64")[trains]
    intercept, coef = solve_logistic(x[trains], y, weight)
    linear = intercept + x[rows["scores"].to_numpy(dtype=bool)][0] @ coef
    out["intercept"], out["prob"] = intercept, 1.0 / (1.0 + np.exp(-linear))
    out["coefficients"] = [coef.tolist()]
    return out
