"""Maximum likelihood by Newton's method with one distributed pass per step.

Each step broadcasts the current parameters, lets every partition compute the
partial sums of the log-likelihood, gradient and Hessian of its rows in Arrow
batches (NumPy), and adds the per-partition results on the driver: only
``partitions x (1 + p + p^2)`` numbers move, whatever the row count.  The
``p x p`` system is solved on the driver, with damping where the Hessian is
not negative definite and step halving until the likelihood does not fall.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

# fn(columns, theta) -> (loglik, gradient[p], hessian[p, p]) summed over the batch's rows.
BatchTerms = Callable[[dict, np.ndarray], tuple[float, np.ndarray, np.ndarray]]


@dataclass
class NewtonResult:
    theta: np.ndarray
    loglik: float
    hessian: np.ndarray
    iterations: int

    @property
    def covariance(self) -> np.ndarray:
        return np.linalg.pinv(-self.hessian)

    @property
    def se(self) -> np.ndarray:
        return np.sqrt(np.clip(np.diag(self.covariance), 0, None))


def partition_sums(df: DataFrame, columns: Sequence[str], fn: Callable[[dict], np.ndarray],
                   width: int) -> np.ndarray:
    """Sum a vector ``fn(batch)`` of length ``width`` over all rows, per partition first."""
    cols = list(columns)

    def run(batches):
        total = np.zeros(width)
        for pdf in batches:
            if len(pdf):
                total += fn({c: pdf[c].to_numpy(dtype=float) for c in cols})
        yield pd.DataFrame({"v": [total.tolist()]})

    parts = df.select(*cols).mapInPandas(run, "v array<double>").collect()
    # A sum that is not a number arrives as null.
    return np.sum([np.array(r.v, dtype=float) for r in parts], axis=0) if parts else np.zeros(width)


def ascent_step(h: np.ndarray, g: np.ndarray) -> np.ndarray:
    """Newton step, damped towards the gradient where the Hessian is not negative definite."""
    a = -(h + h.T) / 2.0
    eig = np.linalg.eigvalsh(a)
    mu = 0.0
    if eig.min() <= 1e-12 * max(1.0, abs(eig.max())):
        mu = -eig.min() + 1e-6 * max(1.0, abs(eig.max()))
    return np.linalg.solve(a + mu * np.eye(len(g)), g)


def newton_fit(df: DataFrame, columns: Sequence[str], terms: BatchTerms,
               theta0: Sequence[float], max_iter: int = 100, tol: float = 1e-9) -> NewtonResult:
    """Maximise ``sum of terms`` over the rows of ``df`` (persist ``df`` beforehand)."""
    theta = np.asarray(theta0, dtype=float)
    p = len(theta)

    def evaluate(th):
        def fn(cols):
            ll, g, h = terms(cols, th)
            return np.concatenate([[ll], g, np.asarray(h).ravel()])
        v = partition_sums(df, columns, fn, 1 + p + p * p)
        return v[0], v[1:1 + p], v[1 + p:].reshape(p, p)

    ll, g, h = evaluate(theta)
    it = 0
    for it in range(1, max_iter + 1):
        step = ascent_step(h, g)
        t = 1.0
        while True:
            cand = theta + t * step
            ll_c, g_c, h_c = evaluate(cand)
            if np.isfinite(ll_c) and ll_c >= ll - 1e-12 * max(1.0, abs(ll)):
                break
            t /= 2.0
            if t < 1e-10:
                cand, ll_c, g_c, h_c = theta, ll, g, h
                break
        moved = float(np.max(np.abs(cand - theta)))
        theta, ll, g, h = cand, ll_c, g_c, h_c
        if moved < tol or float(np.max(np.abs(g))) < tol:
            break
    return NewtonResult(theta, float(ll), h, it)
