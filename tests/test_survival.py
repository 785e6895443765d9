import math

import numpy as np
import pandas as pd
import pytest

from riskframe.operators.newton import newton_fit


def _subjects(spark, times, events, male=None):
    n = len(times)
    male = male or [0] * n
    return spark.createDataFrame(
        [(i + 1, float(t), int(e), int(m)) for i, (t, e, m) in enumerate(zip(times, events, male))],
        "subject_id long, time double, event int, MALE int")


def _efron_numpy(x, t, e):
    p = x.shape[1]
    beta = np.zeros(p)
    for _ in range(50):
        ll, g, h = 0.0, np.zeros(p), np.zeros((p, p))
        w = np.exp(x @ beta)
        for tt in np.unique(t[e == 1]):
            risk = t >= tt
            dead = (t == tt) & (e == 1)
            d = dead.sum()
            r0, r1 = w[risk].sum(), (w[risk, None] * x[risk]).sum(0)
            r2 = (w[risk, None, None] * x[risk, :, None] * x[risk, None, :]).sum(0)
            d0, d1 = w[dead].sum(), (w[dead, None] * x[dead]).sum(0)
            d2 = (w[dead, None, None] * x[dead, :, None] * x[dead, None, :]).sum(0)
            ll += (x[dead] @ beta).sum()
            g += x[dead].sum(0)
            for l in range(d):
                f = l / d
                p0, p1, p2 = r0 - f * d0, r1 - f * d1, r2 - f * d2
                ll -= np.log(p0)
                g -= p1 / p0
                h -= p2 / p0 - np.outer(p1 / p0, p1 / p0)
        step = np.linalg.solve(-h, g)
        beta = beta + step
        if np.abs(step).max() < 1e-10:
            break
    return beta, np.sqrt(np.diag(np.linalg.inv(-h)))


def test_newton_survives_a_first_step_whose_likelihood_overflows(spark):
    rows = spark.createDataFrame([(float(i % 2), float(1 + i % 2)) for i in range(40)], "x double, y double")

    def poisson(cols, theta):
        x = np.column_stack([np.ones(len(cols["x"])), cols["x"]])
        with np.errstate(over="ignore", invalid="ignore"):
            mu = np.exp(x @ theta)
            return (cols["y"] * (x @ theta) - mu).sum(), (cols["y"] - mu) @ x, -(x * mu[:, None]).T @ x

    fit = newton_fit(rows, ["x", "y"], poisson, [-10.0, 0.0])
    assert np.allclose(fit.theta, [0.0, math.log(2)], atol=1e-6)
