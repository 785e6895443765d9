import math

import numpy as np
import pandas as pd
import pytest
from riskframe.plans import scores as S
from tests.oracle import check_query

CASES = [
    ("poisson_deviance", S.poisson_deviance, S.POISSON_DEVIANCE_SQL, ["model", "Region"]),
    ("bernoulli", S.bernoulli_deviance, S.BERNOULLI_DEVIANCE_SQL, ["model"]),
    ("skill", S.deviance_skill, S.DEVIANCE_SKILL_SQL, ["model"]),
    ("balance", S.balance_correction, S.BALANCE_CORRECTION_SQL, ["model", "IDpol"]),
    ("ave", S.actual_vs_expected, S.ACTUAL_VS_EXPECTED_SQL, ["model", "factor", "level"]),
    ("gini", S.normalized_gini, S.NORMALIZED_GINI_SQL, ["model"]),
    ("compare", S.compare_models_report, S.COMPARE_MODELS_SQL, ["model"]),
    ("lorenz", S.lorenz_cap_curves, S.LORENZ_CAP_SQL, ["model", "k"]),
    ("roc", S.roc_auc, S.ROC_AUC_SQL, ["model", "threshold"]),
    ("somers", S.somers_d, S.SOMERS_D_SQL, ["model"]),
    ("confusion", S.confusion_matrix, S.CONFUSION_MATRIX_SQL, ["model", "actual", "predicted"]),
    ("confident", S.confident_errors, S.CONFIDENT_ERRORS_SQL, ["model", "rank"]),
    ("murphy", S.murphy_curve, S.MURPHY_CURVE_SQL, ["model", "k"]),
    ("bands", S.quantile_bands, S.QUANTILE_BANDS_SQL, ["model", "IDpol"]),
]


@pytest.mark.parametrize("name,fn,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, root_odd, name, fn, sql, keys):
    check_query(spark, root_odd, fn, sql, keys, rtol=1e-6, atol=1e-9)


def _scored(spark, y, score, exposure=None):
    n = len(y)
    exposure = exposure or [1.0] * n
    rows = [("m", i + 1, int(y[i]), float(exposure[i]), float(score[i]), float(score[i] * exposure[i]))
            for i in range(n)]
    return spark.createDataFrame(rows, "model string, IDpol long, y int, Exposure double, "
                                       "pred_freq double, mu double")


def test_hand_worked_ranking(spark):
    df = _scored(spark, [1, 0, 1, 0], [0.9, 0.8, 0.7, 0.1])
    auc = S.roc_auc_of(df).select("auc").first().auc
    assert math.isclose(auc, 0.75)
    assert math.isclose(S.gini_of(df).first().normalized, 0.5)
    assert math.isclose(S.somers_d_of(df).first().somers_d, 0.5)
    tied = _scored(spark, [1, 0], [0.5, 0.5])
    assert math.isclose(S.roc_auc_of(tied).select("auc").first().auc, 0.5)
    assert math.isclose(S.gini_of(tied).first().normalized, 1.0)


def test_delong_against_pairwise_numpy(spark):
    rng = np.random.default_rng(3)
    y = rng.integers(0, 2, 60)
    s = np.round(rng.random(60), 1)
    got = S.roc_uncertainty_of(_scored(spark, y, s)).first()
    pos, neg = s[y == 1], s[y == 0]
    psi = (pos[:, None] > neg[None, :]) + 0.5 * (pos[:, None] == neg[None, :])
    v10, v01 = psi.mean(axis=1), psi.mean(axis=0)
    se = math.sqrt(v10.var(ddof=1) / len(pos) + v01.var(ddof=1) / len(neg))
    assert math.isclose(got.auc, psi.mean(), rel_tol=1e-12)
    assert math.isclose(got.auc_hi - got.auc, 1.959964 * se, rel_tol=1e-9)


def _pav(x, r, w):
    order = np.argsort(x, kind="stable")
    xs, rs, ws = x[order], r[order], w[order]
    ux = np.unique(xs)
    blocks = [[(rs[xs == u] * ws[xs == u]).sum() / ws[xs == u].sum(), ws[xs == u].sum(), 1] for u in ux]
    out = []
    for b in blocks:
        out.append(b)
        while len(out) > 1 and out[-2][0] > out[-1][0]:
            v2, w2, c2 = out.pop()
            v1, w1, c1 = out.pop()
            out.append([(v1 * w1 + v2 * w2) / (w1 + w2), w1 + w2, c1 + c2])
    fitted = np.concatenate([[v] * c for v, _, c in out])
    return dict(zip(ux, fitted))


def test_isotonic_matches_pool_adjacent_violators(spark):
    rng = np.random.default_rng(7)
    x = np.round(rng.random(200), 2)
    y = rng.poisson(2 * x)
    e = rng.uniform(0.2, 1.0, 200)
    rows = [("m", i, int(y[i]), float(e[i]), float(x[i]), float(x[i] * e[i])) for i in range(200)]
    df = spark.createDataFrame(rows, "model string, IDpol long, y int, Exposure double, "
                                     "pred_freq double, mu double")
    got = {r.x: r.fitted for r in S.reliability_curve_of(df).collect()}
    agg = pd.DataFrame({"x": x, "y": y, "e": e}).groupby("x").sum()
    want = _pav(agg.index.to_numpy(), (agg.y / agg.e).to_numpy(), agg.e.to_numpy())
    assert set(got) == set(want)
    for k in want:
        assert math.isclose(got[k], want[k], rel_tol=1e-9, abs_tol=1e-12)


def test_decomposition_identity(spark, root_small):
    d = S.score_decomposition(spark, root_small).collect()
    for r in d:
        assert math.isclose(r.score, r.miscalibration - r.discrimination + r.uncertainty,
                            rel_tol=1e-9)
        assert r.miscalibration >= -1e-12 and r.discrimination >= -1e-12


def test_one_distinct_score_is_one_band(spark):
    rows = spark.createDataFrame([(i, "m", 0.1) for i in range(5)], "IDpol long, model string, pred_freq double")
    assert {(r["band"], r["band_mid"]) for r in S.quantile_bands_of(rows).collect()} == {(1, 0.1)}
