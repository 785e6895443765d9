import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.plans import glm as G


@pytest.fixture(scope="module")
def freq(spark, root_small):
    rows, model = G.fitted_frequency_glm(spark, root_small)
    scored = G.score(rows, model).join(rows.select("IDpol", "ClaimNb", *G.TERMS), "IDpol")
    return rows, model, scored.toPandas()


def test_poisson_glm_balances_on_training_rows_and_levels(freq):
    _, model, pdf = freq
    train = pdf[pdf.split == "train"]
    assert math.isclose(train.mu.sum(), train.ClaimNb.sum(), rel_tol=1e-6)
    for term in ("Region", "DrivAgeBand", "VehBrand"):
        by = train.groupby(term)[["mu", "ClaimNb"]].sum()
        assert np.allclose(by.mu, by.ClaimNb, rtol=1e-5, atol=1e-6), term


def test_one_factor_poisson_fit_is_the_level_frequency(spark, root_small):
    rows = G.glm_rows(spark, root_small)
    train = rows.filter(F.col("split") == "train")
    model = G.fit_poisson_glm(train, ["Region"])
    want = {r.Region: r.f for r in train.groupBy("Region").agg(
        (F.sum("ClaimNb") / F.sum("Exposure")).alias("f")).collect()}
    idx = {n: i for i, n in enumerate(model.names)}
    b0 = model.coef[idx[G.INTERCEPT]]
    for region, f in want.items():
        b = model.coef[idx[f"Region={region}"]] if f"Region={region}" in idx else 0.0
        if f > 0:
            assert math.isclose(math.exp(b0 + b), f, rel_tol=1e-6), region


def test_null_model_balances(spark, root_small):
    pdf = G.null_model(spark, root_small).toPandas()
    from riskframe.plans.policies import frequency_features
    rows = frequency_features(spark, root_small).select("IDpol", "ClaimNb").toPandas()
    j = pdf.merge(rows, on="IDpol")
    t = j[j.split == "train"]
    assert pdf.IDpol.is_unique
    assert math.isclose(t.mu.sum(), t.ClaimNb.sum(), rel_tol=1e-9)


def test_quasi_poisson_keeps_poisson_coefficients(spark, root_small, freq):
    _, model, _ = freq
    q = G.quasi_poisson_glm(spark, root_small).toPandas().set_index("term")
    for name, b, se in zip(model.names, model.coef, model.se):
        assert math.isclose(q.loc[name, "estimate"], b, rel_tol=1e-6, abs_tol=1e-8)
        phi = q.loc[name, "dispersion"]
        assert math.isclose(q.loc[name, "se"], se * math.sqrt(phi), rel_tol=1e-6)
    assert (q.dispersion > 0).all()


def test_term_tests_have_one_row_per_term(spark, root_small):
    t = G.glm_term_tests(spark, root_small).toPandas().set_index("term")
    assert set(t.index) == {"<none>", *G.TERMS}
    assert t.loc["<none>", "df"] == 0 and np.isnan(t.loc["<none>", "p_value"])
    rest = t.drop("<none>")
    assert (rest.lrt > -1e-6).all() and (rest.df >= 1).all()
    assert ((rest.p_value >= 0) & (rest.p_value <= 1)).all()


def test_model_importance_ranks(spark, root_small):
    m = G.model_importance(spark, root_small).toPandas().sort_values("rank")
    assert G.INTERCEPT not in set(m.term)
    assert list(m["rank"]) == list(range(1, len(m) + 1))
    assert (np.diff(m.importance.to_numpy()) <= 1e-12).all()


def test_gamma_glm_score_equations(spark, root_small):
    rows = G.severity_rows(spark, root_small).toPandas()
    mu = G.gamma_glm(spark, root_small).toPandas()
    j = rows.merge(mu, on="ClaimNumber")
    t = j[j.split_x == "train"]
    r = (t.Claim - t.mu) / t.mu
    assert abs(r.mean()) < 1e-6
    for name in G.severity_feature_names():
        assert abs((r * t[name]).mean()) < 1e-4 * max(1.0, t[name].abs().mean()), name


def test_log_ols_matches_numpy_least_squares(spark, root_small):
    rows = G.severity_rows(spark, root_small).toPandas()
    got = G.log_ols(spark, root_small).toPandas().set_index("ClaimNumber")
    names = G.severity_feature_names()
    t = rows[rows.split == "train"]
    x = np.column_stack([np.ones(len(t)), t[names].to_numpy(float)])
    beta, *_ = np.linalg.lstsq(x, np.log(t.Claim.to_numpy()), rcond=None)
    xa = np.column_stack([np.ones(len(rows)), rows[names].to_numpy(float)])
    want = xa @ beta
    assert np.allclose(got.loc[rows.ClaimNumber, "log_pred"].to_numpy(), want, atol=1e-6)
    assert np.allclose(got.mu, np.exp(got.log_pred))


def test_price_portfolio_keeps_groups_whole(spark, root_small):
    from riskframe.plans.policies import risk_group_ids
    scored = G.price_portfolio(spark, root_small).toPandas()
    groups = risk_group_ids(spark, root_small).toPandas()
    j = scored.merge(groups, on="IDpol")
    assert j.groupby("group_id").split.nunique().max() == 1
    share = (scored.split == "test").mean()
    assert abs(share - 0.1) < 0.02
    assert scored.IDpol.is_unique and (scored.mu > 0).all()


def test_coefficient_table_reproduces_the_scores(spark, root_small):
    rows, model = G.fitted_frequency_glm(spark, root_small)
    table = G.glm_coefficients_of(rows, model).toPandas()
    assert not table.duplicated(["factor", "level"]).any()
    effect = {(r.factor, r.level if isinstance(r.level, str) else None): r.estimate for r in table.itertuples()}
    unknown = {key for key, b in effect.items() if b != b}
    for r in rows.join(G.score(rows, model).select("IDpol", "mu"), "IDpol").orderBy("IDpol").limit(50).collect():
        log_rate, known = effect["(intercept)", None], True
        for term in G.TERMS:
            if (term, None) in effect:
                log_rate += effect[term, None] * r[term]
            else:
                known &= (term, str(r[term])) not in unknown
                log_rate += effect.get((term, str(r[term])), 0.0)
        assert not known or math.isclose(r["Exposure"] * math.exp(log_rate), r["mu"], rel_tol=1e-6)


def test_fit_statistics_of_cells_equal_those_of_their_policies(spark, root_small):
    train = G.glm_rows(spark, root_small).filter(F.col("split") == "train")
    cells = G.term_cells(train)
    model = G.fit_poisson_glm(cells, ["Region", "BonusMalusC"])
    by_policy, by_cell = G.row_fit_statistics(train, model), G.cell_fit_statistics(cells, model)
    assert by_cell.keys() == by_policy.keys()
    assert all(math.isclose(by_cell[k], by_policy[k], rel_tol=1e-9) for k in by_policy)
