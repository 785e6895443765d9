import numpy as np
import pytest

from riskframe.operators.network import init_network
from riskframe.plans import attention as A
from riskframe.plans.glm import gamma_glm


@pytest.fixture(scope="module")
def claims(spark, root_small):
    return A.attention_claims(spark, root_small).persist()


@pytest.fixture(scope="module")
def model(claims):
    return A.fit_local_model(claims)


@pytest.fixture(scope="module")
def table(claims, model):
    return A.attentions_of(claims, model).toPandas()


def test_contributions_add_up_and_predictions_meet_the_glm(spark, root_small, claims, model, table):
    by_claim = table.groupby("ClaimNumber").agg(total=("contribution", "sum"), mu=("mu", "first"))
    assert np.allclose(np.log(by_claim.mu) - model.theta[0], by_claim.total, atol=1e-6)
    y = claims.filter("split = 'test'").select("ClaimNumber", "y").toPandas().set_index("ClaimNumber").y
    glm = gamma_glm(spark, root_small).toPandas().set_index("ClaimNumber").mu
    loss = lambda mu: np.mean(2 * (y / mu - 1 - np.log(y / mu)))
    assert loss(by_claim.mu[y.index]) <= 1.02 * loss(glm[y.index])


def made_up_network(inputs, outputs=1):
    rng = np.random.default_rng(4)
    net = init_network(inputs, (5, 3), 1, outputs=outputs)
    return net, rng, net.flat() + rng.normal(scale=0.1, size=len(net.flat()))


def slope_by_differences(value, theta, places):
    for i in places:
        up, down = theta.copy(), theta.copy()
        up[i], down[i] = up[i] + 1e-6, down[i] - 1e-6
        yield i, (value(up) - value(down)) / 2e-6


def test_local_gradients_match_finite_differences():
    net, rng, flat = made_up_network(4, 4)
    x, y = rng.normal(size=(25, 4)), rng.gamma(2.0, size=25)
    theta = np.append(0.3, flat)
    model = A.LocalModel(theta, tuple(net.shapes()))
    got = model.loss(theta, x, y, np.zeros(25), np.ones(25))[1]
    for i, want in slope_by_differences(lambda t: model.loss(t, x, y, np.zeros(25), np.ones(25))[0], theta, range(len(theta))):
        assert np.isclose(got[i], want, rtol=1e-4, atol=1e-5)
    slopes = model.slopes(x)
    for k in range(4):
        near = x.copy()
        near[:, k] += 1e-6
        assert np.allclose(slopes[:, :, k], (model.attentions(near) - model.attentions(x)) / 1e-6, atol=1e-4)


def test_contributions_by_value_equal_the_claims_own(claims, model, table):
    got = A.attention_contributions_of(A.attentions_of(claims, model)).toPandas()
    assert (got.groupby("feature").claims.sum() == claims.count()).all()
    total = (got.claims * got.mean_contribution).sum()
    assert np.isclose(total, table.contribution.sum(), rtol=1e-6)
    want = table.assign(bin=np.floor(table.x * 2) / 2).groupby(["feature", "bin"]).attention.mean()
    assert np.allclose(got.set_index(["feature", "bin"]).mean_attention.loc[want.index], want)


def test_selection_uses_the_noise_band(claims, model, table):
    got = A.attention_selection_of(A.attentions_of(claims, model)).toPandas().set_index("feature")
    spread = table.groupby("feature").attention.std()
    band = spread[A.CONTROLS].mean() * A.NOISE_WIDTH
    inside = (table.attention.abs() <= band).groupby(table.feature).mean()
    assert np.allclose(got.band, band) and np.allclose(got.inside_share, inside[got.index])
    assert (got["drop"] == (got.inside_share >= 0.9)).all()


def test_interactions_are_mean_slopes(claims, model):
    got = A.attention_interactions_of(claims, model).toPandas()
    x = np.stack(claims.toPandas().x)
    slopes = model.slopes(x)
    own = got[(got.feature == A.FEATURES[0]) & (got.other == A.FEATURES[1])]
    for row in own.itertuples():
        at = np.floor(x[:, 0] * 2) / 2 == row.bin
        assert at.sum() == row.claims and np.isclose(slopes[at, 0, 1].mean(), row.slope)


def test_interactions_do_not_depend_on_the_slices(claims, model, monkeypatch):
    keys = ["feature", "other", "bin"]
    whole = A.attention_interactions_of(claims, model).toPandas().set_index(keys)
    monkeypatch.setattr(A, "SLICE_CLAIMS", 7)
    sliced = A.attention_interactions_of(claims, model).toPandas().set_index(keys).loc[whole.index]
    assert (sliced.claims == whole.claims).all() and np.allclose(sliced.slope, whole.slope)
