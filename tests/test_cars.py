import itertools

import numpy as np
import pytest

from riskframe.plans import cars as C
from tests.oracle import check_query


def test_pearson_matches_sql(spark, root_odd):
    check_query(spark, root_odd, C.pearson_matrix, C.PEARSON_MATRIX_SQL, ["a", "b"])


@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
def test_neighbour_graph_matches_brute_force(spark, root_odd, root_small, scale):
    import os
    root = root_odd if scale == "odd" else os.path.join(os.path.dirname(root_small), "sf0.1")
    check_query(spark, root, C.neighbour_graph, C.NEIGHBOUR_GRAPH_SQL, ["car_id", "rank"],
                rtol=1e-9, atol=1e-9)


@pytest.fixture(scope="module")
def cars(spark, root_small):
    rows = C.standardized_cars(spark, root_small)
    pdf = rows.toPandas().sort_values("car_id")
    return rows, pdf, pdf[C.CAR_FEATURES].to_numpy(float)


def test_pca_matches_numpy(spark, cars):
    rows, pdf, x = cars
    out = C.car_pca_of(rows).toPandas()
    vals, vecs = np.linalg.eigh(x.T @ x / len(x))
    order = np.argsort(-vals)
    vals, vecs = vals[order], vecs[:, order]
    load = out[out.kind == "loading"].pivot(index="feature", columns="component", values="value")
    load = load.loc[C.CAR_FEATURES].to_numpy()
    for j in range(5):
        v = vecs[:, j] * np.sign(vecs[np.argmax(np.abs(vecs[:, j])), j])
        assert np.allclose(load[:, j], v, atol=1e-8)
    share = out[out.kind == "variance"].sort_values("component").value.to_numpy()
    assert np.allclose(share, vals / vals.sum())
    scores = out[out.kind == "score"].pivot(index="car_id", columns="component", values="value")
    assert np.allclose(scores.loc[pdf.car_id].to_numpy(), x @ load, atol=1e-8)


def test_reconstruction_error_matches_numpy(spark, cars):
    rows, _, x = cars
    got = C.reconstruction_error_of(rows).toPandas().sort_values("q").error.to_numpy()
    u, s, vt = np.linalg.svd(x, full_matrices=False)
    for q in range(6):
        xq = (u[:, :q] * s[:q]) @ vt[:q]
        assert np.isclose(got[q], np.sqrt(((x - xq) ** 2).sum() / len(x)), atol=1e-9)


def _wss(x, labels):
    return sum(((x[labels == c] - x[labels == c].mean(0)) ** 2).sum() for c in np.unique(labels))


def _numpy_kmeans(x, k, seed):
    rng = np.random.default_rng(seed)
    c = x[rng.choice(len(x), k, replace=False)]
    for _ in range(500):
        lab = np.argmin(((x[:, None] - c[None]) ** 2).sum(-1), 1)
        new = np.array([x[lab == j].mean(0) if (lab == j).any() else c[j] for j in range(k)])
        if np.allclose(new, c):
            break
        c = new
    return _wss(x, lab)


def test_kmeans_is_a_fixed_point_near_the_best_of_ten(spark, cars):
    rows, pdf, x = cars
    got = C.car_kmeans_job(rows).toPandas().set_index("car_id").loc[pdf.car_id].cluster.to_numpy()
    centres = np.array([x[got == j].mean(0) for j in np.unique(got)])
    nearest = np.argmin(((x[:, None] - centres[None]) ** 2).sum(-1), 1)
    assert (np.unique(got)[nearest] == got).all()
    best = min(_numpy_kmeans(x, 4, s) for s in range(10))
    assert _wss(x, got) <= best * 1.02


def test_kmeans_path_is_non_increasing_and_exact_at_one(spark, cars):
    rows, _, x = cars
    path = C.kmeans_path_of(rows).toPandas().sort_values("k")
    assert list(path.k) == list(range(1, 11))
    assert np.isclose(path.wss.iloc[0], ((x - x.mean(0)) ** 2).sum())
    w = path.wss.to_numpy()
    assert (w[1:] <= w[:-1] * (1 + 1e-9)).all()


def test_kmedoids_within_five_percent_of_exact_optimum(spark, cars):
    rows, pdf, x = cars
    got = C.kmedoids_of(rows).toPandas().set_index("car_id").loc[pdf.car_id]
    ids = pdf.car_id.to_numpy()
    d = np.abs(x[:, None, :] - x[None, :, :]).sum(-1)
    med_idx = {m: int(np.where(ids == m)[0][0]) for m in got.medoid_id.unique()}
    cols = sorted(med_idx.values())
    # Each car sits with its nearest medoid (ties to the smaller medoid id).
    for i, m in enumerate(got.medoid_id):
        dist = {ids[j]: d[i, j] for j in cols}
        best = min(dist.values())
        assert m == min(k for k, v in dist.items() if v == best)
    cost = d[:, cols].min(1).sum()
    exact = min(d[:, list(c)].min(1).sum() for c in itertools.combinations(range(len(x)), 4))
    assert cost <= exact * 1.05


def test_mixture_and_map_cover_every_car(spark, cars):
    rows, pdf, _ = cars
    g = C.gaussian_mixture_of(rows).toPandas()
    assert sorted(g.car_id) == sorted(pdf.car_id)
    assert ((g.probability > 0) & (g.probability <= 1 + 1e-12)).all()
    m = C.self_organising_map_of(rows, epochs=10).toPandas()
    assert sorted(m.car_id) == sorted(pdf.car_id)
    assert m.groupby("unit").size().to_dict() == m.groupby("unit").unit_count.first().to_dict()
