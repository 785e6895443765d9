import math

import numpy as np
import pandas as pd

from riskframe.operators.network import _blocks, init_network, loss_and_grad, restored
from riskframe.plans.glm import gamma_glm, poisson_glm, severity_rows


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    # Made-up rows for the check: features, counts and exposures.
    x = rng.normal(size=(30, 4))
    y = rng.poisson(0.5, size=30).astype(float)
    off = np.log(rng.uniform(0.1, 1.0, size=30))
    w = np.ones(30)
    net = init_network(4, (5, 3), seed=2, out_bias=-0.5)
    for kind, yy in (("poisson", y), ("gamma", y + 0.5)):
        _, grads = loss_and_grad(net.layers, x, yy, off, w, kind)
        for k, (wm, b) in enumerate(net.layers):
            for idx in [(0, 0), (wm.shape[0] - 1, wm.shape[1] - 1)]:
                eps = 1e-6
                wm[idx] += eps
                up, _ = loss_and_grad(net.layers, x, yy, off, w, kind)
                wm[idx] -= 2 * eps
                down, _ = loss_and_grad(net.layers, x, yy, off, w, kind)
                wm[idx] += eps
                assert math.isclose(grads[k][0][idx], (up - down) / (2 * eps), rel_tol=1e-4,
                                    abs_tol=1e-6)


def deviance(y, mu):
    return 2 * np.mean(mu - y + np.where(y > 0, y * np.log(np.maximum(y, 1) / mu), 0.0))


def test_training_rows_are_dealt_out_to_all_cores(spark):
    """Made-up rows that arrive in one part."""
    rows = spark.range(0, 40_000, numPartitions=1).selectExpr(
        "array(double(id), 1D) AS x", "1D AS y", "0D AS offset", "1D AS weight", "0D AS valid")
    sizes = [len(r.rest) // 32 for r in _blocks(rows).collect()]
    assert sum(sizes) == 40_000 and len(sizes) >= spark.sparkContext.defaultParallelism
    assert max(sizes) <= 1.1 * 40_000 / spark.sparkContext.defaultParallelism


def test_training_blocks_are_small_and_lossless(spark):
    """Indicators are mostly zeros; all epochs read them, so they must not fill the memory."""
    x = np.zeros((4000, 40))
    x[np.arange(4000), np.arange(4000) % 33] = 1.0
    x[:, 39] = np.random.default_rng(0).integers(0, 80, 4000) / 79
    frame = pd.DataFrame({"x": x.tolist(), "y": 1.0, "offset": np.arange(4000) / 7, "weight": 1.0, "valid": 0.0})
    blocks = _blocks(spark.createDataFrame(frame)).collect()
    assert sum(len(b["x"]) for b in blocks) < x.nbytes / 4
    rest = [np.frombuffer(b["rest"]).reshape(4, -1) for b in blocks]
    got = np.concatenate([np.c_[r[1], restored(b["x"], r.shape[1], b["width"])] for r, b in zip(rest, blocks)])
    assert (got[got[:, 0].argsort()] == np.c_[frame["offset"], x]).all()
