"""Spline bases and smoothers of outcomes against predictions.

Bases are Column expressions (truncated cubic powers), so a basis row is
computed where the data live.  A fit needs only the weighted cross-product
``B'WB`` and ``B'Wy`` of the basis, which is one aggregate of ``k (k + 3) / 2``
sums whatever the row count; the penalised solve and the smoothing-parameter
search (generalised cross-validation) then run on that small matrix.  Local
quadratic smoothing evaluates a bounded grid of points: each row is paired
only with the grid points whose window contains it, and the weighted moments
per point are one aggregate.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.plans.policies import curate_policy_years, prepared_policies
from riskframe.plans.scores import scored_rows
from riskframe.plans.splits import random_split_of
from riskframe.sources import read_table


# --- bases -------------------------------------------------------------------------------

def _cube_plus(x: Column, knot: float) -> Column:
    d = x - F.lit(float(knot))
    return F.when(d > 0, d * d * d).otherwise(F.lit(0.0))


def natural_spline_columns(x: Column, knots: Sequence[float]) -> list[Column]:
    """Natural cubic spline basis (linear beyond the boundary knots), intercept excluded.

    With knots ``k_1 < ... < k_K`` the columns are ``x`` and
    ``d_j(x) - d_{K-1}(x)`` for ``j = 1..K-2``, where
    ``d_j(x) = ((x - k_j)^3_+ - (x - k_K)^3_+) / (k_K - k_j)``.
    """
    k = list(knots)
    last = k[-1]

    def d(j):
        return (_cube_plus(x, k[j]) - _cube_plus(x, last)) / F.lit(float(last - k[j]))

    cols = [x.cast("double")]
    cols += [d(j) - d(len(k) - 2) for j in range(len(k) - 2)]
    return cols


def bspline_columns(x: Column, lo: float, hi: float, segments: int) -> list[Column]:
    """Cubic B-splines on ``segments`` equal intervals of [lo, hi] (``segments + 3`` columns).

    Each is a fourth difference of truncated cubics; values outside [lo, hi]
    are clamped to the range first.
    """
    h = (hi - lo) / segments
    xc = F.least(F.greatest(x.cast("double"), F.lit(lo)), F.lit(hi))
    knots = [lo + (j - 3) * h for j in range(segments + 7)]
    coef = [1, -4, 6, -4, 1]
    cols = []
    for j in range(segments + 3):
        expr = F.lit(0.0)
        for i, c in enumerate(coef):
            expr = expr + F.lit(float(c)) * _cube_plus(xc, knots[j + i])
        cols.append(expr / F.lit(6.0 * h ** 3))
    return cols


def quantile_knots(df: DataFrame, column: str, count: int) -> list[float]:
    probs = [i / (count - 1) for i in range(count)]
    return sorted(set(df.approxQuantile(column, probs, 1e-4)))


def spline_basis_of(current: DataFrame, df_: int = 5) -> DataFrame:
    """Natural cubic spline basis of DrivAge with knots at quantiles (``df_`` columns)."""
    rows = current.filter(F.col("DrivAge").isNotNull())
    knots = quantile_knots(rows, "DrivAge", df_ + 1)
    cols = natural_spline_columns(F.col("DrivAge"), knots)
    return rows.select("IDpol", "DrivAge", *[c.alias(f"ns{i + 1}") for i, c in enumerate(cols)])


def spline_basis(spark: SparkSession, root: str) -> DataFrame:
    return spline_basis_of(curate_policy_years(spark, root))


# --- penalised least squares -------------------------------------------------------------

def cross_products(df: DataFrame, basis: Sequence[Column], y: Column, w: Column,
                   by: str | None = None) -> dict:
    """``B'WB``, ``B'Wy``, ``y'Wy``, ``sum w`` and the row count, per ``by`` group."""
    k = len(basis)
    cols = [w.alias("_w"), y.alias("_y"), *[b.alias(f"_b{i}") for i, b in enumerate(basis)]]
    src = df.select(*([F.col(by)] if by else []), *cols)
    aggs = [F.count(F.lit(1)).alias("n"), F.sum("_w").alias("sw"),
            F.sum(F.col("_w") * F.col("_y") * F.col("_y")).alias("yy")]
    aggs += [F.sum(F.col("_w") * F.col(f"_b{i}") * F.col("_y")).alias(f"by{i}") for i in range(k)]
    aggs += [F.sum(F.col("_w") * F.col(f"_b{i}") * F.col(f"_b{j}")).alias(f"bb{i}_{j}")
             for i in range(k) for j in range(i, k)]
    rows = (src.groupBy(by).agg(*aggs) if by else src.agg(*aggs)).collect()
    out = {}
    for r in rows:
        btb = np.zeros((k, k))
        for i in range(k):
            for j in range(i, k):
                btb[i, j] = btb[j, i] = r[f"bb{i}_{j}"] or 0.0
        bty = np.array([r[f"by{i}"] or 0.0 for i in range(k)])
        out[r[by] if by else None] = (btb, bty, float(r["yy"] or 0.0), float(r["sw"] or 0.0),
                                      int(r["n"]))
    return out


def difference_penalty(k: int, order: int = 2) -> np.ndarray:
    d = np.diff(np.eye(k), n=order, axis=0)
    return d.T @ d


def gcv_fit(btb: np.ndarray, bty: np.ndarray, yy: float, n: int, penalty: np.ndarray,
            lambdas=tuple(10.0 ** np.arange(-4, 7, 0.5))):
    """Penalised weighted least squares with lambda minimising GCV; returns (beta, lambda)."""
    best = None
    for lam in lambdas:
        a = btb + lam * penalty
        try:
            beta = np.linalg.solve(a, bty)
            edf = float(np.trace(np.linalg.solve(a, btb)))
        except np.linalg.LinAlgError:
            continue
        rss = yy - 2 * beta @ bty + beta @ btb @ beta
        gcv = n * rss / max(n - edf, 1e-9) ** 2
        if best is None or gcv < best[0]:
            best = (gcv, beta, lam)
    return best[1], best[2]


def model_scores_scored(spark: SparkSession, root: str) -> DataFrame:
    """Long scored table of the delivered models with the seeded policy split."""
    current = curate_policy_years(spark, root)
    scored = scored_rows(prepared_policies(current), read_table(spark, root, "model_scores"))
    return scored.join(random_split_of(current), "IDpol")


def smoothed_bias_of(scored: DataFrame, segments: int = 20, points: int = 50) -> DataFrame:
    """Per model, a P-spline of the bias ``pred_freq - y / Exposure`` (weight Exposure).

    Cubic B-splines on equal segments between the 1% and 99% quantiles of
    the prediction, a second-difference penalty, and the smoothing weight by
    generalised cross-validation.  One row per model and grid point.
    """
    spark = scored.sparkSession
    models = [r[0] for r in scored.select("model").distinct().orderBy("model").collect()]
    out = []
    for m in models:
        rows = scored.filter(F.col("model") == m)
        lo, hi = rows.approxQuantile("pred_freq", [0.01, 0.99], 1e-4)
        if not hi > lo:
            continue
        basis = bspline_columns(F.col("pred_freq"), lo, hi, segments)
        bias = F.col("pred_freq") - F.col("y") / F.col("Exposure")
        btb, bty, yy, _, n = cross_products(rows, basis, bias, F.col("Exposure"))[None]
        beta, lam = gcv_fit(btb, bty, yy, n, difference_penalty(len(basis)))
        grid = np.linspace(lo, hi, points)
        for x in grid:
            out.append((m, float(x), 0.0, float(lam)))
        grid_df = spark.createDataFrame([(float(x),) for x in grid], "pred_freq double")
        vals = grid_df.select(sum((F.lit(float(b)) * c for b, c in zip(beta, basis)), F.lit(0.0))
                              .alias("v")).collect()
        for i, v in enumerate(vals):
            out[-points + i] = (m, float(grid[i]), float(v["v"]), float(lam))
    return spark.createDataFrame(out, "model string, pred_freq double, bias double, smoothing double")


def smoothed_bias(spark: SparkSession, root: str) -> DataFrame:
    return smoothed_bias_of(model_scores_scored(spark, root))


# --- local quadratic recalibration -------------------------------------------------------

def local_quadratic_grid(train: DataFrame, x: str, y: str, w: str, alpha: float = 0.1,
                         points: int = 100, ranked: DataFrame | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Local quadratic fit of ``y`` on ``x`` (tricube weights) at ``points`` grid values.

    Grid points are quantiles of ``x``; each point's window holds the
    ``alpha`` share of rows nearest in rank (half below, half above), whose
    value range comes from the same quantiles.  A row joins only the grid
    points whose windows contain it, and the weighted moments per point are
    one aggregate; each 3 x 3 system is solved on the driver.  The quantiles
    are approximate and depend on how the rows are laid out; ``ranked`` gives
    the same rows in the layout to use for them.
    """
    spark = train.sparkSession
    probs = np.linspace(0.0, 1.0, points)
    qs = (train if ranked is None else ranked).approxQuantile(x, sorted(set(np.clip(np.concatenate(
        [probs, probs - alpha / 2, probs + alpha / 2]), 0.0, 1.0).tolist())), 1e-4)
    qmap = dict(zip(sorted(set(np.clip(np.concatenate(
        [probs, probs - alpha / 2, probs + alpha / 2]), 0.0, 1.0).tolist())), qs))
    grid = []
    for p in probs:
        x0 = qmap[float(np.clip(p, 0, 1))]
        lo = qmap[float(np.clip(p - alpha / 2, 0, 1))]
        hi = qmap[float(np.clip(p + alpha / 2, 0, 1))]
        h = max(x0 - lo, hi - x0, 1e-12) * 1.000001
        grid.append((len(grid), float(x0), float(h)))
    g = spark.createDataFrame(grid, "_g int, _x0 double, _h double")
    lo_all = min(x0 - h for _, x0, h in grid)
    hi_all = max(x0 + h for _, x0, h in grid)
    # Rows meet grid points through an equi-join on coarse buckets of x.
    width = max(min(h for _, _, h in grid), (hi_all - lo_all) / 1000.0)
    g_b = g.select("*", F.explode(F.sequence(F.floor((F.col("_x0") - F.col("_h")) / width).cast("long"),
                                             F.floor((F.col("_x0") + F.col("_h")) / width).cast("long")))
                   .alias("_bk"))
    r = train.select(F.col(x).alias("_x"), F.col(y).alias("_y"), F.col(w).alias("_wt"),
                     F.floor(F.col(x) / width).cast("long").alias("_bk"))
    j = r.join(F.broadcast(g_b), "_bk")
    u = (F.col("_x") - F.col("_x0")) / F.col("_h")
    tri = F.when(F.abs(u) < 1, F.pow(1 - F.pow(F.abs(u), 3), 3)).otherwise(0.0) * F.col("_wt")
    d = F.col("_x") - F.col("_x0")
    mom = j.filter(F.abs(u) < 1).groupBy("_g").agg(
        *[F.sum(tri * F.pow(d, k)).alias(f"s{k}") for k in range(5)],
        *[F.sum(tri * F.col("_y") * F.pow(d, k)).alias(f"t{k}") for k in range(3)]).collect()
    xs = np.array([x0 for _, x0, _ in grid])
    ys = np.full(points, np.nan)
    for m in mom:
        s = [m[f"s{k}"] for k in range(5)]
        t = np.array([m[f"t{k}"] for k in range(3)])
        a = np.array([[s[0], s[1], s[2]], [s[1], s[2], s[3]], [s[2], s[3], s[4]]])
        try:
            ys[m["_g"]] = np.linalg.solve(a, t)[0]
        except np.linalg.LinAlgError:
            ys[m["_g"]] = t[0] / s[0] if s[0] else np.nan
    ok = ~np.isnan(ys)
    return xs[ok], ys[ok]


def interpolate(x: Column, xs: np.ndarray, ys: np.ndarray) -> Column:
    """Piecewise-linear interpolation through the points, constant beyond the ends."""
    expr = F.lit(float(ys[-1]))
    for i in range(len(xs) - 1, 0, -1):
        x0, x1, y0, y1 = xs[i - 1], xs[i], ys[i - 1], ys[i]
        slope = (y1 - y0) / (x1 - x0) if x1 > x0 else 0.0
        expr = F.when(x <= F.lit(float(x1)), F.lit(float(y0)) + F.lit(float(slope)) * (x - F.lit(float(x0)))) \
            .otherwise(expr)
    return F.when(x <= F.lit(float(xs[0])), F.lit(float(ys[0]))).otherwise(expr)


def recalibrate_of(scored: DataFrame, alpha: float = 0.1, points: int = 100,
                   ranked: DataFrame | None = None) -> DataFrame:
    """Per model, the local quadratic smooth of observed frequency on predicted frequency.

    Fitted on training policies (exposure-weighted), then applied to every
    policy by interpolation on the fitted grid.  ``ranked`` holds the same rows
    in the layout from which the grid's quantiles are taken.
    """
    # Every model reads the joined rows several times; only a few columns are kept for that.
    scored = scored.select("IDpol", "model", "split", "pred_freq", "y", "Exposure").persist()
    models = [r[0] for r in scored.select("model").distinct().orderBy("model").collect()]
    out = None
    for m in models:
        rows = scored.filter(F.col("model") == m).withColumn("_f", F.col("y") / F.col("Exposure"))
        own = None if ranked is None else ranked.filter((F.col("model") == m) & (F.col("split") == "train"))
        xs, ys = local_quadratic_grid(rows.filter(F.col("split") == "train"), "pred_freq", "_f",
                                      "Exposure", alpha, points, own)
        part = rows.select("IDpol", "model", "split", "pred_freq",
                           interpolate(F.col("pred_freq"), xs, ys).alias("recalibrated"))
        out = part if out is None else out.unionByName(part)
    return out


def recalibrate(spark: SparkSession, root: str) -> DataFrame:
    scored = model_scores_scored(spark, root)
    return recalibrate_of(scored, ranked=scored)


# --- additive correction of the frequency GLM --------------------------------------------

def _block_diag(*mats: np.ndarray) -> np.ndarray:
    n = sum(m.shape[0] for m in mats)
    out = np.zeros((n, n))
    i = 0
    for m in mats:
        k = m.shape[0]
        out[i:i + k, i:i + k] = m
        i += k
    return out


def poisson_gam_of(rows: DataFrame, model, segments: int = 10, max_iter: int = 12,
                   tol: float = 1e-6) -> DataFrame:
    """GLM prediction times ``exp(f1(DrivAge) + f2(BonusMalusC))`` with P-spline ``f``.

    Training policies are summed to cells of (DrivAge, BonusMalusC) with
    their claims and GLM expected claims; penalised IRLS on the cells (one
    ``B'WB`` aggregate per iteration, second-difference penalties, smoothing
    weight by GCV) fits the correction.  The second basis drops its first
    column so the two smooths do not share a constant.
    """
    mu_glm = F.col("Exposure") * F.exp(model.log_rate())
    scored = rows.withColumn("mu_glm", mu_glm)
    train = scored.filter(F.col("split") == "train")
    cells = train.groupBy("DrivAge", "BonusMalusC").agg(
        F.sum("ClaimNb").cast("double").alias("y"), F.sum("mu_glm").alias("m")).persist()
    b = cells.agg(F.min("DrivAge"), F.max("DrivAge"), F.min("BonusMalusC"),
                  F.max("BonusMalusC")).first()
    lo1, hi1, lo2, hi2 = (float(v) for v in b)

    def basis():
        b1 = bspline_columns(F.col("DrivAge"), lo1, hi1, segments)
        b2 = bspline_columns(F.col("BonusMalusC"), lo2, hi2, segments)[1:]
        return b1, b2

    b1, b2 = basis()
    # The basis is evaluated once per cell; iterations only read its columns.
    cells_b = cells.select("y", "m", *[c.alias(f"_b{i}") for i, c in enumerate(b1 + b2)]).persist()
    cols = [F.col(f"_b{i}") for i in range(len(b1) + len(b2))]
    penalty = _block_diag(difference_penalty(len(b1)), difference_penalty(len(b2))) \
        + 1e-9 * np.eye(len(cols))
    from riskframe.operators.newton import partition_sums
    names = ["y", "m"] + [f"_b{i}" for i in range(len(cols))]
    k = len(cols)
    beta = np.zeros(k)

    def irls_sums(c, beta_now):
        x = np.column_stack([c[f"_b{i}"] for i in range(k)])
        eta = x @ beta_now
        mu = c["m"] * np.exp(eta)
        z = eta + (c["y"] - mu) / mu
        return np.concatenate([[len(z), np.sum(mu * z * z)], x.T @ (mu * z),
                               (x.T @ (x * mu[:, None])).ravel()])

    for _ in range(max_iter):
        v = partition_sums(cells_b, names, lambda c, b=beta: irls_sums(c, b), 2 + k + k * k)
        n, zz, bty, btb = int(v[0]), v[1], v[2:2 + k], v[2 + k:].reshape(k, k)
        new, _ = gcv_fit(btb, bty, zz, n, penalty)
        moved = float(np.max(np.abs(new - beta)))
        beta = new
        if moved < tol:
            break
    cells_b.unpersist()
    cells.unpersist()
    correction = F.exp(sum((F.lit(float(v)) * c for v, c in zip(beta, b1 + b2)), F.lit(0.0)))
    return scored.select("IDpol", "split", "DrivAge", "BonusMalusC", "mu_glm",
                         (F.col("mu_glm") * correction).alias("mu"))


def poisson_gam(spark: SparkSession, root: str) -> DataFrame:
    from riskframe.plans.glm import fitted_frequency_glm
    rows, model = fitted_frequency_glm(spark, root)
    return poisson_gam_of(rows, model)


