import numpy as np
from pyspark.sql import functions as F

from riskframe.plans import smoothing as S


def test_local_quadratic_recovers_a_quadratic(spark):
    xs = np.linspace(0.0, 1.0, 2001)
    df = spark.createDataFrame([(float(x), float(2 + 3 * x + x * x), 1.0) for x in xs],
                               "x double, y double, w double")
    gx, gy = S.local_quadratic_grid(df, "x", "y", "w", alpha=0.1, points=25)
    assert len(gx) >= 20
    assert np.allclose(gy, 2 + 3 * gx + gx * gx, atol=1e-8)


def test_natural_spline_basis_formula(spark):
    knots = [18.0, 30.0, 45.0, 60.0, 90.0]
    ages = [18, 25, 44, 61, 90, 95]
    df = spark.createDataFrame([(a,) for a in ages], "a int")
    got = np.array(df.select(*S.natural_spline_columns(F.col("a"), knots)).collect(), dtype=float)

    def d(x, j):
        return (max(x - knots[j], 0) ** 3 - max(x - knots[-1], 0) ** 3) / (knots[-1] - knots[j])

    want = np.array([[x] + [d(x, j) - d(x, len(knots) - 2) for j in range(len(knots) - 2)]
                     for x in ages], dtype=float)
    assert np.allclose(got, want)
    # Linear beyond the last knot: equal steps from 90 to 95 per unit.
    assert got.shape == (6, 4)


def test_penalised_spline_reproduces_a_line(spark):
    xs = np.linspace(0.0, 10.0, 500)
    df = spark.createDataFrame([(float(x), float(1.5 - 0.2 * x)) for x in xs], "x double, y double")
    basis = S.bspline_columns(F.col("x"), 0.0, 10.0, 10)
    btb, bty, yy, _, n = S.cross_products(df, basis, F.col("y"), F.lit(1.0))[None]
    beta, _ = S.gcv_fit(btb, bty, yy, n, S.difference_penalty(len(basis)))
    fit = np.array(df.select(sum((F.lit(float(b)) * c for b, c in zip(beta, basis)), F.lit(0.0)))
                   .collect(), dtype=float)[:, 0]
    assert np.allclose(fit, 1.5 - 0.2 * xs, atol=1e-6)


def test_recalibrate_covers_every_scored_policy(spark, root_small):
    scored = S.model_scores_scored(spark, root_small)
    got = S.recalibrate_of(scored, points=30)
    assert got.count() == scored.count()
    assert got.filter(F.col("recalibrated").isNull()).count() == 0


def test_poisson_gam_balances_training_cells(spark, root_tiny):
    from riskframe.plans.glm import fitted_frequency_glm
    rows, model = fitted_frequency_glm(spark, root_tiny)
    out = S.poisson_gam_of(rows, model, max_iter=12, tol=1e-9)
    t = out.join(rows.select("IDpol", "ClaimNb"), "IDpol").filter(F.col("split") == "train") \
        .agg(F.sum("mu").alias("m"), F.sum("ClaimNb").alias("y")).first()
    # The B-spline bases sum to one, so the score equations balance the training totals.
    assert abs(t["m"] / t["y"] - 1) < 1e-3


def test_recalibration_reads_its_input_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def seen(x):
        read.add(1)
        return x

    # Made-up predictions of two models.
    scored = spark.createDataFrame(
        [(i, m, "train" if i % 5 else "test", 0.05 + i / 1000, float(i % 10 == 0), 1.0) for i in range(400) for m in "ab"],
        "IDpol long, model string, split string, pred_freq double, y double, Exposure double") \
        .withColumn("pred_freq", seen("pred_freq"))
    assert S.recalibrate_of(scored).toPandas().recalibrated.notna().sum() == 800
    assert read.value == 800
