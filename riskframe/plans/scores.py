"""Assessment of delivered frequency models against observed claims.

The scored table is long: one row per (model, policy) with the capped claim
count ``y``, exposure, ``pred_freq`` and ``mu = pred_freq * Exposure``.  Every
metric is an aggregate over it grouped by model, so it needs one shuffle of
the join and partial aggregation before the final exchange.  Ranking metrics
(Gini, ROC, Lorenz curves) use range-partitioned running sums instead of a
single-task window; ROC statistics first collapse rows to distinct scores.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.ml.regression import IsotonicRegression
from pyspark.ml.feature import VectorAssembler

from riskframe.functions.columns import poisson_unit_deviance, xlogy_over
from riskframe.functions.distributions import t_two_sided_udf
from riskframe.operators.ordered import exact_quantiles, running_sums
from riskframe.plans.policies import CURRENT_POLICIES_SQL, curate_policy_years, prepared_policies
from riskframe.session import run_folder
from riskframe.sources import read_table

Z_975 = 1.959964  # two-sided 95% normal quantile


def scored_rows(prepared: DataFrame, scores: DataFrame, drop_nonpositive: bool = True,
                drop_zero_exposure: bool = True) -> DataFrame:
    """Long scored table: model, IDpol, y, Exposure, pred_freq, mu and the factors."""
    s = scores.filter(F.col("pred_freq").isNotNull())
    if drop_nonpositive:
        s = s.filter(F.col("pred_freq") > 0)
    p = prepared.select("IDpol", F.col("ClaimNb").alias("y"), "Exposure", "Region", "DrivAge",
                        "BonusMalus", "VehBrand")
    if drop_zero_exposure:
        p = p.filter(F.col("Exposure") != 0)
    j = s.join(p, "IDpol")
    return j.withColumn("mu", F.col("pred_freq") * F.col("Exposure"))


def load_scored(spark: SparkSession, root: str, **kw) -> DataFrame:
    prepared = prepared_policies(curate_policy_years(spark, root))
    return scored_rows(prepared, read_table(spark, root, "model_scores"), **kw)


# --- deviances ---------------------------------------------------------------------------

def poisson_deviance_of(scored: DataFrame) -> DataFrame:
    d = scored.withColumn("_d", poisson_unit_deviance("y", "mu"))
    g = d.groupBy("model", "Region").agg(F.count(F.lit(1)).alias("n"), F.sum("_d").alias("_s"))
    total = g.groupBy("model").agg(F.sum("n").alias("n"), F.sum("_s").alias("_s")) \
        .withColumn("Region", F.lit(None).cast("string"))
    both = g.unionByName(total)
    return both.select("model", "Region", F.col("n").cast("long"),
                       (F.col("_s") / F.col("n")).alias("deviance"),
                       (F.lit(100.0) * F.col("_s") / F.col("n")).alias("deviance_x100"))


def poisson_deviance(spark: SparkSession, root: str) -> DataFrame:
    return poisson_deviance_of(load_scored(spark, root))


def occurrence_probability(mu="mu") -> F.Column:
    return F.lit(1.0) - F.exp(-F.col(mu))


def bernoulli_deviance_of(scored: DataFrame) -> DataFrame:
    y = (F.col("y") > 0).cast("double")
    p = occurrence_probability()
    unit = F.when(p == y, F.lit(0.0)).otherwise(
        F.lit(-2.0) * F.when(y == 1.0, F.ln(p)).otherwise(F.ln(F.lit(1.0) - p)))
    return scored.groupBy("model").agg(F.count(F.lit(1)).cast("long").alias("n"),
                                       F.avg(unit).alias("deviance"))


def bernoulli_deviance(spark: SparkSession, root: str) -> DataFrame:
    return bernoulli_deviance_of(load_scored(spark, root))


def deviance_skill_of(scored: DataFrame) -> DataFrame:
    w = Window.partitionBy("model")
    lam = scored.groupBy("model").agg((F.sum("y") / F.sum("Exposure")).alias("_lam"))
    j = scored.join(F.broadcast(lam), "model")
    g = j.groupBy("model").agg(
        F.avg(poisson_unit_deviance("y", "mu")).alias("d_model"),
        F.avg(poisson_unit_deviance("y", F.col("_lam") * F.col("Exposure"))).alias("d_null"))
    return g.withColumn("skill", F.when(F.col("d_null") != 0,
                                        F.lit(1.0) - F.col("d_model") / F.col("d_null")))


def deviance_skill(spark: SparkSession, root: str) -> DataFrame:
    return deviance_skill_of(load_scored(spark, root))


def _t_test(agg: DataFrame) -> DataFrame:
    """Add se and p_value from n, bias and the sample deviation ``_sd`` of b."""
    se = F.col("_sd") / F.sqrt(F.col("n").cast("double"))
    ok = (F.col("n") >= 2) & (F.col("_sd").isNotNull()) & (F.col("_sd") > 0)
    out = agg.withColumn("se", F.when(ok, se))
    p = t_two_sided_udf(F.col("bias") / F.col("se"), (F.col("n") - 1).cast("double"))
    return out.withColumn("p_value", F.when(F.col("se").isNotNull(), p))


def bias_test_of(scored: DataFrame) -> DataFrame:
    b = F.col("mu") - F.col("y")
    agg = scored.groupBy("model").agg(F.count(F.lit(1)).cast("long").alias("n"),
                                      F.avg(b).alias("bias"), F.stddev_samp(b).alias("_sd"))
    return _t_test(agg).select("model", "n", "bias", "se", "p_value")


def bias_test(spark: SparkSession, root: str) -> DataFrame:
    return bias_test_of(load_scored(spark, root))


def balance_correction_of(scored: DataFrame) -> DataFrame:
    f = scored.groupBy("model").agg((F.sum("y") / F.sum("mu")).alias("factor"))
    return scored.join(F.broadcast(f), "model").select(
        "model", "IDpol", (F.col("pred_freq") * F.col("factor")).alias("pred_balanced"), "factor")


def balance_correction(spark: SparkSession, root: str) -> DataFrame:
    return balance_correction_of(load_scored(spark, root))


AVE_FACTORS = ["DrivAge", "BonusMalus", "Region", "VehBrand"]


def actual_vs_expected_of(scored: DataFrame, factors=AVE_FACTORS) -> DataFrame:
    stack = F.explode(F.array(*[F.struct(F.lit(f).alias("factor"),
                                         F.col(f).cast("string").alias("level"))
                                for f in factors]))
    long = scored.select("model", "y", "Exposure", "mu", stack.alias("_s")) \
        .select("model", "y", "Exposure", "mu", "_s.factor", "_s.level")
    g = long.groupBy("model", "factor", "level").agg(
        F.sum("Exposure").alias("exposure"), F.sum("y").alias("_y"), F.sum("mu").alias("_mu"))
    pos = F.col("exposure") != 0
    return g.select("model", "factor", "level", "exposure",
                    F.when(pos, F.col("_y") / F.col("exposure")).alias("observed"),
                    F.when(pos, F.col("_mu") / F.col("exposure")).alias("predicted"))


def actual_vs_expected(spark: SparkSession, root: str) -> DataFrame:
    return actual_vs_expected_of(load_scored(spark, root, drop_nonpositive=False,
                                             drop_zero_exposure=False))


# --- ranking -----------------------------------------------------------------------------

def gini_of(scored: DataFrame) -> DataFrame:
    """Gini of y ranked by pred_freq descending (ties by IDpol), and the perfect Gini."""
    model_rank = running_sums(scored.select("model", "IDpol", "pred_freq", "y"), ["model"],
                              [F.desc("pred_freq"), F.asc("IDpol")], ["y"])
    perfect_rank = running_sums(scored.select("model", "IDpol", "y"), ["model"],
                                [F.desc("y"), F.asc("IDpol")], ["y"])

    def g(ranked, name):
        a = ranked.groupBy("model").agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("_sy"),
                                        F.sum("cum_y").alias("_sc"))
        return a.select("model", "n", F.when(
            F.col("_sy") != 0,
            (F.col("_sc") / F.col("_sy") - (F.col("n") + 1) / 2.0) / F.col("n")).alias(name))

    out = g(model_rank, "gini").join(g(perfect_rank, "gini_perfect").drop("n"), "model")
    return out.withColumn("normalized", F.when(
        (F.col("gini_perfect").isNotNull()) & (F.col("gini_perfect") != 0),
        F.col("gini") / F.col("gini_perfect"))).select(
        "model", F.col("n").cast("long"), "gini", "gini_perfect", "normalized")


def normalized_gini(spark: SparkSession, root: str) -> DataFrame:
    return gini_of(load_scored(spark, root))


def compare_models_of(scored: DataFrame) -> DataFrame:
    base = scored.groupBy("model").agg(
        F.count(F.lit(1)).cast("long").alias("n"), F.avg("mu").alias("mean_mu"),
        F.avg("y").alias("mean_y"),
        F.avg(poisson_unit_deviance("y", "mu")).alias("poisson_dev"),
        F.avg(F.col("mu") - F.col("y")).alias("bias"))
    g = gini_of(scored).select("model", F.col("normalized").alias("gini"))
    return base.join(g, "model", "left")


def compare_models_report(spark: SparkSession, root: str) -> DataFrame:
    scored = load_scored(spark, root, drop_nonpositive=False)
    return compare_models_of(scored)


def compare_models_report_job(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    compare_models_report(spark, root).write.mode("overwrite").parquet(f"{out_dir}/model_comparison")
    return spark.read.parquet(f"{out_dir}/model_comparison")


def publish_model_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Write the comparison of all scored models to a new folder and return it."""
    return compare_models_report_job(spark, root, run_folder(spark, "model-comparison"))


def lorenz_cap_of(scored: DataFrame, points: int = 100) -> DataFrame:
    ranked = running_sums(scored.select("model", "IDpol", "mu", "y"), ["model"],
                          [F.desc("mu"), F.asc("IDpol")], ["mu", "y"])
    tot = scored.groupBy("model").agg(F.count(F.lit(1)).alias("n"), F.sum("mu").alias("_tmu"),
                                      F.sum("y").alias("_ty"))
    ks = tot.select("model", "n", "_tmu", "_ty", F.explode(F.sequence(F.lit(0), F.lit(points)))
                    .alias("k"))
    ks = ks.withColumn("_m", F.expr(f"CAST((k * n + {points - 1}) DIV {points} AS BIGINT)"))
    at = ranked.select("model", F.col("_pos").alias("_m"), "cum_mu", "cum_y")
    j = ks.join(at, ["model", "_m"], "left")
    pts = j.select("model", "k",
                   F.when(F.col("_m") == 0, 0.0).otherwise(F.col("cum_mu") / F.col("_tmu"))
                   .alias("pred_share"),
                   F.when(F.col("_m") == 0, 0.0).otherwise(F.col("cum_y") / F.col("_ty"))
                   .alias("claim_share"))
    w = Window.partitionBy("model").orderBy("k")
    d = F.col("claim_share") - F.col("pred_share")
    pts = pts.withColumn("_trap", (d + F.lag(d).over(w)) / 2.0 / points)
    area = pts.groupBy("model").agg(F.sum("_trap").alias("area"))
    return pts.drop("_trap").join(area, "model")


def lorenz_cap_curves(spark: SparkSession, root: str) -> DataFrame:
    return lorenz_cap_of(load_scored(spark, root))


def score_counts(scored: DataFrame, score="pred_freq") -> DataFrame:
    """Positives and negatives per (model, distinct score), with running counts from the top."""
    c = scored.groupBy("model", F.col(score).alias("s")).agg(
        F.sum((F.col("y") > 0).cast("long")).cast("double").alias("pos"),
        F.sum((F.col("y") <= 0).cast("long")).cast("double").alias("neg"))
    ranked = running_sums(c, ["model"], [F.desc("s")], ["pos", "neg"])
    tot = ranked.groupBy("model").agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return ranked.join(F.broadcast(tot), "model")


def _auc_terms(counts: DataFrame) -> DataFrame:
    above_pos = F.col("cum_pos") - F.col("pos")
    return counts.groupBy("model").agg(
        F.first("P").alias("P"), F.first("N").alias("N"),
        F.sum(F.col("neg") * (above_pos + 0.5 * F.col("pos"))).alias("_auc_num"),
        F.sum(F.col("neg") * above_pos).alias("_conc"),
        F.sum(F.col("pos") * (F.col("cum_neg") - F.col("neg"))).alias("_disc"))


def roc_auc_of(scored: DataFrame) -> DataFrame:
    counts = score_counts(scored)
    a = _auc_terms(counts).select(
        "model", F.when((F.col("P") > 0) & (F.col("N") > 0),
                        F.col("_auc_num") / (F.col("P") * F.col("N"))).alias("auc"))
    a = a.withColumn("gini", F.lit(2.0) * F.col("auc") - F.lit(1.0))
    pts = counts.select("model", F.col("s").alias("threshold"),
                        F.try_divide("cum_pos", "P").alias("tpr"),
                        F.try_divide("cum_neg", "N").alias("fpr"))
    origin = counts.select("model").distinct().select(
        "model", F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("tpr"),
        F.lit(0.0).alias("fpr"))
    return pts.unionByName(origin).join(a, "model")


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    return roc_auc_of(load_scored(spark, root))


def somers_d_of(scored: DataFrame) -> DataFrame:
    t = _auc_terms(score_counts(scored))
    pairs = F.col("P") * F.col("N")
    return t.select("model", pairs.cast("long").alias("pairs"),
                    F.when(pairs > 0, (F.col("_conc") - F.col("_disc")) / pairs).alias("somers_d"))


def somers_d(spark: SparkSession, root: str) -> DataFrame:
    return somers_d_of(load_scored(spark, root))


def roc_uncertainty_of(scored: DataFrame) -> DataFrame:
    """AUC with a DeLong interval and the Youden threshold, from distinct-score counts."""
    c = score_counts(scored)
    above_pos = F.col("cum_pos") - F.col("pos")
    below_neg = F.col("N") - F.col("cum_neg")
    v10 = (below_neg + 0.5 * F.col("neg")) / F.col("N")   # per positive at this score
    v01 = (above_pos + 0.5 * F.col("pos")) / F.col("P")   # per negative at this score
    a = c.groupBy("model").agg(
        F.first("P").alias("P"), F.first("N").alias("N"),
        F.sum(F.col("pos") * v10).alias("_s10"), F.sum(F.col("pos") * v10 * v10).alias("_q10"),
        F.sum(F.col("neg") * v01).alias("_s01"), F.sum(F.col("neg") * v01 * v01).alias("_q01"))
    auc = F.col("_s10") / F.col("P")
    var10 = (F.col("_q10") - F.col("_s10") * F.col("_s10") / F.col("P")) / (F.col("P") - 1)
    var01 = (F.col("_q01") - F.col("_s01") * F.col("_s01") / F.col("N")) / (F.col("N") - 1)
    se = F.sqrt(var10 / F.col("P") + var01 / F.col("N"))
    a = a.select("model", F.when((F.col("P") > 0) & (F.col("N") > 0), auc).alias("auc"),
                 F.when((F.col("P") > 1) & (F.col("N") > 1), se).alias("_se"))
    youden = c.select("model", "s", (F.try_divide("cum_pos", "P") - F.try_divide("cum_neg", "N"))
                      .alias("j")) \
        .groupBy("model").agg(F.max(F.struct("j", "s")).alias("_b"))
    return a.join(youden, "model").select(
        "model", "auc", (F.col("auc") - Z_975 * F.col("_se")).alias("auc_lo"),
        (F.col("auc") + Z_975 * F.col("_se")).alias("auc_hi"),
        F.col("_b.s").alias("youden_threshold"), F.col("_b.j").alias("youden_j"))


def roc_uncertainty(spark: SparkSession, root: str) -> DataFrame:
    return roc_uncertainty_of(load_scored(spark, root))


def confusion_matrix_of(scored: DataFrame, threshold: float = 0.1) -> DataFrame:
    actual = (F.col("y") > 0).cast("int")
    pred = (occurrence_probability() >= threshold).cast("int")
    g = scored.groupBy("model", actual.alias("actual"), pred.alias("predicted")) \
        .agg(F.count(F.lit(1)).alias("n"))
    spark = scored.sparkSession
    cells = spark.createDataFrame([(a, p) for a in (0, 1) for p in (0, 1)],
                                  "actual int, predicted int")
    full = scored.select("model").distinct().crossJoin(F.broadcast(cells)) \
        .join(g, ["model", "actual", "predicted"], "left") \
        .withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))
    w = Window.partitionBy("model")

    def cell(a, p):
        return F.sum(F.when((F.col("actual") == a) & (F.col("predicted") == p), F.col("n"))
                     .otherwise(0)).over(w)

    tp, fn, fp, tn = cell(1, 1), cell(1, 0), cell(0, 1), cell(0, 0)
    return full.select("model", "actual", "predicted", "n",
                       F.try_divide(tp.cast("double"), (tp + fn).cast("double")).alias("tpr"),
                       F.try_divide(fp.cast("double"), (fp + tn).cast("double")).alias("fpr"))


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    return confusion_matrix_of(load_scored(spark, root))


def confident_errors_of(scored: DataFrame, k: int = 50) -> DataFrame:
    p = occurrence_probability()
    e = scored.withColumn("p", p).withColumn(
        "kind", F.when((F.col("y") > 0) & (F.col("p") < 0.5), "miss")
        .when((F.col("y") == 0) & (F.col("p") >= 0.5), "false alarm")) \
        .filter(F.col("kind").isNotNull()) \
        .withColumn("_conf", F.when(F.col("kind") == "miss", 1.0 - F.col("p")).otherwise(F.col("p")))
    w = Window.partitionBy("model").orderBy(F.desc("_conf"), F.asc("IDpol"))
    return e.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k) \
        .select("model", "rank", "IDpol", F.col("y").alias("ClaimNb"), "p", "kind")


def confident_errors(spark: SparkSession, root: str) -> DataFrame:
    return confident_errors_of(load_scored(spark, root))


def murphy_curve_of(scored: DataFrame, points: int = 100) -> DataFrame:
    """Exposure-weighted elementary scores on a threshold grid, without a row-by-grid explode.

    For one row the active thresholds ``eta_k`` in ``[min(x, y), max(x, y))``
    form a contiguous range of ``k`` and the score is linear in ``eta``, so each
    row adds ``(s w, s w y)`` at its first active ``k`` and removes it after the
    last (``s`` = +1 when y is the lower end).  A running sum over the grid then
    gives the weighted sums at each threshold.
    """
    r = scored.select("model", "Exposure", F.col("pred_freq").alias("x"),
                      (F.col("y") / F.col("Exposure")).alias("r"))
    b = r.agg(F.least(F.min("x"), F.min("r")).alias("lo"),
              F.greatest(F.max("x"), F.max("r")).alias("hi"))
    step = (F.col("hi") - F.col("lo")) / F.lit(points - 1)

    def eta(k):
        return F.col("lo") + k * step

    def first_at_least(v):
        k0 = F.greatest(F.lit(0), F.least(F.lit(points), F.ceil((v - F.col("lo")) / step)))
        k0 = F.when(step == 0, F.when(v <= F.col("lo"), 0).otherwise(points)).otherwise(k0)
        down = F.when((k0 > 0) & (eta(k0 - 1) >= v), k0 - 1).otherwise(k0)
        return F.when((down < points) & (eta(down) < v), down + 1).otherwise(down)

    j = r.crossJoin(F.broadcast(b))
    lo_v, hi_v = F.least("x", "r"), F.greatest("x", "r")
    sign = F.when(F.col("r") <= F.col("x"), 1.0).otherwise(-1.0)
    j = j.select("model", F.col("Exposure").alias("w"), "r",
                 first_at_least(lo_v).alias("k1"), first_at_least(hi_v).alias("k2"),
                 sign.alias("sg"))
    j = j.filter(F.col("k1") < F.col("k2"))
    ev = j.select("model", F.explode(F.array(
        F.struct(F.col("k1").alias("k"), (F.col("sg") * F.col("w")).alias("a"),
                 (F.col("sg") * F.col("w") * F.col("r")).alias("b")),
        F.struct(F.col("k2").alias("k"), (-F.col("sg") * F.col("w")).alias("a"),
                 (-F.col("sg") * F.col("w") * F.col("r")).alias("b")))).alias("e")) \
        .select("model", "e.k", "e.a", "e.b")
    delta = ev.groupBy("model", "k").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    models = scored.groupBy("model").agg(F.sum("Exposure").alias("_w"))
    grid = models.crossJoin(F.broadcast(b)).select(
        "model", "_w", "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("k"))
    g = grid.join(delta, ["model", "k"], "left").fillna(0.0, ["a", "b"])
    w = Window.partitionBy("model").orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    g = g.withColumn("_A", F.sum("a").over(w)).withColumn("_B", F.sum("b").over(w))
    e = eta(F.col("k"))
    return g.select("model", F.col("k").cast("int"), e.alias("eta"),
                    ((F.col("_A") * e - F.col("_B")) / F.col("_w")).alias("score"))


def murphy_curve(spark: SparkSession, root: str) -> DataFrame:
    return murphy_curve_of(load_scored(spark, root))


def quantile_bands_of(scores: DataFrame, deciles: int = 10) -> DataFrame:
    s = scores.filter(F.col("pred_freq").isNotNull())
    q = exact_quantiles(s, "pred_freq", [i / deciles for i in range(deciles + 1)], ["model"])
    edges = q.groupBy("model").agg(F.array_sort(F.collect_set("quantile")).alias("_edges"))
    j = s.join(F.broadcast(edges), "model")
    band = F.greatest(F.lit(1), F.size(F.filter("_edges", lambda e: e < F.col("pred_freq"))))
    j = j.withColumn("band", band.cast("int"))
    mid = (F.element_at("_edges", F.col("band"))
           + F.coalesce(F.try_element_at("_edges", F.col("band") + 1),
                        F.element_at("_edges", F.col("band")))) / 2.0
    return j.select("model", "IDpol", "band", mid.alias("band_mid"))


def quantile_bands(spark: SparkSession, root: str) -> DataFrame:
    return quantile_bands_of(read_table(spark, root, "model_scores"))


def conditional_bias_of(scored: DataFrame, bands: DataFrame) -> DataFrame:
    b = F.col("mu") - F.col("y")
    tot = scored.groupBy("model").agg(F.count(F.lit(1)).alias("_tn"))
    withband = scored.join(bands.select("model", "IDpol", "band"), ["model", "IDpol"], "left")
    long = withband.select("model", "mu", "y", F.explode(F.array(
        F.struct(F.lit("Region").alias("by"), F.col("Region").alias("level")),
        F.struct(F.lit("pred_decile").alias("by"), F.col("band").cast("string").alias("level"))))
        .alias("_g")).select("model", "mu", "y", "_g.by", "_g.level")
    agg = long.groupBy("model", "by", "level").agg(
        F.count(F.lit(1)).cast("long").alias("n"), F.avg(b).alias("bias"),
        F.stddev_samp(b).alias("_sd"), F.sum(b).alias("_sb"))
    agg = _t_test(agg).join(F.broadcast(tot), "model")
    return agg.select("model", "by", "level", "n", "bias", "se", "p_value",
                      (F.col("_sb") / F.col("_tn")).alias("phi_bias"))


def conditional_bias(spark: SparkSession, root: str) -> DataFrame:
    scores = read_table(spark, root, "model_scores")
    return conditional_bias_of(load_scored(spark, root), quantile_bands_of(scores))


# --- calibration -------------------------------------------------------------------------

def reliability_curve_of(scored: DataFrame) -> DataFrame:
    """Weighted isotonic fit of the observed rate on the prediction, one fit per model."""
    pts = scored.groupBy("model", F.col("pred_freq").alias("x")).agg(
        F.sum("Exposure").alias("weight"), F.sum("y").alias("_y"))
    pts = pts.withColumn("_r", F.col("_y") / F.col("weight")).persist()
    models = [r.model for r in pts.select("model").distinct().collect()]
    out = None
    for m in models:
        part = pts.filter(F.col("model") == m)
        feats = VectorAssembler(inputCols=["x"], outputCol="_fx").transform(part)
        fit = IsotonicRegression(featuresCol="_fx", labelCol="_r", weightCol="weight",
                                 predictionCol="fitted", isotonic=True).fit(feats)
        scored_part = fit.transform(feats).select("model", "x", "fitted", "weight")
        out = scored_part if out is None else out.unionByName(scored_part)
    return out


def reliability_curve(spark: SparkSession, root: str) -> DataFrame:
    return reliability_curve_of(load_scored(spark, root))


def _rate_deviance(r, x) -> F.Column:
    return poisson_unit_deviance(r, x)


def score_decomposition_of(scored: DataFrame) -> DataFrame:
    rc = reliability_curve_of(scored).select("model", F.col("x").alias("pred_freq"), "fitted")
    j = scored.join(rc, ["model", "pred_freq"])
    r = F.col("y") / F.col("Exposure")
    mg = j.groupBy("model").agg((F.sum("y") / F.sum("Exposure")).alias("_mg"))
    j = j.join(F.broadcast(mg), "model")
    w = F.col("Exposure")
    g = j.groupBy("model").agg(
        (F.sum(w * _rate_deviance(r, F.col("pred_freq"))) / F.sum(w)).alias("score"),
        (F.sum(w * _rate_deviance(r, F.col("fitted"))) / F.sum(w)).alias("_src"),
        (F.sum(w * _rate_deviance(r, F.col("_mg"))) / F.sum(w)).alias("uncertainty"))
    return g.select("model", "score", (F.col("score") - F.col("_src")).alias("miscalibration"),
                    (F.col("uncertainty") - F.col("_src")).alias("discrimination"), "uncertainty")


def score_decomposition(spark: SparkSession, root: str) -> DataFrame:
    return score_decomposition_of(load_scored(spark, root))


# Reference SQL (DuckDB) over views named after the tables.
_SCORED = "WITH " + CURRENT_POLICIES_SQL + """,
scored AS (
  SELECT s.model, s.IDpol, p.ClaimNb AS y, p.Exposure, p.Region, p.DrivAge, p.BonusMalus,
         p.VehBrand, s.pred_freq, s.pred_freq * p.Exposure AS mu
  FROM model_scores s JOIN prepared p USING (IDpol)
  WHERE s.pred_freq IS NOT NULL AND s.pred_freq > 0 AND p.Exposure <> 0),
dev AS (SELECT *, 2 * (mu - y + CASE WHEN y = 0 THEN 0 ELSE y * ln(y / mu) END) AS d FROM scored)
"""

POISSON_DEVIANCE_SQL = _SCORED + """
SELECT model, Region, count(*)::BIGINT AS n, avg(d) AS deviance, 100 * avg(d) AS deviance_x100
FROM dev GROUP BY GROUPING SETS ((model, Region), (model))
"""

BERNOULLI_DEVIANCE_SQL = _SCORED + """,
b AS (SELECT model, (y > 0)::DOUBLE AS yy, 1 - exp(-mu) AS p FROM scored)
SELECT model, count(*)::BIGINT AS n,
       avg(CASE WHEN p = yy THEN 0 WHEN yy = 1 THEN -2 * ln(p) ELSE -2 * ln(1 - p) END) AS deviance
FROM b GROUP BY model
"""

DEVIANCE_SKILL_SQL = _SCORED + """,
lam AS (SELECT model, sum(y) / sum(Exposure) AS l FROM scored GROUP BY model),
x AS (SELECT dev.*, lam.l * Exposure AS mu0 FROM dev JOIN lam USING (model))
SELECT model, avg(d) AS d_model,
       avg(2 * (mu0 - y + CASE WHEN y = 0 THEN 0 ELSE y * ln(y / mu0) END)) AS d_null,
       CASE WHEN avg(2 * (mu0 - y + CASE WHEN y = 0 THEN 0 ELSE y * ln(y / mu0) END)) <> 0
            THEN 1 - avg(d) / avg(2 * (mu0 - y + CASE WHEN y = 0 THEN 0 ELSE y * ln(y / mu0) END))
       END AS skill
FROM x GROUP BY model
"""

BALANCE_CORRECTION_SQL = _SCORED + """,
f AS (SELECT model, sum(y) / sum(mu) AS factor FROM scored GROUP BY model)
SELECT model, IDpol, pred_freq * factor AS pred_balanced, factor FROM scored JOIN f USING (model)
"""

ACTUAL_VS_EXPECTED_SQL = "WITH " + CURRENT_POLICIES_SQL + """,
scored AS (
  SELECT s.model, p.ClaimNb AS y, p.Exposure, s.pred_freq * p.Exposure AS mu,
         p.DrivAge::VARCHAR AS DrivAge, p.BonusMalus::VARCHAR AS BonusMalus, p.Region, p.VehBrand
  FROM model_scores s JOIN prepared p USING (IDpol) WHERE s.pred_freq IS NOT NULL),
long AS (SELECT model, y, Exposure, mu, factor, level FROM scored
  UNPIVOT INCLUDE NULLS (level FOR factor IN (DrivAge, BonusMalus, Region, VehBrand)))
SELECT model, factor, level, sum(Exposure) AS exposure,
       CASE WHEN sum(Exposure) <> 0 THEN sum(y) / sum(Exposure) END AS observed,
       CASE WHEN sum(Exposure) <> 0 THEN sum(mu) / sum(Exposure) END AS predicted
FROM long GROUP BY model, factor, level
"""

_GINI = """,
rk AS (SELECT model, y, sum(y) OVER (PARTITION BY model ORDER BY pred_freq DESC, IDpol
                        ROWS UNBOUNDED PRECEDING) AS c1,
              sum(y) OVER (PARTITION BY model ORDER BY y DESC, IDpol ROWS UNBOUNDED PRECEDING) AS c2
       FROM scored),
g AS (SELECT model, count(*) AS n, sum(y) AS sy, sum(c1) AS s1, sum(c2) AS s2 FROM rk GROUP BY model),
gg AS (SELECT model, n, CASE WHEN sy <> 0 THEN (s1 / sy - (n + 1) / 2.0) / n END AS gini,
              CASE WHEN sy <> 0 THEN (s2 / sy - (n + 1) / 2.0) / n END AS gini_perfect FROM g)
"""

NORMALIZED_GINI_SQL = _SCORED + _GINI + """
SELECT model, n::BIGINT AS n, gini, gini_perfect,
       CASE WHEN gini_perfect <> 0 THEN gini / gini_perfect END AS normalized FROM gg
"""

COMPARE_MODELS_SQL = ("WITH " + CURRENT_POLICIES_SQL + """,
scored AS (
  SELECT s.model, s.IDpol, p.ClaimNb AS y, p.Exposure, s.pred_freq, s.pred_freq * p.Exposure AS mu
  FROM model_scores s JOIN prepared p USING (IDpol)
  WHERE s.pred_freq IS NOT NULL AND p.Exposure <> 0)""" + _GINI + """
SELECT s.model, count(*)::BIGINT AS n, avg(mu) AS mean_mu, avg(y) AS mean_y,
       avg(2 * (mu - y + CASE WHEN y = 0 THEN 0 ELSE y * ln(y / mu) END)) AS poisson_dev,
       avg(mu - y) AS bias,
       any_value(CASE WHEN gg.gini_perfect <> 0 THEN gg.gini / gg.gini_perfect END) AS gini
FROM scored s JOIN gg USING (model) GROUP BY s.model
""")

LORENZ_CAP_SQL = _SCORED + """,
rk AS (SELECT model, row_number() OVER w AS pos, sum(mu) OVER w AS cmu, sum(y) OVER w AS cy
       FROM scored WINDOW w AS (PARTITION BY model ORDER BY mu DESC, IDpol ROWS UNBOUNDED PRECEDING)),
t AS (SELECT model, count(*) AS n, sum(mu) AS tmu, sum(y) AS ty FROM scored GROUP BY model),
k AS (SELECT t.*, k.k, (k.k * n + 99) // 100 AS m FROM t, range(0, 101) k(k)),
p AS (SELECT k.model, k.k::INTEGER AS k,
             CASE WHEN m = 0 THEN 0.0 ELSE rk.cmu / tmu END AS pred_share,
             CASE WHEN m = 0 THEN 0.0 ELSE rk.cy / ty END AS claim_share
      FROM k LEFT JOIN rk ON rk.model = k.model AND rk.pos = k.m),
a AS (SELECT model, sum(tr) AS area FROM (
        SELECT model, ((claim_share - pred_share) + lag(claim_share - pred_share) OVER
               (PARTITION BY model ORDER BY k)) / 2 / 100 AS tr FROM p) GROUP BY model)
SELECT p.model, p.k, p.pred_share, p.claim_share, a.area FROM p JOIN a USING (model)
"""

_COUNTS = """,
c AS (SELECT model, pred_freq AS s, sum((y > 0)::INT)::DOUBLE AS pos,
             sum((y <= 0)::INT)::DOUBLE AS neg FROM scored GROUP BY model, pred_freq),
cc AS (SELECT *, sum(pos) OVER w AS cum_pos, sum(neg) OVER w AS cum_neg,
              sum(pos) OVER (PARTITION BY model) AS P, sum(neg) OVER (PARTITION BY model) AS N
       FROM c WINDOW w AS (PARTITION BY model ORDER BY s DESC ROWS UNBOUNDED PRECEDING)),
au AS (SELECT model, any_value(P) AS P, any_value(N) AS N,
              sum(neg * (cum_pos - pos + 0.5 * pos)) AS an, sum(neg * (cum_pos - pos)) AS conc,
              sum(pos * (cum_neg - neg)) AS disc FROM cc GROUP BY model)
"""

ROC_AUC_SQL = _SCORED + _COUNTS + """
SELECT cc.model, cc.s AS threshold, cc.cum_pos / cc.P AS tpr, cc.cum_neg / cc.N AS fpr,
       au.an / (au.P * au.N) AS auc, 2 * au.an / (au.P * au.N) - 1 AS gini
FROM cc JOIN au USING (model)
UNION ALL
SELECT model, NULL, 0.0, 0.0, an / (P * N), 2 * an / (P * N) - 1 FROM au
"""

SOMERS_D_SQL = _SCORED + _COUNTS + """
SELECT model, (P * N)::BIGINT AS pairs, CASE WHEN P * N > 0 THEN (conc - disc) / (P * N) END AS somers_d
FROM au
"""

CONFUSION_MATRIX_SQL = _SCORED + """,
x AS (SELECT model, (y > 0)::INTEGER AS actual, ((1 - exp(-mu)) >= 0.1)::INTEGER AS predicted
      FROM scored),
cells AS (SELECT m.model, a.a AS actual, p.p AS predicted
          FROM (SELECT DISTINCT model FROM scored) m, (VALUES (0), (1)) a(a), (VALUES (0), (1)) p(p)),
n AS (SELECT c.model, c.actual, c.predicted, count(x.model)::BIGINT AS n
      FROM cells c LEFT JOIN x USING (model, actual, predicted) GROUP BY ALL),
r AS (SELECT model, sum(n) FILTER (actual = 1 AND predicted = 1) AS tp,
             sum(n) FILTER (actual = 1 AND predicted = 0) AS fn,
             sum(n) FILTER (actual = 0 AND predicted = 1) AS fp,
             sum(n) FILTER (actual = 0 AND predicted = 0) AS tn FROM n GROUP BY model)
SELECT model, actual, predicted, n,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS tpr,
       CASE WHEN fp + tn > 0 THEN fp / (fp + tn) END AS fpr
FROM n JOIN r USING (model)
"""

CONFIDENT_ERRORS_SQL = _SCORED + """,
e AS (SELECT model, IDpol, y, 1 - exp(-mu) AS p FROM scored),
k AS (SELECT *, CASE WHEN y > 0 AND p < 0.5 THEN 'miss' WHEN y = 0 AND p >= 0.5 THEN 'false alarm'
                END AS kind FROM e),
r AS (SELECT *, row_number() OVER (PARTITION BY model ORDER BY
        CASE WHEN kind = 'miss' THEN 1 - p ELSE p END DESC, IDpol) AS rank FROM k WHERE kind IS NOT NULL)
SELECT model, rank::INTEGER AS rank, IDpol, y::INTEGER AS ClaimNb, p, kind FROM r WHERE rank <= 50
"""

MURPHY_CURVE_SQL = _SCORED + """,
r AS (SELECT model, Exposure AS w, pred_freq AS x, y / Exposure AS r FROM scored),
b AS (SELECT least(min(x), min(r)) AS lo, greatest(max(x), max(r)) AS hi FROM r),
g AS (SELECT k.k, lo + k.k * (hi - lo) / 99 AS eta FROM b, range(0, 100) k(k))
SELECT r.model, g.k::INTEGER AS k, any_value(g.eta) AS eta,
       sum(r.w * CASE WHEN g.eta >= least(r.x, r.r) AND g.eta < greatest(r.x, r.r)
                      THEN abs(g.eta - r.r) ELSE 0 END) / sum(r.w) AS score
FROM r, g GROUP BY r.model, g.k
"""

QUANTILE_BANDS_SQL = """
WITH s AS (SELECT model, IDpol, pred_freq FROM model_scores WHERE pred_freq IS NOT NULL),
e AS (SELECT model, list_sort(list_distinct(quantile_cont(pred_freq,
        [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) AS edges FROM s GROUP BY model),
b AS (SELECT s.*, e.edges, greatest(1, len(list_filter(e.edges, lambda v: v < s.pred_freq))) AS band
      FROM s JOIN e USING (model))
SELECT model, IDpol, band::INTEGER AS band,
       (edges[band] + coalesce(edges[band + 1], edges[band])) / 2 AS band_mid FROM b
"""
