"""Generalised linear models of claim frequency and severity.

The Poisson frequency model is fitted on risk cells: training rows that share
every design value are summed (claims and exposure) first.  With a log link
and an exposure offset this leaves the maximum-likelihood coefficients and
their information matrix unchanged, while MLlib's distributed IRLS iterates
over far fewer rows.  Deviance and AIC are computed on the original rows.

A fitted model is a set of literal coefficients; scoring is a Column
expression over the raw rating factors (banding included), so it runs inside
whole-stage code generation and also accepts streaming DataFrames.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.columns import (
    band_right_closed, cap_upper, log_factorial, poisson_unit_deviance, safe_ln, xlogy_over,
)
from riskframe.functions.distributions import chi2_upper
from riskframe.operators.splits import hash_split
from riskframe.plans.policies import (
    AREA_CODES, DRIV_AGE_EDGES, VEH_AGE_EDGES, area_code, curate_policy_years,
)
from riskframe.plans.splits import random_split_of
from riskframe.sources import read_table

INTERCEPT = "(Intercept)"

# Rating factors as delivered, and how each enters the frequency GLM.
FACTOR_TERMS = {
    "VehPower": ("VehPowerC", "level"), "VehAge": ("VehAgeBand", "level"),
    "DrivAge": ("DrivAgeBand", "level"), "Area": ("AreaCode", "number"),
    "VehGas": ("VehGasCode", "number"), "BonusMalus": ("BonusMalusC", "number"),
    "Density": ("LogDensity", "number"), "VehBrand": ("VehBrand", "level"),
    "Region": ("Region", "level"),
}
TERMS = [t for t, _ in FACTOR_TERMS.values()]
RAW_FACTORS = list(FACTOR_TERMS)


def term_column(term: str) -> Column:
    """A design term computed from the raw factor columns of a policy row."""
    gas = F.lower(F.trim(F.col("VehGas")))
    return {
        "VehPowerC": cap_upper("VehPower", 9).cast("int"),
        "VehAgeBand": band_right_closed("VehAge", VEH_AGE_EDGES),
        "DrivAgeBand": band_right_closed("DrivAge", DRIV_AGE_EDGES),
        "AreaCode": area_code(),
        "VehGasCode": F.when(gas == "regular", 0).when(gas == "diesel", 1),
        "BonusMalusC": cap_upper("BonusMalus", 150).cast("int"),
        "LogDensity": safe_ln("Density"),
        "VehBrand": F.col("VehBrand"),
        "Region": F.col("Region"),
    }[term]


def glm_rows_of(current: DataFrame, seed: int = 0) -> DataFrame:
    """Policies with capped counts, raw factors, design terms and the random split.

    Rows with a null design term or without exposure are left out.
    """
    rows = hash_split(current, ["IDpol"], seed, 0.1).select(
        "IDpol", cap_upper("ClaimNb", 4).cast("int").alias("ClaimNb"),
        cap_upper("Exposure", 1.0).alias("Exposure"), "split",
        *[f for f in RAW_FACTORS if f not in TERMS],
        *[term_column(t).alias(t) for t in TERMS])
    ok = F.col("Exposure") > 0
    for t in TERMS:
        ok = ok & F.col(t).isNotNull()
    return rows.filter(ok)


def glm_rows(spark: SparkSession, root: str) -> DataFrame:
    return glm_rows_of(curate_policy_years(spark, root))


@dataclass
class PoissonGLM:
    """Coefficients by design column, with the level lists that define the columns."""
    terms: list[str]
    levels: dict[str, list]            # non-base levels of each level term
    bases: dict[str, object]
    names: list[str]
    coef: np.ndarray
    se: np.ndarray
    n_params: int
    extra: dict = field(default_factory=dict)

    def columns(self) -> list[tuple[str, str, object]]:
        out = []
        for t in self.terms:
            if t in self.levels:
                out += [(f"{t}={lv}", t, lv) for lv in self.levels[t]]
            else:
                out.append((t, t, None))
        return out

    def term_contribution(self, term: str, terms: dict[str, Column] | None = None) -> Column:
        """The term's share of the linear predictor for a row (0 for an unseen level)."""
        src = (terms or {}).get(term, F.col(term))
        if term not in self.terms:
            return F.lit(0.0)
        expr = F.lit(0.0)
        idx = {n: i for i, n in enumerate(self.names)}
        for name, t, lv in self.columns():
            if t != term:
                continue
            b = float(self.coef[idx[name]])
            expr = expr + (F.when(src == F.lit(lv), F.lit(b)).otherwise(F.lit(0.0))
                           if lv is not None else F.lit(b) * src.cast("double"))
        return expr

    def intercept(self) -> float:
        return float(self.coef[self.names.index(INTERCEPT)])

    def log_rate(self, terms: dict[str, Column] | None = None) -> Column:
        lp = F.lit(self.intercept())
        for t in self.terms:
            lp = lp + self.term_contribution(t, terms)
        return lp

    def factor_contribution(self, factor: str, raw: dict[str, Column] | None = None) -> Column:
        """Contribution of one raw rating factor, recomputing its band or code."""
        term = FACTOR_TERMS[factor][0]
        if raw and factor in raw:
            return self.term_contribution(term, {term: _substitute(term, raw)})
        return self.term_contribution(term)


def _substitute(term: str, raw: dict[str, Column]) -> Column:
    """The design term computed from replacement raw values where given."""
    def c(name):
        return raw.get(name, F.col(name))
    gas = F.lower(F.trim(c("VehGas")))
    m = F.create_map(*[x for k, v in AREA_CODES.items() for x in (F.lit(k), F.lit(v))])
    return {
        "VehPowerC": cap_upper(c("VehPower"), 9).cast("int"),
        "VehAgeBand": band_right_closed(c("VehAge"), VEH_AGE_EDGES),
        "DrivAgeBand": band_right_closed(c("DrivAge"), DRIV_AGE_EDGES),
        "AreaCode": F.try_element_at(m, c("Area")),
        "VehGasCode": F.when(gas == "regular", 0).when(gas == "diesel", 1),
        "BonusMalusC": cap_upper(c("BonusMalus"), 150).cast("int"),
        "LogDensity": safe_ln(c("Density")),
        "VehBrand": c("VehBrand"),
        "Region": c("Region"),
    }[term]


LEVEL_TERMS = {t for t, kind in FACTOR_TERMS.values() if kind == "level"}


def fit_poisson_glm(train: DataFrame, terms: Sequence[str] = TERMS) -> PoissonGLM:
    """Maximum-likelihood Poisson GLM with offset ln(Exposure), fitted on risk cells."""
    terms = list(terms)
    cells = train.groupBy(*terms).agg(F.sum("ClaimNb").cast("double").alias("claims"),
                                      F.sum("Exposure").alias("exposure")).persist()
    levels, bases = {}, {}
    for t in terms:
        if t in LEVEL_TERMS:
            years = dict(cells.groupBy(t).agg(F.sum("exposure")).collect())
            bases[t] = min(years, key=lambda v: (-years[v], v))  # the most exposed
            levels[t] = sorted(v for v in years if v != bases[t])
    model = PoissonGLM(terms, levels, bases, [], np.zeros(0), np.zeros(0), 0)
    cols = model.columns()
    names = [n for n, _, _ in cols]
    design = cells.select(
        "claims", F.ln("exposure").alias("offset"),
        *[(F.col(t) == F.lit(lv)).cast("double").alias(f"x{i}") if lv is not None
          else F.col(t).cast("double").alias(f"x{i}") for i, (_, t, lv) in enumerate(cols)])
    if cols:
        design = VectorAssembler(inputCols=[f"x{i}" for i in range(len(cols))],
                                 outputCol="features").transform(design)
    else:
        design = design.withColumn("features", F.array().cast("array<double>"))
    design = design.select("claims", "offset", "features").persist()
    glr = GeneralizedLinearRegression(family="poisson", link="log", labelCol="claims",
                                      offsetCol="offset", featuresCol="features", maxIter=100,
                                      tol=1e-12, regParam=0.0)
    fit = glr.fit(design)
    se = list(fit.summary.coefficientStandardErrors)
    design.unpersist()
    cells.unpersist()
    coef = np.array([fit.intercept] + list(fit.coefficients))
    # MLlib lists the intercept's standard error last.
    se_arr = np.array([se[-1]] + se[:-1])
    model.names = [INTERCEPT] + names
    model.coef, model.se = coef, se_arr
    model.n_params = len(coef)
    return model


def row_fit_statistics(rows: DataFrame, model: PoissonGLM) -> dict:
    """Deviance and AIC of the model on the original rows (not on cells)."""
    mu = F.col("Exposure") * F.exp(model.log_rate())
    y = F.col("ClaimNb").cast("double")
    r = rows.agg(F.sum(poisson_unit_deviance(y, mu)).alias("dev"),
                 F.sum(y * F.ln(mu) - mu - log_factorial("ClaimNb")).alias("ll"),
                 F.count(F.lit(1)).alias("n")).first()
    return {"deviance": r["dev"], "loglik": r["ll"], "n": r["n"],
            "aic": -2.0 * r["ll"] + 2.0 * model.n_params}


def score(rows: DataFrame, model: PoissonGLM) -> DataFrame:
    return rows.select("IDpol", "split", (F.col("Exposure") * F.exp(model.log_rate())).alias("mu"))


def fitted_frequency_glm(spark: SparkSession, root: str):
    rows = glm_rows(spark, root).persist()
    model = fit_poisson_glm(rows.filter(F.col("split") == "train"))
    return rows, model


def coefficient_table(spark: SparkSession, model: PoissonGLM, stats: dict | None = None) -> DataFrame:
    """Estimates with standard errors and z values; AIC and deviance of the fit repeated."""
    z = model.coef / np.where(model.se > 0, model.se, np.nan)
    stats = stats or {}
    aic, dev = stats.get("aic"), stats.get("deviance")
    data = [(n, float(b), float(s), float(zz), aic, dev, model.n_params)
            for n, b, s, zz in zip(model.names, model.coef, model.se, z)]
    return spark.createDataFrame(data, "term string, estimate double, se double, z double, "
                                       "aic double, deviance double, parameters int")


def poisson_glm_job(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Fit the frequency GLM, write its coefficient table (with AIC) and return the scores."""
    rows, model = fitted_frequency_glm(spark, root)
    stats = row_fit_statistics(rows.filter(F.col("split") == "train"), model)
    coefficient_table(spark, model, stats).write.mode("overwrite").parquet(f"{out_dir}/coefficients")
    return score(rows, model)


def poisson_glm(spark: SparkSession, root: str) -> DataFrame:
    from riskframe.session import run_folder
    return poisson_glm_job(spark, root, run_folder(spark, "poisson-glm"))


def null_model_of(feats: DataFrame, split: DataFrame) -> DataFrame:
    rows = feats.filter(F.col("Exposure") != 0).join(split, "IDpol")
    lam = rows.filter(F.col("split") == "train").agg(
        (F.sum("ClaimNb") / F.sum("Exposure")).alias("_lam"))
    return rows.crossJoin(F.broadcast(lam)).select(
        "IDpol", "split", (F.col("_lam") * F.col("Exposure")).alias("mu"))


def null_model(spark: SparkSession, root: str) -> DataFrame:
    from riskframe.plans.policies import frequency_features_of
    current = curate_policy_years(spark, root)
    return null_model_of(frequency_features_of(current), random_split_of(current))


def quasi_poisson_glm(spark: SparkSession, root: str) -> DataFrame:
    rows, model = fitted_frequency_glm(spark, root)
    train = rows.filter(F.col("split") == "train")
    cells = train.groupBy(*model.terms).agg(F.sum("ClaimNb").alias("claims"),
                                            F.sum("Exposure").alias("exposure"))
    mu = F.col("exposure") * F.exp(model.log_rate())
    r = cells.agg(F.sum((F.col("claims") - mu) ** 2 / mu).alias("x2"),
                  F.count(F.lit(1)).alias("cells")).first()
    phi = r["x2"] / (r["cells"] - model.n_params)
    data = [(n, float(b), float(s * math.sqrt(phi)), float(phi))
            for n, b, s in zip(model.names, model.coef, model.se)]
    return spark.createDataFrame(data, "term string, estimate double, se double, dispersion double")


def term_cells(train: DataFrame) -> DataFrame:
    """Policies summed per combination of design terms, with what :func:`cell_fit_statistics` needs."""
    y = F.col("ClaimNb").cast("double")
    return train.groupBy(*TERMS).agg(
        F.sum("ClaimNb").alias("ClaimNb"), F.sum("Exposure").alias("Exposure"),
        F.sum(xlogy_over(y, "Exposure") - y).alias("deviance"),
        F.sum(y * F.ln("Exposure") - log_factorial("ClaimNb")).alias("loglik"), F.count(F.lit(1)).alias("n"))


def cell_fit_statistics(cells: DataFrame, model: PoissonGLM) -> dict:
    """As :func:`row_fit_statistics` for the policies behind :func:`term_cells`.

    The policies of a cell share one predicted rate, so their deviances add up
    to a function of the cell's sums.
    """
    rate = model.log_rate()
    explained = F.sum(F.col("ClaimNb") * rate - F.col("Exposure") * F.exp(rate))
    r = cells.agg((F.lit(2.0) * (F.sum("deviance") - explained)).alias("dev"),
                  (F.sum("loglik") + explained).alias("ll"), F.sum("n").alias("n")).first()
    return {"deviance": r["dev"], "loglik": r["ll"], "n": r["n"],
            "aic": -2.0 * r["ll"] + 2.0 * model.n_params}


def glm_term_tests(spark: SparkSession, root: str) -> DataFrame:
    """Drop-one likelihood-ratio tests, each term refitted on the same cells; policies are read once."""
    train = term_cells(glm_rows(spark, root).filter(F.col("split") == "train")).persist()
    full = fit_poisson_glm(train)
    base = cell_fit_statistics(train, full)
    out = [("<none>", 0, base["deviance"], base["aic"], None, None)]
    for t in TERMS:
        reduced = fit_poisson_glm(train, [x for x in TERMS if x != t])
        st = cell_fit_statistics(train, reduced)
        df_ = full.n_params - reduced.n_params
        lrt = st["deviance"] - base["deviance"]
        out.append((t, df_, st["deviance"], st["aic"], lrt, chi2_upper(max(lrt, 0.0), df_)))
    return spark.createDataFrame(out, "term string, df int, deviance double, aic double, "
                                      "lrt double, p_value double")


def model_importance(spark: SparkSession, root: str) -> DataFrame:
    rows, model = fitted_frequency_glm(spark, root)
    train = rows.filter(F.col("split") == "train")
    cols = model.columns()
    sds = train.agg(*[F.stddev_pop((F.col(t) == F.lit(lv)).cast("double") if lv is not None
                                   else F.col(t).cast("double")).alias(f"s{i}")
                      for i, (_, t, lv) in enumerate(cols)]).first()
    data = []
    for i, (name, _, _) in enumerate(cols):
        k = model.names.index(name)
        b, s = float(model.coef[k]), float(model.se[k])
        data.append((name, b, s, b / s if s else None, abs(b) * float(sds[f"s{i}"] or 0.0)))
    data.sort(key=lambda r: (-r[4], r[0]))
    data = [r + (i + 1,) for i, r in enumerate(data)]
    return spark.createDataFrame(data, "term string, estimate double, se double, z double, "
                                       "importance double, rank int")


def price_portfolio_job(spark: SparkSession, root: str, out_dir: str, seed: int = 0,
                        test_share: float = 0.1) -> DataFrame:
    """Curate, band, split by risk group, fit, score and report, writing each table."""
    from riskframe.plans.splits import grouped_split_of
    from riskframe.plans.policies import latest_loads
    current = curate_policy_years(spark, root)
    groups = grouped_split_of(latest_loads(read_table(spark, root, "policy_years")), seed, test_share)
    rows = glm_rows_of(current).drop("split").join(groups.select("IDpol", "split"), "IDpol")
    rows.write.mode("overwrite").parquet(f"{out_dir}/pricing_rows")
    rows = spark.read.parquet(f"{out_dir}/pricing_rows")
    train = rows.filter(F.col("split") == "train")
    model = fit_poisson_glm(train)
    coefficient_table(spark, model, row_fit_statistics(train, model)) \
        .write.mode("overwrite").parquet(f"{out_dir}/coefficients")
    score(rows, model).write.mode("overwrite").parquet(f"{out_dir}/scored_policies")
    scored = spark.read.parquet(f"{out_dir}/scored_policies")
    report = scored.join(rows.select("IDpol", "ClaimNb"), "IDpol").groupBy("split").agg(
        F.count(F.lit(1)).alias("n"), F.avg(poisson_unit_deviance("ClaimNb", "mu")).alias("deviance"))
    report.write.mode("overwrite").parquet(f"{out_dir}/deviance_report")
    return scored


def price_portfolio(spark: SparkSession, root: str) -> DataFrame:
    from riskframe.session import run_folder
    return price_portfolio_job(spark, root, run_folder(spark, "pricing"))


# --- severity ----------------------------------------------------------------------------

SEVERITY_LEVELS = {"Gender": ["M"], "MaritalStatus": ["S", "U"], "PartTimeFullTime": ["P"],
                   "AccWeekday": [2, 3, 4, 5, 6, 7]}
SEVERITY_NUMBERS = ["Age", "LogWages", "HoursWorkedPerWeek", "LogDelay"]


def severity_rows(spark: SparkSession, root: str) -> DataFrame:
    """Claims with positive cost and complete features, with the ordered block split.

    Indicator bases: F, M (married), F (full time) and Monday.
    """
    from riskframe.plans.injury import ordered_block_split_of, prepare_injury_claims
    prepared = prepare_injury_claims(spark, root)
    split = ordered_block_split_of(prepared, seed=0).select("ClaimNumber", "split")
    rows = prepared.join(split, "ClaimNumber").withColumn("LogWages", F.ln("WeeklyWages"))
    ok = F.col("Claim") > 0
    for c in ["Age", "Gender", "MaritalStatus", "PartTimeFullTime", "LogWages",
              "HoursWorkedPerWeek", "AccWeekday", "LogDelay"]:
        ok = ok & F.col(c).isNotNull()
    feats = [(F.col(k) == F.lit(v)).cast("double").alias(f"{k}_{v}")
             for k, vs in SEVERITY_LEVELS.items() for v in vs]
    feats += [F.col(c).cast("double").alias(c) for c in SEVERITY_NUMBERS]
    return rows.filter(ok).select("ClaimNumber", "split", "Claim", *feats)


def severity_feature_names() -> list[str]:
    return [f"{k}_{v}" for k, vs in SEVERITY_LEVELS.items() for v in vs] + SEVERITY_NUMBERS


def _assembled(rows: DataFrame) -> DataFrame:
    names = severity_feature_names()
    return VectorAssembler(inputCols=names, outputCol="features").transform(rows)


def _gamma_terms(cols: dict, theta: np.ndarray):
    """Gamma log-likelihood (unit dispersion), gradient and Hessian of a batch."""
    names = severity_feature_names()
    x = np.column_stack([np.ones(len(cols["Claim"]))] + [cols[n] for n in names])
    y = cols["Claim"]
    eta = x @ theta
    r = y * np.exp(-eta)
    ll = float(np.sum(-r - eta))
    g = x.T @ (r - 1.0)
    h = -(x.T @ (x * r[:, None]))
    return ll, g, h


def fit_gamma_glm(train: DataFrame) -> np.ndarray:
    """Log-link gamma GLM by Newton's method on per-partition sums.

    The observed information ``sum (y/mu) x x'`` is positive definite, and the
    step is halved until the likelihood rises, so heavy-tailed sizes cannot
    make the iteration diverge.  Returns the intercept followed by the slopes.
    """
    from riskframe.operators.newton import newton_fit
    names = severity_feature_names()
    data = train.select("Claim", *names).persist()
    mean_log = data.agg(F.ln(F.avg("Claim"))).first()[0]
    theta0 = np.zeros(1 + len(names))
    theta0[0] = mean_log
    fit = newton_fit(data, ["Claim", *names], _gamma_terms, theta0, max_iter=100, tol=1e-10)
    data.unpersist()
    return fit.theta


def linear_predictor(theta: np.ndarray, names: Sequence[str]) -> Column:
    expr = F.lit(float(theta[0]))
    for b, n in zip(theta[1:], names):
        expr = expr + F.lit(float(b)) * F.col(n)
    return expr


def gamma_glm(spark: SparkSession, root: str) -> DataFrame:
    rows = severity_rows(spark, root)
    theta = fit_gamma_glm(rows.filter(F.col("split") == "train"))
    return rows.select("ClaimNumber", "split",
                       F.exp(linear_predictor(theta, severity_feature_names())).alias("mu"))


def log_ols(spark: SparkSession, root: str) -> DataFrame:
    rows = _assembled(severity_rows(spark, root)).withColumn("_ly", F.ln("Claim")).persist()
    lr = LinearRegression(featuresCol="features", labelCol="_ly", solver="normal", regParam=0.0,
                          standardization=False)
    fit = lr.fit(rows.filter(F.col("split") == "train"))
    return fit.transform(rows).select("ClaimNumber", "split", F.col("prediction").alias("log_pred"),
                                      F.exp("prediction").alias("mu"))


# --- sports-car classifier ---------------------------------------------------------------

CAR_FEATURES = ["ln_weight_power", "ln_power_capacity", "ln_torque", "ln_engine_speed",
                "ln_capacity"]


def car_features(cars: DataFrame) -> DataFrame:
    c = cars.select("car_id", "sports_car",
                    F.ln(F.col("weight") / F.col("max_power")).alias("ln_weight_power"),
                    F.ln(F.col("max_power") / F.col("cubic_capacity")).alias("ln_power_capacity"),
                    F.ln("max_torque").alias("ln_torque"),
                    F.ln("max_engine_speed").alias("ln_engine_speed"),
                    F.ln("cubic_capacity").alias("ln_capacity"))
    return c.dropna(subset=CAR_FEATURES)


def zscore_on(df: DataFrame, train: Column, cols: Sequence[str]) -> DataFrame:
    """z-scores with the mean and population deviation of the training rows."""
    st = df.filter(train).agg(*[F.avg(c).alias(f"_m{i}") for i, c in enumerate(cols)],
                              *[F.stddev_pop(c).alias(f"_s{i}") for i, c in enumerate(cols)])
    j = df.crossJoin(F.broadcast(st))
    for i, c in enumerate(cols):
        j = j.withColumn(c, F.when(F.col(f"_s{i}") > 0, (F.col(c) - F.col(f"_m{i}")) / F.col(f"_s{i}"))
                         .otherwise(F.lit(0.0)))
    return j.drop(*[f"_m{i}" for i in range(len(cols))], *[f"_s{i}" for i in range(len(cols))])


def logistic_regression(spark: SparkSession, root: str) -> DataFrame:
    from riskframe.plans.splits import stratified_split_of
    cars = read_table(spark, root, "car_specs")
    feats = car_features(cars)
    split = stratified_split_of(feats.select("car_id", "sports_car"))
    rows = feats.join(split.select("car_id", "split"), "car_id")
    rows = zscore_on(rows, F.col("split") == "train", CAR_FEATURES)
    rows = VectorAssembler(inputCols=CAR_FEATURES, outputCol="features").transform(rows) \
        .withColumn("label", F.col("sports_car").cast("double")).persist()
    train = rows.filter(F.col("split") == "train")
    n = train.count()
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=1.0 / max(n, 1),
                            elasticNetParam=0.0, standardization=False, maxIter=1000, tol=1e-12)
    fit = lr.fit(train)
    return fit.transform(rows).select("car_id", "split",
                                      vector_to_array("probability")[1].alias("p"))


def glm_coefficients_of(rows: DataFrame, model: PoissonGLM) -> DataFrame:
    """One row per coefficient; ``level`` is null for the intercept and for factors used as numbers.

    A level without training claims has no finite estimate, so its figures are null.
    """
    train = rows.filter(F.col("split") == "train")
    aic = row_fit_statistics(train, model)["aic"]
    design = model.columns()
    claims = train.agg(F.sum("ClaimNb").alias("all"), *[
        F.sum(F.when(F.col(term) == F.lit(level), F.col("ClaimNb"))).alias(f"c{i}")
        for i, (_, term, level) in enumerate(design) if level is not None]).first().asDict()
    found = [("(intercept)", None, claims["all"])]
    found += [(term, None if level is None else str(level), claims.get(f"c{i}", claims["all"]))
              for i, (_, term, level) in enumerate(design)]
    data = [(term, level, *((float(b), float(se), float(b / se)) if n else (None, None, None)), aic)
            for (term, level, n), b, se in zip(found, model.coef, model.se)]
    return rows.sparkSession.createDataFrame(
        data, "factor string, level string, estimate double, se double, z double, aic double")


def glm_coefficients(spark: SparkSession, root: str) -> DataFrame:
    """Coefficient table of the frequency GLM."""
    return glm_coefficients_of(*fitted_frequency_glm(spark, root))
