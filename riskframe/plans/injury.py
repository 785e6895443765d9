"""Workers' compensation claims: the modelling table, severity profiles and splits."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.columns import (
    clamp, gamma_unit_deviance, hash_normal, hash_unit, poisson_unit_deviance, safe_ln,
    tweedie_unit_deviance, weekday_monday1,
)
from riskframe.operators.ordered import exact_quantiles, running_sums
from riskframe.session import run_folder
from riskframe.sources import read_table


def prepare_injury_claims_of(raw: DataFrame) -> DataFrame:
    """Plausible claims (pay >= 200, hours >= 20, gender M or F) with derived fields."""
    acc = F.col("DateTimeOfAccident")
    delay = F.datediff(F.to_date("DateReported"), F.to_date(acc))
    kept = raw.filter((F.col("WeeklyWages") >= 200) & (F.col("HoursWorkedPerWeek") >= 20)
                      & F.col("Gender").isin("M", "F"))
    return kept.select(
        "ClaimNumber", F.col("UltimateIncurredClaimCost").alias("Claim"),
        safe_ln("InitialIncurredClaimsCost").alias("LogInitial"),
        F.year(acc).alias("AccYear"), F.month(acc).alias("AccMonth"),
        weekday_monday1(acc).alias("AccWeekday"), F.hour(acc).alias("AccHour"),
        delay.alias("RepDelay"),
        F.when(delay >= 0, F.log1p(delay.cast("double"))).alias("LogDelay"),
        clamp("Age", 16, 70).cast("int").alias("Age"), "Gender", "MaritalStatus",
        "PartTimeFullTime", "WeeklyWages", "HoursWorkedPerWeek")


def prepare_injury_claims(spark: SparkSession, root: str) -> DataFrame:
    return prepare_injury_claims_of(read_table(spark, root, "injury_claims"))


def prepare_injury_claims_job(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    prepare_injury_claims(spark, root).write.mode("overwrite").parquet(f"{out_dir}/injury_prepared")
    return spark.read.parquet(f"{out_dir}/injury_prepared")


def publish_injury_claims(spark: SparkSession, root: str) -> DataFrame:
    """Write the prepared claims to a new folder and return them."""
    return prepare_injury_claims_job(spark, root, run_folder(spark, "injury-claims"))


SEVERITY_FACTORS = ["Gender", "MaritalStatus", "PartTimeFullTime", "AccYear", "AccWeekday"]


def one_way_severity_of(prepared: DataFrame, factors=SEVERITY_FACTORS) -> DataFrame:
    stack = F.explode(F.array(
        *[F.struct(F.lit(f).alias("factor"), F.col(f).cast("string").alias("level")) for f in factors],
        F.struct(F.lit("all").alias("factor"), F.lit(None).cast("string").alias("level"))))
    long = prepared.select("Claim", stack.alias("_s")).select("Claim", "_s.factor", "_s.level")
    g = long.groupBy("factor", "level").agg(F.count(F.lit(1)).cast("long").alias("claims"),
                                            F.avg("Claim").alias("mean_claim"))
    overall = prepared.agg(F.avg("Claim").alias("overall_mean"))
    return g.crossJoin(F.broadcast(overall))


def one_way_severity(spark: SparkSession, root: str) -> DataFrame:
    return one_way_severity_of(prepare_injury_claims(spark, root))


def _cost_pairs(raw: DataFrame) -> DataFrame:
    return raw.filter((F.col("UltimateIncurredClaimCost") > 0)
                      & (F.col("InitialIncurredClaimsCost") > 0)) \
        .select(F.col("UltimateIncurredClaimCost").alias("y"),
                F.col("InitialIncurredClaimsCost").alias("mu"))


def tweedie_deviance_of(raw: DataFrame) -> DataFrame:
    c = _cost_pairs(raw)
    y, mu = F.col("y"), F.col("mu")
    a = c.agg(F.count(F.lit(1)).cast("long").alias("n"),
              F.avg(gamma_unit_deviance(y, mu)).alias("gamma"),
              F.avg((y - mu) * (y - mu) / (mu * mu * y)).alias("inverse_gaussian"),
              F.avg(tweedie_unit_deviance(y, mu, 2.5)).alias("tweedie_2.5"),
              F.avg((y - mu) * (y - mu)).alias("squared"))
    return a.select("n", F.explode(F.array(*[
        F.struct(F.lit(k).alias("loss"), F.col(f"`{k}`").alias("value"))
        for k in ["gamma", "inverse_gaussian", "tweedie_2.5", "squared"]])).alias("_l")) \
        .select("_l.loss", "n", "_l.value")


def tweedie_deviance(spark: SparkSession, root: str) -> DataFrame:
    return tweedie_deviance_of(read_table(spark, root, "injury_claims"))


def tweedie_profile_of(raw: DataFrame, steps: int = 40, width: float = 0.05) -> DataFrame:
    """Mean Tweedie deviance for powers 1, 1.05, ..., 3, all in one aggregate."""
    c = _cost_pairs(raw)
    powers = [(j, 1.0 + width * j) for j in range(steps + 1)]
    aggs = [F.avg(poisson_unit_deviance("y", "mu") if j == 0 else
                  gamma_unit_deviance("y", "mu") if abs(p - 2.0) < 1e-12 else
                  tweedie_unit_deviance("y", "mu", p)).alias(f"d{j}") for j, p in powers]
    a = c.agg(F.avg("y").alias("_my"), *aggs)
    long = a.select("_my", F.explode(F.array(*[
        F.struct(F.lit(j).alias("j"), F.lit(p).alias("p"), F.col(f"d{j}").alias("deviance"))
        for j, p in powers])).alias("_r")).select("_my", "_r.*")
    return long.select("j", "p", "deviance",
                       (F.col("deviance") * F.pow("_my", F.col("p") - 2.0)).alias("scaled"))


def tweedie_profile(spark: SparkSession, root: str) -> DataFrame:
    return tweedie_profile_of(read_table(spark, root, "injury_claims"))


def top_claims_of(raw: DataFrame, k: int = 100) -> DataFrame:
    top = raw.orderBy(F.desc("UltimateIncurredClaimCost"), F.asc("ClaimNumber")).limit(k)
    ranked = running_sums(top.select("ClaimNumber", "UltimateIncurredClaimCost",
                                     "InitialIncurredClaimsCost"), [],
                          [F.desc("UltimateIncurredClaimCost"), F.asc("ClaimNumber")])
    return ranked.select(F.col("_pos").cast("int").alias("rank"), "ClaimNumber",
                         "UltimateIncurredClaimCost", "InitialIncurredClaimsCost",
                         F.when(F.col("InitialIncurredClaimsCost") != 0,
                                F.col("UltimateIncurredClaimCost") / F.col("InitialIncurredClaimsCost"))
                         .alias("ratio"))


def top_claims(spark: SparkSession, root: str) -> DataFrame:
    return top_claims_of(read_table(spark, root, "injury_claims"))


def tail_curve_of(prepared: DataFrame) -> DataFrame:
    pos = prepared.filter(F.col("Claim") > 0)
    counts = pos.groupBy(F.col("Claim").alias("claim")).agg(F.count(F.lit(1)).cast("double").alias("cnt"))
    ranked = running_sums(counts, [], [F.asc("claim")], ["cnt"])
    total = pos.agg(F.count(F.lit(1)).alias("_n"))
    j = ranked.crossJoin(F.broadcast(total))
    F_ = F.col("cum_cnt") / F.col("_n")
    return j.select("claim", F.col("cnt").cast("long").alias("n"), F_.alias("F"),
                    F.ln("claim").alias("log_claim"), F.ln(F.lit(1.00001) - F_).alias("log_survival"))


def tail_curve(spark: SparkSession, root: str) -> DataFrame:
    return tail_curve_of(prepare_injury_claims(spark, root))


def reporting_triangle_of(raw: DataFrame) -> DataFrame:
    acc = F.to_date("DateTimeOfAccident")
    rep = F.to_date("DateReported")
    origin = raw.agg(F.min(acc).alias("_o"))
    j = raw.crossJoin(F.broadcast(origin))
    c = j.select(F.floor(F.datediff(acc, F.col("_o")) / 7.0).cast("int").alias("acc_week"),
                 F.floor(F.datediff(rep, F.col("_o")) / 7.0).cast("int").alias("rep_week"),
                 F.datediff(rep, acc).alias("_d"))
    return c.groupBy("acc_week", "rep_week").agg(F.count(F.lit(1)).cast("long").alias("n"),
                                                 F.avg("_d").alias("mean_delay_days"))


def reporting_triangle(spark: SparkSession, root: str) -> DataFrame:
    return reporting_triangle_of(read_table(spark, root, "injury_claims"))


def kernel_density_of(prepared: DataFrame, points: int = 512) -> DataFrame:
    """Gaussian kernel density of ln(Claim) on a grid, beside the fitted normal density.

    The bandwidth needs the interquartile range, taken from exact quantiles.
    Tasks add up the kernels of their rows at every grid point, so only
    ``points`` sums per task are shuffled.
    """
    x = prepared.filter(F.col("Claim") > 0).select(F.ln("Claim").alias("x"))
    q = exact_quantiles(x, "x", [0.25, 0.75]).groupBy().pivot("prob", [0.25, 0.75]).agg(
        F.first("quantile"))
    q = q.toDF("q1", "q3")
    stats = x.agg(F.count(F.lit(1)).alias("n"), F.avg("x").alias("m"),
                  F.stddev_samp("x").alias("sd"), F.min("x").alias("lo"), F.max("x").alias("hi"))
    p = stats.crossJoin(q).withColumn(
        "h", F.lit(0.9) * F.least(F.col("sd"), (F.col("q3") - F.col("q1")) / 1.34)
        * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    p = p.withColumn("a", F.col("lo") - 3 * F.col("h")) \
        .withColumn("step", ((F.col("hi") + 3 * F.col("h")) - F.col("a")) / (points - 1))
    inv_sqrt_2pi = 1.0 / math.sqrt(2.0 * math.pi)
    start, step, width = p.select("a", "step", "h").first()

    def kernels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grid, sums = None, np.zeros(points)
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            for at in range(0, len(values), 2_000):
                grid = start + np.arange(points) * step if grid is None else grid
                sums += np.exp(-0.5 * ((grid - values[at:at + 2_000, None]) / width) ** 2).sum(0)
        if grid is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(points, dtype=np.int32)), pa.array(sums)], ["i", "s"])

    dens = x.mapInArrow(kernels, "i int, s double").groupBy("i").agg(F.sum("s").alias("_s"))
    out = dens.crossJoin(F.broadcast(p))
    point = F.col("a") + F.col("i") * F.col("step")
    z = (point - F.col("m")) / F.col("sd")
    return out.select(F.col("i").cast("int"), point.alias("point"),
                      (F.col("_s") * inv_sqrt_2pi / (F.col("n") * F.col("h"))).alias("density"),
                      (F.exp(-0.5 * z * z) * inv_sqrt_2pi / F.col("sd")).alias("normal"))


def kernel_density(spark: SparkSession, root: str) -> DataFrame:
    return kernel_density_of(prepare_injury_claims(spark, root))


SPEARMAN_COLUMNS = ["Claim", "Age", "WeeklyWages", "HoursWorkedPerWeek", "RepDelay", "AccHour"]


def spearman_matrix_of(prepared: DataFrame, columns=SPEARMAN_COLUMNS, key: str = "ClaimNumber") -> DataFrame:
    """Rank correlation with mid-ranks for ties, over rows without nulls.

    Ranks come from the number of rows per value, so rows of one value never
    meet in a task.
    """
    rows = prepared.select(key, *[F.col(c).cast("double").alias(c) for c in columns]).dropna(subset=list(columns))
    cells = rows.select(key, F.explode(F.array(*[F.struct(F.lit(i).alias("at"), F.col(c).alias("value"))
                                                 for i, c in enumerate(columns)])).alias("cell")).select(key, "cell.*")
    counts = cells.groupBy("at", "value").agg(F.count(F.lit(1)).cast("double").alias("rows"))
    ranks = running_sums(counts, ["at"], [F.asc("value")], ["rows"]) \
        .select("at", "value", (F.col("cum_rows") - (F.col("rows") - 1) / 2).alias("rank"))
    ranked = cells.join(ranks, ["at", "value"]).groupBy(key).agg(
        *[F.max(F.when(F.col("at") == i, F.col("rank"))).alias(f"r{i}") for i in range(len(columns))])
    pairs = [(i, j) for i in range(len(columns)) for j in range(len(columns))]
    found = ranked.agg(*[F.corr(f"r{i}", f"r{j}").alias(f"c{i}_{j}") for i, j in pairs])
    return found.select(F.inline(F.array(*[
        F.struct(F.lit(columns[i]).alias("a"), F.lit(columns[j]).alias("b"), F.col(f"c{i}_{j}").alias("rho"))
        for i, j in pairs])))


def spearman_matrix(spark: SparkSession, root: str) -> DataFrame:
    return spearman_matrix_of(prepare_injury_claims(spark, root))


STANDARDIZED = ["Age", "WeeklyWages", "HoursWorkedPerWeek", "LogDelay"]


def standardize_of(prepared: DataFrame, train: F.Column, id_col: str = "ClaimNumber",
                   features=STANDARDIZED) -> DataFrame:
    """z-scores with mean and sample deviation fitted on training rows, in long form."""
    st = prepared.filter(train).agg(*[F.avg(f).alias(f"_m_{f}") for f in features],
                                    *[F.stddev_samp(f).alias(f"_s_{f}") for f in features])
    j = prepared.crossJoin(F.broadcast(st))
    stack = F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"),
                 F.when(F.col(f).isNull() | F.col(f"_s_{f}").isNull() | (F.col(f"_s_{f}") == 0),
                        F.lit(None).cast("double"))
                 .otherwise((F.col(f) - F.col(f"_m_{f}")) / F.col(f"_s_{f}")).alias("z"))
        for f in features]))
    return j.select(id_col, stack.alias("_z")).select(id_col, "_z.feature", "_z.z")


def standardize_train_rows() -> F.Column:
    return F.substring(F.col("ClaimNumber"), -1, 1) != "0"


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    return standardize_of(prepare_injury_claims(spark, root), standardize_train_rows())


def ordered_block_split_of(prepared: DataFrame, seed: int = 0, block: int = 5) -> DataFrame:
    ranked = running_sums(prepared.select("ClaimNumber", "Claim"), [],
                          [F.desc("Claim"), F.asc("ClaimNumber")])
    n = prepared.agg(F.count(F.lit(1)).alias("_n"))
    r = ranked.crossJoin(F.broadcast(n)).withColumn("block", F.floor((F.col("_pos") - 1) / block) + 1)
    pick = F.floor(hash_unit(seed, F.col("block")) * block) + 1
    within = F.col("_pos") - (F.col("block") - 1) * block
    return r.select("ClaimNumber", F.col("_pos").cast("long").alias("rank"),
                    F.col("block").cast("long"),
                    F.when(within == pick, "test").otherwise("train").alias("split"))


def ordered_block_split(spark: SparkSession, root: str) -> DataFrame:
    return ordered_block_split_of(prepare_injury_claims(spark, root))


def injury_description_terms_of(raw: DataFrame) -> DataFrame:
    text = F.regexp_replace(F.regexp_replace(F.upper("ClaimDescription"), r"^\s+|\s+$", ""),
                            r"\s+", " ")
    c = raw.filter(F.col("ClaimDescription").isNotNull()).select(
        "ClaimNumber", "UltimateIncurredClaimCost",
        F.explode(F.array_distinct(F.split(text, " "))).alias("token"))
    c = c.filter(F.col("token") != "")
    return c.groupBy("token").agg(F.count(F.lit(1)).cast("long").alias("claims"),
                                  F.avg("UltimateIncurredClaimCost").alias("mean_cost"))


def injury_description_terms(spark: SparkSession, root: str) -> DataFrame:
    return injury_description_terms_of(read_table(spark, root, "injury_claims"))


def control_features_of(prepared: DataFrame, seed: int = 0) -> DataFrame:
    return prepared.select(
        "ClaimNumber", hash_normal(seed, "ClaimNumber").alias("noise_normal"),
        ((F.lit(2.0) * hash_unit(f"{seed}:u", "ClaimNumber") - 1.0) * math.sqrt(3.0))
        .alias("noise_uniform"))


def control_features(spark: SparkSession, root: str) -> DataFrame:
    return control_features_of(prepare_injury_claims(spark, root))


PREPARED_INJURY_SQL = """
prepared AS (
  SELECT ClaimNumber, UltimateIncurredClaimCost AS Claim,
    CASE WHEN InitialIncurredClaimsCost > 0 THEN ln(InitialIncurredClaimsCost) END AS LogInitial,
    year(DateTimeOfAccident)::INTEGER AS AccYear, month(DateTimeOfAccident)::INTEGER AS AccMonth,
    isodow(DateTimeOfAccident)::INTEGER AS AccWeekday, hour(DateTimeOfAccident)::INTEGER AS AccHour,
    (DateReported::DATE - DateTimeOfAccident::DATE)::INTEGER AS RepDelay,
    CASE WHEN DateReported::DATE - DateTimeOfAccident::DATE >= 0
         THEN ln(1 + (DateReported::DATE - DateTimeOfAccident::DATE)) END AS LogDelay,
    least(greatest(Age, 16), 70)::INTEGER AS Age, Gender, MaritalStatus, PartTimeFullTime,
    WeeklyWages, HoursWorkedPerWeek
  FROM injury_claims
  WHERE WeeklyWages >= 200 AND HoursWorkedPerWeek >= 20 AND Gender IN ('M', 'F'))
"""

PREPARE_INJURY_CLAIMS_SQL = "WITH " + PREPARED_INJURY_SQL + "SELECT * FROM prepared"

ONE_WAY_SEVERITY_SQL = "WITH " + PREPARED_INJURY_SQL + """,
long AS (SELECT Claim, factor, level FROM (
  SELECT Claim, Gender, MaritalStatus, PartTimeFullTime, AccYear::VARCHAR AS AccYear,
         AccWeekday::VARCHAR AS AccWeekday FROM prepared)
  UNPIVOT INCLUDE NULLS (level FOR factor IN (Gender, MaritalStatus, PartTimeFullTime, AccYear, AccWeekday))
  UNION ALL SELECT Claim, 'all', NULL FROM prepared)
SELECT factor, level, count(*)::BIGINT AS claims, avg(Claim) AS mean_claim,
       (SELECT avg(Claim) FROM prepared) AS overall_mean
FROM long GROUP BY factor, level
"""

TWEEDIE_DEVIANCE_SQL = """
WITH c AS (SELECT UltimateIncurredClaimCost AS y, InitialIncurredClaimsCost AS mu FROM injury_claims
           WHERE UltimateIncurredClaimCost > 0 AND InitialIncurredClaimsCost > 0)
SELECT 'gamma' AS loss, count(*)::BIGINT AS n, avg(2 * ((y - mu) / mu + ln(mu / y))) AS value FROM c
UNION ALL SELECT 'inverse_gaussian', count(*), avg((y - mu) ^ 2 / (mu ^ 2 * y)) FROM c
UNION ALL SELECT 'tweedie_2.5', count(*),
  avg(2 * (y ^ (-0.5) / ((-1.5) * (-0.5)) - y * mu ^ (-1.5) / (-1.5) + mu ^ (-0.5) / (-0.5))) FROM c
UNION ALL SELECT 'squared', count(*), avg((y - mu) ^ 2) FROM c
"""

TWEEDIE_PROFILE_SQL = """
WITH c AS (SELECT UltimateIncurredClaimCost AS y, InitialIncurredClaimsCost AS mu FROM injury_claims
           WHERE UltimateIncurredClaimCost > 0 AND InitialIncurredClaimsCost > 0),
p AS (SELECT j::INTEGER AS j, 1 + 0.05 * j AS p FROM range(0, 41) t(j)),
d AS (SELECT p.j, p.p, avg(CASE WHEN p.j = 0 THEN 2 * (y * ln(y / mu) - y + mu)
                                 WHEN p.j = 20 THEN 2 * ((y - mu) / mu + ln(mu / y))
                                 ELSE 2 * (y ^ (2 - p.p) / ((1 - p.p) * (2 - p.p))
                                           - y * mu ^ (1 - p.p) / (1 - p.p) + mu ^ (2 - p.p) / (2 - p.p))
                            END) AS deviance, avg(y) AS my
      FROM c, p GROUP BY p.j, p.p)
SELECT j, p, deviance, deviance * my ^ (p - 2) AS scaled FROM d
"""

TOP_CLAIMS_SQL = """
SELECT row_number() OVER (ORDER BY UltimateIncurredClaimCost DESC, ClaimNumber)::INTEGER AS rank,
       ClaimNumber, UltimateIncurredClaimCost, InitialIncurredClaimsCost,
       CASE WHEN InitialIncurredClaimsCost <> 0
            THEN UltimateIncurredClaimCost / InitialIncurredClaimsCost END AS ratio
FROM injury_claims ORDER BY rank LIMIT 100
"""

TAIL_CURVE_SQL = "WITH " + PREPARED_INJURY_SQL + """,
c AS (SELECT Claim AS claim, count(*) AS n FROM prepared WHERE Claim > 0 GROUP BY Claim),
f AS (SELECT claim, n, sum(n) OVER (ORDER BY claim) / sum(n) OVER () AS F FROM c)
SELECT claim, n::BIGINT AS n, F, ln(claim) AS log_claim, ln(1.00001 - F) AS log_survival FROM f
"""

REPORTING_TRIANGLE_SQL = """
WITH o AS (SELECT min(DateTimeOfAccident::DATE) AS o FROM injury_claims)
SELECT floor((DateTimeOfAccident::DATE - o) / 7)::INTEGER AS acc_week,
       floor((DateReported::DATE - o) / 7)::INTEGER AS rep_week, count(*)::BIGINT AS n,
       avg(DateReported::DATE - DateTimeOfAccident::DATE) AS mean_delay_days
FROM injury_claims, o GROUP BY ALL
"""

KERNEL_DENSITY_SQL = "WITH " + PREPARED_INJURY_SQL + """,
x AS (SELECT ln(Claim) AS x FROM prepared WHERE Claim > 0),
s AS (SELECT count(*) AS n, avg(x) AS m, stddev_samp(x) AS sd, min(x) AS lo, max(x) AS hi,
             quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM x),
h AS (SELECT *, 0.9 * least(sd, (q3 - q1) / 1.34) * n ^ (-0.2) AS h FROM s),
g AS (SELECT i.i::INTEGER AS i, lo - 3 * h + i.i * ((hi + 3 * h) - (lo - 3 * h)) / 511 AS point
      FROM h, range(0, 512) i(i))
SELECT g.i, g.point, avg(exp(-0.5 * ((g.point - x.x) / h.h) ^ 2)) / sqrt(2 * pi()) / h.h AS density,
       any_value(exp(-0.5 * ((g.point - h.m) / h.sd) ^ 2) / sqrt(2 * pi()) / h.sd) AS normal
FROM g, x, h GROUP BY g.i, g.point, h.h
"""

SPEARMAN_MATRIX_SQL = "WITH " + PREPARED_INJURY_SQL + """,
r AS (SELECT Claim::DOUBLE AS Claim, Age::DOUBLE AS Age, WeeklyWages::DOUBLE AS WeeklyWages,
             HoursWorkedPerWeek::DOUBLE AS HoursWorkedPerWeek, RepDelay::DOUBLE AS RepDelay,
             AccHour::DOUBLE AS AccHour, row_number() OVER () AS rid FROM prepared
      WHERE Claim IS NOT NULL AND Age IS NOT NULL AND WeeklyWages IS NOT NULL
        AND HoursWorkedPerWeek IS NOT NULL AND RepDelay IS NOT NULL AND AccHour IS NOT NULL),
l AS (SELECT rid, name, v FROM r UNPIVOT (v FOR name IN
        (Claim, Age, WeeklyWages, HoursWorkedPerWeek, RepDelay, AccHour))),
m AS (SELECT rid, name, (rank() OVER (PARTITION BY name ORDER BY v)
        + count(*) OVER (PARTITION BY name, v) - 1 + rank() OVER (PARTITION BY name ORDER BY v)) / 2.0
        AS mr FROM l)
SELECT a.name AS a, b.name AS b, corr(a.mr, b.mr) AS rho
FROM m a JOIN m b USING (rid) GROUP BY a.name, b.name
"""

STANDARDIZE_FEATURES_SQL = "WITH " + PREPARED_INJURY_SQL + """,
l AS (SELECT ClaimNumber, feature, x FROM (
        SELECT ClaimNumber, Age::DOUBLE AS Age, WeeklyWages, HoursWorkedPerWeek, LogDelay FROM prepared)
      UNPIVOT INCLUDE NULLS (x FOR feature IN (Age, WeeklyWages, HoursWorkedPerWeek, LogDelay))),
s AS (SELECT feature, avg(x) AS m, stddev_samp(x) AS sd FROM l WHERE right(ClaimNumber, 1) <> '0'
      GROUP BY feature)
SELECT ClaimNumber, feature, CASE WHEN x IS NULL OR sd IS NULL OR sd = 0 THEN NULL
                                  ELSE (x - m) / sd END AS z
FROM l JOIN s USING (feature)
"""

INJURY_DESCRIPTION_TERMS_SQL = """
WITH t AS (SELECT ClaimNumber, UltimateIncurredClaimCost AS c,
             regexp_replace(regexp_replace(upper(ClaimDescription), '^\\s+|\\s+$', '', 'g'),
                            '\\s+', ' ', 'g') AS text
           FROM injury_claims WHERE ClaimDescription IS NOT NULL),
k AS (SELECT DISTINCT ClaimNumber, c, unnest(string_split(text, ' ')) AS token FROM t)
SELECT token, count(*)::BIGINT AS claims, avg(c) AS mean_cost FROM k WHERE token <> '' GROUP BY token
"""
