"""Motor policy curation, rating-factor preparation and portfolio profiles.

The policy system delivers each policy period several times: exact repeats
and restatements with a later ``loaded_at``.  ``current_policies`` keeps the
valid row per policy; every portfolio statistic starts from it.  Ranking the
loads per ``IDpol`` with ``row_number() = 1`` lets Spark run a partial group
limit before the shuffle, so each map task sends at most one row per policy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.functions.columns import (
    band_right_closed, cap_upper, ratio, safe_ln, title_trim,
)
from riskframe.operators.ordered import null_safe_join, running_sums
from riskframe.session import run_folder
from riskframe.sources import read_table

POLICY_COLUMNS = ["IDpol", "ClaimNb", "Exposure", "Area", "VehPower", "VehAge", "DrivAge",
                  "BonusMalus", "VehBrand", "VehGas", "Density", "Region", "loaded_at"]
RATING_FACTORS = ["Area", "VehPower", "VehAge", "DrivAge", "BonusMalus", "VehBrand",
                  "VehGas", "Density", "Region"]
# Edges of the right-closed driver-age bands (1: up to 20, ..., 7: over 70).
DRIV_AGE_EDGES = [20, 25, 30, 40, 50, 70]
# Edges of the right-closed vehicle-age bands (1: new, 2: up to 10 years, 3: older).
VEH_AGE_EDGES = [0, 10]
AREA_CODES = {"A": 1, "B": 2, "C": 3, "D": 4, "E": 5, "F": 6}


def latest_loads(raw: DataFrame) -> DataFrame:
    """One row per ``IDpol``: the latest load, then larger ClaimNb, then larger Exposure."""
    w = Window.partitionBy("IDpol").orderBy(
        F.desc("loaded_at"), F.desc("ClaimNb"), F.desc("Exposure"),
        *[F.asc(c) for c in RATING_FACTORS])
    return raw.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def rejection_reason() -> F.Column:
    return (F.when(F.col("Exposure") < 0, F.lit("negative exposure"))
            .when(F.col("ClaimNb") < 0, F.lit("negative claim count")))


def split_current(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted current rows with VehGas normalised, quarantined rows with reason)."""
    latest = latest_loads(raw).withColumn("_reason", rejection_reason())
    accepted = latest.filter(F.col("_reason").isNull()) \
        .withColumn("VehGas", title_trim("VehGas")).select(*POLICY_COLUMNS)
    quarantined = latest.filter(F.col("_reason").isNotNull()) \
        .withColumnRenamed("_reason", "reason")
    return accepted, quarantined


def current_policies(raw: DataFrame) -> DataFrame:
    """Accepted current policy rows (see :func:`split_current`)."""
    return split_current(raw)[0]


def load_summary(raw: DataFrame) -> DataFrame:
    """Counts of loads, exact repeats and restatements collapsed by curation."""
    distinct_rows = raw.distinct()
    return distinct_rows.agg(F.count(F.lit(1)).alias("distinct_rows"),
                             F.count_distinct("IDpol").alias("policies")) \
        .crossJoin(raw.agg(F.count(F.lit(1)).alias("rows"))) \
        .select("rows", (F.col("rows") - F.col("distinct_rows")).alias("exact_repeats"),
                (F.col("distinct_rows") - F.col("policies")).alias("restatements"), "policies")


def curate_policy_years_job(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write the curated table, the quarantine table and the load summary under ``out_dir``."""
    raw = read_table(spark, root, "policy_years")
    accepted, quarantined = split_current(raw)
    accepted.write.mode("overwrite").parquet(f"{out_dir}/policies_current")
    quarantined.write.mode("overwrite").parquet(f"{out_dir}/policies_quarantine")
    load_summary(raw).write.mode("overwrite").parquet(f"{out_dir}/policies_load_summary")
    return spark.read.parquet(f"{out_dir}/policies_current")


def curate_policy_years(spark: SparkSession, root: str) -> DataFrame:
    """One current, validated row per policy."""
    return current_policies(read_table(spark, root, "policy_years"))


def publish_policy_years(spark: SparkSession, root: str) -> DataFrame:
    """Write current policies, quarantined rows and the load summary to a new folder; return the first."""
    return curate_policy_years_job(spark, root, run_folder(spark, "policy-years"))


def prepared_policies(current: DataFrame) -> DataFrame:
    """Current rows with ClaimNb capped at 4 and Exposure capped at 1."""
    return current.withColumn("ClaimNb", cap_upper("ClaimNb", 4).cast("int")) \
        .withColumn("Exposure", cap_upper("Exposure", 1.0))


def area_code(c="Area") -> F.Column:
    m = F.create_map(*[x for k, v in AREA_CODES.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(m, F.col(c))


def frequency_features_of(current: DataFrame, *keep: str) -> DataFrame:
    """Capped, banded and coded rating factors; a null input nulls only its derived column.

    Columns named in ``keep`` are passed on as they are.
    """
    gas = F.lower(F.trim(F.col("VehGas")))
    return current.select(
        "IDpol",
        cap_upper("ClaimNb", 4).cast("int").alias("ClaimNb"),
        cap_upper("Exposure", 1.0).alias("Exposure"),
        cap_upper("VehPower", 9).cast("int").alias("VehPowerC"),
        band_right_closed("VehAge", VEH_AGE_EDGES).alias("VehAgeBand"),
        band_right_closed("DrivAge", DRIV_AGE_EDGES).alias("DrivAgeBand"),
        cap_upper("BonusMalus", 150).cast("int").alias("BonusMalusC"),
        safe_ln("Density").alias("LogDensity"),
        area_code().alias("AreaCode"),
        F.when(gas == "regular", 0).when(gas == "diesel", 1).alias("VehGasCode"),
        *keep,
    )


def frequency_features(spark: SparkSession, root: str) -> DataFrame:
    return frequency_features_of(curate_policy_years(spark, root))


def portfolio_frequency_of(prepared: DataFrame) -> DataFrame:
    """Policies, exposure, share and frequency per capped claim count and in total."""
    by = prepared.rollup("ClaimNb").agg(
        F.count(F.lit(1)).alias("policies"), F.sum("Exposure").alias("exposure"),
        F.sum("ClaimNb").alias("claims"))
    grand = prepared.agg(F.count(F.lit(1)).alias("_all"))
    return by.crossJoin(grand).select(
        "ClaimNb", "policies", "exposure",
        (F.col("policies") / F.col("_all")).alias("policy_share"),
        F.when(F.col("exposure") != 0, F.col("claims") / F.col("exposure")).alias("frequency"))


def portfolio_frequency(spark: SparkSession, root: str) -> DataFrame:
    return portfolio_frequency_of(prepared_policies(curate_policy_years(spark, root)))


ONE_WAY_FACTORS = ["Area", "VehPower", "VehAge", "DrivAge", "BonusMalus", "VehBrand",
                   "VehGas", "Region"]


def one_way_frequency_of(prepared: DataFrame, factors=ONE_WAY_FACTORS) -> DataFrame:
    """All one-way tables in one scan: unpivot to (factor, level), then aggregate."""
    stack = F.explode(F.array(*[
        F.struct(F.lit(f).alias("factor"), F.col(f).cast("string").alias("level"))
        for f in factors]))
    long = prepared.select("ClaimNb", "Exposure", stack.alias("_fl")) \
        .select("ClaimNb", "Exposure", "_fl.factor", "_fl.level")
    agg = long.groupBy("factor", "level").agg(
        F.count(F.lit(1)).alias("policies"), F.sum("Exposure").alias("exposure"),
        F.sum("ClaimNb").cast("long").alias("claims"))
    pos = F.col("exposure") != 0
    return agg.select(
        "factor", "level", "policies", "exposure", "claims",
        F.when(pos, F.col("claims") / F.col("exposure")).alias("frequency"),
        F.when(pos, F.sqrt("claims") / F.col("exposure")).alias("freq_sd"))


def one_way_frequency(spark: SparkSession, root: str) -> DataFrame:
    return one_way_frequency_of(prepared_policies(curate_policy_years(spark, root)))


def two_way_exposure_of(prepared: DataFrame, x="DrivAge", y="BonusMalus") -> DataFrame:
    agg = prepared.groupBy(x, y).agg(
        F.count(F.lit(1)).alias("policies"), F.sum("Exposure").alias("exposure"),
        F.sum("ClaimNb").cast("long").alias("claims"))
    return agg.withColumn("frequency", F.when(F.col("exposure") != 0,
                                              F.col("claims") / F.col("exposure")))


def two_way_exposure(spark: SparkSession, root: str) -> DataFrame:
    return two_way_exposure_of(prepared_policies(curate_policy_years(spark, root)))


def region_profile_of(prepared: DataFrame) -> DataFrame:
    agg = prepared.groupBy("Region").agg(
        F.count(F.lit(1)).alias("policies"), F.sum("Exposure").alias("exposure"),
        F.sum("ClaimNb").alias("_claims"),
        F.avg("DrivAge").alias("mean_drivage"), F.avg("VehAge").alias("mean_vehage"),
        F.avg("BonusMalus").alias("mean_bonusmalus"), F.avg("Density").alias("mean_density"))
    return agg.select("Region", "policies", "exposure",
                      F.when(F.col("exposure") != 0, F.col("_claims") / F.col("exposure"))
                      .alias("frequency"),
                      "mean_drivage", "mean_vehage", "mean_bonusmalus", "mean_density")


def region_profile(spark: SparkSession, root: str) -> DataFrame:
    return region_profile_of(prepared_policies(curate_policy_years(spark, root)))


def dummy_encode_of(current: DataFrame, factors=("VehBrand", "Region")) -> DataFrame:
    """Long-form k-1 indicators: one row per policy and non-base level.

    The level lists are distinct values, so they are bounded by the number of
    codes, not by the number of policies, and are broadcast to the rows.
    """
    out = None
    for f in factors:
        levels = current.select(F.col(f).alias("level")).filter(F.col("level").isNotNull()) \
            .distinct()
        first = levels.agg(F.min("level").alias("_base"))
        non_base = levels.crossJoin(first).filter(F.col("level") != F.col("_base")).select("level")
        rows = current.select("IDpol", F.col(f).alias("_v")).crossJoin(F.broadcast(non_base))
        part = rows.select(
            "IDpol", F.lit(f).alias("factor"), "level",
            F.when(F.col("_v").isNull(), F.lit(None).cast("int"))
            .otherwise((F.col("_v") == F.col("level")).cast("int")).alias("value"))
        out = part if out is None else out.unionByName(part)
    return out


def dummy_encode_policies(spark: SparkSession, root: str) -> DataFrame:
    return dummy_encode_of(curate_policy_years(spark, root))


SCALED_FEATURES = ["VehAge", "DrivAge", "BonusMalusC", "LogDensity", "VehPowerC"]


def minmax_scale_of(feats: DataFrame, train: F.Column, features=SCALED_FEATURES) -> DataFrame:
    """``2 (x - min) / (max - min) - 1`` with bounds from training rows, in long form."""
    bounds = feats.filter(train).agg(
        *[F.min(f).alias(f"_min_{f}") for f in features],
        *[F.max(f).alias(f"_max_{f}") for f in features])
    j = feats.crossJoin(F.broadcast(bounds))
    stack = F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"),
                 F.when(F.col(f).isNull(), F.lit(None).cast("double"))
                 .when(F.col(f"_max_{f}") == F.col(f"_min_{f}"), F.lit(0.0))
                 .otherwise(F.lit(2.0) * (F.col(f) - F.col(f"_min_{f}"))
                            / (F.col(f"_max_{f}") - F.col(f"_min_{f}")) - F.lit(1.0))
                 .alias("scaled"))
        for f in features]))
    return j.select("IDpol", stack.alias("_s")).select("IDpol", "_s.feature", "_s.scaled")


def with_vehage(current: DataFrame) -> DataFrame:
    feats = frequency_features_of(current)
    return feats.join(current.select("IDpol", "VehAge", "DrivAge"), "IDpol")


def minmax_scale_features(spark: SparkSession, root: str) -> DataFrame:
    feats = with_vehage(curate_policy_years(spark, root))
    return minmax_scale_of(feats, F.col("IDpol") % 10 != 0)


def policy_factor_long_of(current: DataFrame,
                          variables=("VehPower", "VehAge", "DrivAge", "BonusMalus", "Density")) \
        -> DataFrame:
    return current.select("IDpol", *[F.col(v).cast("double").alias(v) for v in variables]) \
        .unpivot("IDpol", list(variables), "variable", "value")


def policy_factor_long(spark: SparkSession, root: str) -> DataFrame:
    return policy_factor_long_of(curate_policy_years(spark, root))


def claims_per_policy_of(current: DataFrame, claims: DataFrame) -> DataFrame:
    """Aggregate claims per policy first (map-side partial sums), then join."""
    per = claims.groupBy("IDpol").agg(F.count(F.lit(1)).alias("n_claims"),
                                      F.sum("ClaimAmount").alias("total_amount"))
    j = current.select("IDpol", "ClaimNb").join(per, "IDpol", "left")
    return j.select("IDpol", "ClaimNb",
                    F.coalesce("n_claims", F.lit(0)).cast("long").alias("n_claims"),
                    F.coalesce("total_amount", F.lit(0.0)).alias("total_amount"),
                    (F.coalesce("n_claims", F.lit(0)) != F.col("ClaimNb")).alias("mismatch"))


def claims_per_policy(spark: SparkSession, root: str) -> DataFrame:
    return claims_per_policy_of(curate_policy_years(spark, root),
                                read_table(spark, root, "motor_claims"))


def risk_groups_of(current: DataFrame, factors=RATING_FACTORS) -> DataFrame:
    """One row per policy with ``group_id`` (groups numbered by smallest IDpol) and size.

    Groups are formed by a partial-aggregating ``groupBy`` (nulls group
    together), numbered with a range-partitioned running count, and joined
    back with null-safe keys.  A profile holding a large share of the rows is
    one hot join key, which adaptive execution splits.
    """
    groups = current.groupBy(*factors).agg(F.min("IDpol").alias("_first"),
                                           F.count(F.lit(1)).alias("group_size"))
    numbered = running_sums(groups, [], [F.asc("_first")]) \
        .withColumnRenamed("_pos", "group_id")
    j = null_safe_join(current.select("IDpol", *factors), numbered, list(factors), how="inner")
    return j.select("IDpol", F.col("group_id").cast("long"), F.col("group_size").cast("long"))


def risk_group_ids(spark: SparkSession, root: str) -> DataFrame:
    return risk_groups_of(latest_loads(read_table(spark, root, "policy_years")))


def level_frequencies_of(current: DataFrame, groups: DataFrame) -> DataFrame:
    sizes = groups.groupBy("group_id").agg(F.first("group_size").alias("size")) \
        .groupBy("size").agg(F.count(F.lit(1)).alias("groups")) \
        .select(F.lit("group_size").alias("kind"), F.lit(None).cast("string").alias("factor"),
                F.col("size").cast("long").alias("size"), F.col("groups").cast("long"),
                (F.col("size") * F.col("groups")).cast("long").alias("policies"))
    stack = F.explode(F.array(*[
        F.struct(F.lit(f).alias("factor"), F.col(f).cast("string").alias("v"))
        for f in RATING_FACTORS]))
    long = current.select(stack.alias("_s")).select("_s.factor", "_s.v") \
        .filter(F.col("v").isNotNull())
    levels = long.groupBy("factor", "v").agg(F.count(F.lit(1)).alias("_n")) \
        .groupBy("factor").agg(F.count(F.lit(1)).alias("groups"), F.sum("_n").alias("policies")) \
        .select(F.lit("levels").alias("kind"), "factor", F.lit(None).cast("long").alias("size"),
                F.col("groups").cast("long"), F.col("policies").cast("long"))
    return sizes.unionByName(levels)


def level_frequencies(spark: SparkSession, root: str) -> DataFrame:
    current = latest_loads(read_table(spark, root, "policy_years"))
    return level_frequencies_of(current, risk_groups_of(current))


# Reference SQL (DuckDB) over views named after the tables.
CURRENT_POLICIES_SQL = """
current_loads AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY IDpol
      ORDER BY loaded_at DESC, ClaimNb DESC, Exposure DESC, Area NULLS FIRST,
        VehPower NULLS FIRST, VehAge NULLS FIRST, DrivAge NULLS FIRST, BonusMalus NULLS FIRST,
        VehBrand NULLS FIRST, VehGas NULLS FIRST, Density NULLS FIRST, Region NULLS FIRST) AS rn
    FROM policy_years) WHERE rn = 1),
current_policies AS (
  SELECT * REPLACE (upper(substr(trim(VehGas), 1, 1)) || lower(substr(trim(VehGas), 2)) AS VehGas)
  FROM current_loads WHERE Exposure >= 0 AND ClaimNb >= 0),
prepared AS (
  SELECT * REPLACE (least(ClaimNb, 4) AS ClaimNb, least(Exposure, 1.0) AS Exposure)
  FROM current_policies)
"""

CURRENT_LOADS_SQL = "WITH " + CURRENT_POLICIES_SQL + """
SELECT IDpol, ClaimNb, Exposure, Area, VehPower, VehAge, DrivAge, BonusMalus, VehBrand,
       VehGas, Density, Region, loaded_at FROM current_loads
"""

CURATED_POLICIES_SQL = "WITH " + CURRENT_POLICIES_SQL + """
SELECT IDpol, ClaimNb, Exposure, Area, VehPower, VehAge, DrivAge, BonusMalus, VehBrand,
       VehGas, Density, Region, loaded_at FROM current_policies
"""

PORTFOLIO_FREQUENCY_SQL = "WITH " + CURRENT_POLICIES_SQL + """,
g AS (SELECT ClaimNb, count(*) AS policies, sum(Exposure) AS exposure, sum(ClaimNb) AS claims
      FROM prepared GROUP BY ROLLUP (ClaimNb))
SELECT ClaimNb::INTEGER AS ClaimNb, policies::BIGINT AS policies, exposure,
       policies / (SELECT count(*) FROM prepared) AS policy_share,
       CASE WHEN exposure <> 0 THEN claims / exposure END AS frequency
FROM g
"""

ONE_WAY_FREQUENCY_SQL = "WITH " + CURRENT_POLICIES_SQL + """,
long AS (
  SELECT ClaimNb, Exposure, u.factor, u.level FROM prepared,
  LATERAL (SELECT unnest([
    {'factor': 'Area', 'level': Area::VARCHAR}, {'factor': 'VehPower', 'level': VehPower::VARCHAR},
    {'factor': 'VehAge', 'level': VehAge::VARCHAR}, {'factor': 'DrivAge', 'level': DrivAge::VARCHAR},
    {'factor': 'BonusMalus', 'level': BonusMalus::VARCHAR},
    {'factor': 'VehBrand', 'level': VehBrand::VARCHAR}, {'factor': 'VehGas', 'level': VehGas::VARCHAR},
    {'factor': 'Region', 'level': Region::VARCHAR}], recursive := true)) u),
g AS (SELECT factor, level, count(*) AS policies, sum(Exposure) AS exposure,
             sum(ClaimNb)::BIGINT AS claims FROM long GROUP BY factor, level)
SELECT factor, level, policies::BIGINT AS policies, exposure, claims,
       CASE WHEN exposure <> 0 THEN claims / exposure END AS frequency,
       CASE WHEN exposure <> 0 THEN sqrt(claims) / exposure END AS freq_sd
FROM g
"""

TWO_WAY_EXPOSURE_SQL = "WITH " + CURRENT_POLICIES_SQL + """
SELECT DrivAge, BonusMalus, count(*)::BIGINT AS policies, sum(Exposure) AS exposure,
       sum(ClaimNb)::BIGINT AS claims,
       CASE WHEN sum(Exposure) <> 0 THEN sum(ClaimNb) / sum(Exposure) END AS frequency
FROM prepared GROUP BY DrivAge, BonusMalus
"""

REGION_PROFILE_SQL = "WITH " + CURRENT_POLICIES_SQL + """
SELECT Region, count(*)::BIGINT AS policies, sum(Exposure) AS exposure,
       CASE WHEN sum(Exposure) <> 0 THEN sum(ClaimNb) / sum(Exposure) END AS frequency,
       avg(DrivAge) AS mean_drivage, avg(VehAge) AS mean_vehage,
       avg(BonusMalus) AS mean_bonusmalus, avg(Density) AS mean_density
FROM prepared GROUP BY Region
"""

FREQUENCY_FEATURES_SELECT = """
SELECT IDpol, least(ClaimNb, 4)::INTEGER AS ClaimNb, least(Exposure, 1.0) AS Exposure,
  least(VehPower, 9)::INTEGER AS VehPowerC,
  CASE WHEN VehAge IS NULL THEN NULL WHEN VehAge <= 0 THEN 1 WHEN VehAge <= 10 THEN 2 ELSE 3 END
    AS VehAgeBand,
  CASE WHEN DrivAge IS NULL THEN NULL WHEN DrivAge <= 20 THEN 1 WHEN DrivAge <= 25 THEN 2
       WHEN DrivAge <= 30 THEN 3 WHEN DrivAge <= 40 THEN 4 WHEN DrivAge <= 50 THEN 5
       WHEN DrivAge <= 70 THEN 6 ELSE 7 END AS DrivAgeBand,
  least(BonusMalus, 150)::INTEGER AS BonusMalusC,
  CASE WHEN Density > 0 THEN ln(Density) END AS LogDensity,
  CASE Area WHEN 'A' THEN 1 WHEN 'B' THEN 2 WHEN 'C' THEN 3 WHEN 'D' THEN 4 WHEN 'E' THEN 5
            WHEN 'F' THEN 6 END AS AreaCode,
  CASE lower(trim(VehGas)) WHEN 'regular' THEN 0 WHEN 'diesel' THEN 1 END AS VehGasCode
FROM current_policies
"""

FREQUENCY_FEATURES_SQL = "WITH " + CURRENT_POLICIES_SQL + FREQUENCY_FEATURES_SELECT

DUMMY_ENCODE_SQL = "WITH " + CURRENT_POLICIES_SQL + """,
lv AS (
  SELECT 'VehBrand' AS factor, level FROM (SELECT DISTINCT VehBrand AS level FROM current_policies
    WHERE VehBrand IS NOT NULL) WHERE level > (SELECT min(VehBrand) FROM current_policies)
  UNION ALL
  SELECT 'Region', level FROM (SELECT DISTINCT Region AS level FROM current_policies
    WHERE Region IS NOT NULL) WHERE level > (SELECT min(Region) FROM current_policies))
SELECT p.IDpol, lv.factor, lv.level,
  CASE WHEN (CASE lv.factor WHEN 'VehBrand' THEN p.VehBrand ELSE p.Region END) IS NULL THEN NULL
       ELSE ((CASE lv.factor WHEN 'VehBrand' THEN p.VehBrand ELSE p.Region END) = lv.level)::INTEGER
  END AS value
FROM current_policies p CROSS JOIN lv
"""

POLICY_FACTOR_LONG_SQL = "WITH " + CURRENT_POLICIES_SQL + """
SELECT IDpol, variable, value FROM (
  SELECT IDpol, VehPower::DOUBLE AS VehPower, VehAge::DOUBLE AS VehAge, DrivAge::DOUBLE AS DrivAge,
         BonusMalus::DOUBLE AS BonusMalus, Density FROM current_policies)
UNPIVOT INCLUDE NULLS (value FOR variable IN (VehPower, VehAge, DrivAge, BonusMalus, Density))
"""

CLAIMS_PER_POLICY_SQL = "WITH " + CURRENT_POLICIES_SQL + """,
per AS (SELECT IDpol, count(*) AS n, sum(ClaimAmount) AS amt FROM motor_claims GROUP BY IDpol)
SELECT p.IDpol, p.ClaimNb, coalesce(per.n, 0)::BIGINT AS n_claims,
       coalesce(per.amt, 0.0) AS total_amount, coalesce(per.n, 0) <> p.ClaimNb AS mismatch
FROM current_policies p LEFT JOIN per USING (IDpol)
"""

RISK_GROUP_IDS_SQL = "WITH " + CURRENT_POLICIES_SQL + """,
g AS (
  SELECT Area, VehPower, VehAge, DrivAge, BonusMalus, VehBrand, VehGas, Density, Region,
         min(IDpol) AS first_id, count(*) AS group_size
  FROM current_loads GROUP BY ALL),
n AS (SELECT *, row_number() OVER (ORDER BY first_id) AS group_id FROM g)
SELECT c.IDpol, n.group_id::BIGINT AS group_id, n.group_size::BIGINT AS group_size
FROM current_loads c JOIN n
  ON c.Area IS NOT DISTINCT FROM n.Area AND c.VehPower IS NOT DISTINCT FROM n.VehPower
 AND c.VehAge IS NOT DISTINCT FROM n.VehAge AND c.DrivAge IS NOT DISTINCT FROM n.DrivAge
 AND c.BonusMalus IS NOT DISTINCT FROM n.BonusMalus AND c.VehBrand IS NOT DISTINCT FROM n.VehBrand
 AND c.VehGas IS NOT DISTINCT FROM n.VehGas AND c.Density IS NOT DISTINCT FROM n.Density
 AND c.Region IS NOT DISTINCT FROM n.Region
"""

FEATURES_CTE_SQL = CURRENT_POLICIES_SQL + """,
features AS (""" + FREQUENCY_FEATURES_SELECT + """)"""

MINMAX_SCALE_SQL = "WITH " + FEATURES_CTE_SQL + """,
f AS (SELECT x.IDpol, x.VehAgeBand, c.VehAge::DOUBLE AS VehAge, c.DrivAge::DOUBLE AS DrivAge,
             x.BonusMalusC::DOUBLE AS BonusMalusC, x.LogDensity, x.VehPowerC::DOUBLE AS VehPowerC
      FROM features x JOIN current_policies c USING (IDpol)),
long AS (SELECT IDpol, feature, x FROM f
  UNPIVOT INCLUDE NULLS (x FOR feature IN (VehAge, DrivAge, BonusMalusC, LogDensity, VehPowerC))),
b AS (SELECT feature, min(x) AS lo, max(x) AS hi FROM long WHERE IDpol % 10 <> 0 GROUP BY feature)
SELECT IDpol, feature,
  CASE WHEN x IS NULL THEN NULL WHEN hi = lo THEN 0.0 ELSE 2 * (x - lo) / (hi - lo) - 1 END AS scaled
FROM long JOIN b USING (feature)
"""
