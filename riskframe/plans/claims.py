"""Motor claim curation, claim timing features and claim-size profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.columns import safe_ln, weekday_monday1
from riskframe.session import run_folder
from riskframe.sources import read_table


def delay_days(acc_date="accident_date", reported="reported_at") -> F.Column:
    return F.datediff(F.to_date(F.col(reported)), F.col(acc_date))


def date_features_of(claims: DataFrame) -> DataFrame:
    d = delay_days()
    return claims.select(
        "claim_id", weekday_monday1("accident_date").alias("acc_weekday"),
        F.hour("reported_at").alias("rep_hour"), d.alias("delay_days"),
        F.when(d >= 0, F.log1p(d.cast("double"))).alias("log_delay"))


def date_features(spark: SparkSession, root: str) -> DataFrame:
    return date_features_of(read_table(spark, root, "motor_claims"))


def classify_claims(claims: DataFrame, policy_ids: DataFrame) -> DataFrame:
    """Claims with a ``reason`` for rejection (orphan, amount, dates) or null if accepted."""
    known = policy_ids.select("IDpol").distinct().withColumn("_known", F.lit(True))
    j = claims.join(known, "IDpol", "left")
    reason = (F.when(F.col("_known").isNull(), "orphan")
              .when(F.col("ClaimAmount").isNull() | (F.col("ClaimAmount") <= 0), "amount")
              .when(F.to_date("reported_at") < F.col("accident_date"), "dates"))
    return j.withColumn("reason", reason).drop("_known")


def accepted_claims(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNull()).select(
        "claim_id", "IDpol", "ClaimAmount", "accident_date", "reported_at",
        delay_days().alias("delay_days"))


def curate_motor_claims(spark: SparkSession, root: str) -> DataFrame:
    classified = classify_claims(read_table(spark, root, "motor_claims"),
                                 read_table(spark, root, "policy_years"))
    return accepted_claims(classified)


def curate_motor_claims_job(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    classified = classify_claims(read_table(spark, root, "motor_claims"),
                                 read_table(spark, root, "policy_years")).persist()
    classified.filter(F.col("reason").isNotNull()).write.mode("overwrite") \
        .parquet(f"{out_dir}/claims_quarantine")
    accepted_claims(classified).write.mode("overwrite").parquet(f"{out_dir}/claims_accepted")
    classified.unpersist()
    return spark.read.parquet(f"{out_dir}/claims_accepted")


def publish_motor_claims(spark: SparkSession, root: str) -> DataFrame:
    """Write accepted and quarantined claims to a new folder and return the accepted ones."""
    return curate_motor_claims_job(spark, root, run_folder(spark, "motor-claims"))


def claim_histogram_of(claims: DataFrame, max_delay_bin: int = 24) -> DataFrame:
    d = delay_days()
    c = claims.filter(F.col("ClaimAmount") > 0).select(
        F.floor(F.lit(4.0) * F.log10("ClaimAmount")).cast("int").alias("bin"),
        F.when(d < 0, F.lit(-1)).otherwise(F.least(F.floor(d / 30.0), F.lit(max_delay_bin)))
        .cast("int").alias("delay_bin"))
    joint = c.groupBy("bin", "delay_bin").agg(F.count(F.lit(1)).alias("n"))
    single = joint.groupBy("bin").agg(F.sum("n").alias("n")) \
        .select("bin", F.lit(None).cast("int").alias("delay_bin"), "n")
    return joint.unionByName(single).select("bin", "delay_bin", F.col("n").cast("long"))


def claim_histogram(spark: SparkSession, root: str) -> DataFrame:
    return claim_histogram_of(read_table(spark, root, "motor_claims"))


DATE_FEATURES_SQL = """
SELECT claim_id, isodow(accident_date)::INTEGER AS acc_weekday, hour(reported_at)::INTEGER AS rep_hour,
       (reported_at::DATE - accident_date)::INTEGER AS delay_days,
       CASE WHEN reported_at::DATE - accident_date >= 0
            THEN ln(1 + (reported_at::DATE - accident_date)) END AS log_delay
FROM motor_claims
"""

CURATE_MOTOR_CLAIMS_SQL = """
SELECT claim_id, IDpol, ClaimAmount, accident_date, reported_at,
       (reported_at::DATE - accident_date)::INTEGER AS delay_days
FROM motor_claims
WHERE IDpol IN (SELECT IDpol FROM policy_years) AND ClaimAmount > 0
  AND reported_at::DATE >= accident_date
"""

CLAIM_HISTOGRAM_SQL = """
WITH c AS (
  SELECT floor(4 * log10(ClaimAmount))::INTEGER AS bin,
         CASE WHEN reported_at::DATE - accident_date < 0 THEN -1
              ELSE least(floor((reported_at::DATE - accident_date) / 30.0), 24) END::INTEGER AS delay_bin
  FROM motor_claims WHERE ClaimAmount > 0)
SELECT bin, delay_bin, count(*)::BIGINT AS n FROM c GROUP BY GROUPING SETS ((bin, delay_bin), (bin))
"""
